"""Language identification using a small byte-level convolutional network.

The network embeds a fixed-size window of bytes, applies convolution filters of several widths,
max-pools the activations and predicts the language with a softmax layer (Kim, 2014). It is
trained in NumPy on a bounded sample, with an extra class of random bytes for unknown scripts.
At inference, predictions are averaged over all windows of a text, weighted by letter count.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayatlas.llm.arrays import expand_runs, counts_to_offsets, unpack
from stayatlas.llm.staging import with_mapped_column
from stayatlas.llm.words import ascii_lower
from stayatlas.operators.joins import collect_if_small
from stayatlas.sources import files

UNDETERMINED = "und"

_WIDTHS = (2, 3, 4)
_FILTERS_PER_WIDTH = 16
_EMBEDDING = 8
# Number of filter positions per window. Windows overlap so the widest filter fits at each one.
_STRIDE = 64
_WINDOW = _STRIDE + max(_WIDTHS) - 1
_WINDOWS_AT_ONCE, _NOISE_WINDOWS = 64, 8
_EXCERPT_CHARACTERS = 512
_MOST_LANGUAGES = 2000
_PREDICTION_COLUMNS = ("lang_pred", "score", "known_share")


@dataclass(frozen=True)
class LanguageNetwork:
    """A CNN language classifier. Filters share one matrix, zero-padded to the maximum width."""

    languages: list[str]
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(
        cls, languages: list[str], rng: np.random.Generator
    ) -> "LanguageNetwork":
        fan_in = np.repeat(_WIDTHS, _FILTERS_PER_WIDTH) * _EMBEDDING
        filter_mask = np.arange(fan_in.max())[:, None] < fan_in
        weights = (
            rng.normal(0, 1, (256, _EMBEDDING)),
            rng.normal(0, 1, filter_mask.shape) * filter_mask / np.sqrt(fan_in),
            np.zeros(len(fan_in)),
            rng.normal(0, 0.05, (len(fan_in), len(languages) + 1)),
            np.zeros(len(languages) + 1),
        )
        return cls(languages, *(w.astype(np.float32) for w in weights))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageNetwork":
        state = json.loads(files.read_text(spark, path))
        return cls(
            state["languages"], *(np.array(w, np.float32) for w in state["weights"])
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new JSON file on any file system accessible to Spark."""
        state = {
            "languages": self.languages,
            "weights": [w.tolist() for w in self.weights],
        }
        files.create_text_atomically(spark, path, json.dumps(state))

    @property
    def weights(self) -> list[np.ndarray]:
        return [
            self.embedding,
            self.filters,
            self.filter_bias,
            self.output,
            self.output_bias,
        ]

    def classify(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's top language, its score, and the total score of known languages."""
        data, offsets = _to_normalized_bytes(texts)
        counts = -(-np.diff(offsets) // _STRIDE)
        doc_idx, pos = expand_runs(counts)
        windows = _extract_windows(
            data, offsets[doc_idx] + _STRIDE * pos, offsets[doc_idx + 1]
        )
        batches = np.array_split(windows, len(windows) // _WINDOWS_AT_ONCE + 1)
        pooled = np.concatenate(
            [self._convolve(batch)[-1].max(axis=0) for batch in batches]
        )
        letter_counts = ((windows - np.uint8(ord("a")) < 26) | (windows > 127)).sum(
            axis=1
        )
        votes = self._decide(pooled)[-1] * letter_counts[:, None]
        has_letter = np.asarray(_has_letter(texts))
        votes = (
            np.add.reduceat(votes, counts_to_offsets(counts)[:-1]) * has_letter[:, None]
        )
        scores = votes[:, :-1] / np.maximum(votes.sum(axis=1, keepdims=True), 1e-9)
        label_idx = np.where(has_letter, scores.argmax(axis=1), len(self.languages))
        labels = pa.array([*self.languages, UNDETERMINED]).take(label_idx)
        return pa.StructArray.from_arrays(
            [labels, scores.max(axis=1), scores.sum(axis=1)], _PREDICTION_COLUMNS
        )

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy loss with respect to `weights`."""
        ngrams, patches, activations = self._convolve(windows)
        max_idx = activations.argmax(axis=0)[None]
        features, grad_logits = self._decide(
            np.take_along_axis(activations, max_idx, 0)[0]
        )
        grad_logits[np.arange(len(labels)), labels] -= 1
        grad_logits /= len(labels)
        grad_pooled = grad_logits @ self.output.T * (features > 0)
        grad_activations = np.zeros_like(activations)
        np.put_along_axis(grad_activations, max_idx, grad_pooled[None], 0)
        grad_activations = grad_activations.reshape(len(patches), -1)
        grad_embeds = (grad_activations @ self.filters.T).reshape(-1, _EMBEDDING)
        return [
            np.stack(
                [np.bincount(ngrams.ravel(), column, 256) for column in grad_embeds.T],
                axis=1,
            ),
            patches.T @ grad_activations * (self.filters != 0),
            grad_pooled.sum(axis=0),
            features.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]

    def _convolve(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return byte n-grams, their embeddings, and filter activations by position and window."""
        ngrams = sliding_window_view(windows.T, max(_WIDTHS), axis=0).astype(
            np.intp, order="C"
        )
        patches = self.embedding.take(ngrams, axis=0).reshape(-1, len(self.filters))
        activations = (patches @ self.filters).reshape(
            _STRIDE, len(windows), len(self.filter_bias)
        )
        return ngrams, patches, activations

    def _decide(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_bias, 0)
        logits = features @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train_network(
    labelled_df: DataFrame, sample_rows: int = 8000, steps: int = 600, seed: int = 0
) -> LanguageNetwork:
    """Train a network on ``text`` and ``lang``, skipping rows with no label or no letters.

    Samples at most ``sample_rows`` texts, with an equal quota per language, and takes one excerpt
    at a random offset from each. Sampling is independent of row order. If there is no training
    data, the network's only language is `UNDETERMINED`.
    """
    sample = _sample_excerpts(labelled_df, sample_rows, seed)
    rng = np.random.default_rng(seed)
    if not len(sample):
        network = LanguageNetwork.untrained([UNDETERMINED], rng)
        network.output_bias[-1] = -np.inf
        return network
    labels = sample["lang"].combine_chunks().dictionary_encode()
    network = LanguageNetwork.untrained(labels.dictionary.to_pylist(), rng)
    batches = _training_batches(sample["excerpt"].combine_chunks(), labels, rng)
    first_moments, second_moments = (
        [np.zeros_like(w) for w in network.weights] for _ in range(2)
    )
    for step in range(1, steps + 1):
        gradients = network.gradients(*next(batches))
        # Adam (Kingma and Ba, 2015), with linear learning rate decay to zero.
        lr = 0.02 * (1 - (step - 1) / steps) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        for weight, gradient, m, v in zip(
            network.weights, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            weight -= lr * m / (np.sqrt(v) + 1e-8)
    return network


def identify_languages(docs: DataFrame, network: LanguageNetwork) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` from 0 to 1, using the full ``text`` as the only input.

    ``known_share`` is the total score of all trained languages, so it stays high for text that
    mixes them. Text that is null or has no letters gets `UNDETERMINED` and zero scores. Ties go
    to the language that sorts first.
    """

    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(network.classify, batches)

    schema = "{} string, {} double, {} double".format(*_PREDICTION_COLUMNS)
    scored_df = with_mapped_column(docs, "lang_pred", schema, classify, "text")
    return scored_df.withColumns(
        {name: F.col("lang_pred")[name] for name in _PREDICTION_COLUMNS}
    )


def _training_batches(
    excerpts: pa.Array, labels: pa.DictionaryArray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of random windows and labels, truncating some windows to mimic short texts."""
    data, offsets = _to_normalized_bytes(excerpts)
    while True:
        row_idx = rng.integers(len(excerpts), size=_WINDOWS_AT_ONCE)
        sizes = np.minimum(rng.integers(6, 2 * _WINDOW, len(row_idx)), _WINDOW)
        text_starts = offsets[row_idx]
        text_ends = offsets[row_idx + 1]
        starts = rng.integers(
            text_starts, np.maximum(text_ends - sizes, text_starts) + 1
        )
        windows = _extract_windows(data, starts, np.minimum(starts + sizes, text_ends))
        # Noise samples keep the whitespace and length of real windows, so only the letters differ.
        noise = windows[:_NOISE_WINDOWS]
        noise = np.where(
            noise > ord(" "), rng.integers(128, 256, noise.shape, np.uint8), noise
        )
        targets = np.append(
            labels.indices.take(row_idx), [len(labels.dictionary)] * len(noise)
        )
        yield np.vstack([windows, noise]), targets


def _sample_excerpts(labelled_df: DataFrame, max_rows: int, seed: int) -> pa.Table:
    labelled_df = labelled_df.select("doc_id", "lang", "text").where(
        F.col("lang").isNotNull()
    )
    lang_counts = collect_if_small(labelled_df.groupBy("lang").count(), _MOST_LANGUAGES)
    if lang_counts is None:
        raise ValueError(f"There are more than {_MOST_LANGUAGES} language labels.")
    quota = max(max_rows // max(len(lang_counts), 1), 1)
    num_offsets = F.greatest(F.length("text") - _EXCERPT_CHARACTERS + 1, F.lit(1))
    excerpt = F.substring("text", F.col("draw") % num_offsets + 1, _EXCERPT_CHARACTERS)
    sampled_df = (
        labelled_df.join(
            F.broadcast(labelled_df.sparkSession.createDataFrame(lang_counts)), "lang"
        )
        .withColumn(
            "draw", F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 1)
        )
        .where(F.col("draw") / 2.0**63 * F.col("count") <= quota)
    )
    sample = sampled_df.select("draw", "lang", excerpt.alias("excerpt")).distinct()
    sample = sample.orderBy("draw", "lang").limit(max_rows).toArrow()
    return sample.filter(_has_letter(sample["excerpt"])).sort_by("lang")


def _has_letter(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, r"\pL").fill_null(False)


def _to_normalized_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return ASCII-lowercased bytes and offsets, prefixing each text with a word-boundary space."""
    data, offsets = unpack(texts)
    return np.insert(ascii_lower(data), offsets[:-1], ord(" ")), offsets + np.arange(
        len(offsets)
    )


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Extract a fixed-size window at each start offset, zero-padded from its end offset onwards."""
    windows = sliding_window_view(
        np.append(data, np.zeros(_WINDOW, np.uint8)), _WINDOW
    )[starts]
    return windows * (np.arange(_WINDOW) < (ends - starts)[:, None])
