"""A self-join on the Jaccard similarity of word shingles, with Bayesian pruning of candidates.

Documents whose MinHash signatures match on a band are candidates. Their signatures are compared
incrementally, and a pair is pruned as soon as the posterior probability that it meets the
threshold falls below a tolerance (Satuluri and Parthasarathy, 2012). The remaining pairs are
verified on their full shingle sets, so there are no false positives.
"""

import math
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayatlas.llm.arrays import (
    expand_runs,
    counts_to_offsets,
    pack,
    run_offsets,
    unpack,
)
from stayatlas.llm.linking import BLOCK_ITEMS, ROUNDING_MARGIN, cluster_similar_rows
from stayatlas.llm.staging import Batches, map_batches
from stayatlas.llm.words import Words, mix, slide
from stayatlas.operators.joins import skew_join

_VALUES_PER_ROUND = 32
_MAX_SIGNATURE_LENGTH = 256
_SHINGLES_PER_BATCH = 1 << 16
_MATRIX_CELLS = 1 << 22


class JaccardMatcher:
    """Computes MinHash signatures (one byte per hash), and filters and verifies candidates.

    A pair exactly at ``threshold`` misses every band with probability at most ``tolerance``.
    The false negative rate is far lower for more similar pairs.
    """

    def __init__(
        self, threshold: float = 0.8, shingle_words: int = 5, tolerance: float = 1e-6
    ):
        if not (0 < threshold <= 1 and 0 < tolerance < 1 and shingle_words >= 1):
            raise ValueError(
                "Threshold and tolerance lie between 0 and 1; shingles hold words."
            )
        self.threshold = threshold
        self.shingle_words = shingle_words
        self.bands, self.band_bytes = _choose_band_params(threshold, tolerance)
        num_hashes = self.bands * self.band_bytes
        self.multipliers = (
            mix(np.arange(1, num_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )
        prefix_lengths = [
            *range(_VALUES_PER_ROUND, num_hashes, _VALUES_PER_ROUND),
            num_hashes,
        ]
        self.least_matches = {
            n: min(int((self.posterior(n) < tolerance).sum()), n)
            for n in prefix_lengths
        }

    def posterior(self, num_hashes: int) -> np.ndarray:
        """Return P(similarity >= threshold) for 0 to ``num_hashes`` matches (uniform prior)."""
        similarity = (np.arange(4096) + 0.5) / 4096
        p_match = similarity + (1 - similarity) / 256
        matches = np.arange(num_hashes + 1)[:, None]
        log_likelihood = matches * np.log(p_match) + (num_hashes - matches) * np.log1p(
            -p_match
        )
        likelihood = np.exp(log_likelihood - log_likelihood.max(axis=1, keepdims=True))
        meets_threshold = similarity + 0.5 / 4096 >= self.threshold
        return likelihood[:, meets_threshold].sum(axis=1) / likelihood.sum(axis=1)

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return all shingle hashes, including duplicates, and the shingle count per text."""
        words, width = Words.of(texts), self.shingle_words
        pad_counts = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
        padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], pad_counts), 0)
        counts = np.maximum(words.counts + pad_counts - width + 1, 0)
        doc_idx, pos = expand_runs(counts)
        return (
            slide(padded, width)[
                counts_to_offsets(words.counts + pad_counts)[doc_idx] + pos
            ],
            counts,
        )

    def signatures(self, shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return one row of MinHash bytes per text. Every text must have at least one shingle."""
        offsets = counts_to_offsets(counts)
        hashes32 = shingles.astype(np.uint32) | 1
        min_hashes = np.empty((len(self.multipliers), len(counts)), np.uint32)
        # Process texts in chunks that stay in the CPU cache across all hash functions.
        chunk_offsets = run_offsets(offsets[:-1] // _SHINGLES_PER_BATCH)
        for low, high in pairwise(chunk_offsets):
            chunk = hashes32[offsets[low] : offsets[high]]
            starts = offsets[low:high] - offsets[low]
            for row, multiplier in zip(min_hashes, self.multipliers):
                np.minimum.reduceat(chunk * multiplier, starts, out=row[low:high])
        return mix(min_hashes.T.astype(np.uint64)).astype(np.uint8)

    def screen(
        self, sketches: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        active = np.arange(len(left))
        matches = np.zeros(len(left), np.int64)
        start = 0
        for end, min_matches in self.least_matches.items():
            values = np.ascontiguousarray(sketches[:, start:end])
            matches += (
                values.take(left[active], 0) == values.take(right[active], 0)
            ).sum(axis=1)
            active = active[matches >= min_matches]
            matches = matches[matches >= min_matches]
            start = end
        return active

    def verify(self, payloads: pa.Array) -> np.ndarray:
        shingles, doc_idx = self._sets(payloads)
        sizes = np.bincount(doc_idx)
        doc_freqs = np.diff(run_offsets(shingles))
        doc_idx = doc_idx[np.repeat(doc_freqs > 1, doc_freqs)]
        doc_freqs = doc_freqs[doc_freqs > 1]
        # Count intersections by multiplying the shared-shingle incidence matrix by its transpose.
        intersection = np.zeros((len(sizes), len(sizes)))
        chunk_size = _MATRIX_CELLS // len(sizes)
        offsets = counts_to_offsets(doc_freqs)
        for low in range(0, len(doc_freqs), chunk_size):
            high = min(low + chunk_size, len(doc_freqs))
            incidence = np.zeros((len(sizes), high - low), np.float32)
            incidence[
                doc_idx[offsets[low] : offsets[high]],
                expand_runs(doc_freqs[low:high])[0],
            ] = 1
            intersection += incidence @ incidence.T
        return intersection / (sizes[:, None] + sizes - intersection) >= self.threshold

    def central(self, anchors: pa.Array, payloads: pa.Array) -> np.ndarray:
        """Return a mask of the texts within half the threshold distance of the anchors' centroid.

        The centroid is the set of shingles found in a majority of anchors. Jaccard distance is a
        metric, so any two such texts match by the triangle inequality.
        """
        anchor_shingles, doc_freqs = np.unique(
            self._sets(anchors)[0], return_counts=True
        )
        centroid, (shingles, doc_idx) = anchor_shingles[
            2 * doc_freqs > len(anchors)
        ], self._sets(payloads)
        intersection = np.bincount(doc_idx, np.isin(shingles, centroid))
        similarity = intersection / (
            np.bincount(doc_idx) + len(centroid) - intersection
        )
        return similarity > (1 + self.threshold) / 2 + ROUNDING_MARGIN

    def _sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted, distinct (shingle, text index) pairs. Every text must have a shingle."""
        shingles, counts = self.shingles(texts)
        order = np.argsort(shingles, kind="stable")
        shingles = shingles[order]
        doc_idx = np.repeat(np.arange(len(counts)), counts)[order]
        distinct_idx = run_offsets(shingles, doc_idx)[:-1]
        return shingles[distinct_idx], doc_idx[distinct_idx]


def _choose_band_params(threshold: float, tolerance: float) -> tuple[int, int]:
    """Return the count and width of the widest LSH bands that meet ``tolerance``.

    Falls back to width 1 if no signature fits within ``_MAX_SIGNATURE_LENGTH``.
    """
    for width in range(8, 0, -1):
        log_miss_prob = math.log1p(-min(threshold**width, 1 - tolerance))
        bands = math.ceil(math.log(tolerance) / log_miss_prob)
        if bands * width <= _MAX_SIGNATURE_LENGTH:
            break
    return bands, width


def find_near_duplicates(
    docs: DataFrame,
    matcher: JaccardMatcher | None = None,
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Cluster documents, returning ``doc_id``, ``class_id``, ``n_links`` and ``kept`` per row.

    By default, two rows are linked if their five-word shingle sets have a Jaccard similarity of
    at least 0.8. ``class_id`` is the minimum id in the connected component, and that id is kept.
    Text is split on ASCII whitespace, with no other normalisation. A text shorter than the shingle
    size forms a single shingle. Rows with no words or a null id have no links and are kept.
    Duplicate rows link to each other.
    """
    matcher = matcher or JaccardMatcher()
    payload_df = docs.select(
        F.col("doc_id").cast("long").alias("id"),
        F.xxhash64("text").alias("version"),
        F.col("text").alias("payload"),
    )
    schema = "id long, version long, content binary, sketch binary, bytes long"
    sketch_df = map_batches(
        payload_df, partial(_compute_sketches, matcher=matcher), schema
    )
    clusters_df = cluster_similar_rows(sketch_df, payload_df, matcher, block_items)
    return clusters_df.selectExpr(
        "id AS doc_id", "class_id", "n_links", "id <=> class_id AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame, matcher: JaccardMatcher | None = None
) -> DataFrame:
    """Return all input rows, unchanged, for each id with a row kept by `find_near_duplicates`."""
    keep_flags_df = (
        find_near_duplicates(docs, matcher)
        .groupBy("doc_id")
        .agg(F.max("kept").alias("kept"))
    )
    dropped_ids_df = keep_flags_df.where("NOT kept").select("doc_id")
    keyed_df = docs.select("doc_id", F.struct("*").alias("row"))
    return skew_join(keyed_df, dropped_ids_df, "doc_id", "left_anti").select("row.*")


def _compute_sketches(batches: Batches, matcher: JaccardMatcher) -> Batches:
    for batch in batches:
        shingles, counts = matcher.shingles(batch["payload"])
        has_words = counts > 0
        signatures = matcher.signatures(shingles, counts[has_words])
        starts = counts_to_offsets(counts[has_words])[:-1]
        # Two hash sums form a 128-bit fingerprint of each text's shingle multiset.
        fingerprints = np.stack(
            [np.add.reduceat(h, starts) for h in (shingles, mix(shingles))], 1
        )
        row_idx = pa.array(np.cumsum(has_words) - 1, mask=~has_words)
        content, sketch = (
            pack(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]).take(
                row_idx
            )
            for matrix in (fingerprints, signatures)
        )
        sizes = np.diff(unpack(batch["payload"])[1])
        columns = [batch["id"], batch["version"], content, sketch, sizes]
        yield pa.record_batch(columns, ["id", "version", "content", "sketch", "bytes"])
