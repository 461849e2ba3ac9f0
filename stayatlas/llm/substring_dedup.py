"""Cross-document substring deduplication using prefix-partitioned suffix trees.

A corpus's suffix tree does not fit on one machine, but the subtree for each prefix can be built
independently (Mansour et al., 2011). The tree here is sparse: each window of words is indexed by
its minimizer, the suffix in the window with the smallest prefix hash. Identical windows therefore
map to the same subtree, and adjacent windows share a suffix (Grabowski and Raniszewski, 2015).

1. Count the prefixes and prune those found in only one document, so their text is not shuffled.
2. Partition the remaining suffixes by prefix, along with the words of their windows. A match is a
   duplicate if its node depth plus the matching words before the suffix reaches the window size.
3. For skewed prefixes with too many suffixes for one subtree, deduplicate identical suffixes
   first. Repartition the rest by longer prefixes, up to the window size.

Hashes are used only for partitioning. Duplicate windows are confirmed by comparing the words.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayatlas.llm.arrays import run_offsets, rebatch_by_key
from stayatlas.llm.staging import Batches, map_batches, stage, with_mapped_column
from stayatlas.llm.words import Words, collapse_whitespace, slide
from stayatlas.operators.joins import skew_join

# A passage is a range of words in one version of a document, beginning at word index ``start``.
_PASSAGE_KEYS = ["doc_id", "version", "start"]
_PASSAGE_SCHEMA = "doc_id long, version long, start long"
_DEDUPED_TEXT_SCHEMA = "text string, n_words long, n_removed long, repeats array<struct<start: long, end: long>>"
_SUFFIXES_PER_BATCH = 8192
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


def remove_repeats(
    docs: DataFrame, window: int = 50, subtree_suffixes: int = 1024
) -> DataFrame:
    """Remove from ``text`` any ``window`` consecutive words that also occur under a smaller ``doc_id``.

    Adds ``n_words`` (the original count), ``n_removed``, and ``repeats``: the maximal ranges of
    removed words, zero-based with an exclusive end. Words are split on ASCII whitespace and
    compared without normalization. Null texts and texts without duplicates are unchanged, and
    repeats within a document are retained. Rows with the same id are not deduplicated against
    each other, and rows with a null id are excluded from matching.
    """
    if window < 1:
        raise ValueError("A window holds at least one word.")
    keys = [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("version"),
    ]
    passages = docs.select(*keys, F.lit(0).cast("long").alias("start"), "text").dropna()
    repeats = _find_repeats(passages, window, subtree_suffixes)
    spans = repeats.groupBy("doc_id", "version").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")
    )
    keyed_docs = docs.drop("n_words", "n_removed", "repeats").select(
        *keys, F.struct("*").alias("row")
    )
    docs_with_spans = keyed_docs.join(spans, ["doc_id", "version"], "left")
    deduped = with_mapped_column(
        docs_with_spans,
        "cut",
        _DEDUPED_TEXT_SCHEMA,
        _remove_spans_from_batches,
        "row.text",
        "spans",
    )
    deduped = deduped.withColumn(
        "row", F.col("row").withField("text", F.col("cut.text"))
    )
    return deduped.select("row.*", "cut.n_words", "cut.n_removed", "cut.repeats")


def _find_repeats(passages: DataFrame, window: int, subtree_suffixes: int) -> DataFrame:
    """Return word ranges from ``start`` to ``end`` that cover exactly the duplicate windows."""
    span_dfs = []
    for prefix_words in sorted({max(1, window * thirds // 3) for thirds in (1, 2, 3)}):
        suffixes = _find_shared_suffixes(
            passages, window, prefix_words, subtree_suffixes
        )
        partitioned = (
            suffixes.where("NOT crowded")
            .repartition("prefix")
            .sortWithinPartitions("prefix")
        )
        search_fn = partial(_search_subtrees, window=window)
        span_dfs.append(
            stage(map_batches(partitioned, search_fn, f"{_PASSAGE_SCHEMA}, end long"))
        )
        skewed = suffixes.where("crowded").withColumn(
            "text", collapse_whitespace("text")
        )
        if skewed.isEmpty():
            break
        min_doc_ids = skewed.groupBy("text").agg(F.min("doc_id").alias("first_id"))
        skewed = stage(skew_join(skewed, min_doc_ids, "text"))
        span_dfs.append(skewed.where("doc_id > first_id").select(*_PASSAGE_KEYS, "end"))
        passages = skewed.where("doc_id = first_id").select(*_PASSAGE_KEYS, "text")
    return reduce(DataFrame.union, span_dfs)


def _find_shared_suffixes(
    passages: DataFrame, window: int, prefix_words: int, subtree_suffixes: int
) -> DataFrame:
    """Return the sampled suffixes whose prefix occurs in more than one document.

    Each row holds the passage covering a suffix's windows; the suffix starts at word offset ``lead``.
    """
    sample_fn = partial(_sample_suffixes, window=window, prefix_words=prefix_words)
    sampled = stage(
        map_batches(
            passages,
            sample_fn,
            f"{_PASSAGE_SCHEMA}, prefix long, skip int, words int, lead int",
        )
    )
    prefix_stats = sampled.groupBy("prefix").agg(
        (F.count("*") > subtree_suffixes).alias("crowded"),
        (F.min("doc_id") < F.max("doc_id")).alias("shared"),
    )
    candidates = (
        skew_join(sampled, prefix_stats.where("shared"), "prefix")
        .groupBy(_PASSAGE_KEYS)
        .agg(
            F.collect_set(F.struct("prefix", "skip", "words", "lead", "crowded")).alias(
                "wanted"
            )
        )
    )
    schema = f"{_PASSAGE_SCHEMA}, end long, text string, prefix long, lead int, crowded boolean"
    suffix_texts = map_batches(
        passages.join(candidates, _PASSAGE_KEYS), _extract_suffix_texts, schema
    )
    return stage(suffix_texts, "crowded")


def _sample_suffixes(batches: Batches, window: int, prefix_words: int) -> Batches:
    for batch in batches:
        words = Words.of(batch["text"])
        prefix_hashes = slide(words.hashes(), prefix_words)
        # Pack the position into the low bits, so a window's minimum hash also gives its argmin.
        packed_hashes = prefix_hashes & ~_LOW_32_BITS_MASK | np.arange(
            len(prefix_hashes), dtype=np.uint64
        )
        min_hashes = slide(packed_hashes, window - prefix_words + 1, np.minimum)
        passage_idx, first_word = words.runs(window)
        minimizer_pos = (min_hashes[first_word] & _LOW_32_BITS_MASK).view(np.int64)
        offsets = run_offsets(minimizer_pos)
        passage_idx, first_word, minimizer_pos = (
            arr[offsets[:-1]] for arr in (passage_idx, first_word, minimizer_pos)
        )
        yield pa.record_batch(
            {
                **{key: batch[key].take(passage_idx) for key in _PASSAGE_KEYS},
                "prefix": prefix_hashes[minimizer_pos].view(np.int64),
                "skip": (first_word - words.bounds[passage_idx]).astype(np.int32),
                "words": (np.diff(offsets) + window - 1).astype(np.int32),
                "lead": (minimizer_pos - first_word).astype(np.int32),
            }
        )


def _extract_suffix_texts(batches: Batches) -> Batches:
    for batch in batches:
        words = Words.of(batch["text"])
        data, all_suffixes = words.data.tobytes(), batch["wanted"].flatten()
        parent_indices = pc.list_parent_indices(batch["wanted"]).to_numpy()
        for i in range(0, len(all_suffixes), _SUFFIXES_PER_BATCH):
            suffixes, passage_idx = (
                arr[i : i + _SUFFIXES_PER_BATCH]
                for arr in (all_suffixes, parent_indices)
            )
            word_offset = suffixes.field("skip").to_numpy()
            num_words = suffixes.field("words").to_numpy()
            first_word = words.bounds[passage_idx] + word_offset
            byte_ranges = zip(
                words.starts[first_word].tolist(),
                words.ends[first_word + num_words - 1].tolist(),
            )
            start = batch["start"].to_numpy()[passage_idx] + word_offset
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(passage_idx),
                    "version": batch["version"].take(passage_idx),
                    "start": start,
                    "end": start + num_words,
                    "text": pa.array(
                        [data[low:high] for low, high in byte_ranges]
                    ).view(pa.string()),
                    **{
                        name: suffixes.field(name)
                        for name in ("prefix", "lead", "crowded")
                    },
                }
            )


class _CompactTrie:
    """A compact trie of word sequences, stored as sorted leaves and a longest common prefix (LCP) array.

    The leaves under an internal node form a contiguous range whose LCPs are at least the node's depth.
    """

    def __init__(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray, step: int
    ):
        depths = np.arange(lengths.max() + 1)
        paths = symbols.take(starts[:, None] + step * depths, mode="clip")
        paths[depths >= lengths[:, None]] = -1
        self.leaves = np.argsort(paths.view(f"V{paths.strides[0]}").ravel())
        paths = paths[self.leaves]
        self.parting = ((paths[1:] != paths[:-1]) | (paths[1:] < 0)).argmax(axis=1)

    def nodes_at(self, depth: int) -> np.ndarray:
        """Return, for each sequence, the id of its first node at ``depth`` or deeper."""
        node_ids = np.zeros(len(self.leaves), np.int64)
        node_ids[self.leaves[1:]] = np.cumsum(self.parting < depth)
        return node_ids


def _search_subtrees(batches: Batches, window: int) -> Batches:
    for batch in rebatch_by_key(batches, "prefix"):
        words = Words.of(batch["text"])
        doc_id, start, left_len = (
            batch[name].to_numpy() for name in ("doc_id", "start", "lead")
        )
        symbols = words.numbers()
        anchors = words.bounds[:-1] + left_len
        right_len = words.counts - left_len
        forward_trie = _CompactTrie(symbols, anchors, right_len, 1)
        backward_trie = _CompactTrie(symbols, anchors - 1, left_len, -1)
        # A suffix's windows overlap, so its first and last duplicate windows cover all of them.
        min_lookback = np.full(len(batch), window)
        max_lookback = np.full(len(batch), -1)
        for lookback in range(left_len.max() + 1):
            valid_rows = np.flatnonzero(
                (lookback <= left_len) & (window - lookback <= right_len)
            )
            window_keys = forward_trie.nodes_at(window - lookback) * len(
                batch
            ) + backward_trie.nodes_at(lookback)
            _, group_ids = np.unique(window_keys[valid_rows], return_inverse=True)
            min_doc_ids = np.full(len(valid_rows), np.iinfo(np.int64).max)
            np.minimum.at(min_doc_ids, group_ids, doc_id[valid_rows])
            duplicate_rows = valid_rows[doc_id[valid_rows] > min_doc_ids[group_ids]]
            min_lookback[duplicate_rows] = np.minimum(
                min_lookback[duplicate_rows], lookback
            )
            max_lookback[duplicate_rows] = lookback
        spans = {
            "start": start + left_len - max_lookback,
            "end": start + left_len - min_lookback + window,
        }
        span_batch = pa.record_batch(
            {"doc_id": doc_id, "version": batch["version"], **spans}
        )
        yield span_batch.filter(max_lookback >= 0)


def _remove_spans_from_batches(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    for texts, spans in batches:
        words = Words.of(texts)
        repeats = [_merge_spans(row_spans or []) for row_spans in spans.to_pylist()]
        deduped = [
            _remove_word_spans(words, i, row_spans)
            for i, row_spans in enumerate(repeats)
            if row_spans
        ]
        removed_counts = [
            sum(span["end"] - span["start"] for span in row_spans)
            for row_spans in repeats
        ]
        fields = {
            "text": pc.replace_with_mask(
                texts, spans.is_valid(), pa.array(deduped, texts.type)
            ),
            "n_words": words.counts,
            "n_removed": pa.array(removed_counts, pa.int64()),
            "repeats": pa.array(repeats, spans.type),
        }
        yield pa.record_batch(fields).to_struct_array()


def _merge_spans(spans: list[dict]) -> list[dict]:
    merged = []
    for span in spans:
        if merged and span["start"] <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], span["end"])
        else:
            merged.append(span)
    return merged


def _remove_word_spans(words: Words, row_idx: int, spans: list[dict]) -> bytes:
    """Remove ``spans`` from a text, keeping the whitespace after each remaining word but the last."""
    start, end = words.bounds[row_idx : row_idx + 2]
    byte_offsets = np.append(words.starts[start:end], words.ends[end - 1])
    boundaries = byte_offsets[
        [0, *(bound for span in spans for bound in (span["start"], span["end"])), -1]
    ]
    return b"".join(
        words.data[low:high] for low, high in boundaries.reshape(-1, 2)
    ).rstrip()
