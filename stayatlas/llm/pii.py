"""PII detection using fixed rules and context patterns bootstrapped from the corpus.

Rule matches and caller-provided values are the seeds. The words just before or after a seed form a
pattern, and every identifier-like token in the same context is an instance of that pattern.
Patterns and instances are then scored iteratively (Agichtein and Gravano, 2000): a pattern's
confidence is based on the fraction of its occurrences next to known PII, and an instance takes the
confidence of its best pattern. For example, if "customer contact" is usually followed by an email
address, account numbers that follow it elsewhere are also detected.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stayatlas.llm.pii_rules import RULES, identifiers
from stayatlas.llm.staging import Batches, map_batches, stage, with_mapped_column
from stayatlas.llm.words import Words, slide
from stayatlas.operators.groups import salt
from stayatlas.operators.joins import skew_join

LEARNED_KIND = "identifier"
KINDS = (*RULES, LEARNED_KIND)

_PATTERN_KEYS = ["side", "phrase"]
_MENTION_SCHEMA = pa.schema(
    {
        "row_key": pa.string(),
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "value": pa.string(),
        "patterns": pa.list_(pa.struct(dict.fromkeys(_PATTERN_KEYS, pa.string()))),
    }
)
_CONTEXT_WORD = re.compile(rb"[a-z0-9\x80-\xff]+")
_PHRASE_WIDTHS, _CONTEXT_CHARACTERS = (1, 2), 80
_MENTIONS_PER_BATCH = 10_000
_MAX_BITMAP_WORDS = 1 << 23


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds and iteration limit for pattern bootstrapping.

    A pattern is accepted once it matches ``least_support`` known values and reaches
    ``least_confidence``. Each occurrence next to an ordinary word is a negative example with
    weight 1, and each unknown identifier is one with weight ``doubt``. ``turns`` is the maximum
    number of iterations, each of which can expand one hop further from the seeds.
    """

    least_support: int = 3
    least_confidence: float = 0.5
    doubt: float = 0.1
    turns: int = 4

    def confidence(self, negative_count: Column) -> Column:
        """Compute pattern confidence over distinct values, smoothed with one extra negative."""
        known_count = F.col("support")
        unknown_count = F.col("instances") - F.col("support")
        return F.round(
            F.col("evidence")
            / (known_count + self.doubt * unknown_count + negative_count + 1),
            9,
        )


@dataclass(frozen=True)
class PersonalData:
    """PII detection results for ``docs``: all mentions and the accepted patterns."""

    docs: DataFrame
    mentions: DataFrame
    patterns: DataFrame

    def spans(self) -> DataFrame:
        """Return each row's ``doc_id`` and its ``spans`` (kind, start, end) in `KINDS` order."""
        return self._with_spans(self.docs.select(_row_key(), "doc_id")).drop("row_key")

    def redacted(self) -> DataFrame:
        """Return the documents with ``<KIND>`` replacing each span or group of overlapping spans."""
        df = self._with_spans(self.docs.select(_row_key(), F.struct("*").alias("row")))
        text_to_mask = F.when(F.size("spans") > 0, F.col("row.text"))
        df = with_mapped_column(
            df, "masked", "string", _mask_texts, text_to_mask, "spans"
        )
        redacted_row = F.col("row").withField("text", F.coalesce("masked", "row.text"))
        return df.select(redacted_row.alias("row")).select("row.*")

    def _with_spans(self, df: DataFrame) -> DataFrame:
        kind_order = F.array_position(F.lit(list(KINDS)), F.col("kind"))
        sortable_span = F.struct(
            kind_order, F.struct("kind", "start", "end").alias("span")
        )
        spans = F.sort_array(F.collect_set(sortable_span))["span"].alias("spans")
        joined = skew_join(
            df, self.mentions.groupBy("row_key").agg(spans), "row_key", "left"
        )
        return joined.withColumn("spans", F.coalesce("spans", F.array()))


def find_personal_data(
    docs: DataFrame,
    config: BootstrapConfig = BootstrapConfig(),
    seeds: DataFrame | None = None,
) -> PersonalData:
    """Find email and IP addresses, card and phone numbers, and identifiers in similar contexts.

    All rule matches are reported, and spans of different kinds may overlap. A learned identifier
    is reported wherever it does not overlap a rule match. A null text has no spans, and rows with
    null or duplicate ids each get the spans of their own text.

    ``seeds`` has a ``value`` column of known PII that no rule matches, such as account numbers.
    Nulls, duplicates and values absent from the corpus do not affect the result.
    """
    texts = docs.select(_row_key(), "text")
    mentions = stage(
        map_batches(texts, _find_mentions, from_arrow_schema(_MENTION_SCHEMA))
    )
    is_learned = F.col("kind") == LEARNED_KIND
    seed_values = mentions.where(~is_learned).select("value")
    if seeds is not None:
        seed_values = seed_values.union(seeds.select(F.col("value").cast("string")))
    patterns, known_values = _learn_patterns(
        mentions, seed_values, texts.select("text"), config
    )
    candidates = mentions.select("row_key", "kind", "start", "end", "value")
    learned_mentions = skew_join(
        candidates.where(is_learned), known_values, "value", "left_semi"
    )
    return PersonalData(
        docs, candidates.where(~is_learned).unionByName(learned_mentions), patterns
    )


def _row_key() -> Column:
    return F.concat_ws(":", "doc_id", F.xxhash64("text")).alias("row_key")


def _learn_patterns(
    mentions: DataFrame, seeds: DataFrame, texts: DataFrame, config: BootstrapConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the accepted patterns and the known PII values, each with its ``confidence``."""
    edges = mentions.select("value", F.inline("patterns")).groupBy(
        "value", *_PATTERN_KEYS
    )
    edges = stage(edges.agg(F.count("*").alias("mentions")))
    known_values = stage(seeds.distinct().withColumn("confidence", F.lit(1.0)))
    phrase_counts = edges.select("phrase", F.col("mentions").alias("uses")).limit(0)
    patterns = edges.select(*_PATTERN_KEYS, F.lit(1.0).alias("confidence")).limit(0)
    for _ in range(config.turns):
        scored_edges = skew_join(edges, known_values, "value", "left")
        pattern_stats = scored_edges.groupBy(_PATTERN_KEYS).agg(
            F.count("confidence").alias("support"),
            F.sum("confidence").alias("evidence"),
            F.count("*").alias("instances"),
            F.sum("mentions").alias("mentions"),
        )
        # Occurrences next to ordinary words can only lower a pattern's confidence, so count them
        # only for patterns that would meet the threshold without them.
        supported = pattern_stats.where(F.col("support") >= config.least_support)
        candidates = stage(
            supported.where(config.confidence(F.lit(0)) >= config.least_confidence)
        )
        new_phrases = candidates.select("phrase").subtract(
            phrase_counts.select("phrase")
        )
        if not new_phrases.isEmpty():
            phrase_counts = phrase_counts.union(_count_phrases(texts, new_phrases))
        confidence = config.confidence(
            F.greatest(F.col("uses") - F.col("mentions"), F.lit(0))
        )
        patterns = candidates.join(phrase_counts, "phrase").select(
            *_PATTERN_KEYS, confidence.alias("confidence")
        )
        patterns = stage(patterns.where(F.col("confidence") >= config.least_confidence))
        if patterns.isEmpty():
            break
        value_scores = (
            skew_join(edges, patterns, _PATTERN_KEYS)
            .select(known_values.columns)
            .union(known_values)
        )
        expanded_values = stage(
            value_scores.groupBy("value").agg(F.max("confidence").alias("confidence"))
        )
        known_values, num_added = (
            expanded_values,
            expanded_values.count() - known_values.count(),
        )
        if not num_added:
            break
    return patterns, known_values


def _count_phrases(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Count the occurrences (``uses``) of every ``phrase`` in a single scan of the texts.

    A size-capped bitmap of phrase hashes acts as a Bloom filter, so only possible matches are shuffled.
    """
    keyed_phrases = stage(
        with_mapped_column(phrases, "key", "long", _phrase_keys, "phrase")
    )
    bitmap = np.zeros(
        min(1 << (16 * keyed_phrases.count()).bit_length(), _MAX_BITMAP_WORDS), np.int64
    )
    word_index = F.shiftright("key", 6).bitwiseAND(len(bitmap) - 1)
    bitmap_words = (
        keyed_phrases.groupBy(word_index)
        .agg(F.expr("bit_or(shiftleft(1L, int(key & 63)))"))
        .toArrow()
    )
    bitmap[bitmap_words[0].to_numpy()] = bitmap_words[1].to_numpy()
    count_fn = partial(
        _count_uses, sieve=texts.sparkSession.sparkContext.broadcast(bitmap)
    )
    partial_counts = map_batches(texts, count_fn, "key long, uses long")
    totals = partial_counts.groupBy("key").agg(F.sum("uses").alias("uses"))
    return stage(keyed_phrases.join(totals, "key").drop("key"))


def _context_words(texts: pa.Array) -> Words:
    def is_word_byte(data: np.ndarray) -> np.ndarray:
        return (
            (data - np.uint8(ord("a")) < 26)
            | (data - np.uint8(ord("0")) < 10)
            | (data > 127)
        )

    return Words.of(texts, lower=True, in_word=is_word_byte)


def _phrase_keys(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for words in map(_context_words, batches):
        keys = np.zeros(len(words.counts), np.uint64)
        for width in _PHRASE_WIDTHS:
            matches_width = words.counts == width
            keys[matches_width] = slide(words.hashes(), width)[
                words.bounds[:-1][matches_width]
            ]
        yield pa.array(keys.view(np.int64))


def _count_uses(batches: Batches, sieve: Broadcast) -> Batches:
    for batch in batches:
        words = _context_words(batch["text"])
        bitmap = sieve.value
        hashes = words.hashes()
        for width in _PHRASE_WIDTHS:
            keys = slide(hashes, width)[words.runs(width)[1]].view(np.int64)
            in_bitmap = (bitmap[(keys >> 6) & (len(bitmap) - 1)] >> (keys & 63)) & 1
            keys, counts = np.unique(keys[in_bitmap == 1], return_counts=True)
            yield pa.record_batch({"key": keys, "uses": counts})


def _find_mentions(batches: Batches) -> Batches:
    for batch in batches:
        candidates = batch.filter(
            pc.match_substring_regex(batch["text"], "[0-9@_]")
        ).to_pylist()
        mentions = (
            {"row_key": r["row_key"], **m}
            for r in candidates
            for m in _mentions(r["text"])
        )
        while chunk := list(islice(mentions, _MENTIONS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, _MENTION_SCHEMA)


def _mentions(text: str) -> Iterator[dict]:
    rule_matches = [
        (kind, *span) for kind, rule in RULES.items() for span in rule(text)
    ]
    covered = bytearray(len(text))
    for _, start, end in rule_matches:
        covered[start:end] = b"\1" * (end - start)
    candidates = [
        (LEARNED_KIND, *span)
        for span in identifiers(text)
        if covered.find(1, *span) < 0
    ]
    for kind, start, end in rule_matches + candidates:
        before = _tokenize_context(text[max(start - _CONTEXT_CHARACTERS, 0) : start])
        after = _tokenize_context(text[end : end + _CONTEXT_CHARACTERS])
        patterns = [
            ("before", b" ".join(before[-n:]))
            for n in _PHRASE_WIDTHS
            if n <= len(before)
        ]
        patterns += [
            ("after", b" ".join(after[:n])) for n in _PHRASE_WIDTHS if n <= len(after)
        ]
        yield dict(
            kind=kind, start=start, end=end, value=text[start:end], patterns=patterns
        )


def _tokenize_context(context: str) -> list[bytes]:
    return _CONTEXT_WORD.findall(context.encode().lower())


def _mask_texts(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for texts, spans in batches:
        yield pa.array(
            map(_mask_spans, texts.to_pylist(), spans.to_pylist()), pa.string()
        )


def _mask_spans(text: str | None, spans: list[dict]) -> str | None:
    if text is None:
        return None
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"<{span['kind'].upper()}>"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
