"""Autocomplete and spelling suggestions from indexed terms, since search only matches whole words."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayatlas.functions.text import digest, distinct_tokens, tokens
from stayatlas.operators.groups import top_k
from stayatlas.operators.joins import skew_join
from stayatlas.operators.records import get_current_hotels
from stayatlas.operators.traffic import count_searched_terms, count_texts
from stayatlas.schemas import SEARCHED_FIELDS
from stayatlas.sources.scratch import materialize


def vocabulary(docs: DataFrame, fields: Sequence[str] = SEARCHED_FIELDS) -> DataFrame:
    """Return each ``term`` with its document frequency, ``docs``, across the given fields."""
    terms = docs.select(F.explode(distinct_tokens(*fields)).alias("term"))
    return terms.groupBy("term").agg(F.count("*").alias("docs"))


def completions(
    docs: DataFrame, max_prefix_length: int = 10, per_prefix: int = 5
) -> DataFrame:
    """Return the top city, country and hotel name terms for each prefix, ranked by hotel count."""
    fields = ("city", "country", "name")
    terms = vocabulary(get_current_hotels(docs, *fields), fields)
    lengths = F.sequence(F.lit(1), F.least(F.length("term"), F.lit(max_prefix_length)))
    prefixed = terms.withColumn("length", F.explode(lengths)).select(
        F.left("term", "length").alias("prefix"), "term", F.col("docs").alias("hotels")
    )
    top_terms = top_k(prefixed, ["prefix"], [F.desc("hotels")], "term", per_prefix)
    return top_terms.select("prefix", "rank", "term", "hotels")


def find_zero_hit_phrases(searches: DataFrame, docs: DataFrame) -> DataFrame:
    """Return the searched phrases that contain no indexed term, with their search counts."""
    phrase_stats = searches.groupBy(
        F.array_join(tokens("search_text"), " ").alias("phrase")
    ).agg(
        F.count("*").alias("searches"),
        F.count_distinct("visitor_id").alias("visitors"),
        F.max("requested_at").alias("last_at"),
    )
    phrases = materialize(phrase_stats.withColumn("digest", digest("phrase")))
    terms = phrases.select("digest", F.explode(F.split("phrase", " ")).alias("term"))
    matched_terms = skew_join(terms, vocabulary(docs), "term", "left_semi")
    return phrases.join(matched_terms, "digest", "left_anti").drop("digest")


def suggest_corrections(
    searches: DataFrame, docs: DataFrame, min_length: int = 4
) -> DataFrame:
    """Suggest the most frequent indexed term at edit distance 1 for each unindexed search term.

    The join key is a wildcard pattern such as 'ho*el'. Each pattern is reduced to its best indexed
    term before the join, which avoids pairwise comparisons.
    """
    indexed_terms = materialize(vocabulary(docs))
    searched_terms = count_searched_terms(count_texts(searches))
    unknown_terms = materialize(
        searched_terms.where(F.length("term") >= min_length).join(
            indexed_terms, "term", "left_anti"
        )
    )
    candidate = F.struct((-F.col("docs")).alias("rarity"), "term", "docs")
    index_patterns = (
        _generate_edit_patterns(
            _filter_by_similar_length(indexed_terms, unknown_terms),
            F.col("term"),
            _apply_edit(1, "*"),
        )
        .groupBy("pattern")
        .agg(F.min(candidate).alias("best"))
    )
    deletion = _apply_edit(1, "")
    substitution = _apply_edit(1, "*")
    insertion = _apply_edit(0, "*")
    query_patterns = _generate_edit_patterns(
        _filter_by_similar_length(unknown_terms, indexed_terms),
        deletion,
        substitution,
        insertion,
    )
    matches = skew_join(query_patterns, index_patterns.hint("merge"), "pattern")
    best_matches = matches.groupBy("term").agg(F.min("best").alias("best"))
    return unknown_terms.join(best_matches, "term", "left").select(
        F.col("term").alias("token"),
        "searches",
        F.col("best.term").alias("suggestion"),
        F.col("best.docs").alias("suggestion_docs"),
    )


def _apply_edit(num_chars: int, replacement: str) -> Column:
    """Replace ``num_chars`` characters of ``term`` from position ``at``; null if too few remain."""
    in_bounds = F.col("at") + num_chars <= F.length("term") + 1
    return F.when(in_bounds, F.overlay("term", F.lit(replacement), "at", num_chars))


def _generate_edit_patterns(terms: DataFrame, *edits: Column) -> DataFrame:
    """Return one row per term, position (including one past the end) and applicable edit."""
    term_positions = terms.withColumn(
        "at", F.explode(F.sequence(F.lit(1), F.length("term") + 1))
    )
    return term_positions.withColumn("pattern", F.explode(F.array(*edits))).dropna(
        subset=["pattern"]
    )


def _filter_by_similar_length(terms: DataFrame, other_terms: DataFrame) -> DataFrame:
    """Keep the terms whose length is within 1 of some term in ``other_terms``.

    This avoids generating patterns for long pasted strings that cannot match.
    """
    length = F.length("term")
    lengths = other_terms.select(
        F.explode(F.sequence(length - 1, length + 1)).alias("length")
    )
    return skew_join(
        terms.withColumn("length", length), lengths.distinct(), "length", "left_semi"
    )
