"""Statistics over the searches returned by `stayatlas.operators.requests.searches_in`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayatlas.functions.numbers import utc_day
from stayatlas.functions.text import distinct_tokens
from stayatlas.operators.sessions import sessionize
from stayatlas.sources.scratch import materialize

# 2^16 HyperLogLog registers give a standard error of 0.4% at 64 KiB per sketch.
_SKETCH_BITS = 16


def search_event() -> Column:
    """Build the session event struct for a search, which sorts by time and then by request id."""
    return F.struct(F.col("requested_at").alias("at"), "request_id", "search_text")


def debounce_searches(searches: DataFrame, gap_seconds: int = 3) -> DataFrame:
    """Collapse each burst of keystrokes into one row with the visitor's final search text."""
    # Searches with a null visitor_id are keyed by request_id, so each forms its own session.
    session_key = F.struct(
        "visitor_id", F.when(F.isnull("visitor_id"), F.col("request_id"))
    )
    sessions = sessionize(
        searches.withColumn("typist", session_key),
        "typist",
        search_event(),
        gap_seconds,
    )
    return sessions.select(
        "last.request_id",
        "typist.visitor_id",
        "last.search_text",
        F.col("first.at").alias("started_at"),
        F.col("last.at").alias("ended_at"),
        F.col("events").alias("keystrokes"),
    )


def estimate_daily_reach(searches: DataFrame) -> DataFrame:
    """Return the search count and approximate distinct visitor and text counts per UTC day.

    Visitors over the trailing week are estimated by merging seven daily HyperLogLog sketches.
    """

    def estimate_distinct(sketch: Column | str) -> Column:
        return F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0))

    daily_stats = searches.groupBy(utc_day("requested_at").alias("day")).agg(
        F.count("*").alias("searches"),
        F.hll_sketch_agg("visitor_id", _SKETCH_BITS).alias("visitor_sketch"),
        # Hash the text first, because sketches ignore empty strings.
        F.hll_sketch_agg(F.xxhash64("search_text"), _SKETCH_BITS).alias("text_sketch"),
    )
    weekly_windows = daily_stats.withColumn(
        "ago", F.explode(F.sequence(F.lit(0), F.lit(6)))
    )

    def get_last_day_value(value: Column) -> Column:
        return F.max(F.when(F.col("ago") == 0, value))

    return (
        weekly_windows.groupBy(F.date_add("day", "ago").alias("day"))
        .agg(
            get_last_day_value(F.col("searches")).alias("searches"),
            get_last_day_value(estimate_distinct("visitor_sketch")).alias("visitors"),
            get_last_day_value(estimate_distinct("text_sketch")).alias("texts"),
            estimate_distinct(F.hll_union_agg("visitor_sketch")).alias("week_visitors"),
        )
        .where(F.col("searches").isNotNull())
    )


def count_texts(searches: DataFrame) -> DataFrame:
    """Count the ``searches`` for each ``search_text``."""
    return searches.groupBy("search_text").agg(F.count("*").alias("searches"))


def count_searched_terms(text_counts: DataFrame) -> DataFrame:
    """Count the ``searches`` containing each ``term``, given the output of `count_texts`."""
    terms = text_counts.select(
        F.explode(distinct_tokens("search_text")).alias("term"), "searches"
    )
    return terms.groupBy("term").agg(F.sum("searches").alias("searches"))


def find_frequent_terms(searches: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the terms that appear in at least ``min_share`` of all searches.

    Counts are exact: after partial aggregation, the savings from a sketch would be negligible.
    """
    text_counts = materialize(count_texts(searches))
    total = text_counts.agg(F.sum("searches")).first()[0] or 0
    return count_searched_terms(text_counts).where(
        F.col("searches") / max(total, 1) >= min_share
    )
