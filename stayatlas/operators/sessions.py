"""Groups events into sessions separated by an inactivity gap.

A *span* summarises a run of one key's events: the ``first`` and ``last`` event (structs whose
first field is the timestamp ``at``) and the number of ``events``. Spans that start in the same
gap-sized time bucket always belong to the same session. Merging them before the shuffle leaves
at most one row per key and bucket, so even a bot's row count is bounded by the time range rather
than by its traffic.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayatlas.functions.numbers import seconds_between, time_bucket

_SLOTS_PER_BLOCK = 1024


def events_to_spans(events: DataFrame, key: str, event: Column) -> DataFrame:
    """Convert each event to a single-event span."""
    return events.select(
        key, event.alias("first"), event.alias("last"), F.lit(1).alias("events")
    )


def sessionize(
    events: DataFrame, key: str, event: Column, gap_seconds: int
) -> DataFrame:
    """Return one span per session: a run of a key's events with no gap over ``gap_seconds``.

    Sessions are first computed within time blocks. Only those at a block boundary, at most two
    per block, are then shuffled to a single task per key to be merged across blocks.
    """
    spans = events_to_spans(events, key, event)
    first_bucket, last_bucket = (
        time_bucket(time_col, gap_seconds) for time_col in ("first.at", "last.at")
    )
    block = time_bucket("first.at", gap_seconds * _SLOTS_PER_BLOCK)
    block_sessions = _merge_adjacent_spans(
        _aggregate_spans(spans, key, first_bucket), key, gap_seconds, block
    )
    is_interior = (F.pmod(first_bucket, _SLOTS_PER_BLOCK) > 0) & (
        F.pmod(last_bucket + 1, _SLOTS_PER_BLOCK) > 0
    )
    return _merge_adjacent_spans(
        block_sessions, key, gap_seconds, F.when(is_interior, block)
    )


def merge_spans(spans: DataFrame, key: str, gap_seconds: int) -> DataFrame:
    """Merge each key's spans that overlap or are at most ``gap_seconds`` apart."""
    by_bucket = _aggregate_spans(spans, key, time_bucket("first.at", gap_seconds))
    return _merge_adjacent_spans(by_bucket, key, gap_seconds, F.lit(0))


def _merge_adjacent_spans(
    spans: DataFrame, key: str, gap_seconds: int, subpartition: Column
) -> DataFrame:
    window = Window.partitionBy(key, "lane").orderBy("first.at")
    previous_end = F.max("last.at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = (seconds_between(previous_end, "first.at") > gap_seconds).alias(
        "opens"
    )
    flagged = spans.withColumn("lane", subpartition).select("*", is_new_session)
    numbered = flagged.withColumn("session", F.count_if("opens").over(window))
    return _aggregate_spans(numbered, key, "lane", "session")


def _aggregate_spans(
    spans: DataFrame, key: str, *group_cols: Column | str
) -> DataFrame:
    merged = spans.groupBy(key, *group_cols).agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("events").alias("events"),
    )
    return merged.select(key, "first", "last", "events")
