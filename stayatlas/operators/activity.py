"""Crawl time-series analysis: throughput, stall detection and reconciliation with the store."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayatlas.functions.numbers import seconds_between, sum_if, time_bucket
from stayatlas.functions.record import page_status
from stayatlas.schemas import CITIES, COUNTRIES, FETCH_FAILED, HOTELS, WORLD

_CHUNK_METRIC = rf"\A({COUNTRIES}|{CITIES}|{HOTELS})_chunk([0-9]{{1,9}})\z"


def _metric_part(group: int) -> Column:
    return F.nullif(F.regexp_extract("metric", _CHUNK_METRIC, group), F.lit(""))


def metric_stage() -> Column:
    """The stage that a metric such as 'CITIES_chunk2' or 'WORLD' names; null if it is malformed."""
    return F.when(F.col("metric") == WORLD, WORLD).otherwise(_metric_part(1))


def metric_chunk() -> Column:
    return _metric_part(2).cast("int")


def _deduplicate_points(points: DataFrame) -> DataFrame:
    return points.select("point_id", "run_id", "ts", "metric", "value").distinct()


def timeline(points: DataFrame, duration: str = "1 hour") -> DataFrame:
    """Sum ``pages`` per metric over UTC-aligned tumbling windows, omitting empty windows."""
    start = F.window("ts", duration)["start"].alias("window_start")
    return (
        _deduplicate_points(points)
        .groupBy(start, "metric")
        .agg(F.sum("value").alias("pages"))
    )


def sliding_rates(points: DataFrame) -> DataFrame:
    """Sum points per run and stage over 10-minute windows that slide every 5 minutes.

    The input must already be deduplicated.
    """
    stage = F.coalesce(metric_stage(), F.lit("UNKNOWN")).alias("stage")
    return (
        points.groupBy(F.window("ts", "10 minutes", "5 minutes"), "run_id", stage)
        .agg(F.sum("value").alias("pages"), F.count("*").alias("points"))
        .select(
            F.col("window.start").alias("window_start"),
            "run_id",
            "stage",
            "pages",
            "points",
        )
    )


def _chunk_metrics(points: DataFrame) -> DataFrame:
    """Aggregate by run and valid chunk metric. Metric names are parsed after aggregation."""
    totals = (
        _deduplicate_points(points)
        .groupBy("run_id", "metric")
        .agg(
            F.sum("value").alias("pages"),
            F.min("ts").alias("first"),
            F.max("ts").alias("last"),
        )
    )
    parsed = totals.withColumns({"stage": metric_stage(), "chunk": metric_chunk()})
    return parsed.where(F.col("chunk").isNotNull())


def chunk_progress(points: DataFrame) -> DataFrame:
    """Compute page counts, start and end times, and throughput per run and chunk."""
    names = {COUNTRIES: "country_pages", CITIES: "city_pages", HOTELS: "hotel_pages"}
    sums = (
        sum_if(F.col("stage") == stage, "pages").alias(name)
        for stage, name in names.items()
    )
    minutes = seconds_between(F.min("first"), F.max("last")) / 60
    chunks = (
        _chunk_metrics(points)
        .groupBy("run_id", "chunk")
        .agg(
            *sums,
            F.min("first").alias("started_at"),
            F.max("last").alias("ended_at"),
            F.try_divide(F.sum("pages"), minutes).alias("pages_per_minute"),
        )
    )
    cumulative_window = Window.partitionBy("run_id").orderBy("chunk")
    return chunks.withColumn(
        "hotel_pages_so_far", F.sum("hotel_pages").over(cumulative_window)
    )


def find_stalls(points: DataFrame, max_gap_seconds: int = 300) -> DataFrame:
    """Find gaps longer than ``max_gap_seconds`` between consecutive points of a run.

    Such a gap cannot fit inside a time bucket of that length, so only the first and last point of
    each bucket are needed. The window function therefore processes a few hundred rows per run
    per day, regardless of how many pages were fetched.
    """
    point = F.struct("ts", "point_id", "metric")
    buckets = points.groupBy(
        "run_id", time_bucket("ts", max_gap_seconds).alias("slot")
    ).agg(F.min(point).alias("first"), F.max(point).alias("last"))
    previous_point = F.lag("last").over(Window.partitionBy("run_id").orderBy("slot"))
    gaps = buckets.withColumn("earlier", previous_point).select(
        "run_id",
        F.col("earlier.ts").alias("stalled_at"),
        F.col("first.ts").alias("resumed_at"),
        seconds_between("earlier.ts", "first.ts").alias("seconds"),
        F.col("earlier.metric").alias("metric_before"),
        F.col("first.metric").alias("metric_after"),
    )
    return gaps.where(F.col("seconds") > max_gap_seconds)


def reconcile_page_counts(points: DataFrame, docs: DataFrame) -> DataFrame:
    """Reconcile each run's logged hotel page count with its stored document count."""
    logged = (
        _chunk_metrics(points)
        .where(F.col("stage") == HOTELS)
        .groupBy("run_id")
        .agg(
            F.sum("pages").alias("logged"),
            F.count_distinct("chunk").alias("chunks_logged"),
        )
    )
    stored = docs.groupBy("run_id").agg(
        F.count("*").alias("stored"),
        F.count_if(page_status() == FETCH_FAILED).alias("unfetched"),
    )
    runs = points.select("run_id").distinct().join(logged, "run_id", "left")
    # A failed request writes a placeholder to the store but logs no point.
    discrepancy = F.col("logged") - (F.col("stored") - F.col("unfetched"))
    verdict = (
        F.when(F.col("stored") == 0, "nothing_stored")
        .when(discrepancy == 0, "balanced")
        .otherwise("differs")
    )
    joined = runs.join(stored, "run_id", "full").fillna(0)
    return joined.withColumns({"unexplained": discrepancy, "verdict": verdict})
