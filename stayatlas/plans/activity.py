"""Jobs that analyse the activity time series logged by crawls."""

from pyspark.sql import DataFrame, SparkSession

from stayatlas.operators import activity
from stayatlas.sources.inputs import read_input


def activity_timeline(
    spark: SparkSession, data_dir: str, window_duration: str = "1 hour"
) -> DataFrame:
    """Count the pages fetched per time window and metric.

    Aggregates across all runs. Malformed metrics are kept as is, and empty windows produce no rows.
    """
    return activity.timeline(
        read_input(spark, data_dir, "activity_points"), window_duration
    )


def chunk_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size, duration and throughput of every chunk of every run.

    ``hotel_pages_so_far`` is a running total over the run's chunks in numeric order. Malformed
    metrics are excluded.
    """
    return activity.chunk_progress(read_input(spark, data_dir, "activity_points"))


def activity_stalls(
    spark: SparkSession, data_dir: str, gap_seconds: int = 300
) -> DataFrame:
    """Find the periods in which a running crawl fetched nothing.

    Returns one row per gap longer than ``gap_seconds`` between consecutive data points of a run,
    with the metrics before and after it.
    """
    return activity.find_stalls(
        read_input(spark, data_dir, "activity_points"), gap_seconds
    )


def reconcile_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each run's activity log with its stored docs to detect dry runs and data loss.

    Each logged hotel page should produce one doc; ``unexplained`` is the difference. ``verdict``
    is 'nothing_stored', 'balanced' or 'differs'.
    """
    points = read_input(spark, data_dir, "activity_points")
    return activity.reconcile_page_counts(
        points, read_input(spark, data_dir, "hotel_docs")
    )
