"""A Spark session tuned for this library. Results do not depend on any of these settings."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Joins on hot keys rely on adaptive query execution (AQE) to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The planner underestimates compressed or exploded data, so the static broadcast threshold is
    # lower than the AQE threshold, which uses runtime sizes.
    "spark.sql.autoBroadcastJoinThreshold": "3m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "16m",
    # Unlike the default INT96, this type has min/max statistics, so time filters can skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Iterative and streaming jobs rerun the same few hundred stages, so cache their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, the launcher's setting is used."""
    builder = SparkSession.builder.appName("stayatlas").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
