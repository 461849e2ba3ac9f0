"""Size limit for the Arrow batches that Spark sends to Python workers."""

from pyspark.sql import SparkSession

BATCH_BYTES = 4 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size, since a worker needs many times that size in memory.

    A batch can exceed `BATCH_BYTES` by at most one row. The previous setting is not restored
    because Spark reads it at execution time, not at planning time.
    """
    limit = spark._jvm.org.apache.spark.util.Utils.byteStringAsBytes(
        spark.conf.get(_BATCH_SETTING)
    )
    if not 0 < limit <= BATCH_BYTES:
        spark.conf.set(_BATCH_SETTING, BATCH_BYTES)
