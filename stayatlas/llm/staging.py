"""Staging and Arrow batching helpers that limit disk usage and worker memory in corpus jobs."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stayatlas.operators.batches import limit_arrow_batch_size
from stayatlas.sources.scratch import new_scratch_path

_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Rows can be several megabytes, so the writer must start checking the page size from the first row.
_PARQUET_OPTIONS = {"compression": "zstd", "parquet.page.size.row.check.min": "1"}

Batches = Iterator[pa.RecordBatch]


def write_table(df: DataFrame, output_dir: str, *partition_by: str) -> None:
    """Write ``df`` to a new Parquet directory, and have Spark clean up the query's shuffle files."""
    conf = df.sparkSession.conf
    previous_setting = conf.get(_CLEANUP_SETTING)
    conf.set(_CLEANUP_SETTING, True)
    try:
        df.write.options(**_PARQUET_OPTIONS).partitionBy(*partition_by).parquet(
            output_dir
        )
    finally:
        conf.set(_CLEANUP_SETTING, previous_setting)


def stage(df: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize ``df`` in the cluster's checkpoint directory, so it survives executor loss."""
    spark = df.sparkSession
    staging_dir = new_scratch_path(spark, "staged")
    write_table(df, staging_dir, *partition_by)
    return spark.read.schema(df.schema).parquet(staging_dir)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``mapInArrow`` with batches that exceed `batches.BATCH_BYTES` by at most one row."""
    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema)


def with_mapped_column(
    df: DataFrame,
    col_name: str,
    return_type: str,
    func: Callable,
    *input_cols: Column | str
) -> DataFrame:
    """Add a column computed by ``func`` as an iterator Arrow UDF over size-limited batches."""
    limit_arrow_batch_size(df.sparkSession)
    udf = F.arrow_udf(func, return_type)
    # Catalyst would inline a deterministic UDF into each filter and projection that uses it.
    return df.withColumn(col_name, udf.asNondeterministic()(*input_cols))
