"""Read input tables with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from stayatlas.schemas import INPUT_SCHEMAS
from stayatlas.sources import files
from stayatlas.sources.table import Workspace

_SCAN_BYTES_PER_TASK = 128 << 20
_MIN_BYTES_PER_TASK = 96 << 10


def read_input(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, falling back to the workspace table ``name``.

    Set ``spread`` to increase parallelism before parsing or tokenising; see `repartition_if_small`.
    """
    schema = INPUT_SCHEMAS[name]
    path = f"{data_dir}/{name}.parquet"
    if files.exists(spark, path):
        df = spark.read.schema(schema).parquet(path)
    else:
        df = Workspace(spark, data_dir).table(name).read().select(schema.names)
    return repartition_if_small(df) if spread else df


def find_input_folder(spark: SparkSession, data_dir: str, name: str) -> str | None:
    """Return the input table's path if it is a directory containing Parquet files, else None."""
    path = f"{data_dir}/{name}.parquet"
    has_files = (
        files.is_folder(spark, path) and read_input(spark, data_dir, name).inputFiles()
    )
    return path if has_files else None


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a table only if it is too small for its scan to use every core."""
    spark, paths = df.sparkSession, df.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    if len(paths) >= cores:
        return df
    total_bytes = sum(files.size(spark, path) for path in paths)
    num_partitions = min(cores, total_bytes // _MIN_BYTES_PER_TASK)
    if num_partitions < 2 or total_bytes >= cores * _SCAN_BYTES_PER_TASK:
        return df
    return df.repartition(num_partitions, df.columns[0])
