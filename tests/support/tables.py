"""Builds and reads small input tables."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from stayatlas.schemas import INPUT_SCHEMAS
from stayatlas.site_profile import SITE_PREFIX


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after a fixed base time, ten minutes before midnight UTC."""
    return datetime(2024, 4, 5, 23, 50, tzinfo=UTC) + timedelta(seconds=seconds)


def doc(doc_id: int, **fields) -> dict:
    return {
        "doc_id": doc_id,
        "run_id": 1,
        "stored_at": at(0),
        "url": f"u{doc_id}",
        **fields,
    }


def make_fetch(
    fetch_id: int, stage: str, path: str, html: str | None, seconds=0.0, **fields
) -> dict:
    return {
        "fetch_id": fetch_id,
        "stage": stage,
        "url": SITE_PREFIX + path,
        "fetched_at": at(seconds),
        "html": html,
        "status": None if html is None else 200,
        **fields,
    }


def _to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(INPUT_SCHEMAS[table_name]))


def make_input_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        _to_arrow_table(table_name, rows), INPUT_SCHEMAS[table_name]
    )


def write_tables(data_dir: Path, **rows_by_table: list[dict]) -> str:
    """Write every input table as Parquet; tables that are not provided are written empty."""
    data_dir.mkdir(exist_ok=True)
    for table_name in INPUT_SCHEMAS:
        pq.write_table(
            _to_arrow_table(table_name, rows_by_table.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def read_rows(data_dir: Path | str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
