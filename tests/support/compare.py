"""Helpers for comparing results as multisets of rows, ignoring row order."""

import math
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    assert (
        actual.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_same_rows(actual, expected.to_pylist())


def assert_same_rows(actual: DataFrame, expected: list[dict]) -> None:
    """Assert that the rows match, ignoring row order.

    Only the columns of ``actual`` are compared, and every expected row must contain them.
    """

    def project_and_sort(rows: list[dict]) -> list[list]:
        values = [[row[name] for name in columns] for row in rows]
        return sorted(values, key=_sort_key)

    columns = actual.columns
    actual_rows = project_and_sort(collect_rows(actual))
    expected_rows = project_and_sort(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{columns}\ngot    {actual_row}\nwanted {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _sort_key(row: list) -> tuple:
    non_float_keys = [
        str(value.timestamp() if isinstance(value, datetime) else repr(value))
        for value in row
        if not isinstance(value, float)
    ]
    return non_float_keys, [
        str(round(value, 4) + 0.0) if isinstance(value, float) else "" for value in row
    ]


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-10, abs_tol=1e-8)
    return one == other and isinstance(one, float) == isinstance(other, float)
