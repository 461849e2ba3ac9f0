"""JSON validation and serialization helpers for hotel records."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayatlas.functions import strict_json
from stayatlas.operators.groups import with_computed_columns
from stayatlas.schemas import FIELD_TYPES, FIELDS, FLOAT, OK, STRING


def validate_lines(lines: DataFrame) -> DataFrame:
    """Validate each line's JSON ``body``, adding a ``verdict`` and the 19 record fields.

    The verdict is 'not_object', 'wrong_type' or 'ok'; the fields are null unless it is 'ok'.
    Supports streaming DataFrames.
    """
    parsed = with_computed_columns(lines, parsed=strict_json.parse("body", FIELDS))
    objects = with_computed_columns(
        parsed, members=strict_json.sole_object(F.col("parsed"))
    )
    raw = {name: strict_json.member(F.col("members"), name) for name in FIELDS}
    typed = with_computed_columns(
        objects, **{name: _parse_field(name, raw[name]) for name in FIELDS}
    )
    bad_type = reduce(or_, (raw[name].isNotNull() & F.isnull(name) for name in FIELDS))
    verdict = (
        F.when(F.isnull("members"), "not_object")
        .when(bad_type, "wrong_type")
        .otherwise(OK)
    )
    is_valid = F.col("verdict") == OK
    return typed.withColumn("verdict", verdict).select(
        *lines.columns,
        "verdict",
        *(F.when(is_valid, F.col(name)).alias(name) for name in FIELDS)
    )


def _parse_field(name: str, raw: Column) -> Column:
    if FIELD_TYPES[name] == STRING:
        return strict_json.as_string(raw)
    if FIELD_TYPES[name] == FLOAT:
        return strict_json.as_number(raw).cast("float")
    return strict_json.as_strings(raw)


def document_fields() -> list[Column | str]:
    """Return the 19 record fields, nulling out NaN and infinity, which JSON cannot represent."""
    return [
        (
            F.when(F.abs(name) < float("inf"), F.col(name)).alias(name)
            if dtype == FLOAT
            else name
        )
        for name, dtype in FIELD_TYPES.items()
    ]
