"""Join helpers that handle skewed keys."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayatlas.sources.scratch import materialize

MAX_BROADCAST_ROWS = 300_000
_MAX_LISTED_KEYS = 200


def skew_join(
    left: DataFrame, right: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames, splitting skewed keys on the left across multiple tasks.

    Adaptive query execution (AQE) splits skewed partitions only when both sides come directly from
    a shuffle that nothing downstream reuses. It silently skips the common case of a join next to
    an aggregation on the same key. Adding the key's hash as a join key forces dedicated shuffles.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    key_hash = F.xxhash64(*(_cast_to_common_type(left, right, key) for key in keys))
    left, right = (side.withColumn("_route", key_hash) for side in (left, right))
    return left.join(right, [*keys, "_route"], how).drop("_route")


def _cast_to_common_type(left: DataFrame, right: DataFrame, key: str) -> Column:
    """Cast a join key to the wider type, since equal values of different types hash differently."""
    if left.schema[key].dataType == right.schema[key].dataType:
        return F.col(key)
    return F.col(key).cast(
        left.select(key).union(right.select(key)).schema[key].dataType
    )


def fan_out_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], salt: Column
) -> DataFrame:
    """Perform a salted inner join for keys that have many rows on both sides.

    The input is too small for AQE to split, so each left row is first replicated for every
    ``salt`` value its key has on the right, then joined on both the key and the salt.
    """
    right = right.withColumn("_stripe", salt)
    key_salts = right.select(*keys, "_stripe").distinct()
    return skew_join(skew_join(left, key_salts, keys), right, key_salts.columns).drop(
        "_stripe"
    )


def with_join_hint(lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Count a narrow lookup table and hint a broadcast join if it is small, else sort-merge.

    Use this when the other side is exploded. Spark's size estimates ignore explode, so without a
    hint it may broadcast that side regardless of its actual size.
    """
    lookup = materialize(lookup)
    return F.broadcast(lookup) if lookup.count() <= max_rows else lookup.hint("merge")


def within_range_of(batch: DataFrame, column: str) -> Column:
    """Build a range predicate from the batch's min and max values so that scans can skip files."""
    min_value, max_value = batch.agg(F.min(column), F.max(column)).first()
    return F.col(column).between(F.lit(min_value), F.lit(max_value))


def look_up(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return rows of a large table whose ``key`` is in a materialized batch. Nulls never match.

    Small key sets are pushed down as an IN filter. Larger ones use a range filter and a semi join,
    which shuffles the table only if there are too many keys to broadcast.
    """
    keys = batch.select(key).dropna().distinct()
    if (collected_keys := collect_if_small(keys, _MAX_LISTED_KEYS)) is not None:
        return table.where(F.col(key).isin(collected_keys[key].to_pylist()))
    in_range = table.where(within_range_of(batch, key))
    return skew_join(in_range, with_join_hint(keys), key, "left_semi").select(
        table.columns
    )


def collect_if_small(df: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect all rows, or return None if they exceed ``max_rows``, fetching at most one extra."""
    head = df.limit(max_rows + 1).toArrow()
    return head if head.num_rows <= max_rows else None
