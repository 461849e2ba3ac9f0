"""Per-key reductions that shrink groups of any size map-side, before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    *aggregates: Column,
) -> DataFrame:
    """Return the last row per key by ``order``, plus any additional per-key aggregates.

    Select only the columns you need first: they are shuffled as one struct and cannot be pruned.
    """
    return _pick_row_per_key(F.max_by, df, keys, order, aggregates)


def earliest(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key by ``order``, with nulls sorting first."""
    return _pick_row_per_key(F.min_by, df, keys, order, ())


def _pick_row_per_key(agg_func, df, keys, order, aggregates) -> DataFrame:
    payload = F.struct(*(name for name in df.columns if name not in keys))
    aggregated = df.groupBy(*keys).agg(
        agg_func(payload, F.struct(*order)).alias("_row"), *aggregates
    )
    columns = [name if name in keys else f"_row.{name}" for name in df.columns]
    return aggregated.select(*columns, *aggregated.columns[len(keys) + 1 :])


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    tiebreaker: str,
    k: int | Column,
    num_salts: int = 256,
) -> DataFrame:
    """Return the top ``k`` rows per key by ``order``, then ``tiebreaker``, with a ``rank`` column.

    No task sorts a whole group. Spark pushes a small constant ``k`` into each map task before
    the shuffle. A large or per-key ``k`` is first applied within salted partitions.
    """

    def rank_and_limit(
        candidates: DataFrame, *partition_keys: Column | str
    ) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*partition_keys).orderBy(*order, tiebreaker)
        )
        return candidates.withColumn("rank", rank).where(F.col("rank") <= k)

    pushdown_limit = df.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if num_salts > 1 and (isinstance(k, Column) or k > int(pushdown_limit)):
        df = rank_and_limit(df, *keys, salt(tiebreaker, num_salts))
    return rank_and_limit(df, *keys)


def salt(column: Column | str, num_salts: Column | int) -> Column:
    """Return a hash-based salt in ``[0, num_salts)`` that is deterministic across task retries."""
    return F.pmod(F.xxhash64(column), F.lit(num_salts))


def with_computed_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Catalyst inlines a regular column's expression into every filter and field access that uses it.
    It does not inline through generators, so the values are wrapped in a single-row generator.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline_outer(F.array(values)))
