"""Order-dependent computations per key that scale to skewed keys.

A plain window sends all of a key's rows to a single task. Here the rows are range-partitioned by
key and sort order into *slices* of roughly equal size, so a large group spans many partitions.
Each slice runs its own window, seeded with one carry row that aggregates the group's preceding
or following slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayatlas.sources.scratch import materialize


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the rows preceding or following the current row; null if there are none.

    ``combine`` must be able to merge its own partial results, as `F.sum`, `F.min` and `F.max` can.
    """

    combine: Callable[[str], Column]
    value: Column
    backwards: bool = False


def before(combine: Callable[[str], Column], value: Column) -> RunningAggregate:
    return RunningAggregate(combine, value)


def after(combine: Callable[[str], Column], value: Column) -> RunningAggregate:
    return RunningAggregate(combine, value, backwards=True)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``, which must be unique within a group."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "OrderedGroups":
        # Range boundaries are sampled, so checkpoint to give every consumer the same partitioning.
        partitioned = df.repartitionByRange(*keys, *order)
        return cls(
            materialize(partitioned.withColumn("_slice", F.spark_partition_id())),
            keys,
            order,
        )

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop("_slice")

    def previous(self, *columns: str) -> RunningAggregate:
        """Build a lag aggregate: a struct of the previous row's order columns and ``columns``."""
        return before(F.max, F.struct(*self.order, *columns))

    def where(self, condition: Column) -> "OrderedGroups":
        return replace(self, sliced=self.sliced.where(condition))

    def in_blocks(self, size: int) -> DataFrame:
        """Add a ``block`` id shared by up to ``size`` consecutive rows of a group."""
        row_number = F.row_number().over(
            Window.partitionBy(*self.keys, "_slice").orderBy(*self.order)
        )
        block = F.shiftleft(F.col("_slice").cast("long"), 32) + F.floor(
            (row_number - 1) / size
        )
        return self.sliced.withColumn("block", block).drop("_slice")

    def with_running(self, **aggregates: RunningAggregate) -> "OrderedGroups":
        """Add one column per running aggregate."""

        def apply_windows(
            df: DataFrame, partition_by: list[str], order: Sequence[str]
        ) -> DataFrame:
            columns = {}
            for name, agg in aggregates.items():
                direction = F.desc if agg.backwards else F.asc
                window = Window.partitionBy(*partition_by).orderBy(
                    "_real", *map(direction, order)
                )
                preceding = window.rowsBetween(Window.unboundedPreceding, -1)
                columns[name] = agg.combine(name).over(preceding)
            return df.withColumns(columns)

        values = self.sliced.withColumns(
            {name: agg.value for name, agg in aggregates.items()}
        )
        slice_totals = values.groupBy(*self.keys, "_slice").agg(
            *(agg.combine(name).alias(name) for name, agg in aggregates.items())
        )
        carry_rows = apply_windows(
            slice_totals.withColumn("_real", F.lit(False)), [*self.keys], ["_slice"]
        )
        carry_rows = carry_rows.where(
            " OR ".join(f"{name} IS NOT NULL" for name in aggregates)
        )
        seeded = values.withColumn("_real", F.lit(True)).unionByName(
            carry_rows, allowMissingColumns=True
        )
        windowed = apply_windows(seeded, [*self.keys, "_slice"], self.order)
        return replace(self, sliced=windowed.where("_real").drop("_real"))


def add_row_index(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add a consecutive, zero-based index per group as ``name``. Ties are ordered arbitrarily."""
    wrapped = df.select(*keys, *order, F.struct("*").alias("_row"))
    counted = OrderedGroups.of(wrapped, keys, order).with_running(
        _ahead=before(F.sum, F.lit(1))
    )
    return counted.rows.select("_row.*", F.coalesce("_ahead", F.lit(0)).alias(name))


def exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: Column | int = 1
) -> DataFrame:
    """Return the ``median`` and ``count`` of non-null values per key, weighted by ``weight``.

    Avoids the built-in exact median, which holds all of a key's distinct values in one task's
    memory.
    """
    non_null = df.where(F.col(value_col).isNotNull())
    histogram = non_null.groupBy(*keys, value_col).agg(
        F.sum(F.lit(weight)).alias("count")
    )
    frequency = F.col("count")
    cumulative = OrderedGroups.of(histogram, keys, [value_col]).with_running(
        below=before(F.sum, frequency), above=after(F.sum, frequency)
    )
    below, above = (F.coalesce(name, F.lit(0)) for name in ("below", "above"))
    median_rows = cumulative.rows.where(F.abs(above - below) <= frequency)
    return median_rows.groupBy(*keys).agg(
        F.avg(value_col).alias("median"),
        F.max(below + frequency + above).alias("count"),
    )
