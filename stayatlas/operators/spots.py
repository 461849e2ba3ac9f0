"""Exact radius queries that avoid enumerating every pair of points in dense areas.

A *spot* is a distinct ``position`` with a ``spot_id``; any number of hotels may share one. Spots
are grouped into *blocks* of bounded size along a Z-order curve, so blocks cover less space in
denser areas. Bounding boxes resolve most block pairs as entirely outside or inside the radius.
Only boundary pairs need pairwise distances, which numpy computes and reduces to per-spot results.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayatlas.functions.geo import AXES, length
from stayatlas.operators.joins import fan_out_join
from stayatlas.operators.ordered import OrderedGroups
from stayatlas.operators.proximity import (
    CELL_COLUMNS,
    TIE_TOLERANCE,
    assign_grid_cell,
    explode_nearby_cells,
)
from stayatlas.sources.scratch import materialize

BLOCK_SIZE = 256
_BLOCKS_PER_STRIPE = 64
_RADII_PER_CELL = 4
_CURVE_STEPS = 1 << 16

# A block's spot ids in ascending order, and one row of x, y, z and measures per spot.
Block = tuple[np.ndarray, np.ndarray]


class SpatialBlocks:
    """Spatial index for a fixed radius. Only spots with equal ``within`` columns are compared."""

    def __init__(
        self,
        spots: DataFrame,
        radius_km: float,
        measures: Sequence[str] = (),
        within: Sequence[str] = (),
        block_size: int = BLOCK_SIZE,
    ):
        self._reach = radius_km * 1000
        self._measures = measures
        self._keys = [*within, *CELL_COLUMNS]
        self._side = self._reach * _RADII_PER_CELL
        indexed_spots = assign_grid_cell(spots, self._side).withColumn(
            "curve", _z_order_index(self._side)
        )
        member = F.struct(
            "spot_id", "position.*", *(F.col(m).cast("double") for m in measures)
        )
        self._blocks = materialize(
            OrderedGroups.of(indexed_spots, self._keys, ["curve", "spot_id"])
            .in_blocks(block_size)
            .groupBy(*self._keys, "block")
            .agg(
                F.min("spot_id").alias("block_id"),
                _bounding_box_corner(F.min).alias("low"),
                _bounding_box_corner(F.max).alias("high"),
                F.sort_array(F.collect_list(member)).alias("members"),
                *(F.sum(name).cast("double").alias(name) for name in measures),
            )
        )

    def sums(self) -> DataFrame:
        """Sum each measure over the spots within the radius of each spot, including itself.

        ``nearest`` holds the nearest neighbour's ``km`` (to six decimal places) and ``spot_id``.
        """
        pairs, measures = self._pairs(), self._measures
        # If a block has several spots, its diagonal bounds their nearest-neighbour distances.
        diagonal = F.col("size")
        use_block_totals = (
            F.col("whole") & (diagonal > 0) & (F.col("gap") > diagonal + TIE_TOLERANCE)
        )
        block_totals = (
            pairs.where(use_block_totals)
            .groupBy(F.col("home_id").alias("block_id"))
            .agg(*(F.sum(name).alias(name) for name in measures))
            .join(self._blocks.select("block_id", "members.spot_id"), "block_id")
            .select(F.explode("spot_id").alias("spot_id"), *measures)
        )
        column_types = {"spot_id": "long", "km": "double", "other": "long"}
        column_types |= dict.fromkeys(measures, "double")
        pairwise_results = self._measure(
            pairs.where(~use_block_totals), _sum_and_nearest, column_types
        )
        neighbour = F.when(
            F.col("km") < float("inf"), F.struct("km", F.col("other").alias("spot_id"))
        )
        return (
            pairwise_results.unionByName(block_totals, allowMissingColumns=True)
            .groupBy("spot_id")
            .agg(
                F.min(neighbour).alias("nearest"),
                *(F.sum(name).alias(name) for name in measures),
            )
        )

    def links(self) -> DataFrame:
        """Return a sparse edge list with the same connected components as the full radius graph.

        There are only a few edges per spot, regardless of how many neighbours it has.
        """
        pairs = self._pairs().where("home_id <= other_id")
        # One edge suffices for blocks entirely within the radius: each block's self-pair connects it.
        use_single_edge = F.expr("whole AND home_id < other_id")
        column_types = {"source": "long", "target": "long"}
        pairwise_edges = self._measure(
            pairs.where(~use_single_edge), _spanning_edges, column_types
        )
        return pairwise_edges.union(
            pairs.where(use_single_edge).select("home_id", "other_id")
        )

    def _pairs(self) -> DataFrame:
        """Return the block pairs whose bounding-box distance, ``gap``, is within the radius.

        ``whole`` marks pairs whose combined bounding box puts all their spots within the radius.
        """
        other_blocks = self._blocks.drop("members").withColumnRenamed(
            "block_id", "other_id"
        )
        home_blocks = self._blocks.selectExpr(
            *self._keys, "block_id AS home_id", "low AS home_low", "high AS home_high"
        )
        nearby_cells = explode_nearby_cells(
            home_blocks,
            "home_low",
            "home_high",
            self._reach + TIE_TOLERANCE,
            self._side,
        )

        def euclidean_norm(axis_template: str) -> Column:
            return length(*(F.expr(axis_template.format(axis)) for axis in AXES))

        span = euclidean_norm(
            "greatest(high.{0}, home_high.{0}) - least(low.{0}, home_low.{0})"
        )
        gap = euclidean_norm(
            "greatest(low.{0} - home_high.{0}, home_low.{0} - high.{0}, 0)"
        )
        return (
            fan_out_join(
                nearby_cells,
                other_blocks,
                self._keys,
                F.floor(F.col("block") / _BLOCKS_PER_STRIPE),
            )
            .select(
                "home_id",
                "other_id",
                *self._measures,
                gap.alias("gap"),
                euclidean_norm("home_high.{0} - home_low.{0}").alias("size"),
                (span <= self._reach).alias("whole"),
            )
            .where(F.col("gap") <= self._reach)
        )

    def _measure(
        self, pairs: DataFrame, kernel: Callable, column_types: dict[str, str]
    ) -> DataFrame:
        """Apply ``kernel``, which returns one array per column, to the members of each pair."""
        for side in ("home", "other"):
            members = self._blocks.select("block_id", "members").toDF(
                f"{side}_id", side
            )
            pairs = pairs.join(members.hint("shuffle_hash"), f"{side}_id")
        compare = partial(kernel, reach=self._reach)

        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                results = map(
                    compare,
                    _unpack_blocks(batch["home"]),
                    _unpack_blocks(batch["other"]),
                )
                yield pa.record_batch(
                    dict(zip(column_types, map(np.concatenate, zip(*results))))
                )

        schema = ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())
        return pairs.select("home", "other").mapInArrow(process_batches, schema)


def _bounding_box_corner(agg_func: Callable[[str], Column]) -> Column:
    return F.struct(*(agg_func(f"position.{axis}").alias(axis) for axis in AXES))


def _z_order_index(cell_size: float) -> Column:
    """Return the Z-order index (Morton code) of a position within its grid cell."""
    z_index = F.lit(0)
    for shift, axis in enumerate(AXES):
        quantized = F.floor(
            F.pmod(F.col(f"position.{axis}"), cell_size) / cell_size * _CURVE_STEPS
        )
        # Parsing binary digits as octal leaves two zero bits between them for interleaving the axes.
        z_index += F.shiftleft(F.conv(F.bin(quantized), 8, 10).cast("long"), shift)
    return z_index


def _unpack_blocks(blocks: pa.ListArray) -> Iterator[Block]:
    ids, *values = (field.to_numpy() for field in blocks.flatten().flatten())
    offsets = np.cumsum(blocks.value_lengths().to_numpy())[:-1]
    return zip(np.split(ids, offsets), np.split(np.column_stack(values), offsets))


def _squared_distances(left_points: np.ndarray, right_points: np.ndarray) -> np.ndarray:
    total = np.zeros((len(left_points), len(right_points)))
    deltas = np.empty_like(total)
    for axis in range(3):
        np.subtract(
            left_points[:, axis, None], right_points[:, axis].copy(), out=deltas
        )
        total += np.square(deltas, out=deltas)
    return total


def _sum_and_nearest(home: Block, other: Block, reach: float) -> tuple[np.ndarray, ...]:
    (home_ids, home_values), (other_ids, other_values) = home, other
    squared_distances = _squared_distances(home_values, other_values)
    sums = (squared_distances <= reach**2) @ other_values[:, 3:]
    if home_ids[0] == other_ids[0]:
        np.fill_diagonal(squared_distances, np.inf)
    nearest_m = np.sqrt(squared_distances.min(axis=1))
    nearest_mm = np.where(nearest_m <= reach, np.floor(nearest_m * 1000 + 0.5), np.inf)
    is_nearest = squared_distances < np.square((nearest_mm[:, None] + 0.5) / 1000)
    return home_ids, nearest_mm / 1e6, other_ids[is_nearest.argmax(axis=1)], *sums.T


def _spanning_edges(
    home: Block, other: Block, reach: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return edges between the cliques of two blocks, plus intra-clique edges for a self-pair."""
    (home_ids, home_values), (other_ids, other_values) = home, other
    home_cliques, home_representatives = _assign_cliques(home, reach)
    other_cliques, other_representatives = _assign_cliques(other, reach)
    adjacency = _squared_distances(home_values, other_values) <= reach**2
    home_membership = np.eye(len(home_representatives))[home_cliques]
    rows, columns = np.nonzero(
        home_membership.T
        @ adjacency
        @ np.eye(len(other_representatives))[other_cliques]
    )
    sources = home_representatives[rows]
    targets = other_representatives[columns]
    if home_ids[0] != other_ids[0]:
        return sources, targets
    return np.append(sources, home_ids), np.append(
        targets, home_representatives[home_cliques]
    )


def _assign_cliques(block: Block, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Return each spot's clique index and one representative spot id per clique.

    A clique is a grid cube small enough that all its spots are within the radius of each other.
    """
    ids, values = block
    cubes = ((values[:, :3] - values[:, :3].min(axis=0)) // (reach / 2)).astype(int)
    cube_ids = np.ravel_multi_index(cubes.T, cubes.max(axis=0) + 1)
    _, first_indices, clique_indices = np.unique(
        cube_ids, return_index=True, return_inverse=True
    )
    return clique_indices, ids[first_indices]
