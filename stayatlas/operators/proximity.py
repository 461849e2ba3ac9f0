"""Spatial joins between a small or sparse set of probes and any number of targets."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayatlas.functions.geo import AXES, distance_km
from stayatlas.functions.numbers import round_to_six_places
from stayatlas.operators.groups import top_k
from stayatlas.operators.joins import skew_join
from stayatlas.sources.scratch import materialize

CELL_COLUMNS = [f"cell_{axis}" for axis in AXES]
# In metres. Distances are rounded to millimetres for comparison, so values this close may tie.
TIE_TOLERANCE = 0.002
# Region side length in metres. The Earth's surface intersects about 12,000 cells of this size.
_REGION_SIDE = 250_000


def assign_grid_cell(df: DataFrame, cell_size: float) -> DataFrame:
    """Add `CELL_COLUMNS`, identifying the 3D grid cell that contains each row's ``position``."""
    return df.withColumns(
        {
            f"cell_{axis}": F.floor(F.col(f"position.{axis}") / cell_size)
            for axis in AXES
        }
    )


def explode_nearby_cells(
    df: DataFrame, low: str, high: str, reach: float, cell_size: float
) -> DataFrame:
    """Emit one row per grid cell in the ``low`` to ``high`` bounding box, padded by ``reach``."""
    for axis in AXES:
        first = (F.col(low)[axis] - reach) / cell_size
        last = (F.col(high)[axis] + reach) / cell_size
        df = df.withColumn(
            f"cell_{axis}", F.explode(F.sequence(F.floor(first), F.floor(last)))
        )
    return df


def join_within_radius(
    probes: DataFrame, targets: DataFrame, radius_km: float
) -> DataFrame:
    """Join each probe ``origin`` to every target ``position`` in the radius, adding distance_km."""
    radius_m = radius_km * 1000 + TIE_TOLERANCE
    probe_cells = explode_nearby_cells(
        probes, "origin", "origin", radius_m, 2 * radius_m
    )
    pairs = skew_join(
        assign_grid_cell(targets, 2 * radius_m), probe_cells, CELL_COLUMNS
    ).drop(*CELL_COLUMNS)
    with_distance = pairs.withColumn("distance_km", distance_km("origin", "position"))
    return with_distance.where(F.col("distance_km") <= radius_km)


def nearest(
    probes: DataFrame, targets: DataFrame, probe_id: str, target_id: str, k: int
) -> DataFrame:
    """Return the ``k`` nearest targets to each probe's ``origin``, with no distance limit.

    Targets must lie on the Earth's surface, which bounds the number of regions. Per-region counts
    and bounding boxes prune the search, so each probe is joined only with the few regions that
    can contain its nearest neighbours.
    """
    targets = materialize(
        assign_grid_cell(targets, _REGION_SIDE).withColumn(
            "region", F.xxhash64(*CELL_COLUMNS)
        )
    )
    bounds = [agg_fn(f"position.{axis}") for agg_fn in (F.min, F.max) for axis in AXES]
    summary = targets.groupBy("region").agg(F.count("*"), *bounds).toArrow()
    regions, counts, *corners = (column.to_numpy() for column in summary.columns)
    low = np.column_stack(corners[:3])
    high = np.column_stack(corners[3:])

    def find_candidate_regions(origin: np.ndarray) -> np.ndarray:
        min_distances = np.linalg.norm(origin - np.clip(origin, low, high), axis=1)
        max_distances = np.linalg.norm(np.maximum(origin - low, high - origin), axis=1)
        sort_order = np.argsort(max_distances)
        upper_bounds = max_distances[sort_order][np.cumsum(counts[sort_order]) >= k]
        return regions[
            min_distances <= upper_bounds.min(initial=np.inf) + TIE_TOLERANCE
        ]

    @F.arrow_udf("array<long>")
    def candidate_regions_udf(origins: pa.Array) -> pa.Array:
        points = np.column_stack([axis.to_numpy() for axis in origins.flatten()])
        return pa.array(
            [find_candidate_regions(point) for point in points], pa.list_(pa.int64())
        )

    probe_regions = probes.withColumn(
        "region", F.explode_outer(candidate_regions_udf("origin"))
    )
    pairs = skew_join(targets, probe_regions, "region").select(
        probe_id,
        target_id,
        round_to_six_places(distance_km("origin", "position")).alias("distance_km"),
    )
    ranked = top_k(pairs, [probe_id], ["distance_km"], target_id, k)
    return ranked.select(probe_id, "rank", target_id, "distance_km")
