"""Spatial analysis of hotels: neighbour statistics, density clustering and duplicate detection.

Hotels with the same position are first aggregated into a single point (a *spot*), so a default
coordinate shared by a large fraction of the store costs no more than any other.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayatlas.functions.geo import position
from stayatlas.functions.record import dollars, has_valid_coordinates, is_picture, known
from stayatlas.functions.text import tokens
from stayatlas.operators.globe import located_hotels
from stayatlas.operators.graph import connected_components
from stayatlas.operators.groups import top_k
from stayatlas.operators.joins import with_join_hint, skew_join
from stayatlas.operators.proximity import (
    CELL_COLUMNS,
    assign_grid_cell,
    join_within_radius,
)
from stayatlas.operators.records import get_current_hotels
from stayatlas.operators.spots import BLOCK_SIZE, SpatialBlocks
from stayatlas.sources.scratch import materialize

_DISTANCE_TOLERANCE_KM = 0.5e-6


def _aggregate_by_position(
    hotels: DataFrame, *aggregates: Column, within: Sequence[str] = ()
) -> DataFrame:
    """Count ``hotels`` per position, using the minimum doc_id as the ``spot_id``."""
    return hotels.groupBy(*within, "position").agg(
        F.min("doc_id").alias("spot_id"), F.count("*").alias("hotels"), *aggregates
    )


def neighbours(
    docs: DataFrame, radius_km: float = 1.0, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return each geolocated hotel's neighbour statistics: count, nearest, mean price and rate.

    Neighbours are the other hotels within ``radius_km``. Distances in kilometres are compared to
    six decimal places.
    """
    metrics = {
        "priced": F.col("dollars").isNotNull().cast("double"),
        "dollars": F.coalesce("dollars", F.lit(0)).cast("double"),
        "rated": F.col("rate").isNotNull().cast("double"),
        "rate": F.coalesce(F.col("rate").cast("double"), F.lit(0.0)),
    }
    hotels = materialize(
        located_hotels(docs, dollars(), known("rate")).select(
            "doc_id",
            "position",
            *(value.alias(f"own_{name}") for name, value in metrics.items()),
        )
    )
    spots = _aggregate_by_position(
        hotels, *(F.sum(f"own_{name}").alias(name) for name in metrics)
    )
    blocks = SpatialBlocks(
        spots, radius_km + _DISTANCE_TOLERANCE_KM, ["hotels", *metrics], (), block_size
    )
    first_two = top_k(
        hotels.select("position", "doc_id"), ["position"], [], "doc_id", 2
    )
    ids_by_position = first_two.groupBy("position").agg(
        F.min("doc_id").alias("spot_id"), F.max("doc_id").alias("second_id")
    )
    with_totals = skew_join(
        hotels, ids_by_position.join(blocks.sums(), "spot_id"), "position"
    )

    doc_id = F.col("doc_id")
    other_id = F.coalesce(F.nullif("spot_id", doc_id), F.nullif("second_id", doc_id))
    colocated = F.when(
        other_id.isNotNull(),
        F.struct(F.lit(0.0).alias("km"), other_id.alias("spot_id")),
    )
    closest = F.least(colocated, F.col("nearest"))
    neighbour_sums = {name: F.col(name) - F.col(f"own_{name}") for name in metrics}
    return with_totals.select(
        "doc_id",
        (F.col("hotels") - 1).cast("long").alias("neighbours"),
        closest["spot_id"].alias("nearest_doc_id"),
        closest["km"].alias("nearest_km"),
        F.try_divide(neighbour_sums["dollars"], neighbour_sums["priced"]).alias(
            "mean_dollars"
        ),
        F.try_divide(neighbour_sums["rate"], neighbour_sums["rated"]).alias(
            "mean_rate"
        ),
    )


def districts(
    docs: DataFrame,
    radius_km: float = 0.5,
    least_hotels: int = 5,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Cluster geolocated hotels with DBSCAN, returning each one's ``role`` and ``district_id``.

    A district's id is its minimum core doc_id. A hotel is 'core' if at least ``least_hotels``
    hotels, including itself, are within the radius. A non-core hotel within the radius of a core
    hotel is 'border' and takes the lowest such district id. All others are 'noise'.
    """
    hotels = materialize(located_hotels(docs).select("doc_id", "position"))
    spots = materialize(
        _flag_core_points(
            materialize(_aggregate_by_position(hotels)), radius_km, least_hotels
        )
    )
    core_edges = SpatialBlocks(
        spots.where("core"), radius_km, block_size=block_size
    ).links()
    cores = materialize(
        spots.where("core")
        .join(
            connected_components(core_edges), F.col("spot_id") == F.col("node"), "left"
        )
        .select("position", F.coalesce("component", "spot_id").alias("district_id"))
    )
    # Non-core spots have few neighbours by definition, so enumerating their pairs is cheap.
    non_core = spots.where("NOT core").select(F.col("position").alias("origin"))
    borders = (
        join_within_radius(non_core, cores, radius_km)
        .groupBy("origin")
        .agg(F.min("district_id"))
    )
    roles = cores.withColumn("role", F.lit("core")).union(
        borders.select("*", F.lit("border"))
    )
    return skew_join(hotels, roles, "position", "left").select(
        "doc_id", F.coalesce("role", F.lit("noise")).alias("role"), "district_id"
    )


def _flag_core_points(
    spots: DataFrame, radius_km: float, least_hotels: int
) -> DataFrame:
    """Add a ``core`` flag to each spot, computing distances only for spots in sparse grid cells.

    The cell diagonal equals the radius, so all hotels in a cell are neighbours and every spot in
    a cell with at least ``least_hotels`` hotels is core.
    """
    gridded = assign_grid_cell(
        spots, (radius_km - _DISTANCE_TOLERANCE_KM) * 1000 / math.sqrt(3)
    )
    is_core = (F.sum("hotels") >= least_hotels).alias("core")
    sparse_cells = gridded.groupBy(CELL_COLUMNS).agg(is_core).where("NOT core")
    probes = skew_join(gridded, sparse_cells, CELL_COLUMNS, "left_semi").selectExpr(
        "spot_id", "position AS origin"
    )
    pairs_by_spot = join_within_radius(
        probes, spots.drop("spot_id"), radius_km
    ).groupBy("spot_id")
    return spots.join(pairs_by_spot.agg(is_core), "spot_id", "left").fillna(
        True, ["core"]
    )


def duplicate_listings(
    docs: DataFrame,
    radius_km: float = 0.1,
    most_sharers: int = 5,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Group duplicate listings, labelling each with its group's minimum doc_id and size.

    Two listings match if they share a picture used by at most ``most_sharers`` hotels (more
    indicates a stock photo), or have the same tokenised name and are within ``radius_km`` of each
    other. Matches are transitive.
    """
    normalised_name = F.nullif(F.array_join(tokens("name"), " "), F.lit(""))
    hotels = materialize(
        get_current_hotels(docs, "name", "pictures", "latitude", "longitude").select(
            "doc_id",
            "url",
            F.array_distinct(F.filter("pictures", is_picture)).alias("pictures"),
            normalised_name.alias("words"),
            F.when(has_valid_coordinates(), position()).alias("position"),
        )
    )
    edges = _build_picture_edges(hotels, most_sharers).union(
        _build_name_edges(hotels, radius_km, block_size)
    )
    components = materialize(connected_components(edges.toDF("source", "target")))
    with_sizes = skew_join(
        components, components.groupBy("component").count(), "component"
    )
    return hotels.join(with_sizes, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id",
        "url",
        F.coalesce("component", "doc_id").alias("group_id"),
        F.coalesce("count", F.lit(1)).alias("group_size"),
    )


def _build_picture_edges(hotels: DataFrame, most_sharers: int) -> DataFrame:
    """Link the hotels that share a non-stock picture to the minimum doc_id among them."""
    hotel_pictures = hotels.select("doc_id", F.explode("pictures").alias("picture"))
    rare_pictures = (
        hotel_pictures.groupBy("picture")
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("sharers"))
        .where(F.col("sharers").between(2, most_sharers))
    )
    return skew_join(hotel_pictures, with_join_hint(rare_pictures), "picture").select(
        "doc_id", "first_id"
    )


def _build_name_edges(
    hotels: DataFrame, radius_km: float, block_size: int
) -> DataFrame:
    """Link same-name hotels at a spot to their minimum doc_id, and link nearby same-name spots."""
    named = hotels.select("doc_id", "words", "position").dropna()
    duplicate_names = named.groupBy("words").count().where("count > 1")
    candidates = materialize(skew_join(named, duplicate_names, "words", "left_semi"))
    spots = _aggregate_by_position(candidates, within=["words"])
    colocated_edges = skew_join(candidates, spots, ["words", "position"]).select(
        "doc_id", "spot_id"
    )
    return colocated_edges.union(
        SpatialBlocks(spots, radius_km, (), ["words"], block_size).links()
    )
