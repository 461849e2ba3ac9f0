"""Geospatial hotel queries: camera targets, proximity search and map tile aggregation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayatlas.functions.geo import camera_position, distance_km, position
from stayatlas.functions.record import has_valid_coordinates, known
from stayatlas.operators.groups import top_k
from stayatlas.operators.index import SearchIndex
from stayatlas.operators.joins import skew_join
from stayatlas.operators.proximity import nearest, join_within_radius
from stayatlas.operators.ranking import PAGE_SIZE, Queries, score_matches, search_batch
from stayatlas.operators.records import get_current_hotels, drop_placeholders
from stayatlas.sources.scratch import materialize

# Final camera heights in metres: above a search's top hit and above an opened card, respectively.
OVERVIEW_HEIGHT = 10_320_589.0
FLYOVER_HEIGHT = 700.0


def _position_above_doc(height: float) -> Column:
    return F.when(has_valid_coordinates(), position(height=height)).alias("position")


def located_hotels(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Return hotels whose latest doc has valid coordinates, with their ``position``."""
    hotels = get_current_hotels(docs, "latitude", "longitude", *columns)
    return (
        hotels.where(has_valid_coordinates())
        .withColumn("position", position())
        .drop("url")
    )


def _valid_viewpoints(viewpoints: DataFrame) -> DataFrame:
    origin = camera_position("latitude", "longitude", "height").alias("origin")
    return viewpoints.select("viewpoint_id", origin).dropna()


def positions(docs: DataFrame, height: float = 0.0) -> DataFrame:
    """Return geocentric x, y and z per non-placeholder doc, or nulls for invalid coordinates."""
    return (
        drop_placeholders(docs)
        .select("doc_id", _position_above_doc(height))
        .select("doc_id", "position.*")
    )


def flight_distances(views: DataFrame, docs: DataFrame) -> DataFrame:
    """Compute the distance from the camera to its target above the opened doc, per card view."""
    camera_columns = ["camera_latitude", "camera_longitude", "camera_height"]
    flights = views.select("view_id", "doc_id", *camera_columns).distinct()
    targets = docs.select("doc_id", _position_above_doc(FLYOVER_HEIGHT))
    return (
        skew_join(flights, targets, "doc_id", "left")
        .withColumn("origin", camera_position(*camera_columns))
        .select(
            "view_id", "doc_id", distance_km("origin", "position").alias("distance_km")
        )
    )


def best_hit_locations(
    docs: DataFrame, queries: Queries, index: SearchIndex | None = None
) -> DataFrame:
    """Return each query's top hit and the camera's target position above it."""
    top_hits = search_batch(index or queries.index(docs), queries, size=1)
    locations = docs.select(
        "doc_id", "latitude", "longitude", _position_above_doc(OVERVIEW_HEIGHT)
    )
    return queries.look_up(top_hits, locations).select(
        "query_id", "doc_id", "latitude", "longitude", "position.*"
    )


def nearest_hotels(docs: DataFrame, viewpoints: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` nearest hotels to each valid viewpoint."""
    hotels = located_hotels(docs).select("doc_id", "position")
    return nearest(_valid_viewpoints(viewpoints), hotels, "viewpoint_id", "doc_id", k)


def search_near(
    docs: DataFrame,
    viewpoints: DataFrame,
    text: str,
    radius_km: float,
    size: int = PAGE_SIZE,
) -> DataFrame:
    """Return the hotels most relevant to ``text`` within ``radius_km`` of each valid viewpoint."""
    hotels = materialize(get_current_hotels(docs, _position_above_doc(0.0)).drop("url"))
    queries = Queries.of_text(docs.sparkSession, text)
    matches = score_matches(queries.index(docs).restricted_to(hotels), queries)
    nearby = join_within_radius(
        _valid_viewpoints(viewpoints),
        matches.join(hotels.dropna(), "doc_id"),
        radius_km,
    )
    top_hits = top_k(nearby, ["viewpoint_id"], [F.desc("score")], "doc_id", size)
    return top_hits.select("viewpoint_id", "rank", "doc_id", "score", "distance_km")


def tile_pyramid(docs: DataFrame, max_level: int = 10) -> DataFrame:
    """Compute the hotel count, mean coordinates and top-rated hotel per zoom level and tile.

    Level 0 has two 180-degree tiles, and each subsequent level halves the side length. Hotels are
    aggregated once at ``max_level``, and those tiles are rolled up to the coarser levels.
    """
    tile_degrees = 180 / 2**max_level

    def tile_index(coordinate: str, max_degrees: int) -> Column:
        index = F.floor((F.col(coordinate).cast("double") + max_degrees) / tile_degrees)
        return F.least(index, F.lit(int(2 * max_degrees / tile_degrees) - 1)).cast(
            "int"
        )

    rating_sort_key = F.when(
        F.col("rate").isNotNull(), F.struct(-F.col("rate"), "doc_id")
    )
    leaf_tiles = (
        located_hotels(docs, known("rate"))
        .groupBy(
            tile_index("longitude", 180).alias("tile_x"),
            tile_index("latitude", 90).alias("tile_y"),
        )
        .agg(
            F.count("*").alias("hotels"),
            F.sum("latitude").alias("latitude"),
            F.sum("longitude").alias("longitude"),
            F.min(rating_sort_key).alias("best"),
        )
    )
    parent_keys = [
        F.expr(f"shiftright({n}, {max_level} - level) AS {n}")
        for n in ("tile_x", "tile_y")
    ]
    return (
        leaf_tiles.withColumn(
            "level", F.explode(F.sequence(F.lit(0), F.lit(max_level)))
        )
        .groupBy("level", *parent_keys)
        .agg(
            F.sum("hotels").alias("hotels"),
            *(
                (F.sum(name) / F.sum("hotels")).alias(name)
                for name in ("latitude", "longitude")
            ),
            F.min("best")["doc_id"].alias("best_doc_id"),
        )
    )
