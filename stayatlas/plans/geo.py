"""Geospatial jobs for hotel positions, map tiles, proximity search and clustering."""

from pyspark.sql import DataFrame, SparkSession

from stayatlas.operators import globe, neighbourhoods
from stayatlas.operators.ranking import Queries
from stayatlas.sources.index_store import load_index
from stayatlas.sources.inputs import read_input
from stayatlas.sources.table import Workspace


def globe_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute geocentric x, y and z in metres for every non-placeholder doc.

    The position is null for docs without valid coordinates.
    """
    return globe.positions(read_input(spark, data_dir, "hotel_docs"))


def globe_tiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a map tile pyramid, partitioned by level, so the globe can show hotels at any zoom.

    Level 0 has two 180-degree tiles, and each level through 10 halves the side length. Each tile
    has a hotel count, the hotels' mean coordinates and the top-rated hotel.
    """
    tiles = globe.tile_pyramid(read_input(spark, data_dir, "hotel_docs"))
    return Workspace(spark, out_dir).publish("tiles", tiles, partition_by=["level"])


def flight_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the camera's straight-line flight distance for every card view.

    The flight ends 700 m above the doc's location. Returns one row per view; the distance is null
    if the doc is unknown or has no valid coordinates, or if the camera position is invalid.
    """
    views = read_input(spark, data_dir, "card_views")
    return globe.flight_distances(views, read_input(spark, data_dir, "hotel_docs"))


def best_hit_location(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Compute the camera destination for each saved query, high above its top hit.

    The top hit may be a placeholder or lack coordinates, in which case x, y and z are null.
    """
    queries = Queries.of(read_input(spark, data_dir, "saved_queries"))
    docs = read_input(spark, data_dir, "hotel_docs", spread=True)
    return globe.best_hit_locations(docs, queries, load_index(spark, index_dir))


def nearest_hotels(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Find the ``count`` nearest hotels to each viewpoint, with no distance limit.

    Distances are Euclidean and account for the viewpoint's height. Ties are broken by lowest doc_id.
    """
    viewpoints = read_input(spark, data_dir, "viewpoints")
    return globe.nearest_hotels(
        read_input(spark, data_dir, "hotel_docs"), viewpoints, count
    )


def search_near_viewpoints(
    spark: SparkSession,
    data_dir: str,
    text: str = "spa pool garden",
    radius_km: float = 50.0,
) -> DataFrame:
    """Find the hotels that best match a query within ``radius_km`` of each viewpoint.

    Returns up to 50 hits per viewpoint, ranked by relevance. Corpus statistics cover all current
    hotels, so a hotel has the same score for every viewpoint.
    """
    docs = read_input(spark, data_dir, "hotel_docs", spread=True)
    return globe.search_near(
        docs, read_input(spark, data_dir, "viewpoints"), text, radius_km
    )


def hotel_neighbours(
    spark: SparkSession, data_dir: str, radius_km: float = 1.0
) -> DataFrame:
    """Summarize each hotel's neighbours: count, nearest neighbour, mean price and mean rating.

    Returns one row per hotel with valid coordinates, ignoring city boundaries. Hotels with
    identical coordinates count as neighbours, and the means exclude the hotel itself.
    """
    return neighbourhoods.neighbours(
        read_input(spark, data_dir, "hotel_docs"), radius_km
    )


def hotel_districts(
    spark: SparkSession, data_dir: str, radius_km: float = 0.5, min_hotels: int = 5
) -> DataFrame:
    """Cluster hotels into districts with DBSCAN, labelling each as core, border or noise.

    A hotel is core if at least ``min_hotels``, including itself, lie within the radius. Connected
    core hotels form a district, identified by its lowest core doc_id.
    """
    docs = read_input(spark, data_dir, "hotel_docs")
    return neighbourhoods.districts(docs, radius_km, min_hotels)


def duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate listings of a property, matching on shared pictures or name and location.

    Returns one row per hotel. Pictures used by more than five hotels are ignored as stock photos;
    name matches must lie within 100 m. ``group_id`` is the group's lowest doc_id.
    """
    return neighbourhoods.duplicate_listings(read_input(spark, data_dir, "hotel_docs"))
