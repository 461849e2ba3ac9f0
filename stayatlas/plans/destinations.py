"""Jobs that aggregate and compare hotels by city and country."""

from pyspark.sql import DataFrame, SparkSession

from stayatlas.operators import destinations
from stayatlas.sources.inputs import read_input


def destination_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up hotel count, mean rating and median price at city, country and world level.

    Only current hotels are included. A null country or city forms its own group, which ``level``
    distinguishes from a total. Sentinel values are excluded from means and medians.
    """
    return destinations.rollup(read_input(spark, data_dir, "hotel_docs"))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th, 90th and 99th price percentiles for each country.

    Only current hotels with a dollar price are included. Each estimate is a price observed in that
    country.
    """
    return destinations.price_quantiles(read_input(spark, data_dir, "hotel_docs"))


def top_hotels_per_city(
    spark: SparkSession, data_dir: str, per_city: int = 3
) -> DataFrame:
    """List each city's top hotels, overall and for each review score.

    Returns one row per city, ``aspect`` and rank. Cities with the same name in different countries
    are ranked separately, and ties are broken by lowest doc_id.
    """
    return destinations.top_hotels(read_input(spark, data_dir, "hotel_docs"), per_city)


def best_value_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hotels on each city's Pareto frontier of price and rating.

    Hotels tied on both are kept or dropped together. Within a city, rating increases with price.
    """
    return destinations.best_value(read_input(spark, data_dir, "hotel_docs"))


def misplaced_hotels(
    spark: SparkSession, data_dir: str, radius_km: float = 100.0
) -> DataFrame:
    """Flag the hotels located more than ``radius_km`` from their city's centre.

    The centre is the median position of the city's hotels and requires at least three. ``swapped``
    indicates whether swapping latitude and longitude would fix the outlier.
    """
    return destinations.find_location_outliers(
        read_input(spark, data_dir, "hotel_docs"), radius_km
    )
