"""Reports on crawl coverage and workload distribution."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayatlas.functions.numbers import sum_if
from stayatlas.operators.directory import Directory
from stayatlas.operators.groups import salt
from stayatlas.operators.joins import skew_join
from stayatlas.operators.records import get_current_hotels
from stayatlas.schemas import (
    CITIES,
    COUNTRIES,
    FETCH_FAILED,
    HOTELS,
    OK,
    PARSE_FAILED,
    WORLD,
)

HOTEL_KEY = ("country", "city", "name")


def chunk_report(directory: Directory) -> DataFrame:
    """Report frontier sizes and hotel and review page status counts per chunk."""
    stage = F.col("stage")
    page_status = F.col("page_status")
    hotel_results = directory.records.select(
        "chunk",
        F.lit(HOTELS).alias("stage"),
        "page_status",
        "review_status",
        F.size("pictures").alias("pictures"),
    )
    directory_requests = directory.requests.where(stage != HOTELS).drop("url")
    return (
        hotel_results.unionByName(directory_requests, allowMissingColumns=True)
        .groupBy("chunk")
        .agg(
            *_frontier_size_aggregates(),
            F.count_if(page_status == OK).alias("pages_ok"),
            F.count_if(page_status == FETCH_FAILED).alias("pages_missing"),
            F.count_if(page_status == PARSE_FAILED).alias("pages_unreadable"),
            F.count_if(F.col("review_status") == OK).alias("reviews_ok"),
            sum_if(page_status == OK, "pictures").alias("pictures"),
        )
    )


def stage_counts(directory: Directory) -> DataFrame:
    """Count ``countries``, ``cities`` and ``hotel_links`` per chunk."""
    return directory.requests.groupBy("chunk").agg(*_frontier_size_aggregates())


def _frontier_size_aggregates() -> list[Column]:
    names = {COUNTRIES: "countries", CITIES: "cities", HOTELS: "hotel_links"}
    return [
        F.count_if(F.col("stage") == stage).alias(name) for stage, name in names.items()
    ]


def log_activity(directory: Directory) -> DataFrame:
    """Return one activity point per reachable root, country, city and hotel page."""
    stage, chunk = F.col("stage"), F.col("chunk")
    requests = directory.requests.groupBy("stage", "url").agg(
        F.min("chunk").alias("chunk")
    )
    pages = directory.pages.where(stage.isin(WORLD, COUNTRIES, CITIES, HOTELS))
    with_chunk = pages.join(requests, ["stage", "url"], "left")
    return with_chunk.where((stage == WORLD) | chunk.isNotNull()).select(
        "stage",
        "url",
        F.col("fetched_at").alias("ts"),
        "chunk",
        F.concat_ws("_chunk", stage, chunk.cast("string")).alias("metric"),
        F.lit(1).cast("long").alias("value"),
    )


def lost_subtrees(directory: Directory, docs: DataFrame) -> DataFrame:
    """Find country and city links that yield no child links, and count their stored hotels."""
    null_city = F.lit(None).cast("string").alias("city")
    links = directory.cities.select(
        F.lit(CITIES).alias("stage"), "url", "country", "city"
    ).union(directory.countries.select(F.lit(COUNTRIES), "url", "country", null_city))
    pages = directory.pages.select("stage", "url", F.size("links").alias("children"))
    child_count = F.col("children")
    childless_links = (
        skew_join(links, pages, ["stage", "url"], "left")
        .where(child_count.isNull() | (child_count == 0))
        .select(
            *links.columns,
            F.when(child_count.isNull(), "missing_page")
            .otherwise("no_links")
            .alias("cause"),
        )
        .distinct()
    )

    # Country totals use an empty city in the join key; the stage separates them from real cities.
    def with_place_key(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "place", F.when(df["stage"] == CITIES, df["city"]).otherwise("")
        )

    hotels = get_current_hotels(docs, "country", "city")
    hotels_by_stage = hotels.withColumn("stage", F.explode(F.lit([COUNTRIES, CITIES])))
    join_keys = ["stage", "country", "place"]
    hotel_counts = with_place_key(hotels_by_stage).groupBy(*join_keys).count()
    return skew_join(
        with_place_key(childless_links), hotel_counts, join_keys, "left"
    ).select(
        *childless_links.columns, F.coalesce("count", F.lit(0)).alias("known_hotels")
    )


def classify_listings(directory: Directory, docs: DataFrame) -> DataFrame:
    """Return each hotel's URL, country and city, with its listing status as ``verdict``.

    A hotel that is not 'listed' is 'retired' if its city was crawled with no missing or empty
    pages, and 'unverified' otherwise.
    """
    links = directory.hotel_links
    city_key = ["country", "city"]
    listed_urls = links.select("url", F.lit("listed").alias("by_url")).distinct()
    crawled = links.select(*city_key, F.lit("retired").alias("by_place")).distinct()
    crawled = crawled.join(
        lost_subtrees(directory, docs.limit(0)), city_key, "left_anti"
    )
    hotels = get_current_hotels(docs, *city_key).join(listed_urls, "url", "left")
    verdict = F.coalesce("by_url", "by_place", F.lit("unverified")).alias("verdict")
    return skew_join(hotels, crawled, city_key, "left").select(
        "url", *city_key, verdict
    )


def orphan_pages(directory: Directory) -> DataFrame:
    """Find country, city and hotel pages that are unreachable from any root page.

    ``listed`` is true if a parent page links to the page; that parent is then also an orphan.
    """
    stage = F.col("stage")
    site = directory.site
    page_key = ["stage", "url"]
    target = site.absolute_url(F.col("href"))
    linked_pages = (
        directory.pages.where(stage.isin(COUNTRIES, CITIES))
        .select("stage", F.inline("links"))
        .select(
            F.when(stage == COUNTRIES, CITIES).otherwise(HOTELS).alias("stage"),
            F.when(stage == COUNTRIES, target)
            .otherwise(site.localized_url(target))
            .alias("url"),
            F.lit(True).alias("listed"),
        )
    )
    return (
        directory.pages.where(stage.isin(COUNTRIES, CITIES, HOTELS))
        .select(*page_key, "fetched_at")
        .join(directory.requests.select(*page_key).distinct(), page_key, "left_anti")
        .join(linked_pages.distinct(), page_key, "left")
        .fillna(False, ["listed"])
    )


def assign_workers(
    frontier: DataFrame, keys: Sequence[str], num_workers: int
) -> DataFrame:
    """Add ``worker`` by hashing the full key, which avoids skew from large countries or cities."""
    return frontier.withColumn("worker", salt(F.struct(*keys), num_workers).cast("int"))


def rebalance(frontier: DataFrame, keys: Sequence[str], num_workers: int) -> DataFrame:
    """Apply `assign_workers` and repartition so that each row's partition ID equals ``worker``."""
    return assign_workers(frontier, keys, num_workers).repartitionById(
        num_workers, "worker"
    )


def partition_sizes(df: DataFrame) -> DataFrame:
    """Count the ``rows`` in each non-empty physical partition."""
    partition_ids = df.select(F.spark_partition_id().alias("partition_id"))
    return partition_ids.groupBy("partition_id").agg(F.count("*").alias("rows"))
