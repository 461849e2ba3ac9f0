"""Jobs that build the crawl frontier and report gaps in crawl coverage."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayatlas.operators import crawl_reports
from stayatlas.operators.crawl_reports import HOTEL_KEY
from stayatlas.operators.directory import Directory
from stayatlas.plans.row_counts import check_row_count
from stayatlas.schemas import CITIES, COUNTRIES, WORLD
from stayatlas.sources.inputs import read_input
from stayatlas.sources.profiles import load_site_profile
from stayatlas.sources.table import Workspace


def _read_directory(
    spark: SparkSession, data_dir: str, max_stage: str = CITIES
) -> Directory:
    fetches = read_input(spark, data_dir, "fetches")
    return Directory.read(fetches, load_site_profile(spark, data_dir), max_stage)


def country_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each root page's country links in order, grouped in chunks of nine.

    Links without an href are skipped and do not consume a ``country_pos``. In ``country``, each
    run of characters other than ASCII letters, digits and '_' is replaced with a single '_'.
    """
    return _read_directory(spark, data_dir, WORLD).countries


def city_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand every country link into the city links on its page.

    ``city`` is the link's text up to its first child element. A city that is linked twice, or
    reached through two country links, has two rows.
    """
    return _read_directory(spark, data_dir, COUNTRIES).cities


def hotel_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand every city link into hotel links and their fetch URLs.

    Duplicate links at any level multiply the output rows. ``fetch_url`` is the URL for the locale
    that shows prices in dollars.
    """
    return _read_directory(spark, data_dir).hotel_links


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the country, city and hotel links per chunk without reading any hotel pages."""
    return crawl_reports.stage_counts(_read_directory(spark, data_dir))


def rebalance_frontier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, workers: int = 128
) -> DataFrame:
    """Write the hotel links partitioned by fetch worker and report each worker's load.

    Links with the same country, city and name share a ``worker``; ``worker_rows`` counts that
    worker's links. Raises ``RowCountError`` if the input and output row counts differ.
    """
    links = _read_directory(spark, data_dir).hotel_links.select(*HOTEL_KEY, "url")
    assigned = crawl_reports.assign_workers(links, HOTEL_KEY, workers).hint(
        "rebalance", "worker"
    )
    published = Workspace(spark, out_dir).publish(
        "frontier", assigned, partition_by=["worker"]
    )
    check_row_count("rebalancing", links.count(), published.count())
    worker_counts = published.groupBy("worker").agg(F.count("*").alias("worker_rows"))
    return published.join(F.broadcast(worker_counts), "worker").select(
        *published.columns, "worker_rows"
    )


def partition_sizes(
    spark: SparkSession, data_dir: str, partitions: int = 128
) -> DataFrame:
    """Count each frontier's rows per physical partition, before and after rebalancing.

    Returns one row per frontier, phase and non-empty partition. A few oversized partitions
    indicate skew.
    """
    directory = _read_directory(spark, data_dir)
    frontiers = {
        "countries": directory.countries,
        "cities": directory.cities,
        "hotels": directory.hotel_links,
    }
    reports = []
    for depth, (name, frontier) in enumerate(frontiers.items(), start=1):
        rebalanced = crawl_reports.rebalance(frontier, HOTEL_KEY[:depth], partitions)
        for phase, df in (("before", frontier), ("after", rebalanced)):
            labels = F.lit(name).alias("frontier"), F.lit(phase).alias("phase")
            reports.append(crawl_reports.partition_sizes(df).select(*labels, "*"))
    return reduce(lambda acc, report: acc.union(report), reports)


def lost_subtrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find country and city links with no child links, and count the known hotels affected.

    Returns one row per distinct link whose page is missing or lists nothing, with the reason in
    ``cause``. ``known_hotels`` counts stored hotels in that country and, for a city link, city.
    """
    docs = read_input(spark, data_dir, "hotel_docs")
    return crawl_reports.lost_subtrees(_read_directory(spark, data_dir), docs)


def orphan_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fetched pages that are unreachable from any root page.

    Returns one row per orphaned country, city or hotel page. ``listed`` is true if an unreachable
    parent page links to it, meaning that it is part of an orphaned subtree.
    """
    fetches = read_input(spark, data_dir, "fetches")
    return crawl_reports.orphan_pages(
        Directory.outline(fetches, load_site_profile(spark, data_dir))
    )
