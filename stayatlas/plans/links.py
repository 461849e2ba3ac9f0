"""Jobs that analyse the link graph of fetched pages."""

from pyspark.sql import DataFrame, SparkSession

from stayatlas.operators import link_graph
from stayatlas.sources.inputs import read_input
from stayatlas.sources.profiles import load_site_profile


def link_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traverse all links from the root pages to find what an unrestricted crawl would reach.

    Returns one row per URL with a page. ``depth`` is the shortest path length from a root, or null
    if unreachable. ``parent_url`` is the minimum URL at the previous depth that links to the page.
    """
    fetches = read_input(spark, data_dir, "fetches", spread=True)
    return link_graph.link_depths(fetches, load_site_profile(spark, data_dir))


def hotel_link_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank over the links between hotel pages, to within 1%, to prioritize refetches.

    ``importance`` uses a damping factor of 0.85 and is scaled to a mean of 1. Links are
    deduplicated and self-links are ignored.
    """
    fetches = read_input(spark, data_dir, "fetches", spread=True)
    return link_graph.hotel_link_rank(fetches, load_site_profile(spark, data_dir))
