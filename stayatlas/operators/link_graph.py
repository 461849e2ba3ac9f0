"""Link graph analysis of fetched pages, including links outside the directory hierarchy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayatlas.operators.elements import match_selectors
from stayatlas.operators.extraction import RESPONSE_COLUMNS, latest_pages, links
from stayatlas.operators.graph import breadth_first_search, page_rank
from stayatlas.operators.joins import with_join_hint, skew_join
from stayatlas.schemas import HOTELS, WORLD
from stayatlas.site_profile import DEFAULT_SITE, SiteProfile
from stayatlas.sources.scratch import materialize


def _pages_with_hrefs(fetches: DataFrame) -> DataFrame:
    matched = match_selectors(
        fetches.select(*RESPONSE_COLUMNS, "html"), {"anchor": "a"}, later_texts=False
    )
    hrefs = F.array_distinct(links("anchor")["href"]).alias("hrefs")
    return latest_pages(matched.select(*RESPONSE_COLUMNS, hrefs)).select(
        "stage", "url", "hrefs"
    )


def link_depths(fetches: DataFrame, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """Return each fetched URL's minimum link depth from a root page, and its parent URL."""
    pages = materialize(_pages_with_hrefs(fetches))
    url = site.absolute_url(F.col("href"))
    is_hotel_link = F.col("href").startswith(site.hotel_path)
    edges = pages.select(
        F.col("url").alias("source"), F.explode("hrefs").alias("href")
    ).select(
        "source",
        F.when(is_hotel_link, site.localized_url(url)).otherwise(url).alias("target"),
    )
    nodes = pages.select("stage", F.col("url").alias("node"))
    reachable = breadth_first_search(
        edges, nodes.where(F.col("stage") == WORLD).select("node")
    )
    depths = nodes.select("node").distinct().join(reachable, "node", "left")
    return depths.toDF("url", "depth", "parent_url")


def hotel_link_rank(fetches: DataFrame, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """Compute each hotel page's PageRank from the links between hotel pages."""
    hotels = _pages_with_hrefs(fetches.where(F.col("stage") == HOTELS))
    pages = materialize(hotels.withColumn("node", F.monotonically_increasing_id()))
    nodes = pages.select("url", "node")
    out_links = pages.select(
        F.col("node").alias("source"), F.explode("hrefs").alias("href")
    ).select(
        "source", site.localized_url(site.absolute_url(F.col("href"))).alias("url")
    )
    edges = skew_join(out_links, with_join_hint(nodes), "url").selectExpr(
        "source", "node AS target"
    )
    ranks = page_rank(nodes, edges.where("source != target").distinct())
    return nodes.join(ranks, "node").drop("node")
