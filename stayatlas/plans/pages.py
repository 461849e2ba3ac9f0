"""Jobs that process fetched pages, whether or not the directory links to them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayatlas.operators import fetch_log
from stayatlas.operators.elements import (
    explode_elements,
    match_selectors,
    match_stage_selectors,
    selectors_by_stage,
)
from stayatlas.operators.extraction import RESPONSE_COLUMNS, extract_pages, latest_pages
from stayatlas.schemas import HOTELS, REVIEWS
from stayatlas.sources.inputs import read_input
from stayatlas.sources.profiles import load_site_profile
from stayatlas.sources.table import Workspace


def _extract_stage(spark: SparkSession, data_dir: str, stage: str) -> DataFrame:
    fetches = read_input(spark, data_dir, "fetches", spread=True)
    return extract_pages(fetches, [stage], load_site_profile(spark, data_dir))


def page_snapshot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a snapshot of the fetch log, deduplicated by stage and URL, and return page metadata.

    Keeps the latest fetch with a body, even if a later fetch failed. A URL whose ``attempts``
    were all ``failures`` still has a row, with null page columns.
    """
    pages = fetch_log.snapshot(read_input(spark, data_dir, "fetches"))
    published = Workspace(spark, out_dir).publish(
        "pages", pages, partition_by=["stage"]
    )
    return published.withColumn("html_chars", F.length("html").cast("long")).drop(
        "html"
    )


def select_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the elements that each selector in ``page_selectors`` matches in its stage's pages.

    Returns one row per selector, page and element, with ``pos`` in document order. ``lead_text``
    ends at the first child element or comment; ``text`` includes all descendant text. Unsupported
    CSS selectors match nothing.
    """
    selectors = selectors_by_stage(read_input(spark, data_dir, "page_selectors"))
    responses = read_input(spark, data_dir, "fetches", spread=True).select(
        *RESPONSE_COLUMNS, "html"
    )
    elements = explode_elements(
        latest_pages(match_stage_selectors(responses, selectors)), "url"
    )
    attrs = F.transform(
        F.map_entries("attrs"), lambda a: F.concat_ws("=", a["key"], a["value"])
    )
    return elements.select(
        "selector",
        "url",
        "pos",
        "tag",
        "lead_text",
        "text",
        F.sort_array(attrs).alias("attrs"),
    )


def select_foreign_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract navigation links and article headings from another site's malformed HTML ``pages``.

    Returns one row per page, selector and element, with its text and unresolved href.
    """
    pages = read_input(spark, data_dir, "pages", spread=True).select("page_id", "html")
    matched = match_selectors(pages, {"nav_link": "nav a", "heading": "article h1"})
    return explode_elements(matched, "page_id").select(
        "page_id", "selector", "pos", "text", F.col("attrs")["href"].alias("href")
    )


def extract_hotel_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract coordinates, rating, address, pictures, description and price from each hotel page.

    A page with a missing description, a missing reviews link or an unparseable number is marked
    'parse_failed' and has no details.
    """
    pages = _extract_stage(spark, data_dir, HOTELS)
    return pages.select("url", "details.page_status", "details.values.*")


def extract_review_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the total and the seven category scores from each review page.

    A page missing the total or the breakdown is marked 'parse_failed'; an individual unparseable
    score becomes null.
    """
    pages = _extract_stage(spark, data_dir, REVIEWS)
    return pages.selectExpr(
        "url AS reviews_url", "review.review_status", "review.values.*"
    )


def fetch_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report request outcomes and latency per day and stage.

    ``outcome`` is 'no_answer', 'http_error', 'empty' or 'ok'. Retries and refetches are included,
    and ``share`` sums to 1 within each day and stage.
    """
    return fetch_log.failure_report(read_input(spark, data_dir, "fetches"))


def retry_frontier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the URLs whose latest request failed to a retry table partitioned by stage.

    Only a 2xx response with a body counts as a success. ``failures`` counts the requests since the
    last success, so that callers can stop retrying URLs that keep failing.
    """
    urls = fetch_log.urls_to_retry(read_input(spark, data_dir, "fetches"))
    return Workspace(spark, out_dir).publish("retries", urls, partition_by=["stage"])


def selector_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect site redesigns by comparing each selector's daily hit rate with all earlier days.

    Includes every 2xx response with a body, not just the latest per URL. A ``share`` far below
    ``earlier_share`` indicates that the markup has changed.
    """
    selectors = selectors_by_stage(read_input(spark, data_dir, "page_selectors"))
    return fetch_log.selector_drift(
        read_input(spark, data_dir, "fetches", spread=True), selectors
    )
