"""Jobs that process the search proxy's request log.

``index_dir`` is the output directory of an indexing job. If omitted, docs are indexed on the fly.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayatlas.concurrency import together
from stayatlas.operators import co_opening, serving, suggestions, traffic
from stayatlas.operators.index import SearchIndex
from stayatlas.operators.requests import SEARCH_COLUMNS, is_search, screen, searches_in
from stayatlas.operators.serving import Pages
from stayatlas.sources.index_store import load_index
from stayatlas.sources.inputs import read_input
from stayatlas.sources.scratch import materialize
from stayatlas.sources.table import Workspace


def _read_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    return searches_in(read_input(spark, data_dir, "search_requests", spread=True))


def _read_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "hotel_docs", spread=True)


def _serve_cards(
    spark: SparkSession, data_dir: str, index_dir: str | None, *columns: str
) -> DataFrame:
    docs = _read_docs(spark, data_dir)
    searches = _read_searches(spark, data_dir)
    index, pages = together(
        spark,
        lambda: load_index(spark, index_dir) or SearchIndex.of(docs),
        lambda: Pages.of(searches),
    )
    return pages.serve(docs, index, *columns)


def screen_search_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Classify requests, store valid searches, and quarantine denied and malformed requests.

    Returns one row per request. PUT and DELETE are 'denied'; anything else except a POST to the
    search path is 'other'. A 'search' has a strictly valid JSON body with query text and optional
    pagination parameters from 0 to 10,000.
    """
    requests = read_input(spark, data_dir, "search_requests", spread=True)
    is_rejected = F.col("verdict").isin("denied", "malformed")
    classified = screen(requests).withColumn("body", F.when(is_rejected, F.col("body")))
    classified, workspace = materialize(classified.distinct()), Workspace(
        spark, out_dir
    )
    quarantined = classified.where(is_rejected).select(*requests.columns, "verdict")
    together(
        spark,
        lambda: workspace.publish(
            "searches", classified.where(is_search()).select(*SEARCH_COLUMNS)
        ),
        lambda: workspace.publish("refused_requests", quarantined),
    )
    return classified.select(
        "request_id", "verdict", "search_text", "page_from", "page_size"
    )


def serve_search_requests(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Compute the result page for every logged search without modifying the store.

    Returns one row per request and result card. Placeholders are filtered out after ranking, which
    leaves gaps in ``rank``.
    """
    return _serve_cards(spark, data_dir, index_dir, "name", "price")


def open_rate_by_rank(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Measure ranking quality as the card open rate (click-through rate) at each rank.

    Repeated views of a card within a request count once. Views of docs that the search did not show
    are ignored.
    """
    views = read_input(spark, data_dir, "card_views")
    return serving.open_rate_by_rank(_serve_cards(spark, data_dir, index_dir), views)


def hotel_exposure(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Count impressions and opens per hotel, to find hotels that never appear in search results.

    Returns one row per hotel, aggregated over all docs with its URL. ``best_rank`` is null if the
    hotel was never shown.
    """
    views, docs = (
        read_input(spark, data_dir, name) for name in ("card_views", "hotel_docs")
    )
    return serving.exposure(
        _serve_cards(spark, data_dir, index_dir, "url"), views, docs
    )


def also_opened_hotels(spark: SparkSession, data_dir: str, top_n: int = 5) -> DataFrame:
    """For each hotel, recommend the other hotels most often opened from the same result list.

    ``together`` counts the requests that opened both URLs, through any of their docs. ``share``
    divides that by the number of requests that opened the first URL. Ties are broken by URL.
    """
    views, docs = (
        read_input(spark, data_dir, name) for name in ("card_views", "hotel_docs")
    )
    return co_opening.top_co_opened_hotels(views, docs, top_n)


def settled_searches(
    spark: SparkSession, data_dir: str, gap_seconds: int = 3
) -> DataFrame:
    """Debounce search-as-you-type requests, keeping the final query of each burst.

    Returns one row per visitor and burst, with the ID and text of the last request. Each anonymous
    search is treated as a separate burst.
    """
    return traffic.debounce_searches(_read_searches(spark, data_dir), gap_seconds)


def zero_hit_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the search phrases that returned no results.

    A phrase is a query's tokens, lowercased and joined by spaces. It has no hits if no doc contains
    any of those tokens.
    """
    return suggestions.find_zero_hit_phrases(
        _read_searches(spark, data_dir), _read_docs(spark, data_dir)
    )


def spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an indexed term at edit distance 1 for each out-of-vocabulary search term.

    Returns one row per term of at least four characters. The suggestion is the candidate with the
    highest document frequency, or null if there are no candidates.
    """
    return suggestions.suggest_corrections(
        _read_searches(spark, data_dir), _read_docs(spark, data_dir)
    )


def approx_daily_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitors and queries per day, and distinct visitors per trailing week.

    The search count is exact. The estimates have a standard error of 0.4%.
    """
    return traffic.estimate_daily_reach(_read_searches(spark, data_dir))


def frequent_search_terms(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find the most frequent search terms (heavy hitters).

    Returns one row per term that occurs in at least ``min_share`` of all searches, with its exact
    search count.
    """
    return traffic.find_frequent_terms(_read_searches(spark, data_dir), min_share)
