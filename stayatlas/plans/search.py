"""Jobs that index and search the hotel store.

``index_dir`` is the output directory of an indexing job. If omitted, docs are indexed on the fly.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayatlas.operators import ranking
from stayatlas.operators.history import get_run_fingerprints
from stayatlas.operators.index import SearchIndex
from stayatlas.operators.ranking import PAGE_SIZE, Queries
from stayatlas.operators.suggestions import completions
from stayatlas.sources.index_store import IndexStore, load_index
from stayatlas.sources.inputs import read_input
from stayatlas.sources.table import Workspace


def _read_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "hotel_docs", spread=True)


def _read_saved_queries(spark: SparkSession, data_dir: str) -> Queries:
    return Queries.of(read_input(spark, data_dir, "saved_queries"))


def _update_index_store(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> IndexStore:
    docs = _read_docs(spark, data_dir)
    store = IndexStore(Workspace(spark, out_dir))
    for run_id, fingerprint in (get_run_fingerprints(docs) or {0: "empty"}).items():
        store.upsert(
            docs.where(F.col("run_id") == run_id), label=f"run {run_id} {fingerprint}"
        )
    return store


def build_search_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write postings and statistics for city, country, name and description; return the postings.

    A posting holds a term's frequency in one field of one doc (``tf``) and that field's length
    (``dl``). Every doc is indexed, with no stemming, stop word removal or accent folding.
    """
    index = (
        IndexStore(Workspace(spark, out_dir))
        .rebuild(_read_docs(spark, data_dir))
        .read()
    )
    return index.postings.select("field", "term", "doc_id", "tf", "dl")


def update_search_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each run into a stored index so that it holds the latest doc per URL.

    A run is skipped if its docs are unchanged since it was last applied. Returns statistics per
    field and term for the updated index.
    """
    postings = _update_index_store(spark, data_dir, out_dir).read().postings
    return postings.groupBy("field", "term").agg(
        F.count("*").alias("df"),
        F.sum("tf").alias("occurrences"),
        F.min("doc_id").alias("least_doc_id"),
    )


def purge_search_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update a stored index, then compact it to remove the postings of superseded docs.

    Updates only soft-delete those postings, which slows searches as they accumulate. Returns the
    remaining ``postings`` and ``docs`` counts per field.
    """
    store = _update_index_store(spark, data_dir, out_dir)
    store.purge()
    by_field = store.read().postings.groupBy("field")
    return by_field.agg(
        F.count("*").alias("postings"), F.count_distinct("doc_id").alias("docs")
    )


def term_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute corpus statistics per field and term for relevance ranking.

    ``df`` is the term's document frequency. ``n_docs`` and the mean length ``avgdl`` cover the
    docs with at least one token in the field.
    """
    return SearchIndex.of(_read_docs(spark, data_dir)).statistics()


def search_top_hotels(
    spark: SparkSession,
    data_dir: str,
    text: str = "quiet spa Port Averlo",
    offset: int = 0,
    size: int = PAGE_SIZE,
    index_dir: str | None = None,
) -> DataFrame:
    """Return one page of full records for a query, ranked by relevance."""
    index = load_index(spark, index_dir)
    return ranking.search(_read_docs(spark, data_dir), text, offset, size, index)


def search_cards(
    spark: SparkSession,
    data_dir: str,
    index_dir: str | None = None,
    offset: int = 0,
    size: int = PAGE_SIZE,
) -> DataFrame:
    """Run the saved queries and return ranked result cards with stars, cover and links.

    If ``index_dir`` has no index yet, one is written there for later calls to reuse. Placeholders
    are filtered out after ranking, which leaves gaps in ``rank``.
    """
    index = IndexStore(Workspace(spark, index_dir)).read_or_build(
        _read_docs(spark, data_dir)
    )
    docs = read_input(spark, data_dir, "hotel_docs")
    return ranking.search_cards(
        index, _read_saved_queries(spark, data_dir), docs, offset, size
    )


def score_matches(
    spark: SparkSession,
    data_dir: str,
    text: str = "Belmovra garden Inn, garden Averlo",
    index_dir: str | None = None,
) -> DataFrame:
    """Score every doc that matches a query, with a per-field breakdown to explain the ranking.

    The four field scores sum to ``score``, and ``matched_terms`` counts the distinct terms
    matched. Each term is weighted by its frequency in the query.
    """
    return ranking.explain_matches(
        _read_docs(spark, data_dir), text, load_index(spark, index_dir)
    )


def search_batch(
    spark: SparkSession,
    data_dir: str,
    size: int = PAGE_SIZE,
    index_dir: str | None = None,
) -> DataFrame:
    """Return the top-ranked docs for every saved query.

    All docs are ranked, including placeholders and duplicate URLs. Queries with no matches
    produce no rows.
    """
    queries = _read_saved_queries(spark, data_dir)
    index = load_index(spark, index_dir) or queries.index(_read_docs(spark, data_dir))
    return ranking.search_batch(index, queries, size)


def search_distinct_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the saved queries against current hotels only, so duplicates do not displace other hits.

    ``raw_rank`` is null for hotels that a search over all docs would not have returned.
    """
    return ranking.search_distinct_hotels(
        _read_docs(spark, data_dir), _read_saved_queries(spark, data_dir)
    )


def search_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all matches of each saved query by country.

    Each matching current hotel is counted once, regardless of rank. ``all_terms`` counts the
    hotels that contain every query term.
    """
    return ranking.facets_by_country(
        _read_docs(spark, data_dir), _read_saved_queries(spark, data_dir)
    )


def prefix_suggestions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write up to five autocomplete suggestions per prefix of a term in a place or hotel name.

    The search box sends a query on every keystroke, but search only matches whole terms. Prefixes
    are up to ten characters long, and suggestions are ranked by descending hotel count.
    """
    suggestions = completions(read_input(spark, data_dir, "hotel_docs"))
    return Workspace(spark, out_dir).publish("completions", suggestions)
