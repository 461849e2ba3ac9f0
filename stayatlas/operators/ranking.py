"""Ranks docs against text queries using BM25, summed over the searched fields and query tokens."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayatlas.functions.numbers import round_to_six_places, sum_if
from stayatlas.functions.record import dollars, known
from stayatlas.functions.text import distinct_tokens, tokens
from stayatlas.operators.bulk_ranking import best_docs
from stayatlas.operators.cards import result_cards
from stayatlas.operators.groups import top_k, with_computed_columns
from stayatlas.operators.index import SearchIndex
from stayatlas.operators.joins import collect_if_small, skew_join
from stayatlas.operators.records import get_current_hotels
from stayatlas.schemas import FIELDS, SEARCHED_FIELDS
from stayatlas.sources.scratch import materialize

PAGE_SIZE = 50
MAX_RESULTS = 10_000
MAX_BROADCAST_TERMS = 2_000
# Target number of partial scores summed per task; there is one per matching (posting, query) pair.
_SHARES_PER_TASK = 250_000


def count_terms(queries: DataFrame, *keep: str) -> DataFrame:
    """Return each distinct ``term`` in a query's ``text``, with its frequency as ``weight``."""
    terms = queries.select("query_id", *keep, F.explode(tokens("text")).alias("term"))
    return terms.groupBy(terms.columns).agg(F.count("*").alias("weight"))


@dataclass(frozen=True)
class Queries:
    """Tokenised queries. ``few_terms`` lists their terms if there are few enough to broadcast."""

    terms: DataFrame
    few_terms: list[str] | None

    @classmethod
    def of(
        cls, queries: DataFrame, most_broadcast: int = MAX_BROADCAST_TERMS
    ) -> "Queries":
        """Build from a DataFrame with ``query_id`` and ``text`` columns."""
        terms = count_terms(queries)
        collected = collect_if_small(terms, most_broadcast)
        if collected is None:
            return cls(materialize(terms), None)
        local_terms = queries.sparkSession.createDataFrame(collected, terms.schema)
        return cls(local_terms, sorted(set(collected["term"].to_pylist())))

    @classmethod
    def of_text(cls, spark: SparkSession, text: str) -> "Queries":
        one_row = spark.range(1, numPartitions=1)
        return cls.of(
            one_row.select(F.col("id").alias("query_id"), F.lit(text).alias("text"))
        )

    def index(self, docs: DataFrame) -> SearchIndex:
        """Build an index over ``docs``, restricted to ``few_terms`` when available."""
        return SearchIndex.of(docs, self.few_terms)

    def attach(self, df: DataFrame) -> DataFrame:
        """Join ``df`` to the query terms on ``term``."""
        if self.few_terms is None:
            return skew_join(df, self.terms, "term")
        return df.join(F.broadcast(self.terms), "term")

    def look_up(self, hits: DataFrame, docs: DataFrame) -> DataFrame:
        """Add the columns of ``docs`` to one page of hits per query."""
        if self.few_terms is None:
            return skew_join(hits, docs, "doc_id")
        return docs.join(F.broadcast(hits), "doc_id")


def score_matches(
    index: SearchIndex, queries: Queries, *aggregates: Column
) -> DataFrame:
    """Compute ``score`` and any extra ``aggregates`` for each query and doc that share a term."""
    partial_scores = queries.attach(_score_postings(index, queries))
    return (
        partial_scores.withColumn("share", F.col("weight") * F.col("score"))
        .groupBy("query_id", "doc_id")
        .agg(round_to_six_places(F.sum("share")).alias("score"), *aggregates)
    )


def _score_postings(index: SearchIndex, queries: Queries) -> DataFrame:
    """Score the postings of the query terms, repartitioning if needed to limit work per task.

    The broadcast join multiplies postings in the scan stage, which Spark ignores when sizing
    tasks. The terms' document frequencies (``df``) give the size of this fan-out. After
    repartitioning by doc_id, summing the scores needs no further shuffle.
    """
    if queries.few_terms is None:
        return index.term_scores(queries.terms)
    scores = index.term_scores(queries.few_terms)
    term_stats = queries.attach(
        index.terms.where(F.col("term").isin(queries.few_terms))
    )
    estimated_rows = term_stats.agg(F.sum("df")).first()[0] or 0
    if estimated_rows <= _SHARES_PER_TASK:
        return scores
    parallelism = scores.sparkSession.sparkContext.defaultParallelism
    return scores.repartition(
        max(estimated_rows // _SHARES_PER_TASK + 1, parallelism), "doc_id"
    )


def explain_matches(
    docs: DataFrame, text: str, index: SearchIndex | None = None
) -> DataFrame:
    """Return every doc that matches ``text``, with its score broken down by field."""
    queries = Queries.of_text(docs.sparkSession, text)
    field_scores = [
        sum_if(F.col("field") == name, "share").alias(f"{name}_score")
        for name in SEARCHED_FIELDS
    ]
    matched_terms = F.count_distinct("term").cast("int").alias("matched_terms")
    index = index or queries.index(docs)
    return score_matches(index, queries, *field_scores, matched_terms).drop("query_id")


def search_batch(
    index: SearchIndex, queries: Queries, size: int = PAGE_SIZE
) -> DataFrame:
    """Return each query's top ``size`` hits: query_id, rank, doc_id, score. Ties sort by doc_id."""
    if queries.few_terms is None:
        bags, hits = best_docs(index, queries.terms.withColumn("depth", F.lit(size)))
        hits = skew_join(bags, hits, "bag_id")
    else:
        hits = top_k(
            score_matches(index, queries),
            ["query_id"],
            [F.desc("score")],
            "doc_id",
            size,
        )
    return hits.select("query_id", "rank", "doc_id", "score")


def search(
    docs: DataFrame,
    text: str,
    offset: int = 0,
    size: int = PAGE_SIZE,
    index: SearchIndex | None = None,
) -> DataFrame:
    """Return a page of full records for ``text``. A stored ``index`` avoids tokenising the docs."""
    queries = Queries.of_text(docs.sparkSession, text)
    page = _search_page(index or queries.index(docs), queries, offset, size)
    return queries.look_up(page, docs).select("rank", "score", "doc_id", *FIELDS)


def search_records(
    index: SearchIndex,
    queries: Queries,
    records: DataFrame,
    tiebreakers: Sequence[str],
    size: int = PAGE_SIZE,
) -> DataFrame:
    """Like `search_batch`, but add the columns of ``records`` and break ties by ``tiebreakers``.

    Only matches at or above a query's top-``size`` cutoff score are joined with their records.
    """
    matches = score_matches(index, queries)
    top_hits = top_k(matches, ["query_id"], [F.desc("score")], "doc_id", size)
    cutoffs = top_hits.groupBy("query_id").agg(F.min("score").alias("bar"))
    cutoffs = cutoffs if queries.few_terms is None else F.broadcast(cutoffs)
    candidates = (
        skew_join(matches, cutoffs, "query_id").where("score >= bar").drop("bar")
    )
    hits = skew_join(candidates, records, "doc_id")
    return top_k(hits, ["query_id"], [F.desc("score"), *tiebreakers], "doc_id", size)


def search_cards(
    index: SearchIndex,
    queries: Queries,
    docs: DataFrame,
    offset: int = 0,
    size: int = PAGE_SIZE,
) -> DataFrame:
    """Return one page of result cards per query. Placeholders occupy ranks but have no card."""
    cards = result_cards(docs)
    hits = queries.look_up(_search_page(index, queries, offset, size), cards)
    return hits.select("query_id", "rank", "doc_id", "score", *cards.columns[1:])


def _search_page(
    index: SearchIndex, queries: Queries, offset: int, size: int
) -> DataFrame:
    if not (0 <= offset <= MAX_RESULTS and 0 <= size <= MAX_RESULTS):
        raise ValueError(f"offset and size must lie in 0 to {MAX_RESULTS}")
    return search_batch(index, queries, offset + size).where(F.col("rank") > offset)


def search_distinct_hotels(docs: DataFrame, queries: Queries) -> DataFrame:
    """Search current hotels only, adding each url's best rank among all docs as ``raw_rank``."""
    index = queries.index(docs)
    hotels = materialize(get_current_hotels(docs))
    raw_hits = queries.look_up(
        search_batch(index, queries), docs.select("doc_id", "url")
    )
    raw_ranks = raw_hits.groupBy("query_id", "url").agg(F.min("rank").alias("raw_rank"))
    hits = queries.look_up(search_batch(index.restricted_to(hotels), queries), hotels)
    return hits.join(raw_ranks, ["query_id", "url"], "left").select(
        "query_id", "rank", "doc_id", "url", "score", "raw_rank"
    )


def facets_by_country(docs: DataFrame, queries: Queries) -> DataFrame:
    """Return any-term and all-term match counts, mean rate and min price per query and country."""
    doc_terms = distinct_tokens(*SEARCHED_FIELDS)
    if queries.few_terms is not None:
        doc_terms = F.filter(doc_terms, lambda term: term.isin(queries.few_terms))
    facet_cols = ["country", "rate", "dollars"]
    hotels = get_current_hotels(
        with_computed_columns(docs, words=doc_terms),
        "country",
        known("rate"),
        dollars(),
        "words",
    )
    term_matches = queries.attach(
        hotels.select("doc_id", *facet_cols, F.explode("words").alias("term"))
    )
    matches = term_matches.groupBy("query_id", "doc_id", *facet_cols).agg(
        F.count("*").alias("held")
    )
    query_lengths = queries.terms.groupBy("query_id").agg(F.count("*").alias("wanted"))
    return (
        skew_join(matches, query_lengths, "query_id")
        .groupBy("query_id", "country")
        .agg(
            F.count("*").alias("hotels"),
            F.count_if(F.col("held") == F.col("wanted")).alias("all_terms"),
            F.avg("rate").alias("mean_rate"),
            F.min("dollars").alias("min_dollars"),
        )
    )
