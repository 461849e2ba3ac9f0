"""Finds similar hotels within each country by TF-IDF cosine similarity of their descriptions.

In each of several rounds, two terms are sampled from every hotel's full description, in
proportion to their squared weights. Sampling is consistent: hotels that weight a term similarly
tend to sample it in the same round. A country's hotels are sorted by their sampled terms and
split into *tiles* of bounded size. Each tile is scored with one matrix product, and only each
hotel's top matches are emitted. The work per hotel is independent of the country's size.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayatlas.operators.groups import top_k
from stayatlas.operators.index import build_postings, field_totals
from stayatlas.operators.joins import with_join_hint, skew_join
from stayatlas.operators.ordered import add_row_index
from stayatlas.operators.records import get_current_hotels
from stayatlas.sources.scratch import materialize, materialize_columns

_TERMS_PER_PRODUCT = 2048


def similar_hotels(
    docs: DataFrame, k: int = 5, num_rounds: int = 16, tile_size: int = 256
) -> DataFrame:
    """Return up to ``k`` matches per hotel: doc_id, rank, similar_doc_id and exact ``similarity``.

    Each hotel is compared with at most ``num_rounds * tile_size`` others.
    """
    vectors = materialize(
        _build_unit_vectors(get_current_hotels(docs, "country", "description"))
    )
    samples = materialize(_sample_terms(vectors, num_rounds))
    indexed = add_row_index(samples, ["country", "draw"], ["drawn", "doc_id"], "place")
    tile = F.struct("draw", F.floor(F.col("place") / tile_size).alias("block"))
    tiles_by_doc = indexed.groupBy("doc_id").agg(F.collect_list(tile).alias("tiles"))
    return _top_k_neighbours(
        vectors.join(tiles_by_doc, "doc_id").withColumn("tile", F.explode("tiles")), k
    )


def _build_unit_vectors(hotels: DataFrame) -> DataFrame:
    """Build an L2-normalised TF-IDF vector for each hotel.

    Terms used by no other hotel in the same country contribute to the norm but are then dropped.
    """
    postings = materialize_columns(
        build_postings(hotels, fields=["description"], keep=["country"])
    )
    num_docs = field_totals(postings).agg(F.sum("n_docs")).first()[0] or 1
    by_country = postings.groupBy("country", "term").count()
    global_idf = by_country.groupBy("term").agg(
        F.log(num_docs / F.sum("count")).alias("idf")
    )
    terms = with_join_hint(
        skew_join(by_country, global_idf.where("idf > 0").hint("merge"), "term")
    )
    weight = F.col("tf") * F.col("idf")
    entry = F.struct(F.xxhash64("term").alias("term"), weight.alias("weight"))
    return (
        skew_join(postings, terms, ["country", "term"])
        .groupBy("country", "doc_id")
        .agg(
            F.sqrt(F.sum(weight * weight)).alias("norm"),
            F.collect_list(F.when(F.col("count") > 1, entry)).alias("entries"),
        )
        .where(F.size("entries") > 0)
        .select(
            "country",
            "doc_id",
            F.col("entries.term").alias("terms"),
            F.transform("entries.weight", lambda value: value / F.col("norm")).alias(
                "weights"
            ),
        )
    )


def _sample_terms(vectors: DataFrame, num_rounds: int) -> DataFrame:
    """Take a weighted sample of two terms per hotel and ``draw``, using exponential sort keys."""

    def build_sort_key(term: Column, weight: Column) -> Column:
        term_hash = F.xxhash64("draw", term)
        uniform = (F.shiftrightunsigned(F.xxhash64(term_hash), 11) + 1) / 2.0**53
        return F.struct(
            (-F.log(uniform) / weight**2).alias("wait"), term_hash.alias("ticket")
        )

    sorted_terms = F.sort_array(F.zip_with("terms", "weights", build_sort_key))
    exploded = vectors.withColumn("draw", F.explode(F.lit(list(range(num_rounds)))))
    return exploded.select(
        "country",
        "draw",
        "doc_id",
        F.slice(sorted_terms, 1, 2)["ticket"].alias("drawn"),
    )


def _top_k_neighbours(tiles: DataFrame, k: int) -> DataFrame:
    def score_tile(tile: pa.Table) -> pa.Table:
        return _top_k_in_tile(tile, k)

    pairs = (
        tiles.select("country", "tile", "doc_id", "terms", "weights")
        .groupBy("country", "tile")
        .applyInArrow(score_tile, "doc_id long, similar_doc_id long, similarity double")
        .groupBy("doc_id", "similar_doc_id")
        .agg(F.max("similarity").alias("similarity"))
    )
    ranked = top_k(pairs, ["doc_id"], [F.desc("similarity")], "similar_doc_id", k)
    return ranked.select("doc_id", "rank", "similar_doc_id", "similarity")


def _top_k_in_tile(tile: pa.Table, k: int) -> pa.Table:
    ids, first_indices = np.unique(tile["doc_id"].to_numpy(), return_index=True)
    terms, weights = (
        tile[name].take(first_indices).combine_chunks() for name in ("terms", "weights")
    )
    rows = terms.value_parent_indices().to_numpy()
    cosines = _gram_matrix(
        len(ids), rows, terms.flatten().to_numpy(), weights.flatten().to_numpy()
    )
    np.fill_diagonal(cosines, 0)
    scores = np.where(cosines > 0, np.rint(cosines * 1e6) / 1e6, -1)
    doc_indices, matches = np.arange(len(ids)), []
    for _ in range(k):
        best_indices = scores.argmax(axis=1)
        similarity = scores[doc_indices, best_indices]
        has_match = similarity >= 0
        matches.append(
            (ids[has_match], ids[best_indices][has_match], similarity[has_match])
        )
        scores[doc_indices, best_indices] = -1
    columns = [np.concatenate(column) for column in zip(*matches)]
    return pa.table(columns, names=["doc_id", "similar_doc_id", "similarity"])


def _gram_matrix(
    size: int, rows: np.ndarray, terms: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Compute pairwise dot products of sparse vectors, in bounded batches of terms.

    Terms found in only one vector are skipped, so only off-diagonal entries are valid.
    """
    _, term_indices, doc_counts = np.unique(
        terms, return_inverse=True, return_counts=True
    )
    is_shared = doc_counts > 1
    columns = np.where(is_shared, np.cumsum(is_shared) - 1, -1)[term_indices]
    width = np.count_nonzero(is_shared)
    products = np.zeros((size, size))
    for start in range(0, width, _TERMS_PER_PRODUCT):
        in_batch = (start <= columns) & (columns < start + _TERMS_PER_PRODUCT)
        dense = np.zeros((size, min(_TERMS_PER_PRODUCT, width - start)))
        dense[rows[in_batch], columns[in_batch] - start] = values[in_batch]
        products += dense @ dense.T
    return products
