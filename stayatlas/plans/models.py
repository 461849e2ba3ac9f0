"""Machine learning jobs that train on the hotel store and visitor clicks."""

from pyspark.sql import DataFrame, SparkSession

from stayatlas.operators import learning, segments, similarity
from stayatlas.operators.requests import searches_in
from stayatlas.sources.index_store import load_index
from stayatlas.sources.inputs import read_input


def learn_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the overall rating from the review scores to impute missing ratings.

    Returns one row per hotel with any score. ``role`` is 'unrated', 'test' (held out) or 'train'.
    """
    return learning.predict_ratings(read_input(spark, data_dir, "hotel_docs"))


def learn_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a dollar price for every hotel, even if its price label has no dollar amount.

    The features are location, name, description and ratings. ``role`` is 'unpriced', 'test'
    (held out) or 'train'.
    """
    return learning.predict_prices(read_input(spark, data_dir, "hotel_docs"))


def learn_ranking(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Learn weights for field matches and ratings from card views, and rerank search results.

    Returns one row per result card of each search that led to a card view, with its original
    ``base_rank`` and its ``new_rank``. Searches with the role 'test' are held out.
    """
    return learning.rerank(
        searches_in(read_input(spark, data_dir, "search_requests", spread=True)),
        read_input(spark, data_dir, "card_views"),
        read_input(spark, data_dir, "hotel_docs", spread=True),
        load_index(spark, index_dir),
    )


def score_segments(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Cluster hotels into segments by their review scores.

    Returns one row per hotel that has all seven scores, with its ``distance`` from the segment
    centroid.
    """
    return segments.score_segments(read_input(spark, data_dir, "hotel_docs"), count)


def similar_hotels(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """For each hotel, find the hotels in the same country with the most similar descriptions.

    ``similarity`` is the exact cosine similarity of the TF-IDF vectors. Candidates are limited to
    hotels that share randomly sampled terms, so the nearest-neighbour search is approximate.
    """
    return similarity.similar_hotels(read_input(spark, data_dir, "hotel_docs"), count)
