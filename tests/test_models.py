"""Tests for approximate aggregates and models: error bounds, held-out accuracy and determinism."""

import math
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stayatlas.operators import learning, segments, similarity
from stayatlas.plans import destinations, models, traffic
from stayatlas.plans.terms_sql import HOTELS, SEARCHES_CTE, tokens, utc_day
from stayatlas.plans.traffic_sql import SERVE_SEARCH_REQUESTS
from stayatlas.schemas import SCORES
from stayatlas.sources.inputs import read_input
from tests.support.compare import assert_same_rows, assert_same_table, collect_rows
from tests.support.jobs import run
from tests.support.tables import doc, make_input_df

SPLIT_EXPR = "if({} % 5 = 0, 'test', 'train')"
VALID_SCORE_FILTERS = [f"{score} BETWEEN 0 AND 10" for score in SCORES]


def test_daily_reach(spark, data_dir, sql):
    exact_rows = sql(
        f"""WITH {SEARCHES_CTE}, days AS (SELECT *, {utc_day("requested_at")} AS day FROM searches)
        SELECT day, count(*) AS searches, count(DISTINCT visitor_id) AS visitors,
            count(DISTINCT text) AS texts,
            (SELECT count(DISTINCT visitor_id) FROM days w WHERE d.day - w.day BETWEEN 0 AND 6)
                AS week_visitors
        FROM days d GROUP BY day ORDER BY day"""
    ).to_pylist()
    estimates = collect_rows(
        run(traffic.approx_daily_reach, spark, data_dir).orderBy("day")
    )
    for estimate, exact in zip(estimates, exact_rows, strict=True):
        assert (estimate.pop("day"), estimate["searches"]) == (
            exact.pop("day"),
            exact["searches"],
        )
        assert estimate == pytest.approx(exact, rel=0.05, abs=2)


def test_price_quantiles(spark, data_dir, sql):
    prices = defaultdict(list)
    for hotel in sql(
        f"WITH {HOTELS} FROM hotels WHERE dollars >= 0 ORDER BY dollars"
    ).to_pylist():
        prices[hotel["country"]].append(hotel["dollars"])
    quantile_rows = run(destinations.approx_price_quantiles, spark, data_dir).collect()
    assert {row.country: row.priced for row in quantile_rows} == {
        c: len(p) for c, p in prices.items()
    }
    for country, count, *estimates in quantile_rows:
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), estimates, strict=True):
            ranks = [
                n
                for n, price in enumerate(prices[country], start=1)
                if price == estimate
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.01 * count + 1
            )


def compute_error_ratio(
    rows: pd.DataFrame, actual: pd.Series, predicted: pd.Series, min_test_rows=500
) -> float:
    """Return the test-set MAE relative to a baseline that always predicts the training mean."""
    is_test = rows.role == "test"
    train_mean = actual[rows.role == "train"].mean()
    assert is_test.sum() >= min_test_rows
    return (predicted - actual)[is_test].abs().mean() / (train_mean - actual)[
        is_test
    ].abs().mean()


def test_held_out_ratings(spark, data_root):
    rows = run(models.learn_ratings, spark, str(data_root / "sf0.1")).toPandas()
    assert compute_error_ratio(rows, rows.rate, rows.predicted_rate) <= 0.6


def test_held_out_prices(spark, data_root):
    rows = (
        run(models.learn_prices, spark, str(data_root / "sf0.1"))
        .where("dollars > 0")
        .toPandas()
    )
    assert (
        compute_error_ratio(rows, np.log(rows.dollars), np.log(rows.predicted_dollars))
        <= 0.8
    )


def test_price_model_beats_mean_baseline_on_small_dataset(spark, data_root):
    rows = run(models.learn_prices, spark, str(data_root / "sf0.01"))
    rows = rows.where("dollars > 0").toPandas()
    assert (
        compute_error_ratio(
            rows, np.log(rows.dollars), np.log(rows.predicted_dollars), 50
        )
        < 1
    )


def test_held_out_ranking(spark, data_root):
    cards = run(models.learn_ranking, spark, str(data_root / "sf0.1"))
    opened_cards = cards.where("role = 'test' AND opened").toPandas()
    best_ranks = opened_cards.groupby("request_id")[["base_rank", "new_rank"]].min()
    assert len(best_ranks) >= 200
    assert (1 / best_ranks.new_rank).mean() >= 1.05 * (1 / best_ranks.base_rank).mean()


@pytest.mark.parametrize(
    ("predict", "label", "other_label", "rows", "limits"),
    [
        pytest.param(
            learning.predict_ratings,
            "rate",
            1.0,
            f"""if(known_rate IS NULL, 'unrated', {SPLIT_EXPR.format("doc_id")}) AS role,
                known_rate::DOUBLE AS rate FROM hotels WHERE {" OR ".join(VALID_SCORE_FILTERS)}""",
            (0, 10),
            id="ratings",
        ),
        pytest.param(
            learning.predict_prices,
            "price",
            "From $7",
            f"if(dollars > 0, {SPLIT_EXPR.format('doc_id')}, 'unpriced') AS role, dollars FROM hotels",
            (1e-9, 1e12),
            id="prices",
        ),
    ],
)
def test_predictions_ignore_held_out_labels_and_partitioning(
    spark, data_dir, sql, predict, label, other_label, rows, limits
):
    docs = read_input(spark, data_dir, "hotel_docs")
    result = predict(docs)
    prediction_col = result.columns[-1]
    assert_same_table(
        result.drop(prediction_col), sql(f"WITH {HOTELS} SELECT doc_id, {rows}")
    )
    assert all(
        limits[0] <= row[prediction_col] <= limits[1] for row in collect_rows(result)
    )
    altered_label = F.when(F.col("doc_id") % 5 == 0, other_label).otherwise(
        F.col(label)
    )
    rerun_result = predict(docs.withColumn(label, altered_label).repartition(5, "name"))
    assert_same_rows(
        rerun_result.select("doc_id", prediction_col), collect_rows(result)
    )


def test_reranking_keeps_every_card(spark, data_dir, sql):
    result = run(models.learn_ranking, spark, data_dir)
    cards = sql(
        f"""SELECT request_id, doc_id, {SPLIT_EXPR.format("request_id")} AS role,
            seen IS NOT NULL AS opened, rank AS base_rank
        FROM ({SERVE_SEARCH_REQUESTS})
        LEFT JOIN (SELECT DISTINCT request_id, doc_id, 1 AS seen FROM card_views)
        USING (request_id, doc_id) QUALIFY bool_or(opened) OVER (PARTITION BY request_id)"""
    )
    assert_same_table(result.drop("new_rank"), cards)
    for _, ranks in (
        result.groupBy("request_id").agg(F.collect_list("new_rank")).collect()
    ):
        assert sorted(ranks) == list(range(1, len(ranks) + 1))


def test_predictions_fall_back_with_insufficient_training_data(spark):
    rates = {1: 5, 2: 7, 5: 9}
    rows = [
        doc(n, hotel_wifi=6.0, rate=rate, price=f"From ${n}")
        for n, rate in rates.items()
    ]
    for input_rows, rate in ((rows, 6.0), (rows[1:], 7.0), (rows[2:], 6.0)):
        predictions = learning.predict_ratings(
            make_input_df(spark, "hotel_docs", input_rows)
        )
        assert {row.predicted_rate for row in predictions.collect()} == {rate}
    same_rate_rows = [row | {"rate": 7} for row in rows]
    prices = learning.predict_prices(
        make_input_df(spark, "hotel_docs", same_rate_rows)
    ).collect()
    assert [row.predicted_dollars for row in prices] == pytest.approx([2**0.5] * 3)


def test_segments_converge_and_are_deterministic(spark, data_dir, sql):
    hotels = sql(
        f"WITH {HOTELS} FROM hotels WHERE {' AND '.join(VALID_SCORE_FILTERS)} ORDER BY doc_id"
    )
    result = run(models.score_segments, spark, data_dir)
    rows = result.orderBy("doc_id").toPandas()
    points = np.array(hotels.select(SCORES), float)
    assert list(rows.doc_id) == hotels["doc_id"].to_pylist()
    if len(rows):
        centroids = np.array(
            [points[rows.segment == segment].mean(axis=0) for segment in range(5)]
        )
        distances = np.linalg.norm(points[:, None] - centroids, axis=2)
        assert list(rows.distance) == pytest.approx(distances[rows.index, rows.segment])
        assert (distances.argmin(axis=1) == rows.segment).mean() >= 0.95
        assert (rows.distance**2).sum() <= 0.5 * (
            (points - points.mean(axis=0)) ** 2
        ).sum()
    repartitioned_docs = read_input(spark, data_dir, "hotel_docs").repartition(
        5, "name"
    )
    assert_same_rows(segments.score_segments(repartitioned_docs), collect_rows(result))


@pytest.mark.parametrize("levels", [[7], [1, 2, 2, 2], [1, 1, 1, 1, 2, 3, 4, 9]])
def test_few_distinct_score_vectors_get_one_segment_each(spark, levels):
    rows = [doc(n, **dict.fromkeys(SCORES, level)) for n, level in enumerate(levels)]
    result = segments.score_segments(make_input_df(spark, "hotel_docs", rows)).collect()
    assert {row.segment for row in result} == set(range(len(set(levels))))
    assert {row.distance for row in result} == {0}


def compute_top_k_similarity_ratio(result, hotels: list[dict]) -> float:
    """Verify each pair's cosine similarity and return their sum divided by the exact top-5 sum."""
    doc_freq = Counter(word for hotel in hotels for word in set(hotel["words"]))
    vocabulary = {word: n for n, word in enumerate(doc_freq)}
    num_nonempty_docs = sum(bool(hotel["words"]) for hotel in hotels)
    tfidf = np.zeros((len(hotels), len(doc_freq)))
    for row, hotel in enumerate(hotels):
        for word in hotel["words"]:
            tfidf[row, vocabulary[word]] += math.log(num_nonempty_docs / doc_freq[word])
    tfidf /= np.maximum(np.linalg.norm(tfidf, axis=1, keepdims=True), 1e-300)
    countries = np.array([hotel["country"] for hotel in hotels], object)
    cosines = tfidf @ tfidf.T * (countries[:, None] == countries) * pd.notna(countries)
    np.fill_diagonal(cosines, 0)
    row_index = {hotel["doc_id"]: n for n, hotel in enumerate(hotels)}
    neighbors_by_doc = defaultdict(list)
    for doc_id, rank, neighbor_id, cosine in sorted(result.collect()):
        assert (
            0
            < cosines[row_index[doc_id], row_index[neighbor_id]]
            == pytest.approx(cosine, abs=5.1e-7)
        )
        neighbors_by_doc[doc_id].append((-cosine, neighbor_id))
        assert rank == len(neighbors_by_doc[doc_id]) <= 5
    assert all(
        neighbors == sorted(set(neighbors)) for neighbors in neighbors_by_doc.values()
    )
    cosine_sum = -sum(
        neg_cosine
        for neighbors in neighbors_by_doc.values()
        for neg_cosine, _ in neighbors
    )
    return cosine_sum / np.sort(cosines)[:, -5:].sum() if cosines.any() else 1.0


def test_similar_hotels_are_exact_in_small_countries(spark, data_dir, sql):
    hotels = sql(
        f"WITH {HOTELS} SELECT *, {tokens('description')} AS words FROM hotels"
    )
    result = run(models.similar_hotels, spark, data_dir)
    assert compute_top_k_similarity_ratio(result, hotels.to_pylist()) == pytest.approx(
        1, abs=1e-5
    )


def test_similar_hotels_in_one_large_country(spark, data_root, as_if_large):
    docs = read_input(spark, str(data_root / "sf0.1"), "hotel_docs", spread=True)
    docs = docs.withColumn("country", F.lit("One"))
    connection = duckdb.connect().register("hotel_docs", docs.toArrow())
    hotels = connection.sql(
        f"WITH {HOTELS} SELECT *, {tokens('description')} AS words FROM hotels"
    )
    result = similarity.similar_hotels(docs)
    assert (
        compute_top_k_similarity_ratio(result, hotels.to_arrow_table().to_pylist())
        >= 0.95
    )


def test_rare_words_affect_predicted_price(spark):
    common_words = " ".join(f"w{n}" for n in range(600))
    rows = [doc(n, description=common_words, price="From $100") for n in range(10, 60)]
    rows += [
        doc(n, description=f"{common_words} rare", price="From $900") for n in (1, 2, 5)
    ]
    prices = learning.predict_prices(make_input_df(spark, "hotel_docs", rows)).where(
        "role = 'test'"
    )
    with_rare_word, without_rare_word, *_ = prices.orderBy("doc_id").collect()
    assert with_rare_word.predicted_dollars > 1.02 * without_rare_word.predicted_dollars
