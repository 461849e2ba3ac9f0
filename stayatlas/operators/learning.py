"""Linear models for imputing ratings and prices and for reranking search results.

Rows whose ID is divisible by five are held out: they are scored but never used for training. No
model uses random initialisation, so predictions are deterministic.
"""

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayatlas.concurrency import together
from stayatlas.functions.numbers import round_to_six_places, sum_if
from stayatlas.functions.record import dollars, known
from stayatlas.functions.text import distinct_tokens
from stayatlas.operators.index import SearchIndex
from stayatlas.operators.joins import skew_join
from stayatlas.operators.records import get_current_hotels
from stayatlas.operators.serving import Pages, mark_opened
from stayatlas.schemas import SCORES, SEARCHED_FIELDS
from stayatlas.sources.scratch import materialize

_TRAIN_FILTER = "role = 'train'"
_PRICE_WORD_BUCKETS = 1 << 15
# Pseudo-count: shrinks a word's weight as if this many extra hotels had it with no price effect.
_WORD_PRIOR = 20
# Pseudo-count: shrinks a location's offset as if it had this many extra hotels with zero residual.
_PLACE_PRIOR = 2
# The fallback for a store without prices (about $100), and the upper bound of a price label.
_DEFAULT_LOG_PRICE, _MOST_LOG_PRICE = 4.6, 21.0


def _assign_split(key: str, unlabelled_role: str | None = None) -> Column:
    split = F.when(F.col(key) % 5 == 0, "test").otherwise("train")
    return F.when(F.isnull("label"), unlabelled_role).otherwise(split)


def _assemble_vector(features: Sequence[Column]) -> Column:
    return array_to_vector(F.array(*(feature.cast("double") for feature in features)))


def _impute_with_indicator(column: str, fill_value: Column | float) -> list[Column]:
    """Return two features: the column with nulls imputed, and a missing-value indicator."""
    return [
        F.coalesce(F.col(column).cast("double"), F.lit(fill_value)),
        F.isnull(column),
    ]


def _mean_score() -> Column:
    scores = F.array_compact(F.array(*SCORES))
    return F.try_divide(
        F.aggregate(scores, F.lit(0.0), lambda acc, x: acc + x), F.size(scores)
    )


def _clamp(value: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def _fit_and_predict(
    examples: DataFrame, estimator: Estimator, default: Column
) -> DataFrame:
    """Fit on the training rows' ``features`` and ``label``, then add ``prediction`` to all rows."""
    train_df = examples.where(_TRAIN_FILTER)
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return examples.withColumn(
            "prediction", default if min_label is None else F.lit(min_label)
        )
    return estimator.fit(train_df).transform(examples)


def predict_ratings(docs: DataFrame) -> DataFrame:
    """Predict the overall rating from review scores for each hotel that has at least one."""
    hotels = get_current_hotels(
        docs, known("rate").cast("double").alias("label"), *map(known, SCORES)
    )
    reviewed = hotels.withColumn("mean_score", _mean_score()).dropna(
        subset=["mean_score"]
    )
    features = [
        feature
        for score in SCORES
        for feature in _impute_with_indicator(score, F.col("mean_score"))
    ]
    examples = materialize(
        reviewed.withColumns(
            {
                "role": _assign_split("doc_id", "unrated"),
                "features": _assemble_vector(features),
            }
        )
    )
    estimator = LinearRegression(regParam=1e-3, solver="normal")
    return _fit_and_predict(examples, estimator, default=F.col("mean_score")).select(
        "doc_id",
        "role",
        F.col("label").alias("rate"),
        round_to_six_places(_clamp(F.col("prediction"), 0.0, 10.0)).alias(
            "predicted_rate"
        ),
    )


def predict_prices(docs: DataFrame) -> DataFrame:
    """Predict each hotel's dollar price from its text, ratings and location.

    A ridge regression fits the log price on hashed country, name and description tokens. Residuals
    are then averaged per country and per city, which scales to any number of locations.
    """
    hotels = get_current_hotels(
        docs,
        "country",
        "city",
        "name",
        "description",
        dollars(),
        *map(known, ("rate", *SCORES)),
    )
    passthrough_columns = ["doc_id", "country", "city", "dollars", "label"]
    name_tokens = F.transform(
        distinct_tokens("name"), lambda word: F.concat(F.lit("name:"), word)
    )
    country_token = F.array(F.concat_ws("", F.lit("country:"), "country"))
    examples = materialize(
        hotels.withColumns(
            {"label": F.log("dollars"), "mean_score": _mean_score()}
        ).select(
            *passthrough_columns,
            _assign_split("doc_id", "unpriced").alias("role"),
            F.concat(country_token, name_tokens, distinct_tokens("description")).alias(
                "words"
            ),
            _assemble_vector(
                [
                    *_impute_with_indicator("rate", 0.0),
                    *_impute_with_indicator("mean_score", 0.0),
                ]
            ).alias("features"),
        )
    )
    penalty = _WORD_PRIOR / (examples.where(_TRAIN_FILTER).count() + 1)
    estimator = LinearRegression(
        regParam=penalty, standardization=False, solver="l-bfgs", maxIter=30
    )
    predictions = _fit_and_predict(
        _add_word_features(examples), estimator, default=F.lit(_DEFAULT_LOG_PRICE)
    )
    predictions = predictions.select(*passthrough_columns, "role", "prediction")
    for location_keys in (["country"], ["country", "city"]):
        predictions = _adjust_for_price_level(materialize(predictions), location_keys)
    price = F.exp(
        round_to_six_places(_clamp(F.col("prediction"), 0.0, _MOST_LOG_PRICE))
    )
    return predictions.select(
        "doc_id", "role", "dollars", price.alias("predicted_dollars")
    )


def _add_word_features(hotels: DataFrame) -> DataFrame:
    """Append a sparse binary vector of each hotel's hashed ``words`` to ``features``."""
    hashing_tf = HashingTF(inputCol="words", outputCol="flags", binary=True)
    hashed = hashing_tf.setNumFeatures(_PRICE_WORD_BUCKETS).transform(hotels)
    assembler = VectorAssembler(inputCols=["numbers", "flags"], outputCol="features")
    return assembler.transform(hashed.withColumnRenamed("features", "numbers"))


def _adjust_for_price_level(
    predictions: DataFrame, location_keys: Sequence[str]
) -> DataFrame:
    offset = F.sum(F.col("label") - F.col("prediction")) / (F.count("*") + _PLACE_PRIOR)
    offsets = (
        predictions.where(_TRAIN_FILTER)
        .groupBy(*location_keys)
        .agg(offset.alias("level"))
    )
    adjusted = F.col("prediction") + F.coalesce("level", F.lit(0.0))
    return (
        skew_join(predictions, offsets, location_keys, "left")
        .withColumn("prediction", adjusted)
        .drop("level")
    )


def rerank(
    searches: DataFrame,
    views: DataFrame,
    docs: DataFrame,
    stored_index: SearchIndex | None = None,
) -> DataFrame:
    """Rerank cards by predicted click probability for each search with an opened card.

    Uses logistic regression on per-field relevance, hotel rating and display position.
    """
    viewed_searches = searches.join(
        views.select("request_id").distinct(), "request_id", "left_semi"
    )
    index, pages = together(
        docs.sparkSession,
        lambda: stored_index or SearchIndex.of(docs),
        lambda: Pages.of(viewed_searches),
    )
    # Each window partition is bounded by the search's page size.
    request_window = Window.partitionBy("request_id")
    cards = materialize(
        mark_opened(pages.serve(docs, index, "rate"), views)
        .withColumn("fruitful", F.max("opened").over(request_window))
        .where("fruitful")
        .withColumns({"label": F.col("opened").cast("double"), "rate": known("rate")})
        .withColumn("role", _assign_split("request_id"))
    )
    max_score = F.greatest(F.max("score").over(request_window), F.lit(1e-6))
    features = [
        *(F.col(field) for field in SEARCHED_FIELDS),
        *(F.col(field) / max_score for field in SEARCHED_FIELDS),
        *_impute_with_indicator("rate", 0.0),
        F.log(F.row_number().over(request_window.orderBy("rank"))),
    ]
    scored_cards = cards.join(
        _compute_field_relevance(cards, pages, index), ["request_id", "doc_id"]
    )
    examples = materialize(
        scored_cards.withColumn("features", _assemble_vector(features))
    )
    estimator = GeneralizedLinearRegression(family="binomial", regParam=1e-4, tol=1e-3)
    rerank_window = request_window.orderBy(F.desc("prediction"), "rank")
    return _fit_and_predict(examples, estimator, default=F.lit(0.0)).select(
        "request_id",
        "doc_id",
        "role",
        "opened",
        F.col("rank").alias("base_rank"),
        F.row_number().over(rerank_window).alias("new_rank"),
    )


def _compute_field_relevance(
    cards: DataFrame, pages: Pages, index: SearchIndex
) -> DataFrame:
    """Compute each card's relevance to its query, with one column per searched field."""
    terms = skew_join(pages.ranks, pages.terms, "query_id").select(
        "request_id", "term", "weight"
    )
    card_terms = cards.select("request_id", "doc_id").join(terms, "request_id")
    field = F.col("field")
    weighted_score = F.col("weight") * F.col("score")
    return (
        skew_join(card_terms, index.term_scores(pages.terms), ["term", "doc_id"])
        .groupBy("request_id", "doc_id")
        .agg(
            *(
                round_to_six_places(sum_if(field == name, weighted_score)).alias(name)
                for name in SEARCHED_FIELDS
            )
        )
    )
