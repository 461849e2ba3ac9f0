"""Hotel statistics and rankings by city and country. Both keys can be heavily skewed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayatlas.functions.geo import AXES, distance_km, position
from stayatlas.functions.record import dollars, has_valid_coordinates, known
from stayatlas.operators.groups import top_k
from stayatlas.operators.joins import skew_join
from stayatlas.operators.ordered import OrderedGroups, before, exact_medians
from stayatlas.operators.records import get_current_hotels
from stayatlas.schemas import SCORES
from stayatlas.sources.scratch import materialize

CITY_KEY = ["country", "city"]
_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def _hotels_in_cities(docs: DataFrame, *columns: Column | str) -> DataFrame:
    return get_current_hotels(docs, *CITY_KEY, *columns).dropna(subset=CITY_KEY)


def rollup(docs: DataFrame) -> DataFrame:
    """Roll up hotel count, mean rating and exact median price to city, country and world level."""
    by_price = materialize(
        get_current_hotels(docs, *CITY_KEY, known("rate"), dollars())
        .groupBy(*CITY_KEY, "dollars")
        .agg(
            F.count("*").alias("hotels"),
            F.count("rate").alias("rated"),
            F.sum("rate").alias("rates"),
        )
    )
    level = F.col("level")
    group_keys = ["level", *CITY_KEY]
    by_level = by_price.withColumn(
        "level", F.explode(F.lit(["city", "country", "world"]))
    )
    by_level = by_level.withColumns(
        {
            "country": F.when(level != "world", F.col("country")),
            "city": F.when(level == "city", F.col("city")),
        }
    )
    medians = exact_medians(by_level, group_keys, "dollars", weight=F.col("hotels"))
    # Emit the world-level row even when the store is empty.
    world_row = docs.sparkSession.range(1, numPartitions=1).select(
        F.lit("world").alias("level")
    )

    def sum_or_zero(column: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0))

    return (
        by_level.unionByName(medians, allowMissingColumns=True)
        .unionByName(world_row, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            sum_or_zero("hotels").alias("hotels"),
            sum_or_zero("rated").alias("rated"),
            sum_or_zero("count").alias("priced"),
            F.try_divide(F.sum("rates"), F.sum("rated")).alias("mean_rate"),
            F.max("median").alias("median_dollars"),
        )
    )


def price_quantiles(docs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate price quantiles per country, with relative rank error up to ~``1 / accuracy``."""
    prices = get_current_hotels(docs, "country", dollars()).dropna(subset=["dollars"])
    quantiles = prices.groupBy("country").agg(
        F.count("*").alias("priced"),
        F.percentile_approx("dollars", list(_QUANTILES.values()), accuracy).alias(
            "bands"
        ),
    )
    return quantiles.select(
        "country",
        "priced",
        *(F.get("bands", i).alias(name) for i, name in enumerate(_QUANTILES)),
    )


def top_hotels(docs: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` hotels per city by rating and by each of the seven review scores."""
    aspects = ["rate", *SCORES]
    scores = (
        _hotels_in_cities(docs, *map(known, aspects))
        .unpivot([*CITY_KEY, "doc_id"], aspects, "aspect", "score")
        .dropna(subset=["score"])
    )
    ranked = top_k(scores, [*CITY_KEY, "aspect"], [F.desc("score")], "doc_id", k)
    return ranked.select(*CITY_KEY, "aspect", "rank", "doc_id", "score")


def best_value(docs: DataFrame) -> DataFrame:
    """Return the hotels on each city's Pareto frontier of price and rating.

    Uses a running maximum instead of pairwise comparisons: the best rating at a given price must
    exceed the best rating at all lower prices.
    """
    hotels = materialize(
        _hotels_in_cities(docs, dollars(), known("rate")).drop("url").dropna()
    )
    best_at_price = hotels.groupBy(*CITY_KEY, "dollars").agg(
        F.max("rate").alias("rate")
    )
    pareto_frontier = (
        OrderedGroups.of(best_at_price, CITY_KEY, ["dollars"])
        .with_running(cheaper=before(F.max, F.col("rate")))
        .rows.where(F.isnull("cheaper") | (F.col("rate") > F.col("cheaper")))
    )
    pareto_hotels = skew_join(
        hotels, pareto_frontier, [*CITY_KEY, "dollars", "rate"], "left_semi"
    )
    return pareto_hotels.select("doc_id", *CITY_KEY, "dollars", "rate")


def find_location_outliers(
    docs: DataFrame, radius_km: float = 100.0, min_hotels: int = 3
) -> DataFrame:
    """Find hotels more than ``radius_km`` from the median position of their city's hotels.

    ``swapped`` is true if swapping latitude and longitude would put the hotel within the radius.
    """
    geocoded = _hotels_in_cities(docs, "latitude", "longitude").where(
        has_valid_coordinates()
    )
    hotels = materialize(geocoded.drop("url").withColumn("position", position()))
    by_axis = hotels.select(*CITY_KEY, "position.*").unpivot(
        CITY_KEY, list(AXES), "axis", "metres"
    )
    centre = F.struct(
        *(
            F.max(F.when(F.col("axis") == axis, F.col("median"))).alias(axis)
            for axis in AXES
        )
    )
    city_centres = (
        exact_medians(by_axis, [*CITY_KEY, "axis"], "metres")
        .groupBy(*CITY_KEY)
        .agg(F.max("count").alias("city_hotels"), centre.alias("centre"))
        .where(F.col("city_hotels") >= min_hotels)
    )
    is_swapped = (F.abs("longitude") <= 90) & (
        distance_km("mirrored", "centre") <= radius_km
    )
    return (
        skew_join(hotels, city_centres, CITY_KEY)
        .withColumn("distance_km", distance_km("position", "centre"))
        .where(F.col("distance_km") > radius_km)
        .withColumn("mirrored", position("longitude", "latitude"))
        .select(
            "doc_id",
            *CITY_KEY,
            "city_hotels",
            "distance_km",
            is_swapped.alias("swapped"),
        )
    )
