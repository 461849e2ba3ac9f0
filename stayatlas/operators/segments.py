"""Deterministic k-means clustering of hotels by review scores.

MLlib samples its initial centroids per partition, so its result depends on the file layout. Here
they are sampled by hashing the points, so the same input always produces the same segments.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayatlas.functions.record import known
from stayatlas.operators.records import get_current_hotels
from stayatlas.schemas import SCORES
from stayatlas.sources.scratch import materialize

Points = list[tuple[float, ...]]


def score_segments(docs: DataFrame, k: int = 5, tolerance: float = 0.02) -> DataFrame:
    """Assign each hotel with all seven scores a ``segment`` and a ``distance`` to its mean.

    Iterates until the fraction of hotels closer to another segment's mean is at most ``tolerance``.
    """
    scores = (known(score).cast("double").alias(score) for score in SCORES)
    points = materialize(get_current_hotels(docs, *scores).drop("url").dropna())
    centroids = _seed_centroids(points, [], k) or [(0.0,) * len(SCORES)]
    means, _ = _update_centroids(points, centroids, centroids)
    while means:
        next_centroids = _seed_centroids(points, means, len(centroids))
        next_means, reassigned_fraction = _update_centroids(
            points, next_centroids, centroids
        )
        if len(means) == len(centroids) and reassigned_fraction <= tolerance:
            break
        centroids, means = next_centroids, next_means
    squared_distances = F.array(
        *map(F.expr, _squared_distance_exprs(means or centroids))
    )
    distance = F.sqrt(F.get(squared_distances, "segment")).alias("distance")
    segmented = points.withColumn("segment", _nearest_centroid(centroids)["segment"])
    return segmented.select("doc_id", "segment", distance)


def _squared_distance_exprs(centroids: Points) -> list[str]:
    return [
        " + ".join(
            f"pow({score} - {value!r}D, 2D)" for score, value in zip(SCORES, centroid)
        )
        for centroid in centroids
    ]


def _nearest_centroid(centroids: Points) -> Column:
    """Return the nearest centroid's squared distance (``square``) and index (``segment``)."""
    candidates = (
        f"struct({squared_distance} AS square, {index} AS segment)"
        for index, squared_distance in enumerate(_squared_distance_exprs(centroids))
    )
    return F.array_min(F.array(*map(F.expr, candidates)))


def _seed_centroids(points: DataFrame, centroids: Points, k: int) -> Points:
    """Extend ``centroids`` to at most ``k`` using k-means++ initialisation.

    Points are sampled in proportion to their squared distance from the nearest centroid.
    """
    centroids = list(centroids)
    while len(centroids) < k:
        weight = _nearest_centroid(centroids)["square"] if centroids else F.lit(1.0)
        uniform = (
            F.pmod(F.xxhash64(F.lit(len(centroids)), *SCORES), 2**52) + 1
        ) / 2**52
        candidates = points.where(weight > 0).orderBy(-F.log(uniform) / weight, *SCORES)
        sampled = candidates.select(*SCORES).first()
        if sampled is None:
            break
        centroids.append(tuple(sampled))
    return centroids


def _update_centroids(
    points: DataFrame, centroids: Points, previous: Points
) -> tuple[Points, float]:
    """Return the means of the non-empty clusters and the fraction of points reassigned."""
    clusters = (
        points.withColumn("segment", _nearest_centroid(centroids)["segment"])
        .groupBy("segment")
        .agg(
            F.struct(*map(F.avg, SCORES)).alias("mean"),
            F.count("*").alias("points"),
            F.count_if(
                F.col("segment") != _nearest_centroid(previous)["segment"]
            ).alias("moved"),
        )
        .collect()
    )
    reassigned_fraction = sum(row.moved for row in clusters) / max(
        1, sum(row.points for row in clusters)
    )
    return [tuple(row.mean) for row in sorted(clusters)], reassigned_fraction
