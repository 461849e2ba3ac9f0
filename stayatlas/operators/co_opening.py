"""Exact co-occurrence counts for hotel views, without a pair explosion from bot traffic.

URL pairs are enumerated only for requests that opened few URLs. For large (``crowded``) requests,
URLs that appear in the same set of requests form an equivalence class. Pairs are then counted
between classes, and only the first few URLs of each class are top-k candidates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayatlas.functions.record import has_real_url
from stayatlas.operators.groups import salt, top_k
from stayatlas.operators.joins import fan_out_join, skew_join
from stayatlas.sources.scratch import materialize

_CLASS_STRIPES = 64


def top_co_opened_hotels(
    views: DataFrame, docs: DataFrame, k: int = 5, most_listed: int = 50
) -> DataFrame:
    """For each ``url``, return the ``k`` other URLs most often opened in the same request.

    ``together`` counts the requests that opened both URLs, and ``share`` is that count as a
    fraction of all requests that opened ``url``.
    """
    urls = docs.where(has_real_url()).select("doc_id", "url")
    clicks = skew_join(views.select("request_id", "doc_id").dropna(), urls, "doc_id")
    clicks = clicks.select("request_id", "url").distinct()
    size_flags = clicks.groupBy("request_id").agg(
        (F.count("*") > most_listed).alias("crowded")
    )
    clicks = materialize(skew_join(clicks, size_flags, "request_id"))
    class_hash = F.bit_xor(F.when(F.col("crowded"), F.xxhash64("request_id"))).alias(
        "class"
    )
    hotels = materialize(
        clicks.groupBy("url").agg(F.count("*").alias("requests"), class_hash)
    )

    pairs = (
        clicks.where("NOT crowded")
        .groupBy("request_id")
        .agg(F.collect_list("url").alias("urls"))
        .withColumn("url", F.explode("urls"))
        .select("url", F.explode("urls").alias("other_url"))
        .groupBy("url", "other_url")
        .agg(F.count("*").alias("together"))
    )
    pairs = _add_large_request_pairs(pairs, clicks.where("crowded"), hotels.dropna(), k)
    ranked = top_k(
        pairs.where("url != other_url"), ["url"], [F.desc("together")], "other_url", k
    )
    return ranked.join(hotels, "url").selectExpr(
        "url", "rank", "other_url", "together", "together / requests AS share"
    )


def _add_large_request_pairs(
    pairs: DataFrame, clicks: DataFrame, hotels: DataFrame, k: int
) -> DataFrame:
    """Add large-request counts to ``pairs``, plus the top pairs found only in large requests."""
    classes = hotels.select("url", "class")
    other_classes = classes.toDF("other_url", "other_class")
    memberships = (
        skew_join(clicks, classes, "url").select("request_id", "class").distinct()
    )
    right = memberships.toDF("request_id", "other_class")
    class_pairs = materialize(
        fan_out_join(
            memberships, right, ["request_id"], salt("other_class", _CLASS_STRIPES)
        )
        .groupBy("class", "other_class")
        .agg(F.count("*").alias("shared"))
    )
    pairs_with_classes = skew_join(
        skew_join(pairs, classes, "url"), other_classes, "other_url"
    )
    matched_pairs = skew_join(pairs_with_classes, class_pairs, ["class", "other_class"])
    # Take k + 1, since the candidates from a URL's own class may include the URL itself.
    top_urls = top_k(other_classes, ["other_class"], [], "other_url", k + 1).drop(
        "rank"
    )
    candidates = skew_join(class_pairs, top_urls, "other_class")
    candidates = top_k(candidates, ["class"], [F.desc("shared")], "other_url", k + 1)
    return (
        pairs.union(matched_pairs.selectExpr("url", "other_url", "together + shared"))
        .union(
            skew_join(classes, candidates, "class").select("url", "other_url", "shared")
        )
        .groupBy("url", "other_url")
        .agg(F.max("together").alias("together"))
    )
