"""Fetch log reports: page snapshots, request failures and selector drift."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayatlas.functions.numbers import utc_day
from stayatlas.operators.elements import Selectors, match_stage_selectors
from stayatlas.operators.extraction import RESPONSE_COLUMNS, latest_pages
from stayatlas.operators.groups import latest
from stayatlas.operators.joins import skew_join
from stayatlas.schemas import OK
from stayatlas.sources.scratch import materialize

_PAGE_KEY = ["stage", "url"]


def outcome() -> Column:
    """Classify a request as 'no_answer', 'http_error', 'empty' or 'ok'."""
    html = F.col("html")
    is_success = F.col("status").between(200, 299).eqNullSafe(True)
    return (
        F.when(html.isNull(), "no_answer")
        .when(~is_success, "http_error")
        .when(html == "", "empty")
        .otherwise(OK)
    )


def snapshot(fetches: DataFrame) -> DataFrame:
    """Return ``attempts``, ``failures`` and the latest page, if any, per stage and URL."""
    has_response = F.col("html").isNotNull()
    attempts = fetches.select(
        *_PAGE_KEY, "fetch_id", has_response.alias("answered")
    ).distinct()
    counts = attempts.groupBy(*_PAGE_KEY).agg(
        F.count("*").alias("attempts"), F.count_if(~F.col("answered")).alias("failures")
    )
    pages = latest_pages(
        fetches.where(has_response).select(*RESPONSE_COLUMNS, "status", "html")
    )
    # Force a sort-merge join: HTML compresses so well that Spark may underestimate its size and
    # broadcast it.
    return counts.join(pages.hint("merge"), _PAGE_KEY, "left")


def failure_report(fetches: DataFrame) -> DataFrame:
    """Aggregate request counts, URL counts and response times by UTC day, stage and outcome."""
    requests = fetches.select(
        *_PAGE_KEY,
        "fetch_id",
        "elapsed_ms",
        utc_day("fetched_at").alias("day"),
        outcome().alias("outcome"),
    ).distinct()
    report = requests.groupBy("day", "stage", "outcome").agg(
        F.count("*").alias("fetches"),
        F.count_distinct("url").alias("urls"),
        F.avg("elapsed_ms").alias("mean_ms"),
        F.max("elapsed_ms").alias("max_ms"),
    )
    share = F.col("fetches") / F.sum("fetches").over(Window.partitionBy("day", "stage"))
    return report.select(
        "day",
        "stage",
        "outcome",
        "fetches",
        "urls",
        share.alias("share"),
        "mean_ms",
        "max_ms",
    )


def urls_to_retry(fetches: DataFrame) -> DataFrame:
    """Return URLs whose latest outcome is not 'ok', counting failures since the last success."""
    fetch_order = F.struct("fetched_at", "fetch_id")
    attempts = materialize(
        fetches.select(
            *RESPONSE_COLUMNS, "status", "error", (outcome() == OK).alias("good")
        )
    )
    last_success = F.max(F.when(F.col("good"), fetch_order)).alias("last_good")
    failing_urls = (
        latest(attempts, _PAGE_KEY, ["fetched_at", "fetch_id"], last_success)
        .where(~F.col("good"))
        .select(
            *_PAGE_KEY,
            "last_good",
            F.col("last_good.fetched_at").alias("last_good_at"),
            F.col("fetched_at").alias("last_tried_at"),
            F.col("status").alias("last_status"),
            F.col("error").alias("last_error"),
        )
    )
    state_columns = ["last_good_at", "last_tried_at", "last_status", "last_error"]
    return (
        skew_join(attempts.where(~F.col("good")), failing_urls, _PAGE_KEY)
        .where(F.col("last_good").isNull() | (fetch_order > F.col("last_good")))
        .groupBy(*_PAGE_KEY, *state_columns)
        .agg(F.count_distinct("fetch_id").alias("failures"))
        .select(*_PAGE_KEY, "failures", *state_columns)
    )


def selector_drift(fetches: DataFrame, selectors: Selectors) -> DataFrame:
    """Compute each selector's match rate over successful responses, per UTC day."""
    successful_fetches = fetches.where(outcome() == OK).select(
        "fetch_id", "stage", utc_day("fetched_at").alias("day"), "html"
    )
    checks = (
        match_stage_selectors(successful_fetches, selectors, later_texts=False)
        .select("fetch_id", "day", F.explode("matches").alias("selector", "found"))
        .withColumn("found", F.size("found") > 0)
        .distinct()
    )
    daily_counts = checks.groupBy("selector", "day").agg(
        F.count("*").alias("responses"), F.count_if("found").alias("matched")
    )
    selector_window = Window.partitionBy("selector").orderBy("day")
    prior_days = selector_window.rowsBetween(Window.unboundedPreceding, -1)
    return daily_counts.withColumns(
        {
            "share": F.col("matched") / F.col("responses"),
            "earlier_share": F.sum("matched").over(prior_days)
            / F.sum("responses").over(prior_days),
        }
    )
