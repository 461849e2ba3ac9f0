"""Streaming jobs over the activity points and responses of a running crawl."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayatlas.functions.numbers import seconds_between, time_bucket
from stayatlas.operators.activity import sliding_rates
from stayatlas.operators.extraction import extract_responses
from stayatlas.operators.groups import earliest, latest
from stayatlas.operators.joins import skew_join, within_range_of
from stayatlas.operators.ordered import OrderedGroups, after
from stayatlas.schemas import FETCH_FAILED, HOTELS, REVIEWS
from stayatlas.site_profile import DEFAULT_SITE, SiteProfile
from stayatlas.sources.incremental import IncrementalTable
from stayatlas.sources.profiles import load_site_profile
from stayatlas.sources.table import Workspace
from stayatlas.streaming.base import FirstDeliveries, StreamJob

_RATE_KEY = ("window_start", "run_id", "stage")


class ActivityRates(StreamJob):
    """Counts pages per run and stage in sliding windows, including arbitrarily late points."""

    table = "activity_points"

    def __init__(self, workspace: Workspace):
        super().__init__(workspace)
        self._points = FirstDeliveries(workspace, "points", "point_id")
        self._rates = IncrementalTable(
            workspace,
            "rates",
            lambda df: df.groupBy(*_RATE_KEY).agg(F.sum("pages").alias("pages")),
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        self._rates.add(sliding_rates(self._points.of(batch, label)), label)

    def result(self) -> DataFrame:
        return self._rates.current()


class WatermarkedActivityRates(StreamJob):
    """Like `ActivityRates`, but deduplicates with a watermark instead of a table of all points.

    Spark keeps IDs and windows in state for ``lateness`` (e.g. '3 days') and drops points that
    arrive later than that.
    """

    table = "activity_points"
    output_mode = "update"

    def __init__(self, workspace: Workspace, lateness: str):
        super().__init__(workspace)
        self._lateness = lateness
        self._rates = IncrementalTable(
            workspace, "rates", lambda df: latest(df, _RATE_KEY, ["points"])
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        watermarked = stream.withWatermark("ts", self._lateness)
        return sliding_rates(watermarked.dropDuplicates(["point_id", "ts"]))

    def apply(self, batch: DataFrame, label: str) -> None:
        if label in self._rates.segments():
            # Force evaluation of a replayed batch: Spark commits state only when a batch is computed.
            batch.write.format("noop").mode("append").save()
        self._rates.add(batch, label)

    def result(self) -> DataFrame:
        return self._rates.current().drop("points")


class HotelDetails(StreamJob):
    """Maintains the details extracted from the latest response for each hotel URL."""

    table = "fetches"

    def __init__(self, workspace: Workspace, site: SiteProfile = DEFAULT_SITE):
        super().__init__(workspace)
        self._site = site
        self._details = IncrementalTable(
            workspace,
            "details",
            lambda df: latest(df, ["url"], ["fetched_at", "fetch_id"]),
        )

    def relevant(self, df: DataFrame) -> DataFrame:
        return _filter_fetches_with_html(df, HOTELS)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return extract_responses(stream, [HOTELS], self._site).select(
            "url", "fetch_id", "fetched_at", "details.page_status", "details.values.*"
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        self._details.add(batch, label)

    def result(self) -> DataFrame:
        return self._details.current()


class ReviewPairs(StreamJob):
    """Joins each parseable hotel response to its next review response within ``wait_seconds``.

    Each batch recomputes matches only for its review URLs in the same or adjacent time buckets.
    The forward as-of join sorts responses by time and looks ahead to the next review, avoiding a
    many-to-many join when hotels share a review page. The earliest match across batches is kept.
    """

    table = "fetches"

    def __init__(
        self,
        workspace: Workspace,
        site: SiteProfile = DEFAULT_SITE,
        wait_seconds: int = 300,
    ):
        super().__init__(workspace)
        self._site, self._wait = site, wait_seconds
        self._responses = IncrementalTable(workspace, "responses")
        self._pairs = IncrementalTable(
            workspace,
            "pairs",
            lambda df: earliest(df, ["fetch_id"], [F.isnull("partner"), "partner"]),
        )

    def relevant(self, df: DataFrame) -> DataFrame:
        return _filter_fetches_with_html(df, HOTELS, REVIEWS)

    def prepare(self, stream: DataFrame) -> DataFrame:
        is_review = F.col("stage") == REVIEWS
        review = F.struct(
            "fetched_at",
            "fetch_id",
            "review.review_status",
            "review.values.review_total",
            "review.values.hotel_clean",
        )
        reviews_url = F.when(is_review, F.col("url")).otherwise(
            F.col("details.values.reviews_url")
        )
        responses = extract_responses(stream, [HOTELS, REVIEWS], self._site).select(
            "fetch_id",
            "fetched_at",
            "url",
            reviews_url.alias("reviews_url"),
            time_bucket("fetched_at", self._wait).alias("slot"),
            is_review.alias("is_review"),
            F.when(is_review, review).alias("review"),
        )
        return responses.where(F.col("reviews_url").isNotNull())

    def apply(self, batch: DataFrame, label: str) -> None:
        nearby_buckets = F.explode(
            F.sequence(F.col("slot") - 1, F.col("slot") + 1)
        ).alias("slot")
        affected_keys = self._responses.add(batch, label).select(
            "reviews_url", nearby_buckets
        )
        candidates = self._responses.read().where(
            within_range_of(affected_keys, "slot")
        )
        affected = skew_join(
            candidates, affected_keys.distinct(), ["reviews_url", "slot"], "left_semi"
        )
        hotels = (
            OrderedGroups.of(
                affected, ["reviews_url"], ["fetched_at", "is_review", "fetch_id"]
            )
            .with_running(next=after(F.min, F.col("review")))
            .rows.where(~F.col("is_review"))
        )
        within_tolerance = (
            seconds_between("fetched_at", "next.fetched_at") <= self._wait
        )
        matched_review = F.when(within_tolerance, F.col("next")).alias("partner")
        self._pairs.add(
            hotels.select("fetch_id", "url", "reviews_url", matched_review), label
        )

    def result(self) -> DataFrame:
        return self._pairs.current().select(
            "fetch_id",
            "url",
            "reviews_url",
            F.col("partner.fetch_id").alias("review_fetch_id"),
            F.coalesce("partner.review_status", F.lit(FETCH_FAILED)).alias(
                "review_status"
            ),
            "partner.review_total",
            "partner.hotel_clean",
        )


def _filter_fetches_with_html(fetches: DataFrame, *stages: str) -> DataFrame:
    condition = F.col("stage").isin(*stages) & F.col("html").isNotNull()
    return fetches.where(condition).select(
        "fetch_id", "stage", "url", "fetched_at", "html"
    )


def stream_activity_rates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lateness: str | None = None,
) -> DataFrame:
    """Stream activity points into a table of page counts per stage in sliding windows.

    All points are counted unless ``lateness`` sets a watermark delay, such as '3 days'.
    """
    workspace = Workspace(spark, out_dir)
    job = (
        WatermarkedActivityRates(workspace, lateness)
        if lateness
        else ActivityRates(workspace)
    )
    return job.backfill(data_dir)


def stream_hotel_details(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the fetch log into a table of each hotel page's current details.

    Keeps the latest response per URL, even if it cannot be parsed. Older responses that arrive
    late are ignored.
    """
    site = load_site_profile(spark, data_dir)
    return HotelDetails(Workspace(spark, out_dir), site).backfill(data_dir)


def stream_review_join(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the fetch log, joining each hotel page to the next fetch of its review page.

    Returns one row per parseable hotel response, with status 'fetch_failed' if no review response
    follows within five minutes. Either side of the join may arrive first.
    """
    site = load_site_profile(spark, data_dir)
    return ReviewPairs(Workspace(spark, out_dir), site).backfill(data_dir)
