"""Jobs that build the site's serving views and publish data to its servers."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayatlas.operators import cards
from stayatlas.sources import files, servers
from stayatlas.sources.http import DEFAULT_CLIENT, HttpClient
from stayatlas.sources.inputs import read_input
from stayatlas.sources.table import Workspace

_TARGETS = {
    "search": ("hotel_docs", servers.bulk_actions, servers.send_documents),
    "series": ("activity_points", servers.protocol_lines, servers.send_activity),
}


def result_cards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a result card with stars, cover, price and links for each non-placeholder doc.

    The rating is rounded to the nearest integer, and each point is half a star. The cover is the
    first picture. Cards are not deduplicated by URL.
    """
    cards_df = cards.result_cards(read_input(spark, data_dir, "hotel_docs"))
    return Workspace(spark, out_dir).publish("cards", cards_df)


def picture_gallery(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every doc's gallery slides with their captions.

    Null, empty and '#' pictures are skipped, but still count in titles such as '2 / 5'.
    """
    return cards.picture_gallery(read_input(spark, data_dir, "hotel_docs"))


def format_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render stored descriptions as HTML for the detail view.

    The text is trimmed and escaped. Newlines become blank lines, except in the trailing list of
    languages and facts, which uses single line breaks.
    """
    return cards.format_descriptions(read_input(spark, data_dir, "hotel_docs"))


def publish_to_servers(
    spark: SparkSession,
    data_dir: str,
    search_url: str,
    series_url: str,
    credentials_file: str | None = None,
    out_dir: str | None = None,
    client: HttpClient = DEFAULT_CLIENT,
    connections: int | None = None,
    only_rejected: bool = False,
) -> DataFrame:
    """Send docs to a search server's bulk endpoint and activity to a time-series write endpoint.

    ``credentials_file`` contains a JSON object with an Authorization header under 'search',
    'series' or both. ``connections`` limits concurrent connections per server. Stored receipts
    include the keys of rejected records; set ``only_rejected`` to retry just those records.
    Returns totals per target.
    """
    credentials = (
        json.loads(files.read_text(spark, credentials_file)) if credentials_file else {}
    )
    receipts = Workspace(spark, out_dir).table("receipts")

    def send_to(target: str, url: str) -> DataFrame:
        table, build_payloads, send = _TARGETS[target]
        payloads = build_payloads(read_input(spark, data_dir, table, spread=True))
        if only_rejected:
            prev_receipts = receipts.read().where(F.col("target") == target)
            rejected_keys = prev_receipts.select(
                F.explode("rejected").alias("key")
            ).hint("merge")
            payloads = payloads.join(rejected_keys, "key", "left_semi")
        server = servers.Server(
            url, client.authorized(credentials.get(target)), connections
        )
        return send(payloads, server).withColumn("target", F.lit(target))

    receipts.replace(send_to("search", search_url).union(send_to("series", series_url)))
    return (
        receipts.read()
        .groupBy("target")
        .agg(
            F.count("*").alias("requests"),
            F.sum("records").alias("records"),
            F.sum(F.size("rejected")).alias("rejected"),
        )
    )
