"""Serving views for hotel records: result cards, galleries and descriptions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayatlas.functions.display import (
    escape_and_trim,
    newlines_to_html,
    share_link,
    star_ratings,
)
from stayatlas.functions.record import is_picture
from stayatlas.operators.records import drop_placeholders


def result_cards(docs: DataFrame) -> DataFrame:
    """Build a card for each non-placeholder document, using its first picture as the cover."""
    return drop_placeholders(docs).select(
        "doc_id",
        "name",
        "address",
        "rate",
        *star_ratings("rate"),
        "price",
        F.get("pictures", 0).alias("cover"),
        "url",
        "reviews_url",
        share_link().alias("share_link"),
    )


def picture_gallery(docs: DataFrame) -> DataFrame:
    """Return one slide per valid picture. Titles such as '2 / 5' also count invalid pictures."""
    slides = docs.select(
        "doc_id",
        F.size("pictures").alias("slides"),
        F.posexplode("pictures").alias("pos", "href"),
    )
    slide = F.col("pos") + 1
    return slides.where(is_picture(F.col("href"))).select(
        "doc_id",
        slide.alias("slide"),
        "href",
        F.concat_ws(" / ", slide, "slides").alias("title"),
    )


def format_descriptions(docs: DataFrame) -> DataFrame:
    """Render each document's plain-text description as HTML for the detail view."""
    escaped = docs.select("doc_id", escape_and_trim("description").alias("text"))
    return escaped.select(
        "doc_id", newlines_to_html(F.col("text")).alias("description_html")
    )
