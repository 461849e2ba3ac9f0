"""Deduplicates and upserts hotel records, and converts between typed and sentinel-encoded forms."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayatlas.functions.record import (
    dollars,
    has_real_url,
    has_valid_coordinates,
    is_placeholder,
    known,
    page_status,
    review_status,
)
from stayatlas.operators.groups import earliest, latest
from stayatlas.schemas import (
    ABSENT,
    FIELD_TYPES,
    FIELDS,
    NO_PRICE,
    OK,
    PAGE_UNREADABLE,
    PARSE_FAILED,
    PLACEHOLDER_URL,
    REVIEWS_UNREADABLE,
    SCORES,
    SCORES_MISSING,
)

STORE_ORDER = ("stored_at", "doc_id")


def get_current_hotels(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Return url, doc_id and ``columns`` from the latest doc for each real url."""
    extra_cols = [
        column
        for column in columns
        if not (isinstance(column, str) and column == "url")
    ]
    projected = docs.where(has_real_url()).select("url", *STORE_ORDER, *extra_cols)
    return latest(projected, ["url"], STORE_ORDER).drop("stored_at")


def compact(docs: DataFrame) -> DataFrame:
    """Return the full latest doc for each real url, adding ``copies`` and ``first_stored_at``."""
    copies = F.count("*").alias("copies")
    first_stored_at = F.min("stored_at").alias("first_stored_at")
    return latest(
        docs.where(has_real_url()), ["url"], STORE_ORDER, copies, first_stored_at
    )


def drop_placeholders(docs: DataFrame) -> DataFrame:
    """Filter out placeholder rows, which must not be shown to visitors."""
    return docs.where(~is_placeholder())


def encode_sentinels(records: DataFrame) -> DataFrame:
    """Convert typed records to the store schema, encoding missing values as sentinels.

    The output has ``chunk`` and the 19 fields. A record whose page failed becomes a placeholder
    that keeps only its country, city and name.
    """
    page = F.col("page_status")
    review = F.col("review_status")

    def when_page_ok(value: Column, placeholder: Column | str | int) -> Column:
        return F.when(page == OK, value).otherwise(placeholder)

    def encode_score(name: str, sentinel: Column | int) -> Column:
        return F.when(review == OK, F.coalesce(name, F.lit(ABSENT))).otherwise(sentinel)

    failure_code = (
        F.when(page == PARSE_FAILED, PAGE_UNREADABLE)
        .when(review == PARSE_FAILED, REVIEWS_UNREADABLE)
        .otherwise(SCORES_MISSING)
    )
    encoded = {name: F.col(name) for name in ("country", "city", "name")}
    encoded |= {
        name: when_page_ok(F.col(name), "")
        for name in ("address", "description", "reviews_url")
    }
    encoded |= {
        name: when_page_ok(F.coalesce(name, F.lit(ABSENT)), 0)
        for name in ("latitude", "longitude", "rate")
    }
    encoded |= {name: encode_score(name, SCORES_MISSING) for name in SCORES}
    encoded |= {
        "url": when_page_ok(F.col("url"), PLACEHOLDER_URL),
        "pictures": when_page_ok(F.col("pictures"), F.array()),
        "hotel_clean": encode_score("hotel_clean", failure_code),
        "price": F.coalesce("price", F.lit(NO_PRICE)),
    }
    return records.select(
        "chunk",
        *(encoded[name].cast(dtype).alias(name) for name, dtype in FIELD_TYPES.items()),
    )


def decode_sentinels(docs: DataFrame) -> DataFrame:
    """Decode sentinels in numeric fields to nulls and status columns, and parse the price."""
    decoded = {
        "review_status": review_status(),
        **{
            axis: F.when(has_valid_coordinates(), F.col(axis).cast("double"))
            for axis in ("latitude", "longitude")
        },
        **{name: known(name).cast("double") for name in ("rate", *SCORES)},
        "price": F.nullif("price", F.lit(NO_PRICE)),
        "dollars": dollars(),
    }
    is_fetched = ~is_placeholder()
    return docs.select(
        "doc_id",
        page_status().alias("page_status"),
        *(F.when(is_fetched, value).alias(name) for name, value in decoded.items()),
    )


def deduplicate_by_url(records: DataFrame) -> DataFrame:
    """Keep the first crawled record per real url, sorted by country, city and name, nulls last."""
    nulls_last = [
        expr for name in ("country", "city", "name") for expr in (F.isnull(name), name)
    ]
    return earliest(records.where(has_real_url()).select(*FIELDS), ["url"], nulls_last)


def upsert_by_url(hotels: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert ``changes`` into ``hotels``. Both must be unique by url.

    The ``action`` column marks each row as kept, updated or inserted.
    """
    combined = hotels.select(*FIELDS, F.lit(False).alias("changed")).unionByName(
        changes.select(*FIELDS, F.lit(True).alias("changed"))
    )
    merged = latest(combined, ["url"], ["changed"], F.count("*").alias("versions"))
    action = (
        F.when(~F.col("changed"), "kept")
        .when(F.col("versions") > 1, "updated")
        .otherwise("inserted")
    )
    return merged.select(*FIELDS, action.alias("action"))
