"""Column expressions for interpreting stored hotel records. Predicates never return null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stayatlas.functions.text import first_capture
from stayatlas.schemas import (
    ABSENT,
    FETCH_FAILED,
    OK,
    PAGE_UNREADABLE,
    PARSE_FAILED,
    PLACEHOLDER_URL,
    REVIEWS_UNREADABLE,
    SCORES_MISSING,
)

_DOLLAR_LABEL = r"\AFrom \$([0-9]{1,9}|[0-9]{1,3}(?:,[0-9]{3}){1,2})\z"


def is_placeholder() -> Column:
    """Check whether the record is a placeholder for a hotel page that failed to fetch or parse."""
    return F.col("url").eqNullSafe(PLACEHOLDER_URL)


def has_real_url() -> Column:
    url = F.col("url")
    return url.isNotNull() & (url != PLACEHOLDER_URL)


def has_valid_coordinates() -> Column:
    """Check that both coordinates are in range and neither is the missing-value sentinel."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    is_present = (latitude != ABSENT) & (longitude != ABSENT)
    return (in_range & is_present).eqNullSafe(True) & ~is_placeholder()


def is_picture(picture: Column) -> Column:
    return picture.isNotNull() & ~picture.isin("", PLACEHOLDER_URL)


def known(rating: str) -> Column:
    """Null out sentinels and other values outside 0-10 in a rating column, keeping its name."""
    value = F.col(rating)
    return F.when(value.between(0, 10), value).alias(rating)


def dollars() -> Column:
    """Parse the amount from a price label such as 'From $1,250'; null for any other format."""
    amount = F.translate(first_capture("price", _DOLLAR_LABEL), ",", "")
    return amount.cast("long").alias("dollars")


def page_status() -> Column:
    """Derive the hotel page's fetch status from the record's sentinel values."""
    return (
        F.when(~is_placeholder(), OK)
        .when(F.col("hotel_clean") == PAGE_UNREADABLE, PARSE_FAILED)
        .otherwise(FETCH_FAILED)
    )


def review_status() -> Column:
    """Derive the review page's fetch status. Only meaningful for non-placeholder records."""
    code = F.col("hotel_clean")
    return (
        F.when(code == REVIEWS_UNREADABLE, PARSE_FAILED)
        .when(code == SCORES_MISSING, FETCH_FAILED)
        .otherwise(OK)
    )
