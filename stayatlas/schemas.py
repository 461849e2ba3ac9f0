"""Schemas and constants for the hotel record and the input tables."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
FLOAT = FloatType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampType()


def build_schema(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, dtype) for name, dtype in column_types.items()]
    )


# Each crawl stage is named after the type of page it fetches.
WORLD = "WORLD"
COUNTRIES = "COUNTRIES"
CITIES = "CITIES"
HOTELS = "HOTELS"
REVIEWS = "REVIEWS"
DIRECTORY_STAGES = (WORLD, COUNTRIES, CITIES)
STAGES = (*DIRECTORY_STAGES, HOTELS, REVIEWS)

OK = "ok"
FETCH_FAILED = "fetch_failed"
PARSE_FAILED = "parse_failed"

# Sentinel values stored in place of missing or unparseable data.
ABSENT = -1
SCORES_MISSING = -2
REVIEWS_UNREADABLE = -3
PAGE_UNREADABLE = -4
PLACEHOLDER_URL = "#"
NO_PRICE = "N/A"

SCORES = (
    "hotel_clean",
    "hotel_comfort",
    "hotel_location",
    "hotel_services",
    "hotel_staff",
    "hotel_value",
    "hotel_wifi",
)
SEARCHED_FIELDS = ("city", "country", "name", "description")

FIELD_TYPES: dict[str, DataType] = {
    "country": STRING,
    "city": STRING,
    "name": STRING,
    "url": STRING,
    "latitude": FLOAT,
    "longitude": FLOAT,
    "rate": FLOAT,
    "address": STRING,
    "pictures": ArrayType(STRING),
    "description": STRING,
    "reviews_url": STRING,
    **dict.fromkeys(SCORES, FLOAT),
    "price": STRING,
}
FIELDS = tuple(FIELD_TYPES)
DOC_TYPES = {"doc_id": LONG, "run_id": LONG, "stored_at": TIMESTAMP, **FIELD_TYPES}

# The first column of each table is its key; rows with the same key are duplicates.
INPUT_SCHEMAS = {
    "fetches": build_schema(
        fetch_id=LONG,
        url=STRING,
        stage=STRING,
        fetched_at=TIMESTAMP,
        status=INT,
        error=STRING,
        elapsed_ms=INT,
        html=STRING,
    ),
    "hotel_docs": build_schema(**DOC_TYPES),
    "doc_lines": build_schema(line_id=LONG, sent_at=TIMESTAMP, body=STRING),
    "activity_points": build_schema(
        point_id=LONG, run_id=LONG, ts=TIMESTAMP, metric=STRING, value=LONG
    ),
    "search_requests": build_schema(
        request_id=LONG,
        requested_at=TIMESTAMP,
        visitor_id=LONG,
        method=STRING,
        path=STRING,
        body=STRING,
    ),
    "card_views": build_schema(
        view_id=LONG,
        viewed_at=TIMESTAMP,
        request_id=LONG,
        doc_id=LONG,
        camera_latitude=DOUBLE,
        camera_longitude=DOUBLE,
        camera_height=DOUBLE,
    ),
    "saved_queries": build_schema(query_id=LONG, text=STRING),
    "viewpoints": build_schema(
        viewpoint_id=LONG, latitude=DOUBLE, longitude=DOUBLE, height=DOUBLE
    ),
    "page_selectors": build_schema(selector=STRING, stage=STRING, css=STRING),
    "pages": build_schema(page_id=LONG, url=STRING, html=STRING),
}
