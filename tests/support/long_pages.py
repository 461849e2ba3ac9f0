"""Synthetic long pages, and size checks on the Arrow batches that Python tasks process."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.support.odd_rows import hotel_page, link_list, review_page, root_page
from tests.support.tables import make_fetch

NUM_PAGES = 16
PADDING = f"<!--{'x' * 1_000_000}-->"
_MAX_BYTES = 6 * len(PADDING)


def make_long_page_fetches() -> list[dict]:
    """Build the fetch rows for one city with `NUM_PAGES` long hotel pages."""
    hotels = {f"/hotel/{n}": f"Inn {n}" for n in range(NUM_PAGES)}
    pages = [
        ("WORLD", "/", root_page([("/land", "Land")])),
        ("COUNTRIES", "/land", link_list("cities", {"/town": "Town"})),
        ("CITIES", "/town", link_list("hotels", hotels)),
        *(
            ("HOTELS", path, PADDING + hotel_page(reviews="/reviews"))
            for path in hotels
        ),
        ("REVIEWS", "/reviews", review_page()),
    ]
    return [make_fetch(n, *page) for n, page in enumerate(pages)]


def make_unclosed_tag_fetches() -> list[dict]:
    """Like `make_long_page_fetches`, but with unpadded hotel pages ending in unclosed rating tags."""
    unclosed_tags = '<span class="average">9.9 from one guest' * 2000
    return [
        row
        | {
            "html": row["html"].removeprefix(PADDING)
            + unclosed_tags * (row["stage"] == "HOTELS")
        }
        for row in make_long_page_fetches()
    ]


def fail_on_large_results(spark: SparkSession, monkeypatch) -> None:
    """Fail any `mapInArrow` task that returns a batch larger than six long pages."""
    df_class = type(spark.range(0))
    original_map_in_arrow = df_class.mapInArrow

    def check_batch_size(batch: pa.RecordBatch) -> pa.RecordBatch:
        if batch.nbytes > _MAX_BYTES:
            raise MemoryError(f"a result holds {batch.nbytes} bytes")
        return batch

    def patched_map_in_arrow(df: DataFrame, func, schema) -> DataFrame:
        return original_map_in_arrow(
            df, lambda batches: map(check_batch_size, func(batches)), schema
        )

    monkeypatch.setattr(df_class, "mapInArrow", patched_map_in_arrow)


def fail_on_large_batches(spark: SparkSession, monkeypatch) -> None:
    """Fail any `mapInArrow` task that receives a batch larger than six long pages.

    Also resets the Arrow batch byte limit to Spark's default.
    """
    df_class = type(spark.range(0))
    original_map_in_arrow = df_class.mapInArrow

    def check_batch_size(batch: pa.RecordBatch) -> pa.RecordBatch:
        if batch.nbytes > _MAX_BYTES:
            raise MemoryError(f"a batch holds {batch.nbytes} bytes")
        return batch

    def patched_map_in_arrow(df: DataFrame, func, schema) -> DataFrame:
        return original_map_in_arrow(
            df, lambda batches: func(map(check_batch_size, batches)), schema
        )

    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    monkeypatch.setattr(df_class, "mapInArrow", patched_map_in_arrow)
