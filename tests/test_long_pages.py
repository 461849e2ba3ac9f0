"""Test end to end that jobs process all long pages in small batches, using synthetic pages."""

import pytest

from stayatlas.plans import crawl
from tests.support.long_pages import (
    NUM_PAGES,
    make_long_page_fetches,
    fail_on_large_batches,
)
from tests.support.tables import write_tables


@pytest.fixture
def site_dir(spark, tmp_path, monkeypatch) -> str:
    fail_on_large_batches(spark, monkeypatch)
    return write_tables(tmp_path, fetches=make_long_page_fetches())


def test_fetch_chunks_handles_long_pages(spark, site_dir):
    successful_df = crawl.crawl_fetch_chunks(spark, site_dir).where("NOT failed")
    counts = dict(successful_df.groupBy("stage").count().collect())
    assert counts == {
        "WORLD": 1,
        "COUNTRIES": 1,
        "CITIES": 1,
        "HOTELS": NUM_PAGES,
        "REVIEWS": 1,
    }


def test_rerun_append_handles_long_pages(spark, site_dir):
    report = crawl.crawl_rerun_append(spark, site_dir)
    assert report.select("real_urls", "new_urls", "placeholders").collect() == [
        (NUM_PAGES, NUM_PAGES, 0)
    ]


def test_typed_records_handles_long_pages(spark, site_dir):
    records = crawl.crawl_typed_records(spark, site_dir).select(
        "url", "rate", "hotel_clean"
    )
    actual = {
        (url.rpartition("/")[2], rating, cleanliness)
        for url, rating, cleanliness in records.collect()
    }
    assert actual == {(str(n), 8.5, 9.0) for n in range(NUM_PAGES)}
