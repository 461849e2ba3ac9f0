"""Tests that crawls extract nested matches with bounded memory. The malformed pages are synthetic."""

import pytest

from stayatlas.operators.elements import explode_elements, match_selectors
from stayatlas.plans import crawl
from tests.support.long_pages import (
    NUM_PAGES,
    fail_on_large_results,
    make_unclosed_tag_fetches,
)
from tests.support.tables import write_tables


@pytest.fixture
def site_dir(spark, tmp_path, monkeypatch) -> str:
    fail_on_large_results(spark, monkeypatch)
    return write_tables(tmp_path, fetches=make_unclosed_tag_fetches())


@pytest.mark.parametrize(
    ("options", "texts"),
    [({}, ["abc", "bc", "c"]), ({"later_texts": False}, ["abc", None, None])],
)
def test_matches_all_nested_elements_and_keeps_full_text_of_first(
    spark, options, texts
):
    pages = spark.createDataFrame([("<q id=a>a<q id=b>b<q id=c>c",)], "html string")
    elements = explode_elements(match_selectors(pages, {"quote": "q"}, **options))
    assert elements.select("lead_text", "attrs.id", "text").collect() == list(
        zip("abc", "abc", texts)
    )


def test_crawl_rerun_append_handles_unclosed_tags(spark, site_dir):
    report = crawl.crawl_rerun_append(spark, site_dir)
    assert report.select("real_urls", "new_urls", "placeholders").collect() == [
        (NUM_PAGES, NUM_PAGES, 0)
    ]


def test_crawl_typed_records_handles_unclosed_tags(spark, site_dir):
    records = crawl.crawl_typed_records(spark, site_dir).select(
        "url", "rate", "page_status"
    )
    actual = [
        (int(url.rpartition("/")[2]), rate, status)
        for url, rate, status in records.collect()
    ]
    assert sorted(actual) == [(n, 8.5, "ok") for n in range(NUM_PAGES)]
