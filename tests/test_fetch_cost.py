"""Test that a crawl avoids unnecessary waits and repeated reads, using synthetic pages."""

import time
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stayatlas.operators.extraction import extract_responses
from stayatlas.plans.fetcher import Fetcher
from stayatlas.site_profile import SITE_PREFIX, SiteProfile
from stayatlas.sources.http import HttpClient
from stayatlas.sources.table import Table, Workspace
from stayatlas.sources.transports import HttpTransport, RecordedTransport
from tests.support.odd_rows import root_page
from tests.support.tables import make_fetch, make_input_df


def _raise_timeout(request, timeout):
    raise TimeoutError("timed out")


@pytest.mark.parametrize(
    ("rate", "waits"), [(float("inf"), [1, 3]), (0.001, [1, 3, 1000])]
)
def test_request_sleeps_only_for_backoff_or_rate_limit(spark, monkeypatch, rate, waits):
    requests_df = spark.createDataFrame([], "url string")
    sleep_calls = []
    client = HttpClient(make_opener=lambda: SimpleNamespace(open=_raise_timeout))
    monkeypatch.setattr(type(requests_df), "mapInArrow", lambda _, func, schema: func)
    fetch_partition = HttpTransport(SITE_PREFIX, client, 1, rate)("WORLD", requests_df)
    fake_time = SimpleNamespace(sleep=sleep_calls.append, monotonic=time.monotonic)
    for module in ("http", "transports"):
        monkeypatch.setattr(f"stayatlas.sources.{module}.time", fake_time)
    (responses,) = fetch_partition(
        iter([pa.record_batch({"url": [f"{SITE_PREFIX}/"]})])
    )
    assert responses["error"].to_pylist() == ["TimeoutError: timed out"]
    assert sleep_calls == pytest.approx(waits, rel=0.01)


def test_write_does_not_reread_all_previous_chunks(spark, monkeypatch):
    countries = [(f"/{n}", "Land") for n in range(6)]
    fetches_df = make_input_df(
        spark, "fetches", [make_fetch(1, "WORLD", "/", root_page(countries))]
    )
    folders_read = []
    original_read_folders = Table.read_folders

    def spy_read_folders(table: Table, folders: list[str]):
        folders_read.extend(folders)
        return original_read_folders(table, folders)

    monkeypatch.setattr(Table, "read_folders", spy_read_folders)
    site = SiteProfile(countries_per_chunk=1)
    fetcher = Fetcher(
        Workspace(spark), RecordedTransport(fetches_df), site, chunks_per_write=1
    )
    fetcher.by_level(fetches_df)
    assert sum(folder.endswith("chunk=0") for folder in folders_read) == 1
    fetch_ids = [
        row.fetch_id for row in fetcher.responses.read().orderBy("chunk").collect()
    ]
    assert len(fetch_ids) == 1 + len(countries) and fetch_ids == sorted(set(fetch_ids))


def test_large_chunk_is_parsed_across_multiple_partitions(spark, monkeypatch):
    countries = [(f"/{n}", "Land") for n in range(600)]
    partition_sizes = {}
    pages = [
        make_fetch(n, "COUNTRIES", path, "<p>") for n, (path, _) in enumerate(countries)
    ]
    fetches_df = make_input_df(
        spark, "fetches", [*pages, make_fetch(-1, "WORLD", "/", root_page(countries))]
    )

    def spy_extract_responses(responses, stages, *args, **kwargs):
        by_partition = responses.where(F.col("stage").isin(stages)).groupBy(
            F.spark_partition_id()
        )
        partition_sizes[stages[0]] = [
            count for _, count in by_partition.count().collect()
        ]
        return extract_responses(responses, stages, *args, **kwargs)

    monkeypatch.setattr(
        "stayatlas.plans.fetcher.extract_responses", spy_extract_responses
    )
    site = SiteProfile(countries_per_chunk=len(countries))
    Fetcher(Workspace(spark), RecordedTransport(fetches_df), site).by_level(
        fetches_df.where("stage = 'WORLD'")
    )
    assert sum(partition_sizes["COUNTRIES"]) == len(countries)
    assert max(partition_sizes["COUNTRIES"]) < 0.6 * len(countries)
