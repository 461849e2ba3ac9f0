"""Tests for failure recovery and reruns of tables and the jobs that write them."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from stayatlas.plans import crawl, frontier, search, store, traffic
from stayatlas.plans.fetcher import Fetcher
from stayatlas.plans.loader import Loader
from stayatlas.site_profile import SITE_PREFIX, SiteProfile
from stayatlas.sources.hotel_store import HotelStore
from stayatlas.sources.incremental import IncrementalTable
from stayatlas.sources.scratch import get_scratch_root
from stayatlas.sources.table import Workspace
from stayatlas.sources.transports import RecordedTransport
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.odd_rows import hotel_page, link_list, root_page, search_body
from tests.support.tables import at, doc, make_fetch, make_input_df, write_tables

SITE_FETCHES = [
    make_fetch(1, "WORLD", "/", root_page([("/a", "A"), ("/b", "B"), ("/c", "C")])),
    make_fetch(2, "COUNTRIES", "/a", link_list("cities", {"/t": "T"})),
    make_fetch(3, "COUNTRIES", "/b", link_list("cities", {"/t": "T"})),
    make_fetch(4, "COUNTRIES", "/c", link_list("cities", {"/t": "T"})),
    make_fetch(5, "CITIES", "/t", link_list("hotels", {"/h": "Inn", "/gone": "Gone"})),
    make_fetch(6, "HOTELS", "/h", hotel_page()),
]


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path / "out"))


def list_workspace_paths(workspace: Workspace) -> set[Path]:
    return set(Path(workspace.folder).rglob("*"))


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_only_committed_writes_are_read(spark, workspace):
    table = (
        workspace.table("t")
        .append(spark.range(2), "first")
        .append(spark.range(9), "first")
    )
    snapshot = table.read()
    table.stage(spark.range(5, 7))
    assert ids(workspace.table("t").read()) == [0, 1]
    assert ids(table.replace(table.read().selectExpr("id + 10 AS id")).read()) == [
        10,
        11,
    ]
    table.clear()
    assert ids(workspace.table("t").read()) == []
    assert ids(snapshot) == [0, 1]


def test_append_rejects_schema_mismatch(spark, workspace):
    workspace.table("t").append(spark.range(1))
    with pytest.raises(ValueError, match="don't fit"):
        workspace.table("t").append(spark.range(1).selectExpr("int(id)"))


def test_commit_detects_concurrent_write(spark, workspace):
    stale_writer = workspace.table("t")
    staged_dir = stale_writer.stage(spark.range(1))
    workspace.table("t").append(spark.range(3))
    with pytest.raises(FileExistsError):
        stale_writer.commit({"late": staged_dir})


def test_small_batches_are_compacted_incrementally(spark, workspace):
    def open_table() -> IncrementalTable:
        return IncrementalTable(
            workspace, "t", lambda df: df.agg(F.sum("id").alias("id")), 2
        )

    for batch_id in range(1, 10):
        for _ in range(2):
            open_table().add(
                spark.range(batch_id, batch_id + 1, numPartitions=1),
                f"batch {batch_id}",
            )
    assert ids(open_table().current()) == [45]
    assert len(open_table().segments()) <= 4


def test_cluster_scratch_root_uses_configured_checkpoint_dir():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_scratch_root(session) == get_scratch_root(session) == "hdfs:///shared"
    assert checkpoint_dirs == [None, "hdfs:///shared"]


def test_stop_resume_append_and_redo(spark, workspace):
    def make_loader(**options) -> Loader:
        return Loader(workspace, SiteProfile(countries_per_chunk=1), **options)

    def get_chunk_counts() -> list[tuple]:
        counts = (
            make_loader().store.read().groupBy("run_id", "chunk", "attempt").count()
        )
        return sorted(map(tuple, counts.collect()))

    original_fetches = make_input_df(spark, "fetches", SITE_FETCHES)
    updated_fetches = make_input_df(
        spark,
        "fetches",
        [*SITE_FETCHES, make_fetch(7, "COUNTRIES", "/b", "", seconds=1)],
    )
    make_loader(chunks_per_write=2).load(original_fetches, run_id=1, stop_at_chunk=1)
    assert get_chunk_counts() == [(1, 0, 1, 2)]
    assert any(path.name == "chunk=1" for path in list_workspace_paths(workspace))
    # The second attempt reuses the first attempt's pages, even though newer fetches have arrived.
    make_loader(chunks_per_write=1).load(updated_fetches, run_id=1)
    assert get_chunk_counts() == [(1, 0, 1, 2), (1, 1, 2, 2), (1, 2, 2, 2)]

    written_paths = list_workspace_paths(workspace)
    make_loader().load(original_fetches, run_id=1)
    assert list_workspace_paths(workspace) == written_paths

    make_loader().load(original_fetches, run_id=2)
    assert make_loader().store.read().select("doc_id").distinct().count() == 12
    make_loader().redo(updated_fetches, run_id=3, chunk=1)
    assert get_chunk_counts() == [
        (1, 0, 1, 2),
        (1, 2, 2, 2),
        (2, 0, 1, 2),
        (2, 2, 1, 2),
    ]
    assert list_workspace_paths(workspace) > written_paths


@pytest.mark.parametrize("job", [crawl.crawl_index_search, crawl.upsert_crawl])
def test_rerun_returns_same_rows(spark, tmp_path, workspace, job):
    queries = [{"query_id": 1, "text": "inn gone"}]
    data_dir = write_tables(
        tmp_path, fetches=SITE_FETCHES, hotel_docs=[doc(1)], saved_queries=queries
    )
    first_run_rows = collect_rows(job(spark, data_dir, workspace.folder))
    assert len(first_run_rows) > 1
    assert_same_rows(
        job(spark, data_dir, workspace.folder).drop("action"), first_run_rows
    )


def test_export_rerun_appends_only_new_docs(spark, tmp_path, workspace):
    docs = [
        doc(1, name='a\n"b"\u2028', rate=float("nan")),
        doc(2, run_id=4, pictures=[None, ""]),
    ]
    for num_docs in (1, 2, 2):
        data_dir = write_tables(tmp_path / f"in{num_docs}", hotel_docs=docs[:num_docs])
        store.export_document_lines(spark, data_dir, workspace.folder)
    lines_by_partition = {
        path.parent.name: list(map(json.loads, path.read_bytes().splitlines()))
        for path in Path(workspace.folder).rglob("*.json")
    }
    assert lines_by_partition == {
        "run_id=1": [{"doc_id": 1, "url": "u1", "name": 'a\n"b"\u2028'}],
        "run_id=4": [{"doc_id": 2, "url": "u2", "pictures": [None, ""]}],
    }


def test_rejected_input_is_quarantined_with_raw_body(spark, tmp_path, workspace):
    lines = [
        {"line_id": n, "sent_at": at(0), "body": b} for n, b in enumerate(["{}", "{"])
    ]
    request_cases = [
        ("POST", search_body("spa")),
        ("POST", "q=spa"),
        ("PUT", "{}"),
        ("GET", "x"),
    ]
    requests = [
        {
            "request_id": n,
            "requested_at": at(0),
            "method": m,
            "path": "/api/_search",
            "body": body,
        }
        for n, (m, body) in enumerate(request_cases)
    ]
    data_dir = write_tables(tmp_path, doc_lines=lines, search_requests=requests * 2)
    store.load_document_lines(spark, data_dir, workspace.folder)
    traffic.screen_search_requests(spark, data_dir, workspace.folder)

    def read_rejected_rows(table: str) -> list[tuple]:
        return sorted(workspace.table(table).read().select("verdict", "body").collect())

    assert read_rejected_rows("refused_lines") == [("not_object", "{")]
    assert read_rejected_rows("refused_requests") == [
        ("denied", "{}"),
        ("malformed", "q=spa"),
    ]
    assert [
        workspace.table(name).read().count() for name in ("loaded_docs", "searches")
    ] == [1, 1]


def test_load_rerun_appends_only_new_lines(spark, tmp_path, workspace):
    lines = [
        {"line_id": n, "sent_at": at(0), "body": "{}" if n % 2 else "{"}
        for n in range(6)
    ]
    for batch in (lines[:3], lines[3:], lines[1:4]):
        data_dir = write_tables(tmp_path, doc_lines=batch)
        result = store.load_document_lines(spark, data_dir, workspace.folder)
        assert_same_rows(result.select("line_id"), batch)
    for name, expected in (("loaded_docs", lines[1::2]), ("refused_lines", lines[::2])):
        assert_same_rows(workspace.table(name).read().select("line_id"), expected)


def test_index_update_detects_new_docs_in_existing_run(spark, tmp_path, workspace):
    docs = [doc(2, name="first"), doc(1, name="second")]
    for num_docs in (1, 2, 2):
        data_dir = write_tables(tmp_path, hotel_docs=docs[:num_docs])
        terms = search.update_search_index(spark, data_dir, workspace.folder)
        assert dict(terms.select("term", "df").collect()) == {
            d["name"]: 1 for d in docs[:num_docs]
        }


def test_crawl_appends_new_run_or_resumes_interrupted_run(spark, tmp_path, workspace):
    def append_crawl(fetches: list[dict]) -> tuple:
        data_dir = write_tables(
            tmp_path, fetches=fetches, hotel_docs=[doc(1, run_id=4)]
        )
        report = crawl.crawl_rerun_append(spark, data_dir, workspace.folder)
        return report.agg(F.sum("docs_before"), F.sum("docs_added")).first()

    updated_page = link_list("hotels", {"/h": "Inn", "/gone": "Gone", "/new": "New"})
    updated_fetches = [
        *SITE_FETCHES,
        make_fetch(7, "CITIES", "/t", updated_page, seconds=1),
    ]
    assert append_crawl(SITE_FETCHES) == (1, 6)
    loader = Loader(workspace, SiteProfile(countries_per_chunk=1))
    loader.load(
        make_input_df(spark, "fetches", updated_fetches),
        loader.store.next_run_id(),
        stop_at_chunk=1,
    )
    assert append_crawl(updated_fetches) == (7, 9)
    assert loader.store.next_run_id() == 7


def test_all_jobs_use_saved_site_profile(spark, tmp_path, workspace):
    prefix = "https://rooms.example"
    fetches = [
        row | {"url": row["url"].replace(SITE_PREFIX, prefix)} for row in SITE_FETCHES
    ]
    data_dir = write_tables(tmp_path, fetches=fetches)
    crawl.crawl_and_load(spark, data_dir, workspace.folder, site_prefix=prefix)
    expected_counts = {
        crawl.crawl_resume: 3,
        crawl.crawl_redo_chunk: 3,
        crawl.upsert_crawl: 1,
    }
    for job, expected_count in expected_counts.items():
        result = job(spark, data_dir, workspace.folder)
        assert result.where(result.url == f"{prefix}/h").count() == expected_count
    placeholders = (
        workspace.table("placeholders").read().select("country", "name", "url")
    )
    assert sorted(placeholders.collect()) == [
        (country, "Gone", "#") for country in "ABC"
    ]
    (tmp_path / "site.json").write_text(json.dumps({"prefix": prefix}))
    assert frontier.hotel_frontier(spark, data_dir).count() == 6


def test_fetch_resumed_mid_level_requests_only_uncommitted_chunks(spark, workspace):
    pages = [
        make_fetch(1, "WORLD", "/", root_page([("/a", "A"), ("/b", "B"), ("/c", "C")]))
    ]
    fetch_log = make_input_df(spark, "fetches", pages)
    requested_paths = []

    def flaky_transport(stage, requests):
        requested_paths.extend(
            row.url.removeprefix(SITE_PREFIX) for row in requests.collect()
        )
        if requested_paths == ["/", "/a", "/b"]:
            raise OSError("network down")
        return RecordedTransport(fetch_log)(stage, requests)

    with pytest.raises(OSError):
        Fetcher(
            workspace, flaky_transport, SiteProfile(countries_per_chunk=1), 1
        ).by_level(fetch_log)
    Fetcher(workspace, flaky_transport, chunks_per_write=1).by_level(fetch_log)
    assert requested_paths == ["/", "/a", "/b", "/b", "/c"]
    stored_fetches = workspace.table("fetches").read().orderBy("fetch_id")
    assert stored_fetches.select("chunk", "attempt").collect() == [
        (None, 1),
        (0, 1),
        (1, 2),
        (2, 2),
    ]


def test_retiring_hotels_recovers_from_failure_and_is_idempotent(
    spark, tmp_path, workspace, monkeypatch
):
    docs = [doc(n, url="closed", country="A", city="T") for n in (1, 2)] + [
        doc(3),
        doc(4, url="#"),
    ]
    data_dir = write_tables(tmp_path, fetches=SITE_FETCHES, hotel_docs=docs)
    crawl.crawl_rerun_append(spark, data_dir, workspace.folder)
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(HotelStore, "remove")
        crawl.retire_delisted_hotels(spark, data_dir, workspace.folder)
    for _ in range(2):
        report = crawl.retire_delisted_hotels(spark, data_dir, workspace.folder)
        assert sorted(
            report.select("verdict", "docs_kept", "docs_archived").collect()
        ) == [
            ("listed", 3, 0),
            ("retired", 0, 2),
            ("unverified", 1, 0),
        ]
    assert_same_rows(workspace.table("archived_docs").read().select(*docs[0]), docs[:2])
    assert (
        HotelStore(workspace).read().count(),
        HotelStore(workspace).next_run_id(),
    ) == (8, 3)


def test_compaction_quarantines_docs_without_url(spark, tmp_path, workspace):
    data_dir = write_tables(
        tmp_path, hotel_docs=[doc(1), doc(2, url="#"), doc(3, url=None)]
    )
    store.compact_store(spark, data_dir, workspace.folder)
    assert ids(
        workspace.table("docs_without_url").read().selectExpr("doc_id AS id")
    ) == [2, 3]


def test_refresh_replaces_stale_text_and_is_idempotent(spark, tmp_path, workspace):
    url = f"{SITE_PREFIX}/h"
    queries = [{"query_id": 1, "text": "tavern"}, {"query_id": 2, "text": "inn"}]
    docs = [doc(1, url=url, name="Tavern")]
    data_dir = write_tables(
        tmp_path, fetches=SITE_FETCHES, hotel_docs=docs, saved_queries=queries
    )
    posting_counts = []
    for expected in ([(1, url, 1, None), (2, url, None, 1)], [(2, url, 1, 1)]):
        rank_changes = crawl.crawl_refresh_search(spark, data_dir, workspace.folder)
        assert sorted(rank_changes.drop("old_score", "new_score").collect()) == expected
        posting_counts.append(workspace.table("index/postings").read().count())
    assert posting_counts[0] == posting_counts[1]
