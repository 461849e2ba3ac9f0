"""Tests for ranking small and large query batches, and for the stored index."""

from random import Random

import pyarrow.parquet as pq
import pytest

from stayatlas.cli import find_jobs
from stayatlas.operators.index import SearchIndex, build_postings
from stayatlas.operators.ranking import Queries, facets_by_country, search, search_batch
from stayatlas.operators.records import compact
from stayatlas.sources.index_store import IndexStore
from stayatlas.sources.table import Table, Workspace
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.odd_rows import generate_edge_case_docs, search_body
from tests.support.tables import at, doc, make_input_df, write_tables


def make_queries_df(spark, texts):
    return make_input_df(
        spark,
        "saved_queries",
        [{"query_id": n, "text": t} for n, t in enumerate(texts)],
    )


@pytest.fixture(scope="module")
def three_hotels(spark):
    rows = [
        (1, "Paris", "Paris Inn", "quiet rooms in paris"),
        (2, "Paris", "Blue Lodge", ""),
        (3, "Lyon", "River House", "paris trains leave hourly for paris"),
    ]
    docs = [
        doc(n, country="France", city=c, name=name, description=d)
        for n, c, name, d in rows
    ]
    return make_input_df(spark, "hotel_docs", docs)


def test_scores_match_worked_example(spark, three_hotels):
    expected_hits = {
        "paris": [(1, 1.649401), (2, 0.470004), (3, 0.237342)],
        "PARIS paris": [(1, 3.298802), (2, 0.940007), (3, 0.474683)],
        "quiet lyon": [(3, 0.980829), (1, 0.754913)],
        "france": [(1, 0.133531), (2, 0.133531), (3, 0.133531)],
        "par": [],
        "": [],
    }
    queries = Queries.of(make_queries_df(spark, expected_hits))
    assert sorted(
        map(tuple, search_batch(queries.index(three_hotels), queries).collect())
    ) == [
        (query_id, rank, *hit)
        for query_id, hits in enumerate(expected_hits.values())
        for rank, hit in enumerate(hits, start=1)
    ]


def test_pagination_with_stored_index(spark, three_hotels):
    index = IndexStore(Workspace(spark)).rebuild(three_hotels).read()
    (hit,) = search(three_hotels, "paris", offset=1, size=1, index=index).collect()
    assert (hit.rank, hit.score, hit.name) == (2, 0.470004, "Blue Lodge")
    assert search(three_hotels, "?!").isEmpty()
    with pytest.raises(ValueError, match="offset and size"):
        search(three_hotels, "paris", size=10_001)


def test_full_rebuild_is_sorted_by_term_and_rejects_upserts(
    spark, three_hotels, tmp_path
):
    store = IndexStore(Workspace(spark, str(tmp_path))).rebuild(
        three_hotels.coalesce(1)
    )
    (postings_path,) = (tmp_path / "index" / "postings").rglob("*.parquet")
    terms = pq.read_table(postings_path)["term"].to_pylist()
    assert terms and terms == sorted(terms)
    with pytest.raises(ValueError, match="clear it"):
        store.upsert(three_hotels, "run 1")


def test_facets_without_broadcast(spark, three_hotels):
    queries = Queries.of(make_queries_df(spark, ["paris inn"]), most_broadcast=0)
    assert facets_by_country(three_hotels, queries).collect() == [
        (0, "France", 3, 1, None, None)
    ]


def test_postings_need_no_shuffle(three_hotels):
    assert (
        "Exchange" not in build_postings(three_hotels)._jdf.queryExecution().toString()
    )


def test_interrupted_and_repeated_upserts_match_fresh_index(spark, monkeypatch):
    docs = make_input_df(spark, "hotel_docs", generate_edge_case_docs(Random(8)))
    workspace = Workspace(spark)
    earlier_docs = docs.where("run_id <= 3")
    later_docs = docs.where("run_id > 3")
    IndexStore(workspace).upsert(earlier_docs, "earlier")
    original_commit = Table.commit

    def fail_on_fields_commit(table, segments):
        if table.path.endswith("fields"):
            raise OSError("storage went away")
        original_commit(table, segments)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "commit", fail_on_fields_commit)
        IndexStore(workspace).upsert(later_docs, "later")
    IndexStore(workspace).upsert(later_docs, "later")
    IndexStore(workspace).upsert(earlier_docs, "the same docs under a new label")

    updated_index = IndexStore(workspace).read()
    fresh_index = SearchIndex.of(compact(docs))
    assert_same_rows(fresh_index.postings, collect_rows(updated_index.postings))
    assert_same_rows(fresh_index.statistics(), collect_rows(updated_index.statistics()))


def test_upsert_does_not_read_or_rewrite_stored_postings(spark, three_hotels, tmp_path):
    store = IndexStore(Workspace(spark, str(tmp_path)))
    store.upsert(three_hotels, "first")
    original_files = {
        path: path.read_bytes()
        for path in (tmp_path / "index/postings").rglob("*.parquet")
    }
    # Temporarily corrupt the existing files so the upsert fails if it reads them.
    for path in original_files:
        path.write_bytes(b"unreadable")
    store.upsert(
        make_input_df(spark, "hotel_docs", [doc(9, url="u3", name="Mill")]), "second"
    )
    for path, content in original_files.items():
        path.write_bytes(content)
    new_files = (
        set((tmp_path / "index/postings").rglob("*.parquet")) - original_files.keys()
    )
    assert sum(pq.read_metadata(path).num_rows for path in new_files) == 1
    assert {row.doc_id for row in store.read().postings.collect()} == {1, 2, 9}
    assert store.read().terms.where("term = 'lyon'").isEmpty()


@pytest.fixture(scope="module")
def indexed_tables(spark, three_hotels, tmp_path_factory) -> tuple[str, str]:
    """Return paths to an indexed dataset and an unindexed copy with null city and description."""
    request = {
        "request_id": 1,
        "requested_at": at(0),
        "method": "POST",
        "path": "/api/_search",
    }
    shared_tables = {
        "saved_queries": [{"query_id": 1, "text": "garden lyon"}],
        "search_requests": [request | {"body": search_body("garden lyon")}],
        "card_views": [
            {"view_id": 1, "viewed_at": at(1), "request_id": 1, "doc_id": 1}
        ],
    }
    docs = [
        row | {"description": "garden " * row["doc_id"]}
        for row in collect_rows(three_hotels)
    ]
    nulled_docs = [row | {"city": None, "description": None} for row in docs]
    indexed_dir = write_tables(
        tmp_path_factory.mktemp("whole"), hotel_docs=docs, **shared_tables
    )
    find_jobs()["build_search_index"](spark, indexed_dir, out_dir=indexed_dir)
    return indexed_dir, write_tables(
        tmp_path_factory.mktemp("blanked"), hotel_docs=nulled_docs, **shared_tables
    )


@pytest.mark.parametrize(
    "name",
    """search_batch search_cards score_matches best_hit_location serve_search_requests
    open_rate_by_rank hotel_exposure learn_ranking""".split(),
)
def test_jobs_use_stored_index_without_source_text(spark, indexed_tables, name):
    job, (indexed_dir, nulled_dir) = find_jobs()[name], indexed_tables
    expected = collect_rows(job(spark, indexed_dir))
    assert expected
    assert_same_rows(job(spark, nulled_dir, index_dir=indexed_dir), expected)
