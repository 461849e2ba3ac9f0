"""Test that each task sorts a bounded part of a stored index, regardless of input partitioning."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stayatlas.operators import ranking
from stayatlas.operators.index import build_postings
from stayatlas.sources import index_store
from stayatlas.sources.index_store import IndexStore
from stayatlas.sources.table import Workspace
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import doc, make_input_df

_MAX_POSTINGS = 500


@pytest.fixture
def docs(spark, monkeypatch):
    """Return a single partition of documents with ten times the per-task limit of postings."""
    monkeypatch.setattr(index_store, "_POSTINGS_PER_TASK", _MAX_POSTINGS, raising=False)
    monkeypatch.setattr(
        index_store, "_TEXT_BYTES_PER_TASK", 2 * _MAX_POSTINGS, raising=False
    )
    rows = [doc(n, description="a b c d e f g h i j") for n in range(_MAX_POSTINGS)]
    return make_input_df(spark, "hotel_docs", rows).coalesce(1)


def assert_index_complete_and_file_sizes_bounded(store: IndexStore, docs) -> None:
    postings = store.read().postings
    assert_same_rows(build_postings(docs), collect_rows(postings))
    files = [path for path in postings.inputFiles() if "/index/postings/" in path]
    assert max(pq.read_metadata(path).num_rows for path in files) <= 2 * _MAX_POSTINGS


def test_rebuild_splits_large_partition(spark, docs):
    assert_index_complete_and_file_sizes_bounded(
        IndexStore(Workspace(spark)).rebuild(docs), docs
    )


def test_upsert_and_purge_split_large_partition(spark, docs, request):
    spark.conf.set("spark.sql.files.maxPartitionNum", "1")
    request.addfinalizer(lambda: spark.conf.unset("spark.sql.files.maxPartitionNum"))
    store = IndexStore(Workspace(spark))
    store.upsert(docs, "first")
    assert_index_complete_and_file_sizes_bounded(store, docs)
    store.purge()
    assert_index_complete_and_file_sizes_bounded(store, docs)


def test_common_term_scores_are_aggregated_in_bounded_partitions(
    spark, docs, monkeypatch
):
    monkeypatch.setattr(ranking, "_SHARES_PER_TASK", _MAX_POSTINGS, raising=False)
    query_rows = [{"query_id": n, "text": "a"} for n in range(20)]
    queries = ranking.Queries.of(make_input_df(spark, "saved_queries", query_rows))
    matches = ranking.score_matches(
        IndexStore(Workspace(spark)).read_or_build(docs), queries
    )
    partition_sizes = [
        count for _, count in matches.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == len(query_rows) * docs.count()
    assert max(partition_sizes) <= 2 * _MAX_POSTINGS
