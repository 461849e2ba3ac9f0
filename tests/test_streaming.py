"""Tests for streaming jobs with out-of-order rows, cross-batch duplicates and crash recovery."""

from functools import partial
from pathlib import Path
from random import Random

import duckdb
import pytest
from pyspark.errors import StreamingQueryException
from stayatlas.plans.traffic_sql import SERVE_SEARCH_REQUESTS
from stayatlas.schemas import INPUT_SCHEMAS
from stayatlas.sources.table import Workspace
from stayatlas.streaming import results_sql
from stayatlas.streaming.crawl import (
    ActivityRates,
    HotelDetails,
    ReviewPairs,
    WatermarkedActivityRates,
)
from stayatlas.streaming.store import DocumentIndexer, DocumentUpsert, PriceChanges
from tests.support.compare import assert_same_rows, assert_same_table, collect_rows
from tests.support.odd_rows import generate_edge_case_tables
from tests.support.tables import at, make_input_df, write_tables

TABLES = generate_edge_case_tables()


def run_reference_query(spark, statement: str):
    connection = duckdb.connect()
    for name, rows in TABLES.items():
        if name in statement:
            connection.register(name, make_input_df(spark, name, rows).toArrow())
    return connection.sql(statement).to_arrow_table()


def stage_input_stream(spark, base_dir: Path, table: str, rows: list[dict]):
    make_input_df(spark, table, rows).coalesce(1).write.parquet(
        str(base_dir / "inbox"), mode="append"
    )
    return spark.readStream.schema(INPUT_SCHEMAS[table]).parquet(
        str(base_dir / "inbox")
    )


def inject_failure(job):
    original_apply = job.apply

    def apply_then_fail(batch, label):
        original_apply(batch, label)
        raise OSError("power cut")

    job.apply = apply_then_fail
    return job


def run_with_failure_and_replay(spark, base_dir: Path, table: str, make_job):
    """Run a job over two micro-batches of randomly ordered rows.

    The job fails after applying the second batch but before Spark commits it to the checkpoint,
    so that batch is replayed on restart.
    """
    rows = Random(9).sample(TABLES[table], len(TABLES[table]))
    workspace = Workspace(spark, str(base_dir))
    stream = stage_input_stream(spark, base_dir, table, rows[::2])
    make_job(workspace).start(stream, availableNow=True).awaitTermination()

    stream = stage_input_stream(spark, base_dir, table, rows[1::2])
    with pytest.raises(StreamingQueryException, match="power cut"):
        inject_failure(make_job(workspace)).start(
            stream, availableNow=True
        ).awaitTermination()
    job = make_job(workspace)
    job.start(stream, availableNow=True).awaitTermination()
    return job


@pytest.mark.parametrize(
    ("make_job", "table", "statement"),
    [
        pytest.param(
            ActivityRates, "activity_points", results_sql.ACTIVITY_RATES, id="rates"
        ),
        pytest.param(
            partial(WatermarkedActivityRates, lateness="3 days"),
            "activity_points",
            results_sql.ACTIVITY_RATES,
            id="watermarked rates",
        ),
        pytest.param(
            DocumentIndexer, "hotel_docs", results_sql.INDEX_STATISTICS, id="index"
        ),
        pytest.param(
            PriceChanges, "hotel_docs", results_sql.PRICE_CHANGES, id="prices"
        ),
    ],
)
def test_streaming_result_matches_batch_query(
    spark, tmp_path, make_job, table, statement
):
    job = run_with_failure_and_replay(spark, tmp_path, table, make_job)
    assert_same_table(job.result(), run_reference_query(spark, statement))


@pytest.mark.parametrize("layout", ["file", "folder"])
def test_resumed_backfill_processes_appended_rows(spark, tmp_path, layout):
    docs = TABLES["hotel_docs"]
    workspace = Workspace(spark, str(tmp_path / "out"))

    def append_docs(existing_docs: list[dict], new_docs: list[dict]) -> None:
        if layout == "file":
            write_tables(tmp_path, hotel_docs=existing_docs + new_docs)
        else:
            new_docs_df = make_input_df(spark, "hotel_docs", new_docs).repartition(2)
            new_docs_df.write.parquet(
                str(tmp_path / "hotel_docs.parquet"), mode="append"
            )

    append_docs([], docs[::2])
    with pytest.raises(StreamingQueryException, match="power cut"):
        inject_failure(DocumentIndexer(workspace)).backfill(
            str(tmp_path), batch_bytes=1
        )
    append_docs(docs[::2], docs[1::2])
    result = DocumentIndexer(workspace).backfill(str(tmp_path), batch_bytes=1)
    assert_same_table(result, run_reference_query(spark, results_sql.INDEX_STATISTICS))
    assert len(workspace.table("index/postings").segments()) >= 4
    assert (tmp_path / "out" / "inbox").exists() == (layout == "file")


def test_upsert_quarantines_each_line_once(spark, tmp_path):
    docs = make_input_df(spark, "hotel_docs", TABLES["hotel_docs"])
    job = run_with_failure_and_replay(
        spark,
        tmp_path,
        "doc_lines",
        lambda workspace: DocumentUpsert(workspace).seed(docs),
    )
    assert_same_table(
        job.result(), run_reference_query(spark, results_sql.UPSERTED_DOCUMENTS)
    )
    reason_counts = dict(job.quarantine.read().groupBy("reason").count().collect())
    assert reason_counts == {"no_real_url": 3, "wrong_type": 3, "not_object": 8}


@pytest.mark.parametrize("make_job", [HotelDetails, ReviewPairs])
def test_streamed_responses_match_single_batch_result(spark, tmp_path, make_job):
    batch_job = make_job(Workspace(spark))
    batch_job.apply(
        batch_job.prepare(make_input_df(spark, "fetches", TABLES["fetches"])),
        "everything",
    )
    streaming_job = run_with_failure_and_replay(spark, tmp_path, "fetches", make_job)
    assert_same_rows(streaming_job.result(), collect_rows(batch_job.result()))


def test_drops_only_points_older_than_watermark(spark, tmp_path):
    job = WatermarkedActivityRates(Workspace(spark, str(tmp_path)), lateness="1 hour")
    for hours in ([10], [9.5, 2]):
        points = [
            {
                "point_id": int(h * 2),
                "run_id": 1,
                "ts": at(h * 3600),
                "metric": "WORLD",
                "value": 1,
            }
            for h in hours
        ]
        stream = stage_input_stream(spark, tmp_path, "activity_points", points)
        job.start(stream, availableNow=True).awaitTermination()
    assert [row.pages for row in job.result().collect()] == [1, 1, 1, 1]
