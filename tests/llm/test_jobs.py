"""Tests for behaviour shared by all corpus jobs and for the pipeline that chains them."""

import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stayatlas.llm import queries, queries_sql
from stayatlas.llm.staging import stage
from tests.llm.corpus import EDGE_CASE_TEXTS, mutate_text
from tests.support.compare import assert_same_table

EXPECTED_SCHEMAS = {
    queries.substring_dedup: "doc_id:bigint,n_words:bigint,n_removed:bigint,kept_sha256:string",
    queries.bpe_round_trip: "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    queries.embedding_dedup: "vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean",
    queries.lm_scores: "doc_id:bigint,held_out:boolean,n_tokens:bigint,n_known:bigint,"
    "train_tokens:bigint,base_score:double,score:double,perplexity:double",
    queries.jaccard_classes: "doc_id:bigint,class_id:bigint,n_links:bigint,kept:boolean",
    queries.personal_data: "doc_id:bigint,n_email:bigint,n_ip:bigint,n_card:bigint,n_phone:bigint,"
    "base_sha256:string,spans:string",
    queries.exact_dedup: "doc_id:bigint,keep_id:bigint,group_size:bigint,kept:boolean,"
    "text_sha256:string",
    queries.language_id: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    queries.sequence_packing: "doc_id:bigint,piece:int,start:bigint,length:bigint,"
    "ids_crc32:bigint,sequence_id:bigint,offset:bigint",
    queries.shard_placement: "doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,"
    "slot:bigint,grown_shard:int",
}


def write_input_tables(rows: list[dict], schema_dir: str, out_dir) -> str:
    for name in ("documents.parquet", "embeddings.parquet"):
        pq.write_table(
            pa.Table.from_pylist(rows, pq.read_schema(f"{schema_dir}/{name}")),
            out_dir / name,
        )
    return str(out_dir)


@pytest.mark.parametrize("rows", [[], [{}]], ids=["empty", "null"])
@pytest.mark.parametrize("job", EXPECTED_SCHEMAS)
def test_jobs_return_expected_schema_for_empty_or_null_input(
    spark, corpus_dir, tmp_path, job, rows
):
    result_df = job(spark, write_input_tables(rows, corpus_dir, tmp_path))
    assert result_df.schema.simpleString() == f"struct<{EXPECTED_SCHEMAS[job]}>"
    assert len(result_df.collect()) == len(rows)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (queries.exact_dedup, queries_sql.EXACT_DUPLICATE_GROUPS),
        (queries.substring_dedup, queries_sql.WORDS_IN_REPEATED_WINDOWS),
        (queries.lm_scores, queries_sql.UNIGRAM_SCORES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_jobs_match_reference_sql(spark, corpus_dir, documents, job, statement):
    ids = [doc["doc_id"] for doc in documents]
    connection = duckdb.connect()
    held_out = [zlib.crc32(b"%d" % doc_id) % 10 == 0 for doc_id in ids]
    connection.register("documents", pa.Table.from_pylist(documents))
    connection.register("folds", pa.table({"doc_id": ids, "held_out": held_out}))
    result_df = job(spark, corpus_dir).drop("score", "perplexity")
    assert_same_table(result_df, connection.sql(statement).to_arrow_table())


def test_each_stage_processes_previous_stage_output(
    spark, corpus_dir, documents, tmp_path
):
    text = max((doc["text"] for doc in documents[:200]), key=len)
    # The email address is synthetic.
    injected_docs = {
        9001: "12 + 34 = 46",
        9002: text.replace(" ", "  "),
        9003: mutate_text(text, 0, 2),
        9004: f"{text[:300]} ann@mail.example",
    }
    edge_case_rows = [
        {"doc_id": 9100 + n, "text": doc_text}
        for n, doc_text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows = [*documents[:200], documents[0], {}, {"text": text[:500]}, *edge_case_rows]
    rows += [
        {"doc_id": doc_id, "text": doc_text}
        for doc_id, doc_text in injected_docs.items()
    ]
    input_dir = write_input_tables(rows, corpus_dir, tmp_path)
    conflicting_columns = dict.fromkeys(
        ["score", "kept", "row", "spans", "length", "a.b"], F.lit(1)
    )
    docs_df = queries.read_table(spark, input_dir, "documents").withColumns(
        conflicting_columns
    )
    columns = docs_df.columns
    retained_ids_by_stage = []
    for _, transform in corpus_pipeline.STAGES[:-1]:
        docs_df = stage(transform(spark, docs_df, input_dir))
        rows_by_id = {row.doc_id: row for row in docs_df.collect()}
        retained_ids_by_stage.append(rows_by_id.keys() & injected_docs.keys())
        assert (
            docs_df.columns == columns
            and rows_by_id[0].text == documents[0]["text"]
            and None in rows_by_id
        )
    assert retained_ids_by_stage == [{9002, 9003, 9004}, {9003, 9004}, {9004}, {9004}]
    assert (rows_by_id[9004].text, rows_by_id[9004].n_chars) == (
        f"{text[:300]} <EMAIL>",
        308,
    )
    first_pieces = (
        corpus_pipeline.pack_sequences(spark, docs_df, input_dir)
        .where("piece = 0")
        .collect()
    )
    assert (
        len(first_pieces) == len(rows_by_id)
        and {row.doc_id for row in first_pieces} == rows_by_id.keys()
    )


def test_pipeline_handles_empty_corpus(spark, corpus_dir, tmp_path):
    packed_df = corpus_pipeline.run(spark, write_input_tables([], corpus_dir, tmp_path))
    assert (
        packed_df.schema.simpleString()
        == f"struct<{EXPECTED_SCHEMAS[queries.sequence_packing]}>"
    )
    assert packed_df.isEmpty()
