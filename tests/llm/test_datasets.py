"""Tests for the dataset preparation jobs. All texts and addresses are synthetic."""

from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from stayatlas import llm
from stayatlas.cli import main
from stayatlas.llm import datasets
from stayatlas.llm.queries import BYTE_TOKENIZER
from stayatlas.llm.token_cache import ID_TYPE, tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_docs_df,
    mutate_text,
    generate_text,
    with_edge_case_rows,
    split_words,
)


def stored(spark, directory, docs, **constants) -> str:
    make_docs_df(spark, docs, **constants).write.parquet(
        f"{directory}/documents.parquet"
    )
    return str(directory)


def test_cleaning_jobs_can_be_chained_via_cli(spark, tmp_path):
    text = generate_text(0, 200)
    unique_text = generate_text(1, 200)
    overlapping_text = " ".join([unique_text, *text.split()[:60]])
    texts = [
        text,
        text.replace(" ", "\n"),
        mutate_text(text, 0, 1),
        overlapping_text,
        "ask ann@mail.example",
    ]
    input_dir = stored(
        spark, tmp_path, list(enumerate([*texts, None])), n_chars=0, n_words="kept"
    )
    for step in ("copies", "near_copies", "repeated_passages", "personal_data"):
        main(
            [
                f"without_{step}",
                input_dir,
                "--save",
                f"{tmp_path}/{step}/documents.parquet",
            ],
            [llm],
        )
        input_dir = f"{tmp_path}/{step}"
    cleaned_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    rows = cleaned_df.orderBy("doc_id").collect()
    assert cleaned_df.columns == ["doc_id", "text", "n_chars", "n_words"]
    expected = [
        (0, text.split()),
        (3, unique_text.split()),
        (4, ["ask", "<EMAIL>"]),
        (5, []),
    ]
    assert [(row.doc_id, split_words(row.text)) for row in rows] == expected
    assert all(
        (row.n_chars, row.n_words) == (len(row.text), "kept") for row in rows[:-1]
    )


def test_training_sequences_contain_all_document_tokens(spark, tmp_path):
    docs = list(
        enumerate([*(generate_text(n, 3 * n) for n in range(30)), *EDGE_CASE_TEXTS])
    )
    input_dir = stored(spark, tmp_path, docs)
    capacity = 64
    eos_id = 50256
    pieces = defaultdict(list)
    for row in datasets.training_sequences(
        spark, input_dir, capacity=capacity, end_id=eos_id
    ).collect():
        ids = np.frombuffer(row.token_ids, ID_TYPE)
        assert len(ids) <= capacity
        for doc_id, piece in zip(row.doc_ids, np.split(ids, row.offsets[1:])):
            pieces[doc_id].append(piece.tolist())
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))
    for doc_id, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        end_offsets = range(len(ids), 0, -capacity)
        assert to_multiset(pieces[doc_id]) == to_multiset(
            ids[max(end - capacity, 0) : end] for end in end_offsets
        )


@pytest.mark.parametrize(
    "docs", [[], with_edge_case_rows(["a", "b"])], ids=["empty", "odd"]
)
def test_writes_shards_and_returns_row_counts(spark, tmp_path, docs):
    out_dir = str(tmp_path / "shards")
    counts_df = datasets.sharded_documents(
        spark, stored(spark, tmp_path, docs), out_dir, shards=4
    )
    written_df = spark.read.schema("doc_id long, text string, shard int").parquet(
        out_dir
    )
    assert to_multiset(written_df.drop("shard")) == to_multiset(docs)
    assert to_multiset(counts_df) == to_multiset(written_df.groupBy("shard").count())
