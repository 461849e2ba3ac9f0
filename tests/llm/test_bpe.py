import json
from functools import cache
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stayatlas.llm import bpe
from stayatlas.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, bpe_round_trip
from stayatlas.llm.token_cache import TokenCache, tokenizer_path
from tests.llm.corpus import (
    to_multiset,
    make_docs_df,
    generate_text,
    with_edge_case_rows,
)

parametrize_tokenizers = pytest.mark.parametrize(
    "name", [WORD_TOKENIZER, BYTE_TOKENIZER]
)
FRAGMENTS = [
    *" \n\t\r\xa0\u2003\u0085\u3000\x1c.,!?'1éΣİ\u0301",
    *("  ", "'s", "'LL", "a", "aa", "ing", "the", "The"),
    *("<|endoftext|>", "<|startoftext|>", "</w>"),
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=25).map(
    "".join
)


@cache
def library(name):
    return Tokenizer.from_file(tokenizer_path(name))


@cache
def own(name):
    definition = Path(tokenizer_path(name)).read_text()
    return TokenCache(bpe.TrieEncoder(definition), most_bytes=5000), bpe.Decoder(
        definition
    )


def reference_round_trip(name, text):
    ids = library(name).encode(text or "", add_special_tokens=False).ids
    return np.array(ids, "<u4").tobytes(), library(name).decode(
        ids, skip_special_tokens=False
    )


@parametrize_tokenizers
@settings(max_examples=400, deadline=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=5))
def test_encode_and_decode_match_reference_tokenizer(name, texts):
    token_cache, decoder = own(name)
    ids = token_cache.encode(pa.array(texts))
    actual = list(zip(ids.to_pylist(), decoder(ids).to_pylist()))
    assert actual == [reference_round_trip(name, text) for text in texts]


@parametrize_tokenizers
def test_repeated_symbols_merge_left_to_right(name):
    texts = [
        unit * repeats
        for unit in ("a", "-", "ab", "é", " ", "0")
        for repeats in range(1, 70)
    ]
    ids = own(name)[0].encode(pa.array(texts))
    assert ids.to_pylist() == [reference_round_trip(name, text)[0] for text in texts]


def test_decoding_unknown_ids_and_invalid_utf8_matches_reference_tokenizer():
    ids = [64, 127, 99_999, 64]
    packed = pa.array([np.array(ids, "<u4").tobytes(), None])
    assert own(BYTE_TOKENIZER)[1](packed).to_pylist() == [
        library(BYTE_TOKENIZER).decode(ids),
        "",
    ]


def test_byte_level_round_trip_is_lossless_on_edge_cases(spark, tiny_batches):
    docs = with_edge_case_rows([generate_text(1, 30_000), "a <|endoftext|> b"])
    path = tokenizer_path(BYTE_TOKENIZER)
    result_df = bpe.decode(
        bpe.encode(make_docs_df(spark, docs, token_ids=1, decoded=2), path), path
    )
    assert to_multiset(result_df.select("doc_id", "decoded")) == to_multiset(
        (doc_id, text or "") for doc_id, text in docs
    )


def test_rejects_out_of_order_merges():
    definition = json.loads(Path(tokenizer_path(BYTE_TOKENIZER)).read_text())
    definition["model"]["merges"].reverse()
    with pytest.raises(ValueError, match="earlier tokens"):
        bpe.TrieEncoder(json.dumps(definition))


def test_job_reports_digests(spark, corpus_dir, documents):
    rows = [
        (doc["doc_id"], *reference_round_trip(WORD_TOKENIZER, doc["text"]))
        for doc in documents
    ]
    assert to_multiset(bpe_round_trip(spark, corpus_dir)) == to_multiset(
        (
            doc_id,
            len(ids) // 4,
            sha256(ids).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, ids, text in rows
    )
