import re
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from stayatlas.llm.exact_dedup import Directory, TextIndex, drop_exact_duplicates
from tests.llm.corpus import (
    to_multiset,
    make_docs_df,
    generate_text,
    with_edge_case_rows,
)


def brute_force(docs, existing_docs=()):
    def normalize(text):
        return re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()

    groups = defaultdict(list)
    for doc_id, text in [*existing_docs, *docs]:
        groups[normalize(text)].append(doc_id)
    for doc_id, text in docs:
        ids = groups[normalize(text)]
        keep_id = min(set(ids) - {None}, default=None)
        yield doc_id, keep_id, len(ids), doc_id == keep_id, sha256(
            normalize(text)
        ).hexdigest()


@pytest.mark.parametrize("key_bits", [2, 63])
def test_groups_are_exact_despite_hash_collisions(spark, tiny_batches, key_bits):
    texts = [generate_text(seed % 40, 30) for seed in range(100)] + [
        "hot  text",
        "hot\n\ttext",
    ] * 60
    docs = [*with_edge_case_rows(texts), (None, "without an id")]
    index = TextIndex(spark, bucket_bytes=4000, key_bits=key_bits)
    assert to_multiset(
        index.add(make_docs_df(spark, docs, key=1, keep_id=2))
    ) == to_multiset(brute_force(docs))
    assert index.directory.depth > 2


def test_splits_only_overfull_buckets_and_doubles_directory():
    loads = np.array([5, 5, 5, 0, 1, 1, 1, 1])
    directory = Directory(np.array([0])).split_overfull(loads, capacity=6)
    assert directory.local_depths.tolist() == [3, 3, 2, 2, 1, 1, 1, 1]
    assert directory.buckets.tolist() == [
        0b1000,
        0b1001,
        0b101,
        0b101,
        0b11,
        0b11,
        0b11,
        0b11,
    ]


def test_reopened_index_grows_and_rewrites_only_changed_buckets(spark, tmp_path):
    def open_index():
        return TextIndex(spark, str(tmp_path), bucket_bytes=3000)

    batch1 = [(100 + n, generate_text(n, 30)) for n in range(40)]
    batch2 = [(1, batch1[0][1])]
    batch3 = [(200 + n, generate_text(n, 30)) for n in range(160)]
    open_index().add(make_docs_df(spark, batch1))
    initial_index = open_index()
    assert to_multiset(open_index().add(make_docs_df(spark, batch2))) == to_multiset(
        brute_force(batch2, batch1)
    )
    assert (
        len(open_index().files.items() - initial_index.files.items())
        == 1
        < len(initial_index.files)
    )
    assert to_multiset(open_index().add(make_docs_df(spark, batch3))) == to_multiset(
        brute_force(batch3, batch1 + batch2)
    )
    assert open_index().directory.depth > initial_index.directory.depth
    assert open_index().entries().count() == 160


def test_adding_rows_is_idempotent(spark, tmp_path):
    def add_to_index(docs):
        return to_multiset(
            TextIndex(spark, str(tmp_path)).add(make_docs_df(spark, docs))
        )

    initial_docs = [(5, "a"), (5, "a"), (6, "a"), (None, "a"), (7, None)]
    extended_docs = [*initial_docs, (1, "a"), (5, "b"), (8, "")]
    assert (
        add_to_index(initial_docs)
        == add_to_index(initial_docs)
        == to_multiset(brute_force(initial_docs))
    )
    assert add_to_index(extended_docs) == to_multiset(brute_force(extended_docs))
    assert TextIndex(spark, str(tmp_path)).version == 2


def test_drop_exact_duplicates_keeps_one_unchanged_row_per_group(spark):
    docs = [
        (2, "a  b"),
        (2, "a  b"),
        (3, "a b"),
        (2, "c"),
        (None, "c"),
        (None, "d"),
        (4, None),
    ]
    deduped_df = drop_exact_duplicates(
        make_docs_df(spark, [*docs, (5, "")], identity=1, copy=2)
    )
    assert to_multiset(deduped_df) == to_multiset(
        (*docs[i], 1, 2) for i in (0, 3, 5, 6)
    )
