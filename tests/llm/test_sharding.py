import zlib
from collections import Counter
from dataclasses import replace

import pytest

from stayatlas.llm.queries import shard_placement
from stayatlas.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_tree,
    shard_of,
    write_shards,
)
from tests.llm.corpus import to_multiset, make_docs_df, with_edge_case_rows

NUM_KEYS = 100_000


def count_shard_moves(spark, old_shards, new_shards) -> Counter:
    counts_df = (
        spark.range(NUM_KEYS)
        .groupBy(shard_of("id", old_shards), shard_of("id", new_shards))
        .count()
    )
    return Counter({(old, new): count for old, new, count in counts_df.collect()})


def test_keys_are_distributed_in_proportion_to_shard_weights(spark):
    shards = [Shard(0, "east", "a"), Shard(1, "east", "a", 3), Shard(2, "east", "b", 2)]
    shards += [Shard(3, "west", "a", 4), Shard(4, "west", "a", 0)]
    shares = {
        old: count / NUM_KEYS
        for (old, _), count in count_shard_moves(spark, shards, shards).items()
    }
    assert shares == pytest.approx({0: 0.1, 1: 0.3, 2: 0.2, 3: 0.4}, abs=0.01)


def test_adding_shard_in_new_region_moves_only_its_share_of_keys(spark):
    move_counts = count_shard_moves(
        spark, build_uniform_tree(16), build_uniform_tree(17)
    )
    assert all(new in (old, 16) for old, new in move_counts)
    assert sum(move_counts[old, 16] for old in range(16)) == pytest.approx(
        NUM_KEYS / 17, rel=0.05
    )


def test_keys_move_only_towards_shard_with_increased_weight(spark):
    shards = build_uniform_tree(24)

    def common_ancestor_depth(shard_id):
        return (shard_id // 8 == 0) + (shard_id // 4 == 0) + (shard_id == 0)

    move_counts = count_shard_moves(
        spark, shards, [replace(shards[0], weight=2), *shards[1:]]
    )
    assert all(
        old == new or common_ancestor_depth(new) > common_ancestor_depth(old)
        for old, new in move_counts
    )


def test_slots_are_contiguous_regardless_of_doc_ids(spark, as_if_large):
    docs = [*with_edge_case_rows(["text"] * 200), *[(7, "again")] * 30]
    rows = assign_shards(
        make_docs_df(spark, docs, shard="x", slot="y", _row=1), build_uniform_tree(3)
    ).collect()
    assert to_multiset((row.doc_id, row.text) for row in rows) == to_multiset(docs)
    for shard in range(3):
        slots = sorted(row.slot for row in rows if row.shard == shard)
        assert slots and slots == list(range(len(slots)))


def test_written_shards_contain_assigned_documents(spark, tmp_path):
    docs_df = make_docs_df(spark, with_edge_case_rows(["a", "b"]))
    shards = build_uniform_tree(4)
    write_shards(docs_df, shards, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert to_multiset(written_df) == to_multiset(
        assign_shards(docs_df, shards).drop("slot")
    )


def test_job_returns_metadata_and_shard_for_every_document(
    spark, corpus_dir, documents
):
    placement_df = shard_placement(spark, corpus_dir)
    texts = {doc["doc_id"]: doc["text"].encode() for doc in documents}
    assert to_multiset(
        placement_df.select("doc_id", "size", "text_crc32", "law")
    ) == to_multiset(
        (doc_id, len(text) + 1, zlib.crc32(text), "key")
        for doc_id, text in texts.items()
    )
    assert {row.shard for row in placement_df.collect()} == set(range(16))
    assert {
        row.grown_shard for row in placement_df.where("shard != grown_shard").collect()
    } == {16}
