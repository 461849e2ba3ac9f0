import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stayatlas.llm import packing
from stayatlas.llm.packing_plan import plan_packing
from stayatlas.llm.queries import (
    BYTE_TOKENIZER,
    build_packing_manifest,
    sequence_packing,
)
from stayatlas.llm.token_cache import tokenizer_path
from tests.llm.corpus import (
    to_multiset,
    make_docs_df,
    generate_text,
    with_edge_case_rows,
)


def expected_pieces(docs, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))
    for doc_id, text in docs:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for piece_index, end in enumerate(range(len(ids), 0, -capacity)[::-1]):
            start = max(end - capacity, 0)
            yield doc_id, piece_index, start, end - start, zlib.crc32(
                ids[start:end].tobytes()
            )


def count_sequences(placements, capacity):
    """Count sequences in (sequence_id, offset, length) rows; assert no gap, overlap or overflow."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id] <= capacity - length
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths)


def expand_placements(runs):
    for run in runs:
        for sequence, slot in (divmod(n, run.per_sequence) for n in range(run.pieces)):
            yield run.first_sequence + sequence, run.first_offset + slot * run.length, run.length


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 60), st.integers(1, 40)), st.integers(1, 30))
def test_plan_places_each_piece_once_within_capacity(counts, groups):
    placements = list(expand_placements(plan_packing(counts, 60, groups)))
    count_sequences(placements, 60)
    assert Counter(length for _, _, length in placements) == counts


def test_plan_outperforms_best_fit_decreasing():
    # Best-fit decreasing pairs 51 with 27 and needs 1100 sequences.
    counts = {51: 600, 27: 600, 26: 600, 23: 1200}
    runs = plan_packing(counts, 100, groups=5, small_share=0.1)
    assert count_sequences(expand_placements(runs), 100) == 900


def test_plan_for_trillion_pieces_is_compact_and_near_optimal():
    rng = random.Random(0)
    counts = {
        size: rng.randrange(10**6, 2 * 10**6) * (1500 - size) for size in range(1, 1025)
    }
    runs = plan_packing(counts, 1024)
    num_sequences = max(
        run.first_sequence + run.pieces // run.per_sequence for run in runs
    )
    assert (
        sum(run.pieces for run in runs) == sum(counts.values()) and len(runs) < 20_000
    )
    assert num_sequences * 1024 <= 1.003 * sum(
        length * n for length, n in counts.items()
    )


def test_edge_case_rows_are_split_and_packed(spark, tiny_batches):
    docs = with_edge_case_rows(
        [
            generate_text(1, 20_000),
            *(" a" * n for n in (62, 63, 64, 127)),
            *["tie"] * 90,
        ]
    )
    manifest_df = build_packing_manifest(
        make_docs_df(spark, docs, length="x", piece=1), capacity=64
    )
    assert to_multiset(manifest_df.drop("sequence_id", "offset")) == to_multiset(
        expected_pieces(docs, 64)
    )
    count_sequences(manifest_df.select("sequence_id", "offset", "length").collect(), 64)


def test_assembled_sequences_contain_piece_tokens(spark):
    docs_df = make_docs_df(spark, [(n, generate_text(n, n)) for n in range(30)])
    pieces_df = packing.split_into_pieces(
        packing.tokenize(docs_df, tokenizer_path(BYTE_TOKENIZER)), 32, 2
    )
    packed_df = packing.pack_pieces(pieces_df, 32)
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed_df).collect()
    }
    for piece in packed_df.collect():
        sequence = sequences[piece.sequence_id]
        assert sequence.token_ids[4 * piece.offset :].startswith(piece.token_ids)
        assert (piece.doc_id, piece.offset) in zip(sequence.doc_ids, sequence.offsets)


def test_rejects_oversized_pieces(spark):
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        packing.pack_pieces(make_docs_df(spark, [(1, "")], length=9), 8)


def test_job_padding_overhead_is_within_one_percent(spark, corpus_dir, documents):
    manifest_df = sequence_packing(spark, corpus_dir)
    expected = list(
        expected_pieces([(doc["doc_id"], doc["text"]) for doc in documents], 1024)
    )
    assert to_multiset(manifest_df.drop("sequence_id", "offset")) == to_multiset(
        expected
    )
    num_sequences = count_sequences(
        manifest_df.select("sequence_id", "offset", "length").collect(), 1024
    )
    assert num_sequences * 1024 <= 1.01 * sum(piece[3] for piece in expected)
