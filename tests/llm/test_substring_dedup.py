from hashlib import sha256

import pytest

from stayatlas.llm.queries import substring_dedup
from stayatlas.llm.substring_dedup import remove_repeats
from tests.llm.corpus import (
    to_multiset,
    make_docs_df,
    mutate_text,
    generate_text,
    with_edge_case_rows,
    split_words,
)


def brute_force(docs, window):
    """Yield each document's ID, word count, removed word count and remaining words."""

    def iter_ngrams(words):
        return (
            tuple(words[pos : pos + window]) for pos in range(len(words) - window + 1)
        )

    min_doc_ids = {}
    for doc_id, text in docs:
        for ngram in iter_ngrams(split_words(text) if doc_id is not None else []):
            min_doc_ids[ngram] = min(min_doc_ids.get(ngram, doc_id), doc_id)
    for doc_id, text in docs:
        words, removed_positions = split_words(text), set()
        for pos, ngram in enumerate(iter_ngrams(words)):
            if doc_id is not None and min_doc_ids[ngram] < doc_id:
                removed_positions.update(range(pos, pos + window))
        remaining_words = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        yield doc_id, len(words), len(removed_positions), " ".join(remaining_words)


def summarize_result(deduped_df):
    rows = deduped_df.select("doc_id", "n_words", "n_removed", "text").collect()
    return to_multiset((*counts, " ".join(split_words(text))) for *counts, text in rows)


@pytest.mark.parametrize("subtree_suffixes", [3, 1024])
def test_removes_duplicate_passages_regardless_of_prefix_skew(
    spark, tiny_batches, subtree_suffixes
):
    passage = generate_text(1, 130)
    line = generate_text(2, 30)
    texts = [
        *[passage] * 12,
        *(mutate_text(passage, seed, 1) for seed in range(12)),
        *(
            f"{generate_text(seed, 40)}\n{line}\t{generate_text(seed + 1, 40)}"
            for seed in range(10, 30)
        ),
        *(" ".join(passage.split()[5 : 5 + size]) for size in (49, 50, 51)),
        passage.replace(" ", " \n"),
        f"{generate_text(3, 20_000)} {passage} {generate_text(4, 60)} {passage}",
    ]
    docs = with_edge_case_rows(texts)
    deduped_df = remove_repeats(
        make_docs_df(spark, docs), subtree_suffixes=subtree_suffixes
    )
    assert summarize_result(deduped_df) == to_multiset(brute_force(docs, 50))


@pytest.mark.parametrize("window", [1, 9])
def test_removes_overlapping_repeats_with_two_word_vocabulary(spark, window):
    docs = with_edge_case_rows(
        [generate_text(seed, 10 + seed, vocabulary=2) for seed in range(40)]
    )
    deduped_df = remove_repeats(make_docs_df(spark, docs), window, subtree_suffixes=60)
    assert summarize_result(deduped_df) == to_multiset(brute_force(docs, window))


def test_dedup_preserves_whitespace_and_other_columns(spark):
    docs = [(1, " a b\nc d "), (2, "x\ny a b c d z\n\nz b c d"), (3, None)]
    deduped_df = remove_repeats(
        make_docs_df(spark, docs, version="v", row=1, spans=2, n_words="stale"),
        window=3,
    )
    assert deduped_df.columns[:5] == ["doc_id", "text", "version", "row", "spans"]
    assert sorted(
        deduped_df.select("doc_id", "text", "repeats", "version").collect()
    ) == [
        (1, " a b\nc d ", [], "v"),
        (2, "x\ny z\n\nz", [(2, 6), (8, 11)], "v"),
        (3, None, [], "v"),
    ]


def test_job_reports_digest_of_remaining_words(spark, corpus_dir, documents):
    expected = brute_force([(doc["doc_id"], doc["text"]) for doc in documents], 50)
    assert to_multiset(substring_dedup(spark, corpus_dir)) == to_multiset(
        (*counts, sha256(deduped_text.encode()).hexdigest())
        for *counts, deduped_text in expected
    )
