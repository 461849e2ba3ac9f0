from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from stayatlas.llm.jaccard_join import (
    JaccardMatcher,
    drop_near_duplicates,
    find_near_duplicates,
)
from stayatlas.llm.queries import jaccard_classes
from tests.llm.corpus import (
    to_multiset,
    expected_components,
    make_docs_df,
    mutate_text,
    generate_text,
    with_edge_case_rows,
    split_words,
)


def brute_force(docs, threshold=0.8, width=5):
    def build_shingles(words):
        return {
            tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)
        }

    shingle_sets = [
        (i, build_shingles(split_words(text)))
        for i, (_, text) in enumerate(docs)
        if split_words(text)
    ]
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(shingle_sets, 2)
        if (overlap := len(left & right)) / (len(left) + len(right) - overlap)
        >= threshold
    ]
    components = expected_components([doc_id for doc_id, _ in docs], edges).elements()
    return to_multiset(
        (doc_id, class_id, degree, kept)
        for doc_id, degree, class_id, kept in components
    )


@pytest.mark.parametrize(("threshold", "width"), [(0.8, 5), (0.6, 3)])
def test_clusters_chains_and_duplicates_match_brute_force(
    spark, tiny_batches, threshold, width
):
    chain = [generate_text(1, 120)]
    for seed in range(15):
        chain.append(mutate_text(chain[-1], seed, 2))
    near_threshold = [
        generate_text(2, num_words, vocabulary=10**9) for num_words in (104, 84, 83)
    ]
    cluster = [mutate_text(generate_text(3, 150), seed, seed % 5) for seed in range(70)]
    long_texts = [
        generate_text(4, 30_000),
        mutate_text(generate_text(4, 30_000), 0, 300),
    ]
    docs = with_edge_case_rows(
        [*chain, *near_threshold, *cluster, *long_texts, chain[0].replace(" ", "\n")]
    )
    docs_df = make_docs_df(spark, docs, id=1, content="x", sketch=2, n_links=3)
    result_df = find_near_duplicates(
        docs_df, JaccardMatcher(threshold, width), block_items=16
    )
    assert to_multiset(result_df) == brute_force(docs, threshold, width)


def test_clique_is_counted_without_pairwise_comparisons(spark, tiny_batches):
    def fail_if_called(*args):
        raise AssertionError("The members of a clique met in a tile.")

    matcher = JaccardMatcher()
    matcher.screen = matcher.verify = fail_if_called
    docs = [(n, mutate_text(generate_text(0, 300), n % 450, 2)) for n in range(500)]
    result_df = find_near_duplicates(make_docs_df(spark, docs), matcher, block_items=16)
    assert to_multiset(result_df) == to_multiset(
        (n, 0, 499, n == 0) for n in range(500)
    )


def test_central_texts_are_pairwise_similar():
    matcher = JaccardMatcher()
    texts = pa.array(
        [mutate_text(generate_text(0, 200), seed, 1 + seed % 4) for seed in range(200)]
    )
    is_central = matcher.central(texts[:5], texts)
    assert (
        50 <= is_central.sum() < 150 and matcher.verify(texts.filter(is_central)).all()
    )


def test_posterior_prunes_dissimilar_pairs_and_keeps_similar_pairs():
    matcher = JaccardMatcher()
    originals = [generate_text(seed, 200) for seed in range(300)]
    similar, dissimilar = (
        [mutate_text(t, 0, num_edits) for t in originals] for num_edits in (4, 30)
    )
    signatures = matcher.signatures(
        *matcher.shingles(pa.array(originals + similar + dissimilar))
    )
    indices = np.arange(300)
    assert len(matcher.screen(signatures, indices, indices + 300)) == 300
    assert len(matcher.screen(signatures, indices, indices + 600)) == 0
    assert (np.diff(matcher.posterior(32)) > 0).all()


def test_drop_near_duplicates_keeps_one_unchanged_row_per_cluster(spark):
    text = generate_text(0, 200)
    docs = [
        (5, text),
        (3, mutate_text(text, 0, 1)),
        (9, text),
        (7, None),
        (None, text),
        (8, "short"),
    ]
    deduped_df = drop_near_duplicates(make_docs_df(spark, docs, kept="yes", row=1))
    assert to_multiset(deduped_df) == to_multiset(
        (*doc, "yes", 1) for doc in docs if doc[0] not in (5, 9)
    )


def test_job_matches_brute_force(spark, corpus_dir, documents):
    expected = brute_force([(doc["doc_id"], doc["text"]) for doc in documents])
    assert to_multiset(jaccard_classes(spark, corpus_dir)) == expected
