import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stayatlas.llm.lm_scoring import Smoothing, score_documents
from tests.llm.corpus import (
    make_docs_df,
    generate_text,
    with_edge_case_rows,
    split_words,
)

END = None


class ReferenceModel:
    """Recursive reference implementation of the n-gram model, using in-memory counts."""

    def __init__(self, texts, order):
        self.order, self.rule = order, Smoothing()
        ngrams = [ngram for text in texts for ngram in self.grams(text)]
        self.counts = Counter(
            ngram[start:] for ngram in ngrams for start in range(len(ngram))
        )
        self.tokens = len(ngrams)
        self.words = {ngram[-1] for ngram in ngrams}

    def grams(self, text):
        tokens = (END, *(word.encode().lower() for word in split_words(text)), END)
        return [
            tokens[max(end - self.order, 0) : end] for end in range(2, len(tokens) + 1)
        ]

    def probability(self, ngram):
        if len(ngram) == 1:
            denominator = self.tokens + self.rule.additive * (len(self.words) + 1)
            return (self.counts[ngram] + self.rule.additive) / denominator
        context_count = self.counts[ngram[:-1]]
        backoff_mass = self.rule.prior + self.rule.share * context_count
        return (self.counts[ngram] + backoff_mass * self.probability(ngram[1:])) / (
            context_count + backoff_mass
        )

    def scores(self, text):
        ngrams = self.grams(text)
        return (
            len(ngrams),
            sum(ngram[-1] in self.words for ngram in ngrams),
            self.tokens,
            sum(math.log10(self.probability(ngram[-1:])) for ngram in ngrams),
            sum(math.log10(self.probability(ngram)) for ngram in ngrams),
        )


def trains(doc_id):
    return doc_id is not None and doc_id % 4 != 0


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_automaton_matches_reference_model(spark, tiny_batches, order):
    texts = [
        generate_text(seed, 3 * seed, vocabulary=2 + seed % 30) for seed in range(90)
    ]
    docs = with_edge_case_rows(
        [*texts, texts[50].upper(), generate_text(1, 20_000, vocabulary=40)]
    )
    model = ReferenceModel([text for doc_id, text in docs if trains(doc_id)], order)
    scored_df = score_documents(
        make_docs_df(spark, docs, train=False, score=1),
        F.col("doc_id") % 4 != 0,
        order,
        shard_grams=9000,
    )

    def sort_rows(rows):
        return sorted(rows, key=lambda row: (row[0] is None, row[0] or 0, *row[1:]))

    expected = sort_rows(
        (doc_id, not trains(doc_id), *model.scores(text)) for doc_id, text in docs
    )
    actual = sort_rows(map(tuple, scored_df.drop("perplexity").collect()))
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row[5:] for row in actual] == [
        pytest.approx(row[5:], rel=1e-9) for row in expected
    ]


def test_probabilities_sum_to_one_for_any_context():
    model = ReferenceModel(
        [generate_text(seed, 50, vocabulary=9) for seed in range(9)], 3
    )
    for context in [(), (END,), (b"w1", b"w2"), (b"unseen", b"w2")]:
        total = sum(
            model.probability((*context, word)) for word in [*model.words, b"unseen"]
        )
        assert total == pytest.approx(1)


def test_word_order_affects_held_out_perplexity(spark):
    sentence = generate_text(0, 40)
    docs = [
        (0, sentence),
        (4, " ".join(sorted(sentence.split()))),
        *[(1, sentence)] * 20,
    ]
    held_out_df = score_documents(
        make_docs_df(spark, docs), F.col("doc_id") == 1
    ).where("held_out")
    original, reordered = held_out_df.orderBy("doc_id").collect()
    assert original.base_score == pytest.approx(reordered.base_score)
    assert 10 * original.perplexity < reordered.perplexity


def test_all_tokens_are_out_of_vocabulary_without_training_data(spark):
    scored_df = score_documents(make_docs_df(spark, [(1, "a b")]), F.lit(False))
    assert scored_df.collect() == [(1, True, 3, 0, 0, 0.0, 0.0, 1.0)]
