import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stayatlas.llm.language_id import LanguageNetwork, identify_languages, train_network
from stayatlas.llm.queries import language_id, read_table
from tests.llm.corpus import make_docs_df, with_edge_case_rows


@pytest.fixture(scope="module")
def network(spark, corpus_dir):
    return train_network(read_table(spark, corpus_dir, "documents"))


def test_accuracy_on_held_out_documents(spark, corpus_dir, documents):
    labels = {doc["doc_id"]: doc["lang"] for doc in documents}
    rows = language_id(spark, corpus_dir).collect()
    expected_held_out = {
        doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in labels
    }
    assert {row.doc_id: row.held_out for row in rows} == expected_held_out
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.98
    )


def test_saved_model_classifies_unlabelled_documents(spark, corpus_dir, tmp_path):
    unlabelled_df = read_table(spark, corpus_dir, "documents").drop("lang")
    unlabelled_df.write.parquet(str(tmp_path / "documents.parquet"))
    model_file = str(tmp_path / "model.json")
    trained, loaded = (
        language_id(spark, input_dir, model_file=model_file).sort("doc_id").toPandas()
        for input_dir in (corpus_dir, str(tmp_path))
    )
    assert trained.lang_pred.equals(loaded.lang_pred) and np.allclose(
        trained.score, loaded.score
    )


def test_predicts_majority_language_of_full_text(network, documents):
    english, german = (
        " ".join(doc["text"] for doc in documents if doc["lang"] == lang)
        for lang in ("en", "de")
    )
    mixed = f"{english[:20_000]} {german[:60_000]} {english[:20_000]}"
    [prediction] = network.classify(pa.array([mixed])).to_pylist()
    assert prediction.pop("lang_pred") == "de"
    assert prediction == pytest.approx({"score": 0.6, "known_share": 1}, abs=0.05)


def test_unknown_scripts_get_low_scores(network):
    texts = [
        "Это предложение написано по-русски.",
        "这句话是用中文写的。",
        "Αυτό είναι στα ελληνικά.",
    ]
    assert max(network.classify(pa.array(texts)).field("known_share").to_pylist()) < 0.2


def test_texts_without_letters_are_undetermined(spark, tiny_batches, network):
    docs = with_edge_case_rows(["— ½ € 😀", "words"])
    rows = identify_languages(
        make_docs_df(spark, docs, score="stale", lang_pred=1), network
    ).collect()
    assert len(rows) == len(docs)
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in network.languages and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_training_is_independent_of_row_order(spark, corpus_dir):
    docs_df = read_table(spark, corpus_dir, "documents")
    model, shuffled_model = (
        train_network(df, 100, steps=5) for df in (docs_df, docs_df.repartition(5))
    )
    assert all(map(np.array_equal, model.weights, shuffled_model.weights))


def test_learns_language_with_only_duplicate_texts(spark):
    docs_df = make_docs_df(spark, [(n, "aaa bbb") for n in range(500)], lang="ab")
    docs_df = docs_df.union(
        make_docs_df(spark, [(n, "xxx yyy") for n in range(500)], lang="xy")
    )
    assert train_network(docs_df, sample_rows=10, steps=1).languages == ["ab", "xy"]


def test_predicts_undetermined_when_trained_without_labels(spark):
    docs_df = make_docs_df(spark, [(1, "words")]).withColumn(
        "lang", F.lit(None).cast("string")
    )
    [row] = identify_languages(docs_df, train_network(docs_df)).collect()
    assert (row.lang_pred, row.score) == ("und", 1)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial = LanguageNetwork.untrained(["a"], rng)
    network = LanguageNetwork(
        initial.languages, *(w.astype(float) for w in initial.weights)
    )
    text = b"the quick brown fox"
    window = np.frombuffer((b" " + text).ljust(67, b"\0"), np.uint8)[None]

    def compute_loss():
        [prediction] = network.classify(pa.array([text.decode()])).to_pylist()
        return -np.log(prediction["score"])

    for weight, gradient in zip(
        network.weights, network.gradients(window, np.array([0]))
    ):
        base_loss = compute_loss()
        delta = 1e-7 * rng.normal(size=weight.shape) * (gradient != 0)
        weight += delta
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )
