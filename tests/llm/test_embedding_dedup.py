import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stayatlas.llm.embedding_dedup import learn_rotation, find_near_duplicate_vectors
from stayatlas.llm.queries import embedding_dedup
from tests.llm.corpus import to_multiset, expected_components


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(vectors, cosine, rng):
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def make_embeddings_df(spark, ids, vectors):
    columns = {"vec_id": ids, "embedding": pa.array(vectors, pa.list_(pa.float32()))}
    conflicting_columns = {name: [0] * len(ids) for name in ("id", "sketch", "n_links")}
    return spark.createDataFrame(pa.table(columns | conflicting_columns)).repartition(3)


def brute_force_edges(vectors):
    vectors = normalize_vectors(np.array(vectors, np.float32).astype(float))
    return list(zip(*np.nonzero(np.triu(vectors @ vectors.T >= 0.9, 1))))


def test_clusters_chains_and_duplicates_match_brute_force(spark, tiny_batches):
    rng = np.random.default_rng(0)
    base = normalize_vectors(rng.normal(size=(200, 32)))
    cluster = rotate_vectors(np.tile(base[0], (120, 1)), 0.995, rng)
    chain = [base[1:2]]
    for _ in range(2):
        chain.append(rotate_vectors(chain[-1], 0.94, rng))
    below_threshold = rotate_vectors(base[10:40], 0.899, rng)
    duplicates = [*[base[2:4]] * 9, 1e30 * base[5]]
    valid_vectors = np.vstack([base, cluster, *chain, below_threshold, *duplicates])
    invalid_vectors = [
        None,
        [],
        [0.0] * 32,
        [math.nan] * 32,
        [math.inf] * 32,
        [None, *base[0][1:]],
    ]
    vectors = [
        *valid_vectors.tolist(),
        *invalid_vectors,
        *invalid_vectors,
        base[0][:31].tolist(),
    ]
    ids = rng.permutation(len(vectors)).tolist()
    ids[200], ids[-16] = None, ids[2]
    result_df = find_near_duplicate_vectors(
        make_embeddings_df(spark, ids, vectors), block_items=32
    )
    assert to_multiset(result_df) == expected_components(
        ids, brute_force_edges(valid_vectors)
    )


def test_adjacent_cliques_and_border_points_match_brute_force(spark, tiny_batches):
    rng = np.random.default_rng(3)
    base = normalize_vectors(rng.normal(size=(1, 32)))
    centres = [
        (base, 0.999),
        (base, 0.98),
        (base, 0.94),
        (rotate_vectors(base, 0.89, rng), 0.999),
    ]
    vectors = np.vstack(
        [rotate_vectors(np.tile(c, (60, 1)), cosine, rng) for c, cosine in centres]
    )
    ids = rng.permutation(len(vectors)).tolist()
    embeddings_df = make_embeddings_df(spark, ids, vectors.tolist())
    result_df = find_near_duplicate_vectors(
        embeddings_df, recall=1 - 1e-9, block_items=32
    )
    assert to_multiset(result_df) == expected_components(
        ids, brute_force_edges(vectors)
    )


def test_invalid_vector_does_not_shadow_valid_vector_with_same_id(spark):
    # Spark's hash skips nulls, so all vectors with ID 1 have the same hash.
    vectors = [[1.0, None, 2.0], [1.0, 2.0], [None, 1.0, 2.0], [1.0, 2.1]]
    embeddings_df = (
        make_embeddings_df(spark, [1, 1, 1, 2], vectors)
        .coalesce(1)
        .sortWithinPartitions("embedding")
    )
    assert to_multiset(
        find_near_duplicate_vectors(embeddings_df)
    ) == expected_components([1, 1, 1, 2], [(1, 3)])


@pytest.mark.parametrize(("dimensions", "shift"), [(64, 0.0), (64, 1.0), (6, 0.0)])
def test_recall_at_similarity_threshold(spark, dimensions, shift):
    rng = np.random.default_rng(1)
    vectors = normalize_vectors(rng.normal(shift, 1, size=(1000, dimensions)))
    vectors = np.vstack([vectors, rotate_vectors(vectors, 0.9005, rng)])
    result_df = find_near_duplicate_vectors(
        make_embeddings_df(spark, range(2000), vectors.tolist()), sample_rows=500
    )
    expected_degrees = np.bincount(np.ravel(brute_force_edges(vectors)))
    actual_degrees = result_df.orderBy("vec_id").toPandas().n_links
    assert (
        actual_degrees <= expected_degrees
    ).all() and actual_degrees.sum() >= 0.97 * expected_degrees.sum()


def test_learned_rotation_reduces_quantisation_error():
    rng = np.random.default_rng(2)
    true_rotation, _ = np.linalg.qr(rng.normal(size=(8, 8)))
    binary_codes = np.sign(rng.normal(size=(2000, 8)))
    sample = (
        normalize_vectors(binary_codes + rng.normal(0, 0.2, binary_codes.shape))
        @ true_rotation
    )
    rotation = learn_rotation(sample, rng)
    assert np.allclose(rotation @ rotation.T, np.eye(8))
    assert np.abs(sample @ rotation).mean() > 1.05 * np.abs(sample).mean()
    assert np.allclose((sample @ rotation > 0).mean(axis=0), 0.5, atol=0.05)


def test_job_matches_brute_force(spark, corpus_dir):
    table = pq.read_table(f"{corpus_dir}/embeddings.parquet").to_pydict()
    expected = expected_components(
        table["vec_id"], brute_force_edges(table["embedding"])
    )
    assert to_multiset(embedding_dedup(spark, corpus_dir)) == expected
