"""Near-duplicate vector detection using iterative quantisation and multi-index Hamming search.

Learns a rotation so that sign-binarised vectors have balanced bits and low quantisation error
(Gong and Lazebnik, 2011). Each binary code is split into bands, with one hash table per band
(Norouzi et al., 2012). Candidate pairs that share a band and fall within a Hamming radius are
verified by exact cosine similarity, so there are no false positives.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayatlas.llm.arrays import expand_runs, pack
from stayatlas.llm.linking import BLOCK_ITEMS, ROUNDING_MARGIN, cluster_similar_rows
from stayatlas.llm.staging import with_mapped_column

_TARGET_BUCKET_SIZE = 64
_MIN_TABLE_BITS = 8
_ROTATION_STEPS = 20
_NUM_PROBES = 4000
_MAX_TABLES = 2048


@dataclass(frozen=True)
class HammingMatcher:
    """Encodes vectors as binary codes with ``bands`` bands, and filters and verifies candidates."""

    planes: np.ndarray
    bands: int
    radius: int
    threshold: float

    @property
    def band_bytes(self) -> int:
        return -(-self.planes.shape[1] // self.bands // 8)

    def encode(self, vectors: pa.Array) -> pa.Array:
        signs = _to_matrix(vectors, len(self.planes)) @ self.planes > 0
        codes = np.packbits(signs.reshape(len(vectors), self.bands, -1), axis=2)
        return pack(
            codes.ravel(), np.arange(len(vectors) + 1) * self.bands * self.band_bytes
        )

    def screen(
        self, sketches: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        codes = np.pad(sketches, [(0, 0), (0, -sketches.shape[1] % 8)]).view(np.uint64)
        bit_diffs = np.bitwise_count(codes.take(left, 0) ^ codes.take(right, 0))
        return np.flatnonzero(bit_diffs.sum(axis=1) <= self.radius)

    def verify(self, payloads: pa.Array) -> np.ndarray:
        lengths = np.asarray(pc.list_value_length(payloads))
        vectors = _to_matrix(payloads, lengths.max())
        norms = np.linalg.norm(vectors, axis=1)
        cosines = vectors @ vectors.T / np.outer(norms, norms)
        return (cosines >= self.threshold) & (lengths[:, None] == lengths)

    def central(self, anchors: pa.Array, payloads: pa.Array) -> np.ndarray:
        """Return a mask of the vectors within half the threshold angle of the anchors' centroid.

        Angular distance is a metric, so any two such vectors match by the triangle inequality.
        """
        dim = len(self.planes)
        lengths = np.asarray(pc.list_value_length(payloads))
        [centroid] = _l2_normalize(
            _l2_normalize(_to_matrix(anchors, dim)).sum(axis=0, keepdims=True)
        )
        min_cosine = math.cos(math.acos(self.threshold) / 2) + ROUNDING_MARGIN
        same_dim = lengths == pc.max(pc.list_value_length(anchors)).as_py()
        return same_dim & (
            _l2_normalize(_to_matrix(payloads, dim)) @ centroid > min_cosine
        )


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.99,
    sample_rows: int = 4096,
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Cluster vectors, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` per row.

    Two rows are linked if the double-precision cosine similarity of their ``embedding`` is at
    least ``threshold``. A pair exactly at the threshold is found with probability ``recall``, and
    closer pairs almost certainly. Each connected component is identified by its minimum id, which
    is kept. The encoder is fitted on at most ``sample_rows`` distinct vectors, but every vector
    is indexed.

    Rows with a null id have no links, nor do vectors that are null, all zero, or contain a null
    or non-finite value. Only vectors of equal dimension link. Duplicate rows link to each other.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("Threshold and recall lie between 0 and 1.")
    payload_df = vectors.select(
        F.col("vec_id").cast("long").alias("id"),
        F.xxhash64("embedding").alias("version"),
        F.when(_is_valid_vector(F.col("embedding")), F.col("embedding")).alias(
            "payload"
        ),
    )
    valid_df = payload_df.dropna(subset="payload")
    num_vectors, sample = _sample_vectors(valid_df, sample_rows)
    matcher = fit_matcher(sample, num_vectors, threshold, recall)

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(matcher.encode, batches)

    fingerprint = F.struct(
        "version", F.xxhash64(F.size("payload"), "payload").alias("check")
    )
    sketch_df = with_mapped_column(
        payload_df, "sketch", "binary", encode, "payload"
    ).select(
        "id",
        "version",
        F.when(F.col("payload").isNotNull(), fingerprint).alias("content"),
        "sketch",
        (8 * F.size("payload")).alias("bytes"),
    )
    return cluster_similar_rows(sketch_df, valid_df, matcher, block_items).selectExpr(
        "id AS vec_id", "n_links", "class_id AS component_id", "id <=> class_id AS kept"
    )


def fit_matcher(
    sample: np.ndarray, num_vectors: int, threshold: float, recall: float
) -> HammingMatcher:
    """Fit a matcher on ``sample``, sized for a dataset of ``num_vectors`` vectors.

    Band width grows with the dataset to keep buckets small. Rotations and hash tables are added
    until probe pairs at the threshold angle share a band often enough to meet ``recall``.
    """
    rng = np.random.default_rng(0)
    sample = _l2_normalize(sample)
    bits = max(_MIN_TABLE_BITS, (num_vectors // _TARGET_BUCKET_SIZE).bit_length())
    flip_prob = math.acos(threshold) / math.pi
    num_tables = math.ceil(
        math.log(1 - recall) / math.log(max(1 - (1 - flip_prob) ** bits, 1e-9))
    )
    probes, neighbours = _generate_probe_pairs(sample, threshold, rng)
    planes = np.empty((sample.shape[1], 0))
    while num_tables <= _MAX_TABLES:
        while planes.shape[1] < num_tables * bits:
            planes = np.hstack([planes, learn_rotation(sample, rng)])
        projection = planes[:, : num_tables * bits]
        bit_diffs = (probes @ projection > 0) != (neighbours @ projection > 0)
        if (
            bit_diffs.reshape(_NUM_PROBES, num_tables, bits)
            .any(axis=2)
            .all(axis=1)
            .mean()
            <= 1 - recall
        ):
            return HammingMatcher(
                projection, num_tables, int(bit_diffs.sum(axis=1).max()), threshold
            )
        num_tables += num_tables // 8 + 1
    raise ValueError(
        f"A recall of {recall} at {threshold} needs over {_MAX_TABLES} tables."
    )


def learn_rotation(sample: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Refine a random rotation by alternating balanced binarisation and Procrustes updates.

    Target bits are thresholded at the sample median. The vectors themselves are not centred,
    since that would change the angles that the similarity threshold applies to.
    """
    rotation, _ = np.linalg.qr(rng.normal(size=(sample.shape[1],) * 2))
    for _ in range(_ROTATION_STEPS if len(sample) > 1 else 0):
        rotated = sample @ rotation
        codes = np.sign(rotated - np.median(rotated, axis=0))
        # Regularise towards the current rotation to resolve directions the sample does not span.
        u, _, vt = np.linalg.svd(sample.T @ codes + 1e-6 * rotation)
        rotation = u @ vt
    return rotation


def _generate_probe_pairs(sample: np.ndarray, cosine: float, rng: np.random.Generator):
    """Pair sampled vectors with copies rotated by the threshold angle, roughly towards others."""
    probes, targets = sample[rng.integers(len(sample), size=(2, _NUM_PROBES))]
    tangents = targets + 0.1 * _l2_normalize(rng.normal(size=targets.shape))
    tangents = _l2_normalize(
        tangents - probes * (tangents * probes).sum(axis=1, keepdims=True)
    )
    return probes, cosine * probes + math.sqrt(1 - cosine**2) * tangents


def _sample_vectors(valid_df: DataFrame, max_rows: int) -> tuple[int, np.ndarray]:
    """Return the approximate distinct count and a sample of the vectors with the lowest hashes."""
    count, dim = valid_df.agg(
        F.approx_count_distinct("version"), F.max(F.size("payload"))
    ).first()
    if not count:
        return 0, np.ones((1, 1))
    sampled_df = valid_df.where(
        (F.col("version") / 2.0**64 + 0.5) * count <= 2 * max_rows + 16
    )
    sample = (
        sampled_df.dropDuplicates(["version"])
        .orderBy("version")
        .limit(max_rows)
        .toArrow()
    )
    return count, _to_matrix(sample["payload"].combine_chunks(), dim)


def _is_valid_vector(vector: Column) -> Column:
    all_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return all_finite & F.exists(vector, lambda x: x != 0)


def _to_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """Build a zero-padded float64 matrix, scaling each row by a power of two to avoid overflow."""
    matrix = np.zeros((len(vectors), dim))
    matrix[expand_runs(np.asarray(pc.list_value_length(vectors).fill_null(0)))] = (
        vectors.flatten()
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)
