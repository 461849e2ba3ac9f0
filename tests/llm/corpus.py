"""Helpers for building small test corpora with edge-case rows. All texts are synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Doc = tuple[int | None, str | None]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    " one ",
    "12 345 --",
    "ÉTÉ İstanbul ΟΔΟΣ straße e\u0301 ﬁn",
    "no\xa0break\u2003em\u0085next\x1cseparator\x00nul",
    "漢字とかな 😀 🇩🇪 𝒳",
    "x" * 30_000,
    "ha " * 400,
]


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def mutate_text(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"other{rng.randrange(10**6)}"
    return " ".join(words)


def with_edge_case_rows(texts: Sequence[str]) -> list[Doc]:
    """Return the texts plus each edge case twice, with random IDs, some duplicated or null."""
    all_texts = [*texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    ids = random.Random(0).sample(range(-50, 10 * len(all_texts)), len(all_texts))
    docs = list(zip(ids, all_texts))
    duplicate_id_docs = [docs[0], (ids[1], generate_text(-1, 70))]
    null_id_docs = [(None, texts[0]), (None, None)]
    return [*docs, *duplicate_id_docs, *null_id_docs, (2**62, texts[-1])]


def make_docs_df(spark: SparkSession, docs: Sequence[Doc], **constants) -> DataFrame:
    """Build a three-partition documents DataFrame with a constant column per keyword argument."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, doc)) for doc in docs], schema)
    for name, value in constants.items():
        table = table.append_column(name, pa.repeat(value, len(table)))
    return spark.createDataFrame(table).repartition(3)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def expected_components(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> Counter:
    """Return (id, degree, component_id, kept) rows; a connected component keeps its minimum ID."""
    edges = [
        (src, dst)
        for src, dst in edges
        if ids[src] is not None and ids[dst] is not None
    ]
    degree = Counter(node for edge in edges for node in edge)
    labels = list(ids)
    while unconverged := [
        (src, dst) for src, dst in edges if labels[src] != labels[dst]
    ]:
        for src, dst in unconverged:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return to_multiset(
        (node_id, degree[i], labels[i], labels[i] == node_id)
        for i, node_id in enumerate(ids)
    )
