"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All stages except the last preserve the input
columns. Empty input produces empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayatlas.llm.datasets import recompute_char_counts
from stayatlas.llm.exact_dedup import drop_exact_duplicates
from stayatlas.llm.jaccard_join import drop_near_duplicates
from stayatlas.llm.language_id import identify_languages, train_network
from stayatlas.llm.pii import find_personal_data
from stayatlas.llm.queries import build_packing_manifest
from stayatlas.llm.staging import stage
from stayatlas.sources.inputs import repartition_if_small

MIN_KNOWN_LANGUAGE_SHARE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or mostly match no language in ``lang``.

    A row's own label is not used to classify it. If no row is labeled, texts with letters are kept.
    """
    input_df = docs.select("text", F.struct("*").alias("row"))
    scored_df = identify_languages(input_df, train_network(docs))
    return scored_df.where(F.col("known_share") >= MIN_KNOWN_LANGUAGE_SHARE).select(
        "row.*"
    )


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep one lowest-id row, even if rows repeat."""
    return drop_exact_duplicates(docs)


def keep_one_of_similar_texts(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster, plus all rows with no id or no words."""
    return drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped."""
    return recompute_char_counts(find_personal_data(docs).redacted())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document piece to a sequence. Null text becomes one end-of-document token."""
    return build_packing_manifest(docs.select("doc_id", "text"))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_distinct_texts),
    ("jaccard_join", keep_one_of_similar_texts),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each before the next starts."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, transform in STAGES:
        docs = stage(transform(spark, repartition_if_small(docs), sf_dir))
    return docs
