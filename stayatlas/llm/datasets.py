"""Jobs that produce prepared datasets. The corresponding reporting jobs are in `queries`.

Jobs that return documents preserve the input columns, so a result saved as
``documents.parquet`` can be used as input to any other job.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayatlas.llm import packing
from stayatlas.llm.exact_dedup import drop_exact_duplicates
from stayatlas.llm.jaccard_join import JaccardMatcher, drop_near_duplicates
from stayatlas.llm.pii import find_personal_data
from stayatlas.llm.queries import (
    BYTE_TOKENIZER,
    END_OF_DOCUMENT,
    SEQUENCE_TOKENS,
    read_table,
)
from stayatlas.llm.sharding import build_uniform_tree, write_shards
from stayatlas.llm.substring_dedup import remove_repeats
from stayatlas.llm.token_cache import tokenizer_path


def without_copies(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace and keeping the lowest id.

    With ``index_dir``, also drop documents whose text a previous run indexed under a lower id.
    """
    return drop_exact_duplicates(read_table(spark, data_dir, "documents"), index_dir)


def without_near_copies(
    spark: SparkSession, data_dir: str, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep the lowest-id document per near-duplicate cluster, plus documents with no words."""
    docs = read_table(spark, data_dir, "documents")
    return drop_near_duplicates(docs, JaccardMatcher(threshold, shingle_words))


def without_repeated_passages(
    spark: SparkSession, data_dir: str, window: int = 50
) -> DataFrame:
    """Remove long passages that also appear in a lower-id document. No documents are dropped."""
    docs = read_table(spark, data_dir, "documents")
    df = docs.select("doc_id", "text", F.struct("*").alias("document"))
    deduped_doc = F.col("document").withField("text", F.col("text")).alias("document")
    return recompute_char_counts(
        remove_repeats(df, window).select(deduped_doc).select("document.*")
    )


def without_personal_data(
    spark: SparkSession, data_dir: str, seed_file: str | None = None
) -> DataFrame:
    """Return all documents with PII replaced by placeholders.

    ``seed_file`` lists known personal identifiers, one per line, as additional training examples.
    """
    seeds_df = spark.read.text(seed_file) if seed_file else None
    detections = find_personal_data(
        read_table(spark, data_dir, "documents"), seeds=seeds_df
    )
    return recompute_char_counts(detections.redacted())


def training_sequences(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize all documents and bin-pack them into sequences of at most ``capacity`` tokens.

    ``token_ids`` holds little-endian uint32 values; ``doc_ids`` and ``offsets`` mark where each
    document's tokens start. Each document ends with ``end_id``; null text yields only that token.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded_df = packing.tokenize(
        docs, tokenizer_file or tokenizer_path(BYTE_TOKENIZER)
    )
    pieces_df = packing.split_into_pieces(encoded_df, capacity, end_id)
    return packing.assemble_sequences(packing.pack_pieces(pieces_df, capacity))


def sharded_documents(
    spark: SparkSession, data_dir: str, out_dir: str, shards: int = 16
) -> DataFrame:
    """Write documents to ``shard=N`` partitions in a new ``out_dir``; return counts per shard."""
    write_shards(
        read_table(spark, data_dir, "documents"), build_uniform_tree(shards), out_dir
    )
    output_df = spark.read.schema("shard int").parquet(out_dir)
    return output_df.groupBy("shard").agg(F.count("*").alias("documents"))


def recompute_char_counts(docs: DataFrame) -> DataFrame:
    """Set ``n_chars`` to the length of ``text``. No-op if there is no ``n_chars`` column."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )
