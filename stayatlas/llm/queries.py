"""Jobs that apply one operator to a whole table and return per-row results.

Where an operator's output is as large as the corpus, the job returns a digest of it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayatlas.llm import bpe, packing
from stayatlas.llm.embedding_dedup import find_near_duplicate_vectors
from stayatlas.llm.exact_dedup import find_exact_duplicates
from stayatlas.llm.jaccard_join import JaccardMatcher, find_near_duplicates
from stayatlas.llm.language_id import LanguageNetwork, identify_languages, train_network
from stayatlas.llm.lm_scoring import score_documents
from stayatlas.llm.pii import find_personal_data
from stayatlas.llm.pii_rules import RULES
from stayatlas.llm.sharding import assign_shards, build_uniform_tree, shard_of
from stayatlas.llm.substring_dedup import remove_repeats
from stayatlas.llm.token_cache import ID_TYPE, tokenizer_path
from stayatlas.llm.words import collapse_whitespace
from stayatlas.sources import files
from stayatlas.sources.inputs import repartition_if_small

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS, END_OF_DOCUMENT = 1024, 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return repartition_if_small(spark.read.parquet(f"{data_dir}/{name}.parquet"))


def substring_dedup(spark: SparkSession, data_dir: str, window: int = 50) -> DataFrame:
    """Count each document's words in long passages that also occur in an earlier document.

    ``kept_sha256`` is the digest of the remaining words joined by single spaces.
    """
    deduped = remove_repeats(_read_texts(spark, data_dir), window)
    text_digest = F.sha2(F.trim(collapse_whitespace("text")), 256).alias("kept_sha256")
    return deduped.select("doc_id", "n_words", "n_removed", text_digest)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and the digests of both forms."""
    path = tokenizer_file or tokenizer_path(WORD_TOKENIZER)
    return bpe.round_trip(_read_texts(spark, data_dir), path).select(
        "doc_id",
        F.expr(f"length(token_ids) DIV {ID_TYPE.itemsize}").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_dedup(
    spark: SparkSession, data_dir: str, threshold: float = 0.9
) -> DataFrame:
    """Cluster embeddings by cosine similarity, and keep one per connected component."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold
    )


def lm_scores(spark: SparkSession, data_dir: str, order: int = 3) -> DataFrame:
    """Score each document with an n-gram model trained on a 90% split of the corpus."""
    return score_documents(_read_texts(spark, data_dir), ~_is_held_out(10), order)


def jaccard_classes(
    spark: SparkSession, data_dir: str, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Cluster documents by the Jaccard similarity of their shingles, and keep one per cluster."""
    return find_near_duplicates(
        _read_texts(spark, data_dir), JaccardMatcher(threshold, shingle_words)
    )


def personal_data(
    spark: SparkSession, data_dir: str, seed_file: str | None = None
) -> DataFrame:
    """List the PII spans in each document as comma-separated ``kind:start:end``.

    The counts and ``base_sha256`` cover rule matches only; ``spans`` includes learned identifiers.
    ``seed_file`` lists known PII values, one per line, to use as additional seeds.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    seeds = spark.read.text(seed_file) if seed_file else None
    doc_spans = find_personal_data(_read_texts(spark, data_dir), seeds=seeds).spans()
    return doc_spans.select(
        "doc_id",
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in RULES),
        F.sha2(format_spans(filter_spans(*RULES)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def exact_dedup(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Group documents that differ only in whitespace, and keep the smallest id in each group.

    With ``index_dir``, documents are merged into the index from earlier runs, each indexed only once.
    """
    return find_exact_duplicates(_read_texts(spark, data_dir), index_dir)


def language_id(
    spark: SparkSession,
    data_dir: str,
    sample_rows: int = 8000,
    model_file: str | None = None,
) -> DataFrame:
    """Predict each document's language with a network trained on an 80% split of the corpus.

    The network is saved to ``model_file``. If that file already exists, the network is loaded from
    it instead, and the documents need no labels.
    """
    if model_file and files.exists(spark, model_file):
        network = LanguageNetwork.load(spark, model_file)
    else:
        train_docs = read_table(spark, data_dir, "documents").where(~_is_held_out(5))
        network = train_network(train_docs, sample_rows)
        if model_file:
            network.save(spark, model_file)
    predictions = identify_languages(_read_texts(spark, data_dir), network)
    return predictions.select(
        "doc_id", _is_held_out(5).alias("held_out"), "lang_pred", "score"
    )


def sequence_packing(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Split documents into pieces and assign each piece a position in a training sequence."""
    return build_packing_manifest(
        _read_texts(spark, data_dir), tokenizer_file, capacity
    )


def build_packing_manifest(
    docs: DataFrame, tokenizer_file: str | None = None, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return the packed document pieces, with the checksum ``ids_crc32`` in place of token ids."""
    encoded = packing.tokenize(docs, tokenizer_file or tokenizer_path(BYTE_TOKENIZER))
    pieces = packing.split_into_pieces(encoded, capacity, END_OF_DOCUMENT)
    pieces = pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    return packing.pack_pieces(pieces, capacity)


def shard_placement(spark: SparkSession, data_dir: str, regions: int = 2) -> DataFrame:
    """Assign each document to a shard based only on its id, with eight shards per region.

    ``grown_shard`` is the assignment after adding one shard in a new region; documents move only
    to that new shard. ``size`` is the text length in bytes plus one separator.
    """
    num_shards = 8 * regions
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    doc_metadata = _read_texts(spark, data_dir).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    sharded_docs = assign_shards(doc_metadata, build_uniform_tree(num_shards))
    return sharded_docs.withColumn(
        "grown_shard", shard_of("doc_id", build_uniform_tree(num_shards + 1))
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_held_out(num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the first fold. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(0)
