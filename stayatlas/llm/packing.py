"""Pack tokenised documents into few training sequences, splitting only those too long for one.

Only the histogram of piece lengths, at most ``capacity`` rows, is collected to the driver to build
the packing plan. Each piece is then assigned a position by its rank among pieces of equal length.
"""

import codecs
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from stayatlas.llm.packing_plan import Run, plan_packing
from stayatlas.llm.staging import stage
from stayatlas.llm.token_cache import (
    ID_TYPE,
    ChunkEncoder,
    byte_symbols,
    load_tokenizer,
    with_token_ids,
)
from stayatlas.operators.ordered import add_row_index

_ID_BYTES = ID_TYPE.itemsize
_LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")


def tokenize(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``token_ids`` like `bpe.encode`, but using the ``tokenizers`` library's model."""
    return with_token_ids(docs, tokenizer_file, _library_encoder)


def _library_encoder(definition: str) -> ChunkEncoder:
    tokenizer = load_tokenizer(definition)
    symbols = byte_symbols()
    pre_tokenizer = tokenizer.pre_tokenizer
    tokenize_word = tokenizer.model.tokenize
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    can_use_fast_path = (
        isinstance(pre_tokenizer, ByteLevel)
        and not (pre_tokenizer.add_prefix_space or tokenizer.normalizer)
        and not any(map(_LATIN_WORD.fullmatch, added_tokens))
    )

    def encode(chunk: str) -> list[int]:
        # Fast path: most chunks are a single word, for which pre-tokenisation dominates the cost.
        if can_use_fast_path and _LATIN_WORD.fullmatch(chunk):
            word, _ = codecs.charmap_decode(chunk.encode(), "strict", symbols)
            return [token.id for token in tokenize_word(word)]
        return tokenizer.encode(chunk, add_special_tokens=False).ids

    return lambda chunks: list(map(encode, chunks))


def split_into_pieces(encoded: DataFrame, capacity: int, end_id: int) -> DataFrame:
    """Append ``end_id`` to each document's ``token_ids`` and split them to fit ``capacity``.

    All pieces except a document's first have exactly ``capacity`` tokens. Returns ``doc_id``,
    zero-based ``piece``, ``start`` within the document, ``length`` and ``token_ids``. Null
    ``token_ids`` are treated as empty, so every row produces at least one piece.
    """
    eos = F.lit(end_id.to_bytes(_ID_BYTES, "little"))
    with_eos = encoded.select(
        "doc_id", F.coalesce(F.concat("token_ids", eos), eos).alias("ids")
    )
    num_tokens = F.expr(f"length(ids) DIV {_ID_BYTES}")
    ends = F.sequence(
        (num_tokens - 1) % capacity + 1, num_tokens, F.lit(capacity).cast("long")
    )
    start = F.greatest(F.col("end") - capacity, F.lit(0))
    length = F.col("end") - start
    return with_eos.select("*", F.posexplode_outer(ends).alias("piece", "end")).select(
        "doc_id",
        "piece",
        start.alias("start"),
        length.alias("length"),
        F.substring("ids", start * _ID_BYTES + 1, length * _ID_BYTES).alias(
            "token_ids"
        ),
    )


def pack_pieces(pieces: DataFrame, capacity: int, groups: int = 512) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset``, filling sequences contiguously from 0.

    Pieces require a ``doc_id``, which orders those of equal ``length``. Pieces with null or
    duplicate ids still get distinct positions. Raises ``ValueError`` if a length is null or not
    between 1 and ``capacity``.
    """
    pieces = pieces.drop("sequence_id", "offset")
    rows = stage(pieces.select("length", "doc_id", F.struct("*").alias("row")))
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(rows.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces do not have 1 to {capacity} tokens.")
    runs = [run._asdict() for run in plan_packing(counts, capacity, groups)]
    plan = pa.Table.from_pylist(runs, pa.schema(dict.fromkeys(Run._fields, pa.int64())))
    plan = F.broadcast(pieces.sparkSession.createDataFrame(plan))
    joined = add_row_index(rows, ["length"], ["doc_id"], "rank").join(plan, "length")
    return (
        joined.withColumn("place", F.col("rank") - F.col("first_rank"))
        .where("place >= 0 AND place < pieces")
        .selectExpr(
            "row.*",
            "first_sequence + place DIV per_sequence AS sequence_id",
            "first_offset + place % per_sequence * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``token_ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        token_ids.alias("token_ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )
