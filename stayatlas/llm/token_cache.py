"""Batch tokenization with a cache, so each distinct text chunk is encoded only once.

Texts are split where a word-based pre-tokenizer would split them anyway: before a space that
precedes a word, and between a letter and the punctuation or line break after it.
"""

import os
import string
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from stayatlas.llm.arrays import counts_to_offsets, pack, unpack
from stayatlas.llm.staging import with_mapped_column

ID_TYPE = np.dtype("<u4")
ChunkEncoder = Callable[[list[str]], list[list[int]]]

_MAX_CACHED_BYTES = 24 << 20
_PROBE_TEXT = "It's  one,\ttwo.\n\n 3 words: étés?  "


def _byte_set(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


_LETTER = _byte_set(string.ascii_letters.encode())
_TERMINATOR = _byte_set(b".,;:!?\r\n")
# ASCII whitespace and separators, plus the UTF-8 lead bytes of all other whitespace characters.
_MAYBE_SPACE = _byte_set(b" \t\n\v\f\r\x1c\x1d\x1e\x1f\xc2\xe1\xe2\xe3")


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir``, which defaults to $TOKENIZER_DIR."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            f"Name the folder that holds {filename}, or set TOKENIZER_DIR."
        )
    return str(Path(tokenizer_dir, filename))


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Validate and broadcast a tokenizer's JSON. Only the driver needs access to the file."""
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    tokenizer = load_tokenizer(tokenizer_json)
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    probe = _PROBE_TEXT.join(["", *added_tokens, ""])
    expected_ids, *chunk_ids = (
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in [probe, *_chunks(pa.array([probe]))[0].to_pylist()]
    )
    if expected_ids != list(chain.from_iterable(chunk_ids)):
        raise ValueError(f"{path} has tokens that span words, which is not supported.")
    return spark.sparkContext.broadcast(tokenizer_json)


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def byte_symbols() -> str:
    """Return the byte-to-character map: printable bytes map to themselves, others to U+0100 onward."""
    alphabet = set(ByteLevel.alphabet())
    replacements = iter(sorted(symbol for symbol in alphabet if ord(symbol) > 255))
    return "".join(
        char if char in alphabet else next(replacements)
        for char in map(chr, range(256))
    )


def with_token_ids(
    docs: DataFrame, path: str, encoder_factory: Callable[[str], ChunkEncoder]
) -> DataFrame:
    """Add ``token_ids`` as packed little-endian unsigned 32-bit integers, empty for a null text.

    ``encoder_factory`` takes the tokenizer's JSON and returns a function mapping text chunks to ids.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, path)

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = None
        for texts in batches:
            cache = cache or TokenCache(encoder_factory(tokenizer_broadcast.value))
            yield cache.encode(texts)

    return with_mapped_column(docs, "token_ids", "binary", encode_batches, "text")


class TokenCache:
    """A per-task cache of token ids keyed by text chunk, cleared when it exceeds its size limit."""

    def __init__(self, encoder: ChunkEncoder, most_bytes: int = _MAX_CACHED_BYTES):
        self.encoder = encoder
        self.most_bytes = most_bytes
        self.chunks = pa.array([], pa.string())
        self.ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        if self.chunks.nbytes + self.ids.nbytes > self.most_bytes:
            self.chunks, self.ids = self.chunks[:0], self.ids[:0]
        chunks, chunk_offsets = _chunks(texts)
        # Dictionary indices follow order of first appearance, so cached chunks keep their indices.
        dict_encoded = pa.concat_arrays([self.chunks, chunks]).dictionary_encode()
        num_cached, self.chunks = len(self.chunks), dict_encoded.dictionary
        # Arrow would otherwise retain the hash table's memory for the lifetime of the worker.
        pa.default_memory_pool().release_unused()
        self.ids = pa.concat_arrays([self.ids, self._encoded(self.chunks[num_cached:])])
        ids, byte_offsets = unpack(pc.take(self.ids, dict_encoded.indices[num_cached:]))
        return pack(ids, byte_offsets[chunk_offsets])

    def _encoded(self, chunks: pa.Array) -> pa.Array:
        ids = self.encoder(chunks.to_pylist())
        return pack(
            np.fromiter(chain.from_iterable(ids), ID_TYPE),
            counts_to_offsets(list(map(len, ids))),
        )


def _chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into chunks, returning all chunks in order and each text's offset into them."""
    data, offsets = unpack(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[spaces] = ~_MAYBE_SPACE[data[spaces + 1]]
    # Don't split before a text's trailing space, since no word follows it.
    is_boundary[offsets[offsets > 0] - 1] = False
    terminators = np.flatnonzero(_TERMINATOR.take(data[1:])) + 1
    is_boundary[terminators] = _LETTER[data[terminators - 1]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return pack(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, offsets
    )
