"""Byte-pair encoding (BPE) by depth-first traversal of a trie of distinct words, plus decoding.

Dropping the last token of a word's encoding gives the encoding of the remaining prefix (Berglund
and van der Merwe, 2023), so storing the last token of each prefix is enough to recover all their
encodings. That state is propagated down a trie, so shared prefixes are encoded only once.

The ``tokenizers`` library is used only for Unicode normalization and pre-tokenization.
"""

import json
import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from os.path import commonprefix

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayatlas.llm.arrays import unpack
from stayatlas.llm.staging import with_mapped_column
from stayatlas.llm.token_cache import (
    ID_TYPE,
    TokenCache,
    byte_symbols,
    load_tokenizer,
    broadcast_tokenizer,
    with_token_ids,
)

_NO_TOKEN = -1
# Added to the code point of a word's last symbol so that every word ends at a trie leaf.
_END_OF_WORD_OFFSET = 0x1000
_MAX_CACHED_PAIRS = 400_000


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``token_ids``, a binary column of little-endian unsigned 32-bit integers.

    The ids match ``tokenizers`` output for a byte-level BPE file, with no special tokens added
    and no truncation or padding. Special tokens that appear literally in the text map to their
    ids. Null text is treated as empty, and only the ``text`` column is read.
    """
    return with_token_ids(docs, tokenizer_file, TrieEncoder)


def decode(df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode ``token_ids`` into ``decoded``, matching ``tokenizers`` with special tokens kept.

    Unknown ids are skipped, and null decodes to an empty string.
    """
    definition = broadcast_tokenizer(df.sparkSession, tokenizer_file)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(Decoder(definition.value), batches)

    return with_mapped_column(df, "decoded", "string", decode_batches, "token_ids")


def round_trip(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Run `encode` and `decode` in a single step, so each task needs only one Python worker."""
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    field_names = ["token_ids", "decoded"]

    def encode_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = TokenCache(TrieEncoder(definition.value))
        decoder = Decoder(definition.value)
        for ids in map(cache.encode, batches):
            yield pa.StructArray.from_arrays([ids, decoder(ids)], field_names)

    df = with_mapped_column(
        docs, "token_ids", "token_ids binary, decoded string", encode_decode, "text"
    )
    return df.withColumns({name: F.col("token_ids")[name] for name in field_names})


class _MergeCache(dict):
    """Maps (last token of a prefix, next token) to the token the latter merges into, or None.

    As merges built up its last token, the prefix ended in each token on that merge tree's right
    spine. The next token merges with the first of these not already consumed by an earlier merge.
    """

    def __init__(
        self, vocabulary: dict[str, int], symbols: Iterable[int], merges: list
    ):
        self.lengths = dict.fromkeys(symbols, 1)
        self.rules, self.origins = {}, {}
        for rank, merge in enumerate(merges):
            first, second = merge.split(" ") if isinstance(merge, str) else merge
            left = vocabulary[first]
            right = vocabulary[second]
            token = vocabulary[first + second]
            if (
                token in self.lengths
                or left not in self.lengths
                or right not in self.lengths
            ):
                raise ValueError(
                    "Every token must come from one merge of two earlier tokens."
                )
            self.lengths[token] = self.lengths[left] + self.lengths[right]
            self.rules[left, right], self.origins[token] = (rank, token), (rank, right)

    def __missing__(self, pair: tuple[int, int]) -> int | None:
        (left, right), result, rank_limit = pair, None, len(self.rules)
        while left != _NO_TOKEN:
            rank, merged = self.rules.get((left, right), (rank_limit, None))
            result = merged if rank < rank_limit else result
            rank_limit, left = self.origins.get(left, (0, _NO_TOKEN))
        if len(self) >= _MAX_CACHED_PAIRS:
            self.clear()
        self[pair] = result
        return result


class TrieEncoder:
    """Encodes batches of texts using a JSON tokenizer definition."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        tokenizer = load_tokenizer(definition)
        model = config["model"]
        unsupported = (
            "dropout",
            "continuing_subword_prefix",
            "ignore_merges",
            "byte_fallback",
        )
        if model["type"] != "BPE" or any(map(model.get, unsupported)):
            raise ValueError("Only plain byte-level BPE models are supported.")
        vocabulary = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        self.symbols = {symbol: vocabulary[symbol] for symbol in byte_symbols()}
        self.symbols |= {
            _mark_end_of_word(symbol): vocabulary[symbol + suffix]
            for symbol in self.symbols
        }
        self.merges = _MergeCache(vocabulary, self.symbols.values(), model["merges"])
        self.normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        self.specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self.specials, key=len, reverse=True)
        self.special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def __call__(self, texts: list[str]) -> list[list[int]]:
        pretokenized = list(map(self._pieces, texts))
        words = {
            piece
            for pieces in pretokenized
            for piece in pieces
            if isinstance(piece, str)
        }
        ids = {token: (token,) for token in self.specials.values()}
        # Keep only one branch of the trie in memory at a time.
        for _, branch in groupby(sorted(words), itemgetter(slice(2))):
            trie: dict[str, list] = {}
            for word in branch:
                _insert(trie, word)
            ids.update(self._walk(trie))
        return [
            [token for piece in pieces for token in ids[piece]]
            for pieces in pretokenized
        ]

    def _pieces(self, text: str) -> list[str | int]:
        """Pre-tokenize text into byte-level words interleaved with special token ids."""
        pieces = []
        for index, part in enumerate(self.special.split(text)):
            if index % 2:
                pieces.append(self.specials[part])
            else:
                pieces += [word for word, _ in self.split(self.normalize(part))]
        return pieces

    def _walk(self, trie: dict) -> Iterator[tuple[str, tuple[int, ...]]]:
        """Yield (word, ids) pairs. ``last_tokens[n]`` is the last token of the n-symbol prefix."""
        symbols = self.symbols
        merges = self.merges
        lengths = self.merges.lengths
        last_tokens = [_NO_TOKEN]
        stack = [(1, edge) for edge in trie.values()]
        while stack:
            depth, (label, child) = stack.pop()
            del last_tokens[depth:]
            for symbol in label:
                token = symbols[symbol]
                while (
                    merged := merges[last_tokens[-lengths[token]], token]
                ) is not None:
                    token = merged
                last_tokens.append(token)
            if isinstance(child, dict):
                stack += [(len(last_tokens), edge) for edge in child.values()]
                continue
            ids, end = [], len(last_tokens) - 1
            while end:
                ids.append(last_tokens[end])
                end -= lengths[last_tokens[end]]
            yield child, tuple(ids[::-1])


def _mark_end_of_word(word: str) -> str:
    return word[:-1] + chr(ord(word[-1]) + _END_OF_WORD_OFFSET)


def _insert(node: dict[str, list], word: str) -> None:
    """Insert a new word into a radix trie of [label, node or word] edges keyed by first symbol."""
    suffix = _mark_end_of_word(word)
    while edge := node.get(suffix[0]):
        label, node = edge
        if not suffix.startswith(label):
            split_at = len(commonprefix((label, suffix)))
            edge[:] = label, node = label[:split_at], {
                label[split_at]: [label[split_at:], node]
            }
        suffix = suffix[len(label) :]
    node[suffix[0]] = [suffix, word]


class Decoder:
    """Decodes packed ids to text: as bytes for a ByteLevel decoder, otherwise space-joined."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        self.kind = (config["decoder"] or {}).get("type")
        if self.kind not in (None, "ByteLevel"):
            raise ValueError(f"The {self.kind} decoder is not supported.")
        id_to_token = {
            token_id: token for token, token_id in config["model"]["vocab"].items()
        }
        if self.kind:
            byte_map = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
            id_to_token = {
                i: bytes(map(byte_map.get, token)) for i, token in id_to_token.items()
            }
        id_to_token |= {
            token["id"]: token["content"] for token in config["added_tokens"]
        }
        self.tokens = pa.array(
            [id_to_token[i] for i in range(len(id_to_token))], pa.binary()
        )

    def __call__(self, token_ids: pa.Array) -> pa.Array:
        ids, offsets = unpack(token_ids, ID_TYPE)
        valid_indexes = (ids < len(self.tokens)).nonzero()[0]
        tokens = pa.LargeListArray.from_arrays(
            valid_indexes.searchsorted(offsets), self.tokens.take(ids[valid_indexes])
        )
        if not self.kind:
            return pc.binary_join(tokens, b" ").view(pa.string())
        joined = pc.binary_join(tokens, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())
