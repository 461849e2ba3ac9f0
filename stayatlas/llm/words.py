"""Vectorized tokenization and 64-bit word hashing that avoids a Python object per word."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from stayatlas.llm.arrays import expand_runs, counts_to_offsets, pack, unpack

# SplitMix64 constants.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of ASCII whitespace with a single space, treating null as empty."""
    # Skip single spaces, which account for nearly all runs and need no replacement.
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"\s(?:\s+|(?<! ))", " ")


def not_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that are not ASCII whitespace (space, tab, LF, VT, FF or CR)."""
    return (data != 0x20) & (data - np.uint8(0x09) > 4)


def ascii_lower(data: np.ndarray) -> np.ndarray:
    return data | (data - np.uint8(ord("A")) < 26).view(np.uint8) * np.uint8(0x20)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = (values ^ values >> 30) * _MIX_1
    values = (values ^ values >> 27) * _MIX_2
    return values ^ values >> 31


def chain(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    return mix(first * _GOLDEN + second)


def slide(values: np.ndarray, width: int, combine: Callable = chain) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by doubling; the two halves may overlap."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, stored as offsets into a shared byte buffer.

    Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has words ``bounds[t]:bounds[t+1]``.
    """

    data: np.ndarray
    inside: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, lower: bool = False, in_word: Callable = not_space
    ) -> "Words":
        data, offsets = unpack(texts)
        data = ascii_lower(data) if lower else data
        word_mask = in_word(data)
        is_continuation = np.zeros(len(data) + 1, bool)
        is_continuation[1:-1] = word_mask[1:] & word_mask[:-1]
        is_continuation[offsets] = False
        starts = np.flatnonzero(word_mask & ~is_continuation[:-1])
        ends = np.flatnonzero(word_mask & ~is_continuation[1:]) + 1
        return cls(data, word_mask, starts, ends, np.searchsorted(starts, offsets))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def numbers(self) -> np.ndarray:
        """Dictionary-encode the words as zero-based IDs, one per distinct byte sequence."""
        tokens = pack(
            self.data[self.inside], counts_to_offsets(self.ends - self.starts)
        )
        return tokens.dictionary_encode().indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a hash of each word that is stable across batches."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def load_blocks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            excess_bits = 8 * np.maximum(starts + 8 - ends, 0)
            return uint64_view[starts] << excess_bits.view(np.uint64)

        lengths = self.ends - self.starts
        hash_sums = mix(load_blocks(self.starts, self.ends))
        long_idx = np.flatnonzero(lengths > 8)
        extra_block_counts = (lengths[long_idx] - 1) >> 3
        word, pos = expand_runs(extra_block_counts)
        blocks = load_blocks(
            self.starts[long_idx][word] + 8 * (pos + 1), self.ends[long_idx][word]
        )
        blocks = chain((pos + 1).view(np.uint64), mix(blocks))
        hash_sums[long_idx] += np.add.reduceat(
            blocks, counts_to_offsets(extra_block_counts)[:-1]
        )
        return chain(lengths.view(np.uint64), hash_sums)

    def runs(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each ``width``-gram within a text."""
        text_idx, pos = expand_runs(np.maximum(self.counts - width + 1, 0))
        return text_idx, self.bounds[text_idx] + pos
