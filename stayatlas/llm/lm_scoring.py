"""Score documents with an n-gram language model, implemented as a weighted backoff automaton.

Each state is a history seen in training. Its arcs are the words seen after it, and its failure arc
leads to the history without its oldest word (Allauzen et al., 2003). The automaton for a whole
corpus is unpruned and does not fit on one machine, so each block of documents builds only the part
that is reachable from its own words:

1. Each block sends its distinct n-grams, with their training counts, to the shards that own them.
2. Each shard sums the counts and returns the totals to each block, in request order.
3. The block builds states, arcs and weights from the totals and scores its tokens left to right.

N-grams are keyed by a 62-bit hash. Messages are packed arrays, so Spark shuffles one row per block
and shard, and even the most frequent word costs only one entry per block.
"""

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayatlas.llm.arrays import (
    expand_runs,
    counts_to_offsets,
    pack,
    run_offsets,
    run_sums,
    unpack,
)
from stayatlas.llm.staging import Batches, map_batches, stage
from stayatlas.llm.words import Words, chain

_BLOCK_SCHEMA = (
    "doc_ids array<long>, trains array<boolean>, lengths array<long>, n_tokens long, "
    "vocabulary binary, tokens binary"
)
_MESSAGE_SCHEMA = "block long, shard long, counts binary, large_counts binary"
_REQUEST_SCHEMA = f"{_MESSAGE_SCHEMA}, keys binary"
_RESPONSE_SCHEMA = f"{_MESSAGE_SCHEMA}, train_types long, train_tokens long"
_SCORES_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double"
)
# Hash of the end-of-text token, which is also the history of the next text's first word.
_END_TOKEN = np.uint64(1)
# A key's two low bits are flags: the n-gram is a unigram; this occurrence is in a training text.
_SINGLE, _TRAINING = np.uint64(2), np.uint64(1)
_LANE_TOKENS = 64


@dataclass(frozen=True)
class Smoothing:
    """Smoothing parameters that convert counts to probabilities summing to one for each history.

    The unigram probability is ``(c(w) + additive) / (N + additive * (V + 1))``, which reserves one
    entry for unknown words. Given a history h it is ``(c(hw) + m * p(w | shorter h)) / (c(h) + m)``
    with ``m = prior + share * c(h)``, which combines Dirichlet and Jelinek-Mercer smoothing.
    """

    additive: float = 0.1
    prior: float = 10.0
    share: float = 0.5


def score_documents(
    docs: DataFrame,
    train: Column,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
    shard_grams: int = 2_000_000,
    passes: int = 3,
) -> DataFrame:
    """Train on the rows where ``train`` is true and score every row.

    Texts are split on ASCII whitespace, A to Z are lowercased, and an end token is appended. A
    null or empty text has only the end token. Returns ``doc_id``, ``held_out``, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, the log10 probability of the text
    under the unigram model (``base_score``) and the full model (``score``), and its
    ``perplexity``. Ids are only passed through, and duplicate rows are each counted.

    Each shard aggregates about ``shard_grams`` entries. Shards are processed in ``passes`` passes,
    so that only a fraction of the n-grams is on the shuffle disks at a time.
    """
    if order < 1:
        raise ValueError("The order of a model is at least 1.")
    texts = docs.select(
        F.col("doc_id").cast("long"),
        "text",
        F.coalesce(train, F.lit(False)).alias("train"),
    )
    blocks = map_batches(texts, _tokenize, _BLOCK_SCHEMA)
    blocks = stage(blocks.withColumn("block", F.monotonically_increasing_id()))
    num_ngrams = order * (blocks.agg(F.sum("n_tokens")).first()[0] or 0)
    shards = num_ngrams // shard_grams + 1

    def aggregate_counts(shard_ids: np.ndarray) -> DataFrame:
        build_requests = partial(
            _build_count_requests,
            order=order,
            shards=shards,
            first=shard_ids[0],
            last=shard_ids[-1],
        )
        requests = map_batches(blocks, build_requests, _REQUEST_SCHEMA)
        return stage(
            requests.groupBy("shard").applyInArrow(
                _build_count_responses, _RESPONSE_SCHEMA
            )
        )

    shards_by_pass = np.array_split(np.arange(shards), min(passes, shards))
    responses = reduce(DataFrame.union, map(aggregate_counts, shards_by_pass))
    vocab_size, train_tokens = responses.agg(
        F.sum("train_types"), F.sum("train_tokens")
    ).first()

    def score_block(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        totals = _unpack_counts(block_responses.sort_by("shard"))
        return _score(
            _Block.of(block), totals, order, smoothing, vocab_size, train_tokens
        )

    scores = (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(score_block, _SCORES_SCHEMA)
    )
    return scores.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )


def _extend_ngram_keys(history: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Compute n-gram keys from history keys and next words. The empty history has key 0."""
    return chain(history, words) & ~(_SINGLE | _TRAINING) | (history == 0) * _SINGLE


@dataclass(frozen=True)
class _Block:
    """Documents stored as a circular array of token hashes, so an end token precedes every text."""

    doc_ids: pa.Array
    trains: np.ndarray
    lengths: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, row: pa.Table | pa.RecordBatch) -> "_Block":
        is_train, lengths = (
            np.asarray(row[name][0].values) for name in ("trains", "lengths")
        )
        words = unpack(row["vocabulary"], np.uint64)[0][
            unpack(row["tokens"], np.int32)[0]
        ]
        return cls(row["doc_ids"][0].values, is_train, lengths, words)

    def grams(self, order: int) -> np.ndarray:
        """Return keys: row n has the (n + 1)-gram ending at each token, or 0 if it spans texts."""
        keys = np.zeros((order + 1, len(self.words)), np.uint64)
        _, position = expand_runs(self.lengths)
        for size in range(1, order + 1):
            keys[size] = _extend_ngram_keys(np.roll(keys[size - 1], 1), self.words) * (
                position >= size - 2
            )
        return keys[1:]


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    """Encode each count as one byte, storing counts of 255 or more separately at full width."""
    large_indices = np.flatnonzero(counts >= 255)
    return {
        "counts": pack(np.minimum(counts, 255).astype(np.uint8), offsets),
        "large_counts": pack(
            counts[large_indices], np.searchsorted(large_indices, offsets)
        ),
    }


def _unpack_counts(messages: pa.Table) -> np.ndarray:
    counts = unpack(messages["counts"])[0].astype(np.int64)
    counts[counts == 255] = unpack(messages["large_counts"], np.int64)[0]
    return counts


def _factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes and each input hash's index into them."""
    # A plain sort with the index in the low bits is much faster than an argsort, and the result is
    # nearly sorted, which makes the following argsort cheap.
    mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = (
        np.sort(hashes & ~mask | np.arange(len(hashes), dtype=np.uint64)) & mask
    ).view(np.int64)
    presorted = hashes[order]
    final_order = np.argsort(presorted, kind="stable")
    offsets = run_offsets(presorted[final_order])
    codes = np.empty(len(hashes), np.int64)
    codes[order[final_order]] = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    return presorted[final_order[offsets[:-1]]], codes


def _tokenize(batches: Batches) -> Batches:
    for batch in filter(len, batches):
        words = Words.of(batch["text"], lower=True)
        tokens = pa.array(
            np.insert(words.hashes(), words.bounds[1:], _END_TOKEN)
        ).dictionary_encode()
        yield pa.record_batch(
            {
                "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
                "trains": pa.ListArray.from_arrays([0, len(batch)], batch["train"]),
                "lengths": [words.counts + 1],
                "n_tokens": [len(tokens)],
                "vocabulary": [tokens.dictionary.to_numpy().tobytes()],
                "tokens": [tokens.indices.to_numpy().tobytes()],
            }
        )


def _build_count_requests(
    batches: Batches, order: int, shards: int, first: int, last: int
) -> Batches:
    def assign_shards(keys: np.ndarray) -> np.ndarray:
        return ((keys >> 32) * np.uint64(shards) >> 32).view(np.int64)

    for row in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
        block = _Block.of(row)
        keys = block.grams(order)
        shard = assign_shards(keys)
        flagged_keys = keys | np.repeat(block.trains, block.lengths) * _TRAINING
        in_pass = (first <= shard) & (shard <= last) & (keys != 0)
        flagged_keys = np.sort(flagged_keys.ravel().compress(in_pass.ravel()))
        key_offsets = run_offsets(flagged_keys & ~_TRAINING)
        keys = flagged_keys[key_offsets[:-1]] & ~_TRAINING
        counts = run_sums((flagged_keys & _TRAINING).view(np.int64), key_offsets)
        shard = assign_shards(keys)
        shard_offsets = run_offsets(shard)
        yield pa.record_batch(
            {
                "block": pa.repeat(row["block"][0], len(shard_offsets) - 1),
                "shard": shard[shard_offsets[:-1]],
                **_pack_counts(counts, shard_offsets),
                "keys": pack(keys, shard_offsets),
            }
        )


def _build_count_responses(questions: pa.Table) -> pa.Table:
    """Return summed counts for each block. Only the first row has the shard's training totals."""
    requested_keys, offsets = unpack(questions["keys"], np.uint64)
    keys, ngram_ids = _factorize_hashes(requested_keys)
    totals = np.bincount(ngram_ids, _unpack_counts(questions)).astype(np.int64)
    unigram_counts = totals[keys & _SINGLE != 0]
    is_first = np.arange(len(questions)) == 0
    return pa.table(
        {
            "block": questions["block"],
            "shard": questions["shard"],
            **_pack_counts(totals[ngram_ids], offsets),
            "train_types": is_first * np.count_nonzero(unigram_counts),
            "train_tokens": is_first * unigram_counts.sum(),
        }
    )


class _BackoffAutomaton:
    """A backoff automaton whose states and arcs are both indexed like the sorted n-gram keys.

    State 0 is the root (the empty history) and has an arc for every word. Arc g consumes the last
    word of n-gram g from the state for its history. Weights are log10 probabilities.
    """

    def __init__(
        self, keys, ngrams, counts, is_end, unigram_probs, smoothing: Smoothing
    ):
        """``ngrams[n]`` indexes the (n + 1)-gram up to each token; ``is_end`` marks end tokens."""
        backoff_mass = smoothing.prior + smoothing.share * counts
        mass = counts + backoff_mass
        probability = np.ones(len(keys))
        self.target = np.arange(len(keys))
        self.failure = np.zeros(len(keys), np.int64)
        self.has_arc = counts > 0
        probability[ngrams[0]], self.has_arc[ngrams[0]] = unigram_probs, True
        for n in range(1, len(ngrams)):
            pos = np.flatnonzero(self.has_arc[ngrams[n]])
            ngram = ngrams[n][pos]
            history = ngrams[n - 1][pos - 1]
            suffix = ngrams[n - 1][pos]
            pseudo_counts = backoff_mass[history] * probability[suffix]
            probability[ngram] = (counts[ngram] + pseudo_counts) / mass[history]
            self.failure[ngram] = suffix
            is_history = ~is_end[pos] & (n + 1 < len(ngrams))
            self.target[ngram] = np.where(is_history, ngram, self.target[suffix])
        if len(ngrams) == 1:
            self.target[:] = 0
        self.keys = np.append(keys, ~np.uint64(0))
        self.memory = len(ngrams) - 1
        # Keys are uniformly distributed, so the leading bits locate a key within a probe or two.
        self.shift = 64 - len(keys).bit_length()
        slots = (keys >> self.shift).view(np.int64)
        self.first_in_slot = counts_to_offsets(
            np.bincount(slots, minlength=1 << 64 - self.shift)
        )
        self.arc_weight = np.log10(probability)
        self.failure_weight = np.log10(backoff_mass / mass)

    def step(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Advance each state in place by its word, backing off as needed; return summed weights."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            state = states[pending]
            lookup_keys = _extend_ngram_keys(self.keys[state], words[pending])
            arc = self.first_in_slot[(lookup_keys >> self.shift).view(np.int64)]
            while (needs_probe := self.keys[arc] < lookup_keys).any():
                arc += needs_probe
            found = (self.keys[arc] == lookup_keys) & self.has_arc[arc]
            weights[pending] += np.where(
                found, self.arc_weight[arc], self.failure_weight[state]
            )
            states[pending] = np.where(found, self.target[arc], self.failure[state])
            pending = pending[~found]
        return weights

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the weight of each token in a circular array, scanning left to right.

        The scan is vectorised across segments. A state depends on only a few preceding words, so
        each segment starts early enough to reach the state that a sequential scan would have.
        """
        starts = np.arange(0, len(tokens), _LANE_TOKENS)
        states = np.zeros(len(starts), np.int64)
        weights = np.empty(len(tokens))
        for step in range(-self.memory, _LANE_TOKENS):
            pos = (starts + step) % len(tokens)
            step_weights = self.step(states, tokens[pos])
            if step >= 0:
                weights[pos] = step_weights
        return weights


def _score(
    block: _Block,
    totals: np.ndarray,
    order: int,
    smoothing: Smoothing,
    vocab_size: int,
    train_tokens: int,
) -> pa.Table:
    keys, ngrams = _factorize_hashes(np.append(block.grams(order), np.uint64(0)))
    ngrams = ngrams[:-1].reshape(order, -1)
    counts = np.append(0, totals)
    unigram_counts = counts[ngrams[0]]
    unigram_probs = (unigram_counts + smoothing.additive) / (
        train_tokens + smoothing.additive * (vocab_size + 1)
    )
    automaton = _BackoffAutomaton(
        keys, ngrams, counts, block.words == _END_TOKEN, unigram_probs, smoothing
    )
    offsets = counts_to_offsets(block.lengths)
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "held_out": ~block.trains,
            "n_tokens": block.lengths,
            "n_known": run_sums(unigram_counts > 0, offsets),
            "train_tokens": np.full(len(block.lengths), train_tokens),
            "base_score": np.add.reduceat(np.log10(unigram_probs), offsets[:-1]),
            "score": np.add.reduceat(automaton.traverse(block.words), offsets[:-1]),
        }
    )
