"""Bin packing of a histogram of lengths by linear grouping (de la Vega and Lueker, 1981).

The plan is run-length encoded over equal-length pieces and identically filled sequences, so its
size and the planning time depend on the capacity rather than on the corpus size.
"""

from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# The LP solver stops once the solution is provably within this relative gap of the optimum.
_OPTIMALITY_GAP = 1e-4
_MAX_PRICING_ROUNDS = 500


class Run(NamedTuple):
    """An assignment of ``pieces`` pieces of one ``length`` to consecutive sequences.

    Pieces start at ``first_rank`` and sequences at ``first_sequence``. Each sequence holds
    ``per_sequence`` of the pieces, starting at ``first_offset``.
    """

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _Sequences(NamedTuple):
    first: int
    count: int
    used: int


def plan_packing(
    counts: Mapping[int, int],
    capacity: int,
    groups: int = 512,
    small_share: float = 1 / 4,
) -> list[Run]:
    """Pack ``counts[length]`` pieces of each length into few sequences of size ``capacity``.

    Pieces longer than ``small_share`` of the capacity are split into ``groups`` groups of equal
    cardinality and rounded up to their group's maximum length, which adds at most about one group's
    worth of sequences. The configuration LP is solved for the rounded sizes, and the actual pieces
    are substituted back. Best fit then packs the small pieces and any left over from rounding down
    the fractional solution.
    """
    layout = _Layout(counts, capacity)
    large = {
        size: n
        for size, n in counts.items()
        if small_share * capacity < size < capacity
    }
    size_groups = _linear_groups(large, groups)
    demands = {size: group.total() for size, group in size_groups.items()}
    for sizes, num_sequences in _solve_configuration_lp(demands, capacity):
        runs = [layout.open(num_sequences)]
        for size in sizes:
            runs = [
                part
                for run in runs
                for part in layout.substitute(run, size_groups[size])
            ]
        for run in runs:
            layout.shelve(run)
    for length in sorted(counts, reverse=True):
        layout.best_fit(length)
    return layout.runs


def _linear_groups(counts: Mapping[int, int], groups: int) -> dict[int, Counter]:
    """Map each rounded size to its piece counts by original length."""
    size_groups = defaultdict(Counter)
    cardinality = -(-sum(counts.values()) // groups)
    free_slots = rounded_size = 0
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            if not free_slots:
                free_slots, rounded_size = cardinality, length
            assigned = min(free_slots, remaining)
            size_groups[rounded_size][length] += assigned
            free_slots = free_slots - assigned
            remaining = remaining - assigned
    return size_groups


def _solve_configuration_lp(
    demands: Mapping[int, int], capacity: int
) -> Iterator[tuple[list[int], int]]:
    """Solve the LP relaxation and yield each configuration's sizes and usage count, rounded down.

    Uses the simplex method with column generation and knapsack pricing (Gilmore and Gomory, 1961).
    """
    if not demands:
        return
    sizes, demand = np.array(sorted(demands.items())).T
    # Perturb the demands, since equal values would tie in every ratio test.
    demand = demand + np.random.default_rng(0).uniform(0, 1e-3, len(sizes))
    basis, usage, inverse = _greedy_basis(sizes, demand, capacity)
    duals = inverse.sum(axis=0)
    for _ in range(_MAX_PRICING_ROUNDS):
        columns = _solve_pricing_knapsack(sizes, duals, capacity)
        lower_bound = max(
            usage.sum() / (columns @ duals).max(), sizes @ demand / capacity
        )
        if usage.sum() <= lower_bound * (1 + _OPTIMALITY_GAP):
            break
        for column in columns[np.argsort(-columns @ duals, kind="stable")]:
            if (gain := column @ duals - 1) <= _OPTIMALITY_GAP / 2:
                continue
            support = column.nonzero()[0]
            direction = inverse[:, support] @ column[support]
            ratios = np.where(
                direction > 1e-6, usage / np.maximum(direction, 1e-6), np.inf
            )
            leaving = ratios.argmin()
            pivot = inverse[leaving] / direction[leaving]
            direction[leaving] -= 1
            affected_rows = np.flatnonzero(np.abs(direction) > 1e-12)
            inverse[affected_rows] -= np.outer(direction[affected_rows], pivot)
            usage = np.maximum(usage - ratios[leaving] * direction, 0)
            duals, basis[leaving] = duals - gain * pivot, column
    for config, count in zip(
        basis.astype(int), np.floor(usage + 0.01).astype(int).tolist()
    ):
        if count:
            yield np.repeat(sizes, config)[::-1].tolist(), count


def _greedy_basis(sizes: np.ndarray, demand: np.ndarray, capacity: int):
    """Build one largest-first configuration per size, each used until some size's demand is met.

    Returns the configurations, their usage, and the inverse that maps demands to usage. The inverse
    is built incrementally, since `np.linalg.inv` can deadlock in a process that has forked to start
    Spark.
    """
    residual, active_indices = demand.copy(), list(range(len(sizes)))
    basis = np.zeros((len(sizes), len(sizes)))
    usage = np.zeros(len(sizes))
    inverse = np.empty_like(basis)
    residual_per_demand = np.eye(len(sizes))
    for step, config in enumerate(basis):
        free_space = capacity
        while num_feasible := bisect_right(active_indices, free_space, key=sizes.item):
            largest = active_indices[num_feasible - 1]
            config[largest], free_space = divmod(free_space, sizes[largest])
        support = config.nonzero()[0]
        usage[step], exhausted = min((residual[i] / config[i], i) for i in support)
        inverse[step] = residual_per_demand[exhausted] / config[exhausted]
        residual_per_demand[support] -= np.outer(config[support], inverse[step])
        residual = np.maximum(residual - usage[step] * config, 0)
        active_indices.remove(exhausted)
    return basis, usage, inverse


def _solve_pricing_knapsack(
    sizes: np.ndarray, duals: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value configuration containing each size. ``sizes`` must be ascending."""
    values = np.zeros(capacity + 1)
    configs = np.zeros((capacity + 1, len(sizes)))
    for space in range(sizes[0], capacity - sizes[0] + 1):
        num_feasible = sizes.searchsorted(space, "right")
        candidates = values[space - sizes[:num_feasible]] + duals[:num_feasible]
        if candidates[best := candidates.argmax()] > 0:
            values[space], configs[space] = (
                candidates[best],
                configs[space - sizes[best]],
            )
            configs[space, best] += 1
    return configs[capacity - sizes] + np.eye(len(sizes))


class _Layout:
    """Packing state: the placed runs, the remaining pieces, and sequences indexed by free space."""

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.counts = counts
        self.left = Counter(counts)
        self.capacity = capacity
        self.runs: list[Run] = []
        self.by_room: list[list[_Sequences]] = [[] for _ in range(capacity + 1)]
        self.opened = 0

    def open(self, count: int) -> _Sequences:
        self.opened += count
        return _Sequences(self.opened - count, count, 0)

    def shelve(self, sequences: _Sequences) -> None:
        if sequences.count:
            self.by_room[self.capacity - sequences.used].append(sequences)

    def substitute(self, sequences: _Sequences, group: Counter) -> Iterator[_Sequences]:
        """Assign one actual piece from ``group`` to each sequence until the group is exhausted."""
        while sequences.count and group:
            length = max(group)
            filled, sequences = self._place(sequences, length, 1, group[length])
            group -= Counter({length: filled.count})
            yield filled
        if sequences.count:
            yield sequences

    def best_fit(self, length: int) -> None:
        """Place each remaining piece of ``length`` where it leaves the least free space."""
        while remaining := self.left[length]:
            candidates = next(filter(None, self.by_room[length:]), None)
            free_space = self.capacity - (candidates[-1].used if candidates else 0)
            per_sequence = min(free_space // length, remaining)
            best = (
                candidates.pop() if candidates else self.open(remaining // per_sequence)
            )
            for sequences in self._place(
                best, length, per_sequence, remaining // per_sequence
            ):
                self.shelve(sequences)

    def _place(
        self, sequences: _Sequences, length: int, per_sequence: int, max_sequences: int
    ):
        """Add pieces to at most ``max_sequences`` leading sequences; return those and the rest."""
        first, count, used = sequences
        num_filled = min(count, max_sequences)
        rank = self.counts[length] - self.left[length]
        self.runs.append(
            Run(length, rank, num_filled * per_sequence, first, per_sequence, used)
        )
        self.left[length] -= num_filled * per_sequence
        filled = _Sequences(first, num_filled, used + per_sequence * length)
        return filled, _Sequences(first + num_filled, count - num_filled, used)
