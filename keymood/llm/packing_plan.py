"""Build a bin-packing plan from a histogram of piece lengths, using linear grouping.

See Fernandez de la Vega and Lueker, "Bin packing can be solved within 1 + ε in linear time", 1981. Sequences with
the same layout are batched into runs, so running time and plan size are bounded by the capacity, not the corpus size.
"""

import math
from collections import Counter, deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-9
# Column generation stops once the sequence count is within this relative gap of the optimum.
_OPTIMALITY_GAP = 1e-4
_MAX_PIVOTS_PER_SIZE = 50


class Placement(NamedTuple):
    """Assignment of equal-length `pieces`, starting at `first_rank`, to consecutive sequences, `per_sequence` each."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _Run(NamedTuple):
    """Consecutive sequences with the same used capacity."""

    first: int
    count: int
    used: int

    def split(self, count: int) -> tuple["_Run", "_Run"]:
        return _Run(self.first, count, self.used), _Run(
            self.first + count, self.count - count, self.used
        )


def plan_packing(
    counts: Mapping[int, int], capacity: int, groups: int, small_share: float
) -> list[Placement]:
    """Return placements covering every piece, given the piece count for each length.

    Lengths above `small_share` of the capacity are sorted into `groups` equal-sized groups, and rounded up to the
    group maximum. The configuration LP is solved for these few sizes, then actual pieces are substituted for the
    rounded ones. The remaining pieces, mostly small ones, are packed with best-fit decreasing.
    """
    plan = _PackingPlan(counts, capacity)
    large_counts = {
        length: count
        for length, count in counts.items()
        if small_share * capacity < length < capacity
    }
    members = _group_lengths(large_counts, groups)
    sizes = list(members)
    demand = [sum(count for _, count in members[size]) for size in sizes]
    for configuration, n_sequences in _solve_configuration_lp(
        np.array(sizes, int), np.array(demand, float), capacity
    ):
        runs = [plan.open(n_sequences)]
        for size in np.repeat(sizes, configuration):
            runs = [
                sub_run
                for run in runs
                for sub_run in plan.substitute(run, members[size])
            ]
        for run in runs:
            plan.shelve(run)
    for length in sorted(counts, reverse=True):
        plan.best_fit(length)
    return plan.placements


def _group_lengths(
    counts: Mapping[int, int], groups: int
) -> dict[int, deque[tuple[int, int]]]:
    """Map each rounded size, in descending order, to the (length, count) pairs rounded up to it."""
    group_size = math.ceil(sum(counts.values()) / groups)
    members, size, free_slots = {}, 0, 0
    for length, count in sorted(counts.items(), reverse=True):
        while count:
            if not free_slots:
                size, free_slots = length, group_size
            n_assigned = min(count, free_slots)
            members.setdefault(size, deque()).append((length, n_assigned))
            count = count - n_assigned
            free_slots = free_slots - n_assigned
    return members


def _solve_configuration_lp(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield each configuration (piece counts per size) with the number of sequences that use it.

    Solves the linear programme over all configurations by column generation (Gilmore and Gomory, 1961) and
    rounds down, which leaves less than one sequence's worth of pieces unassigned per size.
    """
    if not len(sizes):
        return
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / basis.diagonal())
    # Perturb the demand so the simplex method does not stall on degenerate pivots, common with equal-sized groups.
    demand = demand + np.random.default_rng(0).uniform(1e-4, 1e-3, len(sizes))
    for _ in range(_MAX_PIVOTS_PER_SIZE * len(sizes)):
        prices = inverse.sum(axis=0)
        entering = _solve_knapsack(sizes, prices, capacity)
        if prices @ entering <= 1 + _OPTIMALITY_GAP:
            break
        direction = inverse @ entering
        ratios = np.where(
            direction > _TOLERANCE,
            inverse @ demand / np.maximum(direction, _TOLERANCE),
            np.inf,
        )
        leaving = ratios.argmin()
        pivot_row = inverse[leaving] / direction[leaving]
        inverse -= np.outer(direction, pivot_row)
        inverse[leaving], basis[:, leaving] = pivot_row, entering

    remaining = demand.astype(np.int64)
    for configuration, fractional_count in zip(basis.T, inverse @ remaining):
        used_mask = configuration > 0
        n_sequences = min(
            int(fractional_count + 1e-6),
            int((remaining[used_mask] // configuration[used_mask]).min()),
        )
        if n_sequences > 0:
            remaining -= n_sequences * configuration
            yield configuration, n_sequences


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Return the configuration with the highest total price (unbounded knapsack, vectorised over capacities)."""
    # Negative capacities wrap around to the -inf padding, which rules out pieces that do not fit.
    best_value = np.concatenate([np.zeros(capacity + 1), np.full(capacity, -np.inf)])
    step = sizes.min()
    for start in range(step, capacity + 1, step):
        capacities = np.arange(start, min(start + step, capacity + 1))
        best_value[capacities] = (best_value[capacities[:, None] - sizes] + prices).max(
            axis=1, initial=0
        )
    configuration = np.zeros(len(sizes), int)
    free_space = capacity
    while best_value[free_space] > 0:
        best_index = (best_value[free_space - sizes] + prices).argmax()
        configuration[best_index] += 1
        free_space -= sizes[best_index]
    return configuration


class _PackingPlan:
    """Tracks the placements made so far and the runs with free space."""

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.placements: list[Placement] = []
        self._counts, self._capacity = counts, capacity
        self._placed, self._sequences = Counter(), 0
        self._by_room: dict[int, list[_Run]] = {}

    def open(self, n_sequences: int) -> _Run:
        self._sequences += n_sequences
        return _Run(self._sequences - n_sequences, n_sequences, 0)

    def shelve(self, run: _Run) -> None:
        """Index a run by its free space, if any, so that `best_fit` can fill it."""
        if run.count and run.used < self._capacity:
            self._by_room.setdefault(self._capacity - run.used, []).append(run)

    def substitute(self, run: _Run, members: deque[tuple[int, int]]) -> Iterator[_Run]:
        """Assign one of a group's remaining pieces to each sequence in a run."""
        while run.count:
            length, count = members.popleft()
            if count > run.count:
                members.appendleft((length, count - run.count))
            sub_run, run = run.split(min(count, run.count))
            yield self._put(sub_run, length, 1)

    def best_fit(self, length: int) -> None:
        """Assign each remaining piece of this length to the fullest sequence it fits in, or else to a new one."""
        while remaining := self._counts[length] - self._placed[length]:
            free_space = min(
                (space for space in self._by_room if space >= length),
                default=self._capacity,
            )
            per_sequence = min(free_space // length, remaining)
            run = (
                self._by_room[free_space].pop()
                if free_space < self._capacity
                else self.open(remaining // per_sequence)
            )
            if not self._by_room.get(free_space):
                self._by_room.pop(free_space, None)
            sub_run, leftover_run = run.split(min(run.count, remaining // per_sequence))
            self.shelve(leftover_run)
            self.shelve(self._put(sub_run, length, per_sequence))

    def _put(self, run: _Run, length: int, per_sequence: int) -> _Run:
        n_pieces = run.count * per_sequence
        self.placements.append(
            Placement(
                length,
                self._placed[length],
                n_pieces,
                run.first,
                per_sequence,
                run.used,
            )
        )
        self._placed[length] += n_pieces
        return run._replace(used=run.used + length * per_sequence)
