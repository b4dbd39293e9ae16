"""Bin packing over a length histogram using the configuration linear program (LP).

A configuration is a multiset of lengths that fits in one sequence. The LP minimizes the number of
sequences needed to cover the histogram, allowing fractional configuration counts (Gilmore and
Gomory, 1961). A greedy multiplicative-weights pass (based on Young, "Sequential and Parallel
Algorithms for Mixed Packing and Covering", 2001) gives an initial cover. Column generation improves
it until a lower bound proves it is within 0.1% of the optimum, and the result is rounded. Runtime
depends on the capacity, not on the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

Configuration = tuple[int, ...]

# Initial weights are slightly superlinear in length, which reserves short pieces for small gaps.
_LENGTH_POWER = 1.05
# A length's weight decays by a total factor of exp(-_DECAY) as its demand is covered.
_DECAY = 0.05
# A step of more than one sequence covers at most this fraction of any length's demand.
_STEP_FRACTION = 0.5
_EPSILON = 1e-9
# Stop once the cover is proven to be within this relative gap of the optimum.
_OPTIMALITY_GAP = 1e-3
# Weight of the best duals so far in the next pricing step, which dampens dual oscillation.
_SMOOTHING = 0.9


def solve_unbounded_knapsack(values: np.ndarray, capacity: int) -> list[int]:
    """Return the lengths of maximum total value that fit in ``capacity``, allowing repeats.

    ``best[c]`` comes from a single piece or two smaller solutions. Unless one piece dominates, a
    solution splits into parts of at most two thirds each, so the DP table can grow by half in one
    vectorized operation.
    """
    best_single = np.maximum.accumulate(values[: capacity + 1])
    padded = np.concatenate([np.zeros(capacity, best_single.dtype), best_single])
    best = padded[capacity:]
    reversed_windows = sliding_window_view(padded, capacity + 1)[:, ::-1]
    start = 2
    while start <= capacity:
        stop = min(capacity + 1, start + start // 2)
        split_points = slice(1, (stop + 1) // 2)
        split_values = reversed_windows[start:stop, split_points] + best[split_points]
        np.maximum(best[start:stop], split_values.max(axis=1), out=best[start:stop])
        start = stop

    lengths, stack = [], [capacity]
    while stack:
        size = stack.pop()
        if best[size] > best_single[size]:
            split_point = 1 + int(
                (reversed_windows[size, 1:size] + best[1:size]).argmax()
            )
            stack += [split_point, size - split_point]
        elif best_single[size] > 0:
            lengths.append(int(values[: size + 1].argmax()))
    return lengths


def build_fractional_cover(demand: np.ndarray) -> Counter[Configuration]:
    """Return fractional configuration counts that cover each ``demand[length]`` exactly.

    The longest uncovered length must appear in some configuration, so each step selects the best
    one containing it. The weights of the lengths used then decay, and covered lengths are excluded.
    """
    capacity = len(demand) - 1
    remaining = demand.astype(np.float64)
    weights = (np.linspace(0, 1, capacity + 1) ** _LENGTH_POWER * (demand > 0)).astype(
        np.float32
    )
    cover: Counter[Configuration] = Counter()
    for longest in np.flatnonzero(demand)[::-1].tolist():
        while weights[longest]:
            configuration = (
                longest,
                *sorted(solve_unbounded_knapsack(weights, capacity - longest))[::-1],
            )
            lengths, counts = np.unique(configuration, return_counts=True)
            max_step = max(1, _STEP_FRACTION * (demand[lengths] / counts).min())
            step = min(max_step, (remaining[lengths] / counts).min())
            cover[configuration] += step
            remaining[lengths] -= step * counts
            is_uncovered = remaining[lengths] > _EPSILON * demand[lengths]
            weights[lengths] *= (
                np.exp(-_DECAY * step * counts / demand[lengths]) * is_uncovered
            )
    return cover


def _compute_feasible_duals(demand: np.ndarray) -> np.ndarray:
    """Return per-length dual prices that sum to at most 1 in any sequence, giving a lower bound.

    A piece is priced at its fraction of the capacity, but pieces below a threshold can be priced
    at 0 if those that leave room only for them are priced at 1 (Martello and Toth, 1990). The
    threshold with the tightest bound is used.
    """
    capacity = len(demand) - 1
    lengths = np.arange(capacity + 1)
    candidates = (
        np.where(
            lengths > capacity - threshold,
            1,
            (lengths >= threshold) * lengths / capacity,
        )
        for threshold in range((capacity + 1) // 2 + 1)
    )
    return max(candidates, key=lambda duals: duals @ demand)


class _SimplexBasis:
    """A revised simplex basis with one configuration per distinct length."""

    def __init__(self, demand: np.ndarray) -> None:
        self._capacity = len(demand) - 1
        self._lengths = np.flatnonzero(demand)
        counts = self._capacity // self._lengths
        self._inverse = np.diag(1 / counts)
        self._amounts = demand[self._lengths] / counts
        # Break ties with the solution for a second, randomized demand vector to prevent cycling.
        self._ties = np.random.default_rng(0).uniform(1, 2, len(counts))
        self._configurations = [
            (n,) * (self._capacity // n) for n in self._lengths.tolist()
        ]
        self.prices = np.zeros(len(demand))
        self.prices[self._lengths] = 1 / counts

    def total(self) -> float:
        return self._amounts.sum()

    def cover(self) -> Counter[Configuration]:
        return +Counter(dict(zip(self._configurations, self._amounts.tolist())))

    def offer(self, configuration: Configuration) -> bool:
        """Pivot a configuration in if its total dual price exceeds 1; return whether it entered."""
        gain = self.prices[list(configuration)].sum() - 1
        if gain <= _EPSILON:
            return False
        lengths, counts = np.unique(configuration, return_counts=True)
        direction = self._inverse[:, np.searchsorted(self._lengths, lengths)] @ counts
        nonzero_rows = np.flatnonzero(direction)
        positive_rows = np.flatnonzero(direction > _EPSILON * np.abs(direction).max())
        ratios = (
            np.stack([self._ties[positive_rows], self._amounts[positive_rows]])
            / direction[positive_rows]
        )
        leaving = positive_rows[np.lexsort(ratios)[0]]
        for table in (self._inverse, self._amounts, self._ties):
            pivot_row = table[leaving] / direction[leaving]
            table[nonzero_rows] -= np.multiply.outer(direction[nonzero_rows], pivot_row)
            table[leaving] = pivot_row
        self._amounts[self._amounts < _EPSILON] = 0
        self._configurations[leaving] = configuration
        self.prices[self._lengths] -= gain * self._inverse[leaving]
        return True


def _optimize_cover(
    demand: np.ndarray, initial_cover: Counter[Configuration], best_duals: np.ndarray
) -> Counter[Configuration]:
    """Use column generation to find a cover within ``_OPTIMALITY_GAP`` of the optimum.

    Dividing any duals by the value of their best configuration makes them feasible, and therefore
    a candidate for ``best_duals``.
    """
    basis = _SimplexBasis(demand)
    initial_total = initial_cover.total()
    for configuration in initial_cover:
        basis.offer(configuration)
    while min(basis.total(), initial_total) > (1 + _OPTIMALITY_GAP) * (
        best_duals @ demand
    ):
        for smoothing in (_SMOOTHING, 0):
            duals = np.maximum(
                0, smoothing * best_duals + (1 - smoothing) * basis.prices
            ) * (demand > 0)
            lengths = solve_unbounded_knapsack(duals, len(demand) - 1)
            best_duals = max(
                best_duals,
                duals / duals[lengths].sum(),
                key=lambda candidate: candidate @ demand,
            )
            if basis.offer(tuple(sorted(lengths, reverse=True))):
                break
        else:
            break
    return min(initial_cover, basis.cover(), key=Counter.total)


def _pack_best_fit_decreasing(demand: np.ndarray) -> Iterator[Configuration]:
    """Place each piece, longest first, into the fullest sequence that can still fit it."""
    capacity = len(demand) - 1
    sequences: list[tuple[int, Configuration]] = []
    for length in np.repeat(np.arange(capacity + 1), demand)[::-1].tolist():
        index = bisect_left(sequences, (length, ()))
        free_space, configuration = (
            sequences.pop(index) if index < len(sequences) else (capacity, ())
        )
        insort(sequences, (free_space - length, (*configuration, length)))
    return (configuration for _, configuration in sequences)


def _round_cover(
    cover: Counter[Configuration], demand: np.ndarray
) -> Counter[Configuration]:
    """Round configuration counts down and pack the remainder with best-fit decreasing.

    The remainder is less than one sequence per configuration.
    """
    remaining = demand.astype(np.int64)
    plan: Counter[Configuration] = Counter()
    for configuration, amount in cover.items():
        lengths, counts = np.unique(configuration, return_counts=True)
        plan[configuration] = int(
            min(amount + _EPSILON, (remaining[lengths] // counts).min())
        )
        remaining[lengths] -= plan[configuration] * counts
    return plan + Counter(_pack_best_fit_decreasing(remaining))


def plan_sequences(demand: np.ndarray) -> Counter[Configuration]:
    """Return integer configuration counts that pack exactly ``demand[length]`` pieces per length.

    The capacity is the last index of ``demand``.
    """
    initial_cover = build_fractional_cover(demand)
    duals = _compute_feasible_duals(demand)
    plan = _round_cover(initial_cover, demand)
    if plan.total() <= (1 + _OPTIMALITY_GAP) * np.ceil(duals @ demand - _EPSILON):
        return plan
    return min(
        plan,
        _round_cover(_optimize_cover(demand, initial_cover, duals), demand),
        key=Counter.total,
    )
