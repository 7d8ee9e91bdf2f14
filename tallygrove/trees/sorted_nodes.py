"""Split the upper nodes of a subtree one at a time, with low memory overhead.

Scoring every threshold at once would allocate dozens of values per row. Instead, a feature's
sorted rows are aggregated in short runs, and only the runs whose gain upper bound reaches the best
gain so far are scored row by row.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tallygrove.trees.blocks import sorted_order
from tallygrove.trees.rule import TIE_TOLERANCE, GrowthRule, midpoint

# Maximum number of count cells scored per batch.
_MAX_SCORED_CELLS = 100_000

# NumPy upcasts all indices and operands of a call to eight bytes, so limit the rows per call.
_SLICE_ROWS = 32_768


class Split(NamedTuple):
    """A split and the counts of its ``left`` child."""

    position: int
    threshold: float
    left: np.ndarray


def _iter_slices(rows: np.ndarray, length: int = _SLICE_ROWS) -> Iterator[np.ndarray]:
    return (rows[start : start + length] for start in range(0, len(rows), length))


def _run_sums(counts: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Sum the counts over each run of ``length`` sorted rows."""
    sums = []
    for rows in _iter_slices(order, length * math.ceil(_SLICE_ROWS / length)):
        weights, starts = counts.take(rows, axis=1), np.arange(0, len(rows), length)
        sums.append(
            np.stack([np.add.reduceat(w, starts, dtype=np.int64) for w in weights])
        )
    return np.concatenate(sums, axis=1)


def _partition(
    rows: np.ndarray, goes_right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Stably partition ``rows`` in place and return views of the left and right parts."""
    n_left, right_chunks = 0, []
    for chunk in _iter_slices(rows):
        right_mask = goes_right.take(chunk)
        right_chunks.append(chunk.compress(right_mask))
        left = chunk.compress(~right_mask)
        rows[n_left : n_left + len(left)] = left
        n_left += len(left)
    return rows[:n_left], np.concatenate(right_chunks, out=rows[n_left:])


@dataclass
class SortedNode:
    """A node with ascending row indices in ``rows`` and a column vector of ``total`` counts.

    ``orders`` caches the row indices sorted by each numeric feature already searched at this node
    or an ancestor.
    """

    columns: np.ndarray
    tallies: np.ndarray
    rule: GrowthRule
    rows: np.ndarray
    orders: dict[int, np.ndarray]
    total: np.ndarray
    best_gain: float = -math.inf

    @classmethod
    def root(
        cls, columns: np.ndarray, counts: np.ndarray, rule: GrowthRule
    ) -> "SortedNode":
        rows = np.arange(columns.shape[1], dtype=np.int32)
        return cls(
            columns, counts, rule, rows, {}, counts.sum(1, np.int64, keepdims=True)
        )

    def _values(self, position: int) -> np.ndarray:
        values = self.columns[position]
        return values if len(values) == len(self.rows) else values.take(self.rows)

    def best_cut(self, allowed: Mapping[int, list[int] | None]) -> Split | None:
        """Return the best split, or None if there is none or the growth rule rejects it."""
        candidates = []
        for position, slots in sorted(allowed.items()):
            is_numeric = self.rule.slots[position] is None
            splits = (
                self._thresholds(position)
                if is_numeric
                else [self._slots(position, slots)]
            )
            for thresholds, left in splits:
                gains = self._rate(left)
                is_best = gains >= self.best_gain - TIE_TOLERANCE
                candidates.append(
                    (position, thresholds[is_best], gains[is_best], left[:, is_best])
                )
        for position, thresholds, gains, left in candidates:
            if (tied := np.flatnonzero(gains >= self.best_gain - TIE_TOLERANCE)).size:
                split = Split(position, float(thresholds[tied[0]]), left[:, tied[:1]])
                smaller_child_size = min(
                    split.left[0, 0], self.total[0, 0] - split.left[0, 0]
                )
                return (
                    split
                    if self.rule.accepts(self.best_gain, smaller_child_size)
                    else None
                )
        return None

    def _rate(self, side: np.ndarray) -> np.ndarray:
        """Compute split gains from one child's counts and update ``best_gain``."""
        gains = self.rule.gain(self.rule.impurity(self.total), side, self.total - side)
        self.best_gain = gains.max(initial=self.best_gain)
        return gains

    def _thresholds(self, position: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of thresholds not pruned by the gain bound, with left child counts."""
        if position not in self.orders:
            self.orders[position] = self.rows.take(sorted_order(self._values(position)))
        values = self.columns[position]
        order = self.orders[position]
        counts, last = self.tallies, len(order) - 1
        length = 1 + math.isqrt(last) // 2
        starts = np.arange(0, len(order), length)
        run_counts = _run_sums(counts, order, length)
        left = run_counts.cumsum(axis=1)
        before = left - run_counts
        next_low = values[order.take(starts + length, mode="clip")]
        self._rate(
            left[:, values[order.take(starts + length - 1, mode="clip")] < next_low]
        )
        bounds = self.rule.gain_bound(before, run_counts, self.total - left)
        has_split = (values[order[starts]] != next_low) & ~np.isnan(next_low)
        candidate_runs = np.flatnonzero(
            has_split & (bounds >= self.best_gain - TIE_TOLERANCE)
        )
        batch_size = math.ceil(_MAX_SCORED_CELLS / (length * len(counts)))
        for offset in range(0, len(candidate_runs), batch_size):
            runs = candidate_runs[offset : offset + batch_size]
            rows = order[np.minimum(starts[runs, None] + np.arange(length + 1), last)]
            sorted_values = values[rows]
            weights = counts.take(rows[:, :-1], axis=1)
            low = sorted_values[:, :-1]
            high = sorted_values[:, 1:]
            left_counts = before[:, runs, None] + weights.cumsum(axis=2, dtype=np.int64)
            valid = low < high
            yield midpoint(low[valid], high[valid]), np.ascontiguousarray(
                left_counts[:, valid]
            )

    def _slots(
        self, position: int, allowed: list[int] | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate slots for one-vs-rest splits, with the counts of all other rows."""
        values = self._values(position)
        domain = self.rule.slots[position]
        valid = values >= 0 if allowed is None else np.isin(values, allowed)
        values = values.compress(valid)
        rows = self.rows.compress(valid)
        if len(domain) > len(rows):
            slots, bins = np.unique(values, return_inverse=True)
        else:
            slots, bins = (
                np.arange(domain.start, domain.stop),
                values.astype(np.intp) - domain.start,
            )
        weights = self.tallies.take(rows, axis=1)
        counts = np.stack([np.bincount(bins, w, len(slots)) for w in weights]).astype(
            np.int64
        )
        return slots[counts[0] > 0], self.total - counts.compress(counts[0] > 0, axis=1)

    def divide(self, split: Split) -> tuple["SortedNode", "SortedNode"]:
        """Partition rows in place into left and right children that share this node's arrays."""
        compare = np.greater if self.rule.slots[split.position] is None else np.equal
        values = self.columns[split.position]
        goes_right = np.zeros(self.columns.shape[1], bool)
        for chunk in _iter_slices(self.rows):
            goes_right[chunk] = compare(values.take(chunk), split.threshold)
        left, right = (
            SortedNode(self.columns, self.tallies, self.rule, rows, {}, total)
            for rows, total in zip(
                _partition(self.rows, goes_right), (split.left, self.total - split.left)
            )
        )
        for position, order in self.orders.items():
            left.orders[position], right.orders[position] = _partition(
                order, goes_right
            )
        return left, right
