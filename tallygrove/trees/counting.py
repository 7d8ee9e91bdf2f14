"""Histograms for large nodes, aggregated map-side before the shuffle.

A histogram is a counts matrix with one column per bin. Its rows are the bin's sort key (missing
values sort first), its minimum and maximum value, its example count, the total weight of its
unlabelled examples, and the total weight of each class.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallygrove.functions.expressions import DOUBLE_PRECISION_BITS
from tallygrove.trees.blocks import NodeRows, binary_cells

COUNTS_SCHEMA = "target INT, counts BINARY"

# For longer integer ranges, only observed values get a bin.
_MAX_RANGE_LENGTH = 1024

# Approximate number of histogram cells per output batch.
_BATCH_CELLS = 250_000


class Target(NamedTuple):
    """A node and feature to build a histogram for, optionally restricted to ``[low, high]``.

    With a ``grid``, which lists the lower edge of each bin, either the values or their ranks are
    binned. Without one, values are binned by their leading ``bits``.
    """

    node: int
    position: int
    grid: range | None = None
    ranked: bool = False
    bits: int = DOUBLE_PRECISION_BITS
    low: float | None = None
    high: float | None = None

    @classmethod
    def whole(
        cls,
        node: int,
        position: int,
        sample: np.ndarray | range,
        bounds: Sequence[float],
        bins: int,
    ) -> "Target":
        """Target an entire feature that lies within ``bounds``, in roughly equal-frequency bins."""
        if isinstance(sample, range):
            return cls(
                node, position, sample if len(sample) <= _MAX_RANGE_LENGTH else None
            )
        first, last = (
            1
            + sample.searchsorted(bounds, "left")
            + sample.searchsorted(bounds, "right")
        )
        grid = range(first, last + 1, math.ceil((last + 1 - first) / bins))
        return cls(node, position, grid, ranked=True)


def _empty_counts(keys: np.ndarray, n_classes: int) -> np.ndarray:
    counts = np.zeros((5 + n_classes, len(keys)))
    counts[0], counts[1], counts[2] = keys, np.inf, -np.inf
    return counts


def _get_labels_and_weights(rows: NodeRows) -> tuple[np.ndarray, np.ndarray]:
    return rows.labels.astype(np.intp), rows.weights.astype(float)


def _update_counts(
    counts: np.ndarray,
    bins: np.ndarray,
    values: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
) -> None:
    with np.errstate(invalid="ignore"):
        np.minimum.at(counts[1], bins, values)
        np.maximum.at(counts[2], bins, values)
    np.add.at(counts[3], bins, 1.0)
    np.add.at(counts[4:].reshape(-1), labels * counts.shape[1] + bins, weights)


def merge_counts(partials: Sequence[np.ndarray]) -> np.ndarray:
    """Merge partial histograms, sorting by key and dropping empty bins."""
    counts = np.concatenate(partials, axis=1)
    nonempty = np.flatnonzero(counts[3])
    counts = counts.take(
        nonempty.take(counts[0].take(nonempty).argsort(kind="stable")), axis=1
    )
    starts = np.flatnonzero(np.append(True, counts[0, 1:] != counts[0, :-1]))
    reductions = (
        (np.minimum, counts[:2]),
        (np.maximum, counts[2:3]),
        (np.add, counts[3:]),
    )
    return np.concatenate(
        [ufunc.reduceat(rows, starts, axis=1) for ufunc, rows in reductions]
    )


def read_counts(batches: Iterator[pa.RecordBatch], n_classes: int) -> np.ndarray:
    """Deserialize and merge the partial histograms that tasks produced for one target."""
    total = _empty_counts(np.empty(0), n_classes)
    for batch in batches:
        partials = (np.frombuffer(cell.as_buffer()) for cell in batch["counts"])
        total = merge_counts(
            [total, *(partial.reshape(len(total), -1) for partial in partials)]
        )
    return total


class CountBuffer:
    """A per-task histogram buffer that is flushed whenever it reaches ``max_cells`` cells.

    Partial histograms from different blocks are merged whenever the buffer has doubled in size, so
    memory use scales with the number of bins rather than the number of blocks.
    """

    def __init__(self, targets: Sequence[Target], n_classes: int, max_cells: int):
        self._targets = targets
        self._n_classes = n_classes
        self._most_cells = max_cells
        self._parts = defaultdict(list)
        self._cells = 0
        self._merged_cells = 0
        self._numbers = defaultdict(lambda: defaultdict(list))
        for target_id, target in sorted(
            enumerate(targets), key=lambda pair: pair[1].low or 0
        ):
            self._numbers[target.node][target.position].append(target_id)

    def count(self, node_rows: Iterator[NodeRows]) -> Iterator[pa.RecordBatch]:
        """Yield histograms as ``COUNTS_SCHEMA`` batches, identifying targets by list index."""
        for rows in node_rows:
            labels_and_weights = None
            for position, target_ids in self._numbers[rows.node].items():
                if self._targets[target_ids[0]].grid is None:
                    self._count_by_bits(target_ids, rows)
                    continue
                values = rows.values(position)
                labels_and_weights = labels_and_weights or _get_labels_and_weights(rows)
                _update_counts(
                    *self._on_grid(target_ids[0], rows, values),
                    values,
                    *labels_and_weights,
                )
            if self._cells >= 2 * self._merged_cells + _BATCH_CELLS:
                self._merge_parts()
            if self._cells >= self._most_cells:
                yield from self._hand_on()
        yield from self._hand_on()

    def _merge_parts(self) -> None:
        for partials in self._parts.values():
            # A grid histogram always has a single partial, which must keep its empty bins.
            if len(partials) > 1:
                partials[:] = [merge_counts(partials)]
        self._cells = self._merged_cells = sum(
            partials[0].size for partials in self._parts.values()
        )

    def _new_part(self, target_id: int, keys: np.ndarray) -> np.ndarray:
        self._parts[target_id].append(counts := _empty_counts(keys, self._n_classes))
        self._cells += counts.size
        return counts

    def _on_grid(
        self, target_id: int, rows: NodeRows, values: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return a target's grid histogram and the bin index of each value."""
        _, position, grid, ranked, *_ = self._targets[target_id]
        if target_id not in self._parts:
            self._new_part(target_id, np.arange(len(grid) + 1))
        ordinals = (rows.ranks(position) if ranked else np.fmax(values, -1)).astype(
            np.intp
        )
        return self._parts[target_id][0], np.maximum(
            (ordinals - grid.start) // grid.step + 1, 0
        )

    def _count_by_bits(self, target_ids: Sequence[int], rows: NodeRows) -> None:
        """Build histograms for a feature's sorted targets, skipping out-of-range examples."""
        first = self._targets[target_ids[0]]
        last = self._targets[target_ids[-1]]
        if first.low is not None:
            values = rows.compared(first.position)
            rows = rows.moved(rows.node, (values >= first.low) & (values <= last.high))
        values, (labels, weights) = rows.values(
            first.position
        ), _get_labels_and_weights(rows)
        for target_id, idx in self._spans(target_ids, values):
            selected = values[idx]
            _update_counts(
                *self._by_bits(target_id, selected), selected, labels[idx], weights[idx]
            )

    def _by_bits(self, target_id: int, values: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return a new partial histogram with bins for ``values``, and each value's bin index."""
        mask = -1 << (DOUBLE_PRECISION_BITS - self._targets[target_id].bits)
        truncated = (np.fmax(values, -np.inf).view(np.int64) & mask).view(float)
        keys, bins = np.unique(truncated, return_inverse=True)
        return self._new_part(target_id, keys), bins

    def _spans(self, target_ids: Sequence[int], values: np.ndarray) -> Iterator[tuple]:
        """Yield the ID and value indices of each non-empty target in a feature's sorted targets."""
        if self._targets[target_ids[0]].low is None:
            yield target_ids[0], slice(None)
            return
        order = values.argsort()
        sorted_values = values.take(order)
        starts = sorted_values.searchsorted(
            [self._targets[i].low for i in target_ids], "left"
        )
        ends = sorted_values.searchsorted(
            [self._targets[i].high for i in target_ids], "right"
        )
        for index in np.flatnonzero(starts < ends):
            yield target_ids[index], order[starts[index] : ends[index]]

    def _hand_on(self) -> Iterator[pa.RecordBatch]:
        while self._parts:
            target_ids, arrays, n_cells = [], [], 0
            while self._parts and n_cells < _BATCH_CELLS:
                target_id, partials = self._parts.popitem()
                counts = merge_counts(partials)
                target_ids.append(target_id)
                arrays.append(np.ascontiguousarray(counts))
                n_cells += counts.size
            columns = {
                "target": pa.array(target_ids, pa.int32()),
                "counts": binary_cells(arrays),
            }
            yield pa.record_batch(columns)
        self._cells = self._merged_cells = 0
