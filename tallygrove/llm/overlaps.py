"""Exact pairwise intersection sizes for two bounded lists of sets, computed within one task.

Frequent items, such as the shingles of a template, are counted with a matrix product.
For a rare item it is cheaper to enumerate the few pairs of sets that share it.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tallygrove.llm.texts import sizes_to_offsets, offsets_to_parent_indices

# Enumerating one pair costs about as much as this many cells of a matrix product.
_CELLS_PER_PAIR = 256

# Number of items per batch, which bounds memory use for both counting strategies.
_STEP_ITEMS = 512


def _lengths(lists: pa.ListArray) -> np.ndarray:
    return lists.value_lengths().to_numpy().astype(np.int64)


def _entries(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten the lists into parallel arrays of parent indices and values."""
    return (
        offsets_to_parent_indices(sizes_to_offsets(_lengths(lists))),
        lists.flatten().to_numpy(),
    )


def _build_inverted_index(sets: pa.ListArray) -> tuple[np.ndarray, pa.ListArray]:
    """Return the distinct items and, for each, a posting list of the sets that contain it."""
    set_idx, items = _entries(sets)
    distinct, counts = np.unique(items, return_counts=True)
    return distinct, pa.ListArray.from_arrays(
        sizes_to_offsets(counts), set_idx[np.argsort(items)]
    )


def _incidence_matrix(postings: pa.ListArray, n_sets: int) -> np.ndarray:
    matrix = np.zeros((len(postings), n_sets), np.float32)
    matrix[_entries(postings)] = 1
    return matrix


def intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the matrix of intersection sizes between ``left`` (rows) and ``right`` (columns)."""
    (left_items, left_postings), (right_items, right_postings) = _build_inverted_index(
        left
    ), _build_inverted_index(right)
    _, left_idx, right_idx = np.intersect1d(
        left_items, right_items, True, return_indices=True
    )
    sizes = np.zeros((len(left), len(right)), np.int64)
    pair_counts = (
        _lengths(left_postings)[left_idx] * _lengths(right_postings)[right_idx]
    )
    is_frequent = pair_counts * _CELLS_PER_PAIR > sizes.size

    def iter_batches(mask: np.ndarray) -> Iterator[tuple[pa.ListArray, pa.ListArray]]:
        selected = np.flatnonzero(mask)
        for start in range(0, len(selected), _STEP_ITEMS):
            batch = selected[start : start + _STEP_ITEMS]
            yield left_postings.take(left_idx[batch]), right_postings.take(
                right_idx[batch]
            )

    for rows, columns in iter_batches(is_frequent):
        sizes += (
            _incidence_matrix(rows, len(left)).T
            @ _incidence_matrix(columns, len(right))
        ).astype(np.int64)
    for rows, columns in iter_batches(~is_frequent):
        item_idx, row_idx = _entries(rows)
        entry_idx, column_idx = _entries(columns.take(item_idx))
        np.add.at(sizes, (row_idx[entry_idx], column_idx), 1)
    return sizes
