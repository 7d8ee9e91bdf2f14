"""Test that code running in Python workers does not retain unnecessary copies of its data."""

import tracemalloc
import weakref
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from tallygrove.trees import blocks, counting, sorted_nodes
from tallygrove.trees.rule import GrowthRule

N_ROWS = 400_000


def measure_peak_memory(func: Callable) -> tuple[object, int]:
    """Call ``func`` and return its result and peak traced memory usage in bytes."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_sorting_feature_with_missing_values_peaks_at_two_copies():
    values = np.random.default_rng(0).normal(size=N_ROWS)
    values[::1001], values[1::1001], values[::25] = np.inf, -np.inf, np.nan
    order, peak_bytes = measure_peak_memory(lambda: blocks.sorted_order(values))
    assert peak_bytes < 2.4 * values.nbytes
    assert np.array_equal(np.sort(order), np.arange(N_ROWS))
    assert np.array_equal(
        values[order], np.roll(np.sort(values), N_ROWS // 25), equal_nan=True
    )
    assert blocks.sorted_order(np.full(3, np.nan)).tolist() == [0, 1, 2]


def make_packed_block(n_rows: int) -> tuple[blocks.BlockLayout, pa.Table, np.ndarray]:
    """Return a block layout, a matching Arrow table and its six-column feature matrix.

    Rows are assigned round-robin to four tasks.
    """
    values = np.random.default_rng(0).normal(size=(n_rows, 6))
    offsets = np.arange(0, values.size + 1, 6, dtype=np.int32)
    columns = {
        "node": np.zeros(n_rows, np.int32),
        "label": np.arange(n_rows) % 2,
        "weight": np.ones(n_rows, np.int32),
        "values": pa.ListArray.from_arrays(offsets, values.ravel()),
        "task": np.arange(n_rows, dtype=np.int32) % 4,
    }
    layout = blocks.BlockLayout([0, 1], [[(0, None)]], list(np.sort(values[:100].T)))
    return layout, pa.table(columns), values


def test_packed_values_do_not_use_arrow_memory_pool():
    layout, table, values = make_packed_block(50_000)
    allocated_before = pa.total_allocated_bytes()
    batch = layout._packed(table)
    assert pa.total_allocated_bytes() - allocated_before < 1024
    batch.validate(full=True)
    assert batch["values"].to_pylist() == [
        values[task::4].T.tobytes() for task in range(4)
    ]


def test_span_counting_memory_does_not_grow_with_block_count():
    values = np.arange(5000.0)
    ones = np.ones((1, 5000), np.uint8)
    block = blocks.Block(np.zeros(5000, int), ones[0], ones, values[None], ones)
    node_rows = blocks.NodeRows(0, block, 0, [(0, None), (0, None)], np.arange(5000))
    targets = [
        counting.Target(0, 0, low=0.0, high=5000.0),
        counting.Target(0, 1, range(-9, 5000)),
    ]

    def profile_counting(n_blocks: int) -> tuple[list, int]:
        counter = counting.CountBuffer(targets, 2, 4_000_000)
        return measure_peak_memory(lambda: list(counter.count([node_rows] * n_blocks)))

    (_, baseline_peak), (batches, scaled_peak) = profile_counting(20), profile_counting(
        200
    )
    assert scaled_peak < 1.2 * baseline_peak
    for index in range(2):
        target_batches = [
            batch.filter(batch["target"].to_numpy() == index) for batch in batches
        ]
        _, low, high, sizes, *_ = counting.read_counts(target_batches, 2)
        assert low.tolist() == high.tolist() == values.tolist()
        assert set(sizes) == {200}


def test_sorted_node_search_and_split_do_not_copy_columns():
    rng = np.random.default_rng(0)
    columns = rng.normal(size=(3, 2 * N_ROWS))
    labels = columns[1] + rng.normal(size=2 * N_ROWS) / 4 > 0
    counts = np.array([np.ones_like(labels), ~labels, labels], np.uint8)
    root = sorted_nodes.SortedNode.root(columns, counts, GrowthRule(slots=[None] * 3))
    candidate_features = dict.fromkeys(range(3))
    split = root.best_cut(candidate_features)
    (recomputed_split, search_peak), (children, split_peak) = (
        measure_peak_memory(lambda: root.best_cut(candidate_features)),
        measure_peak_memory(lambda: root.divide(split)),
    )
    assert max(search_peak, split_peak) < columns[0].nbytes
    assert recomputed_split[:2] == split[:2]
    for child, mask in zip(
        children, (columns[1] <= split.threshold, columns[1] > split.threshold)
    ):
        assert np.array_equal(child.rows, np.flatnonzero(mask))
        for position, values in enumerate(columns):
            assert np.array_equal(values[child.orders[position]], np.sort(values[mask]))


def test_unpack_releases_chunks_before_yielding_concatenated_block(monkeypatch):
    layout, table, values = make_packed_block(5000)
    batch = layout._packed(table).drop_columns("task")
    chunk_refs = []
    concat = blocks._joined

    def concat_spy(chunks):
        chunk_refs.extend(weakref.ref(chunk.values) for chunk in chunks)
        return concat(chunks)

    monkeypatch.setattr(blocks, "_joined", concat_spy)
    block_sizes = []
    for block in layout.unpack(iter([batch] * 60)):
        assert chunk_refs and not any(ref() is not None for ref in chunk_refs)
        block_sizes.append(len(block.nodes))
    assert len(block_sizes) == 3
    assert sum(block_sizes) == 60 * len(values)
