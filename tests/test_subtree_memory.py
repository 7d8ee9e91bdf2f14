"""Test that a task grows a subtree exactly, with little memory overhead beyond its input rows."""

import mmap
import tracemalloc
from pathlib import Path

import numpy as np
import pytest

from tallygrove.trees import sorted_nodes, subtrees
from tallygrove.trees.rule import GrowthRule
from tests import brute_force

N_ROWS = 200_000


def examples(n_classes: int = 2, n: int = N_ROWS) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(0)
    columns = rng.normal(size=(6, n))
    signal = columns[0] + columns[1] * columns[2] + columns[5] + rng.normal(size=n)
    return columns, np.digitize(signal, np.linspace(-1, 1, n_classes - 1))


def make_class_counts(labels: np.ndarray) -> np.ndarray:
    return np.array(
        [np.ones_like(labels), *(labels == k for k in range(labels.max() + 1))], "u1"
    )


def nodes_by_path(nodes) -> dict:
    return {
        node.path: (node.position, node.threshold, list(node.tallies)) for node in nodes
    }


def assert_memory_bounded_and_exact(
    columns: np.ndarray, labels: np.ndarray, **options
) -> None:
    """Assert that peak memory is under twice the feature array size and splits match exhaustive search."""
    rule = GrowthRule(**{"max_depth": 2, "slots": [None] * len(columns), **options})
    args = columns, make_class_counts(labels), 0, "", rule
    tracemalloc.start()
    try:
        nodes = nodes_by_path(subtrees._grow_nodes(*args))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 2 * columns.nbytes
    assert nodes == nodes_by_path(subtrees._grow_levels(*args))


def test_mixed_numeric_and_categorical_features():
    columns, labels = examples()
    columns[5] = np.where(
        columns[4] > 2, np.nan, np.digitize(columns[5], [-2, -1.5, -0.5])
    )
    assert_memory_bounded_and_exact(columns, labels, slots=[*[None] * 5, range(4)])


def test_entropy_over_five_classes():
    assert_memory_bounded_and_exact(*examples(n_classes=5), criterion="entropy")


def test_missing_values_and_labels():
    columns, labels = examples()
    columns[:, ::9], columns[3], labels[::11] = np.nan, np.nan, -1
    assert_memory_bounded_and_exact(columns, labels)


def test_fill_value_shared_by_many_rows():
    columns, labels = examples()
    columns[:, ::4] = columns.mean(axis=1, keepdims=True)
    assert_memory_bounded_and_exact(columns, labels)


def test_monotonic_features_where_bounds_prune_no_splits():
    columns = np.arange(N_ROWS) * np.arange(1.0, 7.0)[:, None]
    assert_memory_bounded_and_exact(columns, np.arange(N_ROWS) % 2)


@pytest.mark.parametrize("options", [{"min_samples_leaf": 3}, {"criterion": "entropy"}])
def test_node_by_node_growth_matches_brute_force_at_every_depth(monkeypatch, options):
    monkeypatch.setattr(subtrees, "_LONE_ROWS", 4)
    columns, labels = examples(n_classes=3, n=200)
    columns[1], columns[4], labels[::5] = columns[1].round(), columns[0], -1
    columns[2, ::6], columns[5, ::17] = np.nan, np.nan
    rule = GrowthRule(max_depth=10, slots=[None] * 6, **options)
    actual = subtrees._grow_nodes(columns, make_class_counts(labels), 0, "", rule)
    expected = brute_force.grow(columns.T, labels, max_depth=10, **options)
    assert {
        node.path: (node.position, node.threshold, node.tallies[0]) for node in actual
    } == {
        path: (node.position, node.threshold, node.n_rows)
        for path, node in expected.items()
    }


def test_memory_stays_bounded_over_ten_levels():
    assert_memory_bounded_and_exact(*examples(n=N_ROWS // 2), max_depth=10)


def test_binned_features_with_most_run_boundaries_inside_a_bin():
    columns, labels = examples()
    assert_memory_bounded_and_exact(
        np.digitize(columns, np.linspace(-3, 3, 255)).astype(float), labels
    )


def test_freed_memory_is_released_to_os():
    def get_rss_bytes() -> int:
        return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE

    arrays = [np.ones(8000) for _ in range(1000)]
    arrays = arrays[49::50]
    rss_before = get_rss_bytes()
    subtrees._release_freed_memory()
    assert rss_before - get_rss_bytes() > 500 * arrays[0].nbytes


@pytest.mark.parametrize("known", [range(3, 9), range(3, 10**9)])
def test_only_sampled_numeric_features_are_sorted(monkeypatch, known):
    columns, labels = examples(n=5000)
    columns[5] = np.where(columns[4] > 2, np.nan, 4 + np.digitize(columns[5], [-1, 0]))
    rule = GrowthRule(max_depth=2, slots=[*[None] * 5, known])
    sort_calls = []
    args = columns, make_class_counts(labels), 0, "", rule
    assert nodes_by_path(subtrees._grow_nodes(*args)) == nodes_by_path(
        subtrees._grow_levels(*args)
    )
    monkeypatch.setattr(
        sorted_nodes,
        "sorted_order",
        lambda values: sort_calls.append(1) or values.argsort(),
    )
    root = sorted_nodes.SortedNode.root(columns, make_class_counts(labels), rule)
    sampled_features = {0: None, 5: [3, 6]}
    assert all(
        child.best_cut(sampled_features)
        for child in root.divide(root.best_cut(sampled_features))
    )
    assert len(sort_calls) == 1
