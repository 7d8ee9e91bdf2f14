"""Grow subtrees from small nodes by shuffling each node's rows to a single Spark task.

The caller guarantees that a node's rows fit in memory. A task splits the upper nodes one at a
time, then grows the subtrees below them level by level with vectorized operations.
"""

import ctypes
import sys
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tallygrove.trees.blocks import (
    NodeRows,
    PackedExamples,
    binary_cells,
    encode_labels,
    to_column_matrix,
)
from tallygrove.trees.rule import TIE_TOLERANCE, GrowthRule, midpoint
from tallygrove.trees.sorted_nodes import SortedNode
from tallygrove.validation import require

# Above this row count, splitting a node individually is worth the per-node array overhead.
_LONE_ROWS = 2048

# Approximate size of each batch of packed examples that a task emits.
_BATCH_BYTES = 2 * 1024 * 1024

_NODE_ARROW_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "position": pa.int32(),
        "threshold": pa.float64(),
        "n_rows": pa.int64(),
        "class_counts": pa.map_(pa.int64(), pa.int64()),
    }
)

# Maps each node that may split on a feature to its allowed category slots (None allows all).
_AllowedFeatures = Mapping[int, list[int] | None]


class Node(NamedTuple):
    """A fitted tree node. Leaves have no position or threshold."""

    path: str
    tallies: Sequence[float]
    position: int | None = None
    threshold: float | None = None


def node_schema(rows: DataFrame) -> StructType:
    """Return the output schema for nodes grown from ``rows``."""
    return StructType([rows.schema["tree"], *from_arrow_schema(_NODE_ARROW_SCHEMA)])


def node_table(
    trees: pa.Array, nodes: Sequence[Node], classes: Sequence[int]
) -> pa.Table:
    """Convert nodes and their tree keys to an Arrow table matching ``node_schema``."""
    records = [
        {
            **node._asdict(),
            "n_rows": int(node.tallies[0]),
            "class_counts": [
                (label, int(n)) for label, n in zip(classes, node.tallies[1:]) if n
            ],
        }
        for node in nodes
    ]
    return pa.Table.from_pylist(records, _NODE_ARROW_SCHEMA).add_column(
        0, "tree", trees
    )


class _SplitCandidates(NamedTuple):
    """Candidate splits in columnar form, with one array per field."""

    node: np.ndarray
    position: np.ndarray
    threshold: np.ndarray
    gain: np.ndarray
    smaller_child: np.ndarray


def _cumulative_counts_at_boundaries(
    values: np.ndarray, counts: np.ndarray, ends: np.ndarray, totals: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices after which a node's sorted values increase, with cumulative counts."""
    is_boundary = values[:-1] < values[1:]
    is_boundary[ends[:-1] - 1] = False
    boundaries = np.flatnonzero(is_boundary)
    # Subtract each node's totals at the start of the next node to reset the cumulative sums.
    counts[:, ends[:-1]] -= totals[:, :-1]
    return boundaries, counts.cumsum(axis=1).take(boundaries, axis=1)


def _counts_per_slot(
    values: np.ndarray,
    counts: np.ndarray,
    ends: np.ndarray,
    allowed: Sequence[list[int] | None],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and counts of each allowed category slot in each node."""
    slots = np.nan_to_num(values, nan=-1).astype(np.int64)
    keys = slots * len(ends) + np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    is_allowed = slots[starts] >= 0
    if allowed[0] is not None:
        allowed_keys = [
            slot * len(ends) + i for i, subset in enumerate(allowed) for slot in subset
        ]
        is_allowed = np.isin(keys[starts], allowed_keys)
    return starts[is_allowed], np.add.reduceat(counts, starts, axis=1)[:, is_allowed]


class _Level:
    """Tracks each row's node index at the current level of a subtree (-1 once it is in a leaf)."""

    def __init__(self, columns: np.ndarray, counts: np.ndarray, rule: GrowthRule):
        self._columns = columns
        self._tallies = counts
        self._rule = rule
        self._numeric = np.array([slots is None for slots in rule.slots])
        # Sorting the negated values and reversing puts NaN first, left of every threshold.
        self._orders = np.argsort(-columns, axis=1)[:, ::-1]
        self._rows = np.arange(columns.shape[1])
        self._node_of = np.zeros_like(self._rows)
        self._count()

    def _count(self) -> None:
        nodes = self._node_of[self._rows]
        self._sizes = np.bincount(nodes)
        self.totals = np.stack(
            [np.bincount(nodes, counts[self._rows]) for counts in self._tallies]
        )

    def _sorted_rows(self, position: int, nodes: np.ndarray) -> np.ndarray:
        """Return the row indices of the given nodes, sorted by node and then by feature value."""
        # A stable sort on narrow integer keys groups rows by node in linear time, with rows
        # outside the given nodes last.
        n_nodes = len(self._sizes)
        order = self._orders[position]
        keys = np.full(n_nodes, n_nodes, dtype=np.min_scalar_type(n_nodes))
        keys[nodes] = nodes
        grouped = np.argsort(keys[self._node_of][order], kind="stable")
        return order[grouped[: self._sizes[nodes].sum()]]

    def _leading_cuts(
        self, position: int, allowed: _AllowedFeatures
    ) -> _SplitCandidates:
        """Return the splits on one feature that tie for its best gain in each allowed node."""
        nodes = np.array(list(allowed))
        rows = self._sorted_rows(position, nodes)
        ends = np.cumsum(self._sizes[nodes])
        values = self._columns[position][rows]
        totals = self.totals[:, nodes]
        counts = self._tallies.take(rows, axis=1).astype(float)
        if is_numeric := self._numeric[position]:
            split_indices, child = _cumulative_counts_at_boundaries(
                values, counts, ends, totals
            )
        else:
            split_indices, child = _counts_per_slot(
                values, counts, ends, list(allowed.values())
            )
        n_splits = np.diff(np.searchsorted(split_indices, ends), prepend=0)
        sibling = np.repeat(totals, n_splits, axis=1) - child
        gain = self._rule.gain(
            np.repeat(self._rule.impurity(totals), n_splits), child, sibling
        )

        node = np.repeat(nodes, n_splits)
        tied = np.flatnonzero(gain >= self._best(node, gain)[node] - TIE_TOLERANCE)
        idx = split_indices[tied]
        threshold = (
            midpoint(values[idx], values[idx + 1]) if is_numeric else values[idx]
        )
        smaller_child = np.minimum(child[0, tied], sibling[0, tied])
        return _SplitCandidates(
            node[tied],
            np.full(tied.size, position),
            threshold,
            gain[tied],
            smaller_child,
        )

    def _best(self, node: np.ndarray, gain: np.ndarray) -> np.ndarray:
        best_gain = np.full(len(self._sizes), -np.inf)
        np.maximum.at(best_gain, node, gain)
        return best_gain

    def splits(self, allowed: Mapping[int, _AllowedFeatures]) -> _SplitCandidates:
        """Return the splits to apply, given the allowed nodes and slots for each feature."""
        by_feature = (self._leading_cuts(*item) for item in sorted(allowed.items()))
        candidates = _SplitCandidates(*map(np.concatenate, zip(*by_feature)))
        best_gain = self._best(candidates.node, candidates.gain)[candidates.node]
        tied = np.flatnonzero(candidates.gain >= best_gain - TIE_TOLERANCE)
        first = tied[np.unique(candidates.node[tied], return_index=True)[1]]
        accepted = first[
            self._rule.accepts(best_gain[first], candidates.smaller_child[first])
        ]
        return _SplitCandidates(*(column[accepted] for column in candidates))

    def descend(self, splits: _SplitCandidates) -> None:
        """Advance to the next level, where the children of split k are nodes 2k and 2k + 1."""
        split_by_node = np.full(len(self._sizes), -1)
        split_by_node[splits.node] = np.arange(len(splits.node))
        split = split_by_node[self._node_of[self._rows]]
        position = splits.position[split]
        threshold = splits.threshold[split]
        values = self._columns[position, self._rows]
        goes_right = np.where(
            self._numeric[position], values > threshold, values == threshold
        )
        self._node_of[self._rows] = np.where(split < 0, -1, 2 * split + goes_right)
        if (split < 0).any():
            self._rows = self._rows[split >= 0]
            is_active = (self._node_of >= 0)[self._orders]
            self._orders = self._orders[is_active].reshape(len(self._columns), -1)
        self._count()


def _grow_levels(
    columns: np.ndarray,
    counts: np.ndarray,
    tree_no: int,
    root_path: str,
    rule: GrowthRule,
) -> Iterator[Node]:
    """Grow the subtree at ``root_path`` breadth-first and yield its nodes."""
    level, paths = _Level(np.asarray(columns, float), counts, rule), [root_path]
    while True:
        nodes = list(map(Node, paths, level.totals.T.tolist()))
        allowed = defaultdict(dict)
        for index in np.flatnonzero(
            rule.may_split(level.totals, len(paths[0]))
        ).tolist():
            for position, slots in rule.candidates(tree_no, paths[index]).items():
                allowed[position][index] = slots
        if not allowed or (splits := level.splits(allowed)).node.size == 0:
            yield from nodes
            return
        for index, position, threshold in zip(
            splits.node, splits.position, splits.threshold
        ):
            nodes[index] = nodes[index]._replace(position=position, threshold=threshold)
        yield from nodes
        level.descend(splits)
        paths = [paths[index] + branch for index in splits.node for branch in "LR"]


def _grow_nodes(
    columns: np.ndarray,
    counts: np.ndarray,
    tree_no: int,
    root_path: str,
    rule: GrowthRule,
) -> Iterator[Node]:
    """Grow the subtree at ``root_path`` and yield its nodes."""
    if columns.shape[1] <= _LONE_ROWS:
        yield from _grow_levels(columns, counts, tree_no, root_path, rule)
        return
    stack = [(root_path, SortedNode.root(columns, counts, rule))]
    while stack:
        path, node = stack.pop()
        rows, total = node.rows, node.total[:, 0]
        if not rule.may_split(total, len(path)):
            yield Node(path, total)
        elif len(rows) <= _LONE_ROWS:
            node_data = columns.take(rows, axis=1), counts.take(rows, axis=1)
            yield from _grow_levels(*node_data, tree_no, path, rule)
        elif split := node.best_cut(rule.candidates(tree_no, path)):
            yield Node(path, total, split.position, split.threshold)
            child_totals = {
                path + "L": split.left[:, 0],
                path + "R": total - split.left[:, 0],
            }
            if any(
                rule.may_split(child, len(path) + 1) for child in child_totals.values()
            ):
                stack += zip(child_totals, node.divide(split))
            else:
                yield from map(Node, child_totals, child_totals.values())
        else:
            yield Node(path, total)


def _build_subtree_table(
    tree: pa.Array,
    root_path: str,
    examples: tuple[np.ndarray, np.ndarray, np.ndarray],
    classes: Sequence[int],
    rule: GrowthRule,
) -> pa.Table:
    """Grow a subtree from feature columns, encoded labels and weights, and return its nodes."""
    columns, labels, weights = examples
    # A narrow dtype keeps the weights in the CPU cache while they are read in each feature's order.
    weights = weights.astype(np.min_scalar_type(weights.max()))
    label_codes = 1 + np.flatnonzero(np.bincount(labels)[1:])
    counts = np.stack(
        [weights, *(weights * (labels == code) for code in label_codes.tolist())]
    )
    nodes = list(
        _grow_nodes(columns, counts, tree[0]["tree_no"].as_py(), root_path, rule)
    )
    return node_table(
        tree.take([0] * len(nodes)), nodes, [classes[n - 1] for n in label_codes]
    )


def grow_subtrees(
    routed_df: DataFrame, classes: Sequence[int], rule: GrowthRule, n_tasks: int
) -> DataFrame:
    """Grow a subtree for each ``(tree, path)`` group of routed rows and return all nodes."""

    def grow_subtree(group: pa.Table) -> pa.Table:
        labels = encode_labels(group["label"], classes)
        examples = to_column_matrix(group["values"]), labels, group["weight"].to_numpy()
        return _build_subtree_table(
            group["tree"][:1], group["path"][0].as_py(), examples, classes, rule
        )

    return (
        routed_df.selectExpr("tree", "path", "label", "weight", "values")
        .repartition(n_tasks, "tree", "path")
        .groupBy("tree", "path")
        .applyInArrow(grow_subtree, node_schema(routed_df))
    )


def _release_freed_memory() -> None:
    """Release unused memory held by the Arrow and glibc allocators to the operating system.

    Workers are reused across tasks. The fragments freed by earlier tasks are too small for a
    subtree's large arrays, so retaining them would only increase the worker's memory footprint.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(ctypes.c_size_t(0))


class SubtreeRoot(NamedTuple):
    """The root of a subtree: its tree index, path and number of examples."""

    tree: int
    path: str
    records: int


def grow_packed_subtrees(
    examples: PackedExamples,
    roots: Mapping[int, SubtreeRoot],
    trees: pa.Array,
    rule: GrowthRule,
    n_tasks: int,
    schema: StructType,
) -> DataFrame:
    """Grow subtrees from ``roots`` (keyed by node ID), assigned to tasks round-robin by size."""
    classes, width, n_tasks = (
        examples.packing.classes,
        len(rule.slots),
        min(n_tasks, len(roots)),
    )
    label_type = np.min_scalar_type(len(classes))
    value_type = examples.packing.value_type
    nodes_by_size = sorted(roots, key=lambda node: -roots[node].records)
    task_by_node = {node: rank % n_tasks for rank, node in enumerate(nodes_by_size)}
    fields = {"task": pa.int32(), "node": pa.int32()}
    shuffle_schema = pa.schema(
        fields | dict.fromkeys(("values", "labels", "weights"), pa.binary())
    )

    def to_record_batch(records: Sequence[tuple]) -> pa.RecordBatch:
        task_ids, nodes, *arrays = zip(*records)
        return pa.record_batch(
            [task_ids, nodes, *map(binary_cells, arrays)], schema=shuffle_schema
        )

    def serialize_rows(node_rows: Iterator[NodeRows]) -> Iterator[pa.RecordBatch]:
        records, n_bytes = [], 0
        for rows in node_rows:
            values = np.stack([rows.values(i) for i in range(width)], dtype=value_type)
            records.append(
                (task_by_node[rows.node], rows.node, values, rows.labels, rows.weights)
            )
            if (n_bytes := n_bytes + values.nbytes) >= _BATCH_BYTES:
                yield to_record_batch(records)
                records, n_bytes = [], 0
        if records:
            yield to_record_batch(records)

    def grow_subtree(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        _release_freed_memory()
        (tree, path, n), offset = roots[key[1].as_py()], 0
        arrays = (
            np.empty((width, n), value_type),
            np.empty(n, label_type),
            np.empty(n, np.uint8),
        )
        for batch in batches:
            for cells in zip(batch["values"], batch["labels"], batch["weights"]):
                start = offset
                offset = offset + cells[-1].as_buffer().size
                for array, cell in zip(arrays, cells):
                    view = array[..., start:offset]
                    view[:] = np.frombuffer(cell.as_buffer(), array.dtype).reshape(
                        view.shape
                    )
        require(offset == n, "the examples have changed while the tree was growing")
        _release_freed_memory()
        yield from _build_subtree_table(
            trees[tree : tree + 1], path, arrays, classes, rule
        ).to_batches()

    return (
        examples.map_nodes(
            nodes_by_size, serialize_rows, from_arrow_schema(shuffle_schema)
        )
        .repartitionById(n_tasks, "task")
        .groupBy("task", "node")
        .applyInArrow(grow_subtree, schema)
    )
