"""Score rows by traversing the trees of their models.

Rows have ``_model``, a bigint, and ``_values``. Nodes have ``_model``, ``tree_no``, ``node_id``,
``depth``, ``position``, ``threshold``, ``ceiling``, ``left_id``, ``right_id`` and ``counts``, an
array with one count per class; ``position`` is NULL for leaves. A row is routed to the right child
if ``threshold < value <= ceiling``. Each row gets an ``_outcome`` struct:

- ``winner``: the index of the class with the most votes, with ties broken by the lowest index. A
  leaf votes for its most frequent class, or casts no vote if all its counts are zero.
- ``n_votes``: the number of votes for that class.
- ``shares``: class probabilities averaged over the leaves reached; uniform for an empty leaf.
- ``leaf_id``: the ID of the leaf reached in the first tree.

The outcome is NULL for a row whose model has no nodes.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tallygrove.functions.impurity import array_total
from tallygrove.operators.frames import aggregate, with_expressions
from tallygrove.settings import BROADCAST_BYTES
from tallygrove.trees.descent import CHILD_ID_COLUMNS, NODE_KEY, Splits
from tallygrove.trees.pieces import PartitionedTrees
from tallygrove.validation import require
from tallygrove.workspace import checkpoint

_NODE_COLUMNS = [
    *NODE_KEY,
    "depth",
    "position",
    "threshold",
    "ceiling",
    *CHILD_ID_COLUMNS,
    "counts",
]


@dataclass(frozen=True)
class _PackedTrees(Splits):
    """Complete models stored as flat arrays. Roots come first, ordered by model and tree."""

    root_models: np.ndarray
    node_ids: pa.Array
    n_classes: np.ndarray
    shares: np.ndarray
    votes: np.ndarray

    def outcomes(self, models: pa.Array, vectors: pa.ListArray) -> pa.StructArray:
        """Score each row against every tree in its model using a vectorized traversal."""
        n_rows = len(models)
        model_ids = models.fill_null(0).to_numpy()
        first_root = np.searchsorted(self.root_models, model_ids)
        n_trees = (
            np.searchsorted(self.root_models, model_ids, side="right") - first_root
        )
        n_trees[models.is_null().to_numpy(zero_copy_only=False)] = 0
        has_model = n_trees > 0
        walk_offsets = np.cumsum(n_trees) - n_trees
        row_indices = np.repeat(np.arange(n_rows), n_trees)
        leaves = self.descend(
            np.arange(row_indices.size) + (first_root - walk_offsets).take(row_indices),
            vectors.offsets.to_numpy().take(row_indices),
            vectors.values.to_numpy(zero_copy_only=False),
        )
        leaf_votes = self.votes.take(leaves)
        classes = np.arange(len(self.shares))
        votes = np.column_stack(
            [np.bincount(row_indices, leaf_votes == k, n_rows) for k in classes]
        )
        probs = np.column_stack(
            [np.bincount(row_indices, p.take(leaves), n_rows) for p in self.shares]
        )
        probs = probs / np.maximum(n_trees, 1)[:, None]

        first_leaf, n_classes = np.zeros((2, n_rows), dtype=int)
        first_leaf[has_model] = leaves[walk_offsets[has_model]]
        n_classes[has_model] = self.n_classes[first_root[has_model]]
        offsets = np.concatenate([[0], np.cumsum(n_classes)]).astype(np.int32)
        fields = {
            "winner": pa.array(votes.argmax(axis=1).astype(np.int32)),
            "n_votes": pa.array(votes.max(axis=1).astype(np.int32)),
            "shares": pa.ListArray.from_arrays(
                offsets, probs[classes < n_classes[:, None]]
            ),
            "leaf_id": self.node_ids.take(pa.array(first_leaf, mask=~has_model)),
        }
        return pa.StructArray.from_arrays(
            [*fields.values()], [*fields], mask=pa.array(~has_model)
        )


def _pack_trees(nodes: pa.Table) -> _PackedTrees:
    nodes = nodes.sort_by(
        [(name, "ascending") for name in ("depth", "_model", "tree_no")]
    )
    count_lists = nodes["counts"].combine_chunks()
    n_classes = count_lists.value_lengths().to_numpy()
    class_mask = np.arange(n_classes.max(initial=1)) < n_classes[:, None]
    counts = np.zeros(class_mask.shape)
    counts[class_mask] = count_lists.flatten().to_numpy()
    has_labels = counts.any(axis=1)
    weights = np.where(has_labels[:, None], counts, class_mask)
    return _PackedTrees(
        **vars(Splits.of(nodes)),
        root_models=nodes["_model"].to_numpy()[nodes["depth"].to_numpy() == 0],
        node_ids=nodes["node_id"].combine_chunks(),
        n_classes=n_classes,
        shares=np.ascontiguousarray((weights / weights.sum(axis=1, keepdims=True)).T),
        votes=np.where(has_labels, counts.argmax(axis=1), -1),
    )


def _traverse_partitioned_trees(df: DataFrame, trees: PartitionedTrees) -> DataFrame:
    indexed_df = checkpoint(with_expressions(df, _row="monotonically_increasing_id()"))
    leaves_df = with_expressions(trees.leaves(indexed_df), total=array_total("counts"))
    leaf_expr = (
        "struct(tree_no, node_id, "
        "if(total > 0, array_position(counts, array_max(counts)) - 1, -1) AS vote, "
        "transform(counts, n -> if(total > 0, n / total, 1 / size(counts))) AS shares)"
    )
    votes_df = with_expressions(
        aggregate(
            leaves_df, ["_row"], f"sort_array(collect_list({leaf_expr})) AS leaves"
        ),
        votes="transform(leaves[0].shares, (s, k) -> size(filter(leaves, l -> l.vote = k)))",
        shares="transform(leaves[0].shares, (s, k) -> "
        "aggregate(leaves, 0D, (so_far, l) -> so_far + l.shares[k]) / size(leaves))",
    )
    outcomes_df = votes_df.selectExpr(
        "_row",
        "struct(INT(array_position(votes, array_max(votes))) - 1 AS winner, "
        "array_max(votes) AS n_votes, shares, leaves[0].node_id AS leaf_id) AS _outcome",
    )
    return indexed_df.join(outcomes_df, "_row", "left").drop("_row")


class TreeWalker:
    """A reusable predictor for tree models with at most ``n_classes`` classes."""

    def __init__(self, nodes: DataFrame, n_classes: int):
        self._nodes = nodes.selectExpr(*_NODE_COLUMNS)
        spark = nodes.sparkSession
        max_nodes = BROADCAST_BYTES.get(spark) // (8 * (n_classes + len(_NODE_COLUMNS)))
        collected_nodes = self._nodes.limit(max_nodes + 1).toArrow()
        can_broadcast = collected_nodes.num_rows <= max_nodes
        # Spark releases the broadcast once this object and any plans using it are garbage collected.
        self._packed = (
            spark.sparkContext.broadcast(vars(_pack_trees(collected_nodes)))
            if can_broadcast
            else None
        )

    @cached_property
    def _pieces(self) -> PartitionedTrees:
        return PartitionedTrees(self._nodes)

    def with_outcomes(self, df: DataFrame) -> DataFrame:
        """Add ``_outcome``, using broadcast nodes if they fit and shuffling the rows otherwise."""
        if (broadcast_trees := self._packed) is None:
            require(
                not df.isStreaming,
                "trees of this size need a StreamTransformer on streams",
            )
            return _traverse_partitioned_trees(df, self._pieces)
        id_type = self._nodes.schema["node_id"].dataType.simpleString()

        @arrow_udf(f"winner INT, n_votes INT, shares ARRAY<DOUBLE>, leaf_id {id_type}")
        def walk_trees(models: pa.Array, vectors: pa.Array) -> pa.Array:
            return _PackedTrees(**broadcast_trees.value).outcomes(models, vectors)

        return df.withColumn("_outcome", walk_trees("_model", "_values"))
