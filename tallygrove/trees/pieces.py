"""Traverse trees that are too large to broadcast by cogrouping rows with subtrees.

Tree levels are divided into depth bands, each as deep as possible while every subtree in it still
fits in one task. These subtrees are hash-partitioned into packs. Each pass cogroups a pack with the
walks (row-tree pairs) currently at its roots and advances them through the entire band.

Trees that fit in a task need one pass, regardless of their number or depth. A balanced tree with a
billion nodes needs two or three. To handle skew, a pack that receives many rows, such as one with
a root, is replicated across as many tasks as needed. See ``trees.prediction`` for the row and node
schemas.
"""

import math
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col

from tallygrove.functions.draws import hash_bucket
from tallygrove.operators.frames import aggregate, union_all, with_expressions
from tallygrove.operators.joins import (
    MeasuredTable,
    join_lookup,
    checkpoint_and_measure,
)
from tallygrove.settings import LARGE_GROUP_ROWS, SUBTREE_CELLS
from tallygrove.sources.snapshots import StoredTable
from tallygrove.trees.descent import (
    CHILD_ID_COLUMNS,
    NODE_KEY,
    TREE_KEY,
    Splits,
    node_keys,
)
from tallygrove.workspace import checkpoint

# Ratio of walks to nodes per task, chosen so that replicating a pack adds little shuffle overhead.
_WALKS_PER_NODE = 4


def depth_bands(widths: Sequence[int], max_nodes: int) -> list[range]:
    """Return depth ranges with at most ``max_nodes`` per subtree, given each level's max width."""
    starts, level_width, subtree_size = [0], 1, 1
    for depth, width in enumerate(widths[1:], 1):
        level_width = min(2 * level_width, width)
        subtree_size += level_width
        if subtree_size > max_nodes:
            starts.append(depth)
            level_width = subtree_size = 1
    return [range(*bounds) for bounds in pairwise([*starts, len(widths)])]


def _subtree_roots(nodes: DataFrame, depths: range) -> DataFrame:
    """Map each node in a band to its subtree root, ``_top``, using pointer-doubling self-joins."""
    roots = nodes.filter(f"depth = {depths.start}").selectExpr(
        *NODE_KEY, "node_id AS _top"
    )
    splits = nodes.filter(f"position IS NOT NULL AND depth < {depths.stop - 1}")
    parents = splits.withColumnRenamed("node_id", "_top")
    children_expr = f"explode(array({', '.join(CHILD_ID_COLUMNS)})) AS node_id"
    ancestors = roots.unionByName(parents.selectExpr(*TREE_KEY, children_expr, "_top"))
    for _ in range(max(len(depths) - 2, 0).bit_length()):
        next_hop = ancestors.selectExpr(
            *TREE_KEY, "node_id AS _top", "_top AS _further"
        )
        joined_df = ancestors.join(next_hop, [*TREE_KEY, "_top"]).selectExpr(
            *NODE_KEY, "_further AS _top"
        )
        ancestors = checkpoint(joined_df.distinct())
    return ancestors


def _pack_id_expr(depths: range, n_packs: int, root_col: str = "node_id") -> str:
    return hash_bucket(
        ", ".join([*TREE_KEY, root_col] if depths.start else TREE_KEY), n_packs
    )


def _packed(nodes: DataFrame, depths: range, n_packs: int) -> DataFrame:
    """Materialize a band's nodes, each tagged with its subtree's ``_pack`` ID."""
    band_nodes = nodes.filter(col("depth").between(depths.start, depths.stop - 1))
    if depths.start == 0 or n_packs == 1:
        return StoredTable.write(
            with_expressions(band_nodes, _pack=_pack_id_expr(depths, n_packs))
        ).rows
    pack_expr = f"{_pack_id_expr(depths, n_packs, '_top')} AS _pack"
    pack_ids = (
        _subtree_roots(band_nodes, depths).selectExpr(*NODE_KEY, pack_expr).distinct()
    )
    return StoredTable.write(band_nodes.join(pack_ids, NODE_KEY)).rows


def _traverse_pack(walks: pa.Table, nodes: pa.Table) -> pa.Table:
    """Traverse a pack, returning ``counts`` at leaves and ``_values`` for walks exiting the band."""
    splits = nodes.filter(nodes["position"].is_valid())
    child_keys = (
        splits.select([*TREE_KEY, column]).rename_columns(NODE_KEY)
        for column in CHILD_ID_COLUMNS
    )
    children = pa.concat_tables(child_keys, promote_options="default")
    external_children = children.filter(
        node_keys(nodes).get_indexer(node_keys(children)) < 0
    )
    exit_nodes = external_children.group_by(NODE_KEY, use_threads=False).aggregate([])
    nodes = pa.concat_tables([nodes, exit_nodes], promote_options="default")
    vectors = walks["_values"].combine_chunks()
    node_indices = Splits.of(nodes).descend(
        node_keys(nodes).get_indexer(node_keys(walks)),
        vectors.offsets.to_numpy(),
        vectors.values.to_numpy(zero_copy_only=False),
    )
    end_nodes = nodes.select([*NODE_KEY, "counts"]).take(node_indices)
    is_leaf = end_nodes["counts"].is_valid().to_numpy()
    pending_vectors = vectors.take(pa.array(np.arange(len(walks)), mask=is_leaf))
    return end_nodes.append_column("_row", walks["_row"]).append_column(
        "_values", pending_vectors
    )


class PartitionedTrees:
    """Tree nodes partitioned into packs once and reused to score multiple DataFrames."""

    def __init__(self, nodes: DataFrame):
        self._most_nodes = LARGE_GROUP_ROWS.get(nodes.sparkSession)
        widths_df = aggregate(nodes, [*TREE_KEY, "depth"], "count(1) AS n")
        depth_stats = aggregate(
            widths_df, ["depth"], "max(n) AS widest", "sum(n) AS nodes"
        ).collect()
        stats_by_depth = {row.depth: row for row in depth_stats}
        levels = []
        # Stop at the first empty level, since deeper nodes are unreachable.
        while len(levels) in stats_by_depth:
            levels.append(stats_by_depth[len(levels)])
        self._bands = []
        for depths in depth_bands([level.widest for level in levels], self._most_nodes):
            n_nodes = sum(levels[depth].nodes for depth in depths)
            n_packs = max(1, math.ceil(n_nodes / self._most_nodes))
            self._bands.append(
                (_packed(nodes, depths, n_packs), _pack_id_expr(depths, n_packs))
            )
        roots_expr = "collect_list(struct(tree_no, node_id)) AS roots"
        self._roots = checkpoint_and_measure(
            aggregate(self._bands[0][0].filter("depth = 0"), ["_model"], roots_expr)
        )

    def leaves(self, df: DataFrame) -> DataFrame:
        """Return the leaf ``node_id`` and ``counts`` for each ``_row`` and tree in its model."""
        walk_exprs = ["_row", "_model", "CAST(_values AS ARRAY<DOUBLE>) AS _values"]
        with_roots_df = join_lookup(df.selectExpr(*walk_exprs), self._roots, ["_model"])
        walks = with_roots_df.selectExpr(*walk_exprs, "inline(roots)")
        leaf_dfs = []
        for nodes, pack_expr in self._bands:
            walks = with_expressions(walks, _pack=pack_expr)
            replica_counts = self._copies(walks)
            if leaf_dfs and not replica_counts.facts["rows"]:
                break
            traversed_df = checkpoint(self._pass(walks, nodes, replica_counts))
            leaf_dfs.append(traversed_df.filter("counts IS NOT NULL").drop("_values"))
            walks = traversed_df.filter("counts IS NULL").drop("counts")
        return union_all(leaf_dfs)

    def _copies(self, walks: DataFrame) -> MeasuredTable:
        """Compute the number of tasks needed to process each pack's walks."""
        tasks_by_rows = f"count(1) / {_WALKS_PER_NODE * self._most_nodes}"
        tasks_by_values = (
            f"sum(size(_values)) / {SUBTREE_CELLS.get(walks.sparkSession)}"
        )
        replicas_expr = (
            f"INT(ceil(greatest({tasks_by_rows}, {tasks_by_values}))) AS _copies"
        )
        return checkpoint_and_measure(aggregate(walks, ["_pack"], replicas_expr))

    @staticmethod
    def _pass(
        walks: DataFrame, nodes: DataFrame, replica_counts: MeasuredTable
    ) -> DataFrame:
        def group_by_salted_key(df: DataFrame, salt_expr: str) -> GroupedData:
            salted_df = with_expressions(
                join_lookup(df, replica_counts, ["_pack"]), _copy=salt_expr
            )
            # Both sides derive from the same nodes, so re-alias columns to avoid ambiguity.
            aliased_cols = (col(name).alias(name) for name in [*df.columns, "_copy"])
            return salted_df.select(*aliased_cols).groupBy("_pack", "_copy")

        node_ddl = ", ".join(map(" ".join, nodes.select(*NODE_KEY, "counts").dtypes))
        schema = f"{node_ddl}, _row BIGINT, _values ARRAY<DOUBLE>"
        grouped_walks = group_by_salted_key(walks, hash_bucket("_row", "_copies"))
        grouped_nodes = group_by_salted_key(nodes, "explode(sequence(0, _copies - 1))")
        return grouped_walks.cogroup(grouped_nodes).applyInArrow(_traverse_pack, schema)
