"""Vectorized tree traversal within a task, with nodes stored as flat arrays."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

TREE_KEY = ["_model", "tree_no"]
NODE_KEY = [*TREE_KEY, "node_id"]
CHILD_ID_COLUMNS = ("left_id", "right_id")


def node_keys(table: pa.Table, id_column: str = "node_id") -> pd.MultiIndex:
    """Return the (model, tree, node) key of each row."""
    return pd.MultiIndex.from_frame(table.select([*TREE_KEY, id_column]).to_pandas())


@dataclass(frozen=True)
class Splits:
    """The split condition and child indices of each node. Leaves have feature position -1."""

    positions: np.ndarray
    thresholds: np.ndarray
    ceilings: np.ndarray
    children: np.ndarray

    @classmethod
    def of(cls, nodes: pa.Table) -> "Splits":
        positions = nodes["position"].fill_null(-1).to_numpy()
        splits = nodes.filter(positions >= 0)
        index = node_keys(nodes)
        children = np.zeros((len(nodes), 2), dtype=np.intp)
        for side, column in enumerate(CHILD_ID_COLUMNS):
            children[positions >= 0, side] = index.get_indexer(
                node_keys(splits, column)
            )
        bounds = (
            nodes[name].fill_null(0).to_numpy() for name in ("threshold", "ceiling")
        )
        return cls(positions, *bounds, children.ravel())

    def descend(
        self, nodes: np.ndarray, offsets: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        """Advance ``nodes`` to leaves in place. Each row's features start at ``values[offset]``."""
        active = np.flatnonzero(self.positions.take(nodes) >= 0)
        current = nodes.take(active)
        while active.size:
            value = values.take(offsets.take(active) + self.positions.take(current))
            goes_right = (value > self.thresholds.take(current)) & (
                value <= self.ceilings.take(current)
            )
            nodes[active] = current = self.children.take(2 * current + goes_right)
            is_internal = self.positions.take(current) >= 0
            active = active[is_internal]
            current = current[is_internal]
        return nodes
