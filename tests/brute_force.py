"""Brute-force NumPy reference implementations of the ML jobs. Label -1 means unlabelled."""

import math
from collections import Counter
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd


@dataclass
class Node:
    n_rows: int
    counts: dict[int, int]
    position: int | None = None
    threshold: float | None = None

    @property
    def majority(self) -> int:
        return min(
            self.counts, key=lambda label: (-self.counts[label], label), default=-1
        )


def impurity(labels: np.ndarray, criterion: str) -> float:
    known_labels = labels[labels >= 0].tolist()
    proportions = [
        count / len(known_labels) for count in Counter(known_labels).values()
    ]
    if criterion == "gini":
        return 1 - sum(p**2 for p in proportions) if proportions else 0.0
    return -sum(p * math.log2(p) for p in proportions)


def grow(
    x: np.ndarray,
    y: np.ndarray,
    *,
    max_depth: int | None = 10,
    criterion: str = "gini",
    min_samples_leaf: int = 1,
    min_samples_split: int = 2,
    positions=None,
) -> dict[str, Node]:
    """Fit a tree by splitting the rows at every candidate threshold. Return nodes keyed by path."""
    nodes, stack = {}, [("", x, y)]
    while stack:
        path, x, y = stack.pop()
        node = nodes[path] = Node(len(y), dict(Counter(y[y >= 0].tolist())))
        if len(path) == max_depth or len(node.counts) < 2 or len(y) < min_samples_split:
            continue
        parent_impurity, candidates = impurity(y, criterion), []
        for position in positions(path) if positions else range(x.shape[1]):
            column = x[:, position]
            for low, high in pairwise(np.unique(column[~np.isnan(column)]).tolist()):
                right = column >= high
                cost = sum(
                    len(side) * impurity(side, criterion)
                    for side in (y[~right], y[right])
                )
                midpoint = low / 2 + high / 2
                candidates.append(
                    (
                        position,
                        midpoint if midpoint < high else low,
                        parent_impurity - cost / len(y),
                    )
                )
        best_gain = max((gain for *_, gain in candidates), default=0)
        if best_gain < 1e-14:
            continue
        position, threshold, _ = min(c for c in candidates if c[2] >= best_gain - 1e-12)
        right = x[:, position] > threshold
        if min(right.sum(), (~right).sum()) >= min_samples_leaf:
            node.position, node.threshold = position, threshold
            stack += [
                (path + "L", x[~right], y[~right]),
                (path + "R", x[right], y[right]),
            ]
    return nodes


def find_leaves(
    nodes: dict[str, Node], x: np.ndarray, tolerance: float = 0.0
) -> list[Node]:
    leaves = []
    for row in x:
        path = ""
        while (node := nodes[path]).position is not None:
            path += "R" if row[node.position] > node.threshold + tolerance else "L"
        leaves.append(node)
    return leaves


def predict(nodes: dict[str, Node], x: np.ndarray) -> np.ndarray:
    return np.array([leaf.majority for leaf in find_leaves(nodes, x)])


def majority_vote(trees: list[dict[str, Node]], x: np.ndarray) -> np.ndarray:
    votes = np.array([predict(tree, x) for tree in trees])
    return np.array([np.bincount(column).argmax() for column in votes.T])


def n_leaves(nodes: dict[str, Node]) -> int:
    return sum(node.position is None for node in nodes.values())


def path_to_node_id(path: str) -> int:
    return int("1" + path.translate(str.maketrans("LR", "01")), 2)


def get_labels(df: pd.DataFrame, column: str) -> np.ndarray:
    return df[column].fillna(-1).to_numpy(int)


def impute_and_scale(
    raw: np.ndarray, imputed_chunks: list[np.ndarray], new_chunk: np.ndarray
):
    """Fit a mean imputer on ``raw``, and a scaler on ``imputed_chunks`` plus ``new_chunk``.

    Return the imputed new chunk and a function that imputes and standardises any rows.
    """
    fill_values = np.nansum(raw, axis=0) / np.maximum((~np.isnan(raw)).sum(axis=0), 1)
    imputed = np.where(np.isnan(new_chunk), fill_values, new_chunk)
    all_imputed = np.vstack([*imputed_chunks, imputed])
    mean = all_imputed.mean(axis=0)
    scale = np.sqrt(all_imputed.var(axis=0) + 1e-8)
    return imputed, lambda x: (np.where(np.isnan(x), fill_values, x) - mean) / scale


def fit_incremental_preprocessors(chunks: list[np.ndarray]) -> list:
    """Return the incrementally fitted preprocessor after each chunk."""
    imputed_chunks, preprocessors = [], []
    for count, chunk in enumerate(chunks, 1):
        imputed, transform = impute_and_scale(
            np.vstack(chunks[:count]), imputed_chunks, chunk
        )
        imputed_chunks.append(imputed)
        preprocessors.append(transform)
    return preprocessors
