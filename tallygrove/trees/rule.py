"""Split criteria and stopping rules shared by all tree training strategies.

A node's candidate thresholds are the midpoints of its adjacent distinct values. Missing values
and values up to the threshold go left. The gain of a candidate is the node's impurity minus the
row-weighted impurity of its children; unlabelled rows contribute only to the weights. The highest
gain is selected, with ties broken by lowest feature index and then by lowest threshold.

A categorical value is stored as a slot index and treated as one-hot encoded. Each of its
candidates sends the rows of a single slot right, and that slot is stored as the threshold.

Count arrays hold the total row weight followed by the weight of each class along the first axis.
"""

import hashlib
import math
from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np

from tallygrove.functions.impurity import CRITERIA
from tallygrove.validation import require, require_choice

# Gains within this tolerance of the best gain are treated as ties.
TIE_TOLERANCE = 1e-12

# Minimum gain required to split a node.
MIN_GAIN = 1e-15

_FEATURE_SUBSET_STRATEGIES = {
    "sqrt": math.isqrt,
    "log2": lambda width: width.bit_length() - 1,
}


def midpoint(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return the midpoint of two values, or ``low`` if it would round up to ``high``."""
    middle = low / 2 + high / 2
    return np.where(middle < high, middle, low)


@dataclass(frozen=True)
class GrowthRule:
    """Hyperparameters that control when a node is split and which features it may use.

    If the best split leaves a child with fewer than ``min_samples_leaf`` rows, the node stays a
    leaf and no other split is tried. ``max_features`` sets how many features are sampled per
    node: an integer, ``"sqrt"`` or ``"log2"``. ``slots`` has one entry per position in the feature
    vector: the slot range of a categorical feature, or None for a numeric one.
    """

    criterion: str = "gini"
    max_depth: int | None = 10
    min_samples_split: int = 2
    min_samples_leaf: int = 1
    max_features: int | str | None = None
    seed: int = 0
    slots: Sequence[range | None] = (None,)

    def __post_init__(self):
        require_choice("criterion", self.criterion, CRITERIA)
        require(
            self.max_depth is None or self.max_depth >= 0,
            "max_depth must not be negative",
        )
        require(self.min_samples_split >= 2, "min_samples_split must be at least 2")
        require(self.min_samples_leaf >= 1, "min_samples_leaf must be at least 1")
        if isinstance(self.max_features, int):
            require(self.max_features >= 1, "max_features must be at least 1")
        else:
            require_choice(
                "max_features", self.max_features, (None, *_FEATURE_SUBSET_STRATEGIES)
            )

    def impurity(self, counts: np.ndarray) -> np.ndarray:
        probs = counts[1:] / np.maximum(counts[1:].sum(axis=0), 1)
        if self.criterion == "gini":
            return (probs * (1 - probs)).sum(axis=0)
        return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=0)

    def gain(
        self, parent_impurity: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Compute split gains in a form that is exactly 0 when class proportions are unchanged."""
        decreases = (
            child[0] * (parent_impurity - self.impurity(child))
            for child in (left, right)
        )
        return sum(decreases) / (left[0] + right[0])

    def gain_bound(
        self, left: np.ndarray, in_bin: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return an upper bound on the gain over all assignments of ``in_bin`` rows to children.

        A child's impurity times its labelled row count is the total squared or log loss under its
        class probabilities. For rows already in a child, their own class proportions minimise
        that loss. For rows in the bin, use the most favourable probabilities either child could
        reach. An unlabelled row costs its child's impurity, which the bin's rows can reduce only
        to a known lower bound.
        """
        bin_counts = in_bin[1:]
        cost = 0
        min_impurities = []
        losses = []
        for child in (left, right):
            n_labelled = child[1:].sum(axis=0)
            impurity = self.impurity(child)
            max_labelled = np.maximum(n_labelled + bin_counts.sum(axis=0), 1)
            min_impurities.append(impurity * n_labelled / max_labelled)
            cost += impurity * n_labelled + min_impurities[-1] * (child[0] - n_labelled)
            max_prob = np.maximum(child[1:] + bin_counts, 1) / np.maximum(
                n_labelled + bin_counts, 1
            )
            min_prob_sq = (child[1:] / max_labelled) ** 2
            squared_loss = (1 - max_prob) ** 2 + min_prob_sq.sum(axis=0) - min_prob_sq
            losses.append(
                squared_loss if self.criterion == "gini" else -np.log2(max_prob)
            )
        cost += (bin_counts * np.minimum(*losses)).sum(axis=0)
        cost += (in_bin[0] - bin_counts.sum(axis=0)) * np.minimum(*min_impurities)
        total = left + in_bin + right
        # Add the tolerance to cover floating-point error in the bound itself.
        return self.impurity(total) - cost / total[0] + TIE_TOLERANCE

    def may_split(self, counts: np.ndarray, depth: int) -> np.ndarray:
        """Return a mask of the nodes that are impure and satisfy the depth and size limits."""
        is_impure = np.count_nonzero(counts[1:], axis=0) > 1
        below_max_depth = self.max_depth is None or depth < self.max_depth
        return is_impure & below_max_depth & (counts[0] >= self.min_samples_split)

    def accepts(
        self, best_gain: np.ndarray, smaller_child_size: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the best splits that meet the minimum gain and leaf size."""
        return (best_gain >= MIN_GAIN) & (smaller_child_size >= self.min_samples_leaf)

    def feature_count(self, width: int) -> int:
        """Return how many of the ``width`` features to sample per node."""
        if isinstance(self.max_features, str):
            return max(1, _FEATURE_SUBSET_STRATEGIES[self.max_features](width))
        count = self.max_features or width
        require(
            count <= width,
            f"max_features is {count}, but there are only {width} features",
        )
        return count

    def draw_features(self, width: int, tree_no: int, path: str) -> list[int]:
        """Sample a node's feature indices deterministically, regardless of where it is trained."""
        if self.max_features is None:
            return list(range(width))
        digest = hashlib.shake_128(f"{self.seed}:{tree_no}:{path}".encode()).digest(
            8 * width
        )
        count = self.feature_count(width)
        return sorted(
            np.frombuffer(digest, ">u8").argpartition(count - 1)[:count].tolist()
        )

    @cached_property
    def _first_features(self) -> list[int]:
        return [
            0,
            *accumulate(1 if slots is None else len(slots) for slots in self.slots),
        ]

    @property
    def n_features(self) -> int:
        return self._first_features[-1]

    def drawn(self, tree_no: int, path: str) -> list[tuple[int, int | None]]:
        """Return a node's sampled features as (position, slot) pairs; slot is None if numeric."""
        features = []
        for feature in self.draw_features(self.n_features, tree_no, path):
            position = bisect_right(self._first_features, feature) - 1
            slots = self.slots[position]
            features.append(
                (position, slots and slots[feature - self._first_features[position]])
            )
        return features

    def candidates(self, tree_no: int, path: str) -> dict[int, list[int] | None]:
        """Map each position a node may split on to its allowed slots, or None if unrestricted."""
        if self.max_features is None:
            return dict.fromkeys(range(len(self.slots)))
        allowed = {}
        for position, slot in self.drawn(tree_no, path):
            allowed[position] = (
                None if slot is None else [*allowed.get(position, ()), slot]
            )
        return allowed
