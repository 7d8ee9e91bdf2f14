"""Hash-based random sampling that is deterministic regardless of partitioning and task retries."""

import math
from collections.abc import Sequence
from itertools import accumulate

import numpy as np

from tallygrove.functions.expressions import literal

_HASH_RANGE = 2**64

# The probability of a larger Poisson sample is negligible relative to 1 in double precision.
_MAX_POISSON_WEIGHT = 16

# Poisson(1) CDF scaled to the hash range. A row's weight is the number of thresholds <= its hash.
_POISSON_THRESHOLDS = [
    int(cdf * _HASH_RANGE) - _HASH_RANGE // 2
    for cdf in accumulate(
        math.exp(-1) / math.factorial(k) for k in range(_MAX_POISSON_WEIGHT)
    )
]


def row_hash(seed: int, keys: Sequence[str]) -> str:
    """Hash the seed and key expressions to a uniformly distributed bigint."""
    return f"xxhash64({literal(seed)}, {', '.join(keys)})"


def hash_bucket(keys: str, n_buckets: int | str) -> str:
    """Hash rows evenly into zero-based buckets.

    The result is made non-nullable; otherwise a join on it would recompute it in a null filter.
    """
    return f"coalesce(pmod(hash({keys}), {n_buckets}), 0)"


def poisson_weight(hash_expr: str) -> str:
    """Compute a row's bootstrap sample count from its ``row_hash``.

    When sampling n of n rows with replacement, each row's count converges to a Poisson
    distribution with mean 1 (Oza and Russell, 2001), which can be sampled independently per row.
    """
    cases = " ".join(
        f"WHEN {hash_expr} < {literal(threshold)} THEN {weight}"
        for weight, threshold in enumerate(_POISSON_THRESHOLDS)
    )
    return f"CASE {cases} ELSE {_MAX_POISSON_WEIGHT} END"


def poisson_weights(hashes: np.ndarray) -> np.ndarray:
    """Compute ``poisson_weight`` for a NumPy array of hashes within a task."""
    weights = np.zeros(hashes.shape, np.uint8)
    for threshold in _POISSON_THRESHOLDS:
        weights += hashes >= threshold
    return weights
