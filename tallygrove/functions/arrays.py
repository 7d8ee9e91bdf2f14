"""Log-space reductions over an array column.

The maximum is subtracted before exponentiating to avoid overflow and underflow. If any element
is missing, the entire result for that row is missing.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    exp,
    lit,
    log,
    nanvl,
    transform,
)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, even if ``func`` references it for every element."""
    return transform(array(value), func)[0]


def logsumexp(column: Column | str) -> Column:
    """Compute ``log(sum(exp(x)))`` over the array. Return NULL for an empty array."""

    def shifted_logsumexp(x_max: Column) -> Column:
        return x_max + log(
            aggregate(column, lit(0.0), lambda acc, x: acc + exp(x - x_max))
        )

    return nanvl(
        _evaluate_once(array_max(column).cast("double"), shifted_logsumexp), lit(None)
    )


def log_softmax(column: Column | str) -> Column:
    """Subtract the array's ``logsumexp`` from each element."""
    return _evaluate_once(
        logsumexp(column), lambda lse: transform(column, lambda x: x - lse)
    )


def softmax(column: Column | str) -> Column:
    """Convert the array to probabilities that sum to 1."""
    return _evaluate_once(
        logsumexp(column), lambda lse: transform(column, lambda x: exp(x - lse))
    )
