"""Activation functions and their derivatives.

Every function takes a numeric column or column name. NULL and NaN inputs return NULL unless
noted otherwise. Use ``operators.matrices.map_cells`` to apply one element-wise to array columns.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit, nanvl, when

from tallygrove.validation import require


def missing_as_null(column: Column | str) -> Column:
    """Cast the column to double and replace NaN with NULL."""
    column = col(column) if isinstance(column, str) else column
    return nanvl(column.cast("double"), lit(None))


def relu(column: Column | str) -> Column:
    """Return ``max(0, x)``."""
    x = missing_as_null(column)
    return when(x <= 0, 0.0).otherwise(x)


def leaky_relu(column: Column | str, slope: float = 0.01) -> Column:
    """Return x if it is non-negative, otherwise ``slope * x``."""
    require(slope >= 0, f"the leak slope must not be negative, got {slope}")
    x = missing_as_null(column)
    return when(x < 0, x * slope).otherwise(x)


def relu_derivative(column: Column | str) -> Column:
    """Return 1 if x is positive, otherwise 0. Missing values also return 0."""
    return when(missing_as_null(column) > 0, 1.0).otherwise(0.0)


def sigmoid(column: Column | str) -> Column:
    """Compute the logistic function, using only non-positive exponents to avoid overflow."""
    x = missing_as_null(column)
    exp_neg_abs = exp(-F.abs(x))
    return when(x >= 0, 1.0).otherwise(exp_neg_abs) / (1 + exp_neg_abs)


def sigmoid_derivative(column: Column | str) -> Column:
    """Compute ``sigmoid * (1 - sigmoid)`` in a form that is numerically stable in both tails."""
    exp_neg_abs = exp(-F.abs(missing_as_null(column)))
    denominator = 1 + exp_neg_abs
    return exp_neg_abs / (denominator * denominator)


def tanh(column: Column | str) -> Column:
    """Compute the hyperbolic tangent."""
    return F.tanh(missing_as_null(column))


def tanh_derivative(column: Column | str) -> Column:
    """Compute ``1 - tanh ** 2``."""
    value = tanh(column)
    return 1 - value * value
