"""Helpers for building Spark SQL expressions from caller-supplied column names."""

import json
import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit

CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"

# Number of significand bits in a double.
DOUBLE_PRECISION_BITS = 53


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_all(names: Iterable[str]) -> list[str]:
    """Quote each column name as a SQL identifier."""
    if isinstance(names, str):
        raise TypeError(f"expected a list of column names, got the text {names!r}")
    return [quote(name) for name in names]


def literal(value: bool | int | float | str | None) -> str:
    """Convert a Python value to a SQL literal losslessly."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return f"CAST(X'{value.encode().hex()}' AS STRING)"
    if isinstance(value, bool):
        return str(value)
    if isinstance(value, float):
        return f"({float(value)!r}D)" if math.isfinite(value) else f"DOUBLE('{value}')"
    return f"({int(value)}L)"


def constant(value: list | dict, data_type: str) -> Column:
    """Convert a nested Python value of any size to a single constant expression."""
    return from_json(lit(json.dumps(value)), data_type)


def present(name: str) -> str:
    """Cast a column to double and replace NaN with NULL, the canonical missing value."""
    return f"nanvl(CAST({quote(name)} AS DOUBLE), NULL)"


def finite_or_null(expression: str) -> str:
    """Replace NaN and infinite doubles with NULL."""
    return f"if(abs({expression}) < DOUBLE('inf'), {expression}, NULL)"


def round_to_bits(value: str, bits: int | str) -> str:
    """Round a double to ``bits`` significant bits using Veltkamp splitting.

    This gives order-preserving bins without knowing the value range. Values that would overflow
    are left unchanged.
    """
    scaled = f"{value} * (shiftleft(1L, {DOUBLE_PRECISION_BITS} - {bits}) + 1)"
    skip_rounding = (
        f"{bits} = {DOUBLE_PRECISION_BITS} OR abs({value}) > {literal(2.0**970)}"
    )
    return f"if({skip_rounding}, {value}, {scaled} - ({scaled} - {value}))"


def over(
    partition_by: Sequence[str], order_by: Sequence[str] = (), frame: str = ""
) -> str:
    """Build an OVER clause from partition column names, sort expressions and a window frame."""
    partition_clause = (
        f"PARTITION BY {', '.join(quote_all(partition_by))}" if partition_by else ""
    )
    order_clause = f"ORDER BY {', '.join(order_by)}" if order_by else ""
    return f"OVER ({partition_clause} {order_clause} {frame})"


def search_strides(n_steps: int) -> list[int]:
    """Return the descending power-of-two strides for a binary search over ``n_steps`` steps."""
    return [1 << bit for bit in reversed(range(n_steps.bit_length()))]


def interpolate(lower: str, upper: str, rank: str) -> str:
    """Linearly interpolate at a fractional rank between the values at adjacent integer ranks."""
    fraction = f"({rank} - floor({rank}))"
    return (
        f"CASE WHEN {lower} = {upper} THEN {lower} "
        f"WHEN {fraction} < 0.5D THEN {lower} + ({upper} - {lower}) * {fraction} "
        f"ELSE {upper} - ({upper} - {lower}) * (1 - {fraction}) END"
    )


def one_hot_array(index: str, width: int) -> str:
    """One-hot encode a zero-based index. A NULL index produces all zeros."""
    return (
        f"coalesce(concat(array_repeat(0D, INT({index})), array(1D), "
        f"array_repeat(0D, INT({width} - 1 - {index}))), array_repeat(0D, {width}))"
    )
