"""Order-preserving string encodings for sort keys.

Nearby values share a long key prefix, so prefixes define nested ranges at any granularity
without prior knowledge of the data distribution.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tallygrove.functions.expressions import quote, quote_all

# Sentinel for NULL and NaN. Sorts before all hexadecimal digits.
NULL_SORT_KEY = "'--'"


def _to_sortable_hex(int_expr: str) -> str:
    return f"lpad(hex(BIGINT({int_expr}) ^ shiftleft(1L, 63)), 16, '0')"


def _double_bits_exprs(column: str) -> list[str]:
    """Build expressions for ``<column>_bits``, the IEEE 754 bit pattern of a double's magnitude.

    The exponent is rounded to the nearest integer to tolerate last-digit error in the logarithm.
    Below that power of two, the spacing between doubles is halved, unless they are subnormal.
    """
    exponent = f"{column}_power"
    ratio = f"{column}_ratio"
    scale = f"if({ratio} < 1 AND {exponent} > -1022, {2**53}D, {2**52}D)"
    return [
        f"least(greatest(rint(log2(abs({column}))), -1022D), 1023D) AS {exponent}",
        f"least(abs({column}) / pow(2, {exponent}), 2D) AS {ratio}",
        f"shiftleft(BIGINT({exponent}) + 1023, 52) + BIGINT(({ratio} - 1) * {scale}) AS {column}_bits",
    ]


def _encode_sort_value(
    expr: str, data_type: DataType, prefix: str
) -> tuple[list[str], str]:
    """Return SQL for helper columns named with ``prefix`` and for the hex encoding of ``expr``."""
    match data_type:
        case IntegralType() | BooleanType():
            return [], _to_sortable_hex(expr)
        case DateType():
            return [], _to_sortable_hex(f"unix_date({expr})")
        case TimestampType():
            return [], _to_sortable_hex(f"unix_micros({expr})")
        case TimestampNTZType():
            return [], _to_sortable_hex(
                f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970', {expr})"
            )
        case StringType():
            return [], f"hex(replace({expr}, char(0), char(0) || char(1))) || '0000'"
        case FractionalType():
            helpers = [
                f"nanvl(DOUBLE({expr}), NULL) AS {prefix}",
                *_double_bits_exprs(prefix),
            ]
            return helpers, _to_sortable_hex(f"BIGINT(sign({prefix})) * {prefix}_bits")
    raise TypeError(f"cannot order by {expr}, which is a {data_type.simpleString()}")


def with_sort_key(df: DataFrame, key_column: str, exprs: Sequence[str]) -> DataFrame:
    """Add a string key that sorts the same as ordering by the SQL ``exprs``, with NULLs first.

    Supports numeric, boolean, string, date and timestamp types; decimals are cast to double.
    Every key has an even length, and no key is a prefix of another.
    """
    types = (field.dataType for field in df.selectExpr(*exprs).schema)
    encodings = [
        _encode_sort_value(*pair, f"_x{i}") for i, pair in enumerate(zip(exprs, types))
    ]
    key_expr = " || ".join(
        f"coalesce({hex_expr}, {NULL_SORT_KEY})" for _, hex_expr in encodings
    )
    prepared_df = df.selectExpr(
        "*", *(expr for helpers, _ in encodings for expr in helpers)
    )
    return prepared_df.selectExpr(
        *quote_all(df.columns), f"{key_expr} AS {quote(key_column)}"
    )
