"""Transformations for matrices stored in an array column, one matrix row per DataFrame row."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, transform
from pyspark.sql.types import ArrayType, DataType

from tallygrove.functions.expressions import literal, over, present, quote, quote_all
from tallygrove.operators.frames import aggregate, with_expressions
from tallygrove.operators.joins import join_lookup
from tallygrove.validation import require, require_columns

# Values within half this width of a shared offset can be exponentiated and summed
# without overflow or underflow once the offset is subtracted.
_BAND_WIDTH = 512


def map_cells(
    df: DataFrame, columns: Sequence[str], function: Callable[[Column], Column]
) -> DataFrame:
    """Apply a function element-wise to numeric columns and arrays of any nesting depth."""
    require_columns(df, columns)

    def apply(value: Column, data_type: DataType) -> Column:
        if isinstance(data_type, ArrayType):
            return transform(value, lambda item: apply(item, data_type.elementType))
        return function(value)

    return df.withColumns(
        {name: apply(col(quote(name)), df.schema[name].dataType) for name in columns}
    )


def explode_cells(
    df: DataFrame, column: str, keep_columns: Sequence[str] = ()
) -> DataFrame:
    """Explode an array column into one row per element.

    Returns ``keep_columns``, the zero-based ``pos`` and ``cell``, with NaN replaced by NULL.
    """
    exploded_df = df.selectExpr(
        *quote_all(keep_columns), f"posexplode({quote(column)}) AS (pos, cell)"
    )
    return with_expressions(exploded_df, cell=present("cell"))


def group_logsumexp(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return ``n`` and ``logsumexp``, defined as ``ln(sum(exp(x)))``, for each group.

    The result is NULL if any value is missing. Values are summed in bands whose offset depends
    only on the row's own value, which avoids an extra pass to find the group's maximum.
    """
    value = present(column)
    banded_df = df.selectExpr(
        *quote_all(by),
        f"{value} AS _x",
        f"rint({value} / {_BAND_WIDTH}) * {_BAND_WIDTH} AS _level",
    )
    band_sums_df = aggregate(
        banded_df,
        [*by, "_level"],
        "count(1) AS n",
        "sum(if(_x = _level, 1D, exp(_x - _level))) AS _sum",
    )
    logsumexp = "max(_top) + ln(sum(_sum * if(_level = _top, 1D, exp(_level - _top))))"
    return aggregate(
        with_expressions(band_sums_df, _top=f"max(_level) {over(by)}"),
        by,
        "coalesce(sum(n), 0) AS n",
        f"if(count(_level) = count(1), {logsumexp}, NULL) AS logsumexp",
    )


def group_softmax(
    df: DataFrame, column: str, by: Sequence[str] = (), name: str = "softmax"
) -> DataFrame:
    """Add each value's softmax within its group as ``name`` and log-softmax as ``log_<name>``.

    Both are NULL for every row of a group that contains a missing value.
    """
    logsumexp_df = group_logsumexp(df, column, by).selectExpr(
        *quote_all(by), "logsumexp AS _total"
    )
    log_softmax = f"{present(column)} - _total"
    softmax_exprs = {name: f"exp({log_softmax})", f"log_{name}": log_softmax}
    return with_expressions(join_lookup(df, logsumexp_df, by), **softmax_exprs).drop(
        "_total"
    )


def clip_norm(
    df: DataFrame, column: str, max_norm: float, by: Sequence[str] = ()
) -> DataFrame:
    """Rescale each group's matrix to ``max_norm`` if its Euclidean norm exceeds that value.

    Adds ``norm``, computed over all elements of the group before clipping. If any element is
    missing, ``norm`` is NULL and the matrix is not rescaled.
    """
    require(max_norm > 0, f"the limit must be positive, got {max_norm}")
    cells = f"CAST({quote(column)} AS ARRAY<DOUBLE>)"
    sum_squares = (
        f"aggregate({cells}, 0D, (_sum, _x) -> _sum + coalesce(_x * _x, DOUBLE('nan')))"
    )
    norms_df = aggregate(df, by, f"nanvl(sqrt(sum({sum_squares})), NULL) AS norm")
    bound = literal(float(max_norm))
    clipped = (
        f"if(norm > {bound}, transform({cells}, _x -> _x / norm * {bound}), {cells})"
    )
    return with_expressions(join_lookup(df, norms_df, by), **{column: clipped})
