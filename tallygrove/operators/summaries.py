"""Descriptive statistics per column, per row, or over all elements of an array column."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tallygrove.functions.expressions import finite_or_null, present, quote, quote_all
from tallygrove.operators.frames import with_expressions
from tallygrove.operators.joins import null_safe_join
from tallygrove.operators.moments import moment_statistics, moments
from tallygrove.operators.quantiles import QUARTILES, array_quantiles, exact_quantiles


def describe(
    df: DataFrame,
    column: str,
    by: Sequence[str] = (),
    *,
    ddof: int = 1,
    quantiles: Mapping[str, float] | None = None,
    skip_missing: bool = True,
) -> DataFrame:
    """Compute the ``moments`` statistics, exact quartiles, ``iqr`` and any additional quantiles.

    Infinite values are treated as missing.
    """
    values_df = df.selectExpr(
        *quote_all(by), f"{finite_or_null(present(column))} AS _cell"
    )
    moments_df = moments(values_df, "_cell", by, ddof=ddof, skip_missing=skip_missing)
    levels = {**QUARTILES, **(quantiles or {})}
    quantiles_df = exact_quantiles(
        values_df, "_cell", levels, by, skip_missing=skip_missing
    )
    return null_safe_join(
        moments_df,
        quantiles_df.selectExpr(*quote_all([*by, *levels]), "q75 - q25 AS iqr"),
        by,
    )


def describe_cells(
    df: DataFrame,
    column: str,
    by: Sequence[str] = (),
    *,
    ddof: int = 0,
    quantiles: Mapping[str, float] | None = None,
    skip_missing: bool = True,
) -> DataFrame:
    """Explode an array column and run ``describe`` over all of its elements.

    A NULL or empty array counts as one missing value, which keeps its group in the result.
    """
    exploded_df = df.selectExpr(
        *quote_all(by), f"explode_outer({quote(column)}) AS _cell"
    )
    return describe(
        exploded_df,
        "_cell",
        by,
        ddof=ddof,
        quantiles=quantiles,
        skip_missing=skip_missing,
    )


def describe_rows(
    df: DataFrame,
    column: str,
    keep_columns: Sequence[str] = (),
    *,
    ddof: int = 0,
    quantiles: Mapping[str, float] | None = None,
    skip_missing: bool = True,
) -> DataFrame:
    """Compute the ``describe`` statistics for each row's array, without a shuffle.

    To summarise across several numeric columns, combine them into an array first.
    """
    array_expr = f"coalesce(CAST({quote(column)} AS ARRAY<DOUBLE>), array())"
    sorted_arrays_df = df.selectExpr(
        *quote_all(keep_columns),
        f"size({array_expr}) AS _width",
        f"sort_array(filter({array_expr}, _x -> {finite_or_null('_x')} IS NOT NULL)) AS _sorted",
    )
    stats_df = with_expressions(
        sorted_arrays_df,
        n="BIGINT(size(_sorted))",
        n_missing="BIGINT(_width - size(_sorted))",
        _min="get(_sorted, 0)",
        _max="get(_sorted, size(_sorted) - 1)",
        _mean="try_divide(aggregate(_sorted, 0D, (_sum, _x) -> _sum + _x), size(_sorted))",
        _ranked=(
            "_sorted" if skip_missing else "if(size(_sorted) = _width, _sorted, NULL)"
        ),
    )

    def central_moment(order: int) -> str:
        power = " * ".join(["(_x - _mean)"] * order)
        return f"try_divide(aggregate(_sorted, 0D, (_sum, _x) -> _sum + {power}), n)"

    moments_df = with_expressions(
        with_expressions(stats_df, _variance=central_moment(2)),
        _skewness=f"try_divide({central_moment(3)}, _variance * sqrt(_variance))",
        _excess_kurtosis=f"try_divide({central_moment(4)}, _variance * _variance) - 3",
    )
    summary_df = moments_df.selectExpr(
        *quote_all(keep_columns),
        *moment_statistics(ddof, skip_missing),
        *array_quantiles("_ranked", {**QUARTILES, **(quantiles or {})}),
    )
    return with_expressions(summary_df, iqr="q75 - q25")
