"""Mean, variance, skewness and kurtosis, plus mergeable moment states."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallygrove.functions.expressions import (
    PRECEDING_FRAME,
    CUMULATIVE_FRAME,
    literal,
    over,
    present,
    quote,
    quote_all,
)
from tallygrove.operators.frames import aggregate, with_expressions
from tallygrove.operators.joins import join_lookup
from tallygrove.validation import require

# Added to a variance before dividing by its square root, to avoid division by zero.
VARIANCE_FLOOR = 1e-8


def moment_statistics(ddof: int = 0, skip_missing: bool = True) -> list[str]:
    """Build the output expressions of ``moments`` from counts and population moments."""
    require(ddof >= 0, f"ddof must not be negative, got {ddof}")
    # Compare min and max to detect constant groups, whose variance is only rounding error.
    is_nonconstant = "_min != _max"
    m2 = f"if({is_nonconstant}, _variance * n, if(n > 0, 0D, NULL))"
    variance = f"if(n > {ddof}, {m2} / (n - {ddof}), NULL)"
    sample_variance = f"if(n > 1, {m2} / (n - 1), NULL)"
    skewness = f"if({is_nonconstant}, _skewness, NULL)"
    excess_kurtosis = f"if({is_nonconstant}, _excess_kurtosis, NULL)"
    statistics = {
        "min_value": "_min",
        "max_value": "_max",
        "mean": f"if({is_nonconstant}, _mean, _min)",
        "m2": m2,
        "variance": variance,
        "std": f"sqrt({variance})",
        "sample_variance": sample_variance,
        "sample_std": f"sqrt({sample_variance})",
        "skewness": skewness,
        "adjusted_skewness": f"if(n > 2, {skewness} * sqrt(n * (n - 1D)) / (n - 2), NULL)",
        "kurtosis": f"{excess_kurtosis} + 3",
        "excess_kurtosis": excess_kurtosis,
    }
    is_defined = "true" if skip_missing else "n_missing = 0"
    stat_exprs = (
        f"if({is_defined}, {expr}, NULL) AS {name}" for name, expr in statistics.items()
    )
    return ["n", "n_missing", *stat_exprs]


def moments(
    df: DataFrame,
    column: str,
    by: Sequence[str] = (),
    *,
    ddof: int = 0,
    skip_missing: bool = True,
) -> DataFrame:
    """Compute a column's moments per group in a single aggregation. Supports streaming input.

    Returns ``n`` and ``n_missing``; ``min_value``, ``max_value`` and ``mean``; ``m2``, the sum
    of squared deviations; ``variance`` and ``std`` with divisor ``n - ddof``; their
    ``sample_`` variants; ``skewness``, ``adjusted_skewness``, ``kurtosis`` and
    ``excess_kurtosis``. Spark computes only the selected columns. If ``skip_missing`` is
    false, any missing value makes every statistic of its group NULL.
    """
    value = present(column)
    aggregated_df = aggregate(
        df,
        by,
        f"count({value}) AS n",
        f"count(1) - count({value}) AS n_missing",
        f"min({value}) AS _min",
        f"max({value}) AS _max",
        f"avg({value}) AS _mean",
        f"var_pop({value}) AS _variance",
        f"skewness({value}) AS _skewness",
        f"kurtosis({value}) AS _excess_kurtosis",
    )
    return aggregated_df.selectExpr(
        *quote_all(by), *moment_statistics(ddof, skip_missing)
    )


def merge_moments(states_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge partial states ``(n, mean, m2)`` of disjoint observations into one state per group.

    Empty and incomplete states are ignored. Valid states are counted in ``n_states``; if the
    input already has that column from an earlier merge, it is summed. Deviations are taken from
    an initial estimate of the pooled mean to avoid catastrophic cancellation when the mean is
    large relative to the spread.
    """
    is_valid = (
        f"n > 0 AND {present('mean')} IS NOT NULL AND {present('m2')} IS NOT NULL"
    )
    state_count = "n_states" if "n_states" in states_df.columns else "1L"
    cleaned_df = states_df.selectExpr(
        *quote_all(by),
        f"if({is_valid}, {state_count}, 0L) AS _states",
        f"if({is_valid}, n, 0L) AS _n",
        f"if({is_valid}, mean, NULL) AS _mean",
        f"if({is_valid}, m2, NULL) AS _m2",
    )
    initial_mean = (
        "if(min(_mean) = max(_mean), min(_mean), try_divide(sum(_n * _mean), sum(_n)))"
    )
    with_centre_df = join_lookup(
        cleaned_df, aggregate(cleaned_df, by, f"{initial_mean} AS _centre"), by
    )
    offset = "(_mean - _centre)"
    correction = f"try_divide(sum(_n * {offset}), sum(_n))"
    between_m2 = (
        f"sum(_n * {offset} * {offset}) - sum(_n) * {correction} * {correction}"
    )
    return aggregate(
        with_centre_df,
        by,
        "coalesce(sum(_states), 0) AS n_states",
        "coalesce(sum(_n), 0) AS n",
        f"max(_centre) + {correction} AS mean",
        f"sum(_m2) + greatest({between_m2}, 0D) AS m2",
    )


def with_variance_and_std(states_df: DataFrame) -> DataFrame:
    """Add ``variance``, ``std`` and ``sample_variance`` to states ``(n, mean, m2)``."""
    return with_expressions(
        states_df,
        variance="try_divide(m2, n)",
        std="sqrt(try_divide(m2, n))",
        sample_variance="if(n > 1, m2 / (n - 1), NULL)",
    )


def running_moments(
    df: DataFrame, column: str, step: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute per-step and cumulative moments for each group, e.g. over daily batches.

    Returns ``n`` and ``mean`` of the step; ``running_n``, ``running_mean`` and the population
    ``running_variance``; and ``drift``, the z-score of the step's mean against all earlier
    steps. The window functions run over one aggregated row per step.
    """
    cumulative, preceding = (
        over(by, [quote(step)], frame) for frame in (CUMULATIVE_FRAME, PRECEDING_FRAME)
    )
    steps_df = moments(df, column, [*by, step]).selectExpr(
        *quote_all([*by, step]),
        "n",
        "mean",
        "m2",
        f"first(mean, true) {cumulative} AS _origin",
    )
    offset = "(mean - _origin)"
    running_df = with_expressions(
        steps_df,
        running_n=f"sum(n) {cumulative}",
        _running_offset=f"try_divide(sum(n * {offset}) {cumulative}, sum(n) {cumulative})",
        _shift=f"{offset} - try_divide(sum(n * {offset}) {preceding}, sum(n) {preceding})",
    )
    m2_increment = "m2 + coalesce(try_divide(_shift * _shift * n * (running_n - n), running_n), 0D)"
    preceding_variance = f"try_divide(sum({m2_increment}) {preceding}, running_n - n)"
    return running_df.selectExpr(
        *quote_all([*by, step]),
        "n",
        "mean",
        "running_n",
        "_origin + _running_offset AS running_mean",
        f"try_divide(sum({m2_increment}) {cumulative}, running_n) AS running_variance",
        f"_shift / sqrt({preceding_variance} + {literal(VARIANCE_FLOOR)}) AS drift",
    )
