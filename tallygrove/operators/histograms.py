"""Histograms with equal-width bins or explicit bin edges."""

from collections.abc import Callable, Sequence
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame

from tallygrove.functions.expressions import literal, present, quote, quote_all
from tallygrove.operators.frames import aggregate, count_steps_reached, with_expressions
from tallygrove.operators.joins import join_lookup
from tallygrove.validation import require


def validate_bins(bins: int | Sequence[float]) -> None:
    """Raise ``ValueError`` unless ``bins`` is a positive count or strictly increasing edges."""
    if isinstance(bins, int):
        require(bins >= 1, f"a histogram needs at least one bin, got {bins}")
    else:
        require(len(bins) >= 2, "a histogram needs at least two edges")
        require(all(a < b for a, b in pairwise(bins)), "the edges must rise")


def _widen_range(low: str, high: str) -> dict[str, str]:
    margin = f"if({low} = {high}, 0.5D, 0D)"
    return {"_low": f"{low} - {margin}", "_high": f"{high} + {margin}"}


def _bin_edge(
    bins: int | Sequence[float], number: str, low: str = "_low", high: str = "_high"
) -> str:
    if isinstance(bins, int):
        return f"if({number} = {bins}, {high}, {low} + {number} * (({high} - {low}) / {bins}))"
    return f"array({', '.join(literal(float(edge)) for edge in bins)})[{number}]"


def _bin_count(bins: int | Sequence[float]) -> int:
    return bins if isinstance(bins, int) else len(bins) - 1


def has_edge_within(
    bins: int | Sequence[float], low: str, high: str, group_bounds: tuple[str, str]
) -> str:
    """Return a SQL predicate that is true if ``low`` and ``high`` fall into different bins.

    ``group_bounds`` holds the expressions for the group's minimum and maximum.
    """
    edge = _bin_edge(
        bins, "_step", *(f"({bound})" for bound in _widen_range(*group_bounds).values())
    )
    in_range = f"_step > 0 AND {edge} > {low} AND {edge} <= {high}"
    return f"exists(sequence(0, {_bin_count(bins) - 1}), _step -> {in_range})"


def _with_range(
    values_df: DataFrame, by: Sequence[str], value_range: tuple[float, float] | None
) -> DataFrame:
    if value_range is not None:
        low, high = map(float, value_range)
        require(low <= high, f"the range must not fall, got {value_range}")
        return with_expressions(values_df, **_widen_range(literal(low), literal(high)))
    bounds = (
        f"{expr} AS {name}"
        for name, expr in _widen_range("min(_value)", "max(_value)").items()
    )
    return join_lookup(values_df, aggregate(values_df, by, *bounds), by)


def _count_bins(
    values_df: DataFrame,
    keys: Sequence[str],
    n_bins: int,
    edge_fn: Callable[[str], str],
) -> DataFrame:
    # Compare directly against the edges so that the counts match the reported edges.
    # Dividing by the bin width could round a value into the wrong bin.
    binned_df = count_steps_reached(
        values_df, "bin", n_bins - 1, lambda i: f"_value >= {edge_fn(i)}"
    )
    counts_df = aggregate(binned_df, [*keys, "bin"], "sum(_times) AS _times")
    bin_map = "map_from_entries(collect_list(struct(bin, _times))) AS _bins"
    groups_df = aggregate(counts_df, keys, bin_map, "sum(_times) AS _total").filter(
        "_total > 0"
    )
    return with_expressions(
        with_expressions(groups_df, bin=f"explode(sequence(0, {n_bins - 1}))"),
        lower_edge=edge_fn("bin"),
        upper_edge=edge_fn("(bin + 1)"),
        bin_count="coalesce(try_element_at(_bins, bin), 0L)",
    )


def histogram(
    rows: DataFrame,
    column: str,
    bins: int | Sequence[float] = 10,
    by: Sequence[str] = (),
    *,
    value_range: tuple[float, float] | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Compute a histogram of ``column`` for each group.

    Returns one row per group and ``bin``, with ``lower_edge``, ``upper_edge``, ``bin_count``
    and ``density``.

    ``bins`` is a list of edges or a number of equal-width bins over ``value_range``. The range
    defaults to each group's minimum and maximum, and is padded by 0.5 on both sides if it has
    zero width. Bins include their lower edge, out-of-range values count in the first or last
    bin, and empty bins are kept. Missing values are skipped, so a group without values
    produces no rows. ``weight`` names a column of frequency weights.
    """
    validate_bins(bins)
    values_df = rows.selectExpr(
        *quote_all(by),
        f"{present(column)} AS _value",
        f"{quote(weight) if weight else '1L'} AS _times",
    ).filter("_value IS NOT NULL")
    keys = list(by)
    if isinstance(bins, int):
        values_df = _with_range(values_df, by, value_range)
        keys = [*by, "_low", "_high"]
    counts_df = _count_bins(values_df, keys, _bin_count(bins), partial(_bin_edge, bins))
    return counts_df.selectExpr(
        *quote_all(by),
        "bin",
        "lower_edge",
        "upper_edge",
        "bin_count",
        "try_divide(bin_count, _total * (upper_edge - lower_edge)) AS density",
    )
