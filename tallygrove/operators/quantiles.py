"""Exact and approximate quantiles, and modes."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from tallygrove.functions.expressions import (
    interpolate,
    literal,
    present,
    quote,
    quote_all,
)
from tallygrove.operators import ordering
from tallygrove.operators.frames import aggregate, with_expressions
from tallygrove.operators.joins import (
    join_lookup,
    find_large_groups,
    checkpoint_and_measure,
)
from tallygrove.settings import LARGE_GROUP_ROWS
from tallygrove.validation import require
from tallygrove.workspace import checkpoint

QUARTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75}

# Fraction of a group's values in the bracket around a quantile; 8x the sketch's rank error.
_BRACKET_WIDTH = 0.004


def percentiles_to_quantiles(levels: Iterable[float]) -> dict[str, float]:
    """Convert percentiles from 0 to 100 to named quantiles: 95 becomes ``{"p95": 0.95}``."""
    levels = list(levels)
    require(
        all(0 <= p <= 100 for p in levels),
        f"percentiles lie from 0 to 100, got {levels}",
    )
    return {f"p{level}".replace(".", "_"): level / 100 for level in levels}


def validate_quantiles(quantiles: Mapping[str, float]) -> None:
    """Raise ``ValueError`` if ``quantiles`` is empty or any level is outside [0, 1]."""
    levels = list(quantiles.values())
    require(bool(levels), "name at least one quantile")
    require(
        all(0 <= q <= 1 for q in levels), f"quantiles lie from 0 to 1, got {levels}"
    )


def _rank_expr(count: str, level: float) -> str:
    return f"(({count} - 1) * {literal(float(level))})"


def array_quantiles(sorted_array: str, quantiles: Mapping[str, float]) -> list[str]:
    """Build aliased expressions for the exact quantiles of a sorted array with no missing values."""
    validate_quantiles(quantiles)
    expressions = []
    for name, level in quantiles.items():
        rank = _rank_expr(f"size({sorted_array})", level)
        lower, upper = (
            f"get({sorted_array}, INT({round_fn}({rank})))"
            for round_fn in ("floor", "ceil")
        )
        expressions.append(f"{interpolate(lower, upper, rank)} AS {quote(name)}")
    return expressions


def contains_quantile(
    levels: Iterable[float], n_before: str, n_within: str, n_total: str
) -> str:
    """Return a SQL predicate that is true if a sorted range holds a value needed for a quantile.

    The range has ``n_within`` of the group's ``n_total`` values and follows ``n_before`` others.
    """
    ranks = (_rank_expr(n_total, level) for level in levels)
    conditions = (
        f"({rank} > {n_before} - 1 AND {rank} < {n_before} + {n_within})"
        for rank in ranks
    )
    return " OR ".join(conditions) or "false"


def _filter_quantile_ranges(ranged_df: DataFrame, levels: Iterable[float]) -> DataFrame:
    """Filter large groups to the ranges containing a target rank, then aggregate value counts."""
    has_target_rank = contains_quantile(levels, "_before_n", "_within_n", "_overall_n")
    filtered_df = ranged_df.filter(
        f"_group IS NULL OR _overall_n = 0 OR {has_target_rank}"
    )
    keys = [name for name in ranged_df.columns if name not in ("n", "n_missing")]
    return aggregate(filtered_df, keys, "sum(n) AS n", "sum(n_missing) AS n_missing")


def _quantiles_from_ranks(
    ranged_df: DataFrame, quantiles: Mapping[str, float], by: Sequence[str]
) -> DataFrame:
    """Compute quantiles from cumulative counts. Supports weights and groups of any size."""
    count_columns = ["n", "n_missing"]
    if ordering.is_split(ranged_df):
        ranged_df = _filter_quantile_ranges(
            ordering.with_range_totals(ranged_df, count_columns), quantiles.values()
        )
    agg_exprs = [f"coalesce(max({name}_total), 0) AS {name}" for name in count_columns]
    quantile_exprs = []
    for i, (name, level) in enumerate(quantiles.items()):
        rank = _rank_expr("n_total", level)
        lower = f"_lower_{i}"
        upper = f"_upper_{i}"
        agg_exprs.append(f"min(if(n_so_far > {rank}, _value, NULL)) AS {lower}")
        agg_exprs.append(f"min(if(n_so_far - 1 >= {rank}, _value, NULL)) AS {upper}")
        quantile_exprs.append(
            f"{interpolate(lower, upper, _rank_expr('n', level))} AS {quote(name)}"
        )
    bounds_df = aggregate(
        ordering.with_cumulative_sums(ranged_df, by, ["_value"], count_columns),
        by,
        *agg_exprs,
    )
    return bounds_df.selectExpr(*quote_all(by), *count_columns, *quantile_exprs)


def _quantiles_from_arrays(
    values_df: DataFrame, quantiles: Mapping[str, float], by: Sequence[str]
) -> DataFrame:
    """Compute quantiles from one sorted array per group. Faster, but only safe for small groups."""
    sorted_array = "sort_array(collect_list(_value)) AS _sorted"
    groups_df = aggregate(
        values_df, by, "sum(n) AS n", "sum(n_missing) AS n_missing", sorted_array
    )
    return groups_df.selectExpr(
        *quote_all(by), "n", "n_missing", *array_quantiles("_sorted", quantiles)
    )


def _quantiles_by_group_size(
    values_df: DataFrame,
    quantiles: Mapping[str, float],
    by: Sequence[str],
    weighted: bool,
) -> DataFrame:
    """Compute quantiles, choosing the array-based or rank-based strategy by group size."""
    large_groups = find_large_groups(values_df, by)
    ranged_df = ordering.split_into_ranges(
        values_df, large_groups, ["_value"], separate_ties=False
    )
    if weighted or not 0 < large_groups.largest_other <= LARGE_GROUP_ROWS.get(
        values_df.sparkSession
    ):
        return _quantiles_from_ranks(ranged_df, quantiles, by)
    if not large_groups:
        return _quantiles_from_arrays(values_df, quantiles, by)
    small_groups_df = _quantiles_from_arrays(
        large_groups.join(values_df, "anti"), quantiles, by
    )
    return small_groups_df.unionByName(
        _quantiles_from_ranks(ranged_df.filter("_group IS NOT NULL"), quantiles, by)
    )


def _quantiles_from_brackets(
    values_df: DataFrame, quantiles: Mapping[str, float], by: Sequence[str]
) -> DataFrame:
    """Compute exact quantiles in two scans, using a sketch to bracket each quantile.

    The sketch's error is bounded, so each bracket is guaranteed to contain its quantile. Only
    values inside a bracket stay distinct. Values between two brackets are clamped to the upper
    bound of the lower one, which does not affect the target ranks.
    """
    bounds = [
        min(max(level + sign * _BRACKET_WIDTH / 2, 0.0), 1.0)
        for level in sorted({0.0, *quantiles.values()}, reverse=True)
        for sign in (-1, 1)
    ]
    levels = ", ".join(map(literal, bounds))
    sketch = f"percentile_approx(_value, array({levels}), {round(8 / _BRACKET_WIDTH)})"
    # Skip clamping for small groups, where a bracket could fall between two ranks.
    bounds_expr = f"if(sum(n) >= {8 / _BRACKET_WIDTH}, {sketch}, NULL) AS _ends"
    brackets = checkpoint_and_measure(
        aggregate(values_df, by, bounds_expr, "sum(n) AS _size"), largest="max(_size)"
    )
    cases = " ".join(
        f"WHEN _value >= _ends[{i}] THEN least(_value, _ends[{i + 1}])"
        for i in range(0, len(bounds), 2)
    )
    bracketed_df = join_lookup(values_df, brackets, by)
    clamped_df = with_expressions(bracketed_df, _value=f"CASE {cases} ELSE _value END")
    counts_df = aggregate(
        clamped_df, [*by, "_value"], "sum(n) AS n", "sum(n_missing) AS n_missing"
    )
    max_group_rows = (brackets.facts["largest"] or 0) * _BRACKET_WIDTH * len(bounds)
    if by and max_group_rows <= LARGE_GROUP_ROWS.get(values_df.sparkSession):
        return _quantiles_from_ranks(counts_df, quantiles, by)
    return _quantiles_by_group_size(checkpoint(counts_df), quantiles, by, weighted=True)


def exact_quantiles(
    df: DataFrame,
    column: str,
    quantiles: Mapping[str, float] = QUARTILES,
    by: Sequence[str] = (),
    *,
    weight: str | None = None,
    skip_missing: bool = True,
    few_groups: bool = False,
) -> DataFrame:
    """Compute exact quantiles per group, linearly interpolated at zero-based rank ``(n - 1) q``.

    Returns ``n``, ``n_missing`` and one column per named quantile. ``weight`` names a column
    of frequency weights. If ``skip_missing`` is false, any missing value makes the quantiles
    of its group NULL.

    Group sizes are computed first so that no task holds an entire large group. Large groups are
    split into ranges, and only ranges containing a target rank are shuffled and sorted. For
    unweighted input, ``few_groups`` selects a plan that gives the same result in just two scans
    but keeps a sketch for every group.
    """
    validate_quantiles(quantiles)
    value = present(column)
    weight_expr = quote(weight) if weight else "1L"
    values_df = df.selectExpr(
        *quote_all(by),
        f"{value} AS _value",
        f"if({value} IS NULL, 0L, {weight_expr}) AS n",
        f"if({value} IS NULL, {weight_expr}, 0L) AS n_missing",
    )
    if few_groups and not weight:
        result_df = _quantiles_from_brackets(values_df, quantiles, by)
    else:
        result_df = _quantiles_by_group_size(
            values_df, quantiles, by, weighted=bool(weight)
        )
    if skip_missing:
        return result_df
    return with_expressions(
        result_df, **{q: f"if(n_missing = 0, {quote(q)}, NULL)" for q in quantiles}
    )


def approximate_quantiles(
    df: DataFrame,
    column: str,
    quantiles: Mapping[str, float] = QUARTILES,
    by: Sequence[str] = (),
    *,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate quantiles in a single pass, with a rank error of at most ``rank_error * n``.

    Returns the exact count ``n`` and one column per named quantile. Each group keeps a small
    mergeable sketch instead of its values, so this also works on unbounded streams.
    """
    validate_quantiles(quantiles)
    require(
        0 < rank_error < 1, f"the rank error lies between 0 and 1, got {rank_error}"
    )
    value = present(column)
    levels = ", ".join(literal(float(level)) for level in quantiles.values())
    # Reserve half of the error tolerance for rank rounding in small groups.
    estimates = f"percentile_approx({value}, array({levels}), {round(2 / rank_error)})"
    quantile_exprs = (
        f"get({estimates}, {i}) AS {quote(name)}" for i, name in enumerate(quantiles)
    )
    return aggregate(df, by, f"count({value}) AS n", *quantile_exprs)


def value_counts(
    df: DataFrame, column: str, by: Sequence[str] = (), *, weight: str | None = None
) -> DataFrame:
    """Count the occurrences of each numeric value per group, as ``value`` and ``weight``.

    Missing values are counted under NULL. Exact quantiles, modes and histograms can all be
    computed from these counts, and counts from separate batches can be combined with a union.
    """
    weight_expr = quote(weight) if weight else "1L"
    values_df = df.selectExpr(
        *quote_all(by), f"{present(column)} AS value", f"{weight_expr} AS weight"
    )
    return aggregate(values_df, [*by, "value"], "sum(weight) AS weight")


def modes(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    *,
    weight: str | None = None,
) -> DataFrame:
    """Compute the mode of each column per group, breaking ties by the smallest value.

    Supports any sortable type. Returns ``<column>_mode`` and ``<column>_count``. Missing values
    are skipped; if no values remain, the mode is NULL and the count is 0.
    """
    dtypes = dict(df.dtypes)
    aliases = {name: f"_value_{i}" for i, name in enumerate(columns)}

    def build_sparse_struct(name: str) -> str:
        value = present(name) if dtypes[name] in ("float", "double") else quote(name)
        fields = (
            f"{value if other == name else 'NULL'} AS {aliases[other]}"
            for other in columns
        )
        return f"struct({', '.join(fields)})"

    # A separate struct field per column preserves types and lets all columns share one aggregation.
    exploded_df = df.selectExpr(
        *quote_all(by),
        f"{quote(weight) if weight else '1L'} AS _times",
        f"inline(array({', '.join(map(build_sparse_struct, columns))}))",
    )
    counts_df = aggregate(
        exploded_df, [*by, *aliases.values()], "sum(_times) AS _times"
    )
    agg_exprs = []
    for name, alias in aliases.items():
        mode_struct = f"min(if({alias} IS NULL, NULL, struct(-_times AS rarity, {alias} AS value)))"
        agg_exprs.append(f"{mode_struct}.value AS {quote(name + '_mode')}")
        agg_exprs.append(
            f"coalesce(-{mode_struct}.rarity, 0) AS {quote(name + '_count')}"
        )
    return aggregate(counts_df, by, *agg_exprs)
