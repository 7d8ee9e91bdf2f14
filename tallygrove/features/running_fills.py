"""Exact medians and modes, updated incrementally without re-ranking the full history.

All tables in this module hold value counts, with columns ``feature``, ``value`` and ``weight``.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, try_element_at

from tallygrove.functions.expressions import constant, interpolate
from tallygrove.operators.frames import aggregate, union_all, with_expressions
from tallygrove.operators.ordering import get_last_n_rows, running_totals
from tallygrove.operators.quantiles import value_counts
from tallygrove.sources.keyed import KeySet
from tallygrove.sources.snapshots import StoredTable
from tallygrove.workspace import checkpoint

_FEATURE_KEY = ["feature"]

# Minimum assumed drift of the median per chunk, in ranks, even if it has not moved.
_MIN_RANK_DRIFT = 64

Bounds = Mapping[str, Sequence[float | None]]


def _present(counts: StoredTable, features: Sequence[str] | None = None) -> DataFrame:
    df = counts.rows.filter("value IS NOT NULL")
    return df if features is None else df.filter(col("feature").isin(list(features)))


def _with_feature_values(
    counts: DataFrame, name: str, values: Mapping, data_type: str
) -> DataFrame:
    """Add column ``name`` by looking up each row's feature in ``values``."""
    map_col = constant(dict(values), f"MAP<STRING, {data_type}>")
    return counts.withColumn(name, try_element_at(map_col, col("feature")))


def _clamp_to_bounds(counts: DataFrame, bounds: Bounds) -> DataFrame:
    with_bounds_df = _with_feature_values(counts, "_end", bounds, "ARRAY<DOUBLE>")
    return with_expressions(
        with_bounds_df, value="least(greatest(value, _end[0]), _end[1])"
    ).drop("_end")


def _merge_counts(existing_dfs: Sequence[DataFrame], new_df: DataFrame) -> DataFrame:
    combined_df = union_all(
        [new_df, *(with_expressions(df, lean="0L") for df in existing_dfs)]
    )
    sum_exprs = "sum(weight) AS weight", "sum(lean) AS lean"
    return checkpoint(aggregate(combined_df, [*_FEATURE_KEY, "value"], *sum_exprs))


def _compute_median_brackets(counts: DataFrame) -> dict[str, Row]:
    """Compute each feature's ``median``, middle values and new bracket bounds.

    The middle values are ``lower`` and ``upper``, and the bounds are ``low`` and ``high``.

    A bracket with a radius of r ranks costs about r per chunk. If each chunk shifts the median by
    d ranks, all n values are rescanned every r / d chunks. Total cost is minimised at r^2 = n * d.
    d is derived from ``lean``: the chunk's count above the previous median minus its count below.
    """
    rank = "((weight_total - 1) * 0.5D)"
    radius = "sqrt(weight_total * _drift)"
    ranked_df = running_totals(counts, _FEATURE_KEY, ["value"], ["weight", "lean"])
    brackets_df = aggregate(
        with_expressions(ranked_df, _drift=f"abs(lean_total) / 2 + {_MIN_RANK_DRIFT}"),
        [*_FEATURE_KEY, "weight_total"],
        f"min(if(weight_so_far > {rank}, value, NULL)) AS lower",
        f"min(if(weight_so_far - 1 >= {rank}, value, NULL)) AS upper",
        f"max(if(weight_so_far < {rank} - {radius}, value, NULL)) AS low",
        f"min(if(weight_so_far - weight > {rank} + {radius}, value, NULL)) AS high",
    )
    medians_df = with_expressions(
        brackets_df, median=interpolate("lower", "upper", rank)
    )
    return {row.feature: row for row in medians_df.collect()}


def _is_within_bracket(middle: Row, low: float | None, high: float | None) -> bool:
    return (low is None or low < middle.lower) and (high is None or middle.upper < high)


@dataclass(frozen=True)
class MedianBrackets:
    """Running medians (``fills``) and the value ``counts`` within each feature's ``bounds``.

    Out-of-range values are clamped to the nearest bound, which does not affect a median between
    the bounds. A bound of None means that side is unbounded.
    """

    fills: Mapping[str, float]
    bounds: Bounds
    counts: StoredTable

    @classmethod
    def after(
        cls,
        new_counts: StoredTable,
        history: StoredTable | None,
        previous: "MedianBrackets | None",
    ) -> "MedianBrackets":
        """Merge in a new chunk, reading ``history`` only for medians that left their bracket."""
        with_median_df = _with_feature_values(
            _present(new_counts),
            "_median",
            previous.fills if previous else {},
            "DOUBLE",
        )
        sign_expr = (
            "CASE WHEN value < _median THEN -1 WHEN value = _median THEN 0 ELSE 1 END"
        )
        chunk = with_expressions(with_median_df, lean=f"weight * {sign_expr}").drop(
            "_median"
        )
        brackets, bounds, count_dfs, features_to_rescan = {}, {}, [], None
        if previous:
            merged_df = _merge_counts(
                [previous.counts.rows], _clamp_to_bounds(chunk, previous.bounds)
            )
            brackets = _compute_median_brackets(merged_df)
            features_to_rescan = [
                n
                for n, limits in previous.bounds.items()
                if not _is_within_bracket(brackets[n], *limits)
            ]
            bounds = {
                name: limits
                for name, limits in previous.bounds.items()
                if name not in features_to_rescan
            }
            count_dfs.append(merged_df.filter(~col("feature").isin(features_to_rescan)))
            chunk = chunk.filter(col("feature").isin(features_to_rescan))
        if features_to_rescan or not previous:
            count_dfs.append(
                _merge_counts(
                    [_present(history, features_to_rescan)] if history else [], chunk
                )
            )
            brackets |= _compute_median_brackets(count_dfs[-1])
        for name, bracket in brackets.items():
            limits = zip((bracket.low, bracket.high), bounds.get(name, (None, None)))
            bounds[name] = [old if new is None else new for new, old in limits]
        clamped_df = _clamp_to_bounds(union_all(count_dfs), bounds)
        counts = StoredTable.write(
            value_counts(clamped_df, "value", _FEATURE_KEY, weight="weight")
        )
        return cls(
            {name: bracket.median for name, bracket in brackets.items()}, bounds, counts
        )


@dataclass(frozen=True)
class Lead:
    """A feature's mode ``value`` and its ``count``. ``rival`` is an upper bound on other counts."""

    value: float
    count: int
    rival: int

    def against(self, totals: Mapping[float, int]) -> "Lead":
        """Recompute the mode given updated total counts. Ties resolve to the smallest value."""
        counts = {self.value: self.count, **totals}
        mode = min(counts, key=lambda value: (-counts[value], value))
        mode_count = counts.pop(mode)
        return Lead(
            mode, mode_count, min(mode_count, max([self.rival, *counts.values()]))
        )


@dataclass(frozen=True)
class ModeLeads:
    """Running modes, stored as one ``Lead`` per feature with non-missing values."""

    leads: Mapping[str, Lead]

    @property
    def fills(self) -> dict[str, float]:
        return {name: mode.value for name, mode in self.leads.items()}

    @classmethod
    def after(
        cls,
        new_counts: StoredTable,
        history: StoredTable | None,
        previous: "ModeLeads | None",
    ) -> "ModeLeads":
        """Merge in a new chunk. Only values in the chunk can become the new mode.

        Their counts are looked up in ``history``, but only for features whose mode could change.
        """
        modes, features_to_recount = (
            previous._defend(_present(new_counts)) if previous else ({}, None)
        )
        if features_to_recount == []:
            return cls(modes)
        counts = _present(new_counts, features_to_recount)
        if history:
            chunk_keys = KeySet(counts, [*_FEATURE_KEY, "value"] if previous else [])
            combined_df = counts.unionByName(
                chunk_keys.restrict(_present(history, features_to_recount))
            )
            counts = value_counts(combined_df, "value", _FEATURE_KEY, weight="weight")
        top_two_df = get_last_n_rows(counts, 2, ["weight", "0 - value"], _FEATURE_KEY)
        candidates_df = aggregate(
            top_two_df, _FEATURE_KEY, "collect_list(struct(value, weight))"
        )
        for name, totals in candidates_df.collect():
            modes[name] = modes.get(name, Lead(totals[0].value, 0, 0)).against(
                dict(totals)
            )
        return cls(modes)

    def _defend(self, chunk: DataFrame) -> tuple[dict[str, Lead], list[str]]:
        """Update counts for modes the chunk cannot change, and list the features to recount."""
        increments_df = aggregate(
            _with_feature_values(chunk, "_mode", self.fills, "DOUBLE"),
            _FEATURE_KEY,
            "max(if(value = _mode, weight, 0L))",
            "max(if(value = _mode, 0L, weight))",
        )
        modes, features_to_recount = dict(self.leads), []
        for name, mode_delta, max_other_delta in increments_df.collect():
            if (
                mode := modes.get(name)
            ) and mode.count + mode_delta > mode.rival + max_other_delta:
                modes[name] = Lead(
                    mode.value, mode.count + mode_delta, mode.rival + max_other_delta
                )
            else:
                features_to_recount.append(name)
        return modes, features_to_recount
