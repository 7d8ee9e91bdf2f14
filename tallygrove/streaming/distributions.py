"""Exact incremental quantiles and histograms that minimize reads of historical data.

Values are partitioned into ranges of bounded size. A quantile reads its group's range totals and
the values of the range containing its rank. A histogram stores bin counts and adds each batch to
them. A group is recomputed only when its min or max changes and shifts the bin edges, and even
then only the ranges that contain an edge are scanned.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from tallygrove.functions.expressions import quote_all
from tallygrove.operators.frames import aggregate, with_expressions
from tallygrove.operators.histograms import has_edge_within, histogram
from tallygrove.operators.joins import (
    MeasuredTable,
    join_lookup,
    null_safe_join,
    checkpoint_and_measure,
)
from tallygrove.operators.ordering import running_totals
from tallygrove.operators.quantiles import contains_quantile
from tallygrove.settings import LARGE_GROUP_ROWS
from tallygrove.sources.keyed import KeyedTable, KeySet
from tallygrove.sources.snapshots import SnapshotFolder
from tallygrove.streaming.accumulators import Distribution
from tallygrove.streaming.ranges import PREFIX, NestedRanges
from tallygrove.workspace import checkpoint


class RunningDistribution:
    """State for a ``Distribution``: range-partitioned values and the ``bins_<name>`` table.

    The table stores each group's histogram as weighted representative values: one per non-empty
    bin, plus the min and max with zero weight. As long as the bin edges are unchanged, these
    produce the same counts as the full data.
    """

    def __init__(
        self, store: SnapshotFolder, name: str, metric: Distribution, by: Sequence[str]
    ):
        self._metric, self._by = metric, by
        range_options = {
            "capacity": LARGE_GROUP_ROWS.get(store.spark),
            "digits": 1,
            "column": "value",
        }
        self._ranges = NestedRanges(store, name, by, ["weight"], **range_options)
        self._bins = KeyedTable(store, f"bins_{name}", by)

    def clear(self) -> None:
        self._ranges.clear()
        self._bins.clear()

    def add(self, df: DataFrame, affected_keys: KeySet) -> DataFrame:
        counts = self._metric.partial(df, self._by)
        # Nulls get zero weight; they are kept only so that all-null groups appear in the result.
        values = with_expressions(counts, weight="if(value IS NULL, 0L, weight)")
        if self._metric.bins is None:
            return self._quantiles(values, affected_keys)
        values = checkpoint(values)
        if not self._metric.quantiles:
            return self._histogram(values, affected_keys)
        quantiles = self._quantiles(values, affected_keys)
        return null_safe_join(
            self._histogram(values, affected_keys), quantiles, self._by
        )

    def _quantiles(self, values: DataFrame, affected_keys: KeySet) -> DataFrame:
        delta = self._ranges.add(values, affected_keys, splitting=affected_keys)
        weighted_values = delta.rows
        if delta.earlier:
            leaves = checkpoint(self._ranges.leaves(affected_keys))
            ranked = running_totals(leaves, self._by, [PREFIX], ["weight"])
            count_exprs = "(weight_so_far - weight)", "weight", "weight_total"
            weighted_values = self._abridged(
                ranked, contains_quantile(self._metric.quantiles.values(), *count_exprs)
            )
        return replace(self._metric, bins=None).result(weighted_values, self._by)

    def _histogram(self, values: DataFrame, affected_keys: KeySet) -> DataFrame:
        by, bins = self._by, self._metric.bins
        stored_bins = self._bins.with_stored(affected_keys, values.limit(0))
        bounds = self._spans(stored_bins, values)
        weighted_values = stored_bins.unionByName(values)
        if isinstance(bins, int):
            if not self._metric.quantiles:
                # Splitting a full range reads stored values, so defer it until its group is recomputed.
                widened_keys = KeySet(bounds.frame.filter("_widened"), by)
                self._ranges.add(
                    values,
                    affected_keys,
                    widened_keys if bounds.facts["widened"] else None,
                )
            if bounds.facts["moved"]:
                rebin_keys = KeySet(bounds.frame.filter("_widened AND _known"), by)
                leaves = join_lookup(self._ranges.leaves(rebin_keys), bounds, by)
                has_edge = has_edge_within(bins, "low", "high", ("_least", "_most"))
                weighted_values = rebin_keys.exclude(weighted_values).unionByName(
                    self._abridged(leaves, has_edge)
                )
        result = checkpoint(
            histogram(weighted_values, "value", bins, by, weight="weight")
        )
        self._bins.upsert(self._stand_ins(result, bounds), affected_keys)
        return result

    def _spans(self, stored_bins: DataFrame, values: DataFrame) -> MeasuredTable:
        """Return each group's min and max, whether it had prior bounds, and whether they widened."""
        combined = with_expressions(stored_bins, _old="value").unionByName(
            values, allowMissingColumns=True
        )
        bounds = aggregate(
            combined,
            self._by,
            "min(value) AS _least",
            "max(value) AS _most",
            "count(_old) > 0 AS _known",
            "NOT (min(value) <=> min(_old) AND max(value) <=> max(_old)) AS _widened",
        )
        return checkpoint_and_measure(
            bounds, widened="count_if(_widened)", moved="count_if(_widened AND _known)"
        )

    def _stand_ins(self, bins: DataFrame, bounds: MeasuredTable) -> DataFrame:
        by = quote_all(self._by)
        bin_value_expr = (
            "if(bin = 0, _least, least(greatest(lower_edge, _least), _most)) AS value"
        )
        non_empty_bins = join_lookup(bins.filter("bin_count > 0"), bounds, self._by)
        endpoints = bounds.frame.selectExpr(
            *by, "stack(2, _least, _most) AS value", "0L AS weight"
        )
        return non_empty_bins.selectExpr(
            *by, bin_value_expr, "bin_count AS weight"
        ).unionByName(endpoints)

    def _abridged(self, leaves: DataFrame, predicate: str) -> DataFrame:
        """Read the values of ranges matching ``predicate`` and summarize the rest.

        Other ranges have all their weight placed on their two endpoints, which gives the same result.
        """
        flagged = checkpoint(
            with_expressions(leaves, _open=f"(low < high AND ({predicate})) IS TRUE")
        )
        endpoints_expr = "stack(2, low, weight - 1, high, 1L) AS (value, weight)"
        summarized = flagged.filter("NOT _open").selectExpr(
            *quote_all(self._by), endpoints_expr
        )
        return checkpoint(
            self._ranges.rows_in(flagged.filter("_open")).unionByName(summarized)
        )
