"""Exact streaming ROC AUC, computed from a running count of concordant pairs.

The order of a positive and a negative is decided at exactly one node of the nested ranges: either
they fall under different prefixes of an internal node, or their keys are in the same leaf range.
The pairs that a batch adds can therefore be counted per node, and no node holds more than about a
thousand entries.

The batch's entries are sorted within each affected node. Every stored entry of those nodes is then
located in that short list by binary search. This avoids sorting the stored rows, and also avoids
shuffling them if the lists are small enough.

Pair counts are products of row counts, so an entry with a negative count retracts exactly the
concordant pairs that its row contributed, with both earlier and later rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallygrove.functions.expressions import CUMULATIVE_FRAME, over, quote_all
from tallygrove.operators.frames import (
    aggregate,
    count_steps_reached,
    union_all,
    with_expressions,
)
from tallygrove.operators.joins import (
    MeasuredTable,
    null_safe_join,
    checkpoint_and_measure,
)
from tallygrove.operators.sort_keys import NULL_SORT_KEY, with_sort_key
from tallygrove.settings import LARGE_GROUP_ROWS
from tallygrove.sources.keyed import KeyedTable, KeySet
from tallygrove.sources.snapshots import SnapshotFolder
from tallygrove.streaming.accumulators import RocAuc
from tallygrove.streaming.ranges import KEY, PREFIX, NestedRanges

_CLASS_COUNT_COLUMNS = ("positives", "negatives")
_SUM_COLUMNS = (*_CLASS_COUNT_COLUMNS, "wins")

# Adding a row requires scanning every stored row in its range, so ranges are kept small.
_RANGE_ROWS = 1024


class ConcordantPairs:
    """State for an exact ``RocAuc``: the scores in nested ranges and the ``pairs_<name>`` table."""

    def __init__(
        self, store: SnapshotFolder, name: str, metric: RocAuc, by: Sequence[str]
    ):
        capacity = min(_RANGE_ROWS, LARGE_GROUP_ROWS.get(store.spark))
        self._metric, self._by = metric, by
        self._ranges = NestedRanges(
            store, name, by, _CLASS_COUNT_COLUMNS, capacity=capacity, digits=2
        )
        self._pairs = KeyedTable(store, f"pairs_{name}", by)

    def clear(self) -> None:
        self._ranges.clear()
        self._pairs.clear()

    def add(self, df: DataFrame, affected_keys: KeySet) -> DataFrame:
        by = quote_all(self._by)
        node_keys = self._ranges.range_keys
        delta = self._ranges.add(
            self._tallies(df), affected_keys, splitting=affected_keys
        )
        ranked_df = self._ranked(self._entries(delta.rows, delta.totals))
        increments = [delta.rows.selectExpr(*by, *_CLASS_COUNT_COLUMNS, "0D AS wins")]
        if delta.earlier:
            ranked_table = checkpoint_and_measure(
                ranked_df, longest="coalesce(max(size(_listed)), 0)"
            )
            # An internal node retains its rows from before the split, so each table needs its own keys.
            affected_nodes = (
                KeySet(delta_df, node_keys) for delta_df in (delta.rows, delta.totals)
            )
            ranked_df = ranked_table.frame
            stored_df = self._entries(*map(KeySet.read, affected_nodes, delta.earlier))
            increments.append(self._wins_against(stored_df, ranked_table))
        increments.append(
            ranked_df.selectExpr(*by, "0L AS positives", "0L AS negatives", "wins")
        )
        combined_df = self._pairs.with_stored(affected_keys, union_all(increments))
        totals_df = aggregate(
            combined_df,
            self._by,
            *(f"coalesce(sum({name}), 0) AS {name}" for name in _SUM_COLUMNS),
        )
        return self._pairs.upsert(totals_df, affected_keys).selectExpr(
            *by,
            "positives AS n_positive",
            "negatives AS n_negative",
            "coalesce(try_divide(wins, DOUBLE(positives) * negatives), 0D) AS auc",
        )

    def _tallies(self, df: DataFrame) -> DataFrame:
        """Count positives and negatives by a sort key that puts the highest score first."""
        tiebreakers = (f"tie_order.{name}" for name in quote_all(self._metric.order_by))
        keyed_df = with_sort_key(
            self._metric.partial(df, self._by), KEY, ["0 - score", *tiebreakers]
        )
        # Rows counted in neither class share one key; they only keep their group in the output.
        normalized_df = with_expressions(
            keyed_df, **{KEY: f"if(score IS NULL, {NULL_SORT_KEY}, {KEY})"}
        )
        return aggregate(
            normalized_df,
            [*self._by, KEY],
            *(f"sum({column}) AS {column}" for column in _CLASS_COUNT_COLUMNS),
        )

    def _entries(self, leaf_df: DataFrame, totals_df: DataFrame) -> DataFrame:
        """Union the rows of leaf ranges with the prefix totals of internal nodes.

        ``_tie`` is the weight of a pair with equal keys: 0.5 in a leaf range, and 0 in an internal
        node, where the pair is resolved at a deeper level.
        """
        columns = quote_all([*self._ranges.range_keys, KEY, *_CLASS_COUNT_COLUMNS])
        internal_df = totals_df.filter(f"{PREFIX} IS NOT NULL").selectExpr(
            *columns, "0D AS _tie"
        )
        return leaf_df.selectExpr(*columns, "0.5D AS _tie").unionByName(internal_df)

    def _ranked(self, entries_df: DataFrame) -> DataFrame:
        """Return each node's sorted entries, cumulative counts and concordant pairs (``wins``)."""
        node_keys = self._ranges.range_keys
        cumulative_exprs = {
            f"_{column}": f"sum({column}) {over(node_keys, [KEY], CUMULATIVE_FRAME)}"
            for column in _CLASS_COUNT_COLUMNS
        }
        return aggregate(
            with_expressions(entries_df, **cumulative_exprs),
            node_keys,
            f"sort_array(collect_list(struct({KEY}, _positives, _negatives))) AS _listed",
            "sum(negatives * (_positives - (1 - _tie) * positives)) AS wins",
        )

    def _wins_against(
        self, stored_df: DataFrame, ranked_table: MeasuredTable
    ) -> DataFrame:
        """Count the concordant pairs formed by one stored row and one new row."""
        joined_df = null_safe_join(
            stored_df, ranked_table.hashed, self._ranges.range_keys
        )
        positions_df = count_steps_reached(
            joined_df,
            "_ahead",
            ranked_table.facts["longest"],
            lambda n: f"get(_listed, {n} - 1).{KEY} < {KEY}",
        )
        bounds = "_ahead - 1", f"_ahead - INT(NOT get(_listed, _ahead).{KEY} <=> {KEY})"

        def count_preceding(column: str, tie_weight: str) -> str:
            exclusive, inclusive = (
                f"coalesce(get(_listed, {bound})._{column}, 0)" for bound in bounds
            )
            return f"({exclusive} + {tie_weight} * ({inclusive} - {exclusive}))"

        following_negatives = f"element_at(_listed, -1)._negatives - {count_preceding('negatives', '(1 - _tie)')}"
        concordant_expr = f"negatives * {count_preceding('positives', '_tie')} + positives * ({following_negatives}) AS wins"
        return positions_df.selectExpr(
            *quote_all(self._by), "0L AS positives", "0L AS negatives", concordant_expr
        )
