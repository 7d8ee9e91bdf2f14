"""Unbounded state, partitioned into nested sort key ranges that split when they exceed capacity.

The ranges form a prefix tree over the sort keys. Each group starts as a single range with the empty
prefix. A range that exceeds its capacity becomes a fork (an internal node), and its rows are
reassigned to prefixes as long as needed. Ranges therefore adapt to the data, however skewed it is.

Each batch appends its rows and its totals for every range and fork it affects. The totals are
counts by prefix at every level, so a rank lookup reads only the sibling totals along one path and
the rows of one range. The data is never sorted by value; splitting relies only on counts.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallygrove.functions.expressions import quote_all, search_strides
from tallygrove.operators.frames import aggregate, union_all, with_expressions
from tallygrove.operators.joins import (
    MeasuredTable,
    join_lookup,
    null_safe_join,
    checkpoint_and_measure,
)
from tallygrove.operators.sort_keys import with_sort_key
from tallygrove.sources.keyed import KeyedTable, KeySet
from tallygrove.sources.snapshots import SnapshotFolder, StoredTable
from tallygrove.workspace import checkpoint

# In a data row, KEY is the sort key and PREFIX identifies its range. In a totals row, KEY is the
# range's own prefix and PREFIX is that of its parent fork, or NULL at the root.
KEY = "_sort_key"
PREFIX = "_prefix"

# Approximate number of rows sampled from a full range to decide how to split it.
_SAMPLED_ROWS = 64


@dataclass(frozen=True)
class BatchDelta:
    """The ``rows`` and ``totals`` appended by a batch, and the previous versions of both tables."""

    rows: DataFrame
    totals: DataFrame
    earlier: Sequence[StoredTable]


class NestedRanges:
    """Manage the ``state_<name>``, ``totals_<name>`` and ``forks_<name>`` tables of a store.

    Rows contain the grouping columns ``by``, the additive ``sum_columns``, and either a numeric
    ``column`` or a precomputed sort key. Totals contain the sums and the ``low`` and ``high`` of
    ``column``. A range holds up to ``capacity`` rows, and each level extends the prefix by ``digits``.
    """

    def __init__(
        self,
        store: SnapshotFolder,
        name: str,
        by: Sequence[str],
        sum_columns: Sequence[str],
        *,
        capacity: int,
        digits: int,
        column: str | None = None,
    ):
        self.by, self.range_keys = by, [*by, PREFIX]
        self._store = store
        self._amounts = sum_columns
        self._column = column
        self._capacity, self._digits = capacity, digits
        self._rows = KeyedTable(store, f"state_{name}", self.range_keys)
        self._totals = KeyedTable(store, f"totals_{name}", self.range_keys)
        self._forks = KeyedTable(store, f"forks_{name}", by)
        self._measures = {
            "_size": ("sum", "1L"),
            "_shortest": ("min", f"length({KEY})"),
            **{sum_column: ("sum", sum_column) for sum_column in sum_columns},
            **({"low": ("min", column), "high": ("max", column)} if column else {}),
        }

    def clear(self) -> None:
        for table in (self._rows, self._totals, self._forks):
            table.clear()

    def add(
        self, df: DataFrame, affected_keys: KeySet, splitting: KeySet | None
    ) -> BatchDelta:
        """Append a batch for the groups in ``affected_keys``. Expects one row per group and key.

        Ranges that would exceed capacity are split first, but only for the groups in ``splitting``.
        """
        staging_path = self._store.new_path("_staged")
        forks = self._forks_of(affected_keys)
        assigned = StoredTable.write(
            self._place(self._keyed(df), forks), staging_path
        ).rows
        if splitting:
            candidates = (
                assigned if splitting is affected_keys else splitting.restrict(assigned)
            )
            if (oversized := self._overfull(candidates)).count:
                assigned = self._split(oversized, assigned, affected_keys)
        previous_tables = [
            table.stored for table in (self._rows, self._totals) if table.stored
        ]
        appended = self._append_rows(assigned)
        self._store.files.remove_own({staging_path})
        totals = self._append_totals(
            with_expressions(self._keyed(appended), _counted="0")
        )
        return BatchDelta(appended, totals, previous_tables)

    def leaves(self, groups: KeySet) -> DataFrame:
        """Return the totals of the given groups' non-empty leaf ranges, keyed by prefix."""
        totals = groups.restrict(self._totals.stored.rows).drop(PREFIX)
        ranges = self._sum(totals.withColumnRenamed(KEY, PREFIX), self.range_keys)
        return self._outside_forks(ranges).drop("_size", "_shortest")

    def rows_in(self, ranges: DataFrame) -> DataFrame:
        """Return the rows in the given ranges. A key may appear in several rows with partial sums."""
        return self._rows.lookup(KeySet(ranges, self.range_keys)).drop(PREFIX)

    def _keyed(self, df: DataFrame) -> DataFrame:
        return with_sort_key(df, KEY, [self._column]) if self._column else df

    def _forks_of(self, groups: KeySet) -> MeasuredTable | None:
        if not self._forks.stored:
            return None
        levels_expr = f"coalesce(max(length({PREFIX})) DIV {self._digits} + 1, 0)"
        return checkpoint_and_measure(
            with_expressions(self._forks.lookup(groups), _fork="true"),
            levels=levels_expr,
        )

    def _place(self, df: DataFrame, forks: MeasuredTable | None) -> DataFrame:
        """Assign each row its shortest non-fork prefix, using binary search on the prefix length."""
        df = with_expressions(df, _length="0")
        for stride in search_strides(forks.facts["levels"] if forks else 0):
            probe_prefix = {
                PREFIX: f"left({KEY}, _length + {(stride - 1) * self._digits})"
            }
            joined = join_lookup(
                with_expressions(df, **probe_prefix), forks, self.range_keys, "left"
            )
            length_expr = f"_length + if(_fork, {stride * self._digits}, 0)"
            df = with_expressions(joined, _length=length_expr).drop("_fork")
            df = df if forks.small else checkpoint(df)
        return with_expressions(df, **{PREFIX: f"left({KEY}, _length)"}).drop("_length")

    def _parent(self, prefix: str) -> str:
        return f"if({prefix} = '', NULL, left({prefix}, length({prefix}) - {self._digits}))"

    def _tally(self, assigned: DataFrame, *extra_exprs: str) -> DataFrame:
        agg_exprs = (
            f"{agg_func}({expr}) AS {name}"
            for name, (agg_func, expr) in self._measures.items()
        )
        return aggregate(assigned, self.range_keys, *agg_exprs, *extra_exprs)

    def _sum(
        self, totals: DataFrame, keys: Sequence[str], *extra_exprs: str
    ) -> DataFrame:
        agg_exprs = (
            f"{agg_func}({name}) AS {name}"
            for name, (agg_func, _) in self._measures.items()
        )
        return aggregate(totals, keys, *agg_exprs, *extra_exprs)

    def _merge(self, df: DataFrame) -> DataFrame:
        keys = [name for name in df.columns if name not in self._amounts]
        return aggregate(
            df, keys, *(f"sum({name}) AS {name}" for name in self._amounts)
        )

    def _outside_forks(self, df: DataFrame) -> DataFrame:
        if not self._forks.stored:
            return df
        return null_safe_join(df, self._forks.stored.rows, self.range_keys, "anti")

    def _overfull(self, assigned: DataFrame) -> KeySet:
        """Return the splittable ranges that would exceed capacity with the new rows."""
        sizes = self._tally(assigned)
        if self._totals.stored:
            totals_exprs = {
                KEY: PREFIX,
                PREFIX: self._parent(PREFIX),
                "_reached": "true",
            }
            batch_totals = with_expressions(sizes, **totals_exprs)
            stored_totals = self._totals.lookup(KeySet(batch_totals, self.range_keys))
            combined = batch_totals.unionByName(stored_totals, allowMissingColumns=True)
            merged_totals = self._sum(
                combined, [*self.by, KEY], "any(_reached) AS _reached"
            )
            sizes = merged_totals.filter("_reached").withColumnRenamed(KEY, PREFIX)
        oversized = sizes.filter(
            f"_size > {self._capacity} AND length({PREFIX}) < _shortest"
        )
        return KeySet(oversized, self.range_keys)

    def _split(
        self, oversized: KeySet, assigned: DataFrame, affected_keys: KeySet
    ) -> DataFrame:
        """Convert ranges to forks, reassign their stored rows, and return the reassigned batch."""
        existing_dfs = []
        if self._rows.stored:
            existing_dfs.append(
                checkpoint(self._keyed(self._merge(self._rows.lookup(oversized))))
            )
        self._forks.append(
            self._new_forks(union_all([oversized.restrict(assigned), *existing_dfs]))
        )
        forks = self._forks_of(affected_keys)
        for df in existing_dfs:
            # The totals of the original range and its ancestors already include these rows.
            marked = with_expressions(df, _counted=f"length({PREFIX}) + {self._digits}")
            reassigned = checkpoint(self._place(marked, forks))
            self._append_rows(reassigned.drop("_counted"))
            self._append_totals(reassigned)
        return self._place(assigned, forks)

    def _new_forks(self, df: DataFrame) -> DataFrame:
        """Return these rows' ranges and any subranges that sampling estimates are over half full."""
        stride = max(1, self._capacity // _SAMPLED_ROWS)
        prefix_length = f"length({PREFIX})"
        is_sampled = f"pmod(xxhash64({KEY}), {stride}) = 0"
        max_length = (
            f"if({is_sampled}, length({KEY}) - {self._digits}, {prefix_length})"
        )
        lengths = with_expressions(
            df, _n=f"explode(sequence({prefix_length}, {max_length}, {self._digits}))"
        )
        prefixes = lengths.selectExpr(
            *quote_all(self.by),
            f"left({KEY}, _n) AS {PREFIX}",
            f"_n = {prefix_length} AS _full",
        )
        needs_split = (
            f"any(_full) OR 2 * {stride} * count(1) > {self._capacity} AS _crowded"
        )
        return (
            aggregate(prefixes, self.range_keys, needs_split)
            .filter("_crowded")
            .drop("_crowded")
        )

    def _append_rows(self, assigned: DataFrame) -> DataFrame:
        df = assigned.drop(KEY) if self._column else assigned
        return self._rows.append(
            df, lambda partials: self._merge(self._outside_forks(partials))
        )

    def _append_totals(self, assigned: DataFrame) -> DataFrame:
        """Append the rows' totals for each prefix of length ``_counted`` or longer."""
        keys = [*self.range_keys, KEY]
        lengths_expr = f"explode(sequence(_counted, length({PREFIX}), {self._digits}))"
        paths = with_expressions(
            self._tally(assigned, "min(_counted) AS _counted"), _n=lengths_expr
        )
        prefix_expr = f"left({PREFIX}, _n)"
        totals = self._sum(
            with_expressions(
                paths, **{KEY: prefix_expr, PREFIX: self._parent(prefix_expr)}
            ),
            keys,
        )
        return self._totals.append(totals, lambda partials: self._sum(partials, keys))
