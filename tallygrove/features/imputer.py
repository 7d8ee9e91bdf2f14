"""Missing value imputation."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame

from tallygrove.features.history import FitHistory
from tallygrove.features.running_fills import MedianBrackets, ModeLeads
from tallygrove.features.scalers import (
    ColumnStates,
    compute_column_states,
    merge_states,
)
from tallygrove.features.stages import FittedStep, IncrementalStep
from tallygrove.functions.expressions import literal, present
from tallygrove.operators.frames import to_long, with_expressions
from tallygrove.operators.quantiles import exact_quantiles, modes, value_counts
from tallygrove.sources.snapshots import StoredTable
from tallygrove.validation import require, require_choice, require_numeric

STRATEGIES = ("mean", "median", "most_frequent", "constant")

# Maximum number of chunks whose value counts are stored separately. The next chunk triggers
# compaction, and each chunk is compacted only once.
_UNMERGED_CHUNKS = 16

_Summary = ColumnStates | StoredTable | None


def _merge_last_parts(counts: StoredTable, n_parts: int) -> StoredTable:
    recent_df = replace(counts, paths=counts.paths[-n_parts:]).rows
    merged = StoredTable.write(
        value_counts(recent_df, "value", ["feature"], weight="weight")
    )
    return merged.after(replace(counts, paths=counts.paths[:-n_parts]))


@dataclass(eq=False)
class Imputer(IncrementalStep):
    """Replace NULL and NaN with the column's mean, exact median or mode, or with ``fill_value``.

    Mode ties resolve to the smallest value, and a column with no values is filled with 0.
    The median and mode strategies store value counts so that incremental updates stay exact. The
    median strategy rescans them only when the median leaves its tracked range, and the mode
    strategy looks up only values that could become the new mode.
    """

    columns: Sequence[str]
    strategy: str = "mean"
    fill_value: float | None = None

    def __post_init__(self):
        super().__post_init__()
        require_choice("strategy", self.strategy, STRATEGIES)
        missing_fill_value = self.strategy == "constant" and self.fill_value is None
        require(not missing_fill_value, "the strategy 'constant' needs a fill_value")

    @property
    def _counts_values(self) -> bool:
        return self.strategy in ("median", "most_frequent")

    def _fit(self, rows: DataFrame) -> "ImputerModel":
        if not self._counts_values:
            return self.partial_fit(rows)
        fills = self._fills(to_long(rows, self.columns))
        return ImputerModel(
            fills, history=FitHistory(summarise=partial(self.summarise, rows))
        )

    def summarise(self, rows: DataFrame) -> _Summary:
        require_numeric(rows, self.columns)
        if self._counts_values:
            values = to_long(rows, self.columns)
            return StoredTable.write(value_counts(values, "value", ["feature"]))
        return (
            compute_column_states(rows, self.columns)
            if self.strategy == "mean"
            else None
        )

    def absorb(self, summary: _Summary, model: "ImputerModel | None") -> "ImputerModel":
        if model is not None:
            require(
                set(model.fills) == set(self.columns), f"fitted on {list(model.fills)}"
            )
        if self.strategy == "constant":
            return ImputerModel(dict.fromkeys(self.columns, float(self.fill_value)))
        if self.strategy == "mean":
            states = merge_states(model and model.states, summary)
            return ImputerModel(
                {name: state.mean for name, state in states.items()}, states
            )
        history = model and model.history.table()
        tracker_class = MedianBrackets if self.strategy == "median" else ModeLeads
        tracker = tracker_class.after(summary, history, model and model.running)
        counts = summary.after(history)
        n_unmerged = 1 + (model.unmerged_chunks if model else 0)
        if n_unmerged > _UNMERGED_CHUNKS:
            counts = _merge_last_parts(counts, n_unmerged)
            n_unmerged = 0
        return ImputerModel(
            self._or_zero(tracker.fills), None, FitHistory(counts), tracker, n_unmerged
        )

    def _fills(self, values: DataFrame) -> dict[str, float]:
        if self.strategy == "median":
            fills_df = exact_quantiles(
                values, "value", {"fill": 0.5}, ["feature"], few_groups=True
            )
        else:
            fills_df = modes(values, ["value"], ["feature"]).withColumnRenamed(
                "value_mode", "fill"
            )
        return self._or_zero(
            dict(fills_df.selectExpr("feature", "coalesce(fill, 0D)").collect())
        )

    def _or_zero(self, fills: Mapping[str, float]) -> dict[str, float]:
        return {name: fills.get(name, 0.0) for name in self.columns}


@dataclass(eq=False)
class ImputerModel(FittedStep):
    """A fitted ``Imputer``, holding the fill values and the state needed to update them."""

    fills: Mapping[str, float]
    states: ColumnStates | None = None
    history: FitHistory = FitHistory()
    running: MedianBrackets | ModeLeads | None = None
    unmerged_chunks: int = 0

    def _transform(self, rows: DataFrame) -> DataFrame:
        require_numeric(rows, self.fills)
        fill_exprs = {
            c: f"coalesce({present(c)}, {literal(fill)})"
            for c, fill in self.fills.items()
        }
        return with_expressions(rows, **fill_exprs)
