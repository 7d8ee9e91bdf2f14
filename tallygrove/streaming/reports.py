"""Result tables that are updated incrementally after every batch."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallygrove.functions.expressions import literal, quote_all
from tallygrove.operators.frames import to_long, with_expressions
from tallygrove.operators.joins import null_safe_join
from tallygrove.sources.keyed import KeyedTable, KeySet
from tallygrove.sources.snapshots import SnapshotFolder
from tallygrove.streaming.accumulators import (
    Accumulator,
    WindowAccumulator,
    validate_accumulators,
)
from tallygrove.streaming.base import StreamJob
from tallygrove.streaming.states import create_stored_state
from tallygrove.streaming.windows import stream_window_updates
from tallygrove.validation import require
from tallygrove.workspace import checkpoint, run_in_parallel


class Report(StreamJob):
    """A job that maintains the ``result`` table, writing only the groups that a batch changes."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | SnapshotFolder,
        by: Sequence[str],
        required_columns: Sequence[str] = (),
    ):
        super().__init__(spark, folder, required_columns)
        self.by = list(by)
        self._result = KeyedTable(self.store, "result", by)

    def result(self) -> DataFrame:
        """Return the report as of the last commit. Its files are retained until two commits later."""
        return self.store.read("result")


class RunningReport(Report):
    """Maintain accumulators for each ``by`` group and upsert their results after each batch.

    Results are joined on the group keys or, if ``stacked``, unioned with their name in a ``metric``
    column. Any ``features`` columns are first unpivoted into ``feature`` and ``value``, and
    ``feature`` is added to the group keys. State is stored as tables in the job's folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | SnapshotFolder,
        metrics: Mapping[str, Accumulator],
        by: Sequence[str] = (),
        *,
        features: Sequence[str] = (),
        stacked: bool = False,
    ):
        validate_accumulators(metrics)
        require(bool(metrics), "a report needs at least one metric")
        n_multi_row_metrics = sum(
            bool(metric.result_keys) for metric in metrics.values()
        )
        require(
            stacked or n_multi_row_metrics <= 1,
            "only one metric may give several rows per group",
        )
        super().__init__(spark, folder, [*by, "feature"] if features else by, features)
        self.metrics = metrics
        self.features = features
        self.stacked = stacked
        self._states = {
            n: create_stored_state(self.store, n, metrics[n], self.by) for n in metrics
        }

    def reset(self) -> None:
        """Clear all metric state and results. A stream resumes from its current offsets."""
        with self.store.transaction():
            for table in (*self._states.values(), self._result):
                table.clear()

    def _apply(self, df: DataFrame) -> None:
        self._result.upsert(self._report(self._results(df)))

    def _by_feature(self, df: DataFrame) -> DataFrame:
        if not self.features:
            return df
        return to_long(
            df, self.features, [c for c in df.columns if c not in self.features]
        )

    def _results(self, df: DataFrame) -> dict[str, DataFrame]:
        """Add a batch to each state and return the updated results for the affected groups."""
        df = self._by_feature(df)
        affected_keys = KeySet(df, self.by)
        states = self._states.values()
        results = run_in_parallel(
            self.spark, lambda state: state.add(df, affected_keys), states
        )
        return dict(zip(self._states, results))

    def _report(self, results: Mapping[str, DataFrame]) -> DataFrame:
        if self.stacked:
            metric_dfs = (
                with_expressions(df, metric=literal(name))
                for name, df in results.items()
            )
            return reduce(
                partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
            )
        # A multi-row metric goes on the left of the join, so the others repeat on each of its rows.
        first, *others = sorted(
            self.metrics, key=lambda name: not self.metrics[name].result_keys
        )
        report = results[first]
        for name in others:
            report = null_safe_join(report, results[name], self.by, "left")
        return report


class _StatefulStreamJob(StreamJob):
    """A job that receives the updated rows from a stateful streaming operator."""

    output_mode = "update"

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Spark advances its state only if the batch is fully materialized, including on replay.
        super().process_batch(checkpoint(batch), batch_id)


class WindowReport(_StatefulStreamJob, RunningReport):
    """A streaming ``RunningReport`` that keeps its rolling windows in Spark's state store.

    A batch loads and saves only the windows of its own groups, regardless of the total group count.
    Non-windowed metrics still use state tables, and both kinds are published in a single commit.
    """

    def __init__(self, *args, **options):
        super().__init__(*args, **options)
        self._windows = {
            n: m for n, m in self.metrics.items() if isinstance(m, WindowAccumulator)
        }
        require(bool(self._windows), "a window report needs a metric with a window")
        self._states = {
            n: state for n, state in self._states.items() if n not in self._windows
        }
        self._query: StreamingQuery | None = None

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        self._query = super().start(stream, **trigger)
        return self._query

    def update(self, df: DataFrame) -> Self:
        raise TypeError(
            "only a stream reaches Spark's state; give tables to a RunningReport"
        )

    def reset(self) -> None:
        require(
            not (self._query and self._query.isActive), "stop the stream before a reset"
        )
        with self.store.transaction():
            super().reset()
            self.store.values["generation"] = self.store.values.get("generation", 0) + 1

    def _prepared(self, stream: DataFrame) -> DataFrame:
        """Return the updated windows as structs, unioned with the input rows if needed downstream."""
        generation = self.store.values.get("generation", 0)
        windows = stream_window_updates(
            self._by_feature(stream), self._windows, self.by, generation
        )
        changes = windows.selectExpr("struct(*) AS _window")
        if self._states or self.features:
            return changes.unionByName(stream, allowMissingColumns=True)
        return changes

    def _accepts(self, df: DataFrame) -> bool:
        return super()._accepts(df.filter("_window IS NULL") if self.features else df)

    def _results(self, df: DataFrame) -> dict[str, DataFrame]:
        results = super()._results(df.filter("_window IS NULL").drop("_window"))
        for name, metric in self._windows.items():
            windows = df.select("_window.*").filter(f"_metric = {literal(name)}")
            values = windows.selectExpr(
                *quote_all(self.by), "explode_outer(_values) AS value"
            )
            results[name] = metric.result(values, self.by)
        return results


class AggregateReport(_StatefulStreamJob, Report):
    """Upsert the updated rows of a streaming aggregation whose state is managed by Spark."""

    def _apply(self, df: DataFrame) -> None:
        self._result.upsert(df)
