"""Training log and running metrics for a stream trainer."""

import time
from collections.abc import Callable, Mapping
from contextlib import ExitStack
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tallygrove.functions.expressions import over, quote, quote_all
from tallygrove.operators.classification import accuracy
from tallygrove.operators.frames import (
    aggregate,
    create_local_frame,
    union_all,
    with_expressions,
)
from tallygrove.sources.keyed import KeySet
from tallygrove.sources.snapshots import SnapshotFolder
from tallygrove.streaming.accumulators import Accumulator, validate_accumulators
from tallygrove.streaming.states import create_stored_state
from tallygrove.streaming.versions import ModelVersion
from tallygrove.workspace import cached, run_in_parallel

_MODEL_KEY = ["model"]

_SCHEMA = (
    "model STRING, entry_no INT, chunk INT, phase STRING, version INT, chunk_size BIGINT, "
    "rows_seen BIGINT, n_features INT, memory_bytes BIGINT, train_time_sec DOUBLE, "
    "score_time_sec DOUBLE, chunk_accuracy DOUBLE, cumulative_accuracy DOUBLE, "
    "holdout_accuracy DOUBLE, delivery INT, revision INT"
)

_BYTES_PER_NUMBER = 8


@dataclass(frozen=True)
class LogEntry:
    """Metadata for one model version's predictions on a chunk.

    ``seconds`` maps each classifier being logged to the time it has already spent on the chunk.
    """

    chunk: int | None
    delivery: int | None
    revision: int
    phase: str
    version: ModelVersion
    seconds: Mapping[str, float]
    holdout_accuracy: Mapping[str, float] = field(default_factory=dict)


class TrainingLog:
    """A log with one row per model and predicted chunk.

    The ``fit`` and ``score`` phases share entry numbering and metrics, while ``rows_seen`` and
    ``cumulative_accuracy`` accumulate per phase. Timings are measured per chunk and model, and
    include prediction time. ``memory_bytes`` is the size of the chunk as a matrix of its features
    and label, or NULL if ``track_memory`` is disabled. Each metric adds a column with its name:
    a struct, or an array of structs if the metric returns multiple rows.

    The log is append-only. When a ``delivery`` reopens a chunk, its entries are appended again
    with the same entry numbers and a higher ``revision``.
    """

    def __init__(
        self,
        store: SnapshotFolder,
        label: str,
        metrics: Mapping[str, Accumulator],
        track_memory: bool,
    ):
        validate_accumulators(metrics)
        self.store = store
        self.label = label
        self.metrics = metrics
        self.track_memory = track_memory
        self._states = {
            name: create_stored_state(store, name, metrics[name], _MODEL_KEY)
            for name in metrics
        }

    @property
    def n_entries(self) -> int:
        return self.store.values.get("n_entries", 0)

    def rows(self, include_superseded: bool = False) -> DataFrame:
        """Return the entries as of the last commit, optionally including superseded revisions."""
        log_df = self.store.read("log")
        if include_superseded or "revision" not in self.store.values:
            return log_df
        revisions_df = with_expressions(
            log_df, _last=f"max(revision) {over([*_MODEL_KEY, 'entry_no'])}"
        )
        return revisions_df.filter("revision = _last").drop("_last")

    def clear(self) -> None:
        """Remove all entries and metric states at the next commit."""
        for state in self._states.values():
            state.clear()
        if self.n_entries:
            self.store.put("log", self.rows().limit(0))
        self.store.values.update(n_entries=0, totals={})

    def record(self, entry: LogEntry, predict: Callable[[str], DataFrame]) -> None:
        """Log an entry. ``predict`` returns the named classifier's predictions for the chunk."""
        self.store.values["n_entries"] = self.n_entries + 1
        records, prediction_dfs = [], []
        with ExitStack() as cache_stack:
            for model_name, seconds in entry.seconds.items():
                start_time = time.perf_counter() - seconds
                prediction_dfs.append(
                    with_expressions(predict(model_name), entry_no=str(self.n_entries))
                )
                if self.metrics:
                    cache_stack.enter_context(cached(prediction_dfs[-1]))
                record = self._count(entry, model_name, prediction_dfs[-1])
                timing_column = (
                    "train_time_sec" if entry.phase == "fit" else "score_time_sec"
                )
                records.append(
                    record | {timing_column: time.perf_counter() - start_time}
                )
            metric_dfs = run_in_parallel(
                self.store.spark,
                lambda name: self._measure(name, union_all(prediction_dfs)),
                self.metrics,
            )
        log_df = create_local_frame(self.store.spark, records, _SCHEMA)
        for metric_df in metric_dfs:
            log_df = log_df.join(metric_df, _MODEL_KEY, "left")
        self.store.append("log", log_df)

    def _count(
        self, entry: LogEntry, model_name: str, predictions_df: DataFrame
    ) -> dict:
        stats = accuracy(
            predictions_df, truth=self.label, prediction="prediction"
        ).first()
        totals = self.store.values.setdefault("totals", {})
        totals_key = f"{entry.phase} {model_name}"
        n_seen, n_correct = totals.get(totals_key, (0, 0))
        n_seen, n_correct = totals[totals_key] = [
            n_seen + stats.n,
            n_correct + stats.n_correct,
        ]
        n_features = entry.version.feature_count(model_name)
        report_memory = self.track_memory and n_features is not None
        return {
            "model": model_name,
            "entry_no": self.n_entries,
            "chunk": entry.chunk,
            "phase": entry.phase,
            "version": entry.version.number,
            "chunk_size": stats.n,
            "rows_seen": n_seen,
            "n_features": n_features,
            "memory_bytes": (
                stats.n * (n_features + 1) * _BYTES_PER_NUMBER
                if report_memory
                else None
            ),
            "chunk_accuracy": stats.accuracy,
            "cumulative_accuracy": n_correct / n_seen if n_seen else None,
            "holdout_accuracy": entry.holdout_accuracy.get(model_name),
            "delivery": entry.delivery,
            "revision": entry.revision,
        }

    def _measure(self, name: str, predictions_df: DataFrame) -> DataFrame:
        """Update a metric's stored state and return its column for the log."""
        # There are only a few models, so treat all keys as affected.
        result_df = self._states[name].add(predictions_df, KeySet(predictions_df, []))
        struct_expr = f"struct({', '.join(quote_all(c for c in result_df.columns if c not in _MODEL_KEY))})"
        if self.metrics[name].result_keys:
            return aggregate(
                result_df,
                _MODEL_KEY,
                f"sort_array(collect_list({struct_expr})) AS {quote(name)}",
            )
        return result_df.selectExpr(*_MODEL_KEY, f"{struct_expr} AS {quote(name)}")
