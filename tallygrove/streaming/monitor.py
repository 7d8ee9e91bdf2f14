"""Metrics for deployed classifiers, updated as ground-truth labels arrive or change.

A label retracts the previous version of its prediction from the counts and adds the new version.
Superseded labels therefore have no effect, and a batch's cost scales with the rows it changes.

Retracting a label also moves an older prediction back into the rolling window. Each group therefore
buffers twice the window size, and reads the audit table only when retractions exhaust the surplus.

For ROC AUC, a relabelled prediction retracts its concordant pairs under the old class and adds
those under the new class. This reads only the scores neighbouring its own.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tallygrove.functions.expressions import quote_all
from tallygrove.operators.classification import AVERAGES, Label, class_scores
from tallygrove.operators.frames import aggregate, union_all, with_expressions
from tallygrove.operators.joins import (
    join_lookup,
    null_safe_join,
    checkpoint_and_measure,
)
from tallygrove.operators.ordering import get_last_n_rows
from tallygrove.sources.keyed import KeyedTable, KeySet
from tallygrove.sources.snapshots import SnapshotFolder
from tallygrove.sources.tables import SOURCE_FILE
from tallygrove.streaming.accumulators import RocAuc
from tallygrove.streaming.audit import (
    LABEL_COLUMNS,
    PREDICTION_COLUMNS,
    PredictionAudit,
)
from tallygrove.streaming.reports import Report
from tallygrove.streaming.states import create_stored_state
from tallygrove.validation import require, require_choice, require_columns
from tallygrove.workspace import checkpoint, run_in_parallel

_OUTCOME_COLUMNS = ("prediction_id", "mismatch")
_WINDOW_COUNT_EXPR = "coalesce(array_size(latest), 0)"


def union_predictions_and_labels(
    predictions: DataFrame, labels: DataFrame
) -> DataFrame:
    """Union two streams or two tables into the input for ``LateLabelMonitor`` or ``LateLabelAuc``."""
    require_columns(predictions, PREDICTION_COLUMNS)
    require_columns(labels, LABEL_COLUMNS)
    prediction_structs = predictions.drop(SOURCE_FILE).selectExpr(
        "struct(*) AS prediction"
    )
    label_structs = labels.selectExpr(f"struct({', '.join(LABEL_COLUMNS)}) AS label")
    return prediction_structs.unionByName(label_structs, allowMissingColumns=True)


class _AuditedReport(Report):
    """A report on ``union_predictions_and_labels`` output, committed atomically with its ``audit``."""

    def __init__(
        self, spark: SparkSession, folder: str | SnapshotFolder, by: Sequence[str]
    ):
        super().__init__(spark, folder, by, required_columns=["prediction", "label"])
        self.audit = PredictionAudit(spark, self.store)

    def _changes(self, df: DataFrame) -> DataFrame:
        """Record a batch in the audit and return added and retracted rows, marked by ``sign``."""
        predictions, labels = (
            df.filter(f"{column} IS NOT NULL").select(f"{column}.*")
            for column in self.required_columns
        )
        return checkpoint(
            union_all(self.audit.enter(predictions) + self.audit.correct(labels))
        )


class LateLabelMonitor(_AuditedReport):
    """Upsert each group's metrics as ``union_predictions_and_labels`` rows arrive, in any order.

    The result counts ``n`` predictions, of which ``n_relabelled`` have received labels and
    ``n_judged`` have ground truth. Rows with ground truth determine ``accuracy``,
    ``rolling_accuracy`` over the ``window`` highest ids, and the ``averages`` of precision, recall
    and F1; each is 0 if there are no such rows. A null prediction counts as incorrect for both
    accuracies and is excluded from the other metrics. Duplicates are counted once.

    ``audit`` holds the individual predictions and any labels not yet matched to a prediction.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | SnapshotFolder,
        by: Sequence[str] = (),
        *,
        window: int = 100,
        averages: Sequence[str] = ("macro",),
    ):
        require(window >= 1, f"the window size must be at least 1, got {window}")
        for average in averages:
            require_choice("average", average, AVERAGES)
        super().__init__(spark, folder, by)
        self.window, self.averages = window, averages
        self._counts = KeyedTable(self.store, "counts", by)
        self._latest = KeyedTable(self.store, "latest", by)

    def _apply(self, df: DataFrame) -> None:
        changes = self._changes(df)
        affected_keys = KeySet(changes, self.by)
        scores, latest = run_in_parallel(
            self.spark,
            lambda step: step(changes, affected_keys),
            [self._scores, self._slide],
        )
        groups = self._refilled(null_safe_join(scores, latest, self.by, "left"))
        # All labelled predictions from this id onward are buffered. NULL if there are no older ones.
        floor_expr = f"if({_WINDOW_COUNT_EXPR} < n_judged, element_at(latest, -1).prediction_id, NULL) AS floor"
        self._latest.upsert(
            groups.selectExpr(*quote_all(self.by), "latest", floor_expr), affected_keys
        )
        outcomes_expr = f"slice(latest.mismatch, 1, {self.window})"
        accuracy_expr = f"try_divide(array_size(array_remove({outcomes_expr}, true)), array_size({outcomes_expr}))"
        metrics_df = with_expressions(
            groups, rolling_accuracy=f"coalesce({accuracy_expr}, 0D)"
        )
        self._result.upsert(metrics_df.drop("latest"), affected_keys)

    def _scores(self, changes: DataFrame, affected_keys: KeySet) -> DataFrame:
        """Apply the changes to the confusion matrix and compute metrics for the affected groups."""
        cell_keys = [*self.by, "truth", "y_pred"]
        delta_exprs = "sign AS n", "sign * INT(relabelled) AS n_relabelled"
        sum_exprs = "sum(n) AS n", "sum(n_relabelled) AS n_relabelled"
        combined = self._counts.with_stored(
            affected_keys, changes.selectExpr(*quote_all(cell_keys), *delta_exprs)
        )
        counts = self._counts.upsert(
            aggregate(combined, cell_keys, *sum_exprs).filter("n > 0"), affected_keys
        )
        labelled_counts = counts.selectExpr(
            *quote_all(self.by),
            "if(y_pred IS NULL, NULL, truth) AS true_class",
            "if(truth IS NULL, NULL, y_pred) AS predicted_class",
            "if(truth IS NULL, 0L, n) AS n",
        )
        scores = class_scores(labelled_counts, self.by, averages=self.averages)
        group_sizes = aggregate(counts, self.by, *sum_exprs).fillna(
            0, ["n", "n_relabelled"]
        )
        return null_safe_join(
            group_sizes, scores.withColumnRenamed("n", "n_judged"), self.by
        )

    def _slide(self, changes: DataFrame, affected_keys: KeySet) -> DataFrame:
        """Compute the ``latest`` labelled predictions using only the stored buffer and the changes."""
        columns = quote_all([*self.by, *_OUTCOME_COLUMNS, "sign"])
        labelled = changes.filter("truth IS NOT NULL")
        if self._latest.stored:
            buffers = checkpoint(self._latest.lookup(affected_keys))
            with_floor = join_lookup(labelled, buffers.drop("latest"), self.by, "left")
            in_range_changes = with_floor.filter(
                "floor IS NULL OR prediction_id >= floor"
            ).select(columns)
            buffered_outcomes = buffers.selectExpr(
                *quote_all(self.by), "inline(latest)", "1L AS sign"
            )
            labelled = in_range_changes.unionByName(buffered_outcomes)
        net_counts = aggregate(
            labelled, [*self.by, *_OUTCOME_COLUMNS], "sum(sign) AS sign"
        )
        return self._gather(net_counts.filter("sign > 0"))

    def _gather(self, labelled: DataFrame) -> DataFrame:
        outcomes = labelled.select(quote_all([*self.by, *_OUTCOME_COLUMNS]))
        latest_outcomes = get_last_n_rows(
            outcomes, 2 * self.window, ["prediction_id"], self.by
        )
        latest_expr = f"sort_array(collect_list(struct({', '.join(_OUTCOME_COLUMNS)})), false) AS latest"
        return aggregate(latest_outcomes, self.by, latest_expr)

    def _refilled(self, groups: DataFrame) -> DataFrame:
        """Backfill ``latest`` from the audit for groups whose buffer no longer covers the window."""
        needs_backfill = f"{_WINDOW_COUNT_EXPR} < least({self.window}, n_judged)"
        measured = checkpoint_and_measure(groups, short=f"count_if({needs_backfill})")
        if not measured.facts["short"]:
            return measured.frame
        incomplete = measured.frame.filter(needs_backfill).drop("latest")
        backfill = self._gather(
            self.audit.result(KeySet(incomplete, self.by)).filter("truth IS NOT NULL")
        )
        complete = measured.frame.filter(f"NOT ({needs_backfill})")
        return checkpoint(
            complete.unionByName(null_safe_join(incomplete, backfill, self.by))
        )


class LateLabelAuc(_AuditedReport):
    """Upsert each group's ROC AUC as ``union_predictions_and_labels`` rows arrive.

    The result and options match ``RocAuc``, using each prediction's latest ground truth. A
    prediction without ground truth or a ``score`` counts toward neither class, but its group still
    appears in the result. Duplicates are counted once, and the result is independent of arrival
    order and batch boundaries.

    A label writes at most one score to the state, regardless of its group's size.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | SnapshotFolder,
        by: Sequence[str] = (),
        *,
        order_by: Sequence[str] = (),
        bins: int | None = None,
        score: str = "score",
        positive: Label = 1,
    ):
        metric = RocAuc(order_by=order_by, bins=bins, score=score, positive=positive)
        signed_metric = replace(metric, truth="truth", weight="sign")
        super().__init__(spark, folder, by)
        self._state = create_stored_state(self.store, "auc", signed_metric, self.by)

    def _apply(self, df: DataFrame) -> None:
        changes = self._changes(df)
        self._result.upsert(self._state.add(changes, KeySet(changes, self.by)))
