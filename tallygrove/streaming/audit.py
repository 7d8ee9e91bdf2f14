"""Reconcile predictions with ground-truth labels that may be late, corrected or retracted."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tallygrove.operators.frames import with_expressions
from tallygrove.operators.ordering import get_last_n_rows
from tallygrove.sources.keyed import KeyedTable, KeySet
from tallygrove.sources.snapshots import SnapshotFolder
from tallygrove.streaming.base import StreamJob
from tallygrove.validation import require_columns

PREDICTION_COLUMNS = ("prediction_id", "y_true", "y_pred")
LABEL_COLUMNS = ("prediction_id", "labelled_at", "label_id", "y_true")

_PREDICTION_KEY = ["prediction_id"]
_LABEL_KEY = ["prediction_id", "label_id"]


def with_latest_truth(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace ``y_true`` with ``truth``, and add the ``relabelled`` and ``mismatch`` flags.

    The latest label, ordered by ``labelled_at`` and then ``label_id``, takes precedence even if it
    is NULL. A NULL ground truth or prediction counts as a mismatch.
    """
    latest_labels = get_last_n_rows(
        labels, 1, ["labelled_at", "label_id"], _PREDICTION_KEY
    )
    label_overrides = latest_labels.selectExpr(
        "prediction_id", "struct(y_true) AS _label"
    )
    resolved_df = with_expressions(
        predictions.join(label_overrides, _PREDICTION_KEY, "left"),
        y_true="if(_label IS NULL, y_true, _label.y_true)",
        relabelled="_label IS NOT NULL",
    )
    flagged_df = with_expressions(
        resolved_df, mismatch="coalesce(y_true != y_pred, true)"
    )
    return flagged_df.drop("_label").withColumnRenamed("y_true", "truth")


def _empty_labels(predictions: DataFrame) -> DataFrame:
    null_exprs = "NULL::TIMESTAMP_NTZ AS labelled_at", "NULL::BIGINT AS label_id"
    return predictions.limit(0).selectExpr("prediction_id", *null_exprs, "y_true")


class PredictionAudit(StreamJob):
    """Maintains the ``predictions`` and ``corrections`` tables and merges them on read.

    Predictions must have ``PREDICTION_COLUMNS`` and may have others. The job's input batches are
    labels with ``LABEL_COLUMNS``. Both tables are append-only: a batch writes only its new rows,
    and a replayed batch writes none. Labels with no matching prediction are also stored in
    ``unmatched_labels`` until that prediction arrives.
    """

    def __init__(self, spark: SparkSession, folder: str | SnapshotFolder):
        super().__init__(spark, folder, required_columns=LABEL_COLUMNS)
        self._predictions = KeyedTable(self.store, "predictions", _PREDICTION_KEY)
        self._labels = KeyedTable(self.store, "corrections", _PREDICTION_KEY)
        self._unmatched = KeyedTable(self.store, "unmatched_labels", _LABEL_KEY)

    def add_predictions(self, predictions: DataFrame) -> Self:
        """Insert deduplicated predictions with their original labels, and commit."""
        with self.store.transaction():
            self.enter(predictions)
        return self

    def result(self, keys: KeySet | None = None) -> DataFrame:
        """Return predictions resolved by ``with_latest_truth``, optionally filtered to ``keys``."""
        predictions = self.store.read("predictions")
        labels = (
            self.store.read("corrections")
            if self._labels.stored
            else _empty_labels(predictions)
        )
        return with_latest_truth(
            keys.restrict(predictions) if keys else predictions, labels
        )

    def unmatched_labels(self) -> DataFrame:
        """Return the labels that have no matching prediction."""
        return self.store.read("unmatched_labels")

    def enter(self, predictions: DataFrame) -> list[DataFrame]:
        """Insert new predictions in the next commit.

        Returns a lazily evaluated changelog of ``result``, where ``sign`` is 1 for inserted rows
        and -1 for retracted rows.
        """
        require_columns(predictions, PREDICTION_COLUMNS)
        keys = KeySet(predictions, _PREDICTION_KEY)
        new_df = predictions.dropDuplicates(_PREDICTION_KEY)
        if self._predictions.stored:
            new_df = new_df.join(
                self._predictions.lookup(keys), _PREDICTION_KEY, "anti"
            )
        added_df = self._predictions.append(new_df)
        pending_labels = _empty_labels(added_df)
        if self._labels.stored:
            pending_labels = self._labels.lookup(keys).join(
                added_df, _PREDICTION_KEY, "semi"
            )
            self._unmatched.remove(pending_labels)
        return [
            with_expressions(with_latest_truth(added_df, pending_labels), sign="1L")
        ]

    def correct(self, labels: DataFrame) -> list[DataFrame]:
        """Insert new labels in the next commit. Returns a changelog, as ``enter`` does."""
        typed_df = with_expressions(labels, labelled_at="labelled_at::TIMESTAMP_NTZ")
        incoming_df = typed_df.select(*LABEL_COLUMNS)
        keys = KeySet(labels, _PREDICTION_KEY)
        existing_df = self._labels.with_stored(keys, incoming_df.limit(0))
        added_df = self._labels.append(
            incoming_df.dropDuplicates(_LABEL_KEY).join(existing_df, _LABEL_KEY, "anti")
        )
        if not self._predictions.stored:
            self._unmatched.upsert(added_df)
            return []
        predictions = self._predictions.lookup(keys)
        self._unmatched.upsert(added_df.join(predictions, _PREDICTION_KEY, "anti"))
        affected_df = predictions.join(added_df, _PREDICTION_KEY, "semi")
        return [
            with_expressions(with_latest_truth(affected_df, existing_df), sign="-1L"),
            with_expressions(
                with_latest_truth(affected_df, existing_df.unionByName(added_df)),
                sign="1L",
            ),
        ]

    def _apply(self, df: DataFrame) -> None:
        self.correct(df)
