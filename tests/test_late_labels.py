"""Tests for metric updates when ground-truth labels arrive late, are corrected or are retracted."""

import pyarrow.compute as pc
import pytest
from pytest import approx
from tallygrove.plans.monitoring.jobs import stream_monitor_late_labels
from tallygrove.streaming.monitor import LateLabelMonitor, union_predictions_and_labels
from tests.support import records

UNMATCHED_LABELS_SQL = "SELECT DISTINCT label_id FROM late_labels ANTI JOIN predictions USING (prediction_id)"


@pytest.mark.parametrize("by", [["k"], []])
def test_retractions_use_buffered_rows_before_reading_audit_table(
    spark, tmp_path, monkeypatch, by
):
    y_pred = "BIGINT(id IN (2, 6, 8, 9)) AS y_pred"
    preds_df = spark.range(10).selectExpr(
        "1 AS k", "id AS prediction_id", "0L AS y_true", y_pred
    )
    monitor = LateLabelMonitor(spark, tmp_path, by, window=2)
    reads = []
    read_audit = monitor.audit.result
    monkeypatch.setattr(
        monitor.audit, "result", lambda only: reads.append(1) or read_audit(only)
    )

    def apply_labels(ids: range, y_true: str, day: int) -> tuple:
        metadata = (
            f"TIMESTAMP'2026-01-0{day}' AS labelled_at",
            f"id + {day}00 AS label_id",
        )
        ids_df = spark.range(ids.start, ids.stop)
        labels_df = ids_df.selectExpr(
            "id AS prediction_id", *metadata, f"BIGINT({y_true}) AS y_true"
        )
        metrics_df = monitor.update(
            union_predictions_and_labels(preds_df, labels_df)
        ).result()
        return *records(metrics_df, "n_judged", "accuracy", "rolling_accuracy")[0], len(
            reads
        )

    assert apply_labels(range(0), "NULL", 1) == approx((10, 0.6, 0, 0))
    assert apply_labels(range(8, 10), "NULL", 2) == approx((8, 0.75, 0.5, 0))
    assert apply_labels(range(4, 8), "if(id < 6, 1, NULL)", 3) == approx((6, 0.5, 0, 1))
    assert apply_labels(range(9, 10), "1", 4) == approx((7, 4 / 7, 0.5, 1))
