"""Tests for ROC AUC with row retractions, such as those caused by label corrections."""

import numpy as np
import pyarrow.compute as pc
import pytest
from pytest import approx

from tallygrove.operators.curves import roc_auc, count_by_score
from tallygrove.plans.monitoring.jobs import stream_auc_late_labels
from tallygrove.settings import LARGE_GROUP_ROWS, session_settings
from tallygrove.streaming.monitor import LateLabelAuc, union_predictions_and_labels
from tests.support import frame, records, count_written_rows

PREDICTIONS_SCHEMA = "prediction_id BIGINT, y_true BIGINT, y_pred BIGINT, score DOUBLE"


def make_daily_labels(spark, day: int, labels: dict):
    labels_df = frame(
        spark, "prediction_id BIGINT, y_true BIGINT", list(labels.items())
    )
    return labels_df.selectExpr(
        "*",
        f"TIMESTAMP'2026-01-0{day}' AS labelled_at",
        f"10 * prediction_id + {day} AS label_id",
    )


def pairwise_auc(labels: dict, scores: np.ndarray) -> tuple:
    positives = scores[[n for n, label in labels.items() if label == 1]]
    negatives = scores[[n for n, label in labels.items() if label not in (1, None)]]
    concordance = (1 + np.sign(positives[:, None] - negatives)) / 2
    return (
        len(positives),
        len(negatives),
        approx(concordance.mean() if concordance.size else 0, rel=1e-12),
    )


def test_auc_supports_frequency_weights_and_retractions(spark):
    rows = [
        (1, 0.9, 2),
        (1, 0.4, 1),
        (0, 0.4, 3),
        (0, 0.95, 1),
        (0, 0.95, -1),
        (0, 1.0, None),
    ]
    weighted_df = frame(spark, "y_true BIGINT, score DOUBLE, times INT", rows)
    assert records(roc_auc(count_by_score(weighted_df, weight="times"))) == [
        (3, 3, approx(7.5 / 9))
    ]


@pytest.mark.parametrize(
    "options", [{"order_by": ["prediction_id"]}, {"bins": 8}], ids=str
)
def test_auc_reflects_label_corrections_and_retractions_across_range_splits(
    spark, tmp_path, options
):
    rng = np.random.default_rng(0)
    scores = (rng.integers(8, size=200) + 0.5) / 8
    ranking_scores = scores - ("order_by" in options) * 1e-6 * np.arange(200)
    labels = dict(enumerate(rng.choice([0, 1, 2, None], 200)))
    predictions_df = frame(
        spark, PREDICTIONS_SCHEMA, [(n, labels[n], 0, scores[n]) for n in labels]
    )
    corrections = {n: rng.choice([0, 1, 2, None]) for n in range(0, 200, 2)}
    retractions = dict.fromkeys(range(200)) | {7: 1, 8: 0, 9: 0}
    for day, label_updates in enumerate([{3: 1}, corrections, retractions], 1):
        with session_settings(spark, {LARGE_GROUP_ROWS.key: 24}):
            report = LateLabelAuc(spark, tmp_path, **options)
        report.update(
            union_predictions_and_labels(
                predictions_df, make_daily_labels(spark, day, label_updates)
            )
        )
        labels |= label_updates
        assert records(report.result()) == [pairwise_auc(labels, ranking_scores)]


def test_label_correction_writes_one_state_row_regardless_of_state_size(
    spark, tmp_path
):
    scores = np.random.default_rng(0).random(4000)
    labels = {n: n % 2 for n in range(4000)}
    corrections = dict.fromkeys(range(0, 4000, 400), 1)
    predictions_df = frame(
        spark, PREDICTIONS_SCHEMA, [(n, labels[n], 0, scores[n]) for n in labels]
    )
    report = LateLabelAuc(spark, tmp_path)
    report.update(
        union_predictions_and_labels(predictions_df, make_daily_labels(spark, 1, {}))
    )
    counts_before = count_written_rows(tmp_path)
    report.update(
        union_predictions_and_labels(
            predictions_df.limit(0), make_daily_labels(spark, 2, corrections)
        )
    )
    assert (count_written_rows(tmp_path) - counts_before)["state_auc"] == len(
        corrections
    )
    assert records(report.result()) == [pairwise_auc(labels | corrections, scores)]
