"""Test ROC AUC against a brute-force pairwise calculation."""

import numpy as np
import pytest

from tallygrove.operators.curves import roc_auc, count_by_score

SCHEMA = "model INT, row_id INT, y_true INT, score DOUBLE"


def make_tied_predictions() -> list[tuple]:
    """Generate predictions skewed to one model, with nulls and about half the rows tied at one score."""
    rng = np.random.default_rng(0)
    scores = [0.5] * 6 + [0.0, -0.0, 1.0, None]
    return [
        (
            int(rng.random() < 0.02),
            int(row_id),
            [0, 0, 1, 1, 2, None][rng.integers(6)],
            scores[rng.integers(10)] if rng.random() < 0.8 else round(rng.random(), 2),
        )
        for row_id in rng.permutation(600)
    ]


def pairwise_auc(rows: list[tuple]) -> tuple:
    valid_rows = [row for row in rows if None not in row]
    positives = [
        (score, -row_id) for _, row_id, y_true, score in valid_rows if y_true == 1
    ]
    negatives = [
        (score, -row_id) for _, row_id, y_true, score in valid_rows if y_true != 1
    ]
    pairs = [(pos, neg) for pos in positives for neg in negatives]
    ordered_auc = np.mean([pos > neg for pos, neg in pairs])
    grouped_auc = np.mean([(1 + np.sign(pos[0] - neg[0])) / 2 for pos, neg in pairs])
    return len(positives), len(negatives), ordered_auc, grouped_auc


@pytest.mark.parametrize("by", [(), ("model",)])
def test_ordered_and_grouped_auc_handle_ties_spanning_many_ranges(
    spark, both_plans, by
):
    rows = make_tied_predictions()
    score_counts = count_by_score(
        spark.createDataFrame(rows, SCHEMA), by, order_by=["row_id"]
    )
    results = roc_auc(score_counts, by).collect()
    assert len(results) == 1 + len(by)
    for result in results:
        group_rows = [row for row in rows if not by or row[0] == result.model]
        assert result[-4:] == pytest.approx(pairwise_auc(group_rows), rel=1e-12)
