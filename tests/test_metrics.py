"""Test classification, regression and ranking metrics against hand-computed and pairwise results."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit
from pytest import approx

from tallygrove.operators import (
    classification,
    curves,
    impurity,
    training_logs,
    windows,
)
from tallygrove.operators.regression import error_percentiles, regression_scores
from tallygrove.plans.evaluation.jobs import (
    bootstrap_accuracy_interval,
    metric_roc_curve,
)
from tallygrove.plans.logs.jobs import model_comparison
from tallygrove.plans.monitoring.jobs import stream_auc_approx
from tallygrove.sources.snapshots import SnapshotFolder
from tallygrove.sources.tables import read_table
from tests.support import NAN, data_dir, frame, records


def predictions(spark, truths, predicted, kind="BIGINT", name="y_pred"):
    schema = f"id INT, y_true {kind}, {name} {'DOUBLE' if name == 'score' else kind}"
    return frame(
        spark, schema, [(n, *pair) for n, pair in enumerate(zip(truths, predicted))]
    )


def counts(spark, *args, **kwargs):
    return classification.confusion_counts(predictions(spark, *args, **kwargs))


def test_confusion_matrix_matches_known_values(spark):
    counts_df = counts(spark, [0, 1, 2, 0, 1, 2], [0, 2, 1, 0, 0, 2])
    assert [n for *_, n in records(classification.confusion_matrix(counts_df))] == [
        *(2, 0, 0),
        *(1, 0, 1),
        *(0, 1, 1),
    ]
    fixed_labels_df = classification.confusion_matrix(counts_df, labels=[5, 0])
    assert records(fixed_labels_df) == [(0, 0, 2), (0, 5, 0), (5, 0, 0), (5, 5, 0)]


def test_binary_scores_match_known_values(spark):
    scores = classification.class_scores(
        counts(spark, [1, 0, 1, 1, 0], [1, 0, 0, 1, 0])
    ).first()
    assert (scores.accuracy, scores.binary_precision) == (0.8, 1)
    assert (scores.binary_recall, scores.binary_f1) == approx((2 / 3, 0.8))
    assert (scores.macro_precision, scores.micro_f1) == approx((5 / 6, 0.8))


def test_handles_string_labels_and_absent_classes(spark):
    counts_df = counts(
        spark, ["cat", "dog", "dog", "eel"], ["cat", "cat", "dog", "eel"], "STRING"
    )
    options = {"labels": ["cat", "dog", "owl"], "zero_division": 1.0}
    assert records(classification.class_report(counts_df, **options)) == [
        ("cat", 1, 1, 0, 0.5, 1, approx(2 / 3)),
        ("dog", 1, 0, 1, 1, 0.5, approx(2 / 3)),
        ("owl", 0, 0, 0, 1, 1, 1),
    ]
    scores = classification.class_scores(counts_df, positive="cat", **options).first()
    assert (scores.n, scores.accuracy, scores.binary_precision) == (4, 0.75, 0.5)
    assert scores.macro_recall == approx(2.5 / 3)


def test_missing_labels_count_as_incorrect_even_when_both_are_missing(spark):
    df = predictions(spark, [1, NAN, None, 0], [1, NAN, None, NAN], "DOUBLE")
    assert records(classification.accuracy(df)) == [(4, 1, 0.25)]
    scores = classification.class_scores(
        classification.confusion_counts(df.limit(0))
    ).first()
    assert set(scores) == {0}


def test_regression_scores_match_known_values(spark):
    df = predictions(spark, [1, 2, 3, 4], [1, 2, 4, None], "DOUBLE")
    assert records(regression_scores(df)) == [
        approx((3, 1, 1 / 3, 3**-0.5, 1 / 3, 0.5))
    ]
    assert records(regression_scores(df, skip_missing=False)) == [(3, 1, *[None] * 4)]
    assert regression_scores(df.withColumn("y_true", lit(0.1))).first().r2 == 0


def test_roc_curve_and_auc_match_known_values(spark):
    df = predictions(spark, [0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8], name="score")
    curve_df = curves.roc_curve(curves.count_by_score(df, order_by=["id"]))
    assert records(curve_df) == [
        (0, None, 0, 0),
        (1, 0.8, 0, 0.5),
        (2, 0.4, 0.5, 0.5),
        (3, 0.35, 0.5, 1),
        (4, 0.1, 1, 1),
    ]
    assert curves.curve_area(curve_df.checkpoint(), "fpr", "tpr").first().area == 0.75


@pytest.mark.parametrize(("truths", "ordered"), [([1, 0], 1), ([0, 1], 0)])
def test_auc_ties_use_row_order_or_count_as_half(spark, truths, ordered):
    df = predictions(spark, truths, [0.5, 0.5], name="score")
    auc_df = curves.roc_auc(curves.count_by_score(df, order_by=["id"]))
    assert records(auc_df) == [(1, 1, ordered, 0.5)]
    assert curves.roc_curve(curves.count_by_score(df)).count() == 2


def test_auc_matches_pairwise_concordance_and_curve_area(spark, tiny_limits):
    rng = np.random.default_rng(0)
    truths = rng.integers(0, 3, 200)
    scores = (rng.random(200) + 0.3 * (truths == 1)).round(1)
    score_diffs = np.subtract.outer(scores[truths == 1], scores[truths != 1])
    expected = approx((score_diffs > 0).mean() + (score_diffs == 0).mean() / 2)
    counts_df = curves.count_by_score(predictions(spark, truths, scores, name="score"))
    assert curves.roc_auc(counts_df).first().auc_grouped == expected
    curve_df = curves.roc_curve(counts_df).checkpoint()
    assert (
        curves.curve_area(curve_df, "fpr", "tpr", order_by=["point_no"]).first().area
        == expected
    )


@pytest.mark.parametrize("tables", ["ordinary", "awkward"])
def test_binned_auc_error_is_bounded_by_near_ties(spark, awkward_dir, tables):
    input_dir = awkward_dir if tables == "awkward" else data_dir("sf0.01")
    predictions_pdf = read_table(spark, input_dir, "predictions").toArrow().to_pandas()
    actual = stream_auc_approx(spark, input_dir).collect()
    assert len(actual) == predictions_pdf.model_id.nunique()
    for row in actual:
        model_pdf = predictions_pdf[predictions_pdf.model_id == row.model_id].dropna(
            subset=["y_true", "score"]
        )
        score_diffs = np.subtract.outer(
            *(
                model_pdf.score[mask].to_numpy()
                for mask in (model_pdf.y_true == 1, model_pdf.y_true != 1)
            )
        )
        assert (row.n_positive, row.n_negative) == score_diffs.shape
        if score_diffs.size == 0:
            assert row.auc == 0
        else:
            near_tie_rate = ((score_diffs != 0) & (abs(score_diffs) <= 0.001)).mean()
            assert row.auc == approx(
                (np.sign(score_diffs).mean() + 1) / 2, abs=near_tie_rate / 2 + 1e-12
            )


@pytest.mark.parametrize("tables", ["ordinary", "awkward"])
def test_accuracy_intervals_are_deterministic_and_near_normal_approximation(
    spark, awkward_dir, tables
):
    input_dir = awkward_dir if tables == "awkward" else data_dir("sf0.01")
    intervals = records(bootstrap_accuracy_interval(spark, input_dir))
    assert intervals == records(bootstrap_accuracy_interval(spark, input_dir))
    assert any(n * p * (1 - p) >= 25 for _, n, p, *_ in intervals)
    for _, n, p, lower, upper in intervals:
        assert 0 <= lower <= upper <= 1
        std_error = (p * (1 - p) / n) ** 0.5
        if p in (0, 1) or n * p * (1 - p) >= 25:
            assert (lower, upper) == approx(
                (p - 1.96 * std_error, p + 1.96 * std_error), abs=std_error
            )


def test_rolling_accuracy_matches_known_values(spark):
    rolling_df = windows.rolling_accuracy(
        predictions(spark, [1] * 5, [1, 0, 0, 1, 1]), 3, ["id"]
    )
    assert [row[-1] for row in records(rolling_df)] == approx(
        [1, 1 / 2, 1 / 3, 1 / 3, 2 / 3]
    )


def test_impurity_and_split_gain_match_known_values(spark):
    groups = {
        "even": [0, 0, 1, 1],
        "none": [None],
        "pure": [0, 0, None, None],
        "three": [0, 1, 2],
    }
    rows = [(g, n, label) for g in groups for n, label in enumerate(groups[g])]
    df = frame(spark, "g STRING, n INT, label INT", rows)
    assert records(impurity.label_impurity(df, "label", ["g"])) == [
        ("even", 4, 2, 0.5, 1),
        ("none", 0, 0, 0, 0),
        ("pure", 2, 1, 0, 0),
        ("three", 3, 3, approx(2 / 3), approx(np.log2(3))),
    ]
    assert records(impurity.split_gain(df, "label", col("n") < 2, ["g"])) == [
        ("even", 2, 2, 0.5, 1),
        ("none", 1, 0, 0, 0),
        ("pure", 2, 2, 0, 0),
        ("three", 2, 1, approx(1 / 3), approx(np.log2(3) - 2 / 3)),
    ]


def test_reports_models_and_runs_with_no_output_rows(spark, awkward_dir, tmp_path):
    metric_roc_curve(spark, awkward_dir, tmp_path)
    model_comparison(spark, awkward_dir, tmp_path)
    reports = SnapshotFolder(spark, tmp_path)
    assert records(reports.read("one_sided")) == [
        (1, 1, 0),
        (2, 0, 0),
        (3, 0, 0),
        (4, 0, 1),
    ]
    assert records(reports.read("not_comparable")) == [
        (2, 3, "random_forest"),
        *((5, chunk_no, "decision_tree") for chunk_no in range(1, 5)),
        (9, 1, "random_forest"),
    ]


def test_rejects_invalid_arguments(spark, awkward_dir):
    df = predictions(spark, [1], [1])
    log_df = read_table(spark, awkward_dir, "training_logs")
    counts_df = classification.confusion_counts(df)
    for invalid_call in (
        lambda: classification.class_scores(counts_df, averages=["weighted"]),
        lambda: classification.confusion_matrix(counts_df, labels=[1, 1]),
        lambda: classification.accuracy(df, truth="absent"),
        lambda: classification.accuracy_interval(df, seed=1, confidence=95),
        lambda: error_percentiles(df, [-1]),
        lambda: windows.rolling_accuracy(df, 0, ["id"]),
        lambda: windows.rolling_quantiles(df, "y_true", 0, "id", ["id"]),
        lambda: training_logs.metric_series(log_df, ["loss"], ["chunk"]),
    ):
        with pytest.raises(ValueError):
            invalid_call()
