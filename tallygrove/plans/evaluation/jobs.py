"""Evaluation jobs for deployed classifiers and regressors. Metrics include duplicate rows."""

from pyspark.sql import DataFrame, SparkSession

from tallygrove.operators import classification, curves, regression, windows
from tallygrove.operators.classification import AVERAGES, SCORES
from tallygrove.operators.frames import with_expressions
from tallygrove.plans.common import SEED, resolve_output_dir, publish
from tallygrove.sources.tables import read_table
from tallygrove.streaming.audit import PredictionAudit

_MODEL_KEY = ["model_id"]
_REGRESSOR_KEY = ["regressor_id"]


def _predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "predictions")


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return classification.confusion_counts(_predictions(spark, data_dir), _MODEL_KEY)


def metric_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full confusion matrix for each classifier."""
    return classification.confusion_matrix(_counts(spark, data_dir), _MODEL_KEY)


def metric_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-chunk and cumulative accuracy for each classifier."""
    accuracy_df = classification.accuracy(
        _predictions(spark, data_dir), [*_MODEL_KEY, "chunk"]
    )
    return classification.with_cumulative_accuracy(accuracy_df, "chunk", _MODEL_KEY)


def metric_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall and F1 for each classifier."""
    return classification.class_report(_counts(spark, data_dir), _MODEL_KEY)


def metric_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute binary, macro and micro precision, recall and F1 for each classifier."""
    stack_args = ", ".join(
        f"'{avg}', " + ", ".join(f"{avg}_{score}" for score in SCORES)
        for avg in AVERAGES
    )
    return classification.class_scores(_counts(spark, data_dir), _MODEL_KEY).selectExpr(
        *_MODEL_KEY,
        f"stack({len(AVERAGES)}, {stack_args}) AS (average, precision_score, recall_score, f1_score)",
    )


def metric_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics per regressor. ``strict_mse`` is NULL if any value is missing."""
    scores_df = regression.regression_scores(
        read_table(spark, data_dir, "forecasts"), _REGRESSOR_KEY
    )
    return with_expressions(scores_df, strict_mse="if(n_missing = 0, mse, NULL)")


def error_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and tail percentiles of each regressor's absolute error."""
    forecasts_df = read_table(spark, data_dir, "forecasts")
    return regression.error_percentiles(forecasts_df, [50, 90, 95, 99], _REGRESSOR_KEY)


def metric_roc_curve(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each classifier's ROC curve, with one point per prediction.

    Writes models with no positive or no negative labels to ``one_sided``.
    """
    counts_df = curves.count_by_score(
        _predictions(spark, data_dir), _MODEL_KEY, order_by=["prediction_id"]
    )
    balance_df = curves.class_balance(counts_df, _MODEL_KEY)
    publish(
        spark, out_dir, one_sided=balance_df.filter("n_positive = 0 OR n_negative = 0")
    )
    return curves.roc_curve(counts_df, _MODEL_KEY)


def metric_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per classifier, plus a pooled AUC with a NULL ``model_id``."""
    exploded_df = with_expressions(
        _predictions(spark, data_dir), model_id="explode(array(model_id, NULL))"
    )
    return curves.roc_auc(
        curves.count_by_score(exploded_df, _MODEL_KEY, order_by=["prediction_id"]),
        _MODEL_KEY,
    )


def metric_best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the score threshold that maximises F1 for each classifier."""
    counts_df = curves.count_by_score(_predictions(spark, data_dir), _MODEL_KEY)
    return curves.best_f1_threshold(counts_df, _MODEL_KEY)


def bootstrap_accuracy_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each classifier's accuracy."""
    return classification.accuracy_interval(
        _predictions(spark, data_dir), _MODEL_KEY, seed=SEED
    )


def rolling_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's accuracy over its last 100 predictions, at every prediction."""
    rolling_df = windows.rolling_accuracy(
        _predictions(spark, data_dir), 100, ["prediction_id"], _MODEL_KEY
    )
    return rolling_df.selectExpr(
        *_MODEL_KEY, "row_no", "prediction_id", "window_n", "rolling_accuracy"
    )


def prediction_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store each prediction with its latest label and flag mismatches. Reruns merge new data."""
    predictions_df = _predictions(spark, data_dir).selectExpr(
        "prediction_id", *_MODEL_KEY, "y_true", "y_pred"
    )
    audit = PredictionAudit(spark, resolve_output_dir(spark, out_dir))
    audit.add_predictions(predictions_df).update(
        read_table(spark, data_dir, "late_labels")
    )
    return audit.result()
