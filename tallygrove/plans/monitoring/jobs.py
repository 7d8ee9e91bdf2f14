"""Streaming jobs that monitor sample statistics and the performance of deployed models.

Each job reads the files that have arrived since its last run in the same ``out_dir``, publishes
its ``result`` table after every micro-batch, and returns the latest result.
"""

from pyspark.sql import DataFrame, SparkSession

from tallygrove.operators.frames import to_long
from tallygrove.operators.moments import moments
from tallygrove.operators.quantiles import QUARTILES, approximate_quantiles
from tallygrove.plans.common import resolve_output_dir, stream_columns
from tallygrove.plans.monitoring import error_metrics
from tallygrove.sources.tables import FEATURES, stream_table
from tallygrove.streaming.accumulators import (
    Accumulator,
    ClassScores,
    ConfusionMatrix,
    DistinctCount,
    Distribution,
    Moments,
    RollingDistribution,
    RocAuc,
    RollingAccuracy,
    WindowAccumulator,
)
from tallygrove.streaming.monitor import (
    LateLabelAuc,
    LateLabelMonitor,
    union_predictions_and_labels,
)
from tallygrove.streaming.reports import AggregateReport, RunningReport, WindowReport

_MODEL_KEY = ["model_id"]
_SOURCE_FEATURE_KEY = ["source_id", "feature"]


def _report(
    stream: DataFrame, out_dir: str | None, metrics: dict[str, Accumulator], **options
) -> DataFrame:
    spark = stream.sparkSession
    has_window_metric = any(
        isinstance(metric, WindowAccumulator) for metric in metrics.values()
    )
    report_cls = WindowReport if has_window_metric else RunningReport
    return (
        report_cls(spark, resolve_output_dir(spark, out_dir), metrics, **options)
        .run(stream)
        .result()
    )


def _stream_feature_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_long(stream_table(spark, data_dir, "samples"), FEATURES, ["source_id"])


def stream_moments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track the running count, mean, variance and standard deviation per source and feature."""
    moments_df = moments(
        _stream_feature_values(spark, data_dir), "value", _SOURCE_FEATURE_KEY
    ).selectExpr(
        *_SOURCE_FEATURE_KEY, "n", "mean", "variance", "std", "sample_variance"
    )
    report = AggregateReport(
        spark, resolve_output_dir(spark, out_dir), _SOURCE_FEATURE_KEY
    )
    return report.run(moments_df).result()


def stream_quantile_approx(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track approximate running quartiles per source and feature using quantile sketches."""
    values = _stream_feature_values(spark, data_dir)
    quantiles_df = approximate_quantiles(
        values, "value", by=_SOURCE_FEATURE_KEY, rank_error=0.01
    )
    report = AggregateReport(
        spark, resolve_output_dir(spark, out_dir), _SOURCE_FEATURE_KEY
    )
    return report.run(quantiles_df).result()


def stream_histogram(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track an exact histogram of ``feature_3`` per source, with bins over its running range."""
    stream = stream_columns(spark, data_dir, "samples", "source_id", "feature_3")
    metrics = {"values": Distribution("feature_3", bins=10)}
    return _report(stream, out_dir, metrics, by=["source_id"]).drop("density")


def stream_quantile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track exact running quartiles per target class and feature."""
    stream = stream_columns(spark, data_dir, "samples", "target", *FEATURES)
    metrics = {"values": Distribution("value", quantiles=QUARTILES)}
    quantiles_df = _report(stream, out_dir, metrics, by=["target"], features=FEATURES)
    return quantiles_df.withColumnRenamed("n_values", "n")


def stream_profile_windowed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track each feature's cumulative moments and the quartiles of its latest 1,000 values."""
    stream = stream_columns(spark, data_dir, "samples", "sample_id", "chunk", *FEATURES)
    metrics = {
        "chunks": DistinctCount(["chunk"], "n_chunks"),
        "moments": Moments("value"),
        "window": RollingDistribution(
            "value", 1000, ["sample_id"], quantiles=QUARTILES
        ),
    }
    return _report(stream, out_dir, metrics, features=FEATURES).selectExpr(
        *("feature", "INT(n_chunks) AS n_chunks", "n", "mean", "variance", "std"),
        "INT(n_values) AS window_n",
        *QUARTILES,
    )


def stream_rolling_histogram(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track a rolling histogram of the latest 100 ``feature_1`` values per source."""
    stream = stream_columns(
        spark, data_dir, "samples", "source_id", "sample_id", "feature_1"
    )
    metrics = {"window": RollingDistribution("feature_1", 100, ["sample_id"], bins=10)}
    return _report(stream, out_dir, metrics, by=["source_id"]).drop("density")


def stream_confusion(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track each classifier's confusion matrices for all observed classes and for just 0 and 1."""
    stream = stream_columns(
        spark, data_dir, "predictions", *_MODEL_KEY, "y_true", "y_pred"
    )
    metrics = {"grown": ConfusionMatrix(), "fixed": ConfusionMatrix(labels=[0, 1])}
    return _report(stream, out_dir, metrics, by=_MODEL_KEY, stacked=True).selectExpr(
        *_MODEL_KEY, "metric AS label_set", "true_class", "predicted_class", "n"
    )


def stream_model_monitor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track each classifier's cumulative metrics and accuracy over its latest 100 predictions."""
    columns = [*_MODEL_KEY, "prediction_id", "y_true", "y_pred"]
    stream = stream_columns(spark, data_dir, "predictions", *columns)
    metrics = {
        "scores": ClassScores(averages=["binary", "macro"]),
        "latest": RollingAccuracy(100, ["prediction_id"]),
    }
    return _report(stream, out_dir, metrics, by=_MODEL_KEY).selectExpr(
        *_MODEL_KEY,
        "n",
        "accuracy",
        "rolling_accuracy",
        "binary_precision AS precision_score",
        "binary_recall AS recall_score",
        "binary_f1 AS f1_score",
        "macro_precision",
        "macro_recall",
        "macro_f1",
    )


def stream_monitor_late_labels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track each classifier's metrics against the latest labels, including late-arriving ones.

    Labels whose prediction has not arrived are listed in the table ``unmatched_labels``.
    """
    columns = [*_MODEL_KEY, "prediction_id", "y_true", "y_pred"]
    predictions = stream_columns(spark, data_dir, "predictions", *columns)
    combined_stream = union_predictions_and_labels(
        predictions, stream_table(spark, data_dir, "late_labels")
    )
    monitor = LateLabelMonitor(
        spark, resolve_output_dir(spark, out_dir), _MODEL_KEY, window=100
    ).run(combined_stream)
    return monitor.result().select(
        *_MODEL_KEY,
        "n",
        "n_relabelled",
        "n_judged",
        "accuracy",
        "rolling_accuracy",
        "macro_f1",
    )


def stream_auc(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track each classifier's exact ROC AUC, breaking ties in favour of earlier predictions."""
    columns = [*_MODEL_KEY, "prediction_id", "y_true", "score"]
    stream = stream_columns(spark, data_dir, "predictions", *columns)
    return _report(
        stream, out_dir, {"auc": RocAuc(order_by=["prediction_id"])}, by=_MODEL_KEY
    )


def stream_auc_late_labels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track each classifier's exact ROC AUC against the latest labels, counting ties as 0.5.

    Labels whose prediction has not arrived are listed in the table ``unmatched_labels``.
    """
    columns = [*_MODEL_KEY, "prediction_id", "y_true", "y_pred", "score"]
    predictions = stream_columns(spark, data_dir, "predictions", *columns)
    combined_stream = union_predictions_and_labels(
        predictions, stream_table(spark, data_dir, "late_labels")
    )
    return (
        LateLabelAuc(spark, resolve_output_dir(spark, out_dir), _MODEL_KEY)
        .run(combined_stream)
        .result()
    )


def stream_auc_approx(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track each classifier's approximate ROC AUC using 1,024 score bins."""
    stream = stream_columns(
        spark, data_dir, "predictions", *_MODEL_KEY, "y_true", "score"
    )
    return _report(stream, out_dir, {"auc": RocAuc(bins=1024)}, by=_MODEL_KEY)


def stream_custom_metric(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track the custom RMSE, bias and maximum error metrics for each regressor."""
    stream = stream_columns(
        spark, data_dir, "forecasts", "regressor_id", "y_true", "y_pred"
    )
    metrics = {
        "rmse": error_metrics.RMSE,
        "bias": error_metrics.BIAS,
        "max_error": error_metrics.MAX_ERROR,
    }
    metrics_df = _report(stream, out_dir, metrics, by=["regressor_id"], stacked=True)
    return metrics_df.selectExpr("regressor_id", "metric", "n", "value")
