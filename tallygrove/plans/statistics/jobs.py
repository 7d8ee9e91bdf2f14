"""Descriptive statistics of the samples, events, matrices and saved moment states."""

from pyspark.sql import DataFrame, SparkSession

from tallygrove.operators import covariance, summaries, windows
from tallygrove.operators.frames import to_long, with_expressions
from tallygrove.operators.histograms import histogram
from tallygrove.operators.moments import moments, running_moments
from tallygrove.operators.quantiles import (
    approximate_quantiles,
    exact_quantiles,
    modes,
    percentiles_to_quantiles,
)
from tallygrove.plans.common import resolve_output_dir, publish
from tallygrove.sources.tables import FEATURES, read_table
from tallygrove.streaming.ledgers import MomentLedger

_SOURCE_FEATURE_KEY = ["source_id", "feature"]
_CELL_SUMMARY_COLUMNS = (
    "n",
    "mean",
    "variance",
    "std",
    "median",
    "p90",
    "iqr",
    "skewness",
    "excess_kurtosis AS kurtosis",
)
_EMBEDDING_WIDTH = 64


def _read_feature_values(
    spark: SparkSession, data_dir: str, *id_columns: str
) -> DataFrame:
    return to_long(read_table(spark, data_dir, "samples"), FEATURES, id_columns)


def _unpivot_percentiles_expr(percentiles: tuple[int, ...]) -> str:
    stack_args = ", ".join(
        f"{pct}, {name}"
        for pct, name in zip(percentiles, percentiles_to_quantiles(percentiles))
    )
    return f"stack({len(percentiles)}, {stack_args}) AS (pct, value)"


def stat_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of event values per event type."""
    events = read_table(spark, data_dir, "events")
    return summaries.describe(events, "value", ["event_type"]).selectExpr(
        "event_type",
        "n",
        "n_missing AS nan_count",
        "mean",
        "variance",
        "std",
        "min_value",
        "max_value",
        "q25",
        "median",
        "q75",
        "iqr",
        "skewness AS skew",
        "excess_kurtosis AS kurtosis",
    )


def stat_mean_variance_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, variance and standard deviation per source and feature.

    The ``strict_*`` columns are NULL if the group has any missing values.
    """
    moments_df = moments(
        _read_feature_values(spark, data_dir, "source_id"), "value", _SOURCE_FEATURE_KEY
    )
    return moments_df.selectExpr(
        *_SOURCE_FEATURE_KEY,
        "n",
        "n_missing",
        "mean",
        "variance",
        "std",
        "sample_variance",
        "sample_std",
        "if(n_missing = 0, mean, NULL) AS strict_mean",
        "if(n_missing = 0, variance, NULL) AS strict_variance",
    )


def stat_median_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and interquartile range per source and feature."""
    values = _read_feature_values(spark, data_dir, "source_id")
    return exact_quantiles(values, "value", by=_SOURCE_FEATURE_KEY).selectExpr(
        *_SOURCE_FEATURE_KEY,
        "n",
        "median",
        "q75 - q25 AS iqr",
        "if(n_missing = 0, median, NULL) AS strict_median",
    )


def stat_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mode of ``feature_4``, ``colour`` and ``lot`` per source."""
    samples = read_table(spark, data_dir, "samples")
    return modes(samples, ["feature_4", "colour", "lot"], ["source_id"])


def stat_skewness_kurtosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute skewness and kurtosis per source and feature."""
    moments_df = moments(
        _read_feature_values(spark, data_dir, "source_id"), "value", _SOURCE_FEATURE_KEY
    )
    return moments_df.selectExpr(
        *_SOURCE_FEATURE_KEY,
        "n",
        "skewness",
        "adjusted_skewness",
        "kurtosis",
        "excess_kurtosis",
    )


def stat_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute nine exact percentiles of each feature over all samples."""
    percentiles = (0, 1, 5, 25, 50, 75, 95, 99, 100)
    values = _read_feature_values(spark, data_dir)
    quantiles_df = exact_quantiles(
        values,
        "value",
        percentiles_to_quantiles(percentiles),
        ["feature"],
        few_groups=True,
    )
    unpivoted = quantiles_df.selectExpr(
        "feature", "n", _unpivot_percentiles_expr(percentiles)
    )
    return unpivoted.selectExpr("feature", "pct", "n", "value")


def stat_quantile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles per chunk and feature, within a rank error of 0.1%.

    Rows with a NULL ``chunk`` hold the percentiles across all chunks.
    """
    percentiles = (1, 25, 50, 75, 99)
    values = with_expressions(
        _read_feature_values(spark, data_dir, "chunk"),
        chunk="explode(array(chunk, NULL))",
    )
    quantiles_df = approximate_quantiles(
        values, "value", percentiles_to_quantiles(percentiles), ["chunk", "feature"]
    )
    unpivoted = quantiles_df.selectExpr(
        "chunk", "feature", "n", _unpivot_percentiles_expr(percentiles)
    )
    return unpivoted.selectExpr("chunk", "feature", "pct", "n", "value")


def stat_row_wise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each matrix row."""
    tensor_rows = read_table(spark, data_dir, "tensor_rows", spread=True)
    summary = summaries.describe_rows(
        tensor_rows, "cells", ["row_id"], quantiles=percentiles_to_quantiles([90])
    )
    return summary.selectExpr("row_id", *_CELL_SUMMARY_COLUMNS)


def stat_all_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics over all cells of each matrix."""
    tensor_rows = read_table(spark, data_dir, "tensor_rows")
    summary = summaries.describe_cells(
        tensor_rows, "cells", ["tensor_id"], quantiles=percentiles_to_quantiles([90])
    )
    return summary.selectExpr("tensor_id", *_CELL_SUMMARY_COLUMNS)


def stat_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's histogram counts and densities over ten equal-width bins."""
    return histogram(_read_feature_values(spark, data_dir), "value", 10, ["feature"])


def stat_histogram_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of ``feature_3`` per grade, with widening bins for its heavy tail."""
    samples = read_table(spark, data_dir, "samples")
    return histogram(samples, "feature_3", [2, 5, 10, 20, 50, 100, 200], ["grade"])


def stat_covariance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the sample covariance matrix of the embeddings.

    Embeddings that are NULL or have the wrong dimension are listed in the ``skipped`` table.
    """
    embeddings = read_table(spark, data_dir, "embeddings")
    widths = embeddings.selectExpr("vec_id", "array_size(embedding) AS width")
    publish(spark, out_dir, skipped=widths.filter(f"NOT width <=> {_EMBEDDING_WIDTH}"))
    return covariance.vector_covariance(embeddings, "embedding", _EMBEDDING_WIDTH)


def stat_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feature correlation matrix per source, using rows with no missing features."""
    samples = read_table(spark, data_dir, "samples")
    return covariance.correlation_matrix(samples, FEATURES, ["source_id"])


def merge_moment_states(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the workers' moment states per dataset and feature. A rerun adds only new states."""
    keys = ["dataset_id", "feature"]
    ledger = MomentLedger(spark, resolve_output_dir(spark, out_dir), keys)
    merged = ledger.update(read_table(spark, data_dir, "moment_states")).result()
    return merged.selectExpr(
        *keys, "n_states", "n", "mean", "m2", "variance", "sample_variance"
    )


def running_moments_by_chunk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's running moments per chunk, and its drift from earlier chunks."""
    return running_moments(
        _read_feature_values(spark, data_dir, "chunk"), "value", "chunk", ["feature"]
    )


def rolling_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles of each source's latest 100 ``feature_3`` values after each chunk."""
    samples = read_table(spark, data_dir, "samples")
    return windows.rolling_quantiles(
        samples,
        "feature_3",
        100,
        step="chunk",
        order_by=["sample_id"],
        by=["source_id"],
    )


def rolling_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a ten-bin rolling histogram of ``feature_1`` after each chunk.

    The window covers each source's latest 100 values.
    """
    samples = read_table(spark, data_dir, "samples")
    return windows.rolling_histogram(
        samples,
        "feature_1",
        100,
        step="chunk",
        order_by=["sample_id"],
        by=["source_id"],
    ).drop("density")
