"""Metric series, model comparisons and summaries from per-chunk training logs.

A log has one entry per ``model`` and ``chunk``, with the fields that ``StreamTrainer`` writes.
``by`` lists the columns that identify a training run when a table holds several runs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StructType

from tallygrove.functions.expressions import literal, present, quote, quote_all
from tallygrove.operators.curves import curve_area
from tallygrove.operators.frames import aggregate, with_expressions
from tallygrove.operators.joins import join_lookup, null_safe_join
from tallygrove.operators.ordering import get_last_n_rows, running_totals
from tallygrove.operators.quantiles import exact_quantiles
from tallygrove.validation import require, require_choice
from tallygrove.workspace import checkpoint


def deduplicate_entries(
    log_df: DataFrame, order_column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Keep the latest entry per model and chunk, ordered by ``order_column``.

    This drops exact duplicates and entries superseded by a restarted run.
    """
    return get_last_n_rows(log_df, 1, [quote(order_column)], [*by, "model", "chunk"])


def _available_metrics(log_df: DataFrame) -> dict[str, str]:
    nested = {
        child.name: f"{quote(parent.name)}.{quote(child.name)}"
        for parent in log_df.schema
        if isinstance(parent.dataType, StructType)
        for child in parent.dataType
        if isinstance(child.dataType, NumericType)
    }
    top_level = {
        f.name: quote(f.name)
        for f in log_df.schema
        if isinstance(f.dataType, NumericType)
    }
    metric_exprs = nested | top_level
    if "chunk_accuracy" in top_level:
        metric_exprs["chunk_error"] = "1 - chunk_accuracy"
    if "memory_bytes" in top_level:
        metric_exprs["memory_kb"] = "memory_bytes / 1024"
    return metric_exprs


def metric_series(
    log_df: DataFrame, metrics: Sequence[str], keep_columns: Sequence[str]
) -> DataFrame:
    """Unpivot the log to one row per entry and ``metric``, with its ``value``, for plotting.

    A metric can be a numeric column, a numeric field of a struct column, ``chunk_error`` or
    ``memory_kb``.
    """
    metric_exprs = _available_metrics(log_df)
    require(bool(metrics), "name at least one metric")
    for name in metrics:
        require_choice("metric", name, metric_exprs)
    stack_args = ", ".join(
        f"{literal(name)}, nanvl(DOUBLE({metric_exprs[name]}), NULL)"
        for name in metrics
    )
    return log_df.selectExpr(
        *quote_all(keep_columns),
        f"stack({len(metrics)}, {stack_args}) AS (metric, value)",
    )


def compare_models(
    log_df: DataFrame,
    first_model: str,
    second_model: str,
    metric: str,
    by: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Compare a metric between two models, chunk by chunk.

    The first DataFrame has ``first_value``, ``second_value`` and ``difference`` (second minus
    first) for runs in which both models logged the same chunks. The second lists the unmatched
    chunks of the excluded runs, with the model they are ``missing_from``.
    """
    series_df = metric_series(log_df, [metric], [*by, "model", "chunk"])
    first_lit = literal(first_model)
    second_lit = literal(second_model)
    pivoted_df = aggregate(
        series_df.filter(f"model IN ({first_lit}, {second_lit})"),
        [*by, "chunk"],
        f"max(if(model = {first_lit}, value, NULL)) AS first_value",
        f"max(if(model = {second_lit}, value, NULL)) AS second_value",
        f"CASE WHEN NOT bool_or(model = {first_lit}) THEN {first_lit} "
        f"WHEN NOT bool_or(model = {second_lit}) THEN {second_lit} END AS missing_from",
    )
    unmatched_df = pivoted_df.filter("missing_from IS NOT NULL").drop(
        "first_value", "second_value"
    )
    unmatched_counts_df = aggregate(unmatched_df, by, "count(1) AS _unmatched")
    aligned_df = join_lookup(pivoted_df, unmatched_counts_df, by, "left").filter(
        "coalesce(_unmatched, 0) = 0"
    )
    comparison_df = with_expressions(
        aligned_df, difference="second_value - first_value"
    )
    return comparison_df.drop("missing_from", "_unmatched"), unmatched_df


def summarise_runs(
    fit_log_df: DataFrame, baseline: str, by: Sequence[str] = ()
) -> DataFrame:
    """Summarise each model's fit entries.

    Returns ``n_chunks``, ``samples_seen``, ``final_accuracy``, the exact ``median_time_sec``
    and ``overhead``, the ratio of that median to the ``baseline`` model's median.
    """
    group_keys = [*by, "model"]
    totals_df = aggregate(
        fit_log_df,
        group_keys,
        "count(1) AS n_chunks",
        "sum(chunk_size) AS samples_seen",
        f"max_by({present('cumulative_accuracy')}, chunk) AS final_accuracy",
    )
    medians_df = exact_quantiles(
        fit_log_df, "train_time_sec", {"median_time_sec": 0.5}, group_keys
    )
    summary_df = checkpoint(
        null_safe_join(totals_df, medians_df.drop("n", "n_missing"), group_keys)
    )
    baseline_df = summary_df.filter(f"model = {literal(baseline)}").selectExpr(
        *quote_all(by), "median_time_sec AS _baseline"
    )
    joined_df = null_safe_join(summary_df, baseline_df, by, "left")
    return joined_df.selectExpr(
        *quote_all(summary_df.columns),
        "try_divide(median_time_sec, _baseline) AS overhead",
    )


def learning_curve_areas(
    fit_log_df: DataFrame, metric: str = "chunk_accuracy", by: Sequence[str] = ()
) -> DataFrame:
    """Compute each model's ``curve_area`` for a metric against cumulative training samples."""
    group_keys = [*by, "model"]
    series_df = metric_series(
        fit_log_df, [metric], [*group_keys, "chunk", "chunk_size"]
    )
    points_df = running_totals(series_df, group_keys, ["chunk"], ["chunk_size"])
    return curve_area(points_df, "chunk_size_so_far", "value", group_keys)
