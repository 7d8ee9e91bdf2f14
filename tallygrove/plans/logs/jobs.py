"""Training log exports, metric series and summaries.

Entries logged after a run restarts supersede earlier ones for the same model and chunk.
"""

from pyspark.sql import DataFrame, SparkSession

from tallygrove.operators import training_logs
from tallygrove.plans.common import resolve_output_dir, publish
from tallygrove.sources.csv_files import CsvExport
from tallygrove.sources.tables import read_table

_RUN_KEY = ["run_id"]
_TREE, _FOREST = "decision_tree", "random_forest"


def _entries(spark: SparkSession, data_dir: str) -> DataFrame:
    log_df = read_table(spark, data_dir, "training_logs")
    return training_logs.deduplicate_entries(log_df, "entry_id", _RUN_KEY)


def _read_fit_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return _entries(spark, data_dir).filter("phase = 'fit'")


def log_export_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export distinct log entries to CSV with a single sorted header, then read the files back."""
    export = CsvExport(spark, resolve_output_dir(spark, out_dir))
    export.write(read_table(spark, data_dir, "training_logs").distinct())
    return export.read()


def metric_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-chunk accuracy, error, memory and F1 in long format for plotting."""
    metrics = [
        "chunk_accuracy",
        "cumulative_accuracy",
        "chunk_error",
        "memory_kb",
        "f1",
    ]
    keys = [*_RUN_KEY, "model", "chunk"]
    series_df = training_logs.metric_series(
        _entries(spark, data_dir), metrics, [*keys, "phase"]
    )
    return series_df.selectExpr(*keys, "metric", "phase", "value")


def model_comparison(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare decision tree and random forest accuracy for each run.

    Writes excluded runs to ``not_comparable``, along with any unmatched chunks.
    """
    comparison_df, unmatched_df = training_logs.compare_models(
        _read_fit_entries(spark, data_dir),
        _TREE,
        _FOREST,
        "cumulative_accuracy",
        _RUN_KEY,
    )
    runs_df = read_table(spark, data_dir, "training_logs").select(_RUN_KEY).distinct()
    excluded_runs_df = runs_df.join(
        comparison_df.select(_RUN_KEY).distinct(), _RUN_KEY, "anti"
    )
    publish(
        spark,
        out_dir,
        not_comparable=excluded_runs_df.join(unmatched_df, _RUN_KEY, "left"),
    )
    return comparison_df.withColumnsRenamed(
        {"first_value": "tree_accuracy", "second_value": "forest_accuracy"}
    )


def training_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's final accuracy, median training time and overhead vs. the single tree."""
    return training_logs.summarise_runs(
        _read_fit_entries(spark, data_dir), _TREE, _RUN_KEY
    )


def learning_curve_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area under each learning curve (accuracy against samples seen)."""
    return training_logs.learning_curve_areas(
        _read_fit_entries(spark, data_dir), by=_RUN_KEY
    )
