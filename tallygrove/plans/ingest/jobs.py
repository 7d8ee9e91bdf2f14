"""Jobs that process directories of numeric CSV files and the CSV uploads table.

The numeric files have the columns ``feature_1`` to ``feature_4`` and ``target``. Jobs that take
a ``csv_dir`` load each file under it once and persist ``rows``, ``quarantine`` and ``files`` in
``out_dir``. Rerunning with the same ``out_dir`` incrementally loads any new files.
"""

from pyspark.sql import DataFrame, SparkSession

from tallygrove.operators.classification import is_correct
from tallygrove.operators.frames import aggregate, create_local_frame, to_long
from tallygrove.operators.moments import moments
from tallygrove.operators.quantiles import QUARTILES
from tallygrove.operators.sampling import split_chunks_and_holdout
from tallygrove.plans.common import (
    SCALED_TREE_OPTIONS,
    SEED,
    impute_and_scale,
    resolve_output_dir,
    publish,
)
from tallygrove.sources import csv_uploads
from tallygrove.sources.csv_lines import LINE_KEYS
from tallygrove.sources.snapshots import SnapshotFolder
from tallygrove.sources.tables import read_table
from tallygrove.streaming.accumulators import (
    ClassScores,
    ConfusionMatrix,
    DistinctCount,
    Distribution,
    Moments,
    RollingAccuracy,
)
from tallygrove.streaming.ingest import CsvIngest
from tallygrove.streaming.reports import RunningReport
from tallygrove.streaming.trainer import StreamTrainer
from tallygrove.trees import DecisionTreeClassifier, RandomForestClassifier
from tallygrove.validation import require
from tallygrove.workspace import checkpoint

_FEATURES = ("feature_1", "feature_2", "feature_3", "feature_4")
_COLUMNS = (*_FEATURES, "target")
_METRIC_COLUMNS = {"truth": "target", "prediction": "prediction"}
_FOREST = "random_forest"

_COMPARISON_LOG_SCHEMA = (
    "model STRING, chunk INT, chunk_size BIGINT, memory_bytes BIGINT, chunk_accuracy DOUBLE, "
    "cumulative_accuracy DOUBLE, f1_score DOUBLE, rolling_accuracy DOUBLE, holdout_accuracy DOUBLE"
)


def csv_load_table(
    spark: SparkSession, csv_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load valid lines into a typed table. Also writes ``files_without_data``."""
    ingest = CsvIngest(spark, resolve_output_dir(spark, out_dir), _COLUMNS).load(
        csv_dir
    )
    ingest.store.publish(files_without_data=ingest.files_without_data(csv_dir))
    return ingest.store.read("rows").drop("chunk")


def csv_stream_ingest(
    spark: SparkSession, csv_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the files and compute counts per 1,000-line chunk from the persisted output."""
    store = (
        CsvIngest(spark, resolve_output_dir(spark, out_dir), _COLUMNS)
        .load(csv_dir)
        .store
    )
    lines_df = store.read("rows").unionByName(
        store.read("quarantine"), allowMissingColumns=True
    )
    non_null_count = " + ".join(f"count({name})" for name in _FEATURES)
    return aggregate(
        lines_df,
        ["file_id", "file", "chunk"],
        "count_if(reason IS NULL) AS n_good",
        "count(reason) AS n_bad",
        f"{len(_FEATURES)} * count_if(reason IS NULL) - ({non_null_count}) AS n_missing",
        "count_if(target = 1) AS n_positive",
    )


def _verify_means(profile_df: DataFrame, loaded_df: DataFrame) -> None:
    """Raise if streaming counts or means differ from a batch computation over all loaded rows."""
    batch_stats_df = moments(
        to_long(loaded_df, _FEATURES), "value", ["feature"]
    ).filter("n > 0")
    expected_df = batch_stats_df.selectExpr("feature", "n AS n_all", "mean AS mean_all")
    is_match = "n = n_all AND (mean = mean_all OR abs(mean - mean_all) <= 1e-9 * (abs(mean) + std))"
    mismatch = (
        profile_df.join(expected_df, "feature", "full")
        .filter(f"({is_match}) IS NOT TRUE")
        .first()
    )
    if mismatch is not None:
        raise RuntimeError(
            f"the streamed profile differs from a batch pass: {mismatch}"
        )


def csv_stream_profile(
    spark: SparkSession, csv_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Profile files incrementally: moments, exact quartiles and an 8-bin histogram per feature."""
    store = SnapshotFolder(spark, resolve_output_dir(spark, out_dir))
    metrics = {
        "values": Distribution("value", quantiles=QUARTILES, bins=8),
        "moments": Moments("value"),
        "chunks": DistinctCount(["file", "chunk"], "n_chunks"),
    }
    report = RunningReport(spark, store, metrics, features=_FEATURES)
    CsvIngest(spark, store, _COLUMNS, on_rows=report.update).load(csv_dir)
    _verify_means(report.result(), store.read("rows"))
    return report.result().selectExpr(
        "feature",
        "bin",
        "n",
        "mean",
        "variance",
        "std",
        *QUARTILES,
        "lower_edge",
        "bin_count",
    )


def _build_comparison_trainer(
    spark: SparkSession, training_dir: str, holdout_df: DataFrame
) -> StreamTrainer:
    classifiers = {
        "decision_tree": DecisionTreeClassifier(
            _FEATURES, "target", max_depth=6, **SCALED_TREE_OPTIONS
        ),
        "entropy_tree": DecisionTreeClassifier(
            _FEATURES, "target", max_depth=8, criterion="entropy", **SCALED_TREE_OPTIONS
        ),
        _FOREST: RandomForestClassifier(
            _FEATURES,
            "target",
            n_trees=15,
            max_depth=8,
            id_columns=["row_no"],
            seed=SEED,
            **SCALED_TREE_OPTIONS,
        ),
    }
    metrics = {
        "scores": ClassScores(averages=["binary"], **_METRIC_COLUMNS),
        "confusion": ConfusionMatrix(labels=[0, 1], **_METRIC_COLUMNS),
        "latest": RollingAccuracy(40, ["entry_no", "row_no"], **_METRIC_COLUMNS),
    }
    return StreamTrainer(
        spark,
        training_dir,
        classifiers,
        "target",
        preparation=impute_and_scale(_FEATURES),
        metrics=metrics,
        holdout=holdout_df,
    )


def _build_forest_reports(
    trainer: StreamTrainer, training_df: DataFrame
) -> dict[str, DataFrame]:
    """Return the forest's feature importances and its predictions for the last full-size chunk."""
    fit_log_df = trainer.log().filter(f"model = '{_FOREST}' AND phase = 'fit'")
    last_full_entry = fit_log_df.selectExpr(
        "max(struct(chunk_size, chunk, version))"
    ).first()[0]
    model = trainer.model(_FOREST, last_full_entry.version)
    predictions_df = model.transform(
        training_df.filter(f"chunk = {last_full_entry.chunk}")
    )
    mismatch_expr = f"NOT {is_correct(predictions_df, **_METRIC_COLUMNS)} AS mismatch"
    return {
        "importances": trainer.model(_FOREST)[_FOREST].importances(),
        "last_chunk": predictions_df.selectExpr(
            *LINE_KEYS, "target", "prediction", mismatch_expr
        ),
    }


def csv_train_compare_models(
    spark: SparkSession, csv_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a Gini tree, an entropy tree and a random forest on the files, chunk by chunk.

    The last sixth of the rows is held out. Models, history and the full log are persisted in
    ``training``. The forest's ``importances`` and ``last_chunk`` predictions are also written.
    Returns an empty log if there are no valid rows. Chunk boundaries depend on the total row
    count, so files that arrive after the first chunk has been trained raise an error.
    """
    job_dir = resolve_output_dir(spark, out_dir)
    ingest = CsvIngest(
        spark, job_dir, _COLUMNS, reject={"no_class": "(target IN (0, 1)) IS NOT TRUE"}
    )
    if SnapshotFolder(spark, f"{job_dir}/training").commit_no == 0:
        ingest.load(csv_dir)
    else:
        late_file = ingest.files_to_load(csv_dir).first()
        require(
            not late_file,
            f"{late_file and late_file.file} landed after learning began; use a new folder",
        )
    df = ingest.store.read("rows").selectExpr(
        *LINE_KEYS, *_FEATURES, "BIGINT(target) AS target"
    )
    if (n_rows := df.count()) == 0:
        return create_local_frame(spark, [], _COMPARISON_LOG_SCHEMA)
    training_df, holdout_df = split_chunks_and_holdout(
        df, LINE_KEYS, training_rows=n_rows - n_rows // 6, chunk_size=n_rows / 10
    )
    trainer = _build_comparison_trainer(
        spark, f"{job_dir}/training", holdout_df.drop(*LINE_KEYS)
    )
    trainer.backfill(training_df.drop(*LINE_KEYS))
    if trainer.log().filter("phase = 'score'").isEmpty():
        trainer.score_chunk(trainer.holdout, only=[_FOREST])
    ingest.store.publish(**_build_forest_reports(trainer, training_df))
    fit_log_df = trainer.log().filter("phase = 'fit'")
    return fit_log_df.selectExpr(
        "model",
        "chunk",
        "chunk_size",
        "memory_bytes",
        "chunk_accuracy",
        "cumulative_accuracy",
        "scores.binary_f1 AS f1_score",
        "latest.rolling_accuracy",
        "holdout_accuracy",
    )


def _read_parsed_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_uploads.parse_uploads(
        read_table(spark, data_dir, "csv_uploads", spread=True)
    )


def _get_rejected_uploads(uploads_df: DataFrame) -> DataFrame:
    return uploads_df.filter("status != 'ok'").selectExpr("upload_id", "status")


def csv_read_dialects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the uploads into one row per cleaned cell. Writes ``headers`` and ``quarantine``."""
    parsed_df = checkpoint(_read_parsed_uploads(spark, data_dir))
    headers_df = parsed_df.filter("header IS NOT NULL").selectExpr(
        "upload_id", "header"
    )
    publish(
        spark, out_dir, headers=headers_df, quarantine=_get_rejected_uploads(parsed_df)
    )
    return csv_uploads.explode_upload_cells(parsed_df)


def csv_infer_types(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Infer whether each column of the uploads is numeric or text. Writes ``quarantine``."""
    parsed_df = checkpoint(_read_parsed_uploads(spark, data_dir))
    publish(spark, out_dir, quarantine=_get_rejected_uploads(parsed_df))
    return csv_uploads.infer_column_types(parsed_df)


def csv_declared_types(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate the uploads against their declared types. Writes ``values`` and ``quarantine``."""
    validated_df = checkpoint(
        csv_uploads.check_declared_types(_read_parsed_uploads(spark, data_dir))
    )
    publish(
        spark,
        out_dir,
        values=csv_uploads.explode_typed_cells(validated_df),
        quarantine=_get_rejected_uploads(validated_df),
    )
    return validated_df.selectExpr("upload_id", "status", "n_records", "n_bad_cells")
