"""Schemas and readers for the Parquet tables used by the built-in jobs."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader

from tallygrove.validation import require_columns
from tallygrove.workspace import FileSystemClient

FEATURES = tuple(f"feature_{number}" for number in range(1, 7))

# File stream column that holds each row's source file path.
SOURCE_FILE = "_source_file"

SCHEMAS = {
    "samples": (
        "sample_id BIGINT, source_id BIGINT, chunk INT, "
        + "".join(f"{name} DOUBLE, " for name in FEATURES)
        + "colour STRING, size_code INT, lot STRING, target BIGINT, grade BIGINT"
    ),
    "predictions": (
        "prediction_id BIGINT, model_id BIGINT, chunk INT, y_true BIGINT, y_pred BIGINT, "
        "score DOUBLE"
    ),
    "late_labels": (
        "label_id BIGINT, prediction_id BIGINT, labelled_at TIMESTAMP_NTZ, y_true BIGINT"
    ),
    "forecasts": "forecast_id BIGINT, regressor_id BIGINT, chunk INT, y_true DOUBLE, y_pred DOUBLE",
    "csv_lines": "file_id BIGINT, line_no BIGINT, line STRING",
    "csv_uploads": (
        "upload_id BIGINT, sep STRING, has_header BOOLEAN, charset STRING, "
        "column_types ARRAY<STRING>, missing_tokens ARRAY<STRING>, body BINARY"
    ),
    "feature_vectors": "vector_id BIGINT, set_id BIGINT, vec ARRAY<DOUBLE>",
    "anchor_vectors": "anchor_id BIGINT, vec ARRAY<DOUBLE>",
    "tensor_rows": "row_id BIGINT, tensor_id BIGINT, cells ARRAY<DOUBLE>",
    "training_logs": (
        "entry_id BIGINT, run_id BIGINT, model STRING, chunk INT, phase STRING, "
        "chunk_size BIGINT, train_time_sec DOUBLE, score_time_sec DOUBLE, memory_bytes BIGINT, "
        "chunk_accuracy DOUBLE, cumulative_accuracy DOUBLE, metrics STRUCT<accuracy: DOUBLE, "
        "precision: DOUBLE, recall: DOUBLE, f1: DOUBLE, rolling_accuracy: DOUBLE>"
    ),
    "moment_states": (
        "state_id BIGINT, dataset_id BIGINT, feature STRING, chunk INT, n BIGINT, mean DOUBLE, "
        "m2 DOUBLE"
    ),
    "tree_nodes": (
        "node_id BIGINT, saved_model_id BIGINT, kind STRING, label_column STRING, tree_no INT, "
        "depth INT, feature STRING, threshold DOUBLE, left_id BIGINT, right_id BIGINT, "
        "class_counts ARRAY<BIGINT>"
    ),
    "large_forest_nodes": (
        "node_id BIGINT, tree_no INT, depth INT, feature STRING, threshold DOUBLE, "
        "left_id BIGINT, right_id BIGINT, class_counts ARRAY<BIGINT>"
    ),
    "events": "event_id BIGINT, event_type STRING, value DOUBLE",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>",
}

# Below this size per core, a Parquet table has too few row groups to use all cores.
_BYTES_PER_CORE = 16 * 1024 * 1024


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    *,
    spread: bool = False,
    required: Collection[str] = (),
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory.

    ``spread`` repartitions a small table across all cores, for jobs with expensive per-row work.
    Missing columns are read as NULL, but a missing ``required`` column raises an error.
    """
    path = f"{data_dir}/{name}.parquet"
    if required:
        require_columns(spark.read.parquet(path), required)
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    return repartition_small_input(df, path) if spread else df


def repartition_small_input(df: DataFrame, path: str) -> DataFrame:
    """Repartition ``df`` across all cores if its files at ``path`` are too small to use them."""
    spark = df.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    is_small = FileSystemClient(spark, path).size(path) < n_cores * _BYTES_PER_CORE
    return df.repartition(n_cores) if is_small else df


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Create a reader that ingests each file once, even if its modification time is very old."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader


def stream_table(
    spark: SparkSession, data_dir: str, name: str, *, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream, including files that are added later."""
    reader = file_stream_reader(spark, files_per_batch).schema(SCHEMAS[name])
    # A file stream cannot read a single file path, but it accepts a glob that matches one.
    stream = reader.parquet(f"{data_dir}/{{{name}.parquet}}")
    return stream.withColumn(SOURCE_FILE, col("_metadata.file_path"))
