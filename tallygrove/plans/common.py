"""Constants and helpers shared across jobs."""

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession

from tallygrove.features import Chain, Imputer, StandardScaler, load_model, save_model
from tallygrove.sources.snapshots import SnapshotFolder
from tallygrove.sources.tables import FEATURES, SOURCE_FILE, stream_table
from tallygrove.trees.inspection import NODE_NUMBER
from tallygrove.workspace import new_folder

# Batch models are trained on the first eight daily chunks and evaluated on the rest.
LAST_PAST_CHUNK = 8
IS_PAST = f"chunk <= {LAST_PAST_CHUNK}"
IS_LATER = f"chunk > {LAST_PAST_CHUNK}"

# Select expressions for listing the nodes of a binary classification tree.
NODE = f"{NODE_NUMBER} AS node"
CLASS_COUNTS = tuple(
    f"coalesce(try_element_at(class_counts, {label}L), 0L) AS n_class_{label}"
    for label in (0, 1)
)

SEED = 42

# Rounding error from scaling can push a value equal to a split threshold just above it.
SCALED_TREE_OPTIONS = {"threshold_tolerance": 1e-12}


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if set, otherwise a new directory in the shared workspace."""
    return str(out_dir) if out_dir else new_folder(spark, "job")


def publish(
    spark: SparkSession, out_dir: str | None, **tables: DataFrame
) -> SnapshotFolder:
    """Write a job's output tables, overwriting those from a previous run."""
    return SnapshotFolder(spark, resolve_output_dir(spark, out_dir)).publish(**tables)


def save_and_reload(
    spark: SparkSession, model: Transformer, model_dir: str
) -> Transformer:
    """Save a model and return the reloaded copy, as downstream jobs would load it."""
    save_model(spark, model, model_dir)
    return load_model(spark, model_dir)


def stream_columns(
    spark: SparkSession, data_dir: str, table: str, *columns: str
) -> DataFrame:
    """Stream selected columns of a table. Columns cannot be pruned after a micro-batch is read."""
    return stream_table(spark, data_dir, table).selectExpr(*columns, SOURCE_FILE)


def impute_and_scale(
    features: tuple[str, ...] = FEATURES, strategy: str = "mean"
) -> Chain:
    """Build the default preprocessing pipeline: impute missing values, then standardise."""
    return Chain(
        [("impute", Imputer(features, strategy)), ("scale", StandardScaler(features))]
    )
