"""Batch and streaming jobs that preprocess the samples for training."""

from pyspark.sql import DataFrame, SparkSession

from tallygrove import features
from tallygrove.features import (
    Chain,
    Imputer,
    MinMaxScaler,
    SparseOneHotEncoder,
    StandardScaler,
)
from tallygrove.features.imputer import STRATEGIES
from tallygrove.operators import sampling
from tallygrove.operators.frames import create_local_frame, union_all
from tallygrove.plans.common import (
    IS_PAST,
    SEED,
    impute_and_scale,
    resolve_output_dir,
    save_and_reload,
    stream_columns,
)
from tallygrove.plans.preparation.clipping import QuantileClipper
from tallygrove.sources.tables import FEATURES, read_table, stream_table
from tallygrove.streaming.preparation import StreamFitter, StreamPreparer, append_stream
from tallygrove.workspace import run_in_parallel

_BATCH_SIZE = 100
_CATEGORICAL_COLUMNS = ("colour", "size_code", "lot")


def _read_sample_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "samples").select("sample_id")


def assign_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the samples to batches of 100 in ``sample_id`` order."""
    return sampling.assign_batches(
        _read_sample_ids(spark, data_dir), _BATCH_SIZE, ["sample_id"]
    )


def assign_batches_shuffled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the samples with a fixed seed and assign them to batches of 100."""
    sample_ids = _read_sample_ids(spark, data_dir)
    return sampling.assign_batches(
        sample_ids, _BATCH_SIZE, ["sample_id"], shuffle_seed=SEED
    )


def bootstrap_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw ten seeded bootstrap replicates of the samples, represented as row weights."""
    replicates = sampling.bootstrap(
        _read_sample_ids(spark, data_dir), 10, ["sample_id"], SEED
    )
    return replicates.selectExpr("replicate", "sample_id", "weight")


def _fit_on_past(
    spark: SparkSession, data_dir: str, out_dir: str | None, step: features.Step
) -> tuple[features.FittedStep, DataFrame]:
    """Fit a step on the training chunks, save it as ``model``, and apply it to all samples."""
    samples = read_table(spark, data_dir, "samples")
    fitted = step.fit(samples.filter(IS_PAST))
    model = save_and_reload(
        spark, fitted, f"{resolve_output_dir(spark, out_dir)}/model"
    )
    return model, model.transform(samples)


def scale_standard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Standardise all samples using the mean and standard deviation of the training chunks."""
    _, scaled = _fit_on_past(spark, data_dir, out_dir, StandardScaler(FEATURES))
    return scaled.selectExpr("sample_id", *FEATURES)


def scale_minmax(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Min-max scale all samples using the training range; holdout values may fall outside it."""
    _, scaled = _fit_on_past(spark, data_dir, out_dir, MinMaxScaler(FEATURES))
    return scaled.selectExpr("sample_id", *FEATURES)


def impute_missing(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute missing values with all four strategies, saving each imputer by strategy name."""
    samples = read_table(spark, data_dir, "samples")
    output_path = resolve_output_dir(spark, out_dir)

    def impute_with_strategy(strategy: str) -> DataFrame:
        fitted = Imputer(FEATURES, strategy, fill_value=-1.0).fit(samples)
        imputed = save_and_reload(spark, fitted, f"{output_path}/{strategy}").transform(
            samples
        )
        return imputed.selectExpr("sample_id", f"'{strategy}' AS strategy", *FEATURES)

    return union_all(run_in_parallel(spark, impute_with_strategy, STRATEGIES))


def one_hot_columns(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """One-hot encode colour, size and lot in sparse form, using the training vocabulary."""
    encoder = SparseOneHotEncoder(_CATEGORICAL_COLUMNS, handle_unknown="ignore")
    model, encoded = _fit_on_past(spark, data_dir, out_dir, encoder)
    return encoded.selectExpr(
        "sample_id",
        f"INT({model.width}) AS width",
        "INT(colour_slot) AS colour_slot",
        "INT(size_code_slot) AS size_slot",
        "INT(lot_slot) AS lot_slot",
    )


def one_hot_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each labelled sample's grade as one indicator row per class."""
    encoded = features.one_hot_labels(read_table(spark, data_dir, "samples"), "grade")
    exploded = encoded.selectExpr(
        "sample_id", "posexplode(indicators) AS (class_id, indicator)"
    )
    return exploded.selectExpr("sample_id", "BIGINT(class_id) AS class_id", "indicator")


def chain_fit_transform(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a median imputer and scaler once on the training chunks, and transform the stream."""
    output_path = resolve_output_dir(spark, out_dir)
    try:
        model = features.load_model(spark, f"{output_path}/model")
    except FileNotFoundError:
        train_df = read_table(spark, data_dir, "samples").filter(IS_PAST)
        model = save_and_reload(
            spark,
            impute_and_scale(strategy="median").fit(train_df),
            f"{output_path}/model",
        )
    stream = stream_table(spark, data_dir, "samples").selectExpr("sample_id", *FEATURES)
    return append_stream(model.transform(stream), f"{output_path}/prepared")


def _prepare_incrementally(
    spark: SparkSession, data_dir: str, out_dir: str | None, chain: Chain
) -> DataFrame:
    preparer = StreamPreparer(
        spark, resolve_output_dir(spark, out_dir), chain, required_columns=FEATURES
    )
    preparer.run(
        stream_columns(spark, data_dir, "samples", "sample_id", "chunk", *FEATURES)
    )
    return preparer.history().drop("chunk")


def chain_custom_stage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clip each streamed chunk to its own quantiles, then scale it by the running range."""
    chain = Chain(
        [("clip", QuantileClipper(FEATURES)), ("scale", MinMaxScaler(FEATURES))]
    )
    return _prepare_incrementally(spark, data_dir, out_dir, chain)


def stream_chain_as_seen(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute and standardise each streamed chunk using statistics up to and including it."""
    return _prepare_incrementally(spark, data_dir, out_dir, impute_and_scale())


def stream_fit_scalers_imputers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit both scalers and the mean, median and mode imputers on the stream.

    Returns the fitted statistics for each feature.
    """
    steps = {
        "standard": StandardScaler(FEATURES),
        "range": MinMaxScaler(FEATURES),
        "mean": Imputer(FEATURES, "mean"),
        "median": Imputer(FEATURES, "median"),
        "mode": Imputer(FEATURES, "most_frequent"),
    }
    fitter = StreamFitter(spark, resolve_output_dir(spark, out_dir), steps, FEATURES)
    models = fitter.run(stream_columns(spark, data_dir, "samples", *FEATURES)).models()
    feature_stats = [
        {
            "feature": name,
            "n": models["standard"].states[name].n,
            "mean": models["mean"].fills[name],
            "scale": models["standard"].scales[name],
            "min_value": models["range"].states[name].minimum,
            "max_value": models["range"].states[name].maximum,
            "median_fill": models["median"].fills[name],
            "mode_fill": models["mode"].fills[name],
        }
        for name in FEATURES
    ]
    schema = (
        "feature STRING, n BIGINT, mean DOUBLE, scale DOUBLE, min_value DOUBLE, max_value DOUBLE, "
        "median_fill DOUBLE, mode_fill DOUBLE"
    )
    return create_local_frame(spark, feature_stats, schema)


def stream_vocabulary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the colour, size and lot vocabulary incrementally as new categories arrive."""
    steps = {"encode": SparseOneHotEncoder(_CATEGORICAL_COLUMNS, arrival="chunk")}
    fitter = StreamFitter(
        spark, resolve_output_dir(spark, out_dir), steps, _CATEGORICAL_COLUMNS
    )
    fitter.run(
        stream_columns(spark, data_dir, "samples", "chunk", *_CATEGORICAL_COLUMNS)
    )
    return fitter.models()["encode"].vocabulary.selectExpr(
        "column_name", "category", "first_seen AS first_chunk", "INT(slot) AS slot"
    )
