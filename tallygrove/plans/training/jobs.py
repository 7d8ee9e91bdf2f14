"""Streaming jobs that train trees and forests on the sample stream, one daily chunk at a time.

Each job commits its history, a model version and its log to ``out_dir`` after every chunk, and
later runs process only new data. Late-arriving rows reopen the last chunk, and the model is
retrained on it as if all of its rows had arrived together.
"""

from pyspark.sql import DataFrame, SparkSession

from tallygrove.features import (
    Chain,
    Imputer,
    SparseOneHotEncoder,
    load_model,
    save_model,
)
from tallygrove.features.chain import ChainModel
from tallygrove.operators.frames import aggregate, create_local_frame
from tallygrove.operators.ordering import get_last_n_rows
from tallygrove.operators.sampling import split_chunks_and_holdout
from tallygrove.operators.training_logs import summarise_runs
from tallygrove.plans.common import (
    CLASS_COUNTS,
    IS_LATER,
    IS_PAST,
    LAST_PAST_CHUNK,
    NODE,
    SCALED_TREE_OPTIONS,
    SEED,
    impute_and_scale,
    resolve_output_dir,
    publish,
    stream_columns,
)
from tallygrove.plans.training.centroids import NearestCentroid
from tallygrove.sources.csv_files import CsvExport
from tallygrove.sources.snapshots import SnapshotFolder
from tallygrove.sources.tables import FEATURES, read_table
from tallygrove.streaming.accumulators import ClassScores, RocAuc, RollingAccuracy
from tallygrove.streaming.preparation import StreamTransformer
from tallygrove.streaming.scoring import StreamScorer
from tallygrove.streaming.trainer import StreamTrainer
from tallygrove.trees import DecisionTreeClassifier, RandomForestClassifier, SavedModels
from tallygrove.trees.inspection import summarise_trees
from tallygrove.trees.saved import SavedForest

_METRIC_COLUMNS = {"truth": "target", "prediction": "prediction"}

_SERVED_PREDICTIONS_SCHEMA = "sample_id BIGINT, class_id BIGINT, model_chunk INT, prediction BIGINT, probability DOUBLE"
_FIT_LOG_SCHEMA = (
    "delivery INT, chunk INT, chunk_size BIGINT, chunk_accuracy DOUBLE, n_leaves BIGINT, "
    "cumulative_accuracy DOUBLE"
)
_CENTROID_PREDICTIONS_SCHEMA = (
    "sample_id BIGINT, chunk INT, grade BIGINT, prediction BIGINT, distance DOUBLE"
)
_VERSION_NODES_SCHEMA = (
    "version INT, node BIGINT, feature STRING, threshold DOUBLE, fill_value DOUBLE, "
    "n_class_0 BIGINT, n_class_1 BIGINT"
)


def _train(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    classifier: DecisionTreeClassifier,
    input_columns: tuple[str, ...] = FEATURES,
    **options,
) -> StreamTrainer:
    """Train a classifier, registered under its ``kind``, on the labelled samples in the stream."""
    label = classifier.label
    trainer = StreamTrainer(
        spark,
        resolve_output_dir(spark, out_dir),
        {classifier.kind: classifier},
        label,
        required_columns=input_columns,
        **options,
    )
    stream = stream_columns(
        spark, data_dir, "samples", "sample_id", "chunk", *input_columns, label
    )
    return trainer.run(stream.filter(f"{label} IS NOT NULL"))


def stream_train_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train an imputer, scaler and tree on each chunk, then score it and log running metrics."""
    tree = DecisionTreeClassifier(FEATURES, "target", max_depth=6)
    metrics = {
        "scores": ClassScores(averages=["binary"], **_METRIC_COLUMNS),
        "latest": RollingAccuracy(40, ["entry_no", "sample_id"], **_METRIC_COLUMNS),
    }
    trainer = _train(
        spark, data_dir, out_dir, tree, preparation=impute_and_scale(), metrics=metrics
    )
    return trainer.log().selectExpr(
        "chunk",
        "chunk_size",
        "memory_bytes",
        "chunk_accuracy",
        "cumulative_accuracy",
        "scores.binary_precision AS precision_score",
        "scores.binary_recall AS recall_score",
        "scores.binary_f1 AS f1_score",
        "latest.rolling_accuracy",
    )


def stream_train_late_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train on deliveries that include late-arriving rows, and log every fit.

    Samples with an id below the maximum of earlier deliveries are added to the last chunk, and the
    imputer and tree are refitted on it. The rest of the delivery becomes the next chunk.
    """
    tree = DecisionTreeClassifier(FEATURES, "target", max_depth=6)
    imputer = Chain([("impute", Imputer(FEATURES))])
    trainer = _train(
        spark, data_dir, out_dir, tree, preparation=imputer, order_column="sample_id"
    )
    empty_df = create_local_frame(spark, [], _FIT_LOG_SCHEMA)
    if not trainer.n_versions:
        return empty_df
    # A delivery that spans several runs is fitted in each one, so keep only the latest revision.
    log = get_last_n_rows(
        trainer.log(superseded=True), 1, ["revision"], ["delivery", "chunk"]
    )
    join_keys = ["version", "revision"]
    nodes = trainer.nodes("tree", superseded=True)
    leaf_counts = aggregate(nodes, join_keys, "count_if(feature IS NULL) AS n_leaves")
    return log.join(leaf_counts, join_keys).select(empty_df.columns)


def stream_train_custom_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train an imputer, scaler and custom nearest-centroid classifier to predict the grade.

    Returns the prediction made for each sample immediately after training on its chunk.
    """
    trainer = StreamTrainer(
        spark,
        resolve_output_dir(spark, out_dir),
        {"centroids": NearestCentroid(FEATURES, "grade")},
        "grade",
        preparation=impute_and_scale(),
        keep=["sample_id", "chunk", "grade", "distance"],
        required_columns=FEATURES,
    )
    stream = stream_columns(
        spark, data_dir, "samples", "sample_id", "chunk", *FEATURES, "grade"
    )
    trainer.run(stream.filter("grade IS NOT NULL"))
    empty_df = create_local_frame(spark, [], _CENTROID_PREDICTIONS_SCHEMA)
    return trainer.fitted().select(empty_df.columns) if trainer.n_versions else empty_df


def stream_test_then_train(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score each chunk before training on it, and log out-of-sample and training accuracy."""
    tree = DecisionTreeClassifier(FEATURES, "target", max_depth=6)
    metrics = {"shared": ClassScores(averages=[], **_METRIC_COLUMNS)}
    trainer = _train(
        spark, data_dir, out_dir, tree, metrics=metrics, test_then_train=True
    )
    return trainer.log().selectExpr(
        "chunk",
        "phase",
        "entry_no",
        "chunk_size",
        "chunk_accuracy",
        "cumulative_accuracy",
        "shared.accuracy AS shared_accuracy",
    )


def stream_train_raw_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refit an imputer, scaler and tree on the raw history, and log the running ROC AUC.

    Historical rows are preprocessed again with every chunk, so each version matches a batch fit
    even under feature drift.
    """
    tree = DecisionTreeClassifier(FEATURES, "target", max_depth=6)
    options = {
        "preparation": impute_and_scale(),
        "history": "raw",
        "metrics": {"ranking": RocAuc(truth="target")},
    }
    log = _train(spark, data_dir, out_dir, tree, **options).log()
    return log.selectExpr(
        "chunk", "chunk_size", "rows_seen", "chunk_accuracy", "ranking.auc"
    )


def stream_tree_refit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refit a tree that predicts the grade as new classes appear, and summarise each version."""
    tree = DecisionTreeClassifier(FEATURES, "grade", max_depth=8, criterion="entropy")
    trainer = _train(spark, data_dir, out_dir, tree)
    versions = trainer.log().join(
        summarise_trees(trainer.nodes("tree"), ["version"]), "version"
    )
    return versions.selectExpr(
        "chunk",
        "rows_seen",
        "n_classes",
        "depth",
        "n_leaves",
        "root_feature",
        "root_threshold",
        "accuracy AS history_accuracy",
    )


def stream_forest_refit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refit a forest after each chunk, and evaluate the previous and new versions on that chunk."""
    forest = RandomForestClassifier(
        FEATURES, "target", id_columns=["sample_id"], seed=SEED
    )
    trainer = _train(spark, data_dir, out_dir, forest, test_then_train=True)
    forest_sizes = aggregate(
        trainer.nodes("forest"),
        ["version"],
        "INT(count_if(depth = 0)) AS n_trees",
        "count_if(feature IS NULL) AS n_leaves",
    )
    log = trainer.log()
    prior_scores = log.filter("phase = 'score'").selectExpr(
        "version + 1 AS version", "chunk_accuracy AS prior_accuracy"
    )
    versions = (
        log.filter("phase = 'fit'")
        .join(forest_sizes, "version")
        .join(prior_scores, "version", "left")
    )
    return versions.selectExpr(
        "chunk",
        "chunk_size",
        "rows_seen",
        "n_trees",
        "n_leaves",
        "prior_accuracy",
        "chunk_accuracy",
    )


def stream_train_growing_categories(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a tree with one-hot colour and size features that expand as new categories appear."""
    categorical_columns = ("colour", "size_code")
    encoder = Chain(
        [("encode", SparseOneHotEncoder(categorical_columns, handle_unknown="ignore"))]
    )
    slot_columns = [f"{name}_slot" for name in categorical_columns]
    tree = DecisionTreeClassifier([*FEATURES, *slot_columns], "target", max_depth=6)
    trainer = _train(
        spark,
        data_dir,
        out_dir,
        tree,
        (*FEATURES, *categorical_columns),
        preparation=encoder,
    )
    tree_stats = aggregate(
        trainer.nodes("tree"),
        ["version"],
        "count_if(feature IS NULL) AS n_leaves",
        "count(slot) AS n_category_splits",
    )
    versions = trainer.log().join(tree_stats, "version")
    return versions.selectExpr(
        "chunk",
        "rows_seen",
        "n_features",
        "n_leaves",
        "n_category_splits",
        "chunk_accuracy",
    )


def stream_serve_and_learn(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict the probabilities of grades 0 to 4 for each incoming sample, then train on it.

    Each chunk is scored by the previously published tree, and predictions are never revised.
    """
    grades_expr = "sequence(0L, 4L)"
    trainer = StreamTrainer(
        spark,
        resolve_output_dir(spark, out_dir),
        {"tree": DecisionTreeClassifier(FEATURES, "grade")},
        "grade",
        serve=["sample_id"],
        labelled_only=True,
        classes_column="classes",
        required_columns=FEATURES,
    )
    columns = "sample_id", "chunk", *FEATURES, "grade", f"{grades_expr} AS classes"
    trainer.run(stream_columns(spark, data_dir, "samples", *columns))
    if "predictions" not in trainer.store.tables:
        return create_local_frame(spark, [], _SERVED_PREDICTIONS_SCHEMA)
    return (
        trainer.predictions()
        .selectExpr("*", f"explode({grades_expr}) AS class_id")
        .selectExpr(
            *("sample_id", "class_id", "model_chunk", "prediction"),
            "probability[class_id] AS probability",
        )
    )


def _load_or_fit_past_model(
    spark: SparkSession, data_dir: str, chain: Chain, model_dir: str
) -> ChainModel | None:
    """Load the saved batch model, first fitting it on the historical chunks if it is missing.

    Returns None if there is no saved model and no labelled historical data.
    """
    if SnapshotFolder(spark, model_dir).commit_no == 0:
        history_df = read_table(spark, data_dir, "samples").filter(
            f"{IS_PAST} AND target IS NOT NULL"
        )
        if history_df.isEmpty():
            return None
        save_model(spark, chain.fit(history_df), model_dir, with_history=True)
    return load_model(spark, model_dir)


def saved_model_warm_start(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    track_memory: bool = True,
) -> DataFrame:
    """Fit and save a median imputer and tree on historical data, then warm-start on later chunks.

    Returns the nodes of every version, identified by its chunk, with that version's median for each
    split feature. The batch model is stored in ``model`` and everything else in ``training``.
    """
    folder = resolve_output_dir(spark, out_dir)
    tree = DecisionTreeClassifier(FEATURES, "target")
    imputer = Chain([("impute", Imputer(FEATURES, "median"))])
    trainer = StreamTrainer(
        spark,
        f"{folder}/training",
        {"tree": tree},
        "target",
        preparation=imputer,
        track_memory=track_memory,
        required_columns=FEATURES,
    )
    pipeline = Chain([*imputer.steps, ("tree", tree)])
    if not trainer.n_versions and (
        saved_model := _load_or_fit_past_model(
            spark, data_dir, pipeline, f"{folder}/model"
        )
    ):
        trainer.start_from(saved_model, LAST_PAST_CHUNK)
    stream = stream_columns(spark, data_dir, "samples", "chunk", *FEATURES, "target")
    versions = trainer.run(
        stream.filter(f"{IS_LATER} AND target IS NOT NULL")
    ).versions()
    if not versions:
        return create_local_frame(spark, [], _VERSION_NODES_SCHEMA)
    fill_values = [
        {
            "version": version.number,
            "chunk": version.chunk,
            "fills": version.preparation["impute"].fills,
        }
        for version in versions
    ]
    fill_values_df = create_local_frame(
        spark, fill_values, "version INT, chunk INT, fills MAP<STRING, DOUBLE>"
    )
    nodes = trainer.nodes("tree").join(fill_values_df, "version")
    split_columns = "feature", "threshold", "fills[feature] AS fill_value"
    return nodes.selectExpr("chunk AS version", NODE, *split_columns, *CLASS_COUNTS)


def stream_score_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score the stream with the saved trees and forests, and log their accuracy by chunk."""
    models = SavedModels.load(read_table(spark, data_dir, "tree_nodes"))
    scorer = StreamScorer(spark, resolve_output_dir(spark, out_dir), models)
    scorer.run(
        stream_columns(
            spark, data_dir, "samples", "chunk", *FEATURES, "target", "grade"
        )
    )
    return scorer.log().drop("score_time_sec")


def stream_predict_large_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict the grade of every incoming sample, exactly once, with a saved forest of any size.

    The predictions are appended to the ``output`` table.
    """
    forest = SavedForest.from_nodes(
        read_table(spark, data_dir, "large_forest_nodes"), "grade"
    )
    output_columns = ["sample_id", "prediction", "n_votes", "probability"]
    job = StreamTransformer(
        spark,
        resolve_output_dir(spark, out_dir),
        forest,
        forest.features,
        output_columns,
    )
    return job.run(
        stream_columns(spark, data_dir, "samples", "sample_id", *FEATURES)
    ).output()


def holdout_learning_curve(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a tree and a forest on the first 80% of samples in 16 chunks; evaluate on the rest.

    Writes the log, including training times, as CSV to ``results``, and each model's median time
    and overhead to the ``timing`` table.
    """
    folder = resolve_output_dir(spark, out_dir)
    samples = read_table(spark, data_dir, "samples").filter("target IS NOT NULL")
    n_samples = samples.count()
    training, holdout = split_chunks_and_holdout(
        samples.selectExpr("sample_id", *FEATURES, "target"),
        ["sample_id"],
        training_rows=4 * n_samples // 5,
        chunk_size=n_samples / 20,
    )
    classifiers = {
        "decision_tree": DecisionTreeClassifier(
            FEATURES, "target", max_depth=8, **SCALED_TREE_OPTIONS
        ),
        "random_forest": RandomForestClassifier(
            FEATURES,
            "target",
            max_depth=8,
            id_columns=["sample_id"],
            seed=SEED,
            **SCALED_TREE_OPTIONS,
        ),
    }
    trainer = StreamTrainer(
        spark,
        f"{folder}/training",
        classifiers,
        "target",
        preparation=impute_and_scale(),
        holdout=holdout,
    )
    log = trainer.backfill(training).log()
    CsvExport(spark, f"{folder}/results").write(log)
    publish(spark, folder, timing=summarise_runs(log, baseline="decision_tree"))
    return log.selectExpr(
        "model",
        "chunk",
        "chunk_size",
        "rows_seen AS samples_seen",
        "memory_bytes",
        "holdout_accuracy",
    )
