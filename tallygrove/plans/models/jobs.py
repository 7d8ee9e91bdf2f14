"""Jobs that train decision trees and random forests on the samples and apply saved models."""

from pyspark.sql import DataFrame, SparkSession

from tallygrove.features import Chain, Imputer, SparseOneHotEncoder
from tallygrove.features.cross_validation import cross_validate
from tallygrove.functions.impurity import CRITERIA
from tallygrove.operators import classification, curves, impurity
from tallygrove.operators.frames import aggregate, union_all, with_expressions
from tallygrove.plans.common import (
    CLASS_COUNTS,
    IS_LATER,
    IS_PAST,
    NODE,
    SCALED_TREE_OPTIONS,
    SEED,
    impute_and_scale,
    resolve_output_dir,
    publish,
    save_and_reload,
)
from tallygrove.sources.tables import FEATURES, read_table
from tallygrove.trees import (
    DecisionTreeClassifier,
    RandomForestClassifier,
    SavedModels,
    TreeModel,
    inspection,
    selection,
)
from tallygrove.workspace import checkpoint, run_in_parallel


def _read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "samples")


def _fit_and_save(
    classifier: DecisionTreeClassifier, train_df: DataFrame, out_dir: str | None
) -> TreeModel:
    spark = train_df.sparkSession
    return save_and_reload(
        spark, classifier.fit(train_df), f"{resolve_output_dir(spark, out_dir)}/model"
    )


def label_impurity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the impurity of the grade label for each source."""
    return impurity.label_impurity(
        _read_samples(spark, data_dir), "grade", ["source_id"]
    )


def split_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the decrease in grade impurity from a one-vs-rest split on each colour."""
    return impurity.category_gains(_read_samples(spark, data_dir), "grade", "colour")


def best_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each feature's best split threshold for the target under both impurity criteria."""
    samples = read_table(spark, data_dir, "samples", spread=True)

    def find_best_splits(criterion: str) -> DataFrame:
        splits = selection.best_splits(samples, FEATURES, "target", criterion)
        return splits.selectExpr(f"'{criterion}' AS criterion", "*")

    return union_all(run_in_parallel(spark, find_best_splits, CRITERIA))


def tree_fit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save an exact depth-10 tree for the target on all samples, and return its nodes."""
    tree = DecisionTreeClassifier(FEATURES, "target")
    return _fit_and_save(
        tree, _read_samples(spark, data_dir), out_dir
    ).nodes.selectExpr(
        NODE,
        "depth",
        "feature",
        "threshold",
        "n_rows",
        *CLASS_COUNTS,
        "impurity",
        "if(feature IS NULL, majority, NULL) AS prediction",
    )


def tree_fit_binned(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save a tree using 256 bins per feature, which takes one pass per tree level."""
    tree = DecisionTreeClassifier(FEATURES, "target", max_bins=256)
    labelled = _read_samples(spark, data_dir).filter("target IS NOT NULL")
    nodes = _fit_and_save(tree, labelled, out_dir).nodes
    return nodes.selectExpr(NODE, "feature", "threshold", *CLASS_COUNTS)


def _build_per_source_classifier() -> DecisionTreeClassifier:
    return DecisionTreeClassifier(
        FEATURES, "grade", max_depth=None, min_samples_leaf=5, by=["source_id"]
    )


def tree_per_source(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit, save and summarise one tree per source that predicts the grade, with no depth limit."""
    labelled = _read_samples(spark, data_dir).filter("grade IS NOT NULL")
    summary = _fit_and_save(_build_per_source_classifier(), labelled, out_dir).summary()
    return summary.selectExpr(
        "source_id",
        "n_labelled AS n_rows",
        "depth",
        "n_leaves",
        "root_feature",
        "root_threshold",
        "accuracy",
    )


def tree_per_source_predict(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save one tree per source on the training chunks, and predict the holdout grades.

    The trees are stored in one table, which is joined if it is too large to broadcast. A source
    without labelled training samples gets no prediction.
    """
    samples = read_table(spark, data_dir, "samples", required=FEATURES)
    train_df = samples.filter(f"{IS_PAST} AND grade IS NOT NULL")
    model = _fit_and_save(_build_per_source_classifier(), train_df, out_dir)
    return model.transform(samples.filter(IS_LATER)).selectExpr(
        "sample_id",
        "source_id",
        "grade",
        "prediction",
        "probability[prediction] AS probability",
    )


def cross_validate_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run five-fold cross-validation on a chain of imputer, one-hot encoder and decision tree.

    Writes the out-of-fold ``predictions``.
    """
    categorical_columns = ["colour", "size_code", "lot"]
    tree = DecisionTreeClassifier(
        [*FEATURES, *(f"{name}_slot" for name in categorical_columns)], "target"
    )
    encoder = SparseOneHotEncoder(categorical_columns, handle_unknown="ignore")
    chain = Chain([("impute", Imputer(FEATURES)), ("encode", encoder), ("tree", tree)])
    samples = _read_samples(spark, data_dir).select(
        "sample_id", *FEATURES, *categorical_columns, "target"
    )
    models, predicted = cross_validate(
        chain, samples.filter("target IS NOT NULL"), ["sample_id"]
    )
    output_df = predicted.select("sample_id", "fold", "target", "prediction")
    predictions = publish(spark, out_dir, predictions=output_df).read("predictions")
    fold_accuracy = classification.accuracy(
        predictions, ["fold"], truth="target", prediction="prediction"
    )
    tree_stats = union_all(
        model["tree"].nodes.selectExpr(
            f"{fold} AS fold",
            f"{model['tree'].features.count} AS n_features",
            "count_if(feature IS NULL) AS n_leaves",
            "count(slot) AS n_category_splits",
        )
        for fold, model in enumerate(models)
    )
    return fold_accuracy.join(tree_stats, "fold").selectExpr(
        "fold", "n AS n_test", "n_features", "n_leaves", "n_category_splits", "accuracy"
    )


def tree_depth_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and holdout accuracy for each depth up to 10 under both criteria."""
    labelled = _read_samples(spark, data_dir).filter("target IS NOT NULL")
    max_depth = 10

    def evaluate_depths(criterion: str) -> DataFrame:
        tree = DecisionTreeClassifier(
            FEATURES, "target", max_depth=max_depth, criterion=criterion
        )
        model = tree.fit(labelled.filter(IS_PAST))
        profile = selection.depth_profile(model, labelled.filter(IS_LATER), max_depth)
        return profile.selectExpr(f"'{criterion}' AS criterion", "*")

    return union_all(run_in_parallel(spark, evaluate_depths, CRITERIA))


def forest_fit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save a seeded ten-tree random forest for the target, and return its nodes."""
    forest = RandomForestClassifier(
        FEATURES, "target", id_columns=["sample_id"], seed=SEED
    )
    labelled = _read_samples(spark, data_dir).filter("target IS NOT NULL")
    nodes = _fit_and_save(forest, labelled, out_dir).nodes
    return nodes.selectExpr("tree_no", NODE, "feature", "threshold", *CLASS_COUNTS)


def _fit_and_predict_holdout(
    samples: DataFrame, chain: Chain, label: str, output_path: str
) -> DataFrame:
    """Fit and save a chain on labelled training rows, then reload it to predict the holdout."""
    fitted = chain.fit(samples.filter(f"{IS_PAST} AND {label} IS NOT NULL"))
    model = save_and_reload(samples.sparkSession, fitted, f"{output_path}/model")
    return model.transform(samples.filter(IS_LATER))


def batch_fit_predict(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a chain of imputer, scaler and tree on the training chunks, and predict the holdout.

    Writes the ``model``, the ``predictions`` and their ``holdout_accuracy``.
    """
    output_path = resolve_output_dir(spark, out_dir)
    tree = DecisionTreeClassifier(
        FEATURES, "target", max_depth=8, **SCALED_TREE_OPTIONS
    )
    chain = Chain([*impute_and_scale().steps, ("tree", tree)])
    predictions = _fit_and_predict_holdout(
        _read_samples(spark, data_dir), chain, "target", output_path
    ).selectExpr(
        "sample_id",
        "target",
        "prediction",
        "coalesce(try_element_at(probability, 1L), 0D) AS probability",
    )
    results = publish(spark, output_path, predictions=predictions)
    labelled = results.read("predictions").filter("target IS NOT NULL")
    accuracy = classification.accuracy(
        labelled, truth="target", prediction="prediction"
    )
    return results.publish(holdout_accuracy=accuracy).read("predictions")


def forest_mixed_columns(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a forest on numeric and categorical features, and predict the holdout grades.

    Writes the ``model``, ``predictions``, ``holdout_accuracy`` and ``confusion`` matrix.
    """
    output_path = resolve_output_dir(spark, out_dir)
    forest = RandomForestClassifier(
        [*FEATURES, "colour_slot", "size_code_slot"],
        "grade",
        max_features="log2",
        feature_sampling="node",
        id_columns=["sample_id"],
        seed=SEED,
    )
    steps = [
        ("impute", Imputer(FEATURES, "median")),
        (
            "encode",
            SparseOneHotEncoder(["colour", "size_code"], handle_unknown="ignore"),
        ),
        ("forest", forest),
    ]
    predictions = _fit_and_predict_holdout(
        _read_samples(spark, data_dir), Chain(steps), "grade", output_path
    ).selectExpr(
        "sample_id", "grade", "prediction", "probability[prediction] AS probability"
    )
    results = publish(spark, output_path, predictions=predictions)
    labelled = results.read("predictions").filter("grade IS NOT NULL")
    metric_columns = {"truth": "grade", "prediction": "prediction"}
    counts = classification.confusion_counts(labelled, **metric_columns)
    results.publish(
        holdout_accuracy=classification.accuracy(labelled, **metric_columns),
        confusion=classification.confusion_matrix(counts),
    )
    return results.read("predictions")


def _predict_with_saved_models(
    spark: SparkSession, data_dir: str, model_kind: str
) -> DataFrame:
    models = SavedModels.load(
        read_table(spark, data_dir, "tree_nodes").filter(f"kind = '{model_kind}'")
    )
    return models.predict(read_table(spark, data_dir, "samples", spread=True))


def _explode_class_probabilities(
    predictions: DataFrame, *extra_columns: str
) -> DataFrame:
    keys = ["saved_model_id", "sample_id"]
    exploded = predictions.selectExpr(
        *keys,
        *extra_columns,
        "posexplode_outer(probabilities) AS (class_id, probability)",
    )
    return exploded.selectExpr(
        *keys, "BIGINT(class_id) AS class_id", *extra_columns, "probability"
    )


def tree_predict_proba(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each sample's leaf, class and class probabilities with every saved tree."""
    return _explode_class_probabilities(
        _predict_with_saved_models(spark, data_dir, "tree"), "leaf_id", "prediction"
    )


def forest_predict_proba(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each sample's class probabilities with every saved forest."""
    return _explode_class_probabilities(
        _predict_with_saved_models(spark, data_dir, "forest")
    )


def forest_predict(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Classify each sample with every saved forest. Writes ``predictions`` and ``accuracy``."""
    columns = ["saved_model_id", "sample_id", "prediction", "n_votes"]
    output_df = _predict_with_saved_models(spark, data_dir, "forest").selectExpr(
        *columns, "label"
    )
    results = publish(spark, out_dir, predictions=output_df)
    predictions = results.read("predictions")
    metric_columns = {"truth": "label", "prediction": "prediction"}
    results.publish(
        accuracy=classification.accuracy(
            predictions, ["saved_model_id"], **metric_columns
        )
    )
    return predictions.selectExpr(
        *columns,
        f"{classification.is_correct(predictions, **metric_columns)} AS correct",
    )


def saved_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each saved model's predicted probabilities on the samples, per class.

    Returns the ROC AUC, with ties broken in favour of the lower id, and the mean squared error.
    """
    models = SavedModels.load(read_table(spark, data_dir, "tree_nodes"))
    required_columns = [*models.features, *models.label_columns]
    samples = read_table(
        spark, data_dir, "samples", spread=True, required=required_columns
    )
    class_probabilities = _explode_class_probabilities(
        models.predict(samples).filter("label IS NOT NULL"), "label"
    )
    keys = ["saved_model_id", "class_id"]
    score_exprs = "INT(label = class_id) AS y_true", "round(probability, 9) AS score"
    scores = checkpoint(
        class_probabilities.selectExpr(*keys, "sample_id", *score_exprs)
    )
    auc_df = curves.roc_auc(
        curves.count_by_score(scores, keys, order_by=["sample_id"]), keys
    )
    mse_df = aggregate(
        with_expressions(scores, gap="score - y_true"), keys, "avg(gap * gap) AS mse"
    )
    metrics_df = models.classes().join(auc_df, keys, "left").join(mse_df, keys, "left")
    count_columns = ["n_positive", "n_negative"]
    return metrics_df.fillna(0, count_columns).selectExpr(
        *keys, *count_columns, "auc_ordered AS auc", "mse"
    )


def tree_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the size, depth and impurity of each saved tree."""
    tree_key = ["saved_model_id", "tree_no"]
    return inspection.summarise_trees(
        read_table(spark, data_dir, "tree_nodes"), tree_key
    ).selectExpr(
        *tree_key,
        "n_nodes",
        "n_leaves",
        "depth",
        "n_labelled",
        "root_gini",
        "leaf_gini",
    )


def forest_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature importances per saved model as each feature's share of the splits."""
    nodes = read_table(spark, data_dir, "tree_nodes")
    return inspection.split_importances(nodes, FEATURES, ["saved_model_id"])
