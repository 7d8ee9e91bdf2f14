"""Test decision trees and random forests against hand-computed and brute-force results."""

import math

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel

from tallygrove import settings
from tallygrove.features import (
    Chain,
    NotFittedError,
    OneHotEncoder,
    SparseOneHotEncoder,
    StandardScaler,
    load_model,
    save_model,
)
from tallygrove.operators.frames import with_expressions
from tallygrove.settings import session_settings
from tallygrove.sources.tables import SCHEMAS, read_table, stream_table
from tallygrove.streaming.preparation import StreamTransformer, append_stream
from tallygrove.trees import (
    DecisionTreeClassifier,
    RandomForestClassifier,
    SavedModels,
    search,
)
from tallygrove.trees.rule import GrowthRule
from tests import brute_force
from tests.support import NAN, frame, records

FEATURES = ["f0", "f1"]


def make_labelled_df(spark, x, y):
    x = np.array(x, dtype=float).reshape(len(y), -1)
    schema = (
        "".join(f"f{i} DOUBLE, " for i in range(x.shape[1])) + "label BIGINT, id BIGINT"
    )
    labels = [None if label is None or label == -1 else int(label) for label in y]
    return frame(
        spark, schema, [(*row, labels[i], i) for i, row in enumerate(x.tolist())]
    )


def force_distributed_search(spark, subtree_rows: int):
    """Override session settings so all but small nodes use the distributed split search."""
    return session_settings(
        spark,
        {
            settings.LARGE_GROUP_ROWS.key: 1,
            settings.SUBTREE_CELLS.key: 8 * subtree_rows,
        },
    )


def get_tree_structure(model) -> dict:
    columns = "path", "feature", "threshold", "n_rows", "class_counts"
    return {path: rest for path, *rest in model.nodes.select(*columns).collect()}


def expected_tree_structure(nodes: dict) -> dict:
    return {
        path: [
            None if n.position is None else f"f{n.position}",
            n.threshold,
            n.n_rows,
            n.counts,
        ]
        for path, n in nodes.items()
    }


def make_edge_case_examples(seed: int, n: int = 160):
    """Generate features and labels that cover common edge cases.

    Includes ties, missing values, a large offset, a heavy-tailed distribution,
    a duplicate feature and many unlabelled rows.
    """
    rng = np.random.default_rng(seed)
    x = np.column_stack(
        [
            rng.integers(0, 4, n),
            1e9 + rng.normal(0, 1, n).round(3),
            rng.standard_cauchy(n),
            np.zeros(n),
        ]
    )
    y = np.digitize(
        x[:, 0] / 2 + (x[:, 1] - 1e9) + np.sign(x[:, 2]) + rng.normal(0, 1, n), [0, 2]
    )
    x[rng.random(x.shape) < 0.1] = NAN
    x[:, 3] = x[:, 2]
    return x, np.where(rng.random(n) < 0.2, -1, 3 * y)


def test_grouped_fit_handles_edge_cases(spark):
    ascending = [0.0, 1.0, 2.0, 3.0]
    balanced = [0, 0, 1, 1]
    large_values = [1e10, 1e10 + 1, 2e10, 2e10 + 1]
    cases = {
        "equal features": (ascending, ascending, balanced),
        "constant first": ([5.0] * 4, ascending, balanced),
        "missing first": ([None, NAN, None, NAN], ascending, balanced),
        "one missing": ([1.0, None, 2.0, 3.0], ascending, balanced),
        "one unlabelled": (ascending, ascending, [0, 0, None, 1]),
        "huge values": (large_values, large_values, balanced),
        "one class": (ascending, ascending, [1] * 4),
        "no labels": (ascending, ascending, [None] * 4),
        "exclusive or": ([0.0, 0.0, 1.0, 1.0], [0.0, 1.0, 0.0, 1.0], [0, 1, 1, 0]),
        None: ([0.0, 1.0, 2.0] * 3, sorted([0.0, 1.0, 2.0] * 3), sorted([0, 1, 2] * 3)),
    }
    df = frame(
        spark,
        "name STRING, id INT, f0 DOUBLE, f1 DOUBLE, label INT",
        [
            (name, i, *row)
            for name, case in cases.items()
            for i, row in enumerate(zip(*case))
        ],
    )
    model = DecisionTreeClassifier(FEATURES, "label", by=["name"]).fit(df)

    summary = records(
        model.summary(), "name", "root_feature", "root_threshold", "depth", "n_leaves"
    )
    assert {name: tuple(rest) for name, *rest in summary} == {
        "equal features": ("f0", 1.5, 1, 2),
        "constant first": ("f1", 1.5, 1, 2),
        "missing first": ("f1", 1.5, 1, 2),
        "one missing": ("f0", 1.5, 1, 2),
        "one unlabelled": ("f0", 1.5, 1, 2),
        "huge values": ("f0", 1.5e10 + 0.5, 1, 2),
        "one class": (None, None, 0, 1),
        "no labels": (None, None, 0, 1),
        "exclusive or": (None, None, 0, 1),
        None: ("f1", 0.5, 2, 3),
    }
    unseen_group_df = frame(
        spark, df.schema.simpleString(), [("never fitted", 0, 0.0, 0.0, 0)]
    )
    predictions = {}
    for name, _, label in records(
        model.transform(df.union(unseen_group_df)), "name", "id", "prediction"
    ):
        predictions.setdefault(name, []).append(label)
    assert predictions == {name: labels for name, (_, _, labels) in cases.items()} | {
        "one unlabelled": balanced,
        "no labels": [-1] * 4,
        "exclusive or": [0] * 4,
        "never fitted": [None],
    }


@pytest.mark.parametrize(
    "options",
    [
        {"max_depth": None},
        {"max_depth": 0},
        {"max_depth": 6, "criterion": "entropy", "min_samples_split": 12},
        {"max_depth": None, "min_samples_leaf": 4},
    ],
)
def test_single_task_tree_matches_brute_force(spark, options):
    x, y = make_edge_case_examples(seed=1)
    tree = DecisionTreeClassifier(["f0", "f1", "f2", "f3"], "label", **options)
    assert get_tree_structure(
        tree.fit(make_labelled_df(spark, x, y))
    ) == expected_tree_structure(brute_force.grow(x, y, **options))


@pytest.mark.parametrize(
    ("options", "subtree_rows"),
    [
        ({"max_depth": None, "criterion": "entropy", "min_samples_split": 12}, 50),
        ({"max_depth": 3, "min_samples_leaf": 6}, 1),
    ],
)
def test_distributed_search_matches_brute_force(spark, options, subtree_rows):
    x, y = make_edge_case_examples(seed=2)
    with force_distributed_search(spark, subtree_rows):
        tree = DecisionTreeClassifier(["f0", "f1", "f2", "f3"], "label", **options)
        model = tree.fit(make_labelled_df(spark, x, y))
    assert get_tree_structure(model) == expected_tree_structure(
        brute_force.grow(x, y, **options)
    )


def test_distributed_search_finds_best_root_splits_when_groups_exceed_batch_limit(
    spark,
):
    groups = [make_edge_case_examples(seed, n=15 + 3 * seed) for seed in range(60)]
    df = frame(
        spark,
        "g INT, f0 DOUBLE, f1 DOUBLE, f2 DOUBLE, f3 DOUBLE, label INT",
        [
            (group_id, *row, None if label < 0 else label)
            for group_id, (x, y) in enumerate(groups)
            for row, label in zip(x.tolist(), y.tolist())
        ],
    )
    with force_distributed_search(spark, 1), session_settings(
        spark, {settings.MAX_SEARCHED_FEATURES.key: 200}
    ):
        stumps = DecisionTreeClassifier(
            ["f0", "f1", "f2", "f3"], "label", max_depth=1, by=["g"]
        )
        model = stumps.fit(df)
    roots = (
        expected_tree_structure(brute_force.grow(x, y, max_depth=1))[""]
        for x, y in groups
    )
    expected = [(group_id, *root[:2]) for group_id, root in enumerate(roots)]
    assert records(model.summary(), "g", "root_feature", "root_threshold") == expected


@pytest.mark.parametrize("criterion", ["gini", "entropy"])
def test_split_gain_within_bin_never_exceeds_upper_bound(criterion):
    rng = np.random.default_rng(0)
    rule = GrowthRule(criterion)
    shape = (4, 200_000)
    before, in_bin, after = (
        rng.integers(0, 4 ** rng.integers(0, 4, shape)) for _ in range(3)
    )
    in_bin[0] += 1
    in_bin_left = rng.integers(0, in_bin + 1)

    def to_node_counts(unlabelled_and_classes):
        return np.vstack(
            [unlabelled_and_classes.sum(axis=0), unlabelled_and_classes[1:]]
        )

    left = to_node_counts(before + in_bin_left)
    right = to_node_counts(after + in_bin - in_bin_left)
    gains = rule.gain(rule.impurity(left + right), left, right)
    assert (
        gains <= rule.gain_bound(*map(to_node_counts, (before, in_bin, after)))
    ).all()


def test_distributed_search_splits_extreme_and_adjacent_floats(spark):
    next_float = math.nextafter(1.0, 2.0)
    x = [
        -1e308,
        -5e-324,
        0.0,
        1.0,
        next_float,
        math.nextafter(next_float, 2.0),
        1.5e308,
        math.inf,
    ]
    y = [0, 0, 0, 0, 0, 1, 1, 1]
    df = make_labelled_df(spark, x * 3, y * 3)
    with force_distributed_search(spark, 1):
        model = DecisionTreeClassifier(["f0"], "label").fit(df)
    assert get_tree_structure(model)[""][:2] == ["f0", next_float]
    assert model.score(df) == 1.0


def test_deep_distributed_tree_matches_brute_force_after_checkpointing(spark):
    x = np.arange(17.0).reshape(-1, 1)
    y = np.arange(17) % 2
    with force_distributed_search(spark, 3):
        model = DecisionTreeClassifier(["f0"], "label", max_depth=None).fit(
            make_labelled_df(spark, x, y)
        )
    assert get_tree_structure(model) == expected_tree_structure(
        brute_force.grow(x, y, max_depth=None)
    )


def test_level_exceeding_search_limit_is_grown_in_batches(spark):
    x, y = make_edge_case_examples(seed=8)
    with force_distributed_search(spark, 10), session_settings(
        spark, {settings.MAX_SEARCHED_FEATURES.key: 4}
    ):
        model = DecisionTreeClassifier(FEATURES, "label", max_depth=3).fit(
            make_labelled_df(spark, x, y)
        )
    assert get_tree_structure(model) == expected_tree_structure(
        brute_force.grow(x[:, :2], y, max_depth=3)
    )
    assert model.nodes.filter("depth = 2 AND feature IS NOT NULL").count() > 2


def test_node_becomes_leaf_when_best_split_violates_min_samples_leaf(spark):
    df = make_labelled_df(spark, [0, 1, 2, 3], [0, 1, 1, 1])
    model = DecisionTreeClassifier(
        ["f0"], "label", min_samples_leaf=2, classes=[7]
    ).fit(df)
    assert records(
        model.transform(df).limit(1), "prediction", "leaf", "probability"
    ) == [(1, "", {0: 0.25, 1: 0.75, 7: 0.0})]


def test_per_node_feature_sampling_is_independent_of_execution_plan(spark):
    x, y = make_edge_case_examples(seed=3)
    tree = DecisionTreeClassifier(
        ["f0", "f1", "f2", "f3"],
        "label",
        max_features="log2",
        feature_sampling="node",
        seed=5,
    )
    with force_distributed_search(spark, 80):
        model = tree.fit(make_labelled_df(spark, x, y))
    rule = GrowthRule(max_features=2, seed=5)
    expected = brute_force.grow(
        x, y, positions=lambda path: rule.draw_features(4, 0, path)
    )
    assert get_tree_structure(model) == expected_tree_structure(expected)


def test_partial_fit_matches_full_fit_across_save_and_load(spark, tmp_path):
    x, y = make_edge_case_examples(seed=4, n=90)
    y[-3:] = 9
    df = make_labelled_df(spark, x, y)
    tree = DecisionTreeClassifier(FEATURES, "label")
    model = tree.partial_fit(
        df.filter("id BETWEEN 30 AND 59"), tree.fit(df.filter("id < 30"))
    )
    assert model.classes == [0, 3, 6]
    save_model(spark, model, str(tmp_path))
    model = tree.partial_fit(df.filter("id >= 60"), load_model(spark, str(tmp_path)))
    assert model.classes == [0, 3, 6, 9]
    assert get_tree_structure(model) == expected_tree_structure(
        brute_force.grow(x[:, :2], y)
    )


def test_batch_model_saved_with_history_supports_partial_fit(spark, tmp_path):
    x, y = make_edge_case_examples(seed=4, n=60)
    df = make_labelled_df(spark, x, y)
    tree = DecisionTreeClassifier(FEATURES, "label")
    save_model(spark, tree.fit(df.filter("id < 30")), str(tmp_path), with_history=True)
    model = tree.partial_fit(
        df.filter("id >= 30"), load_model(spark, str(tmp_path)), classes=[8]
    )
    assert get_tree_structure(model) == expected_tree_structure(
        brute_force.grow(x[:, :2], y)
    )
    assert tree.partial_fit(df.limit(0), model).classes == [0, 3, 6, 8]


@pytest.mark.parametrize(
    ("options", "subtree_rows"),
    [
        ({"n_trees": 1, "max_features": None}, 10**6),
        ({"n_trees": 1, "max_features": None, "max_bins": 4}, 60),
        ({"n_trees": 2, "max_features": 9, "feature_sampling": "node"}, 60),
        ({"n_trees": 3, "max_features": 9, "feature_sampling": "tree"}, 10**6),
    ],
)
def test_sparse_and_dense_one_hot_encoding_produce_same_trees(
    spark, options, subtree_rows
):
    df = spark.range(200).selectExpr(
        "id",
        "DOUBLE(pmod(hash(id), 9)) AS x",
        "nullif(STRING(pmod(hash(id, 1), 13)), '3') AS kind",
        "pmod(hash(id, 2), 4) AS size",
        "INT(kind <=> '11' OR size = 2) + INT(x > 6 OR id % 17 = 0) AS label",
    )

    def fit_and_predict(encoder, *encoded_columns: str):
        forest = RandomForestClassifier(
            [*encoded_columns, "x"],
            "label",
            max_depth=4,
            id_columns=["id"],
            seed=3,
            **options,
        )
        steps = [
            ("encode", encoder(["kind", "size"], handle_unknown="ignore")),
            ("forest", forest),
        ]
        model = Chain(steps).fit(df.filter("id < 160"))
        nodes = records(
            model["forest"].nodes, "tree_no", "path", "feature", "threshold", "n_rows"
        )
        return nodes, records(model.transform(df), "id", "prediction", "leaf")

    with force_distributed_search(spark, subtree_rows):
        nodes, predictions = fit_and_predict(
            SparseOneHotEncoder, "kind_slot", "size_slot"
        )
    dense_nodes, dense_predictions = fit_and_predict(OneHotEncoder, "indicators")
    # With binning, indicator features split at 0 instead of 0.5.
    assert nodes == [
        (*n[:3], 0.5, n[4]) if "=" in (n[2] or "") else n for n in dense_nodes
    ]
    assert predictions == dense_predictions
    assert any("=" in (feature or "") for _, _, feature, *_ in nodes)


@pytest.mark.parametrize("subtree_rows", [10**6, 100])
def test_tree_finds_predictive_categories_in_high_cardinality_feature(
    spark, subtree_rows
):
    df = spark.range(15_000).selectExpr(
        "id % 5000 AS lot", "INT(lot IN (77, 4321)) AS label"
    )
    tree = DecisionTreeClassifier(["lot_slot"], "label")
    with session_settings(spark, {settings.SUBTREE_CELLS.key: 4 * subtree_rows}):
        model = Chain([("encode", SparseOneHotEncoder(["lot"])), ("tree", tree)]).fit(
            df
        )
    splits = records(
        model["tree"].nodes.filter("feature IS NOT NULL"), "path", "feature"
    )
    assert splits == [("", "lot=77"), ("L", "lot=4321")]
    assert (model["tree"].features.count, model.score(df)) == (5000, 1)
    with pytest.raises(ValueError, match="another vocabulary"):
        model["tree"].transform(
            SparseOneHotEncoder(["lot"]).fit_transform(df.filter("lot < 9"))
        )


def test_tree_supports_more_than_1000_classes(spark):
    y = np.concatenate([np.arange(1001), np.full(300, 500)])
    x = (y // 100).reshape(-1, 1).astype(float)
    df = make_labelled_df(spark, x, y)
    with session_settings(spark, {settings.SUBTREE_CELLS.key: 700_000}):
        model = DecisionTreeClassifier(["f0"], "label", max_depth=3).fit(df)
    expected = brute_force.grow(x, y, max_depth=3)
    assert get_tree_structure(model) == expected_tree_structure(expected)
    assert model.score(df) == np.mean(brute_force.predict(expected, x) == y)


def test_search_collects_few_candidate_splits_when_gains_are_nearly_tied(
    spark, monkeypatch
):
    pass_stats = []
    original_count_and_rate = search._count_and_rate

    def count_and_rate_spy(cells, spans, *args):
        result = original_count_and_rate(cells, spans, *args)
        pass_stats.append((len(spans), result["records"].null_count))
        return result

    monkeypatch.setattr(search, "_count_and_rate", count_and_rate_spy)
    monkeypatch.setattr(search, "_LONGEST_SPAN", 2)
    df = spark.range(20_000).selectExpr("id AS f0", "id % 2 AS label")
    with session_settings(spark, {settings.SUBTREE_CELLS.key: 8}):
        model = DecisionTreeClassifier(["f0"], "label", max_depth=1).fit(df)
    assert get_tree_structure(model)[""][:2] == ["f0", 0.5]
    assert max(n_spans for n_spans, _ in pass_stats) > search._SPAN_COUNT_THRESHOLD
    assert max(n_splits for _, n_splits in pass_stats) <= 2


def test_forest_is_deterministic_across_partitioning_and_execution_plans(spark):
    x, y = make_edge_case_examples(seed=5)
    df = make_labelled_df(spark, x, y)
    forest = RandomForestClassifier(
        ["f0", "f1", "f2", "f3"],
        "label",
        n_trees=6,
        max_depth=4,
        id_columns=["id"],
        seed=42,
    )
    columns = (
        "tree_no",
        "path",
        "feature",
        "threshold",
        "n_rows",
        "map_values(class_counts)",
    )
    nodes = records(forest.fit(df.coalesce(1)).nodes, *columns)
    with force_distributed_search(spark, 60):
        assert records(forest.fit(df.repartition(7, "f2")).nodes, *columns) == nodes
    feature_sets = [
        {n[2] for n in nodes if n[0] == tree_no} - {None} for tree_no in range(6)
    ]
    assert all(len(features) <= 2 for features in feature_sets)
    assert len(set(map(frozenset, feature_sets))) > 1


def test_forest_votes_and_probabilities_match_brute_force_traversal(spark, both_plans):
    x, y = make_edge_case_examples(seed=6, n=60)
    df = make_labelled_df(spark, x, np.maximum(y, 0))
    forest = RandomForestClassifier(
        FEATURES, "label", n_trees=4, max_depth=2, id_columns=["id"], seed=1
    )
    model = forest.fit(df)
    trees = [{} for _ in range(4)]
    for n in model.nodes.collect():
        position = None if n.feature is None else FEATURES.index(n.feature)
        trees[n.tree_no][n.path] = brute_force.Node(
            n.n_rows, n.class_counts, position, n.threshold
        )

    predictions = model.transform(df).orderBy("id").collect()
    assert [row.prediction for row in predictions] == brute_force.majority_vote(
        trees, x
    ).tolist()
    for row, *leaves in zip(
        predictions, *(brute_force.find_leaves(tree, x) for tree in trees)
    ):
        expected = {
            c: np.mean([n.counts.get(c, 0) / n.n_rows for n in leaves])
            for c in (0, 3, 6)
        }
        assert row.probability == pytest.approx(expected)
    assert sum(
        score for (score,) in records(model.importances(), "importance")
    ) == pytest.approx(1)


def test_forest_without_bootstrap_or_feature_sampling_matches_single_tree(spark):
    x, y = make_edge_case_examples(seed=7, n=40)
    forest = RandomForestClassifier(
        FEATURES, "label", n_trees=2, bootstrap=False, max_features=None
    )
    nodes = records(
        forest.fit(make_labelled_df(spark, x, y)).nodes, "tree_no", "path", "threshold"
    )
    single_tree = sorted(
        (path, n.threshold) for path, n in brute_force.grow(x[:, :2], y).items()
    )
    assert nodes == [(tree_no, *node) for tree_no in (0, 1) for node in single_tree]


def test_forest_fits_all_trees_on_single_row(spark):
    df = make_labelled_df(spark, [1.0], [4])
    model = RandomForestClassifier(["f0"], "label", n_trees=12, id_columns=["id"]).fit(
        df
    )
    assert records(model.nodes, "tree_no", "majority") == [
        (tree_no, 4) for tree_no in range(12)
    ]


def test_streaming_predictions_match_batch_predictions(spark, awkward_dir, tmp_path):
    table, stream = (
        read(spark, awkward_dir, "samples") for read in (read_table, stream_table)
    )
    model = DecisionTreeClassifier(["feature_1", "feature_2"], "grade").fit(table)
    streamed_df = append_stream(model.transform(stream), str(tmp_path))
    columns = "sample_id", "prediction", "probability"
    assert records(streamed_df, *columns) == records(model.transform(table), *columns)


def test_tree_too_large_to_broadcast_scores_stream_per_micro_batch(
    spark, awkward_dir, tmp_path
):
    table, stream = (
        read(spark, awkward_dir, "samples") for read in (read_table, stream_table)
    )
    tree = DecisionTreeClassifier(["feature_1", "feature_2"], "grade", max_depth=2)
    with session_settings(spark, {settings.BROADCAST_BYTES.key: 64}):
        streamed_df = (
            StreamTransformer(spark, tmp_path, tree.fit(table)).run(stream).output()
        )
    columns = "sample_id", "prediction", "probability"
    assert records(streamed_df, *columns) == records(
        tree.fit_transform(table), *columns
    )


def test_spark_ml_pipeline_saves_and_loads_before_and_after_fit(spark, tmp_path):
    df = make_labelled_df(spark, [0, 1, 2, 3], [0, 0, 1, 1])
    stages = [StandardScaler(["f0"]), DecisionTreeClassifier(["f0"], "label")]
    Pipeline(stages=stages).save(str(tmp_path / "settings"))
    Pipeline.load(str(tmp_path / "settings")).fit(df).save(str(tmp_path / "fitted"))
    predictions_df = PipelineModel.load(str(tmp_path / "fitted")).transform(df)
    assert records(predictions_df, "id", "prediction") == records(df, "id", "label")


def test_tree_accepts_array_columns_in_spark_ml_pipeline(spark):
    df = make_labelled_df(spark, [[0, 5], [1, 6], [0, 7], [1, 8]], [0, 0, 1, 1])
    df = df.selectExpr("f0", "array(f0, f1) AS pair", "label + 0.5 AS label")
    stages = [StandardScaler(["f0"]), DecisionTreeClassifier(["f0", "pair"], "label")]
    model = Pipeline(stages=stages).fit(df)
    assert records(model.stages[1].summary(), "root_feature") == [("pair[1]",)]
    assert records(model.transform(df), "prediction") == [(0,), (0,), (1,), (1,)]
    with pytest.raises(Exception, match="every row needs 3 features"):
        model.transform(df.selectExpr("f0", "slice(pair, 1, 1) AS pair")).collect()
    with pytest.raises(ValueError, match="lacks the columns"):
        model.transform(df.drop("pair"))


@pytest.mark.parametrize(
    "options",
    [
        {"max_depth": -1},
        {"min_samples_leaf": 0},
        {"min_samples_split": 1},
        {"criterion": "variance"},
        {"max_features": "all"},
        {"max_features": 0},
        {"feature_sampling": "level"},
        {"max_bins": 1},
        {"n_trees": 0},
        {"id_columns": []},
    ],
)
def test_invalid_parameters_are_rejected(options):
    with pytest.raises(ValueError):
        RandomForestClassifier(FEATURES, "label", **{"id_columns": ["id"], **options})


def test_invalid_input_is_rejected(spark):
    tree = DecisionTreeClassifier(["f0"], "label")
    df = make_labelled_df(spark, [1, 2], [0, 1])
    for invalid_df, error_pattern in [
        (df.limit(0), "no labelled rows"),
        (make_labelled_df(spark, [1, 2], [None, None]), "no labelled rows"),
        (make_labelled_df(spark, [1, 2], [0, -2]), "negative"),
        (df.selectExpr("STRING(f0) AS f0", "label"), "not numeric"),
    ]:
        with pytest.raises(ValueError, match=error_pattern):
            tree.fit(invalid_df)
    with pytest.raises(ValueError, match="only 1 features"):
        DecisionTreeClassifier(["f0"], "label", max_features=2).fit(df)
    with pytest.raises(NotFittedError):
        tree.transform(df)


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        ({"left_id": "if(depth = 0, 99, left_id)"}, "leads to no node"),
        ({"right_id": "if(depth = 0, node_id, right_id)"}, "leads to no node"),
        ({"depth": "depth + 1"}, "no root"),
        ({"kind": "'bush'"}, "kind is unknown"),
        ({"class_counts": "if(node_id = 2, array(1L), class_counts)"}, "disagree"),
        ({"class_counts": "array(1L, NULL)"}, "unusable"),
    ],
)
def test_corrupt_saved_models_are_rejected(spark, change, complaint):
    nodes_df = frame(
        spark,
        SCHEMAS["tree_nodes"],
        [
            (1, 7, "tree", "target", 0, 0, "f0", 0.5, 2, 3, [1, 1]),
            (2, 7, "tree", "target", 0, 1, None, None, None, None, [1, 0]),
            (3, 7, "tree", "target", 0, 1, None, None, None, None, [0, 1]),
        ],
    )
    with pytest.raises(ValueError, match=f"saved model 7 is broken: .*{complaint}"):
        SavedModels.load(with_expressions(nodes_df, **change))


def test_saved_models_reject_empty_node_table_and_missing_features(spark, awkward_dir):
    nodes_df = read_table(spark, awkward_dir, "tree_nodes")
    with pytest.raises(NotFittedError):
        SavedModels.load(nodes_df.limit(0))
    with pytest.raises(ValueError, match="feature_2"):
        SavedModels.load(nodes_df).predict(
            read_table(spark, awkward_dir, "samples").drop("feature_2")
        )
