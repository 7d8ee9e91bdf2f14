"""Tests for scalers, imputers, encoders and chains: batch fit, incremental fit and persistence."""

import shutil
from dataclasses import dataclass

import pytest
from pyspark.ml.feature import SQLTransformer
from pytest import approx

from tallygrove.features import (
    Chain,
    FittedStep,
    Imputer,
    MinMaxScaler,
    NotFittedError,
    OneHotEncoder,
    SparseOneHotEncoder,
    StandardScaler,
    load_model,
    one_hot_labels,
    save_model,
)
from tallygrove.plans.preparation.clipping import QuantileClipper
from tallygrove.trees import DecisionTreeClassifier
from tests.support import NAN, frame, records

FEATURE_COLUMNS = ["a", "b"]


@dataclass(eq=False)
class Multiply(FittedStep):
    factor: float

    def _transform(self, df):
        return df.withColumn("a", df.a * self.factor)


def make_features_df(spark, *rows):
    return frame(spark, "a DOUBLE, b DOUBLE", rows)


def fit_chunks(spark, step, *chunks):
    model = step.fit(make_features_df(spark, *chunks[0]))
    for chunk in chunks[1:]:
        model = step.partial_fit(make_features_df(spark, *chunk), model)
    return model


def test_standard_scaler_incremental_fit_matches_batch_fit(spark):
    model = fit_chunks(
        spark, StandardScaler(FEATURE_COLUMNS), [(1, 2), (2, NAN)], [], [(3, 4), (4, 6)]
    )
    assert [(s.n, s.mean, s.variance) for s in model.states.values()] == [
        (4, 2.5, 1.25),
        (3, approx(4), approx(8 / 3)),
    ]
    scaled = records(model.transform(make_features_df(spark, (4, NAN))))
    assert scaled == [(approx(1.5 / (1.25 + 1e-8) ** 0.5, rel=1e-14), None)]


def test_standard_scaler_options_and_zero_variance_columns(spark):
    df = make_features_df(spark, (0, 1e9 + 0.1), (4, 1e9 + 0.1), (None, 1e9 + 0.1))
    for options, expected in [
        ({}, (1, 0)),
        ({"with_std": False}, (2, 0)),
        ({"with_mean": False, "eps": 0}, (2, 1e9 + 0.1)),
    ]:
        model = StandardScaler(FEATURE_COLUMNS, **options).fit(df)
        assert records(model.transform(df))[-1] == approx(expected)


def test_min_max_scaler_ignores_missing_values_and_does_not_clip(spark):
    model = fit_chunks(
        spark, MinMaxScaler(FEATURE_COLUMNS), [(None, 7)], [(5, 7), (10, NAN)]
    )
    assert records(model.transform(make_features_df(spark, (0, 7), (7.5, 9)))) == [
        (-1, 0),
        (0.5, 2),
    ]


@pytest.mark.parametrize(
    ("strategy", "fills"),
    [
        ("mean", (2, 0)),
        ("median", (0.25, 0)),
        ("most_frequent", (-1.5, 0)),
        ("constant", (-1, -1)),
    ],
)
def test_imputer_strategies_with_incremental_fit(spark, strategy, fills):
    chunks = [(NAN, None), (9, NAN)], [(-1.5, None), (2, None)], [(-1.5, NAN)]
    model = fit_chunks(
        spark, Imputer(FEATURE_COLUMNS, strategy, fill_value=-1), *chunks
    )
    assert records(model.transform(make_features_df(spark, (NAN, None), (8, 8)))) == [
        approx(fills),
        (8, 8),
    ]


def test_median_stays_exact_after_merging_value_counts(spark):
    chunks = [[(n, n % 2), (n * n, 1)] for n in range(18)]
    model = fit_chunks(
        spark, Chain([("fill", Imputer(FEATURE_COLUMNS, "median"))]), *chunks
    )
    assert model["fill"].fills == {"a": 13.5, "b": 1}
    assert len(model["fill"].history.stored.paths) == 2


def test_one_hot_vocabulary_grows_in_sorted_order(spark):
    first_df = frame(
        spark, "colour STRING, size BIGINT", [("red", 10), ("blue", 2), (None, None)]
    )
    next_df = frame(
        spark, "colour STRING, size BIGINT", [("green", -(2**60) - 1), ("", -(2**60))]
    )
    encoder = OneHotEncoder(["colour", "size"], handle_unknown="ignore")
    model = encoder.fit(first_df)
    assert records(model.transform(next_df), "indicators") == [([0, 0, 0, 0],)] * 2
    model = encoder.partial_fit(next_df, model)
    assert model.categories == {
        "colour": ["", "blue", "green", "red"],
        "size": [str(-(2**60) - 1), str(-(2**60)), "2", "10"],
    }
    assert records(model.transform(first_df))[-1] == (
        "red",
        10,
        [0, 0, 0, 1, 0, 0, 0, 1],
    )


@pytest.mark.parametrize("encoder", [OneHotEncoder, SparseOneHotEncoder])
@pytest.mark.parametrize("stranger", ["green", None])
def test_strict_encoders_fail_on_unknown_and_missing_categories(
    spark, encoder, stranger
):
    train_df = frame(spark, "colour STRING", [("red",), ("blue",)])
    model = encoder(["colour"]).fit(train_df)
    assert len(model.transform(train_df).collect()) == 2
    with pytest.raises(Exception, match=f"unknown colour: {stranger or 'NULL'}"):
        model.transform(frame(spark, "colour STRING", [(stranger,)])).collect()


def test_dense_encoder_rejects_high_cardinality_and_suggests_sparse_encoder(spark):
    df = spark.range(OneHotEncoder.max_width + 1)
    with pytest.raises(ValueError, match="SparseOneHotEncoder"):
        OneHotEncoder(["id"]).fit(df)
    assert (
        SparseOneHotEncoder(["id"])
        .fit(df)
        .transform(df)
        .filter("id != id_slot")
        .isEmpty()
    )


def test_one_hot_labels_encodes_labels_and_rejects_out_of_range_values(spark):
    df = frame(spark, "y INT", [(None,), (0,), (2,)])
    assert records(one_hot_labels(df, "y")) == [
        (None, None),
        (0, [1, 0, 0]),
        (2, [0, 0, 1]),
    ]
    assert records(one_hot_labels(df, "y", 4))[-1] == (2, [0, 0, 1, 0])
    with pytest.raises(Exception, match="labels lie from 0 to 1, got 2"):
        one_hot_labels(df, "y", 2).collect()
    with pytest.raises(ValueError, match="negative"):
        one_hot_labels(df.selectExpr("-y AS y"), "y")


def test_chain_applies_steps_in_order(spark):
    add_one = SQLTransformer(statement="SELECT a + 1 AS a FROM __THIS__")
    chain = Chain([("double", Multiply(2)), ("add one", add_one)])
    df = make_features_df(spark, (3, 0))
    assert chain["double"].factor == 2
    assert records(chain.fit_transform(df)) == [(7,)]


def test_non_incremental_step_is_refitted_on_latest_chunk(spark):
    chain = Chain(
        [("clip", QuantileClipper(["a"], 0, 0.5)), ("scale", MinMaxScaler(["a"]))]
    )
    model = fit_chunks(spark, chain, [(0, 0), (10, 0)], [(20, 0), (40, 0)])
    assert model["clip"].bounds == {"a": (20, 30)}
    assert (model["scale"].states["a"].minimum, model["scale"].states["a"].maximum) == (
        0,
        30,
    )


def test_saved_chain_is_self_contained_and_preserves_predictions(spark, tmp_path):
    rows = [
        (n, None if n % 5 == 0 else n / 7, "xyz"[n % 3], n % 3 // 2) for n in range(30)
    ]
    df = frame(spark, "a DOUBLE, b DOUBLE, kind STRING, y INT", rows)
    steps = [
        ("own", Multiply(0.1)),
        ("spark", SQLTransformer(statement="SELECT *, a * b AS c FROM __THIS__")),
        ("fill", Imputer(["b", "c"], "median")),
        ("scale", StandardScaler(["a", "b", "c"])),
        ("dense", OneHotEncoder(["kind"])),
        ("sparse", SparseOneHotEncoder(["kind"])),
        ("tree", DecisionTreeClassifier(["a", "b", "c", "indicators"], "y")),
    ]
    model = Chain(steps).fit(df)
    save_model(spark, model, tmp_path / "saved")
    loaded = load_model(spark, shutil.copytree(tmp_path / "saved", tmp_path / "copy"))
    assert all(
        path.startswith(str(tmp_path / "copy")) for path in loaded["tree"].table.paths
    )
    assert records(loaded.transform(df)) == records(model.transform(df))
    assert records(loaded["tree"].summary(), "root_feature") == [("kind=z",)]
    assert loaded.score(df) == 1
    with pytest.raises(ValueError, match="lacks the columns"):
        loaded["scale"].transform(df)
    with pytest.raises(ValueError, match="no history"):
        Imputer(["b", "c"], "median").partial_fit(
            df.selectExpr("b", "a AS c"), loaded["fill"]
        )


def test_rejects_invalid_usage(spark, tmp_path):
    df = make_features_df(spark, (1, 2))
    scaler = StandardScaler(FEATURE_COLUMNS)
    for error, call in (
        (NotFittedError, lambda: scaler.transform(df)),
        (NotFittedError, lambda: MinMaxScaler(FEATURE_COLUMNS).transform(df)),
        (ValueError, lambda: StandardScaler(["a"]).partial_fit(df, scaler.fit(df))),
        (ValueError, lambda: Imputer(FEATURE_COLUMNS, "middle")),
        (ValueError, lambda: Imputer(FEATURE_COLUMNS, "constant")),
        (ValueError, lambda: OneHotEncoder(FEATURE_COLUMNS, handle_unknown="drop")),
        (ValueError, lambda: Chain([])),
        (ValueError, lambda: Chain([("", scaler)])),
        (ValueError, lambda: Chain([("scale", scaler), ("scale", scaler)])),
        (TypeError, lambda: Chain([("scale", object())])),
        (FileNotFoundError, lambda: load_model(spark, tmp_path)),
    ):
        with pytest.raises(error):
            call()
