"""Test statistical operators against hand-computed values and NumPy."""

import math

import numpy as np
import pytest
from pytest import approx

from tallygrove.operators.covariance import correlation_matrix, vector_covariance
from tallygrove.operators.frames import to_long
from tallygrove.operators.histograms import histogram
from tallygrove.operators.moments import merge_moments, moments, with_variance_and_std
from tallygrove.operators.quantiles import (
    approximate_quantiles,
    exact_quantiles,
    modes,
    percentiles_to_quantiles,
    value_counts,
)
from tallygrove.operators.summaries import describe, describe_cells, describe_rows
from tallygrove.plans.monitoring.jobs import stream_quantile_approx
from tallygrove.plans.statistics.jobs import stat_quantile_approx
from tallygrove.sources.tables import FEATURES, read_table
from tests.support import NAN, data_dir, frame, records


def column(spark, values):
    return frame(spark, "x DOUBLE", [(value,) for value in values])


def test_describe_matches_known_values(spark):
    actual = describe(column(spark, [2, 4, 4, 4, 5, 5, 7, 9, None, NAN]), "x").first()
    assert (actual.n, actual.n_missing, actual.min_value, actual.max_value) == (
        8,
        2,
        2,
        9,
    )
    assert (actual.mean, actual.variance) == approx((5, 32 / 7))
    assert (actual.q25, actual.median, actual.q75, actual.iqr) == (4, 4.5, 5.5, 1.5)
    assert (actual.skewness, actual.excess_kurtosis) == approx((0.65625, -0.21875))
    assert actual.adjusted_skewness == approx(0.65625 * math.sqrt(56) / 6)


def test_describe_empty_input_returns_zero_counts_and_null_statistics(spark):
    actual = describe(column(spark, []), "x").first().asDict()
    assert (actual.pop("n"), actual.pop("n_missing")) == (0, 0)
    assert set(actual.values()) == {None}


@pytest.mark.parametrize(("ddof", "variance"), [(0, 2), (1, 2.5), (4, 10), (5, None)])
def test_variance_respects_ddof(spark, ddof, variance):
    actual = moments(column(spark, [1, 2, 3, 4, 5]), "x", ddof=ddof).first()
    assert actual.variance == (None if variance is None else approx(variance))


@pytest.mark.parametrize("gap", [None, NAN])
def test_missing_values_are_skipped_or_propagate_within_group(spark, gap):
    rows = [("gappy", v) for v in (1, 2, gap, 4, 5)] + [("whole", 1), ("whole", 3)]
    df = frame(spark, "g STRING, x DOUBLE", rows)
    columns = "g", "mean", "q25", "median"
    assert records(describe(df, "x", ["g"]), *columns) == [
        ("gappy", 3, 1.75, 3),
        ("whole", 2, 1.5, 2),
    ]
    assert records(describe(df, "x", ["g"], skip_missing=False), *columns) == [
        ("gappy", None, None, None),
        ("whole", 2, 1.5, 2),
    ]


def test_statistics_per_column_per_row_and_over_all_cells(spark):
    df = frame(spark, "a INT, b FLOAT, c BIGINT", [(1, 2, 3), (4, 5, 6)])
    by_column = moments(to_long(df, ["a", "b", "c"]), "value", ["feature"])
    assert records(by_column, "feature", "mean") == [("a", 2.5), ("b", 3.5), ("c", 4.5)]
    matrix_df = df.selectExpr("array(a, b, c) AS cells")
    assert records(describe_rows(matrix_df, "cells"), "mean", "median") == [
        (2, 2),
        (5, 5),
    ]
    assert records(describe_cells(matrix_df, "cells"), "mean", "median") == [(3.5, 3.5)]
    with_nulls_df = df.selectExpr("array(a, nullif(b, 2)) AS cells")
    row_stats_df = describe_rows(with_nulls_df, "cells", skip_missing=False)
    assert records(row_stats_df, "mean", "median") == [(None, None), (4.5, 4.5)]


def test_exact_quantiles_match_numpy_for_rows_and_value_counts(spark, both_plans):
    rng = np.random.default_rng(0)
    groups = {
        "distinct": rng.standard_cauchy(400),
        "tied": rng.integers(0, 3, 300).astype(float),
        "constant": np.full(50, 0.1),
        "single": np.array([-0.0]),
        None: np.concatenate([rng.random(30), np.full(100, NAN)]),
    }
    df = frame(
        spark,
        "g STRING, x DOUBLE",
        [(g, v) for g in groups for v in groups[g].tolist()],
    )
    levels = percentiles_to_quantiles([0, 0.1, 25, 50, 77.7, 100])
    counts_df = value_counts(df, "x", ["g"])
    for actual in (
        exact_quantiles(df, "x", levels, ["g"]),
        exact_quantiles(df, "x", levels, ["g"], few_groups=True),
        exact_quantiles(counts_df, "value", levels, ["g"], weight="weight"),
    ):
        by_group = {group: values for group, *values in records(actual, "g", *levels)}
        assert by_group.keys() == groups.keys()
        for group, values in groups.items():
            assert by_group[group] == approx(
                np.nanquantile(values, [*levels.values()]), rel=1e-12
            )


def test_bracketed_quantiles_match_numpy_with_heavy_ties_and_a_hot_key(
    spark, both_plans
):
    rng = np.random.default_rng(1)
    groups = {
        "hot": np.where(rng.random(60_000) < 0.4, 0.25, rng.standard_cauchy(60_000)),
        "tied": rng.integers(0, 7, 9000).astype(float),
        "just bracketed": np.append(rng.random(2000), [NAN] * 3000),
    }
    df = frame(
        spark,
        "g STRING, x DOUBLE",
        [(g, v) for g in groups for v in groups[g].tolist()],
    )
    levels = percentiles_to_quantiles([0, 0.1, 0.2, 25, 50, 50.1, 77.7, 99.99, 100])
    actual = exact_quantiles(df.repartition(7), "x", levels, ["g"], few_groups=True)
    for group, *values in records(actual, "g", *levels):
        assert values == approx(
            np.nanquantile(groups.pop(group), [*levels.values()]), rel=1e-9
        )
    assert not groups


def test_exact_quantiles_when_large_groups_exceed_tracking_limit(spark, tiny_limits):
    df = spark.range(300 * 11).selectExpr("id % 300 AS g", "id AS x")
    actual = exact_quantiles(df, "x", {"middle": 0.5}, ["g"])
    assert records(actual, "g", "middle") == [
        (group, group + 1500) for group in range(300)
    ]


def test_supports_special_characters_in_column_names(spark, both_plans):
    df = frame(spark, "g INT, x DOUBLE", [(1, n) for n in range(21)]).toDF(
        "the.group", "a `b`"
    )
    assert describe(df, "a `b`", ["the.group"]).first()["median"] == 10
    assert records(histogram(df, "a `b`", 2, ["the.group"]), "bin_count") == [
        (10,),
        (11,),
    ]


def assert_within_rank_error(values, estimate, level, rank_error):
    values = values.dropna()
    if values.empty:
        assert estimate is None
    else:
        assert (values < estimate).sum() <= (level + rank_error) * len(values) + 1
        assert (values <= estimate).sum() >= (level - rank_error) * len(values) - 1
        assert values.min() <= estimate <= values.max()


@pytest.mark.parametrize("tables", ["ordinary", "awkward"])
def test_approximate_quantiles_stay_within_rank_error(spark, awkward_dir, tables):
    input_dir = awkward_dir if tables == "awkward" else data_dir("sf0.01")
    samples = read_table(spark, input_dir, "samples").toArrow().to_pandas()
    by_chunk = stat_quantile_approx(spark, input_dir).collect()
    assert len(by_chunk) == (samples.chunk.nunique() + 1) * len(FEATURES) * 5
    for row in by_chunk:
        values = (
            samples if row.chunk is None else samples[samples.chunk == row.chunk]
        )[row.feature]
        assert row.n == values.count()
        assert_within_rank_error(values, row.value, row.pct / 100, 0.001)

    by_source = stream_quantile_approx(spark, input_dir).collect()
    assert len(by_source) == samples.source_id.nunique(dropna=False) * len(FEATURES)
    for row in by_source:
        values = samples[samples.source_id.fillna(-1) == (row.source_id or -1)][
            row.feature
        ]
        assert row.n == values.count()
        for level, estimate in {
            0.25: row.q25,
            0.5: row["median"],
            0.75: row.q75,
        }.items():
            assert_within_rank_error(values, estimate, level, 0.01)


def test_mode_breaks_ties_by_smallest_value(spark):
    rows = [(2.0, "b"), (2.0, "b"), (-1.5, "B"), (-1.5, "B"), *[(NAN, None)] * 3]
    actual = modes(frame(spark, "x DOUBLE, s STRING", rows), ["x", "s"])
    assert records(actual) == [(-1.5, 2, "B", 2)]


@pytest.mark.parametrize(
    ("values", "options", "expected"),
    [
        ([1, 2, 2, 3, 4, 4, 4], {"bins": 3}, [(1, 2, 1), (2, 3, 2), (3, 4, 4)]),
        (
            [-5, 0, 1, 2, 9, NAN],
            {"bins": 2, "value_range": (0, 2)},
            [(0, 1, 2), (1, 2, 3)],
        ),
        ([7, 7, None], {"bins": 2}, [(6.5, 7, 0), (7, 7.5, 2)]),
        ([1, 9], {"bins": 1}, [(1, 9, 2)]),
        ([0, 3, 30], {"bins": [1, 2, 3, 10]}, [(1, 2, 1), (2, 3, 0), (3, 10, 2)]),
        ([None], {"bins": 2}, []),
        ([None], {"bins": [0, 1]}, []),
    ],
)
def test_histogram_cases(spark, values, options, expected):
    actual = histogram(column(spark, values), "x", **options)
    assert records(actual, "lower_edge", "upper_edge", "bin_count") == expected


def test_histogram_counts_match_reported_edges(spark):
    values = np.arange(301) / 300
    actual = (
        histogram(column(spark, values.tolist()), "x", 100).orderBy("bin").collect()
    )
    expected = (
        np.searchsorted([row.lower_edge for row in actual], values, side="right") - 1
    )
    assert [row.bin_count for row in actual] == np.bincount(expected).tolist()
    assert sum(
        row.density * (row.upper_edge - row.lower_edge) for row in actual
    ) == approx(1)


def test_merge_moments_is_numerically_stable_with_large_mean(spark, both_plans):
    values = 1e9 + np.random.default_rng(1).normal(0, 1, 200)
    df = frame(
        spark,
        "part INT, x DOUBLE",
        [(n % 20, v) for n, v in enumerate(values.tolist())],
    )
    states_df = moments(df, "x", ["part"]).selectExpr(
        "part % 2 AS half", "n", "mean", "m2"
    )
    merged = with_variance_and_std(
        merge_moments(merge_moments(states_df, ["half"]))
    ).first()
    assert (merged.n_states, merged.n) == (20, 200)
    assert merged.mean == approx(values.mean(), abs=1e-6)
    assert merged.variance == approx(values.var(), rel=1e-6)


def test_column_and_vector_covariance_match_numpy(spark):
    x = np.random.default_rng(2).normal([0, 1e6, 5], [1, 1, 0], (40, 3))
    df = frame(spark, "a DOUBLE, b DOUBLE, c DOUBLE", x.tolist()).repartition(3)
    by_column = correlation_matrix(df, ["a", "b", "c"], ddof=0)
    pairs = records(by_column, "feature_a", "feature_b", "covariance", "correlation")
    assert [pair[2] for pair in pairs] == approx(np.cov(x.T, ddof=0).ravel(), abs=1e-9)
    r = approx(np.corrcoef(x[:, 0], x[:, 1])[0, 1])
    assert [pair[3] for pair in pairs] == [
        approx(1),
        r,
        None,
        r,
        approx(1),
        *[None] * 4,
    ]
    by_position = vector_covariance(df.selectExpr("array(a, b, c) AS v"), "v", 3)
    assert [row[-1] for row in records(by_position)] == approx(
        np.cov(x.T).ravel(), abs=1e-9
    )


def test_missing_value_propagates_only_to_its_matrix_row_and_column(spark):
    df = frame(spark, "a DOUBLE, b DOUBLE", [(1, 1), (2, NAN), (3, 5)])
    actual = correlation_matrix(df, ["a", "b"], skip_missing=False)
    assert [row[2:] for row in records(actual)] == [
        (3, 1, approx(1)),
        *[(3, None, None)] * 3,
    ]
    null_covariance_df = vector_covariance(df.selectExpr("array(a) AS v"), "v", 2)
    assert records(null_covariance_df, "n", "covariance") == [(0, None)] * 4


def test_rejects_invalid_arguments(spark):
    df = column(spark, [1])
    for call in (
        lambda: exact_quantiles(df, "x", {"q": 1.5}),
        lambda: exact_quantiles(df, "x", {}),
        lambda: approximate_quantiles(df, "x", rank_error=0),
        lambda: percentiles_to_quantiles([101]),
        lambda: moments(df, "x", ddof=-1),
        lambda: histogram(df, "x", 0),
        lambda: histogram(df, "x", [1]),
        lambda: histogram(df, "x", [2, 1]),
        lambda: histogram(df, "x", value_range=(2, 1)),
        lambda: to_long(df, ["y"]),
    ):
        with pytest.raises(ValueError):
            call()
