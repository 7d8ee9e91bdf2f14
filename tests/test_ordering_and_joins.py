"""Test running totals, windows, resampling and lookup joins on groups too large for one task."""

import math
import random
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest

from tallygrove.operators import ordering, sampling
from tallygrove.operators.joins import (
    join_lookup,
    find_large_groups,
    checkpoint_and_measure,
    cross_join,
)
from tallygrove.plans.preparation.jobs import assign_batches_shuffled, bootstrap_sample
from tallygrove.settings import LARGE_GROUP_ROWS, session_settings
from tests.support import TINY_LIMITS, data_dir, frame, physical_plan, records


def test_running_totals_match_python_loop_for_mixed_key_types(spark, both_plans):
    rng = random.Random(0)
    start = datetime(2026, 1, 1)
    rows = [
        (
            rng.choice(["hot", "hot", "hot", None, "a", f"rare {i}"]),
            rng.choice([None, "", "\xe9", "z", "\U0001f7e6"]),
            start + timedelta(microseconds=i),
            rng.randrange(10),
        )
        for i in range(300)
    ]
    df = frame(spark, "g STRING, text STRING, at TIMESTAMP_NTZ, amount BIGINT", rows)
    result_df = ordering.running_totals(
        df.repartition(5), ["g"], ["text", "at"], ["amount"]
    )

    group_totals, expected = Counter(), {}
    for group, _, timestamp, amount in sorted(
        rows, key=lambda row: (row[1] is not None, row[1], row[2])
    ):
        group_totals[group] += amount
        expected[timestamp] = group_totals[group]
    assert records(result_df, "at", "amount_so_far", "amount_total") == [
        (timestamp, expected[timestamp], group_totals[group])
        for group, _, timestamp, _ in rows
    ]


@pytest.mark.parametrize("n_rows", [0, 1, 2, 64, 1022, 1024, 1026, 2048, 2500])
def test_row_numbers_are_correct_for_any_range_count(
    spark, tiny_limits, monkeypatch, n_rows
):
    monkeypatch.setattr(ordering, "piece_limit", lambda spark: 10_000)
    numbered_df = ordering.with_row_number(spark.range(n_rows), ["-id"])
    assert records(numbered_df) == [(n, n_rows - 1 - n) for n in range(n_rows)]


def test_large_group_is_split_into_ranges_despite_duplicate_keys(spark, tiny_limits):
    df = spark.range(3000).selectExpr(
        "if(id < 2900, 0, id) AS g", "greatest(id, 2000) AS key"
    )
    ranged_df = ordering.split_into_ranges(df, find_large_groups(df, ["g"]), ["key"])
    range_sizes_df = ranged_df.groupBy("g", "_range").count()
    assert max(size for (size,) in records(range_sizes_df, "count")) < 100
    numbered_df = ordering.with_row_number(df, ["key"], ["g"]).where("g = 0")
    assert records(numbered_df, "row_no", "key") == [
        (n, max(n, 2000)) for n in range(2900)
    ]


@pytest.mark.parametrize("limits", [{}, {LARGE_GROUP_ROWS.key: 1}, TINY_LIMITS])
def test_get_last_n_rows_returns_tail_of_each_group(spark, limits):
    df = spark.range(40).selectExpr("id", "if(id < 2, NULL, id % 2) AS g")
    with session_settings(spark, limits):
        last_rows_df = ordering.get_last_n_rows(df, 3, ["id"], ["g"])
        assert records(last_rows_df, "id") == [(n,) for n in (0, 1, *range(34, 40))]


def test_lookup_matches_null_keys_and_keeps_unmatched_rows(spark, both_plans):
    df = spark.range(90).selectExpr(
        "id", "CASE WHEN id < 30 THEN 0 WHEN id < 60 THEN id END AS k"
    )
    lookup_df = frame(
        spark, "k BIGINT, name STRING", [(0, "hot"), (None, "null"), (31, "rare")]
    )
    expected = ["hot"] * 30 + [None, "rare"] + [None] * 28 + ["null"] * 30
    assert records(join_lookup(df, lookup_df, ["k"], "left"), "id", "name") == [
        *enumerate(expected)
    ]
    assert join_lookup(df, lookup_df, ["k"]).count() == 61


def test_measured_size_includes_long_strings_and_nested_values(spark):
    df = spark.range(10).selectExpr(
        "struct(array(repeat('x', 1000)) AS a, map(1, 'y') AS m) AS s"
    )
    stats = checkpoint_and_measure(df).facts
    assert stats["rows"] == 10
    assert 10_000 < stats["bytes"] < 12_000


def test_cross_join_returns_cartesian_product(spark, both_plans):
    joined_df = cross_join(spark.range(7), spark.range(30).toDF("choice"))
    assert records(joined_df) == [
        (row_id, choice) for row_id in range(7) for choice in range(30)
    ]
    assert cross_join(spark.range(7), spark.range(0).toDF("choice")).isEmpty()


def test_only_last_batch_is_partial(spark):
    batches_df = sampling.assign_batches(spark.range(0, 50, 10), 2, ["id"])
    assert records(batches_df, "id", "batch_no") == [
        (0, 0),
        (10, 0),
        (20, 1),
        (30, 1),
        (40, 2),
    ]
    with pytest.raises(ValueError):
        sampling.assign_batches(batches_df, 0, ["id"])


def test_shuffled_batches_are_a_permutation_determined_by_seed(spark):
    shuffled_df = assign_batches_shuffled(spark, data_dir("sf0.01"))
    row_numbers = [row_no for _, row_no in records(shuffled_df, "sample_id", "row_no")]
    assert sorted(row_numbers) == list(range(len(row_numbers)))
    assert abs(np.corrcoef(row_numbers, range(len(row_numbers)))[0, 1]) < 5 / math.sqrt(
        len(row_numbers)
    )
    assert shuffled_df.where("batch_no != row_no DIV 100").isEmpty()
    ids_df = shuffled_df.select("sample_id").repartition(7).checkpoint()
    for seed, should_match in {42: True, 43: False}.items():
        reshuffled_df = sampling.assign_batches(
            ids_df, 100, ["sample_id"], shuffle_seed=seed
        )
        assert (
            [row_no for _, row_no in records(reshuffled_df, "sample_id", "row_no")]
            == row_numbers
        ) is should_match


def test_bootstrap_weights_behave_like_independent_draws_with_replacement(spark):
    bootstrap_df = bootstrap_sample(spark, data_dir("sf0.01"))
    n = 10_000
    weights_pdf = (
        bootstrap_df.toArrow()
        .to_pandas()
        .pivot(index="sample_id", columns="replicate", values="weight")
    )
    weights = weights_pdf.fillna(0).to_numpy()
    tolerance = 3 / math.sqrt(n)
    assert weights.shape[1] == 10
    assert weights.sum(axis=0) == pytest.approx(n, abs=5 * math.sqrt(n))
    assert (weights == 1).sum(axis=0) / n == pytest.approx(1 / math.e, abs=tolerance)
    assert (weights == 2).sum(axis=0) / n == pytest.approx(0.5 / math.e, abs=tolerance)
    overlap = np.sign(weights).T @ np.sign(weights) / n
    assert np.diag(overlap) == pytest.approx(1 - 1 / math.e, abs=tolerance)
    assert overlap[np.triu_indices(10, 1)] == pytest.approx(
        (1 - 1 / math.e) ** 2, abs=tolerance
    )
    ids_df = bootstrap_df.select("sample_id").distinct().repartition(5)
    resampled_df = sampling.bootstrap(ids_df, 10, ["sample_id"], 42)
    assert records(resampled_df, *bootstrap_df.columns) == records(bootstrap_df)


def test_oversized_lookup_is_not_broadcast(spark, tiny_limits):
    df = spark.range(100).toDF("k")
    joined_df = join_lookup(df, df.selectExpr("k", "STRING(k) AS name"), ["k"])
    assert "Broadcast" not in physical_plan(joined_df)


def test_lookup_rows_for_skewed_keys_are_broadcast_only_when_small(spark, tiny_limits):
    df = spark.range(100).selectExpr("if(id < 50, 0, id) AS k")
    for length, should_broadcast in {1: True, 1000: False}.items():
        lookup_df = spark.range(100).selectExpr(
            "id AS k", f"repeat('x', {length}) AS name"
        )
        assert (
            "Broadcast" in physical_plan(join_lookup(df, lookup_df, ["k"]))
        ) == should_broadcast
