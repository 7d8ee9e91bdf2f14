"""Test exact streaming ROC AUC, quantiles and histograms, and how much state each batch reads."""

import re
from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from tallygrove.operators.quantiles import QUARTILES
from tallygrove.settings import LARGE_GROUP_ROWS, session_settings
from tallygrove.sources import snapshots
from tallygrove.sources.keyed import KeySet
from tallygrove.streaming.accumulators import Distribution, RocAuc
from tallygrove.streaming.reports import RunningReport
from tallygrove.streaming.won_pairs import ConcordantPairs
from tests.support import (
    NAN,
    assert_unordered_rows_equal,
    frame,
    physical_plan,
    records,
)


@pytest.fixture
def rows_read(monkeypatch, tmp_path) -> Counter:
    """Count the rows returned by key lookups for each state table under `tmp_path`."""
    counts, original_read = Counter(), KeySet.read

    def read_spy(keys, table):
        df = original_read(keys, table)
        counts[Path(table.paths[0]).relative_to(tmp_path).parts[0]] += df.count()
        return df

    monkeypatch.setattr(KeySet, "read", read_spy)
    return counts


def make_report_with_range_capacity(
    spark, state_dir, capacity: int, metrics: dict, by=()
) -> RunningReport:
    with session_settings(spark, {LARGE_GROUP_ROWS.key: capacity}):
        return RunningReport(spark, state_dir, metrics, by, stacked=True)


def pairwise_auc(pdf: pd.DataFrame, ordered: bool) -> float:
    valid_pdf = pdf.dropna()
    class_pdfs = (
        valid_pdf[(valid_pdf.y_true == 1) == is_positive]
        for is_positive in (True, False)
    )
    positives, negatives = (
        class_pdf[["score", "id"]].to_numpy() for class_pdf in class_pdfs
    )
    score_sign, id_sign = np.sign(positives[:, None] - negatives).transpose(2, 0, 1)
    return (
        (1 + np.where(score_sign == 0, -id_sign * ordered, score_sign).mean()) / 2
        if score_sign.size
        else 0
    )


def test_auc_is_exact_with_ties_out_of_order_ids_and_duplicates(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(snapshots, "_COMPACTED_PARTS", 3)
    rng = np.random.default_rng(0)
    score_choices = [
        rng.random(900),
        rng.integers(3, size=900) / 2,
        1 - rng.random(900) * 1e-13,
    ]
    pdf = pd.DataFrame(
        {
            "id": rng.permutation(900) * 37 - 5000,
            "k": rng.choice([0, 0, 0, 1, 2], 900),
            "y_true": rng.choice([0, 1, 1, 2, NAN], 900),
            "score": np.choose(rng.choice([0, 1, 1, 2, 3], 900), [*score_choices, NAN]),
        }
    )
    batches = [
        pdf[:30],
        pdf[30:600],
        pd.concat([pdf[600:880], *[pdf[:9]] * 3]),
        pdf[880:],
    ]
    metrics = {"halves": RocAuc(), "ordered": RocAuc(order_by=["id"])}
    for n_batches, batch in enumerate(batches, 1):
        report = make_report_with_range_capacity(spark, tmp_path, 12, metrics, ["k"])
        actual = report.update(spark.createDataFrame(batch)).result()
        expected = [
            (k, name, approx(pairwise_auc(group_pdf, name == "ordered"), rel=1e-12))
            for k, group_pdf in pd.concat(batches[:n_batches]).groupby("k")
            for name in metrics
        ]
        assert records(actual, "k", "metric", "auc") == expected


def test_small_batch_reads_few_stored_scores_without_sorting(
    spark, tmp_path, rows_read, monkeypatch
):
    plans = []
    original_wins_against = ConcordantPairs._wins_against

    def wins_against_spy(*args):
        plans.append(physical_plan(pair_counts_df := original_wins_against(*args)))
        return pair_counts_df

    monkeypatch.setattr(ConcordantPairs, "_wins_against", wins_against_spy)
    columns = (
        "id",
        "INT(id % 3 = 0) AS y_true",
        "if(id % 2 = 0, 0.5D, abs(sin(id))) AS score",
    )
    df = spark.range(120_020).selectExpr(*columns)
    metric = RocAuc(order_by=["id"])
    report = RunningReport(spark, tmp_path, {"area": metric}).update(
        df.where("id % 6001 > 0")
    )
    report.update(df.where("id % 6001 = 0"))
    assert 0 < rows_read["state_area"] < 6000 and rows_read["totals_area"] < 6000
    assert not re.search(r"Sort|Exchange hashpartitioning", plans[0])
    expected = metric.result(metric.partial(df, []), [])
    assert_unordered_rows_equal(report.result().toArrow(), expected.toArrow(), 1e-14)


def test_quantiles_of_narrow_value_range_read_bounded_state(spark, tmp_path, rows_read):
    values = 1e9 + np.random.default_rng(1).uniform(-1000, 1000, 60_200)
    metrics = {"x": Distribution("x", quantiles=QUARTILES)}
    report = make_report_with_range_capacity(spark, tmp_path, 500, metrics)
    for start, stop in [(0, 400), (400, 6000), (6000, 60_000), (60_000, 60_200)]:
        rows_read.clear()
        report.update(spark.createDataFrame(pd.DataFrame({"x": values[start:stop]})))
        expected = np.quantile(values[:stop], list(QUARTILES.values()))
        assert records(report.result(), "n_values", *QUARTILES) == [(stop, *expected)]
    assert 0 < rows_read["state_x"] <= 6 * 500


def assert_matches_single_batch(report: RunningReport, df) -> None:
    for name, metric in report.metrics.items():
        expected = metric.result(metric.partial(df, report.by), report.by)
        actual = report.result().where(f"metric = '{name}'").select(expected.columns)
        assert_unordered_rows_equal(actual.toArrow(), expected.toArrow())


def test_histogram_is_recomputed_only_for_groups_whose_edges_change(
    spark, tmp_path, rows_read
):
    def make_batch(*rows):
        return frame(spark, "k BIGINT, x DOUBLE", rows)

    initial_df = spark.range(20_000).selectExpr("id % 2 AS k", "100 * sin(id) AS x")
    in_range_df = initial_df.selectExpr("k", "x / 2 AS x").union(make_batch((1, NAN)))
    report = make_report_with_range_capacity(
        spark, tmp_path, 300, {"x": Distribution("x", bins=7)}, ["k"]
    )
    report.update(initial_df).update(in_range_df)
    assert set(rows_read) == {"bins_x", "forks_x"}
    assert_matches_single_batch(report, initial_df.union(in_range_df))
    out_of_range_df = make_batch((0, 130.0), (1, 3.0))
    report.update(out_of_range_df)
    assert 0 < rows_read["state_x"] < 4000
    assert_matches_single_batch(
        report, initial_df.union(in_range_df).union(out_of_range_df)
    )


def test_large_input_plans_handle_constant_empty_and_tied_groups(
    spark, tmp_path, tiny_limits
):
    batches = [
        [(None, 2.0), (1, NAN), (2, 0.0), *[(3, n % 12 - 4.0) for n in range(40)]],
        [
            (None, 2.0),
            (1, 5.0),
            (2, -0.0),
            (2, 1e-300),
            *[(3, n / 8) for n in range(70)],
        ],
    ]
    metrics = {
        "both": Distribution("x", quantiles=QUARTILES, bins=4),
        "edges": Distribution("x", bins=[0, 1, 2.5, 3]),
    }
    report = RunningReport(spark, tmp_path, metrics, ["k"], stacked=True)
    for rows in batches:
        report.update(frame(spark, "k INT, x DOUBLE", rows))
    assert_matches_single_batch(
        report, frame(spark, "k INT, x DOUBLE", batches[0] + batches[1])
    )


def test_ungrouped_stream_matches_single_batch(spark, tmp_path):
    report = make_report_with_range_capacity(
        spark, tmp_path, 8, {"x": Distribution("id", bins=3)}
    )
    batches = [spark.range(0), spark.range(40), spark.range(5, 9), spark.range(-30, 2)]
    for batch_df in batches:
        report.update(batch_df)
    assert_matches_single_batch(report, batches[1].union(batches[2]).union(batches[3]))
