"""Test rolling windows that keep the latest rows per key in Spark's state store."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pytest import approx

from tallygrove.streaming import windows
from tallygrove.streaming.accumulators import RollingDistribution, RollingAccuracy
from tallygrove.streaming.reports import WindowReport
from tests.support import NAN, arrow_table, append_file, records, count_written_rows

OUTCOMES_SCHEMA = "k BIGINT, id BIGINT, y_true DOUBLE, y_pred DOUBLE"


def outcomes(spark, data_dir):
    return spark.readStream.schema(OUTCOMES_SCHEMA).parquet(
        str(data_dir / "outcomes.parquet")
    )


def test_micro_batch_updates_state_only_for_its_keys(spark, tmp_path):
    def run_batch(keys: range, y_pred: int):
        append_file(
            tmp_path,
            "outcomes",
            arrow_table(OUTCOMES_SCHEMA, [(k, y_pred, 1, y_pred) for k in keys]),
        )
        report = WindowReport(
            spark, tmp_path / "out", {"last": RollingAccuracy(3, ["id"])}, ["k"]
        )
        query = report.start(outcomes(spark, tmp_path), availableNow=True)
        query.awaitTermination()
        return report, query.lastProgress.stateOperators[0]

    run_batch(range(10_000), y_pred=0)
    report, state_metrics = run_batch(range(0, 10_000, 100), y_pred=1)
    assert (state_metrics.numRowsTotal, state_metrics.numRowsUpdated) == (10_000, 100)
    assert count_written_rows(tmp_path / "out") == {"result": 10_100}
    assert records(report.result().groupBy("rolling_accuracy").count()) == [
        (0, 9900),
        (0.5, 100),
    ]


def test_window_state_persists_across_restarts_with_late_rows_and_skew(
    spark, tmp_path, both_plans
):
    rng = np.random.default_rng(0)
    keys = [2**60 + 1] * 8 + [2**60 + 2, None]
    rows = [
        (keys[i % 10], i - 9000, rng.choice([0, 1, NAN]), i % 2)
        for i in rng.permutation(12_000)
    ]
    rows += [(7, 0, NAN, 1), (8, 0, 1, 1), (8, 0, 1, 1), (8, -1, 0, 1)]
    metrics = {
        "hits": RollingAccuracy(50, ["id"]),
        "truths": RollingDistribution("y_true", 20, ["id"], bins=[0, 1, 2]),
    }
    for batch in (rows[:9000], rows[9000:]):
        append_file(tmp_path, "outcomes", arrow_table(OUTCOMES_SCHEMA, batch))
        report = WindowReport(spark, tmp_path / "out", metrics, ["k"], stacked=True)
        result_df = report.run(outcomes(spark, tmp_path)).result()
    accuracies, positive_counts = [], []
    for key in (None, 7, 8, *keys[7:9]):
        key_rows = sorted(row[1:] for row in rows if row[0] == key)
        accuracies.append(
            (key, approx(np.mean([y == y_pred for _, y, y_pred in key_rows[-50:]])))
        )
        if labels := [y for _, y, _ in key_rows if not np.isnan(y)]:
            positive_counts.append((key, sum(labels[-20:])))
    assert (
        records(result_df.where("metric = 'hits'"), "k", "rolling_accuracy")
        == accuracies
    )
    assert records(result_df.where("bin = 1"), "k", "bin_count") == positive_counts


def test_task_trims_hot_key_to_window_size(monkeypatch):
    monkeypatch.setattr(windows, "_TRIMMED_TOGETHER", 200)
    sort_keys = [f"{i:04d}" for i in np.random.default_rng(0).permutation(5000)]
    keys = ["hot"] * 5001 + ["rare"]
    pdf = pd.DataFrame({"key": keys, "size": 3, "place": [*sort_keys, None, None]})
    batches = pa.Table.from_pandas(pdf).to_batches(90)
    trimmed = pa.Table.from_batches(windows.trim_windows(iter(batches)))
    assert trimmed["place"].to_pylist() == ["4999", "4998", "4997", None]


def test_reset_clears_windows_and_update_rejects_static_dataframes(spark, tmp_path):
    report = WindowReport(
        spark, tmp_path / "out", {"last": RollingAccuracy(2, ["id"])}, ["k"]
    )
    append_file(
        tmp_path,
        "outcomes",
        arrow_table(OUTCOMES_SCHEMA, [(1, 8, 0, 1), (1, 9, 0, 1), (2, 9, 0, 0)]),
    )
    report.run(outcomes(spark, tmp_path)).reset()
    assert report.result().isEmpty()
    append_file(tmp_path, "outcomes", arrow_table(OUTCOMES_SCHEMA, [(1, 1, 1, 1)]))
    assert records(report.run(outcomes(spark, tmp_path)).result()) == [(1, 1)]
    with pytest.raises(TypeError, match="RunningReport"):
        report.update(spark.range(1))
