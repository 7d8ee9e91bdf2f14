"""Chunks that arrive in pieces, late or broken, and what is saved and timed after each."""

import time
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.errors import StreamingQueryException

from tallygrove.plans.training import jobs
from tallygrove.sources.snapshots import SnapshotFolder
from tallygrove.sources.tables import FEATURES, stream_table
from tallygrove.streaming.trainer import StreamTrainer
from tallygrove.trees import DecisionTreeClassifier
from tallygrove.workspace import run_in_parallel
from tests import awkward_tables
from tests.support import assert_ordered_rows_equal, append_file, frame, records


def chunk(number: int) -> pa.Table:
    rows = awkward_tables.table("samples")
    return rows.filter((pc.field("chunk") == number) & pc.field("target").is_valid())


def make_grade_trainer(spark, folder, **options) -> StreamTrainer:
    tree = DecisionTreeClassifier(FEATURES, "grade", max_depth=2)
    return StreamTrainer(spark, folder, {"tree": tree}, "grade", **options)


def test_a_crash_in_one_chunk_keeps_every_version_before_it(spark, tmp_path):
    grades = chunk(3).schema.get_field_index("grade")
    broken = chunk(3).set_column(grades, "grade", pc.negate(chunk(3)["grade"]))
    append_file(
        tmp_path, "samples", pa.concat_tables([chunk(1), chunk(2), broken, chunk(4)])
    )
    with pytest.raises(ValueError, match="negative"):
        jobs.stream_tree_refit(spark, str(tmp_path), tmp_path / "out")

    stopped = make_grade_trainer(spark, tmp_path / "out")
    sizes = [chunk(number).num_rows for number in (1, 2, 3, 4)]
    roots = [
        stopped.model("tree", version)["tree"].summary().first() for version in (1, 2)
    ]
    assert [root.n_labelled for root in roots] == [sizes[0], sum(sizes[:2])]
    logged = records(stopped.log(), "chunk", "train_time_sec")
    assert (stopped.n_versions, [number for number, _ in logged]) == (2, [1, 2])

    stopped.reject_waiting(3, "negative grades")
    append_file(tmp_path, "samples", chunk(3))
    found = jobs.stream_tree_refit(spark, str(tmp_path), tmp_path / "out")
    assert records(found, "chunk", "rows_seen") == [
        (n, sum(sizes[:n])) for n in (1, 2, 3, 4)
    ]
    store = SnapshotFolder(spark, tmp_path / "out")
    assert records(store.read("log"), "chunk", "train_time_sec")[:2] == logged
    assert (
        records(store.read("quarantine"), "reason") == [("negative grades",)] * sizes[2]
    )


def test_a_chunk_that_is_left_open_is_scored_and_learned_whole_in_a_later_run(
    spark, tmp_path
):
    def run(**options) -> list[tuple]:
        trainer = make_grade_trainer(spark, tmp_path / "out", test_then_train=True)
        trainer.run(
            stream_table(spark, tmp_path, "samples", files_per_batch=1), **options
        )
        assert "quarantine" not in trainer.store.tables
        return records(
            trainer.log(), "entry_no", "chunk", "phase", "version", "chunk_size"
        )

    for rows in (chunk(2)[:10], chunk(1)):
        append_file(tmp_path, "samples", rows)
    first = (1, 1, "fit", 1, chunk(1).num_rows)
    assert run(leave_open=True) == [first]
    append_file(tmp_path, "samples", chunk(2)[10:])
    size = chunk(2).num_rows
    assert run() == [first, (2, 2, "score", 1, size), (3, 2, "fit", 2, size)]


def test_a_live_stream_closes_a_chunk_when_the_next_begins(spark, tmp_path):
    trainer = make_grade_trainer(spark, tmp_path)
    for batch_id, rows in enumerate([chunk(1)[:10], chunk(1)[10:], chunk(2)[:10]]):
        assert trainer.n_versions == 0
        trainer.process_batch(spark.createDataFrame(rows), batch_id)
    assert records(trainer.log(), "chunk", "chunk_size") == [(1, chunk(1).num_rows)]
    assert trainer.store.read("waiting").count() == 10


def test_rows_of_a_closed_chunk_join_it_and_repeat_no_key(spark, tmp_path):
    place = chunk(1).schema.get_field_index("chunk")
    unnumbered = chunk(4)[:1].set_column(place, "chunk", pa.nulls(1, pa.int32()))

    def check(job, key: list[str]) -> None:
        folder = tmp_path / job.__name__
        for parts in [chunk(1), chunk(2)[:10]], [chunk(2)[10:], chunk(3), unnumbered]:
            append_file(folder, "samples", pa.concat_tables(parts))
            log = job(spark, str(folder), folder / "out")
        assert log.count() == log.select(key).distinct().count()
        sizes = {(number, chunk(number).num_rows) for number in (1, 2, 3)}
        assert set(records(log, "chunk", "chunk_size")) == sizes
        assert_ordered_rows_equal(records(log), records(job(spark, str(folder))))
        set_aside = SnapshotFolder(spark, folder / "out").read("quarantine")
        assert records(set_aside, "reason") == [("no_chunk",)]

    append_file(
        tmp_path / "stream_score_log", "tree_nodes", awkward_tables.table("tree_nodes")
    )
    keys = {
        jobs.stream_train_log: ["chunk"],
        jobs.stream_train_raw_history: ["chunk"],
        jobs.stream_test_then_train: ["chunk", "phase"],
        jobs.stream_score_log: ["chunk", "saved_model_id"],
    }
    run_in_parallel(spark, check, keys, keys.values())


def test_a_served_chunk_that_lacks_a_feature_is_rejected(spark, tmp_path):
    append_file(tmp_path, "samples", chunk(1).drop_columns("feature_2"))
    with pytest.raises(
        StreamingQueryException, match=r"lacks the columns \['feature_2'\]"
    ):
        jobs.stream_serve_and_learn(spark, str(tmp_path))


def test_each_time_is_measured_for_its_own_chunk_and_model(
    spark, tmp_path, monkeypatch
):
    clock, delays = time.perf_counter, []
    monkeypatch.setattr(time, "perf_counter", lambda: clock() + sum(delays))

    @dataclass(eq=False)
    class SlowAtFirst(DecisionTreeClassifier):
        def grow(self, rows, folder=None):
            delays.append(0 if delays else 1000)
            return super().grow(rows, folder)

    trees = {
        "slow": SlowAtFirst(["x"], "y"),
        "usual": DecisionTreeClassifier(["x"], "y"),
    }
    trainer = StreamTrainer(spark, tmp_path, trees, "y", track_memory=False)
    trainer.update(
        frame(spark, "chunk INT, x DOUBLE, y INT", [(1, 0, 0), (2, 1, 1), (2, 2, 1)])
    )
    assert records(
        trainer.log(), "model", "chunk", "train_time_sec > 1000", "memory_bytes"
    ) == [
        ("slow", 1, True, None),
        ("slow", 2, False, None),
        ("usual", 1, False, None),
        ("usual", 2, False, None),
    ]


def test_declared_classes_stay_and_an_unlabelled_chunk_is_only_served(spark, tmp_path):
    rows = [
        (1, 0.0, 0, [0, 7]),
        (2, 1.0, None, None),
        (3, 2.0, 1, [4]),
        (4, 3.0, None, []),
    ]
    trainer = StreamTrainer(
        spark,
        tmp_path,
        {"tree": DecisionTreeClassifier(["x"], "y")},
        "y",
        serve=["x"],
        labelled_only=True,
        classes_column="declared",
    )
    trainer.update(
        frame(spark, "chunk INT, x DOUBLE, y INT, declared ARRAY<INT>", rows)
    )
    assert [version.chunk for version in trainer.versions()] == [1, 3]
    assert records(trainer.predictions(), "x", "model_chunk", "probability") == [
        (1, 1, {0: 1, 7: 0}),
        (2, 1, {0: 1, 7: 0}),
        (3, 3, {0: 0, 1: 1, 4: 0, 7: 0}),
    ]
