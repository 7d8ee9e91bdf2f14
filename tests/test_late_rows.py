"""Tests that late-arriving rows reopen a trained chunk without being lost or double-counted."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tallygrove.features import Chain, Imputer
from tallygrove.plans.training import jobs
from tallygrove.plans.training.centroids import NearestCentroid
from tallygrove.sources.snapshots import SnapshotFolder
from tallygrove.sources.tables import FEATURES
from tallygrove.streaming.preparation import StreamPreparer
from tallygrove.streaming.trainer import StreamTrainer
from tallygrove.trees import DecisionTreeClassifier
from tests import awkward_tables
from tests.brute_force import grow, get_labels, n_leaves, predict
from tests.support import (
    assert_ordered_rows_equal,
    append_file,
    frame,
    records,
    count_written_rows,
)


def chunk(chunk_id: int, delivery: int | None = None) -> pa.Table:
    table = awkward_tables.table("samples").filter(pc.field("chunk") == chunk_id)
    chunk_ids = pa.array([delivery or chunk_id] * len(table), pa.int32())
    return table.set_column(table.schema.get_field_index("chunk"), "chunk", chunk_ids)


def make_tree_trainer(spark, state_dir, label: str) -> StreamTrainer:
    return StreamTrainer(
        spark, state_dir, {"tree": DecisionTreeClassifier(FEATURES, label)}, label
    )


def test_chunk_split_across_runs_matches_single_run_predictions_and_model(
    spark, tmp_path
):
    split_dir = tmp_path / "split"
    full_dir = tmp_path / "whole"
    append_file(tmp_path, "samples", pa.concat_tables([chunk(1), chunk(2)[:25]]))
    assert (
        jobs.stream_serve_and_learn(spark, str(tmp_path), split_dir).count() == 5 * 25
    )
    first_run_paths = SnapshotFolder(spark, split_dir).tables["predictions"].paths
    append_file(tmp_path, "samples", pa.concat_tables([chunk(2)[25:], chunk(3)]))
    results = [
        jobs.stream_serve_and_learn(spark, str(tmp_path), d)
        for d in (split_dir, full_dir)
    ]

    assert records(results[0]) == records(results[1])
    assert (
        SnapshotFolder(spark, split_dir).tables["predictions"].paths[:1]
        == first_run_paths
    )
    assert (
        count_written_rows(split_dir)["predictions"]
        == chunk(2).num_rows + chunk(3).num_rows
    )
    columns = "version", "path", "feature", "threshold", "n_rows", "majority"
    nodes = [
        make_tree_trainer(spark, d, "grade").nodes("tree")
        for d in (split_dir, full_dir)
    ]
    assert records(nodes[0], *columns) == records(nodes[1], *columns)


def expected_training_log(samples: pd.DataFrame) -> list[tuple]:
    """Build the expected training log, retraining from the first chunk for each entry."""
    chunks = {}
    correct_by_chunk = {}
    log = []
    max_sample_id = -np.inf
    for delivery, pdf in samples.dropna(subset="target").groupby("chunk"):
        late = pdf.sample_id < max_sample_id
        max_sample_id = max(max_sample_id, pdf.sample_id.max())
        for chunk_id, new_rows in [
            (max(chunks, default=0), pdf[late]),
            (delivery, pdf[~late]),
        ]:
            if new_rows.empty:
                continue
            chunks[chunk_id] = pd.concat([chunks.get(chunk_id), new_rows])
            features = [part[list(FEATURES)] for part in chunks.values()]
            imputed = []
            for count, part in enumerate(features, 1):
                imputed.append(
                    part.fillna(pd.concat(features[:count]).mean().fillna(0)).to_numpy()
                )
            labels = [get_labels(part, "target") for part in chunks.values()]
            tree = grow(np.vstack(imputed), np.concatenate(labels), max_depth=6)
            correct = correct_by_chunk[chunk_id] = (
                predict(tree, imputed[-1]) == labels[-1]
            )
            cum_acc = np.concatenate(list(correct_by_chunk.values())).mean()
            log.append(
                (
                    delivery,
                    chunk_id,
                    len(correct),
                    correct.mean(),
                    n_leaves(tree),
                    cum_acc,
                )
            )
    return log


def test_late_rows_merge_into_last_trained_chunk_across_runs(spark, tmp_path):
    # In this arrival order, the second chunk has some late rows and the third has only late rows.
    first = chunk(3, delivery=1)
    second = chunk(4, delivery=2)
    third = chunk(1, delivery=3)
    runs = [[first], [second[:30]], [second[30:], third, chunk(9)[:20]], [first[:0]]]
    for parts in runs:
        append_file(tmp_path, "samples", pa.concat_tables(parts))
        result_df = jobs.stream_train_late_rows(spark, str(tmp_path), tmp_path / "out")
    input_pdf = pa.concat_tables(part for parts in runs for part in parts).to_pandas()
    expected = expected_training_log(input_pdf)
    assert [row[:2] for row in expected] == [(1, 1), (2, 1), (2, 2), (3, 2), (9, 9)]
    assert_ordered_rows_equal(records(result_df), expected)

    trainer = make_tree_trainer(spark, tmp_path / "out", "target")
    expected_ids = sorted(zip(input_pdf.dropna(subset="target").sample_id))
    assert records(trainer.store.read("history"), "sample_id") == expected_ids
    sizes = {row[1]: row[2] for row in expected}
    assert records(trainer.log(), "chunk", "chunk_size") == list(sizes.items())
    roots = (
        trainer.model("tree", version)["tree"].nodes.where("depth = 0")
        for version in (1, 2, 3)
    )
    assert [root.first().n_rows for root in roots] == np.cumsum(
        list(sizes.values())
    ).tolist()


def make_points_df(spark, *rows: tuple):
    return frame(spark, "chunk INT, x DOUBLE, y INT", rows)


def make_centroid_trainer(spark, state_dir, **options) -> StreamTrainer:
    return StreamTrainer(
        spark, state_dir, {"means": NearestCentroid(["x"], "y")}, "y", **options
    )


def test_reopened_chunk_is_reprocessed_with_late_rows_from_older_chunks(
    spark, tmp_path
):
    preparer = StreamPreparer(spark, tmp_path, Chain([("fill", Imputer(["x"]))]))
    preparer.update(make_points_df(spark, (1, 2, 0), (1, None, 1), (2, None, 2)))
    preparer.update(make_points_df(spark, (2, 4, 3))).update(
        make_points_df(spark, (1, 9, 4))
    )
    assert records(preparer.history(), "y", "x") == [
        (0, 2),
        (1, 2),
        (2, 5),
        (3, 4),
        (4, 9),
    ]
    assert [preparer.model(version)["fill"].fills["x"] for version in (1, 2)] == [2, 5]


def test_failed_reopen_leaves_chunk_unchanged(spark, tmp_path):
    trainer = StreamTrainer(
        spark, tmp_path, {"tree": DecisionTreeClassifier(["x"], "y")}, "y"
    )
    trainer.update(make_points_df(spark, (1, 0, 0), (1, 1, 1)))
    with pytest.raises(ValueError, match="negative"):
        trainer.update(make_points_df(spark, (1, 2, -1)))
    assert (trainer.n_versions, trainer.store.read("history").count()) == (1, 2)
    trainer.reject_waiting(1, "negative label").update(make_points_df(spark, (1, 3, 1)))
    assert records(trainer.store.read("quarantine"), "x", "reason") == [
        (2, "negative label")
    ]
    assert records(trainer.log(superseded=True), "revision", "chunk_size") == [
        (0, 2),
        (1, 3),
    ]


def test_stream_reopens_chunk_while_next_chunk_is_arriving(spark, tmp_path):
    trainer = make_centroid_trainer(spark, tmp_path)
    batches = [
        (0, (1, 0, 0)),
        (1, (2, 1, 0)),
        (2, (1, 2, 0)),
        (2, (1, 2, 0)),
        (3, (3, 3, 0)),
    ]
    for batch_id, row in batches:
        trainer.process_batch(make_points_df(spark, row), batch_id)
    assert records(trainer.log(), "chunk", "rows_seen") == [(1, 2), (2, 3)]


def test_reopening_chunk_does_not_roll_back_reset(spark, tmp_path):
    trainer = make_centroid_trainer(spark, tmp_path).update(
        make_points_df(spark, (1, 0, 0), (2, 2, 0))
    )
    trainer.reset()
    trainer.update(make_points_df(spark, (2, 4, 0))).update(
        make_points_df(spark, (2, 6, 0))
    )
    assert records(trainer.log(), "entry_no", "chunk", "rows_seen") == [(1, 2, 2)]
    state = trainer.model("means")["means"].classes[0]["x"]
    assert (state.n, state.mean) == (4, 3)


def test_quarantines_late_rows_when_reopen_is_disabled(spark, tmp_path):
    trainer = make_centroid_trainer(spark, tmp_path, reopen=False).update(
        make_points_df(spark, (1, 0, 0))
    )
    trainer.update(make_points_df(spark, (1, 1, 0), (2, 2, 0)))
    assert records(trainer.log(), "chunk", "chunk_size") == [(1, 1), (2, 1)]
    assert records(trainer.store.read("quarantine")) == [(1, 1, 0, "chunk_closed")]
