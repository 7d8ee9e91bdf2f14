"""Tests for using a custom classifier with StreamTrainer."""

from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc
import pytest

from tallygrove.features import StandardScaler
from tallygrove.plans.training import jobs
from tallygrove.plans.training.centroids import NearestCentroid
from tallygrove.sources.snapshots import SnapshotFolder
from tallygrove.sources.tables import FEATURES
from tallygrove.streaming.trainer import StreamTrainer
from tests import awkward_tables
from tests.brute_force import get_labels, fit_incremental_preprocessors
from tests.support import assert_ordered_rows_equal, append_file, frame, records

POINTS_SCHEMA = "chunk INT, x DOUBLE, y INT"


def test_nearest_centroid_training_resumes_after_stream_restart(spark, tmp_path):
    table = awkward_tables.table("samples")
    for condition in (pc.field("chunk") <= 2, pc.field("chunk") > 2):
        append_file(tmp_path, "samples", table.filter(condition))
        result_df = jobs.stream_train_custom_model(
            spark, str(tmp_path), tmp_path / "out"
        )

    chunks = [
        pdf for _, pdf in table.to_pandas().dropna(subset="grade").groupby("chunk")
    ]
    features = [pdf[list(FEATURES)].to_numpy() for pdf in chunks]
    x, y, expected = np.zeros((0, len(FEATURES))), np.zeros(0, int), []
    for pdf, values, preprocess in zip(
        chunks, features, fit_incremental_preprocessors(features)
    ):
        x, y = np.vstack([x, preprocess(values)]), np.append(
            y, get_labels(pdf, "grade")
        )
        centroids = np.array([x[y == grade].mean(axis=0) for grade in np.unique(y)])
        distances = np.linalg.norm(preprocess(values)[:, None] - centroids, axis=2)
        nearest = np.unique(y)[distances.argmin(axis=1)], distances.min(axis=1)
        expected += zip(pdf.sample_id, pdf.chunk, pdf.grade, *nearest)
    assert np.allclose(records(result_df), sorted(expected), rtol=0, atol=1e-8)
    log_df = (
        SnapshotFolder(spark, tmp_path / "out").read("log").where("train_time_sec > 0")
    )
    sizes = [(pdf.chunk.iloc[0], len(pdf), 56 * len(pdf)) for pdf in chunks]
    assert_ordered_rows_equal(
        records(log_df, "chunk", "chunk_size", "memory_bytes"), sizes
    )


def test_incremental_classifier_fits_each_row_once_and_breaks_ties_by_lowest_class(
    spark, tmp_path
):
    row_counts = []

    @dataclass(eq=False)
    class CentroidSpy(NearestCentroid):
        def summarise(self, df):
            row_counts.append(df.count())
            return super().summarise(df)

    trainer = StreamTrainer(
        spark, tmp_path, {"means": CentroidSpy(["x"], "y")}, "y", keep=["x"]
    )
    trainer.update(
        frame(spark, POINTS_SCHEMA, [(1, 0, 7), (2, 2, 3), (2, 6, 3), (3, None, None)])
    )
    assert row_counts == [1, 2, 1]
    assert records(trainer.fitted(), "x", "prediction") == [
        (None, 3),
        (0, 7),
        (2, 3),
        (6, 3),
    ]


def test_rejects_model_that_cannot_fit_or_predict(spark, tmp_path):
    with pytest.raises(TypeError, match="cannot be fitted"):
        StreamTrainer(spark, tmp_path, {"mine": object()}, "y")
    trainer = StreamTrainer(spark, tmp_path, {"mine": StandardScaler(["x"])}, "y")
    with pytest.raises(TypeError, match="cannot predict"):
        trainer.update(frame(spark, POINTS_SCHEMA, [(1, 0, 0)]))
    assert trainer.n_versions == 0
