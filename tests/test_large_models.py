"""Tests for prediction with trees that are too large to broadcast."""

import pyarrow.compute as pc
import pytest
from pyspark.errors import StreamingQueryException

from tallygrove.features import NotFittedError
from tallygrove.plans.training.jobs import stream_predict_large_model
from tallygrove.settings import BROADCAST_BYTES, LARGE_GROUP_ROWS, session_settings
from tallygrove.sources.tables import SCHEMAS
from tallygrove.trees import SavedForest
from tallygrove.trees.pieces import depth_bands
from tests import awkward_tables
from tests.support import append_file, frame, records


def test_depth_bands_maximize_height_within_subtree_size_limit():
    assert depth_bands([1] + [2] * 400, 1000) == [range(401)]
    nodes_per_depth = [2**depth for depth in range(19)] + [2] * 300
    assert depth_bands(nodes_per_depth, 1023) == [
        range(10),
        range(10, 275),
        range(275, 319),
    ]


def test_spark_job_count_does_not_scale_with_tree_depth(spark):
    def count_jobs(depth: int) -> int:
        nodes = [(2 * depth, 0, depth, None, None, None, None, [0, 0, 1])]
        for n in range(depth):
            nodes.append((2 * n, 0, n, "id", n, 2 * n + 1, 2 * n + 2, [0, 0, 0]))
            nodes.append(
                (2 * n + 1, 0, n + 1, None, None, None, None, [1 - n % 2, n % 2, 0])
            )
        forest = SavedForest.from_nodes(
            frame(spark, SCHEMAS["large_forest_nodes"], nodes), "y"
        )
        sc = spark.sparkContext
        job_group = f"a chain of {depth} splits"
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        with session_settings(spark, {BROADCAST_BYTES.key: 256}):
            predictions = records(
                forest.transform(spark.range(400)), "id", "prediction"
            )
        sc.setLocalProperty("spark.jobGroup.id", None)
        assert predictions == [(n, n % 2 if n < depth else 2) for n in range(400)]
        return len(sc.statusTracker().getJobIdsForGroup(job_group))

    assert 0 < count_jobs(300) <= count_jobs(3) + 2 < 40


def test_rejects_missing_or_invalid_forest_and_missing_feature(spark, tmp_path):
    nodes, samples = map(awkward_tables.table, ("large_forest_nodes", "samples"))
    cases = [
        (nodes[:0], samples, NotFittedError, "no saved model"),
        (nodes.filter(pc.field("depth") > 0), samples, ValueError, "no root"),
        (
            nodes,
            samples.drop_columns("feature_2"),
            StreamingQueryException,
            "feature_2",
        ),
    ]
    for case_id, (case_nodes, case_samples, error, message) in enumerate(cases):
        append_file(tmp_path / str(case_id), "large_forest_nodes", case_nodes)
        append_file(tmp_path / str(case_id), "samples", case_samples)
        with pytest.raises(error, match=message):
            stream_predict_large_model(spark, str(tmp_path / str(case_id)))
