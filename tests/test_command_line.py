"""Tests for running jobs by name and resolving the shared directory."""

from types import SimpleNamespace

import pytest
from tallygrove.features import load_model
from tallygrove.workspace import new_folder, shared_folder


def fake_session(master: str, conf: dict):
    spark_context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(sparkContext=spark_context, conf=conf)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    configured_session = fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert new_folder(configured_session, "table").startswith(
        "hdfs:///shared/tallygrove/table-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(fake_session("yarn", {}))
