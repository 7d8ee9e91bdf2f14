"""Test connected components against an iterative label propagation reference."""

import numpy as np

from tallygrove.llm.components import connected_components
from tallygrove.settings import session_settings
from tests.llm.corpus import least_reachable
from tests.support import frame, records


def test_labels_paths_stars_and_self_loops_across_arrow_batches(spark):
    rng = np.random.default_rng(0)
    path = rng.permutation(60).tolist()
    edges = [
        *zip(path, path[1:]),
        *((99, leaf) for leaf in range(60, 99)),
        (100, 100),
        (99, 60),
    ]
    edges = [edges[i] for i in rng.permutation(len(edges))]
    adjacency = np.zeros((101, 101), bool)
    adjacency[*zip(*edges)] = True
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
        actual = records(connected_components(frame(spark, "a INT, b BIGINT", edges)))
    expected = enumerate(least_reachable(adjacency | adjacency.T))
    assert actual == [
        (node, component_id) for node, component_id in expected if node != component_id
    ]


def test_empty_edge_list_returns_no_labels(spark):
    assert connected_components(frame(spark, "a BIGINT, b BIGINT", [])).isEmpty()
