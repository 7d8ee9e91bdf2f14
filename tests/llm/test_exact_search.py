"""Test tiled top-k search against a brute-force comparison of all pairs."""

import math

import numpy as np
import pytest

from tallygrove.llm import exact_search
from tallygrove.llm.exact_search import ExactIndex, top_k_in_shard
from tests.llm.corpus import INVALID_VECTORS, make_vectors_df, with_conflicting_columns
from tests.support import physical_plan, records


def brute_force_top_k(
    corpus: list[tuple], queries: list[tuple], k: int, scale: int
) -> list[tuple]:
    def quantize_valid_vectors(rows: list[tuple]) -> dict:
        return {
            vec_id: [math.floor(scale * x) for x in vector]
            for vec_id, vector in rows
            if vec_id is not None and vector is not None
            if all(x is not None and math.isfinite(x) for x in vector)
        }

    results = []
    candidates = quantize_valid_vectors(corpus)
    for query_id, query in sorted(quantize_valid_vectors(queries).items()):
        scores = (
            (sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in candidates.items()
        )
        top_k = sorted(
            (-score, vec_id) for score, vec_id in scores if vec_id != query_id
        )[:k]
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, 1)
        ]
    return results


def make_edge_case_vectors() -> list[tuple]:
    """Build rows with duplicates, mixed dimensions and invalid vectors; a third share one vector."""
    rng = np.random.default_rng(0)
    vectors = [*rng.normal(size=(160, 8)).tolist(), *[[1.5] * 8] * 80, *INVALID_VECTORS]
    vectors += [[9.0] * 3, [-2.0] * 700]
    rows = list(zip((rng.permutation(len(vectors)) * 2**33 - 2**35).tolist(), vectors))
    return [*rows, *[rows[3]] * 9, (None, [99.0] * 8)]


def test_sharded_search_with_tree_merge_matches_brute_force(spark, both_plans):
    rows = make_edge_case_vectors()
    query_rows = rows[::7] + rows[-20:]
    corpus, queries = (
        with_conflicting_columns(make_vectors_df(spark, data))
        for data in (rows, query_rows)
    )
    index = ExactIndex.build(corpus, scale=4, shard_size=200)
    result_df = index.search(queries, 5, fan_in=3)
    assert (
        index.n_shards > 3
        and physical_plan(result_df).count("hashpartitioning(query_id") >= 2
    )
    assert records(result_df) == brute_force_top_k(rows, query_rows, 5, 4)


def test_small_query_set_is_broadcast_without_shuffling_shards(spark):
    vectors_df = make_vectors_df(spark, make_edge_case_vectors())
    plan = physical_plan(
        ExactIndex.build(vectors_df, shard_size=500).search(vectors_df, 1)
    )
    assert "BroadcastHashJoin" in plan and plan.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("largest", [3, 2**11, 2**25, 2**29, 2**61])
def test_tiled_top_k_is_exact_at_any_magnitude(largest, monkeypatch):
    monkeypatch.setattr(exact_search, "_TILE_QUERIES", 4)
    monkeypatch.setattr(exact_search, "_TILE_CANDIDATES", 7)
    rng = np.random.default_rng(largest)
    queries, shard = (
        rng.choice([-1, 1], (n, 6)) * (largest - rng.integers(3, size=(n, 6)))
        for n in (9, 30)
    )
    exact_scores = (queries.astype(object) @ shard.astype(object).T).clip(
        1 - 2**63, 2**63 - 1
    )
    expected_indices = np.argsort(-exact_scores, axis=1, kind="stable")[:, :4]
    scores, indices = top_k_in_shard(queries, shard, 4)
    assert indices.tolist() == expected_indices.tolist()
    assert (
        scores.tolist()
        == np.take_along_axis(exact_scores, expected_indices, axis=1).tolist()
    )


def test_handles_fewer_than_k_candidates_self_matches_duplicate_ids_and_overflow(spark):
    vectors_df = make_vectors_df(
        spark, [(1, [2.0]), (2, [-0.5]), (2, [7.0]), (3, [1e300])]
    )
    index = ExactIndex.build(vectors_df)
    query_df = vectors_df.filter("vec_id = 1")
    assert records(index.search(query_df, 5)) == [(1, 1, 3, 2**63 - 1), (1, 2, 2, -2)]
    assert records(index.search(query_df, 2, skip_own_id=False))[1] == (1, 2, 1, 4)


def test_empty_input_or_only_self_match_returns_no_rows(spark):
    empty_df = make_vectors_df(spark, [])
    single_row_df = make_vectors_df(spark, [(1, [1.0])])
    for corpus, queries in [
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ]:
        result_df = ExactIndex.build(corpus).search(queries, 3)
        assert (result_df.columns, result_df.count()) == (
            ["query_id", "rank", "neighbour_id", "score"],
            0,
        )
