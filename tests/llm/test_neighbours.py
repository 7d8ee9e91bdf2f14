"""Tests for cross-polytope LSH nearest-neighbour search against a brute-force baseline."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pytest import approx

from tallygrove.llm.jobs import nearest_neighbours
from tallygrove.llm.neighbours import CrossPolytopeHash, NeighbourIndex, hadamard
from tests.llm.corpus import (
    INVALID_VECTORS,
    cosine_similarities,
    make_vectors_df,
    with_conflicting_columns,
)
from tests.support import data_dir, records


def compute_recall(
    results: list[tuple], matrix: np.ndarray, queries: range, k: int
) -> float:
    """Validate the ranks and scores, then return recall@k against exact search."""
    exact = cosine_similarities(matrix)
    np.fill_diagonal(exact, -2)
    assert [row[:2] for row in results] == [
        (q, rank + 1) for q in queries for rank in range(k)
    ]
    assert [score for *_, score in results] == approx(
        [exact[q, n] for q, _, n, _ in results], 1e-12
    )
    assert results == sorted(results, key=lambda row: (row[0], -row[3], row[2]))
    return np.mean(
        [score >= np.sort(exact[q])[-k] - 1e-12 for q, _, _, score in results]
    )


def test_fast_transform_matches_hadamard_matrix():
    sylvester = np.kron(
        np.kron([[1, 1], [1, -1]], [[1, 1], [1, -1]]), [[1, 1], [1, -1]]
    )
    assert hadamard(np.eye(8)) == approx(sylvester / np.sqrt(8))


def test_probe_orders_buckets_by_similarity():
    hasher = CrossPolytopeHash(dimension=3, bits=5, tables=2, seed=1)
    unit_vector = np.array([[0.6, 0.0, -0.8]])
    first, second = (hasher.rotate(unit_vector, 1, i)[0] for i in (0, 1))
    assert np.linalg.norm(first) == approx(1)
    bucket_scores = np.add.outer([*first, *-first], [*second[:2], *-second[:2]]).ravel()
    for num_probes in (1, 7, 99):
        buckets = (
            hasher.probe(pa.array(unit_vector.tolist()), num_probes)[0, 1]
            - hasher.buckets
        )
        assert len(set(buckets)) == min(num_probes, hasher.buckets)
        assert bucket_scores[buckets] == approx(
            sorted(bucket_scores, reverse=True)[:num_probes]
        )


def test_job_meets_recall_target_on_unclustered_vectors(spark):
    table = pq.read_table(f"{data_dir('sf0.1')}/embeddings.parquet").sort_by("vec_id")
    matrix = np.array(table["embedding"].to_pylist())
    results = records(nearest_neighbours(spark, data_dir("sf0.1")))
    assert compute_recall(results, matrix, range(0, len(matrix), 50), 5) >= 0.9


def test_clustered_vectors_need_few_probes_despite_bucket_skew(spark):
    rng = np.random.default_rng(0)
    clusters = np.where(rng.random(3000) < 1 / 3, 0, rng.integers(100, size=3000))
    matrix = rng.normal(size=(100, 24))[clusters] + rng.normal(0, 0.2, (3000, 24))
    vectors_df = make_vectors_df(spark, list(enumerate(matrix)))
    index = NeighbourIndex.build(vectors_df, 3, bucket_rows=10)
    assert index.probes * index.hashing.tables < index.hashing.buckets / 10
    results = records(index.search(vectors_df.filter("vec_id % 10 = 0"), tile_rows=64))
    assert compute_recall(results, matrix, range(0, 3000, 10), 3) >= 0.9
    assert records(index.search(vectors_df.filter("vec_id % 10 = 0"))) == results


def test_search_skips_invalid_rows_and_breaks_ties_by_lowest_id(spark):
    basis = np.eye(8)
    rows = [(n, basis[0]) for n in (9, 3, 3, 7, 5, 11)] + [
        (4, 1e300 * basis[0]),
        (None, basis[0]),
    ]
    rows += [(20, -basis[0]), *enumerate(INVALID_VECTORS, 30)]
    vectors_df = with_conflicting_columns(make_vectors_df(spark, rows))
    result_df = NeighbourIndex.build(vectors_df, 2).search(
        vectors_df.filter("vec_id IN (3, 11) OR vec_id >= 30")
    )
    assert records(result_df) == [
        (3, 1, 4, 1),
        (3, 2, 5, 1),
        (11, 1, 3, 1),
        (11, 2, 4, 1),
    ]


def test_search_returns_all_rows_when_index_has_fewer_than_k(spark):
    vectors_df = make_vectors_df(spark, [(1, [1.0, 0.0]), (2, [1.0, 0.0])])
    query_df = make_vectors_df(spark, [(7, [-2.0, 0.0])])
    result_df = NeighbourIndex.build(vectors_df, 5).search(query_df)
    assert records(result_df) == [(7, 1, 1, -1), (7, 2, 2, -1)]
    assert NeighbourIndex.build(vectors_df.limit(0), 5).search(query_df).isEmpty()


def test_mixed_dimension_vectors_match_within_their_dimension(spark):
    rows = [*enumerate(np.eye(3)), (50, [1.0, 1.0]), (51, [2.0, 2.0])]
    vectors_df = make_vectors_df(spark, rows)
    result_df = NeighbourIndex.build(vectors_df, 2).search(
        vectors_df.filter("vec_id % 50 = 0")
    )
    assert records(result_df) == [(0, 1, 1, 0), (0, 2, 2, 0), (50, 1, 51, approx(1))]
