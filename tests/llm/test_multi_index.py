"""Test near-duplicate embedding detection against a brute-force comparison of all pairs."""

import numpy as np
import pytest

from tallygrove.llm.multi_index import MultiIndex, Zoning, near_duplicate_vectors
from tests.llm.corpus import (
    INVALID_VECTORS,
    cosine_similarities,
    least_reachable,
    make_vectors_df,
    with_conflicting_columns,
)
from tests.support import records


def test_traverse_returns_cells_within_radius_sorted_by_distance():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(20, 5))
    for radius in (0, 2.5, np.inf):
        index = MultiIndex((rng.normal(size=(6, 3)), rng.normal(size=(6, 2))), radius)
        for cells, first_half, second_half in zip(
            index.traverse(vectors), *index.half_distances(vectors)
        ):
            distances = np.add.outer(first_half, second_half).ravel()
            assert (
                cells.as_py()
                == np.argsort(distances)[: np.sum(distances <= radius)].tolist()
            )


def test_routes_start_at_nearest_cell_and_probe_far_fewer_districts_than_cells():
    unit_vectors = np.random.default_rng(0).normal(size=(2000, 32))
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    index = MultiIndex.fit(
        unit_vectors, cells=1024, threshold=0.95, target_recall=0.995, seed=0
    )
    zoning = Zoning.fit(index, districts=16)
    routes = zoning.routes(unit_vectors).to_pylist()
    for route, probed_cells in zip(
        routes, index.traverse(unit_vectors).to_pylist(), strict=True
    ):
        cells = [cell % zoning.width for district in route for cell in district]
        assert cells[0] == probed_cells[0] and set(cells) <= set(probed_cells)
    assert 2 * sum(map(len, routes)) < sum(
        len(district) for route in routes for district in route
    )


def make_clustered_vectors(rng: np.random.Generator) -> np.ndarray:
    """Build singletons, near-threshold pairs, a chain, and a loose cluster of a third of the rows."""
    base_vectors = rng.normal(size=(500, 32))
    centroid = rng.normal(size=32)
    near_duplicates = base_vectors[:250] + rng.normal(0, 0.3, (250, 32))
    angles = np.arange(15) * 0.25
    chain = np.outer(np.cos(angles), np.eye(32)[0]) + np.outer(
        np.sin(angles), np.eye(32)[20]
    )
    cluster = centroid + rng.normal(size=(380, 32)) * rng.choice(
        [0.02, 0.1, 0.25], (380, 1)
    )
    return rng.permutation(
        np.vstack(
            [
                base_vectors,
                near_duplicates,
                chain,
                cluster,
                cluster[:20],
                base_vectors[:5],
            ]
        )
    )


@pytest.mark.parametrize(
    ("target_recall", "tile_rows"), [(0.995, 64), (1, 64), (1, 200)]
)
def test_edges_and_components_match_brute_force(spark, target_recall, tile_rows):
    matrix = make_clustered_vectors(np.random.default_rng(1))
    adjacency = cosine_similarities(matrix) >= 0.95
    vectors_df = make_vectors_df(spark, list(enumerate(matrix)))
    result_df = near_duplicate_vectors(
        vectors_df, target_recall=target_recall, cell_rows=20, tile_rows=tile_rows
    )
    _, degrees, components, is_canonical = map(np.array, zip(*records(result_df)))
    true_degrees = adjacency.sum(axis=1) - 1
    true_components = np.array(least_reachable(adjacency))
    assert (degrees <= true_degrees).all() and (
        true_components[components] == true_components
    ).all()
    assert degrees.sum() >= target_recall * true_degrees.sum()
    assert np.mean(components == true_components) >= target_recall
    assert (is_canonical == (components == np.arange(len(matrix)))).all()


def test_invalid_vectors_are_unmatched_and_duplicates_match_each_other(spark):
    basis = np.eye(8)
    rows = [
        (5, basis[0]),
        (5, basis[0]),
        (None, 1e-300 * basis[0]),
        (8, 3 * basis[0]),
        (9, -basis[0]),
    ]
    rows += [*enumerate(INVALID_VECTORS * 2, 10)]
    result_df = near_duplicate_vectors(
        with_conflicting_columns(make_vectors_df(spark, rows))
    )
    assert records(result_df) == [
        *[(None, 3, 5, False), (5, 3, 5, True), (5, 3, 5, True), (8, 3, 5, False)],
        *((vec_id, 0, vec_id, True) for vec_id, _ in rows[4:]),
    ]


def test_handles_input_without_valid_vectors(spark):
    vectors_df = make_vectors_df(spark, [(1, None), (2, [0.0])])
    assert records(near_duplicate_vectors(vectors_df)) == [
        (1, 0, 1, True),
        (2, 0, 2, True),
    ]
    assert near_duplicate_vectors(vectors_df.limit(0)).isEmpty()


def test_vectors_with_minority_dimension_match_each_other(spark):
    vectors_df = make_vectors_df(spark, [*enumerate(np.eye(3)), (7, [1.0]), (8, [3.0])])
    assert records(near_duplicate_vectors(vectors_df))[2:] == [
        (2, 0, 2, True),
        (7, 1, 7, True),
        (8, 1, 7, False),
    ]
