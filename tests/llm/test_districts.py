"""Test routing rows to districts (groups of index cells) and comparing pairs within a district."""

from collections import Counter

import numpy as np
import pyarrow as pa

from tallygrove.llm.districts import (
    BLOCK_ROWS,
    compare_in_districts,
    iter_cell_blocks,
    routes,
)
from tests.support import records


def make_cells_table(cells: list[list[int]]) -> pa.Table:
    return pa.table({"cells": pa.array(cells, pa.list_(pa.int64()))})


def test_routes_group_cells_by_district():
    row_indices = np.array([0, 0, 0, 2, 2, 3])
    cells = np.array([25, 3, 21, 29, 30, 31])
    assert routes(5, row_indices, cells, 10).to_pylist() == [
        [[3], [21, 25]],
        [],
        [[29], [30]],
        [[31]],
        [],
    ]
    assert routes(0, row_indices[:0], cells[:0], 10).to_pylist() == []


def test_rows_are_paired_once_per_shared_cell():
    candidate_cells = [[1], [2], [1, 3], [4]]
    query_cells = [[1, 2], [5], [1, 3]]
    blocks = iter_cell_blocks(
        make_cells_table(candidate_cells), make_cells_table(query_cells)
    )
    pair_counts = Counter(
        (i, j) for candidates, queries in blocks for i in candidates for j in queries
    )
    assert pair_counts == {(0, 0): 1, (1, 0): 1, (2, 0): 1, (0, 2): 1, (2, 2): 2}
    assert not list(
        iter_cell_blocks(make_cells_table([]), make_cells_table(query_cells))
    )
    assert not list(
        iter_cell_blocks(make_cells_table(candidate_cells), make_cells_table([]))
    )


def test_large_cell_is_compared_in_bounded_blocks():
    large_cell = make_cells_table([[7]] * (2 * BLOCK_ROWS + 1))
    shapes = np.array(
        [
            (len(candidates), len(queries))
            for candidates, queries in iter_cell_blocks(large_cell, large_cell)
        ]
    )
    assert (
        shapes.max() == BLOCK_ROWS
        and shapes.prod(axis=1).sum() == large_cell.num_rows**2
    )


def test_single_district_is_parallelized_even_when_it_fits_in_memory(spark):
    def count_pairs(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        return pa.table({"pairs": [candidates.num_rows * queries.num_rows]})

    vectors_df = spark.range(6000).selectExpr(
        "id", "array(double(id)) AS vector", "0L AS district"
    )
    tiles = compare_in_districts(
        vectors_df, vectors_df, count_pairs, "pairs BIGINT", tile_rows=65_536
    )
    pair_counts = [count for (count,) in records(tiles)]
    assert sum(pair_counts) == 6000**2
    assert (
        max(pair_counts)
        < 1.2 * sum(pair_counts) / spark.sparkContext.defaultParallelism
    )
