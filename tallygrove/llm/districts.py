"""Co-locate the vectors that share an index cell so they can be compared.

Small cells reduce comparisons, but each vector then has to probe many of them. The shuffle key is
therefore a district, a contiguous range of cell ids: a vector is shuffled once per district with
its list of ``cells`` there, and the receiving task compares it within those cells only.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode

from tallygrove.operators.frames import aggregate, with_expressions
from tallygrove.operators.joins import (
    MeasuredTable,
    join_lookup,
    checkpoint_and_measure,
)

# A vector's cell ids in ascending order, grouped into one list per district.
ROUTE_TYPE = "ARRAY<ARRAY<BIGINT>>"

# Maximum number of vectors on each side of one matrix product.
BLOCK_ROWS = 1024

# Number of vector components a task holds in memory per side.
_TILE_VALUES = 1 << 22

# A district has more probes than indexed vectors, so the latter fill only part of a tile.
_DISTRICTS_PER_TILE = 4


def tile_size(dimension: int, tile_rows: int | None = None) -> int:
    """Return the vectors per side of a tile: ``tile_rows`` if set, or what fits in task memory."""
    return tile_rows or max(BLOCK_ROWS, _TILE_VALUES // max(dimension, 64))


def district_size(tile_rows: int) -> int:
    """Return the target number of indexed vectors per district."""
    return max(1, tile_rows // _DISTRICTS_PER_TILE)


def routes(
    n_vectors: int, row_ids: np.ndarray, cells: np.ndarray, width: int
) -> pa.ListArray:
    """Group each vector's cells by district, where a district spans ``width`` cell ids."""
    order = np.lexsort((cells, row_ids))
    row_ids, cells = row_ids[order], cells[order]
    starts = np.flatnonzero(
        np.diff(row_ids, prepend=-1) | np.diff(cells // width, prepend=-1)
    )
    cell_lists = pa.ListArray.from_arrays(np.append(starts, len(cells)), cells)
    return pa.ListArray.from_arrays(
        np.searchsorted(row_ids[starts], np.arange(n_vectors + 1)), cell_lists
    )


def explode_route(df: DataFrame, width: int) -> DataFrame:
    """Explode ``route`` into one row per ``district``, with the row's ``cells`` in it."""
    exploded = df.withColumn("cells", explode("route")).drop("route")
    return with_expressions(exploded, district=f"cells[0] DIV {width}L")


def _group_by_cell(table: pa.Table) -> dict[int, np.ndarray]:
    cell_lists = table["cells"].combine_chunks()
    cells = cell_lists.flatten().to_numpy()
    rows = pc.list_parent_indices(cell_lists).to_numpy()
    order = np.argsort(cells, kind="stable")
    unique_cells, starts = np.unique(cells[order], return_index=True)
    return dict(zip(unique_cells.tolist(), np.split(rows[order], starts[1:])))


def blocks(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split the cross product of two row arrays into blocks that fit one matrix product."""
    for i in range(0, len(left), BLOCK_ROWS):
        for j in range(0, len(right), BLOCK_ROWS):
            yield left[i : i + BLOCK_ROWS], right[j : j + BLOCK_ROWS]


def iter_cell_blocks(
    indexed: pa.Table, probes: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of indexed and probe row positions for each cell of a tile."""
    indexed_by_cell = _group_by_cell(indexed)
    for cell, probe_rows in _group_by_cell(probes).items():
        if cell in indexed_by_cell:
            yield from blocks(indexed_by_cell[cell], probe_rows)


def _find_skewed_districts(
    indexed: DataFrame, probes: DataFrame, tile_rows: int
) -> MeasuredTable:
    """Find the districts that exceed a task's memory or one core's share of the comparisons."""
    tagged = indexed.selectExpr("district", "true AS lives").union(
        probes.selectExpr("district", "false AS lives")
    )
    count_exprs = "count_if(lives) AS living", "count_if(NOT lives) AS visiting"
    sizes = checkpoint_and_measure(
        aggregate(tagged, ["district"], *count_exprs),
        work="sum(double(living) * visiting)",
    )
    work_per_core = (
        sizes.facts["work"] or 0
    ) / tagged.sparkSession.sparkContext.defaultParallelism
    max_rows = min(tile_rows, max(BLOCK_ROWS, math.ceil(math.sqrt(work_per_core))))
    splits = sizes.frame.selectExpr(
        "district",
        f"ceil(living / {max_rows}) AS _blocks",
        f"ceil(visiting / {max_rows}) AS _stripes",
    )
    return checkpoint_and_measure(splits.filter("_blocks > 1 OR _stripes > 1"))


def compare_in_districts(
    indexed: DataFrame,
    probes: DataFrame,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    tile_rows: int,
) -> DataFrame:
    """Apply ``compare(indexed, probes)``, covering each pair that shares a ``district`` once.

    Both inputs also need ``id`` and ``vector`` columns. A skewed district is split into tiles that
    run in separate tasks, so no call receives much more than ``tile_rows`` rows per side, and all
    cores are used even if there is only one district. Either side may be empty.
    """
    skewed = _find_skewed_districts(indexed, probes, tile_rows)

    def group_by_tile(df: DataFrame, salt_column: str, replica_column: str):
        with_splits = join_lookup(df, skewed, ["district"], "left").fillna(
            1, ["_blocks", "_stripes"]
        )
        tile_keys = {
            salt_column: f"pmod(xxhash64(id, vector), {salt_column}s)",
            replica_column: f"explode(sequence(0, {replica_column}s - 1))",
        }
        salted = with_expressions(
            with_splits.filter(f"{replica_column}s > 0"), **tile_keys
        )
        # Re-alias the columns to avoid ambiguity when both sides come from the same DataFrame.
        aliased_columns = (col(name).alias(name) for name in [*df.columns, *tile_keys])
        return salted.select(*aliased_columns).groupBy("district", "_block", "_stripe")

    tiles = group_by_tile(indexed, "_block", "_stripe").cogroup(
        group_by_tile(probes, "_stripe", "_block")
    )
    return tiles.applyInArrow(compare, schema)
