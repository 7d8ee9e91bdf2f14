"""Near-duplicate detection for embeddings using an inverted multi-index.

Each half of a unit vector is quantised with its own codebook, and a pair of codewords identifies
a cell of the product grid (Babenko and Lempitsky, 2012). Every vector is indexed in its nearest
cell and probes further cells in order of distance, as far as the target recall requires.
Candidate pairs are verified exactly, so no match is ever below the threshold.

Matching pairs are never materialised. For each vector, a task emits its match count and one
representative it is connected to, so output stays linear in the size of a duplicate cluster.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, monotonically_increasing_id, when

from tallygrove.llm.components import (
    connected_components,
    find_local_roots,
    assign_component_ids,
)
from tallygrove.llm.districts import (
    BLOCK_ROWS,
    ROUTE_TYPE,
    explode_route,
    compare_in_districts,
    district_size,
    iter_cell_blocks,
    routes,
    tile_size,
)
from tallygrove.llm.embeddings import (
    split_by_dimension,
    validate_vectors,
    sample_rows,
    normalise_vectors,
)
from tallygrove.llm.tables import digest, materialise
from tallygrove.llm.texts import (
    sizes_to_offsets,
    offsets_to_parent_indices,
    chunked_udf,
)
from tallygrove.operators.frames import aggregate, union_all, with_expressions
from tallygrove.operators.joins import (
    MeasuredTable,
    join_lookup,
    checkpoint_and_measure,
)
from tallygrove.validation import require

_MATCH_SCHEMA = "node BIGINT, n_links BIGINT, other BIGINT"
_NORM_EXPR = "aggregate(vector, 0D, (total, x) -> hypot(total, x))"

_KMEANS_ITERATIONS = 10

# Minimum number of sampled vectors per codeword.
_ROWS_PER_CODEWORD = 8

# Number of synthetic pairs generated at the threshold to measure recall.
_CALIBRATION_PAIRS = 4096

# Floating-point tolerance used wherever a match is inferred rather than computed.
_MARGIN = 1e-9


def _codeword_distances(points: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return each point's squared distances to all codewords, minus the smallest of them."""
    distances = (words**2).sum(axis=1) - 2 * points @ words.T
    return distances - distances.min(axis=1, keepdims=True)


def _nearest_codeword(points: np.ndarray, words: np.ndarray) -> np.ndarray:
    blocks = np.array_split(points, math.ceil(len(points) / BLOCK_ROWS))
    return np.concatenate(
        [_codeword_distances(block, words).argmin(axis=1) for block in blocks]
    )


def _fit_codebook(points: np.ndarray, size: int) -> np.ndarray:
    """Fit a codebook with k-means, initialised from the first points of a shuffled sample."""
    centroids = points[:size].copy()
    for _ in range(_KMEANS_ITERATIONS):
        labels = _nearest_codeword(points, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, labels, points)
        counts = np.bincount(labels, minlength=len(centroids))[:, None]
        np.divide(sums, counts, out=centroids, where=counts > 0)
    return centroids


def _generate_calibration_pairs(
    unit_vectors: np.ndarray, cosine: float, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pair sampled vectors with copies rotated to ``cosine`` in a direction the data varies in."""
    rng = np.random.default_rng(seed)
    anchors, start, end = unit_vectors[
        rng.integers(len(unit_vectors), size=(3, _CALIBRATION_PAIRS))
    ]
    orthogonal = end - start + 1e-3 * rng.standard_normal(anchors.shape)
    orthogonal -= (orthogonal * anchors).sum(axis=1, keepdims=True) * anchors
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), _MARGIN)
    return anchors, cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal


@dataclass(frozen=True)
class MultiIndex:
    """Two-codebook index. A vector probes cells at most ``reach`` further than its nearest."""

    codebooks: tuple[np.ndarray, np.ndarray]
    reach: float = 0.0

    @classmethod
    def fit(
        cls,
        unit_vectors: np.ndarray,
        cells: float,
        threshold: float,
        target_recall: float,
        seed: int,
    ) -> "MultiIndex":
        """Fit about ``cells`` cells and tune ``reach`` for the target recall at the threshold."""
        size = max(
            1, min(round(math.sqrt(cells)), len(unit_vectors) // _ROWS_PER_CODEWORD)
        )
        index = cls(
            tuple(
                _fit_codebook(half, size)
                for half in np.array_split(unit_vectors, 2, axis=1)
            )
        )
        query_dists, indexed_dists = map(
            index.half_distances,
            _generate_calibration_pairs(unit_vectors, threshold, seed),
        )
        required_reach = sum(
            np.take_along_axis(
                query_half, indexed_half.argmin(axis=1, keepdims=True), axis=1
            )
            for query_half, indexed_half in zip(query_dists, indexed_dists, strict=True)
        )
        reach = (
            math.inf
            if target_recall == 1
            else np.quantile(required_reach, target_recall) + _MARGIN
        )
        return replace(index, reach=float(reach))

    def half_distances(self, unit_vectors: np.ndarray) -> list[np.ndarray]:
        return list(
            map(
                _codeword_distances,
                np.array_split(unit_vectors, 2, axis=1),
                self.codebooks,
            )
        )

    def traverse(self, unit_vectors: np.ndarray) -> pa.ListArray:
        """Return the cells within ``reach`` of each vector, nearest first.

        Uses the multi-sequence algorithm. The codewords of both halves are sorted by distance.
        For each codeword of the first half, ``frontier`` holds the next untried codeword of the
        second, and every step takes the nearest of these pairs. All vectors advance together, and
        each becomes inactive once its nearest pair is beyond ``reach``.
        """
        size = len(self.codebooks[0])
        halves = self.half_distances(unit_vectors)
        first_codes, second_codes = (
            half.argsort(axis=1, kind="stable") for half in halves
        )
        first_dists, second_dists = (np.sort(half, axis=1) for half in halves)
        second_dists = np.pad(second_dists, [(0, 0), (0, 1)], constant_values=np.inf)
        frontier = np.zeros(first_dists.shape, np.int32)
        active = np.arange(len(unit_vectors))
        active_by_step = []
        cells = []
        while len(active) or not cells:
            n_open = len(cells) + 1
            frontier_dists = (
                first_dists[active, :n_open]
                + second_dists[active[:, None], frontier[active, :n_open]]
            )
            min_dists = frontier_dists.min(axis=1)
            in_reach = np.isfinite(min_dists) & (min_dists <= self.reach)
            active = active[in_reach]
            rank = frontier_dists.argmin(axis=1)[in_reach]
            second_code = second_codes[active, frontier[active, rank]]
            cells.append(first_codes[active, rank] * size + second_code)
            active_by_step.append(active)
            frontier[active, rank] += 1
        vector_idx = np.concatenate(active_by_step)
        offsets = sizes_to_offsets(
            np.bincount(vector_idx, minlength=len(unit_vectors))
        ).astype(np.int32)
        order = np.argsort(vector_idx, kind="stable")
        return pa.ListArray.from_arrays(offsets, np.concatenate(cells)[order])


@dataclass(frozen=True)
class Zoning:
    """Grid partitioning: nearby codewords form a zone, and each pair of zones is a district."""

    index: MultiIndex
    zones: tuple[np.ndarray, np.ndarray]

    @classmethod
    def fit(cls, index: MultiIndex, districts: float) -> "Zoning":
        n_zones = max(1, round(math.sqrt(districts)))
        zones = (
            _nearest_codeword(codebook, _fit_codebook(codebook, n_zones))
            for codebook in index.codebooks
        )
        return cls(index, tuple(zones))

    @property
    def width(self) -> int:
        """Size of each district's contiguous range of cell ids after renumbering."""
        return len(self.zones[0]) ** 2

    def routes(self, unit_vectors: np.ndarray) -> pa.ListArray:
        """Return each vector's home cell, followed by the higher-numbered cells it probes.

        This way a pair of vectors is compared in at most one cell, the higher of their home cells.
        """
        probes = self.index.traverse(unit_vectors)
        size = len(self.zones[0])
        offsets = probes.offsets.to_numpy()
        cells = probes.values.to_numpy()
        districts = self.zones[0][cells // size] * size + self.zones[1][cells % size]
        vector_idx = offsets_to_parent_indices(offsets)
        cells = districts * self.width + cells
        should_probe = cells >= cells[offsets[vector_idx]]
        return routes(
            len(unit_vectors), vector_idx[should_probe], cells[should_probe], self.width
        )


def _verify_candidates(
    indexed: pa.Table, queries: pa.Table, threshold: float, dimension: int
) -> pa.Table:
    """Return the match count and local component root of each matched vector in a tile."""
    ids, copies, home_cells = (
        np.concatenate([side[name].to_numpy() for side in (indexed, queries)])
        for name in ("id", "copies", "home")
    )
    indexed_vectors, query_vectors = (
        normalise_vectors(side["vector"], dimension) for side in (indexed, queries)
    )
    nodes, node_idx = np.unique(ids, return_inverse=True)
    match_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for indexed_rows, query_rows in iter_cell_blocks(indexed, queries):
        is_match = (
            indexed_vectors[indexed_rows] @ query_vectors[query_rows].T >= threshold
        )
        query_rows = query_rows + len(indexed_vectors)
        # Vectors with the same home cell are compared in both directions; count each pair once.
        is_match &= (home_cells[query_rows] != home_cells[indexed_rows[0]]) | (
            ids[indexed_rows, None] < ids[query_rows]
        )
        if is_match.any():
            match_counts[node_idx[indexed_rows]] += is_match @ copies[query_rows]
            match_counts[node_idx[query_rows]] += copies[indexed_rows] @ is_match
            # In a dense cell, nearly all matches are between vectors that are already connected.
            endpoints = roots[node_idx[indexed_rows]], roots[node_idx[query_rows]]
            src, dst = np.nonzero(is_match & (endpoints[0][:, None] != endpoints[1]))
            roots = find_local_roots(len(nodes), endpoints[0][src], endpoints[1][dst])[
                roots
            ]
    return pa.table(
        {"node": nodes, "n_links": match_counts, "other": nodes[roots]}
    ).filter(match_counts > 0)


def _compute_pivots(
    indexed: DataFrame, dimension: int, max_cell_rows: int
) -> MeasuredTable:
    """Build a per-district map from each dense cell to the mean direction of its vectors."""
    dense_cells = (
        indexed.groupBy("home")
        .count()
        .filter(f"count > {max_cell_rows}")
        .select("home")
    )
    dense_rows = with_expressions(
        join_lookup(indexed, dense_cells, ["home"], "semi"), length=_NORM_EXPR
    )
    mean_exprs = ", ".join(f"avg(vector[{axis}] / length)" for axis in range(dimension))
    means = aggregate(
        dense_rows, ["district", "home"], f"array({mean_exprs}) AS vector"
    )
    nonzero_means = with_expressions(means, length=_NORM_EXPR).filter("length > 0")
    entries_expr = "collect_list(struct(home, transform(vector, x -> x / length)))"
    return checkpoint_and_measure(
        aggregate(
            nonzero_means, ["district"], f"map_from_entries({entries_expr}) AS pivots"
        )
    )


def _split_core_and_rim(
    probes: DataFrame, pivots: MeasuredTable, threshold: float
) -> DataFrame:
    """Split each row's dense cells into ``core`` and ``rim`` by its angle to the cell's pivot.

    The core lies within half the threshold angle of the pivot, so any two vectors in it match by
    the triangle inequality.
    """
    dot_expr = "aggregate(zip_with(pivots[cell], vector, (p, x) -> p * x), 0D, (sum, x) -> sum + x)"
    min_cosine = math.sqrt((1 + threshold) / 2) + _MARGIN
    return join_lookup(probes, pivots, ["district"], "left").selectExpr(
        *probes.columns,
        "filter(cells, cell -> pivots[cell] IS NOT NULL) AS crowded",
        f"filter(crowded, cell -> {dot_expr} > {min_cosine!r}D * {_NORM_EXPR}) AS core",
        "array_except(crowded, core) AS rim",
    )


def _count_core_matches(core: DataFrame) -> DataFrame:
    """Count the matches within each cell's core, where pairs need no verification."""
    totals = aggregate(
        core,
        ["cell"],
        "sum(copies) AS present",
        "sum(copies) FILTER (WHERE at_home) AS living",
        "min(id) FILTER (WHERE at_home) AS other",
    )
    joined = join_lookup(core, totals.filter("living > 0"), ["cell"])
    count_expr = "if(at_home, present - copies, living)"
    return joined.selectExpr("id AS node", f"{count_expr} AS n_links", "other")


def _find_matches(
    routed: DataFrame, width: int, threshold: float, dimension: int, tile_rows: int
) -> DataFrame:
    """Match each vector against the vectors indexed in the cells it probes."""
    base_columns = ["id", "copies", "home", "vector"]
    with_home = with_expressions(routed, home="route[0][0]")
    assignments = explode_route(
        with_expressions(with_home, route="array(array(home))"), width
    )
    probes = explode_route(with_home, width)

    def verify_tile(indexed_tile: pa.Table, query_tile: pa.Table) -> pa.Table:
        return _verify_candidates(indexed_tile, query_tile, threshold, dimension)

    pivots = _compute_pivots(assignments, dimension, min(tile_rows, BLOCK_ROWS))
    if not pivots.facts["rows"]:
        return compare_in_districts(
            assignments, probes, verify_tile, _MATCH_SCHEMA, tile_rows
        )
    assignments, probes = (
        _split_core_and_rim(df, pivots, threshold) for df in (assignments, probes)
    )
    # Partition each district's core vectors separately, so only rim queries are compared with them.
    indexed = assignments.selectExpr(
        *base_columns, "2 * district + size(core) AS district", "cells"
    )
    stack_expr = (
        "stack(2, 2 * district, cells, 2 * district + 1, rim) AS (district, cells)"
    )
    queries = probes.selectExpr(*base_columns, stack_expr).filter("size(cells) > 0")
    verified = compare_in_districts(
        indexed, queries, verify_tile, _MATCH_SCHEMA, tile_rows
    )
    core = probes.selectExpr("id", "copies", "home", "explode(core) AS cell")
    core = materialise(with_expressions(core, at_home="cell = home"))
    return verified.unionByName(_count_core_matches(core))


def _deduplicate_vectors(hashed: DataFrame) -> DataFrame:
    """Deduplicate by ``digest``, adding a ``node`` id, a count of ``copies`` and ``first_id``."""
    agg_exprs = "first(vector) AS vector", "count(1) AS copies", "min(id) AS first_id"
    deduplicated = aggregate(hashed, ["digest"], *agg_exprs)
    return materialise(deduplicated.withColumn("node", monotonically_increasing_id()))


def near_duplicate_vectors(
    df: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    *,
    threshold: float = 0.95,
    target_recall: float = 0.995,
    cell_rows: int = 256,
    sample_size: int = 16_384,
    tile_rows: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Cluster near-duplicates, returning ``id``, ``n_links``, ``component_id`` and ``kept`` per row.

    Rows match if their cosine similarity is found to be at least ``threshold``. ``component_id``
    is the smallest id in the connected component, and a row is ``kept`` if that is its own id. The
    codebooks are fitted on at most ``sample_size`` vectors, targeting about ``cell_rows`` rows per
    cell, and all rows are indexed. ``target_recall`` applies to pairs exactly at the threshold;
    closer pairs are missed far less often and identical ones never. A target of 1 probes every
    cell. A task holds about ``tile_rows`` indexed vectors and as many queries, by default four
    million vector elements of each.

    Only vectors of the same dimension are compared. NULL, zero and non-finite vectors match
    nothing. Duplicate rows match each other and get the same result. Rows with a NULL id are
    included, but a component's id is NULL only if all its ids are. No other column is read, and
    empty input returns no rows.
    """
    require(0 < threshold < 1, "the threshold must lie between 0 and 1")
    require(0 < target_recall <= 1, "the target recall must be above 0 and at most 1")

    def cluster_vectors(dimension: int, vectors: DataFrame) -> DataFrame:
        nodes = _deduplicate_vectors(vectors)
        raw_sample = sample_rows(nodes.select("vector"), sample_size, seed)
        sample = normalise_vectors(raw_sample["vector"], dimension)
        n_nodes = nodes.count()
        rows_per_tile = tile_size(dimension, tile_rows)
        index = MultiIndex.fit(
            sample, n_nodes / cell_rows, threshold, target_recall, seed
        )
        zoning = Zoning.fit(index, n_nodes / district_size(rows_per_tile))

        route_udf = chunked_udf(
            lambda values: zoning.routes(normalise_vectors(values, dimension)),
            ROUTE_TYPE,
        )
        node_vectors = nodes.selectExpr("node AS id", "copies", "vector")
        routed = materialise(node_vectors.withColumn("route", route_udf("vector")))
        matches = materialise(
            _find_matches(routed, zoning.width, threshold, dimension, rows_per_tile)
        )
        labels = connected_components(matches.select("node", "other"))
        degrees = matches.groupBy("node").agg(F.sum("n_links").alias("found"))
        return assign_component_ids(
            nodes.drop("vector").join(degrees, "node", "left"), labels
        )

    validated = validate_vectors(df, id_column, vector_column)
    hashed = validated.withColumn(
        "digest", when(col("vector").isNotNull(), digest("vector"))
    )
    results = [cluster_vectors(*group) for group in split_by_dimension(hashed).items()]
    if not results:
        return validated.selectExpr(
            "id", "0L AS n_links", "id AS component_id", "true AS kept"
        )
    return (
        hashed.join(union_all(results), "digest", "left")
        .selectExpr(
            "id",
            "coalesce(copies - 1, 0) + coalesce(found, 0) AS n_links",
            "coalesce(component_id, id) AS component_id",
        )
        .withColumn("kept", expr("id <=> component_id"))
    )
