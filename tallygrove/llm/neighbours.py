"""Approximate nearest neighbour search by cosine similarity, using cross-polytope LSH.

Each hash randomly rotates a unit vector and returns the nearest signed axis. The rotation is
approximated by three rounds of sign flips and fast Hadamard transforms. A query probes its own
bucket and the next closest buckets in each table, and all candidates are ranked exactly
(Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015).

The probe count is tuned empirically: a sample of the rows is searched by brute force, and the
index uses the fewest probes that reach the target recall on that sample. The speedup therefore
depends on the data. It is large when neighbours are much closer than other rows, and small on
unstructured vectors.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import dense_rank, desc

from tallygrove.llm.districts import (
    ROUTE_TYPE,
    explode_route,
    blocks,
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
from tallygrove.llm.texts import chunked_udf
from tallygrove.operators.frames import union_all
from tallygrove.validation import require

_CANDIDATE_SCHEMA = "query_id BIGINT, id BIGINT, score DOUBLE"

# With fewer buckets, a single probe changes recall too much to tune it to a target.
_MIN_BUCKETS = 16

# Maximum difference between a matrix-product score and the reported score.
_ROUNDING_TOLERANCE = 1e-12


def hadamard(matrix: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each row. Width must be a power of two."""
    n_rows, width = matrix.shape
    for level in range(width.bit_length() - 1):
        halves = matrix.reshape(n_rows, width >> (level + 1), 2, 1 << level)
        first, second = halves[:, :, 0], halves[:, :, 1]
        matrix = np.stack([first + second, first - second], axis=2).reshape(
            n_rows, width
        )
    return matrix / math.sqrt(width)


def _best(scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of each row's top ``count`` scores, in descending order."""
    order = np.argsort(-scores, axis=1, kind="stable")[:, :count]
    return order, np.take_along_axis(scores, order, axis=1)


@dataclass(frozen=True)
class CrossPolytopeHash:
    """Hashes unit vectors into ``tables`` independent tables of ``2 ** bits`` buckets each.

    A bucket id concatenates as many hashes as ``bits`` requires; the last may use fewer axes.
    """

    dimension: int
    bits: int
    tables: int
    seed: int

    @property
    def buckets(self) -> int:
        return 1 << self.bits

    def rotate(self, unit_vectors: np.ndarray, table: int, hash_idx: int) -> np.ndarray:
        width = 1 << (self.dimension - 1).bit_length()
        rotated = np.pad(unit_vectors, [(0, 0), (0, width - self.dimension)])
        for signs in np.random.default_rng([self.seed, table, hash_idx]).choice(
            [-1, 1], (3, width)
        ):
            rotated = hadamard(rotated * signs)
        return rotated

    def _probe_table(
        self, unit_vectors: np.ndarray, table: int, probes: int
    ) -> np.ndarray:
        bits_per_hash = (self.dimension - 1).bit_length() + 1
        buckets = np.full((len(unit_vectors), 1), table)
        scores = np.zeros((len(unit_vectors), 1))
        for hash_idx, used_bits in enumerate(range(0, self.bits, bits_per_hash)):
            bits = min(bits_per_hash, self.bits - used_bits)
            axes = self.rotate(unit_vectors, table, hash_idx)[:, : 1 << (bits - 1)]
            vertices, vertex_scores = _best(np.hstack([axes, -axes]), probes)
            # The i-th best prefix with the j-th best vertex is dominated by i * j - 1 other pairs.
            ranks = np.outer(
                np.arange(buckets.shape[1]) + 1, np.arange(vertices.shape[1]) + 1
            )
            prefix_idx, vertex_idx = np.nonzero(ranks <= probes)
            extended = (buckets[:, prefix_idx] << bits) | vertices[:, vertex_idx]
            order, scores = _best(
                scores[:, prefix_idx] + vertex_scores[:, vertex_idx], probes
            )
            buckets = np.take_along_axis(extended, order, axis=1)
        return buckets

    def probe(self, vectors: pa.Array | pa.ChunkedArray, probes: int) -> np.ndarray:
        """Return bucket ids by vector, table and probe rank. The vector's own bucket is first."""
        unit_vectors = normalise_vectors(vectors, self.dimension)
        by_table = [
            self._probe_table(unit_vectors, table, probes)
            for table in range(self.tables)
        ]
        return np.stack(by_table, axis=1)

    def in_districts(self, vectors: DataFrame, probes: int, width: int) -> DataFrame:
        """Explode each row into one row per district (range of ``width`` buckets) that it probes.

        Buckets in a district share a hash prefix, so a vector's probes cluster in few districts.
        """

        def build_routes(values: pa.Array) -> pa.Array:
            buckets = self.probe(values, probes)
            vector_idx = np.repeat(np.arange(len(values)), math.prod(buckets.shape[1:]))
            return routes(len(values), vector_idx, buckets.ravel(), width)

        return explode_route(
            vectors.withColumn(
                "route", chunked_udf(build_routes, ROUTE_TYPE)("vector")
            ),
            width,
        )


def _top_k_indices(
    queries: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's top ``k`` scores, breaking ties by the smaller id."""
    order = np.lexsort((ids, -scores, queries))
    return order[
        np.arange(len(order)) - np.searchsorted(queries[order], queries[order]) < k
    ]


def _nearest(
    candidates: pa.Table,
    queries: pa.Table,
    block_pairs: Iterable[tuple[np.ndarray, np.ndarray]],
    k: int,
    dimension: int,
) -> tuple[pa.Table, np.ndarray]:
    """Return each query's top ``k`` candidates within ``block_pairs``, and their row indices."""
    candidate_vectors, query_vectors = (
        normalise_vectors(side["vector"], dimension) for side in (candidates, queries)
    )
    ids = candidates["id"].to_numpy()
    query_ids = queries["id"].to_numpy()
    cutoffs = np.full(len(query_vectors), -np.inf)
    block_results = [(ids[:0], ids[:0], np.zeros(0))]
    for candidate_block, query_block in block_pairs:
        not_self = query_ids[query_block, None] != ids[candidate_block]
        approx_scores = np.where(
            not_self,
            query_vectors[query_block] @ candidate_vectors[candidate_block].T,
            -np.inf,
        )
        if len(candidate_block) >= k:
            cutoffs[query_block] = np.maximum(
                cutoffs[query_block], np.partition(approx_scores, -k, axis=1)[:, -k]
            )
        rows, columns = np.nonzero(
            not_self
            & (approx_scores >= cutoffs[query_block, None] - _ROUNDING_TOLERANCE)
        )
        query_idx, candidate_idx = query_block[rows], candidate_block[columns]
        # Unlike a matrix product, this gives identical vectors identical scores in every block.
        scores = sum(
            query_vectors[query_idx, axis] * candidate_vectors[candidate_idx, axis]
            for axis in range(dimension)
        )
        top_k = _top_k_indices(query_idx, scores, ids[candidate_idx], k)
        block_results.append((query_idx[top_k], candidate_idx[top_k], scores[top_k]))
    query_idx, candidate_idx, scores = map(np.concatenate, zip(*block_results))
    # Deduplicate, since several hash tables may return the same candidate.
    _, unique_idx = np.unique(query_idx * len(ids) + candidate_idx, return_index=True)
    top_k = unique_idx[
        _top_k_indices(
            query_idx[unique_idx], scores[unique_idx], ids[candidate_idx[unique_idx]], k
        )
    ]
    result = {
        "query_id": query_ids[query_idx[top_k]],
        "id": ids[candidate_idx[top_k]],
        "score": scores[top_k],
    }
    return pa.table(result), candidate_idx[top_k]


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    """Keep each query's top ``k`` distinct candidates. Tasks prune locally before the shuffle."""
    nearest_first = Window.partitionBy("query_id").orderBy(desc("score"), "id")
    ranked = candidates.withColumn("rank", dense_rank().over(nearest_first)).filter(
        f"rank <= {k}"
    )
    return ranked.dropDuplicates(["query_id", "rank"])


def _exact_neighbours(
    vectors: DataFrame, sample: pa.Table, k: int, dimension: int
) -> pa.Table:
    """Return the exact neighbours of a small sample, with their vectors, by brute-force search."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in map(pa.table, batches):
            block_pairs = blocks(np.arange(table.num_rows), np.arange(sample.num_rows))
            neighbours, indices = _nearest(table, sample, block_pairs, k, dimension)
            neighbours = neighbours.append_column(
                table.field("vector"), table["vector"].take(indices)
            )
            yield from neighbours.to_batches()

    schema = f"{_CANDIDATE_SCHEMA}, vector {vectors.schema['vector'].dataType.simpleString()}"
    return _top_k_per_query(vectors.mapInArrow(search_partition, schema), k).toArrow()


def _tune_probe_count(
    hashing: CrossPolytopeHash,
    sample: pa.Table,
    ground_truth: pa.Table,
    target_recall: float,
) -> tuple[int, float]:
    """Return the fewest probes per table that meet the target on the sample, and their recall."""
    if ground_truth.num_rows == 0:
        return 1, 1.0
    index_by_id = {query_id: i for i, query_id in enumerate(sample["id"].to_pylist())}
    query_idx = [
        index_by_id[query_id] for query_id in ground_truth["query_id"].to_pylist()
    ]
    neighbour_buckets = hashing.probe(ground_truth["vector"], 1)
    probes = 16
    while True:
        hits = (
            hashing.probe(sample["vector"], probes)[query_idx] == neighbour_buckets
        ).any(axis=1)
        recalls = np.logical_or.accumulate(hits, axis=1).mean(axis=0)
        if recalls[-1] >= target_recall:
            probe_idx = int(np.argmax(recalls >= target_recall))
            return probe_idx + 1, float(recalls[probe_idx])
        probes *= 2


@dataclass(frozen=True)
class NeighbourIndex:
    """LSH index over ``size`` vectors, with ``recall`` measured on a sample at ``probes`` probes.

    It covers the most common vector dimension. Every other dimension has an index in ``others``.
    """

    vectors: DataFrame
    size: int
    hashing: CrossPolytopeHash
    k: int
    probes: int
    recall: float
    others: tuple["NeighbourIndex", ...] = ()

    @classmethod
    def build(
        cls,
        df: DataFrame,
        k: int,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        *,
        target_recall: float = 0.98,
        tables: int = 4,
        bucket_rows: int = 512,
        sample_size: int = 256,
        seed: int = 0,
    ) -> "NeighbourIndex":
        """Index all rows for top-``k`` search, with about ``bucket_rows`` rows per bucket.

        Recall is measured by querying at most ``sample_size`` rows against the full dataset. Rows
        with a NULL id or a NULL, zero or non-finite vector are excluded. Duplicate rows count
        once. No other column is read, and empty input produces an empty index.
        """
        require(k >= 1 and tables >= 1, "k and tables must be at least 1")
        require(
            0 < target_recall <= 1, "the target recall must be above 0 and at most 1"
        )

        def build_index(dimension: int, validated: DataFrame) -> "NeighbourIndex":
            # Ties go to the smaller id, so only k + 1 copies of a vector can ever be returned.
            hashed = validated.dropna().withColumn("digest", digest("vector"))
            copy_rank = dense_rank().over(Window.partitionBy("digest").orderBy("id"))
            eligible = hashed.withColumn("copy", copy_rank).filter(f"copy <= {k + 1}")
            vectors = materialise(
                eligible.dropDuplicates(["digest", "id"]).select("id", "vector")
            )
            size = vectors.count()
            bits = round(math.log2(max(size / bucket_rows, _MIN_BUCKETS)))
            hashing = CrossPolytopeHash(dimension, bits, tables, seed)
            sample = sample_rows(vectors, sample_size, seed)
            ground_truth = _exact_neighbours(vectors, sample, k, dimension)
            probes, recall = _tune_probe_count(
                hashing, sample, ground_truth, target_recall
            )
            return cls(vectors, size, hashing, k, probes, recall)

        validated = validate_vectors(df, id_column, vector_column)
        primary, *others = (
            build_index(*group)
            for group in (split_by_dimension(validated) or {1: validated}).items()
        )
        return replace(primary, others=tuple(others))

    def _probe(self, queries: DataFrame, probes: int, tile_rows: int) -> DataFrame:
        k, dimension = self.k, self.hashing.dimension

        def search_tile(indexed_tile: pa.Table, query_tile: pa.Table) -> pa.Table:
            return _nearest(
                indexed_tile,
                query_tile,
                iter_cell_blocks(indexed_tile, query_tile),
                k,
                dimension,
            )[0]

        target_width = (
            self.hashing.buckets * district_size(tile_rows) / max(self.size, 1)
        )
        width = 1 << max(0, round(math.log2(target_width)))
        indexed = self.hashing.in_districts(self.vectors, 1, width)
        routed_queries = self.hashing.in_districts(queries, probes, width)
        candidates = compare_in_districts(
            indexed, routed_queries, search_tile, _CANDIDATE_SCHEMA, tile_rows
        )
        return materialise(_top_k_per_query(candidates, k))

    def search(
        self,
        queries: DataFrame,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        *,
        tile_rows: int | None = None,
    ) -> DataFrame:
        """Return ``query_id``, 1-based ``rank``, ``neighbour_id`` and the exact cosine ``score``.

        A query is compared with vectors of the same dimension. Rows with the query's own id are
        excluded, and ties go to the smaller id. Queries that would be invalid for indexing return
        no rows. A query with fewer than ``k`` results is retried with more probes until it has
        ``k`` or has probed every bucket. A task holds about ``tile_rows`` indexed vectors and as
        many queries; this does not affect the result.
        """
        valid_queries = validate_vectors(queries, id_column, vector_column).dropna()
        return union_all(
            index._search(valid_queries, tile_rows) for index in (self, *self.others)
        )

    def _search(self, queries: DataFrame, tile_rows: int | None) -> DataFrame:
        tile_rows = tile_size(self.hashing.dimension, tile_rows)
        same_dimension = queries.filter(F.size("vector") == self.hashing.dimension)
        pending = materialise(same_dimension.distinct())
        probes = self.probes
        results = latest = self._probe(pending, probes, tile_rows)
        while probes < self.hashing.buckets:
            completed = latest.filter(f"rank = {self.k}").selectExpr("query_id AS id")
            pending = materialise(pending.join(completed, "id", "anti"))
            probes = 4 * probes
            if pending.isEmpty():
                break
            latest = self._probe(pending, probes, tile_rows)
            completed_results = results.join(
                pending.selectExpr("id AS query_id"), "query_id", "anti"
            )
            results = completed_results.unionByName(latest)
        return results.selectExpr("query_id", "rank", "id AS neighbour_id", "score")
