"""Exact maximum inner product search using tiled matrix multiplication.

The corpus is packed once into shards, and the queries into blocks; both are integer matrices of
bounded size. Each shard-block pair is multiplied in tiles that fit the CPU cache, keeping only each
query's top k scores per tile. This gives one top-k list per shard and query, and the lists are
combined in a tree merge with bounded fan-in.

As in any exact search, compute cost grows with the product of the two input sizes. However, the
full score matrices are never shuffled, and no task or group depends on the vector distribution.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallygrove.functions.draws import hash_bucket
from tallygrove.llm.fixed_point import (
    finite_vectors,
    from_bytes,
    exact_product_dtype,
    quantise,
    rebatch_vectors,
    clip_to_int64,
    to_bytes,
)
from tallygrove.llm.tables import materialise
from tallygrove.llm.texts import limit_arrow_batch_size, record
from tallygrove.operators.frames import aggregate, with_expressions
from tallygrove.operators.joins import MeasuredTable, checkpoint_and_measure
from tallygrove.settings import task_count
from tallygrove.validation import require

_PACKED_SCHEMA = "first_id BIGINT, ids BINARY, matrix BINARY"

# The loss is the negated score, so sorting these structs ascending gives the result order.
_TOP_K_SCHEMA = (
    "query_id BIGINT, shard BIGINT, best ARRAY<STRUCT<loss: BIGINT, id: BIGINT>>"
)

# Number of queries and candidates per matrix product.
_TILE_QUERIES = 128
_TILE_CANDIDATES = 4096

# Maximum number of tasks for the join of shards and query blocks.
_MAX_TASKS = 200_000


def _deduplicate_by_id(
    rows: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    valid = finite_vectors(rows, id_column, vector_column).filter("id IS NOT NULL")
    return aggregate(valid, ["id"], "min(vector) AS vector")


def _pack(vectors: DataFrame, scale: float, size: int) -> DataFrame:
    """Pack vectors into quantised matrices of about ``size`` components, with rows sorted by id."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_vectors(batches, size):
            # Bucket vectors by length so that zero-padding at most doubles a matrix's size.
            length_buckets = np.frexp(batch["vector"].value_lengths().to_numpy())[1]
            for bucket in np.unique(length_buckets):
                group = batch.filter(length_buckets == bucket).sort_by("id")
                ids = group["id"].to_numpy()
                matrix = quantise(group["vector"], scale)
                packed = {
                    "first_id": ids[:1],
                    "ids": [to_bytes(ids)],
                    "matrix": [to_bytes(matrix)],
                }
                yield pa.record_batch(packed)

    limit_arrow_batch_size(vectors.sparkSession)
    return vectors.mapInArrow(pack_batches, _PACKED_SCHEMA)


def _pop_top_k(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Pop each row's top ``k`` scores from a tile and return them with their column indices.

    A few argmax passes are cheaper than sorting and preserve the order of ties.
    """
    scores = clip_to_int64(scores) if scores.dtype == object else scores
    sentinel = np.iinfo(np.int64).min if scores.dtype == np.int64 else -np.inf
    rows = np.arange(len(scores))
    top_scores, columns = np.empty((2, len(scores), min(k, scores.shape[1])), np.int64)
    for rank in range(top_scores.shape[1]):
        columns[:, rank] = max_columns = scores.argmax(axis=1)
        top_scores[:, rank] = scores[rows, max_columns]
        scores[rows, max_columns] = sentinel
    return top_scores, columns


def top_k_in_shard(
    queries: np.ndarray, shard: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top ``k`` inner products and their rows; ties go to the first row."""
    width = min(queries.shape[1], shard.shape[1])
    dtype = exact_product_dtype(queries[:, :width], shard[:, :width])
    queries, shard = (matrix[:, :width].astype(dtype) for matrix in (queries, shard))
    starts = range(0, len(shard), _TILE_CANDIDATES)
    scores = []
    rows = []
    for query_batch in np.array_split(queries, math.ceil(len(queries) / _TILE_QUERIES)):
        tiles = [
            _pop_top_k(query_batch @ shard[start : start + _TILE_CANDIDATES].T, k)
            for start in starts
        ]
        top_scores, positions = _pop_top_k(
            np.hstack([tile_scores for tile_scores, _ in tiles]), k
        )
        candidate_rows = np.hstack(
            [start + columns for start, (_, columns) in zip(starts, tiles)]
        )
        scores.append(top_scores)
        rows.append(np.take_along_axis(candidate_rows, positions, axis=1))
    return np.vstack(scores), np.vstack(rows)


def _top_k_candidates(pairs: DataFrame, k: int) -> DataFrame:
    """Find each query's top ``k`` candidates in every shard-block pair."""

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in zip(*batch.to_pydict().values()):
                ids, shard, query_ids, queries = map(from_bytes, pair)
                scores, rows = top_k_in_shard(queries, shard, k)
                entries = record(
                    loss=-scores.ravel(), id=ids[rows].ravel().astype(np.int64)
                )
                offsets = np.arange(len(queries) + 1) * scores.shape[1]
                candidates = {
                    "query_id": query_ids.astype(np.int64),
                    "shard": np.full(len(queries), ids[0], np.int64),
                    "best": pa.ListArray.from_arrays(offsets, entries),
                }
                yield pa.record_batch(candidates)

    return pairs.select("ids", "matrix", "query_ids", "queries").mapInArrow(
        search_batches, _TOP_K_SCHEMA
    )


def _tree_merge(candidates: DataFrame, n_shards: int, k: int, fan_in: int) -> DataFrame:
    """Merge per-shard top-k lists into one per query, about ``fan_in`` lists at a time."""
    merge_expr = f"slice(sort_array(flatten(collect_list(best))), 1, {k}) AS best"
    n_branches = n_shards
    candidates = with_expressions(candidates, branch=hash_bucket("shard", n_branches))
    while n_branches > 1:
        n_branches = math.ceil(n_branches / fan_in)
        rebucketed = with_expressions(candidates, branch=f"branch % {n_branches}")
        candidates = aggregate(rebucketed, ["query_id", "branch"], merge_expr)
    return candidates


@dataclass(frozen=True)
class ExactIndex:
    """A reusable search index over a corpus materialised as ``n_shards`` integer matrices."""

    shards: DataFrame
    n_shards: int
    scale: float
    shard_size: int

    @classmethod
    def build(
        cls,
        rows: DataFrame,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        *,
        scale: float = 1,
        shard_size: int = 1 << 22,
    ) -> "ExactIndex":
        """Quantise components to ``floor(scale * x)`` and pack about ``shard_size`` per shard.

        Rows with a NULL id, a NULL vector, or a NULL or non-finite component are dropped; zero and
        empty vectors are kept. Rows are deduplicated by id, keeping the minimum vector. Other
        columns are ignored regardless of their names, and an empty input produces an index that
        returns no results.
        """
        require(
            scale > 0 and shard_size >= 1,
            "the scale and the shard size must be positive",
        )
        shards = materialise(
            _pack(_deduplicate_by_id(rows, id_column, vector_column), scale, shard_size)
        )
        return cls(shards, shards.count(), scale, shard_size)

    def search(
        self,
        queries: DataFrame,
        k: int,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        *,
        skip_own_id: bool = True,
        fan_in: int = 64,
    ) -> DataFrame:
        """Return the top ``k`` per query as ``query_id``, ``rank``, ``neighbour_id``, ``score``.

        Queries are preprocessed as in ``build``. The score is the integer inner product, with the
        shorter vector zero-padded and the result clipped to the bigint range. Ranks start at 1,
        ties go to the smaller id, and a query with fewer than ``k`` candidates returns them all.
        ``skip_own_id`` excludes the row with the query's own id. Neither the shard size nor
        ``fan_in``, the number of lists merged at a time, affects the result.
        """
        require(
            k >= 1 and fan_in >= 2, "k must be at least 1, and the fan-in at least 2"
        )
        unique_queries = checkpoint_and_measure(
            _deduplicate_by_id(queries, id_column, vector_column),
            size="sum(size(vector))",
        )
        lanes = max(1, math.ceil((unique_queries.facts["size"] or 0) / self.shard_size))
        blocks = _pack(
            unique_queries.frame.repartition(lanes), self.scale, self.shard_size
        ).selectExpr(
            f"spark_partition_id() % {lanes} AS lane",
            "ids AS query_ids",
            "matrix AS queries",
        )
        # Fetch one extra candidate so the self-match can be filtered out after the merge.
        n_candidates = k + skip_own_id
        candidates = _top_k_candidates(
            self._meetings(checkpoint_and_measure(blocks), lanes), n_candidates
        )
        merged = _tree_merge(candidates, max(self.n_shards, 1), n_candidates, fan_in)
        neighbours = (
            "filter(best, found -> found.id != query_id)" if skip_own_id else "best"
        )
        return merged.selectExpr(
            "query_id", f"posexplode(slice({neighbours}, 1, {k}))"
        ).selectExpr(
            "query_id",
            "pos + 1 AS rank",
            "col.id AS neighbour_id",
            "-col.loss AS score",
        )

    def _meetings(self, blocks: MeasuredTable, lanes: int) -> DataFrame:
        """Cross join shards with query blocks. Shards are not shuffled if the blocks are small."""
        shards = with_expressions(
            self.shards, lane=f"explode(sequence(0, {lanes - 1}))"
        )
        if blocks.small:
            return shards.join(blocks.hint(blocks.frame), "lane")
        target_tasks = 4 * task_count(shards.sparkSession)
        n_stripes = max(1, min(self.n_shards, math.ceil(target_tasks / lanes)))
        n_partitions = min(lanes * n_stripes, _MAX_TASKS)
        join_keys = ["lane", "stripe"]
        salted = with_expressions(shards, stripe=hash_bucket("first_id", n_stripes))
        replicated = with_expressions(
            blocks.frame, stripe=f"explode(sequence(0, {n_stripes - 1}))"
        )
        left, right = (
            df.repartition(n_partitions, *join_keys) for df in (salted, replicated)
        )
        return left.join(right.hint("shuffle_hash"), join_keys)
