"""Lloyd's k-means in integer arithmetic, sharded by dimension.

The vectors form a block matrix, partitioned into row strips and column shards. The task for each
block reads only its slice of the centroids and computes partial squared distances. The partials
for a strip are summed with ``reduceByKey``, and each row is assigned to its nearest centroid. The
assignments are then cogrouped with the strip's blocks, and each shard averages its own columns.

Blocks are shuffled only once, and no task holds a full centroid. All sums are exact, so the
result is independent of block boundaries, partitioning and row order.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, SparkContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, monotonically_increasing_id, sha2, size

from tallygrove.llm.fixed_point import (
    MAX_LONG,
    finite_vectors,
    from_bytes,
    max_abs,
    downcast_integers,
    exact_product_dtype,
    quantise,
    rebatch_vectors,
    clip_to_int64,
    to_bytes,
)
from tallygrove.llm.tables import scratch_table, materialise
from tallygrove.llm.texts import limit_arrow_batch_size
from tallygrove.operators.frames import aggregate, create_local_frame, union_all
from tallygrove.settings import task_count
from tallygrove.validation import require

_BLOCK_KEY = ("strip", "shard")
_STRIP_SCHEMA = "ids ARRAY<BIGINT>, n_rows BIGINT, magnitude BIGINT"
_TOTALS_SCHEMA = "shard BIGINT, cluster BIGINT, n BIGINT, sums ARRAY<DECIMAL(38, 0)>"
_ASSIGNMENT_SCHEMA = "strip BIGINT, cluster ARRAY<INT>, distance ARRAY<BIGINT>"

# Upper bound on the average number of blocks per task.
_BLOCKS_PER_TASK = 8


def _split_into_blocks(
    vectors: DataFrame, scale: float, splits: Sequence[int], strip_size: int
) -> DataFrame:
    """Return one row per strip of vectors, with a ``block_<shard>`` column for each shard."""
    block_columns = [f"block_{shard}" for shard in range(len(splits) + 1)]

    def build_strips(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_vectors(batches, strip_size):
            matrix = quantise(batch["vector"], scale)
            strip = {
                "ids": pa.ListArray.from_arrays([0, batch.num_rows], batch["id"]),
                "n_rows": [batch.num_rows],
                "magnitude": [max_abs(matrix)],
                **{
                    name: [to_bytes(block)]
                    for name, block in zip(block_columns, np.hsplit(matrix, splits))
                },
            }
            yield pa.record_batch(strip)

    limit_arrow_batch_size(vectors.sparkSession)
    schema = ", ".join([_STRIP_SCHEMA, *(f"{name} BINARY" for name in block_columns)])
    return vectors.mapInArrow(build_strips, schema).withColumn(
        "strip", monotonically_increasing_id()
    )


def partial_distances(
    block: np.ndarray, centroids: np.ndarray, int_dtype: type
) -> np.ndarray:
    """Compute the squared distance from each row to each centroid over one shard's columns."""
    product_dtype = exact_product_dtype(block, centroids)
    products = block.astype(product_dtype) @ centroids.astype(product_dtype).T
    products = products if product_dtype is object else products.astype(np.int64)
    row_sq_norms, centroid_sq_norms = (
        (x.astype(int_dtype) ** 2).sum(axis=1) for x in (block, centroids)
    )
    return row_sq_norms[:, None] - 2 * products.astype(int_dtype) + centroid_sq_norms


def _cluster_totals(stored: pa.Table, chosen: pa.Table) -> pa.Table:
    """Compute the row count and column sums for each cluster present in a block."""
    block, labels = (
        from_bytes(col[0].as_py()) for col in (stored["block"], chosen["nearest"])
    )
    int_dtype = np.int64 if len(block) * max_abs(block) <= MAX_LONG else object
    order = np.argsort(labels, kind="stable")
    clusters, starts, counts = np.unique(
        labels[order], return_index=True, return_counts=True
    )
    sums = np.add.reduceat(block[order].astype(int_dtype), starts).tolist()
    totals = {
        "shard": np.full(len(clusters), stored["shard"][0].as_py()),
        "cluster": clusters.astype(np.int64),
        "n": counts,
        "sums": pa.array(sums, pa.list_(pa.decimal128(38))),
    }
    return pa.table(totals)


@contextmanager
def _broadcast_each(
    context: SparkContext, slices: list[np.ndarray]
) -> Iterator[list[Broadcast]]:
    """Broadcast each slice separately so that tasks fetch only the slices their blocks need."""
    broadcasts = [context.broadcast(centroid_slice) for centroid_slice in slices]
    try:
        yield broadcasts
    finally:
        for broadcast in broadcasts:
            broadcast.unpersist()


@dataclass(frozen=True)
class _BlockMatrix:
    """Matrix blocks in two layouts.

    In ``by_shard``, each task reads a single shard's column. ``by_key`` is partitioned by block
    key and cached. ``integer`` is a dtype wide enough for any squared distance between rows.
    """

    by_shard: RDD
    by_key: DataFrame
    tasks: int
    integer: type

    @classmethod
    def load(cls, strips: DataFrame, n_shards: int, dimension: int) -> "_BlockMatrix":
        n_strips, max_magnitude = strips.selectExpr(
            "count(1)", "max(magnitude)"
        ).first()
        int_dtype = (
            np.int64 if dimension * (2 * max_magnitude) ** 2 <= MAX_LONG else object
        )
        min_tasks = n_strips * n_shards // _BLOCKS_PER_TASK
        n_tasks = max(min(n_strips, task_count(strips.sparkSession)), min_tasks)
        blocks = union_all(
            strips.selectExpr("strip", f"{shard} AS shard", f"block_{shard} AS block")
            for shard in range(n_shards)
        )
        return cls(
            blocks.rdd,
            blocks.repartition(n_tasks, *_BLOCK_KEY).persist(),
            n_tasks,
            int_dtype,
        )

    def distances(self, slices: list[Broadcast]) -> RDD:
        """Compute the squared distance from each row to each centroid, keyed by strip."""
        int_dtype = self.integer

        def compute_block_distances(row: tuple) -> tuple[int, np.ndarray]:
            strip, shard, block = row
            block_distances = partial_distances(
                from_bytes(block), slices[shard].value, int_dtype
            )
            return strip, downcast_integers(block_distances)

        def add_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            return downcast_integers(left.astype(int_dtype) + right.astype(int_dtype))

        # Strip ids differ mostly in their high bits; hashing a tuple mixes those in to avoid skew.
        partials = self.by_shard.map(compute_block_distances)
        return partials.reduceByKey(
            add_distances, self.tasks, lambda strip: hash((strip,))
        )

    def moved(self, slices: list[np.ndarray]) -> list[np.ndarray]:
        """Run one k-means iteration: assign every row and return the updated centroid slices."""
        spark = self.by_key.sparkSession
        with _broadcast_each(spark.sparkContext, slices) as broadcasts:
            labels_rdd = self.distances(broadcasts).mapValues(
                lambda dists: to_bytes(dists.argmin(axis=1))
            )
            labels_df = spark.createDataFrame(
                labels_rdd, "strip BIGINT, nearest BINARY"
            )
            shard_labels = labels_df.selectExpr(
                "*", f"explode(sequence(0, {len(slices) - 1})) AS shard"
            )
            cogrouped = self.by_key.groupBy(*_BLOCK_KEY).cogroup(
                shard_labels.groupBy(*_BLOCK_KEY)
            )
            means = _floored_means(
                cogrouped.applyInArrow(_cluster_totals, _TOTALS_SCHEMA)
            ).collect()
        labels_rdd.cleanShuffleDependencies()
        updated_slices = [centroid_slice.copy() for centroid_slice in slices]
        for shard, cluster, axis, mean in means:
            updated_slices[shard][cluster, axis] = mean
        return updated_slices


def _floored_means(totals: DataFrame) -> DataFrame:
    """Compute the floored mean of each non-empty cluster for each shard and axis."""
    axis_totals = totals.selectExpr(
        "shard", "cluster", "n", "posexplode(sums) AS (axis, total)"
    )
    floored_mean = "sum(total) DIV sum(n) - INT(sum(total) % sum(n) < 0) AS mean"
    return aggregate(axis_totals, ["shard", "cluster", "axis"], floored_mean)


def _assign_clusters(item: tuple) -> tuple[int, list[int], list[int]]:
    strip, distances = item
    return (
        strip,
        distances.argmin(axis=1).tolist(),
        clip_to_int64(distances.min(axis=1)).tolist(),
    )


def _init_centroids(vectors: DataFrame, k: int, scale: float, seed: int) -> np.ndarray:
    sort_key = sha2(concat(lit(f"{seed}:"), F.col("id").cast("string")), 256)
    sample = vectors.orderBy(sort_key.asc_nulls_last(), "vector").limit(k).toArrow()
    return quantise(sample["vector"].combine_chunks(), scale)


@dataclass(frozen=True)
class Clustering:
    """A fitted k-means clustering.

    ``centroids`` is an integer matrix with one row per cluster. ``assignments`` has the columns
    ``id``, ``cluster`` and ``distance``.
    """

    centroids: np.ndarray
    assignments: DataFrame

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        k: int,
        dimension: int,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        *,
        scale: float = 1,
        rounds: int = 10,
        seed: int = 0,
        shard_columns: int = 16,
        block_size: int = 1 << 20,
    ) -> "Clustering":
        """Cluster vectors of length ``dimension``, quantising each value as ``floor(scale * x)``.

        Centroids are initialised to the ``k`` vectors with the lowest SHA-256 of ``<seed>:<id>``,
        or to all vectors if there are fewer than ``k``. Each iteration updates every centroid to
        the floored mean of its assigned vectors. Ties go to the lowest cluster index, and empty
        clusters keep their centroid. Vectors are reassigned after the final iteration. Distances
        are squared and capped at the maximum bigint.

        Vectors that are NULL, have the wrong length, or contain NULL or non-finite values are
        dropped. Duplicate rows are kept, and rows with a NULL id are sampled last. Other columns
        are ignored regardless of their names, and empty input produces no centroids and no rows.

        Each block has ``shard_columns`` columns, and a block and its distances hold roughly
        ``block_size`` values. Only the ``k * dimension`` centroid values are collected to the
        driver.
        """
        require(
            min(k, dimension, shard_columns, block_size) >= 1,
            "sizes must be at least 1",
        )
        require(
            scale > 0 and rounds >= 0,
            "the scale must be positive, and rounds not negative",
        )
        spark = rows.sparkSession
        context = rows.sparkSession.sparkContext
        finite_df = finite_vectors(rows, id_column, vector_column)
        vectors = finite_df.filter(size("vector") == dimension)
        initial_centroids = _init_centroids(vectors, k, scale, seed)
        if len(initial_centroids) == 0:
            empty_df = create_local_frame(
                spark, [], "id BIGINT, cluster INT, distance BIGINT"
            )
            return cls(initial_centroids.reshape(0, dimension), empty_df)

        splits = list(range(shard_columns, dimension, shard_columns))
        slices = np.hsplit(initial_centroids, splits)
        strip_size = math.ceil(block_size / max(shard_columns, k)) * (dimension + 1)
        with scratch_table(
            _split_into_blocks(vectors, scale, splits, strip_size)
        ) as strips:
            matrix = _BlockMatrix.load(strips, len(slices), dimension)
            try:
                for _ in range(rounds):
                    previous_slices, slices = slices, matrix.moved(slices)
                    if all(map(np.array_equal, previous_slices, slices)):
                        break
                with _broadcast_each(context, slices) as broadcasts:
                    labels_rdd = matrix.distances(broadcasts).map(_assign_clusters)
                    labels_df = spark.createDataFrame(
                        labels_rdd, _ASSIGNMENT_SCHEMA, verifySchema=False
                    )
                    joined_df = labels_df.join(
                        strips.selectExpr("strip", "ids AS id"), "strip"
                    )
                    assignments = joined_df.selectExpr(
                        "inline(arrays_zip(id, cluster, distance))"
                    )
                    return cls(np.hstack(slices), materialise(assignments))
            finally:
                matrix.by_key.unpersist()

    def clusters(self) -> DataFrame:
        """Return each ``cluster`` with ``centroid``, ``size`` and ``inertia`` (total distance)."""
        records = [
            {"cluster": i, "centroid": row}
            for i, row in enumerate(self.centroids.tolist())
        ]
        spark = self.assignments.sparkSession
        totals = aggregate(
            self.assignments,
            ["cluster"],
            "count(1) AS size",
            f"coalesce(try_sum(distance), {MAX_LONG}) AS inertia",
        )
        centroids = create_local_frame(
            spark, records, "cluster INT, centroid ARRAY<BIGINT>"
        )
        return centroids.join(totals, "cluster", "left").fillna(0)
