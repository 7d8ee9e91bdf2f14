"""Test sharded k-means against an in-memory implementation of Lloyd's algorithm."""

import hashlib
import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallygrove.llm import jobs
from tallygrove.llm.clustering import Clustering
from tests.llm.corpus import INVALID_VECTORS, make_vectors_df, with_conflicting_columns
from tests.support import data_dir, append_file, records


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_kmeans(
    rows: list[tuple], k: int, dimension: int, scale: int, rounds: int, seed: int
) -> tuple:
    """Return the final centroids and the sorted (id, cluster, squared distance) assignments."""
    valid_rows = [
        (vec_id, [math.floor(scale * x) for x in vector])
        for vec_id, vector in sorted(rows, key=lambda row: sha256(f"{seed}:{row[0]}"))
        if vector is not None and len(vector) == dimension
        if all(x is not None and math.isfinite(x) for x in vector)
    ]
    points = np.array([vector for _, vector in valid_rows], object)
    centroids = points[:k].copy()
    for remaining_rounds in reversed(range(rounds + 1)):
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        for cluster in set(nearest) if remaining_rounds else ():
            members = points[nearest == cluster]
            centroids[cluster] = members.sum(axis=0) // len(members)
    ids = [vec_id for vec_id, _ in valid_rows]
    return centroids.tolist(), sorted(
        zip(ids, nearest.tolist(), distances.min(axis=1).tolist())
    )


@pytest.mark.parametrize(("shard_columns", "block_size"), [(3, 100), (8, 10_000)])
def test_matches_reference_regardless_of_shard_and_block_size(
    spark, shard_columns, block_size
):
    rng = np.random.default_rng(1)
    vectors = [
        *rng.normal(size=(160, 8)).tolist(),
        *[[-0.3] * 8] * 80,
        *INVALID_VECTORS,
    ]
    rows = [*enumerate(vectors, -5), *[(7, vectors[12])] * 4]
    vectors_df = with_conflicting_columns(make_vectors_df(spark, rows)).repartition(3)
    options = {"scale": 4, "rounds": 3, "seed": 5}
    sharding_options = {"shard_columns": shard_columns, "block_size": block_size}
    model = Clustering.fit(vectors_df, 9, 8, **options, **sharding_options)
    assert (model.centroids.tolist(), records(model.assignments)) == reference_kmeans(
        rows, 9, 8, **options
    )


def test_breaks_ties_by_lowest_cluster_id_and_retains_empty_clusters(spark):
    vectors_df = make_vectors_df(
        spark, [(1, [2.5, -0.5]), (2, [2.5, -0.5]), (None, [9.0, 9.0])]
    )
    model = Clustering.fit(vectors_df, 8, 2, shard_columns=1)
    assert records(model.assignments) == [(None, 2, 0), (1, 0, 0), (2, 0, 0)]
    assert records(model.clusters()) == [
        (0, [2, -1], 2, 0),
        (1, [2, -1], 0, 0),
        (2, [9, 9], 1, 0),
    ]


def test_large_values_are_assigned_exactly_and_distances_saturate_at_int64_max(spark):
    rows = list(
        enumerate([[sign * 2.0**bits, 1.0] for sign in (-1, 1) for bits in (3, 40, 60)])
    )
    centroids, assignments = reference_kmeans(rows, 2, 2, scale=1, rounds=2, seed=0)
    model = Clustering.fit(
        make_vectors_df(spark, rows), 2, 2, rounds=2, shard_columns=1
    )
    assert model.centroids.tolist() == centroids
    assert records(model.assignments) == [
        (*row[:2], min(row[2], 2**63 - 1)) for row in assignments
    ]
    assert records(model.clusters(), "max(inertia)") == [(2**63 - 1,)]


def test_job_reports_inertia_and_centroid_digests(spark):
    table = pq.read_table(f"{data_dir('sf0.001')}/embeddings.parquet")
    rows = list(zip(table["vec_id"].to_pylist(), table["embedding"].to_pylist()))
    centroids, assignments = reference_kmeans(
        rows, 8, 64, scale=1024, rounds=10, seed=3
    )
    inertia = [
        sum(distance for _, cluster, distance in assignments if cluster == n)
        for n in range(8)
    ]
    digests = [sha256(",".join(map(str, centroid))) for centroid in centroids]
    expected = [
        (*row, inertia[row[1]], sum(inertia), digests[row[1]]) for row in assignments
    ]
    assert records(jobs.cluster_embeddings(spark, data_dir("sf0.001"))) == expected


def test_empty_input_returns_no_rows(spark, tmp_path):
    append_file(tmp_path, "embeddings", make_vectors_df(spark, []).toArrow())
    result_df = jobs.cluster_embeddings(spark, str(tmp_path))
    assert result_df.count() == 0
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        *["bigint"] * 3,
        "string",
    ]
