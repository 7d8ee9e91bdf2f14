"""Validation, normalisation and sampling helpers shared by the vector indexes."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, lit, size, xxhash64

from tallygrove.llm.tables import column
from tallygrove.operators.frames import with_expressions

_VALID_VECTOR_CONDITION = (
    "forall(vector, x -> x IS NOT NULL AND abs(double(x)) < double('inf'))"
    " AND exists(vector, x -> x <> 0)"
)


def validate_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Select ``id`` and ``vector`` for every row, replacing invalid vectors with NULL.

    A vector is valid if all its components are finite and at least one is non-zero.
    """
    vectors = df.select(
        column(id_column).cast("long").alias("id"),
        column(vector_column).alias("vector"),
    )
    return with_expressions(
        vectors, vector=f"if({_VALID_VECTOR_CONDITION}, vector, NULL)"
    )


def split_by_dimension(validated: DataFrame) -> dict[int, DataFrame]:
    """Split the valid rows by vector dimension, most frequent dimension first.

    Cosine similarity is only defined between vectors of the same dimension.
    """
    counts = (
        validated.dropna(subset="vector")
        .groupBy(size("vector").alias("length"))
        .count()
    )
    by_frequency = sorted(counts.collect(), key=lambda row: (-row["count"], row.length))
    return {
        dim: validated.filter(array_size("vector") == dim) for dim, _ in by_frequency
    }


def normalise_vectors(
    vectors: pa.Array | pa.ChunkedArray, dimension: int
) -> np.ndarray:
    """Convert valid vectors to a float64 matrix with L2-normalised rows."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(-1, dimension)
    # Scaling by a power of two is exact, and prevents overflow and underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def sample_rows(vectors: DataFrame, max_rows: int, seed: int) -> pa.Table:
    """Sample up to ``max_rows`` rows deterministically, using a seeded hash of the vector."""
    hashed = vectors.withColumn("_draw", xxhash64(lit(seed), "vector"))
    return (
        hashed.orderBy("_draw", *vectors.columns)
        .limit(max_rows)
        .drop("_draw")
        .toArrow()
    )
