"""Fixed-point vector encoding, which makes inner products exact in any summation order."""

import io
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallygrove.llm.tables import column
from tallygrove.llm.texts import chunk_slices

MAX_LONG = 2**63 - 1

# Components are clipped to this magnitude, leaving headroom for the difference of any two.
_MAX_COMPONENT = 2**62

# Each dtype represents all integers below its limit exactly. The first has the fastest matmul.
_EXACT_INTEGER_LIMITS = {np.float32: 2**24, np.float64: 2**53, np.int64: 2**63}


def finite_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Select ``id`` and ``vector`` where the vector is non-NULL and all components are finite."""
    vectors = df.select(
        column(id_column).cast("long").alias("id"),
        column(vector_column).alias("vector"),
    )
    return vectors.filter(
        "forall(vector, x -> x IS NOT NULL AND abs(double(x)) < double('inf'))"
    )


def rebatch_vectors(
    batches: Iterable[pa.RecordBatch], target_size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of about ``target_size`` values, counting each id as one value."""
    buffer, n_values = [], 0
    for batch in batches:
        for chunk in chunk_slices(batch["vector"], target_size):
            buffer.append(batch[chunk])
            n_values += buffer[-1].num_rows + len(buffer[-1]["vector"].flatten())
            if n_values >= target_size:
                yield pa.concat_batches(buffer)
                buffer, n_values = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def quantise(vectors: pa.ListArray, scale: float) -> np.ndarray:
    """Return a matrix of ``floor(scale * x)`` with one row per vector, zero-padding short ones."""
    lengths = vectors.value_lengths().to_numpy()
    limit = _MAX_COMPONENT / scale
    components = vectors.flatten().to_numpy().astype(np.float64).clip(-limit, limit)
    matrix = np.zeros((len(vectors), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = np.floor(scale * components)
    return matrix


def max_abs(matrix: np.ndarray) -> int:
    """Return the largest absolute value."""
    return max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))


def downcast_integers(matrix: np.ndarray) -> np.ndarray:
    """Cast integers to the smallest signed dtype that holds them."""
    return matrix.astype(np.min_scalar_type(-max_abs(matrix) - 1))


def to_bytes(matrix: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, downcast_integers(matrix))
    return buffer.getvalue()


def from_bytes(data: bytes) -> np.ndarray:
    return np.load(io.BytesIO(data))


def exact_product_dtype(left: np.ndarray, right: np.ndarray) -> type:
    """Return the fastest dtype in which all inner products of the two matrices' rows are exact."""
    bound = max(max_abs(left), 1) * max(max_abs(right), 1) * left.shape[1]
    return next(
        (dtype for dtype, limit in _EXACT_INTEGER_LIMITS.items() if bound < limit),
        object,
    )


def clip_to_int64(values: np.ndarray) -> np.ndarray:
    """Cast integers to int64, clipping out-of-range values."""
    clipped = values.clip(-MAX_LONG, MAX_LONG) if values.dtype == object else values
    return clipped.astype(np.int64)
