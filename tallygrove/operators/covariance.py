"""Covariance and correlation matrices, with one row per ordered pair of features."""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallygrove.functions.expressions import literal, over, present, quote, quote_all
from tallygrove.operators.frames import aggregate, with_expressions
from tallygrove.validation import require, require_numeric

_PARTIAL_SCHEMA = (
    "dim_a INT, dim_b INT, n BIGINT, mean_a DOUBLE, mean_b DOUBLE, products DOUBLE"
)


def correlation_matrix(
    rows: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    *,
    ddof: int = 1,
    skip_missing: bool = True,
) -> DataFrame:
    """Compute ``n``, ``covariance`` and Pearson ``correlation`` per (``feature_a``, ``feature_b``).

    With ``skip_missing``, only complete rows are used. Otherwise, a missing value makes its
    feature's matrix row and column NULL. A constant feature has NULL correlation, even with
    itself. For more than a few dozen features, use ``vector_covariance``.
    """
    require_numeric(rows, columns)
    require(ddof >= 0, f"ddof must not be negative, got {ddof}")
    width = len(columns)
    aliases = [f"_x{i}" for i in range(width)]
    values = rows.selectExpr(
        *quote_all(by), *(f"{present(c)} AS {x}" for c, x in zip(columns, aliases))
    )
    if skip_missing:
        values = values.dropna(subset=aliases)
    upper_triangle = (
        f"covar_pop({a}, {b})" for a, b in combinations_with_replacement(aliases, 2)
    )
    non_constant_flags = (
        f"if(count({x}) = count(1), min({x}) != max({x}), NULL)" for x in aliases
    )
    groups = aggregate(
        values,
        by,
        "count(1) AS n",
        f"array({', '.join(upper_triangle)}) AS _triangle",
        f"array({', '.join(non_constant_flags)}) AS _varies",
    )
    cells = with_expressions(groups, _cell=f"explode(sequence(0, {width * width - 1}))")
    pairs = with_expressions(cells, _a=f"INT(_cell DIV {width})", _b=f"_cell % {width}")

    def get_entry(row: str, column: str) -> str:
        return f"_triangle[INT({row} * (2 * {width} - {row} - 1) DIV 2) + {column}]"

    covariance = get_entry("least(_a, _b)", "greatest(_a, _b)")
    corr = f"try_divide({covariance}, sqrt({get_entry('_a', '_a')}) * sqrt({get_entry('_b', '_b')}))"
    both_non_constant = "INT(_varies[_a]) * INT(_varies[_b])"
    feature_names = f"array({', '.join(map(literal, columns))})"
    return pairs.selectExpr(
        *quote_all(by),
        f"{feature_names}[_a] AS feature_a",
        f"{feature_names}[_b] AS feature_b",
        "n",
        f"if(n > {ddof}, CASE {both_non_constant} WHEN 1 THEN {covariance} * n / (n - {ddof}) "
        "WHEN 0 THEN 0D END, NULL) AS covariance",
        f"if({both_non_constant} = 1, if(abs({corr}) > 1, sign({corr}), {corr}), NULL) AS correlation",
    )


def _centred_products(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Compute the means and sums of centred cross-products for one partition."""
    n = 0
    mean = np.zeros(width)
    products = np.zeros((width, width))
    for batch in filter(len, batches):
        vectors = (
            batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
        )
        vectors = np.where(np.isfinite(vectors), vectors, np.nan)
        batch_mean = vectors.mean(axis=0)
        centred = vectors - batch_mean
        delta = batch_mean - mean
        batch_weight = len(vectors) / (n + len(vectors))
        products += centred.T @ centred + np.outer(delta, delta) * n * batch_weight
        mean += delta * batch_weight
        n += len(vectors)
    if n:
        a, b = np.divmod(np.arange(width * width, dtype=np.int32), width)
        yield pa.record_batch(
            [a, b, np.full(a.size, n), mean[a], mean[b], products.ravel()],
            names=["dim_a", "dim_b", "n", "mean_a", "mean_b", "products"],
        ).filter(a <= b)


def vector_covariance(
    rows: DataFrame, column: str, width: int, *, ddof: int = 1
) -> DataFrame:
    """Compute ``n`` and ``covariance`` per index pair (``dim_a``, ``dim_b``) of an array column.

    Only vectors of length ``width`` are used. A missing or infinite element makes its matrix row
    and column NULL. Each partition is aggregated by matrix multiplication and the partial results
    are merged element-wise, so the input table is scanned once and never shuffled.
    """
    require(width >= 1, f"the width must be at least 1, got {width}")
    require(ddof >= 0, f"ddof must not be negative, got {ddof}")
    vectors = rows.filter(f"size({quote(column)}) = {width}").selectExpr(
        f"CAST({quote(column)} AS ARRAY<DOUBLE>) AS vector"
    )
    partials = vectors.mapInArrow(
        partial(_centred_products, width=width), _PARTIAL_SCHEMA
    )
    # Add an empty partial for every entry so the matrix is complete even with no input vectors.
    empty_partials = rows.sparkSession.range(0, width * width, 1, 1).selectExpr(
        f"INT(id DIV {width}) AS dim_a", f"INT(id % {width}) AS dim_b", "0L AS n"
    )
    entry_keys = ["dim_a", "dim_b"]
    delta_a, delta_b = (
        f"({mean} - try_divide(sum(n * {mean}) {over(entry_keys)}, sum(n) {over(entry_keys)}))"
        for mean in ("mean_a", "mean_b")
    )
    recentred = with_expressions(
        partials.unionByName(
            empty_partials.filter("dim_a <= dim_b"), allowMissingColumns=True
        ),
        products=f"products + n * {delta_a} * {delta_b}",
    )
    merged = aggregate(
        recentred,
        entry_keys,
        "sum(n) AS n",
        f"if(sum(n) > {ddof}, nanvl(sum(products) / (sum(n) - {ddof}), NULL), NULL) AS covariance",
    )
    symmetric_pairs = (
        "array(struct(dim_a, dim_b), struct(dim_b AS dim_a, dim_a AS dim_b))"
    )
    return merged.selectExpr(
        f"inline(array_distinct({symmetric_pairs}))", "n", "covariance"
    )
