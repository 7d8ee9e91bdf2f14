"""DataFrame helpers shared by most operators."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallygrove.functions.expressions import present, quote, quote_all, search_strides
from tallygrove.validation import require_numeric


def aggregate(rows: DataFrame, by: Sequence[str], *expressions: str) -> DataFrame:
    """Group by the named columns and compute SQL aggregate expressions."""
    return rows.groupBy(*quote_all(by)).agg(*map(expr, expressions))


def with_expressions(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns, each given as a SQL expression over the input columns."""
    return rows.withColumns({name: expr(sql) for name, sql in expressions.items()})


def unused_column_names(prefix: str, *frames: DataFrame) -> Iterator[str]:
    """Generate column names that do not collide with any in the given DataFrames."""
    existing_names = {name.lower() for frame in frames for name in frame.columns}
    return (name for i in count() if (name := f"_{prefix}_{i}") not in existing_names)


def count_steps_reached(
    rows: DataFrame, name: str, n_steps: int, predicate: Callable[[str], str]
) -> DataFrame:
    """Add a column counting the steps from 1 to ``n_steps`` for which ``predicate`` holds.

    ``predicate`` returns the SQL condition for a step number. It must be monotonic: once false,
    it stays false for all later steps, as when comparing a value with sorted bin edges. The binary
    search is unrolled into one column per iteration, which Spark compiles to straight-line code.
    """
    position, search_exprs = "0", []
    for stride in search_strides(n_steps):
        probe = f"({position} + {stride})"
        alias = f"_half_{stride}"
        search_exprs.append(
            f"if({probe} <= {n_steps} AND {predicate(probe)}, {probe}, {position}) AS {alias}"
        )
        position = alias
    searched = rows.selectExpr("*", *search_exprs)
    # Spark traces join keys and filters back to their sources, which would take exponential
    # time on this alias chain. A generator, even of a single value, is an optimiser barrier.
    return searched.selectExpr(
        *quote_all(rows.columns), f"stack(1, {position}) AS {quote(name)}"
    )


def to_long(
    rows: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns to long format: ``id_columns``, ``feature`` and ``value``.

    Group the result by ``feature`` to compute a statistic for every column in one pass.
    """
    require_numeric(rows, columns)
    values = [f"{present(name)} AS {quote(name)}" for name in columns]
    return rows.selectExpr(*quote_all(id_columns), *values).unpivot(
        quote_all(id_columns), quote_all(columns), "feature", "value"
    )


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    frames = list(frames)
    if len(frames) < 2:
        return frames[0]
    middle = len(frames) // 2
    return union_all(frames[:middle]).unionByName(union_all(frames[middle:]))


def create_local_frame(
    spark: SparkSession, records: Sequence[dict], schema: str
) -> DataFrame:
    """Create a small DataFrame from local records that can be read without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    return spark.createDataFrame(table, struct_type).coalesce(1)
