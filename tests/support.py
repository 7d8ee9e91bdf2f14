"""Helpers for building small inputs and comparing results."""

import math
import os
from collections import Counter
from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from pytest import approx

from tallygrove import settings

NAN = math.nan

# Thresholds low enough that a few dozen rows trigger the query plans meant for very large inputs.
TINY_LIMITS = {
    settings.LARGE_GROUP_ROWS.key: 8,
    settings.BROADCAST_BYTES.key: 64,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.optimizer.windowGroupLimitThreshold": 0,
}


def data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise LookupError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def arrow_table(schema: str, rows: Sequence[Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def frame(spark: SparkSession, schema: str, rows: Sequence[Sequence]) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def append_file(base_dir: Path, table_name: str, data: pa.Table) -> None:
    """Append a Parquet file to a table, with a later modification time than previous appends."""
    table_dir = base_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    path = table_dir / f"delivery-{file_index:03d}.parquet"
    pq.write_table(data, path)
    os.utime(path, (1e9 + file_index, 1e9 + file_index))


def records(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with NULLs first."""
    rows = (df.selectExpr(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def assert_ordered_rows_equal(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match in order, within floating-point tolerance."""

    def approx_if_float(value):
        return approx(value, rel=1e-9) if isinstance(value, float) else value

    assert actual == [tuple(map(approx_if_float, row)) for row in expected], (
        actual,
        expected,
    )


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_written_rows(output_dir: Path) -> Counter:
    """Count the rows written to each of a job's tables, including those in superseded files."""
    counts = Counter()
    for path in output_dir.rglob("part-*.parquet"):
        counts[path.relative_to(output_dir).parts[0]] += pq.read_metadata(path).num_rows
    return counts


def run_checks_concurrently(
    request, check: Callable[[str], object]
) -> dict[str, Future]:
    """Run ``check`` concurrently for the ``name`` of each selected test that uses the fixture.

    Query planning dominates small Spark jobs, so this is several times faster than a serial run.
    Each test then retrieves its own result or exception from the returned futures.
    """
    tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(check, name) for name in names}


def run_sql(sql: str, input_dir: str | Path) -> pa.Table:
    """Run a DuckDB query over the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(input_dir).glob("*.parquet"):
            # Read via Arrow: Parquet statistics exclude NaN, so DuckDB's pruning would miss it.
            connection.register(path.stem, pq.read_table(path))
        return connection.sql(sql).to_arrow_table()


def assert_unordered_rows_equal(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that columns, types and rows match in any row order, within floating-point tolerance."""
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], schemas
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    float_columns = [name for name, dtype in schemas[0] if pa.types.is_floating(dtype)]
    sort_columns = sorted(actual.column_names, key=float_columns.__contains__)
    sort_keys = [(name, "ascending") for name in sort_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in float_columns:
            assert (
                actual[name].is_null().equals(expected[name].is_null())
            ), f"NULLs differ in {name}"
            np.testing.assert_allclose(
                actual[name],
                expected[name],
                rtol=10 * tolerance,
                atol=tolerance,
                err_msg=name,
            )
        else:
            assert actual[name].equals(expected[name]), f"values differ in {name}"
