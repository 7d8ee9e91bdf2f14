"""Corpus table loading and DataFrame utilities shared by the operators."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, sequence, xxhash64

from tallygrove.functions.expressions import quote
from tallygrove.operators.frames import unused_column_names
from tallygrove.settings import session_settings
from tallygrove.sources.snapshots import StoredTable
from tallygrove.sources.tables import repartition_small_input
from tallygrove.workspace import FileSystemClient, shared_folder

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Thread-local Spark property that holds the path of the innermost scratch space.
_SCRATCH_SPACE_KEY = "tallygrove.scratchSpace"


def read_corpus(
    spark: SparkSession, data_dir: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with all its columns.

    ``spread`` repartitions a small table across all cores, for jobs with expensive per-row work.
    """
    path = f"{data_dir}/{name}.parquet"
    rows = spark.read.parquet(path)
    return repartition_small_input(rows, path) if spread else rows


def column(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return col(quote(name))


def digest(*values: Column | str) -> Column:
    """Return a 128-bit hash of the values, wide enough to use as a key in a table of any size."""
    return F.struct(
        xxhash64(*values).alias("low"), xxhash64(lit(1), *values).alias("high")
    )


def materialise(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write the rows to a new path, by default in the shared folder, and read them back.

    Upstream shuffle files are not needed after the write, so Spark is told to clean them up.
    """
    spark = rows.sparkSession
    if not path and (
        scratch_dir := spark.sparkContext.getLocalProperty(_SCRATCH_SPACE_KEY)
    ):
        path = f"{scratch_dir}/{uuid.uuid4().hex}"
    with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
        return StoredTable.write(rows, path).rows


@contextmanager
def _scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield an unused path in the shared folder and delete it on exit."""
    parent = f"{shared_folder(spark)}/tallygrove"
    fs = FileSystemClient(spark, parent)
    path = fs.new_folder(parent)
    try:
        yield path
    finally:
        fs.remove_own({path})


@contextmanager
def scratch_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialise the rows as a temporary table that is deleted on exit."""
    with _scratch_folder(rows.sparkSession) as path:
        yield materialise(rows, path)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """On exit, delete every table materialised in this context without an explicit path."""
    sc = spark.sparkContext
    previous_dir = sc.getLocalProperty(_SCRATCH_SPACE_KEY)
    with _scratch_folder(spark) as scratch_dir:
        sc.setLocalProperty(_SCRATCH_SPACE_KEY, scratch_dir)
        try:
            yield
        finally:
            sc.setLocalProperty(_SCRATCH_SPACE_KEY, previous_dir)


def unused_column_name(rows: DataFrame, prefix: str) -> str:
    """Return a column name that does not collide with any existing column."""
    return next(unused_column_names(prefix, rows))


def flatten_struct(
    rows: DataFrame, struct: Column, replacing: str | None = None
) -> DataFrame:
    """Expand a struct into columns, dropping ``replacing`` and overwriting same-named columns."""
    temp_column = unused_column_name(rows, "record")
    with_struct = rows.withColumn(temp_column, struct)
    with_struct = with_struct if replacing is None else with_struct.drop(replacing)
    fields = with_struct.schema[temp_column].dataType.names
    return with_struct.withColumns(
        {field: col(temp_column)[field] for field in fields}
    ).drop(temp_column)


def adjust_row_counts(
    rows: DataFrame, join_key: Column, changes: DataFrame
) -> DataFrame:
    """Drop or replicate rows according to ``changes`` (``identity``, ``found``, ``wanted``).

    Rows whose ``join_key`` matches an ``identity`` appear ``wanted`` times instead of ``found``
    times, and unmatched rows are unchanged. The rows are shuffled unless the materialised changes
    are small enough for Spark to broadcast.
    """
    key_column, change_column, copy_column = (
        unused_column_name(rows, prefix) for prefix in ("identity", "change", "copy")
    )
    changes = materialise(changes.filter("found <> wanted"))
    lookup = changes.select(
        col("identity").alias(key_column),
        F.struct("found", "wanted").alias(change_column),
    )
    joined = rows.withColumn(key_column, join_key).join(lookup, key_column, "left")
    current_count, target_count = (
        coalesce(col(change_column)[field], lit(1)) for field in ("found", "wanted")
    )
    retained = joined.filter(target_count > 0)
    if not changes.filter("found > 1 AND wanted > 0").isEmpty():
        retained = retained.filter(current_count == 1).union(
            retained.filter(current_count > 1).dropDuplicates([key_column])
        )
    return retained.withColumn(
        copy_column, explode(sequence(lit(1), target_count))
    ).drop(key_column, change_column, copy_column)
