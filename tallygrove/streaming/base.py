"""Base class for streaming jobs, with exactly-once batch processing and input validation."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from itertools import batched
from typing import Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import BooleanType, NumericType, StringType, StructType

from tallygrove.functions.expressions import quote_all
from tallygrove.operators.frames import aggregate
from tallygrove.sources.snapshots import SnapshotFolder
from tallygrove.sources.tables import SOURCE_FILE
from tallygrove.validation import require_columns

# Maximum number of files to check for missing columns at a time.
_FILES_PER_SCHEMA_CHECK = 1024


def _require_parquet_columns(df: DataFrame, paths: Sequence[str]) -> None:
    """Raise ``ValueError`` if any of the Parquet files is missing a column of ``df``.

    The files are read twice, with and without a default for each numeric, string or boolean
    column. A default applies only where a file lacks the column, not where it stores NULL.
    """
    reader = df.sparkSession.read
    base_schema = df.schema
    defaults_schema = StructType()
    for field in base_schema:
        is_primitive = isinstance(
            field.dataType, NumericType | StringType | BooleanType
        )
        default = f"CAST({'1' if is_primitive else 'NULL'} AS {field.dataType.simpleString()})"
        defaults_schema.add(
            field.name, field.dataType, metadata={"EXISTS_DEFAULT": default}
        )
    count_exprs = [f"count({name})" for name in quote_all(base_schema.names)]
    scans = (
        reader.schema(schema).parquet(*paths)
        for schema in (base_schema, defaults_schema)
    )
    counts = (scan.selectExpr(*count_exprs).first() for scan in scans)
    missing = [
        name
        for name, stored, filled in zip(base_schema.names, *counts)
        if stored != filled
    ]
    require_columns(df.drop(*missing), base_schema.names)


class StreamJob(ABC):
    """A job that incrementally applies batches to the tables in its ``store``.

    Use ``run`` or ``start`` for a stream, or ``update`` for a single DataFrame. Empty batches are
    ignored, except that an empty first batch initializes the job's tables. A batch that is
    missing any of ``required_columns`` is rejected. Jobs that share a ``SnapshotFolder`` commit
    together.
    """

    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        folder: str | SnapshotFolder,
        required_columns: Sequence[str] = (),
    ):
        self.spark = spark
        self.store = (
            folder
            if isinstance(folder, SnapshotFolder)
            else SnapshotFolder(spark, folder)
        )
        self.required_columns = required_columns

    @abstractmethod
    def _apply(self, df: DataFrame) -> None:
        """Apply a batch to the store. The caller commits the changes."""

    def update(self, df: DataFrame) -> Self:
        """Process one DataFrame as a batch and commit."""
        self._fold_in(df)
        return self

    def process_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a ``foreachBatch`` micro-batch idempotently, skipping replayed batches."""
        self._receive(batch_df, batch_id)

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start the streaming query, passing ``trigger`` to ``DataStreamWriter.trigger``."""
        writer = self._writer(stream, self.process_batch)
        return (writer.trigger(**trigger) if trigger else writer).start()

    def run(self, stream: DataFrame) -> Self:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream, availableNow=True).awaitTermination()
        if not self._has_started():
            self._fold_in(self.spark.createDataFrame([], self._prepared(stream).schema))
        return self

    def _prepared(self, stream: DataFrame) -> DataFrame:
        """Return the stream to process. Subclasses can override this to transform the input."""
        return stream

    def _writer(
        self, stream: DataFrame, batch_handler: Callable[..., None]
    ) -> DataStreamWriter:
        return (
            self._prepared(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.store.root}/_offsets")
            .foreachBatch(batch_handler)
        )

    def _fold_in(self, df: DataFrame) -> None:
        if self._accepts(df) or not self._has_started():
            with self.store.transaction():
                self._apply(df.drop(SOURCE_FILE))
                self.store.values[f"started {type(self).__name__}"] = True

    def _receive(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > self.store.values.get("batch_id", -1):
            with self.store.transaction():
                self._fold_in(batch_df)
                self.store.values["batch_id"] = batch_id

    def _has_started(self) -> bool:
        return f"started {type(self).__name__}" in self.store.values

    def _accepts(self, df: DataFrame) -> bool:
        """Return whether the batch has rows. Raises ``ValueError`` on missing required columns."""
        require_columns(df, self.required_columns)
        if not self.required_columns or SOURCE_FILE not in df.columns:
            return not df.isEmpty()
        # With an explicit schema, a column that is missing from a file is read as all NULL.
        null_check = " OR ".join(
            f"count({name}) = 0" for name in quote_all(self.required_columns)
        )
        files_df = aggregate(df, [SOURCE_FILE], f"{null_check} AS blank")
        n_files, n_flagged = files_df.selectExpr("count(1)", "count_if(blank)").first()
        flagged_files = files_df.filter("blank").toLocalIterator() if n_flagged else ()
        for file_batch in batched(flagged_files, _FILES_PER_SCHEMA_CHECK):
            paths = [unquote(file[SOURCE_FILE]) for file in file_batch]
            _require_parquet_columns(df.select(quote_all(self.required_columns)), paths)
        return n_files > 0
