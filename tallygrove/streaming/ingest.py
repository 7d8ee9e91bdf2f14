"""Incremental, exactly-once ingestion of numeric CSV files."""

from collections.abc import Callable, Mapping, Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tallygrove.functions.expressions import literal, quote_all
from tallygrove.operators.frames import aggregate, with_expressions
from tallygrove.operators.joins import join_lookup
from tallygrove.sources import csv_lines
from tallygrove.sources.snapshots import SnapshotFolder
from tallygrove.streaming.base import StreamJob
from tallygrove.validation import require
from tallygrove.workspace import cached, run_in_parallel

_FILE_KEY = ["file_id", "file"]


class CsvIngest(StreamJob):
    """Append valid CSV lines to a typed table and invalid lines to a quarantine table.

    Writes three tables: ``rows`` with the numeric ``columns``, ``quarantine`` with each invalid
    ``line`` and its ``reason``, and ``files`` with ``n_good`` and ``n_bad`` counts as files arrive.
    Each line also gets a 1-based ``chunk`` number within its file, with ``chunk_lines`` per chunk.
    Once a header with a misplaced column is seen, all lines of that file are quarantined.

    ``reject`` maps additional rejection reasons to SQL predicates on the columns. ``on_rows`` is
    called with the valid rows of each batch before it is committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | SnapshotFolder,
        columns: Sequence[str],
        *,
        chunk_lines: int = 1000,
        reject: Mapping[str, str] | None = None,
        on_rows: Callable[[DataFrame], object] | None = None,
    ):
        require(chunk_lines >= 1, f"a chunk needs at least one line, got {chunk_lines}")
        super().__init__(spark, folder)
        self.columns = columns
        self.chunk_lines = chunk_lines
        self.reject, self.on_rows = reject or {}, on_rows

    def load(self, csv_dir: str, *, files_per_batch: int | None = None) -> Self:
        """Load the files under ``csv_dir`` that have not been loaded yet."""
        stream = csv_lines.stream_lines(
            self.spark, csv_dir, files_per_batch=files_per_batch
        )
        return self.run(stream)

    def files_without_data(self, csv_dir: str) -> DataFrame:
        """Return the files under ``csv_dir`` from which no lines, or only a header, were loaded."""
        source_files = csv_lines.list_files(self.spark, csv_dir, with_empty=True)
        files_with_data = self.store.read("files").filter("n_good + n_bad > 0")
        return source_files.join(files_with_data, "file", "anti").select(_FILE_KEY)

    def files_to_load(self, csv_dir: str) -> DataFrame:
        """Return the non-empty files under ``csv_dir`` that have not been loaded yet."""
        source_files = csv_lines.list_files(self.spark, csv_dir)
        return source_files.join(self.store.read("files"), "file", "anti").select(
            _FILE_KEY
        )

    def _apply(self, df: DataFrame) -> None:
        parsed = csv_lines.parse_numeric_lines(csv_lines.number_lines(df), self.columns)
        with cached(lines := self._judged(parsed)):
            is_invalid_header = f"line_no = 1 AND {csv_lines.has_misplaced_column('line', self.columns)}"
            rejected_files = lines.filter(is_invalid_header).select("file")
            if "files" in self.store.tables:
                rejected_files = rejected_files.union(
                    self.store.read("files").filter("refused").select("file")
                )
            if not rejected_files.isEmpty():
                file_reasons = with_expressions(
                    rejected_files.distinct(), _reason="'column_order'"
                )
                flagged = join_lookup(parsed, file_reasons, ["file"], "left")
                lines = self._judged(
                    with_expressions(flagged, reason="coalesce(_reason, reason)")
                )
            valid_df = self._store_lines(lines)
        if self.on_rows is not None:
            self.on_rows(valid_df)

    def _judged(self, parsed: DataFrame) -> DataFrame:
        reject_exprs = (
            f"if({predicate}, {literal(name)}, NULL)"
            for name, predicate in self.reject.items()
        )
        reason_expr = f"coalesce({', '.join(['reason', *reject_exprs])})"
        return parsed.selectExpr(
            *csv_lines.LINE_KEYS,
            f"INT((line_no - 2) DIV {self.chunk_lines}) + 1 AS chunk",
            *quote_all(self.columns),
            f"{reason_expr} AS reason",
            f"if({reason_expr} IS NULL, NULL, line) AS line",
        )

    def _store_lines(self, lines: DataFrame) -> DataFrame:
        is_valid = "reason IS NULL"
        is_invalid = "reason != 'header'"
        count_exprs = (
            f"count_if({is_valid}) AS n_good",
            f"count_if({is_invalid}) AS n_bad",
        )
        tables = {
            "rows": lines.filter(is_valid).drop("reason", "line"),
            "quarantine": lines.filter(is_invalid).drop(*self.columns),
            "files": aggregate(
                lines,
                _FILE_KEY,
                *count_exprs,
                "any(reason <=> 'column_order') AS refused",
            ),
        }
        return run_in_parallel(self.spark, self.store.append, tables, tables.values())[
            0
        ].rows
