"""Snapshot storage for result tables with atomic multi-table commits.

Data is always written to new paths. A small numbered commit file then lists the paths that make
up each table, and the latest commit defines the current state. A job that fails partway through
therefore leaves the previous snapshot intact and can safely be rerun.
"""

import json
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallygrove.sources.changes import KEY_HASH, resolve_current_rows
from tallygrove.workspace import FileSystemClient, run_in_parallel, new_folder

# Number of parts at the same compaction level that are merged into one.
_COMPACTED_PARTS = 16

# Key lookups read whole Parquet pages, so use small pages for tables sorted by key.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 1000}


@dataclass(frozen=True)
class StoredTable:
    """A table stored as one or more Parquet directories that share a schema."""

    spark: SparkSession = field(repr=False, compare=False)
    paths: tuple[str, ...]
    schema: StructType = field(repr=False, compare=False)

    @classmethod
    def write(cls, rows: DataFrame, path: str | None = None) -> "StoredTable":
        """Write the rows to a new directory, by default under the shared directory."""
        path = path or new_folder(rows.sparkSession, "table")
        rows.write.options(
            **_SMALL_PAGE_OPTIONS if KEY_HASH in rows.columns else {}
        ).parquet(path)
        return cls(rows.sparkSession, (path,), rows.schema)

    @cached_property
    def rows(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*self.paths)

    def after(self, previous: "StoredTable | None") -> "StoredTable":
        """Return this table appended to ``previous``, without moving any data."""
        return (
            self
            if previous is None
            else replace(self, paths=previous.paths + self.paths)
        )


def _level(path: str) -> int:
    """Return a part's compaction level: the number of times its rows have been compacted."""
    match = re.search(r"/compacted-(\d+)/\w+$", path)
    return int(match[1]) if match else 0


class SnapshotFolder:
    """A single-writer store of named ``tables`` and small JSON ``values`` under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.tables: dict[str, StoredTable] = {}
        self.values: dict = {}
        self.files = FileSystemClient(spark, self.root)
        self._in_transaction = False
        self._replaced: set[str] = set()
        self.commit_no = self._latest_commit()
        if self.commit_no:
            commit = self._read_commit(self.commit_no)
            self.values = commit["values"]
            self.tables = {
                name: self.table_from_json(t) for name, t in commit["tables"].items()
            }

    def read(self, name: str) -> DataFrame:
        """Return the current rows of a table."""
        if name not in self.tables:
            raise LookupError(
                f"{self.root} has no table {name!r} yet, only {sorted(self.tables)}"
            )
        return resolve_current_rows(
            self.tables[name].rows, len(self.tables[name].paths)
        )

    def values_at(self, commit_no: int) -> dict:
        """Return the values as of the given commit."""
        return self._read_commit(commit_no)["values"]

    def new_path(self, name: str) -> str:
        """Return an unused path under the root."""
        return self.files.new_folder(f"{self.root}/{name}")

    def put(self, name: str, rows: DataFrame) -> StoredTable:
        """Overwrite a table in the next commit."""
        self.tables[name] = self._write(name, rows)
        return self.tables[name]

    def append(
        self,
        name: str,
        rows: DataFrame,
        compact: Callable[[DataFrame], DataFrame] | None = None,
    ) -> StoredTable:
        """Append rows to a table in the next commit and return the new part.

        Existing parts at the same compaction level are periodically merged, with ``compact``
        applied before they are rewritten. Both the part count and the write amplification
        therefore grow only logarithmically with the number of appends.
        """
        part = self._write(name, rows)
        table = self.tables.get(name)
        paths = list(table.paths) if table else []
        tail = slice(-_COMPACTED_PARTS, None)
        while (
            len(paths) >= _COMPACTED_PARTS and len(set(map(_level, paths[tail]))) == 1
        ):
            merged_df = replace(table, paths=tuple(paths[tail])).rows.hint("rebalance")
            folder = f"{name}/compacted-{_level(paths[-1]) + 1}"
            paths[tail] = self._write(
                folder, compact(merged_df) if compact else merged_df
            ).paths
        self.tables[name] = replace(part, paths=(*paths, *part.paths))
        return part

    def publish(self, **tables: DataFrame) -> "SnapshotFolder":
        """Overwrite the given tables in a single commit."""
        with self.transaction():
            run_in_parallel(self.spark, self.put, tables, tables.values())
        return self

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit the block's changes atomically, or roll back if it raises. Blocks may nest."""
        if self._in_transaction:
            yield
            return
        saved_tables = dict(self.tables)
        saved_values = json.dumps(self.values)
        paths_before = self._current_paths()
        self._in_transaction = True
        try:
            yield
            manifest = {
                name: self.table_to_json(table) for name, table in self.tables.items()
            }
            commit = json.dumps({"values": self.values, "tables": manifest})
            self.files.create_text(self._commit_path(self.commit_no + 1), commit)
        except BaseException:
            self.tables, self.values = saved_tables, json.loads(saved_values)
            raise
        finally:
            self._in_transaction = False
        self.commit_no += 1
        # Retain replaced data for one more commit so that in-flight reads can finish.
        self.remove_replaced()
        self._replaced = paths_before - self._current_paths()

    def remove_replaced(self) -> None:
        """Delete data replaced by the last commit, but only paths that this instance wrote."""
        self.files.remove_own(self._replaced)

    def table_to_json(self, table: StoredTable) -> dict:
        """Serialize a table's schema and root-relative paths, copying in any external parts."""
        prefix = f"{self.root}/"
        paths = [path for path in table.paths if path.startswith(prefix)]
        if external_paths := tuple(
            path for path in table.paths if not path.startswith(prefix)
        ):
            paths += self._write(
                "copied", replace(table, paths=external_paths).rows
            ).paths
        relative_paths = [path.removeprefix(prefix) for path in paths]
        return {"paths": relative_paths, "schema": table.schema.jsonValue()}

    def table_from_json(self, description: dict) -> StoredTable:
        paths = tuple(f"{self.root}/{path}" for path in description["paths"])
        return StoredTable(
            self.spark, paths, StructType.fromJson(description["schema"])
        )

    def _write(self, name: str, rows: DataFrame) -> StoredTable:
        return replace(StoredTable.write(rows, self.new_path(name)), spark=self.spark)

    def _commit_path(self, number: int) -> str:
        return f"{self.root}/_commits/{number:012d}.json"

    def _read_commit(self, number: int) -> dict:
        return json.loads(self.files.read_text(self._commit_path(number)))

    def _latest_commit(self) -> int:
        """Binary search the gapless commit numbers for the latest, avoiding a directory listing."""

        def is_unused(number: int) -> bool:
            return not self.files.exists(self._commit_path(number))

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_unused)

    def _current_paths(self) -> set[str]:
        return {path for table in self.tables.values() for path in table.paths}
