"""Tables that support lookup, upsert and delete by key. A change writes only the affected rows."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import cached_property
from itertools import batched
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from tallygrove.functions.expressions import literal, quote, quote_all
from tallygrove.operators.frames import with_expressions
from tallygrove.operators.joins import (
    MeasuredTable,
    null_safe_join,
    checkpoint_and_measure,
)
from tallygrove.sources.changes import (
    CHANGE,
    KEY_HASH,
    REMOVED,
    resolve_current_rows,
    latest_changes,
)
from tallygrove.sources.snapshots import SnapshotFolder, StoredTable

# Maximum number of keys pushed down to the Parquet reader, and the number of keys per IN list.
_MAX_PUSHDOWN_KEYS = 256
_PUSHDOWN_GROUP_SIZE = 10

# Tables with fewer parts than this are not worth rewriting.
_PART_COUNT_THRESHOLD = 4


def _key_hash(rows: DataFrame, keys: Sequence[str]) -> str:
    integer_columns = {
        field.name for field in rows.schema if isinstance(field.dataType, IntegralType)
    }
    key_exprs = (
        f"BIGINT({quote(key)})" if key in integer_columns else quote(key)
        for key in keys
    )
    return f"xxhash64({', '.join(['0', *key_exprs])})"


class KeySet:
    """The distinct values of a DataFrame's key ``columns``, computed lazily.

    If ``columns`` is empty, the key set matches every row.
    """

    def __init__(self, rows: DataFrame, columns: Sequence[str]):
        self._rows = rows
        self.columns = columns
        self._lock = Lock()

    @cached_property
    def _found(self) -> tuple[MeasuredTable, str]:
        keys = checkpoint_and_measure(
            self._rows.select(quote_all(self.columns)).distinct()
        )
        if keys.facts["rows"] > _MAX_PUSHDOWN_KEYS:
            return keys, "true"
        hashed_df = keys.frame.selectExpr(_key_hash(keys.frame, self.columns))
        hashes = (
            [literal(value) for (value,) in hashed_df.collect()]
            if keys.facts["rows"]
            else []
        )
        predicates = (
            f"{KEY_HASH} IN ({', '.join(group)})"
            for group in batched(hashes, _PUSHDOWN_GROUP_SIZE)
        )
        return keys, " OR ".join(predicates) or "false"

    def _find(self) -> tuple[MeasuredTable, str]:
        """Return the keys and a pushdown predicate on the key hash that matches all of them."""
        with self._lock:
            return self._found

    @property
    def count(self) -> int:
        return self._find()[0].facts["rows"]

    def restrict(self, rows: DataFrame) -> DataFrame:
        """Return the rows that match a key (semi join), without a shuffle for a small key set."""
        return self._join(rows, "semi") if self.columns else rows

    def exclude(self, rows: DataFrame) -> DataFrame:
        """Return the rows that do not match any key (anti join)."""
        return self._join(rows, "anti") if self.columns else rows.limit(0)

    def read(self, table: StoredTable) -> DataFrame:
        """Read the current rows for these keys from a table keyed by exactly these columns."""
        candidate_rows = (
            table.rows.filter(self._find()[1]) if self.columns else table.rows
        )
        return resolve_current_rows(self.restrict(candidate_rows), len(table.paths))

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        return null_safe_join(rows, self._find()[0].hashed, self.columns, how)


class KeyedTable:
    """A table in a snapshot store that is either append-only or modified only by ``keys``.

    A lookup of a few hundred keys reads only the matching pages of each file. Larger lookups scan
    the table but never sort it. All changes take effect at the store's next commit.
    """

    def __init__(self, store: SnapshotFolder, name: str, keys: Sequence[str]):
        self.store = store
        self.name = name
        self.keys = list(keys)

    @property
    def stored(self) -> StoredTable | None:
        """The current stored table, or None if it has no data files."""
        table = self.store.tables.get(self.name)
        return table if table and table.paths else None

    def lookup(self, key_set: KeySet) -> DataFrame:
        """Return the rows for the given keys."""
        return key_set.read(self.stored)

    def with_stored(self, key_set: KeySet, rows: DataFrame) -> DataFrame:
        """Union ``rows`` with any stored rows for the given keys."""
        return self.lookup(key_set).unionByName(rows) if self.stored else rows

    def append(
        self, rows: DataFrame, compact: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Append rows and return them as written. ``compact`` runs periodically on older rows."""

        def compact_and_sort(df: DataFrame) -> DataFrame:
            return self._arranged(compact(df.drop(KEY_HASH)))

        return resolve_current_rows(
            self.store.append(self.name, self._arranged(rows), compact_and_sort).rows, 1
        )

    def upsert(self, rows: DataFrame, affected_keys: KeySet | None = None) -> DataFrame:
        """Upsert rows, replacing all existing rows with the same keys, and return them as written.

        If ``affected_keys`` has no columns, it matches every row and the table is overwritten.
        """
        if not self.keys or (affected_keys and not affected_keys.columns):
            self.clear()
        return self._change(rows, removed=False)

    def remove(self, rows: DataFrame) -> None:
        """Delete the keys of the given table rows by writing tombstones."""
        self._change(rows, removed=True)

    def clear(self) -> None:
        """Remove all rows."""
        if self.stored:
            self.store.tables[self.name] = replace(self.stored, paths=())

    def _arranged(self, rows: DataFrame) -> DataFrame:
        hashed_df = with_expressions(rows, **{KEY_HASH: _key_hash(rows, self.keys)})
        return hashed_df.sortWithinPartitions(KEY_HASH)

    def _change(self, rows: DataFrame, removed: bool) -> DataFrame:
        if self._is_mostly_changes():
            current_df = self.store.read(self.name)
            self.store.put(
                self.name, self._arranged(self._stamped(current_df, removed=False))
            )
        return self.append(self._stamped(rows, removed), latest_changes)

    def _is_mostly_changes(self) -> bool:
        """Return whether the deltas are larger than the base part.

        At that point, rewriting the table costs no more than writing the deltas did.
        """
        if not self.stored or len(self.stored.paths) < _PART_COUNT_THRESHOLD:
            return False
        base_size, *delta_sizes = map(self.store.files.size, self.stored.paths)
        return sum(delta_sizes) > base_size

    def _stamped(self, rows: DataFrame, removed: bool) -> DataFrame:
        counter_key = f"changes of {self.name}"
        change_no = self.store.values[counter_key] = (
            self.store.values.get(counter_key, 0) + 1
        )
        change_df = with_expressions(
            rows, **{CHANGE: literal(change_no), REMOVED: literal(removed)}
        )
        return change_df.withMetadata(CHANGE, {"keys": self.keys})
