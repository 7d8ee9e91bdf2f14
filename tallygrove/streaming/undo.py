"""Rollback of a job's last step, so that it can be rerun with additional rows."""

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from copy import deepcopy

from tallygrove.sources.snapshots import SnapshotFolder


def _restore(entries: dict, previous_entries: dict) -> None:
    for name, entry in previous_entries.items():
        if entry is None:
            entries.pop(name, None)
        else:
            entries[name] = entry


class UndoLog:
    """Record the tables and values that one step replaced, under ``name`` in the same store.

    Tables are never modified in place, so no data is copied; the log only keeps references to their
    previous files. Tables and values in ``excluded_names`` are not rolled back.
    """

    def __init__(
        self, store: SnapshotFolder, name: str, excluded_names: Collection[str]
    ):
        self._store = store
        self._name = name
        self._lasting = excluded_names

    @contextmanager
    def recording(self) -> Iterator[None]:
        """Finalize the previous step and record this block's changes for rollback."""
        self.forget()
        store = self._store
        tables = dict(store.tables)
        values = deepcopy(store.values)
        yield
        replaced = self._changed(tables, store.tables)
        record = {
            "tables": list(replaced),
            "values": self._changed(values, store.values),
        }
        store.values[self._name] = record
        _restore(
            store.tables,
            {f"{self._name}/{name}": table for name, table in replaced.items()},
        )

    def take_back(self) -> None:
        """Roll back the recorded step, unless it has been finalized."""
        tables, values = self.forget()
        _restore(self._store.tables, tables)
        _restore(self._store.values, values)

    def forget(self) -> tuple[dict, dict]:
        """Finalize the recorded step and return the tables and values that it replaced."""
        store = self._store
        record = store.values.pop(self._name, {"tables": [], "values": {}})
        tables = {
            name: store.tables.pop(f"{self._name}/{name}", None)
            for name in record["tables"]
        }
        return tables, record["values"]

    def _changed(self, before: dict, after: dict) -> dict:
        names = (name for name in before | after if name not in self._lasting)
        return {
            name: before.get(name)
            for name in names
            if before.get(name) != after.get(name)
        }
