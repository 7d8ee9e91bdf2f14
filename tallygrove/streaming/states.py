"""Persistent accumulator state, organized so that a batch reads and writes only what it affects."""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame

from tallygrove.sources.keyed import KeyedTable, KeySet
from tallygrove.sources.snapshots import SnapshotFolder
from tallygrove.streaming.accumulators import Accumulator, Distribution, RocAuc
from tallygrove.streaming.distributions import RunningDistribution
from tallygrove.streaming.won_pairs import ConcordantPairs


class StoredState(Protocol):
    """Interface for a job's persistent state. Changes take effect at the store's next commit."""

    def add(self, df: DataFrame, affected_keys: KeySet) -> DataFrame:
        """Add a batch and return the updated result for the affected groups."""

    def clear(self) -> None:
        """Remove all accumulated state."""


class MergedState:
    """State in the ``state_<name>`` table, upserted if bounded and appended to if unbounded."""

    def __init__(
        self, store: SnapshotFolder, name: str, metric: Accumulator, by: Sequence[str]
    ):
        self._metric = metric
        self._by = by
        self._table = KeyedTable(store, f"state_{name}", by)

    def clear(self) -> None:
        self._table.clear()

    def add(self, df: DataFrame, affected_keys: KeySet) -> DataFrame:
        metric = self._metric
        by = self._by
        table = self._table
        state = metric.partial(df, by)
        is_first_batch = not table.stored
        if metric.grows:
            appended = table.append(state, lambda partials: metric.merge(partials, by))
            return metric.result(
                appended if is_first_batch else table.lookup(affected_keys), by
            )
        if not is_first_batch:
            state = metric.merge(table.with_stored(affected_keys, state), by)
        return metric.result(table.upsert(state, affected_keys), by)


def create_stored_state(
    store: SnapshotFolder, name: str, metric: Accumulator, by: Sequence[str]
) -> StoredState:
    """Create the state for a metric. Subclasses may override its logic, so they use ``MergedState``."""
    specialized_states = (
        {RocAuc: ConcordantPairs, Distribution: RunningDistribution}
        if metric.grows
        else {}
    )
    return specialized_states.get(type(metric), MergedState)(store, name, metric, by)
