"""Jobs that process chunks sequentially, so their results depend on chunk order."""

from abc import abstractmethod
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tallygrove.features.persistence import from_json, to_json
from tallygrove.features.stages import NotFittedError
from tallygrove.functions.expressions import literal, quote, quote_all
from tallygrove.operators.frames import aggregate, with_expressions
from tallygrove.sources.snapshots import SnapshotFolder
from tallygrove.sources.tables import SOURCE_FILE
from tallygrove.streaming.base import StreamJob
from tallygrove.streaming.undo import UndoLog
from tallygrove.validation import require
from tallygrove.workspace import cached

# Maximum number of chunk IDs to collect to the driver at a time.
_MAX_LISTED_CHUNKS = 256

# Each staged row is tagged with its delivery number and the sequence number of its batch.
_DELIVERY_METADATA_COLUMNS = ("_delivery", "_arrival")


@dataclass(frozen=True)
class Chunk:
    """All ``rows`` of a chunk, and the subset ``added`` by the current ``delivery``."""

    number: int
    rows: DataFrame
    added: DataFrame
    delivery: int


class ChunkedJob(StreamJob):
    """A job that processes complete chunks in ascending order and commits after each delivery.

    A chunk may span any number of files and batches, so its rows are staged in the ``waiting``
    table until it is closed. ``run`` and ``update`` close all staged chunks, unless told to leave
    the highest one open; a stream from ``start`` closes a chunk when a higher one begins. Without
    a ``chunk_column``, each batch is one chunk.

    Rows that arrive after their chunk was processed reopen the last chunk and are added to it,
    even in a later run. That chunk's changes are rolled back and it is reprocessed in full. With
    ``reopen`` disabled, late rows are written to the ``quarantine`` table with a ``reason``. Rows
    with a NULL chunk are always quarantined.

    ``order_column`` names a numeric or string column that increases as rows are produced. The chunk
    column then identifies deliveries: rows below the high-water mark of earlier deliveries are late
    and are added to the last chunk first, and only the remaining rows form a new chunk.
    """

    # Tables and values that are excluded from rollback when a chunk is reopened.
    _lasting = ("revision",)

    def __init__(
        self,
        spark: SparkSession,
        folder: str | SnapshotFolder,
        required_columns: Sequence[str] = (),
        chunk_column: str | None = "chunk",
        *,
        order_column: str | None = None,
        reopen: bool = True,
    ):
        require(
            reopen or order_column is None,
            "rows that are late by their order need reopen",
        )
        super().__init__(spark, folder, required_columns)
        self.chunk_column = chunk_column
        self.order_column = order_column
        self.reopen = reopen
        self._delivery_undo = UndoLog(self.store, "before_delivery", self._lasting)
        self._chunk_undo = UndoLog(self.store, "before_chunk", self._lasting)

    @abstractmethod
    def _process(self, chunk: Chunk) -> None:
        """Apply a complete chunk to the store. The caller commits the changes."""

    @property
    def last_chunk(self) -> int | None:
        """The highest value of the chunk column that has been processed."""
        return self.store.values.get("last_chunk")

    @property
    def revision(self) -> int:
        """The number of rollbacks this job has performed."""
        return self.store.values.get("revision", 0)

    def update(self, df: DataFrame, *, leave_open: bool = False) -> Self:
        """Ingest one DataFrame, then process the closed chunks."""
        return super().update(df).process_waiting(leave_open=leave_open)

    def process_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._receive(batch_df, batch_id)
        self.process_waiting(leave_open=True)

    def run(self, stream: DataFrame, *, leave_open: bool = False) -> Self:
        """Ingest all new data since the last run, in any order, then process its chunks."""
        self._writer(stream, self._receive).trigger(
            availableNow=True
        ).start().awaitTermination()
        return self.process_waiting(leave_open=leave_open)

    def process_waiting(self, *, leave_open: bool = False) -> Self:
        """Close and process the staged chunks, except the highest if ``leave_open`` is set."""
        store = self.store
        if "waiting" not in store.tables:
            return self
        closed_df = staged_df = self._staged()
        if leave_open:
            max_delivery = staged_df.selectExpr("max(_delivery)").first()[0]
            closed_df = staged_df.filter(f"_delivery < {literal(max_delivery)}")
        if self._process_each(closed_df, final=not self.reopen) or not leave_open:
            with store.transaction():
                del store.tables["waiting"]
                if leave_open:
                    store.put("waiting", staged_df.filter(self._after("seen")))
                is_replayable = (
                    f"{self._after('settled')} AND NOT {self._after('seen')}"
                )
                store.put("last_delivery", staged_df.filter(is_replayable))
            store.remove_replaced()
        return self

    def reject_waiting(self, chunk: int, reason: str) -> Self:
        """Quarantine the staged rows of a chunk that cannot be processed.

        The rows can be redelivered. Late rows are staged under the last chunk, not their own.
        """
        staged_df = self.store.read("waiting")
        in_chunk = f"_delivery = {chunk} AND {self._after('seen')}"
        with self.store.transaction():
            self._quarantine(staged_df.filter(in_chunk), literal(reason))
            self.store.put("waiting", staged_df.filter(f"NOT ({in_chunk})"))
        return self

    def backfill(self, df: DataFrame) -> Self:
        """Process a full table without staging it. Call again to resume after an interruption.

        Backfilled chunks are final, so late rows for the last one are processed as a separate step.
        """
        require(self.chunk_column is not None, "a backfill needs a chunk column")
        with cached(df):
            tagged_df = with_expressions(
                df, _delivery=quote(self.chunk_column), _arrival="0L"
            )
            n_processed = tagged_df.filter(f"{self._after('seen')} IS NOT TRUE").count()
            unchanged = n_processed == self.store.values.get("processed_rows", 0)
            require(
                unchanged,
                f"the chunks up to {self.last_chunk} have changed, or one is NULL",
            )
            if self._accepts(df):
                self._process_each(tagged_df.drop(SOURCE_FILE), final=True)
        return self

    def _staged(self) -> DataFrame:
        """Return the pending rows plus the last delivery, which is retained for reprocessing."""
        pending_df = self.store.read("waiting")
        if "last_delivery" not in self.store.tables:
            return pending_df
        union_df = pending_df.unionByName(
            self.store.read("last_delivery"), allowMissingColumns=True
        )
        return union_df.select(quote_all(pending_df.columns))

    def _after(self, offset_key: str) -> str:
        """Build a SQL predicate for staged rows past the ``seen`` or ``settled`` offset."""
        if (last_chunk := self.last_chunk) is None:
            return "(_delivery IS NOT NULL)"
        offset = self.store.values.get(offset_key, 0)
        return f"(_delivery > {last_chunk} OR _delivery = {last_chunk} AND _arrival > {offset})"

    def _has_started(self) -> bool:
        # Always skip empty batches, even the first, since there is nothing to process.
        return True

    def _apply(self, df: DataFrame) -> None:
        if self.chunk_column is None:
            chunk_no = (self.last_chunk or 0) + 1
            with cached(df):
                self._commit(Chunk(chunk_no, df, df, chunk_no), df.count(), final=True)
            return
        batch_no = self.store.values["arrivals"] = (
            self.store.values.get("arrivals", 0) + 1
        )
        chunk_no = quote(self.chunk_column)
        last = literal(self.last_chunk)
        delivery_expr = f"BIGINT(if({chunk_no} <= {last}, {last if self.reopen else 'NULL'}, {chunk_no}))"
        tagged_df = with_expressions(
            df, _delivery=delivery_expr, _arrival=literal(batch_no)
        )
        # Sort the files so that reading one chunk can skip the data of the others.
        staged_df = self.store.append(
            "waiting", tagged_df.sortWithinPartitions("_delivery")
        ).rows
        if not (rejected_df := staged_df.filter("_delivery IS NULL")).isEmpty():
            self._quarantine(
                rejected_df, f"if({chunk_no} IS NULL, 'no_chunk', 'chunk_closed')"
            )

    def _quarantine(self, df: DataFrame, reason: str) -> None:
        self.store.append(
            "quarantine",
            with_expressions(df.drop(*_DELIVERY_METADATA_COLUMNS), reason=reason),
        )

    def _deliveries(self, df: DataFrame) -> Iterator[tuple[int, int]]:
        """Yield the delivery number and new row count of each delivery with unprocessed rows."""
        while True:
            counts_df = aggregate(
                df.filter(self._after("seen")), ["_delivery"], "count(1) AS _size"
            )
            page = counts_df.orderBy("_delivery").take(_MAX_LISTED_CHUNKS)
            yield from page
            if len(page) < _MAX_LISTED_CHUNKS:
                return

    def _process_each(self, staged_df: DataFrame, final: bool) -> bool:
        """Process and commit each delivery in order. Returns whether any were processed."""
        delivery_no = None
        for delivery_no, n_added in self._deliveries(staged_df):
            df = staged_df.filter(f"_delivery = {delivery_no}")
            chunk_df, added_df = (
                df.filter(self._after(key)).drop(*_DELIVERY_METADATA_COLUMNS)
                for key in ("settled", "seen")
            )
            self._commit(
                Chunk(delivery_no, chunk_df, added_df, delivery_no), n_added, final
            )
        return delivery_no is not None

    def _commit(self, delivery: Chunk, n_added: int, final: bool) -> None:
        with self.store.transaction():
            values = self.store.values
            if delivery.number == self.last_chunk:
                self._take_back(self._delivery_undo)
            else:
                values["settled"] = 0
            with self._delivery_undo.recording():
                if self.order_column is None:
                    self._process(delivery)
                else:
                    self._process_late_then_new(delivery)
            values.update(last_chunk=delivery.number, seen=values.get("arrivals", 0))
            values["processed_rows"] = values.get("processed_rows", 0) + n_added
            if final:
                self._settle_delivery()

    def _process_late_then_new(self, delivery: Chunk) -> None:
        store = self.store
        order_col = quote(self.order_column)

        def extend_open_chunk(condition: str) -> None:
            store.append("open_chunk", delivery.rows.filter(condition))
            df = store.read("open_chunk")
            added_df = delivery.added.filter(condition)
            with self._chunk_undo.recording():
                self._process(
                    Chunk(store.values["open_chunk"], df, added_df, delivery.number)
                )

        high_water_mark = literal(store.values.get("highest"))
        is_late = f"coalesce({order_col} < {high_water_mark}, false)"
        aggs = (
            f"any({is_late})",
            f"any(NOT {is_late})",
            f"greatest(max({order_col}), {high_water_mark})",
        )
        has_late, has_new, store.values["highest"] = delivery.rows.selectExpr(
            *aggs
        ).first()
        if has_late:
            self._take_back(self._chunk_undo)
            extend_open_chunk(is_late)
        if has_new:
            store.tables.pop("open_chunk", None)
            store.values["open_chunk"] = delivery.number
            extend_open_chunk(f"NOT {is_late}")

    def _take_back(self, undo_log: UndoLog) -> None:
        undo_log.take_back()
        self.store.values["revision"] = self.revision + 1

    def _settle_delivery(self) -> None:
        self._delivery_undo.forget()
        self.store.values["settled"] = self.store.values.get("seen", 0)

    def _settle(self) -> None:
        """Finalize all processed chunks, to protect a change that must never be rolled back."""
        self._settle_delivery()
        self._chunk_undo.forget()
        self.store.tables.pop("open_chunk", None)


class VersionedJob(ChunkedJob):
    """A chunked job that publishes a model version for each chunk it trains on.

    A reprocessed chunk keeps its version number, and the new model supersedes the old one.
    """

    _lasting = (*ChunkedJob._lasting, "published")

    @property
    def n_versions(self) -> int:
        """The number of chunks trained on so far. Versions are numbered from 1."""
        return self.store.values.get("n_versions", 0)

    def _publish(self, model: object) -> None:
        values = self.store.values
        commit_no = self.store.commit_no + 1
        values.update(n_versions=self.n_versions + 1, latest=to_json(model, self.store))
        if values.get("published", {}).get("commit") != commit_no:
            values["published"] = {"commit": commit_no, "versions": []}
        values["published"]["versions"].append([self.n_versions, values["latest"]])

    def _published(self, commit_no: int) -> Iterator[list]:
        """Yield each version number and serialized model up to a commit, newest first."""
        while commit_no and (
            published := self.store.values_at(commit_no).get("published")
        ):
            yield from reversed(published["versions"])
            commit_no = published["commit"] - 1

    def _version(self, version: int | None = None) -> object:
        """Load the given model version, defaulting to the latest."""
        if self.n_versions == 0:
            raise NotFittedError("no chunk has been learned yet")
        if version in (None, self.n_versions):
            return from_json(self.store.values["latest"], self.store)
        require(
            1 <= version <= self.n_versions, f"versions run from 1 to {self.n_versions}"
        )
        # A version can no longer be superseded once two later versions exist.
        commits = range(1, self.store.commit_no)
        values_at = self.store.values_at
        index = bisect_left(
            commits, version + 2, key=lambda n: values_at(n).get("n_versions", 0)
        )
        model_json = next(
            model for v, model in self._published(index + 1) if v == version
        )
        return from_json(model_json, self.store)

    def _versions(self, include_superseded: bool = False) -> list:
        """Load all model versions, oldest first, optionally including superseded ones."""
        published = list(self._published(self.store.commit_no))[::-1]
        versions = published if include_superseded else dict(published).items()
        return [from_json(model, self.store) for _, model in versions]
