"""Training examples packed into columnar blocks for the repeated passes that large nodes need.

A block is a single Spark row holding thousands of examples, so caching it or passing it to a task
only costs a byte copy. Each example is stored once, regardless of how many trees train on it.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cached_property
from itertools import chain
from tempfile import SpooledTemporaryFile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallygrove.functions.draws import hash_bucket, poisson_weights
from tallygrove.operators.frames import with_expressions
from tallygrove.settings import session_settings
from tallygrove.workspace import cached

_BATCH_BYTES = 4 * 1024 * 1024
_BATCH_ROWS = 10_000

# Limit the Arrow batch size so that a task receives only a few blocks at a time.
SMALL_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": _BATCH_BYTES}

# Approximate number of values that a task packs, and later processes, at a time.
_BLOCK_CELLS = 1_000_000

# Each input partition is distributed to at most this many tasks, to keep blocks large.
_MAX_SHARES = 32

# Minimum examples (summed over all trees) and maximum blocks per task.
_TASK_RECORDS, _TASK_BLOCKS = 200_000, 64

# The sample only sets the initial bins of a split search. It never affects which split is chosen.
_SAMPLED_ROWS, _SAMPLED_CELLS = 16_000, 1_000_000

# For nodes with at least this fraction of a block, masking whole columns is faster than indexing.
_MASKED_FRACTION = 1 / 16

# float32 represents integers and half-integers exactly up to this limit.
_FLOAT32_EXACT_LIMIT = 2**22

# A feature's source column index, and its slot if it is a one-hot indicator.
FeatureSource = tuple[int, int | None]


def row_limited_batch_settings(width: int) -> dict[str, int]:
    """Return settings that limit Arrow batches by row count, for rows of ``width`` values.

    With any lower byte limit, Spark recomputes the batch size after appending each row, which
    takes longer than writing the row.
    """
    max_rows = min(_BATCH_ROWS, math.ceil(_BATCH_BYTES / (8 * width)))
    return {
        "spark.sql.execution.arrow.maxBytesPerBatch": 2**31 - 1,
        "spark.sql.execution.arrow.maxRecordsPerBatch": max_rows,
    }


def spool_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Buffer all batches in a temporary file and yield them once the input is exhausted.

    A task that writes megabytes of output while input is still pending fills its socket buffers
    in both directions, which can deadlock the connection.
    """
    if (first := next(batches, None)) is None:
        return
    with SpooledTemporaryFile(_BATCH_BYTES) as file:
        with pa.ipc.new_stream(file, first.schema) as writer:
            for batch in chain([first], batches):
                writer.write_batch(batch)
        file.seek(0)
        yield from pa.ipc.open_stream(file)


def to_column_matrix(values: pa.ChunkedArray, kind: type = float) -> np.ndarray:
    """Transpose equal-length arrays into a matrix with one row per position and NaN for nulls."""
    columns = np.empty((len(values[0]), len(values)), kind)
    offset = 0
    for chunk in values.chunks:
        flat = chunk.flatten().to_numpy(zero_copy_only=False)
        columns[:, offset : offset + len(chunk)] = flat.reshape(-1, len(columns)).T
        offset += len(chunk)
    return columns


def binary_cells(cells: Sequence[np.ndarray]) -> pa.Array:
    """Build an Arrow binary array with the bytes of each input array as one element.

    ``pa.array`` would reserve up to twice their size, from an allocator that retains freed memory.
    """
    offsets = np.cumsum([0, *(cell.nbytes for cell in cells)], dtype=np.int32)
    buffers = map(pa.py_buffer, (offsets, b"".join(cells)))
    return pa.Array.from_buffers(pa.binary(), len(cells), [None, *buffers])


def encode_labels(labels: pa.ChunkedArray, classes: Sequence[int]) -> np.ndarray:
    """Encode each label as its 1-based index in the sorted classes, or 0 if it is null."""
    return np.searchsorted(classes, labels.fill_null(-1).to_numpy(), side="right")


def sorted_order(values: np.ndarray) -> np.ndarray:
    """Return the indices that sort ``values``. NaNs come first, left of every threshold."""
    if not (missing := np.isnan(values)).any():
        return values.argsort()
    # NaN slows sorting, so sort it as infinity, then add the NaN and infinity indices separately.
    below_inf = np.fmin(values, np.inf).argsort()[: np.count_nonzero(values < np.inf)]
    return np.concatenate(
        [np.flatnonzero(missing), below_inf, np.flatnonzero(values == np.inf)]
    )


def _ranks(values: np.ndarray, sample: np.ndarray) -> np.ndarray:
    """Rank each value as ``1 + count(sample < value) + count(sample <= value)``, or 0 if NaN."""
    order = sorted_order(values)[np.isnan(values).sum() :]
    sorted_values = values.take(order)
    ranks = np.zeros(len(values), np.uint16)
    edges = np.concatenate(
        [sorted_values.searchsorted(sample, side) for side in ("left", "right")]
    )
    ranks[order] = 1 + np.bincount(edges, minlength=len(order)).cumsum()[: len(order)]
    return ranks


class Block(NamedTuple):
    """Columnar arrays with examples along the last axis. ``weights`` has one row per tree."""

    nodes: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    values: np.ndarray
    ranks: np.ndarray


def _joined(blocks: list[Block]) -> Block:
    """Concatenate ``blocks`` and clear the list so that the underlying batches can be freed."""
    combined = Block(*(np.concatenate(parts, axis=-1) for parts in zip(*blocks)))
    blocks.clear()
    return combined


def _group_rows_by_key(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct key with the indices of its rows."""
    order = keys.astype(np.min_scalar_type(keys.max())).argsort(kind="stable")
    for indices in np.split(order, np.flatnonzero(np.diff(keys.take(order))) + 1):
        yield int(keys[indices[0]]), indices


@dataclass(frozen=True)
class BlockLayout:
    """Block metadata: the source columns of each tree's features and a sorted sample per column.

    A column known to contain only integers in a range stores that range instead of a sample.
    """

    classes: Sequence[int]
    trees: Sequence[Sequence[FeatureSource]]
    samples: Sequence[np.ndarray | range]

    @property
    def block_rows(self) -> int:
        return math.ceil(
            _BLOCK_CELLS / (len(self.samples) + len(self.classes) + len(self.trees))
        )

    @property
    def value_type(self) -> type:
        """The narrowest float dtype known to represent every value."""
        fits_float32 = all(
            isinstance(s, range) and s.stop <= _FLOAT32_EXACT_LIMIT
            for s in self.samples
        )
        return np.float32 if fits_float32 else np.float64

    @property
    def _types(self) -> tuple:
        return (
            np.int32,
            np.min_scalar_type(len(self.classes)),
            np.uint8,
            self.value_type,
            np.uint16,
        )

    def pack(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pack rows into blocks, each tagged with the ``task`` its rows are assigned to."""
        return spool_batches(self._pack_in_turn(batches))

    def _pack_in_turn(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        pending, block_rows = [], self.block_rows
        for batch in batches:
            for start in range(0, len(batch), block_rows):
                pending.append(batch.slice(start, block_rows))
                if sum(map(len, pending)) >= block_rows:
                    yield self._packed(pa.Table.from_batches(pending))
                    pending = []
        if pending:
            yield self._packed(pa.Table.from_batches(pending))

    def _packed(self, rows: pa.Table) -> pa.RecordBatch:
        values = to_column_matrix(rows["values"])
        ranks = np.zeros(values.shape, np.uint16)
        for column, sample in enumerate(self.samples):
            if not isinstance(sample, range):
                ranks[column] = _ranks(values[column], sample)
        if "draws" in rows.column_names:
            weights = poisson_weights(to_column_matrix(rows["draws"], np.int64))
        else:
            weights = np.tile(
                rows["weight"].cast(pa.uint8()).to_numpy(), (len(self.trees), 1)
            )
        labels = encode_labels(rows["label"], self.classes)
        block = Block(rows["node"].to_numpy(), labels, weights, values, ranks)
        task_ids, task_rows = zip(*_group_rows_by_key(rows["task"].to_numpy()))
        arrays = map(np.asarray, block, self._types)
        cells = [
            binary_cells([array.take(idx, axis=-1) for idx in task_rows])
            for array in arrays
        ]
        return pa.record_batch(
            [pa.array(task_ids, pa.int32()), *cells], ["task", *Block._fields]
        )

    def unpack(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
        """Deserialize blocks and coalesce them into blocks of about ``block_rows`` examples."""
        pending, n_rows = [], 0
        for cells in (cells for batch in batches for cells in zip(*batch.columns)):
            buffers = (cell.as_buffer() for cell in cells)
            nodes, labels, *matrices = map(np.frombuffer, buffers, self._types)
            pending.append(
                Block(nodes, labels, *(m.reshape(-1, len(nodes)) for m in matrices))
            )
            if (n_rows := n_rows + len(nodes)) >= self.block_rows:
                yield _joined(pending)
                n_rows = 0
        if pending:
            yield _joined(pending)


@dataclass(frozen=True)
class NodeRows:
    """The examples in a block that belong to ``node``, as a boolean mask or row indices."""

    node: int
    block: Block
    tree: int
    sources: Sequence[FeatureSource]
    members: np.ndarray

    @cached_property
    def size(self) -> int:
        return (
            np.count_nonzero(self.members)
            if self.members.dtype == bool
            else len(self.members)
        )

    @cached_property
    def rows(self) -> np.ndarray:
        return (
            np.flatnonzero(self.members) if self.members.dtype == bool else self.members
        )

    @cached_property
    def labels(self) -> np.ndarray:
        return self.block.labels.take(self.rows)

    @cached_property
    def weights(self) -> np.ndarray:
        return self.block.weights[self.tree].take(self.rows)

    def values(self, position: int) -> np.ndarray:
        column, slot = self.sources[position]
        values = self.block.values[column].take(self.rows)
        return (values if slot is None else values == slot).astype(float, copy=False)

    def ranks(self, position: int) -> np.ndarray:
        return self.block.ranks[self.sources[position][0]].take(self.rows)

    @property
    def _masked(self) -> bool:
        return self.members.dtype == bool and self.size >= _MASKED_FRACTION * len(
            self.members
        )

    def compared(self, position: int) -> np.ndarray:
        """Return the values to build a ``moved`` mask from: this node's or the whole block's."""
        if not self._masked:
            return self.values(position)
        column, slot = self.sources[position]
        return (
            self.block.values[column]
            if slot is None
            else self.block.values[column] == slot
        )

    def moved(self, node: int, chosen: np.ndarray) -> "NodeRows":
        members = self.members & chosen if self._masked else self.rows.compress(chosen)
        return NodeRows(node, self.block, self.tree, self.sources, members)


class Step(NamedTuple):
    """A node split. Values in ``(low, high]`` go to the right child, node ``left + 1``."""

    position: int
    low: float
    high: float
    left: int


def _descend(
    block: Block,
    layout: BlockLayout,
    splits: Mapping[int, Step],
    target_nodes: set[int],
) -> Iterator[NodeRows]:
    same_node = block.nodes == block.nodes[0]
    groups = (
        [(int(block.nodes[0]), same_node)]
        if same_node.all()
        else _group_rows_by_key(block.nodes)
    )
    for first_node, members in groups:
        for tree, sources in enumerate(layout.trees):
            weights = block.weights[tree]
            in_bag = (
                weights > 0
                if members is same_node
                else members[weights.take(members) > 0]
            )
            stack = [NodeRows(first_node + tree, block, tree, sources, in_bag)]
            while stack:
                current = stack.pop()
                if current.size and current.node in target_nodes:
                    yield current
                elif current.size and (split := splits.get(current.node)):
                    values = current.compared(split.position)
                    goes_right = values > split.low
                    if split.high < math.inf:
                        goes_right &= values <= split.high
                    for child, mask in enumerate((~goes_right, goes_right), split.left):
                        if child in target_nodes or child in splits:
                            stack.append(current.moved(child, mask))


@dataclass(frozen=True)
class PackedExamples:
    """A DataFrame of ``blocks`` and the splits (``steps``) that route their examples to nodes."""

    blocks: DataFrame
    packing: BlockLayout
    steps: dict[int, Step] = field(default_factory=dict)

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        n_rows: int,
        classes: Sequence[int],
        ranges: Sequence[range | None],
        trees: Sequence[Sequence[FeatureSource]],
        numeric_df: DataFrame | None = None,
    ) -> "PackedExamples":
        """Pack rows with ``node``, ``label``, ``values`` and either ``weight`` or ``draws``.

        ``weight`` (at most 255) applies to all ``trees``, while ``draws`` holds one hash per tree
        from which its weight is sampled. In the k-th tree a row starts at ``node + k``. ``ranges``
        gives each column's integer range, if any. ``numeric_df`` optionally provides ``values``
        for only the columns without a range, when those are cheaper to read.
        """
        samples = list(ranges)
        if unbounded := [
            column for column, bounds in enumerate(ranges) if bounds is None
        ]:
            size = min(_SAMPLED_ROWS, math.ceil(_SAMPLED_CELLS / len(ranges)))
            df, columns = (
                (rows, range(len(ranges)))
                if numeric_df is None
                else (numeric_df, unbounded)
            )
            sample = (
                df.select("values")
                .sample(size / max(n_rows, size), seed=0)
                .toArrow()[:size]
            )
            matrix = (
                to_column_matrix(sample["values"])
                if sample
                else np.empty((len(columns), 0))
            )
            for column, values in zip(columns, matrix, strict=True):
                if ranges[column] is None:
                    samples[column] = np.sort(values[~np.isnan(values)])
        layout = BlockLayout(classes, trees, samples)
        cores = rows.sparkSession.sparkContext.defaultParallelism
        waves = math.ceil(n_rows / (layout.block_rows * _TASK_BLOCKS * cores))
        n_tasks = (
            cores * waves
            if waves > 1
            else min(cores, 1 + n_rows * len(trees) // _TASK_RECORDS)
        )
        # Task assignment is independent of row order, so recomputing a lost task is deterministic.
        n_buckets = min(n_tasks, _MAX_SHARES)
        bucket = hash_bucket("spark_partition_id(), label, values", n_buckets)
        task_expr = f"(spark_partition_id() * {n_buckets} + {bucket}) % {n_tasks}"
        schema = ", ".join(["task INT", *(f"{name} BINARY" for name in Block._fields)])
        blocks = with_expressions(rows, task=task_expr).mapInArrow(layout.pack, schema)
        return cls(blocks.repartitionById(n_tasks, "task").drop("task"), layout)

    @contextmanager
    def loaded(self) -> Iterator[None]:
        """Materialize the blocks and keep them cached for subsequent passes."""
        width = len(self.packing.samples) + len(self.packing.trees) + 2
        with cached(self.blocks):
            with session_settings(
                self.blocks.sparkSession, row_limited_batch_settings(width)
            ):
                self.blocks.count()
            yield

    def sample(self, tree: int, position: int) -> np.ndarray | range:
        """Return the sorted sample or integer range of a tree's feature."""
        column, slot = self.packing.trees[tree][position]
        return self.packing.samples[column] if slot is None else range(2)

    def map_nodes(
        self,
        nodes: Sequence[int],
        func: Callable[[Iterator[NodeRows]], Iterator[pa.RecordBatch]],
        schema: StructType | str,
        *,
        shrinks: bool = False,
        ranked: bool = False,
    ) -> DataFrame:
        """Apply ``func`` to each partition's examples at the given nodes.

        A task consumes all its input before emitting output. It spools the output if ``func``
        ``shrinks`` the data, and the input blocks otherwise. Ranks are only sent if ``ranked``.
        """
        layout = self.packing
        target_nodes = set(nodes)
        splits = {}
        # Child IDs exceed their parent's, so a reverse scan finds every path to a target node.
        for node, split in sorted(self.steps.items(), reverse=True):
            if any(
                child in target_nodes or child in splits
                for child in (split.left, split.left + 1)
            ):
                splits[node] = split

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            blocks = layout.unpack(batches if shrinks else spool_batches(batches))
            output = func(
                rows
                for block in blocks
                for rows in _descend(block, layout, splits, target_nodes)
            )
            return spool_batches(output) if shrinks else output

        input_df = self.blocks if ranked else with_expressions(self.blocks, ranks="X''")
        return input_df.mapInArrow(map_partition, schema)
