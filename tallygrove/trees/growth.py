"""Level-wise training of multiple trees at once, as in PLANET (Panda et al., 2009).

Large nodes use the distributed split search, so the number of jobs scales with depth rather than
with the number of nodes or trees. Their rows are packed into blocks once and routed to nodes using
a single list of all splits so far, without being shuffled. Once a node is small enough, its rows
are shuffled to a single task that grows the remaining subtree.

A node is identified by its ``tree`` and its ``path`` from the root, such as ``"LR"``. An open node
is a large node that is awaiting a split search.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tallygrove.functions.draws import hash_bucket
from tallygrove.functions.expressions import literal
from tallygrove.operators.frames import union_all, with_expressions
from tallygrove.operators.joins import find_large_groups
from tallygrove.settings import (
    LARGE_GROUP_ROWS,
    MAX_SEARCHED_FEATURES,
    SUBTREE_CELLS,
    session_settings,
)
from tallygrove.trees.blocks import (
    SMALL_BATCH_SETTINGS,
    NodeRows,
    PackedExamples,
    FeatureSource,
    Step,
)
from tallygrove.trees.rule import GrowthRule
from tallygrove.trees.search import (
    UNBOUNDED,
    BestSplit,
    OpenNode,
    best_splits,
    class_scale_factor,
)
from tallygrove.trees.subtrees import (
    Node,
    SubtreeRoot,
    grow_packed_subtrees,
    grow_subtrees,
    node_schema,
    node_table,
)
from tallygrove.workspace import checkpoint, new_folder

_NODE_PATH_KEY = ["tree", "path"]

# Checkpoint routed rows after this many levels so later traversals start from their current nodes.
_LEVELS_PER_GROUP = 10

# Tasks with fewer rows do not justify the overhead of a Python worker and an output file.
_ROWS_PER_TASK = 100_000


@dataclass(frozen=True)
class GrowthPlan:
    """Size limits and parallelism for tree training.

    Nodes with more than ``subtree_rows`` rows use the distributed split search, ``most_open`` at a
    time. Smaller nodes are grown locally across ``tasks`` tasks. If ``bins`` is set, numeric
    features have already been discretized to integers below ``bins``.
    """

    classes: Sequence[int]
    rule: GrowthRule
    subtree_rows: int
    most_open: int
    tasks: int
    bins: int | None

    @classmethod
    def choose(
        cls,
        spark: SparkSession,
        classes: Sequence[int],
        rule: GrowthRule,
        records: int,
        *,
        bins: int | None = None,
    ) -> "GrowthPlan":
        """Build a plan for approximately ``records`` examples across all trees."""
        cores = spark.sparkContext.defaultParallelism
        vector_size = len(rule.slots)
        # Limit each task to twice the average rows per core, and to what fits in memory.
        skew_limit = max(2 * records // cores, LARGE_GROUP_ROWS.get(spark))
        memory_row_limit = max(
            1, SUBTREE_CELLS.get(spark) // (vector_size + len(classes) + 1)
        )
        search_cost = min(
            rule.feature_count(rule.n_features), vector_size
        ) * class_scale_factor(classes)
        max_open_nodes = max(2, MAX_SEARCHED_FEATURES.get(spark) // search_cost)
        # Use several tasks per core so that two large subtrees rarely hash to the same task.
        target_tasks = min(8 * cores, records // _ROWS_PER_TASK)
        n_tasks = max(
            cores, target_tasks, records // max(memory_row_limit, _ROWS_PER_TASK)
        )
        return cls(
            classes,
            rule,
            min(skew_limit, memory_row_limit),
            max_open_nodes,
            n_tasks,
            bins,
        )

    def ranges(self, slots: Sequence[range | None]) -> list[range | None]:
        """Return the integer range of each feature, or None if it is continuous."""
        return [
            range(self.bins) if slot_range is None and self.bins else slot_range
            for slot_range in slots
        ]


@dataclass(frozen=True)
class SharedExamples:
    """A training set of ``n_rows`` examples shared by all trees, one per row.

    Each row has ``label``, ``values`` described by ``slots``, and either a ``weight`` or the
    ``draws`` for all trees. ``trees`` maps each tree's features to their source values. ``numbers``
    contains only the non-slot ``values``, so it can be read without a category lookup.
    """

    rows: DataFrame
    n_rows: int
    slots: Sequence[range | None]
    trees: Sequence[Sequence[FeatureSource]]
    numbers: DataFrame | None = None


@dataclass(frozen=True)
class _Place:
    """A node's location within a level group, under the starting node at index ``start``.

    ``ends`` holds the bounds on each feature imposed by the splits since that starting node.
    """

    start: int
    path: str
    records: int
    ends: Mapping[int, tuple[float, float]] = field(default_factory=dict)

    def child(
        self, direction: str, records: int, position: int, threshold: float
    ) -> "_Place":
        low, high = self.ends.get(position, UNBOUNDED)
        bounds = {
            **self.ends,
            position: (low, threshold) if direction == "L" else (threshold, high),
        }
        return _Place(self.start, self.path + direction, records, bounds)


class _LevelGroup:
    """Consecutive tree levels below a set of large nodes, with node IDs local to the group.

    ``start_nodes`` holds the ``tree`` and ``path`` of those large nodes, each with about
    ``records`` examples. The data collected or broadcast is bounded by a small multiple of the
    number of nodes searched.
    """

    def __init__(
        self,
        plan: GrowthPlan,
        examples: PackedExamples,
        start_nodes: pa.Table,
        records: int,
        schema: StructType,
    ):
        self._plan = plan
        self._spark = examples.blocks.sparkSession
        self._schema = schema
        self._trees = start_nodes["tree"].combine_chunks()
        self.examples = examples
        self._places = [
            _Place(*start, records)
            for start in enumerate(start_nodes["path"].to_pylist())
        ]
        self._settled: list[tuple[int, Node]] = []
        self.open = list(range(len(self._places)))
        self.small = []

    def split_level(self) -> None:
        """Find the best split for each open node and update the row routing."""
        rule = self._plan.rule
        trees = self._trees.to_pylist()
        open_nodes = {}
        for node_id in self.open:
            location = self._places[node_id]
            candidates = rule.candidates(
                trees[location.start]["tree_no"], location.path
            )
            packed_tree = location.start % len(self.examples.packing.trees)
            open_nodes[node_id] = OpenNode(
                packed_tree, location.records, candidates, location.ends
            )
        splits = best_splits(self.examples, open_nodes, rule)
        self.open = []
        for node_id in open_nodes:
            self._split(node_id, splits[node_id])

    def nodes(self) -> DataFrame:
        """Return the searched nodes and their leaf children."""
        start_indices, nodes = zip(*self._settled)
        table = node_table(
            self._trees.take(list(start_indices)), nodes, self._plan.classes
        )
        return checkpoint(self._spark.createDataFrame(table, self._schema).coalesce(1))

    def subtrees(self) -> DataFrame:
        """Grow the subtrees rooted at the small nodes and return all their nodes."""
        plan = self._plan
        small_nodes = {node_id: self._places[node_id] for node_id in self.small}
        roots = {
            node_id: SubtreeRoot(loc.start, loc.path, loc.records)
            for node_id, loc in small_nodes.items()
        }
        return grow_packed_subtrees(
            self.examples, roots, self._trees, plan.rule, plan.tasks, self._schema
        )

    def open_rows(self) -> DataFrame:
        """Checkpoint the open nodes' rows and return them with their ``tree`` and ``path``."""
        classes = pa.array([None, *self._plan.classes], pa.int64())
        vector_size = len(self._plan.rule.slots)

        def unpack(node_batches: Iterator[NodeRows]) -> Iterator[pa.RecordBatch]:
            for rows in node_batches:
                values = np.column_stack(
                    [rows.values(position) for position in range(vector_size)]
                )
                offsets = np.arange(0, values.size + 1, vector_size, dtype=np.int32)
                columns = {
                    "node": np.full(len(values), rows.node, np.int32),
                    "label": classes.take(rows.labels),
                    "weight": rows.weights.astype(np.int32),
                    "values": pa.ListArray.from_arrays(offsets, values.ravel()),
                }
                yield pa.record_batch(columns)

        schema = "node INT, label BIGINT, weight INT, values ARRAY<DOUBLE>"
        routed_df = checkpoint(self.examples.map_nodes(self.open, unpack, schema))
        return routed_df.join(self._lookup(self.open), "node").drop("node")

    def _lookup(self, node_ids: Sequence[int]) -> DataFrame:
        locations = [self._places[node_id] for node_id in node_ids]
        columns = {
            "node": pa.array(node_ids, pa.int32()),
            "tree": self._trees.take([location.start for location in locations]),
            "path": [location.path for location in locations],
        }
        return broadcast(self._spark.createDataFrame(pa.table(columns)))

    def _split(self, node_id: int, split: BestSplit) -> None:
        """Finalize a searched node as a leaf, or split it and record the routing to its children."""
        rule = self._plan.rule
        location = self._places[node_id]
        child_stats = {"L": split.left, "R": split.total - split.left}
        min_child_weight = min(weight for _, weight, *_ in child_stats.values())
        node = Node(location.path, split.total[1:])
        can_split = rule.may_split(node.tallies, len(node.path))
        if not (can_split and rule.accepts(split.best, min_child_weight)):
            self._settled.append((location.start, node))
            return
        position = split.position
        threshold = split.threshold
        first_child_id = len(self._places)
        self._settled.append(
            (location.start, node._replace(position=position, threshold=threshold))
        )
        is_numeric = rule.slots[position] is None
        right_bounds = (
            (threshold, math.inf) if is_numeric else (threshold - 0.5, threshold)
        )
        self.examples.steps[node_id] = Step(position, *right_bounds, first_child_id)
        for child_id, (direction, stats) in enumerate(
            child_stats.items(), first_child_id
        ):
            records, counts = stats[0], stats[1:]
            child = location.child(direction, int(records), position, threshold)
            self._places.append(child)
            if rule.may_split(counts, len(child.path)):
                queue = self.open if records > self._plan.subtree_rows else self.small
                queue.append(child_id)
            else:
                self._settled.append((child.start, Node(child.path, counts)))


class _TopLevelGrower:
    """Accumulates large nodes' subtrees in ``nodes`` and other nodes' rows in ``small_rows``."""

    def __init__(self, plan: GrowthPlan, schema: StructType, caches: ExitStack):
        self._plan = plan
        self._schema = schema
        self._caches = caches
        self.nodes: list[DataFrame] = []
        self.small_rows: list[DataFrame] = []

    def grow_shared(self, shared: SharedExamples) -> None:
        """Grow trees from their roots on shared examples. Every tree must have examples."""
        plan = self._plan
        rows = with_expressions(shared.rows, node="0")
        ranges = plan.ranges(shared.slots)
        n_trees = len(shared.trees)
        packed = PackedExamples.of(
            rows, shared.n_rows, plan.classes, ranges, shared.trees, shared.numbers
        )
        tree_type = to_arrow_type(self._schema["tree"].dataType)
        trees = pa.array(
            [{"tree_no": tree_no} for tree_no in range(n_trees)], tree_type
        )
        roots = pa.table({"tree": trees, "path": [""] * n_trees})
        self._grow_stretch(
            _LevelGroup(plan, packed, roots, shared.n_rows, self._schema)
        )

    def grow(self, rows: DataFrame) -> None:
        """Continue growing from each row's current ``(tree, path)`` node."""
        plan = self._plan
        large_groups = find_large_groups(
            rows, _NODE_PATH_KEY, above=plan.subtree_rows, at_most=plan.most_open
        )
        if not large_groups:
            self.small_rows.append(rows)
        elif large_groups.largest_other > plan.subtree_rows:
            self._grow_in_waves(rows)
        else:
            if large_groups.largest_other:
                self.small_rows.append(large_groups.join(rows, "anti"))
            large_df = (
                large_groups.join(rows, "inner")
                .withColumnRenamed("_group", "node")
                .drop(*_NODE_PATH_KEY)
            )
            ranges = plan.ranges(plan.rule.slots)
            records = large_groups.rows // len(large_groups.keys)
            sources = [(position, None) for position in range(len(ranges))]
            packed = PackedExamples.of(
                large_df, large_groups.rows, plan.classes, ranges, [sources]
            )
            self._grow_stretch(
                _LevelGroup(plan, packed, large_groups.keys, records, self._schema)
            )

    def _grow_in_waves(self, rows: DataFrame) -> None:
        """Grow nodes in batches, hash-partitioned on disk so each batch reads only its own rows."""
        spark = rows.sparkSession
        staging_dir = new_folder(rows.sparkSession, "waves")
        n_large = (
            rows.groupBy(_NODE_PATH_KEY)
            .count()
            .where(f"count > {self._plan.subtree_rows}")
            .count()
        )
        n_batches = math.ceil(2 * n_large / self._plan.most_open)
        batched_df = with_expressions(
            rows, wave=hash_bucket(f"{literal(staging_dir)}, tree, path", n_batches)
        )
        batched_df.write.partitionBy("wave").parquet(staging_dir)
        staged_df = spark.read.schema(batched_df.schema).parquet(staging_dir)
        for batch_id in range(n_batches):
            self.grow(staged_df.where(f"wave = {batch_id}").drop("wave"))

    def _grow_stretch(self, level_group: _LevelGroup) -> None:
        self._caches.enter_context(level_group.examples.loaded())
        for _ in range(_LEVELS_PER_GROUP):
            level_group.split_level()
            if not 0 < len(level_group.open) <= self._plan.most_open:
                break
        self.nodes.append(level_group.nodes())
        if level_group.open:
            self.grow(level_group.open_rows())
        if level_group.small:
            self.nodes.append(level_group.subtrees())


@contextmanager
def grow_trees(
    examples: DataFrame | SharedExamples, plan: GrowthPlan, *, largest: int
) -> Iterator[DataFrame]:
    """Grow trees on shared examples, or one tree per distinct ``tree`` struct in a DataFrame.

    The struct must contain ``tree_no``. The DataFrame also needs ``label`` (NULL or one of the
    plan's classes), an integer ``weight``, and ``values`` (an array of doubles with NULL for
    missing values). ``largest`` is an upper bound on the number of examples per tree.

    Yields a DataFrame with ``tree``, ``path``, the split's ``position`` and ``threshold``,
    ``n_rows`` and ``class_counts``. It must be written before the context exits.
    """
    is_shared = isinstance(examples, SharedExamples)
    rows = (
        with_expressions(examples.rows, tree="struct(0 AS tree_no)")
        if is_shared
        else examples
    )
    with session_settings(
        rows.sparkSession, SMALL_BATCH_SETTINGS
    ), ExitStack() as caches:
        grower = _TopLevelGrower(plan, node_schema(rows), caches)
        if is_shared:
            grower.grow_shared(examples)
        elif largest > plan.subtree_rows:
            grower.grow(with_expressions(rows, path="''"))
        else:
            grower.small_rows.append(with_expressions(rows, path="''"))
        if grower.small_rows:
            small_df = union_all(grower.small_rows)
            grower.nodes.append(
                grow_subtrees(small_df, plan.classes, plan.rule, plan.tasks)
            )
        yield union_all(grower.nodes)
