"""Joins that check table size before broadcasting and handle skewed join keys."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, collect_list, desc, inline, struct
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tallygrove.functions.draws import hash_bucket
from tallygrove.functions.expressions import quote, quote_all
from tallygrove.operators.frames import aggregate, unused_column_names, with_expressions
from tallygrove.settings import BROADCAST_BYTES, LARGE_GROUP_ROWS, task_count
from tallygrove.workspace import checkpoint

# The right side of a cross join is inlined up to this size, or else split into blocks of this size.
_BLOCK_BYTES = 256 * 1024


@dataclass(frozen=True)
class MeasuredTable:
    """A materialized DataFrame and its statistics."""

    frame: DataFrame
    facts: dict

    @property
    def small(self) -> bool:
        return self.facts["bytes"] <= BROADCAST_BYTES.get(self.frame.sparkSession)

    def hint(self, subset_df: DataFrame) -> DataFrame:
        """Add a broadcast hint to a subset of this table if the full table is small enough."""
        return broadcast(subset_df) if self.small else subset_df

    @property
    def hashed(self) -> DataFrame:
        """The table hinted as the build side of a hash join, to avoid sorting the other side."""
        return self.frame.hint("broadcast" if self.small else "shuffle_hash")


def _byte_size_expr(value: str, data_type: DataType) -> str:
    match data_type:
        case StringType() | BinaryType():
            return f"8L + coalesce(octet_length({value}), 0)"
        case StructType():
            field_sizes = (
                _byte_size_expr(f"{value}.{quote(f.name)}", f.dataType)
                for f in data_type
            )
            return " + ".join(["8L", *field_sizes])
        case ArrayType():
            item_size = _byte_size_expr("_item", data_type.elementType)
            return f"coalesce(aggregate({value}, 16L, (_sum, _item) -> _sum + {item_size}), 8L)"
        case MapType():
            entry_type = (
                StructType()
                .add("key", data_type.keyType)
                .add("value", data_type.valueType)
            )
            return _byte_size_expr(f"map_entries({value})", ArrayType(entry_type))
    return "8L"


def checkpoint_and_measure(df: DataFrame, **stats: str) -> MeasuredTable:
    """Checkpoint ``df`` and collect its ``rows``, ``bytes`` and any aggregates in ``stats``."""
    sizes = [_byte_size_expr(quote(field.name), field.dataType) for field in df.schema]
    row_size = " + ".join(
        [f"{8 * sizes.count('8L')}L", *(size for size in sizes if size != "8L")]
    )
    stats = {"rows": "count(1)", "bytes": f"coalesce(sum({row_size}), 0)", **stats}
    checkpointed_df = checkpoint(df)
    stats_df = checkpointed_df.selectExpr(
        *(f"{expr} AS {quote(name)}" for name, expr in stats.items())
    )
    return MeasuredTable(checkpointed_df, stats_df.first().asDict())


@dataclass(frozen=True)
class LargeGroups:
    """The groups of a table that are too large for one task.

    ``keys`` holds their keys, each with an ID in ``_group``, and ``rows`` is their total row
    count. ``largest_other`` is the row count of the largest unlisted group, or 0 if there is none.
    """

    by: Sequence[str]
    keys: pa.Table
    rows: int
    largest_other: int

    def __bool__(self) -> bool:
        return self.keys.num_rows > 0

    def join(self, df: DataFrame, how: str) -> DataFrame:
        """Join ``df`` with the large groups' keys, which are few enough to broadcast."""
        if not self.by:
            # Spark would drop a literal from window partition keys, then warn that there are none.
            return with_expressions(df, _group="stack(1, 0)")
        keys_df = df.sparkSession.createDataFrame(self.keys)
        return null_safe_join(df, broadcast(keys_df), self.by, how)


def piece_limit(spark: SparkSession) -> int:
    """Return the maximum number of large groups or ranges to track, scaled by the task count."""
    return min(max(256, 4 * task_count(spark)), 65_536)


def find_large_groups(
    df: DataFrame,
    by: Sequence[str],
    *,
    above: int | None = None,
    at_most: int | None = None,
) -> LargeGroups:
    """Find up to ``at_most`` groups with more than ``above`` rows, largest first.

    If ``by`` is empty, the whole table always counts as one large group. ``at_most`` defaults to
    ``piece_limit``. A group excluded by that limit is no larger than any listed group, and is
    therefore smaller than one task's even share of the rows.
    """
    if not by:
        return LargeGroups(by, pa.table({"_group": [0]}), df.count(), 0)
    above = above or LARGE_GROUP_ROWS.get(df.sparkSession)
    at_most = at_most or piece_limit(df.sparkSession)
    # All small groups share an empty key, so the driver collects at most one row for them.
    key = f"if(_rows > {above}, array(struct({', '.join(quote_all(by))})), array())"
    sizes_df = aggregate(df, by, "count(1) AS _rows").selectExpr(
        f"{key} AS key", "_rows AS size"
    )
    sorted_df = aggregate(sizes_df, ["key"], "max(size) AS size").orderBy(desc("size"))
    top_groups = sorted_df.limit(at_most + 1).toArrow()
    keys = pa.Table.from_struct_array(
        top_groups["key"].combine_chunks().flatten()[:at_most]
    )
    n_large = keys.num_rows
    counts = top_groups["size"].to_pylist()
    indexed_keys = keys.append_column("_group", pa.array(range(n_large), pa.int32()))
    return LargeGroups(
        by, indexed_keys, sum(counts[:n_large]), max(counts[n_large:], default=0)
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an equi-join in which NULL matches NULL.

    Without join keys, ``right`` must be a single row of table-level values, and its columns
    are added to every row of ``left``.
    """
    if not keys:
        right_row = right.select(struct("*")).scalar()
        return (
            left.withColumn("_whole", right_row).select("*", "_whole.*").drop("_whole")
        )
    key_aliases = dict(zip(keys, unused_column_names("key", left, right)))
    condition = " AND ".join(
        f"{quote(key)} <=> {alias}" for key, alias in key_aliases.items()
    )
    joined_df = left.join(right.withColumnsRenamed(key_aliases), F.expr(condition), how)
    return joined_df.drop(*key_aliases.values())


def join_lookup(
    df: DataFrame,
    lookup: DataFrame | MeasuredTable,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` with a lookup table that has at most one row per join key.

    The lookup is broadcast if it is small enough. Otherwise only its rows for the hot keys are
    broadcast, and the remaining, evenly distributed rows are shuffled. If the hot-key rows are
    also too large to broadcast, this falls back to Spark's skew join optimization.
    """
    if not isinstance(lookup, MeasuredTable):
        lookup = checkpoint_and_measure(lookup)
    if not keys:
        return null_safe_join(df, lookup.frame, keys, how)
    if lookup.small or df.isStreaming or not (hot_keys := find_large_groups(df, keys)):
        return null_safe_join(df, lookup.hint(lookup.frame), keys, how)
    hot_lookup = checkpoint_and_measure(hot_keys.join(lookup.frame, "semi"))
    if not hot_lookup.small:
        return null_safe_join(df, lookup.frame, keys, how)
    hot_joined_df = null_safe_join(
        hot_keys.join(df, "semi"), broadcast(hot_lookup.frame), keys, how
    )
    return hot_joined_df.unionByName(
        null_safe_join(hot_keys.join(df, "anti"), lookup.frame, keys, how)
    )


def cross_join(left: DataFrame, right: DataFrame | MeasuredTable) -> DataFrame:
    """Cross join ``left`` with ``right``, such as a table of anchors or saved models.

    A small right side is inlined without shuffling ``left``. Otherwise ``right`` is hashed into
    blocks and ``left`` into stripes, and the stripe-block pairs are distributed across tasks.
    """
    spark = left.sparkSession
    measured = (
        right if isinstance(right, MeasuredTable) else checkpoint_and_measure(right)
    )
    n_blocks = math.ceil(
        measured.facts["bytes"] / min(_BLOCK_BYTES, BROADCAST_BYTES.get(spark))
    )
    if n_blocks <= 1:
        collected_df = measured.frame.agg(collect_list(struct("*")))
        return left.select("*", inline(collected_df.scalar()))
    n_tasks = task_count(spark)
    n_stripes = math.ceil(4 * n_tasks / n_blocks)
    join_keys = ["_stripe", "_block"]
    salted_left = with_expressions(
        left,
        _stripe=hash_bucket("*", n_stripes),
        _block=f"explode(sequence(0, {n_blocks - 1}))",
    )
    salted_right = with_expressions(
        measured.frame,
        _block=hash_bucket("*", n_blocks),
        _stripe=f"explode(sequence(0, {n_stripes - 1}))",
    )
    partitioned_right = salted_right.repartition(n_tasks, *join_keys).hint("merge")
    return (
        salted_left.repartition(n_tasks, *join_keys)
        .join(partitioned_right, join_keys)
        .drop(*join_keys)
    )
