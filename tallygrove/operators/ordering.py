"""Row numbers and running totals over ordered groups of any size.

A window function sorts an entire group in one task. To avoid that, large groups are first
range-partitioned by sort key. Each range is its own window partition, and the totals of the
preceding ranges are joined in from a small table. Range boundaries are sampled; they affect
load balancing but not the result.

``order_by`` holds SQL expressions, sorted ascending with NULL first; negate a number to sort
it descending. The input is read more than once, so it must be deterministic.
"""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.types import ArrayType, IntegerType, StructType

from tallygrove.functions.expressions import (
    PRECEDING_FRAME,
    CUMULATIVE_FRAME,
    UNBOUNDED_FRAME,
    over,
)
from tallygrove.operators.frames import aggregate, count_steps_reached, with_expressions
from tallygrove.operators.joins import LargeGroups, find_large_groups, piece_limit
from tallygrove.settings import LARGE_GROUP_ROWS, task_count
from tallygrove.validation import require
from tallygrove.workspace import checkpoint

# Enough samples to keep most ranges within 50% of their target size.
_SAMPLES_PER_RANGE = 16

# Approximate number of ranges for a group just above the large-group threshold.
_MIN_RANGES = 32

# Number of range boundaries in one lookup page.
_PAGE_BITS = 9
_BOUNDARIES_PER_PAGE = 2**_PAGE_BITS

# Roughly the square root of the maximum expected number of tasks in a scan.
TRIM_BUCKETS = 512


def _with_sort_key(tagged_df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    fields = ", ".join(f"{key} AS key_{i}" for i, key in enumerate(order_by))
    return with_expressions(tagged_df, _key=f"struct(_group, {fields})")


def _sample_range_boundaries(
    keyed_df: DataFrame, rows_per_range: int
) -> tuple[pa.Array, bool]:
    """Sample sorted range boundaries about ``rows_per_range`` rows apart.

    Also returns whether a single key fills an entire range. The sample size is bounded: it has
    a fixed number of rows per range, and ``piece_limit`` caps the number of ranges.
    """
    fraction = min(1.0, _SAMPLES_PER_RANGE / rows_per_range)
    stride = round(fraction * rows_per_range)
    boundaries = (
        f"filter(sort_array(collect_list(_key)), (key, i) -> (i + 1) % {stride} = 0)"
    )
    duplicates = "filter(cuts, (key, i) -> key <=> get(cuts, i - 1))"
    result = (
        keyed_df.sample(fraction, seed=0)
        .filter("_group IS NOT NULL")
        .selectExpr(f"{boundaries} AS cuts")
        .selectExpr("cuts", f"size({duplicates}) > 0 AS tied")
        .toArrow()
    )
    return result["cuts"][0].values, result["tied"][0].as_py()


def _assign_ranges(keyed_df: DataFrame, cuts: pa.Array) -> DataFrame:
    """Add ``_range``, the number of boundaries at or below each large-group row's sort key.

    The boundaries in ``cuts`` are broadcast as a multi-level index of small pages, searched from
    coarse to fine, so neither the query plan nor a single row has to hold all of them.
    """
    schema = StructType().add("_range", IntegerType())
    schema.add("_page", ArrayType(keyed_df.schema["_key"].dataType))
    # Rows of large groups start at the root page; all others stay NULL.
    ranged_df = with_expressions(keyed_df, _range="_group * 0")
    for level in reversed(range(math.ceil(len(cuts).bit_length() / _PAGE_BITS))):
        stride = _BOUNDARIES_PER_PAGE**level
        bounds = cuts[stride - 1 :: stride]
        pages = pa.ListArray.from_arrays(
            [*range(0, len(bounds), _BOUNDARIES_PER_PAGE), len(bounds)], bounds
        )
        table = pa.table({"_range": range(len(pages)), "_page": pages})
        lookup_df = broadcast(keyed_df.sparkSession.createDataFrame(table, schema))
        searched_df = count_steps_reached(
            ranged_df.join(lookup_df, "_range", "left"),
            "_step",
            min(_BOUNDARIES_PER_PAGE - 1, len(bounds)),
            lambda position: f"get(_page, {position} - 1) <= _key",
        )
        ranged_df = with_expressions(
            searched_df, _range=f"_range * {_BOUNDARIES_PER_PAGE} + _step"
        )
        ranged_df = ranged_df.drop("_page", "_step")
    return ranged_df


def split_into_ranges(
    rows: DataFrame,
    large_groups: LargeGroups,
    order_by: Sequence[str],
    *,
    separate_ties: bool = True,
) -> DataFrame:
    """Add ``_group`` and ``_range`` if there are large groups; otherwise return the input.

    ``_range`` increases with the sort order within a large group and is NULL for other groups.
    Tied rows that would exceed one range are distributed across several. Disable
    ``separate_ties`` if the caller aggregates tied rows.
    """
    if not large_groups:
        return rows
    spark = rows.sparkSession
    tagged_df = large_groups.join(rows, "left")
    min_rows_per_range = max(LARGE_GROUP_ROWS.get(spark) // _MIN_RANGES, 2)
    rows_per_range = max(
        math.ceil(large_groups.rows / piece_limit(spark)), min_rows_per_range
    )
    keyed_df = _with_sort_key(tagged_df, order_by)
    boundaries, has_ties = _sample_range_boundaries(keyed_df, rows_per_range)
    if has_ties and separate_ties:
        tagged_df = checkpoint(
            with_expressions(tagged_df, _tie="monotonically_increasing_id()")
        )
        keyed_df = _with_sort_key(tagged_df, [*order_by, "_tie"])
        boundaries, _ = _sample_range_boundaries(keyed_df, rows_per_range)
    return _assign_ranges(keyed_df, boundaries).drop("_key", "_tie")


def is_split(ranged_df: DataFrame) -> bool:
    """Return whether ``split_into_ranges`` split any groups."""
    return "_range" in ranged_df.columns


def window_partition_keys(ranged_df: DataFrame, by: Sequence[str]) -> list[str]:
    """Return the window partition columns for the output of ``split_into_ranges``."""
    return [*by, "_range"] if is_split(ranged_df) else list(by)


def with_range_totals(ranged_df: DataFrame, sum_columns: Sequence[str]) -> DataFrame:
    """Add totals for the preceding ranges, current range and whole group to large-group rows."""
    if not is_split(ranged_df):
        return ranged_df
    totals_df = aggregate(
        ranged_df.filter("_group IS NOT NULL"),
        ["_group", "_range"],
        *(f"sum({name}) AS _within_{name}" for name in sum_columns),
    )
    preceding_window = over(["_group"], ["_range"], PRECEDING_FRAME)
    group_window = over(["_group"])
    offsets_df = totals_df.selectExpr(
        "*",
        *(
            f"coalesce(sum(_within_{name}) {preceding_window}, 0) AS _before_{name}"
            for name in sum_columns
        ),
        *(
            f"sum(_within_{name}) {group_window} AS _overall_{name}"
            for name in sum_columns
        ),
    )
    # Safe to broadcast: one row per range and per large group, both bounded by piece_limit.
    return ranged_df.join(broadcast(offsets_df), ["_group", "_range"], "left")


def with_cumulative_sums(
    ranged_df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    sum_columns: Sequence[str],
) -> DataFrame:
    """Compute the ``running_totals`` columns from the output of ``with_range_totals``."""
    keys = window_partition_keys(ranged_df, by)
    sum_exprs, temp_columns = {}, ["_group", "_range"]
    for name in sum_columns:
        running_sum = f"sum({name}) {over(keys, order_by, CUMULATIVE_FRAME)}"
        total = f"sum({name}) {over(keys, order_by, UNBOUNDED_FRAME)}"
        if is_split(ranged_df):
            running_sum = f"coalesce(_before_{name}, 0) + {running_sum}"
            total = f"coalesce(_overall_{name}, {total})"
            temp_columns += [f"_before_{name}", f"_within_{name}", f"_overall_{name}"]
        sum_exprs |= {f"{name}_so_far": running_sum, f"{name}_total": total}
    return with_expressions(ranged_df, **sum_exprs).drop(*temp_columns)


def running_totals(
    rows: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    sum_columns: Sequence[str],
) -> DataFrame:
    """Add ``<name>_so_far`` and ``<name>_total`` for each column in ``sum_columns``.

    These are the group's cumulative sum through the current row and its overall total.
    The summed columns must not contain NULL.
    """
    ranged_df = split_into_ranges(rows, find_large_groups(rows, by), order_by)
    return with_cumulative_sums(
        with_range_totals(ranged_df, sum_columns), by, order_by, sum_columns
    )


def with_row_number(
    rows: DataFrame,
    order_by: Sequence[str],
    by: Sequence[str] = (),
    name: str = "row_no",
) -> DataFrame:
    """Add a zero-based row number per group in sort order. Tied rows get distinct numbers."""
    counted_df = running_totals(
        with_expressions(rows, _one="1L"), by, order_by, ["_one"]
    )
    numbered_df = with_expressions(counted_df, **{name: "_one_so_far - 1"})
    return numbered_df.drop("_one", "_one_so_far", "_one_total")


def _keep_last_n(
    rows: DataFrame, size: int, order_by: Sequence[str], by: Sequence[str]
) -> DataFrame:
    descending_window = over(by, [f"{expression} DESC" for expression in order_by])
    ranked_df = with_expressions(rows, _age=f"row_number() {descending_window}")
    return ranked_df.filter(f"_age <= {size}").drop("_age")


def get_last_n_rows(
    rows: DataFrame, size: int, order_by: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's last ``size`` rows by sort order, or all of them if there are fewer."""
    require(size >= 1, f"the window size must be at least 1, got {size}")
    spark = rows.sparkSession
    if size > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        counted_df = running_totals(
            with_expressions(rows, _one="1L"), by, order_by, ["_one"]
        )
        last_rows_df = counted_df.filter(f"_one_total - _one_so_far < {size}")
        return last_rows_df.drop("_one", "_one_so_far", "_one_total")
    # Up to that threshold, Spark applies the group limit in each task before the shuffle. If the
    # tasks together could still emit too many rows for one group, apply it per bucket first.
    if size * task_count(spark) > LARGE_GROUP_ROWS.get(spark):
        bucketed_df = with_expressions(
            rows, _pool=f"spark_partition_id() % {TRIM_BUCKETS}"
        )
        rows = _keep_last_n(bucketed_df, size, order_by, [*by, "_pool"]).drop("_pool")
    return _keep_last_n(rows, size, order_by, by)
