"""Sliding windows of the latest observations per key, stored in Spark's keyed streaming state.

Spark loads and saves state only for the keys present in a batch. Each task first trims its rows to
one window per key, so even a heavily skewed key sends few rows to the stateful operator.
"""

import heapq
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, from_json, lit, pmod, struct, to_json
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tallygrove.functions.expressions import quote_all
from tallygrove.operators.frames import union_all, with_expressions
from tallygrove.operators.ordering import TRIM_BUCKETS
from tallygrove.operators.sort_keys import with_sort_key
from tallygrove.settings import LARGE_GROUP_ROWS, task_count
from tallygrove.streaming.accumulators import WindowAccumulator

_OBSERVATION_SCHEMA = "key STRING, size BIGINT, place STRING, value DOUBLE"
_STATE_SCHEMA = "generation INT, places ARRAY<STRING>, values ARRAY<DOUBLE>"
_WINDOW_SCHEMA = "key STRING, values ARRAY<DOUBLE>"

# Keys are serialized as JSON because pandas casts integer columns containing NULLs to float.
_FULL_PRECISION_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Approximate number of rows that a task buffers and sorts at a time.
_TRIMMED_TOGETHER = 200_000


def _latest(batches: Sequence[pa.RecordBatch]) -> pa.RecordBatch:
    """Return the latest ``size`` rows per key. Rows with a NULL sort key (``place``) rank last."""
    rows = pa.concat_batches(batches).sort_by(
        [("key", "ascending"), ("place", "descending")]
    )
    group_ends = pc.run_end_encode(rows["key"]).run_ends.to_numpy()
    group_sizes = np.diff(group_ends, prepend=0)
    ranks = np.arange(rows.num_rows) - np.repeat(group_ends - group_sizes, group_sizes)
    return rows.filter(ranks < rows["size"].to_numpy())


def trim_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the rows of a partition that cannot be in their key's window, using bounded memory."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _TRIMMED_TOGETHER:
            buffer = [_latest(buffer)]
            if 2 * len(buffer[0]) >= _TRIMMED_TOGETHER:
                yield buffer.pop()
    if buffer:
        yield _latest(buffer)


def _to_observations(
    rows: DataFrame, name: str, metric: WindowAccumulator, by: Sequence[str]
) -> DataFrame:
    keyed_df = with_sort_key(rows, "_place", quote_all(metric.order_by))
    return with_expressions(keyed_df, _value=metric.observation(rows)).select(
        struct(*quote_all(by), lit(name).alias("_metric")).alias("key"),
        lit(metric.size).cast("long").alias("size"),
        expr("if(_value IS NULL, NULL, _place)").alias("place"),
        col("_value").alias("value"),
    )


def stream_window_updates(
    stream_df: DataFrame,
    metrics: Mapping[str, WindowAccumulator],
    by: Sequence[str],
    generation: int = 0,
) -> DataFrame:
    """Return an update-mode stream of windows (``_values``) per affected group and ``_metric``.

    Late rows are inserted in sort order, and rows are not deduplicated. Windows saved by a
    different ``generation`` are treated as empty.
    """
    spark = stream_df.sparkSession
    observations_df = union_all(
        _to_observations(stream_df, *item, by) for item in metrics.items()
    )
    trimmed_df = observations_df.withColumn(
        "key", to_json("key", _FULL_PRECISION_OPTIONS)
    )
    trimmed_df = trimmed_df.mapInArrow(trim_windows, _OBSERVATION_SCHEMA)
    # If the tasks combined could still send too many rows for one key, salt it and trim again.
    if max(m.size for m in metrics.values()) * task_count(spark) > LARGE_GROUP_ROWS.get(
        spark
    ):
        salted_df = trimmed_df.repartition(
            "key", pmod(F.hash("place"), lit(TRIM_BUCKETS))
        )
        trimmed_df = salted_df.mapInArrow(trim_windows, _OBSERVATION_SCHEMA)

    def update_window(key: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState):
        saved_generation, *state_arrays = state.getOption or (None,)
        window = list(zip(*state_arrays)) if saved_generation == generation else []
        for pdf in pdf_iter:
            new_rows = zip(pdf["place"].tolist(), pdf["value"].tolist())
            window += [
                (sort_key, value)
                for sort_key, value in new_rows
                if isinstance(sort_key, str)
            ]
            window = heapq.nlargest(int(pdf["size"].iat[0]), window)
        values = [value for _, value in window]
        state.update((generation, [sort_key for sort_key, _ in window], values))
        yield pd.DataFrame({"key": list(key), "values": [values]})

    windows_df = trimmed_df.groupBy("key").applyInPandasWithState(
        update_window,
        _WINDOW_SCHEMA,
        _STATE_SCHEMA,
        "update",
        GroupStateTimeout.NoTimeout,
    )
    parsed_key = from_json(
        "key", observations_df.schema["key"].dataType, _FULL_PRECISION_OPTIONS
    )
    return windows_df.withColumn("key", parsed_key).selectExpr(
        "key.*", "values AS _values"
    )
