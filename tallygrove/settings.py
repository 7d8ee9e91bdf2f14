"""Size thresholds for choosing an execution plan. They affect speed and memory, never results.

Each one is a Spark SQL setting, so it can be changed with ``--conf`` or ``spark.conf.set``.
Some plans for large inputs need multiple passes, which streaming only supports per micro-batch, so
use a ``StreamTransformer`` for any model that may become too large to broadcast.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer session setting with a default."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Groups with more rows than this are split across multiple tasks.
LARGE_GROUP_ROWS = Setting("spark.tallygrove.largeGroupRows", 50_000)

# Tables whose measured size exceeds this use a shuffle join instead of a broadcast join.
BROADCAST_BYTES = Setting("spark.tallygrove.broadcastBytes", 64 * 1024 * 1024)

# Maximum number of values a single task holds in memory while building a subtree.
SUBTREE_CELLS = Setting("spark.tallygrove.subtreeCells", 8_000_000)

# Maximum number of features, summed over all nodes, evaluated in a single split search.
MAX_SEARCHED_FEATURES = Setting("spark.tallygrove.searchedFeatures", 200_000)


def task_count(spark: SparkSession) -> int:
    """Return the number of shuffle tasks needed to fully utilise the cluster."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


@contextmanager
def session_settings(
    spark: SparkSession, values: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily override session settings within a ``with`` block.

    Only settings changed by this call are restored, so concurrent threads do not leak overrides.
    """
    current_values = {key: spark.conf.get(key, None) for key in values}
    to_restore = {
        key: value for key, value in current_values.items() if value != str(values[key])
    }
    for key in to_restore:
        spark.conf.set(key, values[key])
    try:
        yield
    finally:
        for key, value in to_restore.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
