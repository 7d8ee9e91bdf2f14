"""Idempotent tables that tolerate out-of-order and duplicate deliveries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallygrove.functions.expressions import quote_all
from tallygrove.operators.frames import with_expressions
from tallygrove.operators.moments import merge_moments, with_variance_and_std
from tallygrove.streaming.base import StreamJob


class MomentLedger(StreamJob):
    """Merge partial ``(n, mean, m2)`` states from workers, counting each ``state_id`` once."""

    def __init__(self, spark: SparkSession, folder: str, by: Sequence[str]):
        super().__init__(
            spark, folder, required_columns=[*by, "state_id", "n", "mean", "m2"]
        )
        self.by = by

    def result(self) -> DataFrame:
        """Return each group's merged state with ``n_states`` and its variances."""
        return with_variance_and_std(self.store.read("merged"))

    def _apply(self, df: DataFrame) -> None:
        new_states = df.selectExpr(*quote_all(self.required_columns)).distinct()
        if "delivered" in self.store.tables:
            new_states = new_states.join(
                self.store.read("delivered"), "state_id", "anti"
            )
        appended = self.store.append("delivered", new_states).rows
        states = with_expressions(appended, n_states="1L").drop("state_id")
        if "merged" in self.store.tables:
            states = states.unionByName(self.store.read("merged"))
        self.store.put("merged", merge_moments(states, self.by))
