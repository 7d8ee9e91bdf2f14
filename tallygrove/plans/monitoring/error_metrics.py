"""Example custom streaming metrics for regression errors."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallygrove.functions.expressions import present, quote_all
from tallygrove.operators.frames import aggregate, with_expressions
from tallygrove.streaming.accumulators import Accumulator


@dataclass(frozen=True)
class ErrorMetric(Accumulator):
    """A regression metric defined by SQL expressions, reported as ``n`` and ``value``.

    ``term`` is an expression over each row's ``error``. ``combine`` is the aggregate function
    that reduces terms to a ``total`` and also merges partial totals. ``value`` computes the
    metric from ``total`` and the count ``n``.
    """

    term: str
    combine: str
    value: str

    def partial(self, df: DataFrame, by: Sequence[str]) -> DataFrame:
        errors = with_expressions(
            df, error=f"{present('y_pred')} - {present('y_true')}"
        )
        return aggregate(
            errors, by, "count(error) AS n", f"{self.combine}({self.term}) AS total"
        )

    def merge(self, states: DataFrame, by: Sequence[str]) -> DataFrame:
        return aggregate(states, by, "sum(n) AS n", f"{self.combine}(total) AS total")

    def result(self, state: DataFrame, by: Sequence[str]) -> DataFrame:
        return state.selectExpr(
            *quote_all(by), "n", f"if(n > 0, {self.value}, NULL) AS value"
        )


RMSE = ErrorMetric(term="error * error", combine="sum", value="sqrt(total / n)")
BIAS = ErrorMetric(term="error", combine="sum", value="total / n")
MAX_ERROR = ErrorMetric(term="abs(error)", combine="max", value="total")
