"""An example custom step. It does not support incremental fitting, so chains refit it."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallygrove.features import FittedStep, Step
from tallygrove.functions.expressions import literal, present
from tallygrove.operators.frames import to_long, with_expressions
from tallygrove.operators.quantiles import exact_quantiles


@dataclass(eq=False)
class QuantileClipper(Step):
    """Clip outliers to exact quantiles of the training data."""

    columns: Sequence[str]
    lower: float = 0.01
    upper: float = 0.99

    def _fit(self, df: DataFrame) -> "Clipper":
        quantile_levels = {"low": self.lower, "high": self.upper}
        values = to_long(df, self.columns)
        bounds_df = exact_quantiles(
            values, "value", quantile_levels, ["feature"], few_groups=True
        )
        return Clipper(
            {row.feature: (row.low, row.high) for row in bounds_df.collect()}
        )


@dataclass(eq=False)
class Clipper(FittedStep):
    """Clip columns to their bounds. None means unbounded, and missing values stay missing."""

    bounds: Mapping[str, Sequence[float | None]]

    def _transform(self, df: DataFrame) -> DataFrame:
        clip_exprs = {}
        for name, (low, high) in self.bounds.items():
            bounded_expr = (
                f"greatest({literal(low)}, least({literal(high)}, {present(name)}))"
            )
            clip_exprs[name] = f"if({present(name)} IS NULL, NULL, {bounded_expr})"
        return with_expressions(df, **clip_exprs)
