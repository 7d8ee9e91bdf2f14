"""Standard and min-max scaling. Missing values are ignored during fitting and remain missing."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallygrove.features.stages import FittedStep, IncrementalStep
from tallygrove.functions.expressions import literal, present
from tallygrove.operators.frames import with_expressions
from tallygrove.operators.moments import VARIANCE_FLOOR
from tallygrove.validation import require, require_numeric


@dataclass(frozen=True)
class ColumnState:
    """Summary statistics of a column's non-missing values. All fields are 0 if there are none."""

    n: int = 0
    mean: float = 0.0
    variance: float = 0.0
    minimum: float = 0.0
    maximum: float = 0.0

    def merge(self, other: "ColumnState") -> "ColumnState":
        """Combine two states using the law of total variance."""
        if self.n == 0 or other.n == 0:
            return self if self.n else other
        n = self.n + other.n
        weight = self.n / n
        other_weight = other.n / n
        delta = other.mean - self.mean
        return ColumnState(
            n,
            self.mean + other_weight * delta,
            weight * self.variance
            + other_weight * other.variance
            + weight * other_weight * delta * delta,
            min(self.minimum, other.minimum),
            max(self.maximum, other.maximum),
        )


ColumnStates = Mapping[str, ColumnState]


def compute_column_states(df: DataFrame, columns: Sequence[str]) -> ColumnStates:
    """Compute summary statistics for each column in a single aggregation."""
    require_numeric(df, columns)
    agg_exprs = (
        f"struct(count({x}), avg({x}), var_pop({x}), min({x}), max({x})) AS _{index}"
        for index, x in enumerate(map(present, columns))
    )
    states = dict.fromkeys(columns, ColumnState())
    for name, (n, mean, variance, low, high) in zip(
        columns, df.selectExpr(*agg_exprs).first()
    ):
        if n:
            mean, variance = (low, 0.0) if low == high else (mean, variance)
            states[name] = ColumnState(n, mean, variance, low, high)
    return states


def merge_states(previous: ColumnStates | None, new: ColumnStates) -> ColumnStates:
    """Merge a chunk's states into the previous states. Both must cover the same columns."""
    if previous is None:
        return new
    require(
        set(previous) == set(new), f"fitted on {list(previous)}, but got {list(new)}"
    )
    return {name: state.merge(new[name]) for name, state in previous.items()}


def _rescale(
    df: DataFrame, offsets: dict[str, float], scales: dict[str, float]
) -> DataFrame:
    require_numeric(df, offsets)
    scaled_exprs = {
        name: f"({present(name)} - {literal(offset)}) / {literal(scales[name])}"
        for name, offset in offsets.items()
    }
    return with_expressions(df, **scaled_exprs)


@dataclass(eq=False)
class StandardScaler(IncrementalStep):
    """Replace each column with ``(x - mean) / sqrt(population variance + eps)``."""

    columns: Sequence[str]
    with_mean: bool = True
    with_std: bool = True
    eps: float = VARIANCE_FLOOR

    def __post_init__(self):
        super().__post_init__()
        require(self.eps >= 0, f"eps must not be negative, got {self.eps}")

    def summarise(self, df: DataFrame) -> ColumnStates:
        return compute_column_states(df, self.columns)

    def absorb(
        self, summary: ColumnStates, model: "StandardScalerModel | None"
    ) -> "StandardScalerModel":
        return StandardScalerModel(self, merge_states(model and model.states, summary))


@dataclass(eq=False)
class StandardScalerModel(FittedStep):
    """A fitted ``StandardScaler``."""

    settings: StandardScaler
    states: ColumnStates

    @property
    def scales(self) -> dict[str, float]:
        eps = self.settings.eps
        return {
            name: math.sqrt(s.variance + eps) or 1.0 for name, s in self.states.items()
        }

    def _transform(self, df: DataFrame) -> DataFrame:
        offsets = {
            c: s.mean if self.settings.with_mean else 0.0
            for c, s in self.states.items()
        }
        scales = (
            self.scales if self.settings.with_std else dict.fromkeys(self.states, 1.0)
        )
        return _rescale(df, offsets, scales)


@dataclass(eq=False)
class MinMaxScaler(IncrementalStep):
    """Scale each column's fitted range to [0, 1] without clipping. Constant columns map to 0."""

    columns: Sequence[str]

    def summarise(self, df: DataFrame) -> ColumnStates:
        return compute_column_states(df, self.columns)

    def absorb(
        self, summary: ColumnStates, model: "MinMaxScalerModel | None"
    ) -> "MinMaxScalerModel":
        return MinMaxScalerModel(merge_states(model and model.states, summary))


@dataclass(eq=False)
class MinMaxScalerModel(FittedStep):
    """A fitted ``MinMaxScaler``."""

    states: ColumnStates

    def _transform(self, df: DataFrame) -> DataFrame:
        offsets = {name: state.minimum for name, state in self.states.items()}
        ranges = {
            name: (s.maximum - s.minimum) or 1.0 for name, s in self.states.items()
        }
        return _rescale(df, offsets, ranges)
