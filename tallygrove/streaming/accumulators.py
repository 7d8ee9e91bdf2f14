"""Statistics and metrics that can be updated incrementally across batches.

An accumulator only defines a computation; ``RunningReport`` and ``StreamTrainer`` hold the
state. Results are independent of batch boundaries and batch order.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import KW_ONLY, dataclass, field

from pyspark.sql import DataFrame

from tallygrove.functions.expressions import present, quote, quote_all
from tallygrove.operators import classification, curves
from tallygrove.operators.classification import AVERAGES, Label
from tallygrove.operators.frames import aggregate, with_expressions
from tallygrove.operators.histograms import validate_bins, histogram
from tallygrove.operators.joins import null_safe_join
from tallygrove.operators.moments import merge_moments, moments, with_variance_and_std
from tallygrove.operators.ordering import get_last_n_rows
from tallygrove.operators.quantiles import (
    validate_quantiles,
    exact_quantiles,
    value_counts,
)
from tallygrove.validation import require, require_choice


class Accumulator(ABC):
    """Base class for built-in and custom metrics. ``by`` lists the grouping columns."""

    # Whether the state grows with the data. If so, partial states are appended and merged only
    # periodically, so ``result`` must accept unmerged states.
    grows = False

    # Columns that identify a result row within its group; empty if there is one row per group.
    result_keys: Sequence[str] = ()

    @abstractmethod
    def partial(self, df: DataFrame, by: Sequence[str]) -> DataFrame:
        """Compute the partial state for one batch."""

    @abstractmethod
    def merge(self, states: DataFrame, by: Sequence[str]) -> DataFrame:
        """Merge partial states into a single state with the same columns."""

    @abstractmethod
    def result(self, state: DataFrame, by: Sequence[str]) -> DataFrame:
        """Compute the metric from the accumulated state."""


class WindowAccumulator(Accumulator):
    """A metric over a rolling window of the last ``size`` observations, ordered by ``order_by``.

    The state is the window itself, with observations in ``value``. Late rows are positioned by
    their sort key. For streams, ``WindowReport`` keeps the windows in Spark's state store.
    """

    size: int
    order_by: Sequence[str]

    @abstractmethod
    def observation(self, df: DataFrame) -> str:
        """Return the SQL expression for a row's observation, as a double. NULLs are skipped."""

    def partial(self, df: DataFrame, by: Sequence[str]) -> DataFrame:
        sort_key = f"struct({', '.join(quote_all(self.order_by))}) AS place"
        values_df = df.selectExpr(
            *quote_all(by), sort_key, f"{self.observation(df)} AS value"
        )
        return self.merge(values_df, by)

    def merge(self, states: DataFrame, by: Sequence[str]) -> DataFrame:
        # NULLs rank lowest; they are retained only so that all-NULL groups stay in the output.
        return get_last_n_rows(
            states, self.size, ["value IS NOT NULL", "place", "value"], by
        )


def validate_accumulators(metrics: Mapping[str, Accumulator]) -> None:
    """Raise ``TypeError`` if any metric is not an ``Accumulator``."""
    for name, metric in metrics.items():
        if not isinstance(metric, Accumulator):
            raise TypeError(
                f"the metric {name!r} must be an Accumulator, got {metric!r}"
            )


@dataclass(frozen=True)
class Moments(Accumulator):
    """Computes ``n``, ``mean``, population ``variance`` and ``std``, and ``sample_variance``."""

    column: str

    def partial(self, df: DataFrame, by: Sequence[str]) -> DataFrame:
        return moments(df, self.column, by).selectExpr(
            *quote_all(by), "n", "mean", "m2"
        )

    def merge(self, states: DataFrame, by: Sequence[str]) -> DataFrame:
        return merge_moments(states, by).drop("n_states")

    def result(self, state: DataFrame, by: Sequence[str]) -> DataFrame:
        return with_variance_and_std(state).drop("m2")


@dataclass(frozen=True)
class DistinctCount(Accumulator):
    """Computes the exact distinct count over ``columns``, aliased as ``output``."""

    columns: Sequence[str]
    output: str = "n_distinct"

    grows = True

    def partial(self, df: DataFrame, by: Sequence[str]) -> DataFrame:
        return df.selectExpr(*quote_all([*by, *self.columns])).distinct()

    def merge(self, states: DataFrame, by: Sequence[str]) -> DataFrame:
        return states.distinct()

    def result(self, state: DataFrame, by: Sequence[str]) -> DataFrame:
        return aggregate(state.distinct(), by, f"count(1) AS {quote(self.output)}")


@dataclass(frozen=True)
class Distribution(Accumulator):
    """Computes exact ``quantiles`` with the count ``n_values``, a histogram on ``bins``, or both.

    The state holds a count for every distinct value, because bin edges depend on the range seen
    so far and any value may later become a quantile. See ``streaming.distributions`` for how each
    batch limits the amount of state it reads.
    """

    column: str
    _: KW_ONLY
    quantiles: Mapping[str, float] = field(default_factory=dict)
    bins: int | Sequence[float] | None = None

    grows = True

    def __post_init__(self):
        if self.bins is not None:
            validate_bins(self.bins)
        if self.quantiles or self.bins is None:
            validate_quantiles(self.quantiles)

    @property
    def result_keys(self) -> Sequence[str]:
        return () if self.bins is None else ("bin",)

    def partial(self, df: DataFrame, by: Sequence[str]) -> DataFrame:
        return value_counts(df, self.column, by)

    def merge(self, states: DataFrame, by: Sequence[str]) -> DataFrame:
        return value_counts(states, "value", by, weight="weight")

    def result(self, state: DataFrame, by: Sequence[str]) -> DataFrame:
        results = []
        if self.bins is not None:
            results.append(histogram(state, "value", self.bins, by, weight="weight"))
        if self.quantiles:
            quantiles_df = exact_quantiles(
                state, "value", self.quantiles, by, weight="weight"
            )
            results.append(
                quantiles_df.withColumnRenamed("n", "n_values").drop("n_missing")
            )
        return null_safe_join(*results, by) if len(results) == 2 else results[0]


@dataclass(frozen=True)
class RollingDistribution(WindowAccumulator, Distribution):
    """A ``Distribution`` over the last ``size`` non-missing values, ordered by ``order_by``."""

    size: int
    order_by: Sequence[str]

    grows = False

    def __post_init__(self):
        super().__post_init__()
        require(self.size >= 1, f"the window size must be at least 1, got {self.size}")

    def observation(self, df: DataFrame) -> str:
        return present(self.column)

    def result(self, state: DataFrame, by: Sequence[str]) -> DataFrame:
        return super().result(with_expressions(state, weight="1L"), by)


@dataclass(frozen=True, kw_only=True)
class ConfusionMatrix(Accumulator):
    """Computes the full confusion matrix over ``labels``, or over all classes seen so far."""

    labels: Sequence[Label] | None = None
    truth: str = "y_true"
    prediction: str = "y_pred"

    result_keys = ("true_class", "predicted_class")

    def partial(self, df: DataFrame, by: Sequence[str]) -> DataFrame:
        return classification.confusion_counts(
            df, by, truth=self.truth, prediction=self.prediction
        )

    def merge(self, states: DataFrame, by: Sequence[str]) -> DataFrame:
        return aggregate(states, [*by, "true_class", "predicted_class"], "sum(n) AS n")

    def result(self, state: DataFrame, by: Sequence[str]) -> DataFrame:
        return classification.confusion_matrix(state, by, labels=self.labels)


@dataclass(frozen=True, kw_only=True)
class ClassScores(ConfusionMatrix):
    """Computes ``n``, accuracy, precision, recall and F1 using ``classification.class_scores``."""

    averages: Sequence[str] = AVERAGES
    positive: Label = 1
    zero_division: float = 0.0

    result_keys = ()

    def __post_init__(self):
        for average in self.averages:
            require_choice("average", average, AVERAGES)

    def result(self, state: DataFrame, by: Sequence[str]) -> DataFrame:
        return classification.class_scores(
            state,
            by,
            averages=self.averages,
            positive=self.positive,
            labels=self.labels,
            zero_division=self.zero_division,
        )


@dataclass(frozen=True)
class RollingAccuracy(WindowAccumulator):
    """Computes ``rolling_accuracy`` over the last ``size`` predictions, ordered by ``order_by``."""

    size: int
    order_by: Sequence[str]
    _: KW_ONLY
    truth: str = "y_true"
    prediction: str = "y_pred"

    def __post_init__(self):
        require(self.size >= 1, f"the window size must be at least 1, got {self.size}")

    def observation(self, df: DataFrame) -> str:
        return f"DOUBLE({classification.is_correct(df, self.truth, self.prediction)})"

    def result(self, state: DataFrame, by: Sequence[str]) -> DataFrame:
        return aggregate(state, by, "coalesce(avg(value), 0D) AS rolling_accuracy")


@dataclass(frozen=True, kw_only=True)
class RocAuc(Accumulator):
    """Computes ``n_positive``, ``n_negative`` and ``auc``, which is 0 until both classes are seen.

    Tied scores get half credit, or ties are broken by ``order_by``. Exact AUC requires every
    distinct score, and each batch adds its concordant pairs; see ``streaming.won_pairs``. With
    ``bins``, scores from 0 to 1 are bucketed into that many equal-width bins instead: the state
    size is then fixed, and only pairs within the same bin are treated as ties.

    ``weight`` names the sample weight column. A negative weight retracts a row.
    """

    order_by: Sequence[str] = ()
    bins: int | None = None
    truth: str = "y_true"
    score: str = "score"
    positive: Label = 1
    weight: str | None = None

    def __post_init__(self):
        if self.bins is not None:
            validate_bins(self.bins)
            require(not self.order_by, "binned scores keep no order among ties")

    @property
    def grows(self) -> bool:
        return self.bins is None

    def partial(self, df: DataFrame, by: Sequence[str]) -> DataFrame:
        if self.bins is not None:
            bin_expr = f"width_bucket({present(self.score)}, 0, 1, {self.bins})"
            df = with_expressions(df, **{self.score: bin_expr})
        return curves.count_by_score(
            df,
            by,
            order_by=self.order_by,
            truth=self.truth,
            score=self.score,
            positive=self.positive,
            weight=self.weight,
        )

    def merge(self, states: DataFrame, by: Sequence[str]) -> DataFrame:
        return states if self.order_by else curves.merge_score_counts(states, by)

    def result(self, state: DataFrame, by: Sequence[str]) -> DataFrame:
        auc_col = "auc_ordered" if self.order_by else "auc_grouped"
        return curves.roc_auc(state, by).selectExpr(
            *quote_all(by),
            "n_positive",
            "n_negative",
            f"coalesce({auc_col}, 0D) AS auc",
        )
