"""An example custom classifier that trains incrementally without rereading earlier chunks."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallygrove.features import FittedStep, IncrementalStep
from tallygrove.features.scalers import ColumnState, ColumnStates, merge_states
from tallygrove.functions.expressions import constant, present
from tallygrove.operators.classification import accuracy, label_of
from tallygrove.operators.frames import aggregate, with_expressions
from tallygrove.validation import require, require_numeric

# Distances that differ by no more than this are treated as tied.
_TIE_TOLERANCE = 1e-9


@dataclass(eq=False)
class NearestCentroid(IncrementalStep):
    """Fit one centroid per class, ignoring missing values and unlabelled rows."""

    features: Sequence[str]
    label: str

    def summarise(self, df: DataFrame) -> dict[int, ColumnStates]:
        require_numeric(df, [*self.features, self.label])
        labelled = with_expressions(df, _class=f"BIGINT({label_of(df, self.label)})")
        state_exprs = (
            f"struct(count({x}), coalesce(avg({x}), 0D))"
            for x in map(present, self.features)
        )
        class_rows = aggregate(
            labelled.filter("_class IS NOT NULL"), ["_class"], *state_exprs
        ).collect()
        return {
            label: {
                name: ColumnState(*state) for name, state in zip(self.features, states)
            }
            for label, *states in class_rows
        }

    def absorb(
        self, summary: dict[int, ColumnStates], model: "Centroids | None"
    ) -> "Centroids":
        class_states = dict(model.classes) if model else {}
        class_states |= {
            label: merge_states(class_states.get(label), states)
            for label, states in summary.items()
        }
        require(bool(class_states), "the input has no labelled rows")
        return Centroids(self.features, self.label, class_states)


@dataclass(eq=False)
class Centroids(FittedStep):
    """Add the nearest centroid's class as ``prediction``, and the Euclidean ``distance`` to it.

    Ties resolve to the lowest class label. Missing values do not contribute to the distance.
    """

    features: Sequence[str]
    label: str
    classes: Mapping[int, ColumnStates]

    @property
    def numFeatures(self) -> int:
        """The number of features, named to match the Spark ML model API."""
        return len(self.features)

    def score(self, df: DataFrame) -> float | None:
        """Return the classification accuracy on ``df``."""
        accuracy_df = accuracy(
            self.transform(df), truth=self.label, prediction="prediction"
        )
        return accuracy_df.first().accuracy

    def _transform(self, df: DataFrame) -> DataFrame:
        require_numeric(df, self.features)
        centroids = [
            {"label": label, "means": [states[name].mean for name in self.features]}
            for label, states in sorted(self.classes.items())
        ]
        centroids_literal = constant(
            centroids, "ARRAY<STRUCT<label: BIGINT, means: ARRAY<DOUBLE>>>"
        )
        squared_distance_expr = " + ".join(
            f"coalesce(pow({present(name)} - _c.means[{index}], 2), 0D)"
            for index, name in enumerate(self.features)
        )
        distances_df = with_expressions(
            df.withColumn("_all", centroids_literal),
            _all=f"transform(_all, _c -> struct(_c.label AS label, sqrt({squared_distance_expr}) AS distance))",
        )
        nearest_expr = f"filter(_all, _c -> _c.distance <= array_min(_all.distance) + {_TIE_TOLERANCE})[0]"
        nearest_df = with_expressions(distances_df, _best=nearest_expr)
        predictions = with_expressions(
            nearest_df, prediction="_best.label", distance="_best.distance"
        )
        return predictions.drop("_all", "_best")
