"""Fitted decision tree and forest models."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallygrove.features.history import FitHistory
from tallygrove.features.stages import FittedStep
from tallygrove.functions.expressions import constant, literal, quote_all
from tallygrove.operators.classification import accuracy
from tallygrove.operators.frames import with_expressions
from tallygrove.operators.joins import (
    MeasuredTable,
    join_lookup,
    checkpoint_and_measure,
)
from tallygrove.sources.snapshots import StoredTable
from tallygrove.trees import inspection
from tallygrove.trees.inputs import Features
from tallygrove.trees.prediction import TreeWalker
from tallygrove.validation import require


@dataclass(eq=False)
class TreeModel(FittedStep):
    """A fitted tree or forest, or one per group if ``by`` is set.

    ``transform`` adds ``prediction``, the majority vote with ties broken by the lowest class;
    ``probability``, a map from each class to its mean probability over the leaves reached; and
    ``leaf``, the leaf's path in the first tree. If none of those leaves has labels, a tree predicts
    -1 and a forest predicts its lowest class. Rows from groups unseen during fitting get NULL.
    """

    table: StoredTable
    kind: str
    features: Features
    label: str
    classes: Sequence[int]
    by: Sequence[str] = ()
    threshold_tolerance: float = 0.0
    history: FitHistory = FitHistory()

    @property
    def nodes(self) -> DataFrame:
        """The node table, with one row per node.

        The columns are the group keys, ``tree_no``, ``path`` and ``depth``; ``feature`` and
        ``threshold`` (NULL for leaves); ``slot`` (set if the feature is a sparse indicator);
        ``n_rows``, ``class_counts``, ``impurity`` and ``majority``.
        """
        return self.table.rows.drop("position")

    def with_classes(self, classes: Sequence[int]) -> "TreeModel":
        """Return a copy of the model that also reports probabilities for ``classes``."""
        require(min(classes, default=0) >= 0, "classes must not be negative")
        return replace(self, classes=sorted({*self.classes, *classes}))

    def without_history(self) -> "TreeModel":
        return replace(self, history=FitHistory())

    def summary(self) -> DataFrame:
        """Return the size, depth and impurity of each tree; see ``inspection.summarise_trees``."""
        return inspection.summarise_trees(self.nodes, [*self.by, "tree_no"])

    def importances(self) -> DataFrame:
        """Return the fraction of splits per feature, combining the indicators of a slot column."""
        names = self.features.names
        feature_name = constant(names, "ARRAY<STRING>")[col("position")]
        splits_df = self.table.rows.withColumn("feature", feature_name)
        return inspection.split_importances(splits_df, names, self.by)

    def score(self, df: DataFrame) -> float | None:
        """Return the classification accuracy on ``df``."""
        accuracy_df = accuracy(
            self.transform(df), truth=self.label, prediction="prediction"
        )
        return accuracy_df.first().accuracy

    @cached_property
    def _groups(self) -> MeasuredTable:
        groups_df = (
            self.table.rows.filter("depth = 0").select(quote_all(self.by)).distinct()
        )
        return checkpoint_and_measure(
            with_expressions(groups_df, _model="monotonically_increasing_id()")
        )

    def _with_model(self, df: DataFrame) -> DataFrame:
        """Add the model ID for each row's group as ``_model``."""
        if self.by:
            return join_lookup(df, self._groups, self.by, "left")
        return with_expressions(df, _model="0L")

    def _with_classes(self, df: DataFrame) -> DataFrame:
        return df.withColumn("_classes", constant(list(self.classes), "ARRAY<BIGINT>"))

    @cached_property
    def _walker(self) -> TreeWalker:
        tolerance = literal(float(self.threshold_tolerance))
        nodes = self._with_classes(self._with_model(self.table.rows)).selectExpr(
            *("_model", "tree_no", "depth", "position"),
            f"coalesce(slot - 0.5D, threshold + {tolerance}) AS threshold",
            "coalesce(slot, DOUBLE('inf')) AS ceiling",
            "path AS node_id",
            "path || 'L' AS left_id",
            "path || 'R' AS right_id",
            "transform(_classes, c -> coalesce(try_element_at(class_counts, c), 0L)) AS counts",
        )
        return TreeWalker(nodes, len(self.classes))

    def _transform(self, df: DataFrame) -> DataFrame:
        self.features.check(df)
        input_df = self._with_model(
            with_expressions(df, _values=self.features.vector(df))
        )
        prediction = "get(_classes, _outcome.winner)"
        if self.kind == "tree":
            prediction = f"if(_outcome.n_votes = 0, -1L, {prediction})"
        return with_expressions(
            self._with_classes(self._walker.with_outcomes(input_df)),
            prediction=prediction,
            probability="map_from_arrays(_classes, _outcome.shares)",
            leaf="_outcome.leaf_id",
        ).drop("_model", "_values", "_outcome", "_classes")
