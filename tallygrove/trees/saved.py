"""Load and apply trees and forests that other systems have saved as a node table.

The table has ``saved_model_id``, ``kind`` (``tree`` or ``forest``), ``label_column``,
``tree_no``, ``node_id``, ``depth``, ``feature``, ``threshold``, ``left_id``, ``right_id`` and
``class_counts``, an array indexed by class from 0. A node with a null split column is a leaf.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from tallygrove.features.stages import FittedStep, NotFittedError
from tallygrove.functions.expressions import constant, literal, present
from tallygrove.operators.classification import label_of
from tallygrove.operators.frames import aggregate, with_expressions
from tallygrove.operators.joins import MeasuredTable, checkpoint_and_measure, cross_join
from tallygrove.sources.snapshots import StoredTable
from tallygrove.trees.prediction import TreeWalker
from tallygrove.validation import require, require_numeric

_IS_SPLIT = "feature IS NOT NULL AND threshold IS NOT NULL AND left_id IS NOT NULL AND right_id IS NOT NULL"

_VALIDATION_CHECKS = {
    "a split leads to no node": "bool_or(dangling)",
    "a tree has no root, or several": (
        "sort_array(collect_list(if(depth = 0, tree_no, NULL))) != sort_array(collect_set(tree_no))"
    ),
    "its kind is unknown": "bool_or(kind NOT IN ('tree', 'forest'))",
    "it is a tree but has several": "max(kind) = 'tree' AND min(tree_no) != max(tree_no)",
    "its nodes disagree": (
        "min(kind) != max(kind) OR min(label_column) != max(label_column) "
        "OR min(array_size(class_counts)) != max(array_size(class_counts))"
    ),
    "its class counts are unusable": (
        "bool_or(size(class_counts) = 0 OR exists(class_counts, n -> n IS NULL OR n < 0))"
    ),
}


def _summarise_models(nodes: DataFrame) -> DataFrame:
    """Return one summary row per model, with its first validation error, if any, in ``fault``."""
    tree_keys = ["saved_model_id", "tree_no"]
    # A child must be one level deeper in the same tree, which also rules out cycles.
    dangling_refs = (
        nodes.filter(_IS_SPLIT)
        .selectExpr(
            *tree_keys,
            "depth + 1 AS depth",
            "explode(array(left_id, right_id)) AS node_id",
        )
        .join(nodes, [*tree_keys, "depth", "node_id"], "anti")
        .selectExpr(*tree_keys, "true AS dangling")
    )
    cases = " ".join(
        f"WHEN {check} THEN '{error}'" for error, check in _VALIDATION_CHECKS.items()
    )
    return aggregate(
        nodes.unionByName(dangling_refs, allowMissingColumns=True),
        ["saved_model_id"],
        f"CASE {cases} END AS fault",
        "max(label_column) AS label_column",
        "max(array_size(class_counts)) AS n_classes",
        f"sort_array(collect_set(if({_IS_SPLIT}, feature, NULL))) AS features",
    )


@dataclass(frozen=True)
class SavedModels:
    """Validated saved models, ready for prediction. Create instances with ``load``."""

    nodes: DataFrame
    features: Sequence[str]
    label_columns: Sequence[str]
    n_classes: int

    @classmethod
    def load(cls, nodes: DataFrame) -> "SavedModels":
        """Load a node table, checking that it has at least one model and every tree is valid."""
        summary = aggregate(
            _summarise_models(nodes),
            [],
            "count(1) AS models",
            "min(concat('saved model ', saved_model_id, ' is broken: ', fault)) AS fault",
            "sort_array(array_distinct(flatten(collect_set(features)))) AS features",
            "sort_array(collect_set(label_column)) AS label_columns",
            "max(n_classes) AS n_classes",
        ).first()
        if summary.models == 0:
            raise NotFittedError("there is no saved model to predict with")
        require(summary.fault is None, summary.fault)
        return cls(nodes, summary.features, summary.label_columns, summary.n_classes)

    @cached_property
    def walker(self) -> TreeWalker:
        """A ``TreeWalker`` over the nodes, for input prepared by ``with_values``."""
        nodes = with_expressions(
            self.nodes.withColumn(
                "_features", constant(list(self.features), "ARRAY<STRING>")
            ),
            _model="saved_model_id",
            position=f"if({_IS_SPLIT}, INT(array_position(_features, feature)) - 1, NULL)",
            ceiling="DOUBLE('inf')",
            counts="class_counts",
        )
        return TreeWalker(nodes, self.n_classes)

    @cached_property
    def _models(self) -> MeasuredTable:
        roots = self.nodes.filter("depth = 0").selectExpr(
            "saved_model_id AS _model", "kind AS _kind", "label_column AS _label_column"
        )
        return checkpoint_and_measure(roots.distinct())

    def classes(self) -> DataFrame:
        """Return one row per ``saved_model_id`` and ``class_id`` in that model's class counts."""
        class_ids = "explode(sequence(0L, size(class_counts) - 1)) AS class_id"
        return (
            self.nodes.filter("depth = 0")
            .selectExpr("saved_model_id", class_ids)
            .distinct()
        )

    def with_values(self, df: DataFrame) -> DataFrame:
        """Assemble the models' feature columns into the array column ``_values``."""
        require_numeric(df, self.features)
        values_expr = (
            f"CAST(array({', '.join(map(present, self.features))}) AS ARRAY<DOUBLE>)"
        )
        return with_expressions(df, _values=values_expr)

    def predict(self, df: DataFrame) -> DataFrame:
        """Score every row with every model.

        Adds ``saved_model_id``; ``prediction``, the majority vote with ties broken by lowest
        class, and its ``n_votes``; ``probabilities`` by class; and ``leaf_id`` in the first tree.
        Without votes a tree predicts -1 and a forest 0. If ``df`` has all the models' label
        columns, ``label`` holds the value of the corresponding model's label column.
        """
        inputs = cross_join(self.with_values(df), self._models)
        tree_has_no_votes = "_outcome.n_votes = 0 AND _kind = 'tree'"
        output_exprs = {
            "saved_model_id": "_model",
            "prediction": f"BIGINT(if({tree_has_no_votes}, -1, _outcome.winner))",
            "n_votes": "_outcome.n_votes",
            "probabilities": "_outcome.shares",
            "leaf_id": "_outcome.leaf_id",
        }
        if set(self.label_columns) <= set(df.columns):
            cases = (
                f"WHEN {literal(c)} THEN {label_of(df, c)}" for c in self.label_columns
            )
            output_exprs["label"] = f"CASE _label_column {' '.join(cases)} END"
        predictions = with_expressions(
            self.walker.with_outcomes(inputs), **output_exprs
        )
        return predictions.drop(
            "_model", "_kind", "_label_column", "_values", "_outcome"
        )


def _collapse_pruned_splits(nodes: DataFrame) -> DataFrame:
    """Convert each split that references a missing child node into a leaf."""
    children = nodes.filter(_IS_SPLIT).selectExpr(
        "node_id", "stack(2, left_id, right_id) AS child"
    )
    missing_children = children.join(
        nodes.selectExpr("node_id AS child"), "child", "anti"
    )
    pruned = missing_children.selectExpr("node_id", "true AS _pruned").distinct()
    flagged_nodes = nodes.join(pruned, "node_id", "left")
    return with_expressions(flagged_nodes, feature="if(_pruned, NULL, feature)").drop(
        "_pruned"
    )


@dataclass(eq=False)
class SavedForest(FittedStep):
    """Spark ML model for a single saved forest of any size. Create it with ``from_nodes``.

    ``transform`` adds ``prediction``, the majority vote with ties broken by lowest class; its
    ``n_votes``; and its ``probability``, the mean proportion of that class in the leaves reached.
    """

    table: StoredTable
    features: Sequence[str]
    label: str
    n_classes: int

    @classmethod
    def from_nodes(cls, nodes: DataFrame, label: str) -> "SavedForest":
        """Validate and load one forest. The model id, kind and label columns are not required.

        The forest may have been pruned by deleting nodes: a split with a missing child is a leaf.
        """
        metadata = {
            "saved_model_id": "0L",
            "kind": "'forest'",
            "label_column": literal(label),
        }
        table = StoredTable.write(
            with_expressions(_collapse_pruned_splits(nodes), **metadata)
        )
        validated = SavedModels.load(table.rows)
        return cls(table, validated.features, label, validated.n_classes)

    @cached_property
    def _models(self) -> SavedModels:
        return SavedModels(self.table.rows, self.features, [self.label], self.n_classes)

    def _transform(self, df: DataFrame) -> DataFrame:
        inputs = with_expressions(self._models.with_values(df), _model="0L")
        return with_expressions(
            self._models.walker.with_outcomes(inputs),
            prediction="BIGINT(_outcome.winner)",
            n_votes="_outcome.n_votes",
            probability="_outcome.shares[_outcome.winner]",
        ).drop("_model", "_values", "_outcome")
