"""Feature selection and depth tuning for decision trees."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallygrove.operators.frames import aggregate, create_local_frame, with_expressions
from tallygrove.operators.joins import join_lookup
from tallygrove.trees import search
from tallygrove.trees.blocks import PackedExamples
from tallygrove.trees.inputs import Census, Features, class_index
from tallygrove.trees.model import TreeModel
from tallygrove.trees.rule import TIE_TOLERANCE, GrowthRule
from tallygrove.validation import require, require_numeric


def best_splits(
    df: DataFrame, features: Sequence[str], label: str, criterion: str = "gini"
) -> DataFrame:
    """Find the exact best split for each feature.

    Returns ``feature``, ``threshold``, ``gain``, ``n_left``, ``n_right`` and ``chosen``, which
    marks the split a tree would use at its root. Features with fewer than two distinct values
    are omitted.
    """
    rule = GrowthRule(criterion)
    require_numeric(df, features)
    label_expr = f"{class_index(df, label)} AS label"
    stats = Census.take(df.selectExpr(label_expr))
    width = len(features)
    values_expr = Features.of(df, features).vector(df)
    examples = df.selectExpr(
        "0 AS node", label_expr, "1 AS weight", f"{values_expr} AS values"
    )
    # Search each feature as the root of a separate tree to get one best split per feature.
    trees = [[(index, None)] for index in range(width)]
    roots = {
        index: search.OpenNode(index, stats.rows, {0: None}) for index in range(width)
    }
    packed = PackedExamples.of(
        examples, stats.rows, stats.classes or [0], [None] * width, trees
    )
    with packed.loaded():
        splits = search.best_splits(packed, roots, rule)
    best_gain = max((s.best for s in splits.values()), default=0)
    chosen = min(
        (i for i, s in splits.items() if s.best >= best_gain - TIE_TOLERANCE), default=0
    )
    records = [
        {
            "feature": features[index],
            "threshold": split.threshold,
            "gain": split.gain,
            "n_left": split.left[0],
            "n_right": split.total[0] - split.left[0],
            "chosen": index == chosen,
        }
        for index, split in sorted(splits.items())
        if math.isfinite(split.gain)
    ]
    schema = (
        "feature STRING, threshold DOUBLE, gain DOUBLE, n_left BIGINT, n_right BIGINT, "
        "chosen BOOLEAN"
    )
    return create_local_frame(df.sparkSession, records, schema)


def depth_profile(model: TreeModel, holdout: DataFrame, depth_limit: int) -> DataFrame:
    """Return ``n_leaves``, ``train_accuracy`` and ``holdout_accuracy`` per ``max_depth`` from 0.

    A greedy tree with a lower depth limit is a truncation of the deeper one, so a single tree
    trained to ``depth_limit`` and a single pass over the holdout set evaluate every depth.
    """
    require(
        model.kind == "tree" and not model.by, "a depth profile needs a single tree"
    )
    depths = f"explode(sequence(depth, if(feature IS NULL, {depth_limit}, depth))) AS max_depth"
    train_metrics = aggregate(
        model.nodes.filter(f"depth <= {depth_limit}").selectExpr("*", depths),
        ["max_depth"],
        "count(1) AS n_leaves",
        "sum(try_element_at(class_counts, majority)) / sum(n_rows) AS train_accuracy",
    )
    scored = with_expressions(
        model.transform(holdout), label=class_index(holdout, model.label)
    )
    leaf_counts = with_expressions(
        aggregate(scored, ["leaf", "label"], "count(1) AS n"),
        max_depth=f"explode(sequence(0, {depth_limit}))",
    )
    predictions = join_lookup(
        with_expressions(leaf_counts, path="left(leaf, max_depth)"),
        model.nodes.select("path", "majority"),
        ["path"],
    )
    holdout_metrics = aggregate(
        predictions,
        ["max_depth"],
        "sum(if(label = majority, n, 0)) / sum(n) AS holdout_accuracy",
    )
    return train_metrics.join(holdout_metrics, "max_depth", "left")
