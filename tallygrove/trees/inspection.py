"""Tree summary statistics and feature importances computed from node tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, col, explode, when
from pyspark.sql.types import MapType

from tallygrove.functions.expressions import constant, quote_all
from tallygrove.functions.impurity import array_impurity, array_total
from tallygrove.operators.frames import aggregate, with_expressions

# Binary heap index of a node: the root is 1 and the children of k are 2k and 2k + 1.
NODE_NUMBER = "BIGINT(conv(concat('1', translate(path, 'LR', '01')), 2, 10))"


def summarise_trees(nodes: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Summarise the trees of a table with ``depth``, ``feature``, ``threshold``, ``class_counts``.

    Returns ``n_nodes``, ``n_leaves`` and ``depth``; ``n_labelled`` and ``n_classes`` at the
    root; ``root_feature``, ``root_threshold`` and ``root_gini``; ``leaf_gini``, the mean leaf
    impurity weighted by labelled row count; and ``accuracy`` on the labelled rows.
    """
    is_map = isinstance(nodes.schema["class_counts"].dataType, MapType)
    counts = "map_values(class_counts)" if is_map else "class_counts"
    gini = array_impurity(counts, "_labelled", "gini")

    def select_at_root(expr: str) -> str:
        return f"max(if(depth = 0, {expr}, NULL))"

    def average_over_leaf_rows(expr: str) -> str:
        total, row_count = (
            f"sum(if(feature IS NULL, {term}, 0))" for term in (expr, "_labelled")
        )
        return f"try_divide({total}, {row_count})"

    return aggregate(
        with_expressions(nodes, _labelled=array_total(counts)),
        group_cols,
        "count(1) AS n_nodes",
        "count_if(feature IS NULL) AS n_leaves",
        f"{select_at_root('_labelled')} AS n_labelled",
        f"{select_at_root(f'size(array_remove({counts}, 0L))')} AS n_classes",
        f"{select_at_root('feature')} AS root_feature",
        f"{select_at_root('threshold')} AS root_threshold",
        f"{select_at_root(gini)} AS root_gini",
        f"coalesce({average_over_leaf_rows(f'_labelled * {gini}')}, 0D) AS leaf_gini",
        f"{average_over_leaf_rows(f'array_max({counts})')} AS accuracy",
        "max(depth) AS depth",
    )


def split_importances(
    nodes: DataFrame, features: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_splits`` and ``importance`` (fraction of the model's splits) per ``feature``.

    Unused features are included. All values are zero for a model with no splits.
    """
    feature_names = constant(list(features), "ARRAY<STRING>")
    feature = col("feature")
    masked_df = nodes.withColumn(
        "feature", when(array_contains(feature_names, feature), feature)
    )
    split_counts_df = aggregate(
        aggregate(masked_df, [*group_cols, "feature"], "count(feature) AS n"),
        group_cols,
        "map_from_entries(collect_list(if(n > 0, struct(feature, n), NULL))) AS _splits",
        "sum(n) AS _total",
    )
    n_splits = "coalesce(try_element_at(_splits, feature), 0L)"
    return split_counts_df.withColumn("feature", explode(feature_names)).selectExpr(
        *quote_all(group_cols),
        "feature",
        f"{n_splits} AS n_splits",
        f"coalesce(try_divide({n_splits}, _total), 0D) AS importance",
    )
