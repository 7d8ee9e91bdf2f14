"""Label impurity per group, and the impurity reduction (gain) from a split.

Unlabelled rows count towards the size of each side of a split but not towards its impurity.
Window functions in this module run over one aggregated row per class.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tallygrove.functions.expressions import over, quote, quote_all
from tallygrove.functions.impurity import CRITERIA, class_impurity_term
from tallygrove.operators.classification import label_of
from tallygrove.operators.frames import aggregate, with_expressions
from tallygrove.operators.joins import cross_join
from tallygrove.workspace import checkpoint


def label_impurity(df: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Return ``n_labelled``, ``n_classes``, ``gini`` and ``entropy`` (in bits) for each group."""
    labels_df = df.selectExpr(*quote_all(by), f"{label_of(df, label)} AS _label")
    class_counts_df = aggregate(labels_df, [*by, "_label"], "count(_label) AS _n")
    terms = {
        criterion: class_impurity_term("_n", "_labelled", criterion)
        for criterion in CRITERIA
    }
    return aggregate(
        with_expressions(class_counts_df, _labelled=f"sum(_n) {over(by)}"),
        by,
        "coalesce(sum(_n), 0) AS n_labelled",
        "INT(count(_label)) AS n_classes",
        *(
            f"coalesce(sum({term}), 0D) AS {criterion}"
            for criterion, term in terms.items()
        ),
    )


def _compute_gains(class_counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute split gains from each class's left (``_left``) and total (``_both``) row counts."""
    counts = {
        side: f"if(_label IS NULL, 0L, {count})"
        for side, count in (
            ("left", "_left"),
            ("right", "_both - _left"),
            ("both", "_both"),
        )
    }
    with_totals_df = with_expressions(
        class_counts_df,
        **{f"_labelled_{side}": f"sum({n}) {over(by)}" for side, n in counts.items()},
    )
    n_left = "sum(_left)"
    n_right = "sum(_both - _left)"
    gains = []
    for criterion in CRITERIA:
        left, right, parent = (
            f"sum({class_impurity_term(n, f'_labelled_{side}', criterion)})"
            for side, n in counts.items()
        )
        gain = f"({n_left} * ({parent} - {left}) + {n_right} * ({parent} - {right})) / sum(_both)"
        gains.append(
            f"if({n_left} > 0 AND {n_right} > 0, {gain}, 0D) AS {criterion}_gain"
        )
    return aggregate(
        with_totals_df, by, f"{n_left} AS n_left", f"{n_right} AS n_right", *gains
    )


def split_gain(
    df: DataFrame, label: str, left_condition: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_left``, ``n_right``, ``gini_gain`` and ``entropy_gain`` of a split per group.

    The gain is the group's impurity minus the impurity of the two sides, weighted by row count.
    It is 0 if either side is empty. Rows where ``left_condition`` is NULL go to the right side.
    """
    split_df = df.select(
        *quote_all(by),
        expr(f"{label_of(df, label)} AS _label"),
        left_condition.alias("_goes_left"),
    )
    class_counts_df = aggregate(
        split_df, [*by, "_label"], "count_if(_goes_left) AS _left", "count(1) AS _both"
    )
    return _compute_gains(class_counts_df, by)


def category_gains(df: DataFrame, label: str, category: str) -> DataFrame:
    """Compute the one-vs-rest ``split_gain`` for every non-null value of ``category``."""
    labels_df = df.selectExpr(quote(category), f"{label_of(df, label)} AS _label")
    counts_df = checkpoint(
        aggregate(labels_df, [category, "_label"], "count(1) AS _left")
    )
    non_null_df = counts_df.filter(f"{quote(category)} IS NOT NULL")
    class_totals_df = aggregate(counts_df, ["_label"], "sum(_left) AS _both")
    all_pairs_df = cross_join(
        non_null_df.select(quote(category)).distinct(), class_totals_df
    )
    class_counts_df = aggregate(
        all_pairs_df.unionByName(non_null_df, allowMissingColumns=True),
        [category, "_label"],
        "coalesce(sum(_left), 0) AS _left",
        "sum(_both) AS _both",
    )
    return _compute_gains(class_counts_df, [category])
