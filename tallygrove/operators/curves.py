"""ROC curves, area under the curve, and score threshold selection.

``count_by_score`` converts predictions to rows of ``score``, ``positives`` and ``negatives``,
which the ROC functions take as input. Counts from separate batches can be merged.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallygrove.functions.expressions import (
    PRECEDING_FRAME,
    CUMULATIVE_FRAME,
    literal,
    over,
    present,
    quote,
    quote_all,
)
from tallygrove.operators import ordering
from tallygrove.operators.classification import Label, label_of
from tallygrove.operators.frames import aggregate, with_expressions
from tallygrove.operators.joins import find_large_groups

_COUNT_COLUMNS = ["positives", "negatives"]


def merge_score_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum the positive and negative counts for each group and distinct score."""
    return aggregate(
        counts, [*by, "score"], *(f"sum({name}) AS {name}" for name in _COUNT_COLUMNS)
    )


def count_by_score(
    rows: DataFrame,
    by: Sequence[str] = (),
    *,
    order_by: Sequence[str] = (),
    truth: str = "y_true",
    score: str = "score",
    positive: Label = 1,
    weight: str | None = None,
) -> DataFrame:
    """Count positives (the ``positive`` class) and negatives (all other classes) by score.

    With ``order_by``, rows are not aggregated, and those columns are kept as ``tie_order`` to
    break ties. Otherwise, equal scores are merged. A row with a missing label or score adds to
    neither count, but its group still appears in the output.

    ``weight`` names an integer column of frequency weights; NULL is treated as 0. A negative
    weight retracts a previously counted row.
    """
    label = label_of(rows, truth)
    weight_expr = f"coalesce(BIGINT({quote(weight)}), 0L)" if weight else "1L"
    valid_score = f"if({label} IS NULL, NULL, {present(score)})"
    has_score = f"{present(score)} IS NOT NULL"
    counts = rows.selectExpr(
        *quote_all(by),
        f"{valid_score} AS score",
        f"if({has_score} AND {label} = {literal(positive)}, {weight_expr}, 0L) AS positives",
        f"if({has_score} AND {label} != {literal(positive)}, {weight_expr}, 0L) AS negatives",
        *(
            [f"struct({', '.join(quote_all(order_by))}) AS tie_order"]
            if order_by
            else []
        ),
    )
    return counts if order_by else merge_score_counts(counts, by)


def _descending_score_order(counts: DataFrame) -> list[str]:
    return ["0 - score", *(["tie_order"] if "tie_order" in counts.columns else [])]


def _running_totals_by_score(
    counts: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    return ordering.running_totals(counts, by, _descending_score_order(counts), columns)


def class_balance(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_positive`` and ``n_negative`` per group. A ROC curve needs both to exceed 0."""
    return aggregate(
        counts, by, "sum(positives) AS n_positive", "sum(negatives) AS n_negative"
    )


def roc_curve(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each group's ROC curve as ``point_no``, ``threshold``, ``fpr`` and ``tpr``.

    The curve starts at the origin, followed by one point per scored row of ``counts``. Groups
    with no positives or no negatives produce no rows.
    """
    scored = with_expressions(counts.filter("score IS NOT NULL"), points="1L")
    cumulative = _running_totals_by_score(scored, by, ["points", *_COUNT_COLUMNS])
    point = (
        "struct(points_so_far AS point_no, score AS threshold, "
        "negatives_so_far / negatives_total AS fpr, positives_so_far / positives_total AS tpr)"
    )
    origin = "struct(0L AS point_no, DOUBLE(NULL) AS threshold, 0D AS fpr, 0D AS tpr)"
    return cumulative.filter("positives_total > 0 AND negatives_total > 0").selectExpr(
        *quote_all(by),
        f"inline(if(points_so_far = 1, array({origin}, {point}), array({point})))",
    )


def _count_pairs_within_ranges(
    partitioned: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute each score range's class counts, concordant pairs per tie rule, and boundaries."""
    cumulative_positives = f"sum(positives) {over(keys, _descending_score_order(partitioned), CUMULATIVE_FRAME)}"
    score_counts = aggregate(
        with_expressions(partitioned, _so_far=cumulative_positives),
        [*keys, "score"],
        *(f"sum({name}) AS {name}" for name in _COUNT_COLUMNS),
        "max(_so_far) AS _at_least",
        "sum(DOUBLE(negatives) * _so_far) AS _ordered",
    )
    return aggregate(
        score_counts,
        keys,
        *(f"sum({name}) AS {name}" for name in _COUNT_COLUMNS),
        "sum(_ordered) AS _ordered",
        "sum(negatives * (_at_least - positives / 2)) AS _grouped",
        "max(struct(score, positives, negatives)) AS _top",
        "min(struct(score, positives, negatives)) FILTER (WHERE score IS NOT NULL) AS _bottom",
    )


def _add_cross_range_pairs(range_stats: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add the concordant pairs between each range and earlier ranges, using only their counts.

    All positives in earlier ranges rank ahead of a range's negatives. The exception is a tie
    between the lowest score of earlier ranges and the highest score of this one: those pairs
    count as half, whichever range holds the positive.
    """
    tie_window = over([*by, "_least"], ["_range"], CUMULATIVE_FRAME)
    tie_counts = ", ".join(
        f"sum(_bottom.{name}) {tie_window} AS {name}" for name in _COUNT_COLUMNS
    )
    with_min_score = with_expressions(range_stats, _least="_bottom.score")
    with_previous = with_expressions(
        with_expressions(with_min_score, _run=f"struct(_least AS score, {tie_counts})"),
        _tie=f"lag(_run) {over(by, ['_range'])}",
        _above=f"coalesce(sum(DOUBLE(positives)) {over(by, ['_range'], PRECEDING_FRAME)}, 0D)",
    )
    tie_correction = (
        "_tie.negatives / 2 * _top.positives - _tie.positives / 2 * _top.negatives"
    )
    return with_expressions(
        with_previous,
        _ordered="_ordered + negatives * _above",
        _grouped=f"_grouped + negatives * _above + if(_tie.score = _top.score, {tie_correction}, 0D)",
    )


def roc_auc(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ROC AUC, along with ``n_positive`` and ``n_negative``.

    AUC is the fraction of positive-negative pairs in which the positive scores higher. A tied
    pair counts as half in ``auc_grouped``. In ``auc_ordered``, which requires counts built with
    ``order_by``, it counts if the positive sorts first. Both are NULL if there are no pairs.

    The counts are shuffled once. Large groups are range-partitioned by sort order, and each range
    is aggregated to one row in the task that sorts it.
    """
    partitioned = ordering.split_into_ranges(
        counts, find_large_groups(counts, by), _descending_score_order(counts)
    )
    range_stats = _count_pairs_within_ranges(
        partitioned, ordering.window_partition_keys(partitioned, by)
    )
    if ordering.is_split(partitioned):
        range_stats = _add_cross_range_pairs(range_stats, by)
    tie_rules = ["ordered", "grouped"] if "tie_order" in counts.columns else ["grouped"]
    total_pairs = "DOUBLE(sum(positives)) * sum(negatives)"
    return aggregate(
        range_stats,
        by,
        "coalesce(sum(positives), 0) AS n_positive",
        "coalesce(sum(negatives), 0) AS n_negative",
        *(
            f"try_divide(sum(_{rule}), {total_pairs}) AS auc_{rule}"
            for rule in tie_rules
        ),
    )


def best_f1_threshold(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Find the decision ``threshold`` that maximises F1, choosing the highest on ties.

    Rows scoring at or above it are predicted positive. Also returns ``f1_score``,
    ``precision_score``, ``recall_score`` and ``n_flagged`` at that threshold. Groups with no
    positives produce no row.
    """
    score_counts = merge_score_counts(counts.filter("score IS NOT NULL"), by)
    cumulative = _running_totals_by_score(score_counts, by, _COUNT_COLUMNS).filter(
        "positives_total > 0"
    )
    n_flagged = "(positives_so_far + negatives_so_far)"
    candidate = (
        f"struct(2 * positives_so_far / ({n_flagged} + positives_total) AS f1_score, "
        f"score AS threshold, positives_so_far / {n_flagged} AS precision_score, "
        f"positives_so_far / positives_total AS recall_score, {n_flagged} AS n_flagged)"
    )
    best = aggregate(cumulative, by, f"max({candidate}) AS _best").filter(
        "_best IS NOT NULL"
    )
    fields = ("threshold", "f1_score", "precision_score", "recall_score", "n_flagged")
    return best.selectExpr(*quote_all(by), *(f"_best.{name}" for name in fields))


def curve_area(
    points: DataFrame,
    x: str,
    y: str,
    by: Sequence[str] = (),
    *,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Compute the trapezoidal ``area``, ``n_points`` and ``mean_height`` of each group's curve.

    Points are sorted by ``x``, then by ``order_by``, which defaults to ``y``. Points with a
    missing coordinate are ignored, and the area is NULL for fewer than two points.
    """
    tie_breakers = ", ".join(quote_all(order_by or [y]))
    coords = points.selectExpr(
        *quote_all(by),
        f"if({present(y)} IS NULL, NULL, {present(x)}) AS _x",
        f"struct({tie_breakers}) AS _order",
        f"{present(y)} AS _y",
    )
    sort_keys = ["_x", "_order", "_y"]
    partitioned = ordering.split_into_ranges(
        coords, find_large_groups(coords, by), sort_keys
    )
    partition_keys = ordering.window_partition_keys(partitioned, by)
    window = over(partition_keys, sort_keys)
    point = "if(_x IS NULL, NULL, struct(_x, _order, _y))"
    range_stats = aggregate(
        with_expressions(
            partitioned, _strip=f"(_x - lag(_x) {window}) * (_y + lag(_y) {window}) / 2"
        ),
        partition_keys,
        "count(_x) AS n_points",
        "coalesce(sum(_strip), 0D) AS _area",
        f"min({point}) AS _first",
        f"max({point}) AS _last",
    )
    if ordering.is_split(partitioned):
        with_previous = with_expressions(
            range_stats, _previous=f"lag(_last) {over(by, ['_range'])}"
        )
        boundary_area = "(_first._x - _previous._x) * (_first._y + _previous._y) / 2"
        range_stats = with_expressions(
            with_previous, _area=f"_area + coalesce({boundary_area}, 0D)"
        )
    area = "if(sum(n_points) > 1, sum(_area), NULL)"
    return aggregate(
        range_stats,
        by,
        "coalesce(sum(n_points), 0) AS n_points",
        f"{area} AS area",
        f"try_divide({area}, max(_last._x) - min(_first._x)) AS mean_height",
    )
