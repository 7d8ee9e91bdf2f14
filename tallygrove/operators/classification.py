"""Accuracy, confusion matrices, precision, recall and F1.

``confusion_counts`` aggregates predictions into a small table that most other functions here
take as input. Counts from separate batches are additive, so streaming jobs use the same code.

A group's classes are the union of its true and predicted labels, unless ``labels`` is given. A
row with a missing label counts as incorrect for accuracy and is excluded from other metrics.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from tallygrove.functions.draws import row_hash
from tallygrove.functions.expressions import (
    CUMULATIVE_FRAME,
    literal,
    over,
    present,
    quote,
    quote_all,
)
from tallygrove.operators.frames import aggregate, with_expressions
from tallygrove.validation import require, require_choice, require_columns

Label = int | float | str

AVERAGES = ("binary", "macro", "micro")
SCORES = ("precision", "recall", "f1")

_CLASS_PAIR_KEY = ["true_class", "predicted_class"]


def label_of(rows: DataFrame, column: str) -> str:
    """Return a SQL expression for a label column of any type, converting NaN to NULL."""
    require_columns(rows, [column])
    is_float = rows.schema[column].dataType.typeName() in ("float", "double")
    return present(column) if is_float else quote(column)


def is_correct(rows: DataFrame, truth: str, prediction: str) -> str:
    """Return a SQL predicate for a correct prediction; false if either label is missing."""
    return f"coalesce({label_of(rows, truth)} = {label_of(rows, prediction)}, false)"


def accuracy(
    rows: DataFrame,
    by: Sequence[str] = (),
    *,
    truth: str = "y_true",
    prediction: str = "y_pred",
) -> DataFrame:
    """Compute ``n``, ``n_correct`` and ``accuracy`` for each group."""
    n_correct = f"count_if({is_correct(rows, truth, prediction)})"
    return aggregate(
        rows,
        by,
        "count(1) AS n",
        f"{n_correct} AS n_correct",
        f"try_divide({n_correct}, count(1)) AS accuracy",
    )


def with_cumulative_accuracy(
    steps: DataFrame, step: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``cumulative_accuracy`` to each group's ``accuracy`` results, ordered by ``step``."""
    window = over(by, [quote(step)], CUMULATIVE_FRAME)
    return with_expressions(
        steps, cumulative_accuracy=f"sum(n_correct) {window} / sum(n) {window}"
    )


def accuracy_interval(
    rows: DataFrame,
    by: Sequence[str] = (),
    *,
    seed: int,
    confidence: float = 0.95,
    replicates: int = 200,
    truth: str = "y_true",
    prediction: str = "y_pred",
) -> DataFrame:
    """Compute ``accuracy`` and a bootstrap percentile interval (``lower_bound``, ``upper_bound``).

    The number of correct predictions in a resample of n rows is binomial. Sampling from that
    distribution is equivalent to resampling the rows, and needs only two counts per group.
    """
    require(
        0 < confidence < 1, f"the confidence lies between 0 and 1, got {confidence}"
    )
    require(replicates >= 1, f"at least one replicate is needed, got {replicates}")
    quantile_levels = [(1 - confidence) / 2, (1 + confidence) / 2]

    @arrow_udf("lower_bound DOUBLE, upper_bound DOUBLE")
    def compute_bounds(
        seeds: pa.Array, sizes: pa.Array, accuracies: pa.Array
    ) -> pa.Array:
        resampled = np.empty((len(seeds), replicates))
        groups = zip(
            seeds.to_numpy().view(np.uint64), sizes.to_numpy(), accuracies.to_numpy()
        )
        for i, (group_seed, n, p_correct) in enumerate(groups):
            resampled[i] = (
                np.random.default_rng(group_seed).binomial(n, p_correct, replicates) / n
            )
        quantiles = np.quantile(resampled, quantile_levels, axis=1)
        return pa.StructArray.from_arrays(
            list(quantiles), ["lower_bound", "upper_bound"]
        )

    groups = accuracy(rows, by, truth=truth, prediction=prediction).filter("n > 0")
    bounds = compute_bounds(
        expr(row_hash(seed, [*quote_all(by), "n"])), "n", "accuracy"
    )
    return groups.withColumn("_bounds", bounds).select(
        *quote_all(by), "n", "accuracy", "_bounds.*"
    )


def confusion_counts(
    rows: DataFrame,
    by: Sequence[str] = (),
    *,
    truth: str = "y_true",
    prediction: str = "y_pred",
) -> DataFrame:
    """Count rows as ``n`` per observed (``true_class``, ``predicted_class``), including NULLs."""
    labels = f"array({label_of(rows, truth)}, {label_of(rows, prediction)})"
    pairs = rows.selectExpr(
        *quote_all(by), f"{labels}[0] AS true_class", f"{labels}[1] AS predicted_class"
    )
    return aggregate(pairs, [*by, *_CLASS_PAIR_KEY], "count(1) AS n")


def _label_array(counts: DataFrame, labels: Sequence[Label]) -> str:
    require(
        0 < len(labels) == len(set(labels)), "labels must be given, and each only once"
    )
    label_type = counts.schema["true_class"].dataType.simpleString()
    return f"CAST(array({', '.join(map(literal, labels))}) AS ARRAY<{label_type}>)"


def confusion_matrix(
    counts: DataFrame, by: Sequence[str] = (), *, labels: Sequence[Label] | None = None
) -> DataFrame:
    """Build a dense matrix from ``confusion_counts``, with one row per cell, including zeros."""
    if labels is None:
        observed_labels = counts.selectExpr(
            *quote_all(by), "explode(array(true_class, predicted_class)) AS _class"
        )
        groups = aggregate(observed_labels, by, "collect_set(_class) AS _classes")
        valid_counts = counts.dropna(subset=_CLASS_PAIR_KEY)
    else:
        classes = _label_array(counts, labels)
        groups = aggregate(counts, by, "count(1) AS _cells", f"{classes} AS _classes")
        valid_counts = counts.filter(
            " AND ".join(f"array_contains({classes}, {c})" for c in _CLASS_PAIR_KEY)
        )
    zero_counts = with_expressions(groups, true_class="explode(_classes)").selectExpr(
        *quote_all(by), "true_class", "explode(_classes) AS predicted_class", "0L AS n"
    )
    return aggregate(
        zero_counts.unionByName(valid_counts), [*by, *_CLASS_PAIR_KEY], "sum(n) AS n"
    )


def _class_counts(
    counts: DataFrame, by: Sequence[str], labels: Sequence[Label] | None
) -> DataFrame:
    """Count TP, FP and FN per class. Missing or unlisted labels are grouped under a NULL class."""
    cells = with_expressions(counts, _right="if(true_class = predicted_class, n, 0L)")
    class_columns = "true_class, predicted_class"
    if labels is None:
        classes = f"array_distinct(array({class_columns}))"
    else:
        allowed = _label_array(counts, labels)
        masked = {
            name: f"if(array_contains({allowed}, {name}), {name}, NULL)"
            for name in _CLASS_PAIR_KEY
        }
        cells = with_expressions(cells, **masked)
        classes = f"array_union(array({class_columns}), {allowed})"
    return aggregate(
        with_expressions(cells, class_id=f"explode({classes})"),
        [*by, "class_id"],
        "sum(if(true_class = class_id AND predicted_class = class_id, n, 0L)) AS tp",
        "sum(if(true_class != class_id AND predicted_class = class_id, n, 0L)) AS fp",
        "sum(if(true_class = class_id AND predicted_class != class_id, n, 0L)) AS fn",
        "sum(if(true_class <=> class_id, n, 0L)) AS _rows",
        "sum(if(true_class <=> class_id, _right, 0L)) AS _right",
    )


def _scores(tp: str, fp: str, fn: str, zero_division: float) -> dict[str, str]:
    ratios = {
        "precision": f"try_divide({tp}, {tp} + {fp})",
        "recall": f"try_divide({tp}, {tp} + {fn})",
        "f1": f"try_divide(2 * {tp}, 2 * {tp} + {fp} + {fn})",
    }
    return {
        name: f"coalesce({r}, {literal(float(zero_division))})"
        for name, r in ratios.items()
    }


def class_report(
    counts: DataFrame,
    by: Sequence[str] = (),
    *,
    labels: Sequence[Label] | None = None,
    zero_division: float = 0.0,
) -> DataFrame:
    """Compute ``tp``, ``fp``, ``fn``, precision, recall and F1 for each ``class_id``.

    Score columns are named ``<score>_score`` and equal ``zero_division`` if the denominator is 0.
    """
    scores = (
        f"{v} AS {name}_score"
        for name, v in _scores("tp", "fp", "fn", zero_division).items()
    )
    class_counts = _class_counts(counts, by, labels).filter("class_id IS NOT NULL")
    return class_counts.selectExpr(
        *quote_all(by), "class_id", "tp", "fp", "fn", *scores
    )


def class_scores(
    counts: DataFrame,
    by: Sequence[str] = (),
    *,
    averages: Sequence[str] = AVERAGES,
    positive: Label = 1,
    labels: Sequence[Label] | None = None,
    zero_division: float = 0.0,
) -> DataFrame:
    """Compute ``n``, ``accuracy`` and ``<average>_<score>`` (such as ``macro_f1``) per group.

    ``binary`` scores the ``positive`` class one-vs-rest, ``macro`` is the unweighted mean of the
    per-class scores, and ``micro`` uses the counts summed over all classes.
    """
    for average in averages:
        require_choice("average", average, AVERAGES)
    per_class = _scores("tp", "fp", "fn", zero_division)
    micro_scores = _scores("sum(tp)", "sum(fp)", "sum(fn)", zero_division)
    columns = []
    for average in averages:
        for score in SCORES:
            score_expr = {
                "binary": f"max(if(class_id = {literal(positive)}, {per_class[score]}, NULL))",
                "macro": f"avg(if(class_id IS NULL, NULL, {per_class[score]}))",
                "micro": micro_scores[score],
            }[average]
            fallback = literal(float(zero_division))
            columns.append(f"coalesce({score_expr}, {fallback}) AS {average}_{score}")
    return aggregate(
        _class_counts(counts, by, labels),
        by,
        "coalesce(sum(_rows), 0) AS n",
        "coalesce(try_divide(sum(_right), sum(_rows)), 0D) AS accuracy",
        *columns,
    )
