"""Regression error metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallygrove.functions.expressions import present, quote_all
from tallygrove.operators.frames import aggregate
from tallygrove.operators.quantiles import exact_quantiles, percentiles_to_quantiles


def regression_scores(
    df: DataFrame,
    by: Sequence[str] = (),
    *,
    truth: str = "y_true",
    prediction: str = "y_pred",
    skip_missing: bool = True,
) -> DataFrame:
    """Compute ``mse``, ``rmse``, ``mae`` and ``r2`` over each group's ``n`` complete rows.

    ``r2`` is 0 when the ground truth is constant. ``n_missing`` counts rows with a missing value.
    If ``skip_missing`` is false, any such row makes all scores for its group NULL.
    """
    error = f"{present(prediction)} - {present(truth)}"
    errors_df = df.selectExpr(
        *quote_all(by),
        f"{error} AS _error",
        f"if({error} IS NULL, NULL, {present(truth)}) AS _truth",
    )
    mse = "avg(_error * _error)"
    score_exprs = {
        "mse": mse,
        "rmse": f"sqrt({mse})",
        "mae": "avg(abs(_error))",
        "r2": f"if(min(_truth) = max(_truth), 0D, 1 - try_divide({mse}, var_pop(_truth)))",
    }
    is_defined = "true" if skip_missing else "count(_error) = count(1)"
    return aggregate(
        errors_df,
        by,
        "count(_error) AS n",
        "count(1) - count(_error) AS n_missing",
        *(
            f"if({is_defined}, {expr}, NULL) AS {name}"
            for name, expr in score_exprs.items()
        ),
    )


def error_percentiles(
    df: DataFrame,
    percentiles: Sequence[float],
    by: Sequence[str] = (),
    *,
    truth: str = "y_true",
    prediction: str = "y_pred",
) -> DataFrame:
    """Compute ``n`` and exact percentiles of the absolute error, in columns such as ``p95``."""
    quantiles = percentiles_to_quantiles(percentiles)
    errors_df = df.selectExpr(
        *quote_all(by), f"abs({present(prediction)} - {present(truth)}) AS _error"
    )
    return exact_quantiles(errors_df, "_error", quantiles, by).drop("n_missing")
