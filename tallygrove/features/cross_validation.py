"""K-fold cross-validation for any estimator, including a whole chain."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Transformer
from pyspark.sql import DataFrame

from tallygrove.functions.expressions import quote_all
from tallygrove.operators.frames import union_all, with_expressions
from tallygrove.operators.ordering import with_row_number
from tallygrove.sources.snapshots import StoredTable
from tallygrove.validation import require
from tallygrove.workspace import run_in_parallel


def cross_validate(
    estimator: Estimator, df: DataFrame, order_by: Sequence[str], folds: int = 5
) -> tuple[list[Transformer], DataFrame]:
    """Split the ordered rows into equal-sized folds and fit one model per held-out fold.

    Returns the models and the out-of-fold output for every row, with a zero-based ``fold`` column.
    """
    n_rows = df.count()
    require(2 <= folds <= n_rows, f"{n_rows} rows cannot be cut into {folds} folds")
    numbered_df = with_row_number(df, quote_all(order_by), name="fold")
    folds_df = StoredTable.write(
        with_expressions(numbered_df, fold=f"INT({folds} * fold DIV {n_rows})")
    ).rows

    def run_fold(fold: int) -> tuple[Transformer, DataFrame]:
        model = estimator.fit(folds_df.filter(f"fold != {fold}"))
        return model, model.transform(folds_df.filter(f"fold = {fold}"))

    models, held_out_dfs = zip(
        *run_in_parallel(df.sparkSession, run_fold, range(folds))
    )
    return list(models), union_all(held_out_dfs)
