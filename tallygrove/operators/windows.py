"""Rolling window statistics, evaluated at every row or step."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tallygrove.functions.expressions import (
    CUMULATIVE_FRAME,
    over,
    present,
    quote,
    quote_all,
)
from tallygrove.operators.classification import is_correct
from tallygrove.operators.frames import aggregate, with_expressions
from tallygrove.operators.histograms import validate_bins, histogram
from tallygrove.operators.ordering import get_last_n_rows, running_totals
from tallygrove.operators.quantiles import QUARTILES, array_quantiles
from tallygrove.settings import LARGE_GROUP_ROWS
from tallygrove.validation import require
from tallygrove.workspace import checkpoint


def rolling_accuracy(
    df: DataFrame,
    window_size: int,
    order_by: Sequence[str],
    by: Sequence[str] = (),
    *,
    truth: str = "y_true",
    prediction: str = "y_pred",
) -> DataFrame:
    """Compute a one-based ``row_no``, ``window_n`` and ``rolling_accuracy`` for every row.

    The window covers up to ``window_size`` rows ending at the current row. Correct predictions
    are counted by subtracting two running totals, so the cost is independent of window size.
    """
    require(window_size >= 1, f"the window size must be at least 1, got {window_size}")
    keys = quote_all([*by, *order_by])
    flagged_df = df.selectExpr(
        *keys, "1L AS _rows", f"BIGINT({is_correct(df, truth, prediction)}) AS _hits"
    )
    totals_df = running_totals(flagged_df, by, quote_all(order_by), ["_rows", "_hits"])
    # Partition rows into overlapping blocks, each including one window of preceding rows.
    block_size = max(window_size, LARGE_GROUP_ROWS.get(df.sparkSession) // 8)
    block_id = f"_rows_so_far DIV {block_size}"
    blocks_df = with_expressions(
        totals_df,
        _block=f"explode(sequence({block_id}, (_rows_so_far + {window_size}) DIV {block_size}))",
    )
    lagged_total = f"lag(_hits_so_far, {window_size}, 0L) {over([*by, '_block'], ['_rows_so_far'])}"
    return (
        with_expressions(blocks_df, _expired=lagged_total)
        .filter(f"_block = {block_id}")
        .selectExpr(
            *keys,
            "_rows_so_far AS row_no",
            f"INT(least(_rows_so_far, {window_size})) AS window_n",
            f"(_hits_so_far - _expired) / least(_rows_so_far, {window_size}) AS rolling_accuracy",
        )
    )


def _windows_by_step(
    df: DataFrame,
    column: str,
    window_size: int,
    step: str,
    order_by: Sequence[str],
    by: Sequence[str],
) -> DataFrame:
    """Collect the latest non-missing values as of each step into ``_window``, sorted by value."""
    keys = [*by, step]
    values_df = df.selectExpr(
        *quote_all(keys),
        f"struct({', '.join(quote_all(order_by))}) AS _order",
        f"{present(column)} AS _value",
    )
    # Only a step's last `window_size` values can appear in a window. NULLs rank lowest and are
    # retained only so that steps with no values stay in the result.
    latest_df = get_last_n_rows(
        values_df, window_size, ["_value IS NOT NULL", "_order"], keys
    )
    entry_expr = "if(_value IS NULL, NULL, struct(_order, _value))"
    tails_df = aggregate(
        latest_df, keys, f"sort_array(collect_list({entry_expr}))._value AS _tail"
    )
    # Each non-empty step adds at least one value, so a window spans at most `window_size` of them.
    over_clause = over(
        [*by, "_filled"], [quote(step)], f"ROWS {window_size - 1} PRECEDING"
    )
    recent_df = with_expressions(
        with_expressions(tails_df, _filled="size(_tail) > 0"),
        _recent=f"flatten(collect_list(_tail) {over_clause})",
    )
    step_window = f"if(_filled, slice(_recent, greatest(size(_recent) - {window_size - 1}, 1), {window_size}), NULL)"
    forward_filled = (
        f"last({step_window}, true) {over(by, [quote(step)], CUMULATIVE_FRAME)}"
    )
    return recent_df.selectExpr(
        *quote_all(keys), f"sort_array(coalesce({forward_filled}, _tail)) AS _window"
    )


def rolling_quantiles(
    df: DataFrame,
    column: str,
    window_size: int,
    step: str,
    order_by: Sequence[str],
    by: Sequence[str] = (),
    *,
    quantiles: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Compute ``n`` and exact quantiles of each group's last ``window_size`` values at each step.

    Values are ordered by ``step``, such as a daily chunk, and then by ``order_by``. Missing
    values do not count towards the window size.
    """
    quantile_exprs = array_quantiles("_window", quantiles)
    windows_df = _windows_by_step(df, column, window_size, step, order_by, by)
    return windows_df.selectExpr(
        *quote_all([*by, step]), "size(_window) AS n", *quantile_exprs
    )


def rolling_histogram(
    df: DataFrame,
    column: str,
    window_size: int,
    step: str,
    order_by: Sequence[str],
    by: Sequence[str] = (),
    *,
    bins: int | Sequence[float] = 10,
) -> DataFrame:
    """Compute a ``histogram`` for each ``rolling_quantiles`` window, with per-window bin edges."""
    validate_bins(bins)
    windows_df = checkpoint(
        _windows_by_step(df, column, window_size, step, order_by, by)
    )
    values_df = windows_df.selectExpr(
        *quote_all([*by, step]), "explode(_window) AS _cell"
    )
    return histogram(values_df, "_cell", bins, [*by, step])
