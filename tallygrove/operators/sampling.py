"""Batching, holdout splits and bootstrap resampling, independent of physical data layout."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallygrove.functions.draws import poisson_weight, row_hash
from tallygrove.functions.expressions import quote_all
from tallygrove.operators.frames import with_expressions
from tallygrove.operators.ordering import with_row_number
from tallygrove.validation import require
from tallygrove.workspace import checkpoint


def assign_batches(
    df: DataFrame,
    batch_size: int,
    order_by: Sequence[str],
    *,
    shuffle_seed: int | None = None,
) -> DataFrame:
    """Add zero-based ``row_no`` and ``batch_no`` columns. Only the last batch may be partial.

    Rows are ordered by the ``order_by`` columns, or by their seeded hash if a seed is given.
    """
    require(batch_size >= 1, f"the batch size must be at least 1, got {batch_size}")
    sort_exprs = quote_all(order_by)
    if shuffle_seed is not None:
        sort_exprs = [row_hash(shuffle_seed, sort_exprs), *sort_exprs]
    return with_expressions(
        with_row_number(df, sort_exprs), batch_no=f"row_no DIV {batch_size}"
    )


def split_chunks_and_holdout(
    df: DataFrame, order_by: Sequence[str], *, training_rows: int, chunk_size: float
) -> tuple[DataFrame, DataFrame]:
    """Split the first ``training_rows`` rows in sort order into chunks and hold out the rest.

    Both DataFrames get ``row_no``, and the training set also gets a one-based ``chunk``.
    A fractional chunk size is rounded up.
    """
    batched_df = checkpoint(assign_batches(df, max(1, math.ceil(chunk_size)), order_by))
    training_df = with_expressions(
        batched_df.filter(f"row_no < {training_rows}"), chunk="INT(batch_no + 1)"
    )
    return training_df.drop("batch_no"), batched_df.filter(
        f"row_no >= {training_rows}"
    ).drop("batch_no")


def bootstrap(
    df: DataFrame, replicates: int, id_columns: Sequence[str], seed: int
) -> DataFrame:
    """Run a Poisson bootstrap, returning each sampled row with its ``replicate`` and ``weight``.

    The expected size of a resample equals the input row count. ``id_columns`` must uniquely
    identify rows, because rows with the same key are sampled together.
    """
    require(replicates >= 1, f"at least one replicate is needed, got {replicates}")
    require(bool(id_columns), "resampling needs id columns that tell the rows apart")
    replicated_df = with_expressions(
        df, replicate=f"explode(sequence(0, {replicates - 1}))"
    )
    hashed_df = with_expressions(
        replicated_df, _draw=row_hash(seed, ["replicate", *quote_all(id_columns)])
    )
    weighted_df = with_expressions(hashed_df, weight=poisson_weight("_draw"))
    return weighted_df.filter("weight > 0").drop("_draw")
