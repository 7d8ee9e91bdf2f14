"""Scoring a stream with saved models, without training."""

import time

from pyspark.sql import DataFrame, SparkSession

from tallygrove.functions.expressions import literal
from tallygrove.operators.classification import accuracy
from tallygrove.operators.frames import aggregate, create_local_frame, with_expressions
from tallygrove.streaming.chunks import Chunk, ChunkedJob
from tallygrove.trees.saved import SavedModels

_MODEL_KEY = ["saved_model_id"]
_SUM_COLUMNS = ("chunk_size", "n_correct", "rows_seen", "correct_so_far")

_LOG_SCHEMA = (
    "saved_model_id BIGINT, chunk INT, chunk_size BIGINT, n_correct BIGINT, "
    "chunk_accuracy DOUBLE, cumulative_accuracy DOUBLE, score_time_sec DOUBLE"
)


class StreamScorer(ChunkedJob):
    """Score every row with every saved model, and log one row per model and chunk.

    The log contains ``chunk_size``, ``n_correct``, ``chunk_accuracy``, ``cumulative_accuracy`` and
    ``score_time_sec``, the elapsed time of the single pass in which all models scored the chunk.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        models: SavedModels,
        chunk_column: str = "chunk",
    ):
        columns = [*models.features, *models.label_columns, chunk_column]
        super().__init__(spark, folder, columns, chunk_column)
        self.models = models

    def log(self) -> DataFrame:
        """Return all log entries written so far."""
        log_exists = "log" in self.store.tables
        return (
            self.store.read("log")
            if log_exists
            else create_local_frame(self.spark, [], _LOG_SCHEMA)
        )

    def _process(self, chunk: Chunk) -> None:
        start_time = time.perf_counter()
        predictions = self.models.predict(chunk.rows)
        counts = accuracy(
            predictions, _MODEL_KEY, truth="label", prediction="prediction"
        ).selectExpr(
            *_MODEL_KEY,
            "n AS chunk_size",
            "n_correct",
            "n AS rows_seen",
            "n_correct AS correct_so_far",
        )
        if "totals" in self.store.tables:
            previous_totals = with_expressions(
                self.store.read("totals"), chunk_size="0L", n_correct="0L"
            )
            sum_exprs = (f"sum({name}) AS {name}" for name in _SUM_COLUMNS)
            counts = aggregate(
                counts.unionByName(previous_totals), _MODEL_KEY, *sum_exprs
            )
        totals = self.store.put("totals", counts).rows
        log = totals.filter("chunk_size > 0").selectExpr(
            *_MODEL_KEY,
            f"INT({literal(chunk.number)}) AS chunk",
            "chunk_size",
            "n_correct",
            "n_correct / chunk_size AS chunk_accuracy",
            "correct_so_far / rows_seen AS cumulative_accuracy",
            f"{literal(time.perf_counter() - start_time)} AS score_time_sec",
        )
        self.store.append("log", log)
