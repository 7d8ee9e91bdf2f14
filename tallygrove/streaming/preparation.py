"""Feature preparation on streams: applying fitted steps and fitting them incrementally."""

from collections.abc import Mapping, Sequence

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession

from tallygrove.features.chain import Chain, ChainModel
from tallygrove.features.persistence import from_json, to_json
from tallygrove.features.stages import IncrementalStep, NotFittedError
from tallygrove.functions.expressions import quote_all
from tallygrove.streaming.base import StreamJob
from tallygrove.streaming.chunks import Chunk, VersionedJob
from tallygrove.workspace import run_in_parallel


def append_stream(stream: DataFrame, folder: str) -> DataFrame:
    """Append all available rows to a Parquet table exactly once, and return that table.

    Fitted steps transform streaming and batch DataFrames alike, so this is enough to apply one.
    """
    writer = stream.writeStream.option("checkpointLocation", f"{folder}/_offsets")
    writer.trigger(availableNow=True).start(
        f"{folder}/rows", "parquet"
    ).awaitTermination()
    return stream.sparkSession.read.schema(stream.schema).parquet(f"{folder}/rows")


class StreamTransformer(StreamJob):
    """Apply a fitted model to each micro-batch and append its output exactly once.

    Unlike ``append_stream``, this supports models of any size, such as trees that are too large to
    broadcast, and lets joins with a large vocabulary handle skew from frequent categories. If
    ``keep`` is set, only those columns are stored.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: Transformer,
        required_columns: Sequence[str] = (),
        keep: Sequence[str] = (),
    ):
        super().__init__(spark, folder, required_columns)
        self.model, self.keep = model, keep

    def output(self) -> DataFrame:
        """Return all rows transformed so far."""
        return self.store.read("output")

    def _apply(self, df: DataFrame) -> None:
        self.store.append(
            "output", self.model.transform(df).select(quote_all(self.keep) or "*")
        )


class StreamFitter(StreamJob):
    """Incrementally fit independent steps, each equivalent to a batch fit on all rows so far."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        steps: Mapping[str, IncrementalStep],
        required_columns: Sequence[str] = (),
    ):
        for name, step in steps.items():
            if not isinstance(step, IncrementalStep):
                raise TypeError(f"the step {name!r} cannot learn incrementally")
        super().__init__(spark, folder, required_columns)
        self.steps = steps

    def models(self) -> dict[str, Transformer]:
        """Return the fitted steps by name, as of the last commit."""
        if "models" not in self.store.values:
            raise NotFittedError("no rows have been learned yet")
        serialized_models = self.store.values["models"]
        return {
            name: from_json(model, self.store)
            for name, model in serialized_models.items()
        }

    def _apply(self, df: DataFrame) -> None:
        previous_models = self.models() if "models" in self.store.values else {}

        def fit_step(name: str) -> object:
            return to_json(
                self.steps[name].partial_fit(df, previous_models.get(name)), self.store
            )

        self.store.values["models"] = dict(
            zip(self.steps, run_in_parallel(self.spark, fit_step, self.steps))
        )


class StreamPreparer(VersionedJob):
    """Incrementally fit a chain on each chunk, then transform that chunk.

    Earlier output is never rewritten. Additional arguments are passed to ``ChunkedJob``.
    """

    def __init__(self, spark: SparkSession, folder: str, chain: Chain, **options):
        super().__init__(spark, folder, **options)
        self.chain = chain

    def history(self) -> DataFrame:
        """Return all rows so far, each as it was transformed on arrival."""
        return self.store.read("history")

    def model(self, version: int | None = None) -> ChainModel:
        """Return the fitted chain at a given version (one per chunk), defaulting to the latest."""
        return self._version(version)

    def _process(self, chunk: Chunk) -> None:
        model = self.chain.partial_fit(
            chunk.rows, self.model() if self.n_versions else None
        )
        self.store.append("history", model.transform(chunk.rows))
        self._publish(model)
