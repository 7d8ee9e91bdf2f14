"""Streaming classifier training that refits on the full history after each chunk."""

import time
from collections.abc import Mapping, Sequence
from typing import Self

from pyspark.ml import Estimator, Transformer
from pyspark.sql import DataFrame, SparkSession

from tallygrove.features.chain import Chain, ChainModel
from tallygrove.features.stages import IncrementalStep
from tallygrove.functions.expressions import literal, quote, quote_all
from tallygrove.operators.classification import accuracy
from tallygrove.operators.frames import union_all
from tallygrove.streaming.accumulators import Accumulator
from tallygrove.streaming.chunks import Chunk, VersionedJob
from tallygrove.streaming.training_log import LogEntry, TrainingLog
from tallygrove.streaming.versions import ModelVersion
from tallygrove.trees.classifiers import DecisionTreeClassifier
from tallygrove.trees.model import TreeModel
from tallygrove.validation import require, require_choice
from tallygrove.workspace import run_in_parallel


class StreamTrainer(VersionedJob):
    """Refit the named ``classifiers`` on the full history after each chunk and log their metrics.

    Every model predicts a chunk after training on it, so the ``fit`` phase logs training accuracy;
    ``keep`` lists columns to store with those ``fitted`` predictions. With ``test_then_train`` it
    also predicts the chunk before training, in the ``score`` phase, and ``serve`` lists columns to
    store with those ``predictions``. If ``holdout`` is given, every version is also evaluated on
    those rows, which are never used for training. With ``labelled_only``, unlabelled rows are
    served but excluded from training and evaluation.

    Late rows reopen the last chunk. They are served by the version preceding that chunk, and served
    predictions are never revised. The chunk is then reprocessed from that version, so models,
    history and metrics match those of a single delivery. ``score_chunk``, ``reset`` and
    ``start_from`` finalize the last chunk; late rows after that are trained on in a separate step.

    ``preparation`` is a preprocessing chain applied before the classifiers. With
    ``history="as_seen"`` it is fitted incrementally, and rows stay as preprocessed on arrival. With
    ``"raw"`` it is refitted on all rows so far, making every version equivalent to a batch fit.

    A classifier is any Spark ML estimator that adds ``prediction``. An ``IncrementalStep`` receives
    only the new chunk, as long as the preprocessing of earlier rows is unchanged.
    ``classes_column`` names an array column in which a chunk declares classes; tree models retain
    them even if they have not been observed.
    ``metrics`` receive the rows with ``prediction``, ``entry_no`` and ``score``, the probability of
    class 1. Additional arguments are passed to ``ChunkedJob``.
    """

    _lasting = (*VersionedJob._lasting, "log", "predictions")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        classifiers: Mapping[str, Estimator],
        label: str,
        *,
        preparation: Chain | None = None,
        history: str = "as_seen",
        metrics: Mapping[str, Accumulator] | None = None,
        test_then_train: bool = False,
        serve: Sequence[str] = (),
        keep: Sequence[str] = (),
        holdout: DataFrame | None = None,
        labelled_only: bool = False,
        classes_column: str | None = None,
        track_memory: bool = True,
        **options,
    ):
        require(bool(classifiers), "a trainer needs at least one classifier")
        require_choice("history", history, ("as_seen", "raw"))
        for name, classifier in classifiers.items():
            if not isinstance(classifier, Estimator):
                raise TypeError(f"the classifier {name!r} cannot be fitted")
        super().__init__(spark, folder, **options)
        self.classifiers = classifiers
        self.label = label
        self.preparation = preparation
        self.keeps_raw_rows = history == "raw"
        self.classes_column = classes_column
        self.test_then_train = test_then_train
        self.holdout = holdout
        self.serve, self.keep = serve, keep
        self._is_learned = f"{quote(label)} IS NOT NULL" if labelled_only else None
        self._log = TrainingLog(self.store, label, metrics or {}, track_memory)

    def log(self, *, superseded: bool = False) -> DataFrame:
        """Return the log entries since the last reset. See ``TrainingLog`` for details."""
        return self._log.rows(superseded)

    def fitted(self) -> DataFrame:
        """Return each row's ``keep`` columns, ``model`` and ``prediction`` right after training."""
        return self.store.read("fitted")

    def predictions(self) -> DataFrame:
        """Return served columns, ``model``, ``model_chunk``, ``prediction`` and ``probability``."""
        return self.store.read("predictions")

    def model(self, name: str, version: int | None = None) -> ChainModel:
        """Return the preprocessing steps and a classifier as one model, by default the latest."""
        model_version = self._version(version)
        return ChainModel(
            [*model_version.preparation.steps, (name, model_version.classifiers[name])]
        )

    def versions(self, *, superseded: bool = False) -> list[ModelVersion]:
        """Return the published versions, oldest first."""
        return self._versions(superseded)

    def nodes(self, name: str, *, superseded: bool = False) -> DataFrame:
        """Return a tree or forest's nodes for all versions, with ``version`` and ``revision``."""
        return union_all(
            version.classifiers[name].nodes.selectExpr(
                "*", f"{version.number} AS version", f"{version.revision} AS revision"
            )
            for version in self.versions(superseded=superseded)
        )

    def start_from(self, model: ChainModel, chunk: int) -> Self:
        """Use a fitted chain as the first version, treating it as trained through ``chunk``.

        The chain must consist of the preprocessing steps followed by the trainer's only classifier,
        a tree or forest that still has its training history.
        """
        *steps, (name, classifier) = model.steps
        require(self.last_chunk is None, "only a new trainer can start from a model")
        require(
            list(self.classifiers) == [name],
            f"the trainer's only classifier must be {name!r}",
        )
        preparation = ChainModel(steps)
        as_seen = self._keeps_rows_as_seen(preparation)
        require(
            as_seen, "the history of a model holds its rows only as they were prepared"
        )
        with self.store.transaction():
            self.store.append("history", classifier.history.table().rows)
            self._publish(
                ModelVersion(
                    1, chunk, preparation, {name: classifier.without_history()}
                )
            )
            self.store.values["last_chunk"] = chunk
        return self

    def score_chunk(
        self, df: DataFrame, chunk: int | None = None, only: Sequence[str] | None = None
    ) -> None:
        """Log metrics on ``df`` for the current models, or those in ``only``, without training."""
        latest_version = self._version()
        eval_chunk = Chunk(chunk, df, df, chunk)
        if self._accepts(df):
            with self.store.transaction():
                self._settle()
                self._score(
                    latest_version, only or list(latest_version.classifiers), eval_chunk
                )

    def reset(self) -> None:
        """Clear the log and the metrics, keeping the models and their history."""
        with self.store.transaction():
            self._settle()
            self._log.clear()

    def _process(self, chunk: Chunk) -> None:
        prev_version = self._version() if self.n_versions else None
        if prev_version and (self.test_then_train or self.serve):
            self._score(prev_version, list(self.classifiers), chunk, self.serve)
        if self._is_learned is None or not self._learned(chunk.rows).isEmpty():
            self._learn(chunk, prev_version)

    def _learned(self, df: DataFrame) -> DataFrame:
        return df.filter(self._is_learned) if self._is_learned else df

    def _score(
        self,
        version: ModelVersion,
        names: Sequence[str],
        chunk: Chunk,
        serve_columns: Sequence[str] = (),
    ) -> None:
        def predict(name: str) -> DataFrame:
            if serve_columns:
                predictions_df = version.predict(
                    name, version.preparation.transform(chunk.added), serve_columns
                )
                output_exprs = (
                    "model",
                    f"INT({literal(version.chunk)}) AS model_chunk",
                    "prediction",
                )
                served_df = predictions_df.selectExpr(
                    *quote_all(serve_columns), *output_exprs, "probability"
                )
                self.store.append("predictions", served_df)
            return self._learned(
                version.predict(name, version.preparation.transform(chunk.rows))
            )

        chunk_ids = chunk.number, chunk.delivery, self.revision
        self._log.record(
            LogEntry(*chunk_ids, "score", version, dict.fromkeys(names, 0.0)), predict
        )

    def _learn(self, chunk: Chunk, prev_version: ModelVersion | None) -> None:
        start_time = time.perf_counter()
        declared_classes = self._declared_classes(chunk.rows)
        preparation, training_df, chunk_df = self._extend_history(
            self._learned(chunk.rows), prev_version
        )
        incremental_df = chunk_df if self._keeps_rows_as_seen(preparation) else None
        prep_seconds = time.perf_counter() - start_time
        models = {}
        train_seconds = {}
        for name in self.classifiers:
            start_time = time.perf_counter()
            prev_model = prev_version and prev_version.classifiers.get(name)
            models[name] = self._fit(
                name, training_df, incremental_df, declared_classes, prev_model
            )
            train_seconds[name] = prep_seconds + time.perf_counter() - start_time
        version_number = self.n_versions + 1
        chunk_ids = (chunk.number, chunk.delivery, self.revision)
        version = ModelVersion(
            version_number, chunk.number, preparation, models, self.revision
        )

        def predict(name: str) -> DataFrame:
            predictions_df = version.predict(name, chunk_df, self.keep)
            if self.keep:
                fitted_df = predictions_df.select(
                    *quote_all(self.keep), "model", "prediction"
                )
                self.store.append("fitted", fitted_df)
            return predictions_df

        entry = LogEntry(
            *chunk_ids, "fit", version, train_seconds, self._rate_holdout(version)
        )
        self._log.record(entry, predict)
        self._publish(version)

    def _keeps_rows_as_seen(self, preparation: ChainModel) -> bool:
        return not (preparation.widens or (preparation.steps and self.keeps_raw_rows))

    def _declared_classes(self, df: DataFrame) -> list[int]:
        if self.classes_column is None:
            return []
        classes_df = (
            df.selectExpr(f"explode({quote(self.classes_column)})").distinct().dropna()
        )
        return [label for (label,) in classes_df.collect()]

    def _extend_history(
        self, df: DataFrame, prev_version: ModelVersion | None
    ) -> tuple[ChainModel, DataFrame, DataFrame]:
        """Store a chunk. Return the new preprocessing model and the prepared history and chunk."""
        preparation = ChainModel()
        if self.preparation is not None and not self.keeps_raw_rows:
            preparation = self.preparation.partial_fit(
                df, prev_version and prev_version.preparation
            )
        write_steps, read_steps = preparation.split_at_widening()
        chunk_df = self.store.append("history", write_steps.transform(df)).rows
        history_df = self.store.read("history")
        if self.preparation is not None and self.keeps_raw_rows:
            preparation = read_steps = self.preparation.fit(history_df)
        return (
            preparation,
            read_steps.transform(history_df),
            read_steps.transform(chunk_df),
        )

    def _fit(
        self,
        name: str,
        training_df: DataFrame,
        incremental_df: DataFrame | None,
        declared_classes: Sequence[int],
        prev_model: Transformer | None,
    ) -> Transformer:
        """Fit a classifier. ``incremental_df`` is the new rows, or None if earlier rows changed."""
        classifier = self.classifiers[name]
        if isinstance(classifier, DecisionTreeClassifier):
            known_classes = (
                prev_model.classes if isinstance(prev_model, TreeModel) else ()
            )
            tree_model = classifier.grow(
                training_df, self.store.new_path(f"nodes_{name}")
            )
            return tree_model.with_classes([*known_classes, *declared_classes])
        if (
            isinstance(classifier, IncrementalStep)
            and prev_model
            and incremental_df is not None
        ):
            model = classifier.partial_fit(incremental_df, prev_model)
        else:
            model = classifier.fit(training_df)
        if not isinstance(model, Transformer):
            raise TypeError(
                f"the classifier {name!r} cannot predict: fitting it gave {model!r}"
            )
        return model

    def _rate_holdout(self, version: ModelVersion) -> dict[str, float]:
        """Return the accuracy of each classifier on the holdout set."""
        if self.holdout is None:
            return {}
        prepared_df = version.preparation.transform(self.holdout)

        def evaluate(name: str) -> float | None:
            predictions_df = version.predict(name, prepared_df)
            return (
                accuracy(predictions_df, truth=self.label, prediction="prediction")
                .first()
                .accuracy
            )

        return dict(
            zip(
                self.classifiers,
                run_in_parallel(self.spark, evaluate, self.classifiers),
            )
        )
