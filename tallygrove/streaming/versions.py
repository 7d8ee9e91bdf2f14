"""Versioned snapshots of a stream trainer's models."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, map_from_arrays, transform
from pyspark.sql.types import MapType

from tallygrove.features.chain import ChainModel
from tallygrove.functions.expressions import literal, quote_all
from tallygrove.operators.frames import with_expressions
from tallygrove.trees.model import TreeModel


def _probability_map(predictions_df: DataFrame) -> Column:
    """Return a class-to-probability map from a tree's map or a Spark ML vector; NULL if absent."""
    if "probability" not in predictions_df.columns:
        return lit(None).cast("MAP<BIGINT, DOUBLE>")
    if isinstance(predictions_df.schema["probability"].dataType, MapType):
        return col("probability")
    probs = vector_to_array(col("probability"))
    return map_from_arrays(transform(probs, lambda _, index: index.cast("long")), probs)


@dataclass(frozen=True)
class ModelVersion:
    """A snapshot of the preprocessing model and the classifiers after one chunk.

    Among versions with the same ``number``, the highest ``revision`` supersedes the others.
    """

    number: int
    chunk: int
    preparation: ChainModel
    classifiers: Mapping[str, Transformer]
    revision: int = 0

    def feature_count(self, name: str) -> int | None:
        """Return a classifier's feature count, or None if it does not expose one."""
        model = self.classifiers[name]
        if isinstance(model, TreeModel):
            return model.features.count
        return getattr(model, "numFeatures", None)

    def predict(
        self, name: str, prepared_df: DataFrame, output_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Add ``model`` (the classifier's name), ``prediction``, ``probability`` and ``score``.

        ``probability`` is a map keyed by class, and ``score`` is the probability of class 1. Other
        columns added by the classifier are dropped unless listed in ``output_columns``.
        """
        predictions_df = self.classifiers[name].transform(prepared_df)
        if "prediction" not in predictions_df.columns:
            raise TypeError(
                f"the classifier {name!r} cannot predict: it adds no prediction"
            )
        columns = dict.fromkeys(
            [*prepared_df.columns, "prediction", "probability", *output_columns]
        )
        return with_expressions(
            predictions_df.withColumn(
                "probability", _probability_map(predictions_df)
            ).select(quote_all(columns)),
            score="if(probability IS NULL, NULL, coalesce(try_element_at(probability, 1L), 0D))",
            model=literal(name),
        )
