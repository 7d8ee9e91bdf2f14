"""Persistence for fitted models.

A model's class name and fields are serialised as JSON, and its tables are stored alongside as
Parquet. Loading imports the classes named in the JSON, so only load from trusted directories.
"""

import dataclasses
import pkgutil
from collections.abc import Mapping

from pyspark.ml import Transformer
from pyspark.ml.util import (
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import SparkSession

from tallygrove.features.history import FitHistory
from tallygrove.sources.snapshots import SnapshotFolder, StoredTable


def to_json(value: object, store: SnapshotFolder, with_history: bool = False) -> object:
    """Serialise a model or component to JSON-compatible values, writing large data to ``store``."""
    class_name = f"{type(value).__module__}:{type(value).__qualname__}"
    match value:
        case None | bool() | int() | float() | str():
            return value
        case list() | tuple():
            return [to_json(item, store, with_history) for item in value]
        case Mapping():
            return {"items": to_json(list(value.items()), store, with_history)}
        case StoredTable():
            return {"table": store.table_to_json(value)}
        case FitHistory(summarise=summarise) if with_history and summarise is not None:
            value = FitHistory(summarise())
        case MLWritable() if not isinstance(value, Saveable):
            path = store.new_path("stage")
            value.save(path)
            return {
                "class": class_name,
                "saved_at": path.removeprefix(f"{store.root}/"),
            }
    if not dataclasses.is_dataclass(value):
        raise TypeError(f"cannot save {class_name}: make it a dataclass or MLWritable")
    field_names = (
        f.name for f in dataclasses.fields(value) if f.metadata.get("saved", True)
    )
    fields = {
        name: to_json(getattr(value, name), store, with_history) for name in field_names
    }
    return {"class": class_name, "fields": fields}


def from_json(payload: object, store: SnapshotFolder) -> object:
    """Deserialise the output of ``to_json``."""
    match payload:
        case list():
            return [from_json(item, store) for item in payload]
        case {"items": items}:
            return dict(from_json(items, store))
        case {"table": table}:
            return store.table_from_json(table)
        case {"class": class_name, **content}:
            model_class = pkgutil.resolve_name(class_name)
            if "fields" in content and dataclasses.is_dataclass(model_class):
                fields = {
                    name: from_json(value, store)
                    for name, value in content["fields"].items()
                }
                return model_class(**fields)
            if isinstance(model_class, type) and issubclass(model_class, MLReadable):
                return model_class.load(f"{store.root}/{content['saved_at']}")
            raise TypeError(f"{class_name} is not a class that can be loaded")
    return payload


def save_model(
    spark: SparkSession, model: Transformer, path: str, *, with_history: bool = False
) -> None:
    """Save a fitted step or chain to a self-contained directory, replacing any existing model.

    ``with_history`` also saves the training history of batch-fitted trees and medians, so that
    the loaded model can be updated with ``partial_fit``.
    """
    store = SnapshotFolder(spark, path)
    with store.transaction():
        store.values["model"] = to_json(model, store, with_history)


def load_model(spark: SparkSession, path: str) -> Transformer:
    """Load the model most recently saved to ``path``."""
    store = SnapshotFolder(spark, path)
    if "model" not in store.values:
        raise FileNotFoundError(f"no model has been saved to {path}")
    return from_json(store.values["model"], store)


class _ModelWriter(MLWriter):
    def __init__(self, step: "Saveable"):
        super().__init__()
        self._step = step

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self._step, path, self.sparkSession)
        save_model(self.sparkSession, self._step, path)


class _ModelReader(MLReader):
    def load(self, path: str) -> Transformer:
        return load_model(self.sparkSession, path)


class Saveable(MLReadable, MLWritable):
    """Mixin that lets Spark ML save and load a step, standalone or as a pipeline stage."""

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader()
