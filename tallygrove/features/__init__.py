"""Spark ML feature preprocessing stages with support for incremental fitting."""

from tallygrove.features.chain import Chain, ChainModel
from tallygrove.features.encoders import (
    OneHotEncoder,
    SparseOneHotEncoder,
    one_hot_labels,
)
from tallygrove.features.imputer import Imputer
from tallygrove.features.persistence import load_model, save_model
from tallygrove.features.scalers import MinMaxScaler, StandardScaler
from tallygrove.features.stages import FittedStep, IncrementalStep, NotFittedError, Step

__all__ = [
    "Chain",
    "ChainModel",
    "FittedStep",
    "Imputer",
    "IncrementalStep",
    "MinMaxScaler",
    "NotFittedError",
    "OneHotEncoder",
    "SparseOneHotEncoder",
    "StandardScaler",
    "Step",
    "load_model",
    "one_hot_labels",
    "save_model",
]
