"""Exact decision trees and random forests."""

from tallygrove.trees.classifiers import DecisionTreeClassifier, RandomForestClassifier
from tallygrove.trees.model import TreeModel
from tallygrove.trees.saved import SavedForest, SavedModels

__all__ = [
    "DecisionTreeClassifier",
    "RandomForestClassifier",
    "SavedForest",
    "SavedModels",
    "TreeModel",
]
