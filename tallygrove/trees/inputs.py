"""Convert input columns to labels and feature vectors for tree models."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType

from tallygrove.features.encoders import ELEMENT_NAMES, slot_range
from tallygrove.functions.expressions import present, quote
from tallygrove.operators.classification import label_of
from tallygrove.operators.frames import aggregate
from tallygrove.validation import require, require_columns, require_numeric


def _is_array(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, ArrayType)


def _element_names(df: DataFrame, column: str) -> list[str]:
    if not _is_array(df, column):
        return [column]
    if ELEMENT_NAMES in df.schema[column].metadata:
        return df.schema[column].metadata[ELEMENT_NAMES]
    max_size = df.selectExpr(f"max(size({quote(column)}))").first()[0] or 0
    return [f"{column}[{index}]" for index in range(max_size)]


@dataclass(frozen=True)
class Features:
    """A tree's input ``columns`` and the ``names`` of its feature vector's elements.

    A numeric column contributes one value, and an array column one per element. A slot (category
    index) column also contributes one value; ``slot_columns`` maps it to its ``[start, stop)``
    slot range.
    """

    columns: list[str]
    names: list[str]
    slot_columns: dict[str, list[int]]

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> "Features":
        require_columns(df, columns)
        names = [name for column in columns for name in _element_names(df, column)]
        slots = {
            column: bounds for column in columns if (bounds := slot_range(df, column))
        }
        return cls(list(columns), names, slots)

    @property
    def slots(self) -> list[range | None]:
        """The slot range of each vector element, or None for a numeric feature."""
        slot_bounds = self.slot_columns
        return [
            range(*slot_bounds[name]) if name in slot_bounds else None
            for name in self.names
        ]

    @property
    def numbers(self) -> "Features":
        """The numeric features, excluding slot columns."""
        columns, names = (
            [name for name in name_list if name not in self.slot_columns]
            for name_list in (self.columns, self.names)
        )
        return Features(columns, names, {})

    @property
    def count(self) -> int:
        """The number of features, counting each slot separately."""
        return sum(1 if slots is None else len(slots) for slots in self.slots)

    def check(self, df: DataFrame) -> None:
        """Raise ``ValueError`` if a feature column is missing or has an incompatible encoding."""
        require_columns(df, self.columns)
        for column in self.columns:
            unknown_features = set(
                df.schema[column].metadata.get(ELEMENT_NAMES, ())
            ) - set(self.names)
            require(
                not unknown_features,
                f"the model was fitted without the features {sorted(unknown_features)}",
            )
            slots_match = slot_range(df, column) in (
                None,
                self.slot_columns.get(column),
            )
            require(
                slots_match,
                f"{column} comes from another vocabulary than the fitted one",
            )

    def vector(self, df: DataFrame) -> str:
        """Build SQL that assembles the features into an array of doubles, with NULL if missing."""
        scalar_cols = [column for column in self.columns if not _is_array(df, column)]
        require_numeric(df, scalar_cols)
        array_exprs = []
        for is_array, group in groupby(
            self.columns, lambda column: _is_array(df, column)
        ):
            if is_array:
                array_exprs += [
                    f"transform({quote(c)}, _x -> nanvl(DOUBLE(_x), NULL))"
                    for c in group
                ]
            else:
                array_exprs.append(f"array({', '.join(map(present, group))})")
        if len(scalar_cols) == len(self.columns):
            return array_exprs[0]
        size_expr = " + ".join(
            "1" if c in scalar_cols else f"size({quote(c)})" for c in self.columns
        )
        error_expr = f"raise_error('every row needs {len(self.names)} features')"
        return f"if({size_expr} = {len(self.names)}, concat({', '.join(array_exprs)}), {error_expr})"


def class_index(df: DataFrame, label_col: str) -> str:
    """Build SQL that casts the label to BIGINT, truncating any fractional part."""
    require_numeric(df, [label_col])
    return f"BIGINT({label_of(df, label_col)})"


@dataclass(frozen=True)
class Census:
    """The sorted class labels and total row count of a training set."""

    classes: list[int]
    rows: int

    @classmethod
    def take(cls, examples: DataFrame) -> "Census":
        """Count rows and collect the classes in ``label``, rejecting negative labels."""
        counts = dict(aggregate(examples, ["label"], "count(1) AS n").collect())
        classes = sorted(counts.keys() - {None})
        require(min(classes, default=0) >= 0, "labels must not be negative")
        return cls(classes, sum(counts.values()))
