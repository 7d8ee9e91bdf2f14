"""One-hot encoding of categorical columns and class labels.

Categories are sorted within each column (strings by code point, numbers by value), and the
per-column blocks are concatenated. No category is dropped. Missing values are treated as unknown
categories: they fail the job, or are encoded as all zeros with ``handle_unknown="ignore"``.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import NumericType

from tallygrove.features.stages import FittedStep, IncrementalStep
from tallygrove.functions.expressions import constant, one_hot_array, literal, quote
from tallygrove.operators.classification import label_of
from tallygrove.operators.frames import aggregate, with_expressions
from tallygrove.operators.joins import (
    MeasuredTable,
    join_lookup,
    checkpoint_and_measure,
)
from tallygrove.operators.ordering import with_row_number
from tallygrove.settings import LARGE_GROUP_ROWS
from tallygrove.sources.snapshots import StoredTable
from tallygrove.validation import require, require_choice

# Column metadata key for the element names of an array column.
ELEMENT_NAMES = "element_names"

# Column metadata key that describes a slot (feature index) column's range of the vocabulary.
_SLOTS = "slots"

_UNKNOWN_POLICIES = ("error", "ignore")

# The third sort key breaks ties between integers too large to distinguish as doubles.
_CATEGORY_ORDER = (
    "column_no",
    "magnitude",
    "if(magnitude = 0, 0, coalesce(try_cast(category AS BIGINT), 0))",
    "category",
)


def _category_expr(df: DataFrame, column: str) -> str:
    return f"CAST({label_of(df, column)} AS STRING)"


def _extract_categories(
    df: DataFrame, columns: Sequence[str], *extra_exprs: str
) -> DataFrame:
    """Unpivot to ``column_no``, ``category`` and ``magnitude`` (the value if numeric, else 0)."""
    stack_args = []
    for index, name in enumerate(columns):
        category_expr = _category_expr(df, name)
        is_numeric = isinstance(df.schema[name].dataType, NumericType)
        stack_args.append(
            f"{index}, {category_expr}, DOUBLE({quote(name) if is_numeric else 0})"
        )
    stack_expr = f"stack({len(columns)}, {', '.join(stack_args)}) AS (column_no, category, magnitude)"
    return df.selectExpr(stack_expr, *extra_exprs).filter("category IS NOT NULL")


def _handle_unknown_expr(position_expr: str, column: str, handle_unknown: str) -> str:
    if handle_unknown == "ignore":
        return position_expr
    value_expr = f"coalesce(CAST({quote(column)} AS STRING), 'NULL')"
    return f"coalesce({position_expr}, raise_error(concat({literal(f'unknown {column}: ')}, {value_expr})))"


@dataclass(eq=False)
class OneHotEncoder(IncrementalStep):
    """Add ``output``, an array of 0/1 indicators named ``<column>=<category>``.

    The output is dense, so fitting more than ``max_width`` categories raises an error.
    ``SparseOneHotEncoder`` has no cardinality limit and produces the same trees.
    """

    columns: Sequence[str]
    output: str = "indicators"
    handle_unknown: str = "error"
    max_width: int = 4096

    def __post_init__(self):
        super().__post_init__()
        require_choice("handle_unknown", self.handle_unknown, _UNKNOWN_POLICIES)

    def summarise(self, df: DataFrame) -> list[tuple]:
        keys_df = (
            _extract_categories(df, self.columns)
            .distinct()
            .selectExpr(*_CATEGORY_ORDER)
        )
        return [tuple(key) for key in keys_df.limit(self.max_width + 1).collect()]

    def absorb(
        self, summary: list[tuple], model: "OneHotModel | None"
    ) -> "OneHotModel":
        keys = sorted({*summary, *map(tuple, model.sort_keys if model else ())})
        error_message = (
            f"more than {self.max_width} categories need a SparseOneHotEncoder"
        )
        require(len(keys) <= self.max_width, error_message)
        return OneHotModel(self, keys)


@dataclass(eq=False)
class OneHotModel(FittedStep):
    """A fitted ``OneHotEncoder``."""

    settings: OneHotEncoder
    sort_keys: Sequence[Sequence]

    widens = True

    @property
    def categories(self) -> dict[str, list[str]]:
        """Each column's categories as strings, in indicator order."""
        return {
            name: [key[-1] for key in self.sort_keys if key[0] == index]
            for index, name in enumerate(self.settings.columns)
        }

    def _transform(self, df: DataFrame) -> DataFrame:
        categories = self.categories
        output = self.settings.output
        positions = {}
        for index, name in enumerate(categories):
            position_expr = f"nullif(array_position(_categories[{index}], {_category_expr(df, name)}), 0) - 1"
            positions[f"_position_{index}"] = _handle_unknown_expr(
                position_expr, name, self.settings.handle_unknown
            )
        categories_col = constant(list(categories.values()), "ARRAY<ARRAY<STRING>>")
        indexed_df = with_expressions(
            df.withColumn("_categories", categories_col), **positions
        )
        blocks = (
            one_hot_array(p, len(values))
            for p, values in zip(positions, categories.values())
        )
        feature_names = [
            f"{name}={value}" for name, values in categories.items() for value in values
        ]
        encoded_col = expr(f"concat({', '.join(blocks)})")
        output_col = encoded_col.alias(output, metadata={ELEMENT_NAMES: feature_names})
        return (
            indexed_df.drop(output)
            .select("*", output_col)
            .drop("_categories", *positions)
        )


def _with_slots(categories: MeasuredTable) -> DataFrame:
    df = categories.frame
    if categories.facts["rows"] > LARGE_GROUP_ROWS.get(df.sparkSession):
        return with_row_number(df, _CATEGORY_ORDER, name="slot")
    sorted_df = df.coalesce(1).sortWithinPartitions(*map(expr, _CATEGORY_ORDER))
    return with_expressions(sorted_df, slot="monotonically_increasing_id()")


def _look_up_slots(keyed_df: DataFrame, slots: MeasuredTable) -> DataFrame:
    """Add ``_slot`` with a left join on ``_category``."""
    if not slots.small:
        return join_lookup(keyed_df, slots, ["_category"], "left")
    # Grouping tells Spark the join key is unique, so it can eliminate the join if _slot is unused.
    lookup_df = aggregate(slots.frame.coalesce(1), ["_category"], "min(_slot) AS _slot")
    return keyed_df.join(broadcast(lookup_df), "_category", "left")


def slot_range(df: DataFrame, column: str) -> list[int] | None:
    """Return the half-open slot range of a sparsely encoded column, or None for other columns."""
    return df.schema[column].metadata.get(_SLOTS, {}).get("range")


def slot_names(df: DataFrame, column: str) -> DataFrame:
    """Map each ``slot`` of a sparsely encoded column to its ``name``, ``<column>=<category>``."""
    metadata = df.schema[column].metadata[_SLOTS]
    reader = df.sparkSession.read.schema("slot BIGINT, category STRING")
    slots_df = reader.parquet(*metadata["paths"]).filter(
        "slot >= {} AND slot < {}".format(*metadata["range"])
    )
    return slots_df.selectExpr(
        "slot", f"{literal(metadata['column'] + '=')} || category AS name"
    )


@dataclass(eq=False)
class SparseOneHotEncoder(IncrementalStep):
    """Add ``<column>_slot``, the index of each column's active indicator in the full encoding.

    The vocabulary is stored as a table, so it has no size limit. Trees interpret the slots as
    indicators. If ``arrival`` names a column, such as the chunk id, the vocabulary records its
    minimum per category as ``first_seen``.
    """

    columns: Sequence[str]
    handle_unknown: str = "error"
    arrival: str | None = None

    def __post_init__(self):
        super().__post_init__()
        require_choice("handle_unknown", self.handle_unknown, _UNKNOWN_POLICIES)

    def summarise(self, df: DataFrame) -> DataFrame:
        arrival_expr = quote(self.arrival) if self.arrival else "INT(NULL)"
        return _extract_categories(df, self.columns, f"{arrival_expr} AS first_seen")

    def absorb(
        self, summary: DataFrame, model: "SparseOneHotModel | None"
    ) -> "SparseOneHotModel":
        if model is not None:
            summary = summary.unionByName(model.table.rows.drop("slot"))
        keys = ["column_no", "category", "magnitude"]
        offset_exprs = (
            f"count_if(column_no < {index})" for index in range(len(self.columns) + 1)
        )
        merged_df = aggregate(summary, keys, "min(first_seen) AS first_seen")
        categories = checkpoint_and_measure(
            merged_df, first_slots=f"array({', '.join(offset_exprs)})"
        )
        return SparseOneHotModel(
            self, StoredTable.write(_with_slots(categories)), categories.facts
        )


@dataclass(eq=False)
class SparseOneHotModel(FittedStep):
    """A fitted ``SparseOneHotEncoder``."""

    settings: SparseOneHotEncoder
    table: StoredTable
    size: Mapping[str, int | list[int]]

    widens = True

    @property
    def width(self) -> int:
        """The number of slots."""
        return self.size["rows"]

    @property
    def vocabulary(self) -> DataFrame:
        """A DataFrame of ``column_name``, ``category`` (string), ``first_seen`` and ``slot``."""
        names_expr = f"array({', '.join(map(literal, self.settings.columns))})"
        return self.table.rows.selectExpr(
            f"{names_expr}[column_no] AS column_name", "category", "first_seen", "slot"
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        for index, name in enumerate(self.settings.columns):
            slots_df = self.table.rows.filter(f"column_no = {index}").selectExpr(
                "category AS _category", "slot AS _slot"
            )
            keyed_df = with_expressions(df, _category=_category_expr(df, name))
            joined_df = _look_up_slots(
                keyed_df, MeasuredTable(slots_df, dict(self.size))
            )
            slot_exprs = {
                f"{name}_slot": _handle_unknown_expr(
                    "_slot", name, self.settings.handle_unknown
                )
            }
            slot_bounds = self.size["first_slots"][index : index + 2]
            metadata = {"column": name, "range": slot_bounds, "paths": self.table.paths}
            df = with_expressions(joined_df, **slot_exprs).drop("_category", "_slot")
            df = df.withMetadata(f"{name}_slot", {_SLOTS: metadata})
        return df


def one_hot_labels(
    df: DataFrame, label: str, n_classes: int | None = None, output: str = "indicators"
) -> DataFrame:
    """Add ``output``, the one-hot array for a class index, or NULL if the label is missing.

    ``n_classes`` defaults to the largest label plus 1. Out-of-range labels raise an error.
    """
    index_expr = f"BIGINT({label_of(df, label)})"
    if n_classes is None:
        min_label, max_label = df.selectExpr(
            f"min({index_expr})", f"max({index_expr})"
        ).first()
        require((min_label or 0) >= 0, f"labels must not be negative, got {min_label}")
        n_classes = (max_label or 0) + 1
    require(n_classes >= 1, f"at least one class is needed, got {n_classes}")
    message_expr = f"concat('labels lie from 0 to {n_classes - 1}, got ', {index_expr})"
    encoded_expr = (
        f"CASE WHEN {index_expr} BETWEEN 0 AND {n_classes - 1} THEN {one_hot_array(index_expr, n_classes)} "
        f"WHEN {index_expr} IS NOT NULL THEN raise_error({message_expr}) END"
    )
    return with_expressions(df, **{output: encoded_expr})
