"""Input validation that fails fast, before any Spark job starts."""

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, NumericType


def require(condition: bool, message: str) -> None:
    """Raise ``ValueError`` unless the condition holds."""
    if not condition:
        raise ValueError(message)


def require_choice(name: str, value: object, choices: Collection) -> None:
    """Raise ``ValueError`` unless the value is one of the choices."""
    require(value in choices, f"unknown {name} {value!r}; choose from {list(choices)}")


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``ValueError`` if any of the columns are missing from the DataFrame."""
    missing = [name for name in columns if name not in df.columns]
    require(not missing, f"the input lacks the columns {missing}")


def require_numeric(df: DataFrame, columns: Collection[str]) -> None:
    """Raise ``ValueError`` unless all the columns exist and are numeric or boolean."""
    require_columns(df, columns)
    numeric = NumericType | BooleanType
    non_numeric = [
        name for name in columns if not isinstance(df.schema[name].dataType, numeric)
    ]
    require(not non_numeric, f"the columns {non_numeric} are not numeric")
