"""Read well-formed CSV files as typed tables and streams, and export tables as CSV.

Spark's built-in reader parses the records. Cells are then trimmed, missing tokens become NULL and
each column is cast to its type. A header mismatch, a malformed record or an invalid cell fails the
job; use ``csv_lines`` or ``csv_uploads`` to quarantine such input instead.
"""

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField, StructType

from tallygrove.functions import cells
from tallygrove.functions.expressions import literal, quote, quote_all
from tallygrove.sources.tables import file_stream_reader
from tallygrove.validation import require, require_choice
from tallygrove.workspace import FileSystemClient

_TYPES_FILE = "_types.json"


@dataclass(frozen=True)
class CsvFormat:
    """CSV format options. ``multi_line`` allows quoted line breaks but makes files unsplittable."""

    sep: str = ","
    has_header: bool = True
    encoding: str = "utf-8"
    missing_tokens: Sequence[str] = cells.MISSING_TOKENS
    multi_line: bool = False

    def reader_options(self) -> dict:
        return {
            "sep": self.sep,
            "header": self.has_header,
            "encoding": self.encoding,
            "multiLine": self.multi_line,
            "escape": '"',
            "mode": "FAILFAST",
            "enforceSchema": False,
        }


def _clean_cells(df: DataFrame, csv_format: CsvFormat) -> DataFrame:
    tokens = cells.token_array(csv_format.missing_tokens)
    stripped = {
        name: cells.strip(f"coalesce({name}, '')") for name in quote_all(df.columns)
    }
    return df.selectExpr(
        *(
            f"{cells.null_if_missing(cell, tokens)} AS {name}"
            for name, cell in stripped.items()
        )
    )


def _cast_columns(df: DataFrame, types: Sequence[str]) -> DataFrame:
    names = df.columns
    require(
        len(types) == len(names),
        f"{len(types)} types were given for {len(names)} columns",
    )
    columns = []
    for name, dtype in zip(names, types):
        require_choice("type", dtype, cells.CONVERSIONS)
        cell = quote(name)
        error_message = f"concat({literal(f'column {name} holds a value that is no {dtype}: ')}, {cell})"
        cast_expr = (
            f"coalesce({cells.CONVERSIONS[dtype](cell)}, raise_error({error_message}))"
        )
        columns.append(f"if({cell} IS NULL, NULL, {cast_expr}) AS {cell}")
    return df.selectExpr(*columns)


def _infer_types(df: DataFrame) -> list[str]:
    numeric_checks = (
        f"count({cells.as_float(name)}) = count({name})"
        for name in quote_all(df.columns)
    )
    return [
        "float" if is_numeric else "str"
        for is_numeric in df.selectExpr(*numeric_checks).first()
    ]


def read_csv(
    spark: SparkSession,
    path: str,
    csv_format: CsvFormat = CsvFormat(),
    types: str | Sequence[str] | None = None,
) -> DataFrame:
    """Read a CSV file or a folder of CSV files.

    ``types`` is ``"int"``, ``"float"`` or ``"str"``, or a list of those with one per column.
    If omitted, a schema inference pass types a column as double if all non-null cells are numeric.
    """
    df = spark.read.options(**csv_format.reader_options()).csv(path)
    require(bool(df.columns) and not df.isEmpty(), f"{path} holds no data rows")
    df = _clean_cells(df, csv_format)
    if types is None:
        types = _infer_types(df)
    return _cast_columns(
        df, [types] * len(df.columns) if isinstance(types, str) else types
    )


def read_csv_stream(
    spark: SparkSession,
    folder: str,
    column_types: Mapping[str, str],
    csv_format: CsvFormat = CsvFormat(),
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Streaming version of ``read_csv``. ``column_types`` maps names to types, in file order."""
    schema = StructType([StructField(name, StringType()) for name in column_types])
    reader = file_stream_reader(spark, files_per_batch).options(
        **csv_format.reader_options()
    )
    return _cast_columns(
        _clean_cells(reader.csv(folder, schema), csv_format),
        list(column_types.values()),
    )


def _flatten_columns(schema: StructType, parents: tuple[str, ...] = ()) -> list[str]:
    columns = []
    for field in schema:
        path = (*parents, field.name)
        column_ref = ".".join(quote_all(path))
        alias = quote("_".join(path))
        if isinstance(field.dataType, StructType):
            columns += _flatten_columns(field.dataType, path)
        elif isinstance(field.dataType, DoubleType | FloatType):
            columns.append(f"nanvl({column_ref}, NULL) AS {alias}")
        else:
            columns.append(f"{column_ref} AS {alias}")
    return columns


class CsvExport:
    """A folder with the latest export in its ``csv`` subfolder. A failed export leaves it intact.

    Replaced exports are archived under ``_superseded``, which Spark and Hadoop readers skip
    because of the leading underscore. The folder's owner is responsible for expiring them.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = str(folder).rstrip("/")
        self._files = FileSystemClient(spark, self._folder)
        self.path = f"{self._folder}/csv"

    def write(self, *tables: DataFrame) -> None:
        """Union the tables by name, allowing different schemas, and export with sorted columns.

        Structs are flattened to ``<struct>_<field>``. Missing fields, NULL and NaN are left empty.
        """
        flattened_dfs = (
            table.selectExpr(*_flatten_columns(table.schema)) for table in tables
        )
        export_df = reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), flattened_dfs
        )
        export_df = export_df.selectExpr(*quote_all(sorted(export_df.columns)))
        fs = self._files
        path_exists = self._files.exists(self.path)
        can_write = not path_exists or fs.exists(f"{self.path}/{_TYPES_FILE}")
        require(can_write, f"{self.path} exists, but is not an earlier export")
        staging_dir = fs.new_folder(f"{self._folder}/_drafts")
        whitespace_options = {
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }
        export_df.write.csv(staging_dir, header=True, escape='"', **whitespace_options)
        fs.create_text(f"{staging_dir}/{_TYPES_FILE}", export_df.schema.json())
        if path_exists:
            fs.move(self.path, fs.new_folder(f"{self._folder}/_superseded"))
        fs.move(staging_dir, self.path)

    def read(self) -> DataFrame:
        """Read the latest export using its saved schema."""
        schema_json = json.loads(self._files.read_text(f"{self.path}/{_TYPES_FILE}"))
        # Use a null marker that never occurs, to distinguish quoted empty strings from empty cells.
        return self._spark.read.schema(StructType.fromJson(schema_json)).csv(
            self.path,
            header=True,
            escape='"',
            multiLine=True,
            nullValue=uuid.uuid4().hex,
            mode="FAILFAST",
        )
