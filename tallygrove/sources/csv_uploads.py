"""Parse a table of uploaded CSV files, each with its own reader options.

The input has ``upload_id``, ``body``, ``charset``, ``sep``, ``has_header``, ``missing_tokens``
and ``column_types``. Spark's CSV reader takes one set of options for all files, so records and
cells are parsed with regular expressions instead. Each file is processed within its own row, so
no shuffle is needed.
"""

from pyspark.sql import DataFrame

from tallygrove.functions import cells
from tallygrove.functions.expressions import literal
from tallygrove.operators.frames import with_expressions

# Matches a record up to the next unquoted line ending; empty lines do not match. A doubled quote
# needs no special handling, as it closes one quoted section and opens the next.
_RECORD_PATTERN = r'(?:[^"\r\n]++|"[^"]*+"|\r(?!\n)|")++'

# Matches a cell from one separator to the next unquoted one. %1$s is the separator's hex code.
_CELL_PATTERN = r'\x{%1$s}((?:"[^"]*+"|[^\x{%1$s}])*+)'


def _split(uploads: DataFrame) -> DataFrame:
    """Add ``_all``, the unquoted cells of every record, or NULL if the body cannot be decoded."""
    decoded_df = with_expressions(
        uploads,
        _text="if(charset ILIKE 'utf-8', try_validate_utf8(STRING(body)), decode(body, charset))",
        _pattern=f"format_string({literal(_CELL_PATTERN)}, hex(ascii(sep)))",
    )
    records = f"regexp_extract_all(_text, {literal(_RECORD_PATTERN)}, 0)"
    raw_cells = "regexp_extract_all(concat(sep, _record), _cell_pattern, 1)"
    unquoted = cells.clean_if_quoted(
        "_cell", lambda inner: f"""replace({inner}, '""', '"')"""
    )
    split_expr = (
        f"transform({records}, _record -> transform({raw_cells}, _cell -> {unquoted}))"
    )
    # The outer lambda makes Spark build the pattern once per file instead of once per record.
    return with_expressions(
        decoded_df, _all=f"transform(array(_pattern), _cell_pattern -> {split_expr})[0]"
    )


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Parse each upload into one row with ``status``, ``header``, ``records`` and ``column_types``.

    ``records`` holds an array of trimmed cells for each data record, with NULL for missing
    tokens; the header is left as written. The status is the first match among
    ``undecodable``, ``no_data``, ``ragged`` (inconsistent column counts) and ``ok``.
    """
    tokens = f"coalesce(missing_tokens, {cells.token_array()})"
    stripped = f"transform(_record, _cell -> {cells.strip('_cell')})"
    cleaned = (
        f"transform({stripped}, _cell -> {cells.null_if_missing('_cell', tokens)})"
    )
    return _split(uploads).selectExpr(
        "upload_id",
        "CASE WHEN _all IS NULL THEN 'undecodable' "
        "WHEN size(_all) <= INT(has_header) THEN 'no_data' "
        "WHEN exists(_all, _record -> size(_record) != size(_all[0])) THEN 'ragged' "
        "ELSE 'ok' END AS status",
        "if(has_header, get(_all, 0), NULL) AS header",
        f"transform(slice(_all, 1 + INT(has_header), size(_all)), _record -> {cleaned}) AS records",
        "column_types",
    )


def explode_upload_cells(parsed_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode valid uploads to a row per data ``cell``, with 1-based ``record_no`` and ``column_no``."""
    return (
        parsed_df.filter("status = 'ok'")
        .selectExpr("*", "posexplode(records) AS (_row, _record)")
        .selectExpr("*", "posexplode(_record) AS (_column, cell)")
        .selectExpr(
            "upload_id",
            "_row + 1L AS record_no",
            "_column + 1 AS column_no",
            "cell",
            *extra_columns,
        )
    )


def infer_column_types(parsed_df: DataFrame) -> DataFrame:
    """Infer the column types of valid uploads: ``double`` if all non-null cells are numeric."""
    non_null_cells = "array_compact(transform(records, _record -> _record[_i]))"
    columns_df = parsed_df.filter("status = 'ok'").selectExpr(
        "upload_id",
        "header",
        "size(records) AS _records",
        f"posexplode(transform(records[0], (_first, _i) -> {non_null_cells})) AS (_column, _cells)",
    )
    is_numeric = f"forall(_cells, _cell -> {cells.as_float('_cell')} IS NOT NULL)"
    return columns_df.selectExpr(
        "upload_id",
        "_column + 1 AS column_no",
        "get(header, _column) AS column_name",
        f"if({is_numeric}, 'double', 'string') AS inferred_type",
        "BIGINT(size(_cells)) AS n_present",
        "BIGINT(_records - size(_cells)) AS n_missing",
    )


def check_declared_types(parsed_df: DataFrame) -> DataFrame:
    """Validate accepted uploads against ``column_types``; add ``n_records`` and ``n_bad_cells``.

    The status becomes ``type_count`` if the list has the wrong length, and ``bad_value`` if a
    non-null cell cannot be cast to its type. Uploads with no declared types pass.
    """
    count_mismatch = (
        "column_types IS NOT NULL AND size(column_types) != size(get(records, 0))"
    )
    count_checked_df = with_expressions(
        parsed_df,
        status=f"if(status = 'ok' AND {count_mismatch}, 'type_count', status)",
    )
    cast_failed = (
        "_cell IS NOT NULL AND CASE get(column_types, _i) "
        f"WHEN 'int' THEN {cells.as_int('_cell')} IS NULL "
        f"WHEN 'float' THEN {cells.as_float('_cell')} IS NULL ELSE false END"
    )
    record_error_count = f"size(filter(_record, (_cell, _i) -> {cast_failed}))"
    file_error_count = (
        f"aggregate(records, 0L, (_n, _record) -> _n + {record_error_count})"
    )
    validated_df = with_expressions(
        count_checked_df,
        n_records="if(status = 'ok', BIGINT(size(records)), NULL)",
        n_bad_cells=f"if(status = 'ok', {file_error_count}, NULL)",
    )
    return with_expressions(
        validated_df, status="if(n_bad_cells > 0, 'bad_value', status)"
    )


def explode_typed_cells(validated_df: DataFrame) -> DataFrame:
    """Explode valid uploads into cells cast to ``int_value``, ``float_value`` or ``str_value``."""
    cells_df = with_expressions(
        explode_upload_cells(validated_df, "column_types"),
        column_type="coalesce(get(column_types, column_no - 1), 'str')",
    )
    value_exprs = {
        f"{dtype}_value": f"if(column_type = '{dtype}', {convert('cell')}, NULL)"
        for dtype, convert in cells.CONVERSIONS.items()
    }
    return with_expressions(cells_df, **value_exprs).drop("cell", "column_types")
