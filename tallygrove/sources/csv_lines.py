"""Read numeric CSV files line by line, so invalid lines can be quarantined with their line numbers.

Line 1 of a file is its header, and records cannot span lines. Large files are split as usual.
A file takes its id from a folder name such as ``file_id=42``. A large file may arrive in parts, in
any order, each in a subfolder that gives its starting line, such as ``first_line=5001``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallygrove.functions import cells
from tallygrove.functions.expressions import PRECEDING_FRAME, literal, over, quote
from tallygrove.operators.frames import aggregate, create_local_frame, with_expressions
from tallygrove.operators.joins import join_lookup
from tallygrove.sources.tables import file_stream_reader

_FILE_ID_PATTERN = r"/file_id=(-?[0-9]+)/"
_FIRST_LINE_PATTERN = r"/first_line=([0-9]+)/[^/]*$"

LINE_KEYS = ("file_id", "file", "line_no")


def _extract_path_number(pattern: str) -> str:
    return f"try_cast(regexp_extract(path, {literal(pattern)}) AS BIGINT)"


_FILE_COLUMNS = (
    f"{_extract_path_number(_FILE_ID_PATTERN)} AS file_id",
    f"regexp_replace(replace(path, ':///', ':/'), {literal(_FIRST_LINE_PATTERN)}, '') AS file",
)


def list_files(
    spark: SparkSession, folder: str, *, with_empty: bool = False
) -> DataFrame:
    """Recursively list files as ``file_id`` and ``file``, optionally including zero-byte files."""
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    if with_empty:
        listing = create_local_frame(
            spark, [{"path": p} for p in listing.inputFiles()], "path STRING"
        )
    else:
        listing = listing.selectExpr("_metadata.file_path AS path")
    return listing.selectExpr(*_FILE_COLUMNS).distinct()


def has_misplaced_column(header: str, columns: Sequence[str]) -> str:
    """Build a SQL predicate that is true if the header has a declared column out of position."""
    name = cells.clean_if_quoted(cells.strip("_cell"), cells.strip)
    position = f"array_position(array({', '.join(map(literal, columns))}), {name})"
    return f"size(filter(split({header}, ','), (_cell, _i) -> {position} NOT IN (0, _i + 1))) > 0"


def stream_lines(
    spark: SparkSession, folder: str, *, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the lines of all files under a folder as they arrive, as input to ``number_lines``."""
    reader = file_stream_reader(spark, files_per_batch)
    return reader.text(folder, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS block",
        "value AS line",
    )


def number_lines(batch: DataFrame) -> DataFrame:
    """Return ``file_id``, ``file``, 1-based ``line_no`` and ``line`` for a ``stream_lines`` batch.

    Each task reads a file block sequentially, so ids assigned during the scan are consecutive
    within the block. A batch's blocks are fixed, which makes those ids deterministic. Only
    the per-block line counts are shuffled, not the lines themselves.
    """
    block_keys = ["path", "block"]
    lines_with_ids = with_expressions(batch, _id="monotonically_increasing_id()")
    block_stats = aggregate(
        lines_with_ids, block_keys, "min(_id) AS _first", "count(1) AS _lines"
    )
    preceding_lines = (
        f"coalesce(sum(_lines) {over(['path'], ['block'], PRECEDING_FRAME)}, 0)"
    )
    offsets = block_stats.selectExpr(
        *block_keys,
        *_FILE_COLUMNS,
        f"coalesce({_extract_path_number(_FIRST_LINE_PATTERN)}, 1) + {preceding_lines} - _first AS _offset",
    )
    lines_with_offsets = join_lookup(lines_with_ids, offsets, block_keys)
    return lines_with_offsets.selectExpr(
        "file_id", "file", "_id + _offset AS line_no", "line"
    )


def parse_numeric_lines(
    lines: DataFrame,
    columns: Sequence[str],
    missing_tokens: Sequence[str] = cells.MISSING_TOKENS,
) -> DataFrame:
    """Parse each ``line`` into numeric ``columns`` and add a rejection ``reason`` (NULL if valid).

    Each cell is stripped of one pair of enclosing double quotes and whitespace inside and outside
    them. The reasons are ``header``, ``blank``, ``cell_count`` and ``not_a_number``.
    """
    temp_cols = {name: f"_cell_{index}" for index, name in enumerate(columns)}
    tokens = cells.token_array(missing_tokens)
    parsed_df = with_expressions(
        with_expressions(lines, _cells="split(line, ',', -1)"),
        **{
            temp_col: cells.strip(f"get(_cells, {i})")
            for i, temp_col in enumerate(temp_cols.values())
        },
    )
    for clean in (
        lambda cell: cells.clean_if_quoted(cell, cells.strip),
        lambda cell: cells.null_if_missing(cell, tokens),
    ):
        parsed_df = with_expressions(
            parsed_df, **{temp_col: clean(temp_col) for temp_col in temp_cols.values()}
        )
    numeric_df = with_expressions(
        parsed_df, **{c: cells.as_float(temp_col) for c, temp_col in temp_cols.items()}
    )
    cast_failed = " OR ".join(
        f"({temp_col} IS NOT NULL AND {quote(c)} IS NULL)"
        for c, temp_col in temp_cols.items()
    )
    reason = (
        "CASE WHEN line_no = 1 THEN 'header' "
        f"WHEN size(_cells) = 1 AND {cells.strip('line')} = '' THEN 'blank' "
        f"WHEN size(_cells) != {len(columns)} THEN 'cell_count' "
        f"WHEN {cast_failed} THEN 'not_a_number' END"
    )
    return with_expressions(numeric_df, reason=reason).drop(
        "_cells", *temp_cols.values()
    )
