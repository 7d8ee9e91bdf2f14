"""Tests for the CSV readers and export. All files are synthetic, many deliberately malformed."""

import csv
import io
import math
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallygrove.functions.cells import MISSING_TOKENS
from tallygrove.plans.ingest import jobs
from tallygrove.settings import session_settings
from tallygrove.sources.csv_files import CsvExport, CsvFormat, read_csv, read_csv_stream
from tallygrove.sources.snapshots import SnapshotFolder
from tallygrove.sources.tables import SCHEMAS
from tallygrove.streaming.preparation import append_stream
from tests.support import (
    NAN,
    arrow_table,
    data_dir,
    append_file,
    frame,
    records,
)

HEADER = "feature_1,feature_2,feature_3,feature_4,target"
VALID_LINES = [
    "1,2,3,4,1",
    "1,2,3,4,1",
    '.5, 5. ,\t+1E-3," -7 ",0\r',
    '\xa0"8"\u3000,NA,"nan","",2.5',
    ",,,,",
]
NON_NUMERIC_VALUES = ["1.5d", "0x1F", "1e999", "NAN", "\u0663", '""1""']
INVALID_LINES = {
    "": "blank",
    " \r": "blank",
    HEADER: "not_a_number",
    "1,2,3,4": "cell_count",
    "1,2,3,4,0\r1,2,3,4,1": "cell_count",
    '"1,5",2,3,4': "not_a_number",
    **{f"{cell},2,3,4,0": "not_a_number" for cell in NON_NUMERIC_VALUES},
}


def write_csv_upload(base_dir: Path, file_id: int, lines: list[str]) -> None:
    """Write a CSV file under its file_id partition and append its lines to csv_lines for SQL."""
    path = base_dir / "csv" / f"file_id={file_id}" / "data.csv"
    path.parent.mkdir(parents=True)
    path.write_bytes("".join(f"{line}\n" for line in [HEADER, *lines]).encode())
    rows = [
        (file_id, line_no, line) for line_no, line in enumerate([HEADER, *lines], 1)
    ]
    append_file(base_dir, "csv_lines", arrow_table(SCHEMAS["csv_lines"], rows))


def test_quarantines_invalid_lines_and_reports_files_without_data(spark, tmp_path):
    write_csv_upload(tmp_path, 1, [*INVALID_LINES, *VALID_LINES])
    write_csv_upload(tmp_path, 2, [])
    (tmp_path / "csv" / "file_id=3").mkdir()
    (tmp_path / "csv" / "file_id=3" / "no bytes.csv").touch()
    loaded_df = jobs.csv_load_table(spark, str(tmp_path / "csv"), tmp_path / "out")
    assert [row[3:] for row in records(loaded_df)] == [
        *[(1, 2, 3, 4, 1)] * 2,
        (0.5, 5, 0.001, -7, 0),
        (8, None, None, None, 2.5),
        (None,) * 5,
    ]
    store = SnapshotFolder(spark, tmp_path / "out")
    assert records(
        store.read("quarantine"), "file_id", "line_no", "line", "reason"
    ) == [
        (1, line_no, *invalid)
        for line_no, invalid in enumerate(INVALID_LINES.items(), 2)
    ]
    assert records(store.read("files_without_data"), "file_id") == [(2,), (3,)]


def test_quarantines_entire_file_when_header_columns_are_reordered(spark, tmp_path):
    write_csv_upload(tmp_path, 1, VALID_LINES[:1])
    reordered_csv = ' "target" ,feature_1,feature_2,feature_3,feature_4\n0,1,2,3,4'
    for first_line, text in {1: reordered_csv, 3: "1,5,6,7,8"}.items():
        partition_dir = tmp_path / "csv" / "file_id=2" / f"first_line={first_line}"
        partition_dir.mkdir(parents=True)
        (partition_dir / "piece.csv").write_text(text)
        loaded_df = jobs.csv_load_table(spark, str(tmp_path / "csv"), tmp_path / "out")
    assert records(loaded_df, "file_id") == [(1,)]
    quarantine_df = SnapshotFolder(spark, tmp_path / "out").read("quarantine")
    assert records(quarantine_df, "line_no", "reason") == [
        (n, "column_order") for n in (1, 2, 3)
    ]


def test_batch_and_streaming_reads_reject_mismatched_headers(spark, tmp_path):
    csv_dir = tmp_path / "csv"
    csv_dir.mkdir()
    (csv_dir / "1.csv").write_text("x,y\n1,100\n")
    (csv_dir / "2.csv").write_text("y,x\n300,3\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(csv_dir)).collect()
    stream_df = read_csv_stream(spark, str(csv_dir), {"x": "int", "y": "int"})
    with pytest.raises(Exception, match="2.csv"):
        append_stream(stream_df, str(tmp_path / "out"))


def test_loads_file_parts_that_arrive_out_of_order(spark, tmp_path):
    for first_line, text in {
        3: "3,0,0,0,0\n4,0,0,0,0",
        1: HEADER,
        2: "2,0,0,0,0",
    }.items():
        partition_dir = tmp_path / "csv" / "file_id=8" / f"first_line={first_line}"
        partition_dir.mkdir(parents=True)
        (partition_dir / "piece.csv").write_text(text)
        loaded_df = jobs.csv_load_table(spark, str(tmp_path / "csv"), tmp_path / "out")
    assert records(loaded_df, "file_id", "line_no", "feature_1") == [
        (8, n, n) for n in (2, 3, 4)
    ]
    assert SnapshotFolder(spark, tmp_path / "out").read("files_without_data").isEmpty()


def is_decimal(cell: str) -> bool:
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return bool(re.fullmatch(pattern, cell, re.ASCII)) and math.isfinite(float(cell))


def matches_type(cell: str | None, dtype: str) -> bool:
    if cell is None or dtype == "str":
        return True
    if dtype == "float":
        return is_decimal(cell)
    return bool(re.fullmatch(r"[+-]?[0-9]+", cell)) and -(2**63) <= int(cell) < 2**63


def parse_with_python(upload: dict) -> tuple[str, list | None, list]:
    """Parse an upload with Python's csv module and return its status, header and cleaned rows."""
    try:
        text = upload["body"].decode(upload["charset"])
    except UnicodeDecodeError:
        return "undecodable", None, []
    rows = [
        row
        for row in csv.reader(io.StringIO(text, newline=""), delimiter=upload["sep"])
        if row
    ]
    data_rows = rows[upload["has_header"] :]
    if not data_rows:
        return "no_data", None, []
    if len(set(map(len, rows))) > 1:
        return "ragged", None, []
    null_tokens = (
        MISSING_TOKENS if upload["missing_tokens"] is None else upload["missing_tokens"]
    )
    cleaned = [
        [None if c.strip() in null_tokens else c.strip() for c in row]
        for row in data_rows
    ]
    return "ok", rows[0] if upload["has_header"] else None, cleaned


def edge_case_uploads(base_dir: Path) -> str:
    long_cell = '"' + 'a ""b"", ' * 9000 + '"'
    uploads = [
        (
            ",",
            True,
            "utf-8",
            ["int", "str"],
            None,
            b' n ,"a,""b"""\r\n\r\n+007,"x\r\n\ny"\r\n,""\r\n',
        ),
        ("|", False, "iso-8859-1", ["float", "str"], ["?"], b"\xa01e3\x85|\xe9\n?|\n"),
        (
            "^",
            False,
            "utf-8",
            ["int"] * 3,
            [],
            b"9223372036854775808^-9223372036854775808^1.0",
        ),
        (
            "\\",
            False,
            "utf-8",
            ["float", "float"],
            None,
            "1e999\\\u0663\ninf\\ NA ".encode(),
        ),
        ("\t", False, "utf-8", None, None, f"\t{long_cell}\t\n\t\t".encode()),
        (",", False, "utf-8", ["str", "str"], None, b'""\n \n\nNA'),
        (",", True, "utf-8", None, None, b"a,b\n1,2\n3"),
        (",", True, "utf-8", None, None, b"a,b\n\n"),
        (",", False, "utf-8", ["int"], None, b""),
        (",", False, "utf-8", None, None, b"1,\xe9"),
    ]
    rows = [(upload_id, *upload) for upload_id, upload in enumerate(uploads)]
    append_file(base_dir, "csv_uploads", arrow_table(SCHEMAS["csv_uploads"], rows))
    return str(base_dir)


@pytest.mark.parametrize("tables", ["ordinary", "awkward"])
def test_upload_parsing_matches_python_csv_reader(spark, tmp_path, tables):
    base_dir = edge_case_uploads(tmp_path) if tables == "awkward" else data_dir("sf0.1")
    cells, columns, statuses, rejected = [], [], [], []
    for upload in (
        pq.read_table(f"{base_dir}/csv_uploads.parquet")
        .sort_by("upload_id")
        .to_pylist()
    ):
        upload_id, dtypes = upload["upload_id"], upload["column_types"]
        status, header, rows = parse_with_python(upload)
        cells += [
            (upload_id, r, c, v)
            for r, row in enumerate(rows, 1)
            for c, v in enumerate(row, 1)
        ]
        for col_idx, column in enumerate(zip(*rows)):
            non_null = [cell for cell in column if cell is not None]
            dtype = "double" if all(map(is_decimal, non_null)) else "string"
            name = header and header[col_idx]
            columns.append(
                (upload_id, col_idx + 1, name, dtype, len(non_null), column.count(None))
            )
        if status != "ok":
            rejected.append((upload_id, status))
            statuses.append((upload_id, status, None, None))
        elif dtypes is not None and len(dtypes) != len(rows[0]):
            statuses.append((upload_id, "type_count", None, None))
        else:
            n_bad = sum(
                not matches_type(*pair)
                for row in rows
                for pair in zip(row, dtypes or [])
            )
            statuses.append(
                (upload_id, "bad_value" if n_bad else "ok", len(rows), n_bad)
            )

    assert records(jobs.csv_read_dialects(spark, base_dir, tmp_path / "read")) == cells
    assert (
        records(SnapshotFolder(spark, tmp_path / "read").read("quarantine")) == rejected
    )
    assert records(jobs.csv_infer_types(spark, base_dir)) == columns
    assert (
        records(jobs.csv_declared_types(spark, base_dir, tmp_path / "typed"))
        == statuses
    )
    valid_ids = {upload_id for upload_id, status, *_ in statuses if status == "ok"}
    typed_cells = records(SnapshotFolder(spark, tmp_path / "typed").read("values"))
    valid_cells = [cell for cell in cells if cell[0] in valid_ids]
    for (
        *position,
        dtype,
        integer,
        double,
        text,
    ), (
        *expected_position,
        cell,
    ) in zip(typed_cells, valid_cells, strict=True):
        value, cast = {
            "int": (integer, int),
            "float": (double, float),
            "str": (text, str),
        }[dtype]
        assert (position, value) == (
            expected_position,
            None if cell is None else cast(cell),
        )


def test_cleans_and_casts_each_column_independently(spark, tmp_path):
    path = tmp_path / "mixed.csv"
    path.write_bytes(
        'a|b.c|d\n 1 |"x|""y"""|NA\n\xa0?\t|\xe9|\n3e0|2|nan\n'.encode("latin-1")
    )
    csv_format = CsvFormat(
        sep="|", encoding="iso-8859-1", missing_tokens=["", "?", "NA", "nan"]
    )
    df = read_csv(spark, str(path), csv_format)
    assert df.dtypes == [("a", "double"), ("b.c", "string"), ("d", "double")]
    assert records(df) == [(None, "\xe9", None), (1, 'x|"y"', None), (3, "2", None)]
    assert records(read_csv(spark, str(path), csv_format, "str"), "a") == [
        (None,),
        ("1",),
        ("3e0",),
    ]
    with pytest.raises(Exception, match="no int: 3e0"):
        read_csv(spark, str(path), csv_format, ["int", "str", "str"]).collect()
    with pytest.raises(ValueError, match="2 types were given for 3 columns"):
        read_csv(spark, str(path), csv_format, ["int", "str"])


@pytest.mark.parametrize("text", ["", "a,b\n"])
def test_rejects_file_without_data_rows(spark, tmp_path, text):
    (tmp_path / "empty.csv").write_text(text)
    with pytest.raises(ValueError, match="no data rows"):
        read_csv(spark, str(tmp_path))


def test_streaming_read_matches_batch_read(spark, tmp_path):
    csv_dir = tmp_path / "csv"
    csv_format = CsvFormat(has_header=False)
    csv_dir.mkdir()
    (csv_dir / "1.csv").write_text('1,"a,b"\nNA,c\n')
    (csv_dir / "2.csv").write_text("5, d \n")
    stream_df = read_csv_stream(
        spark, str(csv_dir), {"n": "float", "s": "str"}, csv_format, files_per_batch=1
    )
    expected = [(None, "c"), (1, "a,b"), (5, "d")]
    assert records(append_stream(stream_df, str(tmp_path / "out"))) == expected
    assert records(read_csv(spark, str(csv_dir), csv_format)) == expected


def test_export_uses_one_sorted_header_and_overwrites_previous_export(spark, tmp_path):
    texts = [
        " padded\t",
        'say "hi", \\ twice\\',
        "",
        None,
        "a\nb",
        "a\r\nb",
        "a\rb",
        "#x",
        "NaN",
    ]
    fits_df = frame(
        spark,
        "n INT, note STRING, time DOUBLE",
        [(n, t, 0.1 + n) for n, t in enumerate(texts)],
    )
    scores_df = frame(
        spark,
        "n INT, extra STRUCT<f1: DOUBLE>",
        [(20, {"f1": NAN}), (21, {"f1": 1e-300})],
    )
    CsvExport(spark, tmp_path).write(scores_df)
    export = CsvExport(spark, tmp_path)
    export.write(fits_df, scores_df)
    headers = {
        path.read_text().split("\n")[0] for path in Path(export.path).glob("*.csv")
    }
    assert headers == {"extra_f1,n,note,time"}
    reader = spark.read.options(
        recursiveFileLookup=True, header=True, multiLine=True, escape='"'
    )
    assert reader.csv(str(tmp_path)).count() == len(texts) + 2
    assert records(
        CsvExport(spark, tmp_path).read(), "n", "note", "time", "extra_f1"
    ) == [
        *((n, text, 0.1 + n, None) for n, text in enumerate(texts)),
        (20, None, None, None),
        (21, None, None, 1e-300),
    ]


def test_export_does_not_overwrite_unrelated_directory(spark, tmp_path):
    (tmp_path / "csv").mkdir()
    with pytest.raises(ValueError, match="not an earlier export"):
        CsvExport(spark, tmp_path).write(spark.range(1))
