"""Write pages as WARC archives and read archives in parallel by byte range.

A task that starts in the middle of an archive cannot identify record boundaries, because the
magic bytes may also occur inside a payload. It therefore emits every candidate offset with the
successor offset implied by its length. Only the start of a file is a known record boundary;
pointer jumping from there finds the reachable candidates, and a second pass reads only those.
"""

import math
from collections.abc import Iterator
from functools import cached_property
from urllib.parse import unquote, urlsplit

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    convert_timezone,
    date_format,
    expr,
    length,
    lit,
    localtimestamp,
    lpad,
    md5,
    regexp_replace,
    replace,
    sha1,
    stack,
    struct,
    substring,
    to_json,
    translate,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallygrove.llm.tables import column, materialise
from tallygrove.llm.warc_records import BLANK_LINE, ArchiveRange
from tallygrove.operators.frames import aggregate
from tallygrove.operators.joins import join_lookup, checkpoint_and_measure
from tallygrove.settings import task_count
from tallygrove.validation import require
from tallygrove.workspace import FileSystemClient

PAGE_ID_FIELD = "X-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_CANDIDATE_SCHEMA = "path STRING, offset BIGINT, successor BIGINT, exit BIGINT"
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_header": pa.string(),
        "payload": pa.binary(),
    }
)


def payload_digest(payload: Column) -> Column:
    """Return the payload's SHA-1 digest in upper-case Base32, as used in WARC headers."""
    hex_chunks = (substring(sha1(payload), start, 10) for start in range(1, 40, 10))
    digits = concat(*(lpad(conv(chunk, 16, 32), 8, "0") for chunk in hex_chunks))
    return translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def _record_id(page: Column, digest: Column) -> Column:
    """Build a name-based UUID, so a revisit can reference a record written by another task."""
    name_hash = md5(concat(to_json(page), digest))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(name_hash, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _sanitise_target_uri(url: Column) -> Column:
    """Percent-encode CR and LF in a URL to prevent header injection."""
    return replace(replace(url, lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))


def _format_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Format header lines followed by a blank line, omitting NULL fields."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n")).cast("binary")


def write_archives(
    pages: DataFrame,
    output_dir: str,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
    *,
    content_type: str = "text/html; charset=utf-8",
    revisit_from_bytes: int = 0,
    records_per_file: int = 50_000,
) -> None:
    """Write one WARC 1.1 record per row to a new directory. Payloads may be text or binary.

    Only the ID, URL and payload columns are read. Empty input produces an archive with no records.

    Payloads of at least ``revisit_from_bytes`` are deduplicated: the page with the lowest ID is
    written as a response and its duplicates as revisits. Rows tied for the lowest ID are all
    responses, and NULL IDs sort last. A NULL payload is treated as empty, and a NULL URL or ID is
    omitted from the header. The files are uncompressed, and Spark commits all of them or none.
    """
    payload = coalesce(column(payload_column).cast("binary"), lit(b""))
    page_id = column(id_column).cast("long")
    url = column(url_column).cast("string")
    page = struct(
        page_id.isNull().alias("unnamed"), page_id.alias("id"), url.alias("url")
    )
    # The generator stops Spark from recomputing the hash at every reference to the digest.
    rows = pages.select(
        page.alias("page"),
        payload.alias("payload"),
        stack(lit(1), payload_digest(payload)).alias("digest"),
    )
    eligible = rows.where(f"length(payload) >= {revisit_from_bytes}")
    digest_stats = aggregate(
        eligible, ["digest"], "min(page) AS first", "count(1) AS pages"
    )
    rows = join_lookup(rows, digest_stats.where("pages > 1"), ["digest"], "left")

    is_revisit = expr("first IS NOT NULL AND NOT first.id <=> page.id")
    http_fields = {
        "Content-Type": lit(content_type),
        "Content-Length": length("payload"),
    }
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    rows = rows.withColumn(
        "block", concat(_format_header("HTTP/1.1 200 OK", http_fields), body)
    )
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(col("page"), col("digest")),
        "WARC-Date": date_format(
            convert_timezone(None, lit("UTC"), localtimestamp()),
            "yyyy-MM-dd'T'HH:mm:ss'Z'",
        ),
        "WARC-Target-URI": _sanitise_target_uri(col("page.url")),
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id(col("first"), col("digest"))),
        "WARC-Refers-To-Target-URI": when(
            is_revisit, _sanitise_target_uri(col("first.url"))
        ),
        PAGE_ID_FIELD: col("page.id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length("block"),
    }
    records = rows.select(
        concat(_format_header("WARC/1.1", warc_fields), "block").cast("string")
    )
    writer = records.write.option("maxRecordsPerFile", records_per_file)
    writer.text(str(output_dir), compression="none", lineSep=BLANK_LINE.decode())


def _open(uri: str) -> pa.NativeFile:
    """Open a file from the URI reported by Spark."""
    parts = urlsplit(uri)
    if parts.scheme == "file":
        return pa.OSFile(unquote(parts.path))
    filesystem, path = fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    return filesystem.open_input_file(path)


def _find_chain_exits(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Use pointer jumping to find where each candidate's chain exits the range or breaks."""
    indices = np.arange(len(offsets))
    next_indices = np.minimum(np.searchsorted(offsets, successors), len(offsets) - 1)
    pointers = np.where(offsets[next_indices] == successors, next_indices, indices)
    while not np.array_equal(next_pointers := pointers[pointers], pointers):
        pointers = next_pointers
    return successors[pointers]


def _scan_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for split in (row for batch in batches for row in batch.to_pylist()):
        with _open(split["path"]) as file:
            candidates = list(
                ArchiveRange(file, split["start"], split["stop"]).candidates()
            )
        if candidates:
            offsets, successors = np.array(candidates, np.int64).T
            paths = [split["path"]] * len(candidates)
            columns = [
                paths,
                offsets,
                successors,
                _find_chain_exits(offsets, successors),
            ]
            yield pa.record_batch(
                columns, names=["path", "offset", "successor", "exit"]
            )


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for split in (row for batch in batches for row in batch.to_struct_array()):
        path, offset, stop, links = split.as_py().values()
        successors, records = dict(links), []
        with _open(path) as file:
            archive = ArchiveRange(file, offset, stop)
            while offset in successors:
                record = archive.record(offset, successors[offset])
                records.append((path, offset, record.fields, *record.split_block()))
                offset = successors[offset]
        yield pa.record_batch(list(map(list, zip(*records))), schema=_RECORD_SCHEMA)


class ArchiveReader:
    """Parallel reader for the WARC archives under a path, uncompressed or gzipped per record.

    Files are split into ranges of ``range_bytes``, so any file size is supported. Tasks open
    the files with Arrow, which supports shared local directories, HDFS, S3 and Google Cloud
    Storage. A path under a mount point, as in ``viewfs://``, is first resolved to one of those.
    """

    def __init__(self, spark: SparkSession, path: str, *, range_bytes: int = 8 << 20):
        require(range_bytes >= 1, "a range needs at least one byte")
        reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
        resolved_path = FileSystemClient(spark, str(path)).resolved(str(path))
        files = reader.load(resolved_path).selectExpr(
            "_metadata.file_path AS path", "length"
        )
        self._files = checkpoint_and_measure(
            files, total="sum(length)", longest="max(length)"
        )
        self._range_bytes = range_bytes
        self._tasks = min(
            task_count(spark), (self._files.facts["total"] or 0) // range_bytes + 1
        )

    @cached_property
    def _candidates(self) -> DataFrame:
        starts = f"explode(sequence(0L, length - 1, {self._range_bytes}L)) AS start"
        ranges = self._files.frame.where("length > 0").selectExpr("path", starts)
        ranges = ranges.withColumn("stop", col("start") + self._range_bytes)
        return materialise(
            ranges.repartition(self._tasks).mapInArrow(_scan_ranges, _CANDIDATE_SCHEMA)
        )

    @cached_property
    def _entries(self) -> DataFrame:
        """The candidates at which each file's actual record chain enters a byte range.

        Each iteration marks the targets of reachable candidates, then applies pointer doubling.
        """
        targets = self._candidates.selectExpr(
            "path", "explode(array(0L, exit)) AS offset"
        )
        entries = self._candidates.join(targets.distinct(), ["path", "offset"], "semi")
        entries = materialise(
            entries.selectExpr("*", "exit AS jump", "offset = 0 AS reached")
        )
        max_ranges = math.ceil((self._files.facts["longest"] or 1) / self._range_bytes)
        for _ in range((max_ranges - 1).bit_length()):
            marked = entries.where("reached").selectExpr(
                "path", "jump AS offset", "true AS marked"
            )
            next_jumps = entries.selectExpr("path", "offset AS jump", "jump AS further")
            updated = entries.join(marked, ["path", "offset"], "left")
            updated = updated.join(next_jumps, ["path", "jump"], "left").withColumns(
                {
                    "reached": coalesce("marked", "reached"),
                    "jump": coalesce("further", "jump"),
                }
            )
            entries = materialise(updated.drop("marked", "further"))
        return entries.where("reached")

    def damage(self) -> DataFrame:
        """Return each corrupt file's ``path``, ``length`` and ``readable`` prefix size in bytes."""
        chain_ends = aggregate(self._entries, ["path"], "max(exit) AS readable")
        file_stats = self._files.frame.join(chain_ends, "path", "left").fillna(
            {"readable": 0}
        )
        return file_stats.where("readable < length")

    def records(self, *, allow_damage: bool = False) -> DataFrame:
        """Read records as ``path``, ``offset``, ``fields``, ``http_header`` and ``payload``.

        ``fields`` is keyed by lower-case header name. A corrupt file raises ``ValueError`` unless
        ``allow_damage`` is set, in which case it is read up to the first invalid record. Empty
        files produce no records.
        """
        if not allow_damage and (corrupt := self.damage().first()):
            raise ValueError(
                f"{corrupt.path} has no valid record at byte {corrupt.readable}"
            )
        stop = f"(offset DIV {self._range_bytes} + 1) * {self._range_bytes} AS stop"
        links = aggregate(
            self._candidates.selectExpr("*", stop),
            ["path", "stop"],
            "map_from_entries(collect_list(struct(offset, successor))) AS links",
        )
        splits = self._entries.selectExpr("path", "offset", stop).join(
            links, ["path", "stop"]
        )
        repartitioned = splits.select("path", "offset", "stop", "links").repartition(
            self._tasks
        )
        return repartitioned.mapInArrow(_read, from_arrow_schema(_RECORD_SCHEMA))


def index_pages(records: DataFrame) -> DataFrame:
    """Return the page ID and the full payload's size and digest for each response and revisit.

    Size and digest are computed from the response payload. A revisit takes them from the original
    response, identified by ``refers_to``. They are NULL if that response is not in ``records``.
    """
    fields = col("fields")
    summaries = records.select(
        fields[PAGE_ID_FIELD.lower()].try_cast("long").alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        payload_digest(col("payload")).alias("payload_digest"),
        fields["warc-type"].alias("record_type"),
        coalesce(fields["warc-refers-to"], fields["warc-record-id"]).alias("response"),
    )
    summaries = materialise(summaries)
    responses = summaries.where("record_type = 'response'")
    original_expr = (
        "min(struct(page_id AS refers_to, payload_bytes, payload_digest)) AS original"
    )
    originals = materialise(aggregate(responses, ["response"], original_expr))
    revisits = summaries.where("record_type = 'revisit'").join(
        originals, "response", "left"
    )
    resolved = revisits.select("page_id", "record_type", "original.*")
    return responses.drop("response").unionByName(resolved, allowMissingColumns=True)
