"""WARC round-trip tests. All pages and records are synthetic, and some are adversarial."""

import base64
import gzip
import hashlib
import random

import pytest

from tallygrove.llm.warc import ArchiveReader, index_pages, write_archives
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import frame, records

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"


def record(name: str, block: bytes, length: int | None = None) -> bytes:
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nName:\r\n {name}\r\n"
    return (
        f"{header}content-length: {length or len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def expected_index_row(
    page_id: int | None, html: str | None, refers_to: int | None = None
) -> tuple:
    payload = (html or "").encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return (
        page_id,
        len(payload),
        digest,
        "response" if refers_to is None else "revisit",
        refers_to,
    )


def make_adversarial_payloads(compress) -> list[bytes]:
    """Build payloads with nested archives and a fake record that ends on a real record boundary."""
    rng = random.Random(0)
    nested_archive = b"".join(
        compress(record("inner", rng.randbytes(50))) for _ in range(30)
    )
    aligned_record = record("inner", b"tail")[:-4]
    oversized_record = record("inner", b"", 10**12)
    return [
        b"",
        nested_archive,
        b"WARC/1.1\r\n",
        aligned_record,
        oversized_record,
        rng.randbytes(5000),
    ]


@pytest.mark.parametrize("range_bytes", [211, 10**6])
@pytest.mark.parametrize("compressed", [False, True])
def test_reads_only_top_level_records(spark, tmp_path, range_bytes, compressed):
    # Compression level 0 keeps nested gzip members visible in the raw bytes.
    compress = (lambda data: gzip.compress(data, 0)) if compressed else bytes
    blocks = make_adversarial_payloads(compress) * 2
    encoded_records = [
        compress(record(str(i), block)) for i, block in enumerate(blocks)
    ]
    (tmp_path / "with space%.warc").write_bytes(b"".join(encoded_records))
    (tmp_path / "empty.warc").touch()
    records_df = ArchiveReader(spark, tmp_path, range_bytes=range_bytes).records()
    assert records(records_df, "offset", "fields.name", "http_header", "payload") == [
        (sum(map(len, encoded_records[:i])), str(i), None, block)
        for i, block in enumerate(blocks)
    ]


def test_corrupt_files_are_reported_and_require_allow_damage(spark, tmp_path):
    valid_record = record("first", b"x" * 300)
    (tmp_path / "cut.warc").write_bytes(
        valid_record + record("second", record("inner", b"y") * 9)[:-20]
    )
    (tmp_path / "other.txt").write_bytes(b"no archive" + valid_record)
    reader = ArchiveReader(spark, tmp_path, range_bytes=256)
    assert records(reader.damage(), "readable") == [(0,), (len(valid_record),)]
    with pytest.raises(ValueError, match="no valid record at byte"):
        reader.records()
    assert records(reader.records(allow_damage=True), "fields.name") == [("first",)]


def test_pages_round_trip_with_deduplicated_payloads(spark, tmp_path, both_plans):
    texts = [
        *EDGE_CASE_TEXTS,
        record("inner", b"x").decode() * 3,
        "\r\n\r\nends with a break\r\n",
    ]
    pages = [
        (n, "http://a.example/\r\nWARC-Type: x", text) for n, text in enumerate(texts)
    ]
    pages += [(50 + n, None, texts[-2]) for n in range(8)] + [
        pages[4],
        (None, "u", "x"),
    ]
    output_dir = str(tmp_path / "archives")
    write_archives(
        with_conflicting_columns(frame(spark, PAGES_SCHEMA, pages)),
        output_dir,
        records_per_file=3,
    )
    records_df = ArchiveReader(spark, output_dir, range_bytes=100_000).records()

    responses_df = records_df.filter("fields['warc-type'] = 'response'")
    assert {payload for (payload,) in records(responses_df, "payload")} == {
        t.encode() for t in texts[1:]
    }
    assert records_df.filter(
        "fields['warc-type'] = 'revisit' AND length(payload) > 0"
    ).isEmpty()
    assert records(index_pages(records_df)) == [
        *(
            expected_index_row(None, "x", 4),
            expected_index_row(0, None),
            expected_index_row(1, "", 0),
        ),
        *(
            expected_index_row(page_id, texts[page_id])
            for page_id in sorted([4, *range(2, len(texts))])
        ),
        *(expected_index_row(50 + n, texts[-2], len(texts) - 2) for n in range(8)),
    ]


def test_binary_payloads_round_trip_and_skip_deduplication_below_threshold(
    spark, tmp_path
):
    pages = [
        (n, None, payload) for n, payload in enumerate([b"\xff", bytes(range(256))] * 2)
    ]
    pages_df = frame(spark, "page_id INT, url STRING, html BINARY", pages)
    write_archives(pages_df, str(tmp_path / "out"), revisit_from_bytes=2)
    records_df = ArchiveReader(spark, tmp_path / "out").records()
    assert records(records_df, "fields['x-page-id']", "payload") == [
        *((str(page_id), payload) for page_id, _, payload in pages[:3]),
        ("3", b""),
    ]


def test_reads_archives_from_viewfs_mount(spark, tmp_path):
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.archive-test.link./crawl", tmp_path.as_uri())
    output_dir = "viewfs://archive-test/crawl/out"
    write_archives(
        frame(spark, PAGES_SCHEMA, [(1, None, "page"), (2, None, "page")]), output_dir
    )
    index_df = index_pages(ArchiveReader(spark, output_dir).records())
    assert records(index_df) == [
        expected_index_row(1, "page"),
        expected_index_row(2, "page", 1),
    ]


def test_empty_input_produces_no_records(spark, tmp_path):
    write_archives(frame(spark, PAGES_SCHEMA, []), str(tmp_path / "out"))
    assert index_pages(ArchiveReader(spark, tmp_path / "out").records()).isEmpty()


@pytest.mark.parametrize("compress", [bytes, gzip.compress])
def test_reads_header_spanning_multiple_byte_ranges(spark, tmp_path, compress):
    name = random.Random(0).randbytes(600_000).hex()
    (tmp_path / "long.warc").write_bytes(
        compress(record(name, b"x")) + compress(record("a", b"y"))
    )
    records_df = ArchiveReader(spark, tmp_path, range_bytes=300_000).records()
    assert records(records_df, "payload", "fields.name") == [(b"x", name), (b"y", "a")]
