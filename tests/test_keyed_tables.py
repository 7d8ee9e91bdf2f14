"""Tests for keyed table upserts, deletes and lookups, and the sort keys used to store state."""

import datetime as dt

import numpy as np
import pytest

from tallygrove.operators.sort_keys import with_sort_key
from tallygrove.settings import session_settings
from tallygrove.sources import snapshots
from tallygrove.sources.keyed import KeyedTable, KeySet
from tallygrove.sources.snapshots import SnapshotFolder
from tests.support import NAN, frame, records


@pytest.mark.parametrize("compacted_parts", [2, 16])
def test_reads_reflect_latest_change_per_key(
    spark, tmp_path, monkeypatch, compacted_parts
):
    monkeypatch.setattr(snapshots, "_COMPACTED_PARTS", compacted_parts)
    changes = [
        ("upsert", [(None, "a"), (1, "a"), (1, "b"), (2, "a"), (3, "a")]),
        ("upsert", [(1, "c")]),
        ("remove", [(2, "a"), (3, "a")]),
        ("upsert", [(None, "d"), (None, "d")]),
        ("upsert", [(3, "e")]),
        ("upsert", []),
    ]
    for operation, rows in changes:
        table = KeyedTable(SnapshotFolder(spark, tmp_path), "letters", ["k"])
        with table.store.transaction():
            getattr(table, operation)(frame(spark, "k BIGINT, letter STRING", rows))
    result_df = SnapshotFolder(spark, tmp_path).read("letters")
    assert records(result_df) == [(None, "d"), (None, "d"), (1, "c"), (3, "e")]
    lookup_keys = KeySet(frame(spark, "k INT", [(None,), (2,), (3,)]), ["k"])
    assert records(table.lookup(lookup_keys)) == [(None, "d"), (None, "d"), (3, "e")]
    assert len(table.stored.paths) <= 3


def test_selective_lookup_scans_few_pages(spark, tmp_path):
    table = KeyedTable(SnapshotFolder(spark, tmp_path), "numbers", ["id"])
    table.append(spark.range(0, 400_000, 1, 1))
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result_df = table.lookup(KeySet(spark.range(0, 400_000, 16_000), ["id"]))
        assert len(result_df.collect()) == 25
    scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 26_000


def test_sort_key_of_double_encodes_its_bit_pattern(spark):
    powers = np.ldexp(1.0, np.arange(-1074, 1024))
    random_values = (
        np.random.default_rng(0).integers(0, 0x7FF << 52, 5000).view(np.float64)
    )
    edge_cases = (
        np.nextafter(powers, 0),
        powers,
        np.nextafter(powers, np.inf),
        powers * 2**0.5,
    )
    magnitudes = np.concatenate(
        [*edge_cases, random_values, [np.finfo(float).max, np.inf]]
    )
    values = [*magnitudes.tolist(), *(-magnitudes).tolist(), NAN, None]
    patterns = magnitudes.view(np.int64).tolist()
    expected = [
        f"{2**63 + sign * bits:016X}" for sign in (1, -1) for bits in patterns
    ] + ["--"] * 2
    keyed_df = with_sort_key(
        frame(spark, "n INT, x DOUBLE", list(enumerate(values))), "key", ["x"]
    )
    assert records(keyed_df, "n", "key") == list(enumerate(expected))


@pytest.mark.parametrize(
    ("data_type", "rising"),
    [
        ("BIGINT", [-(2**63), -1, 0, 15, 16, 2**63 - 1]),
        ("STRING", ["", "\0", "\0\0", "\1", "a", "a\0", "ab", "é", "\U0001f600"]),
        ("BOOLEAN", [False, True]),
        ("DATE", [dt.date(1900, 1, 1), dt.date(2026, 1, 1)]),
        (
            "TIMESTAMP",
            [dt.datetime(1960, 1, 1), dt.datetime(1960, 1, 1, microsecond=1)],
        ),
        (
            "TIMESTAMP_NTZ",
            [dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 1, microsecond=1)],
        ),
    ],
)
def test_composite_sort_keys_preserve_lexicographic_order(spark, data_type, rising):
    pairs = [(first, second) for first in [None, *rising] for second in [None, *rising]]
    indexed_rows = [(index, *pair) for index, pair in enumerate(pairs)]
    df = frame(spark, f"n INT, a {data_type}, b {data_type}", indexed_rows)
    keys = [key for _, key in records(with_sort_key(df, "key", ["a", "b"]), "n", "key")]
    assert all(
        low < high and not high.startswith(low) for low, high in zip(keys, keys[1:])
    )
