"""Test source mixing targets against iterative reallocation, and check the block schedule."""

import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from pytest import approx

from tallygrove.llm.jobs import mix_sources, plan_mixture
from tallygrove.llm.mixing import SourceMixer, interleave_blocks
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    random_text,
    with_conflicting_columns,
)
from tests.support import data_dir, frame, records

WEIGHTS_SCHEMA = "source STRING, weight DOUBLE"


def reference_allocation(
    sizes: dict, weights: dict, total: float, max_epochs: int
) -> dict:
    capped = {}
    while True:
        uncapped_weight = sum(
            weight for source, weight in weights.items() if source not in capped
        )
        scale = (
            (total - sum(capped.values())) / uncapped_weight if uncapped_weight else 0
        )
        targets = {
            source: scale * weight for source, weight in weights.items()
        } | capped
        newly_capped = {
            s: max_epochs * sizes[s]
            for s, target in targets.items()
            if target > max_epochs * sizes[s]
        }
        if not newly_capped:
            return targets
        capped |= newly_capped


def check_usage(actual: list[tuple], documents: list[tuple]) -> None:
    """Check (id, source, size, source_size, target, taken) rows against the input documents."""
    sizes, taken_by_source = Counter(), Counter()
    for _, text, source in documents:
        sizes[source] += len((text or "").encode().split())
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = reference_allocation(sizes, weights, 1.5 * sizes.total(), 2)
    expected = [
        (doc_id, source, len((text or "").encode().split()))
        for doc_id, text, source in documents
    ]
    assert Counter(row[:3] for row in actual) == Counter(expected)
    for _, source, size, source_size, target, taken in actual:
        assert (source_size, target) == (
            sizes[source],
            approx(targets[source], rel=1e-12),
        )
        assert 0 <= taken <= 2 * size
        taken_by_source[source] += taken
    assert all(
        abs(taken_by_source[source] - target) <= 0.5 + 1e-6
        for source, target in targets.items()
    )


def test_job_meets_source_targets_to_nearest_word(spark):
    folder = data_dir("sf0.01")
    table = pq.read_table(
        f"{folder}/documents.parquet", columns=["doc_id", "text", "source"]
    )
    columns = "doc_id", "source", "size", "source_size", "target", "taken"
    actual = records(mix_sources(spark, folder), *columns)
    check_usage(actual, [tuple(row.values()) for row in table.to_pylist()])


def test_mixing_edge_case_and_duplicate_rows_is_independent_of_partitioning(spark):
    rng = random.Random(0)
    sources = ["hot", "hot", "é", "Z", "\U0001f600", "\uff5e", None]
    rows = [
        (n, random_text(rng, rng.randrange(1, 90)), rng.choice(sources))
        for n in range(80)
    ]
    rows += [(None, text, "odd") for text in EDGE_CASE_TEXTS] + [(99, None, "empty")]
    rows += rows[:9]
    documents = with_conflicting_columns(
        frame(spark, "doc_id BIGINT, text STRING, source STRING", rows)
    )
    mixture = plan_mixture(documents)
    usage_rows = records(mixture.usage())
    check_usage(actual := [row[:-1] for row in usage_rows], rows)
    assert records(plan_mixture(documents.repartition(5, "text")).usage()) == usage_rows

    mixed_df = mixture.documents()
    expected_counts = Counter()
    for doc_id, source, size, *_, taken in actual:
        expected_counts[doc_id, source] += size and int(taken / size + 0.5)
    assert mixed_df.dtypes == documents.dtypes
    assert Counter(records(mixed_df, "doc_id", "source")) == +expected_counts


def test_schedule_follows_van_der_corput_sequence_and_tracks_weights(spark):
    quotas = {None: 1, "a": 700, "b": 0, "c": 250, "d": 90}
    actual = records(
        interleave_blocks(frame(spark, "source STRING, blocks BIGINT", quotas.items()))
    )
    block_sources = [source for source, blocks in quotas.items() for _ in range(blocks)]
    points = (int(f"{slot:011b}"[::-1], 2) for slot in range(2**11))
    expected, counts = [], Counter()
    for source in (
        block_sources[point] for point in points if point < len(block_sources)
    ):
        expected.append((len(expected), source, counts[source]))
        counts[source] += 1
        assert all(
            abs(counts[s] - n * len(expected) / len(block_sources)) < 4
            for s, n in quotas.items()
        )
    assert actual == expected


def test_spans_fill_fixed_size_blocks_and_reshuffle_each_epoch(spark, both_plans):
    rng = random.Random(1)
    sizes = [rng.randrange(1, 30) for _ in range(60)]
    rows = [
        (n, random_text(rng, size), None, "aab_"[n % 4]) for n, size in enumerate(sizes)
    ]
    weights = frame(
        spark,
        WEIGHTS_SCHEMA,
        [("a", 1), ("b", 4), ("b", 5), ("_", None), ("absent", 9)],
    )
    mixer = SourceMixer(frame(spark, DOCUMENTS_SCHEMA, rows))
    mixture = mixer.mix(weights, share=1, max_epochs=3, block_size=16)
    block_lengths = Counter()
    words_read = Counter()
    doc_order = defaultdict(dict)
    for position, block_offset, source, doc_id, epoch, offset, length in records(
        mixture.spans()
    ):
        assert (block_offset, offset) == (
            block_lengths[position],
            words_read[doc_id, epoch],
        )
        block_lengths[position] += length
        words_read[doc_id, epoch] += length
        doc_order[source, epoch][doc_id] = None
    assert sorted(block_lengths) == list(
        range(len(block_lengths))
    ) and block_lengths.total() == sum(sizes)
    assert sum(length != 16 for length in block_lengths.values()) <= 2
    assert set(doc_order) == {("a", 0), ("b", 0), ("b", 1), ("b", 2)}
    assert all(words_read[doc_id, 2] == sizes[doc_id] for doc_id in range(2, 60, 4))
    assert list(doc_order["b", 0]) != list(doc_order["b", 1])
    first_positions = records(
        mixture.usage().filter("taken > 0"), "id", "first_position"
    )
    assert first_positions == records(mixture.spans().groupBy("id").min("position"))


def test_whole_documents_are_written_in_schedule_order(spark, tmp_path):
    rows = [
        (doc_id, "word " * (1 + doc_id % 7), None, "abc"[doc_id % 3])
        for doc_id in range(900)
    ]
    weights = frame(spark, "source STRING, weight INT", [("a", 2), ("b", 1), ("c", 1)])
    mixture = SourceMixer(frame(spark, DOCUMENTS_SCHEMA, rows)).mix(
        weights, max_epochs=2, block_size=16
    )
    words_read = Counter()
    for span in mixture.spans().orderBy("position", "block_offset").collect():
        words_read[span.id, span.epoch] += span.length
    expected = [
        doc_id
        for (doc_id, _), length in words_read.items()
        if 2 * length >= 1 + doc_id % 7
    ]

    mixture.documents().write.parquet(str(tmp_path / "mix"))
    files = [
        pq.read_table(path).to_pydict()
        for path in sorted(tmp_path.glob("mix/*.parquet"))
    ]
    assert (
        len(files) > 1
        and [doc_id for file in files for doc_id in file["doc_id"]] == expected
    )
    assert all(
        0.42 < file["source"].count("a") / len(file["source"]) < 0.58 for file in files
    )


def test_empty_input_returns_empty_mixture(spark):
    mixture = plan_mixture(frame(spark, DOCUMENTS_SCHEMA, []))
    assert mixture.usage().isEmpty() and mixture.documents().isEmpty()
