"""Test the grouped prefix-filter join against brute-force pairwise Jaccard similarity."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tallygrove.llm import jaccard
from tallygrove.llm.jaccard import JaccardJoin, shingle_sets
from tallygrove.llm.overlaps import intersection_sizes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    least_reachable,
    random_text,
    make_texts_df,
    with_conflicting_columns,
    random_words,
)
from tests.support import assert_ordered_rows_equal, frame, records


def shingles(text: str | None, width: int = 5) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def jaccard_similarities(texts: list[str | None], width: int) -> np.ndarray:
    sets = [shingles(text, width) for text in texts]
    return np.array([[len(a & b) / (len(a | b) or 1) for b in sets] for a in sets])


def apply_random_edits(
    rng: random.Random, original: list[str], n_edits: int, replacements: list[str]
) -> str:
    edited = list(original)
    for i in rng.sample(range(len(edited)), n_edits):
        edited[i] = rng.choice(replacements)
    return " ".join(edited[rng.randrange(3) :])


def test_shingle_hashing_preserves_intersection_sizes():
    stem = "abcdefgh" * 3
    texts = [t or "" for t in EDGE_CASE_TEXTS] + ["X", "x x", "É", "é"]
    texts += ["a b c d", "A b\nc  d e f", "b c d e f"]
    texts += [
        f"{stem}x",
        f"x{stem}",
        "a\x00",
        "a",
        "12345678abcdefgh",
        "abcdefgh12345678",
    ]
    hashed = [set(hashes.tolist()) for hashes in shingle_sets(pa.array(texts), 5)]
    unhashed = list(map(shingles, texts))
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in unhashed for b in unhashed
    ]


@pytest.mark.parametrize(("width", "threshold"), [(5, 0.8), (1, 0.6)])
def test_components_and_edges_match_brute_force(spark, width, threshold):
    rng = random.Random(width)
    replacements = random_words(rng, 4)
    passage = random_text(rng, 60)
    template = random_words(rng, 90)
    texts = [
        apply_random_edits(rng, template, rng.randrange(4), replacements)
        for _ in range(90)
    ]
    texts += [f"{random_text(rng, rng.randrange(3, 40))} {passage}" for _ in range(40)]
    for _ in range(25):
        original = random_words(rng, rng.randrange(6, 70))
        texts += [
            apply_random_edits(rng, original, rng.randrange(3), replacements)
            for _ in range(4)
        ]
    texts += [
        " ".join(rng.choices(replacements + template[:5], k=6)) for _ in range(40)
    ]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "LONG text " * 9]
    rng.shuffle(texts)

    similarities = jaccard_similarities(texts, width)
    join = JaccardJoin(make_texts_df(spark, texts), width=width, threshold=threshold)
    sizes = [len(shingles(text, width)) for text in texts]
    expected = zip(range(len(texts)), sizes, least_reachable(similarities >= threshold))
    assert records(join.classes()) == list(expected)
    canonical_ids = [
        n for n, min_id in enumerate(least_reachable(similarities == 1)) if n == min_id
    ]
    pairs = [
        (a, b, float(similarities[a, b]))
        for a in canonical_ids
        for b in canonical_ids
        if a < b
    ]
    assert_ordered_rows_equal(
        records(join.links()), [pair for pair in pairs if pair[2] >= threshold]
    )


@pytest.mark.parametrize(("n_left", "n_right"), [(70, 90), (1, 1), (0, 3), (3, 0)])
def test_intersection_sizes_are_exact_for_frequent_and_rare_items(n_left, n_right):
    rng = random.Random(n_left)
    sets = [
        {
            *rng.sample(range(-700, 0), rng.randrange(700)),
            *rng.sample(range(9000), i % 7 * 40),
        }
        for i in range(n_left + n_right)
    ]
    list_array = pa.array(map(list, sets), pa.list_(pa.int64()))
    actual = intersection_sizes(list_array[:n_left], list_array[n_left:])
    assert actual.tolist() == [
        [len(a & b) for b in sets[n_left:]] for a in sets[:n_left]
    ]


def make_template_variants(
    rng: random.Random, template: list[str], count: int, n_edits: int
) -> list[str]:
    fillers = [f"filler{i}" for i in range(count * n_edits)]
    return [apply_random_edits(rng, template, n_edits, fillers) for _ in range(count)]


@pytest.fixture
def tiles(monkeypatch) -> list:
    """Capture every DataFrame of shingle sets returned by `JaccardJoin._tiles`."""
    captured, original = [], JaccardJoin._tiles

    def capture_tiles(*args):
        captured.append(original(*args))
        return captured[-1]

    monkeypatch.setattr(JaccardJoin, "_tiles", capture_tiles)
    return captured


def test_blocking_preserves_components_with_many_near_threshold_pairs(
    spark, tiny_limits, tiles, monkeypatch
):
    rng = random.Random(3)
    template_a = random_words(rng, 100)
    template_b = random_words(rng, 160)
    texts = make_template_variants(rng, template_a, 250, 2) + make_template_variants(
        rng, template_b, 200, 3
    )
    texts += make_template_variants(rng, template_a[:90] + template_b[:12], 100, 1)
    monkeypatch.setattr(jaccard, "_BLOCK_SETS", 40)
    # Disable the `_leader_links` fast path so every edge must come from block or pair comparisons.
    empty_df = frame(spark, "node BIGINT, other BIGINT", [])
    monkeypatch.setattr(JaccardJoin, "_leader_links", lambda _: empty_df)

    expected = least_reachable(jaccard_similarities(texts, 5) >= 0.8)
    result_df = JaccardJoin(make_texts_df(spark, texts)).classes()
    assert records(result_df, "id", "component_id") == list(enumerate(expected))
    assert 100 < len(set(expected)) < 450
    assert tiles[0].filter("low < high").select("low", "high").distinct().count() > 10


def test_templated_texts_are_shuffled_per_block_not_per_pair(spark, tiles):
    rng = random.Random(4)
    texts = make_template_variants(rng, random_words(rng, 300), 4000, 7)
    result_df = JaccardJoin(make_texts_df(spark, texts)).classes()
    assert result_df.select("component_id").distinct().count() > 3500
    assert 1000 < tiles[0].count() < 10 * len(texts)


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(14)]
    texts = [" ".join(words[:length]) for length in (14, 12)] + [" ".join(words[3:])]
    result_df = JaccardJoin(make_texts_df(spark, texts)).classes()
    assert records(result_df) == [(0, 10, 0), (1, 8, 0), (2, 7, 2)]


def test_keeps_one_row_per_component_with_null_or_duplicate_ids_and_extra_columns(
    spark, both_plans
):
    first, second, third = (random_text(random.Random(seed), 50) for seed in range(3))
    rows = [
        (4, first),
        (4, first),
        (None, first),
        (7, f"{first} more"),
        (4, second),
        (9, second),
    ]
    rows += [(None, third), (None, third), (1, None), (1, None), (2, " ")]
    documents = with_conflicting_columns(
        frame(spark, "doc_id BIGINT, text STRING", rows)
    )
    join = JaccardJoin(documents)
    deduplicated_df = join.deduplicated()
    assert deduplicated_df.dtypes == documents.dtypes
    assert records(deduplicated_df, "doc_id", "text", "_key_0") == [
        (*row, "mine") for row in [(None, third), (1, None), (1, None), (2, " ")]
    ] + sorted([(4, first, "mine"), (4, second, "mine")])
    assert records(join.classes(), "id", "component_id") == [
        *[(None, None), (None, None), (None, 4), (1, 1), (1, 1), (2, 2)],
        *[(4, 4), (4, 4), (4, 4), (7, 4), (9, 4)],
    ]


def test_empty_input_returns_no_components(spark):
    join = JaccardJoin(make_texts_df(spark, []))
    assert join.classes().isEmpty() and join.deduplicated().isEmpty()
