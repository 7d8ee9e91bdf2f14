"""Tests for cached token counts against the reference tokenizer libraries."""

import random
import shutil

import pytest
import sentencepiece
import tokenizers

from tallygrove.llm.token_counts import TokenCounter, Tokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    random_text,
    make_texts_df,
    vocabulary_file,
    with_conflicting_columns,
)
from tests.support import records


def library(name: str):
    path = str(vocabulary_file(name))
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False)


def make_token_counter(
    spark, cache_dir, name: str = "word_bpe_49k.json", by_word: bool = True
) -> TokenCounter:
    return TokenCounter(
        spark, Tokenizer.from_file(vocabulary_file(name), by_word=by_word), cache_dir
    )


@pytest.fixture(scope="module")
def shared_cache(tmp_path_factory):
    return tmp_path_factory.mktemp("counts")


@pytest.mark.parametrize(
    ("name", "by_word"),
    [
        ("word_bpe_49k.json", True),
        ("byte_bpe_50k.json", False),
        ("piece_bpe_32k.model", False),
    ],
)
def test_counts_match_reference_library_with_shared_cache(
    spark, shared_cache, name, by_word
):
    texts = [
        *EDGE_CASE_TEXTS,
        "x",
        "a \u0301b<|startoftext|> 's",
        random_text(random.Random(0), 500, "bb"),
    ]
    texts_df = with_conflicting_columns(make_texts_df(spark, texts))
    encode = library(name)
    result_df = make_token_counter(spark, shared_cache, name, by_word).count(texts_df)
    assert set(result_df.columns) == set(texts_df.columns) - {"text"} | {
        "n_bytes",
        "cache_hit",
    }
    assert records(
        result_df, "doc_id", "n_bytes", "n_tokens", "cache_hit", "_content_0"
    ) == [
        (doc_id, len((text or "").encode()), len(encode(text or "")), False, "mine")
        for doc_id, text in enumerate(texts)
    ]


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, tmp_path):
    def count_tokens(*texts: str) -> tuple[list, int]:
        result_df = make_token_counter(spark, tmp_path).count(
            make_texts_df(spark, texts)
        )
        cache_size = spark.read.parquet(str(tmp_path)).count()
        return [
            row[1:] for row in records(result_df, "doc_id", "n_tokens", "cache_hit")
        ], cache_size

    first_run = count_tokens("one two", "one two", " one\n two ", "three")
    assert first_run == ([(2, False)] * 3 + [(1, False)], 2)
    assert count_tokens("one\ttwo", "four five six") == ([(2, True), (3, False)], 3)
    # Simulate concurrent runs, which can write duplicate cache entries.
    for part_file in list(tmp_path.glob("*.parquet")):
        shutil.copy(part_file, part_file.with_stem(f"again-{part_file.stem}"))
    assert count_tokens("three", "one two") == ([(1, True), (2, True)], 6)
    assert count_tokens() == ([], 6)
