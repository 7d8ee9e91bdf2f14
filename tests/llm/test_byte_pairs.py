"""Test the BPE transducer against tiktoken, and the streaming UTF-8 decoder against Python's."""

import random
from itertools import accumulate, batched

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tallygrove.llm.byte_pairs import (
    SPLIT_PATTERN,
    BytePairCodec,
    Vocabulary,
    read_ranks,
)
from tallygrove.llm.splitting import RegexSplitter
from tallygrove.llm.transducer import Transducer
from tallygrove.llm.utf8 import Utf8StreamDecoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    random_text,
    make_texts_df,
    vocabulary_file,
    with_conflicting_columns,
)
from tests.support import frame, physical_plan, records

BYTE_VOCABULARY = {bytes([byte]): byte for byte in range(256)}
EDGE_BYTES = b"a\x80\x90\xa0\xbf\xc2\xe0\xed\xef\xf0\xf4\xff"

deterministic_settings = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)


def library(ranks: dict) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def unpacked(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary(read_ranks(vocabulary_file("byte_bpe_multi_50k.tiktoken")))


@pytest.fixture(scope="module")
def expected(vocabulary):
    return library(vocabulary.ranks).encode_ordinary


@deterministic_settings
@given(st.text() | st.text(" \n\t\x1c\x85'sa1.é日") | st.text("-= .", min_size=50))
def test_encoding_matches_tiktoken_and_round_trips(vocabulary, expected, text):
    ids = unpacked(vocabulary.encode([text])[0].as_py())
    assert ids == expected(text)
    assert "".join(vocabulary.decode_stream([token_id] for token_id in ids)) == text


def test_pretokenization_matches_tiktoken_across_unicode(vocabulary, expected):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x110000, 16),
    ]
    texts = [
        "".join(f"{chr(cp)}'s" for cp in batch) for batch in batched(code_points, 8)
    ]
    assert list(map(unpacked, vocabulary.encode(texts).to_pylist())) == list(
        map(expected, texts)
    )


@pytest.mark.parametrize("kind", [r"\p{L}", r"\p{N}", r"\s"])
def test_character_classes_match_tiktoken_for_all_code_points(kind):
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    reference = tiktoken.Encoding(
        "", pat_str=kind, mergeable_ranks=BYTE_VOCABULARY, special_tokens={}
    )
    (actual,) = RegexSplitter(kind).split([all_chars])
    assert b"".join(actual.to_pylist()) == bytes(reference.encode_ordinary(all_chars))


def test_encoding_many_long_pieces_without_spaces_matches_tiktoken(
    vocabulary, expected
):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("日本語の文字中国人是不了", k=rng.randrange(90)))
        for _ in range(1500)
    ]
    assert list(map(unpacked, vocabulary.encode(texts).to_pylist())) == list(
        map(expected, texts)
    )


@pytest.mark.parametrize("seed", range(20))
def test_encoding_matches_tiktoken_with_random_vocabularies_and_small_table_limits(
    seed,
):
    """Cover randomly ordered ranks, including tokens that no merge can produce."""
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 6))) for _ in range(40)
    )
    ranks = BYTE_VOCABULARY | {token: rank for rank, token in enumerate(tokens, 256)}
    transducer = Transducer(ranks, limit=50 + 1000 * (seed % 2))
    encode = library(ranks).encode
    for _ in range(2):
        pieces = [bytes(rng.choices(b"ab", k=length)) for length in range(70)]
        actual = transducer.encode_all(pa.array(pieces)).to_pylist()
        assert list(map(unpacked, actual)) == [
            encode(piece.decode()) for piece in pieces
        ]


def test_long_word_has_bounded_lookahead_and_state_count(vocabulary, expected):
    transducer = Transducer(vocabulary.ranks)
    word = "internationalisation" * 2000 + "a" * 9001
    assert unpacked(transducer.encode(word.encode())) == expected(word)
    states = set(
        accumulate(word.encode(), lambda *args: transducer.arc(*args)[0], initial=b"")
    )
    assert len(states) < 100 and max(map(len, states)) < 40


@deterministic_settings
@given(st.lists(st.lists(st.sampled_from(EDGE_BYTES)).map(bytes)))
def test_stream_decoding_is_independent_of_chunk_boundaries(chunks):
    decoder = Utf8StreamDecoder()
    text = "".join(map(decoder.feed, chunks)) + decoder.finish()
    assert text == b"".join(chunks).decode(errors="replace")


def test_stream_decoder_emits_character_on_its_last_byte():
    decoder = Utf8StreamDecoder()
    emitted = [decoder.feed(bytes([byte])) for byte in "a😀é".encode()]
    assert emitted == ["a", "", "", "", "😀", "", "é"]


@pytest.mark.parametrize("packed", [False, True])
def test_dataframe_round_trips_without_shuffle(spark, vocabulary, expected, packed):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        random_text(random.Random(0), 3000, "cc"),
    ]
    df = with_conflicting_columns(make_texts_df(spark, texts))
    codec = BytePairCodec(spark, vocabulary)
    result_df = codec.decode(codec.encode(df, packed=packed))
    assert result_df.columns == [*df.columns, "token_ids", "decoded"]
    assert "Exchange" not in physical_plan(result_df)
    for text, (_, ids, decoded) in zip(
        texts, records(result_df, "doc_id", "token_ids", "decoded")
    ):
        assert (unpacked(ids) if packed else ids, decoded) == (
            expected(text or ""),
            text or "",
        )
    assert codec.decode(codec.encode(df.limit(0), packed=packed)).isEmpty()


def test_undecodable_ids_become_replacement_characters(spark):
    df = frame(
        spark, "token_ids ARRAY<BIGINT>", [(None,), ([97, None, -5, 2**40, 0xC3],)]
    )
    result_df = BytePairCodec(spark, Vocabulary(BYTE_VOCABULARY)).decode(df)
    assert records(result_df, "decoded") == [("",), ("a" + "\ufffd" * 4,)]
