"""Byte-level BPE with a finite-state transducer encoder and a streaming decoder."""

import base64
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import BinaryType

from tallygrove.llm.splitting import RegexSplitter
from tallygrove.llm.tables import column, flatten_struct
from tallygrove.llm.texts import (
    sizes_to_offsets,
    cache_per_worker,
    chunked_udf,
    record,
    sanitise_text,
)
from tallygrove.llm.transducer import TOKEN_ID_DTYPE, Transducer, concat_byte_runs
from tallygrove.llm.utf8 import Utf8StreamDecoder
from tallygrove.validation import require

# Pre-tokenisation regex used by public byte-level vocabularies. Each piece is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# UDF chunk size in bytes. Duplicate pieces within a chunk are encoded only once.
_TEXT_BYTES = 1 << 23

# Number of tokens decoded per chunk.
_DECODED_TOKENS = 1024


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a rank file with one Base64 token and rank per line. The rank is also the token id."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


class Vocabulary:
    """BPE ranks and a split pattern. Lookup tables are built lazily and cached per process."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        require(
            all(bytes([byte]) in ranks for byte in range(256)),
            "every byte must be a token",
        )
        self.ranks, self.pattern = ranks, pattern
        self._splitter = RegexSplitter(pattern)

    @cached_property
    def _transducer(self) -> Transducer:
        return Transducer(self.ranks)

    @cached_property
    def _tokens(self) -> pa.Array:
        id_to_token = {rank: token for token, rank in self.ranks.items()}
        unknown_token = "\N{REPLACEMENT CHARACTER}".encode()
        return pa.array(
            [id_to_token.get(i, unknown_token) for i in range(max(id_to_token) + 2)]
        )

    def encode(self, texts: Sequence[str]) -> pa.Array:
        """Encode each text as packed token ids. Special tokens are treated as plain text."""
        pieces_per_text = self._splitter.split(texts)
        pieces = (
            pa.chunked_array(pieces_per_text, pa.binary())
            .combine_chunks()
            .dictionary_encode()
        )
        ids = self._transducer.encode_all(pieces.dictionary)
        return concat_byte_runs(
            ids.take(pieces.indices), list(map(len, pieces_per_text))
        )

    def decode_stream(self, chunks: Iterable[np.ndarray]) -> Iterator[str]:
        """Yield the complete characters decoded from each chunk of ids, then flush the remainder.

        Unknown ids and invalid UTF-8 are replaced with U+FFFD.
        """
        decoder = Utf8StreamDecoder()
        tokens = self._tokens
        for chunk in chunks:
            chunk_tokens = tokens.take(
                np.minimum(np.asarray(chunk).astype(TOKEN_ID_DTYPE), len(tokens) - 1)
            )
            yield decoder.feed(
                bytes(chunk_tokens.buffers()[2][: chunk_tokens.total_values_length])
            )
        yield decoder.finish()

    def decode(self, ids: np.ndarray) -> str:
        starts = range(0, len(ids), _DECODED_TOKENS)
        return "".join(
            self.decode_stream(ids[start : start + _DECODED_TOKENS] for start in starts)
        )


def _encode_batch(
    vocabulary: Vocabulary, texts: pa.Array, packed: bool
) -> tuple[pa.Array, np.ndarray]:
    """Return the token ids and token count for each text."""
    ids = vocabulary.encode(texts.to_pylist())
    counts = (
        pc.binary_length(ids).to_numpy().astype(np.int64) // TOKEN_ID_DTYPE.itemsize
    )
    if not packed:
        flat_ids = np.frombuffer(b"".join(ids.to_pylist()), TOKEN_ID_DTYPE).astype(
            np.int32
        )
        ids = pa.ListArray.from_arrays(sizes_to_offsets(counts), flat_ids)
    return ids, counts


def _decode_batch(vocabulary: Vocabulary, ids: pa.Array) -> pa.Array:
    if pa.types.is_list(ids.type):
        end_offsets = np.cumsum(pc.list_value_length(ids).fill_null(0).to_numpy())
        id_arrays = np.split(ids.flatten().fill_null(-1).to_numpy(), end_offsets)[:-1]
    else:
        id_arrays = [
            np.frombuffer(packed or b"", TOKEN_ID_DTYPE) for packed in ids.to_pylist()
        ]
    return pa.array(list(map(vocabulary.decode, id_arrays)), pa.string())


def _ids_type(packed: bool) -> str:
    return "BINARY" if packed else "ARRAY<INT>"


class BytePairCodec:
    """Encodes and decodes a column of a batch or streaming DataFrame without a shuffle.

    Token ids are stored as an array, or as little-endian uint32 bytes if ``packed`` is set. NULL
    text produces no tokens. The ranks are broadcast once, so each worker reuses and extends its
    transducer across tasks. Rows are processed independently, output columns overwrite input
    columns with the same name, and empty input produces no rows.
    """

    def __init__(self, spark: SparkSession, vocabulary: Vocabulary):
        build_vocabulary = partial(Vocabulary, pattern=vocabulary.pattern)
        self._vocabulary = cache_per_worker(spark, vocabulary.ranks, build_vocabulary)

    def _function(self, func: Callable, return_type: str) -> Callable[..., Column]:
        get_vocabulary = self._vocabulary
        return chunked_udf(
            lambda values: func(get_vocabulary(), values), return_type, _TEXT_BYTES
        )

    def encode(
        self, df: DataFrame, text_column: str = "text", *, packed: bool = False
    ) -> DataFrame:
        """Tokenise the text column and add the result as ``token_ids``."""

        def encode_texts(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
            return _encode_batch(vocabulary, texts, packed)[0]

        encode_udf = self._function(encode_texts, _ids_type(packed))
        return df.withColumn("token_ids", encode_udf(sanitise_text(text_column)))

    def decode(self, df: DataFrame, ids_column: str = "token_ids") -> DataFrame:
        """Decode each row's token ids into a ``decoded`` column. NULL decodes to an empty string.

        NULL elements, unknown ids and invalid UTF-8 are replaced with U+FFFD.
        """
        ids = column(ids_column)
        if not isinstance(df.select(ids).schema[0].dataType, BinaryType):
            ids = ids.try_cast("ARRAY<INT>")
        return df.withColumn("decoded", self._function(_decode_batch, "STRING")(ids))

    def round_trip(
        self, df: DataFrame, text_column: str = "text", *, packed: bool = False
    ) -> DataFrame:
        """Encode and decode in one pass.

        Replaces the text column with ``token_ids``, ``n_tokens``, the ``decoded`` text, and a
        ``lossless`` flag indicating whether the decoded text matches the input.
        """

        def round_trip_batch(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
            ids, counts = _encode_batch(vocabulary, texts, packed)
            decoded = _decode_batch(vocabulary, ids)
            is_lossless = pc.equal(decoded, texts)
            return record(
                token_ids=ids, n_tokens=counts, decoded=decoded, lossless=is_lossless
            )

        schema = f"token_ids {_ids_type(packed)}, n_tokens BIGINT, decoded STRING, lossless BOOLEAN"
        result = self._function(round_trip_batch, schema)(sanitise_text(text_column))
        return flatten_struct(df, result, replacing=text_column)
