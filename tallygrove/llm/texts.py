"""Executor-side text utilities: Arrow batch chunking, word hashing and letter normalisation."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.types import DataType

from tallygrove.llm.tables import column

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE = ord(" ")

_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 1 << 22

# Keep chunks small: intermediate arrays are tens of times larger than the input text.
_CHUNK_BYTES = 1 << 19
CHUNK_ROWS = 4096

# Constants from the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def sanitise_text(col_name: str) -> Column:
    """Cast a column to string, replacing NULL with "" and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(column(col_name).cast("string")), lit(""))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_KEY, _BATCH_BYTES)


def chunk_slices(values: pa.Array, chunk_size: int = _CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of about ``chunk_size`` bytes or list items, without splitting any value."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    end_offsets = np.cumsum(length_fn(values).fill_null(0).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(values):
        stop_by_size = int(
            np.searchsorted(end_offsets, end_offsets[start] + chunk_size, "right")
        )
        stop = min(stop_by_size, start + CHUNK_ROWS)
        yield slice(start, stop)
        start = stop


def chunked_udf(
    func: Callable[..., pa.Array],
    return_type: DataType | str,
    chunk_size: int = _CHUNK_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` in chunks sized by the first input column."""
    limit_arrow_batch_size(SparkSession.active())

    def apply_in_chunks(*arrays: pa.Array) -> pa.Array:
        chunks = list(chunk_slices(arrays[0], chunk_size)) or [slice(0, 0)]
        results = pa.concat_arrays(
            [func(*(array[chunk] for array in arrays)) for chunk in chunks]
        )
        # Arrow would otherwise retain unused memory, even while this worker is idle.
        pa.default_memory_pool().release_unused()
        return results

    # Mark as nondeterministic so Spark does not re-evaluate the UDF for a filter on its result.
    return arrow_udf(apply_in_chunks, return_type).asNondeterministic()


def cache_per_worker[Source, Tool](
    spark: SparkSession, source: Source, factory: Callable[[Source], Tool]
) -> Callable[[], Tool]:
    """Broadcast a vocabulary or model and return a getter for the object built from it.

    Each worker calls ``factory`` on first use and caches the result.
    """
    broadcast = spark.sparkContext.broadcast({"source": source})

    def get_or_create():
        cache = broadcast.value
        if "tool" not in cache:
            cache["tool"] = factory(cache["source"])
        return cache["tool"]

    return get_or_create


def record(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser, so each output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit hashes of the ASCII-lowercased words, and each text's offset into them."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    joined = b" ".join([b"", *encoded, b" " * 8]).lower()
    data = np.frombuffer(joined, np.uint8)
    is_whitespace = (data == SPACE) | ((data >= 9) & (data <= 13))
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    # Read each word in 8-byte chunks and sum the chunk hashes.
    chunk_offsets = sizes_to_offsets((lengths + 7) >> 3)
    word_indices = offsets_to_parent_indices(chunk_offsets)
    byte_offsets = 8 * (np.arange(len(word_indices)) - chunk_offsets[word_indices])
    sliding_windows = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))
    chunks = sliding_windows[starts[word_indices] + byte_offsets]
    chunks &= _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - byte_offsets, 8)]
    salts = ((lengths[word_indices] << 32) + byte_offsets).view(
        np.uint64
    ) * GOLDEN_GAMMA
    hashes = np.add.reduceat(mix64(chunks ^ salts), chunk_offsets[:-1])
    return hashes, np.searchsorted(
        starts, sizes_to_offsets([len(text) + 1 for text in encoded])
    )


@dataclass(frozen=True)
class Letters:
    """Texts normalised to lowercase code points, with non-letter runs collapsed to one space.

    Every text starts and ends with a space. ``capitals`` holds the number of uppercase letters
    per text, and ``symbols`` the number of characters that are neither letters nor whitespace.
    """

    codes: np.ndarray
    offsets: np.ndarray
    capitals: np.ndarray
    symbols: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Letters":
        padded = [f" {text} " for text in texts.to_pylist()]
        starts = sizes_to_offsets([len(text) for text in padded])[:-1]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(
            np.intp
        )
        counts = np.bincount(code_points, minlength=SPACE + 1)
        lower_map = np.full(len(counts), SPACE, np.uint32)
        is_symbol = np.zeros(len(counts), bool)
        for code_point in np.flatnonzero(counts):
            if (character := chr(code_point)).isalpha():
                lower_map[code_point] = ord(character.lower()[0])
            else:
                is_symbol[code_point] = not character.isspace()
        codes = lower_map[code_points]
        is_letter = codes != SPACE
        keep_mask = is_letter | np.roll(is_letter, 1)
        keep_mask[starts] = True

        def count_per_text(mask: np.ndarray) -> np.ndarray:
            return np.add.reduceat(mask, starts, dtype=np.int64)

        capitals = count_per_text(is_letter & (codes != code_points))
        return cls(
            codes[keep_mask],
            sizes_to_offsets(count_per_text(keep_mask)),
            capitals,
            count_per_text(is_symbol[code_points]),
        )

    @property
    def lengths(self) -> np.ndarray:
        """Return the letter count plus the word count of each text."""
        return np.diff(self.offsets) - 1
