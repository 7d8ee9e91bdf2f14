"""Token counting with a persistent cache to avoid encoding the same content twice.

The cache is a Parquet table of counts, keyed by a digest of the normalised content and a digest
of the tokenizer's version. A run joins its digests to the cache, encodes one text for each
distinct cache miss, and appends the new counts. Texts are shuffled only if there are misses.
"""

import hashlib
import os
from dataclasses import dataclass
from functools import partial
from importlib import metadata
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    stack,
    trim,
    unhex,
)

from tallygrove.llm.tables import unused_column_name, materialise, flatten_struct
from tallygrove.llm.texts import (
    sizes_to_offsets,
    cache_per_worker,
    chunk_slices,
    chunked_udf,
    sanitise_text,
)
from tallygrove.operators.frames import aggregate
from tallygrove.validation import require_choice
from tallygrove.workspace import FileSystemClient

_LIBRARY_BY_SUFFIX = {".json": "tokenizers", ".model": "sentencepiece"}
_CACHE_SCHEMA = "tokenizer BINARY, content BINARY, n_tokens BIGINT"

# The chunk size for splitting text into words, and the size limit of each worker's word cache.
_TEXT_BYTES = 1 << 23
_WORD_CACHE_BYTES = 1 << 24


@dataclass(frozen=True)
class Tokenizer:
    """A serialised tokenizer model and the library that loads it.

    Set ``by_word`` only if the tokenizer drops whitespace and never merges across it. Texts that
    differ only in ASCII whitespace then share a cache entry, and workers cache per-word token
    counts, which is several times faster.
    """

    library: str
    model: bytes
    by_word: bool = False

    @classmethod
    def from_file(cls, path: str | Path, *, by_word: bool = False) -> "Tokenizer":
        """Load a ``.json`` or ``.model`` file. Executors do not need access to the path."""
        require_choice("kind of tokenizer file", Path(path).suffix, _LIBRARY_BY_SUFFIX)
        return cls(
            _LIBRARY_BY_SUFFIX[Path(path).suffix], Path(path).read_bytes(), by_word
        )

    @property
    def version(self) -> bytes:
        """A digest of the library, its version, ``by_word`` and the model, used in cache keys."""
        settings = f"{self.library} {metadata.version(self.library)} {self.by_word}\n"
        return hashlib.sha256(settings.encode() + self.model).digest()

    def normalised(self, text: Column) -> Column:
        """Collapse and trim whitespace if it cannot affect the token count (``by_word``)."""
        if not self.by_word:
            return text
        return trim(regexp_replace(text, r"[\x20\x09-\x0D]+", " "))


class _LoadedTokenizer:
    """Counts tokens without truncation, padding or added special tokens, with a per-word cache."""

    def __init__(self, library: str, model: bytes):
        self._words = pa.array([], pa.string())
        self._word_counts = np.zeros(0, np.int64)
        if library == "sentencepiece":
            processor = sentencepiece.SentencePieceProcessor(model_proto=model)
            self._encode = partial(processor.encode, num_threads=1)
        else:
            # Disable tokenizer parallelism because Spark already runs a task on every core.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            tokenizer = tokenizers.Tokenizer.from_buffer(model)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            self._encode = partial(
                tokenizer.encode_batch_fast, add_special_tokens=False
            )

    def count_whole(self, texts: pa.Array) -> np.ndarray:
        counts = np.zeros(len(texts), np.int64)
        for chunk in chunk_slices(texts):
            counts[chunk] = list(map(len, self._encode(texts[chunk].to_pylist())))
        return counts

    def count_by_word(self, texts: pa.Array) -> np.ndarray:
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        cumulative_counts = sizes_to_offsets(
            self._count_words(words.dictionary)[words.indices]
        )
        return np.diff(cumulative_counts[word_lists.offsets])

    def _count_words(self, words: pa.Array) -> np.ndarray:
        counts = np.full(len(words), -1)
        indices = pc.index_in(self._words, words)
        counts[indices.drop_null().to_numpy()] = self._word_counts[
            np.asarray(indices.is_valid())
        ]
        is_miss = counts < 0
        counts[is_miss] = self.count_whole(words.filter(is_miss))
        if self._words.nbytes < _WORD_CACHE_BYTES:
            self._words = pa.concat_arrays([self._words, words.filter(is_miss)])
            self._word_counts = np.append(self._word_counts, counts[is_miss])
        else:
            self._words, self._word_counts = words, counts
        return counts


class TokenCounter:
    """Counts tokens using the cache in ``cache_dir``, which multiple tokenizers can share."""

    def __init__(self, spark: SparkSession, tokenizer: Tokenizer, cache_dir: str):
        self._spark = spark
        self._tokenizer = tokenizer
        self._folder = str(cache_dir)
        self._version = lit(tokenizer.version)

    def _cached(self) -> DataFrame:
        """Read this tokenizer's cache entries. Concurrent runs may have written duplicates."""
        paths = (
            [self._folder]
            if FileSystemClient(self._spark, self._folder).names(self._folder)
            else []
        )
        cache = self._spark.read.schema(_CACHE_SCHEMA).parquet(*paths)
        return cache.filter(col("tokenizer") == self._version).drop("tokenizer")

    def _append(self, misses: DataFrame) -> None:
        tokenizer = self._tokenizer
        by_word = self._tokenizer.by_word
        load_tokenizer = partial(_LoadedTokenizer, tokenizer.library)
        get_tokenizer = cache_per_worker(self._spark, tokenizer.model, load_tokenizer)

        def count_tokens(texts: pa.Array) -> pa.Array:
            count_fn = (
                get_tokenizer().count_by_word
                if by_word
                else get_tokenizer().count_whole
            )
            return pa.array(count_fn(texts))

        counts = chunked_udf(count_tokens, "BIGINT", _TEXT_BYTES)("text").alias(
            "n_tokens"
        )
        entries = misses.select(self._version.alias("tokenizer"), "content", counts)
        entries.write.mode("append").parquet(self._folder)

    def _look_up(self, digests: DataFrame, texts: DataFrame) -> DataFrame:
        """Encode and cache any misses, then return an ``outcome`` per ``content`` digest."""
        misses = materialise(digests.join(self._cached(), "content", "anti"))
        if not misses.isEmpty():
            # Deduplicate before the shuffle. If there are few misses, Spark filters to them first.
            self._append(
                texts.dropDuplicates(["content"]).join(misses, "content", "semi")
            )
        entries = self._cached().join(digests, "content", "semi")
        combined = entries.unionByName(misses, allowMissingColumns=True)
        agg_exprs = (
            "min(n_tokens) AS n_tokens, every(n_tokens IS NOT NULL) AS cache_hit"
        )
        return materialise(
            aggregate(combined, ["content"], f"struct({agg_exprs}) AS outcome")
        )

    def count(self, documents: DataFrame, text_column: str = "text") -> DataFrame:
        """Replace the text column with ``n_bytes``, ``n_tokens`` and ``cache_hit``.

        NULL text has zero bytes and tokens. ``cache_hit`` is true if the count was cached before
        this call. Duplicate rows are preserved but encoded only once. The output columns
        overwrite existing columns with the same names. Empty input returns no rows.
        """
        text = sanitise_text(text_column)
        join_key = unused_column_name(documents, "content")
        content_digest = unhex(sha2(self._tokenizer.normalised(text), 256))
        new_columns = {
            join_key: content_digest,
            "n_bytes": octet_length(text).cast("long"),
        }
        rows = materialise(documents.withColumns(new_columns).drop(text_column))
        # The stack generator prevents Spark from rehashing each text for the join.
        texts = documents.select(
            stack(lit(1), content_digest, text).alias("content", "text")
        )
        outcomes = self._look_up(
            rows.select(join_key).toDF("content").distinct(), texts
        )
        outcome_column = unused_column_name(rows, "outcome")
        joined = rows.join(outcomes.toDF(join_key, outcome_column), join_key).drop(
            join_key
        )
        return flatten_struct(joined, col(outcome_column), replacing=outcome_column)
