"""Document-level text statistics used by quality filters."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    unhex,
)

from tallygrove.llm.tables import column, scratch_table
from tallygrove.llm.texts import WORD_PATTERN, sanitise_text
from tallygrove.operators.frames import aggregate, with_expressions
from tallygrove.operators.joins import join_lookup

# Characters that are left over from markup, and rare in prose.
MARKUP_PATTERN = r"[#$%&*|]"


@contextmanager
def text_signals(
    documents: DataFrame,
    part: Column,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> Iterator[DataFrame]:
    """Yield a narrow table with one row of signals per document, valid until the context exits.

    The columns are ``id``, ``part``, ``n_words``, ``n_distinct_words``, ``n_characters``,
    ``n_capitals`` (A to Z), ``has_markup`` and ``is_copy``, which is true if any document with a
    smaller id has the same text. Texts are read once and never shuffled; duplicates are detected
    by SHA-256 digest.

    NULL text is treated as empty. Rows with the same id are not duplicates of each other, and rows
    with a NULL id are excluded from duplicate detection. No other column is read, and empty input
    returns no rows.
    """
    texts = documents.select(
        column(id_column).alias("id"),
        part.alias("part"),
        sanitise_text(text_column).alias("text"),
    )
    text_stats = texts.withColumn(
        "words", regexp_extract_all("text", lit(WORD_PATTERN), 0)
    ).select(
        *("id", "part"),
        size("words").cast("long").alias("n_words"),
        size(array_distinct("words")).cast("long").alias("n_distinct_words"),
        length("text").cast("long").alias("n_characters"),
        length(regexp_replace("text", "[^A-Z]+", "")).cast("long").alias("n_capitals"),
        col("text").rlike(MARKUP_PATTERN).alias("has_markup"),
        unhex(sha2("text", 256)).alias("digest"),
    )
    with scratch_table(text_stats) as signals:
        groups = aggregate(
            signals, ["digest"], "min(id) AS first_id", "max(id) AS last_id"
        )
        duplicate_groups = groups.filter("first_id < last_id").drop("last_id")
        joined = join_lookup(signals, duplicate_groups, ["digest"], "left")
        yield with_expressions(joined, is_copy="(id > first_id) IS TRUE").drop(
            "digest", "first_id"
        )
