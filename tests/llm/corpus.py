"""Synthetic texts and vectors for tests, plus columns for testing name collisions in operators."""

import os
import random
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tests.support import NAN, frame

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"

# Synthetic languages: two in Latin script and one in Greek script.
SYLLABLES = {
    "aa": "ka ki ku ta to mi mo na ri sa yo".split(),
    "bb": "sch ein ung ber ge zü lich kt pf ö".split(),
    "cc": "λο γα μη τε ος πι νυ δω".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "12345 ...",
    "x",
    "\x00nul \x1c\x85\xa0\u2028 İß e\u0301 \U0001f600\U0001f600 日本語",
    "it's  <|endoftext|> we'LL\n\n",
    "a" * 30_000,
    "long text " * 30_000,
]

INVALID_VECTORS = [
    None,
    [],
    [0.0] * 8,
    [None, *[1.0] * 7],
    [NAN] * 8,
    [float("inf")] * 8,
]

# Column names that the operators use internally.
_CONFLICTING_COLUMNS = (
    "id size vector cell node digest score count n_tokens component identity row weight "
    "_record_0 _identity_0 _content_0 _key_0 _group"
).split()


def random_words(rng: random.Random, n_words: int, language: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def random_text(rng: random.Random, n_words: int, language: str = "aa") -> str:
    return " ".join(random_words(rng, n_words, language))


def make_texts_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return frame(spark, "doc_id BIGINT, text STRING", list(enumerate(texts)))


def make_vectors_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    records = [(key, v.tolist() if isinstance(v, np.ndarray) else v) for key, v in rows]
    return frame(spark, "vec_id BIGINT, embedding ARRAY<DOUBLE>", records)


def cosine_similarities(matrix: np.ndarray) -> np.ndarray:
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


def least_reachable(adjacency: np.ndarray) -> list[int]:
    """Label each vertex with the smallest index in its connected component.

    The adjacency matrix must be symmetric.
    """
    labels = np.arange(len(adjacency))
    while (
        (neighbour_min := np.where(adjacency, labels, len(adjacency)).min(axis=1))
        < labels
    ).any():
        labels = np.minimum(labels, neighbour_min)
    return labels.tolist()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [f"'mine' AS {name}" for name in _CONFLICTING_COLUMNS]
    return df.selectExpr("*", *extra_columns, "map(1, 2) AS `odd.name`")


def vocabulary_file(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)
