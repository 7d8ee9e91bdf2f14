"""Test language identification using held-out accuracy on synthetic languages."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from tallygrove.llm.jobs import identify_languages
from tallygrove.llm.language import LanguageModel
from tallygrove.llm.tables import read_corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    random_text,
    make_texts_df,
    with_conflicting_columns,
)
from tests.support import data_dir, frame, records

# The language "two" is written in two scripts.
SCRIPT_BY_LANGUAGE = {"aa": "one", "bb": "two", "cc": "two"}


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(0)
    scripts = rng.choices(list(SCRIPT_BY_LANGUAGE), k=400)
    rows = [
        (random_text(rng, 2 ** rng.randrange(9), script), SCRIPT_BY_LANGUAGE[script])
        for script in scripts
    ]
    rows += [(text, None) for text in EDGE_CASE_TEXTS] + [
        (None, "one"),
        ("123", "digits"),
        *rows[:20],
    ]
    return frame(spark, "text STRING, lang STRING", rows)


@pytest.fixture(scope="module")
def model(training) -> LanguageModel:
    return LanguageModel.fit(with_conflicting_columns(training), sample_size=100)


def test_job_classifies_held_out_documents(spark):
    documents = read_corpus(spark, data_dir("sf0.01"), "documents")
    actual = (
        identify_languages(spark, data_dir("sf0.01"))
        .join(documents, "doc_id")
        .collect()
    )
    assert len(actual) == documents.count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in actual
    )
    assert all(0 < row.score <= 1 for row in actual)
    assert np.mean([row.lang_pred == row.lang for row in actual if row.held_out]) > 0.98
    assert np.mean([row.rejected for row in actual]) < 0.03


def test_learns_centroid_per_script_and_accepts_clean_texts(spark, model):
    rng = random.Random(1)
    scripts = [script for script in SCRIPT_BY_LANGUAGE for _ in range(40)]
    texts = [
        random_text(rng, rng.choice([3, 10, 100, 5000]), script) for script in scripts
    ]
    predictions = model.predict(make_texts_df(spark, texts))
    actual = records(predictions, "doc_id", "lang_pred", "rejected", "score")
    assert [row[1:3] for row in actual] == [
        (SCRIPT_BY_LANGUAGE[script], False) for script in scripts
    ]
    # A single centroid midway between two scripts would cap cosine similarity at sqrt(0.5).
    assert all(row[3] > 0.75 for row, text in zip(actual, texts) if len(text) > 9000)
    assert set(model.languages) == {"one", "two"}


def test_rejects_texts_in_unknown_languages(spark, model):
    texts = [
        *EDGE_CASE_TEXTS[:4],
        "съешь же ещё этих мягких булок " * 9,
        "a" * 30_000,
        "wxq jfv " * 50,
    ]
    documents = with_conflicting_columns(make_texts_df(spark, texts))
    predictions = model.predict(documents)
    assert predictions.columns == [*documents.columns, "lang_pred", "rejected"]
    actual = records(predictions, "doc_id", "lang_pred", "score", "rejected")
    assert [row[1:] for row in actual[:4]] == [("und", 0, True)] * 4
    assert all(
        language != "und" and rejected for _, language, _, rejected in actual[4:]
    )


def test_results_are_independent_of_partitioning_and_adjacent_rows(
    spark, training, model
):
    refitted = LanguageModel.fit(training.repartition(7), sample_size=100)
    assert (
        refitted.centroids == model.centroids
    ).all() and refitted.usual == model.usual
    texts = [text for edge_case in EDGE_CASE_TEXTS for text in (edge_case, "Kami, yo!")]
    scores = model.predict(make_texts_df(spark, texts)).filter("text = 'Kami, yo!'")
    assert len(set(records(scores, "score"))) == 1


def test_empty_training_set_predicts_undetermined(spark, training, model):
    empty_model = LanguageModel.fit(training.limit(0))
    assert records(empty_model.predict(make_texts_df(spark, ["kami"]))) == [
        (0, "kami", "und", 0, True)
    ]
    assert model.predict(training.limit(0)).isEmpty()


def test_learns_language_from_few_heavily_duplicated_texts(spark):
    rng = random.Random(2)
    greek, latin = (
        [random_text(rng, 40, script) for _ in range(n)]
        for script, n in [("cc", 5), ("aa", 30)]
    )
    rows = [(text, "greek") for text in greek] * 400 + [
        (text, "latin") for text in latin
    ]
    documents = frame(spark, "text STRING, lang STRING", rows)
    predictions = LanguageModel.fit(documents, sample_size=10).predict(documents)
    assert predictions.filter("lang_pred != lang OR rejected").isEmpty()


def test_scores_match_tf_idf_cosine_similarity_and_ties_break_alphabetically(spark):
    rng = random.Random(3)
    texts = [
        random_text(rng, rng.randrange(1, 60), script)
        for script in ("aa", "bb")
        for _ in range(12)
    ]
    rows = list(zip(texts + texts[12:], "a" * 12 + "c" * 12 + "b" * 12))
    ngrams = [
        Counter(
            f" {text} "[i : i + n] for n in (1, 2, 3) for i in range(len(text) + 3 - n)
        )
        for text, _ in rows
    ]
    features = sorted(set().union(*ngrams) - {" "})
    tf = np.array(
        [[counts[f] and 1 + math.log(counts[f]) for f in features] for counts in ngrams]
    )
    vectors = tf * (1 + np.log((1 + len(rows)) / (1 + (tf > 0).sum(axis=0))))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    centroids = vectors.reshape(3, 12, -1).sum(axis=1)
    cosines = vectors @ centroids.T / np.linalg.norm(centroids, axis=1)

    documents = frame(spark, "text STRING, lang STRING", rows)
    model = LanguageModel.fit(documents, centroids_per_language=1)
    actual = records(
        model.predict(make_texts_df(spark, texts)), "doc_id", "lang_pred", "score"
    )
    assert "".join(row[1] for row in actual) == "a" * 12 + "b" * 12
    # The model hashes its n-grams, so allow for a few hash collisions.
    assert [row[2] for row in actual] == pytest.approx(
        cosines.max(axis=1)[:24], abs=0.015
    )
