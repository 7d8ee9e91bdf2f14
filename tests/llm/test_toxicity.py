"""Tests for the toxicity classifier chain's held-out accuracy, using synthetic toxic terms."""

import random
import re
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from tallygrove.llm.jobs import toxicity_scores
from tallygrove.llm.logistic import LinearModel, SparseMatrix, sigmoid
from tallygrove.llm.tables import read_corpus
from tallygrove.llm.toxicity import ToxicityChain, labelled_sample
from tallygrove.operators.frames import aggregate, with_expressions
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_texts_df,
    with_conflicting_columns,
    random_words,
)
from tests.support import data_dir, frame, records

CATEGORIES = ["insult", "threat", "toxic"]


def make_toxic_documents(spark, seed: int, num_docs: int):
    """Generate labelled documents.

    Insults contain inflections of one stem and threats use two fixed words. Both count as toxic.
    """
    rng, rows = random.Random(seed), []
    for doc_id in range(num_docs):
        words, insult, threat = random_words(rng, rng.randrange(20, 400)), *rng.choices(
            [0, 1], [6, 1], k=2
        )
        for _ in range(2 + len(words) // 60):
            words += insult * [f"Grumbl{rng.choice(words)}!"] + threat * [
                rng.choice(["zork", "blaff"])
            ]
        rng.shuffle(words)
        rows.append((doc_id, " ".join(words), insult, threat, insult | threat))
    return frame(
        spark, "doc_id BIGINT, text STRING, insult INT, threat INT, toxic INT", rows
    )


@pytest.fixture(scope="module")
def chain(spark) -> ToxicityChain:
    documents_df = make_toxic_documents(spark, 0, 600)
    # Give the last category so few labels that it must rely on earlier classifiers' predictions.
    labels_df = with_expressions(documents_df, toxic="if(doc_id < 40, toxic, NULL)")
    return ToxicityChain.fit(
        with_conflicting_columns(documents_df),
        with_conflicting_columns(labels_df),
        CATEGORIES,
    )


def test_predicts_all_categories_on_unseen_documents(spark, chain):
    predictions_df = chain.predict(make_toxic_documents(spark, 1, 300))
    for category in CATEGORIES:
        assert predictions_df.filter(f"is_{category} != ({category} = 1)").count() <= 2
        assert min(chain.held_out[category]) > 0.85
    assert (chain.links[-1].weights[-2:] > 1).all()


def test_flags_long_text_with_toxic_suffix_but_not_edge_case_texts(spark, chain):
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(random_words(random.Random(2), 20_000)) + " zork blaff" * 300,
    ]
    texts_df = with_conflicting_columns(make_texts_df(spark, texts)).selectExpr(
        "*", "'stale' AS is_toxic"
    )
    predictions_df = chain.predict(texts_df)
    assert records(predictions_df.filter("is_toxic"), "doc_id", "score") == [
        (len(EDGE_CASE_TEXTS), "mine")
    ]
    assert predictions_df.filter("toxic_score BETWEEN 0 AND 1").count() == len(texts)
    assert chain.predict(texts_df.limit(0)).isEmpty()


def test_out_of_fold_precision_is_not_inflated_on_random_labels(spark):
    documents_df = make_toxic_documents(spark, 3, 300).selectExpr(
        "*", "pmod(hash(doc_id), 2) AS noise"
    )
    precision, _ = ToxicityChain.fit(documents_df, documents_df, ["noise"]).held_out[
        "noise"
    ]
    assert precision < 0.62


def test_labelled_sample_deduplicates_and_respects_sample_size(spark):
    texts = [(1, "a"), (2, "a"), (3, None), (None, "b")]
    documents_df = frame(spark, "doc_id BIGINT, text STRING", texts)
    labels = [(1, 0), (1, 0), (2, 1), (3, None), (3, 0), (4, 1), (None, 1)]
    labels = frame(spark, "doc_id BIGINT, toxic INT", labels)
    sample_df = labelled_sample(documents_df, labels, ["toxic"])
    assert records(sample_df, "text", "label_0") == [("", 0), ("a", 1)]
    corpus_df = make_toxic_documents(spark, 0, 50)
    assert labelled_sample(corpus_df, corpus_df, ["toxic"], sample_size=7).count() == 7


def test_chain_fitted_without_labels_flags_nothing(spark):
    documents_df = make_toxic_documents(spark, 0, 5)
    untrained_chain = ToxicityChain.fit(documents_df, documents_df.limit(0), ["toxic"])
    assert set(
        records(untrained_chain.predict(documents_df), "toxic_score", "is_toxic")
    ) == {(0.5, False)}


def test_job_flags_held_out_toxic_documents(spark, tmp_path):
    labels_df = read_corpus(spark, data_dir("sf0.1"), "labels")
    labels_df.filter("doc_id % 4 != 0").write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(
        f"{data_dir('sf0.1')}/documents.parquet"
    )
    held_out_df = toxicity_scores(spark, str(tmp_path)).join(
        labels_df.filter("doc_id % 4 = 0"), "doc_id"
    )
    flag_rates = dict(aggregate(held_out_df, ["toxic"], "avg(INT(is_toxic))").collect())
    assert flag_rates[1] > 0.85 and flag_rates[0] < 0.005


def test_gradient_is_near_zero_at_fitted_weights():
    rng = np.random.default_rng(0)
    matrix = rng.random((200, 6)) * (rng.random((200, 6)) < 0.3)
    sparse = SparseMatrix(
        (200, 4), *np.nonzero(matrix[:, :4]), matrix[:, :4][matrix[:, :4] > 0]
    )
    labels = matrix[:, 0] > matrix[:, 5]
    train_mask = rng.random(200) < 0.8
    prior_stds = np.arange(1.0, 7)
    weights = LinearModel.fit(
        sparse, matrix[:, 4:], labels, train_mask, prior_stds
    ).weights
    gradient = (
        train_mask * (sigmoid(matrix @ weights) - labels)
    ) @ matrix + weights / prior_stds**2
    assert np.abs(gradient).max() < 0.1 < weights[0]


def test_feature_selection_keeps_toxic_term_among_many_junk_terms(spark):
    rng = random.Random(4)
    junk = " ".join(map("".join, product("bcdfghjlpqvwxz", repeat=3)))
    suffixes = [junk] * 30 + ["zork"] * 12 + [""] * 100
    rows = [
        (
            n,
            " ".join([*random_words(rng, 15), suffix]),
            suffix == junk,
            suffix == "zork",
        )
        for n, suffix in enumerate(suffixes)
    ]
    documents_df = frame(
        spark, "doc_id BIGINT, text STRING, junk BOOLEAN, toxic BOOLEAN", rows
    )
    chain = ToxicityChain.fit(documents_df, documents_df, ["junk", "toxic"])
    assert len(chain.shortlist) > 5000
    assert chain.predict(documents_df).filter("is_toxic != toxic").isEmpty()


def reference_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    term_freqs, style_features = [], []
    for text in texts:
        words = [f"{word} " for word in re.findall("[a-z]+", text.lower())]
        prefixes = (word[:n] for word in words for n in range(3, min(len(word), 9)))
        term_freqs.append(
            {term: n / len(words) for term, n in Counter([*words, *prefixes]).items()}
        )
        num_symbols = text.count("!")
        num_repeats = sum(a == b for a, b in pairwise(words))
        size = len("".join(words)) + num_symbols
        style_features.append(
            [
                1,
                sum(map(str.isupper, text)) / size,
                num_symbols / size,
                num_repeats / len(words),
            ]
        )
    vocabulary = sorted(set().union(*term_freqs))
    return np.sqrt(
        [[freqs.get(term, 0) for term in vocabulary] for freqs in term_freqs]
    ), np.array(style_features)


def reference_probabilities(
    terms: np.ndarray, dense: np.ndarray, y: np.ndarray, train_mask: np.ndarray
) -> np.ndarray:
    """Return probabilities for all rows from a logistic regression fitted on the training rows.

    Uses Newton's method on dense matrices.
    """
    class_counts = np.array([[np.sum(train_mask & (y == label))] for label in (1, 0)])
    doc_freqs = np.array(
        [(terms[train_mask & (y == label)] > 0).sum(axis=0) for label in (1, 0)]
    )
    expected = np.maximum(doc_freqs.sum(axis=0), 1) * class_counts / class_counts.sum()
    is_significant = (doc_freqs * np.log(np.maximum(doc_freqs, 1) / expected)).sum(
        axis=0
    ) >= 7
    log_ratios = np.maximum(
        np.subtract(*np.log((doc_freqs + 0.5) / (class_counts + 1))), 0
    )
    x = np.hstack([(10 * log_ratios * terms)[:, is_significant], 5 * dense])
    weights = np.zeros(x.shape[1])
    for _ in range(60):
        p = sigmoid(x @ weights)
        hessian = x.T * (train_mask * p * (1 - p)) @ x + np.eye(len(weights))
        weights -= np.linalg.solve(hessian, x.T @ (train_mask * (p - y)) + weights) / 2
    return sigmoid(x @ weights)


def test_chain_matches_dense_reference_implementation(spark):
    documents_df = make_toxic_documents(spark, 5, 120)
    sample = records(labelled_sample(documents_df, documents_df, CATEGORIES))
    _, texts, *labels = map(list, zip(*sample))
    (terms, dense), folds, expected = (
        reference_features(texts),
        np.arange(len(texts)) % 5,
        [],
    )
    for y in map(np.array, labels):
        expected.append(reference_probabilities(terms, dense, y, folds >= 0))
        out_of_fold = np.choose(
            folds,
            [reference_probabilities(terms, dense, y, folds != n) for n in range(5)],
        )
        dense = np.column_stack([dense, out_of_fold])
    chain = ToxicityChain.fit(documents_df, documents_df, CATEGORIES)
    score_columns = (f"{category}_score" for category in CATEGORIES)
    actual = records(
        chain.predict(make_texts_df(spark, texts)), "doc_id", *score_columns
    )
    assert np.array(actual)[:, 1:].T == pytest.approx(np.array(expected), abs=0.005)
