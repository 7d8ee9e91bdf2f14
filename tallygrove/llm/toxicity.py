"""Toxicity detection with a linear classifier chain (Read, Pfahringer, Holmes and Frank, 2011).

Categories are predicted in order, and each model uses the probabilities of earlier categories
as additional features. Training uses out-of-fold probabilities, so later models weight earlier
ones according to their performance on unseen text.

The features are whole words, word prefixes (to match inflected forms) and three style metrics.
Feature extraction and selection run in Spark; only the reduced feature matrix of a bounded
sample is collected to the driver.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, lit, xxhash64
from pyspark.sql.types import BooleanType, DoubleType, StructType

from tallygrove.llm.logistic import LinearModel, SparseMatrix
from tallygrove.llm.tables import column, digest, materialise, flatten_struct
from tallygrove.llm.texts import (
    GOLDEN_GAMMA,
    SPACE,
    Letters,
    offsets_to_parent_indices,
    chunked_udf,
    record,
    mix64,
    sanitise_text,
)
from tallygrove.operators.frames import aggregate
from tallygrove.validation import require

# Lengths of the word prefixes used as terms, in addition to whole words.
_STEM_LENGTHS = range(3, 9)

_TERM_BITS = 48
_POSITION_MULTIPLIERS = mix64(
    np.arange(1, 65, dtype=np.uint64) * GOLDEN_GAMMA
) | np.uint64(1)

# Minimum log-likelihood ratio for a term to be used as a feature for a category.
_MIN_EVIDENCE = 7.0

# Prior scales for term weights (per unit of log odds ratio) and for all other weights.
_TERM_PRIOR_SCALE = 10.0
_DENSE_PRIOR_SCALE = 5.0

_FEATURE_SCHEMA = "columns ARRAY<INT>, values ARRAY<FLOAT>, style ARRAY<DOUBLE>"


def _extract_terms(letters: Letters) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, hash and whole-word flag of every term occurrence."""
    is_space = letters.codes == SPACE
    # Include each word's trailing space so that the whole word forms its own term.
    bounds = np.append(0, np.flatnonzero(is_space) + 1)
    starts = bounds[offsets_to_parent_indices(bounds)]
    position = np.arange(len(is_space)) - starts
    sums = np.cumsum(
        letters.codes
        * _POSITION_MULTIPLIERS[position & (len(_POSITION_MULTIPLIERS) - 1)]
    )
    is_stem_end = (position + 1 >= _STEM_LENGTHS.start) & (
        position + 1 < _STEM_LENGTHS.stop
    )
    ends = np.flatnonzero(np.where(is_space, position > 0, is_stem_end))
    hashes = (sums[ends] - sums[starts[ends] - 1]) >> np.uint64(64 - _TERM_BITS)
    return (
        offsets_to_parent_indices(letters.offsets)[ends].astype(np.int64),
        hashes.view(np.int64),
        is_space[ends],
    )


def _count_by_text(
    text_indices: np.ndarray, items: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (text index, item) pairs and their counts."""
    pairs, counts = np.unique((text_indices << _TERM_BITS) | items, return_counts=True)
    return pairs >> _TERM_BITS, pairs & (2**_TERM_BITS - 1), counts


def _to_list_array(
    text_indices: np.ndarray, items: np.ndarray, num_texts: int
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.searchsorted(text_indices, np.arange(num_texts + 1)), items
    )


def _distinct_terms(texts: pa.Array) -> pa.Array:
    text_indices, terms, _ = _count_by_text(*_extract_terms(Letters.of(texts))[:2])
    return _to_list_array(text_indices, terms, len(texts))


def _extract_features(
    texts: pa.Array, vocabulary: np.ndarray
) -> tuple[SparseMatrix, np.ndarray]:
    """Return sparse term features (square root of count / word count) and dense style features.

    Dense features are an intercept and the ratios of capitals, symbols and adjacent word repeats.
    """
    letters = Letters.of(texts)
    text_indices, terms, is_whole_word = _extract_terms(letters)
    term_ids = pc.index_in(terms, pa.array(vocabulary)).fill_null(-1).to_numpy()
    rows, columns, counts = _count_by_text(
        text_indices[term_ids >= 0], term_ids[term_ids >= 0]
    )
    text_indices = text_indices[is_whole_word]
    terms = terms[is_whole_word]
    num_words = np.maximum(np.bincount(text_indices, minlength=len(texts)), 1)
    is_repeat = (terms[1:] == terms[:-1]) & (text_indices[1:] == text_indices[:-1])
    num_chars = np.maximum(letters.lengths + letters.symbols, 1)
    style = [
        np.ones(len(texts)),
        letters.capitals / num_chars,
        letters.symbols / num_chars,
        np.bincount(text_indices[1:][is_repeat], minlength=len(texts)) / num_words,
    ]
    shape = len(texts), len(vocabulary)
    return SparseMatrix(
        shape, rows, columns, np.sqrt(counts / num_words[rows])
    ), np.column_stack(style)


def _select_terms(sample: DataFrame, labels: Sequence[str]) -> np.ndarray:
    """Select the terms that are positively associated with any label, using the G-test."""
    positive_rates = sample.selectExpr(*(f"avg({label})" for label in labels)).first()
    agg_exprs = ["count(1) AS texts"]
    score_exprs = ["0D", "0D"]
    for label, rate in zip(labels, positive_rates, strict=True):
        if rate and rate < 1:
            pos, neg = f"{label}_yes", f"{label}_no"
            agg_exprs += [f"sum({label}) AS {pos}", f"sum(1 - {label}) AS {neg}"]
            llr_expr = " + ".join(
                f"{observed} * ln(greatest({observed}, 1) / (({pos} + {neg}) * {class_rate!r}D))"
                for observed, class_rate in ((pos, rate), (neg, 1 - rate))
            )
            score_exprs.append(
                f"if({pos} > ({pos} + {neg}) * {rate!r}D, {llr_expr}, 0D)"
            )
    with_terms = sample.withColumn(
        "terms", chunked_udf(_distinct_terms, "ARRAY<BIGINT>")("text")
    )
    counts = aggregate(
        with_terms.selectExpr("explode(terms) AS term", *labels), ["term"], *agg_exprs
    )
    scored = counts.selectExpr(
        "term", f"greatest({', '.join(score_exprs)}) AS evidence"
    )
    # Use a looser threshold here because each fold repeats the selection on its own rows.
    selected = scored.filter(f"evidence >= {_MIN_EVIDENCE / 2}").select("term")
    return np.sort(selected.toArrow()["term"].to_numpy())


def _term_prior_scales(
    terms: SparseMatrix, labels: np.ndarray, train_mask: np.ndarray
) -> np.ndarray:
    """Scale each term's prior by its log odds ratio, or zero it if negative or not significant."""
    totals = np.array([[train_mask @ labels], [train_mask @ (1 - labels)]])
    class_masks = train_mask * labels, train_mask * (1 - labels)
    observed = np.array(
        [
            np.bincount(terms.columns, mask[terms.rows], terms.shape[1])
            for mask in class_masks
        ]
    )
    expected = observed.sum(axis=0) * totals / max(totals.sum(), 1)
    ratios = np.divide(
        observed, expected, out=np.ones(observed.shape), where=observed > 0
    )
    is_significant = (observed * np.log(ratios)).sum(axis=0) >= _MIN_EVIDENCE
    log_rates = np.log((observed + 0.5) / (totals + 1))
    return (
        _TERM_PRIOR_SCALE * is_significant * np.maximum(log_rates[0] - log_rates[1], 0)
    )


def _fit_chain_classifier(
    terms: SparseMatrix, dense: np.ndarray, labels: np.ndarray, train_mask: np.ndarray
) -> LinearModel:
    prior_scales = _term_prior_scales(terms, labels, train_mask)
    train_terms = terms.only((prior_scales[terms.columns] > 0) & train_mask[terms.rows])
    prior_scales = np.append(prior_scales, np.full(dense.shape[1], _DENSE_PRIOR_SCALE))
    return LinearModel.fit(train_terms, dense, labels, train_mask, prior_scales)


def labelled_sample(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    sample_size: int = 20_000,
    seed: int = 0,
) -> DataFrame:
    """Sample up to ``sample_size`` distinct texts, with categories as ``label_0``, ``label_1``...

    A merged label is 1 if any row is positive, and NULL if all rows are NULL. Rows with a NULL id
    and labels without a matching document are dropped.
    """
    label_columns = [f"label_{index}" for index in range(len(categories))]
    label_exprs = (
        column(category).cast("boolean").cast("int") for category in categories
    )
    agg_exprs = [f"max({name}) AS {name}" for name in label_columns]
    encoded = labels.select(column(id_column), *label_exprs).toDF("id", *label_columns)
    by_id = aggregate(
        encoded.dropna(subset="id").dropna("all", subset=label_columns),
        ["id"],
        *agg_exprs,
    )
    sampled_labels = by_id.orderBy(xxhash64(lit(seed), "id"), "id").limit(sample_size)
    texts = documents.select(
        column(id_column).alias("id"), sanitise_text(text_column).alias("text")
    )
    joined = texts.join(broadcast(sampled_labels), "id").withColumn(
        "digest", digest("text")
    )
    return aggregate(joined, ["digest"], "first(text) AS text", *agg_exprs)


@dataclass(frozen=True)
class ToxicityChain:
    """A linear model for each category, and its out-of-fold precision and recall (``held_out``)."""

    categories: tuple[str, ...]
    shortlist: np.ndarray
    links: tuple[LinearModel, ...]
    held_out: dict[str, tuple[float, float]]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        categories: Sequence[str],
        id_column: str = "doc_id",
        text_column: str = "text",
        *,
        sample_size: int = 20_000,
        folds: int = 5,
        seed: int = 0,
    ) -> "ToxicityChain":
        """Fit a classifier for each of ``categories`` (0/1 columns of ``labels``), in order.

        Training uses at most ``sample_size`` labelled documents and all of their significant terms.
        Texts are deduplicated, and are positive if any duplicate is. A NULL label excludes the row
        from that category only. A category with no labels (e.g. from empty input) predicts 0.5
        and flags nothing. Only the id, text and category columns are read.
        """
        require(
            len(categories) == len(set(categories)) > 0, "name some distinct categories"
        )
        require(folds >= 2, "out-of-fold predictions need at least two folds")
        columns = categories, id_column, text_column
        labelled = labelled_sample(
            documents, labels, *columns, sample_size=sample_size, seed=seed
        )
        sample = materialise(labelled)
        label_columns = [name for name in sample.columns if name.startswith("label_")]
        vocabulary = _select_terms(sample, label_columns)
        table, terms, dense = _training_matrix(sample, label_columns, vocabulary)
        fold_ids = np.arange(table.num_rows) % folds
        models, oof_metrics = [], {}
        for category, name in zip(categories, label_columns, strict=True):
            has_label = table[name].is_valid().to_numpy()
            y_true = table[name].fill_null(0).to_numpy()
            oof_probs = np.zeros(table.num_rows)
            for fold in range(folds):
                model = _fit_chain_classifier(
                    terms, dense, y_true, has_label & (fold_ids != fold)
                )
                oof_probs = np.where(
                    fold_ids == fold, model.probabilities(terms, dense), oof_probs
                )
            models.append(_fit_chain_classifier(terms, dense, y_true, has_label))
            y_pred = has_label & (oof_probs > 0.5)
            true_pos = float(y_true @ y_pred)
            oof_metrics[category] = true_pos / max(y_pred.sum(), 1), true_pos / max(
                y_true.sum(), 1
            )
            dense = np.column_stack([dense, oof_probs])
        return cls(tuple(categories), vocabulary, tuple(models), oof_metrics)

    def predict(
        self, documents: DataFrame, text_column: str = "text", **options
    ) -> DataFrame:
        """Add the fields of ``verdict`` as columns, overwriting any with the same names.

        Duplicate rows get identical predictions. Empty input returns no rows.
        """
        return flatten_struct(documents, self.verdict(text_column, **options))

    def verdict(self, text_column: str = "text", *, threshold: float = 0.5) -> Column:
        """Return a struct of ``<category>_score`` probabilities and ``is_<category>`` flags.

        A flag is true if its score exceeds ``threshold``. NULL text is scored as an empty string.
        """

        def predict_batch(texts: pa.Array) -> pa.Array:
            terms, dense = _extract_features(texts, self.shortlist)
            fields = {}
            for category, model in zip(self.categories, self.links, strict=True):
                scores = model.probabilities(terms, dense)
                fields |= {
                    f"{category}_score": scores,
                    f"is_{category}": scores > threshold,
                }
                dense = np.column_stack([dense, scores])
            return record(**fields)

        schema = StructType()
        for category in self.categories:
            schema.add(f"{category}_score", DoubleType()).add(
                f"is_{category}", BooleanType()
            )
        return chunked_udf(predict_batch, schema)(sanitise_text(text_column))


def _training_matrix(
    sample: DataFrame, labels: Sequence[str], vocabulary: np.ndarray
) -> tuple[pa.Table, SparseMatrix, np.ndarray]:
    """Collect labels, term features and style features, sorted by text digest for determinism."""

    def extract_batch_features(texts: pa.Array) -> pa.Array:
        terms, style = _extract_features(texts, vocabulary)
        return record(
            columns=_to_list_array(
                terms.rows, terms.columns.astype(np.int32), len(texts)
            ),
            values=_to_list_array(
                terms.rows, terms.values.astype(np.float32), len(texts)
            ),
            style=pa.array(list(style), pa.list_(pa.float64())),
        )

    features = sample.withColumn(
        "features", chunked_udf(extract_batch_features, _FEATURE_SCHEMA)("text")
    )
    table = (
        features.select("digest.low", *labels, "features.*").toArrow().sort_by("low")
    )
    columns, values, style = (array.combine_chunks() for array in table.columns[-3:])
    terms = SparseMatrix(
        (table.num_rows, len(vocabulary)),
        pc.list_parent_indices(columns).to_numpy(),
        columns.flatten().to_numpy(),
        values.flatten().to_numpy(),
    )
    return table, terms, style.flatten().to_numpy().reshape(-1, 4)
