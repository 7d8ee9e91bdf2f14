"""Language identification with a nearest-centroid classifier.

Each text is represented as a unit TF-IDF vector over its hashed letter n-grams. Every language has
several centroids, fitted by spherical k-means, to cover its different scripts and styles. A text
is assigned the language of the centroid with the highest cosine similarity. It is rejected if it
scores well below the median for its length, as junk and unknown languages do.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tallygrove.llm.tables import column, flatten_struct
from tallygrove.llm.texts import (
    SPACE,
    Letters,
    limit_arrow_batch_size,
    offsets_to_parent_indices,
    cache_per_worker,
    chunk_slices,
    chunked_udf,
    record,
    sanitise_text,
)
from tallygrove.operators.frames import aggregate
from tallygrove.operators.joins import join_lookup
from tallygrove.operators.ordering import get_last_n_rows
from tallygrove.validation import require

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 3
_FEATURE_BITS = 15
_NUM_FEATURES = 1 << _FEATURE_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

_KMEANS_ITERATIONS = 8

# Smaller clusters represent outliers rather than a variety of the language.
_MIN_CLUSTER_FRACTION = 0.02

# Minimum number of texts per language and length band for a reliable median score.
_MIN_BAND_TEXTS = 5

# A few unusual words can skew a short text, so the rejection threshold is halved at this length.
_SHORT_TEXT_LENGTH = 100

_COUNTS_SCHEMA = "features ARRAY<INT>, counts ARRAY<BIGINT>"
_PREDICTION_SCHEMA = "lang_pred STRING, score DOUBLE, rejected BOOLEAN"


def _ngram_counts(letters: Letters) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hashed n-gram counts per text in CSR form: offsets, feature indices and counts."""
    codes = letters.codes
    text_indices = offsets_to_parent_indices(letters.offsets).view(np.uint32)
    hashes = np.zeros(len(codes) + 1, np.uint32)
    keys = []
    for shift in range(_MAX_NGRAM_LENGTH):
        hashes = ((hashes ^ (hashes >> 15))[:-1] + codes[shift:]) * _HASH_MULTIPLIER
        is_valid = (
            text_indices[: len(hashes)] == text_indices[shift:]
            if shift
            else codes != SPACE
        )
        keys.append(
            (
                (text_indices[shift:] << _FEATURE_BITS)
                | (hashes >> (32 - _FEATURE_BITS))
            )[is_valid]
        )
    unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    offsets = np.searchsorted(
        unique_keys >> _FEATURE_BITS, np.arange(len(letters.offsets))
    )
    return offsets, (unique_keys & (_NUM_FEATURES - 1)).view(np.int32), counts


def _normalised_tfidf(
    offsets: np.ndarray, features: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the feature indices and L2-normalised TF-IDF weights of each text."""
    weights = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    vectors = (
        (features[start:end], weights[start:end])
        for start, end in zip(offsets, offsets[1:])
    )
    return [(indices, values / np.linalg.norm(values)) for indices, values in vectors]


def _cosine_similarities(
    vectors: list[tuple[np.ndarray, np.ndarray]], centroids: np.ndarray
) -> np.ndarray:
    return np.array(
        [weights @ centroids.take(indices, axis=0) for indices, weights in vectors]
    )


def _document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's document frequencies, plus an extra entry with its document count."""
    totals = np.zeros(_NUM_FEATURES + 1, np.int64)
    for batch in batches:
        totals[-1] += batch.num_rows
        for chunk in chunk_slices(batch["text"]):
            _, features, _ = _ngram_counts(Letters.of(batch["text"][chunk]))
            totals += np.bincount(features, minlength=len(totals))
    yield pa.record_batch(
        {"feature": np.flatnonzero(totals), "texts": totals[totals > 0]}
    )


def _compute_idf(labelled: DataFrame) -> np.ndarray:
    limit_arrow_batch_size(labelled.sparkSession)
    partial_counts = labelled.select("text").mapInArrow(
        _document_frequencies, "feature LONG, texts LONG"
    )
    totals = aggregate(partial_counts, ["feature"], "sum(texts) AS texts").toArrow()
    doc_counts = np.zeros(_NUM_FEATURES + 1)
    doc_counts[totals["feature"].to_numpy()] = totals["texts"].to_numpy()
    return (1 + np.log((1 + doc_counts[-1]) / (1 + doc_counts[:-1]))).astype(np.float32)


def _extract_ngrams(texts: pa.Array) -> pa.Array:
    offsets, *flat_arrays = _ngram_counts(Letters.of(texts))
    features, counts = (
        pa.ListArray.from_arrays(offsets, values) for values in flat_arrays
    )
    return record(features=features, counts=counts)


def _sample_per_language(labelled: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Return n-grams for up to ``sample_size`` distinct texts per language, sampled by hash."""
    with_letters = labelled.filter(col("text").rlike(r"\p{L}"))
    hashed = with_letters.withColumn(
        "draw", expr(f"shiftrightunsigned(xxhash64({seed}L, text), 1)")
    )
    # Rank only the distinct content hashes, so duplicates cannot displace other texts.
    lowest_hashes = get_last_n_rows(
        hashed.select("lang", "draw").distinct(), sample_size, ["0 - draw"], ["lang"]
    )
    with_cutoff = join_lookup(
        hashed, aggregate(lowest_hashes, ["lang"], "max(draw) AS last_draw"), ["lang"]
    )
    sample = with_cutoff.filter("draw <= last_draw").dropDuplicates(["lang", "draw"])
    ngrams = chunked_udf(_extract_ngrams, _COUNTS_SCHEMA)("text").alias("ngrams")
    return sample.select("lang", "draw", ngrams).select("lang", "draw", "ngrams.*")


def _spherical_kmeans(
    vectors: list[tuple[np.ndarray, np.ndarray]], k: int
) -> np.ndarray:
    """Return up to ``k`` unit centroids as columns, initialised by round-robin assignment."""
    assignments = np.arange(len(vectors)) % k
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros((k, _NUM_FEATURES), np.float32)
        for cluster, (features, weights) in zip(assignments, vectors, strict=True):
            sums[cluster, features] += weights
        cluster_sizes = np.bincount(assignments, minlength=k)
        sums = sums[
            cluster_sizes
            >= min(_MIN_CLUSTER_FRACTION * len(vectors), cluster_sizes.max())
        ]
        centroids = np.ascontiguousarray(
            (sums / np.linalg.norm(sums, axis=1, keepdims=True)).T
        )
        assignments = _cosine_similarities(vectors, centroids).argmax(axis=1)
    return centroids


def _fit_centroids(sample: DataFrame, idf: np.ndarray, k: int) -> pa.Table:
    """Cluster each language's sample independently on the executors."""

    def cluster_language(texts: pa.Table) -> pa.Table:
        sorted_texts = texts.sort_by("draw")
        features, counts = (
            sorted_texts[name].combine_chunks() for name in ("features", "counts")
        )
        csr_arrays = (
            values.to_numpy()
            for values in (features.offsets, features.values, counts.values)
        )
        centroids = list(_spherical_kmeans(_normalised_tfidf(*csr_arrays, idf), k).T)
        return pa.table(
            {"lang": texts["lang"][: len(centroids)], "centroid": centroids}
        )

    centroids_df = sample.groupBy("lang").applyInArrow(
        cluster_language, "lang STRING, centroid ARRAY<FLOAT>"
    )
    return centroids_df.toArrow().sort_by("lang")


@dataclass(frozen=True)
class LanguageModel:
    """Centroids (one per column), their languages, and median scores by language and length."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]
    usual: dict[str, tuple[list[float], list[float]]] = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        text_column: str = "text",
        label_column: str = "lang",
        *,
        centroids_per_language: int = 4,
        sample_size: int = 1000,
        seed: int = 0,
    ) -> "LanguageModel":
        """Fit the model on all labelled rows, using only the text and label columns.

        Centroids are fitted on at most ``sample_size`` distinct texts per language, regardless
        of duplicates. Document frequencies use all labelled rows, and median scores use all
        correctly classified ones. A language is skipped if none of its texts contains a letter,
        and an empty table gives a model with no languages. The model takes 128 KB per centroid,
        regardless of corpus size.
        """
        require(
            min(centroids_per_language, sample_size) >= 1, "sizes must be at least 1"
        )
        labelled = documents.select(
            sanitise_text(text_column).alias("text"),
            column(label_column).cast("string").alias("lang"),
        ).filter("lang IS NOT NULL")
        idf = _compute_idf(labelled)
        centroid_table = _fit_centroids(
            _sample_per_language(labelled, sample_size, seed),
            idf,
            centroids_per_language,
        )
        matrix = (
            centroid_table["centroid"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, _NUM_FEATURES)
        )
        model = cls(
            idf,
            np.ascontiguousarray(matrix.T),
            tuple(centroid_table["lang"].to_pylist()),
        )
        return replace(model, usual=model._usual_cosines(labelled))

    def _in_workers(self) -> Callable[[], "LanguageModel"]:
        return cache_per_worker(
            SparkSession.active(), vars(self), lambda fields: LanguageModel(**fields)
        )

    def _nearest(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the predicted language, cosine similarity and log2 length of each text."""
        letters = Letters.of(texts)
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages and (has_letters := letters.lengths > 0).any():
            vectors = _normalised_tfidf(*_ngram_counts(letters), self.idf)
            similarities = _cosine_similarities(vectors, self.centroids)[has_letters]
            languages[has_letters] = np.array(self.languages, object)[
                similarities.argmax(axis=1)
            ]
            scores[has_letters] = similarities.max(axis=1).clip(0, 1)
        return languages, scores, np.log2(np.maximum(letters.lengths, 1))

    def _usual_cosines(self, labelled: DataFrame) -> dict:
        """Compute the median score of correct predictions per language and log2 length band."""
        get_model = self._in_workers()

        def predict_nearest(texts: pa.Array) -> pa.Array:
            languages, scores, log_lengths = get_model()._nearest(texts)
            return record(
                found=pa.array(languages, pa.string()), score=scores, size=log_lengths
            )

        prediction = chunked_udf(
            predict_nearest, "found STRING, score DOUBLE, size DOUBLE"
        )("text")
        correct = labelled.select("lang", prediction.alias("outcome")).filter(
            "outcome.found = lang"
        )
        binned = correct.selectExpr(
            "outcome.found",
            "rint(outcome.size) AS band",
            "round(outcome.score, 2) AS score",
        )
        counts = binned.filter("band > 0").groupBy("found", "band", "score").count()
        medians = aggregate(
            counts,
            ["found", "band"],
            "percentile(score, 0.5, count) AS score",
            "sum(count) AS n",
        )
        median_curves = {language: ([0.0], [0.0]) for language in self.languages}
        for row in sorted(medians.filter(f"n >= {_MIN_BAND_TEXTS}").collect()):
            median_curves[row.found][0].append(row.band)
            median_curves[row.found][1].append(row.score)
        return median_curves

    def predict(
        self, documents: DataFrame, text_column: str = "text", **options
    ) -> DataFrame:
        """Add the fields of ``verdict`` as columns, replacing any with the same names.

        Duplicate rows get identical predictions, and an empty table returns no rows.
        """
        return flatten_struct(documents, self.verdict(text_column, **options))

    def verdict(self, text_column: str = "text", *, tolerance: float = 0.4) -> Column:
        """Return a struct column of ``lang_pred``, ``score`` and ``rejected``.

        The score is the cosine similarity to the nearest centroid. A long text is rejected if it
        scores below the median by more than the fraction ``tolerance``; short texts get a lower
        threshold. Texts that are NULL or have no letters are rejected as ``und`` with score 0, as
        is every text if the model has no languages. Ties go to the language that sorts first.
        """
        require(0 <= tolerance <= 1, "the tolerance must lie between 0 and 1")
        get_model = self._in_workers()

        def predict_batch(texts: pa.Array) -> pa.Array:
            languages, scores, log_lengths = get_model()._nearest(texts)
            thresholds = np.full(len(texts), math.inf)
            for language, curve in get_model().usual.items():
                mask = (languages == language) & (log_lengths > 0)
                length_factor = 1 / (1 + _SHORT_TEXT_LENGTH / 2 ** log_lengths[mask])
                thresholds[mask] = (
                    length_factor
                    * (1 - tolerance)
                    * np.interp(log_lengths[mask], *curve)
                )
            predictions = pa.array(languages, pa.string())
            return record(
                lang_pred=predictions, score=scores, rejected=scores < thresholds
            )

        return chunked_udf(predict_batch, _PREDICTION_SCHEMA)(
            sanitise_text(text_column)
        )
