"""Predefined jobs that run on the corpus tables in a data directory.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic),
``embeddings`` (vec_id, embedding), ``pages`` (page_id, url, html) and ``conversations`` (conv_id,
turn, role, text). Vocabulary files are read from the directory set in ``TOKENIZER_DIR``.
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tallygrove.llm.byte_pairs import BytePairCodec, Vocabulary, read_ranks
from tallygrove.llm.chat import ChatTemplate, events_from_turns, replay_events
from tallygrove.llm.clustering import Clustering
from tallygrove.llm.exact_search import ExactIndex
from tallygrove.llm.filter_audit import FilterAudit
from tallygrove.llm.fixed_point import MAX_LONG
from tallygrove.llm.jaccard import JaccardJoin
from tallygrove.llm.language import LanguageModel
from tallygrove.llm.mixing import Mixture, SourceMixer
from tallygrove.llm.multi_index import near_duplicate_vectors
from tallygrove.llm.neighbours import NeighbourIndex
from tallygrove.llm.signals import text_signals
from tallygrove.llm.tables import read_corpus
from tallygrove.llm.token_counts import TokenCounter, Tokenizer
from tallygrove.llm.toxicity import ToxicityChain
from tallygrove.llm.warc import ArchiveReader, index_pages, write_archives
from tallygrove.operators.frames import aggregate
from tallygrove.operators.joins import join_lookup, checkpoint_and_measure
from tallygrove.operators.ordering import with_row_number
from tallygrove.workspace import new_folder

CONTEXT_TOKENS = 2048

# Weights are assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)

# Failure predicate for each quality filter: too short, repetitive, excess caps, markup, duplicate.
QUALITY_FILTERS = {
    "A": "n_words < 100",
    "B": "100 * n_distinct_words < 80 * n_words",
    "C": "100 * n_capitals > 10 * n_characters",
    "D": "has_markup",
    "E": "is_copy",
}


def _vocabulary_path(filename: str) -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        raise LookupError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return Path(os.environ["TOKENIZER_DIR"], filename)


def fit_toxicity_chain(spark: SparkSession, data_dir: str) -> ToxicityChain:
    """Fit a classifier chain (junk, then toxic) on the labelled documents."""
    documents, labels = (
        read_corpus(spark, data_dir, name) for name in ("documents", "labels")
    )
    categories = labels.selectExpr("doc_id", "quality = 0 AS junk", "toxic")
    return ToxicityChain.fit(documents, categories, ["junk", "toxic"])


def plan_mixture(documents: DataFrame) -> Mixture:
    """Plan a mixture 1.5 times the corpus size, using each document at most twice."""
    mixer = SourceMixer(documents)
    ranked_sources = with_row_number(mixer.sources, ["source IS NULL", "source"])
    weight_expr = (
        f"array{SOURCE_WEIGHTS}[int(row_no % {len(SOURCE_WEIGHTS)})] AS weight"
    )
    return mixer.mix(
        ranked_sources.selectExpr("source", weight_expr), share=1.5, max_epochs=2
    )


def multilingual_codec(spark: SparkSession) -> BytePairCodec:
    """Load the multilingual byte-level BPE codec."""
    ranks = read_ranks(_vocabulary_path("byte_bpe_multi_50k.tiktoken"))
    return BytePairCodec(spark, Vocabulary(ranks))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine similarity for every fiftieth embedding."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    neighbours = NeighbourIndex.build(embeddings, k=5).search(
        embeddings.filter("vec_id % 50 = 0")
    )
    return neighbours.withColumnRenamed("neighbour_id", "vec_id")


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link embeddings with cosine similarity >= 0.95 and keep one per connected component."""
    near_duplicates = near_duplicate_vectors(
        read_corpus(spark, data_dir, "embeddings"), threshold=0.95
    )
    return near_duplicates.withColumnRenamed("id", "vec_id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with the classifier chain and flag the toxic ones."""
    documents = read_corpus(spark, data_dir, "documents", spread=True)
    scored = fit_toxicity_chain(spark, data_dir).predict(documents)
    return scored.select("doc_id", "is_toxic", "toxic_score", "junk_score")


def archive_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives with deduplicated payloads, then read and index them."""
    archive_dir = out_dir or new_folder(spark, "archives")
    write_archives(read_corpus(spark, data_dir, "pages"), archive_dir)
    return index_pages(ArchiveReader(spark, archive_dir).records())


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on two thirds of the documents and predict on all of them."""
    documents = read_corpus(spark, data_dir, "documents", spread=True)
    split_documents = documents.withColumn(
        "held_out", expr("crc32(string(doc_id)) % 3 <=> 1")
    )
    predictions = LanguageModel.fit(split_documents.filter("NOT held_out")).predict(
        split_documents
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources by weight and report each document's word usage and first position."""
    usage = plan_mixture(read_corpus(spark, data_dir, "documents", spread=True)).usage()
    metric_columns = "size", "source_size", "target", "taken"
    return usage.selectExpr("id AS doc_id", *metric_columns, "source", "first_position")


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and report digests of the token ids and decoded text."""
    documents = read_corpus(spark, data_dir, "documents", spread=True)
    round_tripped = multilingual_codec(spark).round_trip(
        documents.select("doc_id", "text"), packed=True
    )
    return round_tripped.selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def count_tokens(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the tokens in every document and flag those that exceed the context length.

    ``out_dir`` holds the cache; later runs with the same directory encode only new content.
    """
    tokenizer = Tokenizer.from_file(_vocabulary_path("word_bpe_49k.json"), by_word=True)
    counter = TokenCounter(
        spark, tokenizer, out_dir or new_folder(spark, "token-counts")
    )
    token_counts = counter.count(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    )
    over_limit_expr = f"n_tokens > {CONTEXT_TOKENS} AS over_limit"
    return token_counts.selectExpr("doc_id", "n_bytes", "n_tokens", over_limit_expr)


def format_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation with the chat template, including the text spans to train on."""
    events = events_from_turns(read_corpus(spark, data_dir, "conversations"))
    return ChatTemplate().render(replay_events(events))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose five-word shingles have a Jaccard similarity of 0.8 or more."""
    documents = read_corpus(spark, data_dir, "documents", spread=True)
    return JaccardJoin(documents).classes().withColumnRenamed("id", "doc_id")


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an exact top-5 maximum inner product search for every fiftieth embedding.

    Components are quantised to multiples of 1/256.
    """
    embeddings = read_corpus(spark, data_dir, "embeddings")
    neighbours = ExactIndex.build(embeddings, scale=256).search(
        embeddings.filter("vec_id % 50 = 0"), k=5
    )
    return neighbours.withColumnRenamed("neighbour_id", "vec_id")


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the 64-dimensional embeddings into eight clusters and report the inertia of each.

    Components are quantised to multiples of 1/1024. Final centroids are reported as digests.
    """
    embeddings = read_corpus(spark, data_dir, "embeddings")
    clustering = Clustering.fit(
        embeddings, k=8, dimension=64, scale=1024, rounds=10, seed=3
    )
    cluster_stats = clustering.clusters().selectExpr(
        "cluster",
        "inertia AS cluster_inertia",
        "sha2(array_join(CAST(centroid AS ARRAY<STRING>), ','), 256) AS centroid_sha256",
    )
    clusters = checkpoint_and_measure(
        cluster_stats, inertia=f"coalesce(try_sum(cluster_inertia), {MAX_LONG})"
    )
    return join_lookup(clustering.assignments, clusters, ["cluster"]).selectExpr(
        *("id AS vec_id", "cluster", "distance", "cluster_inertia"),
        f"{clusters.facts['inertia']}L AS inertia",
        "centroid_sha256",
    )


def audit_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents removed by five quality filters, per language, for all 120 orderings.

    Also counts the documents labelled good or toxic that each step removes.
    """
    documents = read_corpus(spark, data_dir, "documents", spread=True)
    labels = read_corpus(spark, data_dir, "labels").selectExpr(
        "doc_id AS id", "quality", "toxic"
    )
    label_flags = aggregate(
        labels, ["id"], "any(quality = 1) AS good", "any(toxic = 1) AS toxic"
    )
    with text_signals(documents, col("lang")) as signals:
        audit = FilterAudit.take(
            signals.join(label_flags, "id", "left"),
            {name: expr(predicate) for name, predicate in QUALITY_FILTERS.items()},
            col("part"),
            {"good": col("good"), "toxic": col("toxic")},
        )
    return audit.orders(separator="").drop("filter")
