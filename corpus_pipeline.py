"""Pipeline that filters, deduplicates, mixes and tokenizes raw documents.

Each stage consumes the output of the previous one, and all but the last preserve the input
schema. The two classifiers are trained on the labelled tables in the data directory.

Every stage processes the full text, returns no rows for empty input, and passes extra columns
through regardless of their names; only the last stage overwrites columns, namely those it adds.
The filters treat identical rows the same way, and later stages count them as duplicates.
"""

from pyspark.sql import DataFrame, SparkSession

from tallygrove.llm.jaccard import JaccardJoin
from tallygrove.llm.jobs import fit_toxicity_chain, multilingual_codec, plan_mixture
from tallygrove.llm.language import LanguageModel
from tallygrove.llm.tables import read_corpus, scratch_space, materialise
from tallygrove.workspace import FileSystemClient, new_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the classifier chain flags as toxic. NULL text is treated as empty."""
    return docs.filter(~fit_toxicity_chain(spark, sf_dir).verdict()["is_toxic"])


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the trained languages or contain no letters."""
    model = LanguageModel.fit(read_corpus(spark, sf_dir, "documents", spread=True))
    return docs.filter(~model.verdict()["rejected"])


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the lowest id per group.

    Documents without words are never considered duplicates.
    """
    return JaccardJoin(docs).deduplicated()


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to match the source weights, and interleave them.

    Rows are ordered by the mixing schedule, so every output file has the target source
    proportions. Empty documents are dropped.
    """
    return plan_mixture(docs).documents()


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text with ``token_ids``, ``n_tokens`` and ``lossless``. NULL yields no tokens."""
    return multilingual_codec(spark).round_trip(docs).drop("decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unknown_languages),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("byte_pair_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each stage's output as Parquet.

    A stage's input and intermediate tables are deleted once its output is written.
    """
    pipeline_dir = new_folder(spark, "pipeline")
    previous_paths = set()
    fs = FileSystemClient(spark, pipeline_dir)
    docs = read_corpus(spark, sf_dir, "documents", spread=True)
    for _, stage in STAGES:
        path = fs.new_folder(pipeline_dir)
        with scratch_space(spark):
            docs = materialise(stage(spark, docs, sf_dir), path)
        fs.remove_own(previous_paths)
        previous_paths = {path}
    return docs
