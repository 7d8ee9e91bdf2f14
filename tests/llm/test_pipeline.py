"""Tests for each corpus pipeline stage, using documents with injected synthetic cases."""

from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest

import corpus_pipeline
from tallygrove import workspace
from tallygrove.llm import tables
from tallygrove.llm.tables import read_corpus, materialise
from tallygrove.workspace import run_in_parallel
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import data_dir, frame, records

TOXIC = -1
FOREIGN = -2
NEAR_COPY = 10**6
ODD = -100


@pytest.fixture(scope="module")
def outputs(spark) -> dict:
    """Return the pipeline input and each stage's output, keyed by stage name."""
    input_dir = data_dir("sf0.01")
    documents_df = read_corpus(spark, input_dir, "documents")
    labels_df = read_corpus(spark, input_dir, "labels").filter(
        "quality = 1 AND toxic = 0"
    )
    clean_df = documents_df.join(labels_df, "doc_id", "semi")
    original = min(
        clean_df.filter("lang = 'en' AND n_chars BETWEEN 1000 AND 2000").collect()
    )
    injected_texts = {
        TOXIC: f"{original.text[:300]} stupid idiot, worthless trash",
        FOREIGN: "съешь же ещё этих мягких булок " * 20,
        NEAR_COPY: f"{original.text} and one more",
        original.doc_id: original.text,
        None: original.text,
        **dict(enumerate(EDGE_CASE_TEXTS, ODD)),
    }
    rows = [(doc_id, text, None, None, None) for doc_id, text in injected_texts.items()]
    df = with_conflicting_columns(
        clean_df.union(frame(spark, documents_df.schema.simpleString(), rows))
    )
    stage_outputs = {"input": df}
    for name, stage in corpus_pipeline.STAGES:
        stage_outputs[name] = df = materialise(stage(spark, df, input_dir))
    return stage_outputs


def count_doc_ids(df) -> Counter:
    return Counter(doc_id for (doc_id,) in records(df, "doc_id"))


def test_all_stages_except_last_preserve_schema(outputs):
    *upstream_dfs, final_df = outputs.values()
    assert all(df.dtypes == upstream_dfs[0].dtypes for df in upstream_dfs)
    assert count_doc_ids(final_df) == count_doc_ids(upstream_dfs[-1])
    assert final_df.filter(
        "NOT lossless OR n_tokens != size(token_ids) OR n_tokens = 0"
    ).isEmpty()


def test_filters_drop_injected_cases_and_keep_clean_documents(outputs):
    assert list(
        count_doc_ids(outputs["input"]) - count_doc_ids(outputs["toxicity"])
    ) == [TOXIC]
    rejected = count_doc_ids(outputs["toxicity"]) - count_doc_ids(
        outputs["language_id"]
    )
    assert {FOREIGN, ODD, ODD + 1, ODD + 2, ODD + 3} <= set(rejected) and max(
        rejected
    ) < 0


def test_documents_are_deduplicated_then_sampled_at_most_twice(outputs):
    deduped = count_doc_ids(outputs["near_duplicates"])
    mixed = count_doc_ids(outputs["mixing"])
    assert {NEAR_COPY, None} <= set(count_doc_ids(outputs["language_id"])) - set(
        deduped
    )
    assert (
        deduped.total()
        == len(deduped)
        == len(set(records(outputs["near_duplicates"], "text")))
    )
    assert set(mixed) <= set(deduped) and max(mixed.values()) == 2
    assert 1.3 < mixed.total() / deduped.total() < 1.7


def test_downstream_stages_handle_edge_case_texts_in_isolation(spark):
    rows = [
        (doc_id, text, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2
    df = with_conflicting_columns(frame(spark, DOCUMENTS_SCHEMA, rows))
    stages = corpus_pipeline.STAGES[2:]
    deduped_df, mixed_df, encoded_df = run_in_parallel(
        spark, lambda stage: stage[1](spark, df, ""), stages
    )
    assert count_doc_ids(deduped_df) == {
        doc_id: 2 if doc_id < 3 else 1 for doc_id in range(len(EDGE_CASE_TEXTS))
    }
    assert set(count_doc_ids(mixed_df)) == set(range(3, len(EDGE_CASE_TEXTS)))
    assert count_doc_ids(
        encoded_df.filter("lossless AND (n_tokens > 0) = (doc_id > 1)")
    ) == count_doc_ids(df)


def test_pipeline_handles_empty_corpus_and_cleans_up_intermediate_tables(
    spark, tmp_path, monkeypatch
):
    workspace.shared_folder(spark)
    for module in (workspace, tables):
        monkeypatch.setattr(module, "shared_folder", lambda _: str(tmp_path / "shared"))
    for name in ("documents", "labels"):
        empty_df = read_corpus(spark, data_dir("sf0.001"), name).limit(0)
        empty_df.write.parquet(str(tmp_path / f"{name}.parquet"))
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.isEmpty() and result_df.columns[-3:] == [
        "token_ids",
        "n_tokens",
        "lossless",
    ]
    (success_marker,) = (tmp_path / "shared").rglob("_SUCCESS")
    assert {Path(urlparse(file).path).parent for file in result_df.inputFiles()} == {
        success_marker.parent
    }
