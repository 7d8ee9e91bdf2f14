"""Test the built-in corpus jobs against their SQL and the reference tokenizer libraries."""

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallygrove.llm import jobs
from tallygrove.llm.__main__ import main
from tallygrove.llm.byte_pairs import read_ranks
from tests.llm import test_byte_pairs, test_token_counts
from tests.llm.corpus import vocabulary_file
from tests.support import data_dir, append_file, records


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    """Copy the sf0.001 tables, adding duplicate rows and one NULL row to each under new ids."""
    root = tmp_path_factory.mktemp("corpus")
    for name in ("documents", "embeddings", "pages", "labels"):
        table = pq.read_table(f"{data_dir('sf0.001')}/{name}.parquet")
        augmented = table.take([*range(table.num_rows), 3, 3, 8, None])
        ids = pa.array(range(augmented.num_rows), pa.int64())
        append_file(root, name, augmented.set_column(0, table.column_names[0], ids))
    return str(root)


def read_texts(folder: str) -> list[str]:
    return [
        text or ""
        for text in pq.read_table(f"{folder}/documents.parquet")["text"].to_pylist()
    ]


def test_round_trip_digests_match_reference_tokenizer(spark, folder):
    tokenizer = test_byte_pairs.library(
        read_ranks(vocabulary_file("byte_bpe_multi_50k.tiktoken"))
    )
    expected = []
    for doc_id, text in enumerate(read_texts(folder)):
        token_ids = np.array(tokenizer.encode_ordinary(text), "<u4")
        digests = (
            hashlib.sha256(data).hexdigest() for data in (token_ids, text.encode())
        )
        expected.append((doc_id, len(token_ids), *digests))
    assert records(jobs.byte_pair_round_trip(spark, folder)) == expected


def test_count_tokens_flags_documents_exceeding_context_length(spark, folder):
    encode = test_token_counts.library("word_bpe_49k.json")
    sizes = [(len(text.encode()), len(encode(text))) for text in read_texts(folder)]
    expected = [(doc_id, *size, size[1] > 2048) for doc_id, size in enumerate(sizes)]
    assert records(jobs.count_tokens(spark, folder)) == expected
    assert any(exceeds_context for *_, exceeds_context in expected)


def test_cli_runs_job(spark, tmp_path):
    main(
        [
            "format_conversations",
            data_dir("sf0.001"),
            "--result",
            str(tmp_path / "result"),
        ]
    )
    n_turns = pq.read_metadata(f"{data_dir('sf0.001')}/conversations.parquet").num_rows
    assert records(spark.read.parquet(str(tmp_path / "result")), "sum(n_turns)") == [
        (n_turns,)
    ]
