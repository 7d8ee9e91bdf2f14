"""Test the filter audit against a reference that applies the filters in every possible order."""

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit

from tallygrove.llm import jobs
from tallygrove.llm.filter_audit import FilterAudit, positional_popcount
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    random_text,
    with_conflicting_columns,
)
from tests.support import arrow_table, append_file, frame, records

LABELS_SCHEMA = "doc_id BIGINT, quality INT, toxic INT"


@given(st.lists(st.integers(0, 2**32 - 1), max_size=60), st.integers(1, 300))
def test_positional_popcount_counts_set_bits_per_position(words, repeats):
    expected = [repeats * sum(word >> bit & 1 for word in words) for bit in range(32)]
    assert (
        positional_popcount(np.array(words * repeats, np.uint32)).tolist() == expected
    )


def failed_filters(doc_id: int | None, text: str, documents: list[tuple]) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    duplicate_ids = [
        row[0] for row in documents if (row[1] or "") == text and row[0] is not None
    ]
    failures = {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": re.search("[#$%&*|]", text),
        "E": doc_id is not None and min(duplicate_ids) < doc_id,
    }
    return {name for name, fails in failures.items() if fails}


def reference_filter_audit(documents: list[tuple], labels: list[tuple]) -> list[tuple]:
    quality_ids, toxic_ids = (
        {row[0] for row in labels if row[n] == 1} - {None} for n in (1, 2)
    )
    filter_results = [
        (d[2] or "", d[0], failed_filters(d[0], d[1] or "", documents))
        for d in documents
    ]
    rows, shapley = [], Counter()
    for lang in {row[0] for row in filter_results}:
        lang_docs = [
            (doc_id, failed)
            for doc_lang, doc_id, failed in filter_results
            if doc_lang == lang
        ]
        for order in permutations("ABCDE"):
            remaining = lang_docs
            for step, name in enumerate(order, 1):
                removed_ids = [doc_id for doc_id, failed in remaining if name in failed]
                remaining = [
                    (doc_id, failed)
                    for doc_id, failed in remaining
                    if name not in failed
                ]
                redundant = sum(name in failed for _, failed in lang_docs) - len(
                    removed_ids
                )
                unique = sum(failed == {name} for _, failed in lang_docs)
                removed_by_label = [
                    sum(doc_id in ids for doc_id in removed_ids)
                    for ids in (quality_ids, toxic_ids)
                ]
                shapley[lang, name] += len(removed_ids)
                counts = (
                    len(remaining),
                    len(removed_ids),
                    redundant,
                    unique,
                    *removed_by_label,
                )
                rows.append((lang, "".join(order), step, *counts))
    return sorted((*row, shapley[row[0], row[1][row[2] - 1]]) for row in rows)


def test_job_matches_reference_for_every_filter_order(spark, tmp_path, both_plans):
    # Synthetic texts cover both sides of every threshold; a third are duplicates of one text.
    rng = random.Random(0)
    vocabulary = [f"w{i}" for i in range(100)]
    texts = [
        " ".join(vocabulary[:n] + ["w0"] * pad)
        for n, pad in [(99, 0), (80, 20), (79, 21)]
    ]
    texts.append(" ".join([*vocabulary[:79], "W0", *["w0"] * 20]))
    texts += ["A" + "\U0001f600" * 9, "AÉ" + "é" * 7]
    for _ in range(60):
        text = random_text(rng, rng.choice([20, 110, 600]), "bb") + rng.choice(
            ["", "", *"#$%&*|"]
        )
        texts.append(text.upper() if rng.random() < 0.3 else text)
    texts += [*EDGE_CASE_TEXTS, *[texts[1]] * 40, *texts[10:30]]
    rng.shuffle(texts)
    documents = [
        (n, text, rng.choice(["aa", "bb", "", None]), "s")
        for n, text in enumerate(texts)
    ]
    documents += [*documents[:5], (None, texts[0], "lonely", None)]
    labels = [
        (n, *rng.choices([0, 1, None], k=2))
        for n in [None, *range(0, 200, 2), *range(9)]
    ]
    for name, schema, rows in [
        ("documents", DOCUMENTS_SCHEMA, documents),
        ("labels", LABELS_SCHEMA, labels),
    ]:
        df = with_conflicting_columns(frame(spark, schema, rows)).selectExpr(
            "*", "1 AS part", "2 AS words"
        )
        df.repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert records(jobs.audit_filters(spark, str(tmp_path))) == reference_filter_audit(
        documents, labels
    )


def test_audit_supports_custom_filter_conditions(spark):
    numbers = spark.range(30_000).selectExpr("if(id = 0, NULL, id) AS n")
    failure_conditions = {"even": expr("n % 2 = 0"), "small": expr("n < 10000")}
    audit = FilterAudit.take(
        numbers, failure_conditions, lit(None), {"round": expr("n % 1000 = 0")}
    )
    assert records(audit.subsets()) == [
        ("", [], 30_000, 29),
        ("", ["even"], 15_001, 0),
        ("", ["even", "small"], 10_001, 0),
        ("", ["small"], 20_001, 20),
    ]
    last_step_df = audit.orders().filter("step = 2")
    assert records(
        last_step_df, "filter_order", "filter", "removed", "round_lost", "shapley"
    ) == [
        ("even > small", "small", 5000, 0, 5000 + 9999),
        ("small > even", "even", 10_000, 20, 10_000 + 14_999),
    ]
    unlabelled = FilterAudit.take(numbers, failure_conditions, lit("all")).orders()
    assert records(unlabelled) == records(
        audit.orders().drop("round_lost").replace("", "all")
    )
    with pytest.raises(ValueError, match="1 to 5 filters"):
        FilterAudit.take(numbers, dict.fromkeys("abcdef", lit(True)), lit(""))


def test_empty_input_returns_no_rows(spark, tmp_path):
    append_file(tmp_path, "documents", arrow_table(DOCUMENTS_SCHEMA, []))
    append_file(tmp_path, "labels", arrow_table(LABELS_SCHEMA, []))
    result_df = jobs.audit_filters(spark, str(tmp_path))
    assert (len(result_df.columns), result_df.count()) == (10, 0)
