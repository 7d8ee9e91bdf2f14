"""Test incremental median and mode imputation, including when the history is reread."""

import numpy as np
import pandas as pd
import pytest

from tallygrove.features import Imputer, imputer, load_model, running_fills, save_model

COLUMNS = ["steady", "tied", "jumping", "late"]


def chunks() -> list[pd.DataFrame]:
    """Generate chunks where `jumping` shifts sharply in the fourth and `late` is NaN until the third."""
    rng, chunk_pdfs = np.random.default_rng(0), []
    for chunk_index, size in enumerate([2000, 2001, 500, 6000, 3]):
        columns = [
            rng.normal(size=size),
            rng.choice([-1.0, 0.0, 0.0, 0.0, 2.0, np.nan], size),
            rng.integers(900, size=size) + 5000.0 * (chunk_index == 3),
            rng.integers(3, size=size) * (1.0 if chunk_index > 1 else np.nan),
        ]
        chunk_pdfs.append(pd.DataFrame(dict(zip(COLUMNS, columns))))
    return chunk_pdfs


@pytest.fixture
def learn(spark, tmp_path, monkeypatch):
    """Return a generator function that fits an imputer one chunk at a time.

    For each chunk it yields the cumulative rows, the model and the columns whose history was read.
    """
    monkeypatch.setattr(imputer, "_UNMERGED_CHUNKS", 2)
    reads = []
    original_present = running_fills._present

    def present_spy(counts, features=None):
        reads.append((counts, features))
        return original_present(counts, features)

    monkeypatch.setattr(running_fills, "_present", present_spy)

    def fit_incrementally(strategy: str, chunk_pdfs: list[pd.DataFrame]):
        estimator = Imputer(list(chunk_pdfs[0]), strategy)
        model = None
        for n_chunks, chunk_pdf in enumerate(chunk_pdfs, 1):
            history_table = model and model.history.table()
            save_model(
                spark,
                estimator.partial_fit(spark.createDataFrame(chunk_pdf), model),
                tmp_path,
            )
            model = load_model(spark, tmp_path)
            reread_columns = {
                name
                for table, names in reads
                if table is history_table
                for name in names
            }
            yield pd.concat(chunk_pdfs[:n_chunks]), model, reread_columns

    return fit_incrementally


def test_median_rereads_history_only_when_outside_its_bracket(learn):
    rereads = []
    for cumulative_pdf, model, reread_columns in learn("median", chunks()):
        assert model.fills == pytest.approx(
            cumulative_pdf.median().fillna(0).to_dict(), rel=1e-15
        )
        rereads.append(reread_columns)
    assert rereads == [set(), set(), set(), {"jumping"}, set()]
    assert (
        model.running.counts.rows.where("feature = 'steady'").count()
        < len(cumulative_pdf) / 5
    )


def test_mode_rereads_history_only_when_it_could_change(learn):
    for cumulative_pdf, model, reread_columns in learn("most_frequent", chunks()):
        assert model.fills == cumulative_pdf.mode().min().fillna(0).to_dict()
        assert "tied" not in reread_columns


def test_mode_switches_to_smaller_value_when_cumulative_counts_tie(learn):
    chunk_pdfs = [
        pd.DataFrame({"x": x})
        for x in ([5.0] * 4 + [1.0], [1.0], [1.0, 9.0], [1.0], [5.0])
    ]
    actual = [
        (model.fills["x"], bool(reread_columns))
        for _, model, reread_columns in learn("most_frequent", chunk_pdfs)
    ]
    assert actual == [(5, False), (5, False), (5, False), (1, True), (5, True)]
