"""The jobs that fit models, against brute force on awkward rows and by held-out accuracy."""

import csv
import math
import shutil
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pytest import approx

from tallygrove.features import Chain, NotFittedError, StandardScaler, load_model
from tallygrove.plans.ingest.jobs import csv_train_compare_models
from tallygrove.plans.models import jobs as models
from tallygrove.plans.training import jobs as training
from tallygrove.sources.csv_files import CsvExport
from tallygrove.sources.snapshots import SnapshotFolder
from tallygrove.sources.tables import FEATURES, read_table
from tallygrove.streaming.accumulators import ClassScores, ConfusionMatrix, RocAuc
from tallygrove.streaming.trainer import StreamTrainer
from tallygrove.trees import DecisionTreeClassifier, RandomForestClassifier
from tallygrove.workspace import run_in_parallel
from tests import awkward_tables, brute_force
from tests.brute_force import grow, get_labels, n_leaves, predict
from tests.support import (
    assert_ordered_rows_equal,
    data_dir,
    append_file,
    frame,
    records,
)


@pytest.fixture(scope="module")
def samples(spark) -> pd.DataFrame:
    return awkward_tables.table("samples").to_pandas().sort_values("sample_id")


def to_feature_matrix(rows: pd.DataFrame) -> np.ndarray:
    return rows[list(FEATURES)].to_numpy()


def iter_labelled_chunks(samples: pd.DataFrame, label: str):
    """Each labelled chunk's number, its rows, and all rows up to it."""
    labelled = samples.dropna(subset=label).sort_values(["chunk", "sample_id"])
    return [
        (n, rows, labelled[labelled.chunk <= n])
        for n, rows in labelled.groupby("chunk")
    ]


@pytest.fixture(scope="module")
def logs(spark, tmp_path_factory) -> dict:
    """What each training job returns after the first chunk, a stop, and all other chunks."""
    root = tmp_path_factory.mktemp("trained")

    def run_twice(job) -> list[tuple]:
        folder = root / job.__name__
        for condition in (pc.field("chunk") == 1, pc.field("chunk") > 1):
            append_file(
                folder, "samples", awkward_tables.table("samples").filter(condition)
            )
            found = job(spark, str(folder), folder / "out")
        return records(found)

    jobs = [
        training.stream_train_log,
        training.stream_train_raw_history,
        training.stream_test_then_train,
        training.stream_tree_refit,
        training.stream_train_growing_categories,
        training.stream_forest_refit,
        training.stream_serve_and_learn,
    ]
    return dict(zip(jobs, run_in_parallel(spark, run_twice, jobs)))


def test_tree_fit_lists_the_exact_tree_and_saves_it(
    spark, awkward_dir, samples, tmp_path
):
    tree = grow(to_feature_matrix(samples), get_labels(samples, "target"))
    expected = []
    for path, node in tree.items():
        zeros = node.counts.get(0, 0)
        ones = node.counts.get(1, 0)
        is_leaf = node.position is None
        expected.append(
            (
                brute_force.path_to_node_id(path),
                len(path),
                None if is_leaf else FEATURES[node.position],
                *(node.threshold, node.n_rows, zeros, ones),
                2 * zeros * ones / max(zeros + ones, 1) ** 2,
                node.majority if is_leaf else None,
            )
        )
    assert_ordered_rows_equal(
        records(models.tree_fit(spark, awkward_dir, tmp_path)), sorted(expected)
    )
    saved = load_model(spark, tmp_path / "model").transform(
        read_table(spark, awkward_dir, "samples")
    )
    predicted = [label for _, label in records(saved, "sample_id", "prediction")]
    assert predicted == predict(tree, to_feature_matrix(samples)).tolist()


def test_every_source_gets_its_own_exact_tree(spark, awkward_dir, samples):
    expected = []
    for source, rows in (
        samples.dropna(subset="grade").fillna({"source_id": 0}).groupby("source_id")
    ):
        x = to_feature_matrix(rows)
        y = get_labels(rows, "grade")
        tree = grow(x, y, max_depth=None, min_samples_leaf=5)
        root = None if tree[""].position is None else FEATURES[tree[""].position]
        shape = max(map(len, tree)), n_leaves(tree), root, tree[""].threshold
        expected.append(
            (source or None, len(y), *shape, np.mean(predict(tree, x) == y))
        )
    assert_ordered_rows_equal(
        records(models.tree_per_source(spark, awkward_dir)), expected
    )


def test_later_samples_are_predicted_by_the_tree_of_their_source(
    spark, awkward_dir, samples, both_plans
):
    sourced = samples.fillna({"source_id": 0})
    expected = []
    for _, own in sourced.groupby("source_id"):
        past = own[own.chunk <= 8].dropna(subset="grade")
        later = own[own.chunk > 8]
        tree = grow(
            to_feature_matrix(past),
            get_labels(past, "grade"),
            max_depth=None,
            min_samples_leaf=5,
        )
        for sample_id, leaf in zip(
            later.sample_id, brute_force.find_leaves(tree, to_feature_matrix(later))
        ):
            known = leaf.n_rows and (
                leaf.majority,
                leaf.counts[leaf.majority] / leaf.n_rows,
            )
            expected.append((sample_id, *(known or (None, None))))
    found = models.tree_per_source_predict(spark, awkward_dir)
    assert_ordered_rows_equal(
        records(found, "sample_id", "prediction", "probability"), sorted(expected)
    )
    assert any(prediction is None for _, prediction, _ in expected)


@pytest.mark.parametrize(
    "job", [models.tree_per_source_predict, models.saved_model_evaluation]
)
def test_a_table_that_lacks_a_feature_is_rejected(spark, tmp_path, job):
    append_file(tmp_path, "tree_nodes", awkward_tables.table("tree_nodes"))
    append_file(
        tmp_path, "samples", awkward_tables.table("samples").drop_columns("feature_2")
    )
    with pytest.raises(ValueError, match="feature_2"):
        job(spark, str(tmp_path))


def test_every_fold_of_a_cross_validation_equals_brute_force(
    spark, awkward_dir, samples, tmp_path
):
    labelled = samples.dropna(subset="target")
    expected = []
    folds = 5 * np.arange(len(labelled)) // len(labelled)
    for fold in range(5):
        x, y, seen = (
            to_feature_matrix(labelled),
            get_labels(labelled, "target"),
            folds != fold,
        )
        columns = (labelled[name] for name in ("colour", "size_code", "lot"))
        indicators = [
            own == value for own in columns for value in sorted(set(own[seen].dropna()))
        ]
        x = np.column_stack(
            [np.where(np.isnan(x), np.nanmean(x[seen], axis=0), x), *indicators]
        )
        tree = grow(x[seen], y[seen])
        on_categories = sum(
            (node.position or 0) >= len(FEATURES) for node in tree.values()
        )
        accuracy = np.mean(predict(tree, x[~seen]) == y[~seen])
        expected.append(
            (fold, sum(~seen), x.shape[1], n_leaves(tree), on_categories, accuracy)
        )
    assert_ordered_rows_equal(
        records(models.cross_validate_model(spark, awkward_dir, tmp_path)), expected
    )
    written = records(
        SnapshotFolder(spark, tmp_path).read("predictions"), "sample_id", "fold"
    )
    assert written == list(zip(labelled.sample_id, folds))

    append_file(tmp_path / "few", "samples", awkward_tables.table("samples")[:4])
    with pytest.raises(ValueError, match="cannot be cut into 5 folds"):
        models.cross_validate_model(spark, str(tmp_path / "few"))


def test_a_reloaded_model_goes_on_learning_without_its_first_input(
    spark, samples, tmp_path
):
    table = awkward_tables.table("samples")
    append_file(tmp_path / "past", "samples", table.filter(pc.field("chunk") <= 8))
    training.saved_model_warm_start(spark, str(tmp_path / "past"), tmp_path / "first")
    shutil.copytree(tmp_path / "first" / "model", tmp_path / "second" / "model")
    append_file(tmp_path / "later", "samples", table.filter(pc.field("chunk") > 8))
    found = training.saved_model_warm_start(
        spark, str(tmp_path / "later"), tmp_path / "second"
    )

    labelled = samples.dropna(subset="target").sort_values("chunk")
    history = []
    expected = []
    for version, batch in labelled.groupby(np.maximum(labelled.chunk, 8)):
        seen = labelled[labelled.chunk <= version]
        fills = np.nanmedian(to_feature_matrix(seen), axis=0)
        history.append(
            np.where(
                np.isnan(to_feature_matrix(batch)), fills, to_feature_matrix(batch)
            )
        )
        for path, node in grow(np.vstack(history), get_labels(seen, "target")).items():
            at = node.position
            counts = (node.counts.get(label, 0) for label in (0, 1))
            split = (
                [None] * 3
                if at is None
                else (FEATURES[at], node.threshold, float(fills[at]))
            )
            expected.append(
                (version, brute_force.path_to_node_id(path), *split, *counts)
            )
    assert_ordered_rows_equal(records(found), sorted(expected))


def test_the_depth_sweep_equals_a_separate_fit_for_every_depth(
    spark, awkward_dir, samples
):
    labelled = samples.dropna(subset="target")
    expected = []
    parts = [labelled[labelled.chunk <= 8], labelled[labelled.chunk > 8]]
    parts = [(to_feature_matrix(rows), get_labels(rows, "target")) for rows in parts]
    for criterion in ("entropy", "gini"):
        for depth in range(11):
            tree = grow(*parts[0], max_depth=depth, criterion=criterion)
            accuracies = (np.mean(predict(tree, x) == y) for x, y in parts)
            expected.append((criterion, depth, n_leaves(tree), *accuracies))
    assert_ordered_rows_equal(
        records(models.tree_depth_sweep(spark, awkward_dir)), expected
    )


def test_a_batch_model_predicts_later_rows_as_brute_force(
    spark, awkward_dir, samples, tmp_path
):
    past = samples[samples.chunk <= 8].dropna(subset="target")
    later = samples[samples.chunk > 8]
    (prepare,) = brute_force.fit_incremental_preprocessors([to_feature_matrix(past)])
    tree = grow(
        prepare(to_feature_matrix(past)), get_labels(past, "target"), max_depth=8
    )
    leaves = brute_force.find_leaves(
        tree, prepare(to_feature_matrix(later)), tolerance=1e-12
    )
    found = models.batch_fit_predict(spark, awkward_dir, tmp_path)
    assert_ordered_rows_equal(
        records(found.drop("target")),
        [
            (i, n.majority, n.counts.get(1, 0) / n.n_rows)
            for i, n in zip(later.sample_id, leaves)
        ],
    )
    hits = sum(leaf.majority == label for leaf, label in zip(leaves, later.target))
    report = SnapshotFolder(spark, tmp_path).read("holdout_accuracy")
    assert records(report, "n", "n_correct") == [(later.target.count(), hits)]


def test_the_binned_tree_is_nearly_as_good_as_the_exact_one(spark, tmp_path):
    labelled = read_table(spark, data_dir("sf0.01"), "samples").where(
        "target IS NOT NULL"
    )
    nodes = (
        models.tree_fit_binned(spark, data_dir("sf0.01"), tmp_path)
        .toArrow()
        .to_pandas()
    )
    assert nodes.groupby("feature").threshold.nunique().max() <= 256
    binned = load_model(spark, tmp_path / "model")
    reached = binned.transform(labelled).groupBy("leaf").count()
    assert records(reached) == records(
        binned.nodes.where("feature IS NULL"), "path", "n_rows"
    )

    def root_gain(model):
        root, *children = model.nodes.where("depth <= 1").orderBy("depth").collect()
        return (
            root.impurity - sum(c.impurity * c.n_rows for c in children) / root.n_rows
        )

    exact = DecisionTreeClassifier(FEATURES, "target").fit(labelled)
    assert root_gain(binned) >= 0.98 * root_gain(exact)
    assert binned.score(labelled) >= exact.score(labelled) - 0.02


def test_a_forest_has_whole_trees_that_differ_and_vote_well(spark, tmp_path):
    labelled = read_table(spark, data_dir("sf0.01"), "samples").where(
        "target IS NOT NULL"
    )
    found = models.forest_fit(spark, data_dir("sf0.01"), tmp_path).collect()
    counts = {(row.tree_no, row.node): np.array(row[-2:]) for row in found}
    for row in found:
        own = counts[row.tree_no, row.node]
        assert own.sum() > 0
        if row.feature is not None:
            children = (
                counts[row.tree_no, 2 * row.node]
                + counts[row.tree_no, 2 * row.node + 1]
            )
            assert own.all() and (children == own).all()
    n = labelled.count()
    roots = [counts[tree_no, 1].sum() for tree_no in range(10)]
    assert roots == approx([n] * 10, abs=5 * math.sqrt(n)) and len(set(roots)) > 5
    assert load_model(spark, tmp_path / "model").score(labelled) >= 0.68


def test_a_forest_on_mixed_columns_predicts_held_out_grades(spark, tmp_path):
    found = models.forest_mixed_columns(spark, data_dir("sf0.01"), tmp_path)
    assert (
        found.count()
        == read_table(spark, data_dir("sf0.01"), "samples").where("chunk > 8").count()
    )
    assert found.where("(probability > 0 AND probability <= 1) IS NOT TRUE").isEmpty()
    reports = SnapshotFolder(spark, tmp_path)
    n, _, accuracy = reports.read("holdout_accuracy").first()
    assert accuracy >= 0.45
    assert sum(cell for *_, cell in records(reports.read("confusion"))) == n


def test_the_training_log_equals_brute_force(samples, logs):
    chunks = iter_labelled_chunks(samples, "target")
    expected = []
    history = []
    guesses = []
    preparations = brute_force.fit_incremental_preprocessors(
        [to_feature_matrix(rows) for _, rows, _ in chunks]
    )
    for (number, rows, seen), prepare in zip(chunks, preparations):
        history.append(prepare(to_feature_matrix(rows)))
        y = get_labels(seen, "target")
        guesses += predict(
            grow(np.vstack(history), y, max_depth=6), history[-1]
        ).tolist()
        hits, tp = y == guesses, y @ guesses
        scores = tp / sum(guesses), tp / y.sum(), 2 * tp / (sum(guesses) + y.sum())
        accuracies = hits[-len(rows) :].mean(), hits.mean()
        expected.append(
            (number, len(rows), 56 * len(rows), *accuracies, *scores, hits[-40:].mean())
        )
    assert_ordered_rows_equal(logs[training.stream_train_log], expected)


def test_training_on_raw_history_equals_a_batch_fit_after_every_chunk(samples, logs):
    expected, scores = [], []
    for number, rows, seen in iter_labelled_chunks(samples, "target"):
        (prepare,), y = brute_force.fit_incremental_preprocessors(
            [to_feature_matrix(seen)]
        ), get_labels(seen, "target")
        tree = grow(prepare(to_feature_matrix(seen)), y, max_depth=6)
        leaves = brute_force.find_leaves(tree, prepare(to_feature_matrix(rows)))
        scores += [leaf.counts.get(1, 0) / leaf.n_rows for leaf in leaves]
        accuracy = np.mean(rows.target == [leaf.majority for leaf in leaves])
        gaps = np.subtract.outer(np.array(scores)[y == 1], np.array(scores)[y == 0])
        expected.append(
            (number, len(rows), len(seen), accuracy, (np.sign(gaps).mean() + 1) / 2)
        )
    assert_ordered_rows_equal(logs[training.stream_train_raw_history], expected)


def test_scoring_before_learning_equals_brute_force(samples, logs):
    expected = []
    hits = {"score": [], "fit": []}
    tree = None
    for number, rows, seen in iter_labelled_chunks(samples, "target"):
        for phase in ["score", "fit"] if tree else ["fit"]:
            if phase == "fit":
                tree = grow(
                    to_feature_matrix(seen), get_labels(seen, "target"), max_depth=6
                )
            own = predict(tree, to_feature_matrix(rows)) == rows.target
            hits[phase] += own.tolist()
            accuracies = (
                own.mean(),
                np.mean(hits[phase]),
                np.mean(hits["score"] + hits["fit"]),
            )
            expected.append((number, phase, len(expected) + 1, len(rows), *accuracies))
    found = logs[training.stream_test_then_train]
    assert_ordered_rows_equal(found, sorted(expected))


def test_every_version_of_a_refitted_tree_equals_brute_force(samples, logs):
    expected = []
    for number, _, seen in iter_labelled_chunks(samples, "grade"):
        x = to_feature_matrix(seen)
        y = get_labels(seen, "grade")
        tree = grow(x, y, max_depth=8, criterion="entropy")
        shape = (
            max(map(len, tree)),
            n_leaves(tree),
            FEATURES[tree[""].position],
            tree[""].threshold,
        )
        expected.append(
            (number, len(y), len(set(y)), *shape, np.mean(predict(tree, x) == y))
        )
    assert expected[0][2] < expected[-1][2]
    assert_ordered_rows_equal(logs[training.stream_tree_refit], expected)


def test_every_chunk_is_served_by_the_tree_of_the_chunks_before_it(samples, logs):
    expected = []
    for number, rows in list(samples.groupby("chunk"))[1:]:
        seen = samples[samples.chunk < number].dropna(subset="grade")
        leaves = brute_force.find_leaves(
            grow(to_feature_matrix(seen), get_labels(seen, "grade")),
            to_feature_matrix(rows),
        )
        expected += [
            (
                key,
                grade,
                seen.chunk.max(),
                leaf.majority,
                leaf.counts.get(grade, 0) / leaf.n_rows,
            )
            for key, leaf in zip(rows.sample_id, leaves)
            for grade in range(5)
        ]
    assert_ordered_rows_equal(logs[training.stream_serve_and_learn], sorted(expected))


def test_a_tree_on_growing_categories_equals_brute_force(samples, logs):
    expected = []
    for number, rows, seen in iter_labelled_chunks(samples, "target"):
        columns = (seen[name] for name in ("colour", "size_code"))
        indicators = [
            column == value
            for column in columns
            for value in sorted(set(column.dropna()))
        ]
        x = np.column_stack([to_feature_matrix(seen), *indicators])
        tree = grow(x, get_labels(seen, "target"), max_depth=6)
        on_categories = sum(
            (node.position or 0) >= len(FEATURES) for node in tree.values()
        )
        accuracy = np.mean(predict(tree, x[-len(rows) :]) == rows.target)
        expected.append(
            (number, len(seen), x.shape[1], n_leaves(tree), on_categories, accuracy)
        )
    assert expected[1][2] < expected[-1][2] and expected[-1][4] > 0
    found = logs[training.stream_train_growing_categories]
    assert_ordered_rows_equal(found, expected)


def test_every_version_of_a_refitted_forest_equals_a_batch_fit(
    spark, awkward_dir, samples, logs
):
    labelled = read_table(spark, awkward_dir, "samples").where("target IS NOT NULL")
    forest = RandomForestClassifier(
        FEATURES, "target", id_columns=["sample_id"], seed=42
    )
    expected, model = [], None
    for number, rows, seen in iter_labelled_chunks(samples, "target"):
        chunk = labelled.where(f"chunk = {number}")
        prior = model and model.score(chunk)
        model = forest.fit(labelled.where(f"chunk <= {number}"))
        leaves = model.nodes.where("feature IS NULL").count()
        expected.append(
            (number, len(rows), len(seen), 10, leaves, prior, model.score(chunk))
        )
    assert_ordered_rows_equal(logs[training.stream_forest_refit], expected)


def holdout_accuracies(
    x, y, n_training: int, chunk_size: int, **options
) -> list[float]:
    chunks = np.split(x[:n_training], range(chunk_size, n_training, chunk_size))
    history = np.empty((0, x.shape[1]))
    accuracies = []
    for chunk, prepare in zip(
        chunks, brute_force.fit_incremental_preprocessors(chunks)
    ):
        history = np.vstack([history, prepare(chunk)])
        tree = grow(history, y[: len(history)], **options)
        accuracies.append(
            np.mean(predict(tree, prepare(x[n_training:])) == y[n_training:])
        )
    return accuracies


def test_the_learning_curve_reaches_a_good_accuracy_and_is_exported(spark, tmp_path):
    curve = records(
        training.holdout_learning_curve(spark, data_dir("sf0.01"), tmp_path)
    )
    n = (
        read_table(spark, data_dir("sf0.01"), "samples")
        .where("target IS NOT NULL")
        .count()
    )
    assert [row[1:3] for row in curve[:15]] == [
        (chunk, math.ceil(n / 20)) for chunk in range(1, 16)
    ]
    (tree, *_, tree_accuracy), (forest, _, _, seen, _, forest_accuracy) = (
        curve[15],
        curve[31],
    )
    assert (tree, forest, seen) == ("decision_tree", "random_forest", 4 * n // 5)
    assert tree_accuracy >= 0.77 and forest_accuracy >= 0.66
    for path in Path(CsvExport(spark, tmp_path / "results").path).glob("*.csv"):
        header = next(csv.reader(path.read_text().splitlines()))
        assert header == sorted(header) and "train_time_sec" in header
    overheads = records(
        SnapshotFolder(spark, tmp_path).read("timing"), "model", "overhead"
    )
    assert overheads[0] == ("decision_tree", 1) and overheads[1][1] > 0
    assert (
        records(training.holdout_learning_curve(spark, data_dir("sf0.01"), tmp_path))
        == curve
    )


def test_models_learned_from_csv_files_equal_brute_force(spark, tmp_path):
    rng = np.random.default_rng(0)
    x = rng.normal([0, 50, 0, 0], [1, 9, 1, 1], (125, 4))
    y = (x[:, 0] + x[:, 2] + rng.normal(0, 0.3, 125) > 0).astype(int)
    x[rng.random(x.shape) < 0.05] = np.nan
    lines = [
        ",".join(map(repr, [*row, float(label)])) for row, label in zip(x.tolist(), y)
    ]
    (tmp_path / "csv").mkdir()
    assert csv_train_compare_models(
        spark, str(tmp_path / "csv"), tmp_path / "out"
    ).isEmpty()
    for file_id, own in {10: lines[70:], 9: lines[:70]}.items():
        folder = tmp_path / "csv" / f"file_id={file_id}"
        folder.mkdir(parents=True)
        (folder / "data.csv").write_text(
            "\n".join(["header", "1,2,3,4,2", "1,2,3,4,", "1", *own])
        )

    log = records(
        csv_train_compare_models(spark, str(tmp_path / "csv"), tmp_path / "out")
    )
    assert [row[1:4] for row in log[:9]] == [(n, 13, 520) for n in range(1, 9)] + [
        (9, 1, 40)
    ]
    assert [row[-1] for row in log[:18]] == approx(
        holdout_accuracies(x, y, 105, 13, max_depth=6)
        + holdout_accuracies(x, y, 105, 13, max_depth=8, criterion="entropy")
    )
    assert log == records(
        csv_train_compare_models(spark, str(tmp_path / "csv"), tmp_path / "out")
    )
    out = SnapshotFolder(spark, tmp_path / "out")
    assert (
        records(out.read("quarantine"), "reason")
        == [("cell_count",)] * 2 + [("no_class",)] * 4
    )
    assert (out.read("importances").count(), out.read("last_chunk").count()) == (4, 13)
    scored = (
        SnapshotFolder(spark, tmp_path / "out" / "training")
        .read("log")
        .where("phase = 'score'")
    )
    assert records(scored, "model", "chunk_size", "size(confusion)") == [
        ("random_forest", 20, 4)
    ]
    (tmp_path / "csv" / "late.csv").write_text("\n".join(["header", *lines[:2]]))
    with pytest.raises(ValueError, match="late.csv landed after learning began"):
        csv_train_compare_models(spark, str(tmp_path / "csv"), tmp_path / "out")


def make_ramp_df(spark):
    values = [(1 + n // 2, n, int(n > 1)) for n in range(4)]
    return frame(spark, "chunk INT, x DOUBLE, y INT", values)


@pytest.mark.parametrize(
    ("history", "leaves", "label"), [("as_seen", 4, 0), ("raw", 2, 1)]
)
def test_history_keeps_its_old_scaling_unless_it_is_raw(
    spark, tmp_path, history, leaves, label
):
    trainer = StreamTrainer(
        spark,
        tmp_path,
        {"tree": DecisionTreeClassifier(["x"], "y")},
        "y",
        preparation=Chain([("scale", StandardScaler(["x"]))]),
        history=history,
    )
    model = trainer.update(make_ramp_df(spark)).model("tree")
    assert records(model["tree"].summary(), "n_leaves") == [(leaves,)]
    assert records(
        model.transform(frame(spark, "x DOUBLE", [(2.5,)])), "prediction"
    ) == [(label,)]
    assert trainer.model("tree", version=1)["tree"].classes == [0]


def test_a_backfill_that_stops_goes_on_with_the_next_chunk(spark, tmp_path):
    def trainer():
        return StreamTrainer(
            spark, tmp_path, {"tree": DecisionTreeClassifier(["x"], "y")}, "y"
        )

    broken = make_ramp_df(spark).selectExpr("chunk", "x", "if(chunk = 2, -1, y) AS y")
    with pytest.raises(ValueError, match="negative"):
        trainer().backfill(broken)
    for _ in range(2):
        log = trainer().backfill(make_ramp_df(spark)).log()
        assert records(log, "chunk", "rows_seen") == [(1, 2), (2, 4)]
    with pytest.raises(ValueError, match="have changed"):
        trainer().backfill(make_ramp_df(spark).where("x > 0"))


def test_replays_change_nothing_and_a_reset_keeps_the_model(spark, tmp_path):
    columns = {"truth": "y", "prediction": "prediction"}
    metrics = {
        "scores": ClassScores(**columns),
        "confusion": ConfusionMatrix(**columns),
    }
    tree = DecisionTreeClassifier(["x"], "y")
    rows = make_ramp_df(spark)
    trainer = StreamTrainer(
        spark, tmp_path, {"tree": tree}, "y", metrics=metrics, chunk_column=None
    )
    with pytest.raises(NotFittedError):
        trainer.score_chunk(rows)
    for batch_id, batch in [(0, rows), (0, rows), (1, rows.limit(0))]:
        trainer.process_batch(batch, batch_id)
    trainer.score_chunk(rows.selectExpr("x", "0 AS y"))
    logged = (
        "entry_no",
        "phase",
        "cumulative_accuracy",
        "scores.accuracy",
        "confusion.n",
    )
    assert records(trainer.log(), *logged) == [
        (1, "fit", 1, 1, [2, 0, 0, 2]),
        (2, "score", 0.5, 0.75, [4, 2, 0, 2]),
    ]
    trainer.reset()
    assert trainer.log().isEmpty()
    trainer.score_chunk(rows)
    assert records(trainer.log(), *logged) == [(1, "score", 1, 1, [2, 0, 0, 2])]


def test_any_spark_ml_classifier_can_be_trained_beside_the_trees(spark, tmp_path):
    classifiers = {
        "linear": LogisticRegression(labelCol="y", maxIter=5),
        "binned": DecisionTreeClassifier(["x"], "y", max_bins=8),
    }
    trainer = StreamTrainer(
        spark,
        tmp_path,
        classifiers,
        "y",
        preparation=Chain(
            [("assemble", VectorAssembler(inputCols=["x"], outputCol="features"))]
        ),
        metrics={"ranking": RocAuc(truth="y")},
        test_then_train=True,
    )
    log = trainer.update(
        make_ramp_df(spark).selectExpr("INT(x % 2) AS chunk", "sign(x - 1.5) AS x", "y")
    ).log()
    assert records(
        log, "model", "entry_no", "n_features", "chunk_accuracy", "ranking.auc"
    ) == [
        (name, entry_no, 1, 1, 1)
        for name in sorted(classifiers)
        for entry_no in (1, 2, 3)
    ]
    assert trainer.model("linear", version=1)["linear"].coefficients[0] > 0
