"""Small synthetic tables that match the jobs' input schemas and cover their edge cases.

The data is skewed, with one hot key holding about a third of each table's rows. It includes NULLs,
NaNs, duplicates, constant and empty groups, large means with low variance, and strings that differ
only subtly.
"""

import random
from datetime import datetime, timedelta
from functools import cache
from pathlib import Path

import pyarrow as pa

from tallygrove.sources.tables import FEATURES, SCHEMAS
from tests.support import NAN, arrow_table, append_file

_COLOURS = [
    "red",
    "red ",
    "RED",
    "",
    "cr\xe8me",
    "cre\u0300me",
    "\uff52",
    "\U0001f7e6",
    None,
]
_N_CHUNKS = 4
_TYPICAL_FEATURE_VALUES = dict(zip(FEATURES, [0.8, 20.0, 20.0, 1.0, 45.0, 3e6]))


def _maybe_missing(
    rng: random.Random, value: float, missing_rate: float = 0.06
) -> float | None:
    return rng.choice([None, NAN]) if rng.random() < missing_rate else value


def _skewed_key(rng: random.Random, n_keys: int) -> int:
    return 2**33 + (0 if rng.random() < 0.35 else rng.randrange(n_keys))


def _with_duplicates(rng: random.Random, rows: list) -> list:
    return rows + rng.sample(rows, len(rows) // 15) + [rows[0]] * 12


def _build_samples(rng: random.Random) -> list:
    rows = []
    for i in range(240):
        chunk = rng.randint(1, _N_CHUNKS) if i % 17 == 0 else 1 + i // 60
        source = None if i % 23 == 0 else _skewed_key(rng, 6)
        values = [
            round(rng.gauss(chunk / 3, 1), 4),
            round(rng.gauss(20, 4), 1),
            round(rng.lognormvariate(3, 1.2), 2),
            float(rng.randrange(4)),
            rng.randrange(80, 100) / 2,
            round(3e6 + rng.gauss(0, 3), 2),
        ]
        signal = values[0] - (values[1] - 20) / 5 + rng.gauss(0, 0.7)
        values = [_maybe_missing(rng, value) for value in values]
        if chunk == 1:
            values[4] = rng.choice([None, NAN])
        if source == 2**33 + 1:
            values[1:3] = 0.1, None
        colour = "late" if chunk == _N_CHUNKS and i % 5 == 0 else rng.choice(_COLOURS)
        target = int(signal + (colour == "red") > 0.9)
        grade = 5 if chunk > 2 and signal > 2.5 else min(2, int(abs(signal)))
        if source == 2**33 + 2 or i % 19 == 0:
            target = grade = None
        size = rng.choice([-1, 2, 10, 100, None])
        lot = rng.choice([f"lot-{i % 70}", None])
        rows.append(
            (2**34 + 7 * i, source, chunk, *values, colour, size, lot, target, grade)
        )
    singleton = (
        2**35,
        99,
        _N_CHUNKS,
        1.0,
        2.0,
        200.0,
        0.0,
        45.0,
        3e6,
        "red",
        2,
        "x" * 2000,
        1,
        1,
    )
    later_rows = [(2**36 + row[0], row[1], 9, *row[3:]) for row in rows[60:120]]
    unseen = (
        2**37,
        None,
        9,
        50.0,
        None,
        1.0,
        NAN,
        1.0,
        0.0,
        "unseen",
        7,
        "unseen",
        0,
        0,
    )
    return [*rows, singleton, *later_rows, unseen]


def _predictions(rng: random.Random) -> list:
    rows = []
    for i in range(330):
        y_true = rng.choice([0, 0, 1, 1, 2, None])
        y_pred = y_true if rng.random() < 0.6 else rng.choice([0, 1, 7, None])
        score = _maybe_missing(
            rng, round(min(1.0, rng.random() * 0.8 + 0.3 * (y_true == 1)), 1)
        )
        rows.append(
            (100 + 3 * i, _skewed_key(rng, 4), 1 + i // 90, y_true, y_pred, score)
        )
    edge_cases = [
        (5000, 1, 1, 1, 1, 0.5),
        (5001, 2, 2, None, None, None),
        (5002, 3, 2, None, 4, 0.0),
        (5003, 4, 3, 0, 2, 1.0),
    ]
    return _with_duplicates(rng, rows) + edge_cases


def _build_late_labels(rng: random.Random) -> list:
    start = datetime(2026, 1, 1)
    rows = [
        (i, 100 + rng.randrange(60), start + timedelta(hours=rng.randrange(4)), label)
        for i, label in enumerate(rng.choices([0, 1, 2, None], k=90))
    ]
    return _with_duplicates(rng, rows)


def _build_forecasts(rng: random.Random) -> list:
    rows = []
    for i in range(150):
        regressor = _skewed_key(rng, 5)
        y_true = {1: 0.1, 2: None, 3: 1e9 + rng.random() * 100}.get(
            regressor - 2**33, rng.random()
        )
        y_pred = (y_true or 0) + rng.gauss(0.5, 1)
        rows.append(
            (
                i,
                regressor,
                1 + i // 40,
                _maybe_missing(rng, y_true),
                _maybe_missing(rng, y_pred),
            )
        )
    return _with_duplicates(rng, rows)


def _random_vector(rng: random.Random, width: int = 16, level: float = 0.0) -> list:
    return [level + round(rng.gauss(0, 1), 3) for _ in range(width)]


def _build_feature_vectors(rng: random.Random) -> list:
    dup = _random_vector(rng)
    edge_cases = [
        None,
        [],
        _random_vector(rng, 12),
        [0.0] * 16,
        dup,
        dup,
        [None, *dup[1:]],
        [*dup[1:], NAN],
    ]
    rows = [
        (_skewed_key(rng, 4), vector)
        for vector in edge_cases + [_random_vector(rng) for _ in range(20)]
    ]
    rows += [(7, _random_vector(rng, level=1e6)) for _ in range(3)] + [
        (None, _random_vector(rng))
    ]
    return [(i, *row) for i, row in enumerate(rows)]


def _build_anchor_vectors(rng: random.Random) -> list:
    dup = _random_vector(rng)
    return list(
        enumerate(
            [
                dup,
                [0.0] * 16,
                _random_vector(rng),
                dup,
                [NAN] * 16,
                _random_vector(rng, 3),
            ]
        )
    )


def _build_tensor_rows(rng: random.Random) -> list:
    rows = [
        (_skewed_key(rng, 4), _random_vector(rng, rng.choice([3, 4, 4])))
        for _ in range(40)
    ]
    rows += [
        (1, None),
        (2, []),
        (3, [0.0, 0.0]),
        (4, [0.1] * 3),
        (5, [0.2, None]),
        (5, [NAN, 3.0]),
    ]
    rows += [
        (6, [1000.0, -10000.0, 255.9]),
        (6, [999.5, -10000.0, 256.1]),
        (6, [-900.0]),
        (6, None),
    ]
    return [(i, *row) for i, row in enumerate(rows)]


def _build_training_logs(rng: random.Random) -> list:
    models = ["decision_tree", "random_forest", ' odd, "model" ', "", "two\nlines"]
    steps = [
        (run, m, c) for run in range(6) for m in models[run // 5 :] for c in range(1, 5)
    ]
    steps += [(0, model, chunk) for model in models[:2] for chunk in range(5, 25)]
    steps.remove((2, "random_forest", 3))
    rows = []
    for i, step in enumerate(steps + rng.sample(steps, 10) + [(9, "decision_tree", 1)]):
        phase = "score" if step[0] == 3 and step[2] == 4 else "fit"
        seconds = 0.0 if step[0] == 4 else _maybe_missing(rng, rng.random())
        times = (seconds, None) if phase == "fit" else (None, seconds)
        names = ("accuracy", "precision", "recall", "f1", "rolling_accuracy")
        metrics = rng.choice(
            [None, {name: _maybe_missing(rng, rng.random(), 0.2) for name in names}]
        )
        accuracies = [_maybe_missing(rng, rng.random(), 0.15) for _ in range(2)]
        size = rng.randint(1, 500)
        memory = rng.choice([None, 5600])
        rows.append((i, *step, phase, size, *times, memory, *accuracies, metrics))
    return _with_duplicates(rng, rows)


def _build_moment_states(rng: random.Random) -> list:
    rows = []
    for i in range(90):
        feature = rng.choice(["a", "A", "huge"])
        mean = _maybe_missing(rng, rng.random() + (1e9 if feature == "huge" else 0))
        n = rng.choice([0, 1, 20, 2**33])
        rows.append(
            (
                i,
                _skewed_key(rng, 3),
                feature,
                1 + i // 30,
                n,
                mean,
                _maybe_missing(rng, n / 9),
            )
        )
    return _with_duplicates(rng, rows) + [
        (900, 1, "a", 1, 0, None, None),
        (901, 2, "a", 1, 1, 4.0, 0.0),
    ]


def _build_tree_nodes(rng: random.Random) -> list:
    rows = []

    def add_subtree(tree: tuple, n_classes: int, depth: int, max_depth: int) -> int:
        index = len(rows)
        rows.append(None)
        split = [None] * 4
        if depth < max_depth:
            feature = rng.choice(FEATURES)
            children = (
                add_subtree(tree, n_classes, depth + 1, max_depth - side)
                for side in (0, 1)
            )
            split = [feature, _TYPICAL_FEATURE_VALUES[feature], *children]
            if depth and rng.random() < 0.15:
                split[rng.randrange(4)] = None
        counts = [rng.choice([0, 0, 3]) for _ in range(n_classes)]
        rows[index] = (2**33 + index, *tree, depth, *split, counts)
        return 2**33 + index

    add_subtree((1, "tree", "target", 0), 2, 0, 4)
    add_subtree((2, "tree", "grade", 0), 3, 0, 0)
    for tree_no in range(3):
        add_subtree((3, "forest", "target", tree_no), 2, 0, 3)
        add_subtree((4, "forest", "grade", tree_no), 4, 0, tree_no)
    return rows


def _build_large_forest_nodes(rng: random.Random) -> list:
    """Build balanced, unbalanced and root-only trees. Some splits reference a missing child."""
    rows = []

    def add_subtree(tree_no: int, depth: int, depth_limits: tuple[int, int]) -> int:
        index, split = len(rows), [None] * 4
        rows.append(None)
        if depth < depth_limits[0]:
            feature = rng.choice(FEATURES)
            child_limits = depth_limits, (min(depth_limits),) * 2
            children = (
                add_subtree(tree_no, depth + 1, limits) for limits in child_limits
            )
            split = [
                feature,
                _TYPICAL_FEATURE_VALUES[feature] + rng.randint(0, 3) / 2,
                *children,
            ]
            if depth > 1 and rng.random() < 0.15:
                corrupt_field = rng.randrange(4)
                split[corrupt_field] = -index if corrupt_field > 1 else None
        counts = [rng.choice([0, 0, 3, 5]) for _ in range(3)]
        rows[index] = (2**33 + index, tree_no, depth, *split, counts)
        return 2**33 + index

    for tree_no, depth_limits in enumerate([(5, 5), (8, 3), (0, 0)]):
        add_subtree(tree_no, 0, depth_limits)
    return rows


def _build_events(rng: random.Random) -> list:
    rows = [
        (n, rng.choice(["a", "a", "A", None]), _maybe_missing(rng, rng.random()))
        for n in range(80)
    ]
    edge_cases = [
        ("a", float("inf")),
        ("one", 2.0),
        ("none", None),
        ("flat", 0.1),
        ("flat", 0.1),
    ]
    return _with_duplicates(rng, rows) + [(100, *row) for row in edge_cases]


def _build_embeddings(rng: random.Random) -> list:
    invalid = [
        [*_random_vector(rng, 62), None, 1.0],
        [NAN, float("inf"), *_random_vector(rng, 62)],
    ]
    return list(
        enumerate(
            [
                None,
                _random_vector(rng, 3),
                *invalid,
                *(_random_vector(rng, 64) for _ in range(12)),
            ]
        )
    )


_BUILDERS = {
    "samples": _build_samples,
    "predictions": _predictions,
    "late_labels": _build_late_labels,
    "forecasts": _build_forecasts,
    "feature_vectors": _build_feature_vectors,
    "anchor_vectors": _build_anchor_vectors,
    "tensor_rows": _build_tensor_rows,
    "training_logs": _build_training_logs,
    "moment_states": _build_moment_states,
    "tree_nodes": _build_tree_nodes,
    "large_forest_nodes": _build_large_forest_nodes,
    "events": _build_events,
    "embeddings": _build_embeddings,
}


@cache
def table(name: str) -> pa.Table:
    """Build the named table with its rows shuffled deterministically."""
    rng = random.Random(name)
    rows = _BUILDERS[name](rng)
    rng.shuffle(rows)
    return arrow_table(SCHEMAS[name], rows)


def write_all_tables(data_dir: Path) -> None:
    for name in _BUILDERS:
        rows = table(name)
        for start in range(3):
            append_file(data_dir, name, rows.take(list(range(start, rows.num_rows, 3))))
