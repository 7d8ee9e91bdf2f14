"""Test activations, log-sum-exp, softmax and norm clipping."""

import math

import numpy as np
import pytest
from pytest import approx

from tallygrove.functions import activations, arrays
from tallygrove.operators import matrices
from tests.support import NAN, frame, records


def test_activation_applies_to_scalars_and_nested_arrays(spark):
    df = frame(
        spark, "x INT, m ARRAY<ARRAY<DOUBLE>>", [(-3, [[-1, 0], [1, NAN, None]])]
    )
    result_df = matrices.map_cells(df, ["x", "m"], activations.relu)
    assert records(result_df) == [(0, [[0, 0], [1, None, None]])]


def test_row_softmax_handles_extreme_and_missing_values(spark):
    logits = [
        [1, 2, 3],
        [1000, 1000],
        [-10000, -math.inf],
        [1, NAN],
        [1, None],
        [],
        None,
    ]
    df = frame(spark, "id INT, c ARRAY<DOUBLE>", list(enumerate(logits)))
    result_df = df.select(
        "id", arrays.logsumexp("c"), arrays.softmax("c"), arrays.log_softmax("c")
    )
    log_sum_exp = math.log(sum(map(math.exp, (1, 2, 3))))
    log_probs = np.array([1, 2, 3]) - log_sum_exp
    assert [row[1:] for row in records(result_df)] == [
        (approx(log_sum_exp), approx(np.exp(log_probs)), approx(log_probs)),
        (approx(1000 + math.log(2)), approx([0.5, 0.5]), approx([-math.log(2)] * 2)),
        (-10000, [1, 0], [0, -math.inf]),
        *[(None, [None, None], [None, None])] * 2,
        (None, [], []),
        (None, None, None),
    ]


def test_global_softmax_and_norm_clipping(spark):
    df = frame(
        spark,
        "x DOUBLE, c ARRAY<DOUBLE>",
        [(255.5, [3, 0]), (256.5, [0, 4]), (-1e300, [])],
    )
    probs = [
        prob for _, prob in records(matrices.group_softmax(df, "x"), "x", "softmax")
    ]
    assert probs == approx([0, 1 / (1 + math.e), math.e / (1 + math.e)])
    assert records(matrices.clip_norm(df, "c", 2.5), "c") == [
        ([],),
        ([0, 2],),
        ([1.5, 0],),
    ]
    assert records(matrices.clip_norm(df, "c", 5), "c") == records(df, "c")
