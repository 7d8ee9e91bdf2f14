"""Large nodes are searched on packed blocks and produce the same trees as in-memory growth."""

import numpy as np
import pyarrow as pa
import pytest

from tallygrove import settings, trees
from tallygrove.features import SparseOneHotEncoder
from tallygrove.functions import draws
from tallygrove.trees import blocks, counting, search
from tests.support import records

FEATURES = ["f0", "f1", "f2"]
N_ROWS = 6000


@pytest.fixture
def rows(spark):
    return spark.range(N_ROWS, numPartitions=2).selectExpr(
        "id",
        "hash(id) / 1e9 AS f0",
        "if(id % 7 = 0, NULL, exp(hash(id, 1) / 3e8)) AS f1",
        "DOUBLE(pmod(hash(id, 2), 5)) AS f2",
        "INT(f0 + f2 / 2 + hash(id, 3) / 1e9 > 1) AS label",
    )


@pytest.fixture
def searched(monkeypatch):
    """Capture the training examples read by each pass of the split search."""
    examples_per_pass = []
    original_count_and_rate = search._count_and_rate

    def count_and_rate_spy(examples, *args):
        examples_per_pass.append(examples)
        return original_count_and_rate(examples, *args)

    monkeypatch.setattr(search, "_count_and_rate", count_and_rate_spy)
    return examples_per_pass


def assert_distributed_search_matches(classifier, df) -> None:
    columns = (
        "tree_no",
        "path",
        "feature",
        "threshold",
        "n_rows",
        "map_values(class_counts)",
    )
    expected = records(classifier.fit(df).nodes, *columns)
    with settings.session_settings(
        df.sparkSession, {settings.SUBTREE_CELLS.key: 4 * N_ROWS}
    ):
        assert records(classifier.fit(df).nodes, *columns) == expected


def test_forest_search_shares_one_packed_copy_of_examples(rows, searched):
    forest = trees.RandomForestClassifier(
        FEATURES, "label", max_depth=3, max_features=2, id_columns=["id"], seed=1
    )
    assert_distributed_search_matches(forest, rows)
    block_stats = (
        searched[0].blocks.selectExpr("count(1)", "sum(length(values))").first()
    )
    assert tuple(block_stats) == (2, 8 * len(FEATURES) * N_ROWS)


def test_spool_batches_consumes_all_input_before_yielding():
    batches = [pa.record_batch({"x": np.full(300_000, i)}) for i in range(3)]
    replayed = blocks.spool_batches(source := iter(batches))
    first = next(replayed)
    assert next(source, None) is None
    assert [first, *replayed] == batches


def make_root_node_rows(
    values: np.ndarray, labels: np.ndarray, sample: np.ndarray
) -> blocks.NodeRows:
    n = len(values)
    ranks = blocks._ranks(values, sample)
    block = blocks.Block(
        np.zeros(n, int), labels, np.ones((1, n)), values[None], ranks[None]
    )
    return blocks.NodeRows(0, block, 0, [(0, None)], np.arange(n))


def test_fill_value_gets_dedicated_bin_and_other_bins_stay_small():
    values = 1e9 + np.random.default_rng(0).normal(size=50_000)
    values[::7] = fill_value = values.mean()
    sample = np.sort(values[:5000])
    target = counting.Target.whole(0, 0, sample, search.UNBOUNDED, 100)
    node_rows = [make_root_node_rows(values, np.ones(len(values), int), sample)]
    batches = counting.CountBuffer([target], 1, 10**6).count(node_rows)
    _, low, high, bin_sizes, *_ = counting.read_counts(batches, 1)
    assert low[bin_sizes.argmax()] == high[bin_sizes.argmax()] == fill_value
    assert np.sort(bin_sizes)[-2] < 0.02 * len(values)
    assert bin_sizes.sum() == len(values)


def test_numpy_poisson_weights_match_sql(spark):
    boundary_values = [
        threshold + offset
        for threshold in draws._POISSON_THRESHOLDS
        for offset in (-1, 0)
    ]
    hashes_df = spark.range(2000).selectExpr("xxhash64(id) AS draw")
    hashes_df = hashes_df.union(
        spark.createDataFrame(zip(boundary_values), "draw BIGINT")
    )
    uniform_draws, expected = zip(
        *records(hashes_df, "draw", draws.poisson_weight("draw"))
    )
    assert draws.poisson_weights(np.array(uniform_draws)).tolist() == list(expected)


def test_count_buffer_merges_blocks_unless_capacity_is_exceeded():
    rng = np.random.default_rng(1)
    values = rng.normal(size=(4, 500))
    labels = rng.integers(0, 6, (4, 500))
    sample = np.sort(values[0])
    target = counting.Target.whole(0, 0, sample, search.UNBOUNDED, 20)
    node_rows = [make_root_node_rows(*block, sample) for block in zip(values, labels)]
    merged, per_block = (
        list(counting.CountBuffer([target], 5, capacity).count(node_rows))
        for capacity in (10**6, 1)
    )
    assert [sum(map(len, batches)) for batches in (merged, per_block)] == [1, 4]
    counts = counting.read_counts(merged, 5)
    assert np.array_equal(counts, counting.read_counts(per_block, 5))
    assert counts[4:].sum(axis=1).tolist() == np.bincount(labels.ravel()).tolist()


def test_forest_with_per_node_feature_sampling_shares_packed_examples(rows, searched):
    encoded_df = SparseOneHotEncoder(["kind"]).fit_transform(
        rows.selectExpr("*", "INT(f2) AS kind")
    )
    options = {
        "max_features": 3,
        "feature_sampling": "node",
        "id_columns": ["id"],
        "seed": 2,
    }
    forest = trees.RandomForestClassifier(
        ["f1", "kind_slot"], "label", max_depth=2, **options
    )
    assert_distributed_search_matches(forest, encoded_df)
    assert (
        searched[0].blocks.selectExpr("sum(length(values))").first()[0]
        == 8 * 2 * N_ROWS
    )


def test_span_without_signal_is_refined_into_bins_below_sqrt_of_node_size():
    n = 10**8
    span = {"records": n // 10, "total": [n], "bits": 0, "low": 1.0, "high": 1.1}
    n_bins = 0.1 * 2 ** (search._refinement_bits(span, exact_records=1000) - 1)
    assert span["records"] / n_bins < n**0.5 / 4


def test_high_cardinality_slots_are_counted_without_a_bin_grid(rows, searched):
    lots_df = rows.selectExpr(
        "f0", "id % 1500 AS lot", "INT(lot IN (7, 1400) OR f0 > 2.1) AS label"
    )
    tree = trees.DecisionTreeClassifier(["f0", "lot_slot"], "label", max_depth=2)
    assert_distributed_search_matches(
        tree, SparseOneHotEncoder(["lot"]).fit_transform(lots_df)
    )
    (target,) = search._initial_targets(
        searched[0], {0: search.OpenNode(0, N_ROWS, {1: None})}
    )
    assert target.grid is None


def test_packing_limits_arrow_batches_by_rows_not_bytes(rows, monkeypatch):
    conf_keys = [
        f"spark.sql.execution.arrow.max{unit}PerBatch" for unit in ("Bytes", "Records")
    ]
    limits = []
    original_count = type(rows).count
    conf = rows.sparkSession.conf
    original_limits = list(map(conf.get, conf_keys))

    def count_spy(df):
        limits.append([int(conf.get(key)) for key in conf_keys])
        return original_count(df)

    monkeypatch.setattr(type(rows), "count", count_spy)
    assert_distributed_search_matches(
        trees.DecisionTreeClassifier(FEATURES, "label", max_depth=1), rows
    )
    assert limits == [[2**31 - 1, 10_000]]
    assert list(map(conf.get, conf_keys)) == original_limits
    assert blocks.row_limited_batch_settings(width=4096)[conf_keys[1]] == 128


def test_unbalanced_split_chain_is_traversed_without_gathering_rows(monkeypatch):
    values = np.where(np.arange(1000) % 9, np.arange(1000.0), np.nan)
    block = make_root_node_rows(values, np.ones(1000, int), np.arange(9.0)).block
    block.weights[0, ::4] = 0
    steps = {2 * k: blocks.Step(0, 10.0 * k, np.inf, 2 * k + 1) for k in range(8)}
    layout = blocks.BlockLayout([0], [[(0, None)]], [np.arange(9.0)])
    monkeypatch.delattr(blocks.NodeRows, "values")
    (node_rows,) = blocks._descend(block, layout, steps, {16})
    assert node_rows.rows.tolist() == [
        row for row in range(71, 1000) if row % 9 and row % 4
    ]


def test_map_nodes_includes_ranks_only_when_requested(rows, searched):
    assert_distributed_search_matches(
        trees.DecisionTreeClassifier(FEATURES, "label", max_depth=1), rows
    )

    def count_ranks(nodes):
        return (
            pa.record_batch({"n": [node_rows.block.ranks.size]}) for node_rows in nodes
        )

    assert (
        searched[0].map_nodes([0], count_ranks, "n BIGINT").groupBy().sum().first()[0]
        == 0
    )
    rank_counts_df = searched[0].map_nodes([0], count_ranks, "n BIGINT", ranked=True)
    assert rank_counts_df.groupBy().sum().first()[0] == len(FEATURES) * N_ROWS


def test_span_refinement_counts_only_nearby_examples():
    values = np.arange(1000.0)[::-1]
    node_rows = make_root_node_rows(values, 1 + np.arange(1000) % 2, values[::-50])
    targets = [counting.Target(0, 0, low=low, high=low + 2) for low in (10.0, 20.0)]
    keys, _, _, bin_sizes, *_ = counting.read_counts(
        counting.CountBuffer(targets, 2, 99).count([node_rows]), 2
    )
    assert (keys.tolist(), bin_sizes.tolist()) == ([10, 11, 12, 20, 21, 22], [1] * 6)
    assert not {"labels", "weights"} & vars(node_rows).keys()


def test_binned_examples_use_four_bytes_per_value(rows, searched):
    tree = trees.DecisionTreeClassifier(
        ["f2", "f3"], "label", max_depth=4, max_bins=256
    )
    assert_distributed_search_matches(tree, rows.selectExpr("*", "round(f0) AS f3"))
    assert (
        searched[0].blocks.selectExpr("sum(length(values))").first()[0]
        == 4 * 2 * N_ROWS
    )
    assert blocks.BlockLayout([0], [], [range(2**24)]).value_type == np.float64


def test_counting_and_sampling_skip_category_lookup_join(rows, monkeypatch):
    encoded_df = SparseOneHotEncoder(["f2"], handle_unknown="ignore").fit_transform(
        rows
    )
    scanned_dfs = [encoded_df.groupBy("label").count()]
    original_sample = type(rows).sample

    def sample_spy(df, *args, **kwargs):
        scanned_dfs.append(df)
        return original_sample(df, *args, **kwargs)

    monkeypatch.setattr(type(rows), "sample", sample_spy)
    tree = trees.DecisionTreeClassifier(["f0", "f2_slot", "f1"], "label", max_depth=1)
    assert_distributed_search_matches(tree, encoded_df)
    plans = [
        df._jdf.queryExecution().optimizedPlan().toString()
        for df in (encoded_df, *scanned_dfs)
    ]
    assert ["Join" in plan for plan in plans] == [True, False, False]
