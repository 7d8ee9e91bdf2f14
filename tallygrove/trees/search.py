"""Find the exact best split of many large nodes at once, without sorting or shuffling their rows.

Each task builds coarse histograms, and Spark shuffles only those counts. Bin boundaries are valid
split candidates, so they give an initial best gain, and each bin's class counts give an upper
bound on the gain of any split within it. Only spans (ranges of bins) whose bound reaches the best
gain are recounted, with finer bins and finally by distinct value. This usually takes two passes.
The approach is based on CLOUDS (Alsabti, Ranka and Singh, 1998).

Count arrays follow the layout in ``trees.rule``, with the number of stored rows prepended.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tallygrove.functions.expressions import (
    DOUBLE_PRECISION_BITS,
    PRECEDING_FRAME,
    literal,
    over,
)
from tallygrove.settings import LARGE_GROUP_ROWS, session_settings
from tallygrove.trees.blocks import SMALL_BATCH_SETTINGS, NodeRows, PackedExamples
from tallygrove.trees.counting import COUNTS_SCHEMA, CountBuffer, Target, read_counts
from tallygrove.trees.rule import MIN_GAIN, TIE_TOLERANCE, GrowthRule, midpoint

UNBOUNDED = (-math.inf, math.inf)

# Sampling noise in the class counts of n rows is about sqrt(n), so the bounds prune little
# unless a bin holds fewer rows than that.
_BINS_PER_ROOT = 2
_FINER_BINS_PER_ROOT = 16
_FEWEST_BINS = 16

# Maximum number of histogram cells that a task holds in memory.
_MAX_COUNT_CELLS = 4_000_000

# Scoring fewer features or spans than this does not justify another task.
_SCORING_BATCH_TARGETS = 8

# Refining a span bins its values by this many additional leading bits.
_REFINEMENT_BITS = 8

# Maximum gap between candidate bins in a span, and maximum span length so it fits in one task.
_LONGEST_GAP, _LONGEST_SPAN = 16, 1024

# Above this many spans per node, drop dominated candidates before collecting to the driver.
_SPAN_COUNT_THRESHOLD = 32

# Each row is a candidate: a split between `low` and `high` with its gain as `score`, or, if
# `records` is set, the span from `low` to `high` with its gain upper bound as `score`. `before`
# holds the counts of the rows to its left.
_FINDINGS_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("node", "position", "bits"), pa.int32()),
        **dict.fromkeys(("score", "low", "high"), pa.float64()),
        "records": pa.int64(),
        **dict.fromkeys(("before", "total"), pa.list_(pa.int64())),
    }
)


@dataclass(frozen=True)
class OpenNode:
    """A node to search, with about ``records`` examples, in the packed tree at index ``tree``.

    ``allowed`` maps each position it may split on to the allowed slots, or None if unrestricted.
    ``ends`` maps those positions to the lower and upper bounds of their values, where known.
    """

    tree: int
    records: int
    allowed: Mapping[int, list[int] | None]
    ends: Mapping[int, tuple[float, float]] = field(default_factory=dict)


@dataclass(frozen=True)
class BestSplit:
    """A node's ``total`` counts, its ``best`` gain and the split selected after tie-breaking."""

    total: np.ndarray
    best: float
    position: int
    threshold: float
    gain: float
    left: np.ndarray


def class_scale_factor(classes: Sequence[int]) -> int:
    """Return the divisor for batch sizes, since count arrays grow with the number of classes."""
    return math.ceil(len(classes) / 8)


def _score_bins(
    counts: np.ndarray,
    target: Target,
    span: dict | None,
    slots: list[int] | None,
    rule: GrowthRule,
) -> pa.Table:
    """Return the candidates in the bins of one span, or of a whole feature on the first pass."""
    common = {
        "node": target.node,
        "position": target.position,
        "bits": target.bits if span else 0,
    }
    low = counts[1]
    high = counts[2]
    bin_counts = counts[3:].astype(np.int64)
    bin_counts[1] = bin_counts[1:].sum(axis=0)
    offset, total = (
        (span["before"], span["total"]) if span else ([0], bin_counts.sum(axis=1))
    )
    parent = np.reshape(total, (-1, 1))
    if rule.slots[common["position"]] is None:
        left = np.reshape(offset, (-1, 1)) + bin_counts.cumsum(axis=1)
        before, next_low = left - bin_counts, np.append(low[1:], np.nan)
        is_split = high < next_low
    else:
        left = before = parent - bin_counts
        next_low, is_split = high, low == high if slots is None else np.isin(low, slots)

    gains = rule.gain(rule.impurity(parent[1:]), left[1:], (parent - left)[1:])
    gains[~is_split] = -np.inf
    # A split that is no better than one at a lower threshold can never be selected. The first is
    # exempt from this check so that at least one candidate reports the totals.
    rounded_gains = np.round(gains / MIN_GAIN)
    improves = np.append(
        True, rounded_gains[1:] > np.maximum.accumulate(rounded_gains)[:-1]
    )
    candidates = [
        {"score": gains[i], "low": high[i], "high": next_low[i], "before": left[:, i]}
        for i in np.flatnonzero(improves & (gains >= gains.max() - TIE_TOLERANCE))
    ]
    refinable = np.flatnonzero(low < high)
    bounds = np.full(len(low), -np.inf)
    preceding = before[1:].take(refinable, axis=1)
    in_bin = bin_counts[1:].take(refinable, axis=1)
    bounds[refinable] = rule.gain_bound(
        preceding, in_bin, parent[1:] - preceding - in_bin
    )
    to_refine = refinable[bounds[refinable] >= gains.max() - TIE_TOLERANCE]
    max_span_bins = math.ceil(_LONGEST_SPAN / class_scale_factor(bin_counts[2:]))
    breaks = (np.diff(to_refine) > _LONGEST_GAP) | (
        np.diff(to_refine // max_span_bins) > 0
    )
    candidates += [
        {
            "score": bounds[span_bins].max(),
            "low": low[span_bins[0]],
            "high": high[span_bins[-1]],
            "records": bin_counts[0, span_bins[0] : span_bins[-1] + 1].sum(),
            "before": before[:, span_bins[0]],
        }
        for span_bins in np.split(to_refine, np.flatnonzero(breaks) + 1)
        if span_bins.size
    ]
    return pa.Table.from_pylist(
        [{**common, "total": total, **c} for c in candidates], _FINDINGS_SCHEMA
    )


def _drop_dominated_splits(candidates: DataFrame) -> DataFrame:
    """Drop candidates below their node's best gain, and splits no better than an earlier one."""
    gain = "if(records IS NULL, score, NULL)"
    preceding = over(["node"], ["position", "low"], PRECEDING_FRAME)
    with_best = candidates.selectExpr(
        "*",
        f"max({gain}) {over(['node'])} AS best",
        f"max({gain}) {preceding} AS earlier_best",
    )
    below_best = f"score < best - {literal(TIE_TOLERANCE)}"
    no_better = f"rint({gain} / {literal(MIN_GAIN)}) <= rint(earlier_best / {literal(MIN_GAIN)})"
    return with_best.where(f"({below_best} OR {no_better}) IS NOT TRUE").drop(
        "best", "earlier_best"
    )


def _initial_targets(
    examples: PackedExamples, nodes: Mapping[int, OpenNode]
) -> list[Target]:
    """Build a target per node and feature, using coarser bins if needed to fit in task memory."""
    sqrt_sum = sum(
        math.sqrt(node.records) * len(node.allowed) for node in nodes.values()
    )
    bin_budget = 0.8 * _MAX_COUNT_CELLS / (5 + len(examples.packing.classes))
    bin_factor = min(_BINS_PER_ROOT, bin_budget / max(sqrt_sum, 1))
    targets = []
    for node_id, node in nodes.items():
        n_bins = max(_FEWEST_BINS, int(bin_factor * math.sqrt(node.records)))
        for position in node.allowed:
            sample = examples.sample(node.tree, position)
            bounds = node.ends.get(position, UNBOUNDED)
            targets.append(Target.whole(node_id, position, sample, bounds, n_bins))
    return targets


def _count_and_rate(
    examples: PackedExamples,
    spans: Sequence[dict],
    nodes: Mapping[int, OpenNode],
    rule: GrowthRule,
) -> pa.Table:
    """Build and score histograms in one pass over the spans, or over all features if none exist."""
    spark = examples.blocks.sparkSession
    n_classes = len(examples.packing.classes)
    if spans:
        fields = "node", "position", "bits", "low", "high"
        targets = [Target(**{name: span[name] for name in fields}) for span in spans]
    else:
        targets = _initial_targets(examples, nodes)

    def count_bins(node_rows: Iterator[NodeRows]) -> Iterator[pa.RecordBatch]:
        return CountBuffer(targets, n_classes, _MAX_COUNT_CELLS).count(node_rows)

    def score_target(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        target_id = key[0].as_py()
        target = targets[target_id]
        span = spans[target_id] if spans else None
        counts = read_counts(batches, n_classes)
        slots = nodes[target.node].allowed[target.position]
        yield from _score_bins(counts, target, span, slots, rule).to_batches()

    node_ids = [target.node for target in targets]
    ranked = any(target.ranked for target in targets)
    histograms = examples.map_nodes(
        node_ids, count_bins, COUNTS_SCHEMA, shrinks=True, ranked=ranked
    )
    n_tasks = min(
        math.ceil(len(targets) / _SCORING_BATCH_TARGETS),
        spark.sparkContext.defaultParallelism,
    )
    by_target = histograms.repartition(n_tasks, "target").groupBy("target")
    candidates = by_target.applyInArrow(
        score_target, from_arrow_schema(_FINDINGS_SCHEMA)
    )
    many_spans = len(spans) > _SPAN_COUNT_THRESHOLD * len(
        {span["node"] for span in spans}
    )
    with session_settings(spark, SMALL_BATCH_SETTINGS):
        return (
            _drop_dominated_splits(candidates) if many_spans else candidates
        ).toArrow()


def _refinement_bits(span: dict, exact_records: int) -> int:
    """Return the number of leading bits used to bin a span's values in the next pass."""
    if span["records"] <= exact_records:
        return DOUBLE_PRECISION_BITS
    magnitude = max(abs(span["low"]), abs(span["high"]))
    width = span["high"] - span["low"]
    common_bits = math.frexp(magnitude)[1] - math.frexp(width)[1]
    n_bins = math.ceil(
        _FINER_BINS_PER_ROOT * span["records"] / math.sqrt(span["total"][0])
    )
    bits = max(span["bits"], common_bits) + _REFINEMENT_BITS
    return min(max(bits, common_bits + n_bins.bit_length()), DOUBLE_PRECISION_BITS)


def best_splits(
    examples: PackedExamples, nodes: Mapping[int, OpenNode], rule: GrowthRule
) -> dict[int, BestSplit]:
    """Return the best split by node id. A node without candidates has a gain of ``-inf``.

    Each pass collects the spans to refine next, and only those splits that tie for a node's best
    gain and improve on all earlier splits. That is rarely more than one per feature and never
    more than a thousand, regardless of the row count.
    """
    spark = examples.blocks.sparkSession
    task_rows = math.ceil(
        LARGE_GROUP_ROWS.get(spark) / class_scale_factor(examples.packing.classes)
    )
    parallelism = spark.sparkContext.defaultParallelism
    best_gains, splits, spans = defaultdict(lambda: -math.inf), [], []

    def reaches_best_gain(candidate: dict) -> bool:
        return candidate["score"] >= best_gains[candidate["node"]] - TIE_TOLERANCE

    while True:
        candidates = _count_and_rate(examples, spans, nodes, rule).to_pylist()
        splits += [c for c in candidates if c["records"] is None]
        for split in splits:
            best_gains[split["node"]] = max(best_gains[split["node"]], split["score"])
        splits = list(filter(reaches_best_gain, splits))
        spans = [c for c in candidates if c["records"] and reaches_best_gain(c)]
        if not spans:
            break
        # Counting by distinct value shuffles the values, so it only pays off once few remain.
        few_rows_remain = (
            sum(span["records"] for span in spans) <= 4 * task_rows * parallelism
        )
        for span in spans:
            span["bits"] = _refinement_bits(
                span, 8 * task_rows if few_rows_remain else task_rows // 16
            )

    # Sort descending so the lowest feature position and threshold overwrites a node's other ties.
    splits.sort(key=lambda split: (split["position"], split["low"]), reverse=True)
    return {
        split["node"]: BestSplit(
            total=np.array(split["total"]),
            best=best_gains[split["node"]],
            position=split["position"],
            threshold=float(midpoint(split["low"], split["high"])),
            gain=split["score"],
            left=np.array(split["before"]),
        )
        for split in splits
    }
