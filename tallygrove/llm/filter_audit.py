"""Audit how many rows each filter removes under every possible filter order.

Five filters have 32 subsets. Each row is encoded as a 32-bit survival mask, where bit s is set if
the row passes every filter in subset s. A positional popcount then gives the number of surviving
rows per subset, and every metric for all 120 orders is derived from differences between those
32 counts.

Each task pre-aggregates its masks with carry-save adders (Klarqvist, Muła and Lemire, 2021), so
only 32 counts per part and label combination are shuffled, regardless of the part's row count.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, getbit, inline, lit, when

from tallygrove.functions.expressions import constant, quote
from tallygrove.llm.tables import materialise
from tallygrove.operators.frames import aggregate, with_expressions
from tallygrove.validation import require

_WORD_BITS = 32
_MAX_FILTERS = 5

_COUNTS_SCHEMA = "part STRING, labels INT, counts ARRAY<BIGINT>"


def positional_popcount(words: np.ndarray) -> np.ndarray:
    """Count the set bits at each position of the 32-bit words, least significant bit first.

    A carry-save adder reduces three words to their bitwise sum and a carry of twice the weight.
    At most two words of each weight remain, and only those are unpacked into bits.
    """
    counts, weight = np.zeros(_WORD_BITS, np.int64), 1
    while len(words):
        carries = [words[:0]]
        while n_triples := len(words) // 3:
            a, b, c = words[: 3 * n_triples].reshape(3, n_triples)
            partial_sum = a ^ b
            carries.append((a & b) | (partial_sum & c))
            words = np.concatenate([partial_sum ^ c, words[3 * n_triples :]])
        counts += weight * ((words[:, None] >> np.arange(_WORD_BITS)) & 1).sum(axis=0)
        words = np.concatenate(carries)
        weight = 2 * weight
    return counts


def survival_bitmask(failures: Sequence[Column]) -> Column:
    """Build a row's survival mask. A failed filter clears the bit of each subset containing it."""
    masks = []
    for index, condition in enumerate(failures):
        failure_mask = sum(
            1 << subset for subset in range(_WORD_BITS) if not subset >> index & 1
        )
        masks.append(when(condition, failure_mask).otherwise(-1))
    return reduce(lambda left, right: left.bitwiseAND(right), masks)


def _count_survivors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute the positional popcount of each batch's masks per part and label combination."""
    for batch in batches:
        grouped = pa.table(batch).group_by(["part", "labels"], use_threads=False)
        groups = grouped.aggregate([("word", "list")])
        masks = (
            mask_list.values.to_numpy().view(np.uint32)
            for mask_list in groups["word_list"]
        )
        counts = pa.array(map(positional_popcount, masks), pa.list_(pa.int64()))
        yield from groups.select(["part", "labels"]).append_column(
            "counts", counts
        ).to_batches()


def _permutation_steps(names: Sequence[str], separator: str) -> Column:
    """List each step of every filter order with the subsets applied ``before`` and ``after`` it."""
    steps = []
    for order in permutations(range(len(names))):
        filter_order = separator.join(names[index] for index in order)
        before = 0
        for step, index in enumerate(order, 1):
            entry = {"filter_order": filter_order, "step": step, "filter": names[index]}
            after = before | 1 << index
            steps.append(entry | {"number": index, "before": before, "after": after})
            before = after
    fields = "filter_order: STRING, step: INT, filter: STRING, number: INT, before: INT, after: INT"
    return constant(steps, f"ARRAY<STRUCT<{fields}>>")


def _removed_over_all_orders(index: int, n_filters: int) -> str:
    """Build SQL that sums the rows a filter removes over all filter orders.

    Each subset of preceding filters is weighted by the number of orders in which it occurs.
    """
    terms = []
    for before in range(1 << n_filters):
        if not before >> index & 1:
            size = before.bit_count()
            n_orders = math.factorial(size) * math.factorial(n_filters - 1 - size)
            terms.append(
                f"{n_orders} * (survivors[{before}] - survivors[{before | 1 << index}])"
            )
    return " + ".join(terms)


@dataclass(frozen=True)
class FilterAudit:
    """Per-part counts of the rows passing each subset of ``filters``, in total and by label."""

    counts: DataFrame
    filters: tuple[str, ...]
    labels: tuple[str, ...]

    @classmethod
    def take(
        cls,
        df: DataFrame,
        failures: Mapping[str, Column],
        part: Column,
        labels: Mapping[str, Column] | None = None,
    ) -> "FilterAudit":
        """Compute the audit in one pass. ``failures`` maps each filter to its rejection condition.

        ``labels`` defines row categories whose removals are also counted separately. A NULL
        condition is treated as false, and a NULL part as the empty string. Duplicate rows are all
        counted, and an empty input has no parts. Only the given expressions are read, so column
        names cannot collide.
        """
        labels = labels or {}
        require(1 <= len(failures) <= _MAX_FILTERS, f"name 1 to {_MAX_FILTERS} filters")
        require(len(labels) < _WORD_BITS, f"name fewer than {_WORD_BITS} labels")
        flags = (
            when(condition, 1 << bit).otherwise(0)
            for bit, condition in enumerate(labels.values())
        )
        masks = df.select(
            coalesce(part.cast("string"), lit("")).alias("part"),
            sum(flags, lit(0)).alias("labels"),
            survival_bitmask(list(failures.values())).alias("word"),
        )
        partial_counts = masks.mapInArrow(_count_survivors, _COUNTS_SCHEMA)
        label_sums = ", ".join(
            f"sum(n * getbit(labels, {bit}))" for bit in range(len(labels))
        )
        counts = aggregate(
            partial_counts.selectExpr(
                "part", "labels", "posexplode(counts) AS (subset, n)"
            ),
            ["part", "subset"],
            "sum(n) AS survivors",
            f"CAST(array({label_sums}) AS ARRAY<BIGINT>) AS labelled",
        )
        valid_subsets = counts.filter(f"subset < {1 << len(failures)}")
        return cls(materialise(valid_subsets), tuple(failures), tuple(labels))

    def subsets(self) -> DataFrame:
        """Return ``kept`` and ``<label>_kept`` counts per ``part`` and subset of ``filters``."""
        names = constant(self.filters, "ARRAY<STRING>")
        applied = F.filter(names, lambda _, index: getbit("subset", index) == 1)
        kept = col("survivors").alias("kept")
        labelled = col("labelled")
        kept_by_label = (
            labelled[i].alias(f"{name}_kept") for i, name in enumerate(self.labels)
        )
        return self.counts.select(
            "part", applied.alias("filters"), kept, *kept_by_label
        )

    def orders(self, separator: str = " > ") -> DataFrame:
        """Return one row per ``part``, ``filter_order`` and 1-based ``step``, including zeros.

        ``kept`` and ``removed`` count the rows that the step's ``filter`` passes and drops, and
        ``<label>_lost`` counts the dropped rows with that label. ``redundant`` counts rows that
        fail the filter but were dropped earlier, and ``unique_fails`` those that fail only this
        filter. ``shapley`` sums its removals over all orders; divide by the number of orders to
        get its Shapley value.
        """
        n_filters = len(self.filters)
        full_mask = (1 << len(self.filters)) - 1
        collect_expr = (
            "sort_array(collect_list(struct(subset, survivors, labelled))) AS listed"
        )
        parts = aggregate(self.counts, ["part"], collect_expr)
        count_arrays = parts.select("part", "listed.survivors", "listed.labelled")
        shapley_sums = ", ".join(
            _removed_over_all_orders(i, n_filters) for i in range(n_filters)
        )
        with_shapley = with_expressions(count_arrays, shapley=f"array({shapley_sums})")
        filter_bit = "(after - before)"
        removed = "(survivors[before] - survivors[after])"
        return with_shapley.select(
            "*", inline(_permutation_steps(self.filters, separator))
        ).selectExpr(
            *("part", "filter_order", "step", "filter"),
            "survivors[after] AS kept",
            f"{removed} AS removed",
            f"survivors[0] - survivors[{filter_bit}] - {removed} AS redundant",
            f"survivors[{full_mask} - {filter_bit}] - survivors[{full_mask}] AS unique_fails",
            *(
                f"labelled[before][{i}] - labelled[after][{i}] AS {quote(f'{name}_lost')}"
                for i, name in enumerate(self.labels)
            ),
            "shapley[number] AS shapley",
        )
