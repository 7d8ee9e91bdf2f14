"""Mix sources to target weights with a low-discrepancy schedule.

Each source is a stream of its documents in a seeded random order, reshuffled for every epoch.
The stream is split into fixed-size blocks. The van der Corput sequence, mapped through the
cumulative block counts, determines which source fills each slot of the mixture, and the n-th
slot of a source takes its n-th block. Every source meets its target exactly, and any prefix of
the mixture is within a few blocks of the target weights.

No step moves a whole source into one task or collects the list of sources to the driver.
"""

import math
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    regexp_count,
    struct,
    xxhash64,
)

from tallygrove.llm.tables import (
    column,
    unused_column_name,
    adjust_row_counts,
    materialise,
)
from tallygrove.llm.texts import WORD_PATTERN, sanitise_text
from tallygrove.operators.frames import aggregate, with_expressions
from tallygrove.operators.joins import (
    join_lookup,
    null_safe_join,
    checkpoint_and_measure,
)
from tallygrove.operators.ordering import running_totals
from tallygrove.settings import task_count
from tallygrove.validation import require

# Maximum number of words per output partition, about 100 MB of text.
_STRETCH_WORDS = 1 << 24


def source_targets(sources: DataFrame, total_size: float, max_epochs: int) -> DataFrame:
    """Add each source's ``target``, given its ``source_size`` and ``weight``.

    ``total_size`` is allocated by weight, capping each source at ``max_epochs`` times its size and
    redistributing the excess among the others (water-filling). Sources reach their caps in order
    of size per weight, so one pass in that order finds the final allocation per unit of weight.
    """
    weighted_sources = sources.filter("weight > 0")
    cumulative = running_totals(
        weighted_sources,
        [],
        ["source_size / weight", "source"],
        ["source_size", "weight"],
    )
    remaining_expr = (
        f"{total_size!r}D - {max_epochs} * (source_size_so_far - source_size)"
    )
    size_per_weight = cumulative.selectExpr(
        f"max(({remaining_expr}) / (weight_total - weight_so_far + weight))"
    ).first()[0]
    target_expr = (
        f"least({size_per_weight or 0.0!r}D * weight, {max_epochs} * source_size)"
    )
    return with_expressions(sources, target=target_expr)


def _reverse_bits(value_expr: str, num_bits: int) -> str:
    terms = (
        f"shiftleft(bigint(getbit({value_expr}, {bit})), {num_bits - 1 - bit})"
        for bit in range(num_bits)
    )
    return " + ".join(terms)


def _count_earlier_points_below(bound: str, num_bits: int) -> str:
    """Build SQL that counts the slots before ``slot`` whose ``point`` is below ``bound``.

    Each set bit of the slot corresponds to a run of earlier slots with evenly spaced points,
    so they can be counted without a sort.
    """
    run_counts = (
        f"getbit(slot, {num_bits - stride_bits})"
        f" * shiftright({bound} - (point & {2 ** (stride_bits - 1) - 1}L) + {2**stride_bits - 1}L, {stride_bits})"
        for stride_bits in range(1, num_bits + 1)
    )
    return f"({' + '.join(run_counts)})"


def interleave_blocks(quotas: DataFrame) -> DataFrame:
    """Interleave the ``blocks`` of all sources, returning ``position``, ``source`` and ``block``.

    Positions and per-source block indices are both zero-based and contiguous.
    """
    spark = quotas.sparkSession
    cumulative = running_totals(quotas.filter("blocks > 0"), [], ["source"], ["blocks"])
    intervals = materialise(
        cumulative.selectExpr(
            "source", "blocks_so_far - blocks AS low", "blocks_so_far AS high"
        )
    )
    num_blocks = intervals.agg(F.max("high")).first()[0] or 0
    num_bits = max(1, (num_blocks - 1).bit_length())
    bin_width = num_blocks // (16 * task_count(spark)) + 1
    # The sequence length is a power of two; points beyond the last block are skipped.
    points = spark.range(2**num_bits).selectExpr(
        "id AS slot", f"stack(1, {_reverse_bits('id', num_bits)}) AS point"
    )
    bins_expr = f"explode(sequence(low DIV {bin_width}, (high - 1) DIV {bin_width}))"
    lookup = checkpoint_and_measure(with_expressions(intervals, stretch=bins_expr))
    join_condition = expr(
        f"point DIV {bin_width} = stretch AND point >= low AND point < high"
    )
    return points.join(lookup.hint(lookup.frame), join_condition).selectExpr(
        f"{_count_earlier_points_below(f'{num_blocks}L', num_bits)} AS position",
        "source",
        f"{_count_earlier_points_below('high', num_bits)} - {_count_earlier_points_below('low', num_bits)} AS block",
    )


class SourceMixer:
    """Computes the document and source sizes that ``mix`` uses to plan a mixture.

    A document's size is its word count, or the given ``size`` expression such as a token count;
    NULL and negative sizes count as 0. NULL is treated as a regular source. Duplicate rows and
    rows without an id count as separate documents. Other columns are preserved regardless of
    their names, and an empty table gives an empty mixture.
    """

    def __init__(
        self,
        documents: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
        source_column: str = "source",
        *,
        size: Column | None = None,
    ):
        text = sanitise_text(text_column)
        size = regexp_count(text, lit(WORD_PATTERN)) if size is None else size
        self.documents = documents
        self.identity = struct(
            column(id_column).alias("id"),
            column(source_column).alias("source"),
            xxhash64(text).alias("text_hash"),
        )
        document_sizes = documents.select(
            self.identity.alias("identity"),
            column(source_column).alias("source"),
            greatest(size.cast("long"), lit(0)).alias("size"),
            monotonically_increasing_id().alias("row"),
        )
        self.sizes = materialise(document_sizes)
        self.sources = materialise(
            aggregate(self.sizes, ["source"], "sum(size) AS source_size")
        )

    def mix(
        self,
        weights: DataFrame,
        *,
        share: float = 1.0,
        max_epochs: int = 1,
        block_size: int = 2048,
        seed: int = 0,
    ) -> "Mixture":
        """Plan a mixture ``share`` times the corpus size from a (``source``, ``weight``) table.

        Weights are summed per source; sources without a positive weight are excluded. No document
        is used more than ``max_epochs`` times, so the result is smaller if all sources run out.
        """
        require(share >= 0, "the share must not be negative")
        require(
            max_epochs >= 1 and block_size >= 1,
            "epochs and block size must be at least 1",
        )
        valid_weights = weights.filter("weight > 0 AND double(weight) < double('inf')")
        source_weights = aggregate(
            valid_weights, ["source"], "double(sum(weight)) AS weight"
        )
        sources = materialise(
            null_safe_join(self.sources, source_weights, ["source"], "left").fillna(
                {"weight": 0.0}
            )
        )
        total_size = float(share * (sources.agg(F.sum("source_size")).first()[0] or 0))
        targets = source_targets(sources, total_size, max_epochs).selectExpr(
            "*",
            "bigint(rint(target)) AS quota",
            f"(quota + {block_size - 1}) DIV {block_size} AS blocks",
        )
        return Mixture(self, materialise(targets), block_size, seed)


class Mixture:
    """A planned mixture, deterministic for the same documents, weights and seed."""

    def __init__(
        self, mixer: SourceMixer, targets: DataFrame, block_size: int, seed: int
    ):
        self.targets = targets
        self._mixer = mixer
        self._block_size = block_size
        self._seed = seed
        self._sizes = join_lookup(mixer.sizes, targets, ["source"])

    def _streams(self) -> DataFrame:
        """Return each document occurrence with its ``start`` offset in its source's stream.

        The leading bits of a seeded hash split each epoch into similarly sized buckets (``lane``).
        Prefix sums are computed per bucket, then offset by the totals of the preceding buckets.
        """
        bucket_bits = (4 * task_count(self.targets.sparkSession)).bit_length()
        occurrences = self._sizes.filter("size > 0 AND quota > 0").selectExpr(
            "*", "explode(sequence(0, int((quota - 1) DIV source_size))) AS epoch"
        )
        hash_expr = f"xxhash64({self._seed}L, epoch, identity, size)"
        occurrences = with_expressions(
            occurrences,
            draw=hash_expr,
            lane=f"shiftright({hash_expr}, {64 - bucket_bits})",
        )
        bucket_keys = ["source", "epoch", "lane"]

        def sum_preceding_sizes(partition_by: list[str], *order_by: str) -> Column:
            return F.sum("size").over(
                Window.partitionBy(*partition_by).orderBy(*order_by)
            ) - col("size")

        bucket_totals = aggregate(occurrences, bucket_keys, "sum(size) AS size")
        bucket_offsets = bucket_totals.select(
            *bucket_keys, sum_preceding_sizes(bucket_keys[:2], "lane").alias("offset")
        )
        local_offsets = occurrences.withColumn(
            "within", sum_preceding_sizes(bucket_keys, "draw", "identity", "row")
        )
        with_offsets = join_lookup(local_offsets, bucket_offsets, bucket_keys)
        return with_expressions(
            with_offsets, start="epoch * source_size + offset + within"
        )

    @cached_property
    def _spans(self) -> DataFrame:
        block_size = self._block_size
        within_quota = self._streams().filter("start < quota")
        document_blocks = within_quota.selectExpr(
            "*", "least(start + size, quota) AS stop"
        ).selectExpr(
            "*",
            f"explode(sequence(start DIV {block_size}, (stop - 1) DIV {block_size})) AS block",
        )
        span_start = f"greatest(start, block * {block_size})"
        spans = document_blocks.selectExpr(
            "source",
            "block",
            "row",
            "identity.id",
            "epoch",
            f"{span_start} - block * {block_size} AS block_offset",
            f"{span_start} - start AS document_offset",
            f"least(stop, (block + 1) * {block_size}) - {span_start} AS length",
        )
        return materialise(
            null_safe_join(spans, interleave_blocks(self.targets), ["source", "block"])
        )

    def spans(self) -> DataFrame:
        """Return the mixture as spans, to be read in ``position``, ``block_offset`` order.

        Each row maps ``length`` words of document ``id``, starting at ``document_offset``, to
        the block at ``position``. Only the last block of a source can be partial.
        """
        return self._spans.select(
            "position",
            "block_offset",
            "source",
            "id",
            "epoch",
            "document_offset",
            "length",
        )

    def usage(self) -> DataFrame:
        """Return how much of each row the mixture uses (``taken``), with its source's metrics.

        ``first_position`` is the first block in which the row appears, or NULL if it is unused.
        """
        row_usage = aggregate(
            self._spans, ["row"], "sum(length) AS taken", "min(position) AS position"
        )
        with_usage = self._sizes.join(row_usage, "row", "left").fillna({"taken": 0})
        metric_columns = (
            "size",
            "source_size",
            "target",
            "taken",
            "position AS first_position",
        )
        return with_usage.selectExpr("identity.id", "source", *metric_columns)

    def _places(self) -> DataFrame:
        """Return the ``identity`` and start position (``place``) per whole-document occurrence."""
        start_expr = "min(struct(position, block_offset)) AS place"
        occurrences = aggregate(
            self._spans, ["row", "epoch"], "sum(length) AS taken", start_expr
        )
        included = occurrences.join(self._mixer.sizes, "row").filter(
            "2 * taken >= size"
        )
        return materialise(included.select("identity", "place"))

    def documents(self) -> DataFrame:
        """Return the mixture as whole documents, with all columns and one row per occurrence.

        Rows are ordered by start position in the schedule, and partitions cover equal, contiguous
        ranges of it. Each output file therefore interleaves the sources by weight, and reading
        the files in name order reproduces the full schedule.

        A document truncated by its source's quota is included if at least half of it is used.
        """
        input_df = self._mixer.documents
        identity = self._mixer.identity
        join_key = unused_column_name(input_df, "identity")
        position_column = unused_column_name(input_df, "place")
        row_counts = aggregate(
            self._mixer.sizes, ["identity"], "count(1) AS found", "1L AS wanted"
        )
        deduplicated = adjust_row_counts(input_df, identity, row_counts).withColumn(
            join_key, identity
        )
        scheduled = deduplicated.join(
            self._places().toDF(join_key, position_column), join_key
        ).drop(join_key)

        num_blocks = self.targets.agg(F.sum("blocks")).first()[0] or 1
        min_partitions = math.ceil(num_blocks * self._block_size / _STRETCH_WORDS)
        num_partitions = min(
            num_blocks, max(task_count(input_df.sparkSession), min_partitions)
        )
        partition_id = expr(
            f"int({position_column}.position * {num_partitions} DIV {num_blocks})"
        )
        return (
            scheduled.repartitionById(num_partitions, partition_id)
            .sortWithinPartitions(position_column)
            .drop(position_column)
        )
