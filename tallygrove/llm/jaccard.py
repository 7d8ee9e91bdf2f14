"""Exact Jaccard similarity self-join on word shingles, using grouped prefix filtering.

With each document's shingles sorted by ascending frequency, two documents can only meet the
threshold if their prefixes share a shingle. Documents with the same size and prefix form a group.
Group pairs are pruned by size and position before being expanded to member pairs and verified
(Bouros, Ge and Mamoulis, 2012; Xiao, Wang, Lin and Yu, 2008).

A shingle unique to one document cannot match, so it is only counted. This prunes most documents
early, and puts near-duplicates in the same group even when their edits differ.

Pages built from one template can all be candidates for each other without meeting the threshold.
Such large buckets are never expanded into pairs: their members are packed into blocks, groups are
filtered against whole blocks, and a set is shuffled once to each block that may contain a match.

Shingles are compared by 64-bit hashes.
"""

import hashlib
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from tallygrove.functions.draws import hash_bucket
from tallygrove.llm.components import (
    connected_components,
    find_local_roots,
    assign_component_ids,
    with_component,
)
from tallygrove.llm.overlaps import intersection_sizes
from tallygrove.llm.tables import column, digest, adjust_row_counts, materialise
from tallygrove.llm.texts import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    offsets_to_parent_indices,
    chunked_udf,
    record,
    mix64,
    sanitise_text,
    word_hashes,
)
from tallygrove.operators.frames import aggregate, with_expressions
from tallygrove.operators.joins import join_lookup
from tallygrove.settings import LARGE_GROUP_ROWS
from tallygrove.validation import require

# The prefilter samples this multiple of the fraction of shingles that a prefix holds.
_SCREEN_MARGIN = Fraction(3, 2)

# A shingle's bucket is large if more than this many sets have the shingle in their prefix.
_LARGE_BUCKET_SIZE = 32

# Target number of sets per block of a large bucket, reduced if they would exceed the shingle limit.
_BLOCK_SETS = 1024
_BLOCK_SHINGLES = 1 << 20

_HASH_LIST_TYPE = pa.list_(pa.int64())


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles.

    A text with at least one but fewer than ``width`` words produces a single shingle.
    """
    words, word_offsets = word_hashes(texts)
    lengths = np.diff(word_offsets)
    offsets = sizes_to_offsets(np.maximum(lengths - width + 1, lengths > 0))
    # Pad each text to complete short shingles and stop shingles from spanning two texts.
    padded = np.insert(words, np.repeat(word_offsets[1:], width), 0)
    starts = word_offsets[:-1] + width * np.arange(len(texts))
    window_hashes = padded[: len(padded) - width]
    for step in range(1, width):
        window_hashes = (
            window_hashes * GOLDEN_GAMMA + padded[step : len(padded) - width + step]
        )
    indices = (
        np.arange(offsets[-1])
        + (starts - offsets[:-1])[offsets_to_parent_indices(offsets)]
    )
    hashes = mix64(window_hashes[indices]).view(np.int64)
    sorted_hashes = (
        np.sort(hashes[start:end]) for start, end in zip(offsets, offsets[1:])
    )
    return [np.append(row[:1], row[1:][row[1:] != row[:-1]]) for row in sorted_hashes]


def _to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    return pa.array(arrays, _HASH_LIST_TYPE)


def _summarise_shingle_sets(
    texts: pa.Array, unmatched: pa.Array, width: int, threshold: Fraction
) -> pa.Array:
    """Return each set's size and digest, plus its shingles if it could match another set."""
    sets = shingle_sets(texts, width)
    digests = []
    seen = set()
    sizes = np.array([len(shingles) for shingles in sets], np.int64)
    can_match = (
        sizes - unmatched.to_numpy()
    ) * threshold.denominator >= sizes * threshold.numerator
    for i, shingles in enumerate(sets):
        digests.append(hashlib.sha256(shingles).digest()[:16])
        if not can_match[i] or digests[-1] in seen:
            sets[i] = shingles[:0]
        seen.add(digests[-1])
    return record(
        size=sizes, digest=pa.array(digests, pa.binary()), shingles=_to_list_array(sets)
    )


def _connect_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Verify the set pairs of two blocks and return a spanning forest of matching components."""
    left, right = (
        tile.filter(pc.field("block") == pc.field(key)) for key in ("low", "high")
    )
    overlap = intersection_sizes(
        *(side["shingles"].combine_chunks() for side in (left, right))
    )
    union = left["size"].to_numpy()[:, None] + right["size"].to_numpy() - overlap
    rows, columns = np.nonzero(
        overlap * threshold.denominator >= union * threshold.numerator
    )
    nodes = np.unique(tile["component"])
    left_indices, right_indices = (
        np.searchsorted(nodes, side["component"]) for side in (left, right)
    )
    roots = nodes[
        find_local_roots(len(nodes), left_indices[rows], right_indices[columns])
    ]
    return pa.table({"node": nodes, "other": roots}).filter(roots < nodes)


class JaccardJoin:
    """Match documents whose word shingle sets meet a Jaccard similarity threshold.

    Text is split on ASCII whitespace, and A-Z are lowercased. A text with fewer than ``width``
    words is one shingle; a NULL text or one without words matches nothing. The threshold is
    inclusive, and repeated rows are treated as duplicates. Rows with a NULL id are included, but
    never represent a component that has a non-NULL id. Other columns are left unchanged regardless
    of their names, and an empty input returns no rows.
    """

    def __init__(
        self,
        documents: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
        *,
        width: int = 5,
        threshold: float = 0.8,
    ):
        require(width >= 1, "a shingle needs at least one word")
        require(0 < threshold <= 1, "the threshold must be above 0 and at most 1")
        self._documents, self._width = documents, width
        self._least = Fraction(threshold).limit_denominator(1_000_000)
        key = column(id_column).cast("long").alias("id")
        text = sanitise_text(text_column)
        self._identity = struct(key, xxhash64(text).alias("text_hash"))
        self._texts = documents.select(
            key, text.alias("text"), self._identity.alias("identity")
        )

    def classes(self) -> DataFrame:
        """Return ``id``, ``n_shingles`` and ``component_id`` for every row.

        ``component_id`` is the minimum id in the document's connected component, including itself.
        """
        return self._placed.selectExpr(
            "id", "size AS n_shingles", "coalesce(component_id, id) AS component_id"
        )

    def deduplicated(self) -> DataFrame:
        """Keep one document with the minimum id per component, preserving all columns."""
        clustered = self._placed.filter("component IS NOT NULL")
        counts = materialise(
            aggregate(clustered, ["component", "identity"], "count(1) AS found")
        )
        canonical_expr = (
            "min_by(identity, struct(identity.id IS NULL, identity)) AS keeper"
        )
        canonical = materialise(aggregate(counts, ["component"], canonical_expr))
        adjustments = counts.join(canonical, "component").selectExpr(
            "identity", "found", "int(identity <=> keeper) AS wanted"
        )
        return adjust_row_counts(self._documents, self._identity, adjustments)

    def links(self) -> DataFrame:
        """Return all matches of distinct sets as ``id``, a larger ``other_id`` and ``similarity``.

        Documents with identical sets are represented by their minimum id. The output is quadratic
        in the size of a near-duplicate cluster, which ``classes`` avoids.
        """
        postings = self._postings(self._prefixes)
        pairs = self._filtered(postings, postings, "team <= other_team")
        candidates = self._expanded(pairs, self._prefixes).filter(
            "team <> other_team OR node < other"
        )
        verified = self._verified(candidates.select("node", "other"))
        doc_ids = self._nodes.select("node", "first_id")
        with_ids = verified.join(doc_ids, "node").join(
            doc_ids.toDF("other", "second_id"), "other"
        )
        return with_ids.selectExpr(
            "if(first_id > second_id, second_id, first_id) AS id",
            "if(first_id > second_id, first_id, second_id) AS other_id",
            "similarity",
        )

    def _unmatched(self) -> DataFrame:
        """Count, for each id, the shingles known to occur in no other row.

        Shingles are counted across all documents, but only within one hash range. Anything this
        prefilter misses is handled by the join, so the range affects cost but not results.
        """
        sample_fraction = min(_SCREEN_MARGIN * (1 - self._least), 1)
        width = self._width
        max_hash = int(sample_fraction * (2**64 - 1)) - 2**63

        def sample_shingles(texts: pa.Array) -> pa.Array:
            # Shorter hashes shuffle faster, and a collision only makes a shingle look shared.
            return _to_list_array(
                [
                    hashes[hashes <= max_hash] >> 16
                    for hashes in shingle_sets(texts, width)
                ]
            )

        sampled = self._texts.select(
            "id", chunked_udf(sample_shingles, "ARRAY<BIGINT>")("text").alias("own")
        )
        occurrences = sampled.selectExpr("id", "explode(own) AS shingle")
        frequencies = aggregate(
            occurrences, ["shingle"], "count(1) AS owners", "min(id) AS id"
        )
        counts = aggregate(
            frequencies.filter("owners = 1"), ["id"], "count(1) AS unmatched"
        )
        return counts.join(
            self._texts.groupBy("id").count().filter("count = 1"), "id", "semi"
        )

    @cached_property
    def _rows(self) -> DataFrame:
        width, threshold = self._width, self._least
        summarise_udf = chunked_udf(
            lambda texts, unmatched: _summarise_shingle_sets(
                texts, unmatched, width, threshold
            ),
            "size BIGINT, digest BINARY, shingles ARRAY<BIGINT>",
        )
        with_unmatched = self._texts.join(materialise(self._unmatched()), "id", "left")
        summary = summarise_udf("text", coalesce("unmatched", lit(0)))
        summarised = with_unmatched.select("id", "identity", summary.alias("facts"))
        return materialise(summarised.select("id", "identity", "facts.*"))

    @cached_property
    def _sets(self) -> DataFrame:
        """The distinct sets that may have a duplicate or a match, each with a ``node`` id."""
        sets = self._rows.filter("size(shingles) > 0").select(
            "digest", "size", "shingles"
        )
        distinct = sets.dropDuplicates(["digest"])
        return materialise(distinct.withColumn("node", monotonically_increasing_id()))

    @property
    def _nodes(self) -> DataFrame:
        min_ids = aggregate(self._rows, ["digest"], "min(id) AS first_id")
        return self._sets.select("digest", "node").join(min_ids, "digest")

    @cached_property
    def _prefixes(self) -> DataFrame:
        """Each set's ``shared`` shingle count, shared prefix shingles and group key (``team``)."""
        shingles = self._sets.selectExpr("node", "size", "explode(shingles) AS shingle")
        frequencies = materialise(
            shingles.groupBy("shingle").count().filter("count > 1")
        )
        ordered = aggregate(
            shingles.join(frequencies, "shingle").repartition("node"),
            ["node", "size"],
            "count(1) AS shared",
            "sort_array(collect_list(struct(count, shingle))).shingle AS rare_first",
        )
        numerator, denominator = self._least.as_integer_ratio()
        min_overlap = f"(size * {numerator} + {denominator - 1}) DIV {denominator}"
        prefixes = ordered.filter(f"shared >= {min_overlap}").selectExpr(
            "node",
            "size",
            "shared",
            f"slice(rare_first, 1, shared - {min_overlap} + 1) AS prefix",
        )
        return materialise(
            prefixes.withColumn("team", digest("size", "shared", "prefix"))
        )

    @staticmethod
    def _postings(members: DataFrame) -> DataFrame:
        """Build an inverted index with one row per group and prefix shingle.

        ``rest`` counts the shared shingles from that position onwards.
        """
        group_columns = [
            name for name in members.columns if name not in ("team", "node")
        ]
        first_exprs = (f"first({name}) AS {name}" for name in group_columns)
        groups = aggregate(
            members, ["team"], "min(node) AS head", "count(1) AS members", *first_exprs
        )
        postings = groups.selectExpr("*", "posexplode(prefix) AS (position, shingle)")
        postings = postings.withColumn("rest", expr("shared - position"))
        return materialise(postings.drop("prefix", "position"))

    def _reaches(self, overlap: str, other_size: str) -> str:
        """Build a SQL predicate for whether ``overlap`` meets the threshold for two set sizes."""
        numerator, denominator = self._least.as_integer_ratio()
        return f"{overlap} * {numerator + denominator} >= (size + {other_size}) * {numerator}"

    def _filtered(
        self, postings: DataFrame, others: DataFrame, condition: str
    ) -> DataFrame:
        """Find the group pairs that share a prefix shingle and pass the positional filter.

        The filter bounds the overlap by assuming this is the pair's first common shingle.
        """
        can_match = self._reaches("least(rest, other_rest)", "other_size")
        renamed = others.toDF(*(f"other_{name}" for name in others.columns))
        joined = postings.join(
            renamed, expr(f"shingle = other_shingle AND {can_match} AND {condition}")
        )
        return joined.select("team", "other_team", "other_head").distinct()

    @staticmethod
    def _expanded(pairs: DataFrame, members: DataFrame) -> DataFrame:
        membership = members.select("team", "node")
        return pairs.join(membership, "team").join(
            membership.toDF("other_team", "other"), "other_team"
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        sets = self._sets.select("node", "size", "shingles")
        others = sets.toDF("other", "other_size", "other_shingles")
        # The stack() generator stops Spark from recomputing the intersection in the filter.
        overlap_expr = "stack(1, bigint(size(array_intersect(shingles, other_shingles)))) AS common"
        joined = (
            pairs.join(sets, "node").join(others, "other").selectExpr("*", overlap_expr)
        )
        return joined.filter(self._reaches("common", "other_size")).selectExpr(
            "node", "other", "common / (size + other_size - common) AS similarity"
        )

    def _leader_links(self) -> DataFrame:
        """Verify each set against the most representative set for each of its prefix shingles.

        This connects nearly all of a near-duplicate cluster at a cost linear in its size.
        """
        postings = self._postings(self._prefixes)
        leader_expr = "max_by(struct(*), struct(shared / size, -size, head)) AS leader"
        leaders = materialise(
            aggregate(postings, ["shingle"], leader_expr).select("leader.*")
        )
        pairs = self._filtered(postings, leaders, "true")
        candidates = pairs.join(self._prefixes, "team").selectExpr(
            "node", "other_head AS other"
        )
        return self._verified(candidates.filter("node <> other")).drop("similarity")

    def _contested(self, members: DataFrame) -> DataFrame:
        """Return the postings that could link two different components.

        Each includes its shingle's bucket size (``crowd``) and the bucket's ``largest`` component.
        """
        postings = self._postings(members)
        component_stats = aggregate(
            postings, ["shingle", "component"], "sum(members) AS n", "min(size) AS size"
        )
        bucket_stats = aggregate(
            component_stats,
            ["shingle"],
            "max_by(component, struct(n, component)) AS largest",
            "count(1) AS rivals",
            "sum(n) AS crowd",
            "min(size) AS least_size",
        )
        cross_component = postings.join(
            materialise(bucket_stats.filter("rivals > 1")), "shingle"
        )
        return materialise(cross_component.filter(self._reaches("rest", "least_size")))

    def _links_by_pairs(self, postings: DataFrame, members: DataFrame) -> DataFrame:
        # Exclude the largest component from one side so its members are never joined to each other.
        pairs = self._filtered(
            postings.filter("component <> largest"),
            postings,
            "(other_component = largest OR other_component < component)",
        )
        return self._verified(self._expanded(pairs, members).select("node", "other"))

    @staticmethod
    def _blocks(large_buckets: DataFrame, members: DataFrame) -> DataFrame:
        """Assign each set in a large bucket to a ``block`` by its most frequent prefix shingle."""
        key_expr = "xxhash64(shingle, component = largest)"
        blocking_keys = aggregate(
            large_buckets,
            ["team"],
            f"max_by({key_expr}, struct(crowd, shingle)) AS home",
        )
        keyed = materialise(
            members.select("team", "node", "component", "size").join(
                blocking_keys, "team"
            )
        )
        splits_expr = f"ceil(greatest(count(1) / {_BLOCK_SETS}, sum(size) / {_BLOCK_SHINGLES})) AS parts"
        with_splits = join_lookup(
            keyed, aggregate(keyed, ["home"], splits_expr), ["home"]
        )
        block_expr = f"xxhash64(home, {hash_bucket('node', 'parts')}) AS block"
        return with_splits.selectExpr("team", "node", "component", block_expr)

    def _visits(self, large_buckets: DataFrame, blocks: DataFrame) -> DataFrame:
        """Pair each group (``team``) with every ``other_block`` that could contain a match."""
        limit = LARGE_GROUP_ROWS.get(large_buckets.sparkSession)
        postings = with_expressions(
            large_buckets, leading="component = largest", lanes=f"ceil(crowd / {limit})"
        )
        bounds = aggregate(
            postings.join(blocks.select("team", "block").distinct(), "team"),
            ["shingle", "lanes", "leading", "block"],
            "max(rest) AS other_rest",
            "min(size) AS other_size",
        )
        # Join the largest component only to the others, and salt long posting lists by lane.
        replicated = with_expressions(
            bounds.withColumnRenamed("block", "other_block"),
            leading="explode(if(leading, array(false), array(false, true)))",
            lane="explode(sequence(0, lanes - 1))",
        )
        salted = with_expressions(postings, lane=hash_bucket("team", "lanes"))
        joined = salted.join(replicated, ["shingle", "leading", "lane"])
        candidates = joined.filter(
            self._reaches("least(rest, other_rest)", "other_size")
        )
        return candidates.select("team", "other_block").distinct()

    def _tiles(self, large_buckets: DataFrame, members: DataFrame) -> DataFrame:
        """Replicate each set in a large bucket to its candidate (``low``, ``high``) block pairs."""
        blocks = self._blocks(large_buckets, members)
        assignments = blocks.join(
            materialise(self._visits(large_buckets, blocks)), "team"
        ).selectExpr(
            "node",
            "component",
            "block",
            "least(block, other_block) AS low",
            "greatest(block, other_block) AS high",
        )
        return materialise(assignments).join(
            self._sets.select("node", "size", "shingles"), "node"
        )

    def _remaining_links(self, labels: DataFrame) -> DataFrame:
        """Verify the candidates not yet connected and return edges between their components."""
        members = with_component(self._prefixes, labels, "node", "component")
        members = materialise(members.withColumn("team", digest("team", "component")))
        postings = self._contested(members)
        threshold = self._least
        edges = self._links_by_pairs(
            postings.filter(f"crowd <= {_LARGE_BUCKET_SIZE}"), members
        )
        for endpoint in ("node", "other"):
            edges = with_component(edges, labels, endpoint, endpoint)
        edges = edges.drop("similarity")
        large_buckets = postings.filter(f"crowd > {_LARGE_BUCKET_SIZE}")
        if large_buckets.isEmpty():
            return edges
        tiles = self._tiles(large_buckets, members).groupBy("low", "high")
        tile_edges = tiles.applyInArrow(
            lambda tile: _connect_tile(tile, threshold), "node LONG, other LONG"
        )
        return edges.unionByName(tile_edges)

    @cached_property
    def _placed(self) -> DataFrame:
        """Every row with its ``component`` and ``component_id``, both NULL for pruned rows."""
        labels = connected_components(self._leader_links())
        merges = connected_components(self._remaining_links(labels))
        nodes = assign_component_ids(
            with_component(self._nodes, labels, "node", "node"), merges
        )
        return self._rows.drop("shingles").join(nodes, "digest", "left")
