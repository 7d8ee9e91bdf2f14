"""Decision tree and random forest estimators. See ``trees.rule`` for how trees are grown."""

import secrets
from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import KW_ONLY, dataclass, replace
from functools import partial

from pyspark.sql import DataFrame

from tallygrove.features.encoders import slot_names
from tallygrove.features.history import FitHistory
from tallygrove.features.stages import IncrementalStep
from tallygrove.functions.draws import poisson_weight, row_hash
from tallygrove.functions.expressions import (
    constant,
    literal,
    quote_all,
    search_strides,
)
from tallygrove.functions.impurity import array_impurity, array_total
from tallygrove.operators.frames import aggregate, union_all, with_expressions
from tallygrove.operators.joins import join_lookup
from tallygrove.settings import LARGE_GROUP_ROWS
from tallygrove.sources.snapshots import StoredTable
from tallygrove.trees.growth import GrowthPlan, SharedExamples, grow_trees
from tallygrove.trees.inputs import Census, Features, class_index
from tallygrove.trees.model import TreeModel
from tallygrove.trees.rule import GrowthRule
from tallygrove.validation import require, require_choice, require_columns
from tallygrove.workspace import cached

# Below this many rows per core, the input has too few partitions to use all cores.
_ROWS_PER_CORE = 1_000_000

# Above this many examples across all trees, packing blocks is faster than shuffling single rows.
_PACKED_RECORDS = 3_000_000

# A group of this many rows has about a 1 in 10**27 chance of an empty bootstrap sample.
_BOOTSTRAP_SAFE_MIN_ROWS = 64


@dataclass(frozen=True)
class _FeatureLayout:
    """Mapping between the feature arrays used for training and the input features.

    ``subsets`` holds the position (and slot, for indicators) of each feature sampled for a tree.
    ``cuts`` holds the bin edges for each position, if binning is used.
    """

    features: Features
    subsets: list[list[tuple[int, int | None]]] | None = None
    cuts: list[list[float] | None] | None = None

    def attach(self, rows: DataFrame) -> DataFrame:
        """Add this layout as the constant struct column ``layout``."""
        fields = {
            "names": self.features.names,
            "has_slots": [slots is not None for slots in self.features.slots],
            "positions": [
                [position for position, _ in subset] for subset in self.subsets or ()
            ],
            "slots": [[slot for _, slot in subset] for subset in self.subsets or ()],
            "cuts": self.cuts,
        }
        schema = (
            "names ARRAY<STRING>, has_slots ARRAY<BOOLEAN>, positions ARRAY<ARRAY<INT>>, "
            "slots ARRAY<ARRAY<BIGINT>>, cuts ARRAY<ARRAY<DOUBLE>>"
        )
        return rows.withColumn("layout", constant(fields, schema))

    def tree_values(self) -> str:
        """Return SQL for a row's feature array, restricted to the features sampled for its tree."""
        if self.subsets is None:
            return "values"

        def build_feature_expr(index: int) -> str:
            value = f"values[layout.positions[tree_no][{index}]]"
            slot = f"layout.slots[tree_no][{index}]"
            return f"if({slot} IS NULL, {value}, DOUBLE({value} <=> {slot}))"

        return (
            f"array({', '.join(map(build_feature_expr, range(len(self.subsets[0]))))})"
        )

    def split_columns(self) -> dict[str, str]:
        """Return SQL for a node's output ``position``, ``slot``, ``feature`` and ``threshold``."""
        position, threshold = "position", "threshold"
        slot = "if(layout.has_slots[position], BIGINT(threshold), NULL)"
        if self.subsets is not None:
            position = "layout.positions[tree_no][position]"
            slot = "layout.slots[tree_no][position]"
        if self.cuts is not None:
            threshold = f"layout.cuts[{position}][INT(threshold)]"
        return {
            "position": position,
            "slot": slot,
            "feature": f"layout.names[{position}]",
            "threshold": f"if({slot} IS NULL, {threshold}, 0.5D)",
        }


def _bin_features(
    examples: DataFrame, layout: _FeatureLayout, max_bins: int
) -> tuple[DataFrame, _FeatureLayout]:
    """Replace each numeric value with its bin index: the number of quantile cuts below it."""
    percentiles = ", ".join(literal(i / max_bins) for i in range(1, max_bins))
    quantiles = f"array_distinct(percentile_approx(value, array({percentiles}), {10 * max_bins}))"
    exploded_df = examples.selectExpr("posexplode_outer(values) AS (position, value)")
    edges = dict(aggregate(exploded_df, ["position"], f"{quantiles} AS cuts").collect())
    numeric_mask = [slots is None for slots in layout.features.slots]
    cuts = [
        edges[i] or [] if is_numeric else None
        for i, is_numeric in enumerate(numeric_mask)
    ]
    layout = replace(layout, cuts=cuts)
    strides = ", ".join(map(str, search_strides(max_bins - 1)))
    search_step = "_n + if(get(layout.cuts[_i], _n + _stride - 1) < _x, _stride, 0)"
    bin_index = f"aggregate(array({strides}), 0, (_n, _stride) -> {search_step})"
    bins = f"transform(values, (_x, _i) -> if(_x IS NULL OR layout.has_slots[_i], _x, {bin_index}))"
    return with_expressions(layout.attach(examples), values=bins).drop("layout"), layout


@dataclass(eq=False)
class DecisionTreeClassifier(IncrementalStep):
    """A greedy binary decision tree classifier for non-negative integer labels.

    ``features`` are numeric columns, arrays such as the output of a ``OneHotEncoder``, or the
    slot columns of a ``SparseOneHotEncoder``. A slot column represents all its indicators and
    produces the same tree as they would, at the cost of a single numeric feature.

    - ``max_features`` limits the number of features, sampled per tree or per node according to
      ``feature_sampling``, which defaults to ``"tree"`` with a seed and ``"node"`` otherwise.
    - ``max_bins`` limits the candidate thresholds to that many quantiles per feature.
    - ``by`` fits a separate model for each group.
    - ``classes`` lists classes to report probabilities for, even if they have not been seen yet.
    - ``threshold_tolerance`` sends values up to that far above a threshold left in prediction.

    ``partial_fit`` stores every chunk and refits on all of them.
    """

    features: Sequence[str]
    label: str
    _: KW_ONLY
    max_depth: int | None = 10
    min_samples_leaf: int = 1
    min_samples_split: int = 2
    criterion: str = "gini"
    max_features: int | str | None = None
    feature_sampling: str | None = None
    seed: int | None = None
    max_bins: int | None = None
    by: Sequence[str] = ()
    classes: Sequence[int] = ()
    threshold_tolerance: float = 0.0

    kind = "tree"
    n_trees = 1
    id_columns = ()

    def __post_init__(self):
        super().__post_init__()
        require(
            bool(quote_all(self.features)), "a classifier needs at least one feature"
        )
        require(
            self.max_bins is None or self.max_bins >= 2, "max_bins must be at least 2"
        )
        require_choice(
            "feature_sampling", self.feature_sampling, (None, "tree", "node")
        )
        self._rule()

    @property
    def input_columns(self) -> list[str]:
        """The columns required for fitting."""
        return list(
            dict.fromkeys([*self.by, *self.id_columns, *self.features, self.label])
        )

    def _fit(self, rows: DataFrame) -> TreeModel:
        return replace(
            self.grow(rows), history=FitHistory(summarise=partial(self.summarise, rows))
        )

    def summarise(self, rows: DataFrame) -> StoredTable:
        require_columns(rows, self.input_columns)
        return StoredTable.write(rows.select(quote_all(self.input_columns)))

    def absorb(self, summary: StoredTable, model: TreeModel | None) -> TreeModel:
        if model is not None:
            unchanged = Features.of(summary.rows, self.features) == model.features
            require(
                unchanged,
                "the features have changed; a StreamTrainer follows new categories",
            )
        history = summary.after(model and model.history.table())
        refitted = self.grow(history.rows).with_classes(model.classes if model else ())
        return replace(refitted, history=FitHistory(history))

    def partial_fit(
        self,
        rows: DataFrame,
        model: TreeModel | None = None,
        *,
        classes: Sequence[int] = (),
    ) -> TreeModel:
        """Update the model with another chunk. The model retains any declared ``classes``."""
        return super().partial_fit(rows, model).with_classes(classes)

    def grow(self, rows: DataFrame, folder: str | None = None) -> TreeModel:
        """Fit a model without history, writing its nodes to ``folder`` or the shared folder."""
        require_columns(rows, self.input_columns)
        spark = rows.sparkSession
        features = Features.of(rows, self.features)
        require(features.count > 0, "a classifier needs at least one feature")
        rule = replace(self._rule(), slots=features.slots)
        examples = self._examples(rows, features, rule.seed)
        stats = Census.take(examples)
        require(bool(stats.classes), "the input has no labelled rows")
        layout = _FeatureLayout(features, self._subsets(rule))
        if layout.subsets is not None:
            rule = replace(
                rule, max_features=None, slots=[None] * len(layout.subsets[0])
            )
        n_records = stats.rows * self.n_trees
        plan = GrowthPlan.choose(
            spark, stats.classes, rule, n_records, bins=self.max_bins
        )
        needs_search = stats.rows > plan.subtree_rows
        cores = spark.sparkContext.defaultParallelism
        use_shared = (needs_search or n_records > _PACKED_RECORDS) and self._can_share(
            stats.rows, plan
        )
        underpartitioned = (
            LARGE_GROUP_ROWS.get(spark) < n_records
            and stats.rows < cores * _ROWS_PER_CORE
        )
        # Shared examples are repartitioned as blocks, which is cheaper unless binning comes first.
        if underpartitioned and (self.max_bins is not None or not use_shared):
            examples = examples.repartition(cores)
        if self.max_bins is not None:
            examples, layout = _bin_features(examples, layout, self.max_bins)

        with cached(examples) if needs_search and not use_shared else nullcontext():
            if use_shared:
                train_data = self._shared(rows, examples, layout, stats.rows)
            else:
                train_data = self._by_tree(
                    examples, layout, least_rows=1 if self.by else stats.rows
                )
            with grow_trees(train_data, plan, largest=stats.rows) as raw_nodes:
                nodes = _name_indicators(self._nodes(raw_nodes, layout), rows, features)
                table = StoredTable.write(nodes, folder)
        return TreeModel(
            table=table,
            kind=self.kind,
            features=features,
            label=self.label,
            classes=stats.classes,
            by=self.by,
            threshold_tolerance=self.threshold_tolerance,
        ).with_classes(self.classes)

    def _rule(self) -> GrowthRule:
        return GrowthRule(
            self.criterion,
            self.max_depth,
            self.min_samples_split,
            self.min_samples_leaf,
            self.max_features,
            secrets.randbits(62) if self.seed is None else self.seed,
        )

    def _group_keys(self) -> dict[str, str]:
        return {name: f"key_{index}" for index, name in enumerate(quote_all(self.by))}

    def _subsets(self, rule: GrowthRule) -> list | None:
        """Return each tree's feature subset, or None if features are not sampled per tree."""
        sampling = self.feature_sampling or ("node" if self.seed is None else "tree")
        n_sampled = rule.feature_count(rule.n_features)
        if (
            self.max_features is None
            or sampling == "node"
            or n_sampled == rule.n_features
        ):
            return None
        return [rule.drawn(tree_no, "") for tree_no in range(self.n_trees)]

    def _examples(self, rows: DataFrame, features: Features, seed: int) -> DataFrame:
        """Select only the columns needed for training, aliased to fixed names."""
        return rows.selectExpr(
            *(f"{name} AS {key}" for name, key in self._group_keys().items()),
            f"{row_hash(seed, ['0', *quote_all(self.id_columns)])} AS row_hash",
            f"{class_index(rows, self.label)} AS label",
            f"{features.vector(rows)} AS values",
        )

    def _weigh(self, examples: DataFrame, least_rows: int) -> DataFrame:
        """Add ``tree_no`` and ``weight``, emitting an example once per tree that trains on it.

        ``least_rows`` is a lower bound on the number of examples in any group.
        """
        return examples.selectExpr("*", "0 AS tree_no", "1 AS weight")

    def _weights(self) -> str:
        """Return SQL for the single column that determines a row's weight in every tree."""
        return "1 AS weight"

    def _can_share(self, n_rows: int, plan: GrowthPlan) -> bool:
        """Return whether every tree is sure to have examples and all roots fit in one search."""
        return (
            not self.by
            and n_rows >= _BOOTSTRAP_SAFE_MIN_ROWS
            and self.n_trees <= plan.most_open
        )

    def _shared(
        self, rows: DataFrame, examples: DataFrame, layout: _FeatureLayout, n_rows: int
    ) -> SharedExamples:
        """Build the ``grow_trees`` input with each example stored once for all trees."""
        slots = layout.features.slots
        numeric = layout.features.numbers
        all_features = [(position, None) for position in range(len(slots))]
        tree_features = layout.subsets or [all_features] * self.n_trees
        numeric_df = (
            rows.selectExpr(f"{numeric.vector(rows)} AS values")
            if numeric.names
            else None
        )
        weighted_df = examples.selectExpr("label", "values", self._weights())
        return SharedExamples(weighted_df, n_rows, slots, tree_features, numeric_df)

    def _by_tree(
        self, examples: DataFrame, layout: _FeatureLayout, least_rows: int
    ) -> DataFrame:
        """Build the ``grow_trees`` input with separate example rows for each tree."""
        return layout.attach(self._weigh(examples, least_rows)).selectExpr(
            f"struct({', '.join([*self._group_keys().values(), 'tree_no'])}) AS tree",
            "label",
            "weight",
            f"{layout.tree_values()} AS values",
        )

    def _nodes(self, raw_nodes: DataFrame, layout: _FeatureLayout) -> DataFrame:
        counts = "map_values(class_counts)"
        impurity = array_impurity(counts, "labelled", self.criterion)
        majority = "array_min(transform(map_entries(class_counts), c -> struct(-c.value, c.key)))"
        nodes = with_expressions(
            raw_nodes, labelled=array_total(counts), tree_no="tree.tree_no"
        )
        return with_expressions(
            layout.attach(nodes), **layout.split_columns()
        ).selectExpr(
            *(f"tree.{key} AS {name}" for name, key in self._group_keys().items()),
            "tree_no",
            "path",
            "length(path) AS depth",
            *layout.split_columns(),
            "n_rows",
            "class_counts",
            f"{impurity} AS impurity",
            f"coalesce({majority}.key, -1L) AS majority",
        )


def _name_indicators(
    nodes: DataFrame, rows: DataFrame, features: Features
) -> DataFrame:
    """Name the feature of each slot split after its column and category."""
    if not features.slot_columns:
        return nodes
    names_df = union_all(
        slot_names(rows, name).selectExpr(
            f"{literal(name)} AS feature", "slot", "name AS _name"
        )
        for name in features.slot_columns
    )
    joined_df = nodes.join(names_df, ["feature", "slot"], "left")
    return with_expressions(joined_df, feature="coalesce(_name, feature)").select(
        quote_all(nodes.columns)
    )


@dataclass(eq=False, kw_only=True)
class RandomForestClassifier(DecisionTreeClassifier):
    """A voting ensemble of ``n_trees`` trees, each with its own bootstrap sample and features.

    Bootstrap samples are drawn by hashing ``id_columns``, which must uniquely identify each row.
    With a seed, the forest is therefore the same however the input is stored or partitioned.
    """

    n_trees: int = 10
    bootstrap: bool = True
    id_columns: Sequence[str] = ()
    max_features: int | str | None = "sqrt"

    kind = "forest"

    def __post_init__(self):
        super().__post_init__()
        require(
            self.n_trees >= 1, f"a forest needs at least one tree, got {self.n_trees}"
        )
        require(
            bool(self.id_columns) or not self.bootstrap,
            "bootstrap resamples need id_columns",
        )

    def _weights(self) -> str:
        hashes = ", ".join(
            f"xxhash64({tree_no}, row_hash)" for tree_no in range(self.n_trees)
        )
        return f"array({hashes}) AS draws" if self.bootstrap else super()._weights()

    def _weigh(self, examples: DataFrame, least_rows: int) -> DataFrame:
        tree_no_expr = f"explode(sequence(0, {self.n_trees - 1})) AS tree_no"
        if not self.bootstrap:
            return examples.selectExpr("*", tree_no_expr, "1 AS weight")

        def add_weights(rows: DataFrame) -> DataFrame:
            hashed_df = with_expressions(
                rows.selectExpr("*", tree_no_expr), draw="xxhash64(tree_no, row_hash)"
            )
            return with_expressions(hashed_df, weight=poisson_weight("draw"))

        weighted_df = add_weights(examples)
        if least_rows < _BOOTSTRAP_SAFE_MIN_ROWS:
            # A small group's bootstrap sample can be empty; that tree then uses every row once.
            group_keys = list(self._group_keys().values())
            small_groups = aggregate(examples, group_keys, "count(1) AS n").filter(
                f"n < {_BOOTSTRAP_SAFE_MIN_ROWS}"
            )
            tree_keys = [*group_keys, "tree_no"]
            sums_df = aggregate(
                add_weights(join_lookup(examples, small_groups, group_keys)),
                tree_keys,
                "sum(weight) AS drawn",
            )
            joined_df = join_lookup(weighted_df, sums_df, tree_keys, "left")
            weighted_df = with_expressions(joined_df, weight="if(drawn = 0, 1, weight)")
        return weighted_df.filter("weight > 0")
