"""A random forest (Breiman, 2001) that is trained and applied with built-in functions only.

All trees grow together. One aggregation per level counts the labels for each value of each feature
at each open node, and only that histogram is collected: its size depends on the forest's shape, not
on the number of examples. A trained tree is a CASE expression.
"""

import math
import random
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    col,
    create_map,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    when,
)

from pagehop.functions.draws import uniform_random_int
from pagehop.sources.scratch import materialize

# Features are integers. Those outside 0 to this value count as the nearest inside.
MAX_FEATURE_VALUE = 31

# The Poisson distribution with mean 1 as running thousandths: how often a bootstrap takes a row.
POISSON_CDF_THRESHOLDS = (368, 736, 920, 981, 996)

ROOT = 1

# For one node and feature: (value, weight of the positive examples, weight of all).
Histogram = list[tuple[int, int, int]]


@dataclass
class _Tree:
    """Node ``n`` has children ``2n``, where its feature is at most its limit, and ``2n + 1``."""

    splits: dict[int, tuple[str, int]] = field(default_factory=dict)
    positive_shares: dict[int, float] = field(default_factory=dict)

    def vote_sql(self, node: int = ROOT) -> str:
        if node not in self.splits:
            return f"{self.positive_shares.get(node, 0.5)!r}D"
        feature, limit = self.splits[node]
        low = self.vote_sql(2 * node)
        high = self.vote_sql(2 * node + 1)
        return f"CASE WHEN `{feature}` > {limit} THEN {high} ELSE {low} END"

    def is_mixed(self, node: int) -> bool:
        return 0 < self.positive_shares.get(node, 0.5) < 1

    def split(
        self, node: int, histograms: dict[str, Histogram], draws: random.Random
    ) -> None:
        """Take the purest split among a random few of the features that vary at a node."""
        _, positive, total = map(
            sum, zip(*next(iter(histograms.values())), strict=True)
        )
        self.positive_shares[node] = positive / total
        varying = sorted(name for name, cells in histograms.items() if len(cells) > 1)
        n_tried = min(len(varying), math.ceil(math.sqrt(len(histograms))))
        options = []
        for feature in draws.sample(varying, n_tried):
            low_positive = low_total = 0
            for (value, *counts), (following, *_) in pairwise(
                sorted(histograms[feature])
            ):
                low_positive = low_positive + counts[0]
                low_total = low_total + counts[1]
                sides = (low_positive, low_total), (
                    positive - low_positive,
                    total - low_total,
                )
                gini = sum(hits * (n - hits) / n for hits, n in sides)
                options.append((gini, feature, (value + following - 1) // 2, sides))
        if options:
            _, feature, limit, sides = min(options)
            self.splits[node] = feature, limit
            for child, (hits, n) in enumerate(sides, 2 * node):
                self.positive_shares[child] = hits / n


@dataclass(frozen=True)
class RandomForest:
    """Trees over named integer columns, in which null counts as 0."""

    trees: list[_Tree]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        features: Sequence[str],
        label: str,
        n_trees: int = 24,
        max_depth: int = 7,
        seed: int = 0,
    ) -> "RandomForest":
        """Train on every row whose boolean ``label`` is not null. Without any, all scores are 0.5.

        The bootstrap is drawn from all of a row's columns, so it survives retries and reordering.
        """
        trees = [_Tree() for _ in range(n_trees)]
        cases = materialize(_bootstrap(examples, features, label, n_trees, seed))
        values = create_map(
            *(part for name in features for part in (lit(name), col(name)))
        )
        for depth in range(max_depth):
            placed = cases.withColumn("_node", _splittable_node(trees, features, depth))
            placed = placed.filter("_node IS NOT NULL")
            cells = placed.select(
                "_tree", "_node", explode(values), "_positive", "_total"
            )
            sums = cells.groupBy("_tree", "_node", "key", "value").sum(
                "_positive", "_total"
            )
            histograms = defaultdict(lambda: defaultdict(list))
            for index, node, feature, *cell in sums.collect():
                histograms[index, node][feature].append(tuple(cell))
            if not histograms:
                break
            for (index, node), own in histograms.items():
                trees[index].split(node, own, random.Random(f"{seed}/{index}/{node}"))
        return cls(trees)

    def probability(self) -> Column:
        """The trees' mean share of positive examples in the leaves that a row falls in."""
        votes = array(*(expr(tree.vote_sql()) for tree in self.trees))
        return aggregate(votes, lit(0.0), lambda total, vote: total + vote) / len(
            self.trees
        )


def _splittable_node(trees: list[_Tree], features: Sequence[str], depth: int) -> Column:
    """A row's node in its own ``_tree`` if that lies at ``depth`` and is not yet pure, else null.

    The splits are looked up in arrays, so the generated code does not grow with the trees.
    """
    width = 2**depth
    slots = [(tree, node) for tree in trees for node in range(width)]
    splits = [tree.splits.get(node, (None, 0)) for tree, node in slots]

    def look_up(entries: Iterable[int], slot: Column) -> Column:
        table = expr(f"array({', '.join(map(str, entries))})")
        return get(table, col("_tree") * width + slot)

    def descend(node: Column, _level: Column) -> Column:
        tested = look_up(
            (features.index(name) if name else -1 for name, _ in splits), node
        )
        above = get(array(*features), tested) > look_up(
            (limit for _, limit in splits), node
        )
        return 2 * node + above.cast("int")

    def if_mixed(node: Column) -> Column:
        mixed = (tree.is_mixed(width + slot) for tree, slot in slots)
        return when(look_up(mixed, node - width), node)

    return aggregate(array_repeat(lit(0), depth), lit(ROOT), descend, if_mixed)


def _bootstrap(
    examples: DataFrame, features: Sequence[str], label: str, n_trees: int, seed: int
) -> DataFrame:
    """Each tree's sample, as weights per distinct combination of feature values."""
    draw = uniform_random_int(1000, seed, "bootstrap", "_tree", *examples.columns)
    weight = sum((draw >= step).cast("int") for step in POISSON_CDF_THRESHOLDS)
    lowest = lit(0)
    highest = lit(MAX_FEATURE_VALUE)
    clamped = [least(greatest(name, lowest), highest).alias(name) for name in features]
    return (
        examples.filter(col(label).isNotNull())
        .withColumn("_tree", explode(lit([*range(n_trees)])))
        .groupBy("_tree", *clamped)
        .agg(
            F.sum(weight * col(label).cast("int")).alias("_positive"),
            F.sum(weight).alias("_total"),
        )
        .filter("_total > 0")
    )
