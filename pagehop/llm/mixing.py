"""Mixing sources to target weights by capped water-filling, with built-in functions only.

A mix comes down to two numbers per source: how often all its documents are repeated, and up to
which seeded draw a document is taken once more. Applying it therefore moves no text.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    coalesce,
    col,
    expr,
    floor,
    get,
    inline,
    least,
    lit,
    regexp_count,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from pagehop.llm.corpus import WORD_PATTERN
from pagehop.operators.numbering import number_rows
from pagehop.operators.skew import join_skewed
from pagehop.sources.scratch import materialize

# A weight for each source (0 if absent), or weights to deal to the sorted sources again and again.
Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class MixPlan:
    """How often each document of a corpus is taken. Made by :func:`plan_mix`."""

    sizes: DataFrame
    sources: DataFrame
    seed: int

    def allocation(self) -> DataFrame:
        """``(doc_id, size, source_size, target, taken, copies, source)`` for every input row."""
        return join_skewed(self.sizes, self.sources, "origin").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (col("size") * _copy_count()).alias("taken"),
            _copy_count().alias("copies"),
            "origin.source",
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """The mixed corpus: each row of ``docs``, with all its columns, as often as it is taken."""
        rows = docs.select(*_sampling_columns(self.seed), struct("*").alias("row"))
        placed = join_skewed(
            rows, self.sources.select("origin", "epochs", "cutoff"), "origin"
        )
        return placed.select(inline(array_repeat("row", _copy_count())))


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> MixPlan:
    """Share ``budget`` times the words of ``(doc_id, text, source)`` among the sources.

    Shares follow the weights, but no source's target exceeds ``max_epochs`` times its size; the
    excess goes to the others by weight. A source is repeated whole as often as fits its target, and
    the rest is filled with documents in seeded order, to within half a document.

    A null source is a source that sorts last. A null or empty text has size 0, and a source of only
    such texts is not taken. Rows equal in id and text all count and get the same number of copies.
    A document is never cut, however long. Other columns are ignored, and no rows give an empty mix.
    """
    if budget < 0 or max_epochs <= 0:
        raise ValueError("budget must not be negative and max_epochs must be positive")
    size = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    sizes = materialize(
        docs.select("doc_id", *_sampling_columns(seed), size.alias("size"))
    )
    totals = sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources = _allocate_targets(
        materialize(_with_weights(totals, weights)), budget, max_epochs
    )
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    sources = sources.withColumn("epochs", epochs)
    return MixPlan(
        sizes,
        materialize(sources.join(_compute_cutoffs(sizes, sources), "origin", "left")),
        seed,
    )


def _sampling_columns(seed: int) -> list[Column]:
    # Wrapped in a struct, a null source joins like any other.
    draw = xxhash64(lit(seed), "doc_id", "text")
    return [struct("source").alias("origin"), shiftrightunsigned(draw, 1).alias("draw")]


def _copy_count() -> Column:
    return (col("epochs") + when(col("draw") <= col("cutoff"), 1).otherwise(0)).cast(
        "int"
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("give at least one weight, and no negative one")
    source = col("origin.source")
    if isinstance(weights, Mapping):
        names = array(
            *(struct(lit(name).cast("string").alias("source")) for name in weights)
        )
        index = array_position(names, col("origin")) - 1
    else:
        sources = number_rows(sources, [], [source.asc_nulls_last()])
        index = (col("position") - 1) % len(values)
    weight = get(lit([float(value) for value in values]), index.cast("int"))
    return sources.select(
        "origin", "source_size", coalesce(weight, lit(0.0)).alias("weight")
    )


def _allocate_targets(
    sources: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Add ``target``: raise the words per unit of weight until no further source overflows."""
    cap = col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        full = cap <= level * col("weight")
        unplaced = budget * F.sum("source_size") - F.sum(when(full, cap).otherwise(0))
        raised = sources.agg(
            try_divide(unplaced, F.sum(when(~full, col("weight"))))
        ).first()
        if raised[0] is None or raised[0] <= level:
            return sources.withColumn("target", least(cap, level * col("weight")))
        level = raised[0]


def _compute_cutoffs(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """``(origin, cutoff)``: the last draw that a source's fractional epoch takes.

    The draws are cut into about as many slices as a slice has rows. Only a source's slice totals
    and the rows of one slice are ever sorted together, so a large source is no burden to one task.
    """
    shift = 63 - _slice_bits(sizes.count())
    sliced = sizes.withColumn("slice", shiftright("draw", shift))
    remainders = sources.selectExpr(
        "origin", "target - epochs * source_size AS remainder"
    )
    last_slices = materialize(
        _cumulative_word_counts(sliced, ["origin"], "slice")
        .join(remainders, "origin")
        .filter("before < remainder AND remainder <= before + words")
        .selectExpr("origin", "slice", "remainder - before AS wanted")
    )
    contenders = join_skewed(sliced, last_slices, ["origin", "slice"])
    last_taken = F.max(when(expr("before + words / 2 < wanted"), col("draw")))
    return (
        _cumulative_word_counts(contenders, ["origin", "slice", "wanted"], "draw")
        .groupBy("origin", "slice")
        .agg(coalesce(last_taken, shiftleft("slice", shift) - 1).alias("cutoff"))
        .drop("slice")
    )


def _slice_bits(n_rows: int) -> int:
    return n_rows.bit_length() // 2


def _cumulative_word_counts(rows: DataFrame, group: list[str], step: str) -> DataFrame:
    """The ``words`` at each value of ``step`` in a group, and those ``before`` it."""
    steps = rows.groupBy(*group, step).agg(F.sum("size").alias("words"))
    so_far = F.sum("words").over(Window.partitionBy(*group).orderBy(step))
    return steps.withColumn("before", so_far - col("words"))
