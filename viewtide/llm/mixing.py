"""Mix a corpus to target weights using a hierarchy of token budgets, such as domain, language and source.

Each node splits its budget among its children by weight. A child's shortfall is redistributed to its
siblings, and only the shortfall they cannot cover together propagates up the tree. Each leaf then
samples its documents in epochs, each with its own seeded order, until its budget is exhausted.
No Python runs on executors, and the texts are filtered without being shuffled.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from viewtide.functions import ColumnOrName, as_column
from viewtide.llm.columns import WORD_PATTERN, hash_block
from viewtide.operators.ordered import RunningAggregate, with_preceding_aggregates
from viewtide.operators.skew import join_dimension
from viewtide.sources.scratch import stage


@dataclass(frozen=True)
class Level:
    """One level of the budget tree. Weights are normalised over the siblings that have documents."""

    key: ColumnOrName
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self):
        if min([self.default, *self.weights.values()]) < 0:
            raise ValueError("weights must not be negative")

    def weight_of(self, value: Column) -> Column:
        cases = (
            when(value == name, float(weight)) for name, weight in self.weights.items()
        )
        return coalesce(*cases, lit(float(self.default)))


@dataclass(frozen=True)
class Recipe:
    """Mixing settings. ``budget`` is in tokens and defaults to the corpus size. ``max_epochs`` caps uses per document."""

    levels: Sequence[Level]
    budget: int | None = None
    max_epochs: int = 2
    seed: int = 0


def mix_sources(
    docs: DataFrame,
    recipe: Recipe,
    tokens: ColumnOrName | None = None,
    annotate: bool = True,
) -> DataFrame:
    """Return the sampled rows, once per use. ``annotate`` adds or replaces ``n_tokens`` and the 0-based ``epoch``.

    If ``tokens`` is not given, the token count is the word count plus one end-of-text marker. Every row counts as
    at least one token, including null and empty texts. Texts are never truncated: a leaf's last text is included
    if half of it fits. A null level value forms its own group with the default weight. Rows in a leaf with the
    same ``doc_id`` and text are selected or dropped together, as are rows whose 64-bit sampling hashes collide.
    If the whole tree cannot fill the budget, the result is under budget. Empty input gives empty output.
    """
    token_count = (
        regexp_count("text", lit(WORD_PATTERN)) + 1
        if tokens is None
        else as_column(tokens)
    )
    rows = docs.select(
        struct("*").alias("row"),
        array(*(as_column(level.key).cast("string") for level in recipe.levels)).alias(
            "path"
        ),
        xxhash64("doc_id", "text").alias("identity"),
        greatest(token_count.cast("long"), lit(1)).alias("n_tokens"),
    )
    doc_sizes = stage(
        rows.groupBy("path", "identity").agg(F.sum("n_tokens").alias("n_tokens"))
    )
    budgets = allocate_budgets(
        stage(doc_sizes.groupBy("path").agg(F.sum("n_tokens").alias("available"))),
        recipe,
    )
    budgets = stage(
        budgets.selectExpr(
            "path", "budget DIV available AS full_epochs", "budget % available AS rest"
        )
    )

    # Full epochs include every row, so only the final partial epoch needs to be ordered.
    sample_hash = xxhash64(lit(recipe.seed), "full_epochs", "identity")
    last_epoch = (
        join_dimension(doc_sizes, budgets, ["path"])
        .filter("rest > 0")
        .withColumn("draw", sample_hash)
    )
    running_totals = with_preceding_aggregates(
        last_epoch,
        ["path"],
        ["draw"],
        hash_block("draw"),
        {"before": RunningAggregate(F.sum, "n_tokens")},
    )
    within_budget = running_totals.filter(
        zeroifnull("before") + col("n_tokens") / 2 <= col("rest")
    )
    cutoffs = stage(
        budgets.join(
            within_budget.groupBy("path").agg(F.max("draw").alias("last_draw")),
            "path",
            "left",
        )
    )

    n_epochs = (
        col("full_epochs") + when(sample_hash <= col("last_draw"), 1).otherwise(0)
    ).cast("int")
    epoch = explode(when(n_epochs > 0, sequence(lit(0), n_epochs - 1)))
    selected = join_dimension(rows, cutoffs, ["path"]).select(
        "row", "n_tokens", epoch.alias("epoch")
    )
    annotation_cols = ["n_tokens", "epoch"] if annotate else []
    return selected.select(
        *(col("row")[name].alias(name) for name in docs.drop(*annotation_cols).columns),
        *annotation_cols
    )


def allocate_budgets(leaves: DataFrame, recipe: Recipe) -> DataFrame:
    """Add a token ``budget`` to each leaf, given its ``path`` of level values and its ``available`` token count."""
    weights = [
        level.weight_of(col("path")[depth]) for depth, level in enumerate(recipe.levels)
    ]
    has_positive_weight = least(lit(1.0), *weights) > 0
    leaves = leaves.withColumn(
        "supply",
        when(has_positive_weight, col("available") * recipe.max_epochs).otherwise(0),
    )
    sibling_window = Window.partitionBy("parent")
    parents = None
    for depth, weight in enumerate(weights):
        nodes = (
            leaves.groupBy(F.slice("path", 1, depth + 1).alias("path"))
            .agg(F.sum("available").alias("available"), F.sum("supply").alias("supply"))
            .withColumns({"parent": F.slice("path", 1, depth), "weight": weight})
        )
        if parents is None:
            total_budget = (
                F.sum("available").over(sibling_window)
                if recipe.budget is None
                else lit(recipe.budget)
            )
            nodes = nodes.withColumn("to_share", total_budget)
        else:
            nodes = nodes.join(
                parents.selectExpr("path AS parent", "budget AS to_share"), "parent"
            )
        parents = _allocate_among_siblings(nodes)
    return parents.select(
        "path", "available", F.round("budget").cast("long").alias("budget")
    )


def _allocate_among_siblings(nodes: DataFrame) -> DataFrame:
    """Allocate the same number of tokens per unit weight to each sibling, capped at its supply (water-filling).

    Siblings are exhausted in ascending order of supply per weight. Assuming that all siblings before a node
    are exhausted gives a candidate rate for the rest, and the highest candidate is the actual rate.
    """
    sibling_window = Window.partitionBy("parent")
    ascending_window = sibling_window.orderBy(try_divide("supply", "weight"), "path")
    preceding_supply = F.sum("supply").over(ascending_window) - col("supply")
    descending_window = sibling_window.orderBy(
        try_divide("supply", "weight").desc(), desc("path")
    )
    with_rate = nodes.withColumn(
        "rate",
        try_divide(
            col("to_share") - preceding_supply, F.sum("weight").over(descending_window)
        ),
    )
    return with_rate.withColumn(
        "budget", least("supply", col("weight") * F.max("rate").over(sibling_window))
    )
