"""Mixing sources to target weights along a tree of domains, languages and sources.

The token budget is dealt down the tree. At each node the children get shares by
weight, up to what their documents can give over the allowed epochs; what one
can't fill goes to its siblings, and only what all of them together can't fill
counts as the parent's shortage. Each leaf then takes documents in a seeded order,
epoch after epoch, until its tokens are used up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts that each leaf's documents are dealt to by their seeded order, so that no task sorts a whole leaf.
PARTS = 256


def _dealt(nodes: DataFrame, parent: Sequence[str]) -> DataFrame:
    """``given`` for siblings with ``capacity`` and ``weight``, out of the parent's ``budget``.

    With siblings ordered by capacity per weight, the level up to which all are
    filled is the largest of (budget - capacity before) / (weight from here on).
    """
    siblings = Window.partitionBy(*parent)
    order = siblings.orderBy(F.col("capacity") / F.col("weight"), *(c for c in nodes.columns if c not in ("capacity", "weight", "budget")))
    before = F.coalesce(F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    after = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = nodes.withColumn("level", (F.col("budget") - before) / after)
    return level.withColumn("given", F.least("capacity", F.col("weight") * F.max("level").over(siblings))).drop("level", "budget")


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], budget: float, epochs: int, weights: dict[str, dict[str, float]]) -> DataFrame:
    """``levels`` and ``given`` tokens for ``leaves`` with their ``tokens``; weights default to 1."""
    known = {level: F.create_map(*(F.lit(x) for pair in weights[level].items() for x in pair)) for level in levels if weights.get(level)}

    def weight(level: str) -> Column:
        return F.coalesce(known[level][F.coalesce(level, F.lit(""))], F.lit(1.0)).cast("double") if level in known else F.lit(1.0)

    # What a left-out leaf holds must not count for the branches above it.
    for level in levels:
        leaves = leaves.where(weight(level) > 0)
    above = None
    for depth in range(1, len(levels) + 1):
        own, parent = list(levels[:depth]), list(levels[: depth - 1])
        nodes = leaves.groupBy(*own).agg((F.sum("tokens") * epochs).cast("double").alias("capacity")).withColumn("weight", weight(own[-1]))
        if above is None:
            nodes = nodes.withColumn("budget", F.lit(float(budget)))
        else:
            up = above.select(*(F.col(c).alias(f"up_{c}") for c in parent), F.col("given").alias("budget"))
            match = F.lit(True)
            for c in parent:
                match &= F.col(c).eqNullSafe(F.col(f"up_{c}"))
            nodes = nodes.join(up, match).select(*nodes.columns, "budget")
        above = _dealt(nodes, parent)
    return above.select(*levels, "given")


def mix_sources(docs: DataFrame, levels: Sequence[str], budget_share: float, epochs: int = 1, weights: dict[str, dict[str, float]] | None = None, seed: int = 0) -> DataFrame:
    """Rows of ``docs`` chosen so that their tokens follow the weights, with ``epoch`` (from 1).

    ``docs`` has the columns ``levels``, outermost first, ``doc_id`` and ``n_tokens``;
    null levels are a group of their own and null counts are 0. Rows without ``doc_id``
    are documents like others, told apart by all their columns. The budget is
    ``budget_share`` of all tokens. ``weights`` gives each level's values a weight, by
    default 1; weight 0 leaves a branch out. A document is taken if the tokens
    before it, in its leaf's seeded order, are less than the leaf's budget, so a leaf
    exceeds it by less than one document. The choice depends on the seed and ids alone, or
    on the whole row where the id is null.
    All columns are returned; an ``epoch`` that ``docs`` already has gives way to the new one.
    """
    levels = list(levels)
    columns = docs.columns
    whole = F.xxhash64(F.lit(seed), F.to_json(F.struct(*columns)))
    docs = docs.withColumn("_order", F.when(F.col("doc_id").isNull(), whole).otherwise(F.xxhash64(F.lit(seed), "doc_id")))
    placed = docs.withColumn("_tokens", F.coalesce("n_tokens", F.lit(0)).cast("long"))
    placed = placed.withColumn("_part", F.pmod(F.shiftright("_order", 48), F.lit(PARTS)).cast("int"))
    light = placed.select(*levels, "doc_id", "_tokens", "_order", "_part")
    parts = light.groupBy(*levels, "_part").agg(F.sum("_tokens").alias("tokens"))
    leaf = Window.partitionBy(*levels)
    starts = parts.withColumn("_start", F.sum("tokens").over(leaf.orderBy("_part")) - F.col("tokens")).withColumn("_total", F.sum("tokens").over(leaf))
    total = light.agg(F.sum("_tokens")).first()[0] or 0
    given = leaf_budgets(parts, levels, budget_share * total, epochs, weights or {})

    def same(left: DataFrame, right: DataFrame, names: Sequence[str], keep: Sequence[str]) -> DataFrame:
        other = right.select(*(F.col(c).alias(f"_r_{c}") for c in names), *keep)
        match = F.lit(True)
        for c in names:
            match &= F.col(c).eqNullSafe(F.col(f"_r_{c}"))
        return left.join(other, match).drop(*(f"_r_{c}" for c in names))

    plan = same(starts, given, levels, ["given"])
    inside = Window.partitionBy(*levels, "_part").orderBy("_order", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    begun = same(light.withColumn("_before", F.coalesce(F.sum("_tokens").over(inside), F.lit(0))), plan, [*levels, "_part"], ["_start", "_total", "given"])
    # In epoch e, the leaf has given e - 1 times its total before it starts anew.
    times = F.greatest(F.lit(0), F.least(F.lit(epochs), F.ceil((F.col("given") - F.col("_start") - F.col("_before")) / F.greatest("_total", F.lit(1))))).cast("int")
    chosen = begun.select("doc_id", "_order", times.alias("_times")).where("_times > 0").dropDuplicates(["doc_id", "_order"])
    return same(docs, chosen, ["doc_id", "_order"], ["_times"]).select(*(c for c in columns if c.lower() != "epoch"), F.explode(F.sequence(F.lit(1), "_times")).alias("epoch"))
