"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.session import checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it is linked with.

    ``links`` has two long columns, ``a`` and ``b``. Each round gives every node
    the best-ranked of itself and its neighbours and joins the links of nodes
    that got the same one, so the graph shrinks by a constant factor a round,
    chains included. The first round ranks by id, which settles stars at once.
    Nulls and links of a node to itself are ignored; nodes without another
    link don't appear.
    """
    checkpoint_dir(links.sparkSession)
    rest = links.select("a", "b").where("a <> b").checkpoint()
    steps: list[DataFrame] = []
    while not rest.isEmpty():
        rank = (lambda c: F.col(c)) if not steps else (lambda c, seed=len(steps): F.xxhash64(F.lit(seed), F.col(c)))
        both = rest.union(rest.select("b", "a"))
        best = both.groupBy("a").agg(F.min_by("b", rank("b")).alias("b"))
        step = best.select(F.col("a").alias("node"), F.when(rank("b") < rank("a"), F.col("b")).otherwise(F.col("a")).alias("to")).checkpoint()
        steps.append(step)
        to_a, to_b = (step.select(F.col("node").alias(c), F.col("to").alias(f"{c}_to")) for c in "ab")
        rest = (
            rest.join(to_a, "a").join(to_b, "b").where("a_to <> b_to")
            .select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b")).distinct().checkpoint()
        )
    if not steps:
        return links.sparkSession.createDataFrame([], "node long, component long")
    root = steps[-1].withColumnRenamed("to", "root")
    for step in reversed(steps[:-1]):
        later = root.withColumnRenamed("node", "to")
        root = step.join(later, "to", "left").select("node", F.coalesce("root", "to").alias("root"))
    smallest = root.groupBy("root").agg(F.min("node").alias("component"))
    return root.join(smallest, "root").select("node", F.least("component", "root").alias("component"))
