"""What each filter of a cleaning chain removes, for every order that the chain could have.

A document is reduced to a mask of the filters that it fails, and documents are counted
by mask. In which orders a mask is removed at which step follows from the orders'
beginnings: all orders that begin alike are neighbours in dictionary order, so each
beginning covers an interval of their ranks (Lehmer codes). Counts are added where an
interval begins and taken off where it ends; running sums over the ranks then
give every order's totals, without going through the orders one by one.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import reduce
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Conditions that a document fails on, over the measures of ``text_measures``.
TEXT_FILTERS = {
    "A": "n_words < 50",
    "B": "100 * n_distinct < 65 * n_words",
    "C": "100 * n_capitals > 5 * n_chars",
    "D": "has_symbol",
}
#: The filter that a text fails on if an earlier document has the same.
COPY_FILTER = "E"
#: Documents counted per mask: all, good ones, toxic ones.
_COUNTS = ("n", "good", "toxic")


def text_measures(text: Column | str) -> dict[str, Column]:
    """Words, distinct words, capitals A-Z, characters, and whether one of ``#$%&*|`` occurs; null counts as empty."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    return {
        "words": words,
        "n_capitals": F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "")),
        "n_chars": F.length(text),
        "has_symbol": text.rlike(r"[#$%&*|]"),
        "same_text": F.sha2(text, 256),
    }


def _mask(conditions: Mapping[str, str]) -> Column:
    """One bit for each condition that holds, in their order."""
    return reduce(lambda a, b: a + b, (F.when(F.expr(c), 1 << k).otherwise(0) for k, c in enumerate(conditions.values())))


def failure_counts(docs: DataFrame, labels: DataFrame, part: str = "source", filters: Mapping[str, str] = TEXT_FILTERS) -> DataFrame:
    """``part``, ``mask``, ``n``, ``good`` and ``toxic``: documents of each part by the filters that they fail.

    Bit ``k`` of the mask is the ``k``-th filter, the last one ``COPY_FILTER``. Equal
    texts are met as counts by part and label, never as single rows, so a text that
    stands very often takes no more room than others.
    """
    measured = docs.select("doc_id", F.coalesce(F.col(part), F.lit("")).alias("part"), *(c.alias(name) for name, c in text_measures("text").items()))
    sized = measured.select("doc_id", "part", "same_text", "n_capitals", "n_chars", "has_symbol", F.size("words").alias("n_words"), F.size(F.array_distinct("words")).alias("n_distinct"))
    marks = labels.groupBy("doc_id").agg(F.max(F.when(F.col("quality") == 1, 1)).alias("good"), F.max(F.when(F.col("toxic") == 1, 1)).alias("toxic"))
    rows = sized.select("doc_id", "part", "same_text", _mask(filters).alias("mask")).join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    alike = rows.groupBy("same_text", "part", "mask", "good", "toxic").agg(F.count("*").alias("n"), F.min("doc_id").alias("first"))
    place = F.row_number().over(Window.partitionBy("same_text").orderBy(F.asc_nulls_last("first"), "part", "good", "toxic"))
    original = F.when(place == 1, 1).otherwise(0)
    split = alike.withColumn("original", original).select(
        "part", "good", "toxic",
        F.inline(F.array(
            F.struct(F.col("mask").alias("mask"), F.col("original").cast("long").alias("n")),
            F.struct((F.col("mask") + (1 << len(filters))).alias("mask"), (F.col("n") - F.col("original")).alias("n")),
        )),
    )
    return split.where("n > 0").groupBy("part", "mask").agg(F.sum("n").alias("n"), *(F.sum(F.col(c) * F.col("n")).alias(c) for c in _COUNTS[1:]))


def removal_intervals(filters: int) -> Iterator[tuple[int, int, int, int]]:
    """``mask, step, low, high``: orders of rank ``low`` to ``high - 1`` remove what fails ``mask`` at ``step`` (from 1)."""
    for step in range(1, filters + 1):
        for begin in permutations(range(filters), step):
            smaller = [sum(b < a for b in begin[k + 1 :]) + sum(b < a for b in range(filters) if b not in begin) for k, a in enumerate(begin)]
            low = sum(digit * factorial(filters - 1 - k) for k, digit in enumerate(smaller))
            passed = sum(1 << k for k in begin[:-1])
            for mask in range(1, 1 << filters):
                if mask >> begin[-1] & 1 and not mask & passed:
                    yield mask, step, low, low + factorial(filters - step)


def audit_orders(counts: DataFrame, letters: str) -> DataFrame:
    """One row per part, order of the filters and step, zeros included, from ``failure_counts``.

    ``kept`` and ``removed`` count documents after and at this step; ``redundant`` those that
    fail its filter but went earlier; ``unique_fails`` those that fail no other. ``good_lost``
    and ``toxic_lost`` are the good and toxic ones removed here, and ``shapley`` what the
    step's filter removes in all orders together.
    """
    orders = ["".join(p) for p in permutations(letters)]
    spark = counts.sparkSession
    # As many rows as masks, steps and beginnings of orders: some hundreds for five filters.
    intervals = F.broadcast(spark.createDataFrame(list(removal_intervals(len(letters))), "mask int, step int, low int, high int"))
    ends = counts.join(intervals, "mask").select(
        "part", "step", F.inline(F.array(*(F.struct(F.col(at).alias("rank"), *((F.col(c) * sign).alias(c) for c in _COUNTS)) for at, sign in (("low", 1), ("high", -1)))))
    )
    facts = counts.groupBy("part").agg(
        F.sum("n").alias("total"),
        F.array(*(F.sum(F.when(F.col("mask").bitwiseAND(1 << k) != 0, F.col("n")).otherwise(0)) for k in range(len(letters)))).alias("fails"),
        F.array(*(F.sum(F.when(F.col("mask") == 1 << k, F.col("n")).otherwise(0)) for k in range(len(letters)))).alias("alone"),
    )
    steps, ranks = F.sequence(F.lit(1), F.lit(len(letters))), F.sequence(F.lit(0), F.lit(len(orders) - 1))
    grid = facts.select("part", F.explode(steps).alias("step")).select("part", "step", F.explode(ranks).alias("rank"), *(F.lit(0).cast("long").alias(c) for c in _COUNTS))
    changes = grid.unionByName(ends.where(F.col("rank") < len(orders))).groupBy("part", "step", "rank").agg(*(F.sum(c).alias(c) for c in _COUNTS))
    along = Window.partitionBy("part", "step").orderBy("rank")
    removed = changes.select("part", "step", "rank", *(F.sum(c).over(along).alias(c) for c in _COUNTS))
    order = F.element_at(F.array(*map(F.lit, orders)), F.col("rank") + 1)
    named = removed.withColumn("filter_order", order).withColumn("filter", F.instr(F.lit(letters), F.col("filter_order").substr(F.col("step"), F.lit(1))))
    return named.join(facts, "part").select(
        "part", "filter_order", "step",
        (F.col("total") - F.sum("n").over(Window.partitionBy("part", "rank").orderBy("step"))).alias("kept"),
        F.col("n").alias("removed"),
        (F.element_at("fails", F.col("filter")) - F.col("n")).alias("redundant"),
        F.element_at("alone", F.col("filter")).alias("unique_fails"),
        F.col("good").alias("good_lost"),
        F.col("toxic").alias("toxic_lost"),
        F.sum("n").over(Window.partitionBy("part", "filter")).alias("shapley"),
    )


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "source", filters: Mapping[str, str] = TEXT_FILTERS) -> DataFrame:
    """The audit of ``filters`` and ``COPY_FILTER`` over whole texts; columns as in ``audit_orders``.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic``; documents without a label count as
    neither good nor toxic. A null part is the empty one, a null text empty. Of equal
    texts the smallest ``doc_id`` is the original, in whatever part; rows without an id come
    last, and of a row that stands twice one is a copy. No documents give no
    rows. Other columns are ignored.
    """
    return audit_orders(failure_counts(docs, labels, part, filters), "".join(filters) + COPY_FILTER)
