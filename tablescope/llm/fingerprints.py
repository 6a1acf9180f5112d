"""Document fingerprints that add up: a sum of wide vectors hashed from paragraphs.

A paragraph is a line. A longer one is cut after words with certain endings, so that
a word put in changes only the piece around it. Each piece gives a vector of hashes, and a
document's fingerprint is their sum modulo powers of two.
It doesn't depend on the paragraphs' order, and a paragraph is put in or taken out
by adding or subtracting its vector, without the rest of the text. Two more 62-bit
parts of each hash also count its bits, from which the likeness of two documents follows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words of a piece, at most, and the characters that end one earlier when a word ends in them.
PIECE_WORDS, PIECE_ENDS = 12, "dgy.!?;:"
_PIECES = rf"(?:\S++(?<![{PIECE_ENDS}])[^\S\n]++){{0,{PIECE_WORDS - 1}}}\S++[^\S\n]*+\n*+|\s++"
#: Hashes of a piece; bits counted of each, two to a number: bit k in the low half, bit k + COUNTED in the high one.
HASHES, COUNTED = 2, 31
_MODULUS = 1 << 62


def fingerprints(docs: DataFrame, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``keys`` and ``fingerprint``, an array of numbers, for each row's ``text``.

    Null and empty texts have the fingerprint of nothing, all zeros. Every row gives
    one row: repeated ones stay, also where a key is null, and rows equal in ``keys`` don't
    mix their texts. Other columns are ignored.
    """
    texts = [F.xxhash64(F.lit(seed), "text").alias(f"_text{seed}") for seed in range(2)]
    pieces = docs.select(*keys, *texts, F.posexplode_outer(F.regexp_extract_all("text", F.lit(_PIECES), F.lit(0))).alias("_at", "_piece"))
    there = F.col("_piece").isNotNull()
    hashed = pieces.select(
        *keys, "_text0", "_text1", F.when(F.coalesce("_at", F.lit(0)) == 0, 1).otherwise(0).alias("_first"), F.when(there, 1).otherwise(0).alias("_one"),
        *(F.when(there, F.xxhash64(F.lit(seed), "_piece")).otherwise(0).alias(f"_h{seed}") for seed in range(HASHES)),
    )
    strong = [F.sum(F.shiftrightunsigned(f"_h{seed}", shift).bitwiseAND(0xFFFFFFFF)) for seed in range(HASHES) for shift in (0, 32)]
    counts = [F.sum(F.shiftrightunsigned(f"_h{seed}", k).bitwiseAND((1 << COUNTED) | 1)) for seed in range(HASHES) for k in range(COUNTED)]
    sums = [F.sum("_one"), *strong, *counts]
    summed = hashed.groupBy(*keys, "_text0", "_text1").agg(F.sum("_first").alias("_copies"), *(c.cast("long").alias(f"_s{k}") for k, c in enumerate(sums)))
    # Copies of a row were summed together; each gets its share back.
    each = F.array(*(F.expr(f"_s{k} div _copies") for k in range(len(sums))))
    return summed.select(*keys, each.alias("fingerprint"), F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy")).drop("_copy")


def with_paragraphs(fingerprint: Column | str, other: Column | str) -> Column:
    """The fingerprint after the other document's paragraphs are put in."""
    return F.zip_with(fingerprint, other, lambda a, b: F.pmod(a + b, F.lit(_MODULUS)))


def without_paragraphs(fingerprint: Column | str, other: Column | str) -> Column:
    """The fingerprint after the other document's paragraphs are taken out."""
    return F.zip_with(fingerprint, other, lambda a, b: F.pmod(a - b, F.lit(_MODULUS)))


def likeness(a: Column | str, b: Column | str) -> Column:
    """About the share of paragraphs that two fingerprints have in common: 1 for equal ones, near 0 for unrelated ones."""

    def signs(fingerprint: Column | str) -> Column:
        """For each counted bit, how many more paragraphs have it than lack it."""
        column = F.col(fingerprint) if isinstance(fingerprint, str) else fingerprint
        counts = F.slice(column, 2 + 2 * HASHES, HASHES * COUNTED)
        low, high = F.transform(counts, lambda c: c.bitwiseAND((1 << COUNTED) - 1)), F.transform(counts, lambda c: F.shiftright(c, COUNTED))
        return F.transform(F.concat(low, high), lambda c: (2 * c - column[0]).cast("double"))

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda x, y: x + y)

    own, other = signs(a), signs(b)
    size = total(F.zip_with(own, other, lambda x, y: x * x + y * y))
    common = total(F.zip_with(own, other, lambda x, y: 2 * x * y))
    same = (F.col(a) if isinstance(a, str) else a) == (F.col(b) if isinstance(b, str) else b)
    return F.when(same, 1.0).when(size == 0, 0.0).otherwise(F.greatest(F.lit(0.0), common / size))
