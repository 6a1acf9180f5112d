"""Exact search for the largest inner products, dimension block by dimension block.

Vectors are quantised to whole numbers and stored in chunks, dimension by
dimension. For a query, sums over the first dimensions bound what the rest can still
add (by the lengths of what remains); candidates that can't reach the best scores
any more are dropped and the survivors compacted before the next block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors of a chunk, queries of a block, dimensions summed at a time.
CHUNK_VECTORS, BLOCK_QUERIES, BLOCK_DIMENSIONS = 16_384, 8_192, 16


def best_matches(own: np.ndarray, vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query: its row, and the ids and scores of its ``k`` best vectors but itself, ties to smaller ids.

    ``vectors`` has a row per dimension and a column per vector; ``own`` are the queries' ids.
    """
    exact = float(np.abs(vectors).max(initial=0)) * float(np.abs(queries).max(initial=0)) * max(1, len(vectors)) < 2**52
    kind = np.float64 if exact else object
    held, asked = vectors.astype(kind), queries.astype(kind)
    cuts = range(0, len(vectors), BLOCK_DIMENSIONS)
    left, asked_left = ([np.sqrt((x[at + BLOCK_DIMENSIONS :].astype(np.float64) ** 2).sum(0)) for at in cuts] for x in (vectors, queries.T))
    for q in range(len(queries)):
        alive = np.flatnonzero(ids != own[q])
        sums = np.zeros(len(alive), kind)
        for at, more, asked_more in zip(cuts, left, asked_left):
            block = held[at : at + BLOCK_DIMENSIONS]
            sums = sums + asked[q, at : at + BLOCK_DIMENSIONS] @ (block if len(alive) == len(ids) else block[:, alive])
            if len(alive) > k:
                reach = more[alive] * asked_more[q] * (1 + 1e-9) + 1
                floor = np.partition((sums - reach).astype(np.float64), len(alive) - k)[len(alive) - k]
                stay = (sums + reach).astype(np.float64) >= floor
                alive, sums = alive[stay], sums[stay]
        order = np.lexsort((ids[alive], -sums))[:k]
        yield q, ids[alive][order], sums[order]


def quantised(embedding: Column | str, scale: int) -> Column:
    """Each component times ``scale``, rounded down; null if the vector or a component is null or not finite."""
    doubles = F.transform(embedding, lambda x: x.cast("double"))
    finite = F.forall(doubles, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite & (F.size(doubles) > 0), F.transform(doubles, lambda x: F.floor(x * scale)))


def search(vectors: DataFrame, queries: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """The ``k`` highest scores of each row of ``vectors`` (``vec_id``, ``embedding``) for which ``queries`` holds.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner product of
    the quantised vectors; ties go to the smaller id. A query is no match for
    itself. Vectors that are null, empty or hold a null or non-finite component take no
    part, and vectors of different lengths don't match. Rows without
    ``vec_id`` take no part either. Other columns are ignored.
    """
    held = vectors.select("vec_id", quantised("embedding", scale).alias("v"), queries.alias("asks")).where("v is not null and vec_id is not null").withColumn("size", F.size("v"))
    counts = held.agg(F.count("*").alias("n"), F.count_if("asks").alias("q")).first()
    chunks, blocks = max(1, -(-counts.n // CHUNK_VECTORS)), max(1, -(-counts.q // BLOCK_QUERIES))

    def group(parts: int, seed: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(parts)).cast("int")

    sides = held.select("size", group(chunks, 1).alias("chunk"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(False).alias("asks"), "vec_id", "v").union(
        held.where("asks").select("size", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))).alias("chunk"), group(blocks, 2).alias("block"), F.lit(True).alias("asks"), "vec_id", "v")
    )

    def match(table: pa.Table) -> pa.Table:
        ids = table.column("vec_id").to_numpy()
        rows = table.column("v").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        asks = table.column("asks").to_numpy()
        out = [(int(ids[asks][q]), int(i), int(s)) for q, best, score in best_matches(ids[asks], np.ascontiguousarray(rows[~asks].T), ids[~asks], rows[asks], k) for i, s in zip(best, score)] if asks.any() else []
        return pa.table([pa.array(c, pa.int64()) for c in (zip(*out) if out else ([], [], []))], ["query_id", "vec_id", "score"])

    found = sides.groupBy("size", "chunk", "block").applyInArrow(match, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
