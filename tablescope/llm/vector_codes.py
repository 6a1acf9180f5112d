"""Compressing vectors to short codes, one codebook entry for each of their parts.

Codebooks are found by repeated averaging (k-means) over whole numbers. To spare
distances, the parts of every chunk of vectors are put into a metric tree once: the anchors
hierarchy. Anchors take the points nearest to them, neighbouring anchors are joined
to larger balls up to the root, and each anchor's points are divided in the same way. A ball
holds the sum and the number of its points. In every round a ball inherits the list of
entries that can still own a point of it; once a single one is left, the ball is
added to that entry as a whole.
"""

from __future__ import annotations

import io
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.llm.vector_search import quantised
from tablescope.session import checkpoint_dir

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
#: Vectors that share trees, and points of a ball that is not divided further.
CHUNK_VECTORS, LEAF_POINTS = 16_384, 24
#: Components up to this size keep all sums of squares exact in floating point.
LARGEST = 1 << 22


class Balls(NamedTuple):
    """A metric tree: ball ``b`` has the points ``order[first[b]:last[b]]`` and the balls ``left[b]`` and ``right[b]``, or -1."""

    order: np.ndarray
    first: np.ndarray
    last: np.ndarray
    left: np.ndarray
    right: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    total: np.ndarray


def _distances(points: np.ndarray, to: np.ndarray) -> np.ndarray:
    return np.sqrt(((points - to) ** 2).sum(-1))


def anchors(points: np.ndarray, wanted: int) -> np.ndarray:
    """Each point's anchor, by number. Every new anchor is the point farthest from its own and takes those nearer to it."""
    places, owner = [0], np.zeros(len(points), np.int64)
    away = _distances(points, points[0])
    while len(places) < wanted and away.max() > 0:
        new = int(away.argmax())
        between = _distances(points[places], points[new])
        asked = np.flatnonzero(away > between[owner] / 2)  # nearer points can't be nearer to the new anchor
        found = _distances(points[asked], points[new])
        taken = found < away[asked]
        away[asked[taken]], owner[asked[taken]] = found[taken], len(places)
        places.append(new)
    return owner


def _join(groups: list, points: np.ndarray):
    """Nested pairs of groups of points: always the two whose common ball is smallest."""
    size = np.array([len(g) for g in groups], np.float64)
    centre = np.array([points[g].mean(0) for g in groups])
    radius = np.array([_distances(points[g], c).max() for g, c in zip(groups, centre)])
    tree: list = [divide(g, points) for g in groups]
    cost = _distances(centre[:, None], centre[None]) + radius[:, None] + radius[None]
    np.fill_diagonal(cost, np.inf)
    for _ in range(len(groups) - 1):
        a, b = divmod(int(cost.argmin()), len(groups))
        middle = (size[a] * centre[a] + size[b] * centre[b]) / (size[a] + size[b])
        radius[a] = max(_distances(centre[a], middle) + radius[a], _distances(centre[b], middle) + radius[b])
        size[a], centre[a], tree[a] = size[a] + size[b], middle, (tree[a], tree[b])
        cost[b], cost[:, b] = np.inf, np.inf
        gone = np.isinf(cost[a])
        cost[a] = np.where(gone, np.inf, _distances(centre, middle) + radius + radius[a])
        cost[:, a] = cost[a]
    return tree[a] if len(groups) > 1 else tree[0]


def divide(members: np.ndarray, points: np.ndarray):
    """A tree of nested pairs over ``members``; its leaves are arrays of points."""
    if len(members) <= LEAF_POINTS:
        return members
    owner = anchors(points[members], int(len(members) ** 0.5) + 1)
    if not owner.any():  # all alike
        return members
    by_owner = np.argsort(owner, kind="stable")
    return _join(np.split(members[by_owner], np.flatnonzero(np.diff(owner[by_owner])) + 1), points)


def metric_tree(points: np.ndarray) -> Balls:
    """The balls over the rows of ``points``; the root comes last."""
    order, balls, held = [], [], 0
    waiting: list = [(divide(np.arange(len(points)), points), False)]
    done: list[int] = []
    while waiting:
        node, joined = waiting.pop()
        if joined:
            right, left = done.pop(), done.pop()
            balls.append((balls[left][0], balls[right][1], left, right))
        elif isinstance(node, tuple):
            waiting += [(node, True), (node[1], False), (node[0], False)]
            continue
        else:
            order.append(node)
            balls.append((held, held + len(node), -1, -1))
            held += len(node)
        done.append(len(balls) - 1)
    order = np.concatenate(order)
    first, last, left, right = np.array(balls, np.int64).T
    sums = np.concatenate([np.zeros((1, points.shape[1])), np.cumsum(points[order], axis=0)])
    total = sums[last] - sums[first]
    centre = total / (last - first)[:, None]
    radius = np.array([_distances(points[order[a:b]], c).max() for a, b, c in zip(first, last, centre)])
    return Balls(order, first, last, left, right, centre, radius, total)


def owned(balls: Balls, points: np.ndarray, entries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Which entry is nearest to which points, ties to the lower one: level by level, whole balls first.

    Yields balls with the entries that own them, or (balls being None) points with theirs.
    """
    copies = [bool((entries[:k] == e).all(1).any()) for k, e in enumerate(entries)]
    level = np.array([len(balls.first) - 1])
    can = np.broadcast_to(~np.array(copies), (1, len(entries)))
    while len(level):
        away = np.where(can, _distances(balls.centre[level][:, None], entries[None]), np.inf)
        # The farthest point of the ball is this near to the best entry; others must reach it. The margin covers rounding.
        can = away <= (away.min(1) + 2 * balls.radius[level])[:, None] * (1 + 1e-9) + 1e-6
        single = can.sum(1) == 1
        if single.any():
            yield level[single], np.empty(0, np.int64), can[single].argmax(1)
        leaf = ~single & (balls.left[level] < 0)
        if leaf.any():
            sizes = (balls.last - balls.first)[level[leaf]]
            ball = np.repeat(np.arange(len(sizes)), sizes)
            rows = balls.order[np.arange(len(ball)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + balls.first[level[leaf]][ball]]
            best, entry = np.full(len(rows), np.inf), np.zeros(len(rows), np.int64)
            for k in range(len(entries)):
                asked = np.flatnonzero(can[leaf][ball, k])
                found = ((points[rows[asked]] - entries[k]) ** 2).sum(1)
                nearer = found < best[asked]
                best[asked[nearer]], entry[asked[nearer]] = found[nearer], k
            yield np.empty(0, np.int64), rows, entry
        more = ~single & ~leaf
        level, can = np.concatenate([balls.left[level[more]], balls.right[level[more]]]), np.concatenate([can[more], can[more]])


def part_sums(balls: Balls, points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """For each entry the sum of the points that it owns, and last their number."""
    out = np.zeros((len(entries), points.shape[1] + 1), np.int64)
    for whole, rows, entry in owned(balls, points, entries):
        np.add.at(out, entry, np.concatenate([np.column_stack([balls.total[whole], (balls.last - balls.first)[whole]]), np.column_stack([points[rows], np.ones(len(rows))])]).astype(np.int64))
    return out


def part_codes(balls: Balls, points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """The entry of each point."""
    out = np.zeros(len(points), np.uint8)
    for whole, rows, entry in owned(balls, points, entries):
        out[rows] = entry[len(whole) :]
        for ball, k in zip(whole, entry):
            out[balls.order[balls.first[ball] : balls.last[ball]]] = k
    return out


def _packed(arrays: Sequence[np.ndarray]) -> bytes:
    held = io.BytesIO()
    np.savez(held, *arrays)
    return held.getvalue()


def _unpacked(held: bytes, parts: int) -> Iterator[tuple[np.ndarray, Balls]]:
    """Each part's points and its tree."""
    with np.load(io.BytesIO(held)) as arrays:
        vectors = arrays["arr_0"].astype(np.float64)
        for k, points in enumerate(np.split(vectors, parts, axis=1)):
            yield points, Balls(*(arrays[f"arr_{1 + k * len(Balls._fields) + i}"] for i in range(len(Balls._fields))))


def compress_vectors(vectors: DataFrame, keep: Sequence[str] = (), parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``keep``, ``code`` and ``error`` of each row of ``vectors`` (``vec_id``, ``embedding``), and the codebooks.

    Components count as whole numbers, ``scale`` times their value, rounded down. Vectors are cut
    into ``parts`` equal parts. A part's codebook starts as that part of the vectors with the
    smallest ids; in each round every part goes to its nearest entry, ties to the lower
    one, and entries become the average of theirs, rounded down. ``code`` has one byte per part,
    ``error`` is the squared distance to the coded vector. The codebooks are an array by part,
    entry and position.

    Null and empty vectors and those with null or non-finite components are left out. All
    others need one length, a multiple of ``parts``, and components that aren't huge, or
    the job fails. Repeated rows stay and count as often as they stand. With fewer vectors
    than ``entries`` the codebooks are smaller; without any the result is empty.
    Other columns are ignored.
    """
    checkpoint_dir(vectors.sparkSession)
    held = vectors.select("vec_id", *keep, quantised("embedding", scale).alias("v")).where("v is not null")
    first = [row.v for row in held.select("vec_id", "v").orderBy("vec_id", "v").limit(entries).collect()]
    kept = "".join(f", `{name}` array<{vectors.schema[name].dataType.simpleString()}>" for name in keep)
    width = len(first[0]) if first else parts
    if width % parts:
        raise ValueError(f"vectors of {width} components can't be cut into {parts} equal parts")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def chunk() -> pa.RecordBatch:
            table = pa.Table.from_batches(waiting).combine_chunks()
            waiting.clear()
            rows = table.column("v").combine_chunks()
            flat = rows.flatten().to_numpy()
            if len(flat) != width * len(rows) or (np.diff(rows.offsets.to_numpy()) != width).any() or np.abs(flat).max() > LARGEST:
                raise ValueError(f"vectors must have {width} components of at most {LARGEST // scale} in size")
            points = flat.reshape(-1, width).astype(np.float64)
            trees = [array for part in np.split(points, parts, axis=1) for array in metric_tree(part)]
            lists = [pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), table.column(name).combine_chunks()) for name in ("vec_id", *keep)]
            return pa.RecordBatch.from_arrays([*lists, pa.array([_packed([flat.reshape(-1, width).astype(np.int32), *trees])], pa.binary())], ["vec_id", *keep, "trees"])

        for batch in batches:
            for at in range(0, len(batch), CHUNK_VECTORS):
                waiting.append(batch.slice(at, CHUNK_VECTORS))
                if sum(map(len, waiting)) >= CHUNK_VECTORS:
                    yield chunk()
        if waiting:
            yield chunk()

    chunks = held.mapInArrow(build, f"vec_id array<bigint>{kept}, trees binary").checkpoint()
    books = np.array(first, np.int64).reshape(len(first), parts, width // parts).transpose(1, 0, 2)
    for _ in range(rounds if first else 0):
        books = _improved(chunks, books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                codes, error = [], 0
                for book, (points, balls) in zip(books, _unpacked(batch.column("trees")[k].as_py(), parts)):
                    codes.append(part_codes(balls, points, book))
                    error = error + ((points - book[codes[-1]]) ** 2).sum(1)
                packed = pa.array([row.tobytes() for row in np.column_stack(codes)], pa.binary())
                yield pa.RecordBatch.from_arrays([*(batch.column(c)[k].values for c in ("vec_id", *keep)), packed, pa.array(error.astype(np.int64))], ["vec_id", *keep, "code", "error"])

    schema = "".join(f", `{name}` {vectors.schema[name].dataType.simpleString()}" for name in keep)
    return chunks.mapInArrow(encode, f"vec_id bigint{schema}, code binary, error bigint"), books


def _improved(chunks: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round; an entry that owns nothing stays."""
    parts, entries, size = books.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = np.zeros((parts, entries, size + 1), np.int64)
        for batch in batches:
            for held in batch.column("trees"):
                for total, book, (points, balls) in zip(out, books, _unpacked(held.as_py(), parts)):
                    total += part_sums(balls, points, book)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(out.size)), pa.array(out.ravel())], ["place", "total"])

    # One row for each number of the codebooks, however many vectors there are.
    found = chunks.select("trees").mapInArrow(add, "place bigint, total bigint").groupBy("place").agg(F.sum("total").alias("total")).collect()
    sums = np.zeros(parts * entries * (size + 1), np.int64)
    for row in found:
        sums[row.place] = row.total
    sums = sums.reshape(parts, entries, size + 1)
    count = sums[:, :, -1:]
    return np.where(count > 0, sums[:, :, :-1] // np.maximum(count, 1), books)


def with_group_total(rows: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """``rows`` with the sum of ``value`` over all rows of the same ``key``, nulls together.

    Keys that hold a thousandth of the rows or more are a thousand at most, so their sums go to
    every task and their rows stay where they are; the other rows meet their sums by key.
    """
    sums = rows.groupBy(key).agg(F.sum(value).alias(name), F.count("*").alias("_n")).withColumnRenamed(key, "_key")
    least = max(1, rows.count() // 1000)
    often = F.broadcast(sums.where(F.col("_n") >= least).drop("_n"))
    seldom = sums.where(F.col("_n") < least).drop("_n")
    same = F.col(key).eqNullSafe(F.col("_key"))
    marked = rows.join(often.withColumn("_often", F.lit(True)), same, "left")
    rest = marked.where("_often is null").drop("_key", "_often", name)
    return marked.where("_often").drop("_key", "_often").unionByName(rest.join(seldom, same).drop("_key"))
