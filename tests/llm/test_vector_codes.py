"""Codes and codebooks against plain repeated averaging over all vectors."""

import math

import numpy as np
import pytest

from tablescope.llm.vector_codes import LEAF_POINTS, compress_vectors, metric_tree, owned, with_group_total

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def _plain(rows, parts, entries, rounds, scale):
    """Codebooks, codes and errors in whole numbers, one distance at a time."""
    held = sorted((r[0], [math.floor(float(np.float32(x)) * scale) for x in r[1]]) for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1]))
    size = len(held[0][1]) // parts
    cut = {k: [v[p * size : (p + 1) * size] for p in range(parts)] for k, v in held}
    books = [[cut[k][p] for k, _ in held[:entries]] for p in range(parts)]

    def nearest(point, book):
        return min((sum((a - b) ** 2 for a, b in zip(point, entry)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            own = [[] for _ in book]
            for k, _ in held:
                own[nearest(cut[k][p], book)[1]].append(cut[k][p])
            books[p] = [[sum(x) // len(points) for x in zip(*points)] if points else entry for points, entry in zip(own, book)]
    found = {k: [nearest(cut[k][p], books[p]) for p in range(parts)] for k, _ in held}
    return books, {k: (bytes(e for _, e in f), sum(d for d, _ in f)) for k, f in found.items()}


@pytest.mark.parametrize("spread", [1.0, 0.001])
def test_equal_to_plain_averaging(spark, spread):
    make = np.random.default_rng(4)
    rows = [(k, [float(x) for x in make.normal(0, spread, 16) + k % 5], k % 3, None) for k in range(600)]
    rows += [(k, rows[7][1], None, None) for k in range(600, 900)]  # one vector three hundred times
    rows += [(900, None, 1, None), (901, [], 1, None), (902, [None] * 16, 1, None), (903, [float("nan")] * 16, 1, None), (904, [float("inf")] * 16, 1, None)]
    codes, books = compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), keep=["label"])
    want_books, want = _plain(rows, 8, 16, 6, 4096)
    assert books.tolist() == want_books
    found = codes.collect()
    assert {r.vec_id: (bytes(r.code), r.error) for r in found} == want
    assert {r.vec_id: r.label for r in found} == {r[0]: r[2] for r in rows if r[0] < 900}


def test_few_equal_and_no_vectors(spark):
    few = spark.createDataFrame([(k, [1.0] * 8, 0, None) for k in (3, 5, 5)], SCHEMA)
    codes, books = compress_vectors(few)
    assert books.shape == (8, 3, 1) and sorted((r.vec_id, bytes(r.code), r.error) for r in codes.collect()) == [(3, bytes(8), 0), (5, bytes(8), 0), (5, bytes(8), 0)]
    codes, books = compress_vectors(spark.createDataFrame([(1, None, 0, None)], SCHEMA))
    assert codes.collect() == [] and books.size == 0


def test_balls_hold_their_points_and_spare_distances():
    make = np.random.default_rng(1)
    points = np.round(make.normal(0, 3, (2_000, 4)) + 1_000 * make.integers(0, 5, (2_000, 1)))
    balls = metric_tree(points)
    assert sorted(balls.order) == list(range(2_000))
    for ball in range(len(balls.first)):
        own = points[balls.order[balls.first[ball] : balls.last[ball]]]
        assert (balls.total[ball] == own.sum(0)).all() and balls.left[ball] >= 0 or len(own) <= LEAF_POINTS or (own == own[0]).all()
    entries = np.array([[1_000.0 * k] * 4 for k in range(5)])
    assert sum(len(rows) for _, rows, _ in owned(balls, points, entries)) == 0  # whole balls only


def test_group_totals(spark):
    rows = [(k, None if k % 2 else k % 7 if k < 1_000 else k, k) for k in range(5_000)]
    total = {}
    for _, key, value in rows:
        total[key] = total.get(key, 0) + value
    out = with_group_total(spark.createDataFrame(rows, "id long, key int, value long"), "key", "value", "all")
    assert sorted((r.id, r["all"]) for r in out.collect()) == [(k, total[key]) for k, key, _ in rows]
