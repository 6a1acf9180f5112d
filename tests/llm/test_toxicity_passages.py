"""Toxicity on held-out texts whose marks are made-up words, and on odd rows."""

import random
from zlib import crc32

from tablescope.llm.toxicity import toxicity_scores

DOCS = "doc_id long, text string, score double, label int"
LABELS = "doc_id long, toxic int"


def test_held_out_texts_are_told_apart(spark):
    pick = random.Random(8)
    syllables = ["ba", "ke", "lo", "mi", "nu", "pra", "sto", "ti", "ver", "zen"]
    rude = ["grobfink", "schnorrax", "plimpzot"]  # made up for the test

    def text(toxic):
        words = ["".join(pick.choices(syllables, k=pick.randint(1, 4))) for _ in range(pick.randint(40, 200))]
        for _ in range(len(words) // 15 if toxic else 0):
            words[pick.randrange(len(words))] = pick.choice(rude)
        return " ".join(words)

    rows = [(k, text(k % 3 == 0), None, 1) for k in range(900)]
    odd = [(1000, None, 0.0, 1), (1001, "", 0.0, 1), (1002, "ba", 0.0, 1), (1002, "ba", 0.0, 1), (1003, text(False) * 300, 0.0, 1)]
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(900)] + [(1000, None)], LABELS)
    found = toxicity_scores(spark.createDataFrame(rows + odd, DOCS), labels).collect()
    assert len(found) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in found)
    held = [(r.doc_id % 3 == 0, r.predicted) for r in found if r.doc_id < 900 and crc32(str(r.doc_id).encode()) % 3 == 1]
    assert sum(p for toxic, p in held if toxic) >= 0.9 * sum(toxic for toxic, _ in held)
    assert sum(p for toxic, p in held if not toxic) <= 0.02 * len(held)
    assert not any(r.predicted for r in found if r.doc_id >= 1000)


def test_no_documents_and_no_labels(spark):
    docs, labels = spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)
    assert toxicity_scores(docs, labels).collect() == []
    assert [r.score for r in toxicity_scores(spark.createDataFrame([(1, "x", 0.0, 0)], DOCS), labels).collect()] == [0.5]
