"""Quality is judged alike at every length. All texts are made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablescope.llm import labels
from tablescope.llm.labels import labelled_sample
from tablescope.llm.quality import quality_scores, repetition


def _bytes(text):
    return np.frombuffer(text.encode(), np.uint8)


def _prose(rng, n):
    return " ".join("".join(rng.choices("abcdefghijklmnoprstuvw", k=rng.randint(2, 9))) for _ in range(n))


def test_repetition_shows_at_every_length_and_up_to_the_end():
    rng = random.Random(2)
    prose = _prose(rng, 200)
    assert min(repetition(_bytes("buy now " * k)) for k in (8, 10, 12, 13, 40)) == 1
    assert max(repetition(_bytes(prose[:k])) for k in (0, 1, 5, 20, 60, 90, 97, 98, 500)) < 0.5
    for extra in range(0, 96, 19):
        assert repetition(_bytes(prose[: 400 + extra] + "buy now " * 14)) == 1


@pytest.fixture(scope="module")
def judged(spark):
    rng = random.Random(4)
    rows = []
    for k in range(400):
        good = k % 2
        rows.append((k, _prose(rng, 40) if good else _prose(rng, 20) + " " + (_prose(rng, 2) + " ") * 12, good))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int")


def test_short_junk_goes_and_short_sentences_stay(spark, judged):
    asked = ["buy now " * 10, "buy now " * 40, _prose(random.Random(9), 8), "", None, _prose(random.Random(8), 60_000)]
    docs = judged.select("doc_id", "text").union(spark.createDataFrame([(10_000 + k, t) for k, t in enumerate(asked)], "doc_id long, text string"))
    got = {r.doc_id: r.predicted for r in quality_scores(docs, judged).where("doc_id >= 10000").collect()}
    assert [got[10_000 + k] for k in range(len(asked))] == [0, 0, 1, 1, 1, 1]


def test_no_documents_or_labels(spark, judged):
    assert quality_scores(judged.limit(0), judged).count() == 0
    assert {r.score for r in quality_scores(judged, judged.limit(0)).collect()} == {0.5}


def test_long_labelled_texts_give_a_piece(spark, monkeypatch):
    monkeypatch.setattr(labels, "LONGEST_TEXT", 50)
    texts = {0: "a" * 30, 3: _prose(random.Random(1), 100), 5: ""}
    marks = spark.createDataFrame([(k, k % 2) for k in texts], "doc_id long, quality int").where(~labels.held_out())
    docs = spark.createDataFrame([*texts.items(), (0, texts[0])], "doc_id long, text string")
    kept = [r.doc_id for r in marks.where(F.col("doc_id") != 5).orderBy("doc_id").collect()]
    pieces = labelled_sample(docs, marks, "quality", pieces=True).texts
    assert len(pieces) == len(kept) and all(p.decode() in texts[k] and len(p) == min(50, len(texts[k])) for k, p in zip(kept, pieces))
    assert labelled_sample(docs, marks, "quality").texts == [texts[k].encode() for k in kept if len(texts[k]) <= 50]
