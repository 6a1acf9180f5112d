"""A bounded sample of labelled texts for fitting a small classifier on the driver."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents of each class that a classifier is fitted on, at most.
CLASS_DOCUMENTS = 800
#: Characters of a text that fitting uses, at most.
LONGEST_TEXT = 20_000


class Sample(NamedTuple):
    texts: list[bytes]
    labels: np.ndarray


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from fitting: a third of them, by checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, each: int = CLASS_DOCUMENTS, pieces: bool = False) -> Sample:
    """Texts and 0/1 labels of at most ``each`` documents of either class, none of them held out.

    Which ones depends only on their ids. Of texts that share most of their
    longer words only the first is used, since a family of copies would pass its
    own words off as marks of its label. Null texts and labels are left out, and
    repeated ids count once. With ``pieces``, a text longer than ``LONGEST_TEXT`` gives one
    piece of that length, from a place that its id decides; without, it is left out, as
    what earned it the label may stand elsewhere.
    """
    usable = labels.select("doc_id", F.col(label).alias("label")).where(~held_out())
    chosen = [usable.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(each) for k in (0, 1)]
    n = F.length("text")
    piece = F.substring("text", F.pmod(F.xxhash64("doc_id"), F.greatest(n - LONGEST_TEXT + 1, F.lit(1))).cast("int") + 1, F.lit(LONGEST_TEXT))
    texts = docs.where(n > 0 if pieces else n.between(1, LONGEST_TEXT)).select("doc_id", piece.alias("text"))
    found = texts.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
    rows = found.groupBy("doc_id").agg(F.min("text").alias("text"), F.min("label").alias("label")).collect()
    kept, marks, seen = [], [], set()
    for row in sorted(rows, key=lambda r: (r.doc_id, r.text)):
        words = {w for w in row.text.split() if len(w) > 7}
        if len(words & seen) <= len(words) / 2:
            kept.append(row.text.encode())
            marks.append(row.label)
        seen |= words
    return Sample(kept, np.array(marks, np.int64))


def fit_logistic(features: np.ndarray, labels: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Weights, the constant last, of a logistic regression with balanced classes, by Newton's method."""
    x = np.column_stack([features, np.ones(len(features))])
    share = np.where(labels == 1, 0.5 / max(1, (labels == 1).sum()), 0.5 / max(1, (labels == 0).sum()))
    ridge = np.diag([1e-4] * features.shape[1] + [1e-8])
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (share * p * (1 - p))[:, None]).T @ x + ridge, x.T @ (share * (labels - p)) - ridge @ w)
        w += np.clip(step, -5, 5)
    return w
