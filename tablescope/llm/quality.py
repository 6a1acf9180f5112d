"""Text quality by a small convolutional network over bytes, in numpy.

Each byte has a learned vector; learned filters run over the text in overlapping
chunks that cover all of it, and each filter keeps its largest response. One more
response tells how far a chunk repeats itself at its best distance, which no
filter of fixed weights can see. A logistic unit makes one probability of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from tablescope.llm.labels import Sample, labelled_sample
from tablescope.llm.text import text_buffer

#: Length of a byte's vector, number of filters, bytes that a filter sees, and from one place to the next.
VECTOR, FILTERS, WIDTH, STRIDE = 6, 12, 8, 3
#: Bytes of a chunk; neighbouring chunks overlap by ``WIDTH``.
CHUNK = 1 << 15
#: Bytes over which repetition is measured, the fewest that count as a whole span, and the distances tried.
SPAN, LEAST_SPAN, DISTANCES = 96, 48, range(2, 40)
ROUNDS, BATCH, RATE = 12, 64, 0.01
THRESHOLD = 0.5


def repetition(text: np.ndarray) -> float:
    """The largest share of a span's bytes that recur at one distance.

    Spans cover the text up to its last byte. A shorter text is one span, and the
    fewer bytes it can compare, the less their agreement says.
    """
    best = 0.0
    for distance in DISTANCES:
        same = text[distance:] == text[:-distance]
        if len(same) >= SPAN:
            spans = same[: len(same) // SPAN * SPAN].reshape(-1, SPAN)
            most = max(np.count_nonzero(spans, axis=1).max(), np.count_nonzero(same[-SPAN:])) / SPAN
        else:
            most = np.count_nonzero(same) / max(len(same), LEAST_SPAN)
        best = max(best, float(most))
    return best


def padded(text: np.ndarray) -> np.ndarray:
    """The text and ``WIDTH`` zeros, so that the filters see its last byte and texts shorter than themselves."""
    return np.concatenate([text, np.zeros(WIDTH, np.uint8)])


def _squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class QualityModel:
    """The network and its training; one class alone gives a constant score."""

    def __init__(self, sample: Sample, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.vectors = rng.normal(0, 0.5, (256, VECTOR)).astype(np.float32)
        self.filters = rng.normal(0, (WIDTH * VECTOR) ** -0.5, (WIDTH * VECTOR, FILTERS)).astype(np.float32)
        self.shift = np.full(FILTERS, -2, np.float32)
        self.output = -np.abs(rng.normal(0, 0.5, FILTERS + 1)).astype(np.float32)
        self.output[-1] = -12
        self.bias = np.full(1, 6, np.float32)
        self.constant = float(sample.labels.mean()) if len(sample.labels) else 0.5
        self.fitted = len(set(sample.labels.tolist())) == 2
        if self.fitted:
            self._fit(sample, rng)

    def _largest(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's largest response to a padded text, and where its window begins."""
        most, where = np.full(FILTERS, -np.inf, np.float32), np.zeros(FILTERS, np.int64)
        for at in range(0, len(text) - WIDTH + 1, CHUNK):
            chunk = text[at : at + CHUNK + WIDTH]
            seen = sliding_window_view(self.vectors[chunk], WIDTH, axis=0)[::STRIDE]
            found = seen.transpose(0, 2, 1).reshape(len(seen), -1) @ self.filters
            place = found.argmax(axis=0)
            top = found[place, np.arange(FILTERS)]
            better = top > most
            most, where = np.where(better, top, most), np.where(better, at + place * STRIDE, where)
        return most, where

    def _fit(self, sample: Sample, rng: np.random.Generator) -> None:
        """Adam on the log loss; the largest response passes its gradient to its window alone."""
        texts = [np.frombuffer(t, np.uint8) for t in sample.texts]
        again = np.array([repetition(t) for t in texts], np.float32)
        texts = [padded(t) for t in texts]
        weight = np.where(sample.labels == 1, 0.5 / self.constant, 0.5 / (1 - self.constant))
        weights = [self.vectors, self.filters, self.shift, self.output, self.bias]
        first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
        for _ in range(ROUNDS):
            order = rng.permutation(len(texts))
            for at in range(0, len(order), BATCH):
                slopes = [np.zeros_like(w) for w in weights]
                for k in order[at : at + BATCH]:
                    most, where = self._largest(texts[k])
                    held = np.append(_squash(most + self.shift), again[k])
                    error = weight[k] * (1 / (1 + np.exp(-float(held @ self.output + self.bias[0]))) - sample.labels[k]) / BATCH
                    back = error * self.output[:-1] * held[:-1] * (1 - held[:-1])
                    seen = texts[k][where[:, None] + np.arange(WIDTH)]
                    np.add.at(slopes[0], seen, (back[:, None] * self.filters.T).reshape(FILTERS, WIDTH, VECTOR))
                    slopes[1] += (back[:, None] * self.vectors[seen].reshape(FILTERS, -1)).T
                    slopes[2] += back
                    slopes[3] += error * held
                    slopes[4] += error
                step += 1
                for w, g, m, v in zip(weights, slopes, first, second):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
                # What a filter finds only ever speaks against a text, so short texts are not poor for lack of good signs.
                np.minimum(self.output, 0, out=self.output)

    def score(self, text: np.ndarray) -> float:
        """Probability of label 1 for the bytes of a whole text."""
        if not self.fitted:
            return self.constant
        held = np.append(_squash(self._largest(padded(text))[0] + self.shift), repetition(text))
        return float(1 / (1 + np.exp(-np.clip(held @ self.output + self.bias[0], -30, 30))))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document ``doc_id``, ``score`` (0 to 1, higher: good) and ``predicted`` (1 from ``THRESHOLD`` on).

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1); a bounded sample of it, without
    the held-out third, trains the network. Every text is scored as a whole;
    null counts as empty. Repeated rows stay; other columns are ignored.
    """
    model = QualityModel(labelled_sample(docs, labels, "quality", pieces=True))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column("text"))
            score = np.array([model.score(data[a:b]) for a, b in zip(offsets[:-1], offsets[1:])])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score, pa.float64()), pa.array((score >= THRESHOLD).astype(np.int32))], ["doc_id", "score", "predicted"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double, predicted int")
