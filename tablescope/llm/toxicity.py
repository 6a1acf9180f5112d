"""Toxicity by compression: is a passage closer to toxic text or to ordinary text?

Two zstandard dictionaries are built from passages of labelled text. The ordinary one holds
ordinary passages, the toxic one also passages of toxic texts: those with most of what
recurs in toxic texts and hardly in others, which ordinary text compresses badly. Every
text is compressed window by window with both, and a window that resembles toxic text comes
out shorter with the toxic dictionary. The largest savings of a text, calibrated on
the labelled sample, give its score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from tablescope.llm.labels import Sample, fit_logistic, labelled_sample

#: Bytes of a window, and from one window to the next.
WINDOW, HOP = 40, 28
#: Bytes of a toxic passage, of all of them together, and of the ordinary passages.
PASSAGE, TOXIC_BYTES, ORDINARY_BYTES = 24, 6_000, 200_000
#: Sequences of so many bytes are compared; one speaks for toxic text if at least so many toxic texts have it, so many times as often as others.
SEQUENCE, LEAST_TEXTS, LEAST_RATIO = 6, 3, 4
#: Passages are taken until one is worth less than this share of the first.
LEAST_WORTH = 0.01
#: Short windows keep their letters as they are, so that each matched one counts.
_PARAMETERS = zstandard.ZstdCompressionParameters(
    strategy=zstandard.STRATEGY_FAST, min_match=SEQUENCE, window_log=20, hash_log=19, chain_log=16, search_log=4, write_content_size=0, write_dict_id=0
)
THRESHOLD = 0.7


def sequences(text: bytes) -> np.ndarray:
    """Every ``SEQUENCE`` consecutive bytes as one number."""
    data = np.frombuffer(text, np.uint8).astype(np.uint64)
    size = max(0, len(data) - SEQUENCE + 1)
    return sum((data[k : k + size] << np.uint64(8 * k) for k in range(SEQUENCE)), np.zeros(size, np.uint64))


def toxic_passages(texts: list[bytes], labels: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """The passages of toxic texts that ordinary text resembles least, best first, and the telling sequences in them.

    A sequence is worth more the more toxic texts have it and the rarer it is in others. Once a
    passage is taken, what it holds is worth nothing in further ones.
    """
    each = [sequences(text) for text in texts]
    known, place = np.unique(np.concatenate(each), return_inverse=True)
    places = np.split(place, np.cumsum([len(e) for e in each])[:-1])
    found = np.zeros((2, len(known)))
    for label, own in zip(labels, places):
        found[label][np.unique(own)] += 1
    ratio = found[1] / (labels == 1).sum() / ((found[0] + 0.5) / (labels == 0).sum())
    worth = np.where((found[1] >= LEAST_TEXTS) & (ratio > LEAST_RATIO), found[1] * np.log(np.maximum(ratio, 1)), 0)
    telling = worth > 0
    span = PASSAGE - SEQUENCE + 1
    toxic = [(text, own) for text, own, label in zip(texts, places, labels) if label and len(own) >= span]
    if not toxic:
        return [], known[:0]
    flat, first = np.concatenate([own for _, own in toxic]), np.cumsum([0, *(len(own) for _, own in toxic)])
    within = np.ones(len(flat) - span + 1, bool)
    for end in first[1:-1]:
        within[end - span + 1 : end] = False  # would reach into the next text
    taken, held, best = [], [], 0.0
    while len(taken) * PASSAGE < TOXIC_BYTES:
        sums = np.concatenate([[0], np.cumsum(worth[flat])])
        gain = np.where(within, sums[span:] - sums[:-span], -1)
        at = int(gain.argmax())
        best = max(best, gain[at])
        if gain[at] <= LEAST_WORTH * best:
            break
        k = int(np.searchsorted(first, at, "right")) - 1
        taken.append(toxic[k][0][at - first[k] : at - first[k] + PASSAGE])
        held.append(flat[at : at + span])
        worth[held[-1]] = 0
    used = np.unique(np.concatenate(held)) if held else np.zeros(0, np.int64)
    return taken, known[used[telling[used]]]


def ordinary_passages(texts: list[bytes], telling: np.ndarray) -> bytes:
    """Six of every eleven words of ordinary texts, without passages that hold a telling sequence by chance and would hide it."""
    pieces = (b" " + b" ".join(words[k : k + 6]) for words in map(bytes.split, texts) for k in range(0, len(words), 11))
    out, size = [], 0
    for piece in pieces:
        if size >= 2 * ORDINARY_BYTES:
            break
        if not np.isin(sequences(piece), telling).any():
            out.append(piece)
            size += len(piece)
    return b"".join(out)


class ToxicityModel:
    """Trained dictionaries and the calibration of their savings; one class alone gives a constant score."""

    def __init__(self, sample: Sample):
        self.constant = float(sample.labels.mean()) if len(sample.labels) else 0.5
        self.fitted = len(set(sample.labels.tolist())) == 2
        if not self.fitted:
            return
        passages, telling = toxic_passages(sample.texts, sample.labels)
        # The best passages come last: of equal sequences the later one is found.
        toxic = b"".join(reversed(passages)).rjust(8)
        ordinary = ordinary_passages([text for text, label in zip(sample.texts, sample.labels) if not label], telling)
        shared, more = ordinary[:ORDINARY_BYTES], ordinary[ORDINARY_BYTES : ORDINARY_BYTES + len(toxic)]
        self.dictionaries = more.ljust(len(toxic), b"#") + shared, toxic + shared
        self.weights = fit_logistic(np.array([self.savings(text) for text in sample.texts]), sample.labels)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "compress"}

    def _compressors(self) -> list:
        if "compress" not in self.__dict__:
            held = (zstandard.ZstdCompressionDict(d, dict_type=zstandard.DICT_TYPE_RAWCONTENT) for d in self.dictionaries)
            self.compress = [zstandard.ZstdCompressor(dict_data=d, compression_params=_PARAMETERS).compress for d in held]
        return self.compress

    def savings(self, text: bytes) -> tuple[float, ...]:
        """Bytes that the toxic dictionary saves: in the best window, the mean of the best 3 and 8, and of all; and how many there are."""
        plain, toxic = self._compressors()
        windows = [text[k : k + WINDOW] for k in range(0, max(1, len(text) - WINDOW + HOP), HOP)]
        saved = np.sort(np.fromiter(map(len, map(plain, windows)), np.int64) - np.fromiter(map(len, map(toxic, windows)), np.int64))[::-1]
        return float(saved[0]), saved[:3].sum() / 3, saved[:8].sum() / 8, saved.mean(), np.log(len(saved))

    def scores(self, texts: list[bytes]) -> np.ndarray:
        if not self.fitted:
            return np.full(len(texts), self.constant)
        x = np.array([self.savings(text) for text in texts]).reshape(len(texts), -1)
        return 1 / (1 + np.exp(-np.clip(x @ self.weights[:-1] + self.weights[-1], -30, 30)))


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document ``doc_id``, ``score`` (0 to 1, higher: toxic) and ``predicted`` (1 from ``THRESHOLD`` on).

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); a bounded sample of it, without
    the held-out third, trains the model. Every text is scored as a whole; null
    counts as empty. Repeated rows stay; other columns are ignored.
    """
    model = ToxicityModel(labelled_sample(docs, labels, "toxic"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = model.scores(pc.fill_null(batch.column("text"), "").cast(pa.binary()).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score, pa.float64()), pa.array((score >= THRESHOLD).astype(np.int32))], ["doc_id", "score", "predicted"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double, predicted int")
