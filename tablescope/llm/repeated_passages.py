"""Removal of passages that already stand earlier in the corpus.

A window is ``WINDOW`` consecutive words of one document. Consecutive windows
whose smallest five-word hash is the same travel together, as one packed string
of words, to the bucket of that hash. There the strings are sorted by where they
first stand, and a window seen before is a repeat. Only strings whose smallest
hash stands in at least two places are packed at all, and of equal strings only
the first: the others are repeats as a whole. Windows of a very common hash
travel alone, each to the bucket of its own words and merged before the shuffle,
so that no bucket gathers a large share of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from tablescope.llm.text import gram_hashes, span_hashes, text_slices, words_of
from tablescope.session import checkpoint_dir

WINDOW = 20
GRAM = 5
#: A smallest hash in more places than this has its windows dealt out one by one.
COMMON = 5_000
#: So many windows that travel alone are merged at a time in a task.
HELD_WINDOWS = 100_000
#: A document, and a place in it. ``version`` tells different texts of one ``doc_id`` apart.
DOCUMENT = ["doc_id", "version"]
PLACE = [*DOCUMENT, "start"]


def _runs(first: np.ndarray, grams: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one smallest hash: document row, first word there, number of windows, hash, places (2: several)."""
    width = window - GRAM + 1
    rows = np.flatnonzero(np.diff(first) >= window)
    if not len(rows):
        none = np.zeros(0, np.int64)
        return none, none, none, none, none
    # The smallest of `width` hashes from each word on, the leftmost of equal ones.
    low, place, span = grams, np.arange(len(grams)), 1
    while span < width:
        step = min(span, width - span)
        later = low[step:] < low[:-step]
        low, place = np.where(later, low[step:], low[:-step]), np.where(later, place[step:], place[:-step])
        span += step
    counts = first[rows + 1] - first[rows] - window + 1
    begin = np.concatenate([[0], np.cumsum(counts)[:-1]])
    at = np.arange(int(counts.sum())) + np.repeat(first[rows] - begin, counts)
    low, place = low[at], place[at]
    new = np.ones(len(at), bool)
    new[1:] = low[1:] != low[:-1]
    new[begin] = True
    start = np.flatnonzero(new)
    moved = np.zeros(len(at), np.int64)
    moved[1:] = place[1:] != place[:-1]
    moved[start] = 0
    row = np.repeat(rows, counts)[start]
    return row, at[start] - first[row], np.diff(np.append(start, len(at))), low[start].view(np.int64), 1 + (np.add.reduceat(moved, start) > 0)


def _packed(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> bytes:
    """The words joined by one space."""
    return b" ".join(data[start[0] : end[-1]].tobytes().split())


def _first_places(strings: DataFrame, window: int) -> DataFrame:
    """For each distinct string, at its first place, which of its windows are repeats (one byte each)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        last = place = None
        for batch in batches:
            repeats, new = [], []
            for row, (bucket, words, *at) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("bucket", "words", *PLACE)))):
                if bucket != last:
                    seen, last, place = set(), bucket, None
                if at == place:  # the same place of a repeated row
                    continue
                place = at
                new.append(row)
                cuts, at = [-1], words.find(b" ")
                while at >= 0:
                    cuts.append(at)
                    at = words.find(b" ", at + 1)
                cuts.append(len(words))
                flags = bytearray(len(cuts) - window)
                for k, (low, high) in enumerate(zip(cuts, cuts[window:])):
                    one = words[low + 1 : high]
                    if one in seen:
                        flags[k] = 1
                    else:
                        seen.add(one)
                repeats.append(bytes(flags))
            first = batch.select(PLACE).take(pa.array(new, pa.int64()))
            yield pa.RecordBatch.from_arrays([*(first.column(c) for c in PLACE), pa.array(repeats, pa.binary())], [*PLACE, "repeats"])

    ordered = strings.repartition("bucket").sortWithinPartitions("bucket", *PLACE)
    return ordered.mapInArrow(run, "doc_id long, version long, start int, repeats binary")


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, keep: Sequence[str] = ()) -> DataFrame:
    """Cut every word that lies in a window whose words also start earlier.

    Earlier means a smaller ``doc_id``, or the same document and an earlier
    word; windows are judged on the texts as given. Returns for each row ``doc_id``,
    the columns ``keep``, ``n_words``, ``n_removed``, ``text`` (what is left, with its
    white space; unchanged where nothing is cut) and ``kept_words`` (the words left,
    joined by one space). Null and empty texts have no words; texts shorter than a
    window lose none. Rows equal in ``doc_id`` and text are one document and lose the
    same words, none of them to each other; different texts of one ``doc_id`` are
    documents of their own, in a fixed order. Rows without ``doc_id`` stay and count
    as the last ones. Other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.coalesce("doc_id", F.lit(2**63 - 1)).alias("doc_id"), F.struct("doc_id", *keep).alias("row"), "text")
    # Where every id stands once, a constant will do, which takes no room in the shuffles.
    unique = docs.groupBy("doc_id").count().where("count > 1").isEmpty()
    docs = docs.select("doc_id", (F.lit(0).cast("long") if unique else F.xxhash64("text")).alias("version"), "row", "text")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in text_slices(batch.column("text")):
                words = words_of(data, offsets)
                row, start, windows, smallest, places = _runs(words.first, gram_hashes(words.hash, GRAM), window)
                document = [batch.column(c).slice(low, high - low).take(pa.array(row)) for c in DOCUMENT]
                content = span_hashes(words.hash, words.first[row] + start, windows + window - 1).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(smallest, pa.int64()), pa.array(content), *document, pa.array(start.astype(np.int32)), pa.array(windows.astype(np.int32)), pa.array(places.astype(np.int32))],
                    ["smallest", "content", *PLACE, "windows", "places"],
                )

    runs = docs.select(*DOCUMENT, "text").mapInArrow(find, "smallest long, content long, doc_id long, version long, start int, windows int, places int")
    often = runs.groupBy("smallest").agg(F.sum("places").alias("n")).where("n > 1").select("smallest", (F.col("n") > COMMON).alias("alone"))
    suspects = runs.drop("places").join(often, "smallest").checkpoint()
    strings = suspects.groupBy("smallest", "content", "windows", "alone").agg(F.min(F.struct(*PLACE)).alias("at"))
    to_pack = strings.groupBy("at.doc_id", "at.version").agg(F.collect_list(F.struct("at.start", "windows", "smallest", "alone")).alias("strings"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alone_at: dict[bytes, tuple[int, int, int, int]] = {}
        last = None

        def rows(out: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()))], ["bucket", *PLACE, "words"])

        for batch in batches:
            each = batch.column("strings")
            for low, high, data, offsets in text_slices(batch.column("text")):
                if each.slice(low, high - low).null_count == high - low:
                    continue
                words = words_of(data, offsets)
                out: list[tuple] = []
                for row in range(low, high):
                    if not each[row].is_valid:
                        continue
                    first, document = int(words.first[row - low]), tuple(batch.column(c)[row].as_py() for c in DOCUMENT)
                    if document == last:  # a repeated row, mostly next to its like after the join
                        continue
                    last = document
                    strings = each[row].values
                    for start, windows, smallest, alone in zip(*(strings.field(k).to_pylist() for k in range(4))):
                        begin = first + start
                        if not alone:
                            part = slice(begin, begin + windows + window - 1)
                            out.append((smallest, *document, start, _packed(data, words.start[part], words.end[part])))
                            continue
                        own = gram_hashes(words.hash[begin : begin + windows + window - 1], window).view(np.int64).tolist()
                        for k in range(windows):
                            part = slice(begin + k, begin + k + window)
                            at, packed = (*document, start + k, own[k]), _packed(data, words.start[part], words.end[part])
                            alone_at[packed] = min(at, alone_at.get(packed, at))
                    if len(alone_at) >= HELD_WINDOWS:
                        out += [(own, *place, packed) for packed, (*place, own) in alone_at.items()]
                        alone_at.clear()
                if out:
                    yield rows(out)
        if alone_at:
            yield rows([(own, *place, packed) for packed, (*place, own) in alone_at.items()])

    # Both joins keep every document, so that Spark deals out the texts only once.
    packed = docs.join(to_pack, DOCUMENT, "left").mapInArrow(pack, "bucket long, doc_id long, version long, start int, words binary")
    first = _first_places(packed, window).groupBy(*DOCUMENT).agg(F.collect_list(F.struct("start", "repeats")).alias("first"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, texts, kept = [], [], [], []
            for low, high, data, offsets in text_slices(batch.column("text")):
                words = words_of(data, offsets)
                for row in range(low, high):
                    a, b = int(words.first[row - low]), int(words.first[row - low + 1])
                    text = data[offsets[row - low] : offsets[row - low + 1]].tobytes()
                    gone = _covered(batch.column("runs")[row].as_py(), batch.column("first")[row].as_py(), b - a, window)
                    n_words.append(b - a)
                    n_removed.append(0 if gone is None else int(gone.sum()))
                    if n_removed[-1]:
                        text = _without(data, words.start[a:b], words.end[a:b], gone, int(offsets[row - low]), int(offsets[row - low + 1]))
                    texts.append(text)
                    kept.append(b" ".join(text.split()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(kept, pa.binary()).cast(pa.string())],
                ["row", "n_words", "n_removed", "text", "kept_words"],
            )

    # Repeated rows bring the same runs; a set holds them once.
    found = suspects.groupBy(*DOCUMENT).agg(F.collect_set(F.struct("start", "windows", "alone")).alias("runs")).join(first, DOCUMENT, "left")
    schema = StructType([docs.schema["row"]]).add("n_words", LongType()).add("n_removed", LongType()).add("text", StringType()).add("kept_words", StringType())
    return docs.join(found, DOCUMENT, "left").mapInArrow(cut, schema).select("row.*", "n_words", "n_removed", "text", "kept_words")


def _covered(runs: list[dict] | None, first: list[dict] | None, n_words: int, window: int) -> np.ndarray | None:
    """Which words lie in a repeated window. A string that didn't come back stands earlier as a whole."""
    if runs is None:
        return None
    flags = {r["start"]: r["repeats"] for r in first or ()}
    edge = np.zeros(n_words + 1, np.int64)
    for run in runs:
        start, windows, alone = run.values()
        if alone:
            repeats = np.array([flags.get(k, b"\1")[0] for k in range(start, start + windows)])
        elif start in flags:
            repeats = np.frombuffer(flags[start], np.uint8)
        else:
            repeats = np.ones(windows, np.uint8)
        at = start + np.flatnonzero(repeats)
        edge[at] += 1
        edge[at + window] -= 1
    return np.cumsum(edge[:-1]) > 0


def _without(data: np.ndarray, start: np.ndarray, end: np.ndarray, gone: np.ndarray, low: int, high: int) -> bytes:
    """The text from ``low`` to ``high`` without the words marked, and without the white space after each."""
    after = np.append(start[1:], high)
    edge = np.zeros(high - low + 1, np.int8)
    edge[start[gone] - low] += 1
    edge[after[gone] - low] -= 1
    return data[low:high][np.cumsum(edge[:-1], dtype=np.int8) == 0].tobytes()
