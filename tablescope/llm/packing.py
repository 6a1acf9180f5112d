"""Packing documents into training sequences of a fixed number of tokens.

Documents are encoded once; long ones are cut into full windows, which are
sequences of their own. The rests are dealt to buckets of a few thousand and
packed there by best fit decreasing: a segment tree indexed by remaining capacity
finds the tightest open window.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from struct import pack
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablescope.llm.text import groups

WINDOW = 2048
END_OF_DOCUMENT = 1
#: Documents whose rests are packed together.
BUCKET_DOCUMENTS = 5_000
#: Words that a Python worker remembers at most, unless the caller says otherwise.
HELD_WORDS = 2_000_000
#: Texts encoded at a time, in characters.
PART_CHARS = 2 << 20
#: Words encoded as one text.
JOINED_WORDS = 50
MARKS = ".,;:!?&*$%#"
# Up to U+012F no letter turns into a letter and an accent when it is lower-cased or normalized.
_LATIN = "[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f]+"
_LETTERS, _MARKED = re.compile(_LATIN), re.compile(f"({_LATIN})([{re.escape(MARKS)}]+)")


class WordIds(dict):
    """Maps a word to its packed little-endian token ids."""

    #: Whether a token closes a run of letters, by token id; None if the vocabulary doesn't show it.
    closing: np.ndarray | None = None

    def __init__(self, path: str, most: int = HELD_WORDS):
        self.most = most
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        suffix, splitter = getattr(self.tokenizer.model, "end_of_word_suffix", None), self.tokenizer.pre_tokenizer
        if suffix and splitter and all(len(splitter.pre_tokenize_str(f"a{mark}")) == 2 for mark in MARKS):
            ids = self.tokenizer.get_vocab()
            self.closing = np.zeros(max(ids.values()) + 1, bool)
            self.closing[[k for token, k in ids.items() if token.endswith(suffix)]] = True

    def learn(self, words: set[str]) -> None:
        # Asked word by word: a set's own difference would go through all that is remembered.
        new, marked = [word for word in words if word not in self], {}
        if self.closing is not None:
            # The letters before a mark are mostly a word that stands alone elsewhere.
            marked = {word: found.groups() for word in new if (found := _MARKED.fullmatch(word))}
            parts = {part for both in marked.values() for part in both if part not in self}
            new = [*parts, *(word for word in new if word not in marked and word not in parts)]
        if len(self) + len(new) + len(marked) > self.most:
            # Words that come again soon are mostly among those at hand; they needn't be encoded anew.
            at_hand = words.union(*marked.values())
            still = {word: self[word] for word in at_hand if word in self}
            self.clear()
            self.update(still)
        self._encode(new if self.closing is None else self._encode_joined(new))
        for word, (letters, marks) in marked.items():
            self[word] = self[letters] + self[marks]

    def _encode(self, words: list[str]) -> None:
        for at in range(0, len(words), 10_000):
            part = words[at : at + 10_000]
            for word, found in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                self[word] = pack(f"<{len(found.ids)}I", *found.ids)

    def _encode_joined(self, words: list[str]) -> list[str]:
        """Encode words of letters alone, many in one text, which takes half the time; return the others."""
        plain, rest = [], []
        for word in words:
            (plain if _LETTERS.fullmatch(word) else rest).append(word)
        for at in range(0, len(plain), 10_000):
            texts = [plain[k : k + JOINED_WORDS] for k in range(at, min(at + 10_000, len(plain)), JOINED_WORDS)]
            for text, found in zip(texts, self.tokenizer.encode_batch_fast([" ".join(t) for t in texts], add_special_tokens=False)):
                ids = np.array(found.ids, "<u4")
                ends = 4 * np.flatnonzero(self.closing[ids]) + 4
                if len(ends) != len(text):
                    rest += text
                    continue
                held, begin = ids.tobytes(), 0
                for word, end in zip(text, ends.tolist()):
                    self[word] = held[begin:end]
                    begin = end
        return rest


@lru_cache(maxsize=2)
def word_ids(path: str, most: int) -> WordIds:
    """The tokenizer's known words, kept by each Python worker."""
    return WordIds(path, most)


class OpenWindows:
    """Windows by remaining capacity; a segment tree over the capacities finds the tightest that fits."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.some = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(size + 1)]

    def _count(self, capacity: int, change: int) -> None:
        k = capacity + self.leaves
        while k:
            self.some[k] += change
            k >>= 1

    def add(self, capacity: int, window: int) -> None:
        if capacity:
            self.windows[capacity].append(window)
            self._count(capacity, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (capacity, window) with the smallest capacity of at least ``length``."""
        k = length + self.leaves
        if not self.some[k]:
            while k > 1 and (k & 1 or not self.some[k + 1]):
                k >>= 1
            if k <= 1:
                return None
            k += 1
            while k < self.leaves:
                k = 2 * k if self.some[2 * k] else 2 * k + 1
        capacity = k - self.leaves
        self._count(capacity, -1)
        return capacity, self.windows[capacity].pop()


def best_fit_decreasing(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The window of each piece and its offset there."""
    window, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    tree, used = OpenWindows(size), 0
    for k in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[k])
        if (found := tree.take(length)) is None:
            found, used = (size, used), used + 1
        capacity, window[k] = found
        offset[k] = size - capacity
        tree.add(capacity - length, found[1])
    return window, offset


def pack_documents(docs: DataFrame, vocabulary: str | None = None, window: int = WINDOW, end_id: int = END_OF_DOCUMENT, held_words: int = HELD_WORDS) -> DataFrame:
    """Deal every document's tokens, and ``end_id`` after them, to sequences.

    Returns one row per piece: ``doc_id``, ``start`` (tokens of the document
    before it), ``length``, ``ids_crc32`` (of its ids as little-endian 32-bit
    numbers), ``doc_tokens`` (with the end), ``sequence_id`` and ``offset`` there.
    A null or empty text is its end alone. Repeated rows are packed as often as
    they stand; other columns are ignored. ``vocabulary`` is a tokenizer
    file whose tokens don't cross white space, by default ``word_bpe_49k.json`` in
    the folder ``TOKENIZER_DIR``. Each Python worker remembers the ids of up to ``held_words``
    words, about 250 bytes each; with fewer, rare words are encoded more often.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = docs.select("doc_id", "text")
    buckets = max(1, -(-docs.count() // BUCKET_DOCUMENTS))
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_ids(vocabulary, held_words)
        for batch in batches:
            texts, out, low = pc.fill_null(batch.column("text"), ""), [], 0
            ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
            while low < len(texts):
                high = max(low + 1, int(np.searchsorted(ends, (ends[low - 1] if low else 0) + PART_CHARS, "right")))
                split = [text.replace("\n", " ").split(" ") for text in texts[low:high].to_pylist()]
                known.learn(set().union(*split))
                for doc_id, words in zip(batch.column("doc_id")[low:high].to_pylist(), split):
                    ids = memoryview(b"".join(map(known.__getitem__, words)) + end)
                    total = len(ids) // 4
                    out += [(doc_id, at, min(window, total - at), crc32(ids[4 * at : 4 * (at + window)]), total) for at in range(0, total, window)]
                low = high
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket in groups(batches, "bucket"):
            at, offset = best_fit_decreasing(bucket.column("length").to_numpy(), window)
            first = bucket.column("bucket")[0].as_py() << 32
            table = bucket.drop_columns("bucket").append_column("sequence_id", pa.array(first + at)).append_column("offset", pa.array(offset))
            yield from table.combine_chunks().to_batches()

    columns = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
    pieces = docs.mapInArrow(cut, columns).withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(buckets)))
    dealt = pieces.repartition("bucket").sortWithinPartitions("bucket", "doc_id", "start")
    return dealt.mapInArrow(pack, f"{columns}, sequence_id long, offset long")
