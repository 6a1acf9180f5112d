"""Byte-level BPE: texts to token ids and back, for vocabularies given as byte ranks.

A rank file has one token a line, its bytes in base64 and its rank. From it a model for
the tokenizers library is built: every byte gets a printable letter, and every token the
merge that makes it. Ids are kept as little-endian unsigned 32-bit numbers, as
training files hold them. Decoding looks the ids up in the table of bytes; a character
that is split over several tokens is whole again once their bytes stand side by side.
"""

from __future__ import annotations

import base64
import codecs
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, models, pre_tokenizers

from tablescope.llm.text import SLICE_BYTES, text_slices

_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Texts may be cut between a letter and a mark, and in front of white space that follows anything else: no token crosses either.
_PART = re.compile(f"[{_WHITE}]*(?:[A-Za-z]+(?=[.,;:!?])|[^{_WHITE}]+)|[{_WHITE}]+")
#: Parts of texts that a Python worker remembers at most, and encodes at a time.
HELD_PARTS, PARTS_AT_A_TIME = 1_000_000, 10_000


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte inside the tokenizers library."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


def merge_of(token: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """What ``token`` falls into when only tokens of lower rank may be merged: two parts, unless it can't be made."""
    parts = [token[k : k + 1] for k in range(len(token))]
    while len(parts) > 2:
        found = [ranks.get(a + b, len(ranks)) for a, b in zip(parts, parts[1:])]
        if (least := min(found)) >= ranks[token]:
            break
        k = found.index(least)
        parts[k : k + 2] = [parts[k] + parts[k + 1]]
    return parts


class Vocabulary(dict):
    """Maps a part of a text to its packed ids; encodes new parts batch by batch."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        letters = byte_letters()
        shown = {token: "".join(letters[b] for b in token) for token in ranks}
        merges = (merge_of(token, ranks) for token in sorted(ranks, key=ranks.get) if len(token) > 1)
        model = models.BPE({shown[t]: rank for t, rank in ranks.items()}, [(shown[m[0]], shown[m[1]]) for m in merges if len(m) == 2], ignore_merges=True)
        self.tokenizer = Tokenizer(model)
        self.tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        self.token_bytes = {rank: token for token, rank in ranks.items()}
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.sizes[list(ranks.values())] = [len(t) for t in ranks]
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.table = np.frombuffer(b"".join(self.token_bytes[rank] for rank in sorted(self.token_bytes)), np.uint8)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The packed ids of each text."""
        split = [_PART.findall(text) for text in texts]
        new = list(set().union(*split).difference(self))
        if len(self) + len(new) > HELD_PARTS:
            self.clear()
            new = list(set().union(*split))
        for at in range(0, len(new), PARTS_AT_A_TIME):
            some = new[at : at + PARTS_AT_A_TIME]
            for part, found in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                self[part] = np.array(found.ids, "<u4").tobytes()
        return [b"".join(map(self.__getitem__, parts)) for parts in split]

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes that ``ids`` stand for, and where each token's begin, with the end after the last."""
        if len(ids) and (ids.max() >= len(self.sizes) or not self.sizes[ids].all()):
            raise ValueError("an id that the vocabulary lacks")
        sizes = self.sizes[ids]
        begins = np.concatenate([[0], np.cumsum(sizes)])
        return self.table[np.repeat(self.starts[ids] - begins[:-1], sizes) + np.arange(begins[-1])], begins


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a rank file, kept by each Python worker."""
    return Vocabulary(path)


def _default(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encode_texts(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """``doc_id`` and ``ids``, the packed token ids of each whole ``text``.

    ``ranks`` is a rank file that every worker can read, by default
    ``byte_bpe_50k.tiktoken`` in the folder ``TOKENIZER_DIR``. Strings that look like special
    tokens are ordinary text. Null and empty texts have no ids. Repeated rows stay;
    other columns are ignored.
    """
    path = _default(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary(path)
        for batch in batches:
            texts = pc.fill_null(batch.column("text"), "")
            for low, high, _, _ in text_slices(texts):
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[low:high], pa.array(known.encode(texts[low:high].to_pylist()), pa.binary())], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids binary")


def _id_slices(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Rows ``low`` to ``high`` with their ids and the place of each row's first one; null has none."""
    rows, low = pc.fill_null(column, b""), 0
    ends = np.cumsum(pc.binary_length(rows).to_numpy(zero_copy_only=False).astype(np.int64))
    while low < len(rows):
        before = ends[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
        packed = b"".join(rows[low:high].to_pylist())
        yield low, high, np.frombuffer(packed, "<u4"), np.concatenate([[0], ends[low:high] - before]) // 4
        low = high


def decode_ids(encoded: DataFrame, ranks: str | None = None) -> DataFrame:
    """``doc_id``, ``ids`` and ``content``, the bytes that each row's packed ``ids`` stand for.

    Ids cut out of a text can begin or end within a character, so the content is
    binary; that of whole texts is their UTF-8. Null gives no bytes, and an id that the
    vocabulary lacks fails the job.
    """
    path = _default(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary(path)
        for batch in batches:
            for low, high, ids, first in _id_slices(batch.column("ids")):
                content, begins = known.decode(ids)
                cuts = pa.array(begins[first], pa.int64())
                rows = pa.LargeBinaryArray.from_buffers(pa.large_binary(), high - low, [None, cuts.buffers()[1], pa.py_buffer(content)])
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[low:high], batch.column("ids")[low:high], rows.cast(pa.binary())], ["doc_id", "ids", "content"])

    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, ids binary, content binary")


def token_spans(encoded: DataFrame, ranks: str | None = None) -> DataFrame:
    """``doc_id``, ``starts`` and ``texts``: each token's first character in the text, and what it adds to it.

    A character that is split over tokens counts as the text of the last of them, and
    all of them start at it. What is no UTF-8 at the end of the ids becomes a replacement character.
    """
    path = _default(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary(path)
        for batch in batches:
            for low, high, ids, first in _id_slices(batch.column("ids")):
                starts, texts = [], []
                for a, b in zip(first[:-1], first[1:]):
                    reader, at = codecs.getincrementaldecoder("utf-8")("replace"), 0
                    each = [reader.decode(known.token_bytes[k], final=n == b - a) for n, k in enumerate(ids[a:b].tolist(), 1)]
                    starts.append([(at, at := at + len(text))[0] for text in each])
                    texts.append(each)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[low:high], pa.array(starts, pa.list_(pa.int32())), pa.array(texts, pa.list_(pa.string()))], ["doc_id", "starts", "texts"])

    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, starts array<int>, texts array<string>")
