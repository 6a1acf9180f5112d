"""Exact token counts of every prefix of a text, for a byte-level BPE vocabulary.

A text is taken apart where white space or a mark follows a word; no token crosses
such a place. For each distinct part, dynamic programming over its prefixes finds the one
token that can end each prefix: it must be compatible with the last token of the
prefix before it, and adds one to that prefix's count. Questions about truncation
and budgets are then lookups in the stored counts, without encoding again.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from operator import sub

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff"
# A word goes without the marks after it: more words are alike then.
_PART = re.compile(f"[{_WHITE}]*(?:[{_LETTERS}]+(?=[.,;:!?%&*$]|[{_WHITE}]|\\Z)|[^{_WHITE}]+)|[{_WHITE}]+")
_PLAIN = re.compile(r" ?[A-Za-z]+\Z")
# How this family of vocabularies splits a text before merging.
_PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Entries that a Python worker remembers at most.
HELD_PARTS, HELD_PAIRS = 1_500_000, 1_000_000
#: An output batch holds the counts of about this many characters.
BATCH_CHARS = 4 << 20


def _byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in the vocabulary file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}


#: A token that no merge makes.
_LETTER = (-1, "", "")


class PrefixCounter(dict):
    """Maps a part of a text to the change of its token count at each character (int16, packed)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            held = json.load(file)
        merges = (m if isinstance(m, list) else m.split(" ") for m in held["model"]["merges"])
        self.rank = {(a, b): k for k, (a, b) in enumerate(merges)}
        self.made = {a + b: (k, a, b) for (a, b), k in self.rank.items()}
        self.ids = held["model"]["vocab"]
        self.longest = max(map(len, self.ids))
        self.special = [t["content"] for t in held["added_tokens"]]
        self.letters = _byte_letters()
        self.pairs: dict[int, bool] = {}

    def _apart(self, a: str, b: str) -> bool:
        """Whether merging the letters of ``a`` and ``b`` ends with just these two tokens.

        It does unless letters on both sides of the border merge first. So merges
        are undone, the latest first, and the two tokens at the border looked up
        each time. Of equal merges the left one happens first.
        """
        rank, made, before = self.rank, self.made, len(self.rank)
        while True:
            if rank.get((a, b), before) < before:
                return False
            (of_a, _, a_right), (of_b, b_left, _) = made.get(a, _LETTER), made.get(b, _LETTER)
            if of_a < 0 and of_b < 0:
                return True
            if of_a > of_b:
                a, before = a_right, of_a
            else:
                b, before = b_left, of_b + 1

    def _prefixes(self, piece: str) -> list[int]:
        """Token count after each letter (byte) of a piece that merges can't leave."""
        last, counts, ids, pairs = [""], [0], self.ids, self.pairs
        for end in range(1, len(piece) + 1):
            for begin in range(max(0, end - self.longest), end):
                token = piece[begin:end]
                if (one := ids.get(token)) is None:
                    continue
                if begin:
                    key = ids[last[begin]] << 32 | one
                    if (fits := pairs.get(key)) is None:
                        if len(pairs) >= HELD_PAIRS:
                            pairs.clear()
                        fits = pairs[key] = self._apart(last[begin], token)
                    if not fits:
                        continue
                last.append(token)
                counts.append(counts[begin] + 1)
                break
        return counts[1:]

    def _pieces(self, text: str) -> list[int]:
        """Token count after each character of ``text``, taken apart as a whole."""
        counts, before = [], 0
        for piece in _PIECE.findall(text):
            sizes = [len(c.encode()) for c in piece]
            each = self._prefixes("".join(self.letters[b] for b in piece.encode()))
            at = -1
            for size in sizes:
                at += size
                counts.append(before + each[at])
            before = counts[-1]
        return counts

    def count(self, text: str) -> int:
        """Tokens of a whole text, special strings counted as one each."""
        if found := next((s for s in self.special if s in text), None):
            first, rest = text.split(found, 1)
            return self.count(first) + 1 + self.count(rest)
        return self._pieces(text)[-1] if text else 0

    def __missing__(self, part: str) -> bytes:
        if _PLAIN.match(part):
            counts = self._prefixes("Ġ" + part[1:] if part[0] == " " else part)
        elif "'" in part or any(s in part for s in self.special) or part[:2].isspace():
            # What a prefix is taken apart into can change with the next character.
            counts = [self.count(part[:k]) for k in range(1, len(part) + 1)]
        else:
            counts = self._pieces(part)
        if len(self) >= HELD_PARTS:
            self.clear()
        steps = self[part] = array("h", map(sub, counts, [0, *counts])).tobytes()
        return steps


@lru_cache(maxsize=2)
def counter(path: str) -> PrefixCounter:
    """The vocabulary's counter, kept by each Python worker."""
    return PrefixCounter(path)


def prefix_token_counts(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Per document ``doc_id``, ``n_bytes``, ``n_tokens`` and ``prefix_tokens``.

    Element ``k`` of ``prefix_tokens`` (from 1) is the token count of the text's
    first ``k`` characters. ``vocabulary`` is a tokenizer file of the
    byte-level BPE kind that every worker can read, by default
    ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR``. Null and empty texts
    have no tokens. Repeated rows stay; other columns are ignored.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = counter(vocabulary).__getitem__
        for batch in batches:
            texts = pc.fill_null(batch.column("text"), "")
            sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
            ends = np.cumsum(sizes)
            low = 0
            while low < len(texts):
                high = max(low + 1, int(np.searchsorted(ends, ends[low] - sizes[low] + BATCH_CHARS, "right")))
                each = [np.cumsum(np.frombuffer(b"".join(map(steps, _PART.findall(t))), np.int16), dtype=np.int32) for t in texts[low:high].to_pylist()]
                lengths = np.array([len(e) for e in each])
                counts = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)), pa.array(np.concatenate(each)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[low:high], pa.array(sizes[low:high]), pa.array([int(e[-1]) if len(e) else 0 for e in each], pa.int64()), counts],
                    ["doc_id", "n_bytes", "n_tokens", "prefix_tokens"],
                )
                low = high

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_bytes long, n_tokens long, prefix_tokens array<int>")


def longest_prefix(prefix_tokens: Column | str, budget: int) -> Column:
    """Characters of the longest prefix that has at most ``budget`` tokens."""
    fits = F.transform(prefix_tokens, lambda n, k: F.when(n <= budget, k + 1))
    return F.coalesce(F.array_max(fits), F.lit(0))
