"""Words of whole texts as numpy arrays, straight from Arrow buffers.

A word is a maximal run of bytes other than space and the ASCII controls 9 to
13. Hashing all words of a slice of documents at once costs a few nanoseconds a
byte, so the operators built on words need no dictionary in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Documents are handled in slices of about this many bytes, which bounds memory.
SLICE_BYTES = 2 << 20

_rng = np.random.default_rng(20260110)
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BYTE = _rng.integers(0, 2**64, 256, np.uint64)
_BYTE_FOLDED = _BYTE.copy()
_BYTE_FOLDED[65:91] = _BYTE[97:123]
_BASE = 0x9E3779B97F4A7C15 | 5


class Words(NamedTuple):
    """Words of some documents: document ``d`` has words ``first[d]`` to ``first[d + 1]``."""

    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and each row's offsets in them; null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    held = column.buffers()[2]
    return np.frombuffer(held, np.uint8) if held else np.zeros(0, np.uint8), offsets


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Rows ``low`` to ``high`` with their bytes and offsets, at least one row at a time."""
    if not len(column):
        return
    data, offsets = text_buffer(column)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + limit, "right")) - 1)
        yield low, high, data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
        low = high


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


_BLOCK = 1 << 18
_UP, _DOWN = _powers(_BLOCK + 1)


def words_of(data: np.ndarray, offsets: np.ndarray, fold_case: bool = False) -> Words:
    """All words of the documents; ``fold_case`` makes A-Z hash as a-z."""
    inside = ~_SPACE[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(np.searchsorted(start, offsets), start, end, _word_hashes(data, start, end, _BYTE_FOLDED if fold_case else _BYTE))


def _word_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Polynomial hash of every word, from running sums over blocks of bytes."""
    out = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):
        base = start[i]
        j = int(np.searchsorted(end, base + _BLOCK, "right"))
        if j <= i:  # one word longer than a block
            total = np.uint64(0)
            for at in range(int(base), int(end[i]), _BLOCK):
                part = data[at : min(at + _BLOCK, end[i])]
                total = mix(total + (table[part] * _UP[: len(part)]).sum(keepdims=True))[0]
            out[i] = total
            i += 1
            continue
        block = data[base : end[j - 1]]
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(table[block] * _UP[: len(block)], out=sums[1:])
        low, high = start[i:j] - base, end[i:j] - base
        out[i:j] = (sums[high] - sums[low]) * _DOWN[low]
        i = j
    return mix(out)


_PLACE = _rng.integers(0, 2**64, 64, np.uint64) | np.uint64(1)


def gram_hashes(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every ``n`` consecutive words, also across documents."""
    if len(word_hashes) < n:
        return np.zeros(0, np.uint64)
    size = len(word_hashes) - n + 1
    total = word_hashes[:size] * _PLACE[0]
    for k in range(1, n):
        total += word_hashes[k : k + size] * _PLACE[k]
    return mix(total)


def span_hashes(word_hashes: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Hash of each span of ``length`` words from word ``start`` on."""
    up, down = _powers(len(word_hashes) + 1)
    sums = np.zeros(len(word_hashes) + 1, np.uint64)
    np.cumsum(word_hashes * up[:-1], out=sums[1:])
    return mix((sums[start + length] - sums[start]) * down[start] + length.astype(np.uint64))


def short_hash(word_hashes: np.ndarray) -> np.uint64:
    """Hash of a whole sequence of fewer than 64 words, distinct by its length."""
    n = len(word_hashes)
    return mix(np.array([(word_hashes * _PLACE[:n]).sum() + np.uint64(n)], np.uint64))[0]


def groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """One table for each run of rows equal in ``key``, from batches sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
        if held and held[-1].column(key)[-1].as_py() != values[0]:
            yield pa.Table.from_batches(held)
            held = []
        for low, high in zip(cuts[:-1], cuts[1:]):
            held.append(batch.slice(low, high - low))
            if high < len(values):
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)


def binary_list(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Rows of a list column, from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))
