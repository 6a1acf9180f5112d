"""Documents that share most of their five-word shingles, with no link lost in a crowd.

Every document's set of distinct shingles gets 32 keys, each made of three
minimum hashes; documents meet in a tile where they have a key in common. In a
tile, documents are ordered by set size and compared only within the size band
that the similarity allows. Hashed bitmaps bound each overlap from above, and
the survivors' sorted sets are intersected exactly. Two sets of similarity 0.75
share no key with a probability of 2.4e-8, more similar ones far more rarely;
nothing that shares a key is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablescope.llm.components import connected_components
from tablescope.llm.text import binary_list, gram_hashes, groups, mix, short_hash, text_slices, words_of
from tablescope.session import checkpoint_dir

SHINGLE_WORDS = 5
KEYS, MINIMA = 32, 3
#: A larger crowd is cut into blocks, and each pair of blocks is a tile.
TILE_SHINGLES = 1_000_000

_rng = np.random.default_rng(7)
_TIMES = _rng.integers(0, 2**32, (KEYS * MINIMA, 1), np.uint32) | np.uint32(1)
_PLUS = _rng.integers(0, 2**32, (KEYS * MINIMA, 1), np.uint32)
_MINIMUM = _rng.integers(0, 2**64, (KEYS, MINIMA), np.uint64) | np.uint64(1)


def _sets(column: pa.Array, n_words: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingle hashes."""
    for _, _, data, offsets in text_slices(column):
        words = words_of(data, offsets, fold_case=True)
        grams = gram_hashes(words.hash, n_words)
        for low, high in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
            if high - low >= n_words:
                yield np.unique(grams[low : high - n_words + 1])
            elif high > low:
                yield np.array([short_hash(words.hash[low:high])], np.uint64)
            else:
                yield np.zeros(0, np.uint64)


def _keys(shingles: np.ndarray) -> np.ndarray:
    low = np.full(KEYS * MINIMA, 2**32 - 1, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 4096):
        np.minimum(low, (short[at : at + 4096] * _TIMES + _PLUS).min(axis=1), out=low)
    return mix((low.reshape(KEYS, MINIMA).astype(np.uint64) * _MINIMUM).sum(axis=1) + np.arange(KEYS, dtype=np.uint64))


def shingle_sets(docs: DataFrame, n_words: int = SHINGLE_WORDS) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles``, ``set_hash`` (16 bytes, null for an empty set), ``keys``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, hashes, keys = [], [], [np.zeros(0, np.uint64)]
            for shingles in _sets(batch.column("text"), n_words):
                sizes.append(len(shingles))
                spread = mix(shingles + np.uint64(sizes[-1]))
                hashes.append(spread.sum().tobytes() + mix(spread).sum().tobytes() if sizes[-1] else None)
                if sizes[-1]:
                    keys.append(_keys(shingles))
            each = np.where(np.array(sizes, np.int64) > 0, KEYS, 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(hashes, pa.binary()), binary_list(np.concatenate([[0], np.cumsum(each)]), np.concatenate(keys).view(np.int64))],
                ["doc_id", "n_shingles", "set_hash", "keys"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, set_hash binary, keys array<long>")


def tile_links(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """(smallest id, id) for each id linked, directly or through others, with a smaller one of this tile."""
    sizes = np.array([len(s) for s in sets])
    order = np.lexsort((ids, sizes))
    ids, sizes, sets = ids[order], sizes[order], [sets[k] for k in order]
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    distinct, shingle = np.unique(np.concatenate(sets), return_inverse=True)
    bits = 1 << min(16, max(6, int(sizes[-1]).bit_length()))
    table = np.zeros((len(ids), bits), bool)
    table[np.repeat(np.arange(len(ids)), sizes), (distinct & np.uint64(bits - 1)).astype(np.int64)[shingle]] = True
    maps = np.packbits(table, axis=1).view(np.uint64)
    del table
    group, marked = np.arange(len(ids)), np.zeros(len(distinct), bool)
    for i in range(len(ids) - 1):
        last = int(np.searchsorted(sizes, sizes[i] * 100 // percent, "right"))
        near = np.arange(i + 1, last)
        near = near[group[i + 1 : last] != group[i]]
        if not len(near):
            continue
        # Each bit that only one side has stands for at least one shingle that the other lacks.
        other = maps[near]
        most = np.minimum(sizes[i] - np.bitwise_count(maps[i] & ~other).sum(1, np.int64), sizes[near] - np.bitwise_count(other & ~maps[i]).sum(1, np.int64))
        near = near[(100 + percent) * most >= percent * (sizes[i] + sizes[near])]
        if not len(near):
            continue
        own = shingle[offsets[i] : offsets[i + 1]]
        marked[own] = True
        if len(near) > 8:
            low, high = near[0], near[-1] + 1
            common = np.add.reduceat(marked[shingle[offsets[low] : offsets[high]]], offsets[low:high] - offsets[low], dtype=np.int64)[near - low]
        else:
            common = np.array([np.count_nonzero(marked[shingle[offsets[k] : offsets[k + 1]]]) for k in near])
        marked[own] = False
        linked = near[(100 + percent) * common >= percent * (sizes[i] + sizes[near])]
        if len(linked):
            group[np.isin(group, group[linked])] = group[i]
    smallest = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(smallest, group, ids)
    return [(int(a), int(b)) for a, b in zip(smallest[group], ids) if a != b]


def _tiles(sets: DataFrame, percent: int) -> DataFrame:
    """``doc_id`` and ``tile`` for each set that shares a key with a different one."""
    # Counting crowds and finding their members read the same shuffled rows.
    keyed = sets.select("doc_id", "n_shingles", F.explode("keys").alias("key")).where("key is not null").repartition("key")
    halves = [F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), shift).bitwiseAND(2**32 - 1) for seed in range(2) for shift in (0, 32)]
    who = [F.sum(half).alias(f"who{k}") for k, half in enumerate(halves)]
    crowd = keyed.groupBy("key").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("total"), *who).where("n > 1")
    # Keys that bring the same documents together make the same tile; one of them will do.
    crowd = crowd.groupBy("n", "total", *(f"who{k}" for k in range(len(who)))).agg(F.min("key").alias("key")).select("key", "n", F.ceil(F.col("total") / TILE_SHINGLES).cast("int").alias("blocks"))
    band = F.floor(F.log(F.col("n_shingles")) / F.log(F.lit(100.0 / percent)) + 1e-9)
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    # Sets within the similarity lie in the same size band or the next one.
    banded = F.transform(F.array(band, band + 1), lambda near: F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda j: F.xxhash64("key", near, F.least(block, j), F.greatest(block, j))))
    # A crowd whose members all stand in one larger crowd brings nothing new together.
    largest = F.max(F.struct("n", "key")).over(Window.partitionBy("doc_id"))["key"]
    in_crowd = Window.partitionBy("key")
    met = keyed.join(crowd, "key").withColumn("largest", largest)
    met = met.withColumn("low", F.min("largest").over(in_crowd)).withColumn("high", F.max("largest").over(in_crowd)).where("low <> high or low = key")
    return met.select("doc_id", F.explode(F.when(F.col("blocks") == 1, F.array("key")).otherwise(F.flatten(banded))).alias("tile"))


def similar_groups(docs: DataFrame, n_words: int = SHINGLE_WORDS, percent: int = 75) -> DataFrame:
    """Per document ``doc_id``, ``n_shingles`` and ``component_id``.

    Two documents link when their sets' intersection is at least ``percent`` of
    the union; ``component_id`` is the smallest ``doc_id`` that links lead to.
    A text of fewer than ``n_words`` words is one shingle. Null, empty and blank
    texts have an empty set and link with nothing. Repeated rows stay rows;
    other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    sets = shingle_sets(docs, n_words).checkpoint()
    # Equal sets are one from here on, whatever their number.
    same = sets.where("set_hash is not null").groupBy("set_hash").agg(F.min("doc_id").alias("first_id"))
    first = sets.join(same, "set_hash").where("doc_id = first_id")
    tiles = _tiles(first, percent).groupBy("doc_id").agg(F.collect_set("tile").alias("tiles"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tiles = batch.column("tiles")
            for row, shingles in enumerate(_sets(batch.column("text"), n_words)):
                to = tiles[row].as_py()
                for at in range(0, len(to), 64):
                    some = to[at : at + 64]
                    yield pa.RecordBatch.from_arrays([pa.array(some, pa.int64()), pa.repeat(batch.column("doc_id")[row], len(some)), pa.repeat(pa.scalar(shingles.tobytes(), pa.binary()), len(some))], ["tile", "doc_id", "shingles"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in groups(batches, "tile"):
            sets = {}
            for doc_id, held in zip(tile.column("doc_id").to_pylist(), tile.column("shingles")):
                sets[doc_id] = np.frombuffer(held.as_buffer(), np.uint64)
            if found := tile_links(np.array(list(sets), np.int64), list(sets.values()), percent) if len(sets) > 1 else None:
                a, b = zip(*found)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    placed = docs.join(tiles, "doc_id").mapInArrow(place, "tile long, doc_id long, shingles binary")
    links = placed.repartition("tile").sortWithinPartitions("tile").mapInArrow(link, "a long, b long")
    components = connected_components(links.distinct()).withColumnRenamed("node", "first_id")
    return (
        sets.drop("keys").join(same, "set_hash", "left").join(components, "first_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "first_id", "doc_id").alias("component_id"))
    )
