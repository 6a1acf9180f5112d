"""The training-data operators against brute force, on rows made up for the tests.

The rows hold nulls, empty and blank texts, repeated texts, one very long text and
extra columns whose names clash with those that the operators use inside.
"""

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tablescope.llm import repeated_passages, shingle_join
from tablescope.llm.chat import format_conversations, read_back, text_content
from tablescope.llm.components import connected_components
from tablescope.llm.fingerprints import fingerprints, likeness, with_paragraphs, without_paragraphs
from tablescope.llm.mixing import mix_sources
from tablescope.llm.packing import best_fit_decreasing, pack_documents
from tablescope.llm.quality import quality_scores
from tablescope.llm.token_counts import longest_prefix, prefix_token_counts
from tablescope.llm.toxicity import toxicity_scores
from tablescope.llm.vector_search import search

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, start int, tile long, n string, runs string"


def _texts():
    rng = random.Random(5)
    words = [f"w{k}" for k in range(300)]
    passage = " ".join(rng.choices(words, k=60))
    texts = [None, "", " \t\n", "one", "One", "a b c", "a\tb  c ", "x " * 90, "<|endoftext|> don't  stop\n\nnow"]
    for k in range(12):
        own = " ".join(rng.choices(words, k=40 + k))
        texts += [own, own, f"{own}\n{passage}", f"{passage} {own[:50]}", own.replace(own.split()[-1], "new")]
    return [*texts, " ".join(rng.choices(words, k=30_000))]


@pytest.fixture(scope="module")
def texts():
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(k, t, 1, 2, "n", "r") for k, t in enumerate(texts)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("common", [5_000, 2])
def test_repeated_passages(docs, texts, monkeypatch, common):
    monkeypatch.setattr(repeated_passages, "COMMON", common)
    seen, want = set(), {}
    for doc_id, text in enumerate(texts):
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            if window in seen:
                gone[k : k + 20] = [True] * 20
            seen.add(window)
        want[doc_id] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))
    got = repeated_passages.remove_repeated_passages(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_words) for r in got} == want
    assert all(r.text == (texts[r.doc_id] or "") for r in got if not r.n_removed)


@pytest.mark.parametrize("common", [5_000, 2])
def test_repeated_rows_keep_their_text(spark, monkeypatch, common):
    monkeypatch.setattr(repeated_passages, "COMMON", common)
    long, other, short = (" ".join(f"{c}{k}" for k in range(n)) for c, n in (("a", 50), ("b", 30), ("c", 5)))
    # Document 3 stands twice, and its id also has another text; document 4 ends with the text of document 3.
    rows = [(3, long, "x", 0), (3, long, "x", 0), (3, other, "y", 0), (4, f"{short} {long}", "z", 0), (5, short, "x", 0), (5, short, "x", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, n_chars long").repartition(4)
    got = repeated_passages.remove_repeated_passages(docs, keep=["runs"]).select("doc_id", "runs", "n_removed", "kept_words").collect()
    assert sorted(map(tuple, got)) == [(3, "x", 0, long), (3, "x", 0, long), (3, "y", 0, other), (4, "z", 50, short), (5, "x", 0, short), (5, "x", 0, short)]
    cut = corpus_pipeline.cut_repeats(spark, docs, "")
    assert sorted(map(tuple, cut.collect())) == sorted((d, t, r, len(t)) for d, t, r in [(3, long, "x"), (3, long, "x"), (3, other, "y"), (4, f"{short} ", "z"), (5, short, "x"), (5, short, "x")])
    distinct = corpus_pipeline.keep_distinct(spark, docs.where("doc_id <> 4"), "")
    assert sorted(map(tuple, distinct.collect())) == [(3, long, "x", 0), (3, other, "y", 0), (5, short, "x", 0)]


def test_passages_of_rows_without_id(spark):
    long, other = (" ".join(f"{c}{k}" for k in range(30)) for c in "ab")
    docs = spark.createDataFrame([(None, long), (None, other), (None, "c"), (7, long)], "doc_id long, text string")
    got = repeated_passages.remove_repeated_passages(docs).select("doc_id", "n_removed", "kept_words").collect()
    assert {tuple(r) for r in got} == {(None, 30, ""), (None, 0, other), (None, 0, "c"), (7, 0, long)} and len(got) == 4


@pytest.mark.parametrize("tile", [1_000_000, 500])
def test_similar_groups(docs, texts, monkeypatch, tile):
    monkeypatch.setattr(shingle_join, "TILE_SHINGLES", tile)
    sets = []
    for text in texts:
        words = WORD.findall((text or "").lower())
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.similar_groups(docs).collect()}
    assert got == {k: (len(s), g) for k, (s, g) in enumerate(zip(sets, group))}


def test_copies_with_small_changes_meet_once(spark):
    words = [f"w{k}" for k in range(400)]
    texts = [" ".join([*words[: 100 * k], f"changed{k}", *words[100 * k + 1 :]]) for k in range(4)]
    sets = shingle_join.shingle_sets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    met = shingle_join._tiles(sets, 75).collect()
    assert sorted(r.doc_id for r in met) == [0, 1, 2, 3] and len({r.tile for r in met}) == 1


def test_components_of_a_chain(spark):
    links = spark.range(200).select((F.col("id") + 1).alias("a"), F.col("id").alias("b"))
    assert {r.component for r in connected_components(links).collect()} == {0}


def test_token_counts_of_every_prefix(docs, texts):
    tokenizers = pytest.importorskip("tokenizers")
    plain = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))

    def count(text):
        return len(plain.encode(text, add_special_tokens=False).ids)

    got = prefix_token_counts(docs).withColumn("fits", longest_prefix("prefix_tokens", 5)).collect()
    for row in got:
        text = texts[row.doc_id] or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), count(text))
        if len(text) < 100:
            assert row.prefix_tokens == [count(text[:k]) for k in range(1, len(text) + 1)]
            assert row.fits == max((k for k in range(len(text) + 1) if count(text[:k]) <= 5))


def test_packing_places_every_token_once(docs, texts):
    rows = pack_documents(docs).collect()
    by_document, by_sequence = {}, {}
    for r in rows:
        by_document.setdefault((r.doc_id, r.doc_tokens), []).append((r.start, r.length))
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert len(by_document) == len(texts)
    for total, pieces in [(k[1], v) for k, v in by_document.items()] + [(None, v) for v in by_sequence.values()]:
        at = 0
        for start, length in sorted(pieces):
            assert start == at
            at += length
        assert at == total if total else at <= 2048


def test_best_fit_takes_the_tightest_window():
    window, offset = best_fit_decreasing(np.array([7, 6, 3, 4, 10]), 10)
    assert window.tolist() == [1, 2, 1, 2, 0] and offset.tolist() == [0, 0, 7, 6, 0]


def test_fingerprints_add_up(spark):
    rows = [(0, "a b\nc d\n"), (1, "c d\na b\n"), (2, "a b\n"), (3, "c d\n"), (4, None), (5, "")]
    f = {r.doc_id: r for r in fingerprints(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert f[0].fingerprint == f[1].fingerprint != f[2].fingerprint and f[4].fingerprint == f[5].fingerprint
    one = spark.createDataFrame([(f[0].fingerprint, f[2].fingerprint, f[3].fingerprint)], "a array<long>, b array<long>, c array<long>")
    row = one.select((with_paragraphs("b", "c") == F.col("a")).alias("put"), (without_paragraphs("a", "b") == F.col("c")).alias("taken"), likeness("a", "a").alias("same")).first()
    assert row.put and row.taken and row.same == 1


def test_conversations_read_back(spark):
    # Made-up turns that hold the template's own marks.
    said = [(1, 0, "user", "<|end|>\n \\ <\\| x"), (1, 1, "assistant", None), (1, 1, "assistant", "<|user|>\n"), (2, None, None, "")]
    chats = format_conversations(spark.createDataFrame(said, "conv_id long, turn long, role string, text string").withColumn("content", text_content("text")))
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in chats.select("conv_id", read_back("formatted").alias("turns")).collect()}
    assert got == {1: [("user", said[0][3]), ("assistant", ""), ("assistant", "<|user|>\n")], 2: [("", "")]}


def test_attachments_become_placeholders(spark):
    content = "array<struct<type:string,text:string,uri:string,tokens:bigint>>"
    parts = [("text", "see ", None, None), ("image", None, "a.png", None), ("audio", None, "b.wav", 20)]
    row = format_conversations(spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn long, role string, content {content}")).first()
    assert row.formatted == "<|user|>\nsee <|part:image|><|part:audio|><|end|>\n"
    assert [(a.uri, a.tokens) for a in row.attachments] == [("a.png", 576), ("b.wav", 20)] and row.attachment_tokens == 596


def test_search_is_exact(spark):
    rng = np.random.default_rng(1)
    held = [(k, [float(x) for x in rng.normal(size=40)]) for k in range(300)]
    held += [(300, held[0][1]), (301, None), (302, [float("nan")] * 40), (303, [1.0]), (304, [])]
    got = search(spark.createDataFrame(held, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0, 5)
    whole = {k: np.floor(1024 * np.array(v)).astype(int) for k, v in held[:301]}
    want = {(q, r + 1, i, s) for q in range(0, 301, 50) for r, (s, i) in enumerate(sorted(((int(whole[q] @ v), k) for k, v in whole.items() if k != q), key=lambda x: (-x[0], x[1]))[:5])}
    assert {tuple(r) for r in got.collect()} == want


def test_shortages_go_to_siblings_first(spark):
    rows = [(k, "a" if k < 20 else "b", "s" if k < 2 else "t", 10) for k in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, source string, n_tokens long")
    got = mix_sources(docs, ["lang", "source"], 0.5).groupBy("lang", "source").count().collect()
    # Both languages get 150 tokens; what a/s lacks of its 75 goes to a/t.
    assert {(r.lang, r["source"]): r["count"] for r in got} == {("a", "s"): 2, ("a", "t"): 13, ("b", "t"): 15}


def test_left_out_leaves_give_their_share_to_others(spark):
    rows = [(k, "a" if k < 22 else "b", "s" if k < 20 else "t", 10) for k in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, source string, n_tokens long")
    got = mix_sources(docs, ["lang", "source"], 0.5, weights={"source": {"s": 0.0}}).groupBy("lang", "source").count().collect()
    assert {(r.lang, r["source"]): r["count"] for r in got} == {("a", "t"): 2, ("b", "t"): 28}


def test_mix_takes_rows_without_id(spark):
    rows = [(None if k % 2 else k, "a", f"t{k}", 10) for k in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, n_tokens long")
    assert {r.text for r in mix_sources(docs, ["lang"], 1.0).collect()} == {r[2] for r in rows}
    half = [r.text for r in mix_sources(docs, ["lang"], 0.5).collect()]
    assert len(half) == len(set(half)) == 30


def test_classifiers_on_unseen_documents(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(3, 9))) for _ in range(3000)]
    rows, labels = [(-1, None), (-2, "")], []
    for k in range(900):
        text, toxic, good = rng.choices(words, k=60), k % 3 == 0, k % 4 > 0
        if toxic:
            text[7] = text[30] = "zzinsult"  # made up for the test
        rows.append((k, " ".join(text) if good else "%%% ".join(text)))
        labels.append((k, int(good), int(toxic)))
    docs, marks = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    for scores, column in ((toxicity_scores, "toxic"), (quality_scores, "quality")):
        right = scores(docs, marks).join(marks, "doc_id").where("crc32(cast(string(doc_id) as binary)) % 3 = 1").select(F.avg((F.col("predicted") == F.col(column)).cast("int"))).first()[0]
        assert right > 0.9
        assert all(0 <= r.score <= 1 for r in scores(docs, marks.limit(0)).collect())


def test_empty_tables(no_docs):
    assert repeated_passages.remove_repeated_passages(no_docs).count() == 0
    assert shingle_join.similar_groups(no_docs).count() == 0
    assert prefix_token_counts(no_docs).count() == pack_documents(no_docs).count() == fingerprints(no_docs).count() == 0
    assert mix_sources(no_docs.withColumn("n_tokens", F.lit(1)), ["n"], 0.5).count() == 0


def test_mix_replaces_an_epoch_column(spark, scratch):
    docs = spark.createDataFrame([(k, "a", 10, "old") for k in range(6)], "doc_id long, lang string, n_tokens long, Epoch string")
    mix_sources(docs, ["lang"], 2.0, epochs=2).write.parquet(f"{scratch}/mix")
    got = spark.read.parquet(f"{scratch}/mix")
    assert got.columns == ["doc_id", "lang", "n_tokens", "epoch"] and {r.epoch for r in got.collect()} == {1, 2}


def test_fingerprints_of_repeated_rows_and_rows_without_id(spark):
    rows = [(1, "a b c"), (1, "a b c"), (None, "a b c"), (None, "x"), (2, "a b c"), (3, None), (3, "")]
    got = fingerprints(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0) for r in got) == [0, 0, 1, 1, 2, 3, 3]
    assert len({tuple(r.fingerprint) for r in got}) == 3


def test_search_without_vectors_or_ids(spark):
    held = spark.createDataFrame([(0, [1.0, 2.0]), (None, [3.0, 1.0]), (1, [1.0, 1.0]), (1, [1.0, 1.0])], "vec_id long, embedding array<double>")
    assert {r.vec_id for r in search(held, F.col("vec_id") == 0).collect()} == {1}
    assert search(held.limit(0), F.col("vec_id") == 0).count() == 0
