"""Packing remembers few words, whatever the number of different ones, and encodes those in use once."""

import os
from types import SimpleNamespace

import corpus_pipeline
from tablescope.llm.packing import WordIds


class Counting:
    """Stands in for a tokenizer and counts the words that it is given."""

    encoded = 0

    def encode_batch_fast(self, words, add_special_tokens):
        self.encoded += len(words)
        return [SimpleNamespace(ids=[7])] * len(words)


def test_words_in_use_stay_and_others_go():
    known = WordIds.__new__(WordIds)
    known.tokenizer, known.most = Counting(), corpus_pipeline.HELD_WORDS
    common = {f"common{k}" for k in range(1_000)}
    for part in range(50):
        rare = {f"rare{part}-{k}" for k in range(10_000)}
        known.learn(common | rare)
        assert common | rare <= known.keys()
    assert len(known) <= 300_000
    assert known.tokenizer.encoded == 1_000 + 50 * 10_000


class Watched:
    """Passes texts on to a tokenizer and keeps them."""

    def __init__(self, tokenizer):
        self.tokenizer, self.texts = tokenizer, []

    def encode_batch_fast(self, texts, add_special_tokens):
        self.texts += texts
        return self.tokenizer.encode_batch_fast(texts, add_special_tokens=add_special_tokens)


def test_words_are_encoded_together_and_without_their_marks():
    known = WordIds(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    plain, known.tokenizer = known.tokenizer, Watched(known.tokenizer)
    letters = {f"{a}{b}{end}" for a in ("stone", "Straße", "été") for b in "abcdefghij" for end in ("", "n")}
    # Made-up words at which splitting or lower-casing does something unusual.
    odd = {"Sİ,", "İ", "don't,", "a(,", "x5,", "e\u0301,", "\u0958,", "ΣΑΣ,", "a<|endoftext|>,", "ŉ,", "a\xa0b,", "'s", "中,", "", "...,", "a...b", "ª,"}
    words = letters | {f"{word}{mark}" for word in letters for mark in (",", ".", "?!")} | odd
    known.learn(words)
    seen = " ".join(known.tokenizer.texts).split(" ")
    assert all(seen.count(word) == 1 for word in letters) and not any(f"{word}," in seen for word in letters)
    assert len(known.tokenizer.texts) < len(letters)
    for word in words:
        assert known[word] == b"".join(k.to_bytes(4, "little") for k in plain.encode(word, add_special_tokens=False).ids)
