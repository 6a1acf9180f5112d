"""Token ids against the tiktoken library, and back to the same bytes."""

import base64
import os
import random

import numpy as np
import tiktoken

from tablescope.llm.byte_bpe import decode_ids, encode_texts, token_spans

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SCHEMA = "doc_id long, text string, ids string"


def _library():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_library_and_decode_to_the_text(spark):
    pick = random.Random(3)
    pool = ["a", "the", " ", "  ", "\n", "\t", "'", "'s", ".", ",", "!", "ß", "é", "中文", "😀", "12", "\x85", "\xa0", "　", "\x1c", "<|endoftext|>", "don't", "aaaa", "́", "X"]
    texts = [None, "", "word " * 50_000, "x" * 20_000, " " * 5_000, *("".join(pick.choices(pool, k=pick.randint(1, 12))) for _ in range(3_000))]
    docs = spark.createDataFrame([*((k, text, "clash") for k, text in enumerate(texts)), (5, texts[5], None), (None, "no id", None)], SCHEMA)
    library = _library()
    rows = decode_ids(encode_texts(docs)).collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        text = "no id" if row.doc_id is None else texts[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row.content) == text.encode()


def test_split_characters_belong_to_their_last_token(spark):
    docs = spark.createDataFrame([(1, "a 😀𓀀b", None), (2, "", None)], SCHEMA)
    encoded = encode_texts(docs)
    whole, empty = token_spans(encoded).orderBy("doc_id").collect()
    assert "".join(whole.texts) == "a 😀𓀀b" and "" in whole.texts
    for start, text in zip(whole.starts, whole.texts):
        assert "a 😀𓀀b"[start:].startswith(text)
    assert empty.starts == empty.texts == []
    cut = encoded.where("doc_id = 1").selectExpr("doc_id", "substring(ids, 1, 8) AS ids")
    assert token_spans(cut).first().texts[-1].endswith("�")
    assert "a 😀𓀀b".encode().startswith(bytes(decode_ids(cut).first().content))


def test_no_documents(spark):
    assert decode_ids(encode_texts(spark.createDataFrame([], SCHEMA))).collect() == []
