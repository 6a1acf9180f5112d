"""The operators with their usual parameters, over the tables of a folder."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.llm.byte_bpe import decode_ids, encode_texts
from tablescope.llm.filter_audit import audit_filters
from tablescope.llm.labels import held_out
from tablescope.llm.mixing import mix_sources
from tablescope.llm.packing import pack_documents
from tablescope.llm.quality import quality_scores
from tablescope.llm.repeated_passages import remove_repeated_passages
from tablescope.llm.shingle_join import similar_groups
from tablescope.llm.token_counts import prefix_token_counts
from tablescope.llm.toxicity import toxicity_scores
from tablescope.llm.vector_codes import compress_vectors, with_group_total
from tablescope.llm.vector_search import search
from tablescope.session import checkpoint_dir

#: Tokens that a training sequence can hold, for ``token_counts``.
SEQUENCE_TOKENS = 1024
#: Weights of the training mix; what isn't named has weight 1.
MIX_WEIGHTS = {"domain": {"long": 2.0}, "lang": {"en": 2.0}}
MIX_SHARE, MIX_EPOCHS = 0.8, 2


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages that stand earlier."""
    cut = remove_repeated_passages(_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_words", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return similar_groups(_table(spark, folder, "documents"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens, and whether they exceed a training sequence."""
    counted = prefix_token_counts(_table(spark, folder, "documents"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > SEQUENCE_TOKENS).alias("over_limit"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_documents(_table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score."""
    scored = toxicity_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score."""
    scored = quality_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    return search(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def with_domain(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_tokens``, about four bytes each, and ``domain``: ``long`` from 1,000 tokens on, else ``short``."""
    counted = docs.withColumn("n_tokens", F.ceil(F.coalesce(F.octet_length("text"), F.lit(0)) / 4))
    return counted.withColumn("domain", F.when(F.col("n_tokens") >= 1000, "long").otherwise("short"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a training mix, as often as they are to be read."""
    docs = with_domain(_table(spark, folder, "documents"))
    return mix_sources(docs, ["domain", "lang", "source"], MIX_SHARE, MIX_EPOCHS, MIX_WEIGHTS)


def encoded_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Checksums of every document's token ids and of what they decode to."""
    return decode_ids(encode_texts(_table(spark, folder, "documents"))).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("content", 256).alias("decoded_sha256")
    )


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's code, its error, and the error of all vectors of its label."""
    checkpoint_dir(spark)
    codes, books = compress_vectors(_table(spark, folder, "embeddings"), keep=["label"])
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    summed = with_group_total(codes.checkpoint(), "label", "error", "label_error")
    return summed.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def filter_orders(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five filters removes from every source, for each order of them."""
    return audit_filters(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
