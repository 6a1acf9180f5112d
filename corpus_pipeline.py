"""From a table of raw documents to packed training sequences, stage by stage.

Each stage reads what the one before it wrote. All but the last return the columns
of ``documents`` and keep every document that they have no reason to reject.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.llm.mixing import mix_sources
from tablescope.llm.packing import pack_documents
from tablescope.llm.quality import quality_scores
from tablescope.llm.queries import MIX_WEIGHTS, with_domain
from tablescope.llm.repeated_passages import remove_repeated_passages
from tablescope.llm.shingle_join import similar_groups
from tablescope.session import fresh_dir

#: Share of the cleaned tokens that the mix keeps: sources far above their weight lose some.
KEPT_SHARE = 0.9
#: Words that a worker remembers while packing: few, since its memory is still taken by the stages before.
HELD_WORDS = 300_000


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    scores = quality_scores(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet"))
    return docs.join(scores.where("predicted = 0").select("doc_id"), "doc_id", "left_anti")


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id, and one row of it."""
    kept = docs.join(similar_groups(docs).where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti")
    return kept.withColumn("_version", F.xxhash64("text")).dropDuplicates(["doc_id", "_version"]).drop("_version")


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that stand in earlier ones; those left without a word go."""
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    cut = remove_repeated_passages(docs, keep=others).where("n_removed = 0 or n_removed < n_words")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the proportions wanted, each at most once."""
    return mix_sources(with_domain(docs), ["domain", "lang", "source"], KEPT_SHARE, 1, MIX_WEIGHTS).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_documents(docs, held_words=HELD_WORDS)


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_distinct),
    ("substring dedup", cut_repeats),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written to the shared folder and read again."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        folder = fresh_dir(spark, "corpus_pipeline", name.replace(" ", "_"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
