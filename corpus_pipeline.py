"""From raw documents to training shards.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps;
``run`` writes every stage's result and reads it back as the next one's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm import language
from wardflow.llm.decontamination import benchmark_overlaps
from wardflow.llm.mixing import mixed
from wardflow.llm.sharding import sharded
from wardflow.llm.simhash import near_duplicates
from wardflow.llm.tables import read_table, staged


def whole_rows(docs: DataFrame) -> DataFrame:
    """Documents as one column ``row`` beside their key, so that added columns never clash with theirs."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       F.col("doc_id").alias("key_id"), F.xxhash64("text").alias("key_hash"))


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents without a letter, and those that fit no known language to four tenths.

    If no document names its language, none is known, and all that have a letter stay.
    """
    network = language.train(docs)
    if network is None:
        return docs.where(language.has_letter(F.col("text")))
    named = whole_rows(docs).withColumn("found", language.language_of(F.col("row.text"), network))
    return named.where((F.col("found.lang") != language.UNKNOWN) & (F.col("found.score") >= 0.4)).select("row.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of every group of near-duplicates, once."""
    groups = near_duplicates(docs, shingle_words=4, radius=4)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy("doc_id", "root").agg(
        F.min("text_hash").alias("hash")).drop("root")
    kept = whole_rows(docs).join(first, F.col("key_id").eqNullSafe(F.col("doc_id")) & (F.col("key_hash") == F.col("hash")), "left_semi")
    return kept.dropDuplicates(["key_id", "key_hash"]).select("row.*")


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark."""
    leaks = benchmark_overlaps(docs, read_table(spark, data_dir, "benchmark")).select("doc_id", "text_hash").distinct()
    return whole_rows(docs).join(
        leaks, F.col("key_id").eqNullSafe(F.col("doc_id")) & (F.col("key_hash") == F.col("text_hash")), "left_anti").select("row.*")


def weighted_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats or thins out the documents of each source to its target weight."""
    return mixed(docs)


def into_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Adds the shard of each document."""
    return sharded(docs, shards=8)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("decontamination", free_of_benchmarks),
    ("mix", weighted_mix),
    ("shards", into_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
