"""One function per job, taking ``(spark, data_dir)``; the operators do the work."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm import language, quality
from wardflow.llm.credentials import found_secrets
from wardflow.llm.decontamination import benchmark_overlaps
from wardflow.llm.hosts import judged_urls
from wardflow.llm.lines import repeated_lines
from wardflow.llm.mixing import mixing_plan, repetitions, word_count
from wardflow.llm.passages import without_repeats
from wardflow.llm.sharding import shard_listing
from wardflow.llm.simhash import near_duplicates
from wardflow.llm.tables import read_table
from wardflow.llm.vectors import nearest_neighbours


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain passages of a benchmark, with the items and the spans."""
    return benchmark_overlaps(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint, in hex, and its group of near-duplicates."""
    groups = near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=4, radius=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes, repetitions counted."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    taken = repetitions(docs, mixing_plan(docs))
    size = word_count(F.col("row.text"))
    return taken.select("row.doc_id", size.alias("size"), "plan.source_size", "plan.target",
                        (size * F.col("repeats")).alias("taken"), "row.source", "repeats")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document among eight shards, and its shard among nine."""
    return shard_listing(read_table(spark, data_dir, "documents"), shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def crc_remainder(key: str, divisor: int) -> Column:
    """Checksum of an id's text, modulo ``divisor``: splits rows into fixed folds; null ids go to fold 0."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % divisor, F.lit(0))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that a document is good, by a compression classifier that never saw fold 0."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    model = quality.train(docs.where(crc_remainder("doc_id", 5) != 0), labels)
    return docs.select("doc_id", (crc_remainder("doc_id", 5) == 0).alias("held_out"),
                       quality.quality_score(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by its host's reputation."""
    return judged_urls(read_table(spark, data_dir, "pages"), read_table(spark, data_dir, "labels"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, by a network that never saw fold 2."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    fold = crc_remainder("doc_id", 4)
    network = language.train(docs.where(fold != 2))
    return docs.select("doc_id", (fold == 2).alias("held_out"), language.language_of(F.col("text"), network).alias("p")).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of every document that repeat or nearly repeat one elsewhere."""
    return repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that occur more than once."""
    cut = without_repeats(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of every document, counted by kind and listed as ``kind:start:end``."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(F.filter("spans", lambda s: s.alone)).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
