"""Corpus jobs over stored tables: each reads its table, applies one operator and returns its result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.llm import (bpe_codec, fill_middle, line_dedup, lm_scoring, minhash_join, mixing, permutation_index, quality_outliers,
                           quality_ranking, sharding, suffix_dedup, toxicity)

#: Shards that the corpus is dealt over, all of the same weight.
SHARDS = 24


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard, its place there, and its shard once there is one more."""
    placed = sharding.assign_shards(_table(spark, root, "documents"), [1.0] * SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def dedup_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines per document, how many it loses as shared, and a digest of what it keeps."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    docs = docs.withColumn("n_lines", F.expr("length(coalesce(text, '')) - length(replace(coalesce(text, ''), '\n', '')) + 1").cast("long"))
    out = line_dedup.drop_shared_lines(docs)
    return out.select("doc_id", "n_lines", F.col("_dropped").alias("n_dropped"), F.sha2("text", 256).alias("kept_sha256"))


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """Every document's weight in the mix, its keep probability, how often it is read and whether it is at all."""
    out = mixing.mix(_table(spark, root, "documents"))
    return out.select("doc_id", "source", "lang", "topic", "n_tokens", "weight", "keep_probability", "n_reads", "sampled")


def bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    out = bpe_codec.round_trip(_table(spark, root, "documents"))
    return out.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    out = quality_outliers.judge(_table(spark, root, "documents"))
    return out.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def _remainder(n: int) -> Column:
    """crc32 of the doc_id as text, modulo ``n``: deals documents into folds."""
    return F.crc32(F.col("doc_id").cast("string")) % n


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of two folds in three."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    labels = _table(spark, root, "labels").where(_remainder(3) != 1)
    scored = toxicity.score(docs, toxicity.fit(docs, labels))
    return scored.select("doc_id", (_remainder(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def lm_scores(spark: SparkSession, root: str) -> DataFrame:
    """Language-model and unigram score of every document, learned from nine folds in ten."""
    scored = lm_scoring.score(_table(spark, root, "documents"), _remainder(10) != 0)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors to every hundredth one."""
    return permutation_index.nearest_neighbours(_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates of every document; its smallest doc_id is kept."""
    found = minhash_join.near_duplicates(_table(spark, root, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def dedup_passages(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and runs that every document loses to earlier text, and a digest of what is left."""
    out = suffix_dedup.remove_repeats(_table(spark, root, "documents"))
    return out.select(
        "doc_id", (F.octet_length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from preferences between the labelled texts of two folds in three."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    labels = _table(spark, root, "labels").where(_remainder(3) != 1)
    scored = quality_ranking.score(docs, quality_ranking.fit(docs, labels))
    return scored.select("doc_id", (_remainder(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def fill_in_middle(spark: SparkSession, root: str) -> DataFrame:
    """How every document is rearranged for fill-in-the-middle training, with digests of the result and of the text restored from it."""
    out = fill_middle.fill_middle(_table(spark, root, "documents"))
    return out.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_middle.restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
