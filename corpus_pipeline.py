"""Prepare a text corpus for training: from raw documents to token ids.

Each stage takes the documents that the one before it kept, as a written table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.llm import bpe_codec, line_dedup, minhash_join, mixing, quality_outliers
from meteoflow.llm.common import set_aside, written
from meteoflow.session import work_dir


def _only(docs: DataFrame, chosen: DataFrame, key: str) -> DataFrame:
    """The rows of ``docs`` whose ``key`` is in ``chosen``, without it."""
    return docs.join(chosen.select(key).distinct().hint("shuffle_hash"), key, "left_semi").drop(key)


def drop_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules.

    Each row is judged by what it holds, also one without a doc_id or one that shares its doc_id with another text.
    """
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in ("lang", "source", "text")]
    rows = docs.withColumn("_row", F.sha2(F.concat_ws("\1", *parts), 256))
    return _only(rows, quality_outliers.judge(rows, key="_row").where("kept"), "_row")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that many of them share."""
    out = line_dedup.drop_shared_lines(docs)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near-duplicates, that of the smallest doc_id.

    Rows are numbered first, so that repeated rows are copies like any other and rows without a doc_id take part.
    """
    rows = written(spark, docs.withColumn("_row", F.monotonically_increasing_id()))
    groups = minhash_join.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text")).withColumnRenamed("doc_id", "_row")
    first = F.min_by("_row", F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("_row")
    return _only(rows, groups.join(rows.select("_row", "doc_id"), "_row").groupBy("component_id").agg(first), "_row")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents drawn for the target mix of sources, languages and topics.

    Each is stored once, with n_reads: how often training has to read it for the mix to hold.
    """
    docs, named = set_aside(docs, "doc_id", "text", *mixing.DIMENSIONS)
    return named(mixing.mix(docs).where("sampled").select(*docs.columns, "n_reads"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document in place of its text."""
    return bpe_codec.encode_documents(docs).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", drop_poor_texts),
    ("line dedup", drop_shared_lines),
    ("near-duplicates", keep_one_of_near_copies),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the table ``documents`` and return what the last one gives."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{work_dir(spark)}/pipeline-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES[:-1]):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return STAGES[-1][1](spark, docs, sf_dir)
