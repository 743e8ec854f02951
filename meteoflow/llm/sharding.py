"""Weighted rendezvous hashing: every record ranks the shards by its own hashes and joins the first.

A shard added later takes records only into itself, since the order of the others stays.
All of it is column arithmetic; texts are read for their size and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Records of a shard are numbered within this many hash buckets, and the buckets one after another.
BUCKETS = 1024


def shard_of(key: str, weights: list[float]) -> Column:
    """The shard (0 on) of a record by its key, picked with chances in proportion to ``weights``.

    Each shard draws -ln(u) / weight for the key and the least draw wins, ties going to the smaller
    number. A null key is a key like any other; a weight of 0 takes nothing.
    """
    draws = [
        f"struct(-ln((shiftrightunsigned(xxhash64(`{key}`, {i}), 11) + 0.5D) / 9007199254740992D) / {w!r}D as draw, {i} as shard)"
        for i, w in enumerate(weights) if w > 0
    ]
    if not draws:
        raise ValueError("no shard has a weight over 0")
    return F.expr(f"array_min(array({', '.join(draws)})).shard")


def with_slots(df: DataFrame, shard: str, key: str, slot: str = "slot", buckets: int = BUCKETS) -> DataFrame:
    """Number the rows of each shard from 0 without gaps.

    Rows are numbered inside hash buckets of the key, and each bucket starts where the one before
    it ends, so no task sorts a whole shard. Rows that repeat a key are spread by their other columns.
    """
    spread = df.withColumn("_bucket", F.pmod(F.xxhash64(*df.columns), F.lit(buckets)).cast("int"))
    ends = Window.partitionBy(shard).orderBy("_bucket")
    starts = (
        spread.groupBy(shard, "_bucket").agg(F.count("*").alias("_n"))
        .select(shard, "_bucket", (F.sum("_n").over(ends) - F.col("_n")).alias("_start"))
    )
    inside = Window.partitionBy(shard, "_bucket").orderBy(key)
    return (
        spread.withColumn("_at", F.row_number().over(inside) - 1)
        .join(starts, [shard, "_bucket"])
        .withColumn(slot, (F.col("_start") + F.col("_at")).cast("long"))
        .drop("_bucket", "_start", "_at")
    )


def assign_shards(docs: DataFrame, weights: list[float], key: str = "doc_id", text: str = "text",
                  added_weight: float = 1.0) -> DataFrame:
    """One row per document: key, size, text_crc32, shard, slot and the shard with one more shard.

    ``size`` counts the UTF-8 bytes of the text (null: none) plus 8 for the key. ``grown_shard`` is
    where the record goes when a shard of ``added_weight`` is appended. Repeated rows each get a slot.
    """
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    placed = docs.select(F.col(key), (F.octet_length(body) + 8).cast("long").alias("size"), F.crc32(body).alias("text_crc32"))
    placed = placed.withColumn("shard", shard_of(key, weights)).withColumn("grown_shard", shard_of(key, [*weights, added_weight]))
    return with_slots(placed, "shard", key)
