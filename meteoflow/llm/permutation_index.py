"""Approximate nearest neighbours through a permutation index.

A vector is represented by its nearest pivots in order. Vectors are dealt into blocks; in each,
pivots have inverted files of the vectors they are near to. A query adds up its pivots' files,
which ranks the block by Spearman's footrule, and the best share is ranked again by true distance.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoflow.llm.common import map_batches, written

#: Pivots of each length of vectors (chosen by id hash) and how many of them represent a vector.
PIVOTS, NEAREST = 128, 64
#: Share of a block, and least number of its vectors, whose true distance is taken.
RERANKED, LEAST = 0.2, 1_000
#: Vectors and queries that meet in one task.
BLOCK, QUERY_BLOCK = 10_000, 20_000


def usable(vector: list | None) -> bool:
    """Whether a vector has only finite components, not all of them 0."""
    return bool(vector) and None not in vector and all(map(math.isfinite, vector)) and any(vector)


def index(vectors: DataFrame, pivots: int = PIVOTS, nearest: int = NEAREST) -> DataFrame:
    """(vec_id, vector, size, near): usable vectors with the numbers of their nearest pivots in order.

    Vectors that are null, zero or not finite are left out, and so are rows without an id. Every length of
    vectors has pivots of its own, at most ``pivots``: few enough to gather, as a model's vectors share a length.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).where("vec_id IS NOT NULL")
    fair = rows.where("size(vector) > 0 AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity')) AND exists(vector, x -> x <> 0)")
    fair = fair.withColumn("size", F.size("vector"))
    hashed = fair.withColumn("hash", F.xxhash64("vec_id"))
    least = hashed.groupBy("size", F.pmod("hash", F.lit(pivots)).alias("slot")).agg(F.min("hash").alias("hash")).drop("slot")
    samples: dict[int, dict[int, list]] = {}
    for r in sorted(hashed.join(F.broadcast(least), ["size", "hash"]).select("size", "hash", "vector").collect()):
        samples.setdefault(r.size, {}).setdefault(r.hash, r.vector)
    samples = {size: np.array(list(found.values()), float) for size, found in samples.items()}

    def order(batch: pa.RecordBatch) -> dict:
        sizes, near = batch["size"].to_numpy(), np.empty(batch.num_rows, object)
        for size in np.unique(sizes):
            at, sample = np.flatnonzero(sizes == size), samples[size]
            x = batch["vector"].take(pa.array(at)).flatten().to_numpy().reshape(-1, size)
            far = (sample**2).sum(1) - 2 * x @ sample.T
            near[at] = [r.tobytes() for r in np.argsort(far, axis=1, kind="stable")[:, :nearest].astype(np.uint8)]
        return {"vec_id": batch["vec_id"], "vector": batch["vector"], "size": batch["size"], "near": near.tolist()}

    return map_batches(fair, order, "vec_id long, vector array<double>, size int, near binary")


def _search(k: int, nearest: int, share: float, least: int):
    def search(block: pa.Table, queries: pa.Table) -> pa.Table:
        schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])
        if not block.num_rows or not queries.num_rows:
            return schema.empty_table()
        ids, x = block["vec_id"].to_numpy(), np.array(block["vector"].to_pylist(), float)
        near = np.array([np.frombuffer(b, np.uint8) for b in block["near"].to_pylist()])
        depth = near.shape[1]
        row, pivot = np.repeat(np.arange(len(ids)), depth), near.ravel()
        order = np.argsort(pivot, kind="stable")
        ends = np.searchsorted(pivot[order], np.arange(257))
        posted, rank = row[order], np.tile(np.arange(depth), len(ids))[order]
        wanted = min(len(ids), max(least, math.ceil(share * len(ids))))
        out = []
        for q, v, own in zip(queries["vec_id"].to_pylist(), queries["vector"].to_pylist(), queries["near"].to_pylist()):
            # footrule = constant - 2 * sum over shared pivots of (depth - the later of both ranks)
            shared = np.zeros(len(ids), np.int64)
            if wanted < len(ids):
                for r, p in enumerate(own):
                    files = slice(ends[p], ends[p + 1])
                    shared[posted[files]] += depth - np.maximum(rank[files], r)
                best = np.argpartition(-shared, wanted - 1)[:wanted]
            else:
                best = np.arange(len(ids))
            best = best[ids[best] != q]
            score = np.sqrt(((x[best] - np.array(v)) ** 2).sum(1))
            first = np.lexsort((ids[best], score))[:k]
            out.append((np.full(len(first), q), ids[best][first], score[first]))
        return pa.table([np.concatenate(c) for c in zip(*out)], schema=schema)

    return search


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, pivots: int = PIVOTS, nearest: int = NEAREST,
                       share: float = RERANKED, least: int = LEAST, block: int = BLOCK) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest found to each row where ``is_query`` holds.

    Ranks start at 1 and ties go to the smaller id. Queries meet every block of vectors of their own length,
    and each meeting returns ``k`` rows. ``vec_id`` is expected to be unique.
    """
    indexed = written(vectors.sparkSession, index(vectors, pivots, nearest))
    n, q = indexed.select(F.count("*"), F.count_if(is_query)).first()
    blocks, groups = max(1, math.ceil(n / block)), max(1, math.ceil(q / QUERY_BLOCK))
    deal = lambda seed, count: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    stored = indexed.withColumn("b", deal(1, blocks)).withColumn("g", every(groups))
    asked = indexed.where(is_query).withColumn("g", deal(2, groups)).withColumn("b", every(blocks))
    found = stored.groupBy("size", "b", "g").cogroup(asked.groupBy("size", "b", "g")).applyInArrow(
        _search(k, nearest, share, least), "query_id long, vec_id long, score double")
    best = found.groupBy("query_id").agg(F.slice(F.sort_array(F.collect_list(F.struct("score", "vec_id"))), 1, k).alias("best"))
    return best.select("query_id", F.posexplode("best").alias("at", "hit")).selectExpr("query_id", "at + 1 AS rank", "hit.vec_id", "hit.score")
