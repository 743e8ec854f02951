"""Drop lines that many documents share, keeping each in one document.

Lines travel as 128-bit hashes only. They are range-partitioned by hash with the documents of
each hash in falling order, so a hash that fills several partitions is split between them. Each
partition is streamed once: the first document of a hash keeps its lines, later ones lose them.
What comes back is one compressed bitmap of kept lines per document, never text.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from meteoflow.llm.common import map_batches, set_aside, texts_of
from meteoflow.session import work_dir

#: A line counts from this many characters on, and is dropped from this many documents on.
MIN_CHARS, MIN_DOCS = 40, 5


def line_hashes(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """(h1, h2, doc_id, body, pos) of every line whose key has at least ``min_chars`` code points.

    The key is the line without white space at its ends, A-Z in lower case. ``body`` hashes the
    whole text and tells rows apart that share a doc_id.
    """

    def lines(batch: pa.RecordBatch) -> dict:
        rows, digests = [], []
        for doc, body, text in zip(batch["doc_id"].to_pylist(), batch["body"].to_pylist(), batch["text"]):
            for pos, line in enumerate(text.as_py().split(b"\n")):
                if len(key := line.strip().lower()) >= min_chars and len(key.decode("utf-8", "replace")) >= min_chars:
                    rows.append((doc, body, pos))
                    digests.append(hashlib.blake2b(key, digest_size=16).digest())
        h = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
        at = np.array(rows, np.int64).reshape(-1, 3)
        return {"h1": h[:, 0], "h2": h[:, 1], "doc_id": at[:, 0], "body": at[:, 1], "pos": at[:, 2].astype(np.int32)}

    return map_batches(docs, lines, "h1 long, h2 long, doc_id long, body long, pos int")


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(part, hash, doc_id, whether the hash is new, whether the document is new, body, pos) per line."""
    last = doc = None
    for batch in batches:
        for part, h1, h2, d, body, pos in zip(*(batch[c].to_pylist() for c in ("part", "h1", "h2", "doc_id", "body", "pos"))):
            new = (h1, h2) != last
            yield part, (h1, h2), d, new, new or d != doc, body, pos
            last, doc = (h1, h2), d


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per partition: its first and last hash, and in how many documents it has each."""
    hashes, first, n_first, last, n_last, part = 0, None, 0, None, 0, None
    for part, key, _, new, new_doc, _, _ in _documents(batches):
        if new:
            hashes, last, n_last = hashes + 1, key, 0
        n_last += new_doc
        if hashes == 1:
            first, n_first = key, n_last
    if first:
        yield pa.RecordBatch.from_pydict(
            {"part": [part], "hashes": [hashes], "first": [list(first)], "n_first": [n_first], "last": [list(last)], "n_last": [n_last]},
            schema=pa.schema([("part", pa.int32()), ("hashes", pa.int64()), ("first", pa.list_(pa.int64())), ("n_first", pa.int64()),
                              ("last", pa.list_(pa.int64())), ("n_last", pa.int64())]),
        )


def around(edges: list) -> dict[int, tuple[int, int]]:
    """Documents that a partition's first hash has in partitions before it, and its last hash after it."""
    edges = sorted(edges, key=lambda e: e["part"])
    before, after = {}, {}
    key, n = None, 0
    for e in edges:
        before[e["part"]] = n if e["first"] == key else 0
        n = e["n_last"] + (before[e["part"]] if e["hashes"] == 1 else 0)
        key = e["last"]
    key, n = None, 0
    for e in reversed(edges):
        after[e["part"]] = n if e["last"] == key else 0
        n = e["n_first"] + (after[e["part"]] if e["hashes"] == 1 else 0)
        key = e["first"]
    return {p: (before[p], after[p]) for p in before}


def _later_copies(beside: dict[int, tuple[int, int]], min_docs: int):
    """Streams a sorted partition; gives the lines of a hash in ``min_docs`` documents, but for its first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def lost(rows: list[tuple]) -> pa.RecordBatch:
            doc, body, pos = zip(*rows)
            return pa.RecordBatch.from_arrays([pa.array(doc, pa.int64()), pa.array(body, pa.int64()), pa.array(pos, pa.int32())], ["doc_id", "body", "pos"])

        out, held, seen, started, after = [], [], 0, False, 0
        for part, _, doc, new, new_doc, body, pos in _documents(batches):
            if new:
                before, after = beside[part]
                held, seen, started = [], 0 if started else before, True
            seen += new_doc
            if seen >= min_docs and held:
                out, held = out + held, []
            if seen > 1:
                (out if seen >= min_docs else held).append((doc, body, pos))
            if len(out) >= 50_000:
                yield lost(out)
                out = []
        if seen + after >= min_docs:
            out += held
        if out:
            yield lost(out)

    return run


def _bitmaps(batch: pa.RecordBatch) -> dict:
    made = []
    for positions in batch["dropped"].to_pylist():
        keep = np.ones((max(positions) // 8 + 1) * 8, bool)
        keep[positions] = False
        made.append(zlib.compress(np.packbits(keep).tobytes()))
    return {"doc_id": batch["doc_id"], "body": batch["body"], "n_dropped": [len(x) for x in batch["dropped"].to_pylist()], "keep": made}


def keep_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """(doc_id, body, n_dropped, keep) of each document that loses lines.

    ``docs`` has doc_id, body and the text as bytes. A shared line stays in the largest doc_id that
    holds it. ``keep`` is a compressed bitmap with a bit per line, at least up to the last one dropped.
    """
    work_dir(docs.sparkSession)
    lines = (
        line_hashes(docs, min_chars)
        .repartitionByRange("h1", "h2", F.desc("doc_id"))
        .sortWithinPartitions("h1", "h2", F.desc("doc_id"), "pos")
        .withColumn("part", F.spark_partition_id())
        .checkpoint()
    )
    edges = lines.mapInArrow(_edges, "part int, hashes long, first array<long>, n_first long, last array<long>, n_last long")
    beside = around([e.asDict() for e in edges.collect()])  # a row per partition
    lost = lines.mapInArrow(_later_copies(beside, min_docs), "doc_id long, body long, pos int")
    grouped = lost.groupBy("doc_id", "body").agg(F.collect_set("pos").alias("dropped"))
    return map_batches(grouped, _bitmaps, "doc_id long, body long, n_dropped long, keep binary")


def _kept_lines(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
    out = []
    for text, packed in zip(texts.to_pylist(), bitmaps.to_pylist()):
        if packed is not None:
            lines = text.split("\n")
            keep = np.unpackbits(np.frombuffer(zlib.decompress(packed), np.uint8)).astype(bool).tolist()[: len(lines)]
            text = "\n".join([x for x, k in zip(lines, keep) if k] + lines[len(keep):])
        out.append(text)
    return pa.array(out, pa.string())


def kept_text(text: Column, keep: Column) -> Column:
    """The lines of ``text`` that its bitmap keeps, joined again; without a bitmap all of them."""
    return arrow_udf(_kept_lines, "string")(F.coalesce(text, F.lit("")), keep)


def drop_shared_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """``docs`` with the shared lines gone from ``text`` and their number in ``_dropped``.

    Every row stays, in any case with a text (null becomes empty). Rows without a doc_id keep their
    whole text and count for nothing. Rows that repeat a doc_id count as one document.
    """
    docs, named = set_aside(docs, "doc_id", "text")
    docs = docs.withColumn("text", F.coalesce("text", F.lit(""))).withColumn("_body", F.xxhash64("text"))
    bitmaps = keep_bitmaps(texts_of(docs.withColumnRenamed("_body", "body"), "doc_id", "body"), min_chars, min_docs)
    bitmaps = bitmaps.select(F.col("doc_id").alias("_doc"), F.col("body").alias("_of"), F.col("n_dropped").alias("_dropped"), F.col("keep").alias("_keep"))
    joined = docs.join(bitmaps.hint("shuffle_hash"), (F.col("doc_id") == F.col("_doc")) & (F.col("_body") == F.col("_of")), "left")
    return named(
        joined.withColumn("text", kept_text(F.col("text"), F.col("_keep")))
        .withColumn("_dropped", F.coalesce("_dropped", F.lit(0).cast("long")))
        .drop("_doc", "_of", "_keep", "_body")
    )
