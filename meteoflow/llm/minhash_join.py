"""Near-duplicate documents by an inverted join of MinHash signatures.

A signature's coordinate and value form a posting key. Documents that share enough keys are
candidates, and since any such pair shares one of the rarest, only these are posted: keys that no
other document has are never joined, and those of a passage that many texts quote come last.

Documents with the same shingles are one class from the start. Classes under a key are first
compared with a few hubs of it, which links large groups of near copies without listing their
pairs. Only classes that this leaves apart from others under their key are compared one by one, and
of these only pairs that can still share enough shingles, leaving out those that no other text has.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.llm.common import map_batches, texts_of, written
from meteoflow.llm.components import components

#: Words in a shingle, and the percentage of shingles that two documents share at least to be linked.
WORDS, PERCENT = 5, 75
#: Coordinates of a signature, and how many must agree. At a similarity of 0.75, 24 agree on average
#: and fewer than 14 in one pair of 15,000; at 0.8 in one of a million.
COORDINATES, AGREEING = 32, 14
#: Classes under a key that all others there are compared with first: the one of most common keys, and random ones.
HUBS = 8
#: Word hashes remembered by a worker.
REMEMBERED = 500_000

_ODD = np.random.default_rng(7).integers(0, 1 << 63, WORDS + 1 + COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class WordHashes(dict):
    """64-bit hashes of words, remembered up to a bound."""

    def __missing__(self, word: bytes) -> int:
        import xxhash

        made = xxhash.xxh3_64_intdigest(word)
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = made
        return made


def shingles(text: bytes, hashes: WordHashes, words: int = WORDS) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``words`` lower-cased words; a shorter text is one run."""
    tokens = text.lower().split()
    if not tokens:
        return np.zeros(0, np.uint64)
    h = np.fromiter(map(hashes.__getitem__, tokens), np.uint64, len(tokens))
    size = min(words, len(h))
    made = np.full(len(h) - size + 1, size, np.uint64)
    for i in range(size):
        made = (made ^ (made >> np.uint64(31))) * _ODD[i] + h[i : len(h) - size + 1 + i]
    return np.unique(made * _ODD[WORDS])


def signature(sets: np.ndarray) -> np.ndarray:
    """The least hash of a set in each coordinate, with the coordinate in the lowest bits."""
    least = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    mixed = sets ^ (sets >> np.uint64(32))
    for i in range(0, len(mixed), 16_384):
        part = mixed[i : i + 16_384, None] * _ODD[WORDS + 1 :]
        least = np.minimum(least, (part ^ (part >> np.uint64(29))).min(0))
    return ((least & ~np.uint64(COORDINATES - 1)) | np.arange(COORDINATES, dtype=np.uint64)).view(np.int64)


def sketches(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, c1, c2, keys): size and 128-bit hash of each shingle set, and its signature."""
    hashes = WordHashes()

    def sketch(batch: pa.RecordBatch) -> dict:
        n, classes, keys = [], [], []
        for text in batch["text"]:
            found = shingles(text.as_py(), hashes)
            n.append(len(found))
            classes.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
            keys.append(signature(found) if len(found) else None)
        both = np.frombuffer(b"".join(classes), np.int64).reshape(-1, 2)
        return {"doc_id": batch["doc_id"], "n_shingles": n, "c1": both[:, 0], "c2": both[:, 1], "keys": keys}

    return map_batches(docs, sketch, "doc_id long, n_shingles long, c1 long, c2 long, keys array<long>")


def shingle_sets(docs: DataFrame) -> DataFrame:
    """(id, shingles) of documents."""
    hashes = WordHashes()

    def sets(batch: pa.RecordBatch) -> dict:
        return {"id": batch["doc_id"], "shingles": [shingles(t.as_py(), hashes).view(np.int64) for t in batch["text"]]}

    return map_batches(docs, sets, "id long, shingles array<long>")


def similar(n: str, m: str, shared: str | None = None) -> str:
    """SQL: sets of sizes ``n`` and ``m`` can be (or, with ``shared`` common members, are) linked."""
    if shared:
        return f"100 * {shared} >= {PERCENT} * ({n} + {m} - {shared})"
    return f"100 * least({n}, {m}) >= {PERCENT} * greatest({n}, {m})"


def posted_classes(classes: DataFrame) -> DataFrame:
    """(id, n, keys, fame): classes with AGREEING keys or more that others have too, rarest key first."""
    keys = classes.select("id", F.explode("keys").alias("key"))
    common = keys.groupBy("key").agg(F.count("*").alias("df")).where("df > 1")
    ordered = (
        keys.join(common, "key").groupBy("id")
        .agg(F.sort_array(F.collect_list(F.struct("df", "key"))).alias("found"), F.sum(F.log("df")).alias("fame"))
        .where(F.size("found") >= AGREEING)
        .select("id", F.col("found.key").alias("keys"), "fame")
    )
    return ordered.join(classes.select("id", "n"), "id")


def shared_counts(sets: DataFrame) -> DataFrame:
    """(id, held): how many shingles of each set occur in another one, which bounds any overlap."""
    each = sets.select("id", F.explode("shingles").alias("shingle"))
    common = each.groupBy("shingle").agg(F.count("*").alias("df")).where("df > 1").select("shingle")
    return each.join(common, "shingle").groupBy("id").agg(F.count("*").alias("held"))


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full shingle sets are similar enough."""
    both = pairs.join(sets.toDF("a", "of_a"), "a").join(sets.toDF("b", "of_b"), "b")
    counted = both.select("a", "b", F.size("of_a").alias("n"), F.size("of_b").alias("m"), F.size(F.array_intersect("of_a", "of_b")).alias("shared"))
    return counted.where(similar("n", "m", "shared")).select("a", "b")


def link_classes(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """(node, root) for the classes (id, n, keys) that are linked with a smaller one."""
    spark = docs.sparkSession
    near = written(spark, posted_classes(classes))
    sets = written(spark, shingle_sets(docs.join(near.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")))
    # a pair that agrees on AGREEING keys has one of them among the first (size - AGREEING + 1) of each
    posts = near.select("id", "n", "keys", "fame", F.explode(F.slice("keys", F.lit(1), F.size("keys") - (AGREEING - 1))).alias("key"))
    hubs = posts.groupBy("key").agg(
        F.count("*").alias("posted"), F.max_by("id", "fame").alias("hub0"),
        *[F.min_by("id", F.xxhash64("id", F.lit(i))).alias(f"hub{i}") for i in range(1, HUBS)])
    hubs = written(spark, hubs.where("posted > 1"))
    pairs = (
        posts.select("id", "key").join(hubs, "key")
        .select("id", F.explode(F.array_distinct(F.array(*[f"hub{i}" for i in range(HUBS)]))).alias("hub")).where("id <> hub")
        .selectExpr("greatest(id, hub) AS a", "least(id, hub) AS b").distinct()
    )
    sides = near.select("id", "n", "keys")
    agreeing = pairs.join(sides.toDF("a", "n", "keys"), "a").join(sides.toDF("b", "m", "others"), "b").where(
        f"{similar('n', 'm')} AND size(array_intersect(keys, others)) >= {AGREEING}")
    links = written(spark, confirmed(agreeing.select("a", "b"), sets))
    linked = components(links)

    # keys with three classes or more that aren't all linked yet: compare those apart with the others
    placed = posts.join(linked.toDF("id", "root"), "id", "left").withColumn("root", F.coalesce("root", "id"))
    split = placed.groupBy("key").agg(F.count("*").alias("posted"), F.min("root").alias("low"), F.max("root").alias("high"), F.max_by("root", "fame").alias("main"))
    split = split.where("posted > 2 AND low <> high").select("key", "main")
    placed = written(spark, placed.join(split, "key").select("key", "id", "n", "keys", "root", "main"))
    held = written(spark, shared_counts(sets.join(placed.select("id").distinct(), "id", "left_semi")))
    placed = placed.join(held, "id").where(similar("n", "held", "held")).join(sets, "id")
    apart = placed.where("root <> main").selectExpr("key", "id AS a", "n", "held", "keys", "root AS root_a", "shingles AS of_a")
    others = placed.selectExpr("key AS other_key", "id AS b", "n AS m", "held AS other_held", "keys AS others", "root AS root_b", "main", "shingles AS of_b")
    both = "array_intersect(keys, others)"
    linked_here = F.expr(  # a pair counts under the first key it shares, and once if both are apart
        f"key = other_key AND root_a <> root_b AND (root_b = main OR a > b) AND {similar('n', 'm', 'least(held, other_held)')}"
        f" AND element_at({both}, 1) = key AND size({both}) >= {AGREEING}"
        f" AND {similar('n', 'm', 'size(array_intersect(of_a, of_b))')}")
    rest = written(spark, apart.join(others, linked_here).select("a", "b"))
    if rest.isEmpty():
        return linked
    return components(links.union(rest))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document.

    Documents are linked if they share PERCENT of their shingles; ``component_id`` is the smallest
    doc_id that links lead to. A document without words is linked with nothing. Rows without a doc_id
    are left out, and rows that repeat one are returned as often.
    """
    docs = texts_of(docs, "doc_id")
    found = written(docs.sparkSession, sketches(docs))
    full = found.where("n_shingles > 0")
    classes = full.groupBy("c1", "c2").agg(F.min("doc_id").alias("id"))
    members = full.join(classes.withColumnRenamed("id", "doc_id"), ["c1", "c2", "doc_id"], "left_semi")
    signed = written(docs.sparkSession, members.select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), "keys", "c1", "c2").dropDuplicates(["id", "c1", "c2"]))
    roots = link_classes(docs, signed.select("id", "n", "keys"))
    by_class = signed.select("c1", "c2", "id").join(roots.toDF("id", "root"), "id", "left").select("c1", "c2", F.coalesce("root", "id").alias("component_id"))
    named = full.select("doc_id", "n_shingles", "c1", "c2").join(by_class, ["c1", "c2"]).select("doc_id", "n_shingles", "component_id")
    return named.union(found.where("n_shingles = 0").selectExpr("doc_id", "n_shingles", "doc_id"))
