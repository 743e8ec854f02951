"""Toxicity scores from two Kneser-Ney bigram models, one of toxic and one of ordinary texts.

A word's probability in a class rests on the word before it, and backs off to its continuation count
there: in how many different left contexts it occurs. Both counts are discounted, and the mass taken off
goes to counts shared by the classes, so a rare expression reads alike in either. Two measures of a text's
log-likelihoods are weighed against each other on texts that the counts haven't seen: toxic minus ordinary
over all words, and the part of it that single telling words and expressions make up.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.llm.common import map_batches, texts_of, written

#: Labelled texts to learn from, at most: toxic and ordinary ones, picked by a hash of their id.
MAX_TOXIC, MAX_ORDINARY = 4_000, 8_000
#: Taken off each count: a word in fewer contexts of a class, or a rarer word pair, says nothing about it.
DISCOUNT = 4.0
#: A word is telling by itself if its log ratio is beyond this. Lesser ones mostly show what a text is
#: about; they count in the sum over all words only.
NEUTRAL = 1.6


@dataclass(frozen=True)
class ToxicityModel:
    """Log ratios of a word's toxic over its ordinary probability, and the weights that turn them into a score."""

    words: dict[bytes, float] = field(default_factory=dict)
    #: After a given word, for pairs (word before, word) that occur often enough.
    pairs: dict[tuple[bytes, bytes], float] = field(default_factory=dict)
    #: Of every other word.
    rare: float = 0.0
    neutral: float = NEUTRAL
    slopes: tuple[float, float] = (0.0, 0.0)
    offset: float = -math.log(9.0)

    def raw(self, text: bytes) -> tuple[float, float]:
        """Toxic minus ordinary log-likelihood per word, and its telling part over the square root of the length."""
        words = text.lower().split()
        if not words:
            return 0.0, 0.0
        known = [
            x for pair in zip([b"", *words], words)
            if (x := self.pairs.get(pair)) is not None or (x := self.words.get(pair[1])) is not None
        ]
        total = sum(known) + self.rare * (len(words) - len(known))
        return total / len(words), sum([x for x in known if abs(x) > self.neutral]) / math.sqrt(len(words))

    def probability(self, text: bytes) -> float:
        x = sum(a * b for a, b in zip(self.slopes, self.raw(text))) + self.offset
        return 1.0 / (1.0 + math.exp(-max(-30.0, min(30.0, x))))


def labelled_sample(docs: DataFrame, labels: DataFrame, max_toxic: int = MAX_TOXIC, max_ordinary: int = MAX_ORDINARY) -> DataFrame:
    """(text, toxic) of a bounded sample of the labelled documents; a document labelled both ways is left out."""
    sure = (
        labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id")
        .agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("_most")).where("toxic = _most").drop("_most")
    )
    order = [F.xxhash64("doc_id"), "doc_id"]
    picked = [sure.where(c).orderBy(*order).limit(n) for c, n in (("toxic = 1", max_toxic), ("toxic = 0", max_ordinary))]
    few = F.broadcast(picked[0].union(picked[1]))  # at most max_toxic + max_ordinary ids
    return texts_of(docs, "doc_id").join(few, "doc_id").select("text", F.col("toxic").cast("boolean"))


def _half(text: bytes) -> int:
    """0 or 1, the same for copies of a text."""
    return zlib.crc32(text) & 1


def pair_counts(sample: DataFrame) -> DataFrame:
    """(before, word, toxic0, toxic1, ordinary0, ordinary1): how often a word follows another, per class and half of the texts."""
    names = ["ordinary0", "ordinary1", "toxic0", "toxic1"]

    def pairs(batch: pa.RecordBatch) -> dict:
        seen = [Counter() for _ in names]
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
            words = text.lower().split()
            seen[2 * toxic + _half(text)].update(zip([b"", *words], words))
        found = list(set().union(*seen))
        counts = {name: [c[pair] for pair in found] for name, c in zip(names, seen)}
        return {"before": [p[0] for p in found], "word": [p[1] for p in found], **counts}

    schema = "before binary, word binary, " + ", ".join(f"{n} long" for n in names)
    return map_batches(sample, pairs, schema).groupBy("before", "word").agg(*[F.sum(n).alias(n) for n in names])


def _rows(df: DataFrame) -> list[tuple]:
    return list(zip(*[c.to_pylist() for c in df.toArrow().columns]))


def learn(counts: DataFrame, toxic: str, ordinary: str, discount: float = DISCOUNT, neutral: float = NEUTRAL) -> ToxicityModel | None:
    """The log ratios that follow from the pair counts ``toxic`` and ``ordinary`` (SQL); None if a class has no words.

    Only words and pairs above the discount come to the driver; their number is bounded by the sampled texts.
    """
    d = F.lit(discount)
    counts = counts.select("before", "word", F.expr(toxic).alias("t"), F.expr(ordinary).alias("o")).where("t + o > 0")
    words = counts.groupBy("word").agg(
        F.count_if(F.expr("t > 0")).alias("t"), F.count_if(F.expr("o > 0")).alias("o"), F.count("*").alias("either"), F.max(F.expr("t + o")).alias("most"))
    sums = words.agg(F.sum("t"), F.sum("o"), F.sum("either"), F.sum(F.least("t", d)), F.sum(F.least("o", d))).first()
    if not sums[0] or not sums[1]:
        return None

    def alone(t: int, o: int, either: int) -> tuple[float, float]:
        """Toxic and ordinary probability of a word whatever stands before it."""
        return tuple((max(own - discount, 0.0) + left * either / sums[2]) / n for own, n, left in ((t, sums[0], sums[3]), (o, sums[1], sums[4])))

    chance = {w: alone(t, o, either) for w, t, o, either, _ in _rows(words.where(F.greatest("t", "o", "most") > d))}
    often = F.greatest(F.expr("t + o") - d, F.lit(0.0))
    contexts = counts.groupBy("before").agg(
        F.sum("t").alias("t"), F.sum("o").alias("o"), F.sum(F.least("t", d)).alias("spare_t"), F.sum(F.least("o", d)).alias("spare_o"),
        F.sum(often).alias("often")).where("often > 0")
    after = {before: rest for before, *rest in _rows(contexts)}
    pairs = {}
    for before, word, t, o in _rows(counts.where(F.expr("t + o") > d)):
        all_t, all_o, spare_t, spare_o, kept = after[before]
        shared, trust = (t + o - discount) / kept, kept / (all_t + all_o)
        p = [
            trust * ((max(own - discount, 0.0) + spare * shared) / n if n else shared) + (1 - trust) * single
            for own, n, spare, single in zip((t, o), (all_t, all_o), (spare_t, spare_o), chance[word])
        ]
        pairs[before, word] = math.log(p[0] / p[1])
    return ToxicityModel({w: math.log(t / o) for w, (t, o) in chance.items()}, pairs, math.log(sums[3] / sums[0] * sums[1] / sums[4]), neutral)


def logistic(x: np.ndarray, y: np.ndarray, steps: int = 50, ridge: float = 1e-4) -> np.ndarray:
    """Slopes and offset of y on the columns of x by Newton's method; each class weighs half."""
    weight = np.where(y, 0.5 / max(y.sum(), 1), 0.5 / max((~y).sum(), 1))
    a, b = np.column_stack([x, np.ones(len(x))]), np.zeros(x.shape[1] + 1)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(a @ b, -30, 30)))
        h = (a * (weight * p * (1 - p))[:, None]).T @ a + ridge * np.eye(len(b))
        step = np.linalg.solve(h, a.T @ (weight * (p - y)) + ridge * b)
        b = b - step
        if np.abs(step).max() < 1e-8:
            break
    return b


def fit(docs: DataFrame, labels: DataFrame, max_toxic: int = MAX_TOXIC, max_ordinary: int = MAX_ORDINARY,
        discount: float = DISCOUNT, neutral: float = NEUTRAL) -> ToxicityModel:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    The measures are weighed on each half of the texts under the counts of the other one.
    Without texts of both classes every text gets the same low score.
    """
    spark = docs.sparkSession
    sample = written(spark, labelled_sample(docs, labels, max_toxic, max_ordinary))
    counts = written(spark, pair_counts(sample))
    model = learn(counts, "toxic0 + toxic1", "ordinary0 + ordinary1", discount, neutral)
    if model is None:
        return ToxicityModel()
    others = spark.sparkContext.broadcast([learn(counts, f"toxic{k}", f"ordinary{k}", discount, neutral) or model for k in (1, 0)])

    def raw(batch: pa.RecordBatch) -> dict:
        found = [others.value[_half(t)].raw(t) for t in batch["text"].to_pylist()]
        return {"whole": [x[0] for x in found], "telling": [x[1] for x in found], "toxic": batch["toxic"]}

    scored = map_batches(sample, raw, "whole double, telling double, toxic boolean").toPandas()
    x, y = scored[["whole", "telling"]].to_numpy(float), scored["toxic"].to_numpy(bool)
    weights = logistic(x, y)
    if min(weights[:2]) < 0:  # a measure that tells nothing here: evidence of toxicity never lowers a score
        weights = logistic(x * (weights[:2] > 0), y)
    return replace(model, slopes=(float(weights[0]), float(weights[1])), offset=float(weights[2]))


def score(docs: DataFrame, model: ToxicityModel, key: str = "doc_id") -> DataFrame:
    """(key, score) of every row, from its text alone; a null or empty text gets the score of no evidence."""
    picked = docs.select(key, F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    known = docs.sparkSession.sparkContext.broadcast(model)

    def scores(batch: pa.RecordBatch) -> dict:
        return {key: batch[key], "score": [known.value.probability(t.as_py()) for t in batch["text"]]}

    return map_batches(picked, scores, f"`{key}` {dict(picked.dtypes)[key]}, score double")
