"""Quality rules by robust multivariate outliers.

Each document becomes a short vector of transformed text statistics. For every language and source
a minimum-covariance-determinant estimate describes the bulk of the vectors, and documents whose
Mahalanobis distance from it is too large are rejected. Concentration steps run as aggregations
over all documents, so a source with a third of the rows is one summed row like any other.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.llm.common import map_batches, written

SYMBOLS = re.compile(rb"[#*$%&|<>]")
STATS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")
FEATURES = ("word_length", "symbol_share", "dup_line_share", "repeat_share")
#: Smallest standard deviation of each feature. Where nearly all documents of a group agree, as on
#: having no symbols, their spread is close to 0 and would make any small difference an outlier.
FLOORS = (0.1, 0.3, 0.5, 0.5)
#: Share of a group that an estimate rests on, concentration steps, and the squared distance that rejects
#: (a chi-square variable of four degrees exceeds it less than once in 100,000).
CORE, STEPS, CUTOFF = 0.75, 3, 30.0
#: A group's estimate counts this many documents of the overall one, so that small groups have one too.
PRIOR_ROWS = 20.0


def text_stats(text: bytes) -> tuple[int, ...]:
    """The counts named in STATS for one UTF-8 text.

    Words are runs without ASCII white space. A repeated word lies in a window of three words that
    occurs twice or more in the text. A duplicate line holds a word and equals an earlier line.
    """
    words = text.split()
    n = len(words)
    chars = len(b"".join(words).decode("utf-8", "replace"))
    seen, lines, dup = set(), 0, 0
    for line in text.split(b"\n"):
        if line and not line.isspace():
            lines += 1
            dup += line in seen
            seen.add(line)
    repeated = 0
    if n > 3:
        numbers: dict[bytes, int] = {}
        ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
        base = len(numbers)
        pairs = ids[:-1] * base + ids[1:]
        if base > 2_000_000:  # three word numbers no longer fit 64 bits
            pairs = np.unique(pairs, return_inverse=True)[1]
        windows = pairs[:-1] * base + ids[2:]
        ordered = np.sort(windows)
        twice = np.isin(windows, ordered[1:][ordered[1:] == ordered[:-1]])
        covered = np.zeros(n, bool)
        for shift in range(3):
            covered[shift : n - 2 + shift] |= twice
        repeated = int(covered.sum())
    return n, chars, len(SYMBOLS.findall(text)), dup, repeated, lines


def with_stats(docs: DataFrame, keys: tuple[str, ...] = ("doc_id", "lang", "source")) -> DataFrame:
    """``keys`` and the STATS of every document (a null text has no words)."""
    picked = docs.select(*keys, F.coalesce("text", F.lit("")).cast("binary").alias("text"))

    def stats(batch: pa.RecordBatch) -> dict:
        rows = np.array([text_stats(t.as_py()) for t in batch["text"]], np.int64)
        return {k: batch[k] for k in keys} | {c: rows[:, i] for i, c in enumerate(STATS)}

    kinds = dict(picked.dtypes)
    return map_batches(picked, stats, ", ".join([*(f"`{k}` {kinds[k]}" for k in keys), *(f"{c} long" for c in STATS)]))


def features(stats: DataFrame) -> DataFrame:
    """``stats`` with the transformed FEATURES (all 0 for a document without words)."""
    share = lambda a, b, scale: F.log1p(F.col(a) * F.lit(scale) / F.greatest(F.col(b), F.lit(1)))
    return stats.select(
        "*",
        F.when(F.col("n_words") > 0, F.log(F.col("word_chars") / F.col("n_words"))).otherwise(0.0).alias("word_length"),
        share("n_symbols", "word_chars", 100.0).alias("symbol_share"),
        share("n_dup_lines", "n_lines", 10.0).alias("dup_line_share"),
        share("n_repeat_words", "n_words", 10.0).alias("repeat_share"),
    )


def _distance() -> str:
    """Squared Mahalanobis distance of FEATURES from columns ``center`` and ``precision`` (row by row)."""
    gap = [f"({f} - center[{i}])" for i, f in enumerate(FEATURES)]
    n = len(gap)
    return " + ".join(f"{gap[i]} * {gap[j]} * precision[{i * n + j}]" for i in range(n) for j in range(n))


def _joined(rows: DataFrame, groups: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """``rows`` with the columns of their group; null is a value like any other."""
    groups = groups.select(*[F.col(c).alias(f"_{c}") for c in by], *[c for c in groups.columns if c not in by])
    same = F.lit(True)
    for c in by:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return rows.join(groups, same).drop(*[f"_{c}" for c in by])


def _moments(rows: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """Count, sums and sums of products of FEATURES per group."""
    n = len(FEATURES)
    sums = ", ".join(f"sum({f})" for f in FEATURES)
    products = ", ".join(f"sum({FEATURES[i]} * {FEATURES[j]})" for i in range(n) for j in range(n))
    return rows.groupBy(*by).agg(F.count("*").alias("n"), F.expr(f"array({sums})").alias("sums"), F.expr(f"array({products})").alias("products"))


def _estimates(moments: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """Center and precision per group, drawn towards the overall estimate by PRIOR_ROWS documents."""
    n = len(FEATURES)
    overall = moments.agg(
        F.sum("n").alias("all_n"),
        F.expr("array(" + ", ".join(f"sum(sums[{i}])" for i in range(n)) + ")").alias("all_sums"),
        F.expr("array(" + ", ".join(f"sum(products[{i}])" for i in range(n * n)) + ")").alias("all_products"),
    )
    both = moments.crossJoin(F.broadcast(overall))  # one row

    def solve(batch: pa.RecordBatch) -> dict:
        get = lambda c: np.array(batch[c].to_pylist(), float)
        prior = PRIOR_ROWS / get("all_n")
        weight = get("n") + PRIOR_ROWS
        mean = (get("sums") + prior[:, None] * get("all_sums")) / weight[:, None]
        second = (get("products") + prior[:, None] * get("all_products")).reshape(-1, n, n) / weight[:, None, None]
        scatter = second - mean[:, :, None] * mean[:, None, :] + np.diag(np.square(FLOORS))
        precision = np.linalg.inv(scatter).reshape(-1, n * n)
        return {c: batch[c] for c in by} | {"center": mean.tolist(), "precision": precision.tolist()}

    kinds = dict(moments.dtypes)
    return map_batches(both, solve, ", ".join(f"`{c}` {kinds[c]}" for c in by) + ", center array<double>, precision array<double>")


def robust_estimates(rows: DataFrame, by: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """Minimum-covariance-determinant center and precision of FEATURES for each group.

    From the medians on, each step keeps the CORE share of a group nearest to its estimate and
    estimates anew from those rows, which never raises the determinant.
    """
    spark = rows.sparkSession
    medians = ", ".join(f"percentile_approx({f}, 0.5)" for f in FEATURES)
    flat = [1.0 / FLOORS[i] ** 2 if i == j else 0.0 for i in range(len(FLOORS)) for j in range(len(FLOORS))]
    found = rows.groupBy(*by).agg(F.expr(f"array({medians})").alias("center"))
    found = written(spark, found.withColumn("precision", F.array(*map(F.lit, flat))))
    for _ in range(STEPS):
        far = _joined(rows, found, by).withColumn("distance", F.expr(_distance()))
        edges = far.groupBy(*by).agg(F.percentile_approx("distance", CORE, 1000).alias("edge"))
        near = _joined(far.drop("center", "precision"), edges, by).where("distance <= edge")
        found = written(spark, _estimates(_moments(near, by), by))
    return found


def judge(docs: DataFrame, by: tuple[str, ...] = ("lang", "source"), key: str = "doc_id",
          min_words: int = 50, max_repeated: int = 50) -> DataFrame:
    """One row per document with its STATS, base_failed, distance and kept.

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeated`` percent of them in
    repeated windows. Such documents and empty ones are rejected and take no part in the estimates.
    The rest is kept within CUTOFF of its group. Repeated rows are judged alike; nulls in ``by`` form
    a group of their own.
    """
    rows = written(docs.sparkSession, features(with_stats(docs, (key, *by))).withColumn(
        "base_failed", F.expr(f"n_words < {min_words} OR 100 * n_repeat_words > {max_repeated} * n_words")))
    fair = rows.where("NOT base_failed")
    passed = _joined(fair, robust_estimates(fair, by), by).withColumn("distance", F.expr(_distance())).drop("center", "precision")
    failed = rows.where("base_failed").withColumn("distance", F.lit(None).cast("double"))
    return passed.unionByName(failed).withColumn("kept", F.coalesce(F.col("distance") <= CUTOFF, F.lit(False)))
