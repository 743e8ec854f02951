"""Quality scores learned from preferences: which of two texts is the better one.

The Bradley-Terry model gives each text a worth, a weighted sum of its features, and the chance that one
text is preferred to another follows from the difference of their worths. The weights are fitted by
logistic loss on the feature differences of preference pairs: a text labelled good and one labelled poor.
A quantile of the worths of the labelled texts parts good from poor ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.llm.common import map_batches, texts_of

#: Labelled texts to learn from, at most, of each class, picked by a hash of their id.
MAX_LABELLED = 8_000
#: Preference pairs made for each text of the larger class, and the weight that keeps the fit small.
PAIRS_EACH, RIDGE = 8, 1e-3
#: Kinds of bytes, by their share of the text. All bytes of letters beyond ASCII count as ``other``.
KINDS = ("lower", "upper", "digit", "space", "sentence", "symbol", "other")
FEATURES = (
    *KINDS, "word_length", "long_word_share", "distinct_share", "repeat_share", "shout_share", "bare_share", "tail_share",
    "line_length", "distinct_line_share", "n_words",
)


def _kinds() -> np.ndarray:
    """The kind of each of the 256 bytes, as its place in KINDS."""
    of = np.full(256, KINDS.index("symbol"))
    for kind, chars in (("sentence", b".,;:?'\"()-"), ("space", b" \t\n\x0b\x0c\r"), ("digit", bytes(range(48, 58))),
                        ("upper", bytes(range(65, 91))), ("lower", bytes(range(97, 123))), ("other", bytes(range(128, 256)))):
        of[list(chars)] = KINDS.index(kind)
    return of


KIND_OF = _kinds()


def describe(text: bytes) -> list[float]:
    """The FEATURES of a UTF-8 text: shares, and logarithms of lengths. A text without words has only zeros."""
    words = text.split()
    if not words:
        return [0.0] * len(FEATURES)
    n = len(words)
    shares = np.bincount(KIND_OF[np.frombuffer(text, np.uint8)], minlength=len(KINDS)) / len(text)
    lines = [line for line in text.split(b"\n") if line]
    return [
        *np.sqrt(shares).tolist(),  # a few symbols in a text already tell something
        np.log(sum(map(len, words)) / n),
        sum(len(w) > 24 for w in words) / n,
        np.log(len(set(words)) / n) / np.log(n + 1.0),
        sum(a == b for a, b in zip(words, words[1:])) / n,
        sum(w.isupper() and len(w) > 1 for w in words) / n,
        sum(not w.isalnum() and not any(c > 64 for c in w) for w in words) / n,
        sum(w[-1] < 48 and w[-1] not in b".,')\"" for w in words) / n,
        np.log(n / len(lines)),
        len(set(lines)) / len(lines),
        np.log(n),
    ]


@dataclass(frozen=True)
class QualityModel:
    """Weights of the standardised FEATURES and the worth that parts good from poor texts."""

    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float = 0.0

    def worth(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.center) / self.scale, -6, 6) @ self.weights

    def score(self, features: np.ndarray) -> np.ndarray:
        """The chance that a text is preferred to one that lies on the threshold; 0.5 there."""
        return 1 / (1 + np.exp(-np.clip(self.worth(features) - self.threshold, -30, 30)))


def fit_preferences(better: np.ndarray, worse: np.ndarray, ridge: float = RIDGE, steps: int = 50) -> np.ndarray:
    """Weights that maximise the likelihood of ``better`` being preferred to ``worse``, row by row (Newton's method)."""
    d = better - worse
    w = np.zeros(d.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(np.clip(d @ w, -30, 30)))  # of the wrong preference
        step = np.linalg.solve((d * (p * (1 - p))[:, None]).T @ d / len(d) + ridge * np.eye(len(w)), d.T @ p / len(d) - ridge * w)
        w = w + step
        if np.abs(step).max() < 1e-8:
            break
    return w


def learn(features: np.ndarray, good: np.ndarray, pairs_each: int = PAIRS_EACH) -> QualityModel:
    """The model that the labelled ``features`` give. Without texts of both classes all score 0.5.

    The threshold is the quantile of the worths at the share of poor texts.
    """
    zero = np.zeros(len(FEATURES))
    if not good.any() or good.all():
        return QualityModel(zero, zero + 1, zero)
    center, scale = features.mean(0), features.std(0) + 1e-3
    x = np.clip((features - center) / scale, -6, 6)
    a, b = np.flatnonzero(good), np.flatnonzero(~good)
    n = max(len(a), len(b))
    rng = np.random.default_rng(0)
    i, j = (np.concatenate([rng.permutation(np.resize(side, n)) for _ in range(pairs_each)]) for side in (a, b))
    weights = fit_preferences(x[i], x[j])
    return QualityModel(center, scale, weights, float(np.quantile(x @ weights, 1 - good.mean())))


def labelled_features(docs: DataFrame, labels: DataFrame, most: int = MAX_LABELLED) -> DataFrame:
    """(features, good) of at most ``most`` labelled texts of each class.

    A document labelled both ways, a label without one and a document without an id are left out. Both
    classes are cut to the same share, so the mix of classes stays that of the labels.
    """
    sure = (
        labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("_most")).where("quality = _most").drop("_most")
    )
    larger = sure.groupBy("quality").count().agg(F.max("count")).first()[0] or 1
    share = min(1.0, most / larger)
    # half a million hash values stand for the share; the limit holds whatever the hashes are
    picked = sure.where(F.pmod(F.xxhash64("doc_id"), F.lit(500_000)) < int(500_000 * share)).limit(2 * most)
    few = F.broadcast(picked)  # at most 2 * most ids

    def features(batch: pa.RecordBatch) -> dict:
        return {"features": [describe(t.as_py()) for t in batch["text"]], "good": [q == 1 for q in batch["quality"].to_pylist()]}

    return map_batches(texts_of(docs, "doc_id").join(few, "doc_id"), features, "features array<double>, good boolean")


def fit(docs: DataFrame, labels: DataFrame, most: int = MAX_LABELLED) -> QualityModel:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, quality: 1 good, 0 poor)."""
    found = labelled_features(docs, labels, most).toPandas()
    features = np.array(found["features"].tolist(), float).reshape(-1, len(FEATURES))
    order = np.lexsort([*features.T, found["good"]])  # the fit doesn't depend on the order of the rows
    return learn(features[order], found["good"].to_numpy(bool)[order])


def score(docs: DataFrame, model: QualityModel, key: str = "doc_id") -> DataFrame:
    """(key, score) of every row, from its text alone, 0 (poor) to 1 (good). Null reads as empty; repeated rows score alike."""
    picked = docs.select(key, F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    known = docs.sparkSession.sparkContext.broadcast(model)

    def scores(batch: pa.RecordBatch) -> dict:
        return {key: batch[key], "score": known.value.score(np.array([describe(t.as_py()) for t in batch["text"]]))}

    return map_batches(picked, scores, f"`{key}` {dict(picked.dtypes)[key]}, score double")
