"""Score texts by a probabilistic suffix tree over words, learned from the whole corpus.

A text is a sequence of lower-cased words and one end. A state of the tree is a context of up to
DEPTH preceding words. It is retained if its next-word distribution diverges enough from that of the
next shorter context, and its distribution is smoothed by the shorter one's. Each token is scored
from the longest retained suffix of what precedes it.

The tree is as large as the corpus gives cause for, so no task holds it. Texts are gathered into
blocks. In two rounds, for counts and for divergences, every block sends its part of the sums it needs
under hashed keys, once per key, to the partition that adds them up, and gets the totals back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoflow.llm.common import as_batch, bucketed, map_batches, written
from meteoflow.llm.minhash_join import WordHashes

#: Longest context in words.
DEPTH = 2
#: A context is retained if its divergence from the shorter one, times its count, is at least this many nats.
DIVERGENCE = 2.0
#: Observations that the shorter context's distribution counts for in a longer one.
PRIOR = 4.0
#: Added to each count of single words.
ADDED = 0.1
#: Tokens in a block (a longer text is a block of its own), and blocks for each partition of keys.
BLOCK_TOKENS, BLOCKS_PER_PART = 250_000, 8
#: Bits that tell the word sequences of one partition apart. Partitions hold equally many at any size of the corpus,
#: a few million, so one in some 200,000 shares its sum with another. Single words keep all bits of their hash.
KEY_BITS = 40
#: For each round, the type of the parts that blocks send and of the answers they get.
ROUNDS = {"counts": (np.int64, np.int64), "retained": (np.float32, np.bool_)}
#: Hash of the end of a text.
END = 0x9E3779B97F4A7C15

BLOCK = "block long, learned array<boolean>, sizes array<int>, words binary, tokens binary"
_ODD = np.uint64(0xD6E8FEB86659FD93)


def packed(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes, those of the same place value together."""
    return zstandard.compress(values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes(), 1)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    """The numbers that ``packed`` was given."""
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def packed_keys(keys: np.ndarray) -> bytes:
    """Ascending hashes by their differences, which are shorter."""
    return packed(np.diff(keys, prepend=np.uint64(0)))


def unpacked_keys(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked(data, np.uint64), dtype=np.uint64)


def mixed(context: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Hashes of contexts made longer by a word."""
    x = (context ^ (context >> np.uint64(32))) * _ODD + following
    return (x ^ (x >> np.uint64(29))) * _ODD


def blocks(docs: DataFrame, train: Column, key: str) -> DataFrame:
    """Texts in blocks: for each text its key, fold and number of tokens, and all tokens as places in ``words``."""
    picked = docs.select(key, F.coalesce(train, F.lit(False)).alias("learned"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    schema = f"{BLOCK}, names array<{dict(picked.dtypes)[key]}>"
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    arrow, hashes = to_arrow_schema(_parse_datatype_string(schema)), WordHashes()

    def pack(names: list, learned: list, texts: list[np.ndarray]) -> pa.RecordBatch:
        words, tokens = np.unique(np.concatenate(texts), return_inverse=True)
        columns = {"block": 0, "learned": learned, "sizes": [len(t) for t in texts], "words": packed_keys(words), "tokens": packed(tokens.astype(np.int32)), "names": names}
        return as_batch({c: [v] for c, v in columns.items()}, arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, learned, texts, size = [], [], [], 0
        for batch in batches:
            for name, learn, text in zip(batch[0], batch["learned"], batch["text"]):
                found = text.as_py().lower().split()
                names.append(name.as_py())
                learned.append(learn.as_py())
                texts.append(np.fromiter([*map(hashes.__getitem__, found), END], np.uint64, len(found) + 1))
                size += len(found) + 1
                if size >= BLOCK_TOKENS:
                    yield pack(names, learned, texts)
                    names, learned, texts, size = [], [], [], 0
        if texts:
            yield pack(names, learned, texts)

    return picked.mapInArrow(run, schema).withColumn("block", F.monotonically_increasing_id())


class Block:
    """The tokens of a block with what the rounds told of them.

    ``counts[d]`` holds, for each token, how often it follows its ``d`` preceding words in the training
    texts, and ``retained[d]`` whether the context one word longer is a state of the tree.
    """

    def __init__(self, row: dict, total: int, bits: int):
        sizes = np.asarray(row["sizes"], np.int64)
        self.starts = np.cumsum(sizes) - sizes
        self.place = np.arange(sizes.sum()) - np.repeat(self.starts, sizes)
        self.train = np.repeat(np.asarray(row["learned"], bool), sizes)
        self.grams = [unpacked_keys(row["words"])[unpacked(row["tokens"], np.int32)]]
        for _ in range(DEPTH):
            self.grams.append(mixed(self.before(self.grams[-1]), self.grams[0]))
        self.counts, self.retained, self.total = [], [], max(total, 1)
        self.word = np.uint64(1 << (63 - bits))  # set in keys of single words, so they sort last in their partition

    def before(self, values: np.ndarray) -> np.ndarray:
        """The value of the preceding token."""
        return np.concatenate([values[:1], values[:-1]])

    def share(self, depth: int, at: np.ndarray) -> np.ndarray:
        """Relative frequency of tokens ``at`` after their ``depth`` preceding words."""
        return self.counts[depth][at] / (self.before(self.counts[depth - 1])[at] if depth else self.total)

    def divergence(self, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(tokens, keys of their contexts of ``depth`` words, log-ratio given that context and the shorter one).

        Each training token is left out of its own estimate: a context whose next words never repeat
        would else seem to know them all. Contexts that occur once can't pass and are left out.
        """
        at = np.flatnonzero((self.place >= depth) & (self.before(self.counts[depth - 1]) > 1))
        part, learned = np.zeros(len(at)), self.train[at]
        seen = at[learned]
        shorter, others = self.share(depth - 1, seen), self.before(self.counts[depth - 1])[seen] - 1
        part[learned] = np.log((self.counts[depth][seen] - 1 + PRIOR * shorter) / (others + PRIOR) / shorter)
        return at, self.before(self.grams[depth - 1])[at], part

    def questions(self) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
        """What to add up next, first the counts and then the divergences: the tokens of each depth, the
        distinct keys, their values, and the place of each token's key."""
        if not self.counts:
            places = [np.flatnonzero(self.place >= d) for d in range(DEPTH + 1)]
            asked = [(at, self.grams[d][at] & ~self.word | self.word * np.uint64(not d), self.train[at]) for d, at in enumerate(places)]
        else:
            asked = [(at, keys & ~self.word, part) for at, keys, part in (self.divergence(d) for d in range(1, DEPTH + 1))]
        tokens, keys, values = zip(*asked)
        keys, place = np.unique(np.concatenate(keys), return_inverse=True)
        return list(tokens), keys, np.bincount(place, np.concatenate(values), len(keys)), place

    def learn(self, totals: np.ndarray) -> None:
        """Take in the answers for the distinct keys asked for."""
        tokens, _, _, place = self.questions()
        kept = self.retained if self.counts else self.counts
        for at, got in zip(tokens, np.split(totals[place], np.cumsum([len(t) for t in tokens])[:-1])):
            kept.append(np.zeros(len(self.place), totals.dtype))
            kept[-1][at] = got

    def scores(self, distinct: int) -> tuple[np.ndarray, np.ndarray]:
        """log10 probability of each token by itself, and from its longest retained context."""
        alone = p = (self.counts[0] + ADDED) / (self.total + ADDED * (distinct + 1))
        for count, context, retained in zip(self.counts[1:], self.counts, self.retained):
            p = np.where(retained, (count + PRIOR * p) / (self.before(context) + PRIOR), p)
        return np.log10(alone), np.log10(p)


def restored(batch: pa.RecordBatch, total: int, bits: int) -> Iterator[tuple[dict, Block]]:
    """Each block of the batch with the answers it got so far taken in."""
    for i in range(batch.num_rows):
        row = {c: batch[c][i].values.to_numpy(zero_copy_only=False) for c in ("learned", "sizes")}
        row |= {c: batch[c][i].as_py() for c in ("words", "tokens")}
        block = Block(row, total, bits)
        for answers, (_, kind) in ROUNDS.items():
            if answers in batch.schema.names:
                block.learn(np.concatenate([np.zeros(0, kind), *(unpacked(x, kind) for x in batch[answers][i].as_py())]))
        yield {"block": batch["block"][i].as_py(), "names": batch["names"][i].values, **row}, block


def added_up(asked: pa.Table, name: str) -> pa.Table:
    """Answer the keys of each block from their values in all blocks, and count the distinct words with any."""
    sent, answer = ROUNDS[name]
    word = np.uint64(1 << 63)
    keys = [np.concatenate([unpacked_keys(x.as_py()), unpacked_keys(w.as_py()) | word]) for x, w in zip(asked["keys"], asked["words"])]
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    sums = np.bincount(place, np.concatenate([unpacked(x.as_py(), sent) for x in asked["values"]]), len(distinct))
    found = (sums >= DIVERGENCE if answer is np.bool_ else sums.astype(answer))[place]
    totals = [packed(x) for x in np.split(found, np.cumsum([len(k) for k in keys])[:-1])]
    first = np.zeros(len(keys), np.int64)
    first[0] = np.count_nonzero((sums > 0) & (distinct >= word))
    return pa.table({"block": asked["block"], "part": asked["part"], "totals": pa.array(totals, pa.binary()), "present": first})


def answered(state: DataFrame, name: str, total: int, bits: int) -> tuple[DataFrame, int]:
    """``state`` with the answers that its blocks ask for next in column ``name``, and the number of distinct words."""
    cut, width = np.uint64(max(63 - bits - KEY_BITS, 0)), np.uint64((1 << (63 - bits)) - 1)

    def send(batch: pa.RecordBatch) -> dict:
        out = {"block": [], "part": [], "keys": [], "words": [], "values": []}
        for row, block in restored(batch, total, bits):
            _, keys, values, _ = block.questions()
            parts, first = np.unique(keys >> np.uint64(64 - bits), return_index=True)
            out["block"] += [row["block"]] * len(parts)
            out["part"] += parts.tolist()
            if len(keys):
                for own in np.split(keys, first[1:]):
                    longer = len(own) - np.count_nonzero(own & block.word)
                    out["keys"].append(packed_keys((own[:longer] & width) >> cut))
                    out["words"].append(packed_keys(own[longer:] & width))
                out["values"] += map(packed, np.split(values.astype(ROUNDS[name][0]), first[1:]))
        return out

    sent = map_batches(state, send, "block long, part long, keys binary, words binary, values binary")
    totals = written(state.sparkSession, sent.groupBy("part").applyInArrow(lambda asked: added_up(asked, name), "block long, part long, totals binary, present long"))
    in_order = F.sort_array(F.collect_list(F.struct("part", "totals")))["totals"]
    joined = state.join(totals.groupBy("block").agg(in_order.alias("got")), "block", "left")
    joined = joined.withColumn(name, F.expr("coalesce(got, cast(array() AS array<binary>))")).drop("got")
    return joined, totals.agg(F.sum("present")).first()[0] or 0


def score(docs: DataFrame, train: Column, key: str = "doc_id") -> DataFrame:
    """(key, learned, n_tokens, n_known, train_tokens, base_score, score) of every row of ``docs``.

    ``score`` is the tree's log10 probability of the text and ``base_score`` that of single words by
    their smoothed frequency. Both learn from the rows where ``train`` holds (null: not). A null or
    empty text is just the end. Repeated rows are scored each.
    """
    texts = bucketed(blocks(docs, train, key), "block")  # joined with answers three times
    sizes = texts.select(F.expr("aggregate(zip_with(learned, sizes, (l, s) -> if(l, s, 0)), 0L, (a, x) -> a + x)").alias("n"))
    total, count = sizes.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    bits = max(count // BLOCKS_PER_PART, 1).bit_length()
    state, distinct = answered(texts, "counts", total, bits)
    state, _ = answered(state, "retained", total, bits)

    def rate(batch: pa.RecordBatch) -> dict:
        out = {c: [] for c in ("names", "learned", "n_tokens", "n_known", "base_score", "score")}
        for row, block in restored(batch, total, bits):
            alone, best = block.scores(distinct)
            sums = lambda x: np.add.reduceat(x, block.starts)
            for c, x in zip(out, (row["names"], row["learned"], row["sizes"], sums((block.counts[0] > 0).astype(np.int64)), sums(alone), sums(best))):
                out[c].append(pa.array(x))
        return {c: pa.concat_arrays(x) for c, x in out.items()}

    kind = dict(docs.select(key).dtypes)[key]
    rated = map_batches(state, rate, f"names {kind}, learned boolean, n_tokens long, n_known long, base_score double, score double")
    return rated.select(F.col("names").alias(key), "learned", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
