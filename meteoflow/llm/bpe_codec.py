"""Byte-level BPE encoding and decoding, merged through a segment tree.

Each piece of text starts as single bytes. A segment tree over the adjacent pairs holds,
at its root, the leftmost pair of lowest merge rank; applying it updates a logarithmic
number of nodes, so a piece of n bytes without any space takes O(n log n).
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from meteoflow.llm.common import set_aside

#: The split pattern of the vocabulary, with white space spelled out as Unicode defines it.
SPACES = "\t\n\x0b\x0c\r \x85\xa0  -     　"
PATTERN = (
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACES}\p{{L}}\p{{N}}]+"
    rf"|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+"
)
#: No token spans a border between a visible character and white space after it.
CHUNK = re.compile(f"[{SPACES}]*[^{SPACES}]+|[{SPACES}]+")
#: Encoded chunks and pieces remembered by a worker (at most some 400 bytes each), and the longest worth remembering.
REMEMBERED, REMEMBERED_PIECES, REMEMBERED_CHARS = 200_000, 500_000, 64
#: Texts whose new pieces are merged together, and the leaf of a pair without a rank.
TOGETHER, NONE = 500, 1 << 62


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary file, mapped to the byte.

    Printable Latin-1 characters stand for themselves; the others follow from U+0100 on, in order.
    """
    shown = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


def merge(ids: list[int], ranks: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """Merge the leftmost pair of lowest rank until no adjacent pair has a rank.

    ``ranks`` maps a pair of ids to (rank, merged id).
    """
    n = len(ids)
    if n < 2:
        return ids
    ids, none, rank = list(ids), 1 << 62, ranks.get
    size = 1 << (n - 2).bit_length()  # a leaf for each adjacent pair, numbered by its left member
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    found = [rank(pair) for pair in zip(ids, ids[1:])]
    tree = [none] * size + [f[0] * size + i if f else none for i, f in enumerate(found)] + [none] * (size - n + 1)
    for i in range(size - 1, 0, -1):
        x, y = tree[2 * i], tree[2 * i + 1]
        tree[i] = x if x < y else y
    while (least := tree[1]) < none:  # rank first, then place
        i = least % size
        j = after[i]
        ids[i] = rank((ids[i], ids[j]))[1]
        ids[j] = -1
        k = after[i] = after[j]
        if k < n:
            before[k] = i
        changed = [(i, rank((ids[i], ids[k])) if k < n else None)]
        if j < n - 1:
            changed.append((j, None))
        if (h := before[i]) >= 0:
            changed.append((h, rank((ids[h], ids[i]))))
        for leaf, pair in changed:
            at = leaf + size
            tree[at] = pair[0] * size + leaf if pair else none
            while at > 1:
                x, y = tree[at], tree[at ^ 1]
                at >>= 1
                least = x if x < y else y
                if tree[at] == least:
                    break
                tree[at] = least
    return [x for x in ids if x >= 0]


class Merges:
    """The merge ranks of a vocabulary as arrays, to merge many short pieces at once."""

    def __init__(self, ranks: dict[tuple[int, int], tuple[int, int]]):
        self.width = 1 + max((max(pair) for pair in ranks), default=0)
        codes = np.array([a * self.width + b for a, b in ranks], np.int64)
        order = np.argsort(codes)
        found = np.array(list(ranks.values()), np.int64).reshape(-1, 2)
        self.codes, self.rank = np.append(codes[order], np.iinfo(np.int64).max), np.append(found[order, 0], 0)
        self.merged = np.zeros(1 + found[:, 0].max(initial=0), np.int64)
        self.merged[found[:, 0]] = found[:, 1]

    def leaves(self, left: np.ndarray, right: np.ndarray, place: np.ndarray, size: int) -> np.ndarray:
        """Leaf values of pairs: rank first, then place; NONE where the pair has no rank."""
        code = np.where((left < 0) | (right < 0) | (left >= self.width) | (right >= self.width), -1, left * self.width + right)
        at = np.searchsorted(self.codes, code)
        return np.where(self.codes[at] == code, self.rank[at] * size + place, NONE)

    def apply(self, pieces: list[bytes], first: np.ndarray, size: int) -> list[bytes]:
        """``merge`` of pieces of at most ``size`` + 1 bytes: a row for each, with its own segment tree."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        ids = np.full((len(pieces), size + 2), -1, np.int64)
        ids[np.arange(size + 2) < lengths[:, None]] = first[np.frombuffer(b"".join(pieces), np.uint8)]
        after = np.tile(np.arange(1, size + 3), (len(pieces), 1))
        before = after - 2
        tree = np.full((len(pieces), 2 * size), NONE)
        tree[:, size:] = self.leaves(ids[:, :size], ids[:, 1 : size + 1], np.arange(size), size)
        level = size
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2
        row = np.flatnonzero(tree[:, 1] < NONE)
        while len(row):
            rank, i = np.divmod(tree[row, 1], size)
            j = after[row, i]
            k = after[row, j]
            ids[row, i], ids[row, j] = self.merged[rank], -1
            after[row, i], before[row, k] = k, i
            h = before[row, i]
            here = self.leaves(ids[row, i], ids[row, k], i, size)
            at = np.stack([i, np.where(j < size, j, i), np.where(h >= 0, h, i)])
            tree[row, at + size] = [here, np.where(j < size, NONE, here), np.where(h >= 0, self.leaves(ids[row, h], ids[row, i], h, size), here)]
            at += size
            while at[0, 0] > 1:  # all leaves are equally deep
                at >>= 1
                tree[row, at] = np.minimum(tree[row, 2 * at], tree[row, 2 * at + 1])
            row = row[tree[row, 1] < NONE]
        left = ids >= 0
        packed, ends = ids[left].astype(np.int32).tobytes(), np.cumsum(4 * left.sum(1)).tolist()
        return [packed[a:b] for a, b in zip([0, *ends], ends)]


class Codec:
    """Encodes text to ids and ids to text by one vocabulary file."""

    def __init__(self, path: str):
        import regex

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        letters, vocab = byte_letters(), spec["model"]["vocab"]
        self.first = [vocab[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self.ranks = {(vocab[a], vocab[b]): (r, vocab[a + b]) for r, (a, b) in enumerate(pairs)}
        special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.special = {t: np.array([i], np.int32).tobytes() for t, i in special.items()}
        self.bytes = {i: bytes(letters[c] for c in t) for t, i in vocab.items() if t not in special}
        self.bytes |= {i: t.encode() for t, i in special.items()}
        self.pieces = regex.compile(PATTERN).findall
        self.cuts = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self.seen: dict[str, bytes] = {}
        self.merged: dict[str, bytes] = {}
        self.merges, self.first_ids = Merges(self.ranks), np.array(self.first, np.int64)

    def prepare(self, texts: list[str]) -> None:
        """Merge the short pieces that are new in ``texts``, all of about the same length at once."""
        new = set()
        for text in texts:
            new.update(CHUNK.findall(text))
        new.difference_update(self.seen)
        sizes: dict[int, dict[str, bytes]] = {}
        for piece in {p for c in new if len(c) <= REMEMBERED_CHARS for p in self.pieces(c)}.difference(self.merged):
            raw = piece.encode()
            sizes.setdefault(1 << max(len(raw) - 2, 0).bit_length(), {})[piece] = raw
        if len(self.merged) >= REMEMBERED_PIECES:
            self.merged.clear()
        for size, group in sizes.items():
            self.merged.update(zip(group, self.merges.apply(list(group.values()), self.first_ids, size)))

    def piece(self, text: str) -> bytes:
        """The ids of a piece of the split pattern, remembered apart from the punctuation around it."""
        found = self.merged.get(text)
        if found is None:
            found = array("i", merge([self.first[b] for b in text.encode()], self.ranks)).tobytes()
            if len(text) <= REMEMBERED_CHARS:
                if len(self.merged) >= REMEMBERED_PIECES:
                    self.merged.clear()
                self.merged[text] = found
        return found

    def chunk(self, text: str) -> bytes:
        """The ids of a chunk as packed 32-bit integers."""
        found = self.seen.get(text)
        if found is None:
            found = b"".join(map(self.piece, self.pieces(text)))
            if len(text) <= REMEMBERED_CHARS:
                if len(self.seen) >= REMEMBERED:
                    self.seen.clear()
                self.seen[text] = found
        return found

    def encode(self, text: str) -> bytes:
        """The ids of a text as packed 32-bit integers; special tokens in the text become their ids."""
        if self.cuts is None or not self.cuts.search(text):
            return b"".join(map(self.chunk, CHUNK.findall(text)))
        return b"".join(
            self.special[part] if k % 2 else b"".join(map(self.chunk, CHUNK.findall(part)))
            for k, part in enumerate(self.cuts.split(text))
        )

    def decode(self, ids: list[int]) -> str:
        """The text of ids; bytes that aren't UTF-8 read as U+FFFD and unknown ids as nothing."""
        return b"".join([self.bytes.get(i, b"") for i in ids]).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    """One codec per worker and vocabulary file."""
    return Codec(path)


def vocabulary(path: str | None = None) -> str:
    """The vocabulary file: ``path``, or the 50k byte-level one in the folder TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode(text: Column, path: str | None = None) -> Column:
    """Token ids of a text column as array<int>; a null or empty text gives no ids."""
    path = vocabulary(path)

    @arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        known, coded = codec(path), []
        for start in range(0, len(texts), TOGETHER):
            some = texts.slice(start, TOGETHER).to_pylist()
            known.prepare(some)
            coded += map(known.encode, some)
        ends = np.cumsum([0, *(len(c) // 4 for c in coded)], dtype=np.int64)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(coded), np.int32)))

    return ids(F.coalesce(text, F.lit("")))


def decode(ids: Column, path: str | None = None) -> Column:
    """The text that an array<int> column of ids stands for; null gives an empty text."""
    path = vocabulary(path)

    @arrow_udf("string")
    def text(lists: pa.Array) -> pa.Array:
        known = codec(path)
        return pa.array([known.decode(x.values.to_numpy().tolist()) for x in lists], pa.string())

    return text(F.coalesce(ids, F.array().cast("array<int>")))


def round_trip(docs: DataFrame, key: str = "doc_id", path: str | None = None) -> DataFrame:
    """(key, ids, decoded) of every row: its text's token ids, and the text that they decode to.

    Both are made in one step, so a task holds one vocabulary. A null text reads as empty; repeated rows come out alike.
    """
    path, names = vocabulary(path), ["ids", "decoded"]
    picked = docs.select(key, F.coalesce("text", F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = codec(path)
        for whole in batches:
            for start in range(0, whole.num_rows, TOGETHER):
                some = whole.slice(start, TOGETHER)
                texts = some["text"].to_pylist()
                known.prepare(texts)
                ids = [np.frombuffer(known.encode(text), np.int32) for text in texts]
                made = [pa.array(ids, pa.list_(pa.int32())), pa.array([known.decode(i.tolist()) for i in ids], pa.string())]
                yield pa.RecordBatch.from_arrays([some[key], *made], names=[key, *names])

    return picked.mapInArrow(run, f"`{key}` {dict(picked.dtypes)[key]}, ids array<int>, decoded string")


def encode_documents(docs: DataFrame, path: str | None = None, text: str = "text") -> DataFrame:
    """Replace the text of ``docs`` by its token ids in column ``ids``; every row stays."""
    docs, named = set_aside(docs, text)
    return named(docs.withColumn(text, encode(F.col(text), path)).withColumnRenamed(text, "ids"))
