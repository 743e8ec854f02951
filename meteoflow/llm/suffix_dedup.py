"""Remove long byte strings that occur earlier in the corpus.

Every string of LENGTH bytes belongs to the least of its 32-byte grams. Neighbouring strings that
share that gram form a block, so texts that share a passage share its blocks, wherever they start,
and only hashes of blocks travel. A block that occurs earlier as a whole is removed at once.

Blocks that differ but share their gram, as at the ends of a passage, overlap in part. Their bytes
are gathered by gram and the suffixes in them are sorted. The sort compares two suffixes by prefix
polynomial hashes: binary search finds how far they agree, so a comparison takes logarithmic time.
Neighbours that agree on LENGTH bytes are checked byte by byte.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.llm.common import map_batches, texts_of, written
from meteoflow.operators.ranking import global_positions

LENGTH, GRAM = 100, 32
SPAN = LENGTH - GRAM + 1
#: Places are counted from anew after so many bytes, so that they fit the low 16 bits of a gram's key.
PIECE = 60_000
_rng = np.random.default_rng(11)
_BYTE = _rng.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE, _MIX = (int(x) * 2 + 1 for x in _rng.integers(1 << 60, 1 << 62, 2))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``n`` powers of the hash base modulo 2^64, and of its inverse."""
    if len(_powers[0]) < n:
        size = 1 << n.bit_length()
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def prefix_hashes(text: np.ndarray) -> np.ndarray:
    """Polynomial hashes of all prefixes of a text."""
    out = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(_BYTE[text] * powers(len(text) + 1)[0][: len(text)], out=out[1:])
    return out


def hashes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of text[start:end], equal for equal strings anywhere."""
    h = (prefix[end] - prefix[start]) * powers(len(prefix))[1][start]
    h = (h ^ (h >> np.uint64(32))) * np.uint64(_MIX)
    return h ^ (h >> np.uint64(29))


def blocks(text: np.ndarray, prefix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(gram, place of the gram, first start, end of starts) of each run of strings with one least gram."""
    n = len(text) - LENGTH + 1
    grams = (prefix[GRAM:] - prefix[:-GRAM]) * powers(len(prefix))[1][: len(prefix) - GRAM]
    grams = (grams ^ (grams >> np.uint64(32))) * np.uint64(_MIX)
    low, out = np.uint64(0xFFFF), []
    for o in range(0, n, PIECE):
        part = grams[o : o + min(PIECE, n - o) + SPAN - 1]
        least = (part & ~low) | np.arange(len(part), dtype=np.uint64)
        width = 1
        while width < SPAN:
            step = min(width, SPAN - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        least = least[first]
        out.append((least >> np.uint64(16), (least & low).astype(np.int64) + o, first + o, np.append(first[1:], min(PIECE, n - o)) + o))
    return tuple(np.concatenate(c) for c in zip(*out))


def packed(start: np.ndarray, count: np.ndarray, place: np.ndarray) -> np.ndarray:
    """A block in one integer: first start, number of starts, and how far in its gram lies."""
    return (start << 24) | (count << 8) | (place - start)


def unpacked(at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return at >> 24, (at >> 8) & 0xFFFF, at & 0xFF


def repeats(*keys: np.ndarray) -> np.ndarray:
    """Where sorted rows equal the row before them."""
    same = np.zeros(len(keys[0]), bool)
    same[1:] = np.logical_and.reduce([k[1:] == k[:-1] for k in keys])
    return same


def block_rows(docs: DataFrame) -> DataFrame:
    """(gram, block, doc_id, at) of all blocks; ``block`` 0 marks one that occurs earlier.

    Copies within a batch are settled there, so a text with many copies sends few of them on.
    """

    def rows(batch: pa.RecordBatch) -> dict | None:
        parts = []
        for doc, raw in zip(batch["doc_id"].to_pylist(), batch["text"]):
            text = np.frombuffer(raw.as_buffer(), np.uint8)
            if len(text) >= LENGTH:
                prefix = prefix_hashes(text)
                gram, place, start, end = blocks(text, prefix)
                whole = hashes(prefix, start, end + LENGTH - 1) | np.uint64(1)
                parts.append((gram.view(np.int64), whole.view(np.int64), np.full(len(gram), doc), packed(start, end - start, place)))
        if not parts:
            return None
        gram, block, doc, at = (np.concatenate(c) for c in zip(*parts))
        order = np.lexsort((at, doc, block, gram))
        gram, block, doc, at = gram[order], block[order], doc[order], at[order]
        again = repeats(gram, block)
        return {"gram": np.where(again, doc, gram), "block": np.where(again, 0, block), "doc_id": doc, "at": at}

    return map_batches(docs, rows, "gram long, block long, doc_id long, at long")


def by_group(df: DataFrame, key: str, fn: Callable[[pa.Table], dict | None], schema: str) -> DataFrame:
    """Apply ``fn`` to runs of whole groups of ``key``, one sorted partition after another."""
    from meteoflow.llm.common import as_batch
    from pyspark.sql.pandas.types import to_arrow_schema

    made = to_arrow_schema(df.sparkSession.createDataFrame([], schema).schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def results(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            out = fn(pa.Table.from_batches(parts)) if parts else None
            if out is not None:
                yield as_batch(out, made)

        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch[key].to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut or (held and held[-1][key][-1].as_py() != keys[0]):
                yield from results([*held, batch.slice(0, cut)] if cut else held)
                held = []
            held.append(batch.slice(cut))
        yield from results(held)

    return df.repartition(key).sortWithinPartitions(key).mapInArrow(run, schema)


def _marks(rows: pa.Table) -> dict:
    """Blocks that occur earlier (gram 0), and the first of each of several blocks that share a gram."""
    gram, block, doc, at = (rows[c].to_numpy() for c in ("gram", "block", "doc_id", "at"))
    order = np.lexsort((at, doc, block, gram))
    gram, block, doc, at = gram[order], block[order], doc[order], at[order]
    earlier = (block == 0) | repeats(gram, block)
    first = np.flatnonzero(~earlier)
    beside = repeats(gram[first])
    beside[:-1] |= beside[1:]
    keep = earlier.copy()
    keep[first[beside]] = True
    return {"doc_id": doc[keep], "at": at[keep], "gram": np.where(earlier, 0, gram)[keep]}


def agreeing(prefix: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many bytes, up to LENGTH, the suffixes at a and b have in common: a binary search over hashes."""
    inverse = powers(len(prefix))[1]
    equal = lambda a, b, n: (prefix[a + n] - prefix[a]) * inverse[a] == (prefix[b + n] - prefix[b]) * inverse[b]
    common = np.where(equal(a, b, LENGTH), LENGTH, 0)
    rest = np.flatnonzero(common == 0)
    a, b, low = a[rest], b[rest], np.zeros(len(rest), np.int64)
    for step in (64, 32, 16, 8, 4, 2, 1):
        fits = low + step < LENGTH
        i, j = a + np.where(fits, low, 0), b + np.where(fits, low, 0)
        low += step * (fits & equal(i, j, step))
    common[rest] = low
    return common


def sort_suffixes(text: np.ndarray, prefix: np.ndarray, suffix: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Order of suffixes by their first LENGTH bytes within each group (``group`` is sorted).

    A bottom-up merge sort: all pairs of runs merge at once, each suffix finding its place in the
    other run by binary search.
    """
    order = np.arange(len(suffix))
    first = np.flatnonzero(~repeats(group))
    size = np.diff(np.append(first, len(group)))
    begin, size = np.repeat(first, size), np.repeat(size, size)
    rank, width = np.arange(len(group)) - begin, 1
    while (active := np.flatnonzero(size > width)).size:
        r, b = rank[active], begin[active]
        other = (r // width) ^ 1
        low, high = np.minimum(other * width, size[active]), np.minimum((other + 1) * width, size[active])
        start, own, left = low.copy(), suffix[order[active]], other % 2 == 1
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            there = suffix[order[b[open_] + middle]]
            n = agreeing(prefix, own[open_], there)
            last = np.minimum(n, LENGTH - 1)
            before = np.where(n == LENGTH, ~left[open_], text[there + last] < text[own[open_] + last])
            low[open_] = np.where(before, middle + 1, low[open_])
            high[open_] = np.where(before, high[open_], middle)
        place = b + (r // (2 * width)) * 2 * width + r % width + (low - start)
        order[place] = order[active]
        width *= 2
    return order


def _overlaps(rows: pa.Table) -> dict | None:
    """(doc_id, start) of the strings in these blocks that occur earlier in them."""
    gram, doc, at = (rows[c].to_numpy() for c in ("gram", "doc_id", "at"))
    start, count, place = unpacked(at)
    bodies = rows["body"].to_pylist()
    text = np.frombuffer(b"".join(bodies), np.uint8)
    prefix = prefix_hashes(text)
    offset = np.cumsum([0, *map(len, bodies)])[:-1]
    row = np.repeat(np.arange(len(count)), count)
    inside = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    suffix = offset[row] + inside
    whole = hashes(prefix, suffix, suffix + LENGTH)
    by_hash = np.argsort(whole, kind="stable")
    again = repeats(whole[by_hash])
    again[:-1] |= again[1:]
    some = by_hash[again]  # a string whose hash is alone repeats nothing
    if not len(some):
        return None
    row, suffix, inside = row[some], suffix[some], inside[some]
    # equal strings have their gram at the same distance from their start
    ordered = np.lexsort((place[row] - inside, gram[row]))
    row, suffix, inside = row[ordered], suffix[ordered], inside[ordered]
    group = np.cumsum(~repeats(gram[row], place[row] - inside))
    order = sort_suffixes(text, prefix, suffix, group)
    row, suffix, inside = row[order], suffix[order], inside[order]
    same = repeats(group)
    near = np.flatnonzero(same)
    strings = np.lib.stride_tricks.sliding_window_view(text, LENGTH)
    for i in range(0, len(near), 100_000):
        some = near[i : i + 100_000]
        same[some] = (strings[suffix[some]] == strings[suffix[some - 1]]).all(1)
    string = np.cumsum(~same)
    doc, begin = doc[row], start[row] + inside
    order = np.lexsort((begin, doc, string))
    later = order[repeats(string[order])]
    return {"doc_id": doc[later], "start": begin[later]}


def _bodies(batch: pa.RecordBatch) -> dict | None:
    out = []
    for doc, raw, marks in zip(batch["doc_id"].to_pylist(), batch["text"], batch["marks"]):
        text = raw.as_py()
        at, gram = (marks.values.field(c).to_numpy() for c in ("at", "gram"))
        for a, g in zip(at[gram != 0].tolist(), gram[gram != 0].tolist()):
            out.append((g, doc, a, text[a >> 24 : (a >> 24) + ((a >> 8) & 0xFFFF) + LENGTH - 1]))
    return dict(zip(("gram", "doc_id", "at", "body"), zip(*out))) if out else None


def _without(batch: pa.RecordBatch) -> dict:
    kept, removed, spans = [], [], []
    for raw, marks, starts in zip(batch["text"], batch["marks"], batch["starts"]):
        text = np.frombuffer(raw.as_buffer(), np.uint8)
        edges = np.zeros(len(text) + 1, np.int64)
        if marks.is_valid:
            at, gram = (marks.values.field(c).to_numpy() for c in ("at", "gram"))
            start, count, _ = unpacked(at[gram == 0])
            np.add.at(edges, start, 1)
            np.add.at(edges, start + count + LENGTH - 1, -1)
        if starts.is_valid:
            start = starts.values.to_numpy()
            np.add.at(edges, start, 1)
            np.add.at(edges, start + LENGTH, -1)
        gone = np.cumsum(edges)[:-1] > 0
        kept.append(text[~gone].tobytes())
        removed.append(int(gone.sum()))
        spans.append(int((gone & ~np.append(False, gone[:-1])).sum()) if len(gone) else 0)
    return {"doc_id": batch["doc_id"], "kept": kept, "n_removed": removed, "n_spans": spans}


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, kept, n_removed, n_spans): the bytes left of each text, and how many are gone in how many runs.

    A byte goes if a string of LENGTH bytes over it also starts earlier: in a document of smaller
    doc_id or before in the same one. ``kept`` is binary, since a cut can split a character. Null is
    an empty text. Rows without a doc_id are left out. Of rows that share a doc_id each is a document
    of its own, ordered by a digest of the text, so of a repeated row one keeps its text.
    """
    docs = texts_of(docs, "doc_id")
    if docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        return _remove_repeats(docs)
    rows = written(docs.sparkSession, docs.withColumn("row", F.monotonically_increasing_id()))
    places = global_positions(rows.select("doc_id", "row", F.sha2("text", 256).alias("digest")), ["doc_id", "digest", "row"])
    places = written(docs.sparkSession, places.select("doc_id", "row", "pos"))
    left = _remove_repeats(rows.drop("doc_id").join(places, "row").select(F.col("pos").alias("doc_id"), "text"))
    return left.withColumnRenamed("doc_id", "pos").join(places, "pos").select("doc_id", "kept", "n_removed", "n_spans")


def _remove_repeats(docs: DataFrame) -> DataFrame:
    found = by_group(block_rows(docs), "gram", _marks, "doc_id long, at long, gram long")
    marks = written(docs.sparkSession, found.groupBy("doc_id").agg(F.collect_list(F.struct("at", "gram")).alias("marks")))
    marked = docs.join(marks.hint("shuffle_hash"), "doc_id", "left")
    open_blocks = map_batches(marked.where("exists(marks, m -> m.gram <> 0)"), _bodies, "gram long, doc_id long, at long, body binary")
    late = by_group(open_blocks, "gram", _overlaps, "doc_id long, start long").groupBy("doc_id").agg(F.collect_list("start").alias("starts"))
    return map_batches(marked.join(late.hint("shuffle_hash"), "doc_id", "left"), _without, "doc_id long, kept binary, n_removed long, n_spans long")
