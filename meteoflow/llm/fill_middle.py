"""Fill-in-the-middle training texts: a text is cut in three and its middle moves to the end.

Texts are cut between units of letters, counted in characters, while they are held as UTF-8 bytes. A sparse
index of the multibyte characters alone converts between the two: it holds their positions and how many
bytes they have in excess of one, so a span of ASCII costs nothing and is plain arithmetic.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoflow.llm.common import map_batches

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Percent of the texts that are rearranged at all, and of those the percent that starts with the suffix.
REARRANGED, SUFFIX_FIRST = 90, 20
IS_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])


class ExceptionIndex:
    """Converts places in a UTF-8 text between characters and bytes."""

    def __init__(self, data: np.ndarray):
        self.at_byte = np.flatnonzero(data >= 0xC0)  # first bytes of the multibyte characters
        lead = data[self.at_byte]
        self.excess = np.zeros(len(lead) + 1, np.int64)  # bytes beyond one a character, up to each exception
        np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0), out=self.excess[1:])
        self.at_char = self.at_byte - self.excess[:-1]

    def chars(self, byte: np.ndarray | int) -> np.ndarray | int:
        """Characters before a byte that starts one."""
        return byte - self.excess[np.searchsorted(self.at_byte, byte)]

    def bytes(self, char: np.ndarray | int) -> np.ndarray | int:
        """Bytes before a character."""
        return char + self.excess[np.searchsorted(self.at_char, char)]


def unit_starts(data: np.ndarray, index: ExceptionIndex) -> np.ndarray:
    """First characters of the units of a text: a run of ASCII letters, or any other single character."""
    letter = IS_LETTER[data]
    inside = np.zeros(len(data), bool)  # a letter after another, or a byte within a character
    inside[1:] = letter[1:] & letter[:-1]
    inside |= (data & 0xC0) == 0x80
    return index.chars(np.flatnonzero(~inside))


def rearrange(text: bytes, draws: tuple[int, int, int, int], rearranged: int = REARRANGED, suffix_first: int = SUFFIX_FIRST) -> tuple:
    """(units, form, prefix characters, middle characters, output) of one text, by four random numbers."""
    data = np.frombuffer(text, np.uint8)
    index = ExceptionIndex(data)
    starts = unit_starts(data, index)
    n = len(starts)
    if not text or draws[2] % 100 >= rearranged or any(mark.encode() in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    ends = np.append(starts, index.chars(len(data)))
    a, b = (int(ends[k]) for k in sorted((draws[0] % (n + 1), draws[1] % (n + 1))))
    i, j = (int(index.bytes(k)) for k in (a, b))
    first, middle, last = PREFIX.encode() + text[:i], MIDDLE.encode() + text[i:j], SUFFIX.encode() + text[j:]
    if draws[3] % 100 < suffix_first:
        return n, "spm", a, b - a, last + first + middle
    return n, "psm", a, b - a, first + last + middle


def draws(key: Column, seed: int = 1) -> Column:
    """Four random numbers below 2**32 for each key: the first digits of the SHA-256 of the seed and the key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return F.array(*[F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)])


def fill_middle(docs: DataFrame, key: str = "doc_id", seed: int = 1, rearranged: int = REARRANGED, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """(key, n, form, prefix_chars, middle_chars, output) of every row; other columns are left behind.

    ``form`` is psm (prefix, suffix, middle), spm (suffix first) or plain. Empty texts, ``rearranged`` percent
    short of all, and texts that hold a mark themselves stay plain: their output is the text, and the lengths are
    null. A null text reads as empty. Rows of one key and text come out alike; all rows without a key share their draws.
    """
    picked = docs.select(key, F.coalesce("text", F.lit("")).cast("binary").alias("text"), draws(F.col(key), seed).alias("draws"))

    def run(batch: pa.RecordBatch) -> dict:
        made = [rearrange(t.as_py(), d, rearranged, suffix_first) for t, d in zip(batch["text"], batch["draws"].to_pylist())]
        return {key: batch[key]} | dict(zip(("n", "form", "prefix_chars", "middle_chars", "output"), map(list, zip(*made))))

    schema = f"`{key}` {dict(picked.dtypes)[key]}, n long, form string, prefix_chars long, middle_chars long, output binary"
    return map_batches(picked, run, schema).withColumn("output", F.col("output").cast("string"))


def restore(output: Column, form: Column) -> Column:
    """The text that ``output`` was made from. No text that was rearranged holds a mark, so the marks part it."""
    body = F.substr(output, F.lit(len(PREFIX) + 1))  # every mark has the same length
    middle = F.substring_index(body, MIDDLE, -1)
    rest = F.substring_index(body, MIDDLE, 1)
    psm = F.concat(F.substring_index(rest, SUFFIX, 1), middle, F.substring_index(rest, SUFFIX, -1))
    spm = F.concat(F.substring_index(rest, PREFIX, -1), middle, F.substring_index(rest, PREFIX, 1))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
