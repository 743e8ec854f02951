"""Landings and their reading rows, from raw JSON rows to typed readings."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.functions import keys as K
from meteoflow.functions import timefn as T
from meteoflow.functions import tokens as J

READING_COLUMNS = ["file_id", "row_pos", "wsi", "element", "ts", "value_kind", "value", "quality_ok"]


def with_file_keys(files: DataFrame) -> DataFrame:
    """Station, cadence and period keys from each file name (the ids inside rows are ignored)."""
    name = F.col("file_name")
    period = K.file_period(name)
    kind = K.file_kind(name)
    return files.select(
        "*",
        kind.alias("kind"),
        K.cadence_of_kind(kind).alias("cadence"),
        K.file_wsi(name).alias("wsi"),
        period.alias("period"),
        F.when(F.length(period) == 6, F.lit("month")).when(F.length(period) == 8, F.lit("day")).alias("period_kind"),
    )


# Parsing fewer bytes than this on one core is quicker than spreading them.
SPREAD_MIN_BYTES = 4 << 20


def spread(rows: DataFrame, scan: DataFrame, volume: int | None = None) -> DataFrame:
    """Spread rows over all cores before CPU-heavy parsing when the scan is under-split.

    ``scan`` is the plain table scan the rows come from; its split count is
    known from the file layout without running anything, and ``volume`` is the
    byte size of the landings the rows belong to. A large deployment reads many
    files and row groups, so the scan already has more partitions than cores
    and nothing changes. A few large row groups would otherwise leave one task
    parsing almost everything. Hashing on the row key keeps the spread
    deterministic across task retries.
    """
    if volume is not None and volume < SPREAD_MIN_BYTES:
        return rows
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if scan.rdd.getNumPartitions() >= cores:
        return rows
    return rows.repartition(cores, "file_id", "row_pos")


def landing_health(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Classify landings: ``reason`` is null for a good landing, else the first failure.

    Failures in order: http_status, empty, not_envelope, truncated (a row that
    is not valid JSON). ``n_rows`` counts the reading rows held for the file.
    The row scan is an aggregate per file, so it shrinks to one row per file
    before any shuffle. Landings stored with their health aren't looked into again.
    """
    if {"reason", "n_rows"} <= set(files.columns):
        return files
    per_file = rows.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        J.sql(f"bool_and({is_plain('row_json')} OR {J.json_is_valid('row_json')})").alias("all_valid"),
    )
    reason = (
        F.when(F.col("status") != 200, F.lit("http_status"))
        .when(F.coalesce(F.col("n_bytes"), F.lit(0)) <= 0, F.lit("empty"))
        .when(F.col("header").isNull(), F.lit("not_envelope"))
        .when(~F.coalesce(F.col("all_valid"), F.lit(True)), F.lit("truncated"))
    )
    return (
        files.join(per_file, "file_id", "left")
        .withColumn("n_rows", F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint"))
        .withColumn("reason", reason)
        .drop("all_valid")
    )


def good_landings(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Landings that can be loaded, with their file keys."""
    return with_file_keys(landing_health(files, rows).where(F.col("reason").isNull()).drop("reason"))


def typed_columns(cells: str, text: str | None = None) -> dict[str, str]:
    """Reading columns (as expression text) from a row's cells, and its JSON ``text`` where it is at hand.

    Time, value and quality count from the end. Rows that are not arrays of at
    least six cells are ``bad_row``.
    """
    ok = f"({cells} IS NOT NULL AND size({cells}) >= 6)"
    value_cell = J.cell(cells, -3)
    kind = f"CASE WHEN {ok} THEN {J.value_kind(value_cell, text and J.written_cell(text, -3))} ELSE 'bad_row' END"
    ts_text = J.string_cell(J.cell(cells, -4))
    return {
        "element": f"CASE WHEN {ok} THEN {J.as_text(J.cell(cells, 1))} END",
        "ts": f"CASE WHEN {ok} THEN {T.parse_utc_ts_sql(ts_text)} END",
        "value_kind": kind,
        "value": f"CASE WHEN {ok} THEN {J.number_value(value_cell)} END",
        "quality_ok": f"CASE WHEN {ok} THEN {J.quality_passes(J.cell(cells, -1))} ELSE false END",
    }


#: Rows as nearly all files have them: cells of ASCII words, a time, and numbers of ordinary length. Digits and letters are
#: listed one by one, as Java looks single characters up in a table but tries ranges in turn.
_DIGIT = "[0123456789]"
_TEXT = r'"[0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz_. :\-]*+"'
_NUMBER = rf"-?(?:0|[123456789]{_DIGIT}{{0,14}})(?:[.]{_DIGIT}{{1,9}})?"
_TIME = '"[123456789]ddd-dd-ddTdd:dd:ddZ"'.replace("d", _DIGIT)
PLAIN_ROW = rf"^\[{_TEXT},{_TEXT},(?:{_TEXT},)??{_TIME},(?:null|{_NUMBER}),(?:null|{_NUMBER}|{_TEXT}),(?:null|{_NUMBER})\]\z"


def is_plain(text: str) -> str:
    """Whether a row's JSON text is written plainly, so that its cells can be split at the commas."""
    return f"{text} RLIKE r'{PLAIN_ROW}'"


def plain_columns(parts: str) -> dict[str, str]:
    """The columns of ``typed_columns`` from a plain row's text split at the commas.

    ``null`` is never cast to a number, since a failing cast costs more than the rest of the row.
    """
    element, value, quality = J.cell(parts, 1), J.cell(parts, -3), J.cell(parts, -1)
    return {
        "element": f"substring({element}, 2, length({element}) - 2)",
        "ts": f"try_cast(substring({J.cell(parts, -4)}, 2, 20) AS TIMESTAMP)",
        "value_kind": f"CASE WHEN {value} = 'null' THEN 'null' WHEN instr({value}, '.') > 0 THEN 'float' ELSE 'int' END",
        "value": f"try_cast(nullif({value}, 'null') AS DOUBLE) + 0.0D",  # minus zero is zero
        "quality_ok": f"CASE WHEN {quality} = 'null]' THEN false ELSE coalesce(try_cast(rtrim(']', {quality}) AS DOUBLE) = 0.0D, false) END",
    }


def with_typed_columns(df: DataFrame, cells: str, carry: list[str], text: str | None = None) -> DataFrame:
    """Append the typed reading columns, evaluating the JSON parse once per row.

    Plain rows of ``text`` are split instead of parsed, which takes a fraction of the time. The typed
    values come out of a generator. Filters on them therefore stay above it and cannot be pushed down
    into the scan, where the optimizer would otherwise inline the parse once per reference.
    """
    if text is None:
        parsed = df.select(*carry, J.sql(cells).alias("_cells"))
        return parsed.selectExpr(*carry, f"inline(array(named_struct({_named(typed_columns('_cells'))})))")
    split = df.selectExpr(*carry, f"{text} AS _text", f"CASE WHEN {is_plain(text)} THEN split({text}, ',') END AS _parts")
    parsed = split.selectExpr(
        *carry, "_text", f"CASE WHEN _parts IS NULL THEN {cells} END AS _cells".replace(text, "_text"),
        f"CASE WHEN _parts IS NOT NULL THEN named_struct({_named(plain_columns('_parts'))}) END AS _plain")
    return parsed.selectExpr(*carry, f"inline(array(coalesce(_plain, named_struct({_named(typed_columns('_cells', '_text'))}))))")


def _named(cols: dict[str, str]) -> str:
    return ", ".join(f"'{name}', {expr}" for name, expr in cols.items())


# Landings are broadcast to the reading rows only below this many rows: about
# 100 bytes a landing keeps the broadcast table under ~50 MB.
MAX_BROADCAST_LANDINGS = 500_000


class LandingBound:
    """Proven size of the landings a job reads: their count and body bytes.

    Taken by one aggregate over the landing table only. Good landings are a
    subset of the candidates, so this bounds the table that may be broadcast
    to the reading rows, and the bytes say how much JSON is to be parsed.
    """

    def __init__(self, rows: int, volume: int):
        self.rows = rows
        self.volume = volume


def landing_bound(files: DataFrame) -> LandingBound:
    got = files.agg(F.count(F.lit(1)).alias("n"), F.sum(F.coalesce("n_bytes", F.lit(0))).alias("b")).first()
    return LandingBound(int(got["n"]), int(got["b"] or 0))


def landing_keys(rows: DataFrame, files: DataFrame) -> list[str]:
    """What joins rows to landings: the file and, where both have it, the partition, so that others aren't read."""
    return ["file_id", *(["part"] if "part" in rows.columns and "part" in files.columns else [])]


def join_landings(rows: DataFrame, files: DataFrame, bound: LandingBound | None) -> DataFrame:
    """Join reading rows to per-landing columns.

    The landing table is broadcast when its proven row bound allows; otherwise
    both sides are shuffled on ``file_id`` (sort-merge), so the far larger
    rows are never broadcast on a size estimate taken from compressed files.
    """
    keys = landing_keys(rows, files)
    if bound is not None and bound.rows <= MAX_BROADCAST_LANDINGS:
        return rows.join(F.broadcast(files), keys)
    return rows.hint("merge").join(files.hint("merge"), keys)


def typed_readings(rows: DataFrame, files: DataFrame, keep: list[str] | None = None,
                   bound: LandingBound | None = None) -> DataFrame:
    """Typed readings of the rows of ``files`` (already restricted to good landings).

    ``bound`` is the proven size of the candidate landings (see ``landing_bound``).
    """
    keep = keep or []
    joined = spread(join_landings(rows, files.select(*landing_keys(rows, files), "wsi", *keep), bound), rows,
                    bound.volume if bound is not None else None)
    return with_typed_columns(joined, J.text_cells("row_json"), ["file_id", "row_pos", "wsi", *keep], "row_json")


def naming(rows: DataFrame, element: str) -> DataFrame:
    """Rows whose text may hold readings of ``element``: those that name it or have escaped characters.

    An element that isn't a plain word could be written in other ways, so then all rows stay.
    """
    if not re.fullmatch("[A-Za-z][A-Za-z0-9_]*", element):
        return rows
    return rows.where(F.contains("row_json", F.lit(element)) | F.contains("row_json", F.lit("\\")))


def rows_of(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Reading rows restricted to the given landings (a semi-join on file id).

    Not spread: the validity scan is light enough that shuffling the raw text
    to more cores costs more than it saves.
    """
    keys = landing_keys(rows, files)
    return rows.join(files.select(*keys), keys, "left_semi")
