"""Observation loads: hourly provisional ingest, monthly validated reload,
daily rainfall, historical backfill, month delete, reconciliation and export.

Each function returns the points a run writes; the sinks in
``meteoflow.sinks`` store them. A point is one value per element, station
(``gh_id``) and time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.functions import text as X
from meteoflow.functions import timefn as T
from meteoflow.functions import tokens as J
from meteoflow.operators.points import LANDING_ORDER, latest, with_station
from meteoflow.operators.ranking import global_positions
from meteoflow.operators.readings import good_landings, landing_bound, landing_health, naming, rows_of, typed_readings
from meteoflow.session import work_dir
from meteoflow.sources.tables import Tables
from meteoflow.plans.readings_sql import REGISTRY_KEYS_SQL, TYPED_READINGS_SQL

POINT_KEY = ["element", "gh_id", "ts"]
MONTH_FOLDER = r"^{kind}/[0-9]{{6}}$"
LINE_BATCH_SIZE = 5000


def _latest_value(files: DataFrame, column: str) -> DataFrame:
    """Keep the files whose ``column`` equals its greatest value (one-row broadcast)."""
    top = files.agg(F.max(column).alias(column))
    return files.join(F.broadcast(top), column)


def hourly_files(t: Tables, as_of: str | None = None) -> DataFrame:
    """Landings of one hourly poll; by default the latest poll."""
    polls = t.landed_files.where(F.col("as_of").isNotNull())
    if as_of is None:
        return _latest_value(polls, "as_of")
    return polls.where(F.col("as_of") == F.lit(as_of).cast("timestamp"))


def month_files(t: Tables, kind: str, month: str | None = None) -> DataFrame:
    """Landings of a month folder (``10min`` or ``daily``); by default the latest month."""
    folders = t.landed_files.where(F.col("folder").rlike(MONTH_FOLDER.format(kind=kind)))
    if month is None:
        return _latest_value(folders, "folder")
    return folders.where(F.col("folder") == F.lit(f"{kind}/{month}"))


def provisional_readings(t: Tables, files: DataFrame, registry: DataFrame | None = None, since: DataFrame | None = None,
                         element: str | None = None) -> DataFrame:
    """Readings an hourly run loads: float values inside the run's window, known stations.

    Stations are known from ``registry``, by default the stored one. ``since`` (station_id, since)
    names stations that are known only to polls from that time on.

    Quality is not checked. Each landing is cut to the window of its own poll.
    """
    rows = t.reading_rows
    good = with_station(good_landings(files, rows_of(rows, files)), t.station_registry if registry is None else registry)
    if since is not None:
        good = good.join(since, "station_id", "left").where("since IS NULL OR as_of >= since")
    readings = typed_readings(naming(rows, element) if element else rows, good, keep=["as_of", "fetched_at", "gh_id"], bound=landing_bound(files))
    keep = (F.col("value_kind") == "float") & T.in_run_window(F.col("ts"), F.col("as_of"))
    return readings.where(keep & (F.col("element") == element) if element else keep)


def hourly_ingest(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Points of one hourly run (latest poll by default): element, gh_id, ts, value."""
    t = Tables(spark, root)
    readings = provisional_readings(t, hourly_files(t, as_of))
    return latest(readings, POINT_KEY, ["value"]).select(*POINT_KEY, "value")


def run_points(t: Tables) -> DataFrame:
    """Points of every hourly run, one row per run and point key."""
    polls = t.landed_files.where(F.col("as_of").isNotNull())
    return latest(provisional_readings(t, polls), ["as_of", *POINT_KEY], ["value"])


def hourly_backlog_replay(spark: SparkSession, root: str) -> DataFrame:
    """All hourly runs replayed in time order into one store.

    Runs are computed together: a later run overwrites an earlier one on the
    same key, so the winner is the greatest (as_of, landing order).
    """
    t = Tables(spark, root)
    polls = t.landed_files.where(F.col("as_of").isNotNull())
    readings = provisional_readings(t, polls)
    won = latest(readings, POINT_KEY, ["as_of", "value"], order=("as_of", *LANDING_ORDER))
    return won.select("as_of", *POINT_KEY, "value")


def validated_readings(t: Tables, files: DataFrame, element: str | None = None, registry: DataFrame | None = None) -> DataFrame:
    """Readings a validated load keeps: float value, passing quality, parsable time, known station.

    No time filter: rows outside the month are kept.
    """
    rows = t.reading_rows
    good = with_station(good_landings(files, rows_of(rows, files)), t.station_registry if registry is None else registry)
    readings = typed_readings(naming(rows, element) if element else rows, good, keep=["folder", "fetched_at", "gh_id"], bound=landing_bound(files))
    keep = (F.col("value_kind") == "float") & F.col("quality_ok") & F.col("ts").isNotNull()
    if element is not None:
        keep = keep & (F.col("element") == F.lit(element))
    return readings.where(keep).withColumn("reload_month", F.substring_index(F.col("folder"), "/", -1))


def validated_points(t: Tables, kind: str = "10min", month: str | None = None, all_months: bool = False,
                     element: str | None = None) -> DataFrame:
    """Validated points per reloaded month: reload_month, element, gh_id, ts, value."""
    if all_months:
        files = t.landed_files.where(F.col("folder").rlike(MONTH_FOLDER.format(kind=kind)))
    else:
        files = month_files(t, kind, month)
    readings = validated_readings(t, files, element)
    return latest(readings, ["reload_month", *POINT_KEY], ["value"])


def monthly_reload(spark: SparkSession, root: str, month: str | None = None) -> DataFrame:
    """Validated 10-minute points of one month (latest month folder by default)."""
    t = Tables(spark, root)
    pts = validated_points(t, "10min", month)
    return pts.select(F.lit("10M").alias("cadence"), *POINT_KEY, "value")


def daily_rainfall_load(spark: SparkSession, root: str, month: str | None = None) -> DataFrame:
    """Validated daily rainfall (element ``SRA``) of one month; nothing is deleted."""
    t = Tables(spark, root)
    pts = validated_points(t, "daily", month, element="SRA")
    return pts.select(F.lit("DLY").alias("cadence"), *POINT_KEY, "value")


def monthly_station_ids(t: Tables) -> DataFrame:
    """Per period the first row of each station in the station metadata: period, wsi, gh_id.

    Station id is cell 0 with all spaces removed, gh_id is cell 1.
    """
    cells = t.station_meta_rows.select("period", "row_pos", J.sql(J.text_cells("row_json")).alias("c"))
    rows = cells.selectExpr(
        "period", "row_pos",
        f"replace({J.as_text(J.cell('c', 0))}, ' ', '') AS wsi",
        f"{J.as_text(J.cell('c', 1))} AS gh_id",
    ).where(F.col("wsi").isNotNull())
    return rows.groupBy("period", "wsi").agg(F.min_by("gh_id", "row_pos").alias("gh_id"))


def backfill_files(t: Tables) -> DataFrame:
    """Good monthly 10-minute landings with the station named by that month's own metadata.

    ``gh_id`` is null for stations missing from the month's metadata.
    """
    files = t.landed_files.where(F.col("folder").rlike(MONTH_FOLDER.format(kind="10min")))
    good = good_landings(files, rows_of(t.reading_rows, files))
    return good.join(monthly_station_ids(t), ["period", "wsi"], "left")


def history_backfill(spark: SparkSession, root: str) -> DataFrame:
    """All months of validated 10-minute files at once, named by each month's metadata."""
    t = Tables(spark, root)
    candidates = t.landed_files.where(F.col("folder").rlike(MONTH_FOLDER.format(kind="10min")))
    files = backfill_files(t).where(F.col("gh_id").isNotNull())
    readings = typed_readings(t.reading_rows, files, keep=["fetched_at", "gh_id"], bound=landing_bound(candidates))
    keep = (F.col("value_kind") == "float") & F.col("quality_ok") & F.col("ts").isNotNull()
    won = latest(readings.where(keep), POINT_KEY, ["value"])
    return won.select(F.lit("10M").alias("cadence"), *POINT_KEY, "value")


def backfill_unknown_files(spark: SparkSession, root: str) -> DataFrame:
    """Monthly files whose station is missing from that month's metadata (they load nothing)."""
    t = Tables(spark, root)
    return backfill_files(t).where(F.col("gh_id").isNull()).select("file_id", "folder", "file_name", "wsi", "period")


def _latest_month(t: Tables, kind: str = "10min") -> DataFrame:
    folders = t.landed_files.where(F.col("folder").rlike(MONTH_FOLDER.format(kind=kind)))
    return folders.agg(F.max(F.substring_index(F.col("folder"), "/", -1)).alias("month"))


def month_delete(spark: SparkSession, root: str, month: str | None = None) -> DataFrame:
    """The backfilled store without one calendar month (all elements and cadences).

    The month runs from its first to its last second, UTC; by default the
    latest monthly folder.
    """
    t = Tables(spark, root)
    store = history_backfill(spark, root)
    if month is not None:
        return store.where(~T.in_month(F.col("ts"), month))
    target = _latest_month(t)
    return (
        store.withColumn("month", T.month_key(F.col("ts")))
        .join(F.broadcast(target), "month", "left_anti")
        .drop("month")
    )


def reloaded_months(t: Tables, files: DataFrame) -> list[str]:
    """Months for which ``files`` hold a validated reading.

    The first rows of the files settle nearly every month. Only the files of the others are read through.
    """
    months: list[str] = []
    for rows in (t.reading_rows.where("row_pos < 100"), t.reading_rows):
        files = files.where(~F.substring_index("folder", "/", -1).isin(months))
        if files.isEmpty():
            break
        found = validated_readings(t.having(reading_rows=rows), files).select("reload_month").distinct()
        months += [r.reload_month for r in found.collect()]  # a row per month
    return months


def provisional_validated_reconcile(spark: SparkSession, root: str, element: str | None = None) -> DataFrame:
    """Validated points of every reloaded month, plus provisional points of months never reloaded.

    A reading outside its file's month can come from two months, or from a
    month and a poll. Validated values win, then the latest reload. With
    ``element``, only the points of that element.
    """
    t = Tables(spark, root)
    work_dir(spark)
    monthly = F.col("folder").rlike(MONTH_FOLDER.format(kind="10min"))
    files = t.landed_files.where(monthly | F.col("as_of").isNotNull())
    files = landing_health(files, rows_of(t.reading_rows, files)).checkpoint()  # a row per landing, used three times
    reloaded = reloaded_months(t, files.where(monthly))
    validated = validated_readings(t, files.where(monthly), element)
    provisional = provisional_readings(t, files.where("as_of IS NOT NULL"), element=element).where(~T.month_key(F.col("ts")).isin(reloaded))
    carry = [*POINT_KEY, "value", *LANDING_ORDER]
    both = validated.select(*carry, "reload_month", F.lit(None).cast("timestamp").alias("as_of"), F.lit("validated").alias("source")).unionByName(
        provisional.select(*carry, F.lit("").alias("reload_month"), "as_of", F.lit("provisional").alias("source")))
    won = latest(both, POINT_KEY, ["value", "source"], order=("reload_month", "as_of", *LANDING_ORDER))
    return won.select(F.lit("10M").alias("cadence"), *POINT_KEY, "value", "source")


def line_protocol(points: DataFrame) -> DataFrame:
    """``element gh_id=value ns`` records (a null value and its ``=`` are left out), escaped, with the batch each belongs to.

    The batch is the point's position in (element, gh_id, ts) order divided by
    5,000; positions are computed with a distributed ranking.
    """
    line = F.concat_ws(
        " ",
        X.escape_line_protocol(F.col("element")),
        F.concat(X.escape_line_protocol(F.col("gh_id")), F.coalesce(F.concat(F.lit("="), X.shortest_double_text(F.col("value"))), F.lit(""))),
        T.epoch_ns(F.col("ts")).cast("string"),
    )
    ranked = global_positions(points.select(*POINT_KEY, "value"), POINT_KEY)
    return ranked.select(line.alias("line"), F.floor(F.col("pos") / F.lit(LINE_BATCH_SIZE)).cast("bigint").alias("batch"))


def line_protocol_export(spark: SparkSession, root: str, month: str | None = None) -> DataFrame:
    """Validated points of a month as line records in batches of at most 5,000."""
    return line_protocol(monthly_reload(spark, root, month))


# Reference SQL (DuckDB) for the loads, on the typed readings of the reports
# module.
def _points_sql(where: str, order: str = "fetched_at, file_id, row_pos") -> str:
    return f"""
WITH reg AS (
    SELECT lower(strip_accents(rtrim(wsi))) AS k, arg_min(gh_id, id) AS gh_id FROM station_registry GROUP BY 1
), r AS (
    SELECT t.*, reg.gh_id FROM ({TYPED_READINGS_SQL}) t JOIN reg ON reg.k = lower(strip_accents(rtrim(t.wsi)))
    WHERE {where}
)
SELECT element, gh_id, ts, arg_max(value, ({order})) AS value, arg_max(as_of, ({order})) AS as_of, max(folder) AS folder
FROM r GROUP BY element, gh_id, ts
"""


HOURLY_BACKLOG_REPLAY_SQL = "SELECT as_of, element, gh_id, ts, value FROM (" + _points_sql(
    "t.as_of IS NOT NULL AND t.value_kind = 'float' AND t.ts BETWEEN date_trunc('hour', t.as_of) - INTERVAL 1 HOUR "
    "AND date_trunc('hour', t.as_of) - INTERVAL 10 MINUTES",
    "as_of, fetched_at, file_id, row_pos",
) + ")"

MONTHLY_RELOAD_SQL = "SELECT '10M' AS cadence, element, gh_id, ts, value FROM (" + _points_sql(
    "t.folder = (SELECT max(folder) FROM landed_files WHERE regexp_full_match(folder, '10min/[0-9]{6}')) "
    "AND t.value_kind = 'float' AND t.quality_ok AND t.ts IS NOT NULL"
) + ")"

DAILY_RAINFALL_LOAD_SQL = "SELECT 'DLY' AS cadence, element, gh_id, ts, value FROM (" + _points_sql(
    "t.folder = (SELECT max(folder) FROM landed_files WHERE regexp_full_match(folder, 'daily/[0-9]{6}')) "
    "AND t.value_kind = 'float' AND t.quality_ok AND t.ts IS NOT NULL AND t.element = 'SRA'"
) + ")"

HISTORY_BACKFILL_SQL = """
WITH meta AS (
    SELECT period, replace(j->>'$[0]', ' ', '') AS wsi, arg_min(j->>'$[1]', row_pos) AS gh_id
    FROM (SELECT period, row_pos, TRY_CAST(row_json AS JSON) AS j FROM station_meta_rows)
    WHERE json_type(j) = 'ARRAY' AND j->>'$[0]' IS NOT NULL GROUP BY 1, 2
), t AS (
    SELECT t.*, meta.gh_id FROM (""" + TYPED_READINGS_SQL + """) t
    JOIN meta ON meta.period = t.period AND meta.wsi = t.wsi
    WHERE regexp_full_match(t.folder, '10min/[0-9]{6}') AND t.value_kind = 'float' AND t.quality_ok AND t.ts IS NOT NULL
      AND meta.gh_id IS NOT NULL
)
SELECT '10M' AS cadence, element, gh_id, ts, arg_max(value, (fetched_at, file_id, row_pos)) AS value
FROM t GROUP BY element, gh_id, ts
"""

MONTH_DELETE_SQL = """
SELECT * FROM (""" + HISTORY_BACKFILL_SQL + """)
WHERE strftime(ts, '%Y%m') <> (SELECT max(split_part(folder, '/', 2)) FROM landed_files
                               WHERE regexp_full_match(folder, '10min/[0-9]{6}'))
"""

HOURLY_INGEST_SQL = "SELECT element, gh_id, ts, value FROM (" + _points_sql(
    "t.as_of = (SELECT max(as_of) FROM landed_files) AND t.value_kind = 'float' "
    "AND t.ts BETWEEN date_trunc('hour', t.as_of) - INTERVAL 1 HOUR AND date_trunc('hour', t.as_of) - INTERVAL 10 MINUTES"
) + ")"


def validated_by_month_sql(kind: str, element: str | None = None) -> str:
    """Reference SQL: validated points per reload month of a folder kind."""
    el = f"AND t.element = '{element}'" if element else ""
    return f"""
SELECT split_part(t.folder, '/', 2) AS month, t.element, reg.gh_id, t.ts,
       arg_max(t.value, (t.fetched_at, t.file_id, t.row_pos)) AS value
FROM ({TYPED_READINGS_SQL}) t JOIN ({REGISTRY_KEYS_SQL}) reg ON reg.k = lower(strip_accents(rtrim(t.wsi)))
WHERE regexp_full_match(t.folder, '{kind}/[0-9]{{6}}') AND t.value_kind = 'float' AND t.quality_ok AND t.ts IS NOT NULL {el}
GROUP BY 1, 2, 3, 4
"""


PROVISIONAL_VALIDATED_RECONCILE_SQL = """
WITH v AS (""" + validated_by_month_sql("10min") + """),
p AS (SELECT * FROM (""" + HOURLY_BACKLOG_REPLAY_SQL + """) WHERE strftime(ts, '%Y%m') NOT IN (SELECT month FROM v))
SELECT '10M' AS cadence, element, gh_id, ts, value, 'validated' AS source FROM v
UNION ALL
SELECT '10M', element, gh_id, ts, value, 'provisional' FROM p
"""
