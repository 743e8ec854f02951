"""Reports over landings and readings: quarantine, parsing, unknown stations,
run summaries, duplicates, lateness, rejections, quality codes, revisions,
completeness, gaps, rainfall checks, station profiles and approximate stats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteoflow.functions import keys as K
from meteoflow.functions import timefn as T
from meteoflow.functions import tokens as J
from meteoflow.operators.points import latest, station_lookup, with_station
from meteoflow.operators.readings import (
    READING_COLUMNS, good_landings, is_plain, join_landings, landing_bound, landing_health, plain_columns, rows_of, spread, typed_readings, with_file_keys,
)
from meteoflow.plans import ingest as I
from meteoflow.plans.readings_sql import LANDING_HEALTH_SQL, REGISTRY_KEYS_SQL, TYPED_READINGS_SQL
from meteoflow.sources.tables import Tables


def bad_landings(t: Tables, files: DataFrame | None = None) -> DataFrame:
    files = t.landed_files if files is None else files
    return landing_health(files, rows_of(t.reading_rows, files)).where(F.col("reason").isNotNull())


def bad_file_report(spark: SparkSession, root: str) -> DataFrame:
    """Every landed file that cannot be loaded, with the first reason and its row count."""
    t = Tables(spark, root)
    return bad_landings(t).select("file_id", "folder", "file_name", "reason", "n_rows")


def file_station_keys(spark: SparkSession, root: str) -> DataFrame:
    """Station, cadence and period keys from every landed file name (all statuses)."""
    t = Tables(spark, root)
    return with_file_keys(t.landed_files).select("file_id", "kind", "cadence", "wsi", "period", "period_kind")


def readings(t: Tables, files: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed readings of the good landings among ``files``."""
    rows = t.reading_rows
    good = good_landings(files, rows_of(rows, files))
    return typed_readings(rows, good, keep=keep, bound=landing_bound(files))


def parse_readings(spark: SparkSession, root: str) -> DataFrame:
    """Every row of every good landing as typed reading columns."""
    t = Tables(spark, root)
    return readings(t, t.landed_files).select(*READING_COLUMNS)


def unknown_station_report(spark: SparkSession, root: str) -> DataFrame:
    """Stations sending files that the registry does not know, with their files and rows."""
    t = Tables(spark, root)
    files = with_file_keys(t.landed_files).where(F.col("wsi").isNotNull())
    known = station_lookup(t.station_registry).select("wsi_key")
    unknown = files.withColumn("wsi_key", K.lookup_key(F.col("wsi"))).join(known, "wsi_key", "left_anti")
    per_file = t.reading_rows.groupBy("file_id").agg(F.count(F.lit(1)).alias("n"))
    return unknown.join(per_file, "file_id", "left").groupBy("wsi").agg(
        F.count(F.lit(1)).alias("n_files"), F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_rows")
    )


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per hourly run: landings, bad landings, points loaded and stations among them."""
    t = Tables(spark, root)
    polls = t.landed_files.where(F.col("as_of").isNotNull())
    health = landing_health(polls, rows_of(t.reading_rows, polls))
    landings = health.groupBy("as_of").agg(
        F.count(F.lit(1)).alias("n_landings"),
        F.count(F.col("reason")).alias("n_bad"),
    )
    points = I.run_points(t).groupBy("as_of").agg(
        F.count(F.lit(1)).alias("n_points"), F.count_distinct("gh_id").alias("n_stations")
    )
    return landings.join(points, "as_of", "left").select(
        "as_of", "n_landings", "n_bad",
        F.coalesce("n_points", F.lit(0)).cast("bigint").alias("n_points"),
        F.coalesce("n_stations", F.lit(0)).cast("bigint").alias("n_stations"),
    )


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Monthly and daily files landed more than once, and whether all copies hold the same rows.

    The rows of a landing are summed up as their number and the sum of their 128-bit hashes, whatever their
    order, so tasks hold a few numbers per landing and never its rows.
    """
    t = Tables(spark, root)
    name = ["folder", "file_name"]
    files = t.landed_files.where(F.col("as_of").isNull())
    repeated = files.groupBy(*name).agg(F.count(F.lit(1)).alias("n_landings")).where("n_landings >= 2")
    landings = files.select("file_id", *name).join(repeated, name)
    hashed = t.reading_rows.join(landings.select("file_id"), "file_id", "left_semi").select("file_id", F.expr("md5(concat_ws(' ', row_pos, row_json))").alias("hash"))
    halves = [F.sum(F.conv(F.substring("hash", start, 16), 16, 10).cast("decimal(20,0)")) for start in (1, 17)]
    content = hashed.groupBy("file_id").agg(F.struct(F.count(F.lit(1)), *halves).alias("content"))
    copies = landings.join(content, "file_id", "left").groupBy(*name, "n_landings")
    same = (F.count("content") == 0) | ((F.count("content") == F.col("n_landings")) & (F.count_distinct("content") == 1))
    return copies.agg(same.alias("identical"))


def _provisional_float_readings(t: Tables) -> DataFrame:
    polls = t.landed_files.where(F.col("as_of").isNotNull())
    r = readings(t, polls, keep=["as_of", "fetched_at"])
    return r.where((F.col("value_kind") == "float") & F.col("ts").isNotNull())


def late_reading_report(spark: SparkSession, root: str) -> DataFrame:
    """Per station, provisional readings that reached the landings only after their own run."""
    t = Tables(spark, root)
    r = _provisional_float_readings(t).withColumn("own", T.own_run(F.col("ts"))).where(F.col("own").isNotNull())
    per_reading = r.groupBy("wsi", "element", "ts").agg(
        F.max("own").alias("own"),
        F.bool_or(F.col("as_of") == F.col("own")).alias("on_time"),
        F.min(F.when(F.col("as_of") > F.col("own"), F.col("as_of"))).alias("first_later"),
    )
    late = per_reading.where(~F.col("on_time") & F.col("first_later").isNotNull())
    delay = F.floor((F.unix_seconds("first_later") - F.unix_seconds("own")) / 3600).cast("bigint")
    return late.groupBy("wsi").agg(F.count(F.lit(1)).alias("n_late"), F.max(delay).alias("max_delay_hours"))


def rejected_reading_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of monthly and daily landings by the first validated-load rule they fail."""
    t = Tables(spark, root)
    files = t.landed_files.where(F.col("as_of").isNull())
    good = with_station(good_landings(files, rows_of(t.reading_rows, files)), t.station_registry, how="left")
    r = typed_readings(t.reading_rows, good, keep=["folder", "gh_id"], bound=landing_bound(files))
    reason = (
        F.when(F.col("value_kind") == "bad_row", F.lit("bad_row"))
        .when(F.col("ts").isNull(), F.lit("bad_ts"))
        .when(F.col("value_kind") != "float", F.lit("not_float"))
        .when(~F.col("quality_ok"), F.lit("quality"))
        .when(F.col("gh_id").isNull(), F.lit("unknown_station"))
        .otherwise(F.lit("loaded"))
    )
    return r.groupBy(F.substring_index(F.col("folder"), "/", 1).alias("folder_kind"), reason.alias("reason")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )


def quality_code_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Quality tokens of monthly and daily files per cadence and element, as written."""
    t = Tables(spark, root)
    files = t.landed_files.where(F.col("as_of").isNull())
    rows = t.reading_rows
    good = good_landings(files, rows_of(rows, files)).select("file_id", "folder")
    bound = landing_bound(files)
    joined = spread(join_landings(rows, good, bound), rows, bound.volume)
    cadence = "CASE WHEN startswith(folder, '10min/') THEN '10M' WHEN startswith(folder, 'daily/') THEN 'DLY' END AS cadence"
    plain = plain_columns("parts")
    found = joined.selectExpr(cadence, "row_json", f"CASE WHEN {is_plain('row_json')} THEN split(row_json, ',') END AS parts").selectExpr(
        "cadence", "row_json", f"CASE WHEN parts IS NULL THEN {J.text_cells('row_json')} END AS cells",
        f"CASE WHEN parts IS NOT NULL THEN named_struct('element', {plain['element']}, 'quality_token', rtrim(']', {J.cell('parts', -1)}), "
        f"'passes', {plain['quality_ok']}) END AS plain")
    q = J.cell("cells", -1)
    parsed = (f"named_struct('element', {J.as_text(J.cell('cells', 1))}, 'quality_token', {J.last_token_text('row_json', q)}, "
              f"'passes', {J.quality_passes(q)})")
    tokens = found.selectExpr("cadence", f"inline(CASE WHEN plain IS NOT NULL THEN array(plain) WHEN size(cells) >= 6 THEN array({parsed}) END)")
    return tokens.groupBy("cadence", "element", "quality_token").agg(
        F.count(F.lit(1)).alias("n_rows"), F.first("passes").alias("passes")
    )


def revised_provisional_values(spark: SparkSession, root: str) -> DataFrame:
    """Provisional readings whose value changed between overlapping hourly landings."""
    t = Tables(spark, root)
    r = _provisional_float_readings(t)
    order = F.struct("fetched_at", "file_id", "row_pos")
    grouped = r.groupBy("wsi", "element", "ts").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.count_distinct("value").alias("n_values"),
        F.min_by("value", order).alias("first_value"),
        F.max_by("value", order).alias("last_value"),
    )
    return grouped.where(F.col("n_values") >= 2).drop("n_values")


def provisional_vs_validated_diff(spark: SparkSession, root: str, month: str | None = None) -> DataFrame:
    """Provisional hourly values next to the validated values of the same readings."""
    prov = I.hourly_backlog_replay(spark, root).select("element", "gh_id", "ts", F.col("value").alias("provisional"))
    val = I.monthly_reload(spark, root, month).select("element", "gh_id", "ts", F.col("value").alias("validated"))
    return prov.join(val, ["element", "gh_id", "ts"]).withColumn("diff", F.col("validated") - F.col("provisional"))


def validated_in_month(t: Tables) -> DataFrame:
    """Validated 10-minute points of every reloaded month whose time lies in that month."""
    pts = I.validated_points(t, "10min", all_months=True)
    return pts.where(T.month_key(F.col("ts")) == F.col("reload_month")).withColumnRenamed("reload_month", "month")


def series_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per series and month the share of the expected 144 readings a day that arrived."""
    t = Tables(spark, root)
    pts = validated_in_month(t)
    counts = pts.groupBy("gh_id", "element", "month").agg(F.count(F.lit(1)).alias("n_points"))
    expected = (F.lit(144) * T.days_in_month(F.col("month"))).cast("bigint")
    return counts.withColumn("expected", expected).withColumn(
        "completeness", F.col("n_points") / F.col("expected")
    )


def data_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of missing 10-minute slots between a series' first and last reading of the month."""
    t = Tables(spark, root)
    pts = validated_in_month(t).where(F.unix_seconds("ts") % 600 == 0)
    # one window partition per series and month: at most 4,464 slots
    series = Window.partitionBy("gh_id", "element", "month").orderBy("ts")
    nxt = pts.withColumn("next_ts", F.lead("ts").over(series))
    step = F.expr("INTERVAL 10 MINUTES")
    gaps = nxt.where(F.col("next_ts").isNotNull() & (F.col("next_ts") > F.col("ts") + step))
    return gaps.select(
        "gh_id", "element", "month",
        (F.col("ts") + step).alias("gap_start"),
        (F.col("next_ts") - step).alias("gap_end"),
        ((F.unix_seconds("next_ts") - F.unix_seconds("ts")) / 600 - 1).cast("bigint").alias("n_missing"),
    )


def rainfall_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Published daily rainfall against the day's sum of validated 10-minute rainfall."""
    t = Tables(spark, root)
    daily = I.validated_points(t, "daily", all_months=True, element="SRA")
    daily = latest(daily, ["gh_id", "ts"], ["value"], order=("reload_month",))
    daily = daily.groupBy("gh_id", F.to_date("ts").alias("day")).agg(F.max_by("value", "ts").alias("daily_value"))
    ten = I.validated_points(t, "10min", all_months=True, element="SRA10M")
    ten = latest(ten, ["gh_id", "ts"], ["value"], order=("reload_month",))
    ten = ten.groupBy("gh_id", F.to_date("ts").alias("day")).agg(
        F.sum("value").alias("sum_10m"), F.count(F.lit(1)).alias("n_10m")
    )
    return daily.join(ten, ["gh_id", "day"]).select(
        "gh_id", "day", "daily_value", "sum_10m", "n_10m", (F.col("daily_value") - F.col("sum_10m")).alias("diff")
    )


def station_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per station: first and last validated reading, elements, days with data and points."""
    t = Tables(spark, root)
    pts = I.validated_points(t, "10min", all_months=True)
    return pts.groupBy("gh_id").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count_distinct("element").alias("n_elements"),
        F.count_distinct(F.to_date("ts")).alias("n_days"),
        F.count(F.lit(1)).alias("n_points"),
    )


def approx_series_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct station-element series per day (HyperLogLog++, 1% standard error)."""
    t = Tables(spark, root)
    r = readings(t, t.landed_files).where((F.col("value_kind") == "float") & F.col("ts").isNotNull())
    return r.groupBy(F.to_date("ts").alias("day")).agg(
        F.approx_count_distinct(F.concat_ws("\u0001", "wsi", "element"), 0.01).alias("n_series")
    )


def approx_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per element the exact count and approximate 5th, 50th and 95th percentiles of validated values."""
    t = Tables(spark, root)
    pts = I.validated_points(t, "10min", all_months=True)
    q = F.percentile_approx("value", [0.05, 0.5, 0.95], 10000)
    return pts.groupBy("element").agg(F.count(F.lit(1)).alias("n_values"), q.alias("q")).select(
        "element", "n_values", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95")
    )


def wide_series(spark: SparkSession, root: str, stations: list[str] | None = None) -> DataFrame:
    """Points side by side: a row per element and time, with a column for each of ``stations``.

    Without a list of station ids the row holds one map from station to value,
    since columns for a whole registry would outgrow any table.
    """
    pts = I.provisional_validated_reconcile(spark, root)
    if stations:
        return pts.groupBy("element", "ts").pivot("gh_id", stations).agg(F.first("value"))  # one value per point key
    return pts.groupBy("element", "ts").agg(F.map_from_entries(F.collect_list(F.struct("gh_id", "value"))).alias("stations"))


def late_landing_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per hourly run, the share of its readings that only later polls held, to size the provisional lag."""
    t = Tables(spark, root)
    r = _provisional_float_readings(t).withColumn("own", T.own_run(F.col("ts"))).where(F.col("own").isNotNull())
    per_reading = r.groupBy("wsi", "element", "ts").agg(
        F.max("own").alias("as_of"),
        F.bool_or(F.col("as_of") == F.col("own")).alias("on_time"),
        F.min(F.when(F.col("as_of") > F.col("own"), F.col("as_of"))).alias("first_later"),
    )
    late = ~F.col("on_time") & F.col("first_later").isNotNull()
    delay = F.floor((F.unix_seconds("first_later") - F.unix_seconds("as_of")) / 3600)
    per_run = per_reading.groupBy("as_of").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(late).alias("late"), F.max(F.when(late, delay)).cast("bigint").alias("max_delay_hours"))
    runs = t.landed_files.where("as_of IS NOT NULL").select("as_of").distinct()
    return runs.join(per_run, "as_of", "left").selectExpr(
        "as_of", "coalesce(n, 0L) AS n_readings", "coalesce(late, 0L) AS n_late", "late / n AS late_share", "max_delay_hours")


def point_rollups(spark: SparkSession, root: str) -> DataFrame:
    """Hourly, daily and monthly statistics of every series, each taken from the points themselves."""
    pts = I.provisional_validated_reconcile(spark, root)
    grains = "array('hour', 'day', 'month')"
    each = pts.select("element", "gh_id", "value", "source", "ts", F.explode(F.expr(grains)).alias("grain"))
    return each.withColumn("period_start", F.expr("date_trunc(grain, ts)")).groupBy("grain", "element", "gh_id", "period_start").agg(
        F.count(F.lit(1)).alias("n_points"), F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"), F.count_if(F.col("source") == "provisional").alias("n_provisional"))


def rain_episodes(spark: SparkSession, root: str, element: str = "SRA10M", dry_hours: int = 6) -> DataFrame:
    """Rain episodes per station: wet points at most ``dry_hours`` apart, with their total and peak."""
    wet = I.provisional_validated_reconcile(spark, root, element).where(F.col("value") > 0)
    order = Window.partitionBy("gh_id").orderBy("ts")
    gap = F.unix_seconds("ts") - F.unix_seconds(F.lag("ts").over(order))
    numbered = wet.withColumn("starts", F.coalesce(gap > dry_hours * 3600, F.lit(True)).cast("int")).withColumn("episode", F.sum("starts").over(order))
    return numbered.groupBy("gh_id", "episode").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("n_wet"), F.sum("value").alias("total"),
        F.max("value").alias("peak"), F.min_by("ts", F.struct(-F.col("value"), "ts")).alias("peak_ts")).drop("episode")


# Reference SQL (DuckDB) for the landing reports (base statements in readings_sql).
FILE_STATION_KEYS_SQL = r"""
SELECT file_id,
       nullif(regexp_extract(file_name, '^([^-]*)-', 1), '') AS kind,
       CASE regexp_extract(file_name, '^([^-]*)-', 1) WHEN '10m' THEN '10M' WHEN 'dly' THEN 'DLY' END AS cadence,
       nullif(regexp_extract(file_name, '^([^-]+)-(.+)-([0-9]+)\.json$', 2), '') AS wsi,
       nullif(regexp_extract(file_name, '^([^-]+)-(.+)-([0-9]+)\.json$', 3), '') AS period,
       CASE length(regexp_extract(file_name, '^([^-]+)-(.+)-([0-9]+)\.json$', 3))
            WHEN 6 THEN 'month' WHEN 8 THEN 'day' END AS period_kind
FROM landed_files
"""

BAD_FILE_REPORT_SQL = "SELECT file_id, folder, file_name, reason, n_rows FROM (" + LANDING_HEALTH_SQL + ") WHERE reason IS NOT NULL"

UNKNOWN_STATION_REPORT_SQL = r"""
WITH f AS (
    SELECT file_id, regexp_extract(file_name, '^([^-]+)-(.+)-([0-9]+)\.json$', 2) AS wsi FROM landed_files
), n AS (SELECT file_id, count(*) AS n FROM reading_rows GROUP BY file_id)
SELECT wsi, count(*) AS n_files, coalesce(sum(n), 0) AS n_rows
FROM f LEFT JOIN n USING (file_id)
WHERE wsi <> '' AND lower(strip_accents(rtrim(wsi))) NOT IN (SELECT lower(strip_accents(rtrim(wsi))) FROM station_registry)
GROUP BY wsi
"""

DUPLICATE_DELIVERIES_SQL = """
WITH p AS (
    SELECT f.folder, f.file_name, f.file_id,
           coalesce(string_agg(r.row_pos || chr(1) || r.row_json, chr(2) ORDER BY r.row_pos, r.row_json), '') AS content
    FROM landed_files f LEFT JOIN reading_rows r USING (file_id)
    WHERE f.as_of IS NULL GROUP BY f.folder, f.file_name, f.file_id
)
SELECT folder, file_name, count(*) AS n_landings, count(DISTINCT content) = 1 AS identical
FROM p GROUP BY folder, file_name HAVING count(*) >= 2
"""

PARSE_READINGS_SQL = "SELECT file_id, row_pos, wsi, element, ts, value_kind, value, quality_ok FROM (" + TYPED_READINGS_SQL + ")"

REVISED_PROVISIONAL_VALUES_SQL = """
SELECT wsi, element, ts, count(*) AS n_versions,
       arg_min(value, (fetched_at, file_id, row_pos)) AS first_value,
       arg_max(value, (fetched_at, file_id, row_pos)) AS last_value
FROM (""" + TYPED_READINGS_SQL + """)
WHERE as_of IS NOT NULL AND value_kind = 'float' AND ts IS NOT NULL
GROUP BY wsi, element, ts HAVING count(DISTINCT value) >= 2
"""

REJECTED_READING_COUNTS_SQL = """
WITH reg AS (""" + REGISTRY_KEYS_SQL + """)
SELECT split_part(t.folder, '/', 1) AS folder_kind,
       CASE WHEN value_kind = 'bad_row' THEN 'bad_row' WHEN ts IS NULL THEN 'bad_ts'
            WHEN value_kind <> 'float' THEN 'not_float' WHEN NOT quality_ok THEN 'quality'
            WHEN reg.gh_id IS NULL THEN 'unknown_station' ELSE 'loaded' END AS reason,
       count(*) AS n_rows
FROM (""" + TYPED_READINGS_SQL + """) t LEFT JOIN reg ON reg.k = lower(strip_accents(rtrim(t.wsi)))
WHERE t.as_of IS NULL
GROUP BY 1, 2
"""

RUN_SUMMARY_SQL = """
WITH reg AS (""" + REGISTRY_KEYS_SQL + """),
h AS (SELECT as_of, count(*) AS n_landings, count(reason) AS n_bad
      FROM (""" + LANDING_HEALTH_SQL + """) WHERE as_of IS NOT NULL GROUP BY as_of),
p AS (
    SELECT t.as_of, count(DISTINCT (t.element, reg.gh_id, t.ts)) AS n_points, count(DISTINCT reg.gh_id) AS n_stations
    FROM (""" + TYPED_READINGS_SQL + """) t JOIN reg ON reg.k = lower(strip_accents(rtrim(t.wsi)))
    WHERE t.as_of IS NOT NULL AND t.value_kind = 'float'
      AND t.ts BETWEEN date_trunc('hour', t.as_of) - INTERVAL 1 HOUR AND date_trunc('hour', t.as_of) - INTERVAL 10 MINUTES
    GROUP BY t.as_of
)
SELECT h.as_of, h.n_landings, h.n_bad, coalesce(p.n_points, 0) AS n_points, coalesce(p.n_stations, 0) AS n_stations
FROM h LEFT JOIN p USING (as_of)
"""

LATE_READING_REPORT_SQL = """
WITH r AS (
    SELECT wsi, element, ts, as_of,
           CASE WHEN ts <= date_trunc('hour', ts) + INTERVAL 50 MINUTES
                THEN date_trunc('hour', ts) + INTERVAL 90 MINUTES END AS own
    FROM (""" + TYPED_READINGS_SQL + """)
    WHERE as_of IS NOT NULL AND value_kind = 'float' AND ts IS NOT NULL
), k AS (
    SELECT wsi, element, ts, max(own) AS own, bool_or(as_of = own) AS on_time,
           min(as_of) FILTER (WHERE as_of > own) AS first_later
    FROM r WHERE own IS NOT NULL GROUP BY wsi, element, ts
)
SELECT wsi, count(*) AS n_late, max(CAST(floor(epoch(first_later - own) / 3600) AS BIGINT)) AS max_delay_hours
FROM k WHERE NOT on_time AND first_later IS NOT NULL GROUP BY wsi
"""

SERIES_COMPLETENESS_SQL = """
WITH reg AS (""" + REGISTRY_KEYS_SQL + """),
v AS (
    SELECT DISTINCT split_part(t.folder, '/', 2) AS month, t.element, reg.gh_id, t.ts
    FROM (""" + TYPED_READINGS_SQL + """) t JOIN reg ON reg.k = lower(strip_accents(rtrim(t.wsi)))
    WHERE regexp_full_match(t.folder, '10min/[0-9]{6}') AND t.value_kind = 'float' AND t.quality_ok AND t.ts IS NOT NULL
      AND strftime(t.ts, '%Y%m') = split_part(t.folder, '/', 2)
)
SELECT gh_id, element, month, count(*) AS n_points,
       144 * CAST(date_diff('day', strptime(month || '01', '%Y%m%d'), strptime(month || '01', '%Y%m%d') + INTERVAL 1 MONTH) AS BIGINT) AS expected,
       count(*) / (144.0 * date_diff('day', strptime(month || '01', '%Y%m%d'), strptime(month || '01', '%Y%m%d') + INTERVAL 1 MONTH)) AS completeness
FROM v GROUP BY gh_id, element, month
"""

VALIDATED_IN_MONTH_SQL = """
SELECT DISTINCT split_part(t.folder, '/', 2) AS month, t.element, reg.gh_id, t.ts
FROM (""" + TYPED_READINGS_SQL + """) t JOIN (""" + REGISTRY_KEYS_SQL + """) reg ON reg.k = lower(strip_accents(rtrim(t.wsi)))
WHERE regexp_full_match(t.folder, '10min/[0-9]{6}') AND t.value_kind = 'float' AND t.quality_ok AND t.ts IS NOT NULL
"""

STATION_ACTIVITY_SQL = """
SELECT gh_id, min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT element) AS n_elements,
       count(DISTINCT CAST(ts AS DATE)) AS n_days, count(*) AS n_points
FROM (""" + VALIDATED_IN_MONTH_SQL + """) GROUP BY gh_id
"""

DATA_GAPS_SQL = """
WITH v AS (SELECT * FROM (""" + VALIDATED_IN_MONTH_SQL + """)
           WHERE strftime(ts, '%Y%m') = month AND CAST(epoch(ts) AS BIGINT) % 600 = 0),
n AS (SELECT *, lead(ts) OVER (PARTITION BY gh_id, element, month ORDER BY ts) AS next_ts FROM v)
SELECT gh_id, element, month, ts + INTERVAL 10 MINUTES AS gap_start, next_ts - INTERVAL 10 MINUTES AS gap_end,
       CAST(epoch(next_ts - ts) / 600 - 1 AS BIGINT) AS n_missing
FROM n WHERE next_ts > ts + INTERVAL 10 MINUTES
"""

QUALITY_CODE_DISTRIBUTION_SQL = """
WITH t AS (SELECT * FROM (""" + TYPED_READINGS_SQL + """) WHERE as_of IS NULL AND ok),
q AS (
    SELECT CASE WHEN starts_with(folder, '10min/') THEN '10M' WHEN starts_with(folder, 'daily/') THEN 'DLY' END AS cadence,
           element, quality_ok,
           CASE json_type(j, '$[#-1]')
                WHEN 'NULL' THEN 'null'
                WHEN 'BOOLEAN' THEN j->>'$[#-1]'
                WHEN 'VARCHAR' THEN CASE WHEN j->>'$[#-1]' = '__nonfinite__'
                                         THEN regexp_extract(raw, '(-?Infinity|NaN)\\s*\\]\\s*$', 1)
                                         ELSE CAST(j->'$[#-1]' AS VARCHAR) END
                WHEN 'DOUBLE' THEN regexp_extract(raw, '([-+0-9.eE]+)\\s*\\]\\s*$', 1)
                WHEN 'BIGINT' THEN regexp_extract(raw, '([-+0-9.eE]+)\\s*\\]\\s*$', 1)
                WHEN 'UBIGINT' THEN regexp_extract(raw, '([-+0-9.eE]+)\\s*\\]\\s*$', 1)
                ELSE CAST(j->'$[#-1]' AS VARCHAR) END AS quality_token
    FROM t
)
SELECT cadence, element, quality_token, count(*) AS n_rows, bool_and(quality_ok) AS passes
FROM q GROUP BY cadence, element, quality_token
"""


PROVISIONAL_VS_VALIDATED_DIFF_SQL = f"""
SELECT p.element, p.gh_id, p.ts, p.value AS provisional, v.value AS validated, v.value - p.value AS diff
FROM ({I.HOURLY_BACKLOG_REPLAY_SQL}) p JOIN ({I.MONTHLY_RELOAD_SQL}) v USING (element, gh_id, ts)
"""

RAINFALL_CONSISTENCY_SQL = f"""
WITH d AS (
    SELECT gh_id, ts, arg_max(value, month) AS value FROM ({I.validated_by_month_sql("daily", "SRA")}) GROUP BY gh_id, ts
), dd AS (SELECT gh_id, CAST(ts AS DATE) AS day, arg_max(value, ts) AS daily_value FROM d GROUP BY 1, 2),
t AS (
    SELECT gh_id, ts, arg_max(value, month) AS value FROM ({I.validated_by_month_sql("10min", "SRA10M")}) GROUP BY gh_id, ts
), td AS (SELECT gh_id, CAST(ts AS DATE) AS day, sum(value) AS sum_10m, count(*) AS n_10m FROM t GROUP BY 1, 2)
SELECT gh_id, day, daily_value, sum_10m, n_10m, daily_value - sum_10m AS diff FROM dd JOIN td USING (gh_id, day)
"""
