"""Pipelines that compute a job and write its results: the scheduled runs.

Each takes the folder of stored inputs, the store path and, where relevant,
a quarantine path. Reruns leave the store unchanged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.functions import timefn as T
from meteoflow.operators.readings import good_landings, rows_of
from meteoflow.plans import dimensions as D
from meteoflow.operators.ranking import global_positions
from meteoflow.plans import ingest as I
from meteoflow.plans import landing as L
from meteoflow.plans import manifest as MF
from meteoflow.plans import metadata as P
from meteoflow.plans import reports as R
from meteoflow.plans import stations as S
from meteoflow.sinks import tables as W
from meteoflow.session import work_dir
from meteoflow.sinks.store import PointStore
from meteoflow.sources.fetch import fetch
from meteoflow.sources.tables import Tables, path_exists


def run_fetch_and_land(spark: SparkSession, root: str, out: str, as_of: str | None = None,
                       opener: Callable[[str], tuple[int, bytes | None]] | None = None) -> None:
    """Fetch the listed files that ``out`` doesn't hold yet and land them there.

    ``as_of`` is the time of an hourly poll; files of month folders have none. Failed fetches are
    recorded as bad landings and tried again by the next call.
    """
    ledger = f"{out}/landed_files.parquet"
    t = Tables(spark, root)
    held = spark.read.parquet(ledger) if path_exists(spark, ledger) else t.landed_files
    todo = MF.pending(MF.manifest(t.listing_pages), held).dropDuplicates(["url"])
    last = held.agg(F.coalesce(F.max("file_id"), F.lit(0))).first()[0]
    numbered = global_positions(fetch(todo, opener).join(todo.select("url", "folder_url", "file_name"), "url"), ["url"])
    L.land(spark, numbered.select(
        (F.col("pos") + last + 1).alias("file_id"), F.regexp_extract("folder_url", "([^/]+/[^/]+)/?$", 1).alias("folder"), "file_name", "url",
        F.lit(as_of).cast("timestamp").alias("as_of"), "fetched_at", "status", F.col("body").cast("string").alias("body")), out)


def run_hourly_ingest(spark: SparkSession, root: str, store: str, quarantine: str, as_of: str | None = None) -> int:
    """Load one hourly run: quarantine its bad landings and upsert its points. Returns points written.

    Points of months that already hold validated readings are left out, so
    replaying old runs never brings provisional values back.
    """
    work_dir(spark)
    t = Tables(spark, root)
    files = I.hourly_files(t, as_of)
    bad = R.bad_landings(t, files).select("file_id", "folder", "file_name", "reason", "n_rows")
    run = as_of or files.agg(F.max("as_of").cast("string")).first()[0]
    if run is not None:
        W.write_quarantine(bad, quarantine, "as_of", run)
    ps = PointStore(spark, store)
    points = I.hourly_ingest(spark, root, as_of).withColumn("cadence", F.lit("10M")).withColumn("month", T.month_key(F.col("ts")))
    points = points.join(ps.reloaded_months(), ["month", "cadence"], "left_anti").drop("month").checkpoint()
    ps.upsert(points)
    return points.count()


def run_backlog(spark: SparkSession, root: str, store: str, quarantine: str, runs: str) -> int:
    """Load every hourly run that isn't recorded under ``runs`` yet, oldest first. Returns how many.

    A run is recorded once its points are stored. After a stop the next call
    goes on with the run that was under way, whose points it stores again.
    """
    work_dir(spark)
    polls = Tables(spark, root).landed_files.where("as_of IS NOT NULL").select(F.col("as_of").cast("string").alias("as_of")).distinct()
    if path_exists(spark, runs):
        polls = polls.join(spark.read.schema("as_of string").parquet(runs), "as_of", "left_anti")
    due = sorted(r["as_of"] for r in polls.collect())  # one value per hour
    for as_of in due:
        run_hourly_ingest(spark, root, store, quarantine, as_of)
        spark.createDataFrame([(as_of,)], "as_of string").write.mode("append").parquet(runs)
    return len(due)


def run_monthly_reload(spark: SparkSession, root: str, store: str, quarantine: str, month: str | None = None) -> bool:
    """Replace a month of 10-minute points with validated readings, only when the month is complete.

    Complete means that the listing gate is ready, every listed file of the
    folder has a whole landing, and the load has points in the month. Otherwise
    the store stays as it is and the result is False.

    Points inside the month replace its 10M points in one commit; points outside
    it (files also hold neighbouring readings) are upserted.
    """
    work_dir(spark)
    t = Tables(spark, root)
    if month is None:
        month = I._latest_month(t).collect()[0]["month"]
    if not MF.month_ready(spark, root, "10min", month):
        return False
    files = I.month_files(t, "10min", month)
    whole = good_landings(files, rows_of(t.reading_rows, files))
    pending = MF.pending(MF.manifest(t.listing_pages), whole)
    if not pending.where(F.col("folder_url").endswith(f"10min/{month}/")).isEmpty():
        return False
    bad = R.bad_landings(t, files).select("file_id", "folder", "file_name", "reason", "n_rows")
    W.write_quarantine(bad, quarantine, "reload_month", month)
    points = I.monthly_reload(spark, root, month).checkpoint()
    if points.where(T.month_key(F.col("ts")) == month).isEmpty():
        return False
    ps = PointStore(spark, store)
    ps.replace_months(points, [(month, "10M")])
    ps.upsert(points.where(T.month_key(F.col("ts")) != month))
    return True


def run_daily_rainfall_load(spark: SparkSession, root: str, store: str, month: str | None = None) -> None:
    """Upsert a month of validated daily rainfall into the DLY partitions; nothing is deleted."""
    PointStore(spark, store).upsert(I.daily_rainfall_load(spark, root, month))


def run_history_backfill(spark: SparkSession, root: str, store: str, report: str) -> None:
    """Upsert all months of validated 10-minute points; report files of unknown stations."""
    I.backfill_unknown_files(spark, root).write.mode("overwrite").parquet(report)
    PointStore(spark, store).upsert(I.history_backfill(spark, root))


def run_month_delete(spark: SparkSession, store: str, month: str) -> None:
    """Remove every point of a month from the store."""
    PointStore(spark, store).delete_month(month)


def run_line_export(spark: SparkSession, root: str, send: Callable[[int, list[str]], None], ledger: str, month: str | None = None) -> int:
    """Send a month's validated points as line records in batches of at most 5,000.

    After a stop, the same call sends only the batches that are left. Returns how many still are.
    """
    work_dir(spark)
    return W.send_batches(I.line_protocol_export(spark, root, month), send, ledger)


def run_correction_export(changes: DataFrame, send: Callable[[int, list[str]], None], ledger: str) -> int:
    """Send what a monthly correction changed (``correction.correction_changes``), as ``run_line_export`` does.

    The record of a removed point names its series and time without a value.
    """
    return W.send_batches(I.line_protocol(changes.withColumnRenamed("new_value", "value")), send, ledger)


def run_bootstrap(spark: SparkSession, root: str, out: str) -> None:
    """Rebuild the station, element and link tables under ``out`` and report rejected stations.

    The tables take the registry names, so ``out`` can serve as the registry
    folder of later refreshes.
    """
    work_dir(spark)
    W.write_table(D.bootstrap_stations(spark, root), f"{out}/station_registry.parquet")
    W.write_table(D.bootstrap_elements(spark, root), f"{out}/element_registry.parquet")
    W.write_table(D.bootstrap_links(spark, root), f"{out}/registry_links.parquet")
    W.write_table(D.bootstrap_rejected(spark, root), f"{out}/rejected_stations.parquet")


def run_refresh(spark: SparkSession, root: str, period: str | None = None) -> bool:
    """Append the month's new stations, elements and links to the registry tables under ``root``.

    Runs only once the month's metadata is published (both files present).
    New rows are checkpointed before the append, so a rerun finds them stored
    and adds nothing.
    """
    work_dir(spark)
    t = Tables(spark, root)
    target = D._latest_complete_period(t, period).collect()
    if not target or target[0]["period"] is None:
        return False
    period = target[0]["period"]
    stations = D.refresh_new_stations(spark, root, period).checkpoint()
    elements = D.refresh_new_elements(spark, root, period).checkpoint()
    links = D.refresh_new_links(spark, root, period).checkpoint()
    W.write_table(stations, f"{root}/station_registry.parquet", "append")
    W.write_table(elements.select("id", "cadence", "abbreviation", "name", "unit"), f"{root}/element_registry.parquet", "append")
    W.write_table(links, f"{root}/registry_links.parquet", "append")
    return True


def run_refresh_and_backfill(spark: SparkSession, root: str, store: str) -> bool:
    """Store the past points of the stations that the refresh adds, then add them.

    In this order a stop in between only means that the next run stores the same points again.
    """
    PointStore(spark, store).upsert(S.new_station_backfill(spark, root).drop("source"))
    return run_refresh(spark, root)


def run_snapshot_export(spark: SparkSession, root: str, out: str) -> None:
    """Write the monthly and merged snapshots and catalogues as JSON Lines."""
    W.write_documents(P.snapshot_export(spark, root), out)
