"""The monthly correction: validated readings take the place of provisional ones, month by month.

A month is replaced only if its folder is published completely and every listed file has arrived whole.
All complete months change in one commit, so a run that stops leaves the store as it was; a rerun changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.functions import timefn as T
from meteoflow.operators.points import LANDING_ORDER, latest
from meteoflow.plans import ingest as I
from meteoflow.plans import landing as L
from meteoflow.plans import manifest as MF
from meteoflow.session import use_utc, work_dir
from meteoflow.sinks.store import KEY, PointStore
from meteoflow.sinks.tables import write_table
from meteoflow.sources.tables import Tables

FOLDER = "regexp_extract(folder_url, '((10min|daily)/[0-9]{6})/$', 1)"


def folder_states(pages: DataFrame, landed: DataFrame) -> DataFrame:
    """(folder, month, cause) of every listed month folder; ``cause`` says why it isn't complete, else it is null."""
    listed = MF.manifest(pages).selectExpr(f"{FOLDER} AS folder", "url").where("folder <> ''")
    whole = landed.where("reason IS NULL").select("url").distinct()
    missing = listed.join(whole, "url", "left_anti").groupBy("folder").agg(F.count("*").alias("n_missing"))
    states = MF.gate(pages).selectExpr(f"{FOLDER} AS folder", "month", "n_files", "n_foreign", "failed_pages", "ready").join(missing, "folder", "left")
    cause = (
        F.when(F.col("failed_pages") > 0, "a listing page failed").when(F.col("n_files") == 0, "no files are listed")
        .when(F.col("n_foreign") > 0, "files of another month are listed").when(~F.col("ready"), "not ready")
        .when(F.col("n_missing") > 0, "listed files have not arrived whole")
    )
    return states.select("folder", "month", cause.alias("cause"))


def corrected_points(t: Tables, complete: DataFrame, listed: DataFrame, registry: DataFrame) -> DataFrame:
    """The points that the listed files of complete folders leave behind, one per key.

    Folders go in order of month. So a point outside its folder's month stands only until that month is replaced itself.
    """
    files = t.landed_files.join(listed.select("url").distinct(), "url", "left_semi").join(F.broadcast(complete.select("folder")), "folder", "left_semi")
    readings = I.validated_readings(t, files, registry=registry)
    monthly = F.col("folder").startswith("10min/")
    readings = readings.where(monthly | (F.col("element") == "SRA")).withColumn("cadence", F.when(monthly, "10M").otherwise("DLY"))
    replaced = F.broadcast(complete.where("folder LIKE '10min/%'").select(F.col("month").alias("_month")))  # a row per month
    later = readings.join(replaced, (T.month_key(F.col("ts")) == F.col("_month")) & (F.col("cadence") == "10M"), "left")
    return latest(later.where("_month IS NULL OR reload_month >= _month"), KEY, ["value"], order=("reload_month", *LANDING_ORDER))


def run_correction(spark: SparkSession, pages: DataFrame, fetched: DataFrame, registry: DataFrame, store: PointStore, home: str) -> DataFrame:
    """Correct ``store`` by the ``fetched`` month files (body as text) that ``pages`` list.

    Under ``home`` lie the landed files, the quarantine of the bad ones and ``left_alone``: the folders that changed
    nothing, with the cause. Points get the source ``validated`` if the store keeps one. Returns the folder states.
    """
    use_utc(spark)
    work_dir(spark)
    L.land(spark, fetched, home)
    t = Tables(spark, home)
    write_table(t.landed_files.where("reason IS NOT NULL").select("file_id", "folder", "file_name", "url", "fetched_at", "reason"), f"{home}/quarantine")
    states = folder_states(pages, t.landed_files).checkpoint()
    write_table(states.where("cause IS NOT NULL"), f"{home}/left_alone")
    complete = states.where("cause IS NULL").select("folder", "month").distinct()
    points = corrected_points(t, complete, MF.manifest(pages), registry).withColumn("source", F.lit("validated")).checkpoint()
    months = [(r.month, "10M") for r in complete.where("folder LIKE '10min/%'").collect()]  # a row per month
    store.replace_months(points, months)
    inside = F.concat_ws("/", T.month_key(F.col("ts")), "cadence").isin(["/".join(m) for m in months])
    store.upsert(points.where(~inside))
    return states


def corrected_store(spark: SparkSession, root: str) -> PointStore:
    """A copy of the stored points after the correction."""
    home = f"{work_dir(spark)}/correction-{uuid.uuid4().hex}"
    read = lambda name: spark.read.parquet(f"{root}/{name}.parquet")
    store = PointStore(spark, f"{home}/points", "source string")
    store.upsert(read("stored_points").withColumn("source", F.lit("stored")))
    run_correction(spark, read("month_listings"), read("month_files"), read("station_registry"), store, home)
    return store


def monthly_correction(spark: SparkSession, root: str) -> DataFrame:
    """All points of the store after the monthly correction; ``source`` says which of them it wrote."""
    return corrected_store(spark, root).read().select(*KEY, "value", "source")


def correction_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """(key, change, old_value, new_value) of every point that differs: add, update or delete. 0.0 equals -0.0, NaN equals NaN."""
    old = before.select(*KEY, F.col("value").alias("old_value"), F.lit(True).alias("_old"))
    new = after.select(*KEY, F.col("value").alias("new_value"), F.lit(True).alias("_new"))
    change = F.when(F.col("_old").isNull(), "add").when(F.col("_new").isNull(), "delete").when(~F.col("old_value").eqNullSafe(F.col("new_value")), "update")
    return old.join(new, KEY, "full").withColumn("change", change).where("change IS NOT NULL").select(*KEY, "change", "old_value", "new_value")


def correction_export(spark: SparkSession, root: str) -> DataFrame:
    """What the monthly correction adds to, changes in and removes from the stored points."""
    return correction_changes(spark.read.parquet(f"{root}/stored_points.parquet"), corrected_store(spark, root).read())
