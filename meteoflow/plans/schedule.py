"""The hourly schedule: from raw fetched files to stored points, with the monthly refresh of the stations.

Everything lies under one folder: the landed tables, the registries, the point store, the quarantine and
the runs that are done. ``run_schedule`` lands what is new, refreshes the registries where a run of the schedule
is due to, and loads all runs that are not done yet in one job. It may stop anywhere: the next call goes on.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.functions import timefn as T
from meteoflow.operators.points import LANDING_ORDER, latest
from meteoflow.plans import dimensions as D
from meteoflow.plans import ingest as I
from meteoflow.plans import landing as L
from meteoflow.plans import pipelines
from meteoflow.session import use_utc, work_dir
from meteoflow.sinks.store import PointStore
from meteoflow.sinks.tables import write_table
from meteoflow.sources.tables import Tables, path_exists

log = logging.getLogger(__name__)

REGISTRIES = ("station_registry", "element_registry", "registry_links")
#: From which run on an added station counts, by its id. Stations without a row always count.
ADDITIONS = "station_id long, since timestamp"
RUNS = "as_of timestamp"


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def store_of(spark: SparkSession, home: str) -> PointStore:
    """The points, each with the run that loaded it."""
    return PointStore(spark, f"{home}/points", "as_of timestamp")


def metadata_month_ready(landed: DataFrame, month: str) -> bool:
    """Whether the folder of a month's metadata has good station and sensor files, and no file of another month."""
    files = landed.where(F.col("folder") == f"metadata/{month}")
    found = files.agg(
        F.bool_and(F.col("file_name").rlike(f"^meta[12]-{month}\\.json$")).alias("own"),
        *[F.bool_or(F.col("reason").isNull() & F.startswith("file_name", F.lit(f"{kind}-"))).alias(kind) for kind in ("meta1", "meta2")]).first()
    return bool(found.own and found.meta1 and found.meta2)


def refresh_registries(spark: SparkSession, home: str, run: str) -> bool:
    """Add the stations, elements and links of the month before ``run``; the stations count from that run on.

    Since when they count is written first. After a stop in between, the same stations get the same ids again.
    """
    t = Tables(spark, home)
    month = spark.range(1).select(T.previous_month(F.lit(run).cast("timestamp"))).first()[0]
    if not metadata_month_ready(t.landed_files, month):
        return False
    known = t.station_registry.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    added = D.refresh_new_stations(spark, home, month)
    since = added.where(F.col("id") > known).select(F.col("id").cast("long").alias("station_id"), F.lit(run).cast("timestamp").alias("since"))
    write_table(since, f"{home}/station_additions", "append")
    return pipelines.run_refresh(spark, home, month)


def load_runs(spark: SparkSession, home: str, runs: DataFrame) -> None:
    """Upsert the points of the polls in ``runs`` (as_of) and set their bad landings aside.

    Where runs overlap the latest wins. Months with validated points are left alone.
    """
    t, store = Tables(spark, home), store_of(spark, home)
    polls = t.landed_files.join(F.broadcast(runs), "as_of", "left_semi")
    bad = polls.where("reason IS NOT NULL").select("file_id", "folder", "file_name", "reason", "n_rows", F.col("as_of").cast("string").alias("run"))
    bad.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run").parquet(f"{home}/quarantine")
    since = _read(spark, f"{home}/station_additions", ADDITIONS).groupBy("station_id").agg(F.min("since").alias("since"))
    won = latest(I.provisional_readings(t, polls, since=since), I.POINT_KEY, ["as_of", "value"], order=("as_of", *LANDING_ORDER))
    points = won.withColumn("cadence", F.lit("10M")).withColumn("month", T.month_key(F.col("ts")))
    store.upsert(points.join(store.reloaded_months(), ["month", "cadence"], "left_anti"), newest="as_of")


def run_schedule(spark: SparkSession, fetched: DataFrame, home: str) -> int:
    """Land ``fetched`` files (body as text) and load every hourly run that isn't stored yet. Returns how many.

    ``home`` starts with the registries alone. The run of day 15, hour 2 refreshes them first; a refresh that
    fails or finds incomplete metadata adds nothing, and the run loads all the same.
    """
    use_utc(spark)
    work_dir(spark)
    L.land(spark, fetched, home)
    polls = spark.read.parquet(f"{home}/landed_files.parquet").where("as_of IS NOT NULL").select("as_of").distinct()
    runs = polls.join(_read(spark, f"{home}/runs", RUNS), "as_of", "left_anti").checkpoint()  # a row per hour
    for r in runs.where(T.refresh_due(F.col("as_of"))).select(F.col("as_of").cast("string").alias("run")).orderBy("as_of").collect():  # one a month
        try:
            refresh_registries(spark, home, r.run)
        except Exception:
            log.exception("the refresh of %s failed; loading with the stored registries", r.run)
    n = runs.count()
    if n:
        load_runs(spark, home, runs)
        write_table(runs, f"{home}/runs", "append")
    return n


def scheduled_hourly_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The points that the schedule stores from the raw fetched files, each with the run that loaded it."""
    home = f"{work_dir(spark)}/schedule-{uuid.uuid4().hex}"
    for name in REGISTRIES:
        write_table(spark.read.parquet(f"{root}/{name}.parquet"), f"{home}/{name}.parquet")
    run_schedule(spark, spark.read.parquet(f"{root}/incoming_files.parquet"), home)
    return store_of(spark, home).read().select("as_of", *I.POINT_KEY, "value")
