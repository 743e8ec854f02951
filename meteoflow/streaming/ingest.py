"""Continuous hourly ingest over a landing zone.

Landing zone layout: ``<landing>/poll=<YYYYMMDDTHHMM>/*.parquet``, one row per
reading row with the landing's attributes (``LANDING_SCHEMA``); a landing
without rows (failed or empty fetch) has one row with null ``row_pos``. Every
landing is written whole into one file, so a micro-batch holds whole landings.

Each micro-batch (``foreachBatch``):

* classifies its landings; bad ones go to the quarantine, good ones load;
* re-reads the station registry, so registry refreshes apply to later batches;
* upserts its points into the provisional store, keeping each point's landing
  priority (as_of, fetched_at, file_id, row_pos) so that the winner does not
  depend on how landings are batched;
* records the landings it saw and rebuilds the summary rows of its poll days.

Progress lives in the stream checkpoint. A batch replayed after a restart
rewrites the same rows: store upserts are keyed, and the ledger and quarantine
are read back one row per landing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meteoflow.functions import timefn as T
from meteoflow.operators.points import with_station
from meteoflow.operators.readings import landing_bound, landing_health, typed_readings, with_file_keys
from meteoflow.session import work_dir

LANDING_COLUMNS = ["file_id", "folder", "file_name", "url", "as_of", "fetched_at", "status", "n_bytes", "header"]
LANDING_SCHEMA = (
    "file_id bigint, folder string, file_name string, url string, as_of timestamp, fetched_at timestamp, "
    "status int, n_bytes bigint, header string, row_pos int, row_json string, poll string"
)
STORE_SCHEMA = (
    "element string, gh_id string, ts timestamp, value double, as_of timestamp, fetched_at timestamp, "
    "file_id bigint, row_pos int, day string"
)
LEDGER_SCHEMA = (
    "file_id bigint, as_of timestamp, folder string, file_name string, reason string, n_rows bigint, poll string, "
    "poll_day string"
)
SUMMARY_SCHEMA = "as_of timestamp, n_landings bigint, n_bad bigint, n_points bigint, n_stations bigint, poll_day string"
POINT_KEY = ["element", "gh_id", "ts"]
# Files, and so writing tasks, that one poll is spread over.
FILES_PER_POLL = 4
PRIORITY = ["as_of", "fetched_at", "file_id", "row_pos"]


def poll_key(as_of):
    """Folder key of a poll (no characters a file system path dislikes)."""
    return F.date_format(as_of, "yyyyMMdd'T'HHmm")


def landing_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing zone as a stream with its declared schema."""
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


class StreamOutputs:
    """Paths of the stream's tables under one output folder."""

    def __init__(self, out: str):
        out = out.rstrip("/")
        self.points = f"{out}/points"
        self.ledger = f"{out}/landings"
        self.quarantine = f"{out}/quarantine"
        self.summary = f"{out}/summary"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def _upsert_points(spark: SparkSession, path: str, new: DataFrame) -> None:
    """Merge points by key, the greatest landing priority winning; rewrite touched days only."""
    new = new.withColumn("day", F.date_format("ts", "yyyyMMdd"))
    touched = new.select("day").distinct()
    old = _read(spark, path, STORE_SCHEMA).join(touched, "day", "left_semi")
    carry = ["value", *PRIORITY]
    won = (
        old.unionByName(new.select(*POINT_KEY, *carry, "day"))
        .groupBy(*POINT_KEY, "day")
        .agg(F.max_by(F.struct(*carry), F.struct(*PRIORITY)).alias("w"))
        .select(*POINT_KEY, "w.*", "day")
        .checkpoint()
    )
    bucket = F.pmod(F.xxhash64("element", "gh_id", "ts"), F.lit(8))
    won.repartition(F.col("day"), bucket).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def process_batch(spark: SparkSession, batch: DataFrame, registry_path: str, outs: StreamOutputs) -> None:
    """Handle one micro-batch of landings (see the module notes)."""
    batch = batch.persist()
    try:
        landings = batch.select(*LANDING_COLUMNS, "poll").dropDuplicates(["file_id"])
        # a landing delivered twice in one batch counts once
        rows = batch.where(F.col("row_pos").isNotNull()).select("file_id", "row_pos", "row_json").dropDuplicates(["file_id", "row_pos"])
        health = landing_health(landings, rows).persist()
        ledger = health.select(
            "file_id", "as_of", "folder", "file_name", "reason", "n_rows", "poll", F.substring("poll", 1, 8).alias("poll_day")
        )
        ledger.write.mode("append").partitionBy("poll_day").parquet(outs.ledger)
        ledger.where(F.col("reason").isNotNull()).write.mode("append").partitionBy("poll_day").parquet(outs.quarantine)

        registry = spark.read.parquet(registry_path)
        good = with_station(with_file_keys(health.where(F.col("reason").isNull())), registry)
        readings = typed_readings(rows, good, keep=["as_of", "fetched_at", "gh_id"], bound=landing_bound(landings))
        points = readings.where((F.col("value_kind") == "float") & T.in_run_window(F.col("ts"), F.col("as_of")))
        _upsert_points(spark, outs.points, points.select(*POINT_KEY, "value", *PRIORITY))
        _refresh_summary(spark, outs, landings.select(F.substring("poll", 1, 8).alias("poll_day")).distinct())
        health.unpersist()
    finally:
        batch.unpersist()


def _refresh_summary(spark: SparkSession, outs: StreamOutputs, days: DataFrame) -> None:
    """Rebuild the summary rows of every poll on the given poll days from the ledger and the store."""
    seen = read_ledger(spark, outs.ledger).join(days, "poll_day", "left_semi")
    landings = seen.groupBy("poll_day", "poll", "as_of").agg(
        F.count(F.lit(1)).alias("n_landings"), F.count("reason").alias("n_bad")
    )
    # a poll loads points of its own day or the day before, so only those partitions are read
    own = [r["poll_day"] for r in days.collect()]  # a few days a batch
    near = [r["d"] for r in days.selectExpr("explode(array(poll_day, date_format(to_date(poll_day, 'yyyyMMdd') - 1, 'yyyyMMdd'))) AS d").distinct().collect()]
    pts = _read(spark, outs.points, STORE_SCHEMA).where(F.col("day").isin(near)).withColumn("poll", poll_key(F.col("as_of")))
    pts = pts.where(F.substring("poll", 1, 8).isin(own))
    pts = pts.groupBy("poll").agg(F.count(F.lit(1)).alias("n_points"), F.count_distinct("gh_id").alias("n_stations"))
    summary = landings.join(pts, "poll", "left").select(
        "as_of", "n_landings", "n_bad",
        F.coalesce("n_points", F.lit(0)).cast("bigint").alias("n_points"),
        F.coalesce("n_stations", F.lit(0)).cast("bigint").alias("n_stations"),
        "poll_day",
    )
    (
        summary.repartition("poll_day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("poll_day").parquet(outs.summary)
    )


def start_hourly_stream(spark: SparkSession, landing: str, registry_path: str, out: str, checkpoint: str,
                        available_now: bool = True, max_files_per_trigger: int | None = None,
                        processing_time: str | None = None) -> StreamingQuery:
    """Start the hourly ingest stream; ``available_now`` drains what has landed and stops."""
    work_dir(spark)
    outs = StreamOutputs(out)
    writer = landing_stream(spark, landing, max_files_per_trigger).writeStream.option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(lambda df, batch_id: process_batch(spark, df, registry_path, outs))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Landings the stream has seen, one row per landing."""
    return _read(spark, path, LEDGER_SCHEMA).dropDuplicates(["file_id"])


def stream_points(spark: SparkSession, out: str) -> DataFrame:
    """Points the stream has loaded: as_of, element, gh_id, ts, value."""
    return _read(spark, StreamOutputs(out).points, STORE_SCHEMA).select("as_of", *POINT_KEY, "value")


def stream_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """Quarantined landings, one row per landing."""
    q = _read(spark, StreamOutputs(out).quarantine, LEDGER_SCHEMA).dropDuplicates(["file_id"])
    return q.select("file_id", "as_of", "file_name", "reason", "n_rows")


def stream_summary(spark: SparkSession, out: str) -> DataFrame:
    """Running per-run summary: landings, bad landings, points and stations per as_of."""
    return _read(spark, StreamOutputs(out).summary, SUMMARY_SCHEMA).drop("poll_day")


def landing_zone_rows(landed_files: DataFrame, reading_rows: DataFrame) -> DataFrame:
    """Rows of the landing-zone layout for hourly landings: reading rows with their landing's attributes."""
    polls = landed_files.where(F.col("as_of").isNotNull())
    return polls.join(reading_rows, "file_id", "left").select(
        *LANDING_COLUMNS, "row_pos", "row_json", poll_key(F.col("as_of")).alias("poll")
    )


def write_landing_zone(rows: DataFrame, landing: str) -> None:
    """Write landing-zone rows: a folder per poll, dealt by landing, so each landing is whole in one file."""
    rows.repartition("poll", F.pmod(F.xxhash64("file_id"), F.lit(FILES_PER_POLL))).write.mode("append").partitionBy("poll").parquet(landing)
