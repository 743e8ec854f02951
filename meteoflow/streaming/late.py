"""Late readings as a stream: provisional readings that their own hourly run missed.

The stream reads the landing zone of the hourly ingest. A landing of a later run may hold a reading that its own run
should have loaded. Whether that run's landings held it is looked up in the landing zone, in the folders of just the
runs in question, so nothing about readings in time is kept between batches. Released readings lie in a table by the
day of their own run; each batch merges into the days it touches. The merge gives the same rows whatever the order
and batching of the landings, and for a batch that runs again after a stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meteoflow.functions import timefn as T
from meteoflow.operators.readings import landing_bound, landing_health, typed_readings, with_file_keys
from meteoflow.plans.readings_sql import TYPED_READINGS_SQL
from meteoflow.session import use_utc, work_dir
from meteoflow.sources.tables import path_exists
from meteoflow.streaming.ingest import LANDING_COLUMNS, LANDING_SCHEMA, landing_stream, poll_key

READING_KEY = ["wsi", "element", "ts"]
#: A later landing that holds the reading. The least one is the earliest run's, of that the last one fetched.
SEEN = "struct<as_of: timestamp, fetched: bigint, file: bigint, row: int, value: double>"
RELEASED = f"wsi string, element string, ts timestamp, own_run timestamp, seen {SEEN}, in_time boolean, run_day string"


def zone_readings(zone: DataFrame) -> DataFrame:
    """Loadable readings of landing-zone rows, with the run that should have loaded each."""
    landings = zone.select(*LANDING_COLUMNS).dropDuplicates(["file_id"])
    rows = zone.where("row_pos IS NOT NULL").select("file_id", "row_pos", "row_json")
    good = with_file_keys(landing_health(landings, rows).where("reason IS NULL"))
    read = typed_readings(rows, good, keep=["as_of", "fetched_at"], bound=landing_bound(landings))
    return read.where("value_kind = 'float'").withColumn("own_run", T.own_run(F.col("ts"))).where("own_run <= as_of")


def process_batch(spark: SparkSession, batch: DataFrame, landing: str, out: str) -> None:
    """Release the late readings of one micro-batch, and take back those whose own run turned up only now."""
    came = zone_readings(batch).where("own_run < as_of").selectExpr(
        *READING_KEY, "own_run", "struct(as_of, -unix_micros(fetched_at) AS fetched, -file_id AS file, -row_pos AS row, value) AS seen")
    later = came.groupBy(*READING_KEY, "own_run").agg(F.min("seen").alias("seen")).checkpoint()
    polls = later.select(poll_key(F.col("own_run")).alias("poll")).union(batch.select("poll")).distinct()
    polls = [r.poll for r in polls.collect()]  # an hour each
    zone = spark.read.schema(LANDING_SCHEMA).option("basePath", landing).parquet(landing).where(F.col("poll").isin(polls))
    in_time = zone_readings(zone).where("own_run = as_of").select(*READING_KEY, "own_run").distinct()

    day = F.date_format("own_run", "yyyyMMdd")
    new = later.selectExpr("*", "false AS in_time", "false AS known").unionByName(
        in_time.selectExpr("*", f"CAST(NULL AS {SEEN}) AS seen", "true AS in_time", "false AS known")).withColumn("run_day", day).checkpoint()
    if path_exists(spark, out):
        touched = F.broadcast(new.select("run_day").distinct())
        new = new.unionByName(spark.read.schema(RELEASED).parquet(out).join(touched, "run_day", "left_semi").withColumn("known", F.lit(True)))
    merged = new.groupBy(*READING_KEY, "own_run", "run_day").agg(
        F.min("seen").alias("seen"), F.bool_or("in_time").alias("in_time"), F.bool_or("known").alias("known"))
    # a reading taken back stays, marked, so that its day is written anew even if it was the only one
    kept = merged.where("seen IS NOT NULL AND (known OR NOT in_time)").drop("known").checkpoint()
    kept.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_day").parquet(out)


def start_late_stream(spark: SparkSession, landing: str, out: str, checkpoint: str, available_now: bool = True,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream over a landing zone; ``available_now`` handles what has landed and stops."""
    use_utc(spark)
    work_dir(spark)
    writer = landing_stream(spark, landing, max_files_per_trigger).writeStream.option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(lambda df, batch_id: process_batch(spark, df, landing, out))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def late_readings(spark: SparkSession, out: str) -> DataFrame:
    """Released readings: the run each missed, the first later run that held it, and its value there."""
    if not path_exists(spark, out):
        return spark.createDataFrame([], RELEASED).selectExpr(*READING_KEY, "own_run", "seen.as_of AS seen_as_of", "seen.value")
    return spark.read.schema(RELEASED).parquet(out).where("NOT in_time").selectExpr(*READING_KEY, "own_run", "seen.as_of AS seen_as_of", "seen.value")


# Reference SQL (DuckDB) for the readings that the stream has released once all landings are through.
LATE_READINGS_SQL = """
WITH r AS (
    SELECT *, date_trunc('hour', ts) + INTERVAL 90 MINUTES AS own FROM (""" + TYPED_READINGS_SQL + """)
    WHERE as_of IS NOT NULL AND value_kind = 'float' AND ts <= date_trunc('hour', ts) + INTERVAL 50 MINUTES
)
SELECT wsi, element, ts, own, min(as_of) FILTER (WHERE as_of > own) AS seen_as_of,
       arg_min(value, (as_of, -epoch_us(fetched_at), -file_id, -row_pos)) FILTER (WHERE as_of > own) AS value
FROM r GROUP BY wsi, element, ts, own HAVING NOT bool_or(as_of = own) AND bool_or(as_of > own)
"""
