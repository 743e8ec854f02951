"""Following the service's directory listings: every newly offered file is fetched and landed once.

Listing pages arrive as a stream. Each micro-batch notes when its urls were first listed, asks the service for those
without a good landing and lands the replies, up to the first good one of each url. Bad replies are landed with their
reason and no rows. What was offered and what has landed is read back from the written tables, so a batch that runs
again after a stop fetches only what it hadn't landed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meteoflow.plans.landing import land
from meteoflow.plans.manifest import listed_targets
from meteoflow.session import use_utc, work_dir
from meteoflow.sources.tables import path_exists

PAGE_SCHEMA = "page_id bigint, folder_url string, fetched_at timestamp, status int, html string"
OFFERS = "url string, first_listed_at timestamp"
LANDED = "url string, file_id bigint, n_rows bigint, reason string"
QUARANTINE = "file_id bigint, url string, fetched_at timestamp, reason string"
#: Takes urls and returns the service's replies for them, in the columns that landing reads.
Service = Callable[[DataFrame], DataFrame]


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def up_to_first_good(files: DataFrame) -> DataFrame:
    """Opened replies of each url, in order of fetched_at and file_id, up to the first good one."""
    good = files.where("reason IS NULL").groupBy("url").agg(F.min(F.struct("fetched_at", "file_id")).alias("good"))
    return files.join(good, "url", "left").where("good IS NULL OR struct(fetched_at, file_id) <= good").select(*files.columns)


def process_pages(spark: SparkSession, pages: DataFrame, service: Service, out: str) -> None:
    """Handle one micro-batch of listing pages (see the module notes)."""
    url = F.concat("folder_url", "target").alias("url")
    offered = listed_targets(pages, "fetched_at").groupBy(url).agg(F.min("fetched_at").alias("first_listed_at")).checkpoint()
    known = _read(spark, f"{out}/offers", OFFERS).groupBy("url").agg(F.min("first_listed_at").alias("known"))
    news = offered.join(known, "url", "left").where("known IS NULL OR first_listed_at < known")
    news.select("url", "first_listed_at").write.mode("append").parquet(f"{out}/offers")
    done = _read(spark, f"{out}/landed_files.parquet", LANDED).where("reason IS NULL").select("url")
    land(spark, service(offered.select("url").join(done, "url", "left_anti")), out, up_to_first_good)


def follow_listings(spark: SparkSession, pages: str, service: Service, out: str, checkpoint: str,
                    available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream over the folder ``pages``; ``available_now`` handles what is there and stops."""
    use_utc(spark)
    work_dir(spark)
    reader = spark.readStream.schema(PAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(pages).writeStream.option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(lambda df, batch_id: process_pages(spark, df, service, out))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def offered_files(spark: SparkSession, out: str) -> DataFrame:
    """Every offered url: when it was first listed, how many replies it took, and the good one with its number of rows."""
    offers = _read(spark, f"{out}/offers", OFFERS).groupBy("url").agg(F.min("first_listed_at").alias("first_listed_at"))
    replies = _read(spark, f"{out}/landed_files.parquet", LANDED).groupBy("url").agg(
        F.count(F.lit(1)).alias("n"), *[F.max(F.expr(f"CASE WHEN reason IS NULL THEN {c} END")).alias(c) for c in ("file_id", "n_rows")])
    return offers.join(replies, "url", "left").selectExpr("url", "first_listed_at", "coalesce(n, 0L) AS n_fetches", "file_id", "n_rows")


def bad_replies(spark: SparkSession, out: str) -> DataFrame:
    """Replies that hold no whole file, each with its reason."""
    return _read(spark, f"{out}/landed_files.parquet", QUARANTINE).where("reason IS NOT NULL")
