"""What stations measure against what arrives from them, and the past readings of new stations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.functions import keys as K
from meteoflow.functions import timefn as T
from meteoflow.operators.points import latest
from meteoflow.plans import dimensions as D
from meteoflow.plans import ingest as I
from meteoflow.sources.tables import Tables

MONTH_FOLDERS = r"^(10min|daily)/[0-9]{6}$"


def _cadence() -> Column:
    return F.when(F.col("folder").startswith("10min/"), "10M").otherwise("DLY")


def station_element_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per station and element, the validated points received and whether the registry lists the element.

    ``state`` is active (listed and received), unlisted (received only) or silent (listed only).
    """
    t = Tables(spark, root)
    readings = I.validated_readings(t, t.landed_files.where(F.col("folder").rlike(MONTH_FOLDERS)))
    received = readings.groupBy(_cadence().alias("cadence"), "gh_id", "element").agg(
        F.count_distinct("ts").alias("n_points"), F.max("ts").alias("last_ts"))
    listed = D.existing_links(t).where(F.col("cadence").isin("10M", "DLY")).groupBy(
        "cadence", "gh_id", K.lookup_key(F.col("abbreviation")).alias("key")).agg(F.min_by("abbreviation", "element_id").alias("abbreviation"))
    both = received.withColumn("key", K.lookup_key(F.col("element"))).join(listed, ["cadence", "gh_id", "key"], "full_outer")
    return both.selectExpr(
        "cadence", "gh_id", "if(n_points IS NULL, abbreviation, element) AS element", "coalesce(n_points, 0L) AS n_points", "last_ts",
        "CASE WHEN n_points IS NULL THEN 'silent' WHEN abbreviation IS NULL THEN 'unlisted' ELSE 'active' END AS state")


def new_station_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Past points of the stations that the next refresh adds; earlier loads left them out as unknown.

    Validated values go before provisional ones, which count only for months without a month folder.
    """
    t = Tables(spark, root)
    added = D.refresh_new_stations(spark, root)
    months = t.landed_files.where(F.col("folder").rlike(MONTH_FOLDERS))
    carry = ["element", "gh_id", "ts", "value", "fetched_at", "file_id", "row_pos"]
    validated = I.validated_readings(t, months, registry=added).where((_cadence() == "10M") | (F.col("element") == "SRA"))
    reloaded = months.where(_cadence() == "10M").select(F.substring_index("folder", "/", -1).alias("month")).distinct()
    provisional = I.provisional_readings(t, t.landed_files.where("as_of IS NOT NULL"), registry=added)
    provisional = provisional.withColumn("month", T.month_key(F.col("ts"))).join(reloaded, "month", "left_anti")
    both = validated.select(_cadence().alias("cadence"), *carry, F.lit("validated").alias("source")).unionByName(
        provisional.select(F.lit("10M").alias("cadence"), *carry, F.lit("provisional").alias("source")))
    # "validated" sorts after "provisional", so it wins
    return latest(both, ["cadence", "element", "gh_id", "ts"], ["value", "source"], order=("source", "fetched_at", "file_id", "row_pos"))
