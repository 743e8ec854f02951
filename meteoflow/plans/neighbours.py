"""Plausibility of provisional readings, which no quality check has seen, against the nearest stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.operators.nearest import nearest_stations
from meteoflow.plans import ingest as I
from meteoflow.session import work_dir
from meteoflow.sources.tables import Tables

NEIGHBOURS = 10


def station_places(registry: DataFrame) -> DataFrame:
    """(id, gh_id, x, y): one place per gh_id, that of its lowest id."""
    return registry.groupBy("gh_id").agg(F.min("id").alias("id"), F.min_by(F.struct("x", "y"), "id").alias("at")).select("id", "gh_id", "at.x", "at.y")


def compare_with_neighbours(points: DataFrame, registry: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """Each point (element, gh_id, ts, value) with the median of the same element at its ``k`` nearest stations.

    Only neighbours with a value at that time count; points without any are left out. ``points`` is read twice.
    """
    places = station_places(registry)
    name = lambda id_, gh_id: places.select(F.col("id").alias(id_), F.col("gh_id").alias(gh_id))
    pairs = nearest_stations(places, k).join(name("id", "target"), "id").join(name("near_id", "gh_id"), "near_id").select("target", "gh_id")
    around = points.select(*I.POINT_KEY, "value").join(pairs, "gh_id").groupBy("element", F.col("target").alias("gh_id"), "ts").agg(
        F.array_sort(F.collect_list("value")).alias("near"))  # at most k values
    median = "(near[CAST((size(near) - 1) DIV 2 AS INT)] + near[CAST(size(near) DIV 2 AS INT)]) / 2"
    both = points.select(*I.POINT_KEY, "value").join(around, I.POINT_KEY).selectExpr("*", "CAST(size(near) AS BIGINT) AS n_neighbours", f"{median} AS neighbour_median")
    return both.selectExpr(*I.POINT_KEY, "value", "n_neighbours", "neighbour_median", "value - neighbour_median AS diff")


def neighbour_check(spark: SparkSession, root: str) -> DataFrame:
    """Every provisional reading against the median of its ten nearest stations."""
    work_dir(spark)
    return compare_with_neighbours(I.hourly_backlog_replay(spark, root).checkpoint(), Tables(spark, root).station_registry)
