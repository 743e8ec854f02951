"""Rainfall for engineering and maps: the heaviest rain within fixed durations, and daily rain on a grid."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteoflow.operators.points import latest
from meteoflow.plans import ingest as I
from meteoflow.plans.neighbours import station_places
from meteoflow.sources.tables import Tables

#: Durations of design rainfall, in minutes. None may exceed a day.
DURATIONS = (10, 30, 60, 120, 360, 720, 1440)
#: Totals this close count as equal, so that the order of additions doesn't choose the start.
TOTAL_STEP = 1e-6
EARTH_KM = 6371.0
#: West, east, south and north edge of the rain map, in tenths of a degree.
MAP_EDGES = (120, 190, 485, 511)
MAP_STATIONS = 10
MAP_SCHEMA = "ts timestamp, x10 int, y10 int, rain double, n_stations bigint, nearest_km double"


def intensity_maxima(points: DataFrame, durations: tuple[int, ...] = DURATIONS) -> DataFrame:
    """Each station's largest rain total within each duration, per UTC year of the window's start.

    ``points`` holds one rain amount per gh_id and ts. A window starts at a point. Every point is handed to its own day
    and the day before, so windows run across midnight while no task has to order more than two days of a station.
    """
    day = F.to_date("ts")
    spread = points.select("gh_id", "ts", "value", day.alias("own"), F.explode(F.array(day, F.date_sub(day, 1))).alias("day"))
    in_day = Window.partitionBy("gh_id", "day").orderBy(F.unix_seconds("ts"))
    totals = spread.select("*", *[F.sum("value").over(in_day.rangeBetween(0, m * 60 - 1)).alias(f"t{m}") for m in durations])
    # a start that an earlier one of its day equals or beats can't be the first of the year's heaviest
    before = in_day.rowsBetween(Window.unboundedPreceding, -1)
    led = totals.select("*", *[F.max(f"t{m}").over(before).alias(f"b{m}") for m in durations]).where("own = day")
    each = ", ".join(f"struct({m} AS minutes, t{m} AS total, b{m} AS best)" for m in durations)
    starts = led.selectExpr("gh_id", "year(own) AS year", "ts", f"inline(array({each}))").where("best IS NULL OR total > best")
    group = ["gh_id", "year", "minutes"]
    heaviest = starts.withColumn("max_total", F.max("total").over(Window.partitionBy(*group)))
    return heaviest.where(F.col("total") >= F.col("max_total") - TOTAL_STEP).groupBy(*group).agg(
        F.max("max_total").alias("max_total"), F.min("ts").alias("start_ts"))


def rain_intensity_maxima(spark: SparkSession, root: str) -> DataFrame:
    """The heaviest rain of each station and year within 10 minutes to 24 hours, from all stored 10-minute rainfall."""
    return intensity_maxima(I.provisional_validated_reconcile(spark, root, "SRA10M"))


def map_of_day(rain: pd.DataFrame, edges: tuple[int, int, int, int] = MAP_EDGES, k: int = MAP_STATIONS) -> pd.DataFrame:
    """The rain map of one time from its stations (ts, id, x, y, value): weighted by inverse squared distance.

    Stations equally far, to within a millimetre, go by id. Those at the grid point itself stand alone there.
    """
    rain = rain.sort_values("id")
    value = rain["value"].to_numpy()
    lon, lat = np.radians(rain["x"].to_numpy()), np.radians(rain["y"].to_numpy())
    x10 = np.arange(edges[0], edges[1] + 1)
    rows = []
    for y10 in range(edges[2], edges[3] + 1):  # a row of the grid at a time bounds the memory
        x, y = np.radians(x10 / 10)[:, None], np.radians(y10 / 10)
        angle = 2 * np.arcsin(np.minimum(1, np.sqrt(np.sin((lat - y) / 2) ** 2 + np.cos(lat) * np.cos(y) * np.sin((lon - x) / 2) ** 2)))
        steps = np.rint(angle * 1e10).astype(np.int64)
        order = steps * len(rain) + np.arange(len(rain))
        near = np.argpartition(order, k - 1, axis=1)[:, :k] if len(rain) > k else np.tile(np.arange(len(rain)), (len(x10), 1))
        far, at = np.take_along_axis(angle, near, 1), np.take_along_axis(steps, near, 1) == 0
        weight = np.where(at.any(1, keepdims=True), at, 1 / np.maximum(far, 1e-12) ** 2)
        rows.append(pd.DataFrame({"x10": x10, "y10": y10, "rain": (weight * value[near]).sum(1) / weight.sum(1), "nearest_km": far.min(1) * EARTH_KM}))
    out = pd.concat(rows).assign(ts=rain["ts"].iloc[0], n_stations=min(k, len(rain)))
    return out[["ts", "x10", "y10", "rain", "n_stations", "nearest_km"]]


def rain_map(rain: DataFrame, registry: DataFrame) -> DataFrame:
    """Rainfall (gh_id, ts, value) on a regular grid, a map per time. A task holds one time's stations."""
    return rain.join(station_places(registry), "gh_id").select("ts", "id", "x", "y", "value").groupBy("ts").applyInPandas(
        lambda day: map_of_day(day), MAP_SCHEMA)


def daily_rain_map(spark: SparkSession, root: str) -> DataFrame:
    """Validated daily rainfall of all months on a grid of tenths of a degree."""
    t = Tables(spark, root)
    files = t.landed_files.where(F.col("folder").rlike(I.MONTH_FOLDER.format(kind="daily")))
    return rain_map(latest(I.validated_readings(t, files, "SRA"), ["gh_id", "ts"], ["value"]), t.station_registry)
