"""The nearest stations of each station on the globe, without comparing all pairs.

Stations are points on the unit sphere, put into cubic cells of halving size. A station is compared within the
finest cells that hold enough stations around it: the nearest ones then can't lie further than two cells away.
Dense regions use small cells and lone stations large ones, and no meridian or pole is a border.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Finest cells: the sphere's diameter halved so many times (some 800 metres).
FINEST = 14
AXES = ("vx", "vy", "vz")


def on_sphere(df: DataFrame, lon: str = "x", lat: str = "y") -> DataFrame:
    """Add the unit vector of a longitude and latitude in degrees."""
    return df.selectExpr("*", f"cos(radians({lat})) * cos(radians({lon})) AS vx", f"cos(radians({lat})) * sin(radians({lon})) AS vy", f"sin(radians({lat})) AS vz")


def angle(a: str = "a", b: str = "b") -> str:
    """The angle between two unit vectors held by ``a`` and ``b``, exact for near ones too."""
    chord = " + ".join(f"pow({a}.{v} - {b}.{v}, 2)" for v in AXES)
    return f"2 * asin(least(1D, sqrt({chord}) / 2))"


def _cell(axis: str) -> str:
    return f"least(CAST(floor(({axis} + 1) / 2 * (1 << level)) AS INT), (1 << level) - 1) AS c{axis}"


def nearest_stations(stations: DataFrame, k: int) -> DataFrame:
    """(id, near_id, rank): the ``k`` other stations nearest to each one (id, x, y), or all if there are fewer.

    Of equally distant stations, to within a millimetre, the lower id goes first.
    """
    points = on_sphere(stations.select("id", "x", "y"))
    levels = F.explode(F.sequence(F.lit(0), F.lit(FINEST))).alias("level")
    cells = points.select("*", levels).selectExpr("id", *AXES, "level", *map(_cell, AXES))
    cell = ["level", *(f"c{v}" for v in AXES)]
    held = cells.groupBy(*cell).count().where((F.col("count") > k) | (F.col("level") == 0))
    own = cells.join(held, cell).groupBy("id").agg(F.max_by(F.struct(*cell, *AXES), "level").alias("a")).select("id", "a")
    around = own
    for v in AXES:
        around = around.select("*", F.expr(f"explode(sequence(greatest(a.c{v} - 2, 0), least(a.c{v} + 2, (1 << a.level) - 1))) AS c{v}"))
    near = cells.select(*cell, F.col("id").alias("near_id"), F.struct(*AXES).alias("b"))
    pairs = around.withColumn("level", F.col("a.level")).join(near, cell).where("id <> near_id")
    order = Window.partitionBy("id").orderBy(F.expr(f"round({angle()}, 10)"), "near_id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("id", "near_id", "rank")
