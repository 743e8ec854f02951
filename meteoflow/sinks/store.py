"""The point store: a Parquet table partitioned by month, cadence, edition and day.

A point is keyed by (cadence, element, gh_id, ts). Writes are idempotent:

* ``upsert`` merges new points into the partitions they touch (a repeated key takes the new value)
  and rewrites only those partitions;
* ``replace_months`` writes a new edition of whole months beside the stored one. The months switch to it
  by one small commit, so a run that stops before leaves the old points readable, and none of the new ones;
* ``delete_month`` switches every cadence of a month to an edition without points.

The commits also say which months hold validated points. One writer at a time is assumed. Folders of past
editions are no longer read and may be removed once no reader needs them.

Lineage to the store is cut with ``checkpoint()`` before a rewrite, so a job never reads and overwrites
the same files in one plan. Checkpoints go to the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.functions import timefn as T
from meteoflow.session import use_utc, work_dir
from meteoflow.sources.tables import path_exists

KEY = ["cadence", "element", "gh_id", "ts"]
PARTITIONS = ["month", "cadence", "edition", "day"]
POINT_SCHEMA = "cadence string, element string, gh_id string, ts timestamp, value double"
# Partition values stay text (``day=04`` must not read back as 4).
STORED_SCHEMA = "element string, gh_id string, ts timestamp, value double{}, month string, cadence string, edition string, day string"
COMMITS = "number long, month string, cadence string, edition string, reloaded boolean"
#: The edition that points of a month belong to until the month is replaced.
FIRST_EDITION = "0"


class PointStore:
    """Read and write the point table at ``path``.

    ``extra`` are columns kept beside each value, such as ``"source string"``; every write then brings them.
    """

    def __init__(self, spark: SparkSession, path: str, extra: str = ""):
        use_utc(spark)
        self.spark = spark
        self.path = path.rstrip("/")
        self.extra = extra
        self.carried = ["value", *(c.split()[0] for c in extra.split(",") if c.strip())]

    def _commits(self) -> DataFrame:
        """The last commit of each month and cadence that was ever replaced or deleted."""
        path = f"{self.path}/_commits"  # a name that readers of the points skip
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], COMMITS)
        last = F.max_by(F.struct("number", "edition", "reloaded"), "number").alias("last")
        return self.spark.read.schema(COMMITS).parquet(path).groupBy("month", "cadence").agg(last).select("month", "cadence", "last.*")

    def _current(self) -> Column:
        """The current edition of a row's month and cadence.

        Each replaced month and cadence has one, so they fit a literal. As it names partition columns only, Spark
        leaves out past editions before it reads any file.
        """
        known = [F.lit(x) for r in self._commits().collect() for x in (f"{r.month}/{r.cadence}", r.edition)]
        found = F.try_element_at(F.create_map(*known), F.concat_ws("/", "month", "cadence")) if known else F.lit(None)
        return F.coalesce(found, F.lit(FIRST_EDITION)).cast("string")

    def commit(self, editions: dict[tuple[str, str], str], reloaded: bool) -> None:
        """Make each month and cadence show the given edition, all at once."""
        if editions:
            number = (self._commits().agg(F.max("number")).first()[0] or 0) + 1
            rows = [(number, *month, edition, reloaded) for month, edition in editions.items()]
            self.spark.createDataFrame(rows, COMMITS).coalesce(1).write.mode("append").parquet(f"{self.path}/_commits")

    def _with_partitions(self, points: DataFrame) -> DataFrame:
        return points.select(*KEY, *self.carried, T.month_key(F.col("ts")).alias("month"), F.date_format(F.col("ts"), "dd").alias("day"))

    def _files(self) -> DataFrame:
        """The points of all editions."""
        schema = STORED_SCHEMA.format(f", {self.extra}" if self.extra else "")
        return self.spark.read.schema(schema).option("basePath", self.path).parquet(self.path)

    def _stored(self) -> DataFrame:
        return self._files().where(F.col("edition") == self._current())

    def _write(self, rows: DataFrame) -> None:
        """Write whole partitions. The rows of a large day are split over several files, those of small ones aren't."""
        (
            rows.hint("rebalance", *PARTITIONS)
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy(*PARTITIONS).parquet(self.path)
        )

    def read(self) -> DataFrame:
        """All stored points (cadence, element, gh_id, ts, value and the extra columns)."""
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], POINT_SCHEMA + (f", {self.extra}" if self.extra else ""))
        return self._stored().select(*KEY, *self.carried)

    def upsert(self, points: DataFrame, newest: str | None = None) -> None:
        """Merge points into the partitions they touch; a repeated key takes the new value.

        With ``newest``, one of the extra columns, a stored point that is ahead of the new one there stays.
        """
        work_dir(self.spark)
        merged = new = self._with_partitions(points).withColumn("_new", F.lit(1)).checkpoint()  # read twice below
        if path_exists(self.spark, self.path):
            touched = new.select("month", "cadence", "day").distinct()
            old = self._stored().join(touched, ["month", "cadence", "day"], "left_semi")
            merged = old.select(*KEY, *self.carried, "month", "day", F.lit(0).alias("_new")).unionByName(new)
        won = merged.groupBy(*KEY).agg(F.max_by(F.struct(*self.carried), F.struct(*([newest] if newest else []), "_new")).alias("won")).select(*KEY, "won.*")
        self._write(self._with_partitions(won).withColumn("edition", self._current()).checkpoint())

    def replace_months(self, points: DataFrame, months: Iterable[tuple[str, str]], reloaded: bool = True) -> None:
        """Replace all points of ``months``, pairs of month and cadence, by those of ``points`` that lie in them.

        ``reloaded`` marks the months as validated. Points outside the months are ignored.
        """
        self.commit(self.stage_months(points, months), reloaded)

    def stage_months(self, points: DataFrame, months: Iterable[tuple[str, str]]) -> dict[tuple[str, str], str]:
        """Write ``points`` as new editions of their months, which nobody reads before they are committed.

        Returns the editions. Raises if the files don't hold as many points as were given.
        """
        work_dir(self.spark)
        editions = {month: uuid.uuid4().hex for month in months}
        target = F.broadcast(self.spark.createDataFrame([(*m, e) for m, e in editions.items()], "month string, cadence string, edition string"))
        inside = self._with_partitions(points).join(target, ["month", "cadence"]).checkpoint()
        given = inside.count()
        if given:
            self._write(inside)
            written = self._files().join(target, ["month", "cadence", "edition"], "left_semi").count()
            if written != given:
                raise OSError(f"{written} of {given} points were written; the months stay as they are")
        return editions

    def reloaded_months(self) -> DataFrame:
        """(month, cadence) that hold validated points; provisional ones of them are out of date."""
        return self._commits().where("reloaded").select("month", "cadence")

    def delete_month(self, month: str) -> None:
        """Remove every point of a month, all cadences. Later loads may fill the month again."""
        if path_exists(self.spark, self.path):
            held = [(month, r.cadence) for r in self._stored().where(F.col("month") == month).select("cadence").distinct().collect()]
            held += [(r.month, r.cadence) for r in self.reloaded_months().where(F.col("month") == month).collect()]
            self.commit({m: uuid.uuid4().hex for m in held}, reloaded=False)  # a handful of cadences
