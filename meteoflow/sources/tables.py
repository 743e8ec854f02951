"""Access to the stored tables of one deployment folder.

Every table is one Parquet dataset ``<root>/<name>.parquet``. Reads are lazy, so
filters and column selections of the jobs reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteoflow.session import use_utc

TABLE_NAMES = (
    "landed_files",
    "reading_rows",
    "station_meta_rows",
    "sensor_meta_rows",
    "meta_headers",
    "station_registry",
    "element_registry",
    "registry_links",
    "listing_pages",
)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in whatever store the path names."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


class Tables:
    """Lazy readers of the tables under ``root``; pins the session to UTC."""

    def __init__(self, spark: SparkSession, root: str):
        use_utc(spark)
        self.spark = spark
        self.root = root.rstrip("/")
        self._frames: dict[str, DataFrame] = {}

    def read(self, name: str) -> DataFrame:
        """The table as a lazy DataFrame; the file listing and footer read happen once."""
        if name not in self._frames:
            self._frames[name] = self.spark.read.parquet(f"{self.root}/{name}.parquet")
        return self._frames[name]

    def having(self, **frames: DataFrame) -> Tables:
        """The same tables with ``frames`` in place of the stored ones of these names."""
        other = Tables(self.spark, self.root)
        other._frames = self._frames | frames
        return other

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return self.read(name)
        raise AttributeError(name)
