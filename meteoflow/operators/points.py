"""Point rules: station lookup, last write wins and point projection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.functions import keys as K

# Among several versions of a point the latest landing wins, then the highest
# file id, then the highest row position.
LANDING_ORDER = ("fetched_at", "file_id", "row_pos")


def station_lookup(registry: DataFrame) -> DataFrame:
    """One row per lookup key of the station registry; on collisions the lowest id wins."""
    return registry.groupBy(K.lookup_key(F.col("wsi")).alias("wsi_key")).agg(
        F.min("id").alias("station_id"),
        F.min_by("gh_id", "id").alias("gh_id"),
    )


def with_station(files: DataFrame, registry: DataFrame, how: str = "inner") -> DataFrame:
    """Attach ``station_id`` and ``gh_id`` to files by their station id.

    The lookup runs on files, not on reading rows, so the readings join only
    a per-file table. The collated key is projected on both sides first so the
    join stays a plain hash join that Spark may broadcast.
    """
    return (
        files.withColumn("wsi_key", K.lookup_key(F.col("wsi")))
        .join(station_lookup(registry), "wsi_key", how)
        .drop("wsi_key")
    )


def latest(df: DataFrame, keys: Sequence[str], carry: Sequence[str], order: Sequence[str] = LANDING_ORDER) -> DataFrame:
    """Keep one row per key: the one with the greatest ``order``; partial aggregation, skew-safe."""
    won = F.max_by(F.struct(*carry), F.struct(*order)).alias("_won")
    return df.groupBy(*keys).agg(won).select(*keys, *[F.col("_won." + c).alias(c) for c in carry])
