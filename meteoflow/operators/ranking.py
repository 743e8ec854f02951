"""Positions in a total order without funnelling all rows through one task.

A window with no partition key moves every row to a single task. Here rows
are range-partitioned on the order, sorted within each partition, numbered
locally, and shifted by the row counts of the partitions before them. Only
one small row per partition is broadcast back to the rows.

The input is checkpointed (to ``spark.checkpoint.dir``) before the range
partitioner samples it, and the numbered rows once more: the sampling, the
per-partition counts and the final join read files instead of recomputing
the input, and the local numbers stay fixed across retries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteoflow.session import work_dir

_PARTITION_SHIFT = 1 << 33  # monotonically_increasing_id keeps the partition index above bit 33


def global_positions(df: DataFrame, order: Sequence[Column | str], name: str = "pos", partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 0-based position of each row in ``order`` (ties broken arbitrarily)."""
    spark = df.sparkSession
    work_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # the range partitioner samples its input before shuffling it: read a checkpoint, not the plan, twice
    ranged = (
        df.checkpoint()
        .repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id() - F.col("_pid").cast("long") * F.lit(_PARTITION_SHIFT))
        .checkpoint()
    )
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy("_pid")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    )
    # at most one row per range partition: a bounded broadcast
    return (
        ranged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.col("_offset") + F.col("_local"))
        .drop("_pid", "_local", "_offset")
    )
