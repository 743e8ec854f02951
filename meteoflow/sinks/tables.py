"""Writers for the quarantine, dimension and snapshot tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.sources.tables import path_exists


def write_quarantine(bad: DataFrame, path: str, by: str, run: str) -> None:
    """Write the quarantined landings of a run to the partition ``by=run``.

    Rerunning the run replaces them all, also when none is left.
    """
    folder = f"{by}={escape_path_name(bad.sparkSession, run)}"
    bad.drop(by).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{folder}")


def escape_path_name(spark: SparkSession, value: str) -> str:
    """A partition value as Spark writes it in folder names (``:`` and others are escaped)."""
    return spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName(value)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a dimension table (``overwrite`` rebuilds it, ``append`` adds rows)."""
    df.write.mode(mode).parquet(path)


def write_documents(docs: DataFrame, path: str) -> None:
    """Write snapshot documents as JSON Lines, one folder per kind and period.

    Each line is one JSON object with ``key`` and ``document``, which is an
    object for a station and a list for a catalogue. Non-ASCII text is kept as is.
    """
    key = F.regexp_replace(F.to_json(F.array("key")), r"^\[|\]$", "")
    line = F.concat(F.lit('{"key":'), F.when(F.col("key").isNull(), F.lit("null")).otherwise(key), F.lit(',"document":'), F.col("document"), F.lit("}"))
    docs.select("kind", "period", line.alias("value")).write.mode("overwrite").partitionBy("kind", "period").text(path)


def send_batches(lines: DataFrame, send: Callable[[int, list[str]], None], ledger: str, together: int = 1_000) -> int:
    """Send the batches of line records (line, batch) that ``ledger`` doesn't hold as sent, from the executors.

    The batches are written down first, so they are the same ones after a stop. One call of ``send(batch, lines)``
    carries a whole batch. A batch whose call fails is left for the next run; the number of those is returned.
    After each ``together`` batches the sent ones are recorded. If the job itself dies before, these may be sent
    again, which changes nothing in a store that keys points by series and time.
    """
    spark, plan, record = lines.sparkSession, f"{ledger}/lines", f"{ledger}/attempts"
    if not path_exists(spark, f"{plan}/_SUCCESS"):
        lines.select("batch", "line").write.mode("overwrite").parquet(plan)
    kept = spark.read.schema("batch long, line string").parquet(plan)

    def attempts() -> DataFrame:
        schema = "batch long, error string"
        return spark.read.schema(schema).parquet(record) if path_exists(spark, record) else spark.createDataFrame([], schema)

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((n, line) for part in parts for n, line in zip(part["batch"].to_pylist(), part["line"].to_pylist()))
        for batch, own in groupby(rows, key=lambda r: r[0]):
            try:
                send(batch, [line for _, line in own])
                error = None
            except Exception as e:  # whatever the caller's function raises
                error = repr(e)
            yield pa.RecordBatch.from_pydict({"batch": pa.array([batch], pa.int64()), "error": pa.array([error], pa.string())})

    due = kept.select("batch").distinct().join(attempts().where("error IS NULL"), "batch", "left_anti").agg(F.min("batch"), F.max("batch")).first()
    for start in range(due[0], due[1] + 1, together) if due[0] is not None else ():
        rest = kept.where(F.col("batch").between(start, start + together - 1)).join(attempts().where("error IS NULL"), "batch", "left_anti")
        results = rest.repartition("batch").sortWithinPartitions("batch", "line").mapInArrow(run, "batch long, error string")
        results.write.mode("append").parquet(record)
    return kept.select("batch").distinct().join(attempts().where("error IS NULL"), "batch", "left_anti").count()


def read_documents(spark, path: str, kind: str = "station") -> DataFrame:
    """Read snapshot documents written by ``write_documents``: kind, period, key and the document as a variant."""
    docs = spark.read.option("basePath", path).text(f"{path}/kind={kind}")
    return docs.select(
        F.lit(kind).alias("kind"),
        F.col("period").cast("string").alias("period"),
        F.from_json("value", "key string, document variant").alias("line"),
    ).select("kind", "period", "line.*")
