"""Helpers shared by the corpus operators: typed column picks, Arrow batches and written tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.session import work_dir


def texts_of(df: DataFrame, *keys: str, text: str = "text") -> DataFrame:
    """Only ``keys`` and the text as UTF-8 bytes (null: empty); other columns are left behind.

    Rows whose first key is null have no identity to report on and are dropped.
    """
    picked = df.select(*keys, F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    return picked.where(F.col(keys[0]).isNotNull()) if keys else picked


def set_aside(df: DataFrame, *used: str) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """``df`` with all columns but ``used`` under reserved names, and a function that gives them their names back.

    So they can't clash with the working columns of an operator. A column that its result has itself takes the
    place of one of that name.
    """
    mark = uuid.uuid4().hex[:12]  # operators may call each other
    hidden = {c: f"_{mark}_{i}" for i, c in enumerate(df.columns) if c not in used}

    def back(out: DataFrame) -> DataFrame:
        made = {c for c in out.columns if c in hidden}
        return out.drop(*[hidden[c] for c in made]).withColumnsRenamed({h: c for c, h in hidden.items() if c not in made})

    return df.withColumnsRenamed(hidden), back


def map_batches(df: DataFrame, fn: Callable[[pa.RecordBatch], dict | None], schema: str) -> DataFrame:
    """Apply ``fn`` to each Arrow batch; it returns the columns of ``schema`` as a dict of arrays or lists."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    names = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = fn(batch) if batch.num_rows else None
            if made is not None:
                yield as_batch(made, names)

    return df.mapInArrow(run, schema)


def as_batch(columns: dict, schema: pa.Schema) -> pa.RecordBatch:
    """An Arrow batch of ``schema`` from arrays, numpy arrays or lists."""
    return pa.RecordBatch.from_arrays(
        [c if isinstance(c := columns[f.name], pa.Array) else pa.array(c, type=f.type) for f in schema],
        schema=schema,
    )


def written(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to the shared work folder and read it back.

    The written table cuts the lineage, so a lost executor costs a reread and not a recomputation.
    """
    path = f"{work_dir(spark)}/corpus-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bucketed(df: DataFrame, key: str) -> DataFrame:
    """``df`` as a written table in buckets of ``key``: joins and groupings by it no longer move its rows.

    There are as many buckets as the session has shuffle partitions.
    """
    spark, name = df.sparkSession, f"corpus_{uuid.uuid4().hex}"
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.repartition(n, key).write.bucketBy(n, key).option("path", f"{work_dir(spark)}/{name}").saveAsTable(name)
    return spark.table(name)
