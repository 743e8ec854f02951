"""Landing fetched files: from raw bodies to the tables that every load reads.

``land`` writes ``landed_files``, ``reading_rows`` and the metadata tables under one folder, which
then serves as the folder of stored tables. Reading rows are partitioned by the poll or month folder
they came with, and each landing carries its partition, its row count and its health, so a load of one
poll reads that poll only and never scans rows to find out whether a file is whole.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteoflow.functions import tokens as J
from meteoflow.operators.readings import READING_COLUMNS, typed_readings, with_file_keys
from meteoflow.session import use_utc, work_dir
from meteoflow.sources.tables import path_exists

ENVELOPE = "struct<data: struct<data: struct<header: variant, values: variant>>>"
LANDED_COLUMNS = ["file_id", "folder", "file_name", "url", "as_of", "fetched_at", "status", "n_bytes", "header", "n_rows", "reason", "part"]
ROWS = "part string, file_id bigint, row_pos int, row_json string"
HEADERS = "period string, kind string, header string, part string"
#: Rows of a metadata file are numbered from its place among the month's files times this, so the files keep their order.
ROWS_PER_META_FILE = 1 << 24


def opened(fetched: DataFrame) -> DataFrame:
    """Fetched files (``body`` as text) as landings, with ``rows`` as an array of variants.

    ``reason`` is null for a good file, else http_status, empty (also of white space alone), truncated (not one
    whole JSON document) or not_envelope. A bad file has no header and no rows. Files of month folders need no ``as_of``.
    """
    if "as_of" not in fetched.columns:
        fetched = fetched.withColumn("as_of", F.lit(None).cast("timestamp"))
    whole = F.expr(f"CASE WHEN status = 200 AND {J.json_is_valid('body')} THEN from_json(body, '{ENVELOPE}').data.data END")
    files = fetched.withColumn("envelope", whole).selectExpr(
        "*", "octet_length(body) AS n_bytes",
        f"{J.string_cell('envelope.header')} AS _header", f"{J.as_cells('envelope.values')} AS _rows",
        f"CASE WHEN status <> 200 THEN 'http_status' WHEN NOT coalesce(body RLIKE '[^ \\\\t\\\\n\\\\r]', false) THEN 'empty' "
        f"WHEN NOT {J.json_is_valid('body')} THEN 'truncated' END AS _early")
    poll = "concat(replace(folder, '/', '-'), coalesce(date_format(as_of, \"-yyyyMMdd'T'HHmm\"), ''))"
    return files.withColumn(
        "reason", F.expr("coalesce(_early, CASE WHEN _header IS NULL OR _rows IS NULL THEN 'not_envelope' END)")
    ).selectExpr(
        "file_id", "folder", "file_name", "url", "as_of", "fetched_at", "status", "CAST(n_bytes AS BIGINT) AS n_bytes",
        "CASE WHEN reason IS NULL THEN _header END AS header", "CASE WHEN reason IS NULL THEN _rows END AS rows",
        "CASE WHEN reason IS NULL THEN CAST(size(_rows) AS BIGINT) ELSE 0L END AS n_rows", "reason", f"{poll} AS part")


def observation_rows(files: DataFrame) -> DataFrame:
    """(part, file_id, row_pos, row_json) of the good observation files."""
    rows = files.where("reason IS NULL AND file_name RLIKE '^(10m|dly)-'").select("part", "file_id", F.posexplode("rows").alias("row_pos", "row"))
    return rows.selectExpr("part", "file_id", "row_pos", f"{J.row_text('row')} AS row_json")


def metadata_rows(files: DataFrame, kind: str, headers: DataFrame | None = None) -> DataFrame:
    """(period, header, file_id, row_pos, row_json) of the good files of a metadata kind; ``row_pos`` counts within the file.

    A month's files may order their columns differently. Station cells are put in the order that
    ``headers`` has for the month, or else in that of the month's first file.
    """
    own = files.where(F.col("reason").isNull() & F.col("file_name").rlike(f"^{kind}-[0-9]{{6}}\\.json$"))
    own = own.withColumn("period", F.substring(F.col("file_name"), len(kind) + 2, 6))
    first = own.groupBy("period").agg(F.min_by("header", "file_id").alias("ruling"))
    if headers is not None:
        stored = headers.where(F.col("kind") == kind).select("period", F.col("header").alias("stored"))
        first = first.join(stored, "period", "left").select("period", F.coalesce("stored", "ruling").alias("ruling"))
    rows = own.join(first, "period").select("period", "header", "ruling", "file_id", F.posexplode("rows").alias("pos", "row"))
    cells = J.as_cells("row")
    if kind == "meta1":
        moved = "transform(split(ruling, ','), name -> try_element_at({0}, nullif(CAST(array_position(split(header, ','), name) AS INT), 0)))".format(cells)
        cells = f"CASE WHEN header = ruling THEN {cells} ELSE {moved} END"
    rows = rows.selectExpr("period", "ruling AS header", "file_id", "CAST(pos AS BIGINT) AS row_pos", "row", f"{cells} AS cells")
    return rows.selectExpr("period", "header", "file_id", "row_pos", f"{J.row_text('row', 'cells')} AS row_json")


def in_file_order(rows: DataFrame) -> DataFrame:
    """Number a month's metadata rows through, by file_id and then as they stand in their file.

    A file counts by its place among the month's few files, since a file_id may be any long number.
    """
    place = F.row_number().over(Window.partitionBy("part").orderBy("file_id")).cast("long")
    places = rows.select("part", "file_id").distinct().withColumn("place", place)
    numbered = F.col("place") * ROWS_PER_META_FILE + F.pmod("row_pos", F.lit(ROWS_PER_META_FILE))
    return rows.join(places, ["part", "file_id"]).withColumn("row_pos", numbered).select(*rows.columns)


def _rewrite(rows: DataFrame, path: str, by: str, kept: DataFrame | None = None,
             number: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Write ``rows`` into their partitions beside the rows that ``kept`` names; other partitions stay.

    ``number`` numbers the rows of the written partitions anew.
    """
    spark = rows.sparkSession
    if kept is not None and path_exists(spark, path):
        touched = rows.select(by).distinct()
        old = spark.read.schema(rows.schema).parquet(path).join(touched, by, "left_semi").join(kept, "file_id", "left_semi")
        rows = old.select(*rows.columns).unionByName(rows).checkpoint()
    rows = number(rows) if number else rows
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(path)


def land(spark: SparkSession, fetched: DataFrame, out: str, choose: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Land the files of ``fetched`` that aren't under ``out`` yet, or those of them that ``choose`` keeps once they are opened.

    Landings are recorded last. After a stop the next call writes the same partitions again without
    the rows of files that were never recorded, so nothing lands twice.
    """
    use_utc(spark)
    work_dir(spark)
    ledger, headers = f"{out}/landed_files.parquet", f"{out}/meta_headers.parquet"
    known = spark.read.parquet(ledger).select("file_id") if path_exists(spark, ledger) else None
    if known is not None:
        fetched = fetched.join(known, "file_id", "left_anti")
    files = opened(fetched).checkpoint()
    files = choose(files) if choose else files
    _rewrite(observation_rows(files), f"{out}/reading_rows.parquet", "part", known)
    for kind, name in (("meta1", "station_meta_rows"), ("meta2", "sensor_meta_rows")):
        stored = spark.read.schema(HEADERS).parquet(headers) if path_exists(spark, headers) else None
        rows = metadata_rows(files, kind, stored).withColumn("part", F.concat(F.lit(f"{kind}-"), "period")).checkpoint()
        _rewrite(rows.drop("header"), f"{out}/{name}.parquet", "part", known, in_file_order)
        _rewrite(rows.select("period", F.lit(kind).alias("kind"), "header", "part").distinct(), headers, "part")
    files.select(*LANDED_COLUMNS).write.mode("append").parquet(ledger)


def landed_readings(spark: SparkSession, out: str) -> DataFrame:
    """Typed readings of all good landings under ``out``."""
    files = with_file_keys(spark.read.parquet(f"{out}/landed_files.parquet").where("reason IS NULL AND file_name RLIKE '^(10m|dly)-'"))
    return typed_readings(spark.read.schema(ROWS).parquet(f"{out}/reading_rows.parquet"), files).select(*READING_COLUMNS)


def quarantined(fetched: DataFrame) -> DataFrame:
    """Files that can't be landed, each with its reason and the good file that has come in its place since.

    ``replaced_by`` is the first good file of the same url and poll that was fetched later. Without one the file must
    be fetched again. Metadata files of one name may hold different stations, so nothing replaces them.
    """
    files = opened(fetched).select("file_id", "folder", "file_name", "url", "as_of", "fetched_at", "reason")
    good = files.where("reason IS NULL AND NOT file_name RLIKE '^meta[12]-'").selectExpr("url AS _url", "as_of AS _as_of", "fetched_at AS _at", "file_id AS _id")
    later = (F.col("url") == F.col("_url")) & F.col("as_of").eqNullSafe(F.col("_as_of")) & F.expr("struct(_at, _id) > struct(fetched_at, file_id)")
    reason = F.when(F.col("reason") == "truncated", "not_json").otherwise(F.col("reason")).alias("reason")
    return files.where("reason IS NOT NULL").join(good, later, "left").groupBy("file_id", "folder", "file_name", "as_of", reason).agg(F.min_by("_id", F.struct("_at", "_id")).alias("replaced_by"))


def fetched_file_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Freshly fetched files that can't be landed, of the hourly polls and of the month folders."""
    use_utc(spark)
    tables = [quarantined(spark.read.parquet(f"{root}/{name}.parquet")).select(F.lit(name).alias("source_table"), "*") for name in ("incoming_files", "month_files")]
    return tables[0].unionByName(tables[1])


def land_fetched_files(spark: SparkSession, root: str) -> DataFrame:
    """Land the stored fetched files in a fresh folder and return their typed readings."""
    out = f"{work_dir(spark)}/landed-{uuid.uuid4().hex}"
    land(spark, spark.read.parquet(f"{root}/incoming_files.parquet"), out)
    return landed_readings(spark, out)
