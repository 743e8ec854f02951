"""Directory listings: the manifest of offered files, the readiness gate of a
monthly reload, pending fetches and the reconciliation with the landings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.functions import keys as K
from meteoflow.sources.tables import Tables

# A listing line links a file with href="<target>"; the first href of the line counts.
HREF_PATTERN = r'href="([^"]*)"'
MONTH_FOLDER_URL = r"(10min|daily)/([0-9]{6})/$"


def listed_targets(listing_pages: DataFrame, *keep: str) -> DataFrame:
    """Targets of the JSON files that pages with status 200 link to, with their folder and the ``keep`` columns of the page."""
    lines = listing_pages.where(F.col("status") == 200).select(
        "folder_url", *keep, F.explode(F.split(F.col("html"), "\n")).alias("line")
    )
    target = F.regexp_extract(F.col("line"), HREF_PATTERN, 1)
    links = lines.where(F.col("line").contains('href="')).select("folder_url", *keep, target.alias("target"))
    return links.where(F.col("target").endswith(".json"))


def manifest(listing_pages: DataFrame) -> DataFrame:
    """JSON files offered by listing pages with status 200, one row per folder and target."""
    links = listed_targets(listing_pages).distinct()
    name = K.base_name(F.col("target"))
    kind = K.file_kind(name)
    return links.select(
        "folder_url",
        F.concat(F.col("folder_url"), F.col("target")).alias("url"),
        name.alias("file_name"),
        kind.alias("file_kind"),
        F.when(kind.isin("10m", "dly"), K.file_wsi(name)).alias("wsi"),
        F.when(F.regexp_extract(name, r"-([0-9]+)\.json$", 1) != "", F.regexp_extract(name, r"-([0-9]+)\.json$", 1)).alias("period"),
    )


def listing_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The manifest of JSON files each listed folder offers."""
    return manifest(Tables(spark, root).listing_pages)


def readiness_gate(spark: SparkSession, root: str) -> DataFrame:
    """Whether each monthly folder has published its month completely."""
    return gate(Tables(spark, root).listing_pages)


def gate(pages: DataFrame) -> DataFrame:
    """The readiness of the monthly folders that listing pages show: files, foreign files and failed pages."""
    listed = manifest(pages)
    folders = pages.select(
        "folder_url", F.regexp_extract(F.col("folder_url"), MONTH_FOLDER_URL, 2).alias("month"), "status"
    ).where(F.col("month") != "")
    failed = folders.groupBy("folder_url", "month").agg(
        F.sum(F.when(F.col("status") != 200, 1).otherwise(0)).cast("bigint").alias("failed_pages")
    )
    per_file = listed.join(failed.select("folder_url", "month"), "folder_url").withColumn(
        "foreign", F.col("period").isNull() | ~F.col("period").startswith(F.col("month"))
    )
    counts = per_file.groupBy("folder_url").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum(F.col("foreign").cast("int")).cast("bigint").alias("n_foreign")
    )
    out = failed.join(counts, "folder_url", "left").select(
        "folder_url", "month",
        F.coalesce("n_files", F.lit(0)).cast("bigint").alias("n_files"),
        F.coalesce("n_foreign", F.lit(0)).cast("bigint").alias("n_foreign"),
        "failed_pages",
    )
    ready = (F.col("n_files") > 0) & (F.col("n_foreign") == 0) & (F.col("failed_pages") == 0)
    return out.withColumn("ready", ready)


def month_ready(spark: SparkSession, root: str, kind: str, month: str) -> bool:
    """The readiness verdict of one folder; a missing folder is not ready."""
    gate_rows = readiness_gate(spark, root).where(
        F.col("folder_url").endswith(f"{kind}/{month}/")
    ).agg(F.count(F.lit(1)).alias("n"), F.bool_and("ready").alias("ready")).collect()[0]
    return bool(gate_rows["n"]) and bool(gate_rows["ready"])


def pending(listed: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Manifest entries without a successful landing of the same url."""
    held = landed_files.where(F.col("status") == 200).select("url").distinct()
    return listed.join(held, "url", "left_anti")


def pending_files(spark: SparkSession, root: str) -> DataFrame:
    """Files the listings offer that have not been fetched successfully yet."""
    t = Tables(spark, root)
    return pending(manifest(t.listing_pages), t.landed_files).select("url", "file_name", "file_kind")


def listing_vs_landed(spark: SparkSession, root: str) -> DataFrame:
    """Urls only listed or only landed (any status)."""
    t = Tables(spark, root)
    listed = manifest(t.listing_pages).select("url").distinct().withColumn("listed", F.lit(True))
    landed = t.landed_files.select("url").distinct().withColumn("landed", F.lit(True))
    both = listed.join(landed, "url", "full")
    state = F.when(F.col("landed").isNull(), F.lit("listed_only")).when(F.col("listed").isNull(), F.lit("landed_only"))
    return both.select("url", state.alias("state")).where(F.col("state").isNotNull())


# Reference SQL (DuckDB) for the listing jobs, over the tables as views.
LISTING_MANIFEST_SQL = r"""
WITH lines AS (
    SELECT folder_url, unnest(string_split(html, chr(10))) AS line FROM listing_pages WHERE status = 200
), links AS (
    SELECT DISTINCT folder_url, regexp_extract(line, 'href="([^"]*)"', 1) AS target
    FROM lines WHERE contains(line, 'href="')
), files AS (
    SELECT folder_url, target, regexp_extract(target, '[^/]*$', 0) AS file_name FROM links WHERE suffix(target, '.json')
)
SELECT folder_url, folder_url || target AS url, file_name,
       nullif(regexp_extract(file_name, '^([^-]*)-', 1), '') AS file_kind,
       CASE WHEN regexp_extract(file_name, '^([^-]*)-', 1) IN ('10m', 'dly')
            THEN nullif(regexp_extract(file_name, '^([^-]+)-(.+)-([0-9]+)\.json$', 2), '') END AS wsi,
       nullif(regexp_extract(file_name, '-([0-9]+)\.json$', 1), '') AS period
FROM files
"""

READINESS_GATE_SQL = r"""
WITH m AS (""" + LISTING_MANIFEST_SQL + r"""),
folders AS (
    SELECT folder_url, regexp_extract(folder_url, '(10min|daily)/([0-9]{6})/$', 2) AS month, status FROM listing_pages
), f AS (
    SELECT folder_url, month, sum(CASE WHEN status <> 200 THEN 1 ELSE 0 END) AS failed_pages
    FROM folders WHERE month <> '' GROUP BY folder_url, month
), c AS (
    SELECT m.folder_url, count(*) AS n_files,
           sum(CASE WHEN m.period IS NULL OR NOT starts_with(m.period, f.month) THEN 1 ELSE 0 END) AS n_foreign
    FROM m JOIN f USING (folder_url) GROUP BY m.folder_url
)
SELECT f.folder_url, f.month, coalesce(c.n_files, 0) AS n_files, coalesce(c.n_foreign, 0) AS n_foreign,
       f.failed_pages, coalesce(c.n_files, 0) > 0 AND coalesce(c.n_foreign, 0) = 0 AND f.failed_pages = 0 AS ready
FROM f LEFT JOIN c USING (folder_url)
"""

PENDING_FILES_SQL = r"""
WITH m AS (""" + LISTING_MANIFEST_SQL + r""")
SELECT url, file_name, file_kind FROM m
WHERE NOT EXISTS (SELECT 1 FROM landed_files l WHERE l.url = m.url AND l.status = 200)
"""

LISTING_VS_LANDED_SQL = r"""
WITH m AS (""" + LISTING_MANIFEST_SQL + r"""),
listed AS (SELECT DISTINCT url FROM m), landed AS (SELECT DISTINCT url FROM landed_files)
SELECT coalesce(listed.url, landed.url) AS url,
       CASE WHEN landed.url IS NULL THEN 'listed_only' ELSE 'landed_only' END AS state
FROM listed FULL OUTER JOIN landed ON listed.url = landed.url
WHERE listed.url IS NULL OR landed.url IS NULL
"""
