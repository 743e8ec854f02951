"""Fetching files from the web service as a distributed job, and reading envelopes.

``fetch`` spreads the URLs of a manifest over tasks; each task downloads its
URLs with a caller-supplied opener (default: ``urllib`` with a timeout, which
also reads ``file://`` URLs) and returns status and body per URL. A non-200
reply is recorded, not raised.
"""

from __future__ import annotations

import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.functions import tokens as J

FETCH_SCHEMA = "url string, status int, n_bytes bigint, body binary, fetched_at timestamp"
ENVELOPE_SCHEMA = "struct<data: struct<data: struct<header: string, values: array<variant>>>>"


def url_opener(timeout: float = 30.0) -> Callable[[str], tuple[int, bytes | None]]:
    """Default opener: HTTP status and body of a URL; status 0 when it cannot be reached."""

    def open_url(url: str) -> tuple[int, bytes | None]:
        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                return getattr(resp, "status", None) or 200, resp.read()
        except urllib.error.HTTPError as err:
            return err.code, None
        except (urllib.error.URLError, OSError):
            return 404 if url.startswith("file:") else 0, None

    return open_url


def fetch(manifest: DataFrame, opener: Callable[[str], tuple[int, bytes | None]] | None = None,
          tasks: int | None = None) -> DataFrame:
    """Fetch every distinct ``url`` of ``manifest`` in parallel tasks."""
    opener = opener or url_opener()
    n = tasks or manifest.sparkSession.sparkContext.defaultParallelism

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for url in pdf["url"]:  # a body leaves the task's memory before the next one is fetched
                status, body = opener(url)
                ok = status == 200 and body is not None
                row = (url, int(status), len(body) if ok else None, body if ok else None, datetime.now(timezone.utc))
                yield pd.DataFrame([row], columns=["url", "status", "n_bytes", "body", "fetched_at"])

    urls = manifest.select("url").distinct().repartition(n, "url")
    return urls.mapInPandas(run, FETCH_SCHEMA)


def envelope_rows(fetched: DataFrame) -> DataFrame:
    """Rows of fetched envelope bodies: url, header, row_pos and ``cells`` (array<variant>).

    Cells keep their JSON token types, so the reading rules apply to them
    directly (``meteoflow.operators.readings.with_typed_columns``). A body that
    is not an envelope gives a null header and no rows.
    """
    doc = F.from_json(F.col("body").cast("string"), ENVELOPE_SCHEMA)
    parsed = fetched.where(F.col("status") == 200).select("url", doc.alias("doc"))
    return parsed.select(
        "url", F.col("doc.data.data.header").alias("header"),
        F.posexplode_outer("doc.data.data.values").alias("row_pos", "row"),
    ).select("url", "header", "row_pos", J.sql(J.as_cells("row")).alias("cells"))


def read_envelope_files(spark, path: str, glob: str = "*.json") -> DataFrame:
    """Envelope files in a folder as fetched bodies (url, status, n_bytes, body, fetched_at).

    Each file is one row read whole (an envelope cannot be split); pass the
    result to ``envelope_rows``. A cut file arrives and gets a null header.
    Spark's file scan skips zero-byte files, so empty files are found by
    comparing with the manifest (``manifest.listing_vs_landed``).
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path)
    return files.select(
        F.col("path").alias("url"), F.lit(200).alias("status"), F.col("length").alias("n_bytes"),
        F.col("content").alias("body"), F.col("modificationTime").alias("fetched_at"),
    )
