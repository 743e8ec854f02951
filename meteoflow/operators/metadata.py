"""Monthly station (meta1) and sensor (meta2) metadata rows.

Station rows are positional arrays named by the period's meta1 header; a
station id may carry stray spaces and may repeat, the first row winning.
Sensor rows are ``[cadence, wsi, abbreviation, name, unit, extra..., last]``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoflow.functions import tokens as J

CADENCES = ("10M", "1H", "DLY")

# Header names of the station attributes the dimension keeps, and our column names.
STATION_ATTRIBUTES = {
    "gh_id": "GH_ID",
    "full_name": "FULL_NAME",
    "x": "GEOGR1",
    "y": "GEOGR2",
    "elevation": "ELEVATION",
}
TEXT_ATTRIBUTES = ("gh_id", "full_name")
STATION_COLUMNS = list(STATION_ATTRIBUTES)


def _header_names(meta_headers: DataFrame, kind: str) -> DataFrame:
    return meta_headers.where(F.col("kind") == kind).select(
        "period", F.split(F.col("header"), ",").alias("names")
    )


def station_rows(station_meta_rows: DataFrame, meta_headers: DataFrame) -> DataFrame:
    """One row per station metadata row with typed attributes.

    ``has_<attr>`` says whether the period's header names that attribute; a row
    too short to hold it has null there. Text attributes are kept as written; numbers
    become doubles (2 and 2.0 alike), anything else null.
    """
    headers = _header_names(meta_headers, "meta1")
    rows = station_meta_rows.join(headers, "period", "left").select(
        "period", "row_pos", "names", J.sql(J.text_cells("row_json")).alias("cells")
    )
    cols = ["period", "row_pos", f"replace({J.as_text(J.cell('cells', 0))}, ' ', '') AS wsi"]
    for attr, header in STATION_ATTRIBUTES.items():
        pos = f"coalesce(array_position(names, '{header}'), 0)"
        present = f"({pos} > 1)"
        c = f"CASE WHEN {present} THEN try_element_at(cells, CAST({pos} AS INT)) END"
        value = J.as_text(c) if attr in TEXT_ATTRIBUTES else f"CASE WHEN {J.is_number(c)} THEN {J.as_double(c)} END"
        cols += [f"{value} AS {attr}", f"coalesce({present}, false) AS has_{attr}"]
    return rows.selectExpr(*cols).where("wsi IS NOT NULL")


def first_station_rows(rows: DataFrame) -> DataFrame:
    """Per period and station the row with the lowest position (it wins whole)."""
    carried = [c for c in rows.columns if c not in ("period", "wsi")]
    won = F.min_by(F.struct(*carried), F.col("row_pos")).alias("_w")
    return rows.groupBy("period", "wsi").agg(won).select("period", "wsi", "_w.*")


def monthly_stations(station_meta_rows: DataFrame, meta_headers: DataFrame) -> DataFrame:
    """Cleaned station attributes per period: period, wsi, row_pos, attributes, has_ flags."""
    return first_station_rows(station_rows(station_meta_rows, meta_headers))


def sensor_rows(sensor_meta_rows: DataFrame) -> DataFrame:
    """Sensor rows with their descriptor and keys for de-duplication.

    ``row_key`` and ``descriptor_key`` render cells canonically (numbers as
    numbers) so equal rows and equal descriptors compare equal.
    """
    parsed = sensor_meta_rows.select("period", "row_pos", J.sql(J.text_cells("row_json")).alias("cells"))
    normal = f"transform(cells, x -> {J.normal_cell_text('x')})"
    return parsed.where("cells IS NOT NULL").selectExpr(
        "period", "row_pos", "cells",
        f"{J.string_cell(J.cell('cells', 0))} AS cadence",
        f"{J.as_text(J.cell('cells', 1))} AS wsi_raw",
        f"replace({J.as_text(J.cell('cells', 1))}, ' ', '') AS wsi",
        f"{J.as_text(J.cell('cells', 2))} AS abbreviation",
        f"{J.as_text(J.cell('cells', 3))} AS name",
        f"{J.as_text(J.cell('cells', 4))} AS unit",
        f"{normal} AS row_key",
        f"CASE WHEN size(cells) >= 3 THEN slice({normal}, 3, size(cells) - 3) ELSE array() END AS descriptor_key",
        f"transform(cells, x -> {J.string_cell('x')}) AS string_cells",
    )


def known_cadence(sensors: DataFrame) -> DataFrame:
    return sensors.where(F.col("cadence").isin(*CADENCES))


def matched_sensors(sensors: DataFrame, stations: DataFrame) -> DataFrame:
    """Sensor rows whose station is in the same period's station file."""
    return sensors.join(stations.select("period", "wsi"), ["period", "wsi"], "left_semi")


def orphan_sensors(sensors: DataFrame, stations: DataFrame) -> DataFrame:
    """Sensor rows whose station is missing from the same period's station file."""
    return sensors.join(stations.select("period", "wsi"), ["period", "wsi"], "left_anti")


def complete_periods(station_meta_rows: DataFrame, sensor_meta_rows: DataFrame) -> DataFrame:
    """Periods having both station and sensor rows (a month missing either file is skipped)."""
    return station_meta_rows.select("period").distinct().join(
        sensor_meta_rows.select("period").distinct(), "period"
    )


def element_snapshot(sensors: DataFrame, stations: DataFrame) -> DataFrame:
    """Distinct (period, wsi, cadence, abbreviation, name, unit) of matched sensor rows."""
    matched = matched_sensors(known_cadence(sensors), stations)
    return matched.select("period", "wsi", "cadence", "abbreviation", "name", "unit").distinct()


def legacy_lists(sensors: DataFrame, stations: DataFrame) -> DataFrame:
    """Per-station element lists as the original sequential walk built them.

    After dropping rows equal in every cell (first kept), each cadence token is
    walked in row order over rows holding the token in any cell. The walk stops
    at the first station missing from the period (raw id, spaces kept), and a
    station whose rows are split by another station keeps only its last run.
    The walk is sequential per period and cadence, so its windows partition by
    period and cadence: metadata rows, not readings.
    """
    dedup = sensors.groupBy("period", "row_key").agg(
        F.min_by(F.struct("row_pos", "wsi_raw", "abbreviation", "name", "unit", "string_cells"), "row_pos").alias("r")
    ).select("period", "r.*")
    tokens = F.array(*[F.lit(c) for c in CADENCES])
    walked = dedup.select(
        "*", F.explode(F.filter(tokens, lambda tok: F.array_contains(F.col("string_cells"), tok))).alias("cadence")
    )
    known = stations.select("period", F.col("wsi").alias("wsi_raw"), F.lit(True).alias("known"))
    walked = walked.join(known, ["period", "wsi_raw"], "left")
    walk = Window.partitionBy("period", "cadence").orderBy("row_pos")
    walked = walked.withColumn(
        "first_orphan", F.min(F.when(F.col("known").isNull(), F.col("row_pos"))).over(Window.partitionBy("period", "cadence"))
    ).where(F.col("first_orphan").isNull() | (F.col("row_pos") < F.col("first_orphan")))
    walked = walked.withColumn(
        "run", F.sum(F.when(F.lag("wsi_raw").over(walk).eqNullSafe(F.col("wsi_raw")), 0).otherwise(1)).over(walk)
    )
    per_station = Window.partitionBy("period", "cadence", "wsi_raw")
    last = walked.withColumn("last_run", F.max("run").over(per_station)).where(F.col("run") == F.col("last_run"))
    return last.select(
        "period", "cadence", F.col("wsi_raw").alias("wsi"),
        (F.row_number().over(per_station.orderBy("row_pos")) - 1).cast("int").alias("position"),
        "abbreviation", "name", "unit",
    )


def element_catalog(sensors: DataFrame, stations: DataFrame) -> DataFrame:
    """Per period and cadence the distinct (abbreviation, name, unit) with descriptor variant counts."""
    matched = matched_sensors(known_cadence(sensors), stations)
    return matched.groupBy("period", "cadence", "abbreviation", "name", "unit").agg(
        F.count_distinct(F.array_join(F.col("descriptor_key"), "\u0001")).alias("n_variants")
    )
