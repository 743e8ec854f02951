"""Metadata jobs: monthly cleaning, element snapshots and catalogues, the merge
across months, station change history and JSON snapshot documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteoflow.operators import metadata as M
from meteoflow.sources.tables import Tables

STATION_OUT = ["wsi", *M.STATION_COLUMNS]
ELEMENT_OUT = ["cadence", "abbreviation", "name", "unit"]


class MetadataModel:
    """The metadata frames of one table set, each built once.

    Jobs that need the same cleaned rows take them from here, so one plan
    holds one copy of each subtree and Spark reuses its shuffles.
    """

    def __init__(self, t: Tables):
        self.t = t
        self._frames: dict[str, DataFrame] = {}

    def _get(self, name: str, build) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = build()
        return self._frames[name]

    @property
    def stations(self) -> DataFrame:
        return self._get("stations", lambda: M.monthly_stations(self.t.station_meta_rows, self.t.meta_headers))

    @property
    def sensors(self) -> DataFrame:
        return self._get("sensors", lambda: M.sensor_rows(self.t.sensor_meta_rows))

    @property
    def complete(self) -> DataFrame:
        return self._get("complete", lambda: M.complete_periods(self.t.station_meta_rows, self.t.sensor_meta_rows))

    @property
    def snapshot(self) -> DataFrame:
        return self._get("snapshot", lambda: M.element_snapshot(self.sensors, self.stations))

    @property
    def catalog(self) -> DataFrame:
        return self._get("catalog", lambda: M.element_catalog(self.sensors, self.stations))

    @property
    def merged_stations(self) -> DataFrame:
        return self._get("merged_stations", lambda: _merge_stations(self.stations.join(self.complete, "period", "left_semi")))

    @property
    def merged_elements(self) -> DataFrame:
        return self._get("merged_elements", lambda: _merge_elements(self.snapshot.join(self.complete, "period", "left_semi")))

    @property
    def merged_catalog(self) -> DataFrame:
        # the catalogue's descriptors are those of the matched sensor rows, as are the merged elements'
        return self._get("merged_catalog", lambda: _rank_catalog(self.merged_elements.select(*ELEMENT_OUT).distinct()))


def model(t: Tables) -> MetadataModel:
    """The shared metadata model of a table set."""
    if not hasattr(t, "_metadata_model"):
        t._metadata_model = MetadataModel(t)
    return t._metadata_model


def _stations(t: Tables) -> DataFrame:
    return model(t).stations


def _sensors(t: Tables) -> DataFrame:
    return model(t).sensors


def _complete(t: Tables) -> DataFrame:
    return model(t).complete


def monthly_station_rows(spark: SparkSession, root: str) -> DataFrame:
    """One cleaned attribute row per period and station, the first row winning."""
    t = Tables(spark, root)
    return _stations(t).select("period", *STATION_OUT)


def monthly_metadata_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Which elements each station measures per period and cadence (orphans left out)."""
    t = Tables(spark, root)
    return model(t).snapshot.select("period", "wsi", *ELEMENT_OUT)


def monthly_metadata_snapshot_legacy(spark: SparkSession, root: str) -> DataFrame:
    """The original per-station element lists, with their losses from orphans and split runs."""
    t = Tables(spark, root)
    return M.legacy_lists(_sensors(t), _stations(t))


def monthly_element_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Distinct element descriptors of matched sensor rows per period and cadence."""
    t = Tables(spark, root)
    return model(t).catalog


def sensor_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Sensor rows naming a station absent from the same period's station file, counted."""
    t = Tables(spark, root)
    orphans = M.orphan_sensors(_sensors(t), _stations(t))
    return orphans.groupBy("period", "wsi").agg(F.count(F.lit(1)).alias("n_rows"))


def _merge_stations(rows: DataFrame) -> DataFrame:
    """One current row per station, the latest period naming an attribute winning (even with null)."""
    aggs = [
        F.max_by(F.col(a), F.when(F.col("has_" + a), F.col("period"))).alias(a) for a in M.STATION_COLUMNS
    ]
    first = F.min_by(F.col("row_pos"), F.col("period")).alias("first_row_pos")
    return rows.groupBy("wsi").agg(
        *aggs, F.min("period").alias("first_period"), F.max("period").alias("last_period"), first
    )


def merged_stations(t: Tables) -> DataFrame:
    """One current row per station over the complete periods, latest month winning per attribute."""
    return model(t).merged_stations


def metadata_history_merge_stations(spark: SparkSession, root: str) -> DataFrame:
    """Merged station attributes with the first and last period holding each station."""
    t = Tables(spark, root)
    return merged_stations(t).select(*STATION_OUT, "first_period", "last_period")


def _merge_elements(snap: DataFrame) -> DataFrame:
    return snap.groupBy("wsi", *ELEMENT_OUT).agg(F.min("period").alias("first_period"))


def merged_elements(t: Tables) -> DataFrame:
    return model(t).merged_elements


def metadata_history_merge_elements(spark: SparkSession, root: str) -> DataFrame:
    """Each station's elements over all complete periods, with the first period listing each."""
    t = Tables(spark, root)
    return merged_elements(t).select("wsi", *ELEMENT_OUT, "first_period")


def _rank_catalog(distinct: DataFrame) -> DataFrame:
    # one partition per cadence: the catalogue holds distinct elements, not readings
    order = Window.partitionBy("cadence").orderBy("abbreviation", "name", "unit")
    return distinct.withColumn("rank", F.row_number().over(order).cast("int"))


def merged_catalog(t: Tables) -> DataFrame:
    """Distinct descriptors over complete periods, ranked per cadence by code point order."""
    return model(t).merged_catalog


def merged_element_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The union of all complete months' catalogues, sorted and ranked per cadence."""
    return merged_catalog(Tables(spark, root))


def _period_sequence(periods: DataFrame) -> DataFrame:
    """Index and predecessor of each period; the period list is tiny (one row per month)."""
    order = Window.orderBy("period")
    return periods.select(
        "period", F.row_number().over(order).alias("period_index"), F.lag("period").over(order).alias("prev_period")
    )


def station_changes(spark: SparkSession, root: str) -> DataFrame:
    """Stations added, removed, renamed or moved between consecutive complete periods."""
    t = Tables(spark, root)
    seq = _period_sequence(_complete(t)).where(F.col("prev_period").isNotNull())
    st = _stations(t).select("period", "wsi", "full_name", "x", "y", "elevation")
    cur = st.join(seq.select("period", "prev_period"), "period")
    prev = st.select(
        F.col("period").alias("prev_period"), "wsi",
        *[F.col(c).alias("prev_" + c) for c in ("full_name", "x", "y", "elevation")],
        F.lit(True).alias("in_prev"),
    )
    prev = prev.join(seq.select("period", "prev_period"), "prev_period")
    both = cur.withColumn("in_cur", F.lit(True)).join(prev, ["period", "prev_period", "wsi"], "full")
    in_cur = F.coalesce(F.col("in_cur"), F.lit(False))
    in_prev = F.coalesce(F.col("in_prev"), F.lit(False))
    moved = ~(F.col("x").eqNullSafe(F.col("prev_x")) & F.col("y").eqNullSafe(F.col("prev_y"))
              & F.col("elevation").eqNullSafe(F.col("prev_elevation")))
    changes = F.array_compact(F.array(
        F.when(in_cur & ~in_prev, F.lit("added")),
        F.when(in_prev & ~in_cur, F.lit("removed")),
        F.when(in_cur & in_prev & ~F.col("full_name").eqNullSafe(F.col("prev_full_name")), F.lit("renamed")),
        F.when(in_cur & in_prev & moved, F.lit("moved")),
    ))
    return both.select("period", "wsi", F.explode(changes).alias("change"))


def station_history_scd(spark: SparkSession, root: str) -> DataFrame:
    """Validity intervals of each station's attributes over all periods of the station files.

    A version is a run of consecutive periods holding the station with equal
    attributes; a gap or a change starts a new version.
    """
    t = Tables(spark, root)
    seq = _period_sequence(t.station_meta_rows.select("period").distinct()).select("period", "period_index")
    st = _stations(t).join(seq, "period")
    attrs = M.STATION_COLUMNS
    per_station = Window.partitionBy("wsi").orderBy("period_index")
    same_as_prev = (F.lag("period_index").over(per_station) == F.col("period_index") - 1)
    for a in attrs:
        same_as_prev = same_as_prev & F.lag(a).over(per_station).eqNullSafe(F.col(a))
    versions = st.withColumn("starts", F.when(F.coalesce(same_as_prev, F.lit(False)), 0).otherwise(1))
    versions = versions.withColumn("version", F.sum("starts").over(per_station))
    return versions.groupBy("wsi", "version").agg(
        F.min("period").alias("valid_from"), F.max("period").alias("valid_to"),
        *[F.min_by(a, "period").alias(a) for a in attrs],
    ).select("wsi", "valid_from", "valid_to", *attrs)


def snapshot_documents(t: Tables) -> DataFrame:
    """JSON documents of the monthly and merged station snapshots and catalogues.

    kind is station (one document per period and station: attributes and one
    element list per cadence) or catalog (one per period and cadence). The
    merged history uses period ``merged``. Text keeps its non-ASCII letters.
    """
    stations = _stations(t)
    snap = model(t).snapshot
    element = F.struct("abbreviation", "name", "unit")

    def station_docs(st: DataFrame, el: DataFrame) -> DataFrame:
        lists = el.groupBy("period", "wsi").agg(
            *[F.array_sort(F.collect_set(F.when(F.col("cadence") == c, element))).alias(c) for c in M.CADENCES]
        )
        doc = F.to_json(F.struct(*[F.col(a) for a in M.STATION_COLUMNS], *[F.col(c) for c in M.CADENCES]))
        return st.join(lists, ["period", "wsi"], "left").select(
            F.lit("station").alias("kind"), "period", F.col("wsi").alias("key"), doc.alias("document")
        )

    monthly = station_docs(stations, snap)
    merged_st = merged_stations(t).withColumn("period", F.lit("merged"))
    merged_el = merged_elements(t).withColumn("period", F.lit("merged"))
    merged = station_docs(merged_st, merged_el)
    cat = model(t).catalog
    cat_docs = cat.groupBy("period", "cadence").agg(F.array_sort(F.collect_list(element)).alias("elements"))
    mcat = merged_catalog(t).groupBy("cadence").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", element.alias("e")))), lambda x: x["e"]).alias("elements")
    ).withColumn("period", F.lit("merged"))
    catalogs = cat_docs.unionByName(mcat).select(
        F.lit("catalog").alias("kind"), "period", F.col("cadence").alias("key"), F.to_json(F.col("elements")).alias("document")
    )
    return monthly.unionByName(merged).unionByName(catalogs)


def snapshot_export(spark: SparkSession, root: str) -> DataFrame:
    """The snapshot documents (write them with ``meteoflow.sinks.tables.write_documents``)."""
    return snapshot_documents(Tables(spark, root))


# Reference SQL (DuckDB) for the metadata jobs, over the tables as views.
_ATTR_SQL = {"gh_id": "GH_ID", "full_name": "FULL_NAME", "x": "GEOGR1", "y": "GEOGR2", "elevation": "ELEVATION"}


def _station_attr_sql(col: str, header: str) -> str:
    pos = f"coalesce(list_position(names, '{header}'), 0)"
    path = f"'$[' || ({pos} - 1) || ']'"
    present = f"({pos} > 1)"
    if col in ("gh_id", "full_name"):
        value = f"CASE WHEN {present} THEN j->>({path}) END"
    else:
        value = (f"CASE WHEN {present} AND json_type(j, {path}) IN ('DOUBLE', 'BIGINT', 'UBIGINT') "
                 f"THEN TRY_CAST(j->>({path}) AS DOUBLE) END")
    return f"{value} AS {col}, coalesce({present}, false) AS has_{col}"


STATION_ROWS_SQL = """
WITH h AS (SELECT period, string_split(header, ',') AS names FROM meta_headers WHERE kind = 'meta1'),
r AS (
    SELECT s.period, s.row_pos, TRY_CAST(s.row_json AS JSON) AS j, h.names
    FROM station_meta_rows s LEFT JOIN h USING (period)
), c AS (
    SELECT period, row_pos, replace(j->>'$[0]', ' ', '') AS wsi, """ + ", ".join(
    _station_attr_sql(c, h) for c, h in _ATTR_SQL.items()) + """
    FROM r WHERE json_type(j) = 'ARRAY'
)
SELECT * FROM c WHERE wsi IS NOT NULL AND row_pos = (SELECT min(row_pos) FROM c c2 WHERE c2.period = c.period AND c2.wsi = c.wsi)
"""

MONTHLY_STATION_ROWS_SQL = (
    "SELECT period, wsi, gh_id, full_name, x, y, elevation FROM (" + STATION_ROWS_SQL + ")"
)

SENSOR_ROWS_SQL = """
SELECT period, row_pos,
       CASE WHEN json_type(j, '$[0]') = 'VARCHAR' THEN j->>'$[0]' END AS cadence,
       replace(j->>'$[1]', ' ', '') AS wsi, j->>'$[2]' AS abbreviation, j->>'$[3]' AS name, j->>'$[4]' AS unit
FROM (SELECT period, row_pos, TRY_CAST(row_json AS JSON) AS j FROM sensor_meta_rows) WHERE json_type(j) = 'ARRAY'
"""

MONTHLY_METADATA_SNAPSHOT_SQL = """
WITH st AS (""" + STATION_ROWS_SQL + """), s AS (""" + SENSOR_ROWS_SQL + """)
SELECT DISTINCT s.period, s.wsi, s.cadence, s.abbreviation, s.name, s.unit
FROM s JOIN st ON st.period = s.period AND st.wsi = s.wsi WHERE s.cadence IN ('10M', '1H', 'DLY')
"""

SENSOR_ORPHANS_SQL = """
WITH st AS (""" + STATION_ROWS_SQL + """), s AS (""" + SENSOR_ROWS_SQL + """)
SELECT period, wsi, count(*) AS n_rows FROM s
WHERE NOT EXISTS (SELECT 1 FROM st WHERE st.period = s.period AND st.wsi = s.wsi)
GROUP BY period, wsi
"""

MERGED_ELEMENT_CATALOG_SQL = """
WITH snap AS (""" + MONTHLY_METADATA_SNAPSHOT_SQL + """),
complete AS (SELECT DISTINCT period FROM station_meta_rows INTERSECT SELECT DISTINCT period FROM sensor_meta_rows),
d AS (SELECT DISTINCT cadence, abbreviation, name, unit FROM snap WHERE period IN (SELECT period FROM complete))
SELECT cadence, abbreviation, name, unit,
       CAST(row_number() OVER (PARTITION BY cadence ORDER BY abbreviation, name, unit) AS INTEGER) AS rank
FROM d
"""

METADATA_HISTORY_MERGE_STATIONS_SQL = """
WITH st AS (""" + STATION_ROWS_SQL + """),
complete AS (SELECT DISTINCT period FROM station_meta_rows INTERSECT SELECT DISTINCT period FROM sensor_meta_rows),
u AS (SELECT * FROM st WHERE period IN (SELECT period FROM complete)),
w AS (
    SELECT wsi, min(period) AS first_period, max(period) AS last_period, """ + ", ".join(
    f"max(period) FILTER (WHERE has_{c}) AS p_{c}" for c in _ATTR_SQL) + """
    FROM u GROUP BY wsi
)
SELECT w.wsi, """ + ", ".join(
    f"(SELECT u.{c} FROM u WHERE u.wsi = w.wsi AND u.period = w.p_{c}) AS {c}" for c in _ATTR_SQL) + """,
       w.first_period, w.last_period
FROM w
"""

METADATA_HISTORY_MERGE_ELEMENTS_SQL = """
SELECT wsi, cadence, abbreviation, name, unit, min(period) AS first_period
FROM (""" + MONTHLY_METADATA_SNAPSHOT_SQL + """)
WHERE period IN (SELECT DISTINCT period FROM station_meta_rows INTERSECT SELECT DISTINCT period FROM sensor_meta_rows)
GROUP BY wsi, cadence, abbreviation, name, unit
"""

STATION_CHANGES_SQL = """
WITH st AS (""" + STATION_ROWS_SQL + """),
seq AS (SELECT period, lag(period) OVER (ORDER BY period) AS prev_period
        FROM (SELECT DISTINCT period FROM station_meta_rows INTERSECT SELECT DISTINCT period FROM sensor_meta_rows)),
cur AS (SELECT st.*, seq.prev_period FROM st JOIN seq USING (period) WHERE seq.prev_period IS NOT NULL),
prev AS (SELECT seq.period, st.wsi, st.full_name, st.x, st.y, st.elevation
         FROM st JOIN seq ON st.period = seq.prev_period),
b AS (
    SELECT coalesce(c.period, p.period) AS period, coalesce(c.wsi, p.wsi) AS wsi, c.wsi IS NOT NULL AS in_cur,
           p.wsi IS NOT NULL AS in_prev, c.full_name IS DISTINCT FROM p.full_name AS renamed,
           (c.x IS DISTINCT FROM p.x OR c.y IS DISTINCT FROM p.y OR c.elevation IS DISTINCT FROM p.elevation) AS moved
    FROM cur c FULL OUTER JOIN prev p ON c.period = p.period AND c.wsi = p.wsi
)
SELECT period, wsi, 'added' AS change FROM b WHERE in_cur AND NOT in_prev
UNION ALL SELECT period, wsi, 'removed' FROM b WHERE in_prev AND NOT in_cur
UNION ALL SELECT period, wsi, 'renamed' FROM b WHERE in_cur AND in_prev AND renamed
UNION ALL SELECT period, wsi, 'moved' FROM b WHERE in_cur AND in_prev AND moved
"""

MONTHLY_METADATA_SNAPSHOT_LEGACY_SQL = """
WITH st AS (""" + STATION_ROWS_SQL + """),
r AS (
    SELECT period, row_pos, j, CAST(j AS JSON[]) AS cells FROM (
        SELECT period, row_pos, TRY_CAST(row_json AS JSON) AS j FROM sensor_meta_rows) WHERE json_type(j) = 'ARRAY'
), k AS (
    SELECT *, list_transform(cells, lambda x: CASE WHEN json_type(x) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                                              THEN '#' || CAST(CAST(x AS DOUBLE) AS VARCHAR) ELSE CAST(x AS VARCHAR) END) AS rkey,
           list_transform(cells, lambda x: CASE WHEN json_type(x) = 'VARCHAR' THEN x->>'$' END) AS texts
    FROM r
), d AS (
    SELECT * FROM k WHERE row_pos = (SELECT min(k2.row_pos) FROM k k2 WHERE k2.period = k.period AND k2.rkey = k.rkey)
), w AS (
    SELECT d.period, c.cadence, d.row_pos, d.j->>'$[1]' AS wsi, d.j->>'$[2]' AS abbreviation, d.j->>'$[3]' AS name,
           d.j->>'$[4]' AS unit,
           EXISTS (SELECT 1 FROM st WHERE st.period = d.period AND st.wsi = d.j->>'$[1]') AS known
    FROM d JOIN (VALUES ('10M'), ('1H'), ('DLY')) c(cadence) ON list_contains(d.texts, c.cadence)
), cut AS (
    SELECT * FROM (
        SELECT *, min(row_pos) FILTER (WHERE NOT known) OVER (PARTITION BY period, cadence) AS first_orphan FROM w
    ) WHERE first_orphan IS NULL OR row_pos < first_orphan
), prev AS (
    SELECT *, lag(wsi) OVER (PARTITION BY period, cadence ORDER BY row_pos) AS prev_wsi,
           row_number() OVER (PARTITION BY period, cadence ORDER BY row_pos) AS n FROM cut
), runs AS (
    SELECT *, sum(CASE WHEN n > 1 AND prev_wsi IS NOT DISTINCT FROM wsi THEN 0 ELSE 1 END)
              OVER (PARTITION BY period, cadence ORDER BY row_pos) AS run
    FROM prev
), last AS (
    SELECT * FROM (SELECT *, max(run) OVER (PARTITION BY period, cadence, wsi) AS last_run FROM runs) WHERE run = last_run
)
SELECT period, cadence, wsi,
       CAST(row_number() OVER (PARTITION BY period, cadence, wsi ORDER BY row_pos) - 1 AS INTEGER) AS position,
       abbreviation, name, unit
FROM last
"""
