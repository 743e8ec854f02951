"""Station, element and link dimensions: bootstrap, monthly refresh, replay,
summaries and registry checks.

Registry lookups compare station ids and element abbreviations ignoring case,
accents and trailing spaces (the lookup collation); when several stored rows
match, the lowest id is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.functions import keys as K
from meteoflow.functions import text as X
from meteoflow.operators import metadata as M
from meteoflow.operators.ranking import global_positions
from meteoflow.plans import metadata as P
from meteoflow.sources.tables import Tables

STATION_DIM = ["id", "wsi", *M.STATION_COLUMNS]


def _with_ids(df: DataFrame, order: list, offset: DataFrame | None = None) -> DataFrame:
    """Surrogate ids 1, 2, ... in ``order`` (plus the one-row ``offset`` of existing ids).

    Positions come from a distributed ranking, not a single-partition window.
    """
    ranked = global_positions(df, order, name="_pos")
    base = F.lit(0).cast("bigint")
    if offset is not None:
        ranked = ranked.crossJoin(F.broadcast(offset))  # one row: the current largest id
        base = F.col("_max_id")
    return ranked.withColumn("id", (base + F.col("_pos") + 1).cast("bigint")).drop("_pos", "_max_id")


# ---------------------------------------------------------------- bootstrap

def bootstrap_candidates(t: Tables) -> DataFrame:
    """Merged stations that measure at least one element (active stations)."""
    elements = P.merged_elements(t).select("wsi").distinct()
    return P.merged_stations(t).join(elements, "wsi", "left_semi")


def _complete_attributes():
    """All station attributes present (the stored table requires every one)."""
    return F.expr(" AND ".join(f"{c} IS NOT NULL" for c in M.STATION_COLUMNS))


def bootstrap_rejected(spark: SparkSession, root: str) -> DataFrame:
    """Active stations rejected by the bootstrap because an attribute is missing."""
    t = Tables(spark, root)
    return bootstrap_candidates(t).where(~_complete_attributes()).select(*P.STATION_OUT, "first_period")


def bootstrap_station_table(t: Tables) -> DataFrame:
    loaded = bootstrap_candidates(t).where(_complete_attributes())
    return _with_ids(loaded, ["first_period", "first_row_pos", "wsi"]).select(*STATION_DIM)


def bootstrap_stations(spark: SparkSession, root: str) -> DataFrame:
    """The station dimension from the merged history, ids in order of first appearance."""
    return bootstrap_station_table(Tables(spark, root))


def bootstrap_element_table(t: Tables) -> DataFrame:
    cat = P.merged_catalog(t)
    return cat.select("cadence", F.col("rank").cast("bigint").alias("id"), "abbreviation", "name", "unit")


def bootstrap_elements(spark: SparkSession, root: str) -> DataFrame:
    """The element dimension per cadence; ids follow the merged catalogue order."""
    return bootstrap_element_table(Tables(spark, root))


def canonical_lookup(elements: DataFrame) -> DataFrame:
    """Per cadence and abbreviation lookup key the element with the lowest id."""
    return elements.groupBy("cadence", K.lookup_key(F.col("abbreviation")).alias("abbr_key")).agg(
        F.min("id").alias("element_id")
    )


def bootstrap_links(spark: SparkSession, root: str) -> DataFrame:
    """Links from each bootstrapped station to the elements it measures, per cadence."""
    t = Tables(spark, root)
    stations = bootstrap_station_table(t).select("wsi", F.col("id").alias("station_id"))
    items = P.merged_elements(t).join(stations, "wsi")
    items = items.withColumn("abbr_key", K.lookup_key(F.col("abbreviation")))
    links = items.join(canonical_lookup(bootstrap_element_table(t)), ["cadence", "abbr_key"])
    return links.select("cadence", "station_id", "element_id").distinct()


# ---------------------------------------------------------------- refresh

def _latest_complete_period(t: Tables, period: str | None) -> DataFrame:
    periods = P.model(t).complete
    if period is not None:
        return periods.where(F.col("period") == period)
    return periods.agg(F.max("period").alias("period"))


def incoming_stations(t: Tables, period: str | None = None) -> DataFrame:
    """Active stations of the refresh period: station rows whose wsi has sensor elements."""
    target = F.broadcast(_latest_complete_period(t, period))  # one row
    m = P.model(t)
    stations = m.stations.join(target, "period")
    snap = m.snapshot.join(target, "period")
    return stations.join(snap.select("period", "wsi").distinct(), ["period", "wsi"], "left_semi")


def _max_id(df: DataFrame) -> DataFrame:
    return df.agg(F.coalesce(F.max("id"), F.lit(0)).cast("bigint").alias("_max_id"))


def new_stations(incoming: DataFrame, registry: DataFrame) -> DataFrame:
    """Incoming stations with no registry match, numbered after the registry's largest id."""
    keys = registry.select(K.lookup_key(F.col("wsi")).alias("wsi_key")).distinct()
    new = incoming.withColumn("wsi_key", K.lookup_key(F.col("wsi"))).join(keys, "wsi_key", "left_anti").drop("wsi_key")
    return _with_ids(new, ["row_pos", "wsi"], offset=_max_id(registry)).select(*STATION_DIM)


def refresh_new_stations(spark: SparkSession, root: str, period: str | None = None) -> DataFrame:
    """Stations of the newest complete month missing from the stored table, with new ids."""
    t = Tables(spark, root)
    return new_stations(incoming_stations(t, period), t.station_registry)


def new_elements(incoming: DataFrame, registry: DataFrame) -> DataFrame:
    """Abbreviations new to their cadence, first descriptor in code-point order, numbered after the registry."""
    stored = registry.select("cadence", K.lookup_key(F.col("abbreviation")).alias("abbr_key")).distinct()
    new = (
        incoming.withColumn("abbr_key", K.lookup_key(F.col("abbreviation")))
        .join(stored, ["cadence", "abbr_key"], "left_anti")
        .groupBy("cadence", "abbreviation")
        .agg(F.min(F.struct("name", "unit")).alias("d"))
        .select("cadence", "abbreviation", "d.name", "d.unit")
    )
    return _with_ids(new, ["cadence", "abbreviation", "name", "unit"], offset=_max_id(registry)).select(
        "id", "cadence", "abbreviation", "name", "unit"
    )


def incoming_catalog(t: Tables, period: str | None = None) -> DataFrame:
    target = F.broadcast(_latest_complete_period(t, period))  # one row
    return P.model(t).catalog.join(target, "period")


def refresh_new_elements(spark: SparkSession, root: str, period: str | None = None) -> DataFrame:
    """Element abbreviations of the newest complete month missing from the stored element table."""
    t = Tables(spark, root)
    return new_elements(incoming_catalog(t, period), t.element_registry)


def refresh_new_links(spark: SparkSession, root: str, period: str | None = None) -> DataFrame:
    """Links of the newest complete month not stored yet (links are never removed)."""
    t = Tables(spark, root)
    target = F.broadcast(_latest_complete_period(t, period))  # one row
    snap = P.model(t).snapshot.join(target, "period")

    registry = t.station_registry
    stored = registry.groupBy(K.lookup_key(F.col("wsi")).alias("wsi_key")).agg(F.min("id").alias("stored_id"))
    added = new_stations(incoming_stations(t, period), registry).select("wsi", F.col("id").alias("new_id"))
    snap = (
        snap.withColumn("wsi_key", K.lookup_key(F.col("wsi")))
        .join(stored, "wsi_key", "left")
        .join(added, "wsi", "left")
        .withColumn("station_id", F.coalesce("stored_id", "new_id"))
        .where(F.col("station_id").isNotNull())
    )
    elements = t.element_registry.select("id", "cadence", "abbreviation").unionByName(
        new_elements(incoming_catalog(t, period), t.element_registry).select("id", "cadence", "abbreviation")
    )
    snap = snap.withColumn("abbr_key", K.lookup_key(F.col("abbreviation")))
    links = snap.join(canonical_lookup(elements), ["cadence", "abbr_key"]).select("cadence", "station_id", "element_id")
    return links.distinct().join(
        t.registry_links.select("cadence", "station_id", "element_id"), ["cadence", "station_id", "element_id"], "left_anti"
    )


def dimension_refresh_replay(spark: SparkSession, root: str) -> DataFrame:
    """The station table after a bootstrap from the first complete month and a refresh per later month.

    A station is added in the first period where a station with its lookup key
    is active (the bootstrap additionally rejects incomplete attributes), and
    keeps that period's attributes. Ids continue in (period, row position)
    order, which is what bootstrapping and refreshing month by month yields.
    """
    t = Tables(spark, root)
    m = P.model(t)
    periods = m.complete
    stations = m.stations.join(periods, "period", "left_semi")
    snap = m.snapshot
    active = stations.join(snap.select("period", "wsi").distinct(), ["period", "wsi"], "left_semi")
    first_period = periods.agg(F.min("period").alias("first_period"))
    active = active.crossJoin(F.broadcast(first_period))  # one row
    active = active.where((F.col("period") != F.col("first_period")) | _complete_attributes())
    active = active.withColumn("wsi_key", K.lookup_key(F.col("wsi")))
    added_in = active.groupBy("wsi_key").agg(F.min("period").alias("added_period"))
    added = active.join(added_in, "wsi_key").where(F.col("period") == F.col("added_period"))
    return _with_ids(added, ["period", "row_pos", "wsi"]).select(*STATION_DIM)


# ---------------------------------------------------------------- stored tables

def existing_links(t: Tables) -> DataFrame:
    """Stored links whose station and element exist, with both sides' attributes.

    An element id names one element when ids are unique across cadences. A
    registry built by the bootstrap numbers elements per cadence, so an id can
    name one element per cadence; the element of the link's own cadence is
    then taken.
    """
    st = t.station_registry.groupBy(F.col("id").alias("station_id")).agg(
        F.min_by(F.struct("wsi", "gh_id", "full_name"), "wsi").alias("s")
    ).select("station_id", "s.*")
    el = t.element_registry.select(
        F.col("id").alias("element_id"), F.col("cadence").alias("element_cadence"), "abbreviation", "name", "unit"
    )
    links = t.registry_links.select("cadence", "station_id", "element_id").distinct()
    joined = links.join(st, "station_id").join(el, "element_id")
    own = F.when(F.col("element_cadence") == F.col("cadence"), 0).otherwise(1)
    best = F.min_by(F.struct("element_cadence", "abbreviation", "name", "unit"), F.struct(own, "element_cadence")).alias("e")
    return joined.groupBy("cadence", "station_id", "element_id", "wsi", "gh_id", "full_name").agg(best).select(
        "cadence", "station_id", "element_id", "wsi", "gh_id", "full_name", "e.*"
    )


def station_element_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Every stored link whose station and element exist, with both sides' attributes."""
    t = Tables(spark, root)
    return existing_links(t).select(
        "cadence", "station_id", "element_id", "wsi", "gh_id", "element_cadence", "abbreviation", "name", "unit"
    )


def station_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per cadence and station the readable list of its elements, ``name [unit]`` joined by ', '.

    Labels are distinct and ordered by name ignoring case and accents, then by
    label in code-point order. Stations without links are left out.
    """
    t = Tables(spark, root)
    links = existing_links(t).select(
        "cadence", "station_id", F.collate(F.col("name"), "UNICODE_CI_AI").alias("name_key"),
        X.element_label(F.col("name"), F.col("unit")).alias("label"),
    ).distinct()
    grouped = links.groupBy("cadence", "station_id").agg(
        F.array_sort(F.collect_list(F.struct("name_key", "label"))).alias("labels")
    )
    st = t.station_registry.select(F.col("id").alias("station_id"), "wsi", "gh_id", "full_name")
    return grouped.join(st, "station_id").select(
        "cadence", F.col("station_id").alias("id"), "wsi", "gh_id", "full_name",
        F.array_join(F.transform("labels", lambda x: x["label"]), ", ").alias("elements"),
    )


def canonical_elements(spark: SparkSession, root: str) -> DataFrame:
    """One stored element per cadence and abbreviation key: the lowest id, with the group size."""
    t = Tables(spark, root)
    el = t.element_registry
    won = F.min_by(F.struct("id", "abbreviation", "name", "unit"), "id").alias("w")
    grouped = el.groupBy("cadence", K.lookup_key(F.col("abbreviation")).alias("k")).agg(won, F.count(F.lit(1)).alias("n_rows"))
    return grouped.select("cadence", "w.id", "w.abbreviation", "w.name", "w.unit", "n_rows")


def element_station_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per stored element the number of distinct existing stations linked at its own cadence."""
    t = Tables(spark, root)
    links = t.registry_links.join(t.station_registry.select(F.col("id").alias("station_id")), "station_id", "left_semi")
    counts = links.groupBy(F.col("element_id").alias("id"), "cadence").agg(F.count_distinct("station_id").alias("n"))
    return t.element_registry.join(counts, ["id", "cadence"], "left").select(
        "id", "cadence", "abbreviation", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_stations")
    )


def element_unit_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Abbreviations with several (name, unit) pairs within a cadence, over all sensor rows."""
    t = Tables(spark, root)
    sensors = M.known_cadence(P.model(t).sensors)
    pairs = sensors.select("cadence", "abbreviation", "name", "unit").distinct()
    grouped = pairs.groupBy("cadence", "abbreviation").agg(
        F.count(F.lit(1)).alias("n_variants"),
        F.array_sort(F.collect_list(X.element_label(F.col("name"), F.col("unit")))).alias("labels"),
    )
    return grouped.where(F.col("n_variants") >= 2).select(
        "cadence", "abbreviation", "n_variants", F.array_join("labels", " | ").alias("variants")
    )


def registry_wsi_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Stored stations whose ids collide under the lookup rule."""
    t = Tables(spark, root)
    grouped = t.station_registry.groupBy(K.lookup_key(F.col("wsi")).alias("k")).agg(
        F.min(F.rtrim(K.binary_text(F.col("wsi")))).alias("wsi_key"),
        F.count(F.lit(1)).alias("n_rows"), F.min("id").alias("min_id"),
    )
    return grouped.where(F.col("n_rows") >= 2).select("wsi_key", "n_rows", "min_id")


def registry_drift(spark: SparkSession, root: str) -> DataFrame:
    """Stored station attributes that differ from the latest merged metadata."""
    t = Tables(spark, root)
    merged = P.merged_stations(t)
    latest = merged.groupBy(K.lookup_key(F.col("wsi")).alias("k")).agg(
        F.min_by(F.struct(*M.STATION_COLUMNS), K.binary_text(F.col("wsi"))).alias("m")
    )
    reg = t.station_registry.withColumn("k", K.lookup_key(F.col("wsi")))
    paired = reg.join(latest, "k")

    def text(c, numeric):
        return X.shortest_double_text(c) if numeric else c

    pairs = F.array(*[
        F.struct(
            F.lit(a).alias("attribute"),
            text(F.col(a), a not in M.TEXT_ATTRIBUTES).cast("string").alias("stored"),
            text(F.col("m." + a), a not in M.TEXT_ATTRIBUTES).cast("string").alias("latest"),
        ) for a in M.STATION_COLUMNS
    ])
    exploded = paired.select("id", "wsi", F.inline(pairs))
    differs = F.col("latest").isNull() | ~F.col("stored").eqNullSafe(F.col("latest"))
    return exploded.where(differs)


# Reference SQL (DuckDB) over registries with unique element ids. The lookup
# rule is written as lower(strip_accents(rtrim(...))), which agrees with the
# collation on the stored ids and names.
STATION_ELEMENT_PAIRS_SQL = """
SELECT l.cadence, l.station_id, l.element_id, s.wsi, s.gh_id, e.cadence AS element_cadence,
       e.abbreviation, e.name, e.unit
FROM registry_links l JOIN station_registry s ON s.id = l.station_id JOIN element_registry e ON e.id = l.element_id
"""

STATION_SUMMARY_SQL = """
WITH d AS (
    SELECT DISTINCT l.cadence, l.station_id, e.name, e.name || ' [' || e.unit || ']' AS label
    FROM registry_links l JOIN station_registry s ON s.id = l.station_id JOIN element_registry e ON e.id = l.element_id
)
SELECT d.cadence, d.station_id AS id, s.wsi, s.gh_id, s.full_name,
       string_agg(d.label, ', ' ORDER BY lower(strip_accents(d.name)), d.label) AS elements
FROM d JOIN station_registry s ON s.id = d.station_id
GROUP BY d.cadence, d.station_id, s.wsi, s.gh_id, s.full_name
"""

ELEMENT_STATION_COUNTS_SQL = """
SELECT e.id, e.cadence, e.abbreviation,
       (SELECT count(DISTINCT l.station_id) FROM registry_links l JOIN station_registry s ON s.id = l.station_id
        WHERE l.element_id = e.id AND l.cadence = e.cadence) AS n_stations
FROM element_registry e
"""

CANONICAL_ELEMENTS_SQL = """
SELECT cadence, min(id) AS id, arg_min(abbreviation, id) AS abbreviation, arg_min(name, id) AS name,
       arg_min(unit, id) AS unit, count(*) AS n_rows
FROM element_registry GROUP BY cadence, lower(strip_accents(rtrim(abbreviation)))
"""

REGISTRY_WSI_COLLISIONS_SQL = """
SELECT min(rtrim(wsi)) AS wsi_key, count(*) AS n_rows, min(id) AS min_id
FROM station_registry GROUP BY lower(strip_accents(rtrim(wsi))) HAVING count(*) >= 2
"""

_COMPLETE_SQL = "SELECT DISTINCT period FROM station_meta_rows INTERSECT SELECT DISTINCT period FROM sensor_meta_rows"

BOOTSTRAP_ELEMENTS_SQL = (
    "SELECT cadence, CAST(rank AS BIGINT) AS id, abbreviation, name, unit FROM ("
    + P.MERGED_ELEMENT_CATALOG_SQL + ")"
)

BOOTSTRAP_STATIONS_SQL = """
WITH st AS (""" + P.STATION_ROWS_SQL + """),
snap AS (""" + P.MONTHLY_METADATA_SNAPSHOT_SQL + """),
complete AS (""" + _COMPLETE_SQL + """),
merged AS (""" + P.METADATA_HISTORY_MERGE_STATIONS_SQL + """),
active AS (
    SELECT m.*, (SELECT st.row_pos FROM st WHERE st.wsi = m.wsi AND st.period = m.first_period) AS first_row_pos
    FROM merged m
    WHERE m.wsi IN (SELECT wsi FROM snap WHERE period IN (SELECT period FROM complete))
      AND gh_id IS NOT NULL AND full_name IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL AND elevation IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY first_period, first_row_pos, wsi) AS BIGINT) AS id,
       wsi, gh_id, full_name, x, y, elevation
FROM active
"""

REFRESH_NEW_STATIONS_SQL = """
WITH st AS (""" + P.STATION_ROWS_SQL + """),
snap AS (""" + P.MONTHLY_METADATA_SNAPSHOT_SQL + """),
target AS (SELECT max(period) AS p FROM (""" + _COMPLETE_SQL + """)),
inc AS (
    SELECT * FROM st WHERE period = (SELECT p FROM target)
      AND wsi IN (SELECT wsi FROM snap WHERE period = (SELECT p FROM target))
), new AS (
    SELECT * FROM inc
    WHERE lower(strip_accents(rtrim(wsi))) NOT IN (SELECT lower(strip_accents(rtrim(wsi))) FROM station_registry)
)
SELECT (SELECT coalesce(max(id), 0) FROM station_registry) + row_number() OVER (ORDER BY row_pos, wsi) AS id,
       wsi, gh_id, full_name, x, y, elevation
FROM new
"""

REFRESH_NEW_ELEMENTS_SQL = """
WITH snap AS (""" + P.MONTHLY_METADATA_SNAPSHOT_SQL + """),
target AS (SELECT max(period) AS p FROM (""" + _COMPLETE_SQL + """)),
inc AS (SELECT DISTINCT cadence, abbreviation, name, unit FROM snap WHERE period = (SELECT p FROM target)),
stored AS (SELECT DISTINCT cadence, lower(strip_accents(rtrim(abbreviation))) AS k FROM element_registry),
new AS (
    SELECT DISTINCT ON (cadence, abbreviation) cadence, abbreviation, name, unit FROM inc
    WHERE NOT EXISTS (SELECT 1 FROM stored WHERE stored.cadence = inc.cadence
                      AND stored.k = lower(strip_accents(rtrim(inc.abbreviation))))
    ORDER BY cadence, abbreviation, name, unit
)
SELECT (SELECT coalesce(max(id), 0) FROM element_registry)
       + row_number() OVER (ORDER BY cadence, abbreviation, name, unit) AS id, cadence, abbreviation, name, unit
FROM new
"""

ELEMENT_UNIT_CONFLICTS_SQL = """
WITH p AS (SELECT DISTINCT cadence, abbreviation, name, unit FROM (""" + P.SENSOR_ROWS_SQL + """)
           WHERE cadence IN ('10M', '1H', 'DLY'))
SELECT cadence, abbreviation, count(*) AS n_variants,
       string_agg(name || ' [' || unit || ']', ' | ' ORDER BY name || ' [' || unit || ']') AS variants
FROM p GROUP BY cadence, abbreviation HAVING count(*) >= 2
"""
