import math
from datetime import datetime, timezone

import duckdb
import pytest

from meteoflow.plans import dimensions, ingest, manifest, metadata, reports
from meteoflow.plans.oracles import ORACLE_SQL
from meteoflow.sources.tables import TABLE_NAMES

JOBS = {
    "listing_manifest": manifest.listing_manifest,
    "readiness_gate": manifest.readiness_gate,
    "pending_files": manifest.pending_files,
    "listing_vs_landed": manifest.listing_vs_landed,
    "station_element_pairs": dimensions.station_element_pairs,
    "station_summary": dimensions.station_summary,
    "element_station_counts": dimensions.element_station_counts,
    "canonical_elements": dimensions.canonical_elements,
    "registry_wsi_collisions": dimensions.registry_wsi_collisions,
    "file_station_keys": reports.file_station_keys,
    "bad_file_report": reports.bad_file_report,
    "unknown_station_report": reports.unknown_station_report,
    "duplicate_deliveries": reports.duplicate_deliveries,
    "parse_readings": reports.parse_readings,
    "hourly_backlog_replay": ingest.hourly_backlog_replay,
    "monthly_reload": ingest.monthly_reload,
    "daily_rainfall_load": ingest.daily_rainfall_load,
    "bootstrap_elements": dimensions.bootstrap_elements,
    "bootstrap_stations": dimensions.bootstrap_stations,
    "refresh_new_stations": dimensions.refresh_new_stations,
    "refresh_new_elements": dimensions.refresh_new_elements,
    "element_unit_conflicts": dimensions.element_unit_conflicts,
    "revised_provisional_values": reports.revised_provisional_values,
    "rejected_reading_counts": reports.rejected_reading_counts,
    "run_summary": reports.run_summary,
    "late_reading_report": reports.late_reading_report,
    "series_completeness": reports.series_completeness,
    "history_backfill": ingest.history_backfill,
    "month_delete": ingest.month_delete,
    "station_activity": reports.station_activity,
    "data_gaps": reports.data_gaps,
    "quality_code_distribution": reports.quality_code_distribution,
    "metadata_history_merge_elements": metadata.metadata_history_merge_elements,
    "hourly_ingest": ingest.hourly_ingest,
    "provisional_validated_reconcile": ingest.provisional_validated_reconcile,
    "provisional_vs_validated_diff": reports.provisional_vs_validated_diff,
    "rainfall_consistency": reports.rainfall_consistency,
    "station_changes": metadata.station_changes,
    "monthly_metadata_snapshot_legacy": metadata.monthly_metadata_snapshot_legacy,
    "monthly_station_rows": metadata.monthly_station_rows,
    "monthly_metadata_snapshot": metadata.monthly_metadata_snapshot,
    "sensor_orphans": metadata.sensor_orphans,
    "merged_element_catalog": metadata.merged_element_catalog,
    "metadata_history_merge_stations": metadata.metadata_history_merge_stations,
}


def _norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(small_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{small_dir}/{name}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, small_dir, duck, name):
    want = _rows(duck.execute(ORACLE_SQL[name]).fetchall())
    got = _rows(JOBS[name](spark, small_dir).collect())
    assert got == want
