"""Reference SQL (DuckDB dialect) of the jobs whose result it can state, by job name.

The statements live beside each job's code; this module only gathers them.
"""

from meteoflow.plans import dimensions, ingest, manifest, metadata, reports

ORACLE_SQL: dict[str, str] = {
    "listing_manifest": manifest.LISTING_MANIFEST_SQL,
    "readiness_gate": manifest.READINESS_GATE_SQL,
    "pending_files": manifest.PENDING_FILES_SQL,
    "listing_vs_landed": manifest.LISTING_VS_LANDED_SQL,
    "station_element_pairs": dimensions.STATION_ELEMENT_PAIRS_SQL,
    "station_summary": dimensions.STATION_SUMMARY_SQL,
    "element_station_counts": dimensions.ELEMENT_STATION_COUNTS_SQL,
    "canonical_elements": dimensions.CANONICAL_ELEMENTS_SQL,
    "registry_wsi_collisions": dimensions.REGISTRY_WSI_COLLISIONS_SQL,
    "file_station_keys": reports.FILE_STATION_KEYS_SQL,
    "bad_file_report": reports.BAD_FILE_REPORT_SQL,
    "unknown_station_report": reports.UNKNOWN_STATION_REPORT_SQL,
    "duplicate_deliveries": reports.DUPLICATE_DELIVERIES_SQL,
    "parse_readings": reports.PARSE_READINGS_SQL,
    "hourly_backlog_replay": ingest.HOURLY_BACKLOG_REPLAY_SQL,
    "monthly_reload": ingest.MONTHLY_RELOAD_SQL,
    "daily_rainfall_load": ingest.DAILY_RAINFALL_LOAD_SQL,
    "bootstrap_elements": dimensions.BOOTSTRAP_ELEMENTS_SQL,
    "bootstrap_stations": dimensions.BOOTSTRAP_STATIONS_SQL,
    "refresh_new_stations": dimensions.REFRESH_NEW_STATIONS_SQL,
    "refresh_new_elements": dimensions.REFRESH_NEW_ELEMENTS_SQL,
    "element_unit_conflicts": dimensions.ELEMENT_UNIT_CONFLICTS_SQL,
    "revised_provisional_values": reports.REVISED_PROVISIONAL_VALUES_SQL,
    "rejected_reading_counts": reports.REJECTED_READING_COUNTS_SQL,
    "run_summary": reports.RUN_SUMMARY_SQL,
    "late_reading_report": reports.LATE_READING_REPORT_SQL,
    "series_completeness": reports.SERIES_COMPLETENESS_SQL,
    "history_backfill": ingest.HISTORY_BACKFILL_SQL,
    "month_delete": ingest.MONTH_DELETE_SQL,
    "station_activity": reports.STATION_ACTIVITY_SQL,
    "data_gaps": reports.DATA_GAPS_SQL,
    "quality_code_distribution": reports.QUALITY_CODE_DISTRIBUTION_SQL,
    "metadata_history_merge_elements": metadata.METADATA_HISTORY_MERGE_ELEMENTS_SQL,
    "hourly_ingest": ingest.HOURLY_INGEST_SQL,
    "provisional_validated_reconcile": ingest.PROVISIONAL_VALIDATED_RECONCILE_SQL,
    "provisional_vs_validated_diff": reports.PROVISIONAL_VS_VALIDATED_DIFF_SQL,
    "rainfall_consistency": reports.RAINFALL_CONSISTENCY_SQL,
    "station_changes": metadata.STATION_CHANGES_SQL,
    "monthly_metadata_snapshot_legacy": metadata.MONTHLY_METADATA_SNAPSHOT_LEGACY_SQL,
    "monthly_station_rows": metadata.MONTHLY_STATION_ROWS_SQL,
    "monthly_metadata_snapshot": metadata.MONTHLY_METADATA_SNAPSHOT_SQL,
    "sensor_orphans": metadata.SENSOR_ORPHANS_SQL,
    "merged_element_catalog": metadata.MERGED_ELEMENT_CATALOG_SQL,
    "metadata_history_merge_stations": metadata.METADATA_HISTORY_MERGE_STATIONS_SQL,
}
