import json

from meteoflow.plans import dimensions, manifest, metadata, pipelines

HEADER1 = "WSI,GH_ID,FULL_NAME,GEOGR1,GEOGR2,ELEVATION"
# made-up station and sensor metadata for the test (odd rows: spaced id, repeated station,
# repeated sensor row, non-adjacent rows of one station, an orphan)
STATIONS_202401 = [
    ["0-1-0- 001", "A1", "Alfa", 14.5, 50.1, 300.0],
    ["0-1-0-001", "A9", "Alfa dup", 0.0, 0.0, 0.0],
    ["0-1-0-002", "B1", "Březí", 16.6, 49.2, 241],
    ["0-1-0-003", "C1", "Cedr", 18.1, 49.7, 250.0],
]
SENSORS_202401 = [
    ["10M", "0-1-0-001", "T", "Teplota", "°C", 2.0, "x"],
    ["10M", "0-1-0-001", "T", "Teplota", "°C", 2, "x"],
    ["10M", "0-1-0-002", "T", "Teplota", "°C", 2.0, "x"],
    ["10M", "0-1-0-001", "H", "Vlhkost", "%", 2.0, "x"],
    ["DLY", "0-1-0-002", "SRA", "Srážka", "mm", 1.0, "x"],
    ["10M", "0-1-0-999", "P", "Tlak", "hPa", 1.0, "x"],
    ["10M", "0-1-0-002", "F", "Rychlost", "m/s", 10.0, "x"],
]
STATIONS_202402 = [
    ["0-1-0-001", "A1", "Alfa II", 14.5, 50.1, 300.0],
    ["0-1-0-004", "D1", "Dub", 15.0, 49.0, 200.0],
]
SENSORS_202402 = [
    ["10M", "0-1-0-001", "T", "Teplota", "°C", 2.0, "x"],
    ["10M", "0-1-0-001", "SSV", "Svit", "s", 2.0, "x"],
    ["10M", "0-1-0-004", "T", "Teplota", "°C", 2.0, "x"],
]


def _rows(period, rows):
    return [(period, i, json.dumps(r, ensure_ascii=False)) for i, r in enumerate(rows)]


def _metadata_tables(make_tables, with_february=False):
    stations = _rows("202401", STATIONS_202401)
    sensors = _rows("202401", SENSORS_202401)
    headers = [("202401", "meta1", HEADER1), ("202401", "meta2", "C,W,A,N,U,H,B")]
    if with_february:
        stations += _rows("202402", STATIONS_202402) + _rows("202403", STATIONS_202402)
        sensors += _rows("202402", SENSORS_202402)
        headers += [("202402", "meta1", HEADER1), ("202402", "meta2", "C,W,A,N,U,H,B"),
                    ("202403", "meta1", HEADER1), ("202403", "meta2", None)]
    return make_tables(station_meta_rows=stations, sensor_meta_rows=sensors, meta_headers=headers)


def test_one_month_current_rules(spark, make_tables):
    root = _metadata_tables(make_tables)
    st = {r["wsi"]: r for r in metadata.monthly_station_rows(spark, root).collect()}
    assert sorted(st) == ["0-1-0-001", "0-1-0-002", "0-1-0-003"]
    assert st["0-1-0-001"]["gh_id"] == "A1" and st["0-1-0-002"]["elevation"] == 241.0
    snap = {(r["wsi"], r["cadence"], r["abbreviation"]) for r in metadata.monthly_metadata_snapshot(spark, root).collect()}
    assert snap == {("0-1-0-001", "10M", "T"), ("0-1-0-001", "10M", "H"), ("0-1-0-002", "10M", "T"),
                    ("0-1-0-002", "10M", "F"), ("0-1-0-002", "DLY", "SRA")}
    cat = {(r["cadence"], r["abbreviation"], r["n_variants"]) for r in metadata.monthly_element_catalog(spark, root).collect()}
    assert cat == {("10M", "F", 1), ("10M", "H", 1), ("10M", "T", 1), ("DLY", "SRA", 1)}
    orphans = [tuple(r) for r in metadata.sensor_orphans(spark, root).collect()]
    assert orphans == [("202401", "0-1-0-999", 1)]


def test_one_month_legacy_lists(spark, make_tables):
    root = _metadata_tables(make_tables)
    got = sorted((r["cadence"], r["wsi"], r["position"], r["abbreviation"])
                 for r in metadata.monthly_metadata_snapshot_legacy(spark, root).collect())
    # split runs keep only the last run (001: H); the orphan stops the 10M walk (002 loses F)
    assert got == [("10M", "0-1-0-001", 0, "H"), ("10M", "0-1-0-002", 0, "T"), ("DLY", "0-1-0-002", 0, "SRA")]


def test_merge_and_bootstrap(spark, make_tables, tmp_path):
    root = _metadata_tables(make_tables, with_february=True)
    merged = {r["wsi"]: r for r in metadata.metadata_history_merge_stations(spark, root).collect()}
    assert merged["0-1-0-001"]["full_name"] == "Alfa II"
    assert sorted(merged) == ["0-1-0-001", "0-1-0-002", "0-1-0-003", "0-1-0-004"]
    assert (merged["0-1-0-002"]["first_period"], merged["0-1-0-002"]["last_period"]) == ("202401", "202401")
    els = {(r["wsi"], r["abbreviation"]) for r in metadata.metadata_history_merge_elements(spark, root).collect() if r["cadence"] == "10M"}
    assert {a for w, a in els if w == "0-1-0-001"} == {"H", "SSV", "T"}
    boot = {r["wsi"]: r["id"] for r in dimensions.bootstrap_stations(spark, root).collect()}
    assert boot == {"0-1-0-001": 1, "0-1-0-002": 2, "0-1-0-004": 3}
    ranks = [(r["abbreviation"], r["rank"]) for r in sorted(metadata.merged_element_catalog(spark, root).collect(), key=lambda r: r["rank"]) if r["cadence"] == "10M"]
    assert ranks == [("F", 1), ("H", 2), ("SSV", 3), ("T", 4)]


def test_refresh_after_january_bootstrap(spark, make_tables, tmp_path):
    january = _metadata_tables(make_tables)
    registry = str(tmp_path / "registry")
    pipelines.run_bootstrap(spark, january, registry)
    root = _metadata_tables(make_tables, with_february=True)
    # the refresh reads the bootstrapped registry and February's metadata from one folder
    for name in ("station_registry", "element_registry", "registry_links"):
        spark.read.parquet(f"{registry}/{name}.parquet").write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    new_st = {r["wsi"]: r["id"] for r in dimensions.refresh_new_stations(spark, root).collect()}
    assert new_st == {"0-1-0-004": 3}
    new_el = [(r["cadence"], r["abbreviation"], r["id"]) for r in dimensions.refresh_new_elements(spark, root).collect()]
    assert new_el == [("10M", "SSV", 4)]
    links = {tuple(r) for r in dimensions.refresh_new_links(spark, root).collect()}
    t_id = [r["id"] for r in spark.read.parquet(f"{root}/element_registry.parquet").collect() if r["abbreviation"] == "T"][0]
    assert links == {("10M", 1, 4), ("10M", 3, t_id)}
    assert pipelines.run_refresh(spark, root)
    assert pipelines.run_refresh(spark, root)
    assert dimensions.refresh_new_stations(spark, root).count() == 0
    assert dimensions.refresh_new_links(spark, root).count() == 0
    stored = {r["wsi"]: r["full_name"] for r in spark.read.parquet(f"{root}/station_registry.parquet").collect()}
    assert stored["0-1-0-001"] == "Alfa" and len(stored) == 3
    summary = {(r["cadence"], r["wsi"]): r["elements"] for r in dimensions.station_summary(spark, root).collect()}
    assert summary[("10M", "0-1-0-001")] == "Svit [s], Teplota [°C], Vlhkost [%]"
    assert summary[("10M", "0-1-0-002")] == "Rychlost [m/s], Teplota [°C]"
    replay = {r["wsi"]: (r["id"], r["full_name"]) for r in dimensions.dimension_refresh_replay(spark, root).collect()}
    assert replay == {"0-1-0-001": (1, "Alfa"), "0-1-0-002": (2, "Březí"), "0-1-0-004": (3, "Dub")}


def test_readiness_gate(spark, make_tables):
    def page(pid, folder, status, names):
        html = "\n".join(['<a href="../">../</a>'] + [f'<a href="{n}">{n}</a>' for n in names] + ['<a href="readme.txt">r</a>'])
        return (pid, folder, None, status, html if status == 200 else "")

    base = "https://x.example/obs/"
    pages = [
        page(1, base + "10min/202401/", 200, ["10m-A-202401.json", "10m-B-202401.json"]),
        page(2, base + "daily/202401/", 200, ["dly-A-202401.json"]),
        page(3, base + "10min/202312/", 200, ["10m-A-202312.json", "10m-A-202301.json"]),
        page(4, base + "daily/202312/", 200, []),
        page(5, base + "10min/202311/", 500, []),
    ]
    root = make_tables(listing_pages=pages)
    got = {r["folder_url"].removeprefix(base): (r["n_files"], r["n_foreign"], r["failed_pages"], r["ready"])
           for r in manifest.readiness_gate(spark, root).collect()}
    assert got == {
        "10min/202401/": (2, 0, 0, True),
        "daily/202401/": (1, 0, 0, True),
        "10min/202312/": (2, 1, 0, False),
        "daily/202312/": (0, 0, 0, False),
        "10min/202311/": (0, 0, 1, False),
    }
    listed = {r["file_name"] for r in manifest.listing_manifest(spark, root).collect()}
    assert "readme.txt" not in listed and len(listed) == 5
