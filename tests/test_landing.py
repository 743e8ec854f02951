"""Landing of fetched files, and reports that set what stations send against the registry. All rows are made up for the tests."""

import json
from datetime import datetime

from pyspark.sql import functions as F

from meteoflow.plans import ingest, landing, metadata, pipelines, stations
from meteoflow.sinks.store import PointStore

FETCHED = "file_id bigint, folder string, file_name string, url string, as_of timestamp, fetched_at timestamp, status int, body string"
REGISTRY = "id bigint, wsi string, gh_id string, full_name string, x double, y double, elevation double"
POLL = datetime(2024, 5, 15, 11, 30)


def envelope(values, header="A,B"):
    return '{"data": {"data": {"header": %s, "values": %s}}}' % (json.dumps(header), values)


def fetched(file_id, name, body, status=200, folder="10min/now", as_of=POLL):
    return (file_id, folder, name, f"https://service.example/{folder}/{name}", as_of, datetime(2024, 5, 15, 11, 31), status, body)


def row(minute, value, quality="0.0"):
    return f'["x","T","2024-05-15T10:{minute}:00Z",{value},"",{quality}]'


def test_files_land_once_with_their_health_and_token_types(spark, tmp_path):
    good = envelope("[" + ",\n".join([row("00", "5.0"), row("10", "5"), row("20", "NaN"), row("30", '"5.0"'), row("40", "1e3", "false"), "7", "null"]) + "]")
    files = [
        fetched(1, "10m-A-1-20240515.json", good), fetched(2, "10m-A-2-20240515.json", None, 503), fetched(3, "10m-A-3-20240515.json", ""),
        fetched(4, "10m-A-4-20240515.json", good[:-9]), fetched(5, "10m-A-5-20240515.json", '{"data": [1]}'),
        fetched(6, "10m-A-6-20240515.json", envelope("[]", 5)), fetched(7, "10m-A-7-20240515.json", envelope("[]")),
        fetched(8, "meta1-202404.json", envelope('[["A -1","G1","One",1.5,2.0,3.0]]', "WSI,GH_ID,FULL_NAME,GEOGR1,GEOGR2,ELEVATION"), folder="metadata/202404", as_of=None),
        fetched(9, "meta1-202404.json", envelope('[["A-2","Two","G2",1.5,2.0,3.0]]', "WSI,FULL_NAME,GH_ID,GEOGR1,GEOGR2,ELEVATION"), folder="metadata/202404", as_of=None),
        fetched(10, "meta2-202404.json", envelope('[["10M","A-1","T","Air","C",2.0,"x"]]'), folder="metadata/202404", as_of=None),
    ]
    out = str(tmp_path / "out")
    landing.land(spark, spark.createDataFrame(files[:8], FETCHED), out)
    for _ in range(2):  # the later files come with all earlier ones, twice
        landing.land(spark, spark.createDataFrame(files, FETCHED), out)

    health = {r.file_id: (r.reason, r.n_rows) for r in spark.read.parquet(f"{out}/landed_files.parquet").collect()}
    assert health == {1: (None, 7), 2: ("http_status", 0), 3: ("empty", 0), 4: ("truncated", 0), 5: ("not_envelope", 0), 6: ("not_envelope", 0),
                      7: (None, 0), 8: (None, 1), 9: (None, 1), 10: (None, 1)}
    assert spark.read.parquet(f"{out}/landed_files.parquet").count() == 10
    found = [(r.file_id, r.value_kind, r.value, r.quality_ok) for r in landing.landed_readings(spark, out).orderBy("row_pos").collect()]
    assert found == [(1, "float", 5.0, True), (1, "int", 5.0, True), (1, "nan", None, True), (1, "string", None, True), (1, "float", 1000.0, True),
                     (1, "bad_row", None, False), (1, "bad_row", None, False)]

    # the folder serves the loads and the metadata jobs
    spark.createDataFrame([(1, "a-1", "G1", "One", 1.0, 1.0, 1.0)], REGISTRY).write.parquet(f"{out}/station_registry.parquet")
    assert sorted((r.gh_id, r.ts.minute, r.value) for r in ingest.hourly_ingest(spark, out).collect()) == [("G1", 0, 5.0), ("G1", 40, 1000.0)]
    assert {(r.wsi, r.gh_id, r.full_name) for r in metadata.monthly_station_rows(spark, out).collect()} == {("A-1", "G1", "One"), ("A-2", "G2", "Two")}


def test_metadata_files_keep_their_order_whatever_their_ids(spark, tmp_path):
    header = "WSI,GH_ID,FULL_NAME,GEOGR1,GEOGR2,ELEVATION"
    files = [fetched(i, "meta1-202404.json", envelope(f'[["A-1","{name}","One",1.5,2.0,3.0],["A-1","{name}x","One",1.5,2.0,3.0]]', header), folder="metadata/202404", as_of=None)
             for i, name in ((5 * 10**17, "G2"), (9 * 10**18, "G3"), (7, "G1"))]
    out = str(tmp_path / "out")
    for n in (2, 3):  # the first file of the month lands last
        landing.land(spark, spark.createDataFrame(files[:n], FETCHED), out)
    rows = spark.read.parquet(f"{out}/station_meta_rows.parquet").orderBy("row_pos").collect()
    assert [json.loads(r.row_json)[1] for r in rows] == ["G1", "G1x", "G2", "G2x", "G3", "G3x"]
    assert len({r.row_pos for r in rows}) == 6


def test_listed_files_are_fetched_and_landed(spark, make_tables, tmp_path):
    page = (1, "https://service.example/10min/202401/", POLL, 200, '<a href="10m-A-1-202401.json">\n<a href="10m-A-2-202401.json">')
    root, out = make_tables(listing_pages=[page]), str(tmp_path / "out")
    body = envelope("[" + row("00", "1.5") + "]").encode()
    pipelines.run_fetch_and_land(spark, root, out, opener=lambda url: (200, body) if "A-1" in url else (503, None))
    pipelines.run_fetch_and_land(spark, root, out, opener=lambda url: (200, body))
    files = spark.read.parquet(f"{out}/landed_files.parquet")
    assert sorted((r.file_name[4:7], r.status, r.folder) for r in files.collect()) == [("A-1", 200, "10min/202401"), ("A-2", 200, "10min/202401"), ("A-2", 503, "10min/202401")]
    assert files.select("file_id").distinct().count() == 3
    assert sorted((r.wsi, r.value) for r in landing.landed_readings(spark, out).collect()) == [("A-1", 1.5), ("A-2", 1.5)]


def landed(file_id, folder, name, as_of=None):
    return (file_id, folder, name, f"https://service.example/{folder}/{name}", as_of, POLL, 200, 100, "A,B")


def reading(file_id, pos, element, ts, value):
    return (file_id, pos, f'["x","{element}","{ts}:00Z",{value},"",0.0]')


def test_elements_are_active_unlisted_or_silent(spark, make_tables):
    root = make_tables(
        landed_files=[landed(1, "10min/202401", "10m-A-1-202401.json"), landed(2, "daily/202401", "dly-A-1-202401.json")],
        reading_rows=[reading(1, 0, "t", "2024-01-01T00:00", 1.5), reading(1, 1, "t", "2024-01-01T00:10", 1.5), reading(1, 2, "t", "2024-01-01T00:10", 2.5),
                      reading(1, 3, "H", "2024-01-01T00:00", 5), reading(2, 0, "T", "2024-01-01T00:00", 3.5)],
        station_registry=[(1, "A-1", "G1", "One", 1.0, 1.0, 1.0)],
        element_registry=[(1, "10M", "T", "Air", "C"), (2, "10M", "H", "Damp", "%"), (3, "10M", "h ", "Damp", "%")],
        registry_links=[("10M", 1, 1), ("10M", 1, 3), ("10M", 1, 2), ("10M", 9, 1), ("1H", 1, 1)])
    found = {(r.cadence, r.element, r.n_points, r.last_ts and r.last_ts.minute, r.state) for r in stations.station_element_activity(spark, root).collect()}
    assert found == {("10M", "t", 2, 10, "active"), ("10M", "H", 0, None, "silent"), ("DLY", "T", 1, 0, "unlisted")}


def test_added_stations_get_their_past_readings(spark, make_tables, tmp_path):
    root = make_tables(
        landed_files=[landed(1, "10min/202401", "10m-A-1-202401.json"), landed(2, "10min/202401", "10m-A-2-202401.json"),
                      landed(3, "10min/now", "10m-A-2-20240201.json", datetime(2024, 2, 1, 11, 30)), landed(4, "10min/now", "10m-A-2-20240131.json", datetime(2024, 1, 31, 11, 30))],
        reading_rows=[reading(1, 0, "T", "2024-01-01T00:00", 1.5), reading(2, 0, "T", "2024-01-01T00:00", 2.5),
                      reading(3, 0, "T", "2024-02-01T10:00", 3.5), reading(4, 0, "T", "2024-01-31T10:00", 4.5)],
        station_meta_rows=[("202401", 0, '["A-1","G1","One",1.0,1.0,1.0]'), ("202401", 1, '["A-2","G2","Two",1.0,1.0,1.0]')],
        sensor_meta_rows=[("202401", i, f'["10M","A-{i}","T","Air","C",2.0,"x"]') for i in (1, 2)],
        meta_headers=[("202401", "meta1", "WSI,GH_ID,FULL_NAME,GEOGR1,GEOGR2,ELEVATION")],
        station_registry=[(1, "A-1", "G1", "One", 1.0, 1.0, 1.0)])
    found = sorted((r.gh_id, r.value, r.source) for r in stations.new_station_backfill(spark, root).collect())
    assert found == [("G2", 2.5, "validated"), ("G2", 3.5, "provisional")]
    store = PointStore(spark, str(tmp_path / "store"))
    for _ in range(2):
        pipelines.run_refresh_and_backfill(spark, root, store.path)
    assert sorted(r.value for r in store.read().collect()) == [2.5, 3.5]
    assert spark.read.parquet(f"{root}/station_registry.parquet").where(F.col("wsi") == "A-2").count() == 1


def test_rain_alone_is_reconciled_as_among_all_elements(spark, make_tables):
    root = make_tables(
        landed_files=[landed(1, "10min/202401", "10m-A-1-202401.json"), landed(2, "10min/now", "10m-A-1-20240131.json", datetime(2024, 1, 31, 11, 30)),
                      landed(3, "10min/now", "10m-A-1-20240201.json", datetime(2024, 2, 1, 11, 30)), landed(4, "10min/202402", "10m-A-1-202402.json")],
        reading_rows=[reading(1, 150, "T", "2024-01-01T00:00", 1.5), reading(1, 151, "T", "2024-02-01T10:00", 2.5),
                      reading(2, 0, "SRA10M", "2024-01-31T10:00", 3.5),  # its month was reloaded, though only with temperatures
                      reading(3, 0, "SRA10M", "2024-02-01T10:00", 4.5), reading(3, 1, "\\u0053RA10M", "2024-02-01T10:10", 5.5), reading(3, 2, "T", "2024-02-01T10:00", 6.5),
                      reading(4, 0, "T", "2024-02-01T10:00", 7)],  # no float, so this month was not reloaded
        station_registry=[(1, "A-1", "G1", "One", 1.0, 1.0, 1.0)])
    points = lambda *args: sorted((r.element, r.ts.day, r.ts.minute, r.value, r.source) for r in ingest.provisional_validated_reconcile(spark, root, *args).collect())
    rain = [("SRA10M", 1, 0, 4.5, "provisional"), ("SRA10M", 1, 10, 5.5, "provisional")]
    assert points("SRA10M") == rain
    assert points() == [*rain, ("T", 1, 0, 1.5, "validated"), ("T", 1, 0, 2.5, "validated")]
