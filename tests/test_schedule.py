"""The hourly schedule and the monthly correction, from raw files to stored points. All rows are made up for the tests."""

import json
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from meteoflow.plans import correction, landing, schedule
from meteoflow.sinks.store import PointStore

FETCHED = "file_id bigint, folder string, file_name string, url string, as_of timestamp, fetched_at timestamp, status int, body string"
SERVICE = "https://service.example/"
META = "WSI,GH_ID,FULL_NAME,GEOGR1,GEOGR2,ELEVATION"
STATIONS = [(1, "A-1", "G1", "One", 1.0, 1.0, 1.0)]


def fetched(file_id, folder, name, values, as_of=None, header="A,B", cut=0):
    body = json.dumps({"data": {"data": {"header": header, "values": values}}})
    return (file_id, folder, name, f"{SERVICE}{folder}/{name}", as_of, datetime(2024, 5, 15, 11) + timedelta(minutes=file_id), 200, body[: len(body) - cut])


def poll(file_id, station, as_of, *values, cut=0):
    """A day file with a reading at the full hour before the poll, and one per further value every ten minutes."""
    start = as_of.replace(minute=0) - timedelta(hours=1)
    rows = [["x", "T", f"{start + timedelta(minutes=10 * i):%Y-%m-%dT%H:%M:%SZ}", v, "", 9.0] for i, v in enumerate(values)]
    return fetched(file_id, "10min/now", f"10m-{station}-{start:%Y%m%d}.json", rows, as_of, cut=cut)


@pytest.fixture
def home(spark, make_tables):
    root = make_tables(station_registry=STATIONS, element_registry=[(1, "10M", "T", "Air", "C")], registry_links=[("10M", 1, 1)])

    def build(path):
        for name in schedule.REGISTRIES:
            spark.read.parquet(f"{root}/{name}.parquet").write.parquet(f"{path}/{name}.parquet")
        return str(path)

    return build


def test_stations_count_from_the_run_that_adds_them(spark, home, tmp_path, monkeypatch):
    runs = [datetime(2024, 5, 15, h, 30) for h in (1, 2, 3)]
    files = [poll(i + 1, "A-1", at, 1.5 + i) for i, at in enumerate(runs)] + [poll(i + 11, "A-2", at, 11.5 + i, 5) for i, at in enumerate(runs)]
    files += [poll(21, "A-1", runs[2], 99.5, cut=3)]
    files += [fetched(31, "metadata/202404", "meta1-202404.json", [["A -2", "G2", "Two", 1.0, 2.0, 3.0], ["a-1", "G9", "Stored", 1.0, 2.0, 3.0]], header=META),
              fetched(32, "metadata/202404", "meta2-202404.json", [["10M", "A-2", "T", "Air", "C", 1, "x"], ["10M", "A-1", "T", "Air", "C", 1, "x"]])]
    found = lambda path: sorted((r.gh_id, r.as_of.hour, r.value) for r in schedule.store_of(spark, path).read().collect())
    table = spark.createDataFrame(files, FETCHED)

    path = home(tmp_path / "a")
    assert schedule.run_schedule(spark, table.where("file_id NOT IN (3, 13)"), path) == 3  # the cut file makes a run, too
    first = [("G1", 1, 1.5), ("G1", 2, 2.5), ("G2", 2, 12.5)]
    assert found(path) == first
    assert schedule.run_schedule(spark, table, path) == 0
    assert found(path) == first
    assert [(r.file_id, r.reason) for r in spark.read.parquet(f"{path}/quarantine").collect()] == [(21, "truncated")]
    assert sorted(r.gh_id for r in spark.read.parquet(f"{path}/station_registry.parquet").collect()) == ["G1", "G2"]

    def fail(*_):
        raise OSError("made-up failure of the refresh")

    monkeypatch.setattr(schedule, "refresh_registries", fail)
    path = home(tmp_path / "b")
    assert schedule.run_schedule(spark, table, path) == 3
    assert found(path) == [("G1", 1, 1.5), ("G1", 2, 2.5), ("G1", 3, 3.5)]


def test_files_may_have_any_ids(spark, home, tmp_path):
    run = datetime(2024, 5, 15, 2, 30)
    files = [poll(1, "A-2", run, 1.5), fetched(2, "metadata/202404", "meta1-202404.json", [["A-2", "G2", "Two", 1.0, 2.0, 3.0]], header=META),
             fetched(3, "metadata/202404", "meta2-202404.json", [["10M", "A-2", "T", "Air", "C", 1, "x"]])]
    path = home(tmp_path / "a")
    assert schedule.run_schedule(spark, spark.createDataFrame(files, FETCHED).withColumn("file_id", F.col("file_id") + 10**18), path) == 1
    assert [(r.gh_id, r.value) for r in schedule.store_of(spark, path).read().collect()] == [("G2", 1.5)]


@pytest.mark.parametrize("names, ready", [
    (["meta1-202404.json", "meta2-202404.json"], True), (["meta1-202404.json"], False), (["meta1-202404.json", "meta2-202404.json", "meta2-202403.json"], False), ([], False)])
def test_metadata_has_to_be_complete(spark, names, ready):
    landed = spark.createDataFrame([("metadata/202404", n, None) for n in names], "folder string, file_name string, reason string")
    assert schedule.metadata_month_ready(landed, "202404") == ready


def test_only_complete_months_are_corrected(spark, tmp_path, monkeypatch):
    def month(file_id, folder, station, *readings, cut=0):
        kind = "dly" if folder.startswith("daily") else "10m"
        return fetched(file_id, folder, f"{kind}-{station}-{folder[-6:]}.json", [["x", e, f"{t}:00Z", v, "", q] for e, t, v, q in readings], cut=cut)

    files = [
        month(1, "10min/202411", "A-1", ("T", "2024-11-05T00:00", 2.5, 0.0), ("T", "2024-11-06T00:00", 9.5, 3.0), ("T", "2024-12-01T00:00", 3.5, 0.0), ("T", "2025-01-01T00:00", 4.5, 0)),
        month(2, "10min/202412", "A-1", ("T", "2024-12-02T00:00", 5.5, 0.0)),
        month(3, "10min/202501", "A-1", ("T", "2025-01-02T00:00", 6.5, 0.0), cut=4),
        month(4, "daily/202411", "A-1", ("SRA", "2024-11-05T00:00", 7.5, 0.0), ("T", "2024-11-05T00:00", 8.5, 0.0)),
        month(5, "10min/202411", "A-9", ("T", "2024-11-05T00:00", 2.5, 0.0)),
    ]
    listed = {f[1]: f[2] for f in files[:4]}
    pages = spark.createDataFrame([(f"{SERVICE}{folder}/", 200, f'<a href="{name}">') for folder, name in listed.items()], "folder_url string, status int, html string")
    registry = spark.createDataFrame([*STATIONS, (9, "A-9", "G9", "", 1.0, 1.0, 1.0)], "id long, wsi string, gh_id string, full_name string, x double, y double, elevation double")
    store = PointStore(spark, str(tmp_path / "points"), "source string")
    key = lambda r: (r.cadence, r.ts.strftime("%m%d"), r.value, r.source)
    old = [("10M", "T", "G1", datetime(2024, 11, 9), 0.5), ("10M", "T", "G1", datetime(2024, 12, 9), 0.5), ("10M", "T", "G1", datetime(2025, 1, 9), 0.5), ("DLY", "SRA", "G1", datetime(2024, 11, 9), 0.5)]
    before = spark.createDataFrame([(*r, "stored") for r in old], "cadence string, element string, gh_id string, ts timestamp, value double, source string")
    store.upsert(before)
    args = (spark, pages, spark.createDataFrame(files, FETCHED).drop("as_of"), registry, store, str(tmp_path / "home"))

    def stop(*_, **__):
        raise OSError("made-up stop before the commit")

    with monkeypatch.context() as m, pytest.raises(OSError):
        m.setattr(store, "commit", stop)
        correction.run_correction(*args)
    assert sorted(map(key, store.read().collect())) == sorted(map(key, before.collect()))

    states = {r.folder: r.cause for r in correction.run_correction(*args).collect()}
    assert states == {"10min/202411": None, "10min/202412": None, "10min/202501": "listed files have not arrived whole", "daily/202411": None}
    want = [("10M", "0101", 4.5, "validated"), ("10M", "0109", 0.5, "stored"), ("10M", "1105", 2.5, "validated"), ("10M", "1202", 5.5, "validated"),
            ("DLY", "1105", 7.5, "validated"), ("DLY", "1109", 0.5, "stored")]
    assert sorted(map(key, store.read().collect())) == want
    assert sorted(tuple(r) for r in store.reloaded_months().collect()) == [("202411", "10M"), ("202412", "10M")]
    changes = sorted((r.cadence, r.ts.strftime("%m%d"), r.change, r.old_value, r.new_value) for r in correction.correction_changes(before, store.read()).collect())
    assert changes == [("10M", "0101", "add", None, 4.5), ("10M", "1105", "add", None, 2.5), ("10M", "1109", "delete", 0.5, None), ("10M", "1202", "add", None, 5.5),
                       ("10M", "1209", "delete", 0.5, None), ("DLY", "1105", "add", None, 7.5)]


def test_bad_files_wait_for_a_good_one(spark):
    now = datetime(2024, 5, 15, 11, 30)
    files = [poll(1, "A-1", now, 1.5, cut=2), poll(2, "A-1", now, 1.5), poll(3, "A-1", now, 1.5), poll(4, "A-1", now, 1.5, cut=2), (*poll(5, "A-1", now)[:-1], " \n"),
             fetched(6, "metadata/202404", "meta1-202404.json", [], cut=1), fetched(7, "metadata/202404", "meta1-202404.json", [])]
    found = {r.file_id: (r.reason, r.replaced_by) for r in landing.quarantined(spark.createDataFrame(files, FETCHED)).collect()}
    assert found == {1: ("not_json", 2), 4: ("not_json", None), 5: ("empty", None), 6: ("not_json", None)}
