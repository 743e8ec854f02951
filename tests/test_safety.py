"""Rules that protect stored data, and reports over hand-worked rows. All rows are made up for the tests."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from meteoflow.functions import tokens as J
from meteoflow.plans import ingest, metadata, pipelines, reports
from meteoflow.sinks.store import PointStore
from meteoflow.sinks.tables import write_quarantine

SERVICE = "https://service.example/"
HEADER = "station,element,time,value,flag,quality"


def at(text):
    return datetime.fromisoformat(text)


def landing(file_id, folder, name, status=200, as_of=None, fetched="2024-02-06 00:00:00"):
    return (file_id, folder, name, f"{SERVICE}{folder}/{name}", as_of and at(as_of), at(fetched), status,
            100 if status == 200 else None, HEADER if status == 200 else None)


def reading(file_id, pos, ts, value, element="T"):
    return (file_id, pos, f'["x","{element}","{ts}Z",{value},"",0.0]')


def listing(*names):
    links = "\n".join(f'<a href="{n}">{n}</a>' for n in names)
    return (1, f"{SERVICE}10min/202401/", at("2024-02-06 00:00:00"), 200, links)


STATIONS = [(1, "A-1", "G1", "One", 1.0, 1.0, 1.0), (2, "A-2", "G2", "Two", 1.0, 1.0, 1.0)]
FILES = ["10m-A-1-202401.json", "10m-A-2-202401.json"]


@pytest.mark.parametrize("failed, replaced", [((), True), ((2,), False), ((1, 2), False)])
def test_a_month_is_replaced_only_when_all_its_files_are_there(spark, make_tables, tmp_path, failed, replaced):
    landed = [landing(i, "10min/202401", n, 503 if i in failed else 200) for i, n in enumerate(FILES, 1)]
    rows = [reading(i, 0, "2024-01-05T10:00:00", 7.5) for i in (1, 2) if i not in failed]
    root = make_tables(landed_files=landed, reading_rows=rows, listing_pages=[listing(*FILES)], station_registry=STATIONS)
    store = PointStore(spark, str(tmp_path / "store"))
    old = spark.createDataFrame([("10M", "T", "G1", at("2024-01-09 00:00:00"), 1.5)], "cadence string, element string, gh_id string, ts timestamp, value double")
    store.upsert(old)
    assert pipelines.run_monthly_reload(spark, root, store.path, str(tmp_path / "bad"), "202401") == replaced
    assert sorted(r.value for r in store.read().collect()) == ([7.5, 7.5] if replaced else [1.5])


def test_a_truncated_file_stops_the_reload_until_it_arrives_whole(spark, make_tables, tmp_path):
    landed = [landing(i, "10min/202401", n) for i, n in enumerate(FILES, 1)]
    rows = [reading(1, 0, "2024-01-05T10:00:00", 7.5), reading(2, 0, "2024-01-05T10:00:00", 8.5), (2, 1, '["x","T","2024-01')]
    root = make_tables(landed_files=landed, reading_rows=rows, listing_pages=[listing(*FILES)], station_registry=STATIONS)
    args = (str(tmp_path / "store"), str(tmp_path / "bad"), "202401")
    assert not pipelines.run_monthly_reload(spark, root, *args)
    again = make_tables(landed_files=[*landed, landing(3, "10min/202401", FILES[1])], reading_rows=[*rows, reading(3, 0, "2024-01-05T10:00:00", 9.5)],
                        listing_pages=[listing(*FILES)], station_registry=STATIONS)
    assert pipelines.run_monthly_reload(spark, again, *args)
    assert sorted(r.value for r in PointStore(spark, args[0]).read().collect()) == [7.5, 9.5]


def test_a_rerun_clears_the_quarantine_of_its_run(spark, tmp_path):
    bad = spark.createDataFrame([(1, "truncated")], "file_id long, reason string")
    path = str(tmp_path / "bad")
    write_quarantine(bad, path, "as_of", "2024-01-31 11:30:00")
    write_quarantine(bad, path, "as_of", "2024-01-31 12:30:00")
    write_quarantine(bad.limit(0), path, "as_of", "2024-01-31 11:30:00")
    assert [str(r.as_of) for r in spark.read.parquet(path).collect()] == ["2024-01-31 12:30:00"]


def test_replayed_hours_leave_a_reloaded_month_alone_and_resume(spark, make_tables, tmp_path):
    polls = [landing(10, "10min/now", "10m-A-1-20240131.json", as_of="2024-01-31 11:30:00"),
             landing(11, "10min/now", "10m-A-1-20240201.json", as_of="2024-02-01 11:30:00")]
    rows = [reading(10, 0, "2024-01-31T10:10:00", 1.5), reading(11, 0, "2024-02-01T10:10:00", 2.5)]
    root = make_tables(landed_files=polls, reading_rows=rows, station_registry=STATIONS)
    store = PointStore(spark, str(tmp_path / "store"))
    store.replace_months(store.read(), [("202401", "10M")])
    args = (spark, root, store.path, str(tmp_path / "bad"), str(tmp_path / "runs"))
    assert [pipelines.run_backlog(*args), pipelines.run_backlog(*args)] == [2, 0]
    assert [(r.gh_id, r.value) for r in store.read().collect()] == [("G1", 2.5)]


def test_only_whole_json_documents_are_valid(spark):
    good = ["[1,2]", "[1,NaN]", "7", '["it\'s", 1]', '{"a": [1]}', " [ ] "]
    bad = ["[1,2]]", "[1,2] x", "['a',1]", "[1,2", "", "1,2"]
    df = spark.createDataFrame([(t,) for t in good + bad], "t string")
    found = {r.t: r.ok for r in df.select("t", J.sql(J.json_is_valid("t")).alias("ok")).collect()}
    assert found == {**dict.fromkeys(good, True), **dict.fromkeys(bad, False)}


def test_long_integers_are_integers(spark):
    df = spark.createDataFrame([("[5.0, 5, 12345678901234567890, 1e3, 1.25]",)], "t string")
    cells = df.select(J.sql(J.text_cells("t")).alias("c"))
    kinds = cells.select(*[J.sql(J.value_kind(J.cell("c", i))).alias(str(i)) for i in range(5)]).first()
    assert tuple(kinds) == ("float", "int", "int", "float", "float")


def test_long_values_are_typed_by_how_they_are_written(spark, make_tables):
    values = ["1234567890123456789.0", "12345678901234567890", "1" * 45, "1" * 45 + ".5", "1e30", "7.0"]
    root = make_tables(landed_files=[landing(1, "10min/202401", FILES[0])], reading_rows=[reading(1, i, "2024-01-05T10:00:00", v) for i, v in enumerate(values)])
    found = {r.row_pos: r.value_kind for r in reports.parse_readings(spark, root).collect()}
    assert [found[i] for i in range(6)] == ["float", "int", "int", "float", "float", "float"]


def test_a_short_row_has_null_where_its_header_has_a_name(spark, make_tables):
    root = make_tables(
        station_meta_rows=[("202401", 0, '["A-1","G1","One",1.0,2.0,3.0]'), ("202402", 0, '["A-1","G1","One",1.5]')],
        sensor_meta_rows=[(p, 0, '["10M","A-1","T","Air","C",2.0,"x"]') for p in ("202401", "202402")],
        meta_headers=[(p, "meta1", "WSI,GH_ID,FULL_NAME,GEOGR1,GEOGR2,ELEVATION") for p in ("202401", "202402")])
    merged = metadata.metadata_history_merge_stations(spark, root).first()
    assert (merged.x, merged.y, merged.elevation) == (1.5, None, None)


def test_copies_are_compared_row_by_row(spark, make_tables):
    landed = [landing(i, "10min/202401", FILES[i > 2]) for i in (1, 2, 3, 4)]
    rows = [(1, 0, "[1]"), (1, 0, "[1]"), (2, 0, "[1]"), (3, 0, "[2]"), (4, 0, "[2]")]
    root = make_tables(landed_files=landed, reading_rows=rows)
    found = {r.file_name: (r.n_landings, r.identical) for r in reports.duplicate_deliveries(spark, root).collect()}
    assert found == {FILES[0]: (2, False), FILES[1]: (2, True)}


def test_one_value_per_point_across_months_and_polls(spark, make_tables):
    landed = [landing(1, "10min/202312", "10m-A-1-202312.json"), landing(2, "10min/202401", FILES[0]),
              landing(3, "10min/now", "10m-A-1-20240201.json", as_of="2024-02-01 11:30:00")]
    rows = [reading(1, 0, "2024-01-01T00:00:00", 1.5), reading(1, 1, "2023-12-31T00:00:00", 1.0), reading(2, 0, "2024-01-01T00:00:00", 2.5),
            reading(2, 1, "2024-02-01T10:00:00", 3.5), reading(3, 0, "2024-02-01T10:00:00", 9.5), reading(3, 1, "2024-02-01T10:10:00", 4.5)]
    root = make_tables(landed_files=landed, reading_rows=rows, station_registry=STATIONS)
    found = sorted((r.value, r.source) for r in ingest.provisional_validated_reconcile(spark, root).collect())
    assert found == [(1.0, "validated"), (2.5, "validated"), (3.5, "validated"), (4.5, "provisional")]
    wide = reports.wide_series(spark, root).where(F.col("ts") == at("2024-01-01 00:00:00")).first()
    assert wide.stations == {"G1": 2.5}
    monthly = {(r.period_start.month, r.n_points, r.mean_value, r.n_provisional)
               for r in reports.point_rollups(spark, root).where("grain = 'month'").collect()}
    assert monthly == {(12, 1, 1.0, 0), (1, 1, 2.5, 0), (2, 2, 4.0, 1)}


def test_rain_episodes_span_short_dry_spells(spark, make_tables):
    hours = [(0, 0.5), (3, 0.0), (6, 1.5), (7, 1.5), (14, 0.25)]
    rows = [reading(1, i, f"2024-01-05T{h:02}:00:00", v, "SRA10M") for i, (h, v) in enumerate(hours)]
    root = make_tables(landed_files=[landing(1, "10min/202401", FILES[0])], reading_rows=rows, station_registry=STATIONS)
    found = sorted((r.start_ts.hour, r.end_ts.hour, r.n_wet, r.total, r.peak, r.peak_ts.hour) for r in reports.rain_episodes(spark, root).collect())
    assert found == [(0, 7, 3, 3.5, 1.5, 6), (14, 14, 1, 0.25, 0.25, 14)]


def test_late_share_of_each_run(spark, make_tables):
    landed = [landing(1, "10min/now", "10m-A-1-20240131.json", as_of="2024-01-31 11:30:00"),
              landing(2, "10min/now", "10m-A-1-20240131.json", as_of="2024-01-31 13:30:00")]
    rows = [reading(1, 0, "2024-01-31T10:00:00", 1.5), reading(2, 0, "2024-01-31T10:00:00", 1.5), reading(2, 1, "2024-01-31T10:10:00", 2.5)]
    root = make_tables(landed_files=landed, reading_rows=rows)
    found = {r.as_of.hour: tuple(r)[1:] for r in reports.late_landing_latency(spark, root).collect()}
    assert found == {11: (2, 1, 0.5, 2), 13: (0, 0, None, None)}


def test_copies_of_a_file_are_compared_without_grouping_by_their_rows(spark, make_tables, capsys):
    reports.duplicate_deliveries(spark, make_tables()).explain("formatted")
    keys = [line for line in capsys.readouterr().out.splitlines() if line.startswith("Keys")]
    assert keys and not any("row_json" in line for line in keys)
