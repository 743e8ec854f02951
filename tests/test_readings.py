import json
import math
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from meteoflow.functions import tokens as J
from meteoflow.operators import readings as R
from meteoflow.plans import ingest, reports
from tests import brute


def _utc(*a):
    return datetime(*a, tzinfo=timezone.utc)


def test_typed_readings_token_rules(spark, make_tables):
    # made-up rows for the test: one good file with every token type, a cut file and odd shapes
    rows = [
        '["s","T","2024-01-15T10:00:00Z",2.0,null,0.0]',
        '["s","T","2024-01-15T10:10:00Z",3,null,0.0]',
        '["s","T","2024-01-15T10:20:00Z","4.5",null,0.0]',
        '["s","T","2024-01-15T10:30:00Z",null,null,0.0]',
        '["s","T","2024-01-15T10:40:00Z",5.5,null,5.0]',
        '["s","T","2024-01-15T10:50:00Z",6.5,null,0]',
        '["s","H","2024-01-15T10:00:00Z",8e1,null,null]',
        '["s","T","2024-01-15T11:00:00Z",9.5,null,"0"]',
        '["s","H","2024-01-15T10:10:00Z",81.0,null,false]',
        '["s","T","2024-01-15T10:00:00.000Z",1.0,null,0.0]',
        '["s","T","2024-01-15 10:00:00",1.0,null,0.0]',
        '["s","T","AVG","2024-01-15T10:00:00Z",NaN,null,0.0]',
        '["s","T","2024-01-15T10:00:00Z",Infinity,null,true]',
        '["2024-01-15T10:00:00Z",0.2]',
        '{"note": "sensor maintenance"}',
        '["s","T","2024-02-30T10:00:00Z",1.5,null,-0.0]',
    ]
    files = [(1, "10min/now", "10m-0-1-0-001-20240115.json", "u1", _utc(2024, 1, 15, 11, 30), _utc(2024, 1, 15, 11, 31), 200, 100, "A,B"),
             (2, "10min/now", "10m-0-1-0-001-20240115.json", "u1", _utc(2024, 1, 15, 11, 30), _utc(2024, 1, 15, 11, 32), 200, 100, "A,B")]
    reading = [(1, i, r) for i, r in enumerate(rows)] + [(2, 0, '["s","T","2024-01-15T10:00:00Z",1.0,null'), (2, 1, '["s","T","2024-01-15T10:10:00Z",1.0,null,0.0]')]
    root = make_tables(landed_files=files, reading_rows=reading)
    got = {r["row_pos"]: r for r in reports.parse_readings(spark, root).where("file_id = 1").collect()}
    assert len(got) == len(rows)
    assert reports.parse_readings(spark, root).where("file_id = 2").count() == 0
    for pos, text in enumerate(rows):
        want = brute.typed(text)
        have = got[pos]
        assert have["value_kind"] == want["value_kind"], text
        assert have["quality_ok"] == want["quality_ok"], text
        assert have["element"] == want["element"], text
        assert (have["ts"] is None) == (want["ts"] is None), text
        if want["value"] is not None:
            assert math.isclose(have["value"], want["value"]), text
        else:
            assert have["value"] is None, text
    assert got[0]["wsi"] == "0-1-0-001"
    assert got[11]["value_kind"] == "nan" and got[12]["value_kind"] == "nan"
    assert got[13]["value_kind"] == "bad_row" and got[14]["value_kind"] == "bad_row"
    bad = reports.bad_file_report(spark, root).collect()
    assert [(r["file_id"], r["reason"], r["n_rows"]) for r in bad] == [(2, "truncated", 2)]


def test_bad_file_reasons_in_order(spark, make_tables):
    files = [
        (1, "10min/now", "10m-a-20240101.json", "u", None, _utc(2024, 1, 1), 404, None, None),
        (2, "10min/now", "10m-a-20240101.json", "u", None, _utc(2024, 1, 1), 200, 0, None),
        (3, "10min/now", "10m-a-20240101.json", "u", None, _utc(2024, 1, 1), 200, None, "H"),
        (4, "10min/now", "10m-a-20240101.json", "u", None, _utc(2024, 1, 1), 200, 10, None),
        (5, "10min/now", "10m-a-20240101.json", "u", None, _utc(2024, 1, 1), 200, 10, "H"),
        (6, "10min/now", "10m-a-20240101.json", "u", None, _utc(2024, 1, 1), 200, 10, "H"),
    ]
    reading = [(4, 0, "[1]"), (5, 0, "[1,"), (5, 1, "[2]"), (6, 0, "[]")]
    root = make_tables(landed_files=files, reading_rows=reading)
    got = {r["file_id"]: (r["reason"], r["n_rows"]) for r in reports.bad_file_report(spark, root).collect()}
    assert got == {1: ("http_status", 0), 2: ("empty", 0), 3: ("empty", 0), 4: ("not_envelope", 1), 5: ("truncated", 2)}


def test_file_station_keys(spark, make_tables):
    files = [
        (1, "10min/202401", "10m-0-20000-0-00001-202401.json", "u", None, _utc(2024, 1, 1), 200, 1, "H"),
        (2, "10min/now", "10m-0-20000-0-00001-20240125.json", "u", None, _utc(2024, 1, 1), 200, 1, "H"),
        (3, "daily/202401", "dly-X-202401.json", "u", None, _utc(2024, 1, 1), 200, 1, "H"),
        (4, "daily/202401", "readme.txt", "u", None, _utc(2024, 1, 1), 200, 1, "H"),
    ]
    root = make_tables(landed_files=files)
    got = {r["file_id"]: tuple(r)[1:] for r in reports.file_station_keys(spark, root).collect()}
    assert got[1] == ("10m", "10M", "0-20000-0-00001", "202401", "month")
    assert got[2] == ("10m", "10M", "0-20000-0-00001", "20240125", "day")
    assert got[3] == ("dly", "DLY", "X", "202401", "month")
    assert got[4][2:] == (None, None, None)


def _as_dict(df, key=("element", "gh_id", "ts")):
    return {tuple(r[k] for k in key): r["value"] for r in df.collect()}


def _naive(points):
    return {(k[0], k[1], k[2].replace(tzinfo=None)): v for k, v in points.items()}


def test_hourly_ingest_matches_model(spark, small_dir):
    polls = sorted({f["as_of"] for f in brute.table(small_dir, "landed_files") if f["as_of"] is not None})
    for as_of in polls[:: max(1, len(polls) // 6)]:
        got = _as_dict(ingest.hourly_ingest(spark, small_dir, as_of.strftime("%Y-%m-%d %H:%M:%S")))
        assert got == _naive(brute.hourly_points(small_dir, as_of)), as_of


def test_hourly_default_is_latest_poll(spark, small_dir):
    polls = sorted({f["as_of"] for f in brute.table(small_dir, "landed_files") if f["as_of"] is not None})
    assert _as_dict(ingest.hourly_ingest(spark, small_dir)) == _naive(brute.hourly_points(small_dir, polls[-1]))


def test_backlog_is_union_of_runs(spark, small_dir):
    polls = sorted({f["as_of"] for f in brute.table(small_dir, "landed_files") if f["as_of"] is not None})
    want = {}
    for as_of in polls:
        want.update(_naive(brute.hourly_points(small_dir, as_of)))
    got = _as_dict(ingest.hourly_backlog_replay(spark, small_dir))
    assert got == want


@pytest.mark.parametrize("month", ["202312", "202401"])
def test_monthly_reload_matches_model(spark, small_dir, month):
    got = _as_dict(ingest.monthly_reload(spark, small_dir, month))
    assert got == _naive(brute.monthly_points(small_dir, f"10min/{month}"))


def test_daily_rainfall_matches_model(spark, small_dir):
    got = _as_dict(ingest.daily_rainfall_load(spark, small_dir, "202401"))
    assert got == _naive(brute.monthly_points(small_dir, "daily/202401", element="SRA"))


def test_month_delete_keeps_other_months(spark, small_dir):
    store = ingest.history_backfill(spark, small_dir)
    kept = ingest.month_delete(spark, small_dir, "202312")
    assert kept.where(F.date_format("ts", "yyyyMM") == "202312").count() == 0
    assert kept.count() == store.where(F.date_format("ts", "yyyyMM") != "202312").count()


def test_plain_rows_are_split_to_the_same_columns_as_parsed_ones(spark):
    numbers = ["5.0", "-0.0", "12", "null", "123456789012345.123456789"]
    plain = [f'["S","T","{ts}",{v},{c},{q}]' for ts in ("2024-01-01T00:00:00Z", "2024-02-30T00:00:00Z", "2024-01-01T24:00:00Z")
             for v in numbers for c in ("null", '"x"') for q in ("0.0", "-0", "2", "null")]
    other = ['["S","a,b","2024-01-01T00:00:00Z",1.0,null,0]', '["S","T","2024-01-01T00:00:00Z",1e3,null,0]', '["S","T","2024-01-01T00:00:00Z",01.0,null,0]',
             '["S","T","2024-01-01T00:00:00Z",1.0,null,"0"]', '["S","T","2024-01-01T00:00:00Z",1.0,null,0]\n', '["S","T",1.0]', '["S","T","2024-01-01T00:00:00Z",1.0,null,0']
    rows = spark.createDataFrame([(r,) for r in plain + other], "row_json string")
    assert {r.row_json for r in rows.where(R.is_plain("row_json")).collect()} == set(plain)
    parsed = R.with_typed_columns(rows.selectExpr("row_json", f"{J.text_cells('row_json')} AS cells"), "cells", ["row_json"])
    split = R.with_typed_columns(rows, J.text_cells("row_json"), ["row_json"], "row_json")
    assert sorted(map(str, split.collect())) == sorted(map(str, parsed.collect()))


def test_rows_of_other_scripts_and_widths_are_typed_alike(spark):
    cells = ['"Sněžka","T"', '"S","Teplota č. 2"', '"S","T","AVG"', '"S","T","AVG","x","y"', '"S","T/2"', '"S",""']
    rows = spark.createDataFrame([(f'[{c},"2024-01-01T00:10:00Z",1.5,null,{q}]',) for c in cells for q in ("0", "0.0", "null", "1")], "row_json string")
    got = R.with_typed_columns(rows, J.text_cells("row_json"), ["row_json"], "row_json").collect()
    assert {(r.row_json.split(",")[1].strip('"'), r.ts.minute, r.value_kind, r.value) for r in got} == {
        (e, 10, "float", 1.5) for e in ("T", "Teplota č. 2", "T/2", "")}
    assert all(r.element == r.row_json.split(",")[1].strip('"') and r.quality_ok == r.row_json.endswith((",0]", ",0.0]")) for r in got)
