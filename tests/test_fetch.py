import json

from pyspark.sql import functions as F

from meteoflow.operators.readings import with_typed_columns
from meteoflow.sources.fetch import envelope_rows, fetch


def test_fetch_records_status_and_body(spark, tmp_path):
    good = tmp_path / "10m-0-1-0-001-202401.json"
    # made-up envelope for the test
    good.write_text(json.dumps({"data": {"data": {"header": "A,B", "values": [["s", "T", "2024-01-01T00:00:00Z", 5.0, None, 0.0]]}}}).replace("5.0", "5.0"))
    urls = [f"file://{good}", f"file://{tmp_path}/missing.json"]
    got = {r["url"]: r for r in fetch(spark.createDataFrame([(u,) for u in urls], "url string")).collect()}
    assert got[urls[0]]["status"] == 200 and got[urls[0]]["body"] == good.read_bytes()
    assert got[urls[1]]["status"] == 404 and got[urls[1]]["body"] is None


def test_envelope_rows_keep_token_types(spark, tmp_path):
    body = '{"data": {"data": {"header": "A,B", "values": [["s","T","2024-01-01T00:00:00Z",5.0,null,0.0], ["s","T","2024-01-01T00:10:00Z",5,null,0]]}}}'
    fetched = spark.createDataFrame([("u", 200, len(body), bytearray(body.encode()), None)],
                                    "url string, status int, n_bytes bigint, body binary, fetched_at timestamp")
    rows = envelope_rows(fetched)
    typed = with_typed_columns(rows, "cells", ["url", "row_pos"]).orderBy("row_pos").collect()
    assert [r["value_kind"] for r in typed] == ["float", "int"]
    assert [r["quality_ok"] for r in typed] == [True, True]
    assert rows.select(F.first("header")).first()[0] == "A,B"


def test_envelope_files_from_a_folder(spark, tmp_path):
    from meteoflow.sources.fetch import read_envelope_files

    # made-up files for the test: a good envelope, a cut one and an empty one
    (tmp_path / "10m-0-1-0-001-202401.json").write_text(
        '{"data": {"data": {"header": "A", "values": [["s","T","2024-01-01T00:00:00Z",1.5,null,0.0]]}}}')
    (tmp_path / "10m-0-1-0-002-202401.json").write_text('{"data": {"data": {"header": "A", "values": [["s","T"')
    (tmp_path / "10m-0-1-0-003-202401.json").write_text("")
    rows = envelope_rows(read_envelope_files(spark, str(tmp_path)))
    got = {r["url"].rsplit("/", 1)[-1]: (r["header"], r["row_pos"]) for r in rows.collect()}
    assert got["10m-0-1-0-001-202401.json"] == ("A", 0)
    assert got["10m-0-1-0-002-202401.json"] == (None, None)
    # zero-byte files never reach a Spark file scan; the manifest comparison reports them
    assert "10m-0-1-0-003-202401.json" not in got
