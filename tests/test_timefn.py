import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from meteoflow.functions import timefn as T
from meteoflow.plans import metadata
from meteoflow.sinks.tables import read_documents, write_documents


@pytest.mark.parametrize("as_of, start, end, day, prev, due", [
    ("2024-01-15 02:30:00", "2024-01-15 01:00:00", "2024-01-15 01:50:00", "20240115", "202312", True),
    ("2024-03-01 00:30:00", "2024-02-29 23:00:00", "2024-02-29 23:50:00", "20240229", "202402", False),
    ("2024-03-31 02:30:00", "2024-03-31 01:00:00", "2024-03-31 01:50:00", "20240331", "202402", False),
])
def test_calendar_edges(spark, as_of, start, end, day, prev, due):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    a = F.lit(as_of).cast("timestamp")
    row = spark.range(1).select(
        T.run_window_start(a).alias("s"), T.run_window_end(a).alias("e"), T.file_date(a).alias("d"),
        T.previous_month(a).alias("p"), T.refresh_due(a).alias("r"),
    ).first()
    assert (row["s"], row["e"]) == (datetime.fromisoformat(start), datetime.fromisoformat(end))
    assert (row["d"], row["p"], row["r"]) == (day, prev, due)


def test_own_run_and_month_bounds(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    df = spark.createDataFrame([("2024-01-15 10:50:00",), ("2024-01-15 10:55:00",), ("2023-12-31 23:59:59",)], "t string")
    got = df.select(T.own_run(F.col("t").cast("timestamp")).alias("r"), T.in_month(F.col("t").cast("timestamp"), "202312").alias("m")).collect()
    assert got[0]["r"] == datetime(2024, 1, 15, 11, 30) and got[1]["r"] is None
    assert [r["m"] for r in got] == [False, False, True]


def test_snapshot_documents_round_trip(spark, small_dir, tmp_path):
    docs = metadata.snapshot_export(spark, small_dir)
    write_documents(docs, str(tmp_path / "snap"))
    back = read_documents(spark, str(tmp_path / "snap"))
    want = docs.where("kind = 'station'")
    assert back.count() == want.count()
    names = {(r["period"], r["key"]): r["n"] for r in back.selectExpr("period", "key", "try_variant_get(document, '$.full_name', 'string') AS n").collect()}
    for r in want.selectExpr("period", "key", "get_json_object(document, '$.full_name') AS n").collect():
        assert names[(r["period"], r["key"])] == r["n"]
    lines = [json.loads(r["value"]) for r in spark.read.text(f"{tmp_path}/snap").collect()]
    assert len(lines) == docs.count() and {type(x["document"]) for x in lines} == {dict, list}
    empty = spark.createDataFrame([("station", "202401", 'a"b', "{}")], "kind string, period string, key string, document string")
    write_documents(empty, str(tmp_path / "one"))
    assert json.loads(spark.read.text(f"{tmp_path}/one").first()["value"]) == {"key": 'a"b', "document": {}}
