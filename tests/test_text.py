from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from meteoflow.functions.text import shortest_double_text
from meteoflow.plans.ingest import line_protocol

VALUES = [5.0, -0.0, 0.1, 12345678.9, 1e-05, 1e20, 0.0001234, -3.7, 996.2, 1e16, 123456789012345.6, 2.5e-07]


@pytest.mark.parametrize("v", VALUES)
def test_shortest_text_matches_python_repr(spark, v):
    got = spark.range(1).select(shortest_double_text(F.lit(v).cast("double")).alias("t")).first()["t"]
    assert got == repr(v)
    assert float(got) == v


def test_line_records_escape_and_batch(spark):
    ts = datetime(2024, 1, 1, tzinfo=timezone.utc)
    df = spark.createDataFrame([("a b", "G,1=2", ts, 5.0)], "element string, gh_id string, ts timestamp, value double")
    row = line_protocol(df).first()
    assert row["line"] == "a\\ b G\\,1\\=2=5.0 1704067200000000000"
    assert row["batch"] == 0
