import random

from meteoflow.operators.ranking import global_positions


def test_positions_follow_the_total_order(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["A", "B", "C", None]), rng.randint(0, 50), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "k string, v int, id int")
    got = global_positions(df, ["k", "v", "id"], partitions=7).collect()
    assert sorted(r["pos"] for r in got) == list(range(len(rows)))
    want = sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1], r[2]))
    by_pos = sorted(got, key=lambda r: r["pos"])
    assert [(r["k"], r["v"], r["id"]) for r in by_pos] == want


def test_more_partitions_than_rows(spark):
    df = spark.createDataFrame([(3,), (1,), (2,)], "v int")
    got = {r["v"]: r["pos"] for r in global_positions(df, ["v"], partitions=16).collect()}
    assert got == {1: 0, 2: 1, 3: 2}
