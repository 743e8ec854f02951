import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from meteoflow.plans import suspect
from meteoflow.sources.tables import Tables


def _log_losses(scored, p0):
    ll = F.when(F.col("fail"), -F.log("p_fail")).otherwise(-F.log(1 - F.col("p_fail")))
    base = F.when(F.col("fail"), -F.log(F.lit(p0))).otherwise(-F.log(F.lit(1 - p0)))
    return scored.agg(F.mean(ll), F.mean(base)).first()


def test_model_learns_planted_signal_on_held_out_rows(spark):
    # made-up readings for the test: station S1 fails nearly always, others rarely;
    # values far from the element mean fail more often
    rng = random.Random(7)
    rows = []
    start = datetime(2024, 1, 1)
    for i in range(4000):
        wsi = rng.choice(["S1", "S2", "S3", "S4"])
        value = rng.gauss(10, 2) if rng.random() > 0.1 else rng.gauss(40, 2)
        p = 0.9 if wsi == "S1" else (0.8 if value > 30 else 0.03)
        rows.append((wsi, "T", start + timedelta(minutes=10 * i), value, rng.random() < p, i % 2))
    df = spark.createDataFrame(rows, "wsi string, element string, ts timestamp, value double, fail boolean, half int")
    train, test = df.where("half = 0"), df.where("half = 1")
    model = suspect.train(train)
    scored = suspect.score(model, test)
    means = {r["fail"]: r["p"] for r in scored.groupBy("fail").agg(F.mean("p_fail").alias("p")).collect()}
    assert means[True] > means[False] + 0.1
    p0 = train.agg(F.mean(F.col("fail").cast("double"))).first()[0]
    model_ll, base_ll = _log_losses(scored, p0)
    assert model_ll < base_ll * 0.9
    accuracy = scored.agg(F.mean((F.col("suspect") == F.col("fail")).cast("double"))).first()[0]
    assert accuracy > 1 - p0


def test_model_stays_calibrated_on_held_out_month(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.01")
    rows = suspect.labelled_validated(t).withColumn("month", F.date_format("ts", "yyyyMM"))
    train, test = rows.where("month = '202312'"), rows.where("month = '202401'")
    scored = suspect.score(suspect.train(train), test)
    p0 = train.agg(F.mean(F.col("fail").cast("double"))).first()[0]
    model_ll, base_ll = _log_losses(scored, p0)
    assert model_ll < base_ll * 1.01


def test_training_reads_the_readings_twice_whatever_is_asked_of_the_model(spark):
    read = spark.sparkContext.accumulator(0)

    def count(rows):
        for part in rows:
            read.add(part.num_rows)
            yield part

    # made up for the test: every fourth reading of station A fails
    rows = [("AB"[i % 2], "T", datetime(2024, 1, 1) + timedelta(minutes=10 * i), float(i), i % 8 == 0) for i in range(400)]
    df = spark.createDataFrame(rows, "wsi string, element string, ts timestamp, value double, fail boolean")
    suspect.score(suspect.train(df.mapInArrow(count, df.schema)), df).collect()
    assert read.value <= 4 * len(rows)  # a checkpoint may run its plan twice
