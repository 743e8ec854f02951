"""Flag provisional readings likely to fail validation, learned from validated quality codes.

Training rows are float readings with a time in validated (monthly and daily)
landings; a row fails when its quality verdict fails. The model is a
smoothed naive-Bayes score built from three failure rates, all summed up from
one table of counts:

* per station and element,
* per element and hour of day,
* per element and how far the value lies from the element's mean (in
  standard deviations, bucketed).

Each rate is shrunk toward the overall rate with a prior weight, and the
score adds the rates' log-odds lifts to the base log-odds. Provisional
readings (latest version per station, element and time) are scored and
flagged when their failure probability is at least ``threshold``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.operators.points import LANDING_ORDER, latest
from meteoflow.plans.reports import readings
from meteoflow.session import work_dir
from meteoflow.sources.tables import Tables

PRIOR_WEIGHT = 200.0
DEFAULT_THRESHOLD = 0.5


def _features(r: DataFrame, stats: DataFrame) -> DataFrame:
    z = F.abs(F.col("value") - F.col("mean")) / F.when(F.col("std") > 0, F.col("std")).otherwise(F.lit(1.0))
    return r.join(F.broadcast(stats), "element", "left").select(  # a row per element
        "*", F.hour("ts").alias("hour"), F.least(F.floor(F.coalesce(z, F.lit(0.0))), F.lit(4)).cast("int").alias("zb")
    )


def _logit(p):
    return F.log(p / (F.lit(1.0) - p))


def train(training: DataFrame) -> dict[str, DataFrame]:
    """Failure-rate tables learned from labelled readings (column ``fail``).

    The readings are gone through twice: for each element's mean and spread, then for the counts.
    """
    work_dir(training.sparkSession)
    failed = F.sum(F.col("fail").cast("double"))
    elements = training.groupBy("element").agg(
        F.mean("value").alias("mean"), F.stddev_pop("value").alias("std"), failed.alias("k"), F.count("fail").alias("n")).checkpoint()
    stats = elements.select("element", "mean", "std")
    base = elements.agg((F.sum("k") / F.sum("n")).alias("p0"))
    counts = _features(training, stats).groupBy("wsi", "element", "hour", "zb").agg(failed.alias("k"), F.count(F.lit(1)).alias("n")).checkpoint()

    def rate(keys: list[str], name: str) -> DataFrame:
        g = counts.groupBy(*keys).agg(F.sum("k").alias("k"), F.sum("n").alias("n")).crossJoin(F.broadcast(base))  # one row
        smoothed = (F.col("k") + F.lit(PRIOR_WEIGHT) * F.col("p0")) / (F.col("n") + F.lit(PRIOR_WEIGHT))
        return g.select(*keys, (_logit(smoothed) - _logit(F.col("p0"))).alias(name))

    return {
        "stats": stats,
        "base": base,
        "station": rate(["wsi", "element"], "lift_station"),
        "hour": rate(["element", "hour"], "lift_hour"),
        "value": rate(["element", "zb"], "lift_value"),
    }


def score(model: dict[str, DataFrame], r: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Failure probability and flag for each reading of ``r``."""
    feats = _features(r, model["stats"]).crossJoin(F.broadcast(model["base"]))
    feats = (
        feats.join(model["station"], ["wsi", "element"], "left")
        .join(F.broadcast(model["hour"]), ["element", "hour"], "left")  # at most 24 rows per element
        .join(F.broadcast(model["value"]), ["element", "zb"], "left")  # at most 5
    )
    logit = _logit(F.col("p0")) + sum(F.coalesce(F.col(c), F.lit(0.0)) for c in ("lift_station", "lift_hour", "lift_value"))
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-logit))
    return feats.withColumn("p_fail", p).withColumn("suspect", F.col("p_fail") >= F.lit(threshold))


def labelled_validated(t: Tables) -> DataFrame:
    files = t.landed_files.where(F.col("as_of").isNull())
    r = readings(t, files, keep=["folder"])
    r = r.where((F.col("value_kind") == "float") & F.col("ts").isNotNull())
    return r.withColumn("fail", ~F.col("quality_ok"))


def suspect_reading_model(spark: SparkSession, root: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Provisional readings with their learned failure probability and a suspect flag."""
    t = Tables(spark, root)
    model = train(labelled_validated(t))
    polls = t.landed_files.where(F.col("as_of").isNotNull())
    prov = readings(t, polls, keep=["as_of", "fetched_at"]).where(
        (F.col("value_kind") == "float") & F.col("ts").isNotNull()
    )
    prov = latest(prov, ["wsi", "element", "ts"], ["value", "as_of"], order=LANDING_ORDER)
    return score(model, prov, threshold).select("wsi", "element", "ts", "as_of", "value", "p_fail", "suspect")
