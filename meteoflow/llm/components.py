"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.llm.common import written


def components(links: DataFrame) -> DataFrame:
    """(node, root): the smallest node that each linked node can reach; roots themselves are left out.

    ``links`` has columns a and b. Nodes are hung on the smallest neighbour in turn, first larger and
    then smaller ones, until nothing moves. Each pass is an aggregation and a join by node.
    """
    spark = links.sparkSession
    edges = written(spark, links.where("a <> b").selectExpr("greatest(a, b) AS node", "least(a, b) AS root").distinct())
    state = None
    while True:
        both = edges.union(edges.select("root", "node")).toDF("node", "beside")
        least = both.groupBy("node").agg(F.least(F.min("beside"), F.col("node")).alias("least"))
        larger = both.where("beside > node").join(least, "node").selectExpr("beside AS node", "least AS root").distinct()
        # every node now hangs on smaller ones only; hang them all on the smallest of them
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node")
        edges = written(spark, smaller.selectExpr("node", "least").union(smaller.where("root <> least").selectExpr("root", "least")).toDF("node", "root").distinct())
        now = tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, root))")).first())
        if now == state:
            return edges
        state = now
