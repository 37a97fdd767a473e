"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefeed.llm.staging import staged


def _contract(edges: DataFrame, large: bool) -> DataFrame:
    """Relinks every node's larger neighbours (large), or its smaller ones and itself, to the least of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b")
    seen = down.unionByName(down.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else down
    least = seen.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    linked = (seen.filter("b > a") if large else seen).join(least, "a")
    out = linked.select(F.col("b").alias("a"), F.col("low").alias("b"))
    if not large:
        out = out.unionByName(least.select("a", F.col("low").alias("b")))
    return out.filter("a <> b").distinct()


def components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b: long); the component is its smallest node.

    Self-links and repeated links are harmless.  The number of passes grows
    with the logarithm of the longest chain.
    """
    ends = edges.select(F.least("a", "b").alias("b"), F.greatest("a", "b").alias("a"))
    mark = None
    while True:
        ends = staged(spark, _contract(_contract(ends, large=True), large=False), "components")
        now = ends.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == mark:
            break
        mark = now
    linked = ends.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return linked.unionByName(ends.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
