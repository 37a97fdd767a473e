"""Comparison of the three metric tables, which separate streams write."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changefeed.operators.revisions import current_values


def metric_reconciliation(throughput: DataFrame, by_wiki: DataFrame, by_family: DataFrame) -> DataFrame:
    """Per window that any table knows: its current count in each, and how far the keyed tables are off.

    The wiki and family figures sum the current counts of all the window's keys.
    A figure is null where its table lacks the window, and so is its gap.  A
    positive gap means that the keyed stream lost events or lags, a negative
    one that it counted some twice.  The three logs meet in one aggregate by
    window, after each was reduced to one row per window.
    """
    figures = ["edit_count", "wiki_edit_count", "family_edit_count"]
    out = None
    for log, keys, figure in zip((throughput, by_wiki, by_family), ([], ["wiki"], ["project_family"]), figures):
        totals = current_values(log, keys, ["edit_count"]).groupBy("window_start").agg(F.sum("edit_count").alias("n"))
        rows = totals.select("window_start", *[(F.col("n") if f == figure else F.lit(None).cast("long")).alias(f) for f in figures])
        out = rows if out is None else out.unionByName(rows)
    joined = out.groupBy("window_start").agg(*[F.max(f).alias(f) for f in figures])
    return joined.withColumns({"wiki_gap": F.col("edit_count") - F.col("wiki_edit_count"), "family_gap": F.col("edit_count") - F.col("family_edit_count")})
