"""Global dense rank of a timestamp column without a single-task window.

``dense_rank()`` over an unpartitioned window sorts every row in one task.
Here the distinct values are bucketed by day; each bucket is ranked on its
own (a day holds at most one value per micro-batch) and offset by the
number of values in earlier days, which is a running sum over one row per
day.  The ranked distinct values are joined back; they are small enough to
broadcast unless the log has very many batches, and then adaptive execution
splits a batch that holds most rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


DAY_SECONDS = 86_400


def dense_rank_by_time(df: DataFrame, col: str, out: str, bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """Adds ``out``: the 1-based dense rank of ``col`` ascending over all rows."""
    values = df.select(col).distinct().withColumn(
        "_bucket", F.floor(F.unix_micros(col) / F.lit(bucket_seconds * 1_000_000)))
    local = values.withColumn("_r", F.row_number().over(Window.partitionBy("_bucket").orderBy(col)))
    sizes = values.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_off", F.coalesce(F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
                           F.lit(0)))
    ranks = local.join(offsets.select("_bucket", "_off"), "_bucket").select(
        col, (F.col("_off") + F.col("_r")).cast("bigint").alias(out))
    return df.join(ranks, col)
