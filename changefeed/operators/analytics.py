"""Time-series analytics over current window counts.

Both operators look back over a fixed number of preceding windows.  Instead
of an unpartitioned window function (which would pull the whole series into
one task), each window's count is copied forward to the ``lookback`` windows
whose span it falls in and the copies are summed per target window: one
distributed aggregate whose input grows by a constant factor.  Windows with
no events count as zero, so the average is per unit of time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changefeed import config


def _window_seconds(duration: str) -> int:
    num, unit = duration.split()
    mult = {"second": 1, "minute": 60, "hour": 3600}[unit.rstrip("s")]
    return int(num) * mult


def _spread(series: DataFrame, first: int, last: int, duration: str) -> DataFrame:
    """Copies each window's count to the windows ``first..last`` steps later."""
    step = _window_seconds(duration)
    lag = F.explode(F.sequence(F.lit(first), F.lit(last))).alias("lag")
    return series.select("window_start", "edit_count", lag).select(
        F.timestamp_seconds(F.unix_seconds("window_start") + F.col("lag") * step).alias("target"),
        "lag", "edit_count")


def throughput_moving_average(series: DataFrame, lookback: int = 12,
                              duration: str = config.WINDOW_DURATION) -> DataFrame:
    """Trailing moving average of ``edit_count`` over ``lookback`` windows
    (the window itself and the ``lookback - 1`` before it); windows without
    events, such as those before the series starts, do not count as zero.

    Input: one row per window (``window_start``, ``window_end``,
    ``edit_count``).  Output adds ``moving_avg`` and ``windows_with_events``
    (how many of the span's windows had events).
    """
    spread = _spread(series, 0, lookback - 1, duration)
    sums = spread.groupBy(F.col("target").alias("window_start")).agg(
        F.sum("edit_count").alias("span_total"), F.count(F.lit(1)).alias("windows_with_events"))
    return series.join(sums, "window_start").select(
        "window_start", "window_end", "edit_count",
        (F.col("span_total") / F.col("windows_with_events")).alias("moving_avg"),
        F.col("windows_with_events").cast("int").alias("windows_with_events"))


def traffic_spike_flags(series: DataFrame, lookback: int = 12, z: float = 3.0, min_excess: int = 50,
                        duration: str = config.WINDOW_DURATION) -> DataFrame:
    """Flags windows whose count is far above the preceding ``lookback`` windows.

    The baseline is the mean and standard deviation of the ``lookback``
    windows before each window (windows without
    events are gaps, not zeros).  A window is a
    spike when its count exceeds the mean by more than ``z`` standard
    deviations and by at least ``min_excess`` events; the second rule keeps
    quiet periods, where the deviation is tiny, from flagging noise.
    """
    spread = _spread(series, 1, lookback, duration)
    base = spread.groupBy(F.col("target").alias("window_start")).agg(
        F.count("*").alias("n"), F.sum("edit_count").alias("s"), F.sum(F.col("edit_count") * F.col("edit_count")).alias("ss"))
    # No baseline, and so no verdict, before half of the earlier windows exist.
    enough = F.col("n") >= lookback / 2
    mean = F.when(enough, F.col("s") / F.col("n"))
    var = F.when(enough, F.greatest(F.col("ss") / F.col("n") - mean * mean, F.lit(0.0)))
    std = F.sqrt(var)
    out = series.join(base, "window_start", "left").select(
        "window_start", "window_end", "edit_count", mean.alias("baseline_mean"), std.alias("baseline_std"))
    excess = F.col("edit_count") - F.col("baseline_mean")
    zscore = F.when(F.col("baseline_std") > 0, excess / F.col("baseline_std"))
    return out.withColumn("z_score", zscore).withColumn(
        "is_spike", F.coalesce((excess >= min_excess) & F.coalesce(F.col("z_score") > z, excess > 0), F.lit(False)))


def hourly_trend(current: DataFrame, key: str) -> DataFrame:
    """Per clock hour and ``key``: its count and that of the hour 24 hours earlier, 0 where it was silent.

    ``current`` has one row per window and key.  A key appears in an hour if it
    has windows in one of the two; hours after the last one of the table are
    left out.  Each hour's total is copied a day forward, so nothing is joined.
    """
    hours = current.groupBy(F.timestamp_seconds(F.floor(F.unix_seconds("window_start") / 3600) * 3600).alias("hour_start"), key).agg(F.sum("edit_count").alias("n"))
    day = F.expr("interval 24 hours")
    copies = F.inline(F.array(F.struct(F.col("hour_start"), F.col("n").alias("edit_count"), F.lit(0).cast("long").alias("day_before_count")),
                              F.struct((F.col("hour_start") + day).alias("hour_start"), F.lit(0).cast("long").alias("edit_count"), F.col("n").alias("day_before_count"))))
    both = hours.select(key, copies).groupBy("hour_start", key).agg(F.sum("edit_count").alias("edit_count"), F.sum("day_before_count").alias("day_before_count"))
    last = current.select(F.max("window_start")).scalar()
    return both.where(F.col("hour_start") <= last).select("hour_start", key, "edit_count", "day_before_count")
