"""Serving from revision logs.

A revision table holds, per micro-batch, the running count of every key that
batch changed, so a key appears once per batch that touched it and summing a
table over-counts.  These operators pick current values, newest batches and
rankings from such logs.

Scale notes: current values and the summary are aggregates of ``max`` over a
struct, which Spark computes partially in every task before one shuffle.
Rankings within a window use ``row_number() <= n``, which Spark turns into a
per-task group limit ahead of the shuffle.  Global top-``n`` slices use
``orderBy(...).limit(n)``, a per-task top-``n`` merged at the end.  Positions
are numbered only after the slice, so that window never sees more than ``n``
rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changefeed import config
from changefeed.functions.kpi import bot_percentage, human_edit_count

WINDOW_COLS = ["window_start", "window_end"]


def _desc(*names: str) -> list[Column]:
    return [F.col(n).desc() for n in names]


def top_slice(df: DataFrame, order: list[Column], n: int, position: str | None = None) -> DataFrame:
    """The first ``n`` rows in ``order``, numbered 1.. in ``position`` if given."""
    head = df.orderBy(*order).limit(n)
    if position is None:
        return head
    return head.withColumn(position, F.row_number().over(Window.orderBy(*order)))


def revision_order(written_at: Column, count: Column) -> Column:
    """One sortable number for "latest write, then greatest count".

    ``unix_micros(written_at) * 10^19 + count`` as ``DECIMAL(38,0)``: counts
    are non-negative and below 10^19, so the order is exactly the pair's.  A
    single fixed-width key lets ``max_by`` run as a hash aggregate, where a
    ``max`` over a struct would sort every row.
    """
    scale = F.lit(str(10 ** 19)).cast("decimal(38,0)")
    return F.unix_micros(written_at).cast("decimal(38,0)") * scale + count.cast("decimal(38,0)")


def current_values(revisions: DataFrame, keys: list[str], value_cols: list[str]) -> DataFrame:
    """One row per ``(window_start, *keys)``: the revision with the greatest
    ``batch_written_at``; ties there (repeats, parallel runs) take the
    greatest ``edit_count``."""
    ordered = revisions.withColumn("_order", revision_order(F.col("batch_written_at"), F.col("edit_count")))
    picks = [F.max_by(c, "_order").alias(c) for c in ["window_end", *value_cols, "batch_written_at"]]
    return ordered.groupBy("window_start", *keys).agg(*picks).select(
        "window_start", "window_end", *keys, *value_cols, "batch_written_at")


def current_wiki_counts(wiki_revisions: DataFrame) -> DataFrame:
    """Current count per window and wiki."""
    return current_values(wiki_revisions, ["wiki"], ["edit_count"])


def current_throughput(throughput_revisions: DataFrame) -> DataFrame:
    """Current counts per window."""
    return current_values(throughput_revisions, [], ["edit_count", "bot_edit_count"])


def top_n_per_window(current: DataFrame, key: str = "wiki", n: int = config.TOP_PER_WINDOW) -> DataFrame:
    """Ranks keys within each window by ``edit_count`` desc, then key asc
    (binary order, which is code-point order), and keeps ranks 1..n."""
    w = Window.partitionBy("window_start").orderBy(F.col("edit_count").desc(), F.col(key).asc())
    return (current.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("window_start", "rank", key, "edit_count"))


def newest_batch_rows(revisions: DataFrame) -> DataFrame:
    """Rows whose ``batch_written_at`` is the table's greatest (all of them,
    repeats included; they may span windows and hold a key twice)."""
    newest = revisions.select(F.max("batch_written_at")).scalar()
    return revisions.where(F.col("batch_written_at") == newest)


def top_n_newest_batch(revisions: DataFrame, key: str, n: int) -> DataFrame:
    """The newest batch's rows ranked by ``edit_count`` desc (then window
    desc, key asc), first ``n`` kept, with ``rank``."""
    order = [F.col("edit_count").desc(), F.col("window_start").desc(), F.col(key).asc()]
    return top_slice(newest_batch_rows(revisions), order, n, "rank").select("rank", "window_start", key, "edit_count")


def export_order(key: str | None) -> list[Column]:
    """Export order.  Throughput: write time descending.  Keyed tables: write
    time, then count, both descending.  Ties are broken by window descending,
    then the key ascending, then the remaining columns."""
    if key is None:
        return _desc("batch_written_at", "window_start", "edit_count", "bot_edit_count", "window_end")
    return _desc("batch_written_at", "edit_count", "window_start") + [F.col(key).asc(), F.col("window_end").desc()]


def latest_throughput(throughput_revisions: DataFrame, n: int = config.EXPORT_LIMIT_THROUGHPUT) -> DataFrame:
    """The newest ``n`` revisions by write time, with ``position``."""
    out = top_slice(throughput_revisions, export_order(None), n, "position")
    return out.select("position", "window_start", "window_end", "edit_count", "bot_edit_count", "batch_written_at")


def latest_by_key(revisions: DataFrame, key: str, n: int) -> DataFrame:
    """The first ``n`` revisions by write time, then count, both descending."""
    return top_slice(revisions, export_order(key), n).select(*WINDOW_COLS, key, "edit_count", "batch_written_at")


def throughput_series(throughput_revisions: DataFrame, n: int = config.EXPORT_LIMIT_THROUGHPUT) -> DataFrame:
    """The exported (newest ``n``) revisions as a series: window ascending and,
    within a window, newest revision first; every revision is kept."""
    exported = top_slice(throughput_revisions, export_order(None), n)
    order = [F.col("window_start").asc(), F.col("batch_written_at").desc(), F.col("edit_count").desc(),
             F.col("bot_edit_count").desc()]
    return exported.withColumn("position", F.row_number().over(Window.orderBy(*order))).select(
        "position", "window_start", "window_end", "edit_count", "bot_edit_count", "batch_written_at")


def recent_windows(throughput_revisions: DataFrame, n: int = config.RECENT_WINDOWS) -> DataFrame:
    """The ``n`` revisions with the latest ``window_start``."""
    order = _desc("window_start", "batch_written_at", "edit_count", "bot_edit_count")
    return top_slice(throughput_revisions, order, n)


def latest_throughput_row(throughput_revisions: DataFrame, prefer_newer_window: bool = False) -> DataFrame:
    """The single newest revision: greatest write time, then the earliest
    window (the latest with ``prefer_newer_window``), then the greatest
    count.  No row for an empty table."""
    window_order = F.col("window_start").desc() if prefer_newer_window else F.col("window_start").asc()
    order = [F.col("batch_written_at").desc(), window_order, F.col("edit_count").desc(),
             F.col("bot_edit_count").desc()]
    return top_slice(throughput_revisions, order, 1)


def batch_preview(revisions: DataFrame, key: str = "wiki", n: int = config.PREVIEW_ROWS) -> DataFrame:
    """Per batch (rows sharing ``batch_written_at``) its first ``n`` rows by
    newest window, highest count, then key, with ``position``."""
    w = Window.partitionBy("batch_written_at").orderBy(
        F.col("window_start").desc(), F.col("edit_count").desc(), F.col(key).asc())
    return (revisions.withColumn("position", F.row_number().over(w)).where(F.col("position") <= n)
            .select("batch_written_at", "position", "window_start", key, "edit_count"))


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per table, repeats included: ``table_name``, ``row_count``."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def with_kpis(df: DataFrame) -> DataFrame:
    """Adds ``human_edit_count`` and ``bot_percentage``."""
    return (df.withColumn("human_edit_count", human_edit_count(F.col("edit_count"), F.col("bot_edit_count")))
            .withColumn("bot_percentage", bot_percentage(F.col("edit_count"), F.col("bot_edit_count"))))


def bot_vs_human_series(throughput_revisions: DataFrame) -> DataFrame:
    """Current counts per window with human count and bot percentage."""
    cur = current_throughput(throughput_revisions)
    return with_kpis(cur).select("window_start", "window_end", "edit_count", "bot_edit_count",
                                 "human_edit_count", "bot_percentage")


def dashboard_summary(throughput: DataFrame, by_wiki: DataFrame, by_family: DataFrame,
                      group_cols: list[str] | None = None, prefer_newer_window: bool = False) -> DataFrame:
    """The dashboard's eleven figures, one row (or one per ``group_cols``).

    The latest throughput row is the greatest ``(batch_written_at, -window_start,
    edit_count)``; the top wiki and family are the newest batch's row with the
    greatest count, i.e. the greatest ``(batch_written_at, edit_count)``.  The
    three picks are one aggregate over the union of the three inputs, so each
    input is read once, reduced in every task, and no join is needed.  With
    no group columns, empty inputs still give one row of zeros and nulls.
    ``prefer_newer_window`` makes the latest row the newest batch's latest
    window instead of its earliest.
    """
    keys = list(group_cols or [])
    null_struct = F.lit(None)
    sign = 1 if prefer_newer_window else -1
    latest = F.struct(F.col("batch_written_at").alias("b"), (F.unix_micros("window_start") * sign).alias("o"),
                      F.col("edit_count").alias("e"), F.col("bot_edit_count").alias("bots"),
                      F.col("window_start").alias("ws"), F.col("window_end").alias("we"))
    top_w = F.struct(F.col("batch_written_at").alias("b"), F.col("edit_count").alias("e"), F.col("wiki").alias("k"))
    top_f = F.struct(F.col("batch_written_at").alias("b"), F.col("edit_count").alias("e"),
                     F.col("project_family").alias("k"))
    t = throughput.select(*keys, latest.alias("t"), null_struct.cast(top_w_type()).alias("w"),
                          null_struct.cast(top_w_type()).alias("f"))
    w = by_wiki.select(*keys, null_struct.cast(latest_type()).alias("t"), top_w.alias("w"),
                       null_struct.cast(top_w_type()).alias("f"))
    f = by_family.select(*keys, null_struct.cast(latest_type()).alias("t"),
                         null_struct.cast(top_w_type()).alias("w"), top_f.alias("f"))
    u = t.unionByName(w).unionByName(f)
    aggs = [F.max("t").alias("t"), F.max("w").alias("w"), F.max("f").alias("f")]
    picked = u.groupBy(*keys).agg(*aggs) if keys else u.agg(*aggs)
    e = F.coalesce(F.col("t.e"), F.lit(0).cast("bigint"))
    b = F.coalesce(F.col("t.bots"), F.lit(0).cast("bigint"))
    return picked.select(
        *keys,
        F.col("t.ws").alias("latest_window_start"),
        F.col("t.we").alias("latest_window_end"),
        e.alias("latest_edit_count"),
        b.alias("latest_bot_edit_count"),
        human_edit_count(e, b).alias("latest_human_edit_count"),
        bot_percentage(e, b).alias("latest_bot_percentage"),
        F.coalesce(F.col("t.b"), F.col("w.b")).alias("latest_batch_written_at"),
        F.col("w.k").alias("top_wiki"),
        F.coalesce(F.col("w.e"), F.lit(0).cast("bigint")).alias("top_wiki_edit_count"),
        F.col("f.k").alias("top_project_family"),
        F.coalesce(F.col("f.e"), F.lit(0).cast("bigint")).alias("top_project_family_edit_count"),
    )


def latest_type() -> str:
    """Type of the summary's latest-row pick."""
    return "struct<b:timestamp,o:bigint,e:bigint,bots:bigint,ws:timestamp,we:timestamp>"


def top_w_type() -> str:
    """Type of the summary's top-key pick."""
    return "struct<b:timestamp,e:bigint,k:string>"
