"""Enrichment of events from the wiki lookup dimension.

Spark plans the join by the lookup's size in bytes
(``spark.sql.autoBroadcastJoinThreshold``), in a stream anew for every
micro-batch: a small lookup is broadcast, one above the threshold is joined
by a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changefeed import config
from changefeed.functions.loose_json import ustrip


def lookup_dedup(lookup: DataFrame) -> DataFrame:
    """One row per exact wiki value (nulls form one group).

    Of differing rows the least ``(project_family, language, region)`` is
    kept, so the choice is deterministic and the join cannot multiply events.
    It is an aggregate, computed with a partial map-side step.
    """
    best = F.min(F.struct("project_family", "language", "region")).alias("best")
    return lookup.groupBy("wiki").agg(best).select("wiki", "best.*")


def enrich_lookup(events: DataFrame, lookup: DataFrame, *, dedup: bool = True, spread: int = 1) -> DataFrame:
    """Left-joins events to the lookup on exact ``wiki`` and fills defaults.

    ``dedup=False`` is for a lookup already reduced to one row per wiki.

    ``spread`` is for streams with a lookup above the broadcast threshold, where
    all events of a wiki would meet in one task: each wiki's events are dealt to
    that many groups by their event time, and each lookup row is copied to all of
    them.  Batch counts need none; see ``family_counts``.
    """
    side = lookup_dedup(lookup) if dedup else lookup
    if spread == 1:
        return enrichment_defaults(events.join(side, on="wiki", how="left"))
    dealt = events.withColumn("_share", F.pmod(F.xxhash64("event_ts"), F.lit(spread)).cast("int"))
    copies = side.withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
    return enrichment_defaults(dealt.join(copies, on=["wiki", "_share"], how="left").drop("_share"))


def enrichment_defaults(joined: DataFrame) -> DataFrame:
    """A null family becomes ``Other``; null language and region ``unknown``.
    Empty text stays empty."""
    return (
        joined.withColumn("project_family", F.coalesce("project_family", F.lit(config.DEFAULT_FAMILY)))
        .withColumn("language", F.coalesce("language", F.lit(config.DEFAULT_LANGUAGE)))
        .withColumn("region", F.coalesce("region", F.lit(config.DEFAULT_REGION)))
    )


def unmatched_events(events: DataFrame, lookup: DataFrame) -> DataFrame:
    """Events whose wiki equals no lookup wiki, with the enrichment defaults."""
    keys = lookup.select("wiki").distinct()
    return enrichment_defaults(
        events.join(keys, on="wiki", how="left_anti")
        .withColumn("project_family", F.lit(None).cast("string"))
        .withColumn("language", F.lit(None).cast("string"))
        .withColumn("region", F.lit(None).cast("string"))
    )


def unmapped_wikis(events: DataFrame, lookup: DataFrame) -> DataFrame:
    """Wikis whose events count under the default family because no lookup row gives them one.

    Returns wiki, edit_count, last_event_at and similar_wiki: the mapped lookup
    wiki that differs only in case or surrounding white space, if any.  An
    empty family maps a wiki too.  Both joins see one row per wiki.
    """
    mapped = lookup.filter("wiki is not null and project_family is not null").select("wiki").distinct()
    traffic = events.groupBy("wiki").agg(F.count("*").alias("edit_count"), F.max("event_ts").alias("last_event_at"))
    plain = F.lower(ustrip(F.col("wiki")))
    likely = mapped.groupBy(plain.alias("_plain")).agg(F.min("wiki").alias("similar_wiki"))
    return (traffic.join(mapped, "wiki", "left_anti").withColumn("_plain", plain).join(likely, "_plain", "left")
            .select("wiki", "edit_count", "last_event_at", "similar_wiki"))
