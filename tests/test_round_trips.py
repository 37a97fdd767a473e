"""Queries without expected-result SQL, checked by round trips and properties."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from changefeed.operators import contract
from changefeed.plans import feed_jobs, topic_jobs
from changefeed.schemas import CONTRACT_FIELDS
from tests.conftest import data_dir
from tests.compare import multiset


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def d(request):
    return data_dir(request.param)


def test_stream_source_delivers_every_record_once(spark, d):
    got = topic_jobs.stream_source(spark, d)
    want = spark.read.parquet(f"{d}/topic_records.parquet").select("topic", "partition", "offset", "key", "value")
    assert multiset(got.collect()) == multiset(want.collect())


def test_lookup_dedup_keeps_one_stored_row_per_wiki(spark, d):
    raw = pq.read_table(f"{d}/wiki_lookup.parquet").to_pylist()
    rows = {tuple(r.values()) for r in raw}
    got = topic_jobs.lookup_dedup(spark, d).collect()
    assert len(got) == len({r["wiki"] for r in raw})
    assert all(tuple(r) in rows for r in got)


def test_enrichment_keeps_events_and_uses_lookup(spark, d):
    raw = pq.read_table(f"{d}/wiki_lookup.parquet").to_pylist()
    by_wiki = {}
    for r in raw:
        by_wiki.setdefault(r["wiki"], set()).add((r["project_family"], r["language"], r["region"]))
    enriched = topic_jobs.enrich_lookup(spark, d).collect()
    assert len(enriched) == topic_jobs.accepted(spark, d).count()
    for r in enriched:
        options = by_wiki.get(r.wiki)
        if options is None:
            assert (r.project_family, r.language, r.region) == ("Other", "unknown", "unknown")
        else:
            filled = {(f if f is not None else "Other", lang if lang is not None else "unknown",
                       reg if reg is not None else "unknown") for f, lang, reg in options}
            assert (r.project_family, r.language, r.region) in filled


def test_keyed_messages_parse_back_to_the_normalised_rows(spark, d):
    sink = {r.line_id: r for r in feed_jobs.keyed_json_sink(spark, d).collect()}
    norm = {r.line_id: r for r in feed_jobs.normalize_events(spark, d).collect()}
    assert set(sink) == set(norm)
    for lid, r in sink.items():
        msg = json.loads(r.value)
        assert list(msg) == CONTRACT_FIELDS
        assert tuple(msg[f] for f in CONTRACT_FIELDS) == tuple(norm[lid][f] for f in CONTRACT_FIELDS)
        assert r.key == norm[lid].wiki


def test_feed_to_topic_parses_as_contract(spark, d):
    topic = feed_jobs.feed_to_topic(spark, d)
    parsed = contract.parse_contract(topic).select("offset", *CONTRACT_FIELDS)
    norm = feed_jobs.normalize_events(spark, d).withColumnRenamed("line_id", "offset")
    assert multiset(parsed.collect()) == multiset(norm.select("offset", *CONTRACT_FIELDS).collect())
    assert topic.where(F.col("partition").isNull() | (F.col("partition") < 0)).count() == 0
