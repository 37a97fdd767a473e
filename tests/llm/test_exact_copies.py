"""Exact copies against plain grouping, and the fingerprint code's round trip."""

import hashlib
import re

import numpy as np
import pytest

from changefeed.llm import exact_copies
from changefeed.llm.exact_copies import decode_gaps, encode_gaps, group_copies

SCHEMA = "doc_id long, text string, part string, marks int"


@pytest.mark.parametrize("values", [[], [0], [0, 1, 2, 3], [5, 6, 1 << 40], sorted(np.random.default_rng(1).integers(0, 1 << 30, 5000).tolist())])
def test_gaps_round_trip(values):
    values = np.array(values, np.int64)
    assert decode_gaps(len(values), *encode_gaps(values)).tolist() == values.tolist()


def expected(rows):
    groups = {}
    for d, t, *_ in rows:
        groups.setdefault(re.sub("[\x20\x09-\x0d]+", " ", t or ""), []).append(d)
    out = []
    for text, ids in groups.items():
        ids.sort(key=lambda d: (d is None, d))
        out += [(d, ids[0], len(ids), i == 0, hashlib.sha256(text.encode()).hexdigest()) for i, d in enumerate(ids)]
    return sorted(out, key=str)


@pytest.mark.parametrize("spare", [8, -5])
def test_matches_plain_groups(spark, monkeypatch, spare):
    monkeypatch.setattr(exact_copies, "SPARE", spare)  # few bits: unlike texts share fingerprints
    # Made-up texts: a third are one text, others differ in white space only, some are odd, long or without id.
    texts = ["a b", "a\t\n b", " a b", "a\xa0b", "", None, " ", "\r\n", "é", "x" * 300_000, "x" * 300_000 + " "]
    rows = [(i * 7 % 400, "hot text " + " " * (i % 3) + "here" if i % 3 else f"text {i // 2}", "p", None) for i in range(400)]
    rows += [(1000 + i, t, None, 1) for i, t in enumerate(texts * 2)] + [(1, "twice", "", 0), (1, "twice", "", 0), (None, "a b", "", 0), (None, "no id", "", 0), (-5, "é", "", 0)]
    got = group_copies(spark, spark.createDataFrame(rows, SCHEMA).repartition(6))
    assert sorted(map(tuple, got.collect()), key=str) == expected(rows)


def test_empty_table(spark):
    assert group_copies(spark, spark.createDataFrame([], SCHEMA)).count() == 0
