"""Search against plain scoring of every pair, and the sharing plan's completeness."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from changefeed.llm import lexical_search
from changefeed.llm.lexical_search import plan_sharing, search


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, count):
    held = [(d, Counter(terms(t))) for d, t, *_ in docs]
    n, length = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    df = Counter(w for _, c in held for w in c)
    out = []
    for item, text, *_ in items:
        scored = []
        for d, c in held:
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * (10 + 90 * c.total() * n // length))) for w in set(terms(text)) if w in c)
            if score > 0:
                scored.append((-score, d is None, d))
        out += [(item, k + 1, d, -s) for k, (s, _, d) in enumerate(sorted(scored)[:count])]
    return sorted(out, key=str)


def corpus():
    """Made-up texts with common and rare words, ties, repeated rows, other scripts, no text and one very long text."""
    r = np.random.default_rng(5)
    words = [f"w{i}" for i in range(300)]
    text = lambda n: " ".join(words[int(i)] for i in np.minimum(r.zipf(1.3, n), 300) - 1)
    docs = [(i, text(int(r.integers(1, 80))), "x") for i in range(300)] + [(i, "tie W7-w9 é中", "x") for i in range(900, 880, -1)]
    docs += [(5, "w250 again", "y"), (5, "w250 again", "y"), (None, "w250 again", None), (7000, None, "z"), (7001, "", "z"), (7002, "w250 " * 40_000, "z"), (7003, "...", "z")]
    items = [(k, text(40), None) for k in range(25)] + [(30, "TIE é中", 1), (31, None, 1), (32, "nowhere", 1), (33, "w250 w250", 1), (33, "w250", 1)]
    return docs, items


@pytest.mark.parametrize("chars", [4_000_000, 900])
def test_matches_plain_scores(spark, monkeypatch, chars):
    monkeypatch.setattr(lexical_search, "PASS_CHARS", chars)
    monkeypatch.setattr(lexical_search, "SUMS", 9000)
    docs, items = corpus()
    got = search(spark, spark.createDataFrame(docs, "doc_id long, text string, score string").repartition(4), spark.createDataFrame(items, "item_id long, text string, rank int"))
    assert sorted(map(tuple, got.collect()), key=str) == expected(docs, items, 10)


def test_plan_covers_every_term_once():
    r = np.random.default_rng(2)
    queries = [set(r.integers(0, 40, 12).tolist()) for _ in range(30)] + [set()]
    number = {t: i for i, t in enumerate(sorted(set().union(*queries)))}
    queries = [{number[t] for t in q} for q in queries]
    plan = plan_sharing(queries)
    below = [[t for t in range(len(number)) if plan.of_term[t] == leaf] for leaf in range(plan.leaves)]
    for a, b in plan.pairs:
        below.append(below[a] + below[b])
    assert [sorted(t for node in nodes for t in below[node]) for nodes in plan.queries] == [sorted(q) for q in queries]
    assert len(plan.pairs) + sum(map(len, plan.queries)) < sum(map(len, queries))


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search(spark, docs, items).count() == 0
    assert search(spark, spark.createDataFrame([(1, "a")], docs.schema), items.limit(0)).count() == 0
