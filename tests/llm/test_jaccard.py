"""Shingle similarity groups against a comparison of all pairs."""

import re

import numpy as np
import pytest

from changefeed.llm.jaccard import similar_groups

SCHEMA = "doc_id long, text string, key long, n string, shingle string"


def expected(rows, width, percent):
    sets = []
    for _, t, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
    ids = [r[0] for r in rows]
    group = list(range(len(rows)))
    for i, x in enumerate(sets):
        for j in range(i):
            if x and 100 * len(x & sets[j]) >= percent * len(x | sets[j]) and group[i] != group[j]:
                group = [group[i] if g == group[j] else g for g in group]
    return sorted((ids[i], len(s), min(ids[j] for j in range(len(rows)) if group[j] == group[i])) for i, s in enumerate(sets))


def corpus(seed):
    """Made-up texts: chains of edits, a large group of near copies, a line that most texts share, and odd rows."""
    r = np.random.default_rng(seed)
    words = lambda n: [f"w{i}" for i in r.integers(0, 3000, n)]
    line = words(12)
    texts = []
    for g in range(12):
        base = words(int(r.integers(3, 150))) + (line if g % 3 else [])
        for _ in range(40 if g == 0 else 6):
            edited = list(base)
            for i in r.integers(0, len(base), int(r.integers(0, 1 + len(base) // 25))):
                edited[i] = f"e{r.integers(0, 10**6)}"
            texts.append(" ".join(edited))
            if r.random() < 0.3:
                base = edited
    texts += [" ".join(line)] * 2 + ["One two", "one\ttwo", "two one", "a", "A", "", " \n", None, "É x y z", "é x y z", texts[0]]
    return [(int(i), t, 0, "x", None) for i, t in zip(r.permutation(len(texts)) * 3, texts)]


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_matches_all_pairs(spark, width, percent):
    rows = corpus(width)
    got = similar_groups(spark, spark.createDataFrame(rows, SCHEMA).repartition(3), width, percent)
    assert sorted(tuple(r)[:3] for r in got.collect()) == expected(rows, width, percent)


def test_repeated_and_missing_ids(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (1, "x y z"), (None, "x y z"), (None, "q")]
    got = similar_groups(spark, spark.createDataFrame(rows, "doc_id long, text string"), 3, 90).drop("text_key")
    want = [(1, 2, 1), (1, 2, 1), (1, 1, 1), (None, 1, 1), (None, 1, None)]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_empty_table(spark):
    assert similar_groups(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0
