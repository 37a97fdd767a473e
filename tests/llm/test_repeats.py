"""Repeat removal against a direct count of every window, and the suffix array against plain sorting."""

import hashlib
from collections import Counter

import numpy as np
import pytest

from changefeed.llm import repeats
from changefeed.llm.suffix_array import suffix_array

SCHEMA = "doc_id long, text string, at string, core string"


def expected(rows, window):
    texts = [(r[1] or "").encode() for r in rows]
    seen = Counter(t[i : i + window] for t in texts for i in range(len(t) - window + 1))
    out = []
    for row, t in zip(rows, texts):
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - window + 1):
            if seen[t[i : i + window]] > 1:
                gone[i : i + window] = True
        kept = bytes(b for b, g in zip(t, gone) if not g)
        out.append((row[0], len(t), int(gone.sum()), int((gone[:-1] > np.r_[False, gone[:-2]]).sum()) if len(t) else 0, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def corpus(seed):
    """Made-up texts: random words, shared passages, repeats inside a document, copies and odd rows."""
    r = np.random.default_rng(seed)
    words = lambda n: " ".join("".join(r.choice(list("abcdé"), r.integers(1, 8))) for _ in range(n))
    shared = [words(n) for n in (20, 30, 60)]
    texts = [words(5) + shared[i % 3] + words(i) + shared[(i * 7) % 3][i:] for i in range(40)]
    texts += [texts[3]] * 3 + ["a" * 300, "a" * 61 + "b", "ab" * 90, shared[0], "", None, "x", words(100) * 2]
    return [(i, t, "x", None) for i, t in enumerate(texts)] + [(3, texts[3], "x", None), (3, "other", "x", None), (None, texts[5] + "!", None, None), (None, "new " + texts[9][9:], None, None)]


@pytest.mark.parametrize("window, group_rows", [(40, 2000), (64, 2000), (64, 4)])
def test_matches_a_count_of_all_windows(spark, monkeypatch, window, group_rows):
    monkeypatch.setattr(repeats, "GROUP_ROWS", group_rows)
    rows = corpus(window)
    got = repeats.remove_repeats(spark, spark.createDataFrame(rows, SCHEMA).repartition(3), window).drop("kept", "row").collect()
    assert sorted(map(tuple, got), key=str) == expected(rows, window)


def test_empty_table(spark):
    assert repeats.remove_repeats(spark, spark.createDataFrame([], SCHEMA)).count() == 0


def test_suffix_array_sorts_suffixes():
    r = np.random.default_rng(0)
    for _ in range(500):
        x = r.integers(0, r.integers(1, 5), r.integers(0, 40))
        assert suffix_array(x).tolist() == sorted(range(len(x)), key=lambda i: x[i:].tolist())
