"""Resampling against a plain computation of every score."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from changefeed.llm.resampling import resample

SCHEMA = "doc_id long, text string, score string, part int"


def features(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def expected(docs, target, percent, longest, least):
    bucket = lambda f: zlib.crc32(f.encode()) % 10000
    s = Counter(bucket(f) for d in docs for f in features(d[1], longest)[1])
    t = Counter(bucket(f) for (x,) in target for f in features(x, longest)[1])
    n_s, n_t = sum(s.values()), sum(t.values())
    rows = []
    for d, text, *_ in docs:
        n, found = features(text, longest)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (n_s + 10000) / ((s[b] + 1) * (n_t + 10000)))) for b in map(bucket, found))
        h = int(hashlib.sha256(f"2024:{'' if d is None else d}".encode()).hexdigest()[:8], 16)
        rows.append((d, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n))
    able = sorted((r for r in rows if r[4] >= least), key=lambda r: (-r[3], r[0] is None, r[0]))
    drawn = percent * len(able) // 100
    out = [r[:4] + (k + 1 if k < drawn else None,) for k, r in enumerate(able)]
    return sorted(out + [r[:4] + (None,) for r in rows if r[4] < least], key=str)


@pytest.mark.parametrize("longest, least, percent", [(1, 3, 40), (3, 0, 100)])
def test_matches_plain_scores(spark, longest, least, percent):
    # Made-up texts: odd scripts and separators, ties by repeated rows, no text, no id, one very long text.
    texts = ["The cat sat", "the CAT_sat on9 the mat", "É è-é été x1", "", None, "\x00 \x7f a b c", "中文 字 words", "word " * 50_000, "alpha beta gamma delta"]
    docs = [(i, texts[i % len(texts)], "x", None) for i in range(60)] + [(3, texts[0], "x", 1), (3, texts[0], "x", 1), (None, texts[1], None, 2)]
    target = [("the cat and the mat",), (None,), ("beta gamma",)]
    got = resample(spark, spark.createDataFrame(docs, SCHEMA).repartition(5), spark.createDataFrame(target, "text string"), percent, longest, least)
    assert sorted(map(tuple, got.collect()), key=str) == expected(docs, target, percent, longest, least)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert resample(spark, none, none).count() == 0
    assert resample(spark, spark.createDataFrame([(1, "a b", "", 1)], SCHEMA), none, least_words=1, percent=100).first()["rank"] == 1
