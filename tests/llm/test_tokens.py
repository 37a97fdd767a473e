"""Encoding against the tokenizers library, decoding round trips, and packing rules."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from changefeed.llm import bpe, encoding, packing
from tests.conftest import data_dir

#: Made-up texts with odd cases: contractions, digits, scripts, long runs, special tokens, control characters.
TEXTS = ["Hello world", "don't 'tis we'll !'s ''s 12x", "", " ", None, "<|endoftext|>a<|startoftext|> b", "İstanbul ΑΣ Σ ς É é ñ 中文 😀😀 x",
         "a" * 500, "ab" * 3000 + "!" * 70, "tab\tnew\nline\x00\x1f end", "Hello world"]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library(vocabulary):
    return Tokenizer.from_file(vocabulary)


def test_same_ids_as_the_library(vocabulary, library):
    r = np.random.default_rng(0)
    texts = [t or "" for t in TEXTS] + ["".join(r.choice(list("aelnst'rve !.é1"), r.integers(1, 60))) for _ in range(1000)]
    automaton = bpe.load(vocabulary)
    for text, ids in zip(texts, automaton.encode(texts), strict=True):
        want = library.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == want, text[:60]
        assert automaton.decode(ids) == library.decode(want, skip_special_tokens=False)


def test_documents_round_trip(spark, vocabulary, library):
    docs = spark.read.parquet(data_dir("odd") + "/documents.parquet").limit(200)
    docs = docs.select("doc_id", "text").unionByName(spark.createDataFrame([*enumerate(TEXTS)], "doc_id long, text string")).cache()
    ids = encoding.encode_documents(docs, vocabulary)
    want = sorted((str(r["doc_id"]), library.encode(r["text"] or "", add_special_tokens=False).ids) for r in docs.collect())
    assert sorted((str(r["doc_id"]), r["ids"]) for r in ids.collect()) == want
    texts = sorted((str(r["doc_id"]), r["text"]) for r in encoding.decode_ids(ids, vocabulary).collect())
    assert texts == sorted((d, library.decode(i, skip_special_tokens=False)) for d, i in want)
    docs.unpersist()


@pytest.mark.parametrize("together", [50_000, 3])
def test_packing(spark, vocabulary, library, monkeypatch, together):
    monkeypatch.setattr(packing, "RANKED_TOGETHER", together)
    docs = [(i, t) for i, t in enumerate(TEXTS)] + [(0, TEXTS[0]), (None, "x")] + [(100 + i, "word " * (i % 37)) for i in range(150)]
    got = packing.pack_documents(spark, spark.createDataFrame(docs, "doc_id long, text string").repartition(3), vocabulary, 64).collect()
    want = []
    for d, t in docs:
        ids = library.encode(t or "", add_special_tokens=False).ids + [0]
        want += [(d, k, k * 64, len(p), zlib.crc32(np.array(p, "<u4").tobytes())) for k in range(-(-len(ids) // 64)) if (p := ids[k * 64 : k * 64 + 64])]
    assert sorted((tuple(r)[:5] for r in got), key=str) == sorted(want, key=str)
    sequences = {}
    for r in got:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64
    assert len(sequences) <= sum(r["length"] for r in got) / 64 * 1.02 + 1


def test_plan_is_best_fit_decreasing():
    r = np.random.default_rng(1)
    for _ in range(200):
        sizes = r.integers(1, 31, r.integers(1, 80)).tolist()
        rooms = []
        for s in sorted(sizes, reverse=True):
            fits = [i for i, x in enumerate(rooms) if x >= s]
            if fits:
                rooms[min(fits, key=rooms.__getitem__)] -= s
            else:
                rooms.append(30 - s)
        stretches = packing.plan({s: sizes.count(s) for s in sizes}, 30)
        used = {}
        for s in stretches:
            for k in range(s.count):
                used[s.sequence + k // s.each] = used.get(s.sequence + k // s.each, 0) + s.length
        assert sorted(used.values()) == sorted(30 - x for x in rooms)


def test_empty_tables(spark, vocabulary):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(spark, none, vocabulary).count() == 0
    assert encoding.encoding_digests(none, vocabulary).count() == 0
