"""The corpus pipeline over made-up documents with planted cases, and held-out accuracy of the toxicity model."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from changefeed.llm import severity
from tests.conftest import data_dir

INSULTS = ["zorgle", "blarg", "snivelt", "quorp"]  # made up for the test


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents: insults, copies, near copies, a shared passage, contacts and odd rows."""
    r = np.random.default_rng(4)
    words = lambda n: " ".join(f"word{i}" for i in r.integers(0, 5000, n))
    passage, base = words(60), words(200)
    texts = {i: words(int(r.integers(20, 300))) for i in range(300)}
    for i in range(0, 300, 6):
        texts[i] = " ".join(w if k % 9 else str(r.choice(INSULTS)) for k, w in enumerate(texts[i].split()))
    texts |= {301: base, 303: base, 305: base + " tail", 307: words(50) + " " + passage + " " + words(40), 309: words(30) + " " + passage + " " + words(9), 311: "write to me.too@mail.example.com now " + words(20), 313: "", 315: None}
    rows = [(i, t, "en", "s", len(t or "")) for i, t in texts.items()] + [(301, base, "en", "s", 1)]
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1, int(i % 6 == 0)) for i in range(200)] + [(None, 1, 1), (5, 1, None), (7, 1, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_take_effect(spark, folder):
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet").cache(), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder).cache()
        assert out.dtypes == docs.dtypes
        kept.append({r["doc_id"]: r["text"] for r in out.collect()})
        docs = out
    assert kept[0].keys() == {i for i in range(316) if i % 6 or i > 300} - {300, *range(302, 316, 2)}
    assert kept[0].keys() - kept[1].keys() == {303, 305}
    assert kept[1].keys() == kept[2].keys()
    assert {i for i in kept[2] if kept[2][i] != (kept[1][i] or "")} == {307, 309}
    assert kept[3][311].startswith("write to <EMAIL> now ")
    packed = corpus_pipeline.pack(spark, docs, folder)
    assert {r["doc_id"] for r in packed.collect()} == kept[3].keys()


def test_unrelated_documents_stay_whatever_their_ids(spark):
    """Made-up texts without an id, and unrelated ones under one id."""
    a, b, c, d, e = (" ".join(f"{name}{i}" for i in range(40)) for name in "abcde")
    rows = [(None, a), (None, b), (None, b), (None, b + " tail"), (7, c), (7, d), (7, d), (8, d), (9, e), (None, e), (None, ""), (None, ""), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [tuple(r) for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()]
    assert len(kept) == 8
    assert {(i, t) for i, t in kept if t not in (b, b + " tail")} == {(None, a), (7, c), (7, d), (9, e), (None, ""), (5, None)}
    assert sum(t in (b, b + " tail") for _, t in kept) == 1


def test_whole_run_and_empty_table(spark, folder, tmp_path):
    assert corpus_pipeline.run(spark, folder).count() > 0
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_held_out_toxicity(spark):
    tables = [spark.read.parquet(data_dir("sf0.1") + f"/{t}.parquet") for t in ("documents", "labels")]
    test = F.expr("doc_id % 4 = 0")
    model = severity.train(tables[0], tables[1].filter(~test))
    rows = severity.score(spark, tables[0].filter(test).withColumn("severity", F.lit("x")), model).join(tables[1], "doc_id").collect()
    toxic = [r["is_toxic"] for r in rows if r["toxic"]]
    clean = [r["is_toxic"] for r in rows if not r["toxic"]]
    assert np.mean(toxic) > 0.75 and np.mean(clean) < 0.01
    assert np.mean([r["severity"] for r in rows if r["toxic"]]) > 10 * np.mean([r["severity"] for r in rows if not r["toxic"]])


def test_toxic_words_late_in_a_long_text_are_learnt(spark):
    """Made-up texts whose insults come after more than 100,000 clean characters."""
    r = np.random.default_rng(8)
    words = lambda n: " ".join(f"word{i}" for i in r.integers(0, 300, n))
    texts = [(i, words(12_000) + (" " + " ".join(r.choice(INSULTS, 3000)) if i % 3 == 0 else "")) for i in range(60)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(4)
    model = severity.train(docs.filter("doc_id < 45"), spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(45)], "doc_id long, toxic int"))
    assert {r["doc_id"] for r in severity.score(spark, docs.filter("doc_id >= 45"), model).collect() if r["is_toxic"]} == {45, 48, 51, 54, 57}


def test_columns_named_like_the_operators_own_pass_through(spark, folder):
    names = ["email", "phone", "base", "found", "kept_key", "row", "others", "is_toxic", "severity", "text_key", "a.b"]
    docs = spark.read.parquet(f"{folder}/documents.parquet").filter("doc_id in (1, 5, 311)")
    docs = docs.withColumns({n: F.concat(F.lit(n), "doc_id") for n in names}).cache()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.dtypes == docs.dtypes
        assert sorted(tuple(r)[5:] for r in out.collect()) == sorted(tuple(r)[5:] for r in docs.collect())
    docs.unpersist()
