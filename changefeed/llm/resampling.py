"""Documents drawn so that their words resemble those of a target corpus.

Words and their n-grams are hashed into a fixed number of buckets and counted
over both corpora.  A bucket's gain is the log ratio of its shares; a document's
weight sums the gains of its features (Xie et al., 2023, "Data selection for
language models via importance resampling").  Adding Gumbel noise to the
weights and keeping the highest sums draws without replacement in proportion
to the weights' exponentials.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefeed.llm.staging import staged
from changefeed.llm.words import split_words, text_bytes

BUCKETS = 10_000


def feature_hashes(words: list[bytes], longest: int) -> Iterator[int]:
    """crc32 of every run of 1 to ``longest`` words joined by spaces; each run's hash extends that of the run before it."""
    hashes = [crc32(w) for w in words]
    yield from hashes
    for n in range(1, longest):
        hashes = [crc32(w, crc32(b" ", h)) for h, w in zip(hashes, words[n:])]
        yield from hashes


def _count_buckets(longest: int, buckets: int):
    """One row per task with the counts of all its features by bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            found: Counter[int] = Counter()
            for text in text_bytes(batch):
                found.update(feature_hashes(split_words(text), longest))
            np.add.at(counts, np.fromiter(found, np.int64) % buckets, np.fromiter(found.values(), np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(range(buckets), pa.int32()), pa.array(counts)], names=["bucket", "n"])
    return run


def bucket_counts(texts: DataFrame, longest: int, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket."""
    rows = texts.select("text").mapInArrow(_count_buckets(longest, buckets), "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(buckets, np.int64)
    for r in rows:
        counts[r["bucket"]] = r["n"]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in ``target`` to that in ``source``, rounded down."""
    s, t, n = float(source.sum()), float(target.sum()), len(source)
    return np.array([math.floor(1000 * math.log((float(b) + 1) * (s + n) / ((float(a) + 1) * (t + n)))) for a, b in zip(source.tolist(), target.tolist())], np.int64)


def gumbel_noise(doc_id: int | None, seed: int) -> int:
    """Thousandths of a Gumbel variate that depends only on the id and the seed, rounded down."""
    h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def _score(gains, longest: int, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = gains.value
        for batch in batches:
            words, features, weights, scores = [], [], [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), text_bytes(batch)):
                found = split_words(text)
                hashes = np.fromiter(feature_hashes(found, longest), np.int64)
                words.append(len(found))
                features.append(len(hashes))
                weights.append(int(table[hashes % len(table)].sum()))
                scores.append(weights[-1] + gumbel_noise(doc_id, seed))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in (words, features, weights, scores))],
                                             names=["doc_id", "n_words", "n_features", "weight", "score"])
    return run


def resample(spark: SparkSession, documents: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, least_words: int = 20, seed: int = 2024) -> DataFrame:
    """Draws ``percent`` of the documents with at least ``least_words`` words, by likeness to ``target``.

    Features are runs of 1 to ``longest`` words.  Returns one row per document:
    doc_id, n_features, weight, score (weight plus noise) and rank, which numbers
    the drawn documents from 1 by falling score, ties by rising doc_id, and is null
    for the others.  A null text has no words and is never drawn unless
    ``least_words`` is 0; rows that repeat an id share its noise and are ranked
    each; a null id comes after others of its score; an empty target or table is
    allowed; columns other than doc_id and text are ignored.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    gains = spark.sparkContext.broadcast(bucket_gains(bucket_counts(docs, longest), bucket_counts(target, longest)))
    scored = docs.mapInArrow(_score(gains, longest, seed), "doc_id long, n_words long, n_features long, weight long, score long")
    scored = staged(spark, scored, "scored")  # the sort below reads it twice
    # Sorted by ranges over all tasks; a row's place is its place in its part plus the size of the parts before.
    order = [F.col("drawable").desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    ordered = scored.withColumn("drawable", F.col("n_words") >= least_words).orderBy(*order)
    placed = staged(spark, ordered.withColumns({"part": F.spark_partition_id(), "place": F.monotonically_increasing_id()}), "ranked")
    sizes = placed.groupBy("part").agg(F.count("*").alias("n"), F.min("place").alias("first"), F.count_if("drawable").alias("drawable")).orderBy("part").collect()
    drawn = percent * sum(r["drawable"] for r in sizes) // 100
    before, shifts = 0, []
    for r in sizes:
        if before < drawn:  # later parts hold nothing that is drawn
            shifts.append((r["part"], before + 1 - r["first"]))
        before += r["n"]
    shift = F.broadcast(spark.createDataFrame(shifts, "part int, shift long"))  # one row per part
    rank = F.col("place") + F.col("shift")
    return placed.join(shift, "part", "left").select("doc_id", "n_features", "weight", "score", F.when(F.col("drawable") & (rank <= drawn), rank).alias("rank"))
