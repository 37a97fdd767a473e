"""Severity of toxic language by cumulative-link ordinal regression.

Severity is a grade from 0 (clean) up.  All grades share one weight per text
feature and each has its own threshold: P(grade > j) is
sigmoid(score - threshold j).  The model is fitted on a bounded sample of
labelled documents; every document is then scored where it lies.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changefeed.llm.hashing import chunks, word_edges

FEATURES = 1 << 16
STEM_BYTES = 4
#: Most labelled documents that the model is fitted on.
SAMPLE_DOCS = 8_000
#: Toxic documents are graded 1 to TOXIC_GRADES by how dense their toxic vocabulary is.
TOXIC_GRADES = 3
#: Probability of a grade above 0 from which a document counts as toxic; below one half, as toxic documents are rare.
TOXIC_FROM = 0.3


@dataclass(frozen=True)
class SeverityModel:
    """Feature weights and the rising thresholds between neighbouring grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, score: np.ndarray) -> np.ndarray:
        """P(grade > j) for each score and threshold j."""
        return _sigmoid(score[:, None] - self.thresholds)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def _sums(by: np.ndarray, size: int, value: np.ndarray, table: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sums of ``value * table[at]`` by ``by``, in pieces, which bounds the memory for what is in between."""
    out, table = np.zeros(size), table.astype(np.float32)
    for a in range(0, len(by), 1 << 18):
        part = slice(a, a + (1 << 18))
        out += np.bincount(by[part], value[part] * table[at[part]], size)
    return out


def text_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, feature, value) of the texts' words and word beginnings; a value is the root of the feature's share."""
    hashes, starts, ends, bounds = word_edges(texts)
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    both = np.concatenate([hashes.of(starts, ends), ~hashes.of(starts, np.minimum(starts + STEM_BYTES, ends))])
    found, times = np.unique(np.tile(text, 2) * FEATURES + (both >> np.uint64(48)).astype(np.int64), return_counts=True)
    text = found // FEATURES
    return text, found % FEATURES, np.sqrt(times / np.diff(bounds)[text])


def toxic_grades(text: np.ndarray, feature: np.ndarray, value: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Grades for documents labelled only toxic or not: toxic ones fall into thirds by density of toxic-typical features."""
    clean = np.bincount(feature[~toxic[text]], minlength=FEATURES) / max(1, (~toxic).sum())
    bad = np.bincount(feature[toxic[text]], minlength=FEATURES) / max(1, toxic.sum())
    typical = (bad > 0.02) & (bad > 10 * clean)
    density = np.bincount(text, value**2 * typical[feature], len(toxic))
    cuts = np.quantile(density[toxic], np.arange(1, TOXIC_GRADES) / TOXIC_GRADES) if toxic.any() else []
    return np.where(toxic, 1 + np.searchsorted(cuts, density, side="left"), 0)


def fit_severity(text: np.ndarray, feature: np.ndarray, value: np.ndarray, grade: np.ndarray, steps: int = 150) -> SeverityModel:
    """Maximum likelihood with a light penalty on the weights, by adaptive gradient steps.

    Features count by how much more often they occur in documents above grade 0 (their log odds).
    """
    bad = grade > 0
    odds = np.log((np.bincount(feature[bad[text]], minlength=FEATURES) + 0.5) / (bad.sum() + 1)) - np.log(
        (np.bincount(feature[~bad[text]], minlength=FEATURES) + 0.5) / ((~bad).sum() + 1))
    seen = np.bincount(feature, minlength=FEATURES) >= 3
    odds = np.where(seen, odds, 0.0)
    value = value * odds.astype(np.float32)[feature]
    n, top = len(grade), max(1, int(grade.max(initial=0)))
    weights, gaps = np.zeros(FEATURES), np.r_[1.0, np.zeros(top - 1)]  # thresholds: the first, then log gaps
    first, second = np.zeros(FEATURES + top), np.zeros(FEATURES + top)
    for t in range(1, steps + 1):
        thresholds = np.cumsum(np.r_[gaps[0], np.exp(gaps[1:])])
        edge = _sigmoid(_sums(text, n, value, weights, feature)[:, None] - thresholds)
        # P(grade = g) is the difference of two neighbouring edges.
        full = np.c_[np.ones(n), edge, np.zeros(n)]
        slope = full * (1 - full)
        rows = np.arange(n)
        p = np.maximum(full[rows, grade] - full[rows, grade + 1], 1e-9)
        by_score = (slope[rows, grade] - slope[rows, grade + 1]) / p
        by_edge = np.zeros((n, top + 2))
        by_edge[rows, grade] -= slope[rows, grade] / p
        by_edge[rows, grade + 1] += slope[rows, grade + 1] / p
        by_threshold = by_edge[:, 1:-1].sum(axis=0)
        by_gap = np.cumsum(by_threshold[::-1])[::-1] * np.r_[1.0, np.exp(gaps[1:])]
        up = np.r_[_sums(feature, FEATURES, value, by_score, text), by_gap] / max(1, n)
        up[:FEATURES] -= 1e-6 * weights
        first, second = 0.9 * first + 0.1 * up, 0.99 * second + 0.01 * up**2
        step = 0.3 * first / (1 - 0.9**t) / (np.sqrt(second / (1 - 0.99**t)) + 1e-6)
        weights, gaps = weights + step[:FEATURES], gaps + step[FEATURES:]
    return SeverityModel((weights * odds).astype(np.float32), np.cumsum(np.r_[gaps[0], np.exp(gaps[1:])]))


def _sparse_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's features and their values, as bytes of 16-bit numbers and 32-bit fractions."""
    for batch in batches:
        features, values = [], []
        for _, part in chunks([t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]):
            text, feature, value = text_features(part)
            cuts = np.searchsorted(text, np.arange(1, len(part)))
            features += [f.astype(np.uint16).tobytes() for f in np.split(feature, cuts)]
            values += [v.astype(np.float32).tobytes() for v in np.split(value, cuts)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(features, pa.binary()), pa.array(values, pa.binary())], names=["doc_id", "text_key", "toxic", "features", "values"])


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One model, fitted on all rows of toxic, features and values; nothing if none is toxic."""
    toxic, texts, features, values, rows = [], [], [], [], 0
    for batch in batches:
        toxic.append(batch.column("toxic").to_numpy(zero_copy_only=False).astype(bool))
        for f, v in zip(batch.column("features"), batch.column("values")):
            features.append(np.frombuffer(f.as_py(), np.uint16))
            values.append(np.frombuffer(v.as_py(), np.float32))
            texts.append(np.full(len(features[-1]), rows, np.int32))
            rows += 1
    if not any(t.any() for t in toxic):
        return
    toxic, text, feature, value = map(np.concatenate, (toxic, texts, features, values))
    del texts, features, values
    feature = feature.astype(np.int32)
    model = fit_severity(text, feature, value, toxic_grades(text, feature, value, toxic))
    yield pa.RecordBatch.from_arrays([pa.array([model.weights.tobytes()], pa.binary()), pa.array([model.thresholds.tolist()])], names=["weights", "thresholds"])


def train(documents: DataFrame, labels: DataFrame) -> SeverityModel:
    """Fits on the whole texts of at most ``SAMPLE_DOCS`` labelled documents, chosen by a hash of their id.

    Tasks turn the texts into sparse features, of which a text has at most
    ``FEATURES``, and one task fits the model on this bounded sample; only the
    weights and thresholds reach the driver.

    ``labels`` has doc_id and toxic (0 or 1); rows without a label are left out.
    Without any labels every document scores as clean.
    """
    chosen = (labels.filter("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCS))
    chosen = F.broadcast(chosen.select("doc_id", F.expr("toxic > 0").alias("toxic")))  # two small columns of at most SAMPLE_DOCS rows
    texts = documents.join(chosen, "doc_id").select(F.col("doc_id").cast("string").alias("doc_id"), F.xxhash64("text").alias("text_key"), "toxic", "text")
    sample = (texts.mapInArrow(_sparse_features, "doc_id string, text_key long, toxic boolean, features binary, values binary")
              .orderBy(F.xxhash64("doc_id"), "text_key").limit(SAMPLE_DOCS).select("toxic", "features", "values"))
    fitted = sample.coalesce(1).mapInArrow(_fit, "weights binary, thresholds array<double>").first()
    if fitted is None:
        return SeverityModel(np.zeros(FEATURES, np.float32), np.full(1, 60.0))
    return SeverityModel(np.frombuffer(fitted["weights"], np.float32), np.array(fitted["thresholds"]))


def score(spark: SparkSession, documents: DataFrame, model: SeverityModel) -> DataFrame:
    """``documents`` with severity (expected grade), severity_grade (likeliest side of each threshold) and is_toxic.

    A document is toxic if a grade above 0 has a probability over TOXIC_FROM.
    Null and blank texts are clean.  Columns of ``documents`` with these names are replaced.
    """
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            scores = []
            for _, part in chunks([t or b"" for t in batch.column(text_at).cast(pa.binary()).to_pylist()]):
                text, feature, value = text_features(part)
                scores.append(np.bincount(text, value * model.weights[feature], len(part)))
            above = model.above(np.concatenate([np.zeros(0), *scores]))
            columns = [*batch.columns, pa.array(above.sum(axis=1)), pa.array((above > 0.5).sum(axis=1).astype(np.int32)), pa.array(above[:, 0] > TOXIC_FROM)]
            yield pa.RecordBatch.from_arrays(columns, schema=pa.schema([*batch.schema, ("severity", pa.float64()), ("severity_grade", pa.int32()), ("is_toxic", pa.bool_())]))

    kept = documents.drop("severity", "severity_grade", "is_toxic")
    text_at = kept.columns.index("text")
    schema = StructType([*kept.schema]).add("severity", "double").add("severity_grade", "integer").add("is_toxic", "boolean")
    return kept.mapInArrow(run, schema)
