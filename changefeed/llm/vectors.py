"""Embedding tables as numpy blocks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefeed.llm.staging import staged


def usable_vectors(spark: SparkSession, embeddings: DataFrame, name: str) -> DataFrame:
    """(row, vec_id, embedding) with a number for each row; embedding is null where no cosine exists.

    Floats stay floats, at half the size; other numbers become doubles.
    That is for null, empty and zero vectors and null or non-finite components.
    Vectors of different lengths have no cosine either: see ``by_length``.
    """
    kind = "array<float>" if embeddings.schema["embedding"].dataType.simpleString() == "array<float>" else "array<double>"
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast(kind).alias("embedding"))
    good = F.expr("forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('Infinity')) and exists(embedding, x -> x <> 0)")
    return staged(spark, rows.select(F.monotonically_increasing_id().alias("row"), "vec_id", F.when(good, F.col("embedding")).alias("embedding")), name)


def by_length(batches: Iterator[pa.RecordBatch], column: str = "embedding") -> Iterator[tuple[int, pa.RecordBatch]]:
    """The rows of ``batches`` in parts whose vectors have one length, with that length."""
    for batch in batches:
        lengths = pc.list_value_length(batch.column(column)).to_numpy(zero_copy_only=False)
        for n in np.unique(lengths):
            yield int(n), batch if (lengths == n).all() else batch.filter(pa.array(lengths == n))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A list column without nulls as one matrix of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(float, copy=False).reshape(len(column), -1)


def unit(x: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, safely for very large and very small components."""
    x = x / np.abs(x).max(axis=1, keepdims=True, initial=1e-300)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))
