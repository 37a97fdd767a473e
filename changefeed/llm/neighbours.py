"""Approximate nearest neighbours by multiprobe p-stable hashing.

Each table projects unit vectors on random directions and cuts every projection
into cells.  A query visits its own bucket and those around it in order of
estimated success, nearest cell walls first (Lv et al., 2007).  Buckets rank
their members exactly and pass on a few, so candidates are never written out.
A query that meets too few rows in its buckets is compared with the whole table.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changefeed.llm.staging import staged
from changefeed.llm.vectors import by_length, matrix, unit, usable_vectors

#: Queries of one bucket that one task compares with up to four times as many of its rows, about; larger buckets are dealt to several.
BUCKET_ROWS = 20_000
#: Rows that a query has to meet in each hash table on average, for the index alone to answer it.
LEAST_MET = 2_000


class Tables:
    """``tables`` hash tables of ``width`` projections cut into cells of size ``cell``."""

    def __init__(self, dims: int, tables: int, width: int, cell: float, probes: int, seed: int = 11):
        r = np.random.default_rng(seed)
        self.directions, self.shifts = r.normal(size=(tables, dims, width)) / cell, r.uniform(size=(tables, width))
        self.steps = np.array([*product((-2, -1, 0, 1, 2), repeat=width)])
        self.probes = probes

    def _key(self, cells: np.ndarray) -> np.ndarray:
        return ((cells + 512) % 1024) @ (1024 ** np.arange(cells.shape[-1]))

    def buckets(self, x: np.ndarray) -> Iterator[np.ndarray]:
        """Each table's bucket of every vector."""
        for a, b in zip(self.directions, self.shifts):
            yield self._key(np.floor(x @ a + b).astype(np.int64))

    def probed(self, x: np.ndarray) -> Iterator[np.ndarray]:
        """Each table's buckets to visit for every vector, likeliest first."""
        for a, b in zip(self.directions, self.shifts):
            y = x @ a + b
            cells = np.floor(y).astype(np.int64)
            within, step = (y - cells)[:, None], self.steps
            wall = np.where(step > 0, step - within, np.where(step < 0, within - step - 1, 0))
            best = np.argsort((wall**2).sum(axis=2), axis=1, kind="stable")[:, : self.probes]
            yield self._key(cells[:, None] + step[best])


def _hashed(settings: dict, probe: bool):
    """A row for each table and bucket of every vector, or for each that it probes: dims (its length), table, bucket and its columns.

    Given nothing but embeddings it leaves them out, for counts.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexes: dict[int, Tables] = {}
        for dims, batch in by_length(batches):
            if dims not in indexes:
                indexes[dims] = Tables(dims, **settings)
            index = indexes[dims]
            carried = batch if batch.num_columns > 1 else batch.select([])
            for part in range(0, len(batch), 500):
                x = unit(matrix(batch.column("embedding").slice(part, 500)))
                for t, keys in enumerate(index.probed(x) if probe else index.buckets(x)):
                    keys = keys.reshape(len(x), -1)
                    rows = pa.array(part + np.repeat(np.arange(len(x)), keys.shape[1]))
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(keys.size, dims, np.int32)), pa.array(np.full(keys.size, t, np.int32)), pa.array(keys.ravel()), *(c.take(rows) for c in carried.columns)],
                                                     names=["dims", "table", "bucket", *carried.schema.names])
    return run


def _nearest(count: int):
    """The ``count`` rows nearest to each query of a bucket; the first of them also says how many rows the query met."""
    def run(queries: pa.Table, rows: pa.Table) -> pa.Table:
        out = [[], [], [], [], []]
        if len(queries) and len(rows):
            x, y = unit(matrix(queries.column("embedding"))), unit(matrix(rows.column("embedding")))
            own, row, vec = queries.column("row").to_numpy(), rows.column("row").to_numpy(), rows.column("vec_id").to_numpy()
            for first in range(0, len(x), 256):
                near = x[first : first + 256] @ y.T
                near[own[first : first + 256, None] == row] = -np.inf
                least = np.partition(near, max(0, len(row) - count), axis=1)[:, max(0, len(row) - count)] if len(row) > count else np.full(len(near), -2.0)
                for i, (scores, bound) in enumerate(zip(near, least), first):
                    # Ties within rounding are all scored again the same way, then go to the smaller id.
                    close = np.flatnonzero((scores >= bound - 1e-12) & (scores > -np.inf))
                    exact = (y[close] * x[i]).sum(axis=1)
                    best = np.lexsort((row[close], vec[close], -exact))[:count]
                    met = np.where(np.arange(len(best)) == 0, (scores > -np.inf).sum(), 0)
                    for column, values in zip(out, (np.full(len(best), own[i]), row[close[best]], vec[close[best]], exact[best], met)):
                        column.append(values)
        columns = [np.concatenate(c) if c else np.zeros(0) for c in out]
        return pa.table({n: pa.array(c, t) for n, c, t in zip(("query", "row", "vec_id", "score", "met"), columns, (pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.int64()))})
    return run


def _crowded(spark: SparkSession, asked: DataFrame, members: DataFrame, keys: list[str], share_rows: int) -> DataFrame:
    """Groups too large for one task, with the number of ``parts`` their queries and of ``shares`` their members are dealt to."""
    both = asked.select(*keys, F.lit(1).alias("asks"), F.lit(0).alias("holds")).unionByName(members.select(*keys, F.lit(0).alias("asks"), F.lit(1).alias("holds")))
    tasks = lambda c, rows: F.greatest(F.lit(1), F.ceil(F.sum(c) / F.lit(rows))).cast("long")
    sizes = both.groupBy(*keys).agg(tasks("asks", BUCKET_ROWS).alias("parts"), tasks("holds", share_rows).alias("shares"))
    return staged(spark, sizes.filter("parts > 1 or shares > 1"), "crowded")


def _ranked(asked: DataFrame, members: DataFrame, keys: list[str], count: int, crowded: DataFrame) -> DataFrame:
    """The ``count`` best members for each query among those with its keys: query, row, vec_id, score, met (in all), rank.

    In ``crowded`` groups each part of the queries meets each share of the members; all others are compared in one go.
    """
    dealt = lambda n: F.pmod(F.xxhash64("row"), F.coalesce(n, F.lit(1)))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce(n, F.lit(1)) - 1))
    parts, shares = F.col("parts"), F.col("shares")
    members = members.join(crowded, keys, "left").withColumn("share", dealt(shares)).withColumn("part", every(parts)).drop("parts", "shares")
    asked = asked.join(crowded, keys, "left").withColumn("share", every(shares)).withColumn("part", dealt(parts)).drop("parts", "shares")
    keys = [*keys, "share", "part"]
    found = asked.groupBy(*keys).cogroup(members.groupBy(*keys)).applyInArrow(_nearest(count), "query long, row long, vec_id long, score double, met long")
    best = found.groupBy("query", "row").agg(F.first("vec_id").alias("vec_id"), F.max("score").alias("score"), F.sum("met").alias("met"))
    best = best.withColumn("met", F.sum("met").over(Window.partitionBy("query")))
    return best.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id", "row"))).filter(F.col("rank") <= count)


def nearest_neighbours(spark: SparkSession, embeddings: DataFrame, queries: str, count: int = 5,
                       tables: int = 4, width: int = 4, cell: float = 1.2, probes: int = 40) -> DataFrame:
    """The ``count`` nearest other rows by cosine for each row that meets the SQL condition ``queries``.

    Returns query_id, rank (from 1), vec_id, score; ties go to the smaller
    vec_id.  Rows without a usable vector or id take no part, and vectors are
    compared with those of their own length.  An empty table gives no rows;
    further columns are ignored.  The index may miss a neighbour; queries that
    met fewer than LEAST_MET rows there, or found fewer than ``count``, are
    answered exactly.
    """
    vectors = usable_vectors(spark, embeddings, "vectors").filter("embedding is not null and vec_id is not null").withColumn("embedding", F.col("embedding").cast("array<double>"))
    settings = {"tables": tables, "width": width, "cell": cell, "probes": probes}
    keys, key_types = ["dims", "table", "bucket"], "dims int, table int, bucket long"
    asking = vectors.filter(queries)
    hashed = lambda rows, probe: rows.mapInArrow(_hashed(settings, probe), f"{key_types}, row long, vec_id long, embedding array<double>")
    bare = lambda rows, probe: rows.select("embedding").mapInArrow(_hashed(settings, probe), key_types)
    crowded = _crowded(spark, bare(asking, True), bare(vectors, False), keys, 4 * BUCKET_ROWS)
    ranked = staged(spark, _ranked(hashed(asking, True), hashed(vectors, False), keys, count, crowded), "nearest")
    served = ranked.filter((F.col("rank") == count) & (F.col("met") >= LEAST_MET * tables)).select(F.col("query").alias("row"))
    short = staged(spark, asking.join(served, "row", "left_anti"), "short-queries")
    if not short.isEmpty():
        sized = lambda rows: rows.withColumn("dims", F.size("embedding"))
        crowded = _crowded(spark, sized(short), sized(vectors), ["dims"], BUCKET_ROWS // 10)
        whole = _ranked(sized(short), sized(vectors), ["dims"], count, crowded)
        ranked = ranked.join(short.select(F.col("row").alias("query")), "query", "left_anti").unionByName(whole)
    ids = asking.select(F.col("row").alias("query"), F.col("vec_id").alias("query_id"))
    return ranked.join(ids, "query").select("query_id", "rank", "vec_id", "score")
