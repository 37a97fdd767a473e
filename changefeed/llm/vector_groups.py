"""Groups of near-identical embeddings by an epsilon grid order join.

Unit vectors within a cosine lie within a distance epsilon.  Vectors are sorted by
their grid cells of that size on the leading principal directions, so near ones
stand close in the sequence, which is cut into blocks.  Blocks are joined pairwise
unless their bounds are further apart than epsilon, and a pair is joined by halving
the two intervals with the same test (Boehm et al., 2001).  Tasks read the blocks
they join from the staged table, so the disk needed grows with the vectors and not
with the pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefeed.llm.components import components
from changefeed.llm.staging import staged
from changefeed.llm.vectors import by_length, matrix, unit, usable_vectors

BLOCK_ROWS = 4096
#: Principal directions that bound blocks, of which the first GRID order the sequence.
DIRECTIONS, GRID = 16, 4
#: Vectors that the directions are fitted on.
SAMPLE_ROWS = 10_000
_LEAF = 512


class Directions(dict):
    """Directions that bound vectors, by vector length: fitted ones, or the first axes where there are none."""

    def __missing__(self, dims: int) -> np.ndarray:
        return np.eye(dims)[:, :DIRECTIONS]


def principal_directions(vectors: DataFrame) -> Directions:
    """Leading directions of at most SAMPLE_ROWS vectors, chosen by a hash; any directions give right results."""
    rows = vectors.orderBy(F.xxhash64("embedding"), "row").limit(SAMPLE_ROWS).select("embedding").toArrow()
    samples: dict[int, list[np.ndarray]] = {}
    for dims, part in by_length(rows.to_batches()):
        samples.setdefault(dims, []).append(unit(matrix(part.column("embedding"))))
    stacked = {dims: np.concatenate(parts) for dims, parts in samples.items()}
    return Directions({dims: np.linalg.eigh(np.cov(x.T).reshape(dims, -1) + 1e-12 * np.eye(dims))[1][:, ::-1][:, :DIRECTIONS] for dims, x in stacked.items() if len(x) > 1})


def _cells(directions: Directions, epsilon: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for dims, batch in by_length(batches):
            cells = np.floor(unit(matrix(batch.column("embedding"))) @ directions[dims][:, :GRID] / epsilon).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(batch), dims, np.int32)), pa.array([*cells], pa.list_(pa.int32()))], names=[*batch.schema.names, "dims", "cell"])
    return run


def _blocks(directions: Directions, kind: type):
    """Cuts each sorted partition into blocks of one vector length with the bounds of their projections."""
    def block(rows: pa.Table) -> pa.RecordBatch:
        x = matrix(rows.column("embedding"))
        y = unit(x) @ directions[x.shape[1]]
        numbers = rows.column("row").to_numpy()
        return pa.RecordBatch.from_arrays([pa.array([int(numbers[0])]), pa.array([x.shape[1]], pa.int32()), pa.array([y.min(axis=0)]), pa.array([y.max(axis=0)]), pa.array([numbers.tobytes()]), pa.array([x.astype(kind).tobytes()])],
                                          names=["block", "dims", "low", "high", "rows", "vectors"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        length = None
        for dims, batch in by_length(batches):
            if waiting and dims != length:
                yield block(pa.Table.from_batches(waiting))
                waiting = []
            length = dims
            waiting.append(batch)
            while sum(map(len, waiting)) >= BLOCK_ROWS:
                table = pa.Table.from_batches(waiting)
                yield block(table.slice(0, BLOCK_ROWS))
                waiting = [b for b in table.slice(BLOCK_ROWS).to_batches() if len(b)]
        if waiting:
            yield block(pa.Table.from_batches(waiting))
    return run


def join_intervals(x: np.ndarray, y: np.ndarray, px: np.ndarray, py: np.ndarray, cosine: float, same: bool) -> Iterator[tuple[int, int, np.ndarray]]:
    """(start in x, start in y, which pairs are near) of the stretches of two sequences that may hold near pairs.

    ``px`` and ``py`` are projections; ``same`` marks a sequence joined with itself, whose lower half is skipped.
    """
    limit = 2 - 2 * cosine + 1e-9
    stack = [(0, len(x), 0, len(y))]
    while stack:
        a, b, c, d = stack.pop()
        if same and c + _LEAF < a and d <= a:
            continue
        gap = np.maximum(0, np.maximum(px[a:b].min(axis=0) - py[c:d].max(axis=0), py[c:d].min(axis=0) - px[a:b].max(axis=0)))
        if (gap**2).sum() > limit:
            continue
        if b - a <= _LEAF and d - c <= _LEAF:
            yield a, c, x[a:b] @ y[c:d].T >= cosine
            continue
        m, n = (a + b + 1) // 2 if b - a > _LEAF else b, (c + d + 1) // 2 if d - c > _LEAF else d
        stack += [(s, t, u, v) for s, t in ((a, m), (m, b)) for u, v in ((c, n), (n, d)) if s < t and u < v]


def _link(directions: Directions, kind: type, cosine: float):
    """Per block pair: how many links each row has, and one row it is connected to."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in range(len(batch)):
                pair = {c: batch.column(c)[r].as_py() for c in batch.schema.names}
                same = pair["a"] == pair["b"]
                rows = np.frombuffer(pair["a_rows"], np.int64), np.frombuffer(pair["b_rows"], np.int64)
                x, y = (unit(np.frombuffer(pair[c], kind).astype(float).reshape(len(n), -1)) for c, n in zip(("a_vectors", "b_vectors"), rows))
                near = np.zeros((len(x), len(y)), bool)
                for i, j, part in join_intervals(x, y, x @ directions[x.shape[1]], y @ directions[x.shape[1]], cosine, same):
                    near[i : i + len(part), j : j + part.shape[1]] = part
                if same:
                    near |= near.T
                    np.fill_diagonal(near, False)
                links = near.sum(axis=1), near.sum(axis=0)
                if same:
                    np.fill_diagonal(near, True)  # x and y are the same rows
                to = np.full(len(x), -1), np.full(len(y), -1)
                for start in np.flatnonzero(links[0]):
                    if to[0][start] >= 0:
                        continue
                    fresh = np.array([start])
                    while len(fresh):  # all rows of x and y that can be reached, in turns
                        to[0][fresh] = rows[0][start]
                        across = np.flatnonzero(near[fresh].any(axis=0) & (to[1] < 0))
                        to[1][across] = rows[0][start]
                        fresh = np.flatnonzero(near[:, across].any(axis=1) & (to[0] < 0)) if len(across) else across
                out = [(n[k > 0], k[k > 0], t[k > 0]) for n, k, t in zip(rows, links, to)][: 1 if same else 2]
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*out)], names=["row", "links", "to"])
    return run


def block_pairs(blocks: DataFrame, epsilon: float) -> DataFrame:
    """Every two blocks of one vector length, and each with itself, whose bounds are within ``epsilon``, once.

    Each task reads its share of both sides where they are stored: nothing is shuffled.
    """
    side = lambda s: blocks.select(*(F.col(c).alias(s if c == "block" else f"{s}_{c}") for c in blocks.columns))
    gap = "aggregate(zip_with(arrays_zip(a_low, a_high), arrays_zip(b_low, b_high), (x, y) -> greatest(0D, x.a_low - y.b_high, y.b_low - x.a_high)), 0D, (s, g) -> s + g * g)"
    once = "(a = b or (a < b) = ((a + b) % 2 = 0))"  # one order of each pair, chosen so that all tasks have work
    pairs = side("a").hint("shuffle_replicate_nl").join(side("b"), F.expr(f"a_dims = b_dims and {once} and {gap} <= {epsilon ** 2 + 1e-9}"))
    return pairs.select("a", "b", "a_rows", "b_rows", "a_vectors", "b_vectors")


def near_groups(spark: SparkSession, embeddings: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Links every two vectors with at least ``cosine`` and groups them.

    Returns one row per row of ``embeddings``: vec_id, n_links (other vectors
    linked directly), component_id (smallest vec_id reachable), kept (that is
    this row's id).  Vectors without a cosine (null, zero, null or non-finite
    components) link with nothing, and others only with those of their length.
    An empty table gives no rows; further columns are ignored.
    """
    rows = usable_vectors(spark, embeddings, "vectors")
    vectors = rows.filter("embedding is not null").select("row", "embedding")
    directions = principal_directions(vectors)
    kind = np.float32 if vectors.schema["embedding"].dataType.simpleString() == "array<float>" else np.float64
    epsilon = float(np.sqrt(2 - 2 * cosine))
    ordered = vectors.mapInArrow(_cells(directions, epsilon), f"row long, embedding {vectors.schema['embedding'].dataType.simpleString()}, dims int, cell array<int>")
    parts = max(1, vectors.count() // (4 * BLOCK_ROWS))
    blocks = (ordered.repartitionByRange(parts, "dims", "cell", "row").sortWithinPartitions("dims", "cell", "row").drop("dims", "cell")
              .mapInArrow(_blocks(directions, kind), "block long, dims int, low array<double>, high array<double>, rows binary, vectors binary"))
    blocks = staged(spark, blocks, "vector-blocks")

    links = staged(spark, block_pairs(blocks, epsilon).mapInArrow(_link(directions, kind, cosine), "row long, links long, to long"), "vector-links")

    groups = components(spark, links.select(F.col("row").alias("a"), F.col("to").alias("b")))
    named = rows.select("row", "vec_id").join(groups.withColumnRenamed("node", "row"), "row", "left").withColumn("component", F.coalesce("component", "row"))
    smallest = named.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    counts = links.groupBy("row").agg(F.sum("links").alias("n_links"))
    return (named.join(smallest, "component").join(counts, "row", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "component_id", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)).alias("kept")))
