"""Packing of documents into training sequences by best-fit decreasing.

Only the counts of pieces by length go through the planner, at most one per
possible length, so the plan is as cheap for billions of documents as for a
few.  The plan names stretches of equal pieces and the sequences they go to;
each piece then finds its place from its rank among pieces of its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changefeed.llm import bpe
from changefeed.llm.staging import staged

#: Pieces of one length that are ranked together; more are dealt to several groups.
RANKED_TOGETHER = 50_000


@dataclass(frozen=True)
class Stretch:
    """``count`` pieces of ``length`` from rank ``first``, ``each`` to a sequence, starting at place ``offset`` of ``sequence``."""

    length: int
    first: int
    count: int
    sequence: int
    each: int
    offset: int


class _Tightest:
    """A segment tree over remaining capacities that finds the smallest one in use of at least a given size."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.used = [False] * (2 * self.leaves)

    def mark(self, room: int, used: bool) -> None:
        i = room + self.leaves
        self.used[i] = used
        while i > 1:
            i //= 2
            self.used[i] = self.used[2 * i] or self.used[2 * i + 1]

    def find(self, room: int) -> int | None:
        i = room + self.leaves
        while not self.used[i]:
            while i & 1:  # a right child: go on to the right of its parent
                i //= 2
            if i == 0:
                return None
            i += 1
        while i < self.leaves:
            i = 2 * i if self.used[2 * i] else 2 * i + 1
        return i - self.leaves


def plan(counts: dict[int, int], capacity: int) -> list[Stretch]:
    """Best-fit decreasing over ``counts`` of pieces by length.

    Each piece goes to the fullest sequence that still holds it.  Sequences with
    equal room are kept as ranges of numbers and filled together.
    """
    tree, open_ = _Tightest(capacity), {}
    out, sequences = [], 0

    def leave(room: int, first: int, n: int) -> None:
        if n and room:
            open_.setdefault(room, []).append((first, n))
            tree.mark(room, True)

    for length in sorted((k for k in counts if counts[k]), reverse=True):
        left, rank = counts[length], 0
        while left:
            room = tree.find(length)
            if room is None:
                room, first, n = capacity, sequences, -(-left // (capacity // length))
                sequences += n
            else:
                first, n = open_[room].pop()
                if not open_[room]:
                    del open_[room]
                    tree.mark(room, False)
            each = room // length
            placed = min(left, n * each)
            out.append(Stretch(length, rank, placed, first, each, capacity - room))
            full, rest = divmod(placed, each)
            leave(room - each * length, first, full)
            if rest:
                leave(room - rest * length, first + full, 1)
            leave(room, first + full + (rest > 0), n - full - (rest > 0))
            left, rank = left - placed, rank + placed
    return out


def _pieces(vocabulary: str, capacity: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row, ids in enumerate(bpe.load(vocabulary).encode([t or "" for t in batch.column("text").to_pylist()])):
                ids = np.append(ids, end_id).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start : start + capacity]
                    rows.append((row, piece, start, len(part), zlib.crc32(part.tobytes())))
            row, *columns = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(row, pa.int64())), *(pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int64(), pa.int64())))],
                                             names=["doc_id", "piece", "start", "length", "ids_crc32"])
    return run


def _place(stretches: dict[int, np.ndarray]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = stretches.value
        keys = (table[:, 0] << 40) | table[:, 1]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            _, first, _, sequence, each, offset = table[np.searchsorted(keys, (length << 40) | rank, side="right") - 1].T
            turn, within = np.divmod(rank - first, each)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sequence + turn), pa.array(offset + within * length)], names=[*batch.schema.names[:-1], "sequence_id", "offset"])
    return run


def pack_documents(spark: SparkSession, documents: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Packs the token ids of all documents, each followed by ``end_id``, into sequences of at most ``capacity`` tokens.

    Only documents longer than that are cut.  Returns one row per piece: doc_id,
    piece, start, length, ids_crc32, sequence_id, offset.  Null and blank texts
    are a lone ``end_id``; repeated rows are packed each; other columns are ignored.
    """
    docs = documents.selectExpr("cast(doc_id as long) doc_id", "text")
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    pieces = staged(spark, docs.mapInArrow(_pieces(vocabulary, capacity, end_id), schema), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``capacity`` rows
    stretches = np.array([(s.length, s.first, s.count, s.sequence, s.each, s.offset) for s in plan(counts, capacity)], np.int64).reshape(-1, 6)
    shared = spark.sparkContext.broadcast(stretches[np.lexsort((stretches[:, 1], stretches[:, 0]))])

    # Ranks within a length: pieces are dealt to groups, ranked there, and moved up by the groups before.
    many = [(n, -(-c // RANKED_TOGETHER)) for n, c in counts.items() if c > RANKED_TOGETHER]
    groups = F.coalesce(F.create_map(*(F.lit(x).cast("long") for pair in many for x in pair))[F.col("length")], F.lit(1)) if many else F.lit(1)
    dealt = pieces.withColumn("dealt", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), groups.cast("long")))
    sizes = dealt.groupBy("length", "dealt").count()
    before = F.coalesce(F.sum("count").over(Window.partitionBy("length").orderBy("dealt").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    order = Window.partitionBy("length", "dealt").orderBy("doc_id", "piece", "start", "ids_crc32")
    ranked = (dealt.withColumn("at", F.row_number().over(order) - 1).join(sizes.withColumn("before", before), ["length", "dealt"])
              .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("at")).alias("rank")))
    return ranked.mapInArrow(_place(shared), schema + ", sequence_id long, offset long")
