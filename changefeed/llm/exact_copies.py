"""Exact copies found by exchanging compressed fingerprints instead of texts.

Each part of the corpus sorts its documents by fingerprint and sends every owner
of a fingerprint range the Golomb-coded gaps between its own.  The owner answers
with a bitmap of those that other parts hold too (Sanders, Schlag and Müller,
2013).  Only the documents so marked travel, to be compared byte by byte.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefeed.llm.staging import staged_by

#: Bits of a fingerprint beyond those that number the documents: one in 2**SPARE of the unique documents is marked by chance.
SPARE = 8
_PRINT_BITS = 60


def encode_gaps(values: np.ndarray) -> tuple[int, bytes, bytes]:
    """(k, quotients, remainders) of the gaps between rising ``values``, the first counted from 0.

    A Golomb code with parameter 2**k: each gap's quotient is that many ones and
    a zero, its remainder has k bits.  Both are kept in streams of their own.
    """
    gaps = np.diff(values, prepend=0)
    k = max(0, int(math.log2(max(1.0, 0.69 * gaps.mean())))) if len(gaps) else 0
    ends = np.cumsum((gaps >> k) + 1)
    ones = np.ones(ends[-1] if len(ends) else 0, np.uint8)
    ones[ends - 1] = 0
    rest = (gaps[:, None] >> np.arange(k)) & 1
    return k, np.packbits(ones).tobytes(), np.packbits(rest.astype(np.uint8).ravel()).tobytes()


def decode_gaps(n: int, k: int, quotients: bytes, remainders: bytes) -> np.ndarray:
    """The ``n`` values that ``encode_gaps`` was given."""
    zeros = np.flatnonzero(np.unpackbits(np.frombuffer(quotients, np.uint8)) == 0)[:n]
    rest = np.unpackbits(np.frombuffer(remainders, np.uint8), count=n * k).reshape(n, k).astype(np.int64)
    return np.cumsum((np.diff(zeros, prepend=-1) - 1 << k) + (rest << np.arange(k)).sum(axis=1))


def _prints(table: pa.Table, bits: int) -> np.ndarray:
    """The part's fingerprints of ``bits`` bits, in the order of its places."""
    place = table.column("place").to_numpy()
    return (table.column("print").to_numpy() >> (_PRINT_BITS - bits))[np.argsort(place)]


def _send(bits: int, owners: int):
    def run(table: pa.Table) -> pa.Table:
        own = np.unique(_prints(table, bits))
        cuts = np.searchsorted(own, [-(-(o << bits) // owners) for o in range(owners + 1)])
        rows = []
        for owner, (a, b) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist())):
            if a < b:
                rows.append((owner, b - a, *encode_gaps(own[a:b] - (-(-(owner << bits) // owners)))))
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary()))]
        return pa.Table.from_arrays([pa.repeat(table.column("part")[0], len(rows)), *columns], names=["part", "owner", "n", "k", "quotients", "remainders"])
    return run


def _answer(table: pa.Table) -> pa.Table:
    """A bitmap for each part of which fingerprints occur in another part as well."""
    sent = [decode_gaps(*r) for r in zip(*(table.column(c).to_pylist() for c in ("n", "k", "quotients", "remainders")))]
    found, times = np.unique(np.concatenate(sent), return_counts=True)
    shared = found[times > 1]
    bitmaps = [np.packbits(np.isin(s, shared, assume_unique=True)).tobytes() for s in sent]
    return table.select(["part", "owner", "n"]).append_column("bitmap", pa.array(bitmaps, pa.binary()))


def _mark(bits: int):
    """One bit per document of a part, in words of 64: whether its fingerprint occurs again, here or elsewhere."""
    def run(own: pa.Table, answers: pa.Table) -> pa.Table:
        _, which, times = np.unique(_prints(own, bits), return_inverse=True, return_counts=True)
        answers = answers.sort_by("owner")
        elsewhere = np.concatenate([np.unpackbits(np.frombuffer(b, np.uint8), count=n) for b, n in zip(answers.column("bitmap").to_pylist(), answers.column("n").to_pylist())])
        marks = (elsewhere.astype(bool) | (times > 1))[which]
        words = np.packbits(np.pad(marks, (0, -len(marks) % 64)), bitorder="little").view("<i8")
        return pa.table({"part": own.column("part").slice(0, 1), "marks": pa.array([words], pa.list_(pa.int64()))})
    return run


def group_copies(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Groups documents whose texts are equal but for the amount and kind of ASCII white space between words.

    Returns one row per document: doc_id, keep_id (smallest doc_id of its group),
    group_size (rows, itself included), kept and text_sha256 (of the text with
    each run of white space as one space).  Exactly one row of a group is kept,
    also where rows repeat its smallest id.  Null texts equal empty ones; null
    ids come after all others; columns other than doc_id and text are ignored.
    """
    owners = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bits = min(_PRINT_BITS, max(1, documents.count()).bit_length() + SPARE)
    # Single spaces stay as they are, so only other runs are rewritten.
    text = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")
    rows = (documents.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")).withColumn("text_sha256", F.sha2("text", 256))
            .sortWithinPartitions("text_sha256").withColumn("row", F.monotonically_increasing_id()))
    # A row's number holds its part above the lower 33 bits and its place in that part below.
    rows = rows.withColumns({"part": F.shiftright("row", 33), "place": F.col("row").bitwiseAND(2**33 - 1),
                             "print": F.conv(F.substring("text_sha256", 1, _PRINT_BITS // 4), 16, 10).cast("long")})
    rows = staged_by(spark, rows, "fingerprints", "part", owners)

    prints = rows.select("part", "place", "print")
    sent = prints.groupBy("part").applyInArrow(_send(bits, owners), "part long, owner int, n int, k int, quotients binary, remainders binary")
    answers = sent.groupBy("owner").applyInArrow(_answer, "part long, owner int, n int, bitmap binary")
    marks = prints.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(_mark(bits), "part long, marks array<long>")
    marks = staged_by(spark, marks, "marks", "part", owners)
    marked = F.expr("getbit(marks[cast(place div 64 as int)], cast(place % 64 as int)) = 1")
    judged = rows.join(marks, "part").withColumn("marked", marked)

    # A group's copies are folded in every task before they travel.  The order puts ids first, then rows; both fit 38 digits.
    last = F.lit(2**63 - 1)
    order = F.expr(f"cast(cast(coalesce(doc_id, {2**63 - 1}) as decimal(19, 0)) * cast('{2**63}' as decimal(19, 0)) + row as decimal(38, 0))")
    groups = (judged.filter("marked").withColumn("order", order).groupBy("text", "text_sha256")
              .agg(F.min(F.coalesce("doc_id", last)).alias("keep_id"), F.count("*").alias("group_size"), F.min("order").alias("first")).drop("text"))
    alone = judged.filter("not marked").select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256")
    together = judged.filter("marked").select("doc_id", "text_sha256", order.alias("order")).join(groups, "text_sha256")
    return alone.unionByName(together.select("doc_id", F.nullif("keep_id", last).alias("keep_id"), "group_size", (F.col("order") == F.col("first")).alias("kept"), "text_sha256"))
