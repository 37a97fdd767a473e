"""Documents whose word shingles overlap, found through adaptive prefixes.

Shingles are ordered from rare to common by counts over the whole corpus.  Two
similar sets must share shingles among the first few of each; a document whose
first shingles are common takes a longer prefix and then must share more of them
(Wang, Li and Feng, 2012).  Candidates are compared exactly.

Before that a sketch sorts most of them out: one bit for each of PARITY groups
of shingles, set if the document has an odd number of them.  Every shingle that
only one of two documents holds changes one bit, so their sketches never differ
in more bits than their sets differ in shingles.

To group documents not every pair in a group of copies has to be compared: each
prefix shingle first links its documents to a hub, the one whose shingles
the most others hold, and only documents that are still apart afterwards are paired with
each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefeed.llm.components import components
from changefeed.llm.hashing import chunks, shingle_hashes
from changefeed.llm.staging import Scratch

#: Counters that estimate how common a shingle is; a fixed 4 MB whatever the corpus holds.
COUNTERS = 1 << 20
_BLOCKS = 64
#: The longest prefix extension, and what comparing two sets costs against reading one posting.
MOST_SHARED, COMPARE_COST = 4, 20

#: Bits of a sketch; pairs within one shingle are first compared on FOLDED bits, to which sketches are folded.
PARITY, FOLDED = 1024, 256

_SUMMARY = "doc_id long, text_key long, key long, n int, parity array<long>, block int, counts binary"


def _sets(batch: pa.RecordBatch, width: int) -> Iterator[tuple[int, np.ndarray]]:
    for first, part in chunks([t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]):
        yield from enumerate(shingle_hashes(part, width), first)


def _key(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _parity(shingles: np.ndarray) -> np.ndarray:
    """The sketch of a set as words of 64 bits."""
    odd = np.bincount((shingles >> np.uint64(40)).astype(np.int64) % PARITY, minlength=PARITY) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _summarise(width: int):
    """A row per document with its set's size, key and sketch, then this task's shingle counts in blocks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        names = ["doc_id", "text_key", "key", "n", "parity", "block", "counts"]
        for batch in batches:
            sizes, keys, parities = [], [], []
            for _, s in _sets(batch, width):
                sizes.append(len(s))
                keys.append(_key(s))
                parities.append(_parity(s))
                np.add.at(counts, (s % np.uint64(COUNTERS)).astype(np.int64), 1)
            none = pa.nulls(len(sizes))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(keys, pa.int64()), pa.array(sizes, pa.int32()),
                 pa.array(parities, pa.list_(pa.int64())), none.cast(pa.int32()), none.cast(pa.binary())], names=names)
        none = pa.nulls(_BLOCKS)
        yield pa.RecordBatch.from_arrays(
            [*(none.cast(t) for t in (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64()))), pa.array(range(_BLOCKS), pa.int32()),
             pa.array([b.tobytes() for b in np.split(counts, _BLOCKS)], pa.binary())], names=names)
    return run


def _add_counts(table: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(b, np.int64) for b in table.column("counts").to_pylist())
    return pa.table({"block": table.column("block").slice(0, 1), "counts": pa.array([total.tobytes()], pa.binary())})


def adaptive_prefix(counts: np.ndarray, floor: float, least: int) -> tuple[int, int]:
    """(prefix length, matches needed) for shingle counts in order; ``least`` is the overlap any partner must have.

    ``floor`` is what unrelated shingles may add to a count by chance.
    """
    n = len(counts)
    partners = np.cumsum(np.maximum(counts[: n - least + MOST_SHARED] - floor, 0))
    needed = np.arange(1, min(MOST_SHARED, least) + 1)
    cost = partners[np.minimum(n - least + needed, n) - 1] * (1 + COMPARE_COST / needed)
    best = int(needed[np.argmin(cost)])
    return n - least + best, best


def _prefixes(width: int, percent: int, shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = shared.value
        floor = counts.mean() + 4 * np.sqrt(counts.mean()) + 1
        for batch in batches:
            out: list[list[np.ndarray]] = [[], [], [], [], []]
            for _, s in _sets(batch, width):
                if not len(s):
                    continue
                common = counts[(s % np.uint64(COUNTERS)).astype(np.int64)]
                order = np.argsort(common, kind="stable")  # hashes come sorted, so ties keep one order everywhere
                length, needed = adaptive_prefix(common[order], floor, -(-percent * len(s) // 100))
                out[0].append(s[order[:length]].view(np.int64))
                out[2].append(np.arange(length, dtype=np.int32))
                for c, v in ((1, _key(s)), (3, len(s)), (4, needed)):
                    out[c].append(np.full(length, v, np.int64 if c == 1 else np.int32))
            if out[0]:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in out], names=["shingle", "key", "at", "n", "needed"])
    return run


def _compare(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for texts in zip(*(batch.column(c).cast(pa.binary()).to_pylist() for c in ("x", "y"))):
                x, y = shingle_hashes([*texts], width)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays([batch.column("a").filter(pa.array(keep, pa.bool_())), batch.column("b").filter(pa.array(keep, pa.bool_()))], names=["a", "b"])
    return run


def keyed_groups(spark: SparkSession, documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups documents linked by a Jaccard similarity of ``percent`` or more between their ``width``-word shingle sets.

    Words are lower-cased (A-Z) runs of anything but ASCII white space.  A text
    with fewer words is one shingle; null and blank texts have none and link
    with nothing.  Returns one row per row of ``documents``: doc_id, n_shingles,
    component_id (smallest doc_id reachable by links), text_key (a hash of the
    text, for rows that share an id) and group_key, which tells groups apart even
    if their ids are missing or repeated (null without shingles).  Other columns
    are ignored.
    """
    work = Scratch(spark, "shingle-groups")
    text = F.coalesce("text", F.lit(""))
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    summary = work.keep(docs.mapInArrow(_summarise(width), _SUMMARY), "summary")
    blocks = summary.filter("block is not null").select("block", "counts").groupBy("block").applyInArrow(_add_counts, "block int, counts binary")
    counts = np.zeros((_BLOCKS, COUNTERS // _BLOCKS), np.int64)
    for row in blocks.collect():
        counts[row["block"]] = np.frombuffer(row["counts"], np.int64)
    shared = spark.sparkContext.broadcast(counts.ravel())
    members = summary.filter("block is null").select("doc_id", "text_key", "key", "n")
    sets = members.filter("n > 0").groupBy("key").agg(F.min(F.coalesce("doc_id", F.lit(2**63 - 1))).alias("first_id"), F.min_by("text_key", F.coalesce("doc_id", F.lit(2**63 - 1))).alias("text_key"))
    sketches = summary.filter("n > 0").select("key", "parity").dropDuplicates(["key"])

    def differ(x: str, y: str, words: int) -> str:
        """SQL for the bits in which two sketches differ."""
        return " + ".join(f"bit_count({x}[{i}] ^ {y}[{i}])" for i in range(words))

    def may_link(bits: str, sizes: str) -> str:
        """SQL for whether sets of ``sizes`` shingles in all may be similar if they differ in ``bits`` or more."""
        return f"({bits}) * {100 + percent} <= {100 - percent} * ({sizes})"

    rows = work.keep(docs.mapInArrow(_prefixes(width, percent, shared), "shingle long, key long, at int, n int, needed int"), "prefixes")
    matched = rows.groupBy("shingle").agg(F.count("*").alias("holders")).filter("holders > 1")
    postings = rows.join(matched, "shingle").dropDuplicates(["shingle", "key"])
    postings = work.keep(postings, "matched")
    work.drop("prefixes")
    # What precedes a set's first matched shingle is its own, which bounds the size of any partner.
    first = postings.groupBy("key").agg(F.min("at").alias("own"), F.expr("sum(log2(holders)) / first(n)").alias("common"))
    postings = (postings.join(first, "key").withColumn("most", F.expr(f"(n - own) * {100 + percent} div {percent} - n"))
                .filter(f"most * 100 >= n * {percent}"))
    postings = work.keep(postings, "postings")
    work.drop("matched")

    def pairs(some: DataFrame, others: DataFrame, condition: str) -> DataFrame:
        """Postings against ``others`` by shingle, where sizes allow a similar pair."""
        fits = f"{condition} and x.n <= y.most and y.n <= x.most and 100 * least(x.n, y.n) >= {percent} * greatest(x.n, y.n)"
        return some.alias("x").join(others.alias("y"), "shingle").filter(fits).select(
            F.col("x.key").alias("a"), F.col("y.key").alias("b"), F.least("x.needed", "y.needed").alias("needed"),
            F.expr("least(x.n - x.at, y.n - y.at)").alias("left"), (F.col("x.n") + F.col("y.n")).alias("sizes"))

    def likely(candidates: DataFrame) -> DataFrame:
        """Candidate pairs (a, b, sizes, ...) whose whole sketches allow a link."""
        both = (candidates.join(sketches.select(F.col("key").alias("a"), F.col("parity").alias("p")), "a")
                .join(sketches.select(F.col("key").alias("b"), F.col("parity").alias("q")), "b"))
        return both.filter(may_link(differ("p", "q", PARITY // 64), "sizes")).drop("p", "q")

    def linked(chosen: DataFrame, name: str) -> DataFrame:
        chosen = work.keep(chosen, name)
        wanted = chosen.select(F.col("a").alias("key")).union(chosen.select("b")).distinct().join(sets, "key")
        found = (docs.withColumn("first_id", F.coalesce("doc_id", F.lit(2**63 - 1))).join(wanted, ["first_id", "text_key"])
                 .dropDuplicates(["key"]).select("key", "text"))
        found = work.keep(found, name + "-texts")
        both = (chosen.join(found.select(F.col("key").alias("a"), F.col("text").alias("x")), "a")
                .join(found.select(F.col("key").alias("b"), F.col("text").alias("y")), "b"))
        links = work.keep(both.mapInArrow(_compare(width, percent), "a long, b long"), name + "-links")
        work.drop(name, name + "-texts")
        return links

    hubs = postings.groupBy("shingle").agg(F.max_by(F.struct("key", "at", "n", "needed", "most"), F.struct("common", "key")).alias("hub")).select("shingle", "hub.*")
    links, joined = None, sets.select(F.col("key").alias("node"), F.col("key").alias("component")).limit(0)
    for step in ("nearest-hub", "hubs", "all"):
        apart = postings
        if links is not None:
            named = postings.join(joined.withColumnRenamed("node", "key"), "key", "left").withColumn("component", F.coalesce("component", "key"))
            split = named.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high").select("shingle")
            apart = named.join(split, "shingle")
        if step == "all":
            words = FOLDED // 64
            folded = F.array(*(F.expr(" ^ ".join(f"parity[{i}]" for i in range(w, PARITY // 64, words))) for w in range(words)))
            apart = work.keep(apart.join(sketches.select("key", folded.alias("sketch")), "key"), "apart")
            # The first shared shingles of a similar pair leave room for the overlap it needs; later ones are not counted.
            early = pairs(apart, apart, f"x.key < y.key and x.component <> y.component and {may_link(differ('x.sketch', 'y.sketch', words), 'x.n + y.n')}")
            early = early.filter(f"(left + needed - 1) * {100 + percent} >= {percent} * sizes")
            chosen = likely(early.groupBy("a", "b").agg(F.count("*").alias("shared"), F.first("needed").alias("needed"), F.first("sizes").alias("sizes")).filter("shared >= needed"))
        else:
            chosen = likely(pairs(apart, hubs, "x.key <> y.key").groupBy("a", "b").agg(F.max("left").alias("left"), F.count("*").alias("shared"), F.first("sizes").alias("sizes")))
        if step == "nearest-hub":
            chosen = chosen.groupBy("a").agg(F.max_by("b", F.struct("shared", "left", "b")).alias("b"))
        found = linked(chosen.select("a", "b"), step)
        links = links.unionByName(found) if links is not None else found
        joined = components(spark, links)
    work.drop("apart", "postings")

    groups = sets.join(joined.withColumnRenamed("node", "key"), "key", "left").withColumn("component", F.coalesce("component", "key"))
    smallest = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_set = groups.join(smallest, "component").select("key", F.expr("nullif(component_id, 9223372036854775807L)").alias("component_id"), F.col("component").alias("group_key"))
    return members.join(of_set, "key", "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"), "text_key", "group_key")


def similar_groups(spark: SparkSession, documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The groups of ``keyed_groups`` by their smallest doc_id alone."""
    return keyed_groups(spark, documents, width, percent).drop("group_key")
