"""Ranked word search for many queries at once, sharing what they have in common.

Queries that share terms would add up the same terms' contributions to every
document again and again.  Terms that occur in exactly the same queries form one
node; pairs of nodes that several queries use together are then joined to new nodes,
the most shared first.  Every document's sum for a node is computed once, from the
sums of the nodes below it, and each query adds up its few remaining nodes.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changefeed.llm.staging import staged
from changefeed.llm.words import split_words, text_bytes

#: Characters of query text that are answered in one pass over the documents; bounds what every task holds.
PASS_CHARS = 400_000
#: Sums (nodes times documents) that a task holds at once, and shares that a query's best documents are merged in before the last merge.
SUMS, SHARES = 1 << 22, 64


@dataclass(frozen=True)
class SharingPlan:
    """Nodes over terms 0 to n: each term's node, later nodes as pairs of earlier ones, and each query's nodes."""

    of_term: np.ndarray
    leaves: int
    pairs: list[tuple[int, int]]
    queries: list[list[int]]


def plan_sharing(queries: list[set[int]]) -> SharingPlan:
    """The sharing plan for queries given as sets of terms; every term lies below exactly one node of each of its queries."""
    users = defaultdict(list)
    for q, terms in enumerate(queries):
        for t in terms:
            users[t].append(q)
    groups = {who: node for node, who in enumerate(sorted({tuple(u) for u in users.values()}))}
    of_term = np.array([groups[tuple(users[t])] for t in range(len(users))], np.int64)
    uses = [{groups[tuple(users[t])] for t in terms} for terms in queries]
    together = Counter(p for nodes in uses for p in combinations(sorted(nodes), 2))
    by_count = defaultdict(dict)  # pairs by how many queries use both nodes
    for p, n in together.items():
        by_count[n][p] = None
    pairs, most = [], max(by_count, default=0)

    def recount(p: tuple[int, int], change: int) -> None:
        by_count[together[p]].pop(p, None)
        together[p] += change
        by_count[together[p]][p] = None

    while most > 1:
        if not by_count[most]:
            most -= 1
            continue
        (a, b), _ = by_count[most].popitem()
        new = len(groups) + len(pairs)
        pairs.append((a, b))
        for nodes in uses:
            if a in nodes and b in nodes:
                nodes -= {a, b}
                recount((a, b), -1)
                for other in nodes:
                    recount((min(a, other), max(a, other)), -1)
                    recount((min(b, other), max(b, other)), -1)
                    recount((other, new), 1)
                nodes.add(new)
    return SharingPlan(of_term, len(groups), pairs, [sorted(nodes) for nodes in uses])


def _postings(numbers):
    """Per document its term count and how often it holds each query term; then this task's totals."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = numbers.value
        holders, documents, length = np.zeros(len(known), np.int64), 0, 0
        names = ["doc_id", "n", "terms", "times", "documents", "length", "holders"]
        kinds = [pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.int64(), pa.int64(), pa.list_(pa.int64())]
        for batch in batches:
            out = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), text_bytes(batch)):
                words = split_words(text)
                documents, length = documents + bool(words), length + len(words)
                found = Counter(t for t in map(known.get, words) if t is not None)
                if found:
                    terms = np.fromiter(found, np.int32, len(found))
                    holders[terms] += 1
                    out.append((doc_id, len(words), terms, np.fromiter(found.values(), np.int32, len(found))))
            columns = [*zip(*out)] if out else [()] * 4
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns, kinds), *(pa.nulls(len(out), k) for k in kinds[4:])], names=names)
        yield pa.RecordBatch.from_arrays([*(pa.nulls(1, k) for k in kinds[:4]), *map(pa.array, ([documents], [length], [holders]), kinds[4:])], names=names)
    return run


def _best(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest positive scores, ties by id."""
    at = np.flatnonzero(scores > 0)
    if len(at) > count:
        at = at[scores[at] >= np.partition(scores[at], -count)[-count]]
    return at[np.lexsort((ids[at], -scores[at]))][:count]


def _score(shared, documents: int, length: int, count: int, b_percent: int):
    """Each task's best documents for every query."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan, weights = shared.value
        empty = np.zeros(0, np.int64)
        best = [(empty, empty)] * len(plan.queries)  # scores and ids
        together = max(1, SUMS // (plan.leaves + len(plan.pairs) + 1))
        for big in batches:
            for first in range(0, len(big), together):
                batch = big.slice(first, together)
                terms, times = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
                rows = np.repeat(np.arange(len(batch)), np.diff(batch.column("terms").offsets.to_numpy()))
                norm = 100 - b_percent + b_percent * batch.column("n").to_numpy() * documents // length
                gains = weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * norm[rows]))
                sums = np.zeros((plan.leaves + len(plan.pairs), len(batch)), np.int64)
                np.add.at(sums, (plan.of_term[terms], rows), gains)
                for node, (a, b) in enumerate(plan.pairs, plan.leaves):
                    np.add(sums[a], sums[b], out=sums[node])
                ids = batch.column("doc_id").fill_null(2**63 - 1).to_numpy()
                for q, nodes in enumerate(plan.queries):
                    scores = sums[nodes].sum(axis=0)
                    at = _best(scores, ids, count)
                    scores, found = np.concatenate([best[q][0], scores[at]]), np.concatenate([best[q][1], ids[at]])
                    at = _best(scores, found, count)
                    best[q] = scores[at], found[at]
        sizes = [len(s) for s, _ in best]
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.arange(len(best)), sizes), pa.int32()), pa.array(np.concatenate([i for _, i in best] + [empty])),
                                          pa.array(np.concatenate([s for s, _ in best] + [empty]))], names=["query", "doc_id", "score"])
    return run


def search(spark: SparkSession, documents: DataFrame, items: DataFrame, count: int = 10, b_percent: int = 90) -> DataFrame:
    """The ``count`` best documents for each item's text, by a BM25 score in whole numbers.

    A term's weight falls with the documents that hold it; how much its repeats
    count falls with a document's length, fully at ``b_percent`` 100.  Terms are
    runs of letters, digits and non-ASCII characters, A-Z as a-z; an item counts
    each once.  Returns item_id, rank (from 1), doc_id and score, ties by doc_id, null ids last.
    Items without text or hits give no rows; items and documents that repeat an id are
    ranked each; other columns are ignored.  Items beyond ``PASS_CHARS`` characters are answered in
    several passes over the documents.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    asked = items.select("item_id", "text")
    passes = 1 + (asked.agg(F.sum(F.length("text"))).first()[0] or 0) // PASS_CHARS
    found = [_search_pass(spark, docs, asked.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == p), count, b_percent) for p in range(passes)]
    out = found[0]
    for other in found[1:]:
        out = out.unionByName(other)
    return out


def _search_pass(spark: SparkSession, docs: DataFrame, items: DataFrame, count: int, b_percent: int) -> DataFrame:
    names, numbers, queries = [], {}, []
    for item in items.toLocalIterator():  # at most about PASS_CHARS characters
        names.append(item["item_id"])
        queries.append({numbers.setdefault(w, len(numbers)) for w in split_words((item["text"] or "").encode())})
    kinds = "doc_id long, n long, terms array<int>, times array<int>, documents long, length long, holders array<long>"
    postings = staged(spark, docs.mapInArrow(_postings(spark.sparkContext.broadcast(numbers)), kinds), "postings")
    totals = postings.filter("documents is not null")
    n, length = totals.agg(F.sum("documents"), F.sum("length")).first()
    holders = np.zeros(len(numbers), np.int64)
    for term, df in totals.select(F.posexplode("holders").alias("term", "df")).groupBy("term").agg(F.sum("df")).collect():  # the items' terms
        holders[term] = df
    weights = np.array([math.floor(1000 * math.log((2 * (n or 0) + 2) / (2 * df + 1))) for df in holders.tolist()], np.int64)
    shared = spark.sparkContext.broadcast((plan_sharing(queries), weights))
    scored = postings.filter("n is not null").select("doc_id", "n", "terms", "times").mapInArrow(_score(shared, n or 0, length or 0, count, b_percent), "query int, doc_id long, score long")
    order = [F.col("score").desc(), F.col("doc_id")]
    some = scored.withColumn("share", F.pmod(F.xxhash64("doc_id"), F.lit(SHARES)))
    some = some.withColumn("rank", F.row_number().over(Window.partitionBy("query", "share").orderBy(*order))).filter(F.col("rank") <= count)
    best = some.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order))).filter(F.col("rank") <= count)
    kind = items.schema["item_id"].dataType.simpleString()
    named = spark.createDataFrame([*enumerate(names)], f"query int, item_id {kind}")
    return best.join(named, "query").select("item_id", "rank", F.nullif("doc_id", F.lit(2**63 - 1)).alias("doc_id"), "score")
