"""Removal of long byte strings that occur more than once in a corpus.

Every window of ``window`` bytes is assigned to an anchor, the smallest hash of
the short strings inside it, so equal windows meet at equal anchors:

1. Neighbouring windows with one anchor form a run.  Runs whose whole text
   recurs are repeated outright; runs whose anchor is unique are not.
2. The remaining runs lie at the edges of repeated passages.  They are cut into
   cells of ``CELL`` windows.  The text that all windows of a cell share becomes
   one symbol, with up to ``CELL - 1`` bytes kept on either side, and a suffix
   array over those strings finds the windows that recur.
3. The repeated windows of each document are joined and cut out.

Only hashes and short edge strings are shuffled before the last step.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changefeed.llm.hashing import RunningHash, chunks
from changefeed.llm.staging import staged
from changefeed.llm.suffix_array import suffix_array

CELL = 16
#: Members of one cell text that are suffix-sorted together; larger groups are split by window.
GROUP_ROWS = 2000
#: Symbols sorted at a time.
SORT_SYMBOLS = 60_000

_RUNS = "doc_id long, text_key long, start int, last int, at int, anchor long, body long"
_CELLS = "doc_id long, text_key long, at int, core long, before binary, after binary"
_CUT = {"kept": "string", "n_bytes": "long", "n_removed": "long", "n_spans": "long", "kept_sha256": "string"}
_SPANS = "doc_id long, text_key long, start int, stop int"


#: A null id joins as 0; the text key keeps such rows apart.
_ID = "coalesce(doc_id, 0L)"


def _keyed(docs: DataFrame) -> DataFrame:
    """doc_id, text_key, text, row; the key tells apart rows that share an id, and rows equal in both share their spans."""
    text = F.coalesce("text", F.lit(""))
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"), text.alias("text"), F.struct(F.lit(True), *others).alias("row"))


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]


def _sliding_least(keys: np.ndarray, width: int) -> np.ndarray:
    """Least of every ``width`` neighbours, by start."""
    n = len(keys)
    rows = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    rows[:n] = keys
    rows = rows.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: n - width + 1], ahead[width - 1 : n])


def anchored_runs(texts: list[bytes], window: int) -> dict[str, np.ndarray]:
    """Runs of neighbouring windows with one anchor: text (index), start, last, at, anchor, body."""
    k = max(1, window // 4)
    data = np.frombuffer(b"".join(texts), np.uint8)
    empty = {c: np.zeros(0, np.int64) for c in ("text", "start", "last", "at", "anchor", "body")}
    if len(data) < window:
        return empty
    hashes = RunningHash(data)
    grams = hashes.of_length(k)
    low = np.uint64(2**32 - 1)
    least = _sliding_least((grams & ~low) | np.arange(len(grams), dtype=np.uint64), window - k + 1)
    at = (least & low).astype(np.int64)
    bounds = np.cumsum([0, *map(len, texts)])
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))[: len(at)]
    inside = np.arange(len(at)) + window <= bounds[text + 1]
    new = np.flatnonzero(inside & np.r_[True, (at[1:] != at[:-1]) | ~inside[:-1] | (text[1:] != text[:-1])])
    if not len(new):
        return empty
    stop = np.flatnonzero(inside & np.r_[(at[1:] != at[:-1]) | ~inside[1:] | (text[1:] != text[:-1]), True])
    text, base = text[new], bounds[text[new]]
    return {"text": text, "start": new - base, "last": stop - base, "at": at[new] - base,
            "anchor": grams[at[new]].view(np.int64), "body": hashes.of(new, stop + window).view(np.int64)}


def _find_runs(window: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in chunks(_texts(batch)):
                runs = anchored_runs(part, window)
                rows = pa.array(runs["text"] + first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(rows), batch.column("text_key").take(rows), *(pa.array(runs[c].astype(np.int32)) for c in ("start", "last", "at")),
                     pa.array(runs["anchor"]), pa.array(runs["body"])],
                    names=["doc_id", "text_key", "start", "last", "at", "anchor", "body"])
    return find


def run_cells(text: bytes, hashes: RunningHash, run: tuple[int, int, int], window: int) -> Iterator[tuple]:
    """(start of the core, its hash, bytes before, bytes after) for each cell of a run (start, last, at)."""
    start, last, at = run
    stop = last + window
    for k in range((at - last) // CELL, (at - start) // CELL + 1):
        left = at - k * CELL
        right = left + window - (CELL - 1)
        yield left, hashes.of(np.array([left]), np.array([right]))[0], \
            text[max(start, left - CELL + 1) : left], text[right : min(stop, right + CELL - 1)]


def _find_cells(window: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = batch.column("runs").to_pylist()
            ids, keys = batch.column("doc_id").to_pylist(), batch.column("text_key").to_pylist()
            for i, text in enumerate(_texts(batch)):
                hashes = RunningHash(np.frombuffer(text, np.uint8))
                rows = [c for r in runs[i] for c in run_cells(text, hashes, (r["start"], r["last"], r["at"]), window)]
                at, core, before, after = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids[i]] * len(rows), pa.int64()), pa.array([keys[i]] * len(rows), pa.int64()),
                     pa.array(at, pa.int32()), pa.array(np.array(core, np.uint64).view(np.int64)),
                     pa.array(before, pa.binary()), pa.array(after, pa.binary())],
                    names=["doc_id", "text_key", "at", "core", "before", "after"])
    return find


def repeated_cell_windows(cores: list[int], before: list[bytes], after: list[bytes]) -> np.ndarray:
    """For each cell and number of bytes taken from before the core (0 to CELL - 1): does that window recur?

    A window is ``CELL`` symbols that include the core.  Windows are equal where
    neighbours in the suffix array share their first ``CELL`` symbols.
    """
    n = len(cores)
    _, core = np.unique(np.array(cores, np.int64), return_inverse=True)
    sizes = np.array([len(b) for b in before]) + np.array([len(a) for a in after]) + 2
    ends = np.cumsum(sizes)
    symbols = np.frombuffer(b"".join(b + b"\0" + a + b"\0" for b, a in zip(before, after)), np.uint8) + np.int64(n)
    middle = ends - sizes + np.array([len(b) for b in before])
    symbols[middle] = n + 256 + core
    symbols[ends - 1] = np.arange(n)  # each end is a symbol of its own, so no match crosses it
    order = suffix_array(symbols)
    padded = np.r_[symbols, -1 - np.arange(CELL)]
    same = np.ones(len(order) - 1, bool)
    for i in range(CELL):
        same &= padded[order[1:] + i] == padded[order[:-1] + i]
    recurs = np.zeros(len(symbols) + CELL, bool)
    recurs[order[1:][same]] = recurs[order[:-1][same]] = True
    taken = np.arange(CELL)
    starts = middle[:, None] - taken
    return recurs[np.maximum(starts, 0)] & (starts >= (ends - sizes)[:, None])


def _sort_cells(window: int):
    def spans(rows: list[tuple]) -> pa.RecordBatch:
        ids, keys, at, cores, before, after = zip(*rows)
        cell, taken = np.nonzero(repeated_cell_windows(cores, before, after))
        start = np.array(at)[cell] - taken
        # Taken counts rise within a cell, so starts fall by one along a stretch of repeated windows.
        new = np.r_[True, (cell[1:] != cell[:-1]) | (taken[1:] != taken[:-1] + 1)][: len(cell)]
        high, low = start[new], start[np.r_[new[1:], True][: len(cell)]]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.array(ids, object)[cell[new]], pa.int64()), pa.array(np.array(keys, np.int64)[cell[new]]),
             pa.array(low.astype(np.int32)), pa.array((high + window).astype(np.int32))],
            names=["doc_id", "text_key", "start", "stop"])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text_key", "at", "core", "before", "after"))):
                if len(rows) * 2 * CELL > SORT_SYMBOLS and row[3] != rows[-1][3]:
                    yield spans(rows)
                    rows = []
                rows.append(row)
        if rows:
            yield spans(rows)
    return sort


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = _texts(batch)
        out: dict[str, list] = {"kept": [], "n_bytes": [], "n_removed": [], "n_spans": [], "kept_sha256": []}
        for text, spans in zip(texts, batch.column("spans").to_pylist()):
            kept, end, removed = [], 0, []
            for s in sorted((x["start"], x["stop"]) for x in spans or ()):
                if removed and s[0] <= removed[-1][1]:
                    removed[-1][1] = max(removed[-1][1], s[1])
                else:
                    removed.append([*s])
            for a, b in removed:
                kept.append(text[end:a])
                end = b
            rest = b"".join([*kept, text[end:]])
            for c, v in zip(out, (rest, len(text), len(text) - len(rest), len(removed), hashlib.sha256(rest).hexdigest())):
                out[c].append(v)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("row"), pa.array([t.decode(errors="ignore") for t in out["kept"]], pa.string()), *(pa.array(out[c], pa.int64()) for c in ("n_bytes", "n_removed", "n_spans")),
             pa.array(out["kept_sha256"], pa.string())], names=["doc_id", "row", *out])


def _split_by_window(cells: DataFrame, window: int) -> DataFrame:
    """The spans of cells whose core is too common to sort together: equal windows are counted, one row each."""
    cells = (cells.withColumn("taken", F.explode(F.sequence(F.lit(0), F.lit(CELL - 1))))
             .filter((F.col("taken") <= F.length("before")) & (CELL - 1 - F.col("taken") <= F.length("after")))
             .withColumn("edges", F.expr(f"xxhash64(taken, substring(before, length(before) - taken + 1, taken), substring(after, 1, {CELL - 1} - taken))")))
    common = cells.groupBy("core", "edges").count().filter("count > 1").select("core", "edges")
    start = F.col("at") - F.col("taken")
    return cells.join(common, ["core", "edges"]).select("doc_id", "text_key", start.alias("start"), (start + window).alias("stop"))


def repeated_spans(spark: SparkSession, docs: DataFrame, window: int = 400) -> DataFrame:
    """Byte spans covered by ``window``-byte strings that start anywhere else too: doc_id, text_key, start, stop.

    ``docs`` has doc_id, text_key and text (see ``remove_repeats``).  Spans may overlap.
    """
    runs = staged(spark, docs.mapInArrow(_find_runs(window), _RUNS), "runs")
    first = [F.first(c).alias(c) for c in ("doc_id", "text_key", "start", "last", "at")]
    bodies = staged(spark, runs.groupBy("anchor", "body").agg(F.count("*").alias("copies"), *first), "bodies")
    whole = (runs.join(bodies.filter("copies > 1").select("anchor", "body"), ["anchor", "body"])
             .select("doc_id", "text_key", "start", (F.col("last") + window).alias("stop")))

    shared = bodies.groupBy("anchor").agg(F.count("*").alias("bodies")).filter("bodies > 1").select("anchor")
    edges = (bodies.join(shared, "anchor").groupBy("doc_id", "text_key")
             .agg(F.collect_list(F.struct("start", "last", "at")).alias("runs")))
    cells = (docs.join(edges, ["doc_id", "text_key"]).dropDuplicates(["doc_id", "text_key"])
             .select("doc_id", "text_key", "text", "runs").mapInArrow(_find_cells(window), _CELLS))
    cells = staged(spark, cells, "cells")
    members = cells.groupBy("core").agg(F.count("*").alias("members")).filter("members > 1")
    cells = cells.join(members, "core")
    small = cells.filter(F.col("members") <= GROUP_ROWS).drop("members")
    sorted_spans = small.repartition("core").sortWithinPartitions("core").mapInArrow(_sort_cells(window), _SPANS)
    large = _split_by_window(cells.filter(F.col("members") > GROUP_ROWS), window)
    return whole.unionByName(sorted_spans).unionByName(large)


def remove_repeats(spark: SparkSession, documents: DataFrame, window: int = 400) -> DataFrame:
    """Cuts every byte covered by a ``window``-byte string that starts anywhere else in the corpus.

    Texts are compared as UTF-8 bytes and never across documents; overlapping
    occurrences count, and all strings are judged on the input.  Returns one
    row per row of ``documents``: doc_id, row (its other columns as a struct),
    kept (the rest of the text, without characters cut in half), n_bytes,
    n_removed, n_spans (maximal removed runs) and kept_sha256 (over the remaining
    bytes).  A null text is empty; texts shorter than ``window`` stay whole; of
    repeated rows every copy loses the shared text.
    """
    docs = _keyed(documents)
    spans = (repeated_spans(spark, docs.select(F.expr(_ID).alias("doc_id"), "text_key", "text"), window).groupBy(F.col("doc_id").alias("id"), "text_key")
             .agg(F.collect_set(F.struct("start", "stop")).alias("spans")))
    schema = StructType([docs.schema["doc_id"], docs.schema["row"]])
    for name, kind in _CUT.items():
        schema = schema.add(name, kind)
    return (docs.withColumn("id", F.expr(_ID)).join(spans, ["id", "text_key"], "left").select("doc_id", "row", "text", "spans").mapInArrow(_cut, schema))
