"""Encoding and decoding of whole document tables with a byte-pair automaton."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from changefeed.llm import bpe


def _texts(batch: pa.RecordBatch) -> list[str]:
    return [t or "" for t in batch.column("text").to_pylist()]


def encode_documents(documents: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, ids) for every row; ``vocabulary`` is a path that executors can read.  Null and blank texts have no ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = pa.array([*bpe.load(vocabulary).encode(_texts(batch))], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], names=["doc_id", "ids"])
    return documents.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, text) for rows of (doc_id, ids): the vocabulary's labels, separated by spaces.  Null ids give an empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = bpe.load(vocabulary).labels
            texts = [" ".join([labels[i] for i in ids or ()]) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], names=["doc_id", "text"])
    return encoded.selectExpr("cast(doc_id as long) doc_id", "ids").mapInArrow(run, "doc_id long, text string")


def encoding_digests(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Per row its token count and digests of its ids and of the text decoded from them, in one pass.

    ids_sha256 is over the decimal ids joined by spaces.  Used to compare
    encodings across runs and libraries without storing them.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            automaton, out = bpe.load(vocabulary), []
            for ids in automaton.encode(_texts(batch)):
                written = " ".join(map(str, ids.tolist())).encode()
                out.append((len(ids), hashlib.sha256(written).hexdigest(), hashlib.sha256(automaton.decode(ids).encode()).hexdigest()))
            counts, of_ids, of_text = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())],
                                             names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
    return documents.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
