"""Jobs over the documents, embeddings and labels tables of a folder.

Each takes (spark, folder of Parquet tables) and returns the full result of
one operator with its production settings.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefeed.llm import credentials, encoding, exact_copies, jaccard, lexical_search, neighbours, packing, personal, repeats, resampling, severity, spans, vector_groups


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _vocabulary() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names, on the driver and all executors."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def repeated_text_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how much text is covered by 400-byte strings found elsewhere too, and a digest of the rest."""
    return repeats.remove_repeats(spark, _table(spark, folder, "documents"), window=400).drop("kept", "row")


def shingle_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word shingle sets have a Jaccard similarity of 0.9 or more."""
    return jaccard.similar_groups(spark, _table(spark, folder, "documents"), width=3, percent=90).drop("text_key")


def toxic_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's expected severity grade and whether it is toxic, from a model fitted on the labels table."""
    documents = _table(spark, folder, "documents")
    model = severity.train(documents, _table(spark, folder, "labels"))
    return severity.score(spark, documents.select("doc_id", "text"), model).drop("text")


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, with counts of those that one source alone holds and of widely copied ones."""
    found = credentials.find_secrets(spark, _table(spark, folder, "documents"), owner="source", repository="concat_ws('/', source, lang)")
    return found.select("doc_id", *(spans.of_kind(F.col("base"), k).alias(f"n_{k}") for k in ("assign", "access", "hex")),
                        F.sha2(spans.written(F.col("base")), 256).alias("base_sha256"), spans.written(F.col("found")).alias("spans"), "n_owner_only", "n_copied", "n_repositories")


def token_round_trip(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts of every document and digests of its ids and of the text decoded from them."""
    return encoding.encoding_digests(_table(spark, folder, "documents"), vocabulary or _vocabulary())


def sequence_packing(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    return packing.pack_documents(spark, _table(spark, folder, "documents"), vocabulary or _vocabulary(), capacity=2048)


def personal_data_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the pattern matches, and all spans."""
    found = personal.find_personal_data(_table(spark, folder, "documents").select(F.col("doc_id").cast("long").alias("doc_id"), "text"), with_text=False)
    return found.select("doc_id", *(spans.of_kind(F.col("base"), k).alias(f"n_{k}") for k in personal.BASE),
                        F.sha2(spans.written(F.col("base")), 256).alias("base_sha256"), spans.written(F.col("found")).alias("spans"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.9 or more."""
    return vector_groups.near_groups(spark, _table(spark, folder, "embeddings"), cosine=0.9)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other embeddings of every fiftieth one."""
    return neighbours.nearest_neighbours(spark, _table(spark, folder, "embeddings"), queries="vec_id % 50 = 0", count=5)


def target_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and a tenth of the documents drawn by it."""
    return resampling.resample(spark, _table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def lexical_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark text best."""
    return lexical_search.search(spark, _table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that are equal but for white space, and which one of each stays."""
    return exact_copies.group_copies(spark, _table(spark, folder, "documents"))
