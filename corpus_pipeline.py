"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder of tables) and works on all that the stage
before it kept.  Its result is written and reread, so a lost executor never costs
more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefeed.llm import jaccard, packing, personal, repeats, severity
from changefeed.llm.staging import staged

#: Bytes from which on a passage that occurs elsewhere is cut: under 50 words in most languages.
REPEATED_BYTES = 200


def _packed(docs: DataFrame) -> DataFrame:
    """doc_id, text and all further columns in one, so that no operator's own columns can clash with them."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", (F.struct(*others) if others else F.lit(0)).alias("others"))


def _unpacked(found: DataFrame, like: DataFrame) -> DataFrame:
    """The columns of ``like``, with a character count that fits the text."""
    def column(name: str):
        if name in ("doc_id", "text"):
            return F.col(name)
        return (F.length("text").cast(like.schema[name].dataType) if name == "n_chars" else F.col(f"others.`{name}`")).alias(name)
    return found.select(*map(column, like.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that a severity model fitted on the labels table takes for toxic.

    Documents without text stay, and so do all if none is labelled toxic.
    """
    model = severity.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    scored = severity.score(spark, docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("others"), "text"), model).filter("not is_toxic")
    return scored.select(*(F.col("text") if c == "text" else F.col(f"others.`{c}`").alias(c) for c in docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document, that of the smallest id, of each group linked by five-word shingles at 0.8 or more.

    Blank documents are in no group and all stay.  Ids may be missing or repeated.
    """
    groups = jaccard.keyed_groups(spark, docs, width=5, percent=80)
    firsts = groups.filter("n_shingles > 0 and doc_id <=> component_id").groupBy("group_key", "doc_id").agg(F.min("text_key").alias("text_key"))
    blanks = groups.filter("n_shingles = 0").select("doc_id", "text_key").distinct()
    kept = firsts.select("doc_id", "text_key", F.lit(False).alias("blank")).unionByName(blanks.withColumn("blank", F.lit(True))).withColumnsRenamed({"doc_id": "kept_id", "text_key": "kept_key"})
    keyed = _packed(docs).withColumns({"text_key": F.xxhash64(F.coalesce("text", F.lit(""))), "row": F.monotonically_increasing_id()})
    found = keyed.join(kept, keyed["doc_id"].eqNullSafe(kept["kept_id"]) & (keyed["text_key"] == kept["kept_key"]))
    found = found.withColumn("row", F.when(F.col("blank"), F.col("row"))).dropDuplicates(["doc_id", "text_key", "row"])
    return found.select(*(F.col(c) if c in ("doc_id", "text") else F.col(f"others.`{c}`").alias(c) for c in docs.columns))


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts passages that occur more than once; documents of which nothing is left go.  Null texts become empty."""
    cut = repeats.remove_repeats(spark, _packed(docs), window=REPEATED_BYTES).filter("n_removed = 0 or trim(kept) <> ''")
    return _unpacked(cut.select("doc_id", F.col("kept").alias("text"), F.col("row.others").alias("others")), docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces personal data by the name of its kind.  Null texts become empty."""
    return _unpacked(personal.redact(personal.find_personal_data(_packed(docs))), docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places every document's tokens in training sequences of 2048."""
    return packing.pack_documents(spark, docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), capacity=2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("repeated_passages", cut_repeats),
    ("personal_data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table of ``folder``; returns the placed pieces.

    The table has doc_id and text; further columns of any name pass through
    unchanged, but n_chars, which is kept at the text's length.  An empty table gives
    no pieces, a blank document a piece of its own.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(spark, stage(spark, docs, folder), name)
    return docs
