"""Secrets in text, told apart by who else holds them.

A credential copied from documentation turns up in many repositories, of many
owners or of one; a live one belongs to a single owner and few repositories.  Candidates are therefore hashed and counted by
distinct repositories and owners over the whole corpus.  That also settles long
random tokens that no pattern names: they are reported only where one owner has
them in few repositories.  Built-in expressions only; texts are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefeed.llm import spans
from changefeed.llm.staging import staged

ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = {
    "assign": ASSIGNED,
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    # Any long token, kept below only if it mixes cases and digits.
    "live": r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+",
}
KINDS = [*PATTERNS]
#: Repositories, of one owner or several, from which on a value counts as widely copied.
COPIED_REPOSITORIES = 3
_PLACEHOLDER = r"(?i)example|sample|changeme|placeholder|your[_-]|x{6}|(.)\1{7}"


def find_secrets(spark: SparkSession, documents: DataFrame, owner: str, repository: str) -> DataFrame:
    """Secret spans of every document, with the ownership of their values.

    ``owner`` and ``repository`` are SQL expressions over ``documents``.  Base
    kinds are assign (a named value of 6 or more characters), access (key ids
    of 20 or more) and hex (24 or more digits); kind live adds long mixed tokens
    outside those that one owner alone holds.  Returns per row: doc_id, base and
    found (spans without and with the added kind, by start), n_copied (base spans
    whose value COPIED_REPOSITORIES and more have), n_owner_only (those whose value
    fewer have, all of one owner) and n_repositories (of the base value that most have).
    Null texts are empty, null owners count as one owner, other columns are ignored.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
                            F.coalesce(F.expr(owner).cast("string"), F.lit("")).alias("owner"), F.coalesce(F.expr(repository).cast("string"), F.lit("")).alias("repository"))
    found = spans.with_spans(docs, "text", PATTERNS)
    assigned = F.filter("assign", lambda s: F.length(F.regexp_extract(s["value"], ASSIGNED, 2)) >= 6)
    mixed = F.filter("live", lambda s: s["value"].rlike("[0-9]") & s["value"].rlike("[a-z]") & s["value"].rlike("[A-Z]") & ~s["value"].rlike(_PLACEHOLDER))
    found = found.select("doc_id", "owner", "repository", F.concat(assigned, "access", "hex").alias("base"), mixed.alias("live"))
    found = found.select("doc_id", "owner", "repository", spans.by_start(F.concat("base", spans.apart(F.col("live"), F.col("base"))), KINDS).alias("found"))
    # The row number is fixed once written.
    found = staged(spark, found.withColumn("row", F.monotonically_increasing_id()), "secret-candidates")

    value = F.when(F.col("span.kind") == "assign", F.regexp_extract("span.value", ASSIGNED, 2)).otherwise(F.col("span.value"))
    each = found.filter(F.size("found") > 0).select("row", "owner", "repository", F.explode("found").alias("span")).withColumn("secret", F.sha2(value, 256))
    holders = (each.select("secret", "repository", "owner").distinct().groupBy("secret", "owner").agg(F.count("*").alias("repositories"))
               .groupBy("secret").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories")))
    held = each.join(holders, "secret").withColumn("copied", F.col("repositories") >= COPIED_REPOSITORIES)
    judged = held.withColumn("owned", F.expr("owners = 1 and not copied")).filter("span.kind <> 'live' or owned")
    rows = judged.groupBy("row").agg(
        F.collect_list("span").alias("found"), F.count_if(F.expr("span.kind <> 'live' and owned")).alias("n_owner_only"),
        F.count_if(F.expr("span.kind <> 'live' and copied")).alias("n_copied"),
        F.max(F.expr("if(span.kind <> 'live', repositories, 0)")).alias("n_repositories"))
    out = found.select("doc_id", "row").join(rows, "row", "left").withColumn("found", spans.by_start(F.coalesce("found", spans.none()), KINDS))
    return out.select("doc_id", F.filter("found", lambda s: s["kind"] != "live").alias("base"), "found",
                      *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_owner_only", "n_copied", "n_repositories")))
