"""Personal data found by voting labelers and a classifier trained on their votes.

Strict patterns give the base spans.  Looser ones propose more, and three
labelers vote on every span: its exact form (regex), known domains, calling codes
and issuers (gazetteer), and the words before it (context).  Votes are counted by
pattern over the whole corpus, a few hundred rows at most, from which
expectation-maximisation estimates how reliable each labeler is.  A logistic
classifier over span features is then trained on the resulting probabilities and
decides on the proposed spans.  Built-in expressions only.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changefeed.llm import spans
from changefeed.llm.staging import staged

# \G lets a match follow the one before directly; otherwise matches start where a run of such characters does.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){15,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "local_phone": r"(?<![0-9+.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
    "spelled_email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}\x20?[(\[]at[)\]]\x20?[A-Za-z0-9-]++(?:\x20?(?:\.|[(\[]dot[)\]])\x20?[A-Za-z0-9-]++)++",
}
BASE = ["email", "ip", "card", "phone"]
KINDS = [*PATTERNS]
LABELERS = ["regex", "gazetteer", "context"]
_OCTET = r"0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"

#: What a span of each kind looks like when it is written in full.
_FORM = {
    "email": r"^[A-Za-z0-9][^@]*[A-Za-z0-9]@.*\.[A-Za-z]{2,}$", "ip": r"^[1-9][0-9]*(\.(0|[1-9][0-9]*)){3}$", "card": r"^[3-6][0-9]{3}([ -]?[0-9]{4}){3}$",
    "phone": r"^\+[1-9][0-9 ().-]{8,}$", "local_phone": r"^(\([2-9][0-9]{2}\) |[2-9][0-9]{2}[.-])[2-9][0-9]{2}[.-][0-9]{4}$", "spelled_email": r"(dot|\.).*[A-Za-z]{2,}$",
}
#: Common top-level domains, private address ranges, card issuers and calling codes.
_KNOWN = {
    "email": r"\.(com|org|net|edu|gov|io|de|fr|es|uk|eu)$", "ip": r"^(10|127|172|192)\.", "card": r"^(4|5[1-5]|34|37|6011|65)",
    "phone": r"^\+(1|33|34|39|44|49|7|81|86|91)", "local_phone": r"555", "spelled_email": r"(com|org|net|edu|gov|io|de|fr|es|uk|eu)$",
}
_CUES = r"(?i)\b(e-?mail|mail|phone|tel|telefon|call|contact|kontakt|fax|mobile|card|visa|server|host|address)\b"
_COUNTER_CUES = r"(?i)\b(version|isbn|issn|order|invoice|ticket|figure|section|chapter)\b"
_BEFORE = 40


@dataclass(frozen=True)
class SpanModel:
    """Reliability of each labeler as P(yes | personal) and P(yes | not), and the classifier's weights by feature."""

    reliability: dict[str, tuple[float, float]]
    weights: dict[str, float]


def _luhn(digits: Column) -> Column:
    """Doubles every second digit from the right; the digit sum must end in 0."""
    back = F.reverse(digits)
    def digit(i: Column) -> Column:
        d = F.substring(back, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return F.when(d > 9, d - 9).otherwise(d)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, i: total + digit(i)) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{_OCTET}(\.{_OCTET}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(16, 19), _luhn(digits)).otherwise(False)
    return F.length(digits).between(8, 15) if kind == "phone" else F.lit(True)


def _valid_spans(kind: str) -> Column:
    return F.filter(kind, lambda s: _valid(kind, s["value"]))


def _vote(yes: Column, no: Column) -> Column:
    return F.when(yes, 1).when(no, 0)


def annotate(documents: DataFrame) -> DataFrame:
    """``documents`` with base (valid spans of the base kinds, by kind), proposed (other spans, outside those) and votes on both in turn."""
    df = documents.withColumn("text", F.coalesce("text", F.lit(""))).drop("base", "proposed", "votes", *KINDS)
    df = spans.with_spans(df, "text", PATTERNS)
    base = F.concat(*(_valid_spans(k) for k in BASE))
    loose = F.concat(*(F.col(k) for k in KINDS if k not in BASE))
    df = df.withColumn("base", base).withColumn("proposed", spans.apart(loose, F.col("base"))).drop(*KINDS)
    return df.withColumn("votes", F.transform(F.concat("base", "proposed"), lambda s: F.struct(*(v.cast("int").alias(k) for k, v in _votes(F.col("text"), s).items()))))


def _votes(text: Column, span: Column) -> dict[str, Column]:
    """Each labeler's vote on a span: 1, 0 or null."""
    start = F.greatest(span["start"] - _BEFORE, F.lit(0))
    before = F.substring(text, start + 1, span["start"] - start)
    return {"regex": _vote(_by_kind(_FORM, span), F.lit(True)), "gazetteer": _vote(_by_kind(_KNOWN, span), span["kind"].isin("ip", "card")),
            "context": _vote(before.rlike(_CUES), before.rlike(_COUNTER_CUES))}


def _by_kind(table: dict[str, str], span: Column) -> Column:
    out = F.lit(False)
    for kind, pattern in table.items():
        out = F.when(span["kind"] == kind, span["value"].rlike(pattern)).otherwise(out)
    return out


def estimate(patterns: list[tuple[str, tuple[int | None, ...], int]], rounds: int = 50) -> SpanModel:
    """Expectation-maximisation over (kind, votes, count), then a classifier fitted to the probabilities.

    Labelers err independently given the truth, and each kind has a share of
    true spans of its own.  Starts from labelers that are right more often than not.
    """
    share = {k: 0.5 for k, _, _ in patterns}
    trust = [(0.8, 0.3)] * len(LABELERS)
    chance = [0.5] * len(patterns)
    for _ in range(rounds):
        for i, (kind, votes, _) in enumerate(patterns):
            yes, no = share[kind], 1 - share[kind]
            for (p, q), v in zip(trust, votes):
                if v is not None:
                    yes, no = yes * (p if v else 1 - p), no * (q if v else 1 - q)
            chance[i] = yes / (yes + no)
        for k in share:
            rows = [(c, n) for c, (kind, _, n) in zip(chance, patterns) if kind == k]
            share[k] = (1 + sum(c * n for c, n in rows)) / (2 + sum(n for _, n in rows))
        for j in range(len(LABELERS)):
            rows = [(c, n, votes[j]) for c, (_, votes, n) in zip(chance, patterns) if votes[j] is not None]
            trust[j] = ((4 + sum(c * n * v for c, n, v in rows)) / (5 + sum(c * n for c, n, _ in rows)),
                        (1 + sum((1 - c) * n * v for c, n, v in rows)) / (5 + sum((1 - c) * n for c, n, _ in rows)))
    names = [*share, *(f"{x}{v}" for x in LABELERS for v in (0, 1))]
    weights, total = dict.fromkeys(names, 0.0), max(1, sum(n for _, _, n in patterns))
    for _ in range(400):
        slope = dict.fromkeys(names, 0.0)
        for c, (kind, votes, n) in zip(chance, patterns):
            on = [kind, *(f"{x}{v}" for x, v in zip(LABELERS, votes) if v is not None)]
            error = c - 1 / (1 + math.exp(-sum(weights[f] for f in on)))
            for f in on:
                slope[f] += error * n / total
        weights = {f: w + 2 * slope[f] - 1e-3 * w for f, w in weights.items()}
    return SpanModel(dict(zip(LABELERS, trust)), weights)


def train(annotated: DataFrame) -> SpanModel:
    """Fits on the votes over all spans of an annotated table; only counts by vote pattern reach the driver."""
    each = annotated.filter("size(votes) > 0").select(F.explode(F.arrays_zip(F.concat("base.kind", "proposed.kind").alias("kind"), "votes")).alias("span"))
    rows = each.groupBy("span.kind", *(F.col(f"span.votes.{x}").alias(x) for x in LABELERS)).count().collect()
    return estimate(sorted(((r["kind"], tuple(r[x] for x in LABELERS), r["count"]) for r in rows), key=str))


def decide(annotated: DataFrame, model: SpanModel) -> DataFrame:
    """``annotated`` with found: the base spans and the proposed ones that the classifier takes for personal data."""
    def personal(span: Column, votes: Column) -> Column:
        score = F.lit(0.0)
        for k in KINDS:
            score = F.when(span["kind"] == k, F.lit(model.weights.get(k, 0.0))).otherwise(score)
        for x in LABELERS:
            score = score + F.when(votes[x] == 1, model.weights.get(f"{x}1", 0.0)).when(votes[x] == 0, model.weights.get(f"{x}0", 0.0)).otherwise(0.0)
        return score > 0
    chosen = F.filter("proposed", lambda s, i: personal(s, F.get("votes", F.size("base") + i)))
    return annotated.withColumn("found", F.concat("base", F.when(F.size("proposed") > 0, chosen).otherwise(spans.none()))).drop("votes")


def find_personal_data(documents: DataFrame, with_text: bool = True) -> DataFrame:
    """``documents`` with base, proposed and found spans (kind, start, stop, value); see the module's description.

    The spans and the votes on them are written once, so each pattern runs once
    over every text; the texts come along unless ``with_text`` is false.  Null texts become
    empty.  Columns of ``documents`` with these names, or named votes or like a kind, are replaced or dropped.
    """
    annotated = annotate(documents)
    annotated = staged(documents.sparkSession, annotated if with_text else annotated.drop("text"), "personal-spans")
    return decide(annotated, train(annotated))


def redact(found: DataFrame) -> DataFrame:
    """``found`` with each found span of its text replaced by <KIND>; overlapping spans give one mark, of the first."""
    def add(done: Column, s: Column) -> Column:
        gap = F.substring(F.col("text"), done["at"] + 1, s["start"] - done["at"])
        mark = F.concat(F.lit("<"), F.upper(s["kind"]), F.lit(">"))
        return F.when(s["start"] < done["at"], F.struct(F.greatest(done["at"], s["stop"]).alias("at"), done["out"].alias("out"))).otherwise(
            F.struct(s["stop"].alias("at"), F.concat(done["out"], F.array(gap, mark)).alias("out")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    text = F.aggregate(spans.by_start(F.col("found"), KINDS), start, add,
                       lambda d: F.concat(F.array_join(d["out"], ""), F.substring(F.col("text"), d["at"] + 1, F.length("text"))))
    return found.withColumn("text", F.when(F.size("found") > 0, text).otherwise(F.col("text")))
