"""Secret scans: rules for known kinds of credentials, and two character Markov
models that find random strings which no rule describes.

Everything is a DataFrame expression.  Spark's regular-expression functions return
matches but not where they are, so a text is also split at its matches: the
lengths of the pieces and of the matches add up to positions.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A kind of credential: a match counts if ``group`` of ``pattern`` has
    ``least`` characters or more."""

    kind: str
    pattern: str
    group: int
    least: int


RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    # these two take whole runs, so their length can stand in the pattern
    Rule("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}", 0, 16),
)
#: Strings that the models judge, and the kind of the spans that they add: whole base64
#: strings, then their parts, as a random part of a path is lost among its names.
#: Rulers such as a row of slashes don't start one.
CANDIDATES = (
    Rule("random", r"(?![+/_-]{4})[A-Za-z0-9+/_-]{20,}={0,2}", 0, 20),
    Rule("random", r"[A-Za-z0-9_-]{20,}", 0, 20),
)
#: Distinct characters of a candidate.
ALPHABET = 67
#: Pairs that the frequency of single characters counts for.
PRIOR = 16

_SPANS = "array<struct<start:int,rank:int,end:int,kind:string,match:string>>"


def _spans(text: Column, rule: Rule, rank: int) -> Column:
    """The rule's spans in the text, in code points, end exclusive."""
    none = F.array().cast(_SPANS)
    gaps = F.transform(F.split(text, rule.pattern, -1), lambda piece: F.length(piece))
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))

    def append(found: Column, x: Column) -> Column:
        start = F.coalesce(F.get(found, F.size(found) - 1)["end"], F.lit(0)) + x["0"]
        return F.when(x["1"].isNull(), found).otherwise(F.array_append(found, F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), (start + F.length(x["1"])).alias("end"),
            F.lit(rule.kind).alias("kind"), x["1"].alias("match"))))

    placed = F.aggregate(F.arrays_zip(gaps, matches), none, append)
    if rule.group:
        placed = F.filter(placed, lambda s: F.length(
            F.regexp_extract(s["match"], rule.pattern, rule.group)) >= rule.least)
    return F.when(F.rlike(text, F.lit(rule.pattern)), placed).otherwise(none)


def label_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = 4000) -> DataFrame:
    """``(string, random)``: training strings for the models, from documents.

    What the rules match counts as random, other words of four characters or more
    as ordinary.  ``sample`` bounds the documents read for it: a hash of the id
    picks about so many, or all if there are fewer.
    """
    total = max(docs.count(), 1)
    text = F.col(text_col)
    shortest = min(r.least for r in RULES)  # a plain word after "token:" is no credential
    chosen = docs.where(F.pmod(F.xxhash64(F.col(id_col)), F.lit(total)) < sample).select(text.alias("text"))
    any_rule = "|".join(f"(?:{r.pattern})" for r in RULES)
    random = F.transform(
        F.regexp_extract_all("text", F.lit(any_rule), F.lit(0)), lambda s: F.regexp_extract(s, "[A-Za-z0-9+/_-]+={0,2}$", 0))
    random = F.filter(random, lambda s: F.length(s) >= shortest)
    ordinary = F.regexp_extract_all(F.regexp_replace("text", any_rule, " "), F.lit("[A-Za-z0-9+/_-]{4,}={0,2}"), F.lit(0))
    return chosen.select(F.explode(F.concat(
        F.transform(random, lambda s: F.struct(s.alias("string"), F.lit(True).alias("random"))),
        F.transform(ordinary, lambda s: F.struct(s.alias("string"), F.lit(False).alias("random"))),
    )).alias("s")).select("s.*")


def learn_ratios(labelled: DataFrame) -> Column:
    """Train both models on ``(string, random)`` rows: an array column whose element
    ``128 * a + b`` is the log-likelihood ratio of character ``b`` after ``a``,
    random against ordinary.

    Pairs seen rarely lean on how frequent their second character is.  Without random
    examples that model is uniform, as random strings are.
    """
    pairs = labelled.where("string IS NOT NULL").select("random", F.explode(F.transform(
        F.sequence(F.lit(1), F.greatest(F.length("string") - 1, F.lit(1))),
        lambda i: F.substring(F.col("string"), i, F.lit(2)))).alias("pair"))
    counts = {
        (r["random"], r["pair"]): r["n"]
        for r in pairs.where("pair RLIKE '^[A-Za-z0-9+/=_-]{2}$'")
        .groupBy("random", "pair").agg(F.count(F.lit(1)).alias("n")).collect()}  # at most 2 * ALPHABET ** 2 rows
    before, after, total = Counter(), Counter(), Counter()
    for (random, pair), n in counts.items():
        before[random, pair[0]] += n
        after[random, pair[1]] += n
        total[random] += n

    def log_p(random: bool, pair: str) -> float:
        alone = (after[random, pair[1]] + 1) / (total[random] + ALPHABET)
        return math.log((counts.get((random, pair), 0) + PRIOR * alone) / (before[random, pair[0]] + PRIOR))

    ratios = (log_p(True, chr(a) + chr(b)) - log_p(False, chr(a) + chr(b)) for a in range(128) for b in range(128))
    return F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")


def _ratio(string: Column, ratios: Column) -> Column:
    """The string's log-likelihood ratio; positive if it looks random."""
    start = F.struct(F.lit(0.0).alias("sum"), F.lit(-1).alias("last"))
    return F.aggregate(
        F.transform(F.split(string, ""), lambda c: F.ascii(c)), start,
        lambda s, c: F.struct(
            (s["sum"] + F.when(s["last"] < 0, 0.0).otherwise(F.get(ratios, s["last"] * 128 + c))).alias("sum"),
            c.alias("last")),
        lambda s: s["sum"])


def find_secrets(docs: DataFrame, ratios: Column, text_col: str = "text", margin: float = 10.0) -> DataFrame:
    """``(document, spans)`` for every row, from its whole text; ``document`` is a struct
    of all the row's columns.

    ``spans`` has a struct ``(start, rank, end, kind, match)`` per secret, sorted
    by start and then by the order of the rules.  Positions are code points, end
    exclusive.  Spans of one rule don't overlap.  Strings whose ratio exceeds
    ``margin`` are added unless they overlap a rule's span; parts of an added string are not.  Null texts have no
    spans; repeated rows each get theirs.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.struct("*").alias("document"), F.concat(*(_spans(text, r, i) for i, r in enumerate(RULES))).alias("known"),
        *(_spans(text, r, len(RULES) + i).alias(f"candidates{i}") for i, r in enumerate(CANDIDATES)))
    for i in range(len(CANDIDATES)):
        new = F.filter(f"candidates{i}", lambda c: ~F.exists(
            "known", lambda k: (k["start"] < c["end"]) & (c["start"] < k["end"])) & (_ratio(c["match"], ratios) > margin))
        rows = rows.withColumn("known", F.concat("known", new))
    return rows.select("document", F.array_sort("known").alias("spans"))


def mask_secrets(text: Column, spans: Column, mask: str = "<secret>") -> Column:
    """The text with every stretch of its spans replaced by ``mask``."""
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    masked = F.aggregate(
        spans, start,
        lambda done, s: F.struct(
            F.when(s["start"] < done["at"], done["text"]).otherwise(F.concat(
                done["text"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit(mask))).alias("text"),
            F.greatest(done["at"], s["end"]).alias("at")),
        lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, masked).otherwise(text)
