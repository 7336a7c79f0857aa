"""Chat formatting of turns whose content has typed parts.

A turn's content is a list of parts, each of a kind: text, or an attachment such
as an image, an audio clip or a document.  Text is copied, with strings that would
control the model escaped; an attachment becomes a placeholder, and is recorded
with its reference, its place and the number of tokens that the placeholder expands
to.  Everything is a DataFrame expression.

A turn is written as ``<s>[INST role]text[/INST]</s>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART = "struct<kind:string,text:string,ref:string,units:double>"
#: Tokens for each unit of an attachment: an image tile, a second of audio, a page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 512}

#: What opens or closes a turn, or stands for an attachment.
_CONTROL = "/?(?:s>|INST|" + "|".join(f"{k}>" for k in TOKENS_PER_UNIT) + ")"
_TURN = r"(?s)<s>\[INST ([^\]]*)\](.*?)\[/INST\]</s>"


def escape(text: Column) -> Column:
    """Put a backslash into every control string, after the first character; one
    more if it has some already.  ``unescape`` takes it out again."""
    return F.regexp_replace(text, rf"([<\[])(\\*)(?={_CONTROL})", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)(?={_CONTROL})", "$1$2")


def _role(role: Column) -> Column:
    return F.replace(F.replace(F.coalesce(role, F.lit("")), F.lit("%"), F.lit("%25")), F.lit("]"), F.lit("%5D"))


def _is_attachment(part: Column) -> Column:
    return F.coalesce(part["kind"].isin(list(TOKENS_PER_UNIT)), F.lit(False))


def _flat(parts: Column) -> Column:
    """The parts as one text with placeholders.

    Texts without an attachment between them are joined before they are escaped, as control
    strings could else come about where they meet.
    """
    start = F.struct(F.lit("").alias("done"), F.lit("").alias("open"))
    joined = F.aggregate(parts, start, lambda s, part: F.when(_is_attachment(part), F.struct(
        F.concat(s["done"], escape(s["open"]), F.lit("<"), part["kind"], F.lit(">")).alias("done"), F.lit("").alias("open")))
        .otherwise(F.struct(s["done"].alias("done"), F.concat(s["open"], F.coalesce(part["text"], F.lit(""))).alias("open"))),
        lambda s: F.concat(s["done"], escape(s["open"])))
    return F.when(F.size(parts) > 0, joined).otherwise("")


def _expanded(part: Column) -> Column:
    """Tokens that a placeholder stands for, at least one; none for text."""
    tokens = F.lit(0)
    for kind, each in TOKENS_PER_UNIT.items():
        tokens = F.when(part["kind"] == kind, F.greatest(
            F.ceil(F.coalesce(part["units"], F.lit(1.0)) * each).cast("int"), F.lit(1))).otherwise(tokens)
    return tokens


def format_conversations(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
    parts_col: str = "parts", learn: tuple[str, ...] = ("assistant",),
) -> DataFrame:
    """One row per conversation: ``(conv_col, formatted, loss_spans, attachments,
    expanded_tokens)``.

    ``parts_col`` is an array of ``PART``.  Parts of an unknown or null kind count as
    text; null texts, roles and part lists count as empty.  Turns are ordered by
    ``turn_col``, nulls first; turns of equal number by role and content.  Repeated
    rows are repeated turns.  Other columns are ignored.

    ``loss_spans`` marks the text of the roles in ``learn`` by start and end in code
    points, end exclusive.  ``attachments`` lists kind, reference, expanded tokens
    and the turn's place in the conversation, in order of appearance.

    A conversation is one row of the result, and so has to fit in a row.
    """
    parts = F.coalesce(F.col(parts_col), F.array().cast(f"array<{PART}>"))
    flat = turns.select(
        F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        _flat(parts).alias("text"),
        F.transform(F.filter(parts, _is_attachment), lambda p: F.struct(
            p["kind"].alias("kind"), p["ref"].alias("ref"), _expanded(p).alias("tokens"))).alias("attached"))
    grouped = flat.groupBy("conv").agg(F.sort_array(F.collect_list(
        F.struct("turn", "role", "text", "attached"))).alias("turns"))
    opened = F.transform("turns", lambda t: F.struct(
        F.concat(F.lit("<s>[INST "), _role(t["role"]), F.lit("]")).alias("head"), t["text"].alias("text"),
        t["role"].isin(list(learn)).alias("learn")))
    tail = "[/INST]</s>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def place(state: Column, t: Column) -> Column:
        begin = state["at"] + F.length(t["head"])
        end = begin + F.length(t["text"])
        return F.struct(
            (end + len(tail)).alias("at"),
            F.when(t["learn"], F.array_append(state["spans"], F.struct(begin.alias("start"), end.alias("end"))))
            .otherwise(state["spans"]).alias("spans"))

    attachments = F.flatten(F.transform("turns", lambda t, i: F.transform(t["attached"], lambda a: F.struct(
        a["kind"].alias("kind"), a["ref"].alias("ref"), a["tokens"].alias("tokens"), i.alias("turn")))))
    return grouped.withColumn("opened", opened).select(
        F.col("conv").alias(conv_col),
        F.array_join(F.transform("opened", lambda t: F.concat(t["head"], t["text"], F.lit(tail))), "").alias("formatted"),
        F.aggregate("opened", start, place, lambda s: s["spans"]).alias("loss_spans"),
        attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"), lambda n, a: n + a["tokens"]).alias("expanded_tokens"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of ``(role, text)``, text
    without escapes."""
    roles = F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(1))
    texts = F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(2))
    return F.transform(F.arrays_zip(roles, texts), lambda t: F.struct(
        F.replace(F.replace(t["0"], F.lit("%5D"), F.lit("]")), F.lit("%25"), F.lit("%")).alias("role"),
        unescape(t["1"]).alias("text")))


def read_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, without escapes, in order."""
    return F.transform(loss_spans, lambda s: unescape(
        F.substring(formatted, s["start"] + 1, s["end"] - s["start"])))
