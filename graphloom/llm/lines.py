"""Repeated lines, also with a few edits: a segment-partition edit join.

If two lines are at most ``threshold`` edits apart and one is cut into ``threshold +
1`` segments, at least one segment stands unchanged in the other (Li, Deng, Wang and
Feng, "Pass-Join", 2011).  Segments have fixed places for each length of line, so a
line looks for those of its own length and of slightly shorter lines, at few places
each.  Lines that share a segment are compared by their edit distance.

Few lines are like any other.  A first pass finds those that may be, by segments counted
from the nearer end of the line, whose places hardly depend on its length: a third of
the keys or less.

Everything is a DataFrame expression.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphloom.llm.links import linked_groups
from graphloom.llm.tables import saved

#: Edits that link two lines, by the least characters of the shorter one.  Below the
#: first length only equal lines are linked: too many are alike by chance.
EDITS = ((40, 1), (80, 2), (160, 3))
#: Lines too short for edits are boilerplate, and not just common words, if they have
#: three words or more and stand in so many places.
SHORT_COPIES = 5
_THREE_WORDS = r"(?:\p{L}+\P{L}+){2}\p{L}"
#: More keys than any line has.
_ALL_KEYS = 1 << 16
#: One edit changes the number of characters of each of these classes by one at most.
CLASSES = ("aeiou", "tnsrhl", " .,0123456789")


def segment_keys(line: Column, threshold: int) -> Column:
    """Keys of the line's parts that may be a segment of a line of equal length or up
    to ``threshold`` characters shorter.  Two lines within the threshold have a key in
    common."""
    parts = threshold + 1
    # i bounds the edits before the segment, threshold - i those after it
    places = F.array(*(
        F.struct(F.lit(shorter).alias("shorter"), F.lit(i).alias("i"), F.lit(shift).alias("shift"))
        for shorter in range(threshold + 1) for i in range(parts)
        for shift in range(max(-i, shorter - threshold + i), min(i, shorter + threshold - i) + 1)))

    def key(n: Column, place: Column) -> Column:
        length, i = n - place["shorter"], place["i"]
        size, longer = F.floor(length / parts).cast("int"), length % parts  # the last segments have one more
        start = size * i + F.greatest(longer - parts + i, F.lit(0))
        width = size + F.when(longer >= parts - i, 1).otherwise(0)
        return F.xxhash64(length, i, F.substring(line, start + place["shift"] + 1, width))

    return _with(F.length(line), lambda n: F.transform(places, lambda place: key(n, place)))


def outer_keys(lines: DataFrame, edits: tuple[tuple[int, int], ...]) -> DataFrame:
    """``(id, keys)`` of parts near both ends of the lines ``(id, line)``.  Two lines within
    the ``edits`` for the shorter one have a key in common.  A line has one or two rows.

    Lines of similar length are cut alike, into one segment more than edits.  Half of the
    segments count from the start and half from the end.  In one of the halves edits are
    fewer than segments, so there the ``i``-th segment stands unchanged after ``i`` edits,
    for some ``i``.  That also holds of shorter segments, so long lines aren't read whole.
    """
    most = edits[-1][1]
    # lengths are alike if their first three binary digits are; each kind is named by its least
    steps = [(n - n % (1 << max(n.bit_length() - 3, most.bit_length())), t) for n, t in edits]
    widths = {t: least // (t + 1) for least, t in steps}
    outer = F.lit(max((t // 2 + 1) * (width + 1) for t, width in widths.items()))

    def kind(n: Column) -> Column:
        step = F.pow(F.lit(2), F.greatest(F.length(F.bin(n)) - 3, F.lit(most.bit_length()))).cast("int")
        return n - n % step

    def keys(threshold: int) -> Column:
        width = widths[threshold]
        from_start = [(i, "head", i * width + 1) for i in range(threshold // 2 + 1)]
        from_end = [(-i, "tail", -i * width) for i in range(1, (threshold + 1) // 2 + 1)]
        return F.array(*(
            F.xxhash64("kind", F.lit(i), F.substring(text, start + shift, width))
            for i, text, start in from_start + from_end for shift in _shifts(i)))

    ends = lines.select("id", F.left("line", outer).alias("head"), F.right("line", outer).alias("tail"), F.length("line").alias("n"))
    # a shorter line within the edits may be of the kind below
    kinds = F.array_distinct(F.array(kind(F.col("n")), kind(F.greatest(F.col("n") - most, F.lit(edits[0][0])))))
    return ends.select("id", "head", "tail", F.explode(kinds).alias("kind")).select(
        "id", by_length(steps, F.col("kind"), keys).alias("keys"))


def _shifts(i: int) -> range:
    """How far edits before the ``i``-th segment may move it; those from the end count from -1."""
    before = i if i >= 0 else -i - 1
    return range(-before, before + 1)


def by_length(edits: Sequence[tuple[int, int]], length: Column, value: Callable[[int], Column]) -> Column:
    """``value`` of the threshold for lines of this length."""
    steps = reversed(edits[1:])
    return F.coalesce(*(F.when(length >= least, value(t)) for least, t in steps), value(edits[0][1]))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, wherever the optimizer moves it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def within_edits(a: Column, b: Column, threshold: int) -> Column:
    """Whether two strings are at most ``threshold`` insertions, deletions or
    substitutions apart."""
    return F.levenshtein(a, b, threshold) >= 0  # -1 beyond the threshold


def _sharing_a_part(rows: DataFrame) -> DataFrame:
    """The ids of the rows ``(id, keys)`` that have a key in common with another id."""
    dealt = rows.select("id", F.explode(F.array_distinct("keys")).alias("key")).repartition("key")
    shared = dealt.groupBy("key").agg(F.min("id").alias("least"), F.max("id").alias("last")).where("least < last")
    return saved(dealt.join(shared.hint("shuffle_hash"), "key", "left_semi").select("id").distinct(), "likely-lines")


def line_groups(lines: DataFrame, edits: tuple[tuple[int, int], ...] = EDITS) -> DataFrame:
    """``(id, component)`` of the lines ``(id, line)`` within ``edits`` of another one,
    directly or through others.  Rows of equal id are copies.

    ``edits`` has pairs of a length and a threshold, both rising.  The shorter line of a
    pair decides; so a line that is little longer than a step also has the keys below it.
    """
    n_chars = F.length("line")
    ends = [least for least, _ in edits[1:]] + [None]
    keys = F.concat(*(
        F.when((n_chars >= least) & (F.lit(True) if end is None else n_chars < end + threshold),
               segment_keys(F.col("line"), threshold)).otherwise(F.array().cast("array<bigint>"))
        for (least, threshold), end in zip(edits, ends, strict=True)))
    long_lines = lines.where(n_chars >= edits[0][0]).select("id", "line")
    likely = _sharing_a_part(outer_keys(long_lines, edits).distinct())
    # copies go before texts are shuffled; the hints keep the plans alike at every size
    found = long_lines.dropDuplicates(["id"]).join(likely.hint("merge"), "id", "left_semi")
    rows = saved(found.select("id", "line", keys.alias("keys")), "segments")

    def load(ids: DataFrame) -> DataFrame:
        found = rows.join(ids.hint("merge"), "id", "left_semi")
        counts = F.array(*(F.length(F.translate("line", c, "")) for c in CLASSES), by_length(edits, n_chars, F.lit))
        return found.select("id", F.col("line").alias("content"), counts.alias("detail"))

    def counts_agree(a: Column, b: Column) -> Column:
        return reduce(Column.__and__, (
            F.abs(a[i] - b[i]) <= F.least(a[len(CLASSES)], b[len(CLASSES)]) for i in range(len(CLASSES))))

    def linked(a: Column, b: Column) -> Column:
        return by_length(edits, F.least(F.length(a), F.length(b)), lambda threshold: within_edits(a, b, threshold))

    return linked_groups(rows.select("id", "keys"), load, counts_agree, linked, rounds=(_ALL_KEYS,))


def repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    edits: tuple[tuple[int, int], ...] = EDITS,
) -> DataFrame:
    """One row for each line of every document:
    ``(id_col, line_no, first_id, first_line_no, group_size, kept)``.

    Lines are equal, or linked if they are within the ``edits`` for their length; what
    links connect is one group.  Its first line, by id and line number from 0, is the one
    kept.  Lines end at a line feed.  Null texts have no rows.
    Rows that repeat an id and a line are all kept if that line is.  Other columns
    are ignored.
    """
    lines = docs.select(F.col(id_col).alias("doc"), F.posexplode(F.split(text_col, "\n")).alias("line_no", "line"))
    # 64 bits name a line; the others tell equal names of different lines apart
    key = {"id": F.xxhash64("line"), "check": F.hash("line"), "n_chars": F.length("line")}
    places = saved(lines.select("doc", "line_no", *(c.alias(n) for n, c in key.items())), "line-places")
    equal = places.groupBy(*key).agg(
        F.min(F.struct("doc", "line_no")).alias("first"), F.count(F.lit(1)).alias("size"))
    groups = line_groups(lines.select(key["id"].alias("id"), "line"), edits)
    linked = saved(equal.join(groups, "id", "left"), "line-groups")
    merged = linked.where("component IS NOT NULL").groupBy("component").agg(
        F.min("first").alias("group_first"), F.sum("size").alias("group_size"))
    final = linked.join(merged, "component", "left").select(
        *key, F.coalesce("group_first", "first").alias("first"), F.coalesce("group_size", "size").alias("group_size"))
    return places.join(final, list(key)).select(
        F.col("doc").alias(id_col), "line_no", F.col("first.doc").alias("first_id"),
        F.col("first.line_no").alias("first_line_no"), "group_size",
        F.struct("doc", "line_no").eqNullSafe(F.col("first")).alias("kept"))


def drop_repeated_lines(docs: DataFrame, repeated: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without the lines that ``repeated`` doesn't keep.

    Of lines too short for edits only boilerplate goes, see ``SHORT_COPIES``.  All
    columns stay.  A document that loses lines and has no text left is dropped.
    """
    gone = repeated.where(~F.col("kept")).groupBy(F.col(id_col).alias("id")).agg(
        F.collect_set("line_no").alias("lines"),
        F.collect_set(F.when(F.col("group_size") >= SHORT_COPIES, F.col("line_no"))).alias("common")).alias("gone")
    text = F.col(f"document.{text_col}")

    def stays(line: Column, i: Column) -> Column:
        boilerplate = F.array_contains("gone.common", i) & F.rlike(line, F.lit(_THREE_WORDS))
        return ~F.array_contains("gone.lines", i) | ((F.length(line) < EDITS[0][0]) & ~boilerplate)

    left = F.when(F.col("gone.id").isNull(), text).otherwise(F.array_join(F.filter(F.split(text, "\n"), stays), "\n"))
    # the documents' own columns stay in a struct, whatever their names
    found = docs.select(F.struct("*").alias("document")).join(gone, F.col(f"document.{id_col}") == F.col("gone.id"), "left")
    return found.select("document", left.alias("left"), (F.length(left) < F.length(text)).alias("shorter")).where(
        F.expr("shorter IS NOT TRUE") | F.rlike("left", F.lit(r"\S"))).select(*(
            F.col("left").alias(c) if c == text_col else F.col(f"document.`{c}`") for c in docs.columns))
