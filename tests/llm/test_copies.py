"""Operators that compare documents or lines, against plain statements of the same rules."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from graphloom.llm import exact, lines, neardup


def components(n: int, linked) -> list[int]:
    """The smallest member of each item's group."""
    least = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


@pytest.mark.parametrize("keep, best", [("smallest", min), ("largest", max)])
def test_exact_copies(spark, keep, best):
    texts = ["Same Text", "same text", "SAME TEXT", "É", "é", None, "", "x" * 100_000] + ["hot"] * 400
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("digest", F.lit(1)).repartition(20)
    groups: dict[str, list[int]] = {}
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for i, t in enumerate(texts):
        groups.setdefault((t or "").translate(lower), []).append(i)
    expected = {(i, best(g), len(g), i == best(g)) for g in groups.values() for i in g}
    found = exact.exact_duplicates(docs, keep=keep).collect()
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in found} == expected and len(found) == len(texts)
    assert exact.exact_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("largest", [False, True])
def test_merged_runs_hold_every_text_once(spark, largest):
    rng = random.Random(8)
    rows = [(rng.choice([None, rng.randrange(-500, 500)]), bytes([rng.choice([0, 7, 255])] * 3 + [rng.randrange(60)] + [0] * 36))
            for _ in range(3000)]
    table = spark.createDataFrame(rows, "id long, key binary").repartition(20).select(
        "id", "key", F.spark_partition_id().alias("run"), (F.hash("key") % 3).alias("slice"))
    ids: dict[bytes, list[float]] = {}
    for i, key in rows:
        ids.setdefault(key, []).append(float("-inf") if i is None else i)
    expected = {(key, (max if largest else min)(found), len(found)) for key, found in ids.items()}
    merged = exact.merge_runs(table, 20, largest).collect()
    assert {(bytes(r.key), float("-inf") if r.best is None else r.best, r["size"]) for r in merged} == expected
    assert len(merged) == len(expected)


def test_runs_of_many_blocks_merge_in_order(monkeypatch):
    monkeypatch.setattr(exact, "BLOCK_ROWS", 4)
    rng = np.random.default_rng(9)
    texts = np.ones(600, exact._TEXT)
    texts["key"] = [b"%03d" % n for n in rng.integers(0, 200, 600)]
    texts["best"] = range(600)
    runs = [list(exact._packed(exact._merge([(0, 0, part)], False))) for part in np.split(texts, 6)]
    # each run comes as one part; cut it into blocks as longer runs are
    blocks = [(0, 0, cut) for run in runs for _, _, whole in exact._blocks(run) for cut in np.array_split(whole, 9)]
    blocks.sort(key=lambda part: part[2]["key"][0])
    merged = np.concatenate([part for _, _, part in exact._blocks(exact._packed(exact._merge(blocks, False)))])
    keys, first, sizes = np.unique(texts["key"], return_index=True, return_counts=True)
    assert (merged["key"] == keys).all() and (merged["best"] == first).all() and (merged["size"] == sizes).all()


@pytest.mark.parametrize("percent", [80, 85])
def test_near_copies_equal_all_pairs(spark, percent):
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(500)]
    texts: list[str | None] = [None, "", " \t", "two Words", "TWO words", "two  words"]
    for _ in range(12):
        base = [rng.choice(vocabulary) for _ in range(rng.randint(60, 200))]
        for _ in range(rng.randint(1, 15)):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    sets = [set(neardup.shingles(t).tolist()) for t in texts]
    linked = [(a, b) for a in range(len(texts)) for b in range(a)
              if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    assert len(linked) > 50
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("bands", F.lit(1))
    found = {r.doc_id: r for r in neardup.near_duplicates(docs, percent=percent).collect()}
    expected = components(len(texts), linked)
    assert [found[i].component_id for i in range(len(texts))] == expected
    assert all(r.kept == (expected[i] == i) and r.n_shingles == len(sets[i]) for i, r in found.items())
    assert neardup.near_duplicates(docs.limit(0)).count() == 0


def edited(rng: random.Random, line: str, edits: int) -> str:
    for _ in range(edits):
        i = rng.randrange(len(line) + 1)
        line = rng.choice((line[:i] + "z" + line[i:], line[:i] + line[i + 1 :], line[:i] + "z" + line[i + 1 :]))
    return line


@pytest.mark.parametrize("threshold", [1, 2, 3])
def test_edit_distance_and_segments(spark, threshold):
    rng = random.Random(threshold)
    rows = [(a, edited(rng, a, rng.randint(0, 4))) for a in (
        "".join(rng.choice("abc") for _ in range(rng.randint(0, 60))) for _ in range(1500))]
    a, b = F.col("a"), F.col("b")
    found = spark.createDataFrame(rows, "a string, b string").select(
        lines.within_edits(a, b, threshold).alias("near"), (F.levenshtein(a, b) <= threshold).alias("expected"),
        F.arrays_overlap(lines.segment_keys(a, threshold), lines.segment_keys(b, threshold)).alias("share"))
    assert found.where("near IS NULL OR near <> expected").count() == 0
    assert found.where("expected AND NOT share").count() == 0


def test_lines_within_edits_share_an_outer_part(spark):
    rng = random.Random(6)
    steps = ((6, 1), (14, 2), (30, 3))
    rows = [(a, edited(rng, a, rng.randint(0, 3))) for a in (
        "".join(rng.choice("ab\u00e9") for _ in range(rng.choice((rng.randint(6, 70), rng.randint(6, 300))))) for _ in range(6000))]
    a, b = F.col("a"), F.col("b")
    allowed = lines.by_length(steps, F.least(F.length(a), F.length(b)), F.lit)
    near = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "id long, a string, b string").where(
        (F.length(b) >= 6) & (F.levenshtein(a, b) <= allowed))
    keys = [lines.outer_keys(near.select("id", c.alias("line")), steps).select("id", F.explode("keys")) for c in (a, b)]
    assert near.count() > 3000
    assert keys[0].intersect(keys[1]).select("id").distinct().count() == near.count()


def test_repeated_lines(spark):
    rng = random.Random(4)
    long = ["".join(rng.choice("abcdefgh ") for _ in range(60)) for _ in range(6)]
    texts = [
        f"{long[0]}\n{long[1]}\nshort", f"short\n{long[0]}", edited(rng, long[0], 1), None, "",
        f"{long[2]}\n{long[2]}\nend", long[3], edited(rng, long[1], 12)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("line", F.lit("x"))
    repeated = lines.repeated_lines(docs)
    dropped = {(r.doc_id, r.line_no, r.first_id, r.first_line_no) for r in repeated.where("NOT kept").collect()}
    assert dropped == {(1, 0, 0, 2), (1, 1, 0, 0), (2, 0, 0, 0), (5, 1, 5, 0)}
    left = {r.doc_id: r.text for r in lines.drop_repeated_lines(docs, repeated).collect()}
    assert left == {0: texts[0], 1: "short", 3: None, 4: "", 5: f"{long[2]}\nend", 6: texts[6], 7: texts[7]}
    assert lines.repeated_lines(docs.limit(0)).count() == 0


def test_short_boilerplate_goes_and_common_words_stay(spark):
    texts = [f"Text {'abcdef'[i] * 9}\nAll rights reserved.\nYes.\n" for i in range(6)] + ["", "", "All rights reserved."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    repeated = lines.repeated_lines(docs)
    sizes = {(r.doc_id, r.line_no): (r.group_size, r.first_id) for r in repeated.collect()}
    assert sizes[3, 1] == (7, 0) and sizes[3, 2] == (6, 0) and sizes[3, 0] == (1, 3)
    left = {r.doc_id: r.text for r in lines.drop_repeated_lines(docs, repeated).collect()}
    assert left == {i: t if i in (0, 6, 7) else t.replace("All rights reserved.\n", "") for i, t in enumerate(texts[:8])}


def test_longer_lines_may_differ_by_more_edits(spark):
    rng = random.Random(8)
    texts = []
    for n in (38, 40, 60, 79, 80, 82, 120, 159, 160, 163, 300):
        for edits in range(5):
            line = "".join(rng.choice("abcdefgh ") for _ in range(n))
            i = rng.randrange(n - 5)
            changed = rng.choice((line[:i] + "z" * edits + line[i + edits :], line[:i] + "z" * edits + line[i:]))
            texts += [line, changed]
    rows = {r.doc_id: r.first_id for r in lines.repeated_lines(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i in range(0, len(texts), 2):
        edits, n = i // 2 % 5, min(len(texts[i]), len(texts[i + 1]))
        if n >= 40:
            allowed = 1 if n < 80 else 2 if n < 160 else 3
            assert (rows[i + 1] == i) == (edits <= allowed), (n, edits)


def test_line_groups_equal_all_pairs(spark):
    rng = random.Random(8)
    line = lambda n: "".join(rng.choice("abcdefgh  ") for _ in range(n))
    texts = [line(n) for n in (30, 39, 41, 79, 81, 160, 200) for _ in range(3)]
    texts += [edited(rng, t, rng.randint(1, 4)) for t in texts for _ in range(3)]

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    def linked(i, j):
        shorter = min(len(texts[i]), len(texts[j]))
        allowed = max((t for least, t in lines.EDITS if shorter >= least), default=0)
        return abs(len(texts[i]) - len(texts[j])) <= allowed and distance(texts[i], texts[j]) <= allowed

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.first_id for r in lines.repeated_lines(docs).collect()}
    assert [got[i] for i in range(len(texts))] == components(
        len(texts), [p for p in itertools.combinations(range(len(texts)), 2) if linked(*p)])
