"""Shuffles into shards: exact sizes, whole rows and uniform places."""

from __future__ import annotations

import numpy as np

from graphloom.llm import sharding


def test_counts_of_all_partitions_fill_all_bins():
    ends, sizes = np.cumsum([5, 0, 17, 1, 40]), np.array([20, 21, 22])
    matrix = np.array([sharding.partition_counts(p, ends, sizes, seed=3) for p in range(5)])
    assert matrix.sum(axis=1).tolist() == [5, 0, 17, 1, 40]
    assert matrix.sum(axis=0).tolist() == [20, 21, 22]


def test_counts_follow_the_hypergeometric_law():
    ends, sizes = np.cumsum([30, 70]), np.array([40, 60])
    got = [sharding.partition_counts(0, ends, sizes, seed)[0] for seed in range(3000)]
    assert abs(np.mean(got) - 12) < 0.2
    assert abs(np.var(got) - 30 * 0.4 * 0.6 * 70 / 99) < 0.5


def test_large_urns_agree_with_numpy():
    rng = np.random.default_rng(1)
    ours = [sharding._large_hypergeometric(rng, 3000, 7000, 500) for _ in range(4000)]
    theirs = rng.hypergeometric(3000, 7000, 500, 4000)
    assert abs(np.mean(ours) - theirs.mean()) < 1 and abs(np.std(ours) - theirs.std()) < 0.5
    sizes = np.full(4, 10**10)
    drawn = sharding.draw_counts(rng, sizes, 4 * 10**9)
    assert drawn.sum() == 4 * 10**9 and abs(drawn - 10**9).max() < 10**6


def test_shards_are_exact_and_keep_every_row(spark):
    rows = [(i % 90 if i % 7 else None, "x" * (i % 5), i) for i in range(1003)]  # nulls, repeated ids and texts
    docs = spark.createDataFrame(rows, "doc_id long, shard string, bin int").repartition(5)
    got = sharding.shuffle_into_shards(docs, 4, bin_rows=60).collect()
    assert sorted(r["document"]["bin"] for r in got) == list(range(1003))
    assert {r["document"]["bin"]: (r["document"]["doc_id"], r["document"]["shard"]) for r in got} == {
        i: (d, t) for d, t, i in rows}
    for shard, size in enumerate((251, 251, 251, 250)):
        assert sorted(r["slot"] for r in got if r["shard"] == shard) == list(range(size))


def test_every_row_reaches_every_part_equally(spark):
    docs = spark.range(4000).repartition(3)
    got = sharding.shuffle_into_shards(docs, 4, seed=5, bin_rows=500).toPandas()
    ids = got["document"].map(lambda d: d["id"])
    counts = np.histogram2d(got["shard"] * 1000 + got["slot"], ids, bins=8)[0]
    assert ((counts - 62.5) ** 2 / 62.5).sum() < 95  # chi-squared, 49 degrees of freedom


def test_small_and_empty_tables(spark):
    assert sharding.shuffle_into_shards(spark.range(0), 4).count() == 0
    got = sharding.shuffle_into_shards(spark.range(3), 4).collect()
    assert sorted(r["shard"] for r in got) == [0, 1, 2] and {r["slot"] for r in got} == {0}
