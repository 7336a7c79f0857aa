"""Groups of linked rows from candidate buckets, without all pairs of a bucket.

A near-duplicate join puts rows that may be alike into common buckets.  Comparing
all pairs of a bucket costs the square of its size, and a group of copies can be a
large part of all rows.  Groups only need enough links to hold together:

1. Every row is compared with one row of each of its buckets.  Confirmed links give
   first groups; a large group of copies is now one.
2. Pairs of a bucket that are in one group need no more comparing.  Where a bucket
   still holds several groups, the rows outside its largest one are compared with
   all rows of other groups.

So every pair that shares a bucket is either compared or known to be connected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphloom.llm.tables import saved
from graphloom.operators.components import connected_components


def _mixed_buckets(rows: DataFrame) -> DataFrame:
    """``(bucket, id, component, pivot)`` for the buckets that hold several components.
    The pivot is a row of the smallest one."""
    rows = rows.repartition("bucket")  # dealt once, for the groups and the join
    buckets = rows.groupBy("bucket").agg(
        F.min_by("id", "component").alias("pivot"), F.min("component").alias("least"), F.max("component").alias("last"))
    return saved(
        rows.join(buckets.where("least < last"), "bucket").select("bucket", "id", "component", "pivot", "least"), "buckets")


def linked_groups(
    rows: DataFrame, content: Callable[[DataFrame], DataFrame], may_link: Callable[[Column, Column], Column],
    linked: Callable[[Column, Column], Column], rounds: tuple[int, ...],
) -> DataFrame:
    """``(id, component)`` of every id with a true link; the component is the smallest
    id of the group.

    ``rows`` has one row for each ``id``, with the ``keys`` of its buckets.  ``content``
    loads ``(id, content, detail)`` for some ids.  ``may_link`` turns the details of a pair
    into a cheap test that no true link fails, and ``linked`` the contents into the exact
    test.

    ``rounds`` says how many keys each round of comparisons uses; the last one must use
    all.  If a first round uses few, groups of copies form before all their buckets
    are laid out.
    """
    spark = rows.sparkSession
    groups = spark.createDataFrame([], "id long, component long")

    def with_groups(df: DataFrame) -> DataFrame:
        return df.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))

    def links(pairs: DataFrame, contents: DataFrame) -> DataFrame:
        of = lambda name: contents.select(F.col("id").alias(name), F.col("content").alias(f"content_{name}"))
        found = pairs.join(of("a"), "a").join(of("b"), "b").where(linked(F.col("content_a"), F.col("content_b")))
        return saved(found.select("a", "b"), "links")

    def grown(new: DataFrame) -> DataFrame:
        if new.isEmpty():
            return groups
        edges = new.toDF("src", "dst").unionByName(groups.toDF("src", "dst"))
        return saved(connected_components(spark, edges), "groups")

    for n_keys in rounds:
        buckets = _mixed_buckets(
            with_groups(rows).select("id", "component", F.explode(F.array_distinct(F.slice("keys", 1, n_keys))).alias("bucket")))
        contents = saved(content(buckets.select("id").distinct()), "contents")
        details = lambda name: contents.select(F.col("id").alias(name), F.col("detail").alias(f"detail_{name}"))
        stars = buckets.where("component <> least").select(F.col("id").alias("a"), F.col("pivot").alias("b")).distinct()
        likely = stars.join(details("a"), "a").join(details("b"), "b").where(may_link(F.col("detail_a"), F.col("detail_b")))
        groups = grown(links(likely.select("a", "b"), contents))

    left = with_groups(buckets.select("bucket", "id"))
    sizes = left.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"))
    main = sizes.groupBy("bucket").agg(
        F.max_by("component", "n").alias("main"), F.count(F.lit(1)).alias("groups")).where("groups > 1").drop("groups")
    left = saved(left.join(main, "bucket").join(rows, "id"), "open-buckets")
    l = left.join(contents, "id").alias("l")
    r = left.where("component <> main").join(contents, "id").alias("r")
    # the exact test is part of the join, which so yields links only; a pair is tested in
    # the least bucket that it shares
    rest = l.join(r, [
        F.col("l.bucket") == F.col("r.bucket"),
        (F.col("l.component") != F.col("r.component"))
        & ((F.col("l.component") == F.col("l.main")) | (F.col("l.id") < F.col("r.id")))
        & may_link(F.col("l.detail"), F.col("r.detail"))
        & (F.array_min(F.array_intersect("l.keys", "r.keys")) == F.col("l.bucket"))
        & linked(F.col("l.content"), F.col("r.content")),
    ]).select(F.col("l.id").alias("a"), F.col("r.id").alias("b"))
    return grown(saved(rest, "links"))
