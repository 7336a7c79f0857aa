"""Accounts that follow largely the same accounts.

An exact set-similarity join.  The accounts that someone follows are put in one order for all,
least followed first.  Two similar sets then share an account near the start of both, so only
these starts are joined (Chaudhuri, Ganti and Kaushik, "A primitive operator for similarity
joins", 2006), and pairs whose remaining accounts can't suffice are left out of the join (Xiao,
Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection", 2008).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphloom import workspace
from graphloom.operators.hubs import hub_links, join_groups

_SLACK = 1e-9  # filters err on the side of keeping a pair; the last test is exact


def _starts(follows: DataFrame, sizes: DataFrame, least_common: int, similarity: float) -> DataFrame:
    """``(c, a, n, place)``: the first accounts ``c`` that ``a`` follows, ``n`` in all, with their place.

    Places are counted within ranges of the order first, so no account has all that it follows
    numbered in one task.
    """
    popularity = follows.groupBy("c").agg(F.count(F.lit(1)).alias("n"), F.count(F.lit(1)).alias("fans"))
    order = F.xxhash64("c")
    ordered = join_groups(follows, popularity, ["c"]).select(
        "a", "c", "fans", order.alias("order"), F.shiftright(order, 56).alias("part"))
    ranges = ordered.groupBy("a", "fans", "part").agg(F.count(F.lit(1)).alias("here"))
    before = F.sum("here").over(Window.partitionBy("a").orderBy("fans", "part")) - F.col("here")
    within = F.row_number().over(Window.partitionBy("a", "fans", "part").orderBy("order", "c"))
    needed = F.greatest(F.lit(least_common), F.ceil(F.col("n") * similarity - _SLACK))
    return (
        ordered.withColumn("within", within)
        .join(ranges.withColumn("before", before), ["a", "fans", "part"])
        .join(sizes, "a")
        .select("c", "a", "n", (F.col("before") + F.col("within")).alias("place"))
        .where(F.col("place") <= F.col("n") - needed + 1))


def coordinated_accounts(
    spark: SparkSession, edges: DataFrame, least_common: int = 5, similarity: float = 0.5,
) -> DataFrame:
    """``(a, b, n_common, similarity)`` for all pairs ``a < b`` that both follow ``least_common``
    accounts or more, and at least a share ``similarity`` of those that either follows.

    Repeats and self-loops don't matter.  Every account is compared, and every followed one counts.
    """
    follows = workspace.saved(edges.where("src <> dst").select(F.col("src").alias("a"), F.col("dst").alias("c")).distinct(), "follows")
    sizes = workspace.saved(
        follows.groupBy("a").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_common), "follow-counts")
    starts = workspace.saved(_starts(follows, sizes, least_common, similarity), "starts")
    left = hub_links(spark, starts.select(F.col("c").alias("src"), F.col("a").alias("dst"), "n", "place"))
    right = starts.select(F.col("c").alias("src"), F.col("a").alias("b"), F.col("n").alias("m"), F.col("place").alias("at"))
    at_most = 1 + F.least(F.col("n") - F.col("place"), F.col("m") - F.col("at"))
    enough = at_most * (1 + similarity) + _SLACK >= (F.col("n") + F.col("m")) * similarity
    pairs = workspace.saved(
        left.join(right).where((F.col("dst") < F.col("b")) & (at_most >= least_common) & enough)
        .select(F.col("dst").alias("a"), "b", "n", "m").distinct(), "alike-candidates")
    left.unpersist()
    # count what the one that follows fewer has in common with the other
    fewer = F.col("n") <= F.col("m")
    tested = pairs.select(
        "a", "b", (F.col("n") + F.col("m")).alias("total"),
        F.when(fewer, F.col("a")).otherwise(F.col("b")).alias("few"), F.when(fewer, F.col("b")).otherwise(F.col("a")).alias("many"))
    common = (
        tested.join(follows.withColumnRenamed("a", "few"), "few")
        .join(follows.withColumnRenamed("a", "many"), ["many", "c"], "left_semi")
        .groupBy("a", "b", "total").agg(F.count(F.lit(1)).alias("n_common")))
    share = F.col("n_common") / (F.col("total") - F.col("n_common"))
    return common.select("a", "b", "n_common", share.alias("similarity")).where(
        (F.col("n_common") >= least_common) & (F.col("similarity") >= similarity))
