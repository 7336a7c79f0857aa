"""Edge tables laid out for per-round joins when a few sources hold most edges.

Iterative operators join a small per-round table (PageRank's senders, the
shortest-path frontier) to a large, persisted edge table on ``src``.  Hash
partitioning that table by ``src`` once saves re-shuffling it every round,
but puts all of a hub's edges into one partition, and adaptive skew handling
cannot split a cached table.  So a hub's edges are spread over several
``salt`` values:

* a source is *hot* when it has more than ``share = n_edges / n_parts``
  distinct out-neighbours; it is given ``splits = ceil(count / share)``
  salts (capped at ``n_parts``), and its edges take ``salt = hash(dst) mod
  splits``.  At most ``n_parts`` sources can be hot and their salts add up
  to at most ``2 * n_parts``, so the hot table is small by construction and
  safe to broadcast;
* the edge table is partitioned and sorted by ``(src, salt)``, or by ``src`` if no
  source is hot, and kept;
* each round, a probe row of a hot source is repeated once per salt (at most
  ``2 * n_parts`` extra rows in all) before it is joined on ``(src, salt)``.

Callers pre-aggregate parallel edges first, so ``(src, dst)`` is unique and
hashing ``dst`` spreads a hub's edges evenly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass
class HubLinks:
    """A persisted edge table partitioned by ``(src, salt)``, or by ``src`` without hot sources."""

    links: DataFrame
    hot: DataFrame
    n_hot: int

    def probe(self, df: DataFrame) -> DataFrame:
        """``df`` (keyed by ``src``) with a ``salt`` column matching the links
        of a table with hot sources: one row per salt for these, salt 0 otherwise."""
        splits = F.coalesce(F.col("_splits"), F.lit(1))
        return (
            df.join(F.broadcast(self.hot), "src", "left")
            .withColumn("salt", F.explode(F.sequence(F.lit(0), splits - F.lit(1))))
            .drop("_splits")
        )

    def join(self, df: DataFrame) -> DataFrame:
        """Inner join of ``df`` (keyed by ``src``) with the links."""
        if self.n_hot == 0:  # Spark drops a constant salt from the join, and would shuffle the links anew
            return self.links.join(df, "src")
        return self.links.join(self.probe(df), ["src", "salt"]).drop("salt")

    def unpersist(self) -> None:
        self.links.unpersist()
        self.hot.unpersist()


def shuffle_parts(spark: SparkSession) -> int:
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")),
               spark.sparkContext.defaultParallelism, 1)


def hub_links(spark: SparkSession, edges: DataFrame, n_parts: int | None = None) -> HubLinks:
    """Persist ``edges`` (unique ``(src, dst)`` rows, any other columns)
    partitioned by ``(src, salt)`` with hot sources split over several salts."""
    n_parts = n_parts or shuffle_parts(spark)
    ours = not edges.storageLevel.useMemory  # else the caller keeps them
    if ours:
        edges = edges.persist(StorageLevel.MEMORY_AND_DISK)
    fan = edges.groupBy("src").agg(F.count(F.lit(1)).alias("n"))
    fan = fan.persist(StorageLevel.MEMORY_AND_DISK)
    n_edges = fan.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    share = max(1, -(-n_edges // n_parts))
    hot = (
        fan.where(F.col("n") > F.lit(share))
        .select("src", F.least(F.lit(n_parts).cast("bigint"),
                               F.ceil(F.col("n") / F.lit(share)).cast("bigint"))
                .cast("int").alias("_splits"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    n_hot = hot.count()
    fan.unpersist()
    keys = ["src"] if n_hot == 0 else ["src", "salt"]
    if n_hot == 0:
        salted = edges
    else:
        salt = F.when(F.col("_splits").isNull(), F.lit(0)).otherwise(
            F.pmod(F.xxhash64("dst"), F.col("_splits")).cast("int"))
        salted = edges.join(F.broadcast(hot), "src", "left").select(
            *edges.columns, salt.alias("salt"))
    # sorted once, or every join would sort them again
    links = salted.repartition(n_parts, *keys).sortWithinPartitions(*keys).persist(StorageLevel.MEMORY_AND_DISK)
    links.count()  # Spark knows how they are partitioned only once they are there
    if ours:
        edges.unpersist()
    return HubLinks(links, hot, n_hot)


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    """Add the columns of ``groups`` (unique in ``keys``, with the size ``n`` of each group) to
    the rows.  At most as many groups as shuffle partitions are large, and these are broadcast."""
    spark = rows.sparkSession
    groups = groups.persist(StorageLevel.MEMORY_AND_DISK)
    share = (groups.agg(F.sum("n")).first()[0] or 0) // shuffle_parts(spark) + 1
    large = F.broadcast(groups.where(F.col("n") > share))
    small = rows.join(large, keys, "left_anti").join(groups.where(F.col("n") <= share), keys)
    return rows.join(large, keys).unionByName(small).drop("n")
