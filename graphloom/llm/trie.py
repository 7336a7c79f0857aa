"""The prefix trie of conversations, rolled up by bands of depth.

Every distinct sequence of first turns is a node.  A node is named by its depth and by a
128-bit hash of its turns, so equal prefixes meet by grouping, and no trie is ever held in
one place.

Sums over subtrees go by bands of ``BAND`` levels.  A node adds its own value to its
ancestors in its band only.  The totals of the bands' top nodes are then summed in the same
way, as the nodes of a trie ``BAND`` times as flat, and what lies below a band is added to it
last.  So a node adds to at most ``BAND`` ancestors, and the number of steps grows with the
logarithm of the depth.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graphloom.llm.tables import saved

#: Levels of a band.
BAND = 8
#: Ids that agree in all but so many bits are joined into one string before they are hashed.
ID_BITS = 12
NO_IDS = hashlib.sha256().hexdigest()


def _contents(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """``(conv, turn, role, text, x, y)``: turns with a 128-bit hash of their content."""
    return turns.select(
        F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    ).withColumns({"x": F.xxhash64(F.lit(1), "role", "text"), "y": F.xxhash64(F.lit(2), "role", "text")})


def _in_earlier_ranges(total: Column) -> Column:
    return total.over(Window.partitionBy("conv").orderBy("range").rowsBetween(Window.unboundedPreceding, -1))


def _add_earlier(rows: DataFrame, earlier: DataFrame) -> DataFrame:
    """Put what earlier ranges of a conversation add up to beside its rows, null if none."""
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"e.{c}")) for c in ("conv", "range")]
    return rows.alias("r").join(earlier.alias("e"), same, "left").select(
        "r.*", *(f"e.{c}" for c in earlier.columns if c not in ("conv", "range")))


def _numbered(contents: DataFrame) -> DataFrame:
    """The turns with their ``place`` in the conversation, from 1, and their ``range``.

    Turns are dealt to tasks by ranges of their order, so a conversation of any length is
    numbered by many tasks, and each range starts from the number of turns before it.
    """
    parts = int(contents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["turn", "x", "y"]
    ranged = saved(
        contents.repartitionByRange(parts, "conv", *order).withColumn("range", F.spark_partition_id()), "turn-ranges")
    sizes = ranged.groupBy("conv", "range").agg(F.count(F.lit(1)).alias("n"))
    before = sizes.select("conv", "range", _in_earlier_ranges(F.sum("n")).alias("before")).where("before IS NOT NULL")
    here = Window.partitionBy("conv", "range").orderBy(*order)
    placed = _add_earlier(ranged.withColumn("at", F.row_number().over(here)), before)
    return placed.withColumn("place", F.col("at") + F.coalesce("before", F.lit(0))).drop("at", "before", "turn")


def number_turns(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
) -> DataFrame:
    """``(conv, place, role, text)``: the turns of each conversation, numbered from 1.

    They are ordered by ``turn_col``, nulls first; those of equal number by a hash of their
    content.  Null roles and texts become empty, and repeated rows are repeated turns.
    """
    return _numbered(_contents(turns, conv_col, turn_col, role_col, text_col)).select("conv", "place", "role", "text")


def _prefixes(placed: DataFrame) -> DataFrame:
    """``(conv, place, n_chars, a, b)``: a hash of all turns up to each one.

    It is the exclusive or of what each place holds, so ranges can be combined.
    """
    placed = saved(placed.select(
        "conv", "range", "place", "n_chars", F.xxhash64(F.lit(3), "place", "x", "y").alias("x"),
        F.xxhash64(F.lit(4), "place", "x", "y").alias("y")), "placed-turns")
    sums = placed.groupBy("conv", "range").agg(F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"))
    before = sums.select(
        "conv", "range", _in_earlier_ranges(F.bit_xor("x")).alias("before_x"), _in_earlier_ranges(F.bit_xor("y")).alias("before_y")
    ).where("before_x IS NOT NULL")
    so_far = Window.partitionBy("conv", "range").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    running = placed.withColumns({"x": F.bit_xor("x").over(so_far), "y": F.bit_xor("y").over(so_far)})
    return _add_earlier(running, before).select(
        "conv", "place", "n_chars", *(
            F.col(c).bitwiseXOR(F.coalesce(f"before_{c}", F.lit(0))).alias(to) for c, to in (("x", "a"), ("y", "b"))))


def _subtree_sums(paths: DataFrame, own: DataFrame, deepest: int, band: int) -> DataFrame:
    """``(node, leaves, saved)``: sums over each node's subtree.

    ``paths`` has ``(conv, depth, node)`` for every conversation and depth; ``own`` has each
    node's values, with one conversation through it and its depth.
    """
    in_band = F.floor(F.col("depth") / band).alias("band")
    chains = saved(paths.groupBy("conv", in_band).agg(
        F.collect_list(F.struct("depth", "node")).alias("chain")), "trie-bands")  # band nodes at most
    above = F.filter("chain", lambda c: c["depth"] <= F.col("depth"))
    within = own.withColumn("band", F.floor(F.col("depth") / band)).join(chains, ["conv", "band"]).select(
        F.explode(above).alias("up"), "leaves", "saved")
    sums = within.groupBy("up.node").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    if deepest < band:
        return sums
    sums = saved(sums, "band-sums")
    tops = own.where(F.col("depth") % band == 0).select("conv", (F.col("depth") / band).cast("long").alias("depth"), "node")
    top_paths = paths.where(F.col("depth") % band == 0).select(
        "conv", (F.col("depth") / band).cast("long").alias("depth"), "node")
    totals = _subtree_sums(top_paths, tops.join(sums, "node"), deepest // band, band)
    below = tops.join(totals, "node").where("depth > 0").select(
        "conv", (F.col("depth") - 1).alias("band"), "leaves", "saved").join(chains, ["conv", "band"])
    return sums.unionByName(below.select(F.explode("chain.node").alias("node"), "leaves", "saved")).groupBy("node").agg(
        F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash each node's sorted ids, of which only the string at hand is in memory."""
    node, digest, done = None, None, []
    for batch in batches:
        for key, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            if key != node:
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = key, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(ids.encode())
        yield _digests(done, batch)
        done = []
    if node is not None:
        yield _digests([(node, digest.hexdigest())], batch)


def _digests(rows: list[tuple[dict, str]], like: pa.RecordBatch) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([k for k, _ in rows], like.schema.field(0).type), pa.array([d for _, d in rows], pa.string())], ["node", "ends_sha256"])


def _ends(last: DataFrame) -> DataFrame:
    """``(node, ends_sha256)`` of ``(conv, node)``: the hash of the conversations that end
    at each node, by rising id."""
    joined = last.groupBy("node", F.shiftright("conv", ID_BITS).alias("part")).agg(
        F.array_join(F.sort_array(F.collect_list("conv")), ",").alias("ids"))
    kind = last.schema["node"].dataType.simpleString()
    return (
        joined.repartition("node").sortWithinPartitions("node", "part").select("node", "ids")
        .mapInArrow(_hash_ids, f"node {kind}, ends_sha256 string"))


def _parent_ids(parents: DataFrame, nodes: DataFrame) -> DataFrame:
    """``(node, parent_conv_id)`` of ``(child, node)``.

    A node can have a large part of all nodes as children.  There are at most as many such
    nodes as shuffle partitions, so these are broadcast.
    """
    ids = nodes.select("node", F.col("conv").alias("parent_conv_id"), "n_children")
    share = nodes.count() // int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions")) + 1
    crowded = F.broadcast(ids.where(F.col("n_children") > share).drop("n_children"))
    others = parents.join(crowded, "node", "left_anti").join(ids.where(F.col("n_children") <= share), "node")
    columns = [F.col("child").alias("node"), "parent_conv_id"]
    return parents.join(crowded, "node").select(columns).unionByName(others.select(columns))


def prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn",
    role_col: str = "role", text_col: str = "text", band: int = BAND,
) -> DataFrame:
    """One row per distinct sequence of first turns, also the empty one: ``(conv_id, depth,
    parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256)``.

    A node's members are the conversations that start with its turns; ``conv_id`` is the
    smallest of them, and with ``depth`` names the node.  ``n_leaves`` counts the childless
    nodes of its subtree, itself included.  ``saved_tokens`` adds up what sharing saves
    there: for each node the length of its last text, in code points, for every member but
    one.  ``ends_sha256`` hashes the ids of the members that have no further turn.

    ``conversations`` may name conversations without turns, which are members of the root.
    Ids are 64-bit integers; rows without one are left out.  Order, nulls and repeated rows
    of turns are as in :func:`number_turns`.  Other columns are ignored.  An empty table has
    no nodes.
    """
    turns = turns.where(F.col(conv_col).isNotNull())
    contents = _contents(turns, conv_col, turn_col, role_col, text_col)
    numbered = _prefixes(_numbered(contents.select("conv", "turn", "x", "y", F.length("text").alias("n_chars"))))
    all_ids = turns.select(F.col(conv_col).alias("conv"))
    if conversations is not None:
        all_ids = all_ids.unionByName(conversations.select(F.col(conv_col).alias("conv")).where("conv IS NOT NULL"))
    name = lambda depth, a, b: F.struct(depth.cast("long").alias("depth"), a.alias("a"), b.alias("b"))
    start = name(F.lit(0), F.lit(0).cast("long"), F.lit(0).cast("long"))
    paths = saved(
        all_ids.distinct().select("conv", F.lit(0).cast("long").alias("depth"), start.alias("node"), F.lit(0).alias("n_chars"))
        .unionByName(numbered.select(
            "conv", F.col("place").cast("long").alias("depth"), name(F.col("place"), F.col("a"), F.col("b")).alias("node"),
            "n_chars")), "trie-paths")
    nodes = saved(paths.groupBy("node").agg(
        F.min("conv").alias("conv"), F.count(F.lit(1)).alias("n_convs"), F.first("n_chars").alias("n_chars"))
        .withColumn("depth", F.col("node.depth")), "trie-nodes")
    # a node's smallest member also leads to its parent
    parents = saved(
        nodes.select("conv", (F.col("depth") - 1).alias("depth"), F.col("node").alias("child")).where("depth >= 0")
        .join(paths.select("conv", "depth", "node"), ["conv", "depth"]).select("child", "node"), "trie-parents")
    children = parents.groupBy("node").agg(F.count(F.lit(1)).alias("n_children"))
    nodes = saved(nodes.join(children, "node", "left").fillna(0, ["n_children"]), "trie-nodes")
    own = nodes.select(
        "conv", "depth", "node", (F.col("n_children") == 0).cast("long").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("n_chars")).alias("saved"))
    sums = _subtree_sums(paths.select("conv", "depth", "node"), own, nodes.agg(F.max("depth")).first()[0] or 0, band)
    last = paths.groupBy("conv").agg(F.max_by("node", "depth").alias("node"))
    parent_ids = _parent_ids(parents, nodes)
    return (
        nodes.join(sums, "node").join(parent_ids, "node", "left").join(_ends(last), "node", "left")
        .select(
            F.col("conv").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children",
            F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
            F.coalesce("ends_sha256", F.lit(NO_IDS)).alias("ends_sha256")))
