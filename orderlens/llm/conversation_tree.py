"""A tree of the turns that conversations have in common, with totals for every subtree.

Each distinct sequence of first turns is a node, so a training run that shares
prefixes computes every node once.  Totals of subtrees are rolled up in bands of
a fixed number of turns: a node counts only towards its ancestors in its own
band.  The nodes at the top of the bands, with the totals of their bands, form a
tree that is shallower by the height of a band and is rolled up in the same way.
Completed tops then count towards their ancestors in the band above.  So no node
is copied more often than a band is high, and even a conversation of a million
turns takes a handful of rounds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.storage import stored, text_session

#: Turns in a band.
HEIGHT = 16
#: Conversations are listed in pieces of at most ``2 ** PIECE`` ids.
PIECE = 12
WORD = r"[^\x20\x09-\x0D]+"
#: The parts of a node's name: 32 bits of each of four sums of hashes.
PARTS = ["a", "b", "c", "d"]


def running_totals(df: DataFrame, group: str, order: list[Column], values: dict[str, Column]) -> DataFrame:
    """Add the total of each value over the rows of the same group up to each row.

    The rows are sorted into slices, and a group that spans several slices gets
    the totals of its earlier slices added, so a group may hold any share of
    the rows.  Rows equal in the group and the order must be equal in the values.
    """
    slices = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = stored(df.repartitionByRange(slices, group, *order).withColumn("_slice", F.spark_partition_id()), "turn-slices")
    inside = Window.partitionBy("_slice", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    parts = sliced.groupBy(group, "_slice").agg(*[F.sum(v).alias(k) for k, v in values.items()])
    carried = parts.select(group, "_slice", *[F.sum(k).over(earlier).alias(f"_{k}") for k in values]).dropna(subset=[f"_{k}" for k in values])
    # At most one group for each border between two slices, so the broadcast is bounded by the slices.
    joined = sliced.join(F.broadcast(carried), [group, "_slice"], "left")
    totals = [(F.sum(v).over(inside) + F.coalesce(f"_{k}", F.lit(0))).alias(k) for k, v in values.items()]
    return joined.select(*df.columns, *totals)


def _steps(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every conversation's way through the tree: its nodes from the root down, with their parents and words."""
    order = [F.asc_nulls_first("turn"), F.asc("digest")]
    placed = running_totals(turns, "conv", order, {"depth": F.lit(1).cast("long")})
    hashes = [F.xxhash64(F.lit(seed), "depth", "digest") for seed in (1, 2)]
    low, high = (lambda h: h.bitwiseAND(F.lit(0xFFFFFFFF))), (lambda h: F.shiftrightunsigned(h, 32))
    own = dict(zip(["own_" + x for x in PARTS], [low(hashes[0]), high(hashes[0]), low(hashes[1]), high(hashes[1])]))
    named = running_totals(placed.select("conv", "depth", "words", *[v.alias(k) for k, v in own.items()]), "conv", [F.asc("depth")], {x: F.col(f"own_{x}") for x in PARTS})
    node = F.struct("depth", *PARTS)
    parent = F.struct((F.col("depth") - 1).alias("depth"), *[(F.col(x) - F.col(f"own_{x}")).alias(x) for x in PARTS])
    root = F.struct(F.lit(0).cast("long").alias("depth"), *[F.lit(0).cast("long").alias(x) for x in PARTS])
    tops = conversations.select("conv", root.alias("node"), F.lit(None).cast(named.select(node.alias("x")).schema["x"].dataType).alias("parent"), F.lit(0).cast("long").alias("words"))
    return tops.unionByName(named.select("conv", node.alias("node"), parent.alias("parent"), "words"))


def _rolled_up(nodes: DataFrame, steps: DataFrame, values: list[str], deepest: int, height: int) -> DataFrame:
    """The sums of ``values`` over each node's subtree: columns ``node`` and the values.

    ``nodes`` has one row per node with its smallest conversation ``conv`` and its ``depth``;
    ``steps`` has the ``node`` at each ``depth`` of every conversation.
    """
    band = F.floor(F.col("depth") / height)
    ways = steps.groupBy("conv", band.alias("band")).agg(F.collect_list(F.struct("depth", "node")).alias("way"))
    if deepest >= height:
        ways = stored(ways, "bands")
    above = F.explode(F.transform(F.filter("way", lambda x: x["depth"] <= F.col("depth")), lambda x: x["node"])).alias("node")
    sums = [F.sum(v).alias(v) for v in values]
    inside = nodes.select("conv", "depth", *values, band.alias("band")).join(ways, ["conv", "band"]).select(above, *values).groupBy("node").agg(*sums)
    if deepest < height:
        return inside
    inside = stored(inside, "band-totals")
    top, higher = F.col("depth") % height == 0, F.floor(F.col("depth") / height).alias("depth")
    tops = nodes.where(top).select("node", "conv", higher)
    complete = _rolled_up(tops.join(inside, "node"), steps.where(top).select("conv", higher, "node"), values, deepest // height, height)
    onward = tops.where("depth > 0").join(complete, "node").select("conv", (F.col("depth") - 1).alias("band"), *values)
    carried = onward.join(ways, ["conv", "band"]).select(F.explode("way.node").alias("node"), *values)
    return inside.unionByName(carried).groupBy("node").agg(*sums)


def _digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's conversation ids in ascending order, comma-joined; no list of ids is held whole."""
    pieces = ends.groupBy("node", F.shiftright("conv", PIECE).alias("piece")).agg(F.array_join(F.sort_array(F.collect_list("conv")), ",").alias("ids"))
    name = F.concat_ws(",", *[F.col(f"node.{x}") for x in ["depth", *PARTS]])
    # Pieces of a node follow each other in one task, which reads them one at a time.
    listed = pieces.select(name.alias("name"), "piece", "ids").repartition("name").sortWithinPartitions("name", "piece")

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest, done = None, None, []
        for batch in batches:
            for name, ids in zip(batch["name"].to_pylist(), batch["ids"]):
                if name == now:
                    digest.update(b",")
                else:
                    if digest:
                        done.append((now, digest.hexdigest()))
                    now, digest = name, hashlib.sha256()
                digest.update(ids.as_buffer())
            yield _named(done)
            done = []
        if digest:
            yield _named([(now, digest.hexdigest())])

    return listed.mapInArrow(digested, "name string, ends_sha256 string"), name


def _named(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([{"name": a, "ends_sha256": b} for a, b in rows], pa.schema([("name", pa.string()), ("ends_sha256", pa.string())]))


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text", height: int = HEIGHT) -> DataFrame:
    """One row per distinct sequence of first turns, the empty sequence (the root) included.

    ``conv_id`` is the smallest conversation that begins so and, with ``depth``
    (the number of turns), the node's key; ``parent_conv_id`` is that of the
    sequence without its last turn.  ``n_convs`` conversations begin so and
    ``n_children`` nodes follow.  Over the node's subtree, itself included,
    ``n_leaves`` counts the nodes without children, and ``saved_tokens`` the
    words that need not be computed again when each node is computed once.
    ``ends_sha256`` is the digest of the conversations that end here: their ids
    in ascending order, joined by commas.

    Turns are ordered by ``turn_col``, null first; turns with the same number
    are ordered by the digest of their role and text.  A null role or text is
    empty, and repeated rows are turns of their own.  Rows without a
    conversation id belong to no conversation and are left out.
    ``conversations`` may list further ids, which have no turns and end at the
    root.  Without any conversation there is no node.  Other columns are
    ignored, whatever their names.
    """
    text_session(turns)
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    ids = turns.select(F.col(conv_col).cast("long").alias("conv"))
    if conversations is not None:
        ids = ids.unionByName(conversations.select(F.col(conv_col).cast("long").alias("conv")))
    narrow = turns.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).cast("long").alias("conv"),
        F.col(turn_col).alias("turn"),
        F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)).alias("digest"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
    )
    steps = stored(_steps(narrow, ids.where("conv is not null").distinct()), "conversation-steps")
    depth = F.col("node.depth").alias("depth")

    nodes = steps.groupBy("node").agg(F.min("conv").alias("conv"), F.count(F.lit(1)).alias("n_convs"), F.first("parent").alias("parent"), F.first("words").alias("words"))
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = stored(nodes.join(children, "node", "left").select(
        "node", "conv", depth, "parent", "n_convs",
        F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"),
        F.col("n_children").isNull().cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"),
    ), "conversation-nodes")
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    totals = _rolled_up(nodes.select("node", "conv", "depth", "n_leaves", "saved_tokens"), steps.select("conv", depth, "node"), ["n_leaves", "saved_tokens"], deepest, height)

    ends, name = _digests(steps.groupBy("conv").agg(F.max("node").alias("node")))
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv").alias("parent_conv"))
    own = nodes.drop("n_leaves", "saved_tokens").join(parents, "parent", "left").join(totals, "node")
    return own.withColumn("name", name).join(ends, "name", "left").select(
        F.col("conv").alias("conv_id"), "depth", F.col("parent_conv").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
