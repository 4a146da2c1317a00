"""The tree of conversation beginnings: which conversations share how many turns.

A node is a distinct sequence of first turns.  Conversations are first grouped by
blocks of ``BLOCK`` turns, each block by a digest of all turns up to its end.
Where all conversations that reach a block continue through it alike, its turns
are nodes with the same members, and one group serves them all.  Only blocks in
which conversations part ways are taken apart into turns.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealflow.llm.tables import stored

#: Turns in a block, and neighbouring ids that are joined to one text.
BLOCK, RANGE = 4, 4096


def digested_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, n_bytes, parent, node): each turn's place, and digests of the turns before it and up to it."""
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    turns = turns.withColumn("depth", F.row_number().over(in_order))
    own = [F.xxhash64("depth", "role", "text"), F.xxhash64("text", "role", "depth", F.lit(1))]
    # Places are part of the hashes, so their exclusive or stands for the whole sequence.
    turns = turns.withColumn("a", own[0]).withColumn("b", own[1])
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    turns = turns.withColumn("x", F.bit_xor("a").over(so_far)).withColumn("y", F.bit_xor("b").over(so_far))
    parent = F.struct(F.col("x").bitwiseXOR(F.col("a")).alias("x"), F.col("y").bitwiseXOR(F.col("b")).alias("y"))
    return turns.select("conv_id", "depth", F.octet_length("text").cast("long").alias("n_bytes"), parent.alias("parent"), F.struct("x", "y").alias("node"))


def memberships(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """(conv_id, node, steps): for each conversation its groups; ``steps`` are a group's nodes from the top, the last one being ``node``."""
    step = F.struct("depth", "n_bytes", "parent", "node")
    block = F.floor((F.col("depth") - 1) / BLOCK).alias("block")
    blocks = digested_turns(turns).groupBy("conv_id", block).agg(F.sort_array(F.collect_list(step)).alias("steps"))
    blocks = stored(blocks.withColumn("before", F.col("steps")[0]["parent"]), "turn-blocks")
    after = F.element_at("steps", -1)["node"]
    parted = stored(blocks.groupBy("before").agg((F.min(after) != F.max(after)).alias("parted")), "parted-blocks")
    pieces = F.when(F.col("parted"), F.transform("steps", lambda x: F.array(x))).otherwise(F.array("steps"))
    groups = blocks.join(parted, "before").select("conv_id", F.explode(pieces).alias("steps"))
    top = F.struct(F.lit(0).alias("x"), F.lit(0).alias("y")).cast("struct<x:bigint,y:bigint>")
    root = F.array(F.struct(F.lit(0).alias("depth"), F.lit(0).cast("long").alias("n_bytes"), F.lit(None).cast("struct<x:bigint,y:bigint>").alias("parent"), top.alias("node")))
    groups = groups.unionByName(conversations.select("conv_id", root.alias("steps")))
    return groups.select("conv_id", F.element_at("steps", -1)["node"].alias("node"), "steps")


def hashed_ids(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256): the hash of each node's ids in ascending order, joined by commas.

    Ids are first joined in ranges by many tasks.  Their texts then pass through
    the hash one after another and are never held together.
    """
    text = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda x: x.cast("string")), ",")
    texts = ends.groupBy("node", F.floor(F.col("conv_id") / RANGE).alias("range")).agg(text.alias("text"))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def told(node: tuple[int, int]) -> pa.RecordBatch:
            return pa.record_batch([pa.array([node[0]]), pa.array([node[1]]), pa.array([digest.hexdigest()])], ["x", "y", "ends_sha256"])

        last, digest = None, sha256()
        for batch in batches:
            for x, y, piece in zip(*(batch.column(name).to_pylist() for name in ("x", "y", "text")), strict=True):
                if (x, y) == last:
                    digest.update(b",")
                else:
                    if last:
                        yield told(last)
                    last, digest = (x, y), sha256()
                digest.update(piece.encode())
        if last:
            yield told(last)

    in_order = texts.select("node.x", "node.y", "range", "text").repartition("x", "y").sortWithinPartitions("x", "y", "range").drop("range")
    return in_order.mapInArrow(apply, "x long, y long, ends_sha256 string").select(F.struct("x", "y").alias("node"), "ends_sha256")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node: (conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256).

    ``turns`` has conv_id (an integer), turn, role and text.  Turns go by
    ``turn``, nulls first, then by role and text; repeated rows are turns of
    their own, and null roles and texts count as empty.  ``conversations`` may
    list the conv_id of all conversations, so that those without turns count.
    Rows without conv_id take no part; other columns are ignored.

    A node is named by its smallest member and its depth.  ``saved_tokens`` adds
    up, over a node and all below it, the bytes of the last turn for each member
    but one.  ``ends_sha256`` tells which conversations end at the node.
    Without conversations there is no node.
    """
    turns = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), "turn", *(F.coalesce(F.col(x).cast("string"), F.lit("")).alias(x) for x in ("role", "text")))
    listed = turns.select("conv_id") if conversations is None else conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).union(turns.select("conv_id"))
    members = stored(memberships(turns, listed.distinct()), "trie-members")

    groups = members.groupBy("node").agg(F.count("*").alias("n_convs"), F.min(F.struct("conv_id", "steps")).alias("first"))
    groups = groups.select("node", "n_convs", "first.*", F.col("first.steps")[0]["parent"].alias("parent"))
    groups = stored(groups, "trie-groups")
    children = groups.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    groups = stored(groups.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "trie-families")

    # Every node's own amounts go to its smallest member. A subtree then has all amounts of its members, save what its smallest member has higher up.
    sums = F.aggregate("steps", F.lit(0).cast("long"), lambda total, x: total + x["n_bytes"]) * (F.col("n_convs") - 1)
    higher = Window.partitionBy("conv_id").orderBy(F.col("steps")[0]["depth"]).rowsBetween(Window.unboundedPreceding, -1)
    above = lambda column: F.coalesce(F.sum(column).over(higher), F.lit(0))
    groups = groups.withColumn("saved", sums).withColumn("leaf", (F.col("n_children") == 0).cast("long"))
    amounts = stored(groups.groupBy("conv_id").agg(F.sum("saved").alias("all_saved"), F.sum("leaf").alias("all_leaves")), "trie-amounts")
    totals = members.select("conv_id", "node").join(amounts, "conv_id").groupBy("node").agg(F.sum("all_saved").alias("all_saved"), F.sum("all_leaves").alias("all_leaves"))
    groups = groups.withColumn("saved_above", above("saved")).withColumn("leaves_above", above("leaf")).join(totals, "node")

    last = members.groupBy("conv_id").agg(F.max_by("node", F.element_at("steps", -1)["depth"]).alias("node"))
    groups = groups.join(hashed_ids(last), "node", "left")
    parents = stored(groups.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "trie-parents")
    groups = stored(groups, "trie-totals").join(parents, "parent", "left")

    nodes = groups.select("*", F.posexplode("steps").alias("place", "step"))
    in_group = F.aggregate(F.slice("steps", F.lit(1), F.col("place")), F.lit(0).cast("long"), lambda total, x: total + x["n_bytes"]) * (F.col("n_convs") - 1)
    is_last = F.col("place") == F.size("steps") - 1
    return nodes.select(
        "conv_id",
        F.col("step.depth").cast("long").alias("depth"),
        F.when(F.col("place") == 0, F.col("parent_conv_id")).otherwise(F.col("conv_id")).alias("parent_conv_id"),
        "n_convs",
        F.when(is_last, F.col("n_children")).otherwise(1).alias("n_children"),
        (F.col("all_leaves") - F.col("leaves_above")).alias("n_leaves"),
        (F.col("all_saved") - F.col("saved_above") - in_group).alias("saved_tokens"),
        F.when(is_last & F.col("ends_sha256").isNotNull(), F.col("ends_sha256")).otherwise(F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
