"""Account hierarchy: resolve every account to its top-level parent company.

Chains of ``subsidiary_of`` links can be long and can loop, so the chain is
resolved by pointer doubling with DataFrame joins instead of a per-account
walk.  Every name ``x`` gets ``next(x)``: its parent, or itself when it has
none (a top-level company, or a parent missing from the table).  Level ``k``
stores, per name, the name ``2^k`` links ahead (``anc``), the smallest name
among the ``2^k`` names starting at ``x`` (``low``) and the links actually
travelled (``dist``, which stops growing at a top-level company).  Each level
is one join of the previous level with itself, written to the checkpoint
folder so lineage stays short; ``log2(names)`` levels always suffice and an
acyclic hierarchy stops as soon as nothing changes.

After enough levels ``anc(x)`` lies on the loop the chain ends in (a
top-level company is a loop of one), and that loop's smallest name is the
ultimate parent.  For chains that end in a real loop the depth (links to the
first name on the loop) is found by binary lifting over the stored levels.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.functions.columns import count_if, money_sum
from dealflow.operators.enrich import sized
from dealflow.sources.storage import cut_lineage


def _links(accounts: DataFrame) -> DataFrame:
    """One row per listed name: its parent (smallest non-null ``subsidiary_of``)."""
    return accounts.filter(F.col("account").isNotNull()).groupBy("account").agg(F.min("subsidiary_of").alias("parent"))


def _step(level: DataFrame) -> DataFrame:
    ahead = level.select(F.col("x").alias("_y"), F.col("anc").alias("_anc"), F.col("low").alias("_low"), F.col("dist").alias("_dist"))
    joined = level.join(ahead, level["anc"] == ahead["_y"])
    return joined.select(
        "x",
        F.col("_anc").alias("anc"),
        F.least("low", "_low").alias("low"),
        (F.col("dist") + F.col("_dist")).alias("dist"),
    )


def account_hierarchy_rollup(accounts: DataFrame) -> DataFrame:
    """``account, ultimate_parent, depth`` for every distinct listed account name."""
    links = cut_lineage(_links(accounts))
    listed = links.select(F.col("account").alias("x"))
    missing_parents = (
        links.filter(F.col("parent").isNotNull()).select(F.col("parent").alias("x")).distinct().join(listed, "x", "left_anti")
    )
    nodes = links.select(F.col("account").alias("x"), F.coalesce("parent", "account").alias("nxt")).unionByName(
        missing_parents.select("x", F.col("x").alias("nxt"))
    )
    level = cut_lineage(
        nodes.select(
            "x",
            F.col("nxt").alias("anc"),
            F.col("x").alias("low"),
            F.when(F.col("nxt") == F.col("x"), F.lit(0)).otherwise(F.lit(1)).alias("dist"),
        )
    )
    total = level.count()
    needed = max(1, math.ceil(math.log2(max(total, 2))))
    jumps = [level.select("x", "anc")]
    settled = False
    for _ in range(needed):
        nxt = cut_lineage(_step(level))
        moved = nxt.join(level.select("x", F.col("anc").alias("_a"), F.col("dist").alias("_d")), "x").filter(
            (F.col("anc") != F.col("_a")) | (F.col("dist") != F.col("_d"))
        )
        level = nxt
        jumps.append(level.select("x", "anc"))
        if moved.limit(1).count() == 0:
            settled = True
            break

    loop_low = level.select(F.col("x").alias("anc"), F.col("low").alias("ultimate_parent"))
    resolved = level.join(loop_low, "anc")
    if settled:
        depth = resolved.select("x", "ultimate_parent", F.col("dist").alias("depth"))
    else:
        depth = resolved.select("x", "ultimate_parent").join(_loop_depth(level, jumps[:-1]), "x")
    return listed.join(depth, "x").select(F.col("x").alias("account"), "ultimate_parent", F.col("depth").cast("int").alias("depth"))


def _loop_depth(level: DataFrame, jumps: list[DataFrame]) -> DataFrame:
    """Links from each name to the first name of its chain that lies on the final loop."""
    on_loop = level.select(F.col("anc").alias("_c")).distinct().withColumn("_in", F.lit(True))
    state = level.select("x", F.col("x").alias("cur"), F.lit(0).cast("bigint").alias("depth"))
    for k in reversed(range(len(jumps))):
        hop = jumps[k].select(F.col("x").alias("_from"), F.col("anc").alias("_to"))
        probe = state.join(hop, state["cur"] == hop["_from"]).join(on_loop, F.col("_to") == F.col("_c"), "left")
        outside = F.col("_in").isNull()
        state = cut_lineage(
            probe.select(
                "x",
                F.when(outside, F.col("_to")).otherwise(F.col("cur")).alias("cur"),
                F.when(outside, F.col("depth") + F.lit(1 << k)).otherwise(F.col("depth")).alias("depth"),
            )
        )
    last = state.join(on_loop, state["cur"] == on_loop["_c"], "left")
    return last.select("x", F.when(F.col("_in").isNull(), F.col("depth") + 1).otherwise(F.col("depth")).alias("depth"))


def parent_group_revenue(hierarchy: DataFrame, deals: DataFrame) -> DataFrame:
    """Won revenue of every top-level parent across the accounts that resolve to it.

    If the hierarchy passes the broadcast size check, the deals are never shuffled
    by account, whose hottest value can hold a large share of all deals.
    """
    members = hierarchy.groupBy("ultimate_parent").agg(F.count(F.lit(1)).cast("bigint").alias("member_accounts"))
    lookup = sized(hierarchy.select("account", "ultimate_parent"))
    won = deals.join(lookup, "account").groupBy("ultimate_parent").agg(
        count_if(F.col("is_won")).alias("won_deals"), money_sum(F.when(F.col("is_won"), F.col("close_value"))).alias("won_revenue")
    )
    joined = members.join(won, "ultimate_parent", "left")
    return joined.select(
        "ultimate_parent",
        "member_accounts",
        F.coalesce(F.col("won_deals"), F.lit(0)).cast("bigint").alias("won_deals"),
        F.coalesce(F.col("won_revenue"), F.lit(0)).cast("decimal(38,2)").alias("won_revenue"),
    )
