"""Even books of accounts within each office, with few handovers.

Accounts pass from reps whose book is worth more than the office's mean to reps
whose book is worth less.  Work goes in rounds: each rich rep is matched with some
of the poorest ones and hands over the largest accounts that fit half-way between
them, or the smallest account where none fits.  A round leaves out reps who are
already even.  Each account moves once at most, so the rounds end, and they end
only when no rich rep, less their smallest account, stands above a poor one.

A round writes only the accounts that it moves, and only what is known of whole offices
may be sent to all executors: tables of reps and accounts are joined by shuffling them,
since sending them anew in each round would pass them all through one place.  Offices with very many reps are
matched in groups, and very large books are cut into parts, so no task holds a whole
office or book.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealflow.functions.columns import to_money
from dealflow.sources.storage import checkpoint_root, join_path, stored

#: Reps of one office that are matched in one task, accounts of a book that are sorted in one, and poor reps that a rich one serves in a round.
GROUP_REPS, PART_ACCOUNTS, PARTNERS = 10_000, 100_000, 8

_PLACE = ("regional_office", "sales_agent")
_MONEY = "decimal(27,2)"
_MOVES = "regional_office string, account string, account_revenue decimal(15,2), sales_agent string"


def present_territories(deals: DataFrame) -> DataFrame:
    """(regional_office, account, account_revenue, present_rep): who has most of each account's deals in each office.

    Revenue is the largest among the deals; null and negative revenue count as 0.
    Of reps with equally many deals, the first by name has the account.
    """
    known = deals.where("regional_office is not null and account is not null and sales_agent is not null")
    pairs = known.groupBy("regional_office", "account", "sales_agent").agg(F.count("*").alias("n"), F.max("account_revenue").alias("revenue"))
    first = F.min(F.struct(-F.col("n"), "sales_agent"))["sales_agent"]
    revenue = to_money(F.greatest(F.coalesce(F.max("revenue"), F.lit(0.0)), F.lit(0.0)), 15)
    return pairs.groupBy("regional_office", "account").agg(revenue.alias("account_revenue"), first.alias("present_rep"))


def _loads(held: DataFrame, teams: DataFrame) -> DataFrame:
    """(regional_office, sales_agent, load, side) for all reps; side is 1 above the office's mean, -1 below and 0 at it."""
    reps = teams.where("regional_office is not null and sales_agent is not null").select(*_PLACE).distinct()
    books = held.groupBy("regional_office", F.col("present_rep").alias("sales_agent")).agg(F.sum("account_revenue").alias("load"))
    loads = reps.join(books.hint("merge"), list(_PLACE), "left").withColumn("load", F.coalesce("load", F.lit(0)).cast(_MONEY))
    offices = loads.groupBy("regional_office").agg(F.sum("load").alias("total"), F.count("*").cast("decimal(10,0)").alias("n"))
    gap = F.col("load") * F.col("n") - F.col("total")
    return loads.join(offices, "regional_office").select(*_PLACE, "load", F.signum(gap).cast("int").alias("side"))


def _matched(rich: DataFrame, poor: DataFrame, seed: int) -> DataFrame:
    """The rich reps who must still give, each with up to ``PARTNERS`` poor ones: (_PLACE, load, low, n, partners)."""
    lowest = poor.groupBy("regional_office").agg(F.min("load").alias("lowest"))
    highest = rich.groupBy("regional_office").agg(F.max("rest").alias("highest"))
    givers = rich.join(lowest, "regional_office").where("rest > lowest")
    takers = poor.join(highest, "regional_office").where("load < highest")
    crowds = takers.groupBy("regional_office").count().join(givers.groupBy("regional_office").agg(F.count("*").alias("givers")), "regional_office")
    groups = crowds.select("regional_office", F.ceil(F.least("count", "givers") / GROUP_REPS).alias("groups"), F.ceil(F.col("count") / F.col("givers")).alias("share"))
    cell = F.pmod(F.xxhash64("sales_agent", F.lit(seed)), F.col("groups")).alias("cell")
    place = Window.partitionBy("regional_office", "cell")
    givers = givers.join(groups, "regional_office").select("*", cell).withColumn("place", F.row_number().over(place.orderBy(F.desc("rest"), "sales_agent")))
    takers = takers.join(groups, "regional_office").select("regional_office", F.struct("load", "sales_agent").alias("partner"), "share", cell)
    # The poorest go to the richest; each giver serves as many in turn as there are takers for one giver.
    order = F.row_number().over(place.orderBy("partner")) - 1
    share = F.least("share", F.lit(PARTNERS))
    takers = takers.withColumn("place", F.floor(order / share).cast("int") + 1).drop("share")
    both = givers.join(takers.hint("merge"), ["regional_office", "cell", "place"]).where(F.col("partner.load") < F.col("rest"))
    return both.groupBy(*_PLACE, "load", "low", "n").agg(F.array_sort(F.collect_list("partner")).alias("partners"))


def _handovers(books: DataFrame, matched: DataFrame, seed: int) -> DataFrame:
    """The accounts that pass from the matched rich reps to their partners in one round."""
    smallest = F.col("account") == F.col("low.account")
    lane = F.when(smallest, 0).otherwise(F.pmod(F.xxhash64("account", F.lit(seed)), F.size("partners"))).cast("int")
    parts = F.ceil(F.col("n") / PART_ACCOUNTS)
    offered = books.join(matched.hint("merge"), list(_PLACE)).withColumn("lane", lane).withColumn("part", F.pmod(F.xxhash64("account"), parts))
    room = lambda partner: (F.col("load") - partner["load"]).cast("double") / (F.size("partners") + 1) / parts
    offered = offered.withColumn("partner", F.col("partners")[F.col("lane")]).withColumn("room", room(F.col("partner")))
    offered = offered.where((F.col("account_revenue") <= F.col("room")) | smallest)
    running = Window.partitionBy(*_PLACE, "lane", "part").orderBy(F.desc("account_revenue"), "account").rowsBetween(Window.unboundedPreceding, 0)
    fits = F.sum("account_revenue").over(running) <= F.col("room")
    alone = smallest & (F.col("account_revenue") > F.col("room"))
    chosen = offered.withColumn("moves", fits | alone).where("moves")
    return chosen.select("regional_office", "account", "account_revenue", F.col("partner.sales_agent").alias("sales_agent"))


def even_out_territories(deals: DataFrame, teams: DataFrame) -> DataFrame:
    """(regional_office, account, account_revenue, present_rep, planned_rep) for every account of every office.

    ``deals`` are enriched deals and ``teams`` all reps with their offices; reps
    without accounts count too.  Accounts worth nothing stay where they are.
    """
    spark = deals.sparkSession
    held = stored(present_territories(deals), "territories")
    reps = stored(_loads(held, teams), "territory-loads")
    rich, poor = (reps.where(F.col("side") == side).select(*_PLACE, "load") for side in (1, -1))
    movable = held.where("account_revenue > 0").withColumnRenamed("present_rep", "sales_agent").join(rich.hint("merge"), list(_PLACE), "left_semi")
    movable = stored(movable, "territory-accounts")
    rounds: list[str] = []
    moved = spark.createDataFrame([], _MOVES)
    folder = join_path(checkpoint_root(spark), f"handovers-{uuid.uuid4().hex}")
    while True:
        books = movable.join(moved.hint("merge"), ["regional_office", "account"], "left_anti")
        low = F.min(F.struct("account_revenue", "account")).alias("low")
        givers = books.groupBy(*_PLACE).agg(F.sum("account_revenue").cast(_MONEY).alias("load"), low, F.count("*").alias("n"))
        givers = givers.withColumn("rest", F.col("load") - F.col("low.account_revenue"))
        gained = moved.select(*_PLACE, F.col("account_revenue").cast(_MONEY).alias("load"))
        takers = poor.union(gained).groupBy(*_PLACE).agg(F.sum("load").cast(_MONEY).alias("load"))
        path = join_path(folder, str(len(rounds)))
        _handovers(books, _matched(givers, takers, len(rounds)), len(rounds)).write.parquet(path)
        if spark.read.schema(_MOVES).parquet(path).isEmpty():
            break
        rounds.append(path)
        moved = spark.read.schema(_MOVES).parquet(*rounds)
    planned = moved.select("regional_office", "account", F.col("sales_agent").alias("planned_rep"))
    planned = held.join(planned.hint("merge"), ["regional_office", "account"], "left")
    return planned.select(*held.columns, F.coalesce("planned_rep", "present_rep").alias("planned_rep"))
