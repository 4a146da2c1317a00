"""Distributed ranking and top-k selection.

``rank()`` over a window without (or with a coarse) partition key makes Spark
move every row of a partition into one task.  These helpers give the same
answers while keeping the work spread out:

* ``rank_by`` collapses ties first (one row per distinct value with its
  multiplicity), range-partitions the distinct values so each task holds a
  contiguous run of the order, counts rows before each value inside the task,
  and adds the totals of earlier tasks (a table of at most one row per task
  and group).  Equal values always land in the same task, so ties share a
  rank and leave gaps, exactly like SQL ``rank()``.
* ``rank_many`` ranks several problems (e.g. per office and overall) in
  one such pass.
* ``running_total_by`` uses the same pass to add a weight's running total
  in value order (ties included), e.g. a cumulative revenue share.
* ``top_k`` selects the first ``k`` rows per group in two phases: first per
  (group, hash bucket), then per group over at most ``k * buckets``
  candidates, so a group holding a large share of all rows is split over
  many tasks.  The result is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealflow.sources.storage import cut_lineage


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null matches null; keeps ``left``'s key columns."""
    renamed = {k: f"__key_{i}" for i, k in enumerate(keys)}
    r = right.select(*[F.col(k).alias(renamed[k]) for k in keys], *[c for c in right.columns if c not in renamed])
    cond = [left[k].eqNullSafe(r[renamed[k]]) for k in keys]
    return left.join(r, cond, how).drop(*renamed.values())


def _partitions(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _prefix_totals(df: DataFrame, value: str, keys: list[str], descending: bool, weight: str | None) -> DataFrame:
    """Per distinct (keys, value): rows and weight ordered strictly before it, and its own rows and weight."""
    v = F.col(value)
    order = v.desc_nulls_last() if descending else v.asc_nulls_last()
    w = F.col(weight) if weight else F.lit(0)
    distinct_values = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"), F.sum(w).alias("_w"))
    ranged = distinct_values.repartitionByRange(
        _partitions(df), *[F.col(k).asc_nulls_last() for k in keys], order
    ).withColumn("_task", F.spark_partition_id())
    # range limits come from a random sample, so the labelled rows are stored before both uses below
    ranged = cut_lineage(ranged)
    in_task = Window.partitionBy("_task", *keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.select(
        "*",
        F.coalesce(F.sum("_n").over(in_task), F.lit(0)).alias("_n_local"),
        F.coalesce(F.sum("_w").over(in_task), F.lit(0)).alias("_w_local"),
    )
    per_task = local.groupBy("_task", *keys).agg(F.sum("_n").alias("_n_task"), F.sum("_w").alias("_w_task"))
    earlier = Window.partitionBy(*keys).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_task.select(
        "_task",
        *keys,
        F.coalesce(F.sum("_n_task").over(earlier), F.lit(0)).alias("_n_off"),
        F.coalesce(F.sum("_w_task").over(earlier), F.lit(0)).alias("_w_off"),
    )
    return null_safe_join(local, offsets, ["_task", *keys]).select(
        *keys,
        value,
        (F.col("_n_off") + F.col("_n_local")).alias("_n_before"),
        (F.col("_w_off") + F.col("_w_local")).alias("_w_before"),
        "_n",
        "_w",
    )


def rank_by(
    df: DataFrame,
    value: str,
    *,
    within: Sequence[str] = (),
    descending: bool = True,
    name: str = "rank",
) -> DataFrame:
    """Add ``name`` = 1 + number of rows of the same ``within`` group ordered strictly before.

    Nulls order after all values and share one rank.
    """
    keys = list(within)
    totals = _prefix_totals(df, value, keys, descending, None)
    ranks = totals.select(*keys, value, (F.lit(1) + F.col("_n_before")).cast("bigint").alias(name))
    return null_safe_join(df, ranks, [*keys, value])


def rank_many(df: DataFrame, specs: Sequence[tuple[str, str, str | None]], *, descending: bool = True) -> DataFrame:
    """Several ``rank_by`` columns in one distributed pass.

    ``specs`` lists ``(name, value column, optional partition column)``.  The
    rank problems are stacked into one table keyed by problem and partition
    value (values as ``decimal(38,6)``, which keeps the order and the ties of
    money and two-place doubles), ranked together, and joined back.
    """
    parts = []
    for i, (_, value, within) in enumerate(specs):
        group = F.col(within).cast("string") if within else F.lit(None).cast("string")
        parts.append(df.select(F.lit(i).alias("_problem"), group.alias("_group"), F.col(value).cast("decimal(38,6)").alias("_value")))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    totals = _prefix_totals(stacked, "_value", ["_problem", "_group"], descending, None)
    ranks = totals.select("_problem", "_group", "_value", (F.lit(1) + F.col("_n_before")).cast("bigint").alias("_rank"))
    out = df
    for i, (name, value, within) in enumerate(specs):
        mine = ranks.filter(F.col("_problem") == F.lit(i)).select(
            F.col("_group").alias("_g"), F.col("_value").alias("_v"), F.col("_rank").alias(name)
        )
        group = F.col(within).cast("string") if within else F.lit(None).cast("string")
        keyed = out.withColumn("_g", group).withColumn("_v", F.col(value).cast("decimal(38,6)"))
        out = null_safe_join(keyed, mine, ["_g", "_v"]).drop("_g", "_v")
    return out


def running_total_by(
    df: DataFrame,
    value: str,
    weight: str,
    *,
    within: Sequence[str] = (),
    descending: bool = True,
    name: str = "running_total",
) -> DataFrame:
    """Add ``name`` = sum of ``weight`` over rows ordered at or before this row's value (ties included)."""
    keys = list(within)
    totals = _prefix_totals(df, value, keys, descending, weight)
    running = totals.select(*keys, value, (F.col("_w_before") + F.col("_w")).alias(name))
    return null_safe_join(df, running, [*keys, value])


def top_k(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    *,
    spread_by: Sequence[str | Column],
    buckets: int = 32,
    name: str = "position",
) -> DataFrame:
    """First ``k`` rows per ``group`` in ``order``, numbered 1..k in column ``name``.

    ``spread_by`` columns are hashed into ``buckets`` sub-groups for the first
    phase; any choice gives the same result, a high-cardinality one spreads
    hot groups best.
    """
    g = list(group)
    salted = df.withColumn("_bucket", F.pmod(F.xxhash64(*spread_by), F.lit(buckets)))
    first = Window.partitionBy(*g, "_bucket").orderBy(*order)
    candidates = salted.withColumn("_pos", F.row_number().over(first)).filter(F.col("_pos") <= k).drop("_pos", "_bucket")
    final = Window.partitionBy(*g).orderBy(*order)
    return candidates.withColumn(name, F.row_number().over(final)).filter(F.col(name) <= k)
