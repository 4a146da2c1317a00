"""Rep performance: volume, win rate, revenue, speed, and territory-adjusted ranking.

The per-rep statistics are one aggregation over the enriched deals (grain:
sales_agent, manager, regional_office).  Office and global means are
computed as small aggregates and joined back (null office = one group)
instead of windows over whole offices, and ranks use the distributed
``rank_by``, so no step funnels all reps of an office, or all reps, through a
single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.functions.columns import count_if, decimal_mean, double_mean, money_sum, pct, rnd, safe_div
from dealflow.functions.rules import DEFAULT_RULES, Rules
from dealflow.operators.enrich import _as_date
from dealflow.operators.ranking import null_safe_join, rank_by, rank_many
from dealflow.sources.storage import cut_lineage

REP_KEYS = ("sales_agent", "manager", "regional_office")


def _tenure_columns(first_date: Column, as_of, rules: Rules) -> list[Column]:
    days = F.datediff(_as_date(as_of), first_date)
    bucket = None
    for bound, label in rules.tenure_bands:
        cond = days < F.lit(bound)
        bucket = F.when(cond, F.lit(label)) if bucket is None else bucket.when(cond, F.lit(label))
    bucket = bucket.otherwise(F.lit(rules.tenure_band_rest))
    years = rnd(days / F.lit(365.0), 1).cast("decimal(5,1)")
    return [years.alias("tenure_years"), bucket.alias("tenure_bucket")]


def rep_tenure(deals: DataFrame, as_of=None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Tenure per rep from the earliest engage date of their deals, at ``as_of``."""
    firsts = deals.groupBy("sales_agent").agg(F.min("engage_date").alias("first_deal_date"))
    return firsts.select("sales_agent", "first_deal_date", *_tenure_columns(F.col("first_deal_date"), as_of, rules))


def rep_stats(deals: DataFrame, as_of=None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per-rep counts, win rate, revenue, deal size, cycle and mean account revenue of the book.

    Tenure is folded into the same aggregation: every deal of an agent reaches
    each of the agent's (manager, office) groups, so the group minimum equals
    the agent-wide earliest engage date.  A null agent gets null tenure.
    """
    won, closed = F.col("is_won"), F.col("is_closed")
    g = deals.groupBy(*REP_KEYS).agg(
        F.min("engage_date").alias("_first"),
        F.count(F.lit(1)).cast("bigint").alias("total_deals"),
        count_if(won).alias("deals_won"),
        count_if(closed & ~won).alias("deals_lost"),
        count_if(~closed).alias("deals_open"),
        money_sum(F.when(won, F.col("close_value"))).alias("total_revenue"),
        decimal_mean(F.when(won, F.col("close_value")), 2).alias("avg_deal_size"),
        double_mean(F.when(won, F.col("days_to_close")), 1).alias("avg_days_to_close"),
        decimal_mean(F.col("account_revenue"), 2).alias("avg_territory_account_revenue"),
    )
    known = F.col("sales_agent").isNotNull()
    years, bucket = _tenure_columns(F.col("_first"), as_of, rules)
    return g.select(
        *REP_KEYS,
        F.when(known, years).alias("tenure_years"),
        F.when(known, bucket).alias("tenure_bucket"),
        "total_deals",
        "deals_won",
        "deals_lost",
        "deals_open",
        pct("deals_won", F.col("deals_won") + F.col("deals_lost")).alias("win_rate_pct"),
        "total_revenue",
        "avg_deal_size",
        "avg_days_to_close",
        "avg_territory_account_revenue",
    )


def _mean_book() -> Column:
    """Mean book of the reps, added up in decimals so that row order never matters."""
    book = F.col("avg_territory_account_revenue")
    return F.try_divide(F.sum(book.cast("decimal(38,6)")).cast("double"), F.count(book))


def _office_means(reps: DataFrame) -> DataFrame:
    return reps.groupBy("regional_office").agg(
        decimal_mean(F.col("total_revenue"), 2).alias("region_avg_revenue"),
        _mean_book().alias("_office_book"),
    )


def _with_office_means(reps: DataFrame) -> DataFrame:
    return null_safe_join(reps, _office_means(reps), ["regional_office"], "left")


def region_avg_revenue(reps: DataFrame) -> DataFrame:
    """Unweighted mean rep revenue of each rep's office (null office = one office)."""
    return _with_office_means(reps).select(*REP_KEYS, "total_revenue", "region_avg_revenue")


def _quality_index() -> Column:
    return rnd(safe_div("avg_territory_account_revenue", F.nullif(F.col("_office_book"), F.lit(0.0))), 3)


def territory_quality_index(reps: DataFrame) -> DataFrame:
    """Book wealth relative to office peers: book / office mean of book, 3 places."""
    return _with_office_means(reps).select(*REP_KEYS, "avg_territory_account_revenue", _quality_index().alias("territory_quality_index"))


def _adjusted(reps_with_means: DataFrame) -> Column:
    global_book = reps_with_means.agg(_mean_book()).scalar()
    factor = safe_div(F.nullif(F.col("_office_book"), F.lit(0.0)), F.nullif(global_book, F.lit(0.0)))
    return rnd(safe_div(F.col("total_revenue"), factor), 2)


def territory_adjusted_revenue(reps: DataFrame) -> DataFrame:
    """Revenue divided by (office mean book / global mean book), 2 places."""
    w = _with_office_means(reps)
    return w.select(*REP_KEYS, "total_revenue", _adjusted(w).alias("territory_adjusted_revenue"))


def rank_in_region(reps: DataFrame) -> DataFrame:
    """Rank by won revenue within the office; ties share a rank and leave gaps."""
    return rank_by(reps.select(*REP_KEYS, "total_revenue"), "total_revenue", within=["regional_office"], name="rank_in_region")


def global_rank_raw(reps: DataFrame) -> DataFrame:
    """Rank by won revenue across all reps."""
    return rank_by(reps.select(*REP_KEYS, "total_revenue"), "total_revenue", name="global_rank_raw")


def global_rank_normalized(adjusted: DataFrame) -> DataFrame:
    """Rank by territory-adjusted revenue, highest first, nulls last and tied."""
    return rank_by(
        adjusted.select(*REP_KEYS, "territory_adjusted_revenue"), "territory_adjusted_revenue", name="global_rank_normalized"
    )


REP_PERFORMANCE_COLUMNS = (
    *REP_KEYS,
    "tenure_years",
    "tenure_bucket",
    "total_deals",
    "deals_won",
    "deals_lost",
    "deals_open",
    "win_rate_pct",
    "total_revenue",
    "avg_deal_size",
    "avg_days_to_close",
    "avg_territory_account_revenue",
    "region_avg_revenue",
    "territory_quality_index",
    "rank_in_region",
    "global_rank_raw",
    "territory_adjusted_revenue",
    "global_rank_normalized",
)


def rank_reps(reps: DataFrame) -> DataFrame:
    """Office context and the three rankings over a ``rep_stats`` table; the rep mart's columns.

    The rep table (one row per rep) is stored once, so the office means, the
    global mean and the three ranking passes read a small stored table
    instead of re-running the aggregation over the deals.
    """
    reps = cut_lineage(reps)
    w = _with_office_means(reps)
    scored = w.select(
        *reps.columns, "region_avg_revenue", _quality_index().alias("territory_quality_index"), _adjusted(w).alias("territory_adjusted_revenue")
    )
    scored = cut_lineage(scored)
    ranked = rank_many(
        scored,
        [
            ("rank_in_region", "total_revenue", "regional_office"),
            ("global_rank_raw", "total_revenue", None),
            ("global_rank_normalized", "territory_adjusted_revenue", None),
        ],
    )
    return ranked.select(*REP_PERFORMANCE_COLUMNS)


def rep_performance(deals: DataFrame, as_of=None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The rep mart: statistics, office context, raw and territory-normalised ranks."""
    return rank_reps(rep_stats(deals, as_of, rules))


def rep_adjusted_revenue(reps: DataFrame) -> DataFrame:
    """Revenue divided by the rep's own quality index, ranked globally (nulls last)."""
    w = _with_office_means(reps)
    base = w.select(*REP_KEYS, "total_revenue", _quality_index().alias("territory_quality_index"))
    adjusted = base.withColumn(
        "adjusted_revenue", rnd(safe_div(F.col("total_revenue"), F.nullif(F.col("territory_quality_index"), F.lit(0.0))), 2)
    )
    return rank_by(adjusted, "adjusted_revenue", name="adjusted_rank")


def manager_rollup(deals: DataFrame) -> DataFrame:
    """Deal volume, wins and revenue per manager and office; unmatched reps form null groups."""
    won, closed = F.col("is_won"), F.col("is_closed")
    g = deals.groupBy("manager", "regional_office").agg(
        F.countDistinct("sales_agent").cast("bigint").alias("reps"),
        F.count(F.lit(1)).cast("bigint").alias("total_deals"),
        count_if(won).alias("deals_won"),
        count_if(closed).alias("deals_closed"),
        money_sum(F.when(won, F.col("close_value"))).alias("total_revenue"),
    )
    return g.select(
        "manager",
        "regional_office",
        "reps",
        "total_deals",
        "deals_won",
        "deals_closed",
        pct("deals_won", "deals_closed").alias("win_rate_pct"),
        "total_revenue",
    )
