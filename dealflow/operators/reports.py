"""Operational reports over the enriched deals: bookings, stalled deals,
series speed, and sketch-based estimates that stay cheap at any scale.

The sketches (HyperLogLog++ for distinct counts, the Greenwald-Khanna style
``percentile_approx`` for quantiles) aggregate partially per task and merge
small fixed-size states, so a group holding a third of all rows costs one
sketch, not one task full of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealflow.functions.columns import double_mean, money_sum, rnd, safe_div
from dealflow.operators.ranking import rank_by, running_total_by


def monthly_bookings(deals: DataFrame) -> DataFrame:
    """Won deals and booked revenue per close month, with a running year-to-date total."""
    g = deals.filter(F.col("close_cohort_month").isNotNull()).groupBy("close_cohort_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("won_deals"), money_sum(F.col("close_value")).alias("won_revenue")
    )
    year = F.substring(F.col("close_cohort_month"), 1, 4)
    ytd = Window.partitionBy(year).orderBy("close_cohort_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return g.select("close_cohort_month", "won_deals", "won_revenue", F.sum("won_revenue").over(ytd).cast("decimal(38,2)").alias("ytd_revenue"))


def stale_deal_report(deals: DataFrame) -> DataFrame:
    """Stalled open deals per office and rep: count, value and oldest age."""
    return deals.filter(F.col("is_stalled")).groupBy("regional_office", "sales_agent").agg(
        F.count(F.lit(1)).cast("bigint").alias("stalled_deals"),
        money_sum(F.col("close_value")).alias("stalled_value"),
        F.max("open_deal_age_days").cast("int").alias("oldest_age_days"),
    )


def series_sales_cycle(deals: DataFrame) -> DataFrame:
    """Mean won-deal cycle per product series, ranked fastest first (no cycle ranks last)."""
    g = deals.filter(F.col("is_won")).groupBy("product_series").agg(
        F.count(F.lit(1)).cast("bigint").alias("won_deals"), double_mean(F.col("days_to_close"), 1).alias("avg_days_to_close")
    )
    return rank_by(g, "avg_days_to_close", descending=False, name="speed_rank")


def approx_distinct_accounts_per_rep(staged: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct accounts per rep (about 1% standard error)."""
    g = staged.filter(F.col("sales_agent").isNotNull()).groupBy("sales_agent").agg(
        F.approx_count_distinct("account", rsd=relative_sd).alias("_n")
    )
    return g.select("sales_agent", F.col("_n").cast("double").alias("approx_accounts"))


def deal_value_quantiles(deals: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of won deal value per product series.

    Each estimate is an observed value whose rank is within ``1/accuracy`` of
    the group size of the exact rank.
    """
    value = F.col("close_value").cast("double")
    g = deals.filter(F.col("is_won")).groupBy("product_series").agg(
        F.count(F.lit(1)).cast("bigint").alias("won_deals"),
        F.percentile_approx(value, [0.5, 0.9], accuracy).alias("_q"),
    )
    return g.select("product_series", "won_deals", F.col("_q")[0].alias("p50_value"), F.col("_q")[1].alias("p90_value"))


def account_concentration(staged: DataFrame) -> DataFrame:
    """Each account's share of won revenue, its rank, and the cumulative share down to it.

    ``cumulative_share_pct`` is the share of won revenue held by this account
    and every account with at least as much revenue: the Pareto curve that
    shows how much of the business rests on the largest accounts.  The
    running total is a distributed prefix sum, and the grand total a scalar
    subquery, so no step orders all accounts in one task.
    """
    won = staged.filter(F.col("is_won") & F.col("account").isNotNull())
    per_account = won.groupBy("account").agg(
        F.count(F.lit(1)).cast("bigint").alias("won_deals"), money_sum(F.col("close_value")).alias("won_revenue")
    )
    total = won.agg(F.sum("close_value").cast("double")).scalar()
    ranked = rank_by(per_account, "won_revenue", name="revenue_rank")
    running = running_total_by(ranked, "won_revenue", "won_revenue", name="_running")
    return running.select(
        "account",
        "won_deals",
        "won_revenue",
        rnd(safe_div(F.lit(100.0) * F.col("won_revenue").cast("double"), total), 2).alias("revenue_share_pct"),
        "revenue_rank",
        rnd(safe_div(F.lit(100.0) * F.col("_running").cast("double"), total), 2).alias("cumulative_share_pct"),
    )
