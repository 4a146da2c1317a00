"""Funnel analysis: stage counts, conversion, won-deal velocity and leaks.

Every funnel metric of a group is computed by one hash aggregation over the
stage-transition rows (partial aggregation per task, then one shuffle of at
most one row per group and task), followed by column arithmetic.  Hot
segments are harmless: partial aggregation collapses them before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.functions.columns import count_if, decimal_mean, double_mean, money_sum, pct
from dealflow.functions.rules import LEAK_ENGAGING_TO_WON, LEAK_PROSPECTING_TO_ENGAGING

FUNNEL_KEYS = ("engage_cohort_month", "account_size_tier", "product_series", "regional_office")


def _cohorted(stages: DataFrame) -> DataFrame:
    return stages.filter(F.col("engage_cohort_month").isNotNull())


def _count_aggs() -> list[Column]:
    return [
        F.count(F.lit(1)).cast("bigint").alias("total_deals_entered"),
        F.coalesce(F.sum("reached_prospecting"), F.lit(0)).cast("bigint").alias("deals_prospecting"),
        F.coalesce(F.sum("reached_engaging"), F.lit(0)).cast("bigint").alias("deals_engaging"),
        F.coalesce(F.sum("reached_won"), F.lit(0)).cast("bigint").alias("deals_won"),
        F.coalesce(F.sum("reached_terminal"), F.lit(0)).cast("bigint").alias("_terminal"),
    ]


def _velocity_aggs() -> list[Column]:
    won = F.col("is_won")
    return [
        double_mean(F.when(won, F.col("days_to_close")), 1).alias("avg_days_to_close_won"),
        money_sum(F.when(won, F.col("close_value"))).alias("total_revenue_won"),
        decimal_mean(F.when(won, F.col("close_value")), 2).alias("avg_deal_size_won"),
    ]


def _lost() -> Column:
    return (F.col("_terminal") - F.col("deals_won")).cast("bigint").alias("deals_lost")


def _rates() -> list[Column]:
    return [
        pct("deals_engaging", "deals_prospecting").alias("prospecting_to_engaging_pct"),
        pct("deals_won", "deals_engaging").alias("engaging_to_won_pct"),
        pct("deals_won", "deals_prospecting").alias("overall_win_rate_pct"),
    ]


def _leaks() -> list[Column]:
    first = (F.col("deals_prospecting") - F.col("deals_engaging")).cast("bigint")
    second = (F.col("deals_engaging") - F.col("deals_won")).cast("bigint")
    label = F.when(first > second, F.lit(LEAK_PROSPECTING_TO_ENGAGING)).otherwise(F.lit(LEAK_ENGAGING_TO_WON))
    return [first.alias("leak_prospecting_to_engaging"), second.alias("leak_engaging_to_won"), label.alias("biggest_leak_stage")]


def _grouped(stages: DataFrame, by: Sequence[str], aggs: list[Column]) -> DataFrame:
    return _cohorted(stages).groupBy(*by).agg(*aggs)


def funnel_stage_counts(stages: DataFrame, by: Sequence[str] = FUNNEL_KEYS) -> DataFrame:
    """Deals entered and reaching each stage per cohort month and segment."""
    g = _grouped(stages, by, _count_aggs())
    return g.select(*by, "total_deals_entered", "deals_prospecting", "deals_engaging", "deals_won", _lost())


def funnel_conversion_rates(stages: DataFrame, by: Sequence[str] = FUNNEL_KEYS) -> DataFrame:
    """Stage-to-stage and overall conversion percentages; open deals stay in every denominator."""
    return _grouped(stages, by, _count_aggs()).select(*by, *_rates())


def funnel_velocity_revenue(stages: DataFrame, by: Sequence[str] = FUNNEL_KEYS) -> DataFrame:
    """Mean cycle, total and mean value of won deals per cohort month and segment."""
    return _grouped(stages, by, _velocity_aggs()).select(*by, "avg_days_to_close_won", "total_revenue_won", "avg_deal_size_won")


def funnel_leaks(stages: DataFrame, by: Sequence[str] = FUNNEL_KEYS) -> DataFrame:
    """Deals lost between stages and the stage that leaks most (ties go to the later stage)."""
    return _grouped(stages, by, _count_aggs()).select(*by, *_leaks())


def funnel_analysis(stages: DataFrame, by: Sequence[str] = FUNNEL_KEYS) -> DataFrame:
    """The funnel mart: counts, conversion, velocity, revenue and leaks in one aggregation."""
    g = _grouped(stages, by, _count_aggs() + _velocity_aggs())
    return g.select(
        *by,
        "total_deals_entered",
        "deals_prospecting",
        "deals_engaging",
        "deals_won",
        _lost(),
        *_rates(),
        "avg_days_to_close_won",
        "total_revenue_won",
        "avg_deal_size_won",
        *_leaks(),
    )


def win_rate_by_age(stages: DataFrame) -> DataFrame:
    """Win rate of closed deals per cycle-length band (no cohort filter)."""
    closed = stages.filter(F.col("is_closed"))
    g = closed.groupBy("deal_age_bucket").agg(
        F.count(F.lit(1)).cast("bigint").alias("closed_deals"), count_if(F.col("is_won")).alias("won_deals")
    )
    return g.select("deal_age_bucket", "closed_deals", "won_deals", pct("won_deals", "closed_deals").alias("win_rate_pct"))


def win_rate_by_segment(relation: DataFrame, group_by: str | Column, name: str | None = None) -> DataFrame:
    """Closed-deal win rate for one grouping column or expression, best first.

    ``relation`` needs ``is_closed`` and ``is_won``.  Null forms its own group.
    """
    key = F.col(group_by) if isinstance(group_by, str) else group_by
    alias = name or (group_by if isinstance(group_by, str) else "segment")
    g = relation.filter(F.col("is_closed")).groupBy(key.alias(alias)).agg(
        F.count(F.lit(1)).cast("bigint").alias("total_closed"), count_if(F.col("is_won")).alias("won")
    )
    out = g.select(alias, "total_closed", "won", pct("won", "total_closed").alias("win_rate_pct"))
    return out.orderBy(F.col("win_rate_pct").desc_nulls_last())


CUBE_KEYS = ("account_size_tier", "product_series", "regional_office")


def segment_funnel_cube(stages: DataFrame) -> DataFrame:
    """Funnel counts for every subset of (size tier, series, office), subtotals and total included.

    ``all_*`` flags tell a rolled-up null from a true null key.  Only the counts
    of the finest segments are copied for the subtotals, not the deals.
    """
    tier, series, office = CUBE_KEYS
    counted = _cohorted(stages).groupBy(*CUBE_KEYS).agg(F.count("*").alias("entered"), F.sum("reached_engaging").alias("engaged"), F.sum("reached_won").alias("won"))
    g = counted.cube(*CUBE_KEYS).agg(
        (F.grouping(tier) == 1).alias("all_tiers"),
        (F.grouping(series) == 1).alias("all_series"),
        (F.grouping(office) == 1).alias("all_offices"),
        F.coalesce(F.sum("entered"), F.lit(0)).alias("deals_entered"),
        F.coalesce(F.sum("engaged"), F.lit(0)).alias("deals_engaged"),
        F.coalesce(F.sum("won"), F.lit(0)).alias("deals_won"),
    )
    return g.select(
        *CUBE_KEYS,
        "all_tiers",
        "all_series",
        "all_offices",
        "deals_entered",
        "deals_engaged",
        "deals_won",
        pct("deals_won", "deals_entered").alias("overall_win_rate_pct"),
    )
