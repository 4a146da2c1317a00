"""Cohort analysis: win rate, deal size, cycle, closure and open value per
engage month and segment, plus rolling win rates.

Deals are first counted by cohort keys and rep; rep tenure, a per-agent
aggregate, is then joined to these counts, so the deals themselves are never
shuffled by rep.  The rolling windows run over the cohort rows, which are
already aggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealflow.functions.columns import count_if, money_sum, pct, rnd, safe_div
from dealflow.functions.rules import DEFAULT_RULES, Rules
from dealflow.operators.ranking import null_safe_join
from dealflow.operators.reps import rep_tenure

COHORT_KEYS = ("engage_cohort_month", "account_size_tier", "product_series", "sector", "regional_office", "tenure_bucket")


def attach_rep_tenure(deals: DataFrame, as_of=None, rules: Rules = DEFAULT_RULES, tenure: DataFrame | None = None) -> DataFrame:
    """Every enriched deal plus its rep's tenure bucket at ``as_of`` (null agent: null).

    ``tenure`` passes a ``rep_tenure`` table computed over a wider set of
    deals (for example all deals, when ``deals`` is a subset).
    """
    tenure = rep_tenure(deals, as_of, rules) if tenure is None else tenure
    lookup = tenure.filter(F.col("sales_agent").isNotNull()).select("sales_agent", "tenure_bucket")
    return deals.join(lookup, on="sales_agent", how="left").select(*deals.columns, "tenure_bucket")


def cohort_counts(deals: DataFrame, as_of=None, rules: Rules = DEFAULT_RULES, tenure: DataFrame | None = None) -> DataFrame:
    """Deals counted and summed by cohort keys and rep, each row with the rep's tenure bucket.

    Only these counts, not the deals, meet the tenure table.  Deals without an engage month are left out.
    """
    won, closed, value = F.col("is_won"), F.col("is_closed"), F.col("close_value")
    counted = deals.where("engage_cohort_month is not null").groupBy(*COHORT_KEYS[:-1], "sales_agent").agg(
        F.count("*").alias("total_deals"),
        count_if(closed).alias("closed_deals"),
        count_if(won).alias("won_deals"),
        F.count(F.when(won, value)).alias("valued_deals"),
        money_sum(F.when(won, value)).alias("total_revenue"),
        F.count(F.when(won, F.col("days_to_close"))).alias("timed_deals"),
        F.sum(F.when(won, F.col("days_to_close"))).alias("total_days"),
        money_sum(F.when(~closed, value)).alias("open_pipeline_value"),
    )
    return attach_rep_tenure(counted, tenure=rep_tenure(deals, as_of, rules) if tenure is None else tenure)


def _cohort_groups(counts: DataFrame) -> DataFrame:
    """One row per cohort from ``cohort_counts``."""
    sums = [F.sum(c).alias(c) for c in ("total_deals", "closed_deals", "won_deals", "valued_deals", "timed_deals", "total_days")]
    g = counts.groupBy(*COHORT_KEYS).agg(*sums, *[money_sum(c).alias(c) for c in ("total_revenue", "open_pipeline_value")])
    return g.select(
        "*",
        rnd(safe_div("total_revenue", "valued_deals"), 2).alias("avg_deal_size_won"),
        rnd(safe_div("total_days", "timed_deals"), 1).alias("avg_sales_cycle_days"),
    )


METRIC_COLUMNS = (
    "total_deals",
    "closed_deals",
    "won_deals",
    "win_rate_pct",
    "avg_deal_size_won",
    "avg_sales_cycle_days",
    "total_revenue",
)


def _win_rate():
    return pct("won_deals", "closed_deals").alias("win_rate_pct")


def cohort_metrics(counts: DataFrame) -> DataFrame:
    """Deal counts, win rate, won deal size, cycle and revenue per cohort row."""
    g = _cohort_groups(counts)
    return g.select(*COHORT_KEYS, "total_deals", "closed_deals", "won_deals", _win_rate(), "avg_deal_size_won", "avg_sales_cycle_days", "total_revenue")


def cohort_maturity(counts: DataFrame) -> DataFrame:
    """Value still open and share of deals already closed per cohort row."""
    g = _cohort_groups(counts)
    return g.select(*COHORT_KEYS, "open_pipeline_value", pct("closed_deals", "total_deals").alias("cohort_closure_rate_pct"))


def _rolling_frame() -> Window:
    order = [F.col(c).asc_nulls_last() for c in ("engage_cohort_month", "sector", "regional_office", "tenure_bucket")]
    return Window.partitionBy("account_size_tier", "product_series").orderBy(*order).rowsBetween(-2, 0)


def rolling_win_rate(cohorts: DataFrame) -> DataFrame:
    """Mean of the rounded win rate over this cohort row and the two before it.

    Rows are ordered by month, then sector, office and tenure bucket (nulls
    last), so the result does not depend on input order.
    """
    return cohorts.select(
        *COHORT_KEYS, "win_rate_pct", rnd(F.avg("win_rate_pct").over(_rolling_frame()), 1).alias("rolling_3m_win_rate_pct")
    )


COHORT_ANALYSIS_COLUMNS = (*COHORT_KEYS, *METRIC_COLUMNS, "open_pipeline_value", "cohort_closure_rate_pct", "rolling_3m_win_rate_pct")


def cohort_table(counts: DataFrame) -> DataFrame:
    """Cohort rows with every mart column except the rolling win rate."""
    return _cohort_groups(counts).select(
        *COHORT_KEYS,
        "total_deals",
        "closed_deals",
        "won_deals",
        _win_rate(),
        "avg_deal_size_won",
        "avg_sales_cycle_days",
        "total_revenue",
        "open_pipeline_value",
        pct("closed_deals", "total_deals").alias("cohort_closure_rate_pct"),
    )


def add_rolling(table: DataFrame, ordered: bool = True) -> DataFrame:
    """The cohort mart from a ``cohort_table``: add the three-row rolling win rate."""
    out = table.withColumn("rolling_3m_win_rate_pct", rnd(F.avg("win_rate_pct").over(_rolling_frame()), 1)).select(*COHORT_ANALYSIS_COLUMNS)
    if not ordered:
        return out
    return out.orderBy(*[F.col(c).asc_nulls_last() for c in ("engage_cohort_month", "account_size_tier", "product_series")])


def cohort_analysis(counts: DataFrame, ordered: bool = True) -> DataFrame:
    """The cohort mart: metrics, maturity and the three-row rolling win rate."""
    return add_rolling(cohort_table(counts), ordered)


def _month_index(month: str):
    year = F.substring(F.col(month), 1, 4).cast("int")
    mon = F.substring(F.col(month), 6, 2).cast("int")
    return year * 12 + mon - 1


def rolling_win_rate_calendar(deals: DataFrame, months: int = 3) -> DataFrame:
    """Win rate per (size tier, series, month) and its mean over ``months`` calendar months.

    Each month's rate is sent to itself and the following ``months - 1``
    months, then averaged per target month: a keyed aggregation instead of
    an ordered window, so no segment is processed by a single task.
    """
    tier, series, month = "account_size_tier", "product_series", "engage_cohort_month"
    rates = (
        deals.filter(F.col(month).isNotNull())
        .groupBy(tier, series, month)
        .agg(count_if(F.col("is_closed")).alias("_closed"), count_if(F.col("is_won")).alias("_won"))
        .select(tier, series, month, pct("_won", "_closed").alias("win_rate_pct"), _month_index(month).alias("_idx"))
    )
    spread = rates.select(
        tier, series, "win_rate_pct", F.explode(F.sequence(F.col("_idx"), F.col("_idx") + F.lit(months - 1))).alias("_idx")
    )
    means = spread.groupBy(tier, series, "_idx").agg(rnd(F.avg("win_rate_pct"), 1).alias("rolling_3m_win_rate_pct"))
    joined = null_safe_join(rates, means, [tier, series, "_idx"], "left")
    return joined.select(tier, series, month, "win_rate_pct", "rolling_3m_win_rate_pct")


def tenure_win_rate_trend(counts: DataFrame) -> DataFrame:
    """Win rate per rep tenure bucket and engage month, from ``cohort_counts``."""
    g = counts.groupBy("tenure_bucket", "engage_cohort_month").agg(F.sum("closed_deals").alias("closed_deals"), F.sum("won_deals").alias("won_deals"))
    return g.select("tenure_bucket", "engage_cohort_month", "closed_deals", "won_deals", pct("won_deals", "closed_deals").alias("win_rate_pct"))
