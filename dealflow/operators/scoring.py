"""Deal scoring: score every open deal 0-100 and tier it Hot, Warm or Cold.

Segment history (closed-deal win rate per product series and size tier) is
an aggregate with at most ``4 * (products + 1)`` rows: size tier takes three
labels or null and series comes from the product catalog or is null.  When
the catalog passed the broadcast size check (``products_small``, see
``enrich.measure_dimensions``) the history table is broadcast, so scoring the
open deals is a single map-side pass with no shuffle of the fact; otherwise
adaptive execution chooses the join from measured sizes at run time.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.functions.columns import count_if, pct, rnd
from dealflow.functions.rules import DEFAULT_RULES, Rules
from dealflow.operators.ranking import top_k

SEGMENT = ("product_series", "account_size_tier")


def historical_win_rates(deals: DataFrame) -> DataFrame:
    """Closed-deal win rate per product series and account size tier."""
    g = deals.filter(F.col("is_closed")).groupBy(*SEGMENT).agg(
        F.count(F.lit(1)).cast("bigint").alias("total_closed"), count_if(F.col("is_won")).alias("total_won")
    )
    return g.select(*SEGMENT, "total_closed", "total_won", pct("total_won", "total_closed").alias("segment_win_rate_pct"))


def _open(deals: DataFrame) -> DataFrame:
    return deals.filter(~F.col("is_closed"))


def _history_side(deals: DataFrame, products_small: bool) -> DataFrame:
    rates = historical_win_rates(deals).select(*SEGMENT, "segment_win_rate_pct")
    return F.broadcast(rates) if products_small else rates


def _attach_history(deals: DataFrame, products_small: bool, rules: Rules) -> DataFrame:
    joined = _open(deals).join(_history_side(deals, products_small), on=list(SEGMENT), how="left")
    return joined.withColumn("segment_win_rate_pct", F.coalesce(F.col("segment_win_rate_pct"), F.lit(0.0)))


def open_deals_with_history(deals: DataFrame, products_small: bool = False, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Open deals with their segment's historical win rate (0 when no segment matches)."""
    return _attach_history(deals, products_small, rules).select("opportunity_id", *SEGMENT, "segment_win_rate_pct")


def _points(value: Column, table: tuple, otherwise: int = 0) -> Column:
    expr = None
    for key, pts in table:
        cond = value == F.lit(key)
        expr = F.when(cond, F.lit(pts)) if expr is None else expr.when(cond, F.lit(pts))
    return expr.otherwise(F.lit(otherwise)).cast("int")


def _stage_score(rules: Rules) -> Column:
    return _points(F.col("deal_stage"), rules.stage_points)


def _recency_score(rules: Rules) -> Column:
    age = F.col("open_deal_age_days")
    expr = None
    for bound, pts in rules.recency_points:
        cond = age <= F.lit(bound)
        expr = F.when(cond, F.lit(pts)) if expr is None else expr.when(cond, F.lit(pts))
    return expr.otherwise(F.lit(0)).cast("int")


def _account_score(rules: Rules) -> Column:
    return _points(F.col("revenue_tier"), rules.account_points)


def _history_score() -> Column:
    return rnd(F.col("segment_win_rate_pct"), 0)


def _weighted(rules: Rules) -> Column:
    w1, w2, w3, w4 = (F.lit(float(w)) for w in rules.score_weights)
    total = (
        w1 * F.col("stage_score").cast("double")
        + w2 * F.col("recency_score").cast("double")
        + w3 * F.col("account_quality_score").cast("double")
        + w4 * F.col("historical_win_rate_score")
    )
    return rnd(total, 1)


def _tier(rules: Rules) -> Column:
    s = F.col("deal_score")
    return F.when(s >= F.lit(rules.hot_min_score), F.lit("Hot")).when(s >= F.lit(rules.warm_min_score), F.lit("Warm")).otherwise(F.lit("Cold"))


def stage_score(deals: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Points for funnel progress of each open deal (trimmed stage, case-sensitive)."""
    return _open(deals).select("opportunity_id", "deal_stage", _stage_score(rules).alias("stage_score"))


def recency_score(deals: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Points for how recently each open deal started engaging."""
    return _open(deals).select("opportunity_id", "open_deal_age_days", _recency_score(rules).alias("recency_score"))


def account_quality_score(deals: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Points for the revenue tier of each open deal's account."""
    return _open(deals).select("opportunity_id", "revenue_tier", _account_score(rules).alias("account_quality_score"))


def historical_win_rate_score(deals: DataFrame, products_small: bool = False, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The one-place segment win rate rounded again to a whole number."""
    return _attach_history(deals, products_small, rules).select(
        "opportunity_id", "segment_win_rate_pct", _history_score().alias("historical_win_rate_score")
    )


def score_columns(with_history: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the four component scores, the weighted score and the tier.

    Input rows need ``deal_stage``, ``open_deal_age_days``, ``revenue_tier``
    and ``segment_win_rate_pct``.
    """
    components = with_history.select(
        "*",
        _stage_score(rules).alias("stage_score"),
        _recency_score(rules).alias("recency_score"),
        _account_score(rules).alias("account_quality_score"),
        _history_score().alias("historical_win_rate_score"),
    )
    return components.withColumn("deal_score", _weighted(rules)).withColumn("deal_tier", _tier(rules))


def _scored(deals: DataFrame, products_small: bool, rules: Rules) -> DataFrame:
    return score_columns(_attach_history(deals, products_small, rules), rules)


def deal_score(deals: DataFrame, products_small: bool = False, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Weighted score of each open deal from its four components, one place."""
    return _scored(deals, products_small, rules).select(
        "opportunity_id", "stage_score", "recency_score", "account_quality_score", "historical_win_rate_score", "deal_score"
    )


def deal_tier(deals: DataFrame, products_small: bool = False, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Hot / Warm / Cold label of each open deal from its rounded score."""
    return _scored(deals, products_small, rules).select("opportunity_id", "deal_score", "deal_tier")


DEAL_SCORING_COLUMNS = (
    "opportunity_id",
    "sales_agent",
    "manager",
    "regional_office",
    "account",
    "product",
    "product_series",
    "deal_stage",
    "engage_date",
    "account_size_tier",
    "revenue_tier",
    "account_revenue",
    "open_deal_age_days",
    "is_stalled",
    "segment_win_rate_pct",
    "stage_score",
    "recency_score",
    "account_quality_score",
    "historical_win_rate_score",
    "deal_score",
    "deal_tier",
)


def deal_scoring(deals: DataFrame, products_small: bool = False, rules: Rules = DEFAULT_RULES, ordered: bool = True) -> DataFrame:
    """The scoring mart: every open deal with components, score and tier, best first."""
    out = _scored(deals, products_small, rules).select(*DEAL_SCORING_COLUMNS)
    return out.orderBy(F.col("deal_score").desc()) if ordered else out


def top_open_deals_per_rep(scored: DataFrame, k: int = 5, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each rep's ``k`` highest-scoring open deals (ties by id), numbered 1..k."""
    named = scored.filter(F.col("sales_agent").isNotNull()).select("sales_agent", "opportunity_id", "deal_score", "deal_tier")
    best = top_k(
        named,
        ["sales_agent"],
        [F.col("deal_score").desc(), F.col("opportunity_id").asc()],
        k,
        spread_by=["opportunity_id"],
        buckets=rules.topk_salt_buckets,
    )
    return best.select("sales_agent", F.col("position").cast("int").alias("position"), "opportunity_id", "deal_score", "deal_tier")


def expected_revenue_forecast(deals: DataFrame, products_small: bool = False, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Expected open revenue per office: list price weighted by segment win rate."""
    rows = _attach_history(deals, products_small, rules)
    # Decimals add up to the same in any order; prices have cents and rates one decimal.
    price = F.coalesce(F.col("product_list_price").cast("decimal(16,2)"), F.lit(0))
    percent = F.coalesce(F.col("segment_win_rate_pct").cast("decimal(4,1)"), F.lit(0))
    g = rows.groupBy("regional_office").agg(
        F.count(F.lit(1)).cast("bigint").alias("open_deals"),
        F.sum(price * percent).alias("_hundredfold"),
    )
    return g.select("regional_office", "open_deals", F.round(F.col("_hundredfold") * F.lit(Decimal("0.01")), 2).cast("double").alias("expected_revenue"))
