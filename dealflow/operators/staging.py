"""Staging layer: clean raw extracts and derive per-row flags and tiers.

Each staged model is one ``filter().select()`` over the raw frame, so Spark
compiles it into a single code-generated stage fused with the Parquet scan.
Derived columns read the *raw* column values (not the trimmed output of the
same name): a stage written ``' Won '`` is reported as ``Won`` but counts as
open with stage order 0, exactly as the staged model defines it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.functions.columns import to_money, trim_spaces
from dealflow.functions.rules import DEFAULT_RULES, LOST, STAGE_ORDER, WON, Rules

# ---------------------------------------------------------------- deals


def _is_closed(stage: Column) -> Column:
    return F.coalesce(stage.isin(WON, LOST), F.lit(False))


def _is_won(stage: Column) -> Column:
    return F.coalesce(stage == F.lit(WON), F.lit(False))


def _days_to_close(stage: Column) -> Column:
    return F.when(_is_closed(stage), F.datediff(F.col("close_date"), F.col("engage_date"))).cast("int")


def _stage_order(stage: Column) -> Column:
    expr = None
    for name, order in STAGE_ORDER.items():
        cond = stage == F.lit(name)
        expr = F.when(cond, F.lit(order)) if expr is None else expr.when(cond, F.lit(order))
    return expr.otherwise(F.lit(0)).cast("int")


def _clean_deal_columns() -> list[Column]:
    return [
        F.col("opportunity_id"),
        trim_spaces("sales_agent").alias("sales_agent"),
        trim_spaces("product").alias("product"),
        trim_spaces("account").alias("account"),
        trim_spaces("deal_stage").alias("deal_stage"),
        F.col("engage_date"),
        F.col("close_date"),
        to_money(F.coalesce(F.col("close_value"), F.lit(0.0)), 12, 2).alias("close_value"),
    ]


def _with_ids(raw: DataFrame) -> DataFrame:
    return raw.filter(F.col("opportunity_id").isNotNull())


def clean_opportunities(raw: DataFrame) -> DataFrame:
    """Drop id-less deals, trim names and stage, make close value decimal(12,2) and non-null."""
    return _with_ids(raw).select(*_clean_deal_columns())


def deal_outcome_flags(raw: DataFrame) -> DataFrame:
    """Closed and won flags from the raw stage text (exact, case-sensitive)."""
    stage = F.col("deal_stage")
    return _with_ids(raw).select(
        "opportunity_id", "deal_stage", _is_closed(stage).alias("is_closed"), _is_won(stage).alias("is_won")
    )


def days_to_close(raw: DataFrame) -> DataFrame:
    """Whole days from engage to close for closed deals; null otherwise."""
    return _with_ids(raw).select("opportunity_id", _days_to_close(F.col("deal_stage")).alias("days_to_close"))


def stage_order(raw: DataFrame) -> DataFrame:
    """Funnel ordinal of the raw stage: 1, 2, 3, 3, else 0."""
    return _with_ids(raw).select("opportunity_id", "deal_stage", _stage_order(F.col("deal_stage")).alias("stage_order"))


def stage_opportunities(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The staged deal model: cleaned columns plus flags, cycle length and stage order.

    ``keep`` names extra input columns carried through unchanged at the end.
    """
    stage = F.col("deal_stage")
    return _with_ids(raw).select(
        *_clean_deal_columns(),
        _is_closed(stage).alias("is_closed"),
        _is_won(stage).alias("is_won"),
        _days_to_close(stage).alias("days_to_close"),
        _stage_order(stage).alias("stage_order"),
        *keep,
    )


# ---------------------------------------------------------------- accounts


def size_tier(employees: Column, rules: Rules = DEFAULT_RULES) -> Column:
    smb, mid, ent = "SMB", "Mid-Market", "Enterprise"
    return (
        F.when(employees <= F.lit(rules.smb_max_employees), F.lit(smb))
        .when(employees <= F.lit(rules.mid_market_max_employees), F.lit(mid))
        .otherwise(F.lit(ent))
    )


def revenue_tier(revenue: Column, rules: Rules = DEFAULT_RULES, unit: float = 1.0) -> Column:
    r = revenue.cast("double") * F.lit(float(unit)) if unit != 1.0 else revenue.cast("double")
    return (
        F.when(r < F.lit(rules.small_revenue_below), F.lit("Small"))
        .when(r <= F.lit(rules.medium_revenue_max), F.lit("Medium"))
        .otherwise(F.lit("Large"))
    )


def _named_accounts(raw: DataFrame) -> DataFrame:
    return raw.filter(F.col("account").isNotNull())


def _clean_account_columns() -> list[Column]:
    return [
        trim_spaces("account").alias("account"),
        trim_spaces("sector").alias("sector"),
        F.col("year_established").cast("int").alias("year_established"),
        to_money(F.col("revenue"), 15, 2).alias("revenue"),
        F.col("employees").cast("int").alias("employees"),
        trim_spaces("office_location").alias("office_location"),
        trim_spaces("subsidiary_of").alias("subsidiary_of"),
    ]


def clean_accounts(raw: DataFrame) -> DataFrame:
    """Drop unnamed accounts, trim text, fix numeric types (revenue decimal(15,2))."""
    return _named_accounts(raw).select(*_clean_account_columns())


def account_size_tier(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """SMB / Mid-Market / Enterprise by headcount; unknown headcount is Enterprise."""
    return _named_accounts(raw).select(
        trim_spaces("account").alias("account"),
        F.col("employees").cast("int").alias("employees"),
        size_tier(F.col("employees"), rules).alias("account_size_tier"),
    )


def account_revenue_tier(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Small / Medium / Large comparing revenue as stored; unknown revenue is Large."""
    return _named_accounts(raw).select(
        trim_spaces("account").alias("account"),
        F.col("revenue").cast("double").alias("revenue"),
        revenue_tier(F.col("revenue"), rules).alias("revenue_tier"),
    )


def revenue_tier_scaled(raw: DataFrame, revenue_unit: float = 1_000_000.0, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Revenue tier after converting stored revenue to dollars with ``revenue_unit``."""
    return _named_accounts(raw).select(
        trim_spaces("account").alias("account"),
        F.col("revenue").cast("double").alias("revenue"),
        revenue_tier(F.col("revenue"), rules, unit=revenue_unit).alias("revenue_tier"),
    )


def stage_accounts(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The staged account model: cleaned columns plus size and revenue tiers."""
    return _named_accounts(raw).select(
        *_clean_account_columns(),
        size_tier(F.col("employees"), rules).alias("account_size_tier"),
        revenue_tier(F.col("revenue"), rules, unit=rules.revenue_unit).alias("revenue_tier"),
    )


# ---------------------------------------------------------------- reps and products


def clean_sales_teams(raw: DataFrame) -> DataFrame:
    """Drop reps without a name and trim all three fields; transfers stay as two rows."""
    return raw.filter(F.col("sales_agent").isNotNull()).select(
        trim_spaces("sales_agent").alias("sales_agent"),
        trim_spaces("manager").alias("manager"),
        trim_spaces("regional_office").alias("regional_office"),
    )


def clean_products(raw: DataFrame) -> DataFrame:
    """Drop unnamed products, trim names, list price as decimal(12,2)."""
    return raw.filter(F.col("product").isNotNull()).select(
        trim_spaces("product").alias("product"),
        trim_spaces("series").alias("series"),
        to_money(F.col("sales_price"), 12, 2).alias("sales_price"),
    )
