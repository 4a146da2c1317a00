"""Enrichment: the star join of deals with reps, accounts and products, plus
deal aging, cohort months and funnel-stage reconstruction.

Joins are left equi-joins on exact, case-sensitive text; a null key never
matches and a key listed k times in a dimension repeats the deal k times.

Join strategy.  The dimensions are measured once per build (row count and
text size in one aggregation job): a dimension under both bounds in ``Rules``
is broadcast, and the three joins fuse with the fact scan into one stage
with no shuffle.  A larger
dimension is left to the sort-merge join, where adaptive execution splits the
partition of a hot key (one account may carry a large share of all deals)
into several tasks at run time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.functions.columns import first_band, month_of
from dealflow.functions.rules import DEFAULT_AS_OF, DEFAULT_RULES, Rules

# Per-row overhead added to the measured text length when sizing a dimension.
_ROW_OVERHEAD_BYTES = 64


def measure_dimensions(dims: dict[str, DataFrame], rules: Rules = DEFAULT_RULES) -> dict[str, bool]:
    """Which dimensions are proven small enough to copy to every executor.

    One job measures all of them: a row count and the byte length of the
    text of every row, aggregated partially per task, so each task sends one
    row however large the dimension is.
    """
    parts = []
    for name, dim in dims.items():
        text = F.concat_ws("\u0001", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in dim.columns])
        parts.append(
            dim.agg(
                F.lit(name).alias("dim"),
                F.count(F.lit(1)).alias("n"),
                F.coalesce(F.sum(F.octet_length(text)), F.lit(0)).alias("b"),
            )
        )
    probe = parts[0]
    for p in parts[1:]:
        probe = probe.unionByName(p)
    verdict = {}
    for row in probe.collect():
        size = row["b"] + row["n"] * _ROW_OVERHEAD_BYTES
        verdict[row["dim"]] = row["n"] <= rules.broadcast_max_rows and size <= rules.broadcast_max_bytes
    return verdict


def fits_broadcast(dim: DataFrame, rules: Rules = DEFAULT_RULES) -> bool:
    """True when ``dim`` is proven small enough to copy to every executor."""
    return measure_dimensions({"dim": dim}, rules)["dim"]


def sized(dim: DataFrame, rules: Rules = DEFAULT_RULES, small: bool | None = None) -> DataFrame:
    """``dim`` marked for broadcast if it passes the size check, else unchanged.

    ``small`` passes a verdict already measured by ``measure_dimensions``.
    """
    if small is None:
        small = fits_broadcast(dim, rules)
    return F.broadcast(dim) if small else dim


def _as_date(as_of: dt.date | str | Column | None) -> Column:
    """The run date as a date column: a fixed date, or a per-row date column."""
    value = DEFAULT_AS_OF if as_of is None else as_of
    if isinstance(value, Column):
        return value.cast("date")
    return F.lit(value).cast("date") if isinstance(value, str) else F.lit(value)


TEAM_COLUMNS = ["manager", "regional_office"]
ACCOUNT_COLUMNS = [
    "sector",
    "year_established",
    "account_revenue",
    "employees",
    "account_size_tier",
    "revenue_tier",
    "office_location",
]
PRODUCT_COLUMNS = ["product_series", "product_list_price"]


def join_dimensions(
    deals: DataFrame,
    teams: DataFrame,
    accounts: DataFrame,
    products: DataFrame,
    rules: Rules = DEFAULT_RULES,
    broadcastable: dict[str, bool] | None = None,
) -> DataFrame:
    """Left-join staged deals to staged reps, accounts and products.

    ``subsidiary_of`` is not carried; account revenue, product series and
    list price are renamed so their origin stays visible downstream.
    """
    team_side = teams.select("sales_agent", *TEAM_COLUMNS)
    account_side = accounts.select(
        "account",
        "sector",
        "year_established",
        F.col("revenue").alias("account_revenue"),
        "employees",
        "account_size_tier",
        "revenue_tier",
        "office_location",
    )
    product_side = products.select(
        "product", F.col("series").alias("product_series"), F.col("sales_price").alias("product_list_price")
    )
    sides = {"sales_teams": team_side, "accounts": account_side, "products": product_side}
    verdict = broadcastable if broadcastable is not None else measure_dimensions(sides, rules)
    joined = (
        deals.join(sized(team_side, rules, verdict["sales_teams"]), on="sales_agent", how="left")
        .join(sized(account_side, rules, verdict["accounts"]), on="account", how="left")
        .join(sized(product_side, rules, verdict["products"]), on="product", how="left")
    )
    return joined.select(*deals.columns, *TEAM_COLUMNS, *ACCOUNT_COLUMNS, *PRODUCT_COLUMNS)


def _open_age(as_of) -> Column:
    return F.when(~F.col("is_closed"), F.datediff(_as_date(as_of), F.col("engage_date"))).cast("int")


def _stalled(age: Column, rules: Rules) -> Column:
    return F.coalesce((~F.col("is_closed")) & (age > F.lit(rules.stalled_after_days)), F.lit(False))


def open_deal_aging(staged: DataFrame, as_of=None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Days since engage for open deals at ``as_of`` and the stalled flag."""
    age = _open_age(as_of)
    return staged.select(
        "opportunity_id", "is_closed", "engage_date", age.alias("open_deal_age_days"), _stalled(age, rules).alias("is_stalled")
    )


def _engage_month() -> Column:
    return month_of("engage_date")


def _close_month() -> Column:
    return F.when(F.col("is_won"), month_of("close_date"))


def cohort_months(staged: DataFrame) -> DataFrame:
    """Entry month of every deal and, for won deals, its close month (``yyyy-MM``)."""
    return staged.select("opportunity_id", _engage_month().alias("engage_cohort_month"), _close_month().alias("close_cohort_month"))


def enrich_deals(
    deals: DataFrame,
    teams: DataFrame,
    accounts: DataFrame,
    products: DataFrame,
    as_of=None,
    rules: Rules = DEFAULT_RULES,
    broadcastable: dict[str, bool] | None = None,
) -> DataFrame:
    """The enriched deal relation: dimensions, open-deal age, stalled flag, cohort months."""
    joined = join_dimensions(deals, teams, accounts, products, rules, broadcastable)
    age = _open_age(as_of)
    return joined.select(
        *joined.columns,
        age.alias("open_deal_age_days"),
        _stalled(age, rules).alias("is_stalled"),
        _engage_month().alias("engage_cohort_month"),
        _close_month().alias("close_cohort_month"),
    )


def _cycle_bucket(rules: Rules) -> Column:
    band = first_band(F.col("days_to_close"), list(rules.cycle_bands), rules.cycle_band_rest)
    return F.when(F.col("is_closed"), band)


def _reach_flags() -> list[Column]:
    return [
        F.lit(1).alias("reached_prospecting"),
        F.when(F.col("stage_order") >= 2, 1).otherwise(0).alias("reached_engaging"),
        F.when(F.col("is_closed"), 1).otherwise(0).alias("reached_terminal"),
        F.when(F.col("is_won"), 1).otherwise(0).alias("reached_won"),
    ]


def stage_reach_flags(deals: DataFrame) -> DataFrame:
    """Funnel stages a deal has reached, inferred from its current stage."""
    return deals.select(
        "opportunity_id",
        F.col("deal_stage").alias("final_stage"),
        F.col("stage_order").alias("final_stage_order"),
        *_reach_flags(),
    )


def deal_age_bucket(staged: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Cycle-length band of each closed deal; open deals get null."""
    return staged.select("opportunity_id", "is_closed", "days_to_close", _cycle_bucket(rules).alias("deal_age_bucket"))


def stage_transitions(deals: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One funnel row per enriched deal: reach flags and the closed-deal cycle band.

    The band is a per-row expression, so no self-join of the fact is needed.
    """
    return deals.select(
        "opportunity_id",
        "sales_agent",
        "account",
        "product",
        "regional_office",
        "account_size_tier",
        "product_series",
        "engage_date",
        "close_date",
        "close_value",
        "is_won",
        "is_closed",
        "days_to_close",
        "engage_cohort_month",
        F.col("stage_order").alias("final_stage_order"),
        F.col("deal_stage").alias("final_stage"),
        *_reach_flags(),
        _cycle_bucket(rules).alias("deal_age_bucket"),
    )
