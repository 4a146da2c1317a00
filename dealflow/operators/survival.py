"""How long deals stay open, and how they end, with open deals counted for as long as they have been watched."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealflow.functions.columns import count_if
from dealflow.operators.ranking import null_safe_join


def deal_survival_by_age(deals: DataFrame) -> DataFrame:
    """Per product series and age at which a deal closed: the shares of deals still open, won and lost by then.

    An open deal counts among those at risk up to its present age and tells
    nothing about later ages (the Aalen-Johansen estimate of competing ends).
    Deals are counted by series and age first, so the running products see at
    most one row for each day.
    """
    length = F.when(F.col("is_closed"), F.col("days_to_close")).otherwise(F.col("open_deal_age_days"))
    won = F.col("is_closed") & F.col("is_won")
    days = deals.select("product_series", length.alias("age_days"), won.alias("won"), (F.col("is_closed") & ~F.col("is_won")).alias("lost")).where("age_days >= 0")
    days = days.groupBy("product_series", "age_days").agg(F.count("*").alias("deals"), count_if(F.col("won")).alias("won"), count_if(F.col("lost")).alias("lost"))

    by_age = Window.partitionBy("product_series").orderBy("age_days")
    later = by_age.rowsBetween(0, Window.unboundedFollowing)
    days = days.withColumn("at_risk", F.sum("deals").over(later)).where("won + lost > 0")
    so_far = by_age.rowsBetween(Window.unboundedPreceding, 0)
    days = days.withColumn("open_share", F.product(1 - (F.col("won") + F.col("lost")) / F.col("at_risk")).over(so_far))
    days = days.withColumn("before", F.lag("open_share", 1, 1.0).over(by_age))
    share = lambda ended: F.sum(F.col(ended) / F.col("at_risk") * F.col("before")).over(so_far).alias(f"{ended}_share")
    return days.select("product_series", "age_days", "at_risk", "won", "lost", "open_share", share("won"), share("lost"))


def _shares_at(ages: DataFrame, survival: DataFrame) -> DataFrame:
    """(product_series, age, won_by, open_at) for distinct ages: the shares in the last row of ``survival`` up to each."""
    steps = survival.select("product_series", F.col("age_days").alias("age"), "won_share", "open_share")
    both = steps.unionByName(ages.select("product_series", "age").distinct().withColumn("asked", F.lit(True)), allowMissingColumns=True)
    so_far = Window.partitionBy("product_series").orderBy("age")  # steps and questions of the same age are peers
    last = lambda column, otherwise: F.coalesce(F.last(column, ignorenulls=True).over(so_far), F.lit(otherwise))
    return both.select("product_series", "age", "asked", last("won_share", 0.0).alias("won_by"), last("open_share", 1.0).alias("open_at")).where("asked").drop("asked")


def monthly_win_outlook(deals: DataFrame, survival: DataFrame, as_of: dt.date, months: int = 12) -> DataFrame:
    """Expected wins and revenue of the open deals per office, for each month from that of ``as_of`` on.

    A deal's chances follow from how deals of its series that were still open at
    its age went on.  Deals of one age, series and office count together.
    """
    opened = deals.where("not is_closed and engage_date is not null")
    price = F.coalesce(F.col("product_list_price"), F.lit(0))
    groups = opened.groupBy("regional_office", "product_series", F.col("open_deal_age_days").alias("now")).agg(F.count("*").alias("deals"), F.sum(price).cast("double").alias("value"))
    begins = F.add_months(F.trunc(F.lit(as_of), "month"), F.col("k"))
    until = F.datediff(F.last_day(begins), F.lit(as_of))
    since = F.when(F.col("k") == 0, 0).otherwise(F.datediff(begins, F.lit(as_of)) - 1)
    spans = groups.select("*", F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("k"))
    spans = spans.select("*", F.date_format(begins, "yyyy-MM").alias("month"), (F.col("now") + since).alias("first"), (F.col("now") + until).alias("last"))
    shares = _shares_at(spans.select("product_series", F.explode(F.array("now", "first", "last")).alias("age")), survival)
    for age in ("now", "first", "last"):
        at = shares.select("product_series", F.col("age").alias(age), F.col("won_by").alias(f"{age}_won"), F.col("open_at").alias(f"{age}_open"))
        spans = null_safe_join(spans, at, ["product_series", age], "left")
    chance = F.coalesce(F.try_divide(F.col("last_won") - F.col("first_won"), F.col("now_open")), F.lit(0.0))
    return spans.groupBy("month", "regional_office").agg(F.sum(chance * F.col("deals")).alias("expected_won_deals"), F.sum(chance * F.col("value")).alias("expected_revenue"))
