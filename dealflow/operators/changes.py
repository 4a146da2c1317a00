"""Change-feed processing: current deal state, deal history, stage timing,
late arrivals and the observed funnel.

The feed has one row per change of a deal; a change can be delivered twice
(same ``change_id``, identical row) and can arrive late, so arrival order is
not change order.  All jobs order a deal's changes by ``(changed_at,
change_id)``, which makes them independent of arrival order and of how the
feed is split into batches.

Scale.  Per-deal results are aggregations keyed by ``opportunity_id``
(``max_by`` / ``min`` with partial aggregation per task, so redelivered rows
collapse before the shuffle and no per-deal buffer is built).  Only the
history needs each change's successor; it uses a window per deal, whose size
is the number of changes of one deal over its life cycle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealflow.functions.columns import month_of, rnd, utc_date

STATE_COLUMNS = (
    "opportunity_id",
    "deal_stage",
    "sales_agent",
    "product",
    "account",
    "engage_date",
    "close_date",
    "close_value",
    "changed_at",
    "change_id",
)

DELETE = "delete"

# Any leading or trailing white space, Unicode space separators included.
_EDGE_WHITESPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def normalized_stage(c: Column | str = "deal_stage") -> Column:
    """Stage text with surrounding white space removed and lower-cased ('won ' -> 'won')."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(col, _EDGE_WHITESPACE, ""))


def _keyed(updates: DataFrame) -> DataFrame:
    return updates.filter(F.col("opportunity_id").isNotNull())


def unique_changes(updates: DataFrame) -> DataFrame:
    """One row per ``change_id`` (redelivered copies are identical rows)."""
    return updates.dropDuplicates(["change_id"])


def _order_key() -> Column:
    return F.struct(F.col("changed_at"), F.col("change_id"))


def latest_changes(updates: DataFrame, columns=STATE_COLUMNS) -> DataFrame:
    """The last change of every deal (by changed_at, then change_id), deletes included."""
    payload = F.struct(*[F.col(c) for c in (*columns, "change_type") if c != "opportunity_id"])
    last = _keyed(updates).groupBy("opportunity_id").agg(F.max_by(payload, _order_key()).alias("_last"))
    return last.select("opportunity_id", "_last.*")


def current_deals(updates: DataFrame) -> DataFrame:
    """Current state of every deal whose last change is not a delete."""
    last = latest_changes(updates)
    return last.filter(F.col("change_type") != F.lit(DELETE)).select(*STATE_COLUMNS)


def deal_history(updates: DataFrame) -> DataFrame:
    """Every non-delete version of every deal with its validity interval."""
    changes = unique_changes(_keyed(updates))
    nxt = Window.partitionBy("opportunity_id").orderBy("changed_at", "change_id")
    versions = changes.withColumn("valid_to", F.lead("changed_at").over(nxt))
    return versions.filter(F.col("change_type") != F.lit(DELETE)).select(
        "opportunity_id",
        "change_id",
        "deal_stage",
        "sales_agent",
        "account",
        "close_value",
        F.col("changed_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def _days_between(later: str, earlier: str) -> Column:
    return (F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))) / F.lit(86_400_000_000.0)


def stage_durations(updates: DataFrame) -> DataFrame:
    """First-seen, engaged and closed times of every deal, and the days between them."""
    stage = normalized_stage()
    g = _keyed(updates).groupBy("opportunity_id").agg(
        F.min("changed_at").alias("first_seen_at"),
        F.min(F.when(stage == F.lit("engaging"), F.col("changed_at"))).alias("engaged_at"),
        F.min(F.when(stage.isin("won", "lost"), F.col("changed_at"))).alias("closed_at"),
    )
    return g.select(
        "opportunity_id",
        "first_seen_at",
        "engaged_at",
        "closed_at",
        _days_between("engaged_at", "first_seen_at").alias("days_to_engage"),
        _days_between("closed_at", "engaged_at").alias("days_engaged_to_close"),
    )


def late_changes(updates: DataFrame, threshold_hours: float = 24.0) -> DataFrame:
    """Changes loaded more than ``threshold_hours`` after they happened, once each."""
    lateness = (F.unix_micros(F.col("loaded_at")) - F.unix_micros(F.col("changed_at"))) / F.lit(3_600_000_000.0)
    late = updates.select("change_id", "opportunity_id", "change_type", "changed_at", "loaded_at", lateness.alias("lateness_hours"))
    return unique_changes(late.filter(F.col("lateness_hours") > F.lit(threshold_hours)))


def observed_funnel_counts(updates: DataFrame) -> DataFrame:
    """Funnel counts per entry month from the recorded stage history of each deal."""
    stage = normalized_stage()
    per_deal = _keyed(updates).groupBy("opportunity_id").agg(
        F.min("changed_at").alias("_first"),
        F.max(stage.isin("engaging", "won", "lost")).alias("_engaged"),
        F.max(stage == F.lit("won")).alias("_won"),
        F.max(stage == F.lit("lost")).alias("_lost"),
        F.max(F.col("change_type") == F.lit(DELETE)).alias("_deleted"),
    )

    def flagged(c: str) -> Column:
        return F.count(F.when(F.col(c), F.lit(1))).cast("bigint")

    g = per_deal.groupBy(month_of(utc_date("_first")).alias("entry_month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("deals"),
        flagged("_engaged").alias("engaged"),
        flagged("_won").alias("won"),
        flagged("_lost").alias("lost"),
        flagged("_deleted").alias("deleted"),
    )
    return g


def change_counts(updates: DataFrame) -> DataFrame:
    """Distinct changes per UTC day and change type (batch form of the streaming count)."""
    return unique_changes(updates).groupBy(utc_date("changed_at").alias("change_date"), "change_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("changes")
    )


def daily_bookings(state: DataFrame) -> DataFrame:
    """Won deals and booked value per close day over a current-state deal table.

    Values are added in exact decimal arithmetic (nine places) and converted
    to double once, so the total does not depend on row order, partitioning
    or batch boundaries.
    """
    won = state.filter((F.col("deal_stage") == F.lit("Won")) & F.col("close_date").isNotNull())
    return won.groupBy("close_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("won_deals"),
        F.coalesce(F.sum(F.col("close_value").cast("decimal(38,9)")).cast("double"), F.lit(0.0)).alias("booked_value"),
    )


def as_opportunities(state: DataFrame) -> DataFrame:
    """A current-state deal table in the raw deal extract's shape."""
    return state.select("opportunity_id", "sales_agent", "product", "account", "deal_stage", "engage_date", "close_date", "close_value")


VELOCITY_KEYS = ("product_series", "account_size_tier", "regional_office")


def stage_velocity_by_segment(durations: DataFrame, deals: DataFrame) -> DataFrame:
    """Measured stage timing per product series, size tier and office.

    ``durations`` is ``stage_durations`` output; ``deals`` are enriched
    current deal states (one row per deal and matching dimension row), which
    give each deal its segment.  Deals deleted in the feed have no current
    state and are left out.  Means skip deals that never reached the stage.
    """
    joined = deals.select("opportunity_id", *VELOCITY_KEYS).join(durations, "opportunity_id")
    return joined.groupBy(*VELOCITY_KEYS).agg(
        F.count(F.lit(1)).cast("bigint").alias("deals"),
        F.count("engaged_at").cast("bigint").alias("engaged_deals"),
        F.count("closed_at").cast("bigint").alias("closed_deals"),
        rnd(F.avg("days_to_engage"), 1).alias("avg_days_to_engage"),
        rnd(F.avg("days_engaged_to_close"), 1).alias("avg_days_engaged_to_close"),
    )


def pipeline_movement(updates: DataFrame, last_month: str = "2025-12") -> DataFrame:
    """How the open pipeline changed in each UTC month, from that of the first change to ``last_month``.

    A deal is compared only at the ends of months in which it changed; in all
    others it stays as it was.  The open deals at a month's end are then a
    running total over one row per month.
    """
    month = F.trunc(utc_date("changed_at"), "month")
    last = F.max_by(F.struct("change_type", "deal_stage", "close_value"), _order_key()).alias("last")
    ends = _keyed(updates).withColumn("month", month).groupBy("opportunity_id", "month").agg(last)
    stage = F.when(F.col("last.deal_stage").isin("Won", "Lost"), F.col("last.deal_stage")).otherwise("open")
    ends = ends.withColumn("now", F.when(F.col("last.change_type") == DELETE, "absent").otherwise(stage))
    ends = ends.withColumn("before", F.lag("now", 1, "absent").over(Window.partitionBy("opportunity_id").orderBy("month")))
    before, now = F.col("before"), F.col("now")
    began = before.isin("open", "absent")
    moves = {
        "new_deals": (before == "absent") & (now != "absent"),
        "won_deals": began & (now == "Won"),
        "lost_deals": began & (now == "Lost"),
        "removed_deals": (before == "open") & (now == "absent"),
        "reopened_deals": before.isin("Won", "Lost") & (now == "open"),
    }
    value = F.sum(F.when(moves["won_deals"], F.col("last.close_value").cast("decimal(38,9)"))).alias("won_value")
    moved = ends.groupBy("month").agg(*(F.count(F.when(x, 1)).alias(name) for name, x in moves.items()), value)

    final = F.to_date(F.lit(f"{last_month}-01"))
    first = moved.agg(F.min("month").alias("first")).where(F.col("first") <= final)
    months = first.select(F.explode(F.sequence("first", final, F.expr("interval 1 month"))).alias("month"))
    months = months.join(moved, "month", "left").fillna(0, list(moves))
    net = F.col("new_deals") + F.col("reopened_deals") - F.col("won_deals") - F.col("lost_deals") - F.col("removed_deals")
    closing = F.sum(net).over(Window.orderBy("month"))  # one row per month
    months = months.withColumn("closing_deals", closing).withColumn("opening_deals", F.col("closing_deals") - net)
    return months.select(month_of("month").alias("month"), "opening_deals", *moves, "closing_deals", F.coalesce(F.col("won_value").cast("double"), F.lit(0.0)).alias("won_value"))
