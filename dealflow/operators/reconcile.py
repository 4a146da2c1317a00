"""Where the deal snapshot and the change feed disagree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.operators import changes, staging

#: Result columns with the cleaned columns that each one covers.
COMPARED = {
    "stage_differs": ("deal_stage", "is_closed", "is_won"),
    "sales_agent_differs": ("sales_agent",),
    "product_differs": ("product",),
    "account_differs": ("account",),
    "engage_date_differs": ("engage_date",),
    "close_date_differs": ("close_date",),
    "close_value_differs": ("close_value",),
}


def reconcile_snapshot_with_feed(snapshot: DataFrame, updates: DataFrame) -> DataFrame:
    """One row per deal on which cleaned ``snapshot`` rows and the feed's last state disagree, and in what.

    A deal that stands in the snapshot more than once differs if any of its rows does.
    """
    columns = [x for covered in COMPARED.values() for x in covered]
    last = changes.latest_changes(updates)
    deleted = last.where(F.col("change_type") == changes.DELETE).select("opportunity_id", F.lit(True).alias("deleted"))
    current = staging.stage_opportunities(changes.as_opportunities(last.where(F.col("change_type") != changes.DELETE)))
    ours = snapshot.select("opportunity_id", F.struct(*columns).alias("ours"))
    theirs = current.select("opportunity_id", F.struct(*columns).alias("theirs"))
    both = ours.join(theirs, "opportunity_id", "full")
    differs = {name: F.bool_or(~F.struct(*(f"ours.{x}" for x in covered)).eqNullSafe(F.struct(*(f"theirs.{x}" for x in covered)))).alias(name) for name, covered in COMPARED.items()}
    found = F.when(F.max("theirs").isNull(), "snapshot").when(F.max("ours").isNull(), "feed").otherwise("both").alias("found_in")
    deals = both.groupBy("opportunity_id").agg(found, *differs.values())
    in_both = F.col("found_in") == "both"
    deals = deals.where(~in_both | F.greatest(*COMPARED)).join(deleted, "opportunity_id", "left")
    return deals.select("opportunity_id", "found_in", F.coalesce("deleted", F.lit(False)).alias("deleted_in_feed"), *(F.when(in_both, F.col(x)).alias(x) for x in COMPARED))
