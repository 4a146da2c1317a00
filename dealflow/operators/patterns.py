"""Combinations of traits whose deals are lost most."""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.functions.columns import count_if, pct
from dealflow.sources.storage import stored

TRAITS = ("sales_agent", "manager", "regional_office", "account", "sector", "office_location", "account_size_tier", "revenue_tier", "product", "product_series")


def _frequent_values(deals: DataFrame, traits: tuple[str, ...], least: float) -> dict[str, list[str]]:
    """Values that at least ``least`` deals have, by trait; with a least share of 1% there are at most 100 for each."""
    values = F.explode(F.array(*(F.struct(F.lit(x).alias("trait"), F.col(x).alias("value")) for x in traits))).alias("item")
    found = deals.select("closed", values).where("item.value is not null").groupBy("item").agg(F.sum("closed").alias("n")).where(F.col("n") >= least)
    common: dict[str, list[str]] = {x: [] for x in traits}
    for row in found.collect():
        common[row["item"]["trait"]].append(row["item"]["value"])
    return common


def losing_deal_patterns(deals: DataFrame, traits: tuple[str, ...] = TRAITS, min_share: float = 0.01) -> DataFrame:
    """Every combination of trait values that covers enough closed deals and of which each value makes losing likelier.

    Traits are taken up one after another.  Each pattern found so far is kept as
    it is and also with the next trait's value, and those that cover too few
    deals go at once, since no longer pattern can cover more.  Deals are counted
    by what later steps still need, so the table shrinks with every trait.
    """
    counted = deals.where("is_closed").groupBy(*traits).agg(F.count("*").alias("closed"), count_if(~F.col("is_won")).alias("lost"))
    counted = stored(counted, "deals-by-traits")
    total = counted.agg(F.sum("closed")).first()[0] or 0
    least = total * min_share
    common = _frequent_values(counted, traits, least)
    rows = counted.select("closed", "lost", *(F.when(F.col(x).isin(common[x]), F.col(x)).alias(x) if common[x] else F.lit(None).cast("string").alias(x) for x in traits))
    sums = F.sum("closed").alias("closed"), F.sum("lost").alias("lost")

    rows = rows.withColumn("pattern", F.struct(*(F.lit(None).cast("string").alias(x) for x in traits)))
    for k, trait in enumerate(traits):
        later = traits[k + 1 :]
        longer = F.when(F.col(trait).isNotNull(), F.array("pattern", F.col("pattern").withField(trait, F.col(trait)))).otherwise(F.array("pattern"))
        rows = rows.withColumn("pattern", F.explode(longer)).groupBy("pattern", *later).agg(*sums)
        rows = stored(rows, "patterns")
        if common[trait]:
            enough = rows.groupBy(F.col("pattern").alias("kept")).agg(F.sum("closed").alias("n")).where(F.col("n") >= least).select("kept")
            rows = rows.join(enough, rows["pattern"].eqNullSafe(enough["kept"]), "left_semi")
    found = stored(rows, "frequent-patterns")

    # A pattern stays if its share of lost deals is above that of every pattern with one value less.
    shorter = F.array_compact(F.array(*(F.when(F.col("pattern")[x].isNotNull(), F.col("pattern").withField(x, F.lit(None).cast("string"))) for x in traits)))
    pairs = found.select("*", F.explode(shorter).alias("shorter"))
    base = found.select(F.col("pattern").alias("base"), F.col("closed").alias("base_closed"), F.col("lost").alias("base_lost"))
    pairs = pairs.join(base, pairs["shorter"].eqNullSafe(base["base"]))
    worse = F.bool_and(F.col("lost") * F.col("base_closed") > F.col("base_lost") * F.col("closed"))
    kept = pairs.groupBy("pattern", "closed", "lost").agg(worse.alias("worse")).where("worse")
    return kept.select("pattern.*", F.col("closed").alias("closed_deals"), F.col("lost").alias("lost_deals"), pct("lost", "closed").alias("lost_pct"))
