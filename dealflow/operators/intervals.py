"""How far a segment's win rate can be trusted when deals of one account tend to end alike."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.functions.columns import count_if, pct

SEGMENT = ("product_series", "account_size_tier")
REDRAWS, SEED = 4_000, 7


def _interval(segment: pd.DataFrame) -> pd.DataFrame:
    """The middle 95% of the win rates of random redraws of the segment's units.

    Units with as many deals and wins as each other are drawn together: how often
    each kind comes up is one multinomial draw.
    """
    kinds = segment.sort_values(["closed", "won"])
    units = int(kinds["units"].sum())
    drawn = np.random.default_rng(SEED).multinomial(units, kinds["units"] / units, size=REDRAWS)
    rates = 100.0 * (drawn @ kinds["won"].to_numpy()) / (drawn @ kinds["closed"].to_numpy())
    low, high = np.quantile(rates, [0.025, 0.975], method="inverted_cdf")
    out = kinds[list(SEGMENT)].head(1)
    return out.assign(closed_deals=int((kinds["closed"] * kinds["units"]).sum()), won=int((kinds["won"] * kinds["units"]).sum()), units=units, low_pct=low, high_pct=high)


def win_rate_intervals(deals: DataFrame) -> DataFrame:
    """Per series and size tier: the win rate of closed deals with a 95% bootstrap interval over accounts.

    All deals of an account are drawn together; deals without account stand
    alone.  A segment's table has one row per kind of unit (deals and wins), so it
    stays short however many accounts there are.
    """
    closed = deals.where("is_closed")
    unit = F.when(F.col("account").isNotNull(), F.struct(F.lit(True).alias("named"), F.col("account").alias("id"))).otherwise(F.struct(F.lit(False).alias("named"), F.col("opportunity_id").alias("id")))
    units = closed.groupBy(*SEGMENT, unit.alias("unit")).agg(F.count("*").alias("closed"), count_if(F.col("is_won")).alias("won"))
    kinds = units.groupBy(*SEGMENT, "closed", "won").agg(F.count("*").alias("units"))
    schema = "product_series string, account_size_tier string, closed_deals long, won long, units long, low_pct double, high_pct double"
    found = kinds.groupBy(*SEGMENT).applyInPandas(_interval, schema)
    return found.select(*SEGMENT, "closed_deals", "units", pct("won", "closed_deals").alias("win_rate_pct"), "low_pct", "high_pct")
