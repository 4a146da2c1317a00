"""Alerts on the day an open deal stalls, kept up to date from the change feed.

What is known on a day is what was loaded before it began.  The stream keeps, for
each deal, the last state known on the newest full day and the changes loaded
since.  Each batch moves that day forward and reports every deal that stalls on
the way, whether or not the batch has a change for it.  State and alerts are
stored by batch, so a batch that is repeated after a stop replaces its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealflow.functions.columns import utc_date
from dealflow.functions.rules import DEFAULT_RULES, LOST, WON
from dealflow.operators.changes import DELETE
from dealflow.sources.storage import join_path
from dealflow.sources.versioned import VersionedTable

_LAST = ("changed_at", "change_id", "change_type", "deal_stage", "sales_agent", "account", "engage_date")


def known_changes(updates: DataFrame) -> DataFrame:
    """(opportunity_id, day, last): each change with the first day on which it is known."""
    rows = updates.where("opportunity_id is not null")
    return rows.select("opportunity_id", F.date_add(utc_date("loaded_at"), 1).alias("day"), F.struct(*_LAST).alias("last"))


def _by_day(known: DataFrame) -> DataFrame:
    """Per deal and day with news: the deal's last change as known that day.  Older changes that arrive late alter nothing."""
    days = known.groupBy("opportunity_id", "day").agg(F.max("last").alias("last"))
    return days.withColumn("last", F.max("last").over(Window.partitionBy("opportunity_id").orderBy("day")))


def _stalls_on(last: str, after: int) -> Column:
    """The first day on which a deal in this state counts as stalled; null for states that never do."""
    is_open = (F.col(f"{last}.change_type") != DELETE) & ~F.coalesce(F.col(f"{last}.deal_stage").isin(WON, LOST), F.lit(False))
    return F.when(is_open, F.date_add(f"{last}.engage_date", after + 1))


def stalled_alerts(known: DataFrame, since: dt.date | None, until: dt.date, after: int = DEFAULT_RULES.stalled_after_days) -> DataFrame:
    """Alerts for the days after ``since`` up to ``until``: deals that are stalled then but weren't the day before."""
    by_day = Window.partitionBy("opportunity_id").orderBy("day")
    days = _by_day(known).withColumn("next", F.lead("day").over(by_day)).withColumn("earlier", F.lag("last").over(by_day))
    days = days.withColumn("alert_date", F.greatest("day", _stalls_on("last", after))).where(_stalls_on("last", after).isNotNull())
    went_on = (F.col("alert_date") == F.col("day")) & (_stalls_on("earlier", after) < F.col("day"))
    due = days.where((F.col("next").isNull() | (F.col("alert_date") < F.col("next"))) & ~F.coalesce(went_on, F.lit(False)))
    due = due.where(F.col("alert_date") <= F.lit(until))
    due = due if since is None else due.where(F.col("alert_date") > F.lit(since))
    return due.select("opportunity_id", "alert_date", "last.sales_agent", "last.account", "last.engage_date", F.datediff("alert_date", "last.engage_date").alias("age_days"))


class StallWatch:
    """Stored state and alerts of the stream; ``apply`` takes its batches."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.state = VersionedTable(spark, join_path(root, "known"))
        self.alerts = VersionedTable(spark, join_path(root, "alerts"))

    @staticmethod
    def _clock(state: DataFrame | None) -> dt.date | None:
        return None if state is None else state.agg(F.max("clock")).first()[0]

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        state, fresh = self.state.read_before(batch_id), known_changes(batch)
        since = self._clock(state)
        newest = batch.agg(F.max(utc_date("loaded_at"))).first()[0]  # all that was loaded before this day has arrived
        until = max(x for x in (since, newest, dt.date.min) if x is not None)
        known = fresh if state is None else state.drop("clock").unionByName(fresh)
        self.alerts.write(stalled_alerts(known, since, until), batch_id)
        passed = F.when(F.col("day") <= F.lit(until), F.lit(until)).otherwise(F.col("day")).alias("day")
        kept = known.groupBy("opportunity_id", passed).agg(F.max("last").alias("last"))
        self.state.write(kept.withColumn("clock", F.lit(until)), batch_id)

    def read(self, today: dt.date) -> DataFrame:
        """All alerts up to ``today``: those stored, and those that fell due since the last batch."""
        version, state = self.state.latest_version(), self.state.read()
        if state is None:
            return stalled_alerts(self.spark.createDataFrame([], "opportunity_id string, day date, last struct<changed_at:timestamp,change_id:bigint,change_type:string,deal_stage:string,sales_agent:string,account:string,engage_date:date>"), None, today)
        numbers = [x["version"] for x in self.spark.read.parquet(self.alerts.commits).where(F.col("version") <= version).distinct().collect()]
        stored = self.spark.read.parquet(*(self.alerts.path(x) for x in numbers)).where(F.col("alert_date") <= F.lit(today))
        return stored.unionByName(stalled_alerts(state.drop("clock"), self._clock(state), today))
