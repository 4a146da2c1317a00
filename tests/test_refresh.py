"""Incrementally refreshed marts equal a full rebuild over the final deal state."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from dealflow.operators import cohorts, enrich, funnel, reps, scoring
from dealflow.plans.model import CrmModel
from dealflow.plans.refresh import MartRefresh
from dealflow.sources.versioned import DealStateStore
from dealflow.streaming import feeds
from tests.compare import rows_of_spark

PARTS = 4


def _multiset(df):
    return Counter(rows_of_spark(df))


def test_incremental_marts_equal_full_rebuild(spark, sf001):
    model = CrmModel.from_folder(spark, sf001)
    updates = model.extracts.opportunity_updates
    arrival = updates.withColumn("_part", F.ntile(PARTS).over(Window.orderBy("loaded_at", "change_id")))
    root = tempfile.mkdtemp(prefix="refresh-")
    inbox = os.path.join(root, "inbox")
    for i in range(PARTS):
        arrival.filter(F.col("_part") == i + 1).drop("_part").coalesce(1).write.mode("append").parquet(inbox)
    store = DealStateStore(spark, os.path.join(root, "state"))
    refresh = MartRefresh(spark, os.path.join(root, "marts"), model.stg_sales_teams, model.stg_accounts, model.stg_products, model.as_of)
    feeds.maintain_deal_state(feeds.read_change_stream(spark, inbox, max_files_per_trigger=1), store, os.path.join(root, "ck"), [refresh])

    deals = refresh.enriched(store.current())
    expected = {
        "mart_funnel_analysis": funnel.funnel_analysis(enrich.stage_transitions(deals)),
        "mart_rep_performance": reps.rep_performance(deals, model.as_of),
        "mart_cohort_analysis": cohorts.cohort_analysis(cohorts.cohort_counts(deals, model.as_of), ordered=False),
        "mart_deal_scoring": scoring.deal_scoring(deals, ordered=False),
    }
    got = refresh.marts()
    for name, df in expected.items():
        assert _multiset(got[name].select(*df.columns)) == _multiset(df), name


def test_streamed_history_equals_batch_history(spark, sf001):
    from dealflow.operators import changes
    from dealflow.plans.refresh import HistoryRefresh

    updates = CrmModel.from_folder(spark, sf001).extracts.opportunity_updates
    arrival = updates.withColumn("_part", F.ntile(PARTS).over(Window.orderBy("loaded_at", "change_id")))
    root = tempfile.mkdtemp(prefix="history-")
    inbox = os.path.join(root, "inbox")
    for i in range(PARTS):
        arrival.filter(F.col("_part") == i + 1).drop("_part").coalesce(1).write.mode("append").parquet(inbox)
    history = HistoryRefresh(spark, os.path.join(root, "out"))
    store = DealStateStore(spark, os.path.join(root, "state"))
    feeds.maintain_deal_state(feeds.read_change_stream(spark, inbox, max_files_per_trigger=1), store, os.path.join(root, "ck"), [history])
    assert _multiset(history.read()) == _multiset(changes.deal_history(updates))
