"""What is shuffled: counts and names, not the deals."""

from __future__ import annotations

import pytest

from dealflow.operators import cohorts
from dealflow.plans.model import CrmModel


@pytest.fixture
def without_automatic_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield spark
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_cohorts_never_shuffle_deals_by_rep(without_automatic_broadcast, sf0001):
    model = CrmModel.from_folder(without_automatic_broadcast, sf0001)
    for job in (cohorts.cohort_analysis, cohorts.cohort_metrics, cohorts.tenure_win_rate_trend):
        steps = job(model.cohort_counts)._jdf.queryExecution().executedPlan().toString().splitlines()
        found = [k for k, step in enumerate(steps) if "Exchange hashpartitioning(sales_agent" in step]
        assert found
        for k in found:
            below = next(step for step in steps[k + 1 :] if "Project" not in step and "Filter" not in step)
            assert "Aggregate" in below, below
