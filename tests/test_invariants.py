"""Invariants of the marts and properties of their physical plans."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from dealflow.operators import cohorts, funnel, reps, scoring
from dealflow.plans import queries
from dealflow.plans.model import CrmModel


@pytest.fixture(scope="module")
def model(spark, sf001):
    return CrmModel.from_folder(spark, sf001)


def test_enrichment_multiplies_deals_only_by_repeated_keys(model):
    staged = model.stg_opportunities
    copies = {}
    for name, dim, key in (("t", model.stg_sales_teams, "sales_agent"), ("a", model.stg_accounts, "account"), ("p", model.stg_products, "product")):
        copies[name] = dim.groupBy(key).agg(F.count(F.lit(1)).alias(f"k_{name}"))
    expected = (
        staged.join(copies["t"], "sales_agent", "left")
        .join(copies["a"], "account", "left")
        .join(copies["p"], "product", "left")
        .agg(F.sum(F.coalesce("k_t", F.lit(1)) * F.coalesce("k_a", F.lit(1)) * F.coalesce("k_p", F.lit(1))))
        .first()[0]
    )
    assert model.int_deals_enriched.count() == expected


def test_rep_counts_add_up(model):
    bad = reps.rep_stats(model.int_deals_enriched).filter(F.col("deals_won") + F.col("deals_lost") + F.col("deals_open") != F.col("total_deals"))
    assert bad.count() == 0


def test_funnel_stage_counts_are_monotone(model):
    counts = funnel.funnel_stage_counts(model.int_stage_transitions)
    bad = counts.filter(
        (F.col("total_deals_entered") != F.col("deals_prospecting"))
        | (F.col("deals_prospecting") < F.col("deals_engaging"))
        | (F.col("deals_engaging") < F.col("deals_won"))
    )
    assert bad.count() == 0


def test_funnel_and_cohort_revenue_agree(model):
    won_funnel = funnel.funnel_analysis(model.int_stage_transitions).agg(F.sum("total_revenue_won")).first()[0]
    won_cohort = cohorts.cohort_analysis(model.cohort_counts, ordered=False).agg(F.sum("total_revenue")).first()[0]
    assert won_funnel == won_cohort


def test_results_do_not_depend_on_partitioning(spark, model):
    base = model.int_deals_enriched
    shuffled = base.repartition(13, "opportunity_id")
    a = Counter(tuple(r) for r in cohorts.cohort_analysis(cohorts.cohort_counts(base), ordered=False).collect())
    b = Counter(tuple(r) for r in cohorts.cohort_analysis(cohorts.cohort_counts(shuffled), ordered=False).collect())
    assert a == b
    s1 = Counter(tuple(r) for r in scoring.deal_scoring(base, ordered=False).collect())
    s2 = Counter(tuple(r) for r in scoring.deal_scoring(shuffled, ordered=False).collect())
    assert s1 == s2


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _computations(model):
    return {
        "funnel_analysis": lambda: funnel.funnel_analysis(model.int_stage_transitions),
        "deal_scoring": lambda: scoring.deal_scoring(model.int_deals_enriched, model.broadcastable["products"]),
        "cohort_analysis": lambda: cohorts.cohort_analysis(model.cohort_counts),
        "rep_stats": lambda: reps.rep_stats(model.int_deals_enriched),
    }


@pytest.mark.parametrize("name", ["funnel_analysis", "deal_scoring", "cohort_analysis", "rep_stats"])
def test_mart_plans_stay_in_the_jvm_and_avoid_cartesian_products(model, name):
    plan = _plan(_computations(model)[name]())
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan


@pytest.mark.parametrize("name", ["enrich_deals", "stage_durations", "dedupe_opportunities", "observed_funnel_counts"])
def test_job_plans_stay_in_the_jvm_and_avoid_cartesian_products(spark, sf001, name):
    plan = _plan(getattr(queries, name)(spark, sf001))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan


def test_star_join_is_broadcast_and_filters_reach_the_scan(spark, model):
    df = funnel.funnel_analysis(model.int_stage_transitions)
    plan = _plan(df)
    assert plan.count("BroadcastHashJoin") >= 3
    assert "SortMergeJoin" not in plan
    explained = df._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "PushedFilters: [IsNotNull(engage_date), IsNotNull(opportunity_id)]" in explained


def test_large_dimension_path_gives_the_same_deals(spark, sf001):
    import dataclasses

    from dealflow.functions.rules import DEFAULT_RULES
    from dealflow.operators import enrich

    tiny = dataclasses.replace(DEFAULT_RULES, broadcast_max_rows=1, broadcast_max_bytes=1)
    small_model = CrmModel.from_folder(spark, sf001)
    large_model = CrmModel.from_folder(spark, sf001, rules=tiny)
    assert all(small_model.broadcastable.values())
    assert not any(large_model.broadcastable.values())
    assert not enrich.fits_broadcast(large_model.stg_products, tiny)
    # without our broadcast hint the join strategy is Spark's own choice from its estimates
    joined = large_model.int_deals_enriched
    assert Counter(tuple(r) for r in joined.collect()) == Counter(tuple(r) for r in small_model.int_deals_enriched.collect())
