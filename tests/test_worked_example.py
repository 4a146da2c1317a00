"""The seven-deal worked example: every mart value worked out by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest

from dealflow.operators import cohorts, enrich, funnel, reps, scoring, staging
from tests.fixtures import AS_OF, worked_example


@pytest.fixture(scope="module")
def enriched(spark):
    deals, teams, accounts, products = worked_example(spark)
    return enrich.enrich_deals(
        staging.stage_opportunities(deals),
        staging.clean_sales_teams(teams),
        staging.stage_accounts(accounts),
        staging.clean_products(products),
        AS_OF,
    ).cache()


def test_cycle_bands(enriched):
    rows = {r["opportunity_id"]: r["deal_age_bucket"] for r in enrich.stage_transitions(enriched).collect()}
    assert rows == {"d1": "0-30 days", "d2": "31-60 days", "d3": None, "d4": "180+ days", "d5": None, "d6": "31-60 days", "d7": None}


def test_scores_and_tiers(enriched):
    got = {
        r["opportunity_id"]: (r["open_deal_age_days"], r["is_stalled"], r["stage_score"], r["recency_score"], r["account_quality_score"], r["historical_win_rate_score"], r["deal_score"], r["deal_tier"])
        for r in scoring.deal_scoring(enriched).collect()
    }
    assert got == {
        "d3": (14, False, 70, 100, 100, 50.0, 82.0, "Hot"),
        "d5": (31, True, 70, 40, 60, 100.0, 63.5, "Warm"),
        "d7": (None, False, 30, 0, 0, 0.0, 10.5, "Cold"),
    }


def test_ordered_best_first(enriched):
    assert [r["opportunity_id"] for r in scoring.deal_scoring(enriched).collect()] == ["d3", "d5", "d7"]


def test_rep_performance(enriched):
    got = {r["sales_agent"]: r for r in reps.rep_performance(enriched, AS_OF).collect()}
    r1, r2, r3 = got["r1"], got["r2"], got["r3"]
    assert (r1["tenure_years"], r1["tenure_bucket"]) == (Decimal("0.5"), "0-1 year")
    assert (r2["tenure_years"], r2["tenure_bucket"]) == (Decimal("1.0"), "1-2 years")
    assert (r3["tenure_years"], r3["tenure_bucket"]) == (Decimal("0.3"), "0-1 year")
    assert [got[r]["win_rate_pct"] for r in ("r1", "r2", "r3")] == [50.0, 100.0, 100.0]
    assert [got[r]["region_avg_revenue"] for r in ("r1", "r2", "r3")] == [900.0, 900.0, 600.0]
    assert [got[r]["territory_quality_index"] for r in ("r1", "r2", "r3")] == [1.905, 0.095, 1.0]
    assert [got[r]["territory_adjusted_revenue"] for r in ("r1", "r2", "r3")] == [682.54, 546.03, 8600.0]
    assert [(got[r]["rank_in_region"], got[r]["global_rank_raw"], got[r]["global_rank_normalized"]) for r in ("r1", "r2", "r3")] == [
        (1, 1, 2),
        (2, 2, 3),
        (1, 3, 1),
    ]


def test_funnel(enriched):
    rows = funnel.funnel_analysis(enrich.stage_transitions(enriched)).collect()
    assert len(rows) == 5
    jan = [r for r in rows if r["engage_cohort_month"] == "2020-01"][0]
    assert (jan["account_size_tier"], jan["product_series"], jan["regional_office"]) == ("Enterprise", "S", "East")
    assert (jan["total_deals_entered"], jan["deals_engaging"], jan["deals_won"], jan["deals_lost"]) == (2, 2, 1, 1)
    assert (jan["prospecting_to_engaging_pct"], jan["engaging_to_won_pct"], jan["overall_win_rate_pct"]) == (100.0, 50.0, 50.0)
    assert (jan["avg_days_to_close_won"], jan["total_revenue_won"]) == (30.0, Decimal("1000.00"))
    assert (jan["leak_prospecting_to_engaging"], jan["leak_engaging_to_won"], jan["biggest_leak_stage"]) == (0, 1, "Engaging → Won")


def test_cohorts_rolling_row_frame_and_calendar(enriched):
    counts = cohorts.cohort_counts(enriched, AS_OF)
    rows = cohorts.cohort_analysis(counts).collect()
    assert len(rows) == 5
    june = [r for r in rows if r["engage_cohort_month"] == "2020-06" and r["account_size_tier"] == "Enterprise"][0]
    assert june["win_rate_pct"] is None
    assert june["rolling_3m_win_rate_pct"] == 50.0
    calendar = cohorts.rolling_win_rate_calendar(enriched).collect()
    june_cal = [r for r in calendar if r["engage_cohort_month"] == "2020-06" and r["account_size_tier"] == "Enterprise"][0]
    assert june_cal["rolling_3m_win_rate_pct"] is None


def test_rep_adjusted_revenue_uses_own_index(enriched):
    got = {r["sales_agent"]: (r["adjusted_revenue"], r["adjusted_rank"]) for r in reps.rep_adjusted_revenue(reps.rep_stats(enriched, AS_OF)).collect()}
    assert got == {"r1": (round(1000 / 1.905, 2), 3), "r2": (round(800 / 0.095, 2), 1), "r3": (600.0, 2)}


def test_empty_input_keeps_schema(spark, enriched):
    empty = enriched.limit(0)
    for mart in (
        funnel.funnel_analysis(enrich.stage_transitions(empty)),
        reps.rep_performance(empty, AS_OF),
        scoring.deal_scoring(empty),
        cohorts.cohort_analysis(cohorts.cohort_counts(empty, AS_OF)),
    ):
        assert mart.count() == 0
        assert len(mart.columns) > 10
