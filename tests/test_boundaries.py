"""Boundary and null cases of each rule, on rows built in the test (made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from dealflow.functions import schemas
from dealflow.operators import enrich, funnel, quality, reps, scoring, staging

D = dt.date


def _deals(spark, rows):
    return spark.createDataFrame(rows, schemas.OPPORTUNITIES)


def _accounts(spark, rows):
    return spark.createDataFrame(rows, schemas.ACCOUNTS)


def test_clean_opportunities_ids_values_and_trim(spark):
    raw = _deals(
        spark,
        [
            (None, "r", "p", "a", "Won", None, None, 1.0),
            ("x1", " Rep One ", "p", "a", "Won", None, None, None),
            ("x2", "Rep\t", "p", "a", "Won", None, None, 1.005),
            ("x3", "　Rep ", "p", "a", "Won", None, None, -2.675),
        ],
    )
    got = {r["opportunity_id"]: (r["sales_agent"], r["close_value"]) for r in staging.clean_opportunities(raw).collect()}
    assert got == {"x1": ("Rep One", Decimal("0.00")), "x2": ("Rep\t", Decimal("1.00")), "x3": ("Rep", Decimal("-2.68"))}


def test_stage_variants_are_open_with_order_zero(spark):
    raw = _deals(spark, [(f"s{i}", "r", "p", "a", st, None, None, 0.0) for i, st in enumerate([" Won ", "won", None, "Lost", "Engaging"])])
    got = {r["opportunity_id"]: (r["deal_stage"], r["is_closed"], r["is_won"], r["stage_order"]) for r in staging.stage_opportunities(raw).collect()}
    assert got == {
        "s0": ("Won", False, False, 0),
        "s1": ("won", False, False, 0),
        "s2": (None, False, False, 0),
        "s3": ("Lost", True, False, 3),
        "s4": ("Engaging", False, False, 2),
    }


def test_size_and_revenue_tiers(spark):
    raw = _accounts(
        spark,
        [
            ("a99", None, None, 9_999_999.99, 99, None, None),
            ("a100", None, None, 10_000_000.0, 100, None, None),
            ("a999", None, None, 100_000_000.0, 999, None, None),
            ("a1000", None, None, 100_000_000.01, 1000, None, None),
            ("anull", None, None, None, None, None, None),
        ],
    )
    got = {r["account"]: (r["account_size_tier"], r["revenue_tier"]) for r in staging.stage_accounts(raw).collect()}
    assert got == {
        "a99": ("SMB", "Small"),
        "a100": ("Mid-Market", "Medium"),
        "a999": ("Mid-Market", "Medium"),
        "a1000": ("Enterprise", "Large"),
        "anull": ("Enterprise", "Large"),
    }
    scaled = {r["account"]: r["revenue_tier"] for r in staging.revenue_tier_scaled(
        _accounts(spark, [("s", None, None, 9.99, 1, None, None), ("m", None, None, 10.0, 1, None, None), ("m2", None, None, 100.0, 1, None, None), ("l", None, None, 100.01, 1, None, None), ("n", None, None, None, 1, None, None)])
    ).collect()}
    assert scaled == {"s": "Small", "m": "Medium", "m2": "Medium", "l": "Large", "n": "Large"}


def test_cycle_bands_and_stalled_flag(spark):
    as_of = D(2020, 6, 30)
    rows = [(f"c{d}", "r", "p", "a", "Won", D(2020, 1, 1), D(2020, 1, 1) + dt.timedelta(days=d), 1.0) for d in (-1, 30, 31, 180, 181)]
    rows.append(("cnull", "r", "p", "a", "Lost", None, D(2020, 1, 1), 0.0))
    rows += [(f"o{a}", "r", "p", "a", "Engaging", as_of - dt.timedelta(days=a), None, None) for a in (30, 31)]
    rows.append(("onull", "r", "p", "a", "Engaging", None, None, None))
    staged = staging.stage_opportunities(_deals(spark, rows))
    bands = {r["opportunity_id"]: r["deal_age_bucket"] for r in enrich.deal_age_bucket(staged).collect()}
    assert [bands[k] for k in ("c-1", "c30", "c31", "c180", "c181", "cnull")] == ["0-30 days", "0-30 days", "31-60 days", "91-180 days", "180+ days", "180+ days"]
    stalled = {r["opportunity_id"]: r["is_stalled"] for r in enrich.open_deal_aging(staged, as_of).collect()}
    assert (stalled["o30"], stalled["o31"], stalled["onull"]) == (False, True, False)


def test_recency_points(spark):
    ages = [14, 15, 30, 31, 60, 61, 90, 91, None]
    rows = spark.createDataFrame([(f"d{i}", False, a) for i, a in enumerate(ages)], "opportunity_id string, is_closed boolean, open_deal_age_days int")
    got = {r["opportunity_id"]: r["recency_score"] for r in scoring.recency_score(rows).collect()}
    assert [got[f"d{i}"] for i in range(len(ages))] == [100, 75, 75, 40, 40, 15, 15, 0, 0]


def test_tenure_bands(spark):
    as_of = D(2024, 1, 1)
    days = {"t364": 364, "t365": 365, "t729": 729, "t730": 730, "t1094": 1094, "t1095": 1095}
    rows = [(name, as_of - dt.timedelta(days=d)) for name, d in days.items()] + [("tnone", None)]
    deals = spark.createDataFrame(rows, "sales_agent string, engage_date date")
    got = {r["sales_agent"]: r["tenure_bucket"] for r in reps.rep_tenure(deals, as_of).collect()}
    assert got == {
        "t364": "0-1 year",
        "t365": "1-2 years",
        "t729": "1-2 years",
        "t730": "2-3 years",
        "t1094": "2-3 years",
        "t1095": "3+ years",
        "tnone": "3+ years",
    }


def test_prospects_only_group_rates_and_leak(spark):
    raw = _deals(spark, [(f"p{i}", "r", "p", "a", "Prospecting", D(2024, 3, 1), None, None) for i in range(3)])
    staged = staging.stage_opportunities(raw)
    empty_teams = spark.createDataFrame([], schemas.SALES_TEAMS)
    empty_accounts = staging.stage_accounts(spark.createDataFrame([], schemas.ACCOUNTS))
    empty_products = staging.clean_products(spark.createDataFrame([], schemas.PRODUCTS))
    deals = enrich.enrich_deals(staged, empty_teams, empty_accounts, empty_products, D(2024, 6, 1))
    row = funnel.funnel_analysis(enrich.stage_transitions(deals)).first()
    assert (row["prospecting_to_engaging_pct"], row["engaging_to_won_pct"], row["overall_win_rate_pct"]) == (0.0, None, 0.0)
    assert row["biggest_leak_stage"] == "Prospecting → Engaging"


def test_ranks_share_ties_and_leave_gaps(spark):
    from dealflow.operators.ranking import rank_by

    df = spark.createDataFrame([("a", "E", 10.0), ("b", "E", 10.0), ("c", "E", 5.0), ("d", None, 1.0), ("e", None, None), ("f", "W", None)], "k string, office string, v double")
    overall = {r["k"]: r["r"] for r in rank_by(df, "v", name="r").collect()}
    assert overall == {"a": 1, "b": 1, "c": 3, "d": 4, "e": 5, "f": 5}
    within = {r["k"]: r["r"] for r in rank_by(df, "v", within=["office"], name="r").collect()}
    assert within == {"a": 1, "b": 1, "c": 3, "d": 1, "e": 2, "f": 1}


def test_won_value_check(spark):
    raw = _deals(
        spark,
        [("w0", "r", "p", "a", "Won", None, None, 0.0), ("w1", "r", "p", "a", "Won", None, None, -1.0), ("wn", "r", "p", "a", "Won", None, None, None), ("l0", "r", "p", "a", "Lost", None, None, 0.0)],
    )
    got = sorted(r["opportunity_id"] for r in quality.check_won_value_positive(staging.stage_opportunities(raw)).collect())
    assert got == ["w0", "w1", "wn"]


def test_duplicate_dimension_keys_multiply_deals(spark):
    raw = _deals(spark, [("d1", "r", "p", "a", "Won", None, None, 1.0), ("d2", "ghost", "p", "a", "Won", None, None, 1.0)])
    teams = spark.createDataFrame([("r", "m1", "East"), ("r", "m2", "West")], schemas.SALES_TEAMS)
    deals = enrich.join_dimensions(
        staging.stage_opportunities(raw),
        staging.clean_sales_teams(teams),
        staging.stage_accounts(spark.createDataFrame([], schemas.ACCOUNTS)),
        staging.clean_products(spark.createDataFrame([], schemas.PRODUCTS)),
    )
    got = sorted((r["opportunity_id"], r["manager"]) for r in deals.collect())
    assert got == [("d1", "m1"), ("d1", "m2"), ("d2", None)]


def test_top_k_per_rep_is_exact_for_a_hot_rep(spark):
    from dealflow.operators.ranking import top_k

    rows = [("hot", f"id{i:04d}", float(i % 97)) for i in range(2000)] + [("cold", "c1", 5.0), ("cold", "c2", 5.0)]
    df = spark.createDataFrame(rows, "rep string, id string, score double")
    got = top_k(df, ["rep"], [F.col("score").desc(), F.col("id").asc()], 5, spread_by=["id"], buckets=16).collect()
    expected_hot = sorted([r for r in rows if r[0] == "hot"], key=lambda r: (-r[2], r[1]))[:5]
    assert sorted((r["rep"], r["position"], r["id"]) for r in got) == sorted(
        [("hot", i + 1, r[1]) for i, r in enumerate(expected_hot)] + [("cold", 1, "c1"), ("cold", 2, "c2")]
    )


def test_rank_many_equals_separate_ranks(spark):
    from collections import Counter

    from dealflow.operators.ranking import rank_by, rank_many

    rows = [(f"k{i}", ["E", "W", None][i % 3], float((i * 7) % 5), None if i % 4 == 0 else float(i % 6)) for i in range(40)]
    df = spark.createDataFrame(rows, "k string, office string, a double, b double")
    together = rank_many(df, [("ra", "a", "office"), ("rb", "b", None), ("rc", "a", None)])
    apart = rank_by(rank_by(rank_by(df, "a", within=["office"], name="ra"), "b", name="rb"), "a", name="rc")
    cols = ["k", "office", "a", "b", "ra", "rb", "rc"]
    assert Counter(tuple(r) for r in together.select(*cols).collect()) == Counter(tuple(r) for r in apart.select(*cols).collect())


def _enriched(spark, deal_rows, team_rows, account_rows, as_of):
    return enrich.enrich_deals(
        staging.stage_opportunities(_deals(spark, deal_rows)),
        staging.clean_sales_teams(spark.createDataFrame(team_rows, schemas.SALES_TEAMS)),
        staging.stage_accounts(_accounts(spark, account_rows)),
        staging.clean_products(spark.createDataFrame([("P", "S", 10.0)], schemas.PRODUCTS)),
        as_of,
    )


def test_office_without_accounts_has_no_index_and_ranks_last(spark):
    deals = _enriched(
        spark,
        [
            ("a1", "ra", "P", "Acme", "Won", D(2024, 1, 1), D(2024, 2, 1), 100.0),
            ("b1", "rb", "P", None, "Won", D(2024, 1, 1), D(2024, 2, 1), 500.0),
        ],
        [("ra", "m", "East"), ("rb", "m", "West")],
        [("Acme", None, None, 1_000_000.0, 10, None, None)],
        D(2024, 6, 1),
    )
    got = {r["sales_agent"]: r for r in reps.rep_performance(deals, D(2024, 6, 1)).collect()}
    assert got["rb"]["territory_quality_index"] is None
    assert got["rb"]["territory_adjusted_revenue"] is None
    assert got["rb"]["global_rank_normalized"] == 2
    assert got["ra"]["global_rank_normalized"] == 1
    assert got["rb"]["global_rank_raw"] == 1


def test_null_size_tier_never_matches_history(spark):
    deals = _enriched(
        spark,
        [
            ("c1", "r", "P", None, "Won", D(2024, 1, 1), D(2024, 2, 1), 10.0),
            ("c2", "r", "P", None, "Won", D(2024, 1, 1), D(2024, 2, 1), 10.0),
            ("o1", "r", "P", None, "Engaging", D(2024, 5, 1), None, None),
        ],
        [("r", "m", "East")],
        [],
        D(2024, 6, 1),
    )
    history = {(r["product_series"], r["account_size_tier"]): r["segment_win_rate_pct"] for r in scoring.historical_win_rates(deals).collect()}
    assert history == {("S", None): 100.0}
    opened = scoring.open_deals_with_history(deals).collect()
    assert [(r["opportunity_id"], r["segment_win_rate_pct"]) for r in opened] == [("o1", 0.0)]
