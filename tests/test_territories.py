"""The rules that a plan of territories keeps, on small offices and on the extracts."""

from __future__ import annotations

from collections import defaultdict

import numpy as np

from dealflow.operators.territories import even_out_territories
from dealflow.plans import queries
from dealflow.plans.model import CrmModel

DEALS = "regional_office string, account string, sales_agent string, account_revenue double"


def broken_rules(plan, teams) -> list[str]:
    """What is wrong with a plan; ``teams`` lists (office, rep)."""
    before, after, kept = defaultdict(int), defaultdict(int), defaultdict(list)
    for x in plan:
        before[x.regional_office, x.present_rep] += x.account_revenue
        after[x.regional_office, x.planned_rep] += x.account_revenue
        if x.account_revenue > 0:
            kept[x.regional_office, x.planned_rep].append(x.account_revenue)
    wrong = []
    for office in {o for o, _ in teams}:
        reps = {(o, r) for o, r in teams if o == office}
        total = sum(before[r] for r in reps)
        rich = {r for r in reps if before[r] * len(reps) > total}
        poor = {r for r in reps if before[r] * len(reps) < total}
        for x in plan:
            if x.regional_office == office and x.planned_rep != x.present_rep and not ((office, x.present_rep) in rich and (office, x.planned_rep) in poor):
                wrong.append(f"{x} may not move")
        if rich and poor:
            least = min(after[r] for r in poor)
            wrong += [f"{r} keeps too much" for r in rich if after[r] - min(kept[r], default=0) > least]
    return wrong


def test_small_offices_are_evened_out(spark):
    rng = np.random.default_rng(3)
    teams = [(f"o{o}", f"r{r}") for o in range(12) for r in range(1 + o)] + [("o3", "r0"), ("o99", "idle")]
    rows = []
    for o in range(12):
        for a in range(int(rng.integers(1, 60))):
            revenue = [None, -5.0, 0.0, 10.0, float(rng.lognormal(4, 2))][int(rng.choice(5, p=[0.05, 0.05, 0.1, 0.3, 0.5]))]
            rows += [(f"o{o}", f"a{a}", f"r{int(rng.integers(0, 1 + o) * rng.random() ** 2)}", revenue) for _ in range(3)]
    rows += [(None, "a1", "r0", 5.0), ("o1", None, "r0", 5.0)]
    plan = even_out_territories(spark.createDataFrame(rows, DEALS), spark.createDataFrame(teams + [(None, "r0")], "regional_office string, sales_agent string")).collect()
    assert {(x.regional_office, x.account) for x in plan} == {x[:2] for x in rows if None not in x[:2]} and len(plan) == len({(x.regional_office, x.account) for x in plan})
    for x in plan:
        own = [y for y in rows if y[:2] == (x.regional_office, x.account)]
        agents = [y[2] for y in own]
        assert x.present_rep == min(agents, key=lambda r: (-agents.count(r), r))
        assert abs(float(x.account_revenue) - max(0, *(y[3] or 0 for y in own))) <= 0.005
    assert broken_rules(plan, set(teams)) == []
    assert any(x.present_rep != x.planned_rep for x in plan)


def test_few_accounts_move(spark):
    """One rep has 100 accounts of equal worth and the other none: half of them move."""
    deals = spark.createDataFrame([("o", f"a{k}", "rich", 7.0) for k in range(100)], DEALS)
    plan = even_out_territories(deals, spark.createDataFrame([("o", "rich"), ("o", "poor")], "regional_office string, sales_agent string")).collect()
    assert sum(x.planned_rep == "poor" for x in plan) in (49, 50)


def test_accounts_are_not_sent_to_all_executors(spark):
    deals = spark.createDataFrame([("o", f"a{k}", "rich", 7.0) for k in range(4)], DEALS)
    plan = even_out_territories(deals, spark.createDataFrame([("o", "rich"), ("o", "poor")], "regional_office string, sales_agent string"))
    steps = plan._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in steps and "Broadcast" not in steps


def test_without_deals(spark):
    assert even_out_territories(spark.createDataFrame([], DEALS), spark.createDataFrame([("o", "r")], "regional_office string, sales_agent string")).count() == 0


def test_plan_for_the_extracts(spark, sf001):
    teams = {(x.regional_office, x.sales_agent) for x in CrmModel.from_folder(spark, sf001).stg_sales_teams.collect() if x.regional_office}
    plan = queries.even_out_territories(spark, sf001).collect()
    assert plan and broken_rules(plan, teams) == []
