"""Deal survival and the outlook built on it against step-by-step sums."""

from __future__ import annotations

import calendar
import datetime as dt
import random
from collections import defaultdict

import pytest

from dealflow.operators.survival import deal_survival_by_age, monthly_win_outlook

AS_OF = dt.date(2026, 1, 1)
SCHEMA = "regional_office string, product_series string, is_closed boolean, is_won boolean, days_to_close int, open_deal_age_days int, engage_date date, product_list_price long"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    out = []
    for _ in range(500):
        closed = rng.random() < 0.7
        age = rng.randint(-3, 90)
        series = rng.choice(["A", "B", None])
        out.append((rng.choice(["East", None]), series, closed, closed and rng.random() < 0.5, age if closed else None, None if closed else age, AS_OF - dt.timedelta(age), rng.choice([None, 100])))
    return out + [("East", "all closed", True, True, 3, None, AS_OF, 1), ("East", "all closed", True, False, 5, None, AS_OF, 1), ("East", "A", True, True, None, None, None, 1)]


def by_steps(rows):
    lengths = defaultdict(list)
    for _, series, closed, won, to_close, age, *_ in rows:
        length = to_close if closed else age
        if length is not None and length >= 0:
            lengths[series].append((length, closed, won))
    out = {}
    for series, deals in lengths.items():
        open_share, won_share, lost_share = 1.0, 0.0, 0.0
        for age in sorted({x[0] for x in deals if x[1]}):
            at_risk = sum(x[0] >= age for x in deals)
            won, lost = (sum(x[0] == age and x[1] and x[2] == y for x in deals) for y in (True, False))
            won_share, lost_share = won_share + won / at_risk * open_share, lost_share + lost / at_risk * open_share
            open_share *= 1 - (won + lost) / at_risk
            out[series, age] = (at_risk, won, lost, open_share, won_share, lost_share)
    return out


def test_shares_match_step_by_step_sums(spark, rows):
    found = {(x.product_series, x.age_days): tuple(x)[2:] for x in deal_survival_by_age(spark.createDataFrame(rows, SCHEMA)).collect()}
    want = by_steps(rows)
    assert found.keys() == want.keys() and all(found[k] == pytest.approx(want[k], abs=1e-12) for k in want)
    assert all(sum(x[3:]) == pytest.approx(1) for x in found.values()) and found["all closed", 5][3] == 0


def test_outlook_matches_deal_by_deal_sums(spark, rows):
    deals = spark.createDataFrame(rows, SCHEMA)
    found = {(x.month, x.regional_office): tuple(x)[2:] for x in monthly_win_outlook(deals, deal_survival_by_age(deals), AS_OF).collect()}
    steps = by_steps(rows)

    def shares(series, age):
        ages = [a for s, a in steps if s == series and a <= age]
        return (steps[series, max(ages)][4], steps[series, max(ages)][3]) if ages else (0.0, 1.0)

    want = defaultdict(lambda: [0.0, 0.0])
    for office, series, closed, _, _, age, _, price in rows:
        for month in range(1, 13) if not closed else ():
            end = (dt.date(2026, month, calendar.monthrange(2026, month)[1]) - AS_OF).days
            start = (dt.date(2026, month, 1) - AS_OF).days - 1 if month > 1 else 0
            still = shares(series, age)[1]
            chance = (shares(series, age + end)[0] - shares(series, age + start)[0]) / still if still else 0.0
            want[f"2026-{month:02}", office][0] += chance
            want[f"2026-{month:02}", office][1] += chance * (price or 0)
    assert found.keys() == want.keys() and all(found[k] == pytest.approx(want[k], abs=1e-9) for k in want)
