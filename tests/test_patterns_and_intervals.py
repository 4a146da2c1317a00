"""Losing patterns against counting every combination; win-rate intervals against plain redraws."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np

from dealflow.operators.intervals import win_rate_intervals
from dealflow.operators.patterns import losing_deal_patterns


def test_patterns_match_a_count_of_all_combinations(spark):
    rng, traits = random.Random(8), ("rep", "office", "sector", "size")
    rows = []
    for _ in range(800):
        x = (rng.choice("abcdefg"), rng.choice(["E", "W", None]), rng.choice("xyz"), rng.choice(["S", "L"]))
        rows.append((*x, rng.random() < 0.9, rng.random() < 0.6 - 0.2 * (x[0] == "a") - 0.2 * (x[2] == "x" and x[3] == "S")))
    deals = spark.createDataFrame(rows, ", ".join(f"{x} string" for x in traits) + ", is_closed boolean, is_won boolean")
    closed = [x for x in rows if x[4]]
    count, lost = Counter(), Counter()
    for x in closed:
        for n in range(5):
            for chosen in combinations(range(4), n):
                if all(x[k] is not None for k in chosen):
                    pattern = tuple(x[k] if k in chosen else None for k in range(4))
                    count[pattern] += 1
                    lost[pattern] += not x[5]
    want = set()
    for pattern, n in count.items():
        shorter = [(*pattern[:k], None, *pattern[k + 1 :]) for k in range(4) if pattern[k] is not None]
        if shorter and n >= 0.01 * len(closed) and all(lost[pattern] * count[y] > lost[y] * n for y in shorter):
            want.add((*pattern, n, lost[pattern]))
    found = losing_deal_patterns(deals, traits).collect()
    assert {tuple(x)[:6] for x in found} == want != set() and len(found) == len(want)
    assert losing_deal_patterns(deals.limit(0), traits).count() == 0


def test_intervals_match_plain_redraws_of_accounts(spark):
    rng = np.random.default_rng(9)
    rows, units = [], []
    for account in range(150):
        chance, n = rng.random(), int(rng.integers(1, 12))
        wins = rng.random(n) < chance
        rows += [("A", "SMB", f"a{account}", f"{account}-{k}", True, bool(x)) for k, x in enumerate(wins)]
        units.append((n, wins.sum()))
    for k in range(80):
        rows.append(("A", "SMB", None, f"single-{k}", True, k % 4 == 0))
        units.append((1, k % 4 == 0))
    rows += [("A", None, "a1", "x", True, True), ("A", "SMB", "a1", "open", False, False)]
    deals = spark.createDataFrame(rows, "product_series string, account_size_tier string, account string, opportunity_id string, is_closed boolean, is_won boolean")
    found = {x.account_size_tier: x for x in win_rate_intervals(deals).collect()}
    drawn = np.array(units, float)[rng.integers(0, len(units), (20_000, len(units)))].sum(axis=1)
    low, high = np.quantile(100 * drawn[:, 1] / drawn[:, 0], [0.025, 0.975])
    assert found["SMB"].units == 230 and found["SMB"].closed_deals == len(rows) - 2
    assert abs(found["SMB"].low_pct - low) < 0.1 * (high - low) and abs(found["SMB"].high_pct - high) < 0.1 * (high - low)
    assert (found[None].low_pct, found[None].high_pct) == (100, 100)
    again = {x.account_size_tier: x for x in win_rate_intervals(deals.repartition(7)).collect()}
    assert again == found
