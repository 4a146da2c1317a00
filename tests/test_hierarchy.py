"""Account hierarchy against a brute-force chain walk on generated graphs.

The generated company names and links are made up for the test; they
include loops, self-links, long chains, several parents for one name (the
smallest wins) and parents that are not listed as accounts.
"""

from __future__ import annotations

import random

import pytest

from dealflow.operators.hierarchy import account_hierarchy_rollup, parent_group_revenue
from dealflow.operators.staging import stage_accounts
from dealflow.functions.schemas import ACCOUNTS


def brute_force(rows):
    parent = {}
    for name, par in rows:
        if name is None:
            continue
        parent.setdefault(name, None)
        if par is not None and (parent[name] is None or par < parent[name]):
            parent[name] = par
    out = {}
    for start in parent:
        path, seen = [start], {start: 0}
        cur = start
        while True:
            nxt = parent.get(cur)
            if nxt is None or nxt == cur:
                out[start] = (cur, len(path) - 1)
                break
            if nxt in seen:
                loop = path[seen[nxt]:]
                out[start] = (min(loop), seen[nxt])
                break
            seen[nxt] = len(path)
            path.append(nxt)
            cur = nxt
    return out


def _graph(seed: int, n: int):
    rng = random.Random(seed)
    names = [f"Co{i:03d}" for i in range(n)]
    rows = []
    for i, name in enumerate(names):
        r = rng.random()
        if r < 0.25:
            rows.append((name, None))
        elif r < 0.35:
            rows.append((name, f"Ghost{rng.randrange(3)}"))
        elif r < 0.40:
            rows.append((name, name))
        else:
            rows.append((name, rng.choice(names)))
        if rng.random() < 0.1:
            rows.append((name, rng.choice(names)))
    chain = [f"Chain{i:03d}" for i in range(40)]
    rows += [(a, b) for a, b in zip(chain, chain[1:])] + [(chain[-1], None)]
    rows.append((None, "Co000"))
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_matches_brute_force(spark, seed):
    rows = _graph(seed, 60)
    raw = spark.createDataFrame([(a, None, None, None, None, None, b) for a, b in rows], ACCOUNTS)
    got = {r["account"]: (r["ultimate_parent"], r["depth"]) for r in account_hierarchy_rollup(stage_accounts(raw)).collect()}
    assert got == brute_force(rows)


def test_acyclic_chain_depths(spark):
    rows = [("A", None), ("B", "A"), ("C", "B"), ("D", "C"), ("E", "Missing")]
    raw = spark.createDataFrame([(a, None, None, None, None, None, b) for a, b in rows], ACCOUNTS)
    got = {r["account"]: (r["ultimate_parent"], r["depth"]) for r in account_hierarchy_rollup(stage_accounts(raw)).collect()}
    assert got == {"A": ("A", 0), "B": ("A", 1), "C": ("A", 2), "D": ("A", 3), "E": ("Missing", 1)}


def test_parent_group_revenue(spark):
    from decimal import Decimal

    from dealflow.functions.schemas import OPPORTUNITIES
    from dealflow.operators.staging import stage_opportunities

    raw_accounts = spark.createDataFrame(
        [(a, None, None, None, None, None, b) for a, b in [("P", None), ("S1", "P"), ("S2", "S1"), ("Solo", None)]], ACCOUNTS
    )
    deals = spark.createDataFrame(
        [
            ("d1", "r", "x", "S2", "Won", None, None, 100.0),
            ("d2", "r", "x", "P", "Won", None, None, 50.0),
            ("d3", "r", "x", "P", "Lost", None, None, 0.0),
            ("d4", "r", "x", "Unlisted", "Won", None, None, 999.0),
            ("d5", "r", "x", None, "Won", None, None, 999.0),
        ],
        OPPORTUNITIES,
    )
    tree = account_hierarchy_rollup(stage_accounts(raw_accounts))
    got = {r["ultimate_parent"]: tuple(r)[1:] for r in parent_group_revenue(tree, stage_opportunities(deals)).collect()}
    assert got == {"P": (3, 2, Decimal("150.00")), "Solo": (1, 0, Decimal("0.00"))}
