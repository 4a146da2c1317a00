"""Name matching against comparing every value with every name; the names are made up for the test."""

from __future__ import annotations

import random

import pytest

from dealflow.operators import names


def plain(text: str) -> str:
    return "".join(x for x in text.lower() if x.isalpha() or x.isnumeric())


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def nearest(value: str, known: set[str]) -> tuple:
    found = sorted((edits(plain(value), plain(x)), x) for x in known if plain(x) and plain(value))
    found = [(n, x) for n, x in found if n <= 2 and n == found[0][0]]
    return (found[0][1] if len(found) == 1 else None, found[0][0] if found else None, len(found))


@pytest.mark.parametrize("long", [names.LONG, 9])  # with 9, most names are found by their pieces
def test_matches_comparing_all(spark, monkeypatch, long):
    monkeypatch.setattr(names, "LONG", long)
    rng = random.Random(3)
    word = lambda n: "".join(rng.choice("abcé ") for _ in range(n))
    known = {word(rng.randint(1, 14)) for _ in range(60)} | {word(60), "Straße 9", "...", ""}
    values = {word(rng.randint(1, 14)) for _ in range(60)} | {"--", "", "STRASSE 9"}
    for name in sorted(known):
        k = rng.randrange(len(name) + 1)
        values |= {name[:k] + "x" + name[k:], name[:k] + name[k + 2 :], name.upper() + "\t"}
    missing = spark.createDataFrame([("account", x, 1) for x in values], "dimension string, value string, deals long")
    table = spark.createDataFrame([("account", x) for x in known] + [("product", "abc"), ("account", None)], "dimension string, name string")
    found = {x.value: (x.matched_name, x.edits, x.candidates) for x in names.match_names(missing, table).collect()}
    assert found == {x: nearest(x, known) for x in values}


def test_the_index_is_not_broadcast(spark):
    missing = spark.createDataFrame([("account", "acme co", 1)], "dimension string, value string, deals long")
    found = names.match_names(missing, spark.createDataFrame([("account", "Acme Corp")], "dimension string, name string"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    forms = next(x for x in plan.split("\n") if "Join" in x and "key#" in x)
    assert "SortMergeJoin" in forms and found.first().matched_name == "Acme Corp"


def test_repair_keeps_every_deal(spark):
    deals = spark.createDataFrame([("d1", "ann  lee", "acme", None), ("d1", "ann  lee", "acme", None), ("d2", None, "?", "x")], "opportunity_id string, sales_agent string, account string, product string")
    matches = spark.createDataFrame([("sales_agent", "ann  lee", "Ann Lee"), ("account", "acme", None), ("product", "ann  lee", "no")], "dimension string, value string, matched_name string")
    found = sorted(map(tuple, names.repaired_deals(deals, matches).collect()), key=str)
    assert found == sorted([("d1", "Ann Lee", "acme", None)] * 2 + [("d2", None, "?", "x")], key=str)
