"""Pipeline movement, reconciliation and replaced feeds; the changes are made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import random
import re
import tempfile
from collections import Counter

import pytest

from dealflow.functions import schemas
from dealflow.operators import staging
from dealflow.operators.changes import pipeline_movement
from dealflow.operators.reconcile import COMPARED, reconcile_snapshot_with_feed
from dealflow.plans import queries


@pytest.fixture(scope="module")
def changes():
    rng = random.Random(7)
    rows = []
    for k in range(600):
        at = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=rng.randint(0, 230), hours=rng.randint(0, 23))
        kind = rng.choice(["insert", "update", "update", "update", "delete"])
        stage = rng.choice(["Engaging", "Won", "Lost", " Won", None])
        rows.append((k, rng.choice([None, *(f"d{n}" for n in range(120))]), kind, stage, "rep", "p", "a", None, None, rng.choice([None, 10.25]), at, at))
    return rows + rows[:20]


def state_before(rows, moment):
    last = {}
    for x in sorted({x[0]: x for x in rows}.values(), key=lambda x: (x[10], x[0])):
        if x[1] and x[10] < moment:
            last[x[1]] = x
    return {k: (x[3] if x[3] in ("Won", "Lost") else "open", x[9] or 0.0) for k, x in last.items() if x[2] != "delete"}


def test_movement_matches_states_at_month_ends(spark, changes):
    table = spark.createDataFrame(changes, "change_id long, opportunity_id string, change_type string, deal_stage string, sales_agent string, product string, account string, engage_date date, close_date date, close_value double, changed_at timestamp, loaded_at timestamp")
    found = [tuple(x) for x in pipeline_movement(table).orderBy("month").collect()]
    want, starts = [], [dt.datetime(2025, m, 1, tzinfo=dt.timezone.utc) for m in range(6, 13)] + [dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)]
    for start, end in zip(starts, starts[1:], strict=False):
        old, new = state_before(changes, start), state_before(changes, end)
        moves = Counter((old.get(k, ("absent",))[0], new.get(k, ("absent",))[0]) for k in old.keys() | new.keys())
        opened = lambda state: sum(x[0] == "open" for x in state.values())
        count = lambda before, after, moves=moves: sum(n for (b, a), n in moves.items() if b in before and a in after)
        value = sum(x[1] for k, x in new.items() if x[0] == "Won" and old.get(k, ("absent",))[0] in ("open", "absent"))
        want.append((f"{start:%Y-%m}", opened(old), count(["absent"], ["open", "Won", "Lost"]), count(["open", "absent"], ["Won"]), count(["open", "absent"], ["Lost"]), count(["open"], ["absent"]), count(["Won", "Lost"], ["open"]), opened(new), value))
    assert found == want


def test_reconciliation_finds_each_difference(spark, sf0001):
    raw, updates = (spark.read.parquet(f"{sf0001}/{x}.parquet") for x in ("opportunities", "opportunity_updates"))
    found = {x.opportunity_id: x.asDict() for x in reconcile_snapshot_with_feed(staging.stage_opportunities(raw), updates).collect()}
    last = {}
    for x in sorted((x for x in updates.collect() if x.opportunity_id is not None), key=lambda x: (x.changed_at, x.change_id)):
        last[x.opportunity_id] = x
    feed = spark.createDataFrame([tuple(x[c] for c in schemas.OPPORTUNITIES.names) for x in last.values() if x.change_type != "delete"], schemas.OPPORTUNITIES)
    theirs = {x.opportunity_id: x for x in staging.stage_opportunities(feed).collect()}
    ours = {}
    for x in staging.stage_opportunities(raw).collect():
        ours.setdefault(x.opportunity_id, []).append(x)
    want = {}
    for k in ours.keys() | theirs.keys():
        place = "both" if k in ours and k in theirs else "snapshot" if k in ours else "feed"
        differs = {name: any(x[c] != theirs[k][c] for x in ours[k] for c in covered) if place == "both" else None for name, covered in COMPARED.items()}
        if place != "both" or any(differs.values()):
            want[k] = {"opportunity_id": k, "found_in": place, "deleted_in_feed": k in last and last[k].change_type == "delete", **differs}
    assert found == want


def test_a_replaced_feed_file_is_read_anew(spark, sf0001):
    whole = spark.read.parquet(f"{sf0001}/opportunity_updates.parquet").toPandas()
    path = os.path.join(tempfile.mkdtemp(prefix="feed-"), "opportunity_updates.parquet")
    for part in (whole.head(300), whole):
        part.to_parquet(path, coerce_timestamps="us", allow_truncated_timestamps=True)
        found = queries.upsert_deal_changes(spark, os.path.dirname(path)).count()
        last = part[part.opportunity_id.notna()].sort_values(["changed_at", "change_id"]).groupby("opportunity_id").tail(1)
        assert found == (last.change_type != "delete").sum()
