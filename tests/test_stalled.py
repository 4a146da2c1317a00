"""Stalled-deal alerts against going through the days one by one; the changes are made up for the test."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import pytest

from dealflow.streaming.stalled import StallWatch

UTC, TODAY = dt.timezone.utc, dt.date(2025, 6, 1)
SCHEMA = "change_id long, opportunity_id string, change_type string, deal_stage string, sales_agent string, account string, engage_date date, changed_at timestamp, loaded_at timestamp"


@pytest.fixture(scope="module")
def changes():
    rng, rows = random.Random(11), []
    for k in range(400):
        loaded = dt.datetime(2025, 1, 1, tzinfo=UTC) + dt.timedelta(hours=8 * k)
        changed = loaded - dt.timedelta(hours=rng.choice([0, 1, 30, 400]))
        engaged = rng.choice([None, *[dt.date(2024, 12, 1) + dt.timedelta(rng.randrange(150)) for _ in range(6)]])
        rows.append((k, rng.choice([None, *(f"d{n}" for n in range(60))]), rng.choice(["insert", "update", "update", "delete"]), rng.choice(["Engaging", None, "Won", " Lost"]), f"r{k % 3}", "a", engaged, changed, loaded))
        if k % 9 == 0:
            rows.append(rows[-1])
    return rows


def day_by_day(rows):
    alerts, before, day = set(), set(), dt.date(2025, 1, 1)
    while day <= TODAY:
        last = {}
        for x in sorted({x[0]: x for x in rows}.values(), key=lambda x: (x[7], x[0])):
            if x[1] and x[8].date() < day:
                last[x[1]] = x
        stalled = {k for k, x in last.items() if x[2] != "delete" and x[3] not in ("Won", "Lost") and x[6] and (day - x[6]).days > 30}
        alerts |= {(k, day, last[k][4], "a", last[k][6], (day - last[k][6]).days) for k in stalled - before}
        before, day = stalled, day + dt.timedelta(1)
    return alerts


@pytest.mark.parametrize("cuts", [[], [37, 38, 150, 290]])
def test_alerts_match_going_through_the_days(spark, changes, cuts):
    root = tempfile.mkdtemp(prefix="stalled-")
    edges = [0, *cuts, len(changes)]
    for k, (first, end) in enumerate(zip(edges, edges[1:], strict=False)):
        watch = StallWatch(spark, root)  # as after a restart
        watch.apply(spark.createDataFrame(changes[first:end], SCHEMA), k)
        if k == 2:
            watch.apply(spark.createDataFrame(changes[first:end], SCHEMA), k)  # a batch repeated after a stop
    found = [tuple(x) for x in StallWatch(spark, root).read(TODAY).collect()]
    assert len(found) == len(set(found)) and set(found) == day_by_day(changes) != set()
    assert StallWatch(spark, tempfile.mkdtemp(prefix="stalled-")).read(TODAY).count() == 0
