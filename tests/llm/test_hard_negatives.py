"""Hard negatives against plain sorting of all pairs."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from dealflow.llm import hard_negatives as module
from dealflow.llm.hard_negatives import hard_negatives


def by_sorting(rows: list[tuple]) -> list[tuple]:
    usable = [(k, [math.floor(256 * x) for x in v], label) for k, v, label in rows if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, vector, own in usable:
        if anchor % 100:
            continue
        order = sorted((-sum(a * b for a, b in zip(vector, x, strict=True)), k, label) for k, x, label in usable if k != anchor)
        for positive, score in [(k, -s) for s, k, label in order if label == own][:5]:
            fitting = [(k, -s) for s, k, label in order if label != own and 80 * score <= -100 * s <= 100 * score][:5]
            out += [(anchor, positive, rank, k, score, s) for rank, (k, s) in enumerate(fitting, 1)]
    return sorted(out)


@pytest.mark.parametrize(("size", "anchors"), [(1.0, 20_000), (1.0, 3), (3e5, 20_000)])  # components of a few bits and of many; one block of anchors and several
def test_matches_sorting(spark, monkeypatch, size, anchors):
    monkeypatch.setattr(module, "ANCHORS", anchors)
    rng = random.Random(2)
    rows = [(k, [rng.gauss(0, size) for _ in range(8)], rng.randrange(4)) for k in range(900)]
    for k in range(400, 550):
        rows[k] = (k, rows[300][1], k % 3)  # many equal scores
    rows[5], rows[6], rows[7], rows[8] = (5, None, 1), (6, [None] * 8, 1), (7, [float("nan")] * 8, 1), (8, rows[8][1], None)
    rows[100] = (100, [float("inf")] * 8, 0)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    rows = [tuple(x) for x in table.collect()]
    found = hard_negatives(table.withColumn("anchor", F.lit("clash")), F.col("vec_id") % 100 == 0)
    assert sorted(map(tuple, found.collect())) == by_sorting(rows) != []


def test_empty_table(spark):
    assert hard_negatives(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"), F.lit(True)).count() == 0
