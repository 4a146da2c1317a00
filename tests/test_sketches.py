"""Sketch-based estimates stay within their stated error against exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from dealflow.operators import reports
from dealflow.plans.model import CrmModel


@pytest.fixture(scope="module")
def model(spark, sf001):
    return CrmModel.from_folder(spark, sf001)


def test_distinct_accounts_per_rep_error(model):
    staged = model.stg_opportunities
    exact = {
        r["sales_agent"]: r["n"]
        for r in staged.filter(F.col("sales_agent").isNotNull()).groupBy("sales_agent").agg(F.countDistinct("account").alias("n")).collect()
    }
    approx = {r["sales_agent"]: r["approx_accounts"] for r in reports.approx_distinct_accounts_per_rep(staged).collect()}
    assert set(approx) == set(exact)
    errors = [abs(approx[k] - v) / v if v else abs(approx[k]) for k, v in exact.items()]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= math.ceil(0.95 * len(errors))


def test_quantiles_are_observed_values_of_the_right_rank(model):
    deals = model.int_deals_enriched
    won = deals.filter(F.col("is_won")).select("product_series", F.col("close_value").cast("double").alias("v"))
    values: dict = {}
    for r in won.collect():
        values.setdefault(r["product_series"], []).append(r["v"])
    for row in reports.deal_value_quantiles(deals).collect():
        group = sorted(values[row["product_series"]])
        n = len(group)
        assert row["won_deals"] == n
        for q, got in ((0.5, row["p50_value"]), (0.9, row["p90_value"])):
            assert got in group
            ranks = [i + 1 for i, v in enumerate(group) if v == got]
            assert min(abs(rank - q * n) for rank in ranks) <= max(1.0, 0.01 * n)
