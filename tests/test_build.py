"""The build entry point: outputs, rerun behaviour and exit status."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from dealflow.plans import build


def test_build_outputs_and_rerun_give_one_clean_run(spark, sf001):
    out = tempfile.mkdtemp(prefix="build-")
    first, report = build.build_marts(spark, sf001, out)
    first_counts = {r["relation"]: r["row_count"] for r in first.collect()}
    assert set(first_counts) == {
        "stg_opportunities",
        "stg_accounts",
        "stg_sales_teams",
        "stg_products",
        "int_deals_enriched",
        "int_stage_transitions",
        "mart_funnel_analysis",
        "mart_rep_performance",
        "mart_deal_scoring",
        "mart_cohort_analysis",
        "quality_report",
    }
    assert first_counts["quality_report"] == 25
    second, _ = build.build_marts(spark, sf001, out)
    assert {r["relation"]: r["row_count"] for r in second.collect()} == first_counts
    assert spark.sql("select count(*) from int_deals_enriched").first()[0] == first_counts["int_deals_enriched"]


def test_program_exits_with_failure_when_a_check_fails(spark, sf001):
    # the extracts are dirty (repeated deal ids among others), so some checks fail
    status = build.main(["--extracts", sf001, "--output", tempfile.mkdtemp(prefix="build-cli-")])
    assert status == 1


def test_report_flags_dirty_staged_ids(spark, sf001):
    _, report = build.build_marts(spark, sf001, tempfile.mkdtemp(prefix="build-report-"))
    row = report.filter((F.col("model") == "stg_opportunities") & (F.col("check_name") == "unique")).first()
    assert row["failures"] > 0 and row["passed"] is False
