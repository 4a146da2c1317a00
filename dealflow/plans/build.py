"""Rebuild every CRM output from the raw extracts, then run the data checks.

Run as a program::

    python -m dealflow.plans.build --extracts /data/crm --output /warehouse/crm [--as-of 2026-01-01]

Steps: stage the four extracts, enrich the deals, expose the six staging
and intermediate relations as SQL views, store the four marts (built
concurrently) and the quality report as tables, and return one row per
output with its row count.  Each consumer of the enriched deals re-derives
them from a column-pruned scan with broadcast dimension joins, which at
scale costs less than writing a full copy of the enriched fact.  Every stored
table is published under its name, which shows the previous build until the new
one is complete, so a run that is stopped and started again ends with exactly one
clean run's outputs.  The program exits with status 1 when
any check fails.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.functions.rules import DEFAULT_AS_OF, DEFAULT_RULES, Rules
from dealflow.operators import cohorts, funnel, quality, reps, scoring
from dealflow.plans.model import CrmModel
from dealflow.sources.published import publish
from dealflow.sources.sinks import register_views, row_counts
from dealflow.sources.storage import run_concurrently


def mart_builders(model: CrmModel) -> dict[str, Callable[[], DataFrame]]:
    """A function per mart that builds it over the model (the rep mart stores its small rep table while building)."""
    return {
        "mart_funnel_analysis": lambda: funnel.funnel_analysis(model.int_stage_transitions),
        "mart_rep_performance": lambda: reps.rep_performance(model.int_deals_enriched, model.as_of, model.rules),
        "mart_deal_scoring": lambda: scoring.deal_scoring(model.int_deals_enriched, model.broadcastable["products"], model.rules, ordered=False),
        "mart_cohort_analysis": lambda: cohorts.cohort_analysis(model.cohort_counts, ordered=False),
    }


def compute_marts(model: CrmModel) -> dict[str, DataFrame]:
    """The four marts as DataFrames over the model."""
    return {name: build() for name, build in mart_builders(model).items()}


def build_marts(
    spark: SparkSession,
    extracts_root: str,
    output_root: str,
    as_of=DEFAULT_AS_OF,
    rules: Rules = DEFAULT_RULES,
) -> tuple[DataFrame, DataFrame]:
    """Rebuild all outputs; return (row counts per output, quality report)."""
    model = CrmModel.from_folder(spark, extracts_root, as_of=as_of, rules=rules)
    relations = model.relations()
    register_views(spark, relations)
    stored = run_concurrently(
        {name: (lambda build=build, name=name: publish(build(), output_root, name)) for name, build in mart_builders(model).items()}
    )
    report = publish(quality.quality_report({**relations, **stored}), output_root, "quality_report")
    outputs = {**relations, **stored, "quality_report": report}
    return row_counts(outputs, "relation"), report


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--extracts", required=True, help="folder holding the raw extract tables")
    parser.add_argument("--output", required=True, help="folder for the marts and the quality report")
    parser.add_argument("--as-of", default=str(DEFAULT_AS_OF), help="run date for ages and tenure (yyyy-mm-dd)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("dealflow-build").getOrCreate()
    counts, report = build_marts(spark, args.extracts, args.output, args.as_of)
    counts.show(truncate=False)
    failed = report.filter(~F.col("passed"))
    failed.show(truncate=False)
    return 1 if failed.limit(1).count() else 0


if __name__ == "__main__":
    sys.exit(main())
