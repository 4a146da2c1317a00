"""Data quality: declared checks, the quality report, referential integrity,
quarantine and de-duplication of raw deals.

A check returns its violations; an empty result passes.  The quality report
evaluates many checks per relation in one pass: null and accepted-value
checks of a relation share one aggregation, and each uniqueness check is one
keyed aggregation (partial counts per task, so a hot value costs no more
than any other).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealflow.functions.columns import trim_spaces
from dealflow.functions.rules import ACCEPTED_STAGES, DEAL_TIERS, LOST, SIZE_TIERS, WON
from dealflow.operators.enrich import sized

# ---------------------------------------------------------------- single checks


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is null, unchanged."""
    return df.filter(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values of ``column`` seen more than once, with their row counts."""
    g = df.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    return g.filter(F.col("n") > 1).select(F.col("value").cast("string").alias("value"), "n")


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Distinct non-null values outside ``values`` (exact text), with their row counts."""
    c = F.col(column)
    g = df.filter(c.isNotNull() & ~c.isin(*values)).groupBy(c.alias("value")).agg(F.count(F.lit(1)).alias("n"))
    return g.select(F.col("value").cast("string").alias("value"), "n")


def check_won_value_positive(staged: DataFrame) -> DataFrame:
    """Won deals booked at zero or less (a missing value was staged as 0 and fails too)."""
    return staged.filter(F.col("is_won") & (F.col("close_value") <= 0)).select("opportunity_id", "deal_stage", "close_value")


# ---------------------------------------------------------------- quality report


@dataclass(frozen=True)
class Check:
    model: str
    column: str
    kind: str  # not_null | unique | accepted_values | no_negative_deal_value
    values: tuple = ()


def declared_checks() -> list[Check]:
    """The 25 checks declared for the CRM models."""
    nn, uq, av = "not_null", "unique", "accepted_values"
    return [
        Check("stg_opportunities", "opportunity_id", nn),
        Check("stg_opportunities", "opportunity_id", uq),
        Check("stg_opportunities", "close_value", nn),
        Check("stg_opportunities", "deal_stage", av, ACCEPTED_STAGES),
        Check("stg_opportunities", "is_won", nn),
        Check("stg_opportunities", "is_closed", nn),
        Check("stg_opportunities", "close_value", "no_negative_deal_value"),
        Check("stg_accounts", "account", nn),
        Check("stg_accounts", "account_size_tier", av, SIZE_TIERS),
        Check("stg_sales_teams", "sales_agent", nn),
        Check("stg_sales_teams", "sales_agent", uq),
        Check("stg_products", "product", nn),
        Check("stg_products", "product", uq),
        Check("int_deals_enriched", "opportunity_id", nn),
        Check("int_deals_enriched", "opportunity_id", uq),
        Check("int_deals_enriched", "is_stalled", nn),
        Check("int_stage_transitions", "opportunity_id", nn),
        Check("int_stage_transitions", "opportunity_id", uq),
        Check("mart_funnel_analysis", "engage_cohort_month", nn),
        Check("mart_rep_performance", "sales_agent", nn),
        Check("mart_rep_performance", "sales_agent", uq),
        Check("mart_deal_scoring", "opportunity_id", nn),
        Check("mart_deal_scoring", "opportunity_id", uq),
        Check("mart_deal_scoring", "deal_tier", av, DEAL_TIERS),
        Check("mart_cohort_analysis", "engage_cohort_month", nn),
    ]


def _row_checks(model: str, df: DataFrame, checks: list[Check]) -> DataFrame:
    """All null, accepted-value and deal-value checks of one relation in one aggregation."""
    aggs = []
    for i, chk in enumerate(checks):
        c = F.col(chk.column)
        if chk.kind == "not_null":
            agg = F.count(F.when(c.isNull(), F.lit(1)))
        elif chk.kind == "accepted_values":
            agg = F.count_distinct(F.when(c.isNotNull() & ~c.isin(*chk.values), c))
        else:
            agg = F.count(F.when(F.col("is_won") & (c <= 0), F.lit(1)))
        aggs.append(agg.cast("bigint").alias(f"c{i}"))
    row = df.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(model).alias("model"), F.lit(chk.column).alias("column_name"), F.lit(chk.kind).alias("check_name"), F.col(f"c{i}").alias("failures"))
                for i, chk in enumerate(checks)
            ]
        )
    )
    return row.select(stacked.alias("r")).select("r.*")


def _unique_check(model: str, df: DataFrame, chk: Check) -> DataFrame:
    dupes = check_unique(df, chk.column).agg(F.count(F.lit(1)).cast("bigint").alias("failures"))
    return dupes.select(F.lit(model).alias("model"), F.lit(chk.column).alias("column_name"), F.lit("unique").alias("check_name"), "failures")


def quality_report(models: Mapping[str, DataFrame], checks: Iterable[Check] | None = None) -> DataFrame:
    """One row per check: model, column_name, check_name, failures, passed."""
    checks = list(checks) if checks is not None else declared_checks()
    parts: list[DataFrame] = []
    for model in dict.fromkeys(c.model for c in checks):
        df = models[model]
        mine = [c for c in checks if c.model == model]
        row_level = [c for c in mine if c.kind != "unique"]
        if row_level:
            parts.append(_row_checks(model, df, row_level))
        parts.extend(_unique_check(model, df, c) for c in mine if c.kind == "unique")
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.withColumn("passed", F.col("failures") == 0)


def failed_checks(report: DataFrame) -> DataFrame:
    return report.filter(~F.col("passed"))


# ---------------------------------------------------------------- integrity, dedupe, quarantine


def referential_integrity_report(deals: DataFrame, teams: DataFrame, accounts: DataFrame, products: DataFrame) -> DataFrame:
    """Non-null deal references with no exactly equal key in the cleaned dimension, with deal counts."""
    parts = []
    for dim_name, dim, key in (("sales_agent", teams, "sales_agent"), ("account", accounts, "account"), ("product", products, "product")):
        refs = deals.filter(F.col(dim_name).isNotNull()).groupBy(F.col(dim_name).alias("value")).agg(F.count("*").alias("deals"))
        keys = sized(dim.select(F.col(key).alias("value")).distinct())
        missing = refs.join(keys, on="value", how="left_anti")
        parts.append(missing.select(F.lit(dim_name).alias("dimension"), "value", "deals"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


RAW_DEAL_COLUMNS = ("opportunity_id", "sales_agent", "product", "account", "deal_stage", "engage_date", "close_date", "close_value")


def _conflicting_ids(distinct_rows: DataFrame) -> DataFrame:
    """Ids carried by two or more distinct rows."""
    g = distinct_rows.filter(F.col("opportunity_id").isNotNull()).groupBy("opportunity_id").agg(F.count(F.lit(1)).alias("_versions"))
    return g.filter(F.col("_versions") > 1).select("opportunity_id", F.lit(True).alias("conflicting"))


def dedupe_opportunities(raw: DataFrame) -> DataFrame:
    """One row per distinct raw deal row with its number of copies and a conflict flag."""
    rows = raw.groupBy(*RAW_DEAL_COLUMNS).agg(F.count(F.lit(1)).cast("bigint").alias("copies"))
    flagged = rows.join(_conflicting_ids(rows), on="opportunity_id", how="left")
    return flagged.select(*RAW_DEAL_COLUMNS, "copies", F.coalesce(F.col("conflicting"), F.lit(False)).alias("conflicting"))


QUARANTINE_REASONS = (
    "null_id",
    "conflicting_id",
    "unknown_stage",
    "won_value_not_positive",
    "closed_without_close_date",
    "close_before_engage",
)


def validate_opportunities(raw: DataFrame) -> DataFrame:
    """Distinct raw deal rows with ``reason``: the first failed rule, or null when clean."""
    rows = raw.select(*RAW_DEAL_COLUMNS).distinct()
    flagged = rows.join(_conflicting_ids(rows), on="opportunity_id", how="left")
    stage = trim_spaces("deal_stage")
    value = F.col("close_value")
    reason = (
        F.when(F.col("opportunity_id").isNull(), F.lit("null_id"))
        .when(F.coalesce(F.col("conflicting"), F.lit(False)), F.lit("conflicting_id"))
        .when(~F.coalesce(stage.isin(*ACCEPTED_STAGES), F.lit(False)), F.lit("unknown_stage"))
        .when((stage == F.lit(WON)) & (value.isNull() | (value <= 0)), F.lit("won_value_not_positive"))
        .when(stage.isin(WON, LOST) & F.col("close_date").isNull(), F.lit("closed_without_close_date"))
        .when(F.col("close_date") < F.col("engage_date"), F.lit("close_before_engage"))
    )
    return flagged.select(*RAW_DEAL_COLUMNS, reason.alias("reason"))


def quarantine_bad_opportunities(raw: DataFrame) -> DataFrame:
    """Distinct raw deal rows failing a rule, with the first failing rule as ``reason``."""
    return validate_opportunities(raw).filter(F.col("reason").isNotNull())


def clean_valid_opportunities(raw: DataFrame) -> DataFrame:
    """Distinct raw deal rows passing every rule."""
    return validate_opportunities(raw).filter(F.col("reason").isNull()).drop("reason")


def data_dictionary_coverage(spark: SparkSession, dictionary: DataFrame, columns: Mapping[str, Sequence[str]]) -> DataFrame:
    """(table, column) pairs present in the glossary, the raw schemas, or both.

    ``columns`` maps each raw table to its stored column names (schema
    metadata, a few dozen names).
    """
    schema_pairs = spark.createDataFrame(
        [(name, col) for name, cols in columns.items() for col in cols],
        T.StructType([T.StructField("table_name", T.StringType()), T.StructField("field", T.StringType())]),
    ).withColumn("in_schema", F.lit(True))
    documented = dictionary.select("table_name", "field").distinct().withColumn("in_dictionary", F.lit(True))
    joined = documented.join(schema_pairs, on=["table_name", "field"], how="full_outer")
    return joined.select(
        "table_name",
        "field",
        F.coalesce(F.col("in_dictionary"), F.lit(False)).alias("in_dictionary"),
        F.coalesce(F.col("in_schema"), F.lit(False)).alias("in_schema"),
    )
