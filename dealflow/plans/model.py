"""The CRM model: raw extracts -> staged -> enriched -> stage transitions.

``CrmModel`` wires the operators together the way the marts consume them.
Every property is a lazy DataFrame; nothing runs until an action, and each
mart compiles into one Catalyst plan from the Parquet scans, so filters and
column pruning reach the readers.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from dealflow.functions.rules import DEFAULT_AS_OF, DEFAULT_RULES, Rules
from dealflow.operators import cohorts, enrich, staging
from dealflow.sources.extracts import CrmExtracts
from dealflow.sources.storage import cut_lineage


class CrmModel:
    def __init__(
        self,
        extracts: CrmExtracts,
        as_of: dt.date | str = DEFAULT_AS_OF,
        rules: Rules = DEFAULT_RULES,
    ):
        self.extracts = extracts
        self.as_of = as_of
        self.rules = rules

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES, fmt: str = "parquet") -> CrmModel:
        return cls(CrmExtracts(spark, root, fmt), as_of, rules)

    @property
    def spark(self) -> SparkSession:
        return self.extracts.spark

    # staging
    @property
    def stg_opportunities(self) -> DataFrame:
        return staging.stage_opportunities(self.extracts.opportunities)

    @property
    def stg_accounts(self) -> DataFrame:
        return staging.stage_accounts(self.extracts.accounts, self.rules)

    @property
    def stg_sales_teams(self) -> DataFrame:
        return staging.clean_sales_teams(self.extracts.sales_teams)

    @property
    def stg_products(self) -> DataFrame:
        return staging.clean_products(self.extracts.products)

    # intermediate
    @cached_property
    def broadcastable(self) -> dict[str, bool]:
        """Size verdict of the three dimensions, measured once per model in one job."""
        return enrich.measure_dimensions(
            {"sales_teams": self.stg_sales_teams, "accounts": self.stg_accounts, "products": self.stg_products}, self.rules
        )

    @cached_property
    def int_deals_enriched(self) -> DataFrame:
        return enrich.enrich_deals(
            self.stg_opportunities,
            self.stg_sales_teams,
            self.stg_accounts,
            self.stg_products,
            self.as_of,
            self.rules,
            self.broadcastable,
        )

    def materialize_enriched(self) -> None:
        """Write the enriched deals to the checkpoint folder once.

        Worth it for iterative readers (model fitting); for a few aggregations
        a column-pruned re-scan with broadcast joins is cheaper than a copy.
        """
        self.__dict__["int_deals_enriched"] = cut_lineage(self.int_deals_enriched)

    @property
    def int_stage_transitions(self) -> DataFrame:
        return enrich.stage_transitions(self.int_deals_enriched, self.rules)

    @property
    def deals_with_tenure(self) -> DataFrame:
        return cohorts.attach_rep_tenure(self.int_deals_enriched, self.as_of, self.rules)

    @property
    def cohort_counts(self) -> DataFrame:
        return cohorts.cohort_counts(self.int_deals_enriched, self.as_of, self.rules)

    def relations(self) -> dict[str, DataFrame]:
        """The six staging and intermediate relations by model name."""
        return {
            "stg_opportunities": self.stg_opportunities,
            "stg_accounts": self.stg_accounts,
            "stg_sales_teams": self.stg_sales_teams,
            "stg_products": self.stg_products,
            "int_deals_enriched": self.int_deals_enriched,
            "int_stage_transitions": self.int_stage_transitions,
        }
