"""Landing raw extracts, storing marts and exposing relations to SQL.

Row counts reported by these functions are computed by reading the stored
data back with Spark, so they describe what a downstream reader will see.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.sources.extracts import CrmExtracts
from dealflow.sources.published import publish
from dealflow.sources.storage import cut_lineage, join_path, run_concurrently

RAW_TABLES = ("opportunities", "accounts", "sales_teams", "products")


def row_counts(frames: Mapping[str, DataFrame], label: str) -> DataFrame:
    """One row per frame: its name and row count, computed in one Spark job."""
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(F.lit(name).alias(label), "row_count") for name, df in frames.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def land_table(df: DataFrame, root: str, name: str) -> DataFrame:
    """Make ``df`` the whole content of folder ``<root>/<name>``; return the stored rows.

    The rows are computed in full before the folder's previous content goes,
    so a job that fails on the way leaves that content as it was.
    """
    path = join_path(root, name)
    cut_lineage(df).write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def load_crm_extracts(extracts: CrmExtracts, root: str) -> DataFrame:
    """Land the four raw extracts with their declared types as ``raw_<table>``; one row per table with rows landed.

    Nothing is trimmed, filtered or de-duplicated.  A stored value that does
    not fit its declared type fails the read, and so the run.
    """
    landed = run_concurrently({name: (lambda name=name: publish(extracts.read(name), root, f"raw_{name}")) for name in RAW_TABLES})
    return row_counts({name: landed[name] for name in RAW_TABLES}, "table_name")


def load_data_dictionary(extracts: CrmExtracts, root: str) -> DataFrame:
    """Land the glossary as stored (types from the file) and return the landed rows."""
    return publish(extracts.data_dictionary(), root, "raw_data_dictionary")


def write_marts(marts: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Write each mart to its own folder, replacing any previous copy; one row per mart read back."""
    stored = run_concurrently({name: (lambda name=name, df=df: land_table(df, root, name)) for name, df in marts.items()})
    return row_counts(stored, "mart")


def register_views(spark: SparkSession, relations: Mapping[str, DataFrame]) -> DataFrame:
    """Expose relations to SQL under their model names; one row per view with its full-scan row count."""
    for name, df in relations.items():
        df.createOrReplaceTempView(name)
    return row_counts({name: spark.table(name) for name in relations}, "view_name")
