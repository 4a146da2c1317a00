"""Readers for the raw CRM extracts.

Extracts live in one folder, one table per ``<name>.parquet`` (file or
folder) or ``<name>.csv``.  Reads are lazy scans with declared schemas, so
Catalyst prunes columns and pushes filters into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from dealflow.functions import schemas


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(root, f"{name}.{fmt}")


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one extract with its declared schema.

    A declared column that a Parquet table lacks fails the read, and so do
    columns whose stored type does not fit the declared type; CSV is read in FAILFAST mode, so a malformed value fails the run
    instead of silently becoming null.
    """
    schema = schemas.ALL_SCHEMAS[name]
    path = table_path(root, name, fmt)
    if fmt == "parquet":
        if missing := set(schema.names).difference(spark.read.parquet(path).columns):
            raise ValueError(f"{path} lacks the columns {', '.join(sorted(missing))}")
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        return read_typed_csv(spark, path, name)
    raise ValueError(f"unsupported extract format: {fmt}")


def read_typed_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Headed CSV with the declared column types; quotes are escaped by doubling."""
    return (
        spark.read.schema(schemas.ALL_SCHEMAS[table])
        .option("header", True)
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("dateFormat", "yyyy-MM-dd")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_inferred_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headed CSV with inferred types, keeping doubled quotes inside fields."""
    return (
        spark.read.option("header", True)
        .option("inferSchema", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


class CrmExtracts:
    """Lazy handles on the raw tables of one extract folder."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root
        self.fmt = fmt

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name, self.fmt)

    @property
    def opportunities(self) -> DataFrame:
        return self.read("opportunities")

    @property
    def accounts(self) -> DataFrame:
        return self.read("accounts")

    @property
    def sales_teams(self) -> DataFrame:
        return self.read("sales_teams")

    @property
    def products(self) -> DataFrame:
        return self.read("products")

    @property
    def opportunity_updates(self) -> DataFrame:
        return self.read("opportunity_updates")

    def stored_columns(self, name: str) -> list[str]:
        """Column names as stored in the extract file itself."""
        path = table_path(self.root, name, self.fmt)
        if self.fmt == "csv":
            return self.spark.read.option("header", True).csv(path).columns
        return self.spark.read.parquet(path).columns

    def data_dictionary(self) -> DataFrame:
        """The glossary with types taken from the file itself (no declared schema)."""
        path = table_path(self.root, "data_dictionary", self.fmt)
        if self.fmt == "csv":
            return read_inferred_csv(self.spark, path)
        return self.spark.read.parquet(path)
