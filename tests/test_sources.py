"""Sources and sinks: CSV round trips, type failures, landing and versioned replacement."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dealflow.sources import extracts, sinks
from dealflow.sources.extracts import CrmExtracts
from dealflow.sources.versioned import VersionedTable


def _multiset(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("table", ["opportunities", "accounts", "sales_teams", "products"])
def test_typed_csv_round_trip(spark, sf001, table):
    original = CrmExtracts(spark, sf001).read(table)
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, f"{table}.csv")
    original.write.option("header", True).option("escape", '"').option("emptyValue", "").option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    back = extracts.read_typed_csv(spark, path, table)
    normalize = [F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c) for c, t in original.dtypes]
    assert _multiset(back.select(*normalize)) == _multiset(original.select(*normalize))


def test_malformed_csv_value_fails(spark):
    folder = tempfile.mkdtemp(prefix="csv-bad-")
    path = os.path.join(folder, "products.csv")
    with open(path, "w") as fh:
        fh.write("product,series,sales_price\r\nWidget,W,12.5\r\nGadget,G,not-a-number\r\n")
    with pytest.raises(Exception):
        extracts.read_typed_csv(spark, path, "products").collect()


def test_inferred_csv_keeps_doubled_quotes(spark):
    folder = tempfile.mkdtemp(prefix="csv-dict-")
    path = os.path.join(folder, "data_dictionary.csv")
    with open(path, "w") as fh:
        fh.write('table_name,field,description\r\ndeals,engage_date,"Day the deal reached ""Engaging"""\r\ndeals,owner,Owning rep \r\n')
    rows = {r["field"]: r["description"] for r in extracts.read_inferred_csv(spark, path).collect()}
    assert rows == {"engage_date": 'Day the deal reached "Engaging"', "owner": "Owning rep "}


def test_landing_replaces_and_counts(spark, sf001):
    root = tempfile.mkdtemp(prefix="landing-")
    raw = CrmExtracts(spark, sf001)
    first = {r["table_name"]: r["row_count"] for r in sinks.load_crm_extracts(raw, root).collect()}
    second = {r["table_name"]: r["row_count"] for r in sinks.load_crm_extracts(raw, root).collect()}
    assert first == second
    assert first["opportunities"] == raw.opportunities.count()


def test_stored_folder_holds_the_last_complete_build_alone(spark):
    root = tempfile.mkdtemp(prefix="builds-")
    stored = lambda: _multiset(spark.read.parquet(os.path.join(root, "mart_a")))
    sinks.land_table(spark.range(4), root, "mart_a")
    sinks.land_table(spark.range(2), root, "mart_a")
    assert stored() == _multiset(spark.range(2))
    with pytest.raises(Exception, match="stopped on the way"):
        sinks.land_table(spark.range(3).select(F.raise_error(F.lit("stopped on the way")).cast("long").alias("id")), root, "mart_a")
    assert stored() == _multiset(spark.range(2))


def test_versioned_table_reads_latest_complete_version(spark):
    table = VersionedTable(spark, tempfile.mkdtemp(prefix="versions-"))
    assert table.read() is None
    table.write(spark.range(3), 0)
    table.write(spark.range(5), 1)
    table.write(spark.range(5), 1)
    assert table.read().count() == 5
    assert table.read_before(1).count() == 3


def test_write_marts_overwrites(spark):
    root = tempfile.mkdtemp(prefix="marts-")
    sinks.write_marts({"mart_a": spark.range(4)}, root)
    counts = {r["mart"]: r["row_count"] for r in sinks.write_marts({"mart_a": spark.range(2)}, root).collect()}
    assert counts == {"mart_a": 2}
