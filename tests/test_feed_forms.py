"""A change feed may be one file or a folder; ranks hold whatever Spark reuses; missing columns are noticed."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from dealflow.operators.ranking import rank_by
from dealflow.plans import queries
from dealflow.sources.extracts import read_table


@pytest.fixture
def folder_feed(spark, sf0001, tmp_path):
    spark.read.parquet(f"{sf0001}/opportunity_updates.parquet").repartition(5).write.parquet(f"{tmp_path}/opportunity_updates.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("job", [queries.upsert_deal_changes, queries.streaming_change_counts])
def test_folder_gives_the_same_as_one_file(spark, sf0001, folder_feed, job):
    one, many = job(spark, sf0001), job(spark, folder_feed)
    assert one.count() > 0
    assert one.exceptAll(many).isEmpty() and many.exceptAll(one).isEmpty()


def test_missing_feed_is_an_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        queries.upsert_deal_changes(spark, str(tmp_path))


def test_missing_column_is_an_error(spark, sf0001, tmp_path):
    spark.read.parquet(f"{sf0001}/opportunities.parquet").drop("close_value").write.parquet(f"{tmp_path}/opportunities.parquet")
    with pytest.raises(ValueError, match="close_value"):
        read_table(spark, str(tmp_path), "opportunities")


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_ranks_do_not_depend_on_shuffle_reuse(spark, reuse):
    rows = spark.range(120_000).select("id", (F.xxhash64("id") % 1_000_000_007).cast("double").alias("v"), F.lit(1).alias("w"))
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        wrong = rank_by(rows, "v").withColumn("want", F.rank().over(Window.orderBy(F.desc("v")))).where("rank <> want")
        assert wrong.isEmpty()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
