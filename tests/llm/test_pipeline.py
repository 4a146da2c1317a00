"""The corpus pipeline from documents to packed sequences; the extra documents are made up for the test."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from dealflow.llm.tables import shared_path


@pytest.fixture(scope="module")
def folder(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{source}/documents.parquet")
    copies = docs.where("doc_id < 50").withColumn("doc_id", F.col("doc_id") + 1_000_000)
    noise = spark.createDataFrame([(2_000_000, "%# @! ZQ " * 60, "en", "web", 540), (2_000_001, None, None, None, None)], docs.schema)
    path = shared_path(spark, "test-corpus")
    docs.union(copies).union(noise).withColumn("size", F.lit("clash")).write.parquet(f"{path}/documents.parquet")
    spark.read.parquet(f"{source}/labels.parquet").write.parquet(f"{path}/labels.parquet")
    return path


def test_each_stage_works_on_what_the_one_before_kept(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        path = shared_path(spark, "test-stage")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        kept[name] = {x[0] for x in docs.select("doc_id").collect()}
        assert name == "packing" or docs.columns == columns
    good = {x[0] for x in labels.where("quality = 1 and toxic = 0").select("doc_id").collect()}
    toxic = {x[0] for x in labels.where("toxic = 1").select("doc_id").collect()}
    assert len(kept["toxicity"] & toxic) <= 0.5 * len(toxic)  # fifty examples teach only the commonest insults
    assert len(kept["quality"] & good) >= 0.97 * len(good)
    assert 2_000_000 not in kept["quality"]
    assert not any(k + 1_000_000 in kept["near duplicates"] and k in kept["near duplicates"] for k in range(50))
    assert kept["packing"] == kept["source mix"] <= kept["near duplicates"] < kept["quality"] < kept["toxicity"]
    pieces = docs.toPandas()
    assert pieces.groupby("sequence_id").length.sum().max() <= 2048 and np.all(pieces.length > 0)


def test_stages_send_long_documents_in_short_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.record_batch([pa.array([batch.nbytes])], ["size"])

    docs = spark.range(30).coalesce(1).selectExpr("repeat('made up ', 100000) text")
    before = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    try:
        found = corpus_pipeline.in_short_batches(lambda spark, docs, folder: docs.mapInArrow(sizes, "size long"))(spark, docs, "")
        found = [x.size for x in found.collect()]
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", before)
    assert sum(found) >= 24_000_000 and max(found) < 8_000_000
