"""From raw documents to packed training sequences, stage by stage.

Each stage reads all that the one before kept, and its result is stored before
the next one starts.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from dealflow.llm import kneser_ney, mixing, packing, simhash, toxicity
from dealflow.llm.tables import SHORT_BATCHES, shared_path


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that don't look toxic."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    return toxicity.without_toxic(docs, toxicity.learn(docs, labels))


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that read like those labelled as good."""
    trusted = spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1").select("doc_id")
    return kneser_ney.without_poor(docs, kneser_ney.fit_quality(docs, trusted))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: four-word shingles, four bits."""
    return simhash.without_near_duplicates(docs, width=4, radius=4)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that each source has its share of words."""
    return mixing.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents with their token ids, laid out in sequences of 2,048."""
    pieces = packing.pack_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return pieces.withColumnRenamed("id", "doc_id")


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_short_batches(stage: Stage) -> Stage:
    """The same stage, with documents sent to Python a few megabytes at a time, also when its result is written."""

    @wraps(stage)
    def with_settings(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        for name, value in SHORT_BATCHES.items():
            spark.conf.set(name, value)
        return stage(spark, docs, folder)

    return with_settings


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", in_short_batches(drop_toxic)),
    ("quality", in_short_batches(drop_poor)),
    ("near duplicates", in_short_batches(drop_copies)),
    ("source mix", in_short_batches(mix_sources)),
    ("packing", in_short_batches(pack)),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = shared_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
