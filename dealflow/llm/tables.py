"""Intermediate tables in the folder that all executors share, and documents with sure column names."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_path(spark: SparkSession, name: str) -> str:
    """A new path under ``spark.checkpoint.dir``; only a local session without that setting gets a temporary folder."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        folder = tempfile.mkdtemp(prefix="dealflow-llm-")
        spark.conf.set("spark.checkpoint.dir", folder)
    return f"{folder.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back, so that lost executors and later steps never recompute it."""
    path = shared_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Long documents go to Python in batches of so many bytes.  Spark's usual batches hold tens of megabytes, several times over, outside the heap.
SHORT_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


@contextmanager
def sparing(spark: SparkSession) -> Iterator[None]:
    """Queries in this block use short batches, and their shuffle files go when they end, not when the driver next collects its garbage."""
    settings = SHORT_BATCHES | {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def stored_lean(df: DataFrame, name: str) -> DataFrame:
    """Like ``stored``, with less memory and disk in use."""
    with sparing(df.sparkSession):
        return stored(df, name)


#: Most rows of a table that is sent to every executor.
BROADCAST_ROWS = 100_000


def with_lookup(df: DataFrame, small: DataFrame, on: str) -> DataFrame:
    """Left join on one column, nulls matching nulls; ``small`` is broadcast only if it has few rows."""
    small = small.withColumnRenamed(on, "_key")
    small = F.broadcast(small) if small.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else small
    return df.join(small, df[on].eqNullSafe(small["_key"]), "left").drop("_key")
