"""Where jobs keep durable intermediate and output data.

Iterative jobs cut their lineage with reliable checkpoints, which Spark
writes under the session's ``spark.checkpoint.dir``: on a cluster that is a
shared folder every executor and a restarted driver can read.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, registered with the SparkContext.

    Reads ``spark.checkpoint.dir``.  Only a local-mode session without the
    setting gets a private temporary folder; a cluster session must name a
    shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running iterative jobs")
        configured = tempfile.mkdtemp(prefix="dealflow-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the reliable checkpoint folder and return it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as a table of its own in the checkpoint folder, so that Spark also knows its size."""
    path = join_path(checkpoint_root(df.sparkSession), f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_path(*parts: str) -> str:
    return os.path.join(*parts)


def run_concurrently(jobs: Mapping[str, Callable[[], object]], max_workers: int = 4) -> dict[str, object]:
    """Run independent Spark actions from a small thread pool; results by name.

    Spark schedules the jobs of all threads together, so stages of small or
    narrow jobs fill cores that one job alone would leave idle.
    """
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = {name: pool.submit(job) for name, job in jobs.items()}
        return {name: future.result() for name, future in futures.items()}
