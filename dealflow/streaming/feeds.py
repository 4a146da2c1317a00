"""Structured Streaming jobs over the deal change feed.

* ``change_counts``: changes per UTC day and change type.  The stream remembers
  every ``change_id``, so a redelivery never counts twice and a change counts in
  its own day however late it arrives.  That memory grows with the feed and is
  spread over the shuffle partitions; keep it on disk with the RocksDB state
  store.  The aggregate (one row per day and type) is written in full each
  micro-batch.
* ``maintain_deal_state``: merges each micro-batch into a ``DealStateStore``
  and then runs the given refresh steps on the new state (daily bookings,
  open-deal scores, marts).  Every output is a numbered version written by
  batch id, so a restarted query replays its last batch into the same
  version and nothing is lost or applied twice.
* ``for_each_batch``: the plain form, running steps on each micro-batch of
  changes (used for the deal history, which needs no current-state table).

All read the feed folder (optionally with a file-name filter) and take their progress
from a checkpoint folder, which on a cluster must be shared storage.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.functions import schemas
from dealflow.functions.columns import utc_date
from dealflow.sources.storage import join_path
from dealflow.sources.versioned import DealStateStore, VersionedTable


@dataclass(frozen=True)
class StateChange:
    """What one micro-batch did to the deal state."""

    version: int
    batch: DataFrame
    previous: DataFrame | None
    current: DataFrame


RefreshStep = Callable[[StateChange], None]


def read_change_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The change feed as a stream of Parquet files arriving in ``folder``."""
    reader = spark.readStream.schema(schemas.OPPORTUNITY_UPDATES)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _feed_status(spark: SparkSession, path: str):
    """What the file system tells about the feed; a missing feed is an error."""
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(location):
        raise FileNotFoundError(f"no change feed at {path}")
    return files.getFileStatus(location)


def read_change_table(spark: SparkSession, path: str) -> DataFrame:
    """The change feed as a stream, stored as one Parquet file or as a folder of part files.

    A missing feed raises an error when the stream is defined.
    """
    if _feed_status(spark, path).isDirectory():
        return read_change_stream(spark, path)
    folder, name = path.rsplit("/", 1)
    return read_change_stream(spark, folder, name)


def feed_version(spark: SparkSession, path: str) -> str:
    """A text that changes if a feed stored as one file is replaced; streams remember files by name alone.

    A feed stored as a folder only gains files and has one version.
    """
    status = _feed_status(spark, path)
    return "parts" if status.isDirectory() else f"{status.getModificationTime()}-{status.getLen()}"


def change_counts(stream: DataFrame) -> DataFrame:
    """Distinct changes per UTC day and change type, as a streaming aggregate."""
    unique = stream.select("change_id", "changed_at", "change_type").dropDuplicates(["change_id"])
    return unique.groupBy(utc_date("changed_at").alias("change_date"), "change_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("changes")
    )


def _run(writer, checkpoint: str, available_now: bool, processing_time: str | None):
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_change_counts(
    stream: DataFrame,
    output: VersionedTable,
    checkpoint: str,
    *,
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Start the change-count stream; each micro-batch stores the full count table as a version."""
    counts = change_counts(stream)

    def store(batch: DataFrame, batch_id: int) -> None:
        output.write(batch, batch_id)

    query = _run(counts.writeStream.outputMode("complete").foreachBatch(store), checkpoint, available_now, processing_time)
    if available_now:
        query.awaitTermination()
    return query


def for_each_batch(
    stream: DataFrame,
    checkpoint: str,
    steps: Sequence[Callable[[DataFrame, int], None]],
    *,
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Run ``steps(batch, batch_id)`` on every micro-batch of ``stream``."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        for step in steps:
            step(batch, batch_id)

    query = _run(stream.writeStream.foreachBatch(apply), checkpoint, available_now, processing_time)
    if available_now:
        query.awaitTermination()
    return query


def maintain_deal_state(
    stream: DataFrame,
    store: DealStateStore,
    checkpoint: str,
    refresh: Sequence[RefreshStep] = (),
    *,
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Merge every micro-batch into ``store``, then run ``refresh`` steps on the new state."""

    def live(stored: DataFrame | None) -> DataFrame | None:
        return None if stored is None else stored.filter(F.col("change_type") != F.lit("delete"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        state = store.merge(batch, batch_id)
        change = StateChange(batch_id, batch, live(store.read_before(batch_id)), live(state))
        for step in refresh:
            step(change)

    query = _run(stream.writeStream.foreachBatch(apply), checkpoint, available_now, processing_time)
    if available_now:
        query.awaitTermination()
    return query


def stream_folders(root: str) -> dict[str, str]:
    """Standard layout of one streaming job's folders under ``root``."""
    return {name: join_path(root, name) for name in ("checkpoint", "state", "output")}
