"""Streaming jobs resume from their checkpoint and equal the batch results.

The change feed is cut into files by arrival order; the stream reads one
file per micro-batch, is stopped after half of them and restarted with the
rest, so redeliveries and late changes cross batch and restart boundaries.
"""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from dealflow.operators import changes
from dealflow.sources.extracts import CrmExtracts
from dealflow.sources.versioned import DealStateStore, VersionedTable
from dealflow.streaming import feeds
from tests.compare import rows_of_spark

PARTS = 6


@pytest.fixture(scope="module")
def feed(spark, sf001):
    updates = CrmExtracts(spark, sf001).opportunity_updates
    arrival = updates.withColumn("_part", F.ntile(PARTS).over(Window.orderBy("loaded_at", "change_id")))
    chunks = [arrival.filter(F.col("_part") == i + 1).drop("_part").cache() for i in range(PARTS)]
    return updates, chunks


def _write_parts(chunks, folder):
    for chunk in chunks:
        chunk.coalesce(1).write.mode("append").parquet(folder)


def _multiset(df):
    return Counter(rows_of_spark(df))


def test_deal_state_resumes_and_matches_batch(spark, feed):
    updates, chunks = feed
    root = tempfile.mkdtemp(prefix="feed-state-")
    inbox = os.path.join(root, "inbox")
    store = DealStateStore(spark, os.path.join(root, "state"))
    bookings = VersionedTable(spark, os.path.join(root, "bookings"))

    def refresh(change):
        bookings.write(changes.daily_bookings(change.current), change.version)

    checkpoint = os.path.join(root, "checkpoint")
    _write_parts(chunks[: PARTS // 2], inbox)
    feeds.maintain_deal_state(feeds.read_change_stream(spark, inbox, max_files_per_trigger=1), store, checkpoint, [refresh])
    _write_parts(chunks[PARTS // 2 :], inbox)
    feeds.maintain_deal_state(feeds.read_change_stream(spark, inbox, max_files_per_trigger=1), store, checkpoint, [refresh])

    assert store.latest_version() == PARTS - 1
    assert _multiset(store.current()) == _multiset(changes.current_deals(updates))
    assert _multiset(bookings.read()) == _multiset(changes.daily_bookings(changes.current_deals(updates)))


def test_replayed_batch_is_not_applied_twice(spark, feed):
    updates, chunks = feed
    store = DealStateStore(spark, tempfile.mkdtemp(prefix="feed-replay-"))
    store.merge(chunks[0], 0)
    store.merge(chunks[1], 1)
    store.merge(chunks[1], 1)
    for i, chunk in enumerate(chunks[2:], start=2):
        store.merge(chunk, i)
    assert _multiset(store.current()) == _multiset(changes.current_deals(updates))


def test_change_counts_resume_and_dedupe(spark, feed):
    updates, chunks = feed
    root = tempfile.mkdtemp(prefix="feed-counts-")
    inbox = os.path.join(root, "inbox")
    output = VersionedTable(spark, os.path.join(root, "out"))
    checkpoint = os.path.join(root, "checkpoint")
    _write_parts(chunks[: PARTS // 2], inbox)
    feeds.run_change_counts(feeds.read_change_stream(spark, inbox, max_files_per_trigger=1), output, checkpoint)
    _write_parts(chunks[PARTS // 2 :], inbox)
    feeds.run_change_counts(feeds.read_change_stream(spark, inbox, max_files_per_trigger=1), output, checkpoint)
    assert _multiset(output.read()) == _multiset(changes.change_counts(updates))


def test_changes_count_however_late_they_arrive(spark):
    # Made-up changes: one dated in the future, then one of years before, then both again.
    root = tempfile.mkdtemp(prefix="feed-late-")
    output = VersionedTable(spark, os.path.join(root, "out"))
    days = [(1, "2090-01-01"), (2, "2023-05-05"), (1, "2090-01-01"), (2, "2023-05-05"), (3, "2023-05-05")]
    for change, day in days:
        row = spark.sql(f"select {change}L change_id, 'd' opportunity_id, 'update' change_type, timestamp '{day}' changed_at")
        row.write.mode("append").parquet(os.path.join(root, "inbox"))
        feeds.run_change_counts(feeds.read_change_stream(spark, os.path.join(root, "inbox")), output, os.path.join(root, "checkpoint"))
    assert {str(x.change_date): x.changes for x in output.read().collect()} == {"2090-01-01": 1, "2023-05-05": 2}


def test_state_store_refuses_another_bucket_count(spark, feed):
    _, chunks = feed
    root = tempfile.mkdtemp(prefix="feed-buckets-")
    DealStateStore(spark, root, buckets=8).merge(chunks[0], 0)
    with pytest.raises(ValueError):
        DealStateStore(spark, root, buckets=16).merge(chunks[1], 1)


def test_command_line_runs_state_and_counts(spark, sf001):
    from dealflow.streaming import run

    out = tempfile.mkdtemp(prefix="cli-")
    run.main(
        [
            "state",
            "--feed", sf001,
            "--files", "opportunity_updates.parquet",
            "--output", os.path.join(out, "live"),
            "--checkpoint", os.path.join(out, "ck-live"),
            "--extracts", sf001,
            "--refresh", "bookings", "scores",
        ]
    )
    updates = CrmExtracts(spark, sf001).opportunity_updates
    bookings = VersionedTable(spark, os.path.join(out, "live", "bookings")).read()
    assert _multiset(bookings) == _multiset(changes.daily_bookings(changes.current_deals(updates)))
    assert VersionedTable(spark, os.path.join(out, "live", "scores", "scores")).read().count() > 0
    run.main(["counts", "--feed", sf001, "--files", "opportunity_updates.parquet", "--output", os.path.join(out, "counts"), "--checkpoint", os.path.join(out, "ck-counts")])
    assert _multiset(VersionedTable(spark, os.path.join(out, "counts")).read()) == _multiset(changes.change_counts(updates))


def test_repeated_job_call_resumes_instead_of_starting_over(spark, sf001):
    from dealflow.plans import queries

    first = _multiset(queries.upsert_deal_changes(spark, sf001))
    again = _multiset(queries.upsert_deal_changes(spark, sf001))
    assert first == again
    history_first = _multiset(queries.deal_history_snapshot(spark, sf001))
    assert _multiset(queries.deal_history_snapshot(spark, sf001)) == history_first


def test_state_before_a_batch_stays_readable(spark, feed):
    from functools import reduce

    _, chunks = feed
    store = DealStateStore(spark, tempfile.mkdtemp(prefix="feed-before-"), buckets=8)
    for i, chunk in enumerate(chunks[:3]):
        store.merge(chunk, i)
    earlier = reduce(lambda a, b: a.unionByName(b), chunks[:2])
    live = store.read_before(2).filter(F.col("change_type") != "delete").select(*changes.STATE_COLUMNS)
    assert _multiset(live) == _multiset(changes.current_deals(earlier))
