"""Publishing under lasting names."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from dealflow.sources import published


def test_a_name_shows_the_last_complete_build(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="published-")
    shown = lambda: sorted(x.id for x in spark.table("test_mart").collect())
    for rows in (5, 3):
        published.publish(spark.range(rows), root, "test_mart")
        assert shown() == list(range(rows))
    with pytest.raises(Exception, match="midway"):
        published.publish(spark.range(9).select(F.when(F.col("id") == 8, F.raise_error(F.lit("midway"))).otherwise(F.col("id")).cast("long").alias("id")), root, "test_mart")
    assert shown() == [0, 1, 2]

    # Stopped after the switch: the new build is shown, and the next run removes all earlier ones.
    with monkeypatch.context() as patch:
        patch.setattr(published, "_empty_earlier_builds", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            published.publish(spark.range(4), root, "test_mart")
    assert shown() == [0, 1, 2, 3]
    published.publish(spark.range(2), root, "test_mart")
    assert [tuple(x) for x in published.publication_report(spark, root, ["test_mart"]).collect()] == [("test_mart", 2, 2)]

    spark.sql("drop view test_mart")
    assert published.show(spark, root, "test_mart").count() == 2
    with pytest.raises(LookupError):
        published.show(spark, root, "never_published")
