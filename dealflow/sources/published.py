"""Tables published under a lasting name.

A name always shows the last complete build.  Each build is written to a folder
of its own; then the name, a view in the session's catalog, switches to it in one
step, and earlier builds are emptied.  A run that stops midway leaves the name as
it was.  With a lasting catalog (such as a Hive metastore) the name works in every
session; without one, ``show`` brings it back from the folder.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.sources.storage import join_path, run_concurrently
from dealflow.sources.versioned import VersionedTable


def show(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Point the name at its last complete build under ``root`` and return its rows."""
    builds = VersionedTable(spark, join_path(root, name))
    version = builds.latest_version()
    if version is None:
        raise LookupError(f"{name} has never been published under {root}")
    place = builds.path(version).replace("`", "``")
    spark.sql(f"create or replace view `{name}` as select * from parquet.`{place}`")
    return spark.table(name)


def _empty_earlier_builds(builds: VersionedTable, version: int) -> None:
    """Leave no rows in the builds before ``version``, the oldest first, so that a later run can go on if this one stops."""
    full = []
    for earlier in range(version - 1, -1, -1):
        rows = builds.spark.read.parquet(builds.path(earlier))
        if rows.isEmpty():
            break
        full.append((earlier, rows.schema))
    for earlier, schema in reversed(full):
        builds.spark.createDataFrame([], schema).write.mode("overwrite").parquet(builds.path(earlier))


def publish(rows: DataFrame, root: str, name: str) -> DataFrame:
    """Make ``rows`` what ``name`` shows, all at once; return them as read by that name."""
    spark = rows.sparkSession
    builds = VersionedTable(spark, join_path(root, name))
    last = builds.latest_version()
    version = 0 if last is None else last + 1
    builds.write(rows, version)
    shown = show(spark, root, name)
    _empty_earlier_builds(builds, version)
    return shown


def publish_marts(builders: Mapping[str, Callable[[], DataFrame]], root: str) -> None:
    """Build and publish several marts side by side."""
    run_concurrently({name: (lambda name=name, build=build: publish(build(), root, name)) for name, build in builders.items()})


def publication_report(spark: SparkSession, root: str, names: list[str]) -> DataFrame:
    """Per name: the rows that it shows, and the rows in all files that are kept for it."""
    parts = []
    for name in names:
        kept = spark.read.option("recursiveFileLookup", True).parquet(join_path(root, name))
        shown, stored = (df.agg(F.count("*").alias(column)) for df, column in ((spark.table(name), "row_count"), (kept, "stored_rows")))
        parts.append(shown.join(stored).select(F.lit(name).alias("mart"), "row_count", "stored_rows"))  # one row each
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report
