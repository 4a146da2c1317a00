"""Tables that are replaced atomically and kept as numbered versions.

Each write goes to a new folder ``<root>/v=<version>``; only after the Spark
write job has committed is the version appended to ``<root>/_commits``.
Readers take the highest committed version, so they never see a partial
write, and a job that is stopped and rerun simply rewrites its version.
Old versions stay until an operator removes them.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealflow.operators import changes
from dealflow.sources.storage import join_path

_COMMIT_SCHEMA = T.StructType([T.StructField("version", T.LongType(), False)])


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, version: int) -> str:
        return join_path(self.root, f"v={version:012d}")

    @property
    def commits(self) -> str:
        return join_path(self.root, "_commits")

    def write(self, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").parquet(self.path(version))
        self.spark.createDataFrame([(int(version),)], _COMMIT_SCHEMA).write.mode("append").parquet(self.commits)

    def latest_version(self) -> int | None:
        try:
            row = self.spark.read.parquet(self.commits).agg(F.max("version").alias("v")).first()
        except AnalysisException:
            return None
        return None if row is None else row["v"]

    def read(self) -> DataFrame | None:
        version = self.latest_version()
        return None if version is None else self.spark.read.parquet(self.path(version))

    def read_before(self, version: int) -> DataFrame | None:
        """The newest committed version older than ``version``."""
        try:
            row = self.spark.read.parquet(self.commits).filter(F.col("version") < version).agg(F.max("version").alias("v")).first()
        except AnalysisException:
            return None
        return None if row is None or row["v"] is None else self.spark.read.parquet(self.path(row["v"]))


class DealStateStore:
    """Current state of every deal, merged from batches of the change feed.

    The stored table keeps, per deal, its last change by ``(changed_at,
    change_id)`` including deletes (tombstones), so a late change older than
    the stored one never overwrites it and a deleted deal stays deleted.

    Deals are spread over ``buckets`` by a hash of their id.  A batch rewrites
    only the buckets it touches, into ``<root>/data/v=<version>/bucket=<b>``,
    and then commits a manifest version (one row per bucket: the version
    holding its newest data).  Readers follow the manifest, so they see whole
    batches only, and the state before any batch stays readable.  Merging is
    idempotent: replaying a batch yields the same state.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 64):
        self.spark = spark
        self.root = root
        self.buckets = buckets
        self.manifest = VersionedTable(spark, join_path(root, "manifest"))

    def _bucket(self):
        return F.pmod(F.xxhash64(F.col("opportunity_id")), F.lit(self.buckets)).cast("int")

    def _data(self, version: int) -> str:
        return join_path(self.root, "data", f"v={version:012d}")

    def _state(self, manifest: DataFrame | None) -> DataFrame | None:
        if manifest is None:
            return None
        paths = [join_path(self._data(r["version"]), f"bucket={r['bucket']}") for r in manifest.collect()]
        return self.spark.read.parquet(*paths) if paths else None

    def latest_version(self) -> int | None:
        return self.manifest.latest_version()

    def read(self) -> DataFrame | None:
        return self._state(self.manifest.read())

    def read_before(self, version: int) -> DataFrame | None:
        return self._state(self.manifest.read_before(version))

    def merge(self, batch: DataFrame, version: int) -> DataFrame:
        incoming = changes.latest_changes(batch).withColumn("bucket", self._bucket())
        touched = [r["bucket"] for r in incoming.select("bucket").distinct().collect()]
        before = self.manifest.read_before(version)
        listed = [] if before is None else before.collect()
        if any(r["buckets"] != self.buckets for r in listed):
            raise ValueError(f"state at {self.root} uses another bucket count than {self.buckets}")
        holders = {r["bucket"]: r["version"] for r in listed}
        paths = [join_path(self._data(holders[b]), f"bucket={b}") for b in touched if b in holders]
        combined = incoming.drop("bucket")
        if paths:
            combined = self.spark.read.parquet(*paths).unionByName(combined)
        merged = changes.latest_changes(combined).withColumn("bucket", self._bucket())
        merged.write.mode("overwrite").partitionBy("bucket").parquet(self._data(version))
        holders.update({b: version for b in touched})
        rows = [(b, v, self.buckets) for b, v in sorted(holders.items())]
        self.manifest.write(self.spark.createDataFrame(rows, "bucket int, version long, buckets int"), version)
        return self.read()

    def current(self) -> DataFrame | None:
        stored = self.read()
        if stored is None:
            return None
        return stored.filter(F.col("change_type") != F.lit(changes.DELETE)).select(*changes.STATE_COLUMNS)
