"""Per-batch update folders and the tables read from them.

A maintained table is stored as one folder of rows per micro-batch,
``<root>/batch_id=<n>``. A batch writes only what it changed, and writing
batch ``n`` again replaces that folder, so a replayed batch leaves the same
files behind. Readers fold the folders into the current table:

* :meth:`UpdateLog.latest` keeps, per key, the row of the highest batch --
  for upserts whose rows carry the full new value of their key;
* :meth:`UpdateLog.folded` combines the rows of all batches per key with
  given aggregates -- for additive or monotone deltas (sums, maxima).

Both are ordinary aggregates with map-side partial aggregation, so reading
costs one shuffle of the changed rows, not a scan per key.

:meth:`UpdateLog.compact` folds all batches up to one into a base,
``<root>_base/upto=<n>``. The base counts once its write has committed; until then
readers use the one before and the batches. A batch that a base contains is neither
read nor written again, so replaying it changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catalogscope.plans.sinks import is_complete

BATCH = "batch_id"
_BASE = "upto="

#: Folders that this process has written, the only ones that compaction deletes.
_written: set[str] = set()


class UpdateLog:
    """Rows written per micro-batch under ``root``, with a fixed row schema.

    ``key`` and ``aggregates`` say how rows of several batches become one; without them,
    every row stays as it is.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: list[str] | None = None, aggregates: list[Column] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.key = key
        self.aggregates = aggregates or []

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Store ``df`` as the rows of ``batch_id``, replacing any earlier attempt, unless a base has them."""
        if batch_id <= self.compacted:
            return
        path = f"{self.root}/{BATCH}={batch_id}"
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(path)
        _written.add(path)

    def _names(self, folder: str) -> list[str]:
        """What lies in a folder, or nothing if it is missing."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []

    def _bases(self) -> list[int]:
        folder = f"{self.root}_base"
        found = [name for name in self._names(folder) if name.startswith(_BASE)]
        return sorted(int(name.removeprefix(_BASE)) for name in found if is_complete(self.spark, f"{folder}/{name}"))

    @property
    def compacted(self) -> int:
        """The last batch that the newest base contains, or -1."""
        return max(self._bases(), default=-1)

    def compact(self, upto: int) -> None:
        """Fold all batches up to ``upto``, which must be complete, into a new base, and release what it replaces.

        Of the replaced folders only those are deleted that this process has written. Others
        are no longer read and may be removed at any time.
        """
        old = self.compacted
        if upto <= old:
            return
        base = f"{self.root}_base/{_BASE}{upto}"
        # an attempt that was stopped before it committed is overwritten
        self.table(self.rows(before=upto + 1)).select(*self.schema.fieldNames()).write.mode("overwrite").parquet(base)
        _written.add(base)
        batches = [name for name in self._names(self.root) if name.startswith(f"{BATCH}=") and int(name.split("=")[1]) <= upto]
        for path in [f"{self.root}/{name}" for name in batches] + [f"{self.root}_base/{_BASE}{old}"]:
            if path in _written:
                folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
                folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
                _written.remove(path)

    def rows(self, before: int | None = None) -> DataFrame:
        """All stored rows with their ``batch_id``; only batches below ``before`` if given."""
        full = T.StructType([*self.schema.fields, T.StructField(BATCH, T.LongType())])
        base = self.compacted
        # batch folders are listed by name: between a base's commit and their deletion, both are there
        batches = any(name.startswith(f"{BATCH}=") for name in self._names(self.root))
        df = self.spark.read.schema(full).parquet(self.root).where(F.col(BATCH) > F.lit(base)) if batches else self.spark.createDataFrame([], full)
        if base >= 0:
            stored = self.spark.read.schema(self.schema).parquet(f"{self.root}_base/{_BASE}{base}")
            df = df.unionByName(stored.withColumn(BATCH, F.lit(base).cast("long")))
        if before is not None:
            df = df.where(F.col(BATCH) < F.lit(before))
        return df

    def latest(self, key: list[str]) -> DataFrame:
        """Per key, the row from the highest batch that wrote it."""
        values = [c for c in self.schema.fieldNames() if c not in key]
        newest = F.max_by(F.struct(*values), F.col(BATCH)).alias("v")
        return self.rows().groupBy(*key).agg(newest).select(*key, *[F.col(f"v.{c}").alias(c) for c in values])

    def folded(self, key: list[str], aggregates: list[Column]) -> DataFrame:
        """Per key, ``aggregates`` over the rows of every batch."""
        return self.rows().groupBy(*key).agg(*aggregates)

    def table(self, rows: DataFrame | None = None) -> DataFrame:
        """The current table: all rows, or the given ones, with those of each key made one."""
        rows = self.rows() if rows is None else rows
        return rows.drop(BATCH) if self.key is None else rows.groupBy(*self.key).agg(*self.aggregates)


SCHEMA = "_schema"


def remember_schema(spark: SparkSession, root: str, schema: T.StructType) -> None:
    """Store ``schema`` under ``root`` as an empty Parquet dataset, so readers know it before any batch."""
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(os.path.join(root, SCHEMA))


def stored_schema(spark: SparkSession, root: str) -> T.StructType:
    return spark.read.parquet(os.path.join(root, SCHEMA)).schema
