"""Results that several reports share, computed once and deleted after use.

Operators name what is worth sharing with :meth:`Catalog.shared`. Outside a scope that
only composes the plan. Inside one, the first report that asks for a result stores it
in the shared checkpoint folder, and every other report reads the stored rows::

    with staged(cat) as cat:
        write_report(steward_coverage(cat), path)

Reports must be written before the scope ends, because it deletes what it stored,
also after a failure.
"""

from __future__ import annotations

import threading
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, SparkSession

from catalogscope.session import fresh_shared_dir

if TYPE_CHECKING:
    from catalogscope.sources.catalog import Catalog


class StagedResults:
    """Named results, each in a folder of its own below one that is new for each scope."""

    def __init__(self, spark: SparkSession, only: Collection[str] | None = None) -> None:
        self._spark = spark
        self._only = only
        self._folder = fresh_shared_dir(spark, "staged")
        self._results: dict[str, DataFrame] = {}
        self._locks: defaultdict[str, threading.Lock] = defaultdict(threading.Lock)
        self._guard = threading.Lock()

    def get(self, name: str, build: Callable[[], DataFrame], partition_by: str | None = None) -> DataFrame:
        """The stored result ``name``; who asks first stores it, and others wait for that."""
        if self._only is not None and name not in self._only:
            return build()
        with self._guard:
            lock = self._locks[name]
        with lock:
            if name not in self._results:
                path = f"{self._folder}/{name}"
                result = build()
                writer = result.write.partitionBy(partition_by) if partition_by else result.write
                writer.parquet(path)
                self._results[name] = self._spark.read.schema(result.schema).parquet(path)
            return self._results[name]

    @property
    def names(self) -> list[str]:
        return sorted(self._results)

    def release(self) -> None:
        """Delete all stored results."""
        path = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        self._results.clear()


@contextmanager
def staged(cat: Catalog, only: Collection[str] | None = None) -> Iterator[Catalog]:
    """The same catalog, whose shared results are stored until the scope ends.

    A single report may use some of them only once. ``only`` names those worth storing for it.
    """
    results = StagedResults(cat.spark, only)
    try:
        yield cat.with_staging(results)
    finally:
        results.release()
