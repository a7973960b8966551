"""Catalog snapshot ingest: the nine exports, checked and stored as one consistent version.

Every file of every table is checked against the declared schema before anything is
written, so a bad export stops the job with an error naming the table and
column and no partial snapshot appears. The tables are then copied unchanged
(repeats, NULLs, late rows and dangling references included) into a new
version folder, and the version is published by writing its marker only
after all nine writes have committed. Readers take the newest published
version, so a rerun replaces the snapshot for them and never appends to it.
Older versions stay where they are; removing them is left to retention.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogscope.plans.sinks import is_complete
from catalogscope.sources.catalog import Catalog, conform_files, table_path
from catalogscope.sources.schemas import TABLES

VERSIONS = "versions"
PUBLISHED = "published"


def _list_dirs(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def ingest_snapshot(spark: SparkSession, export_dir: str, snapshot_root: str) -> DataFrame:
    """Check, copy and publish the nine tables of ``export_dir``; return per-table row counts."""
    checked = {name: conform_files(spark, table_path(export_dir, name), name) for name in TABLES}
    version = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%fZ}-{uuid.uuid4().hex[:8]}"
    target = os.path.join(snapshot_root, VERSIONS, version)
    for name, df in checked.items():
        df.write.mode("errorifexists").parquet(table_path(target, name))
    spark.createDataFrame([(version,)], "version string").write.mode("errorifexists").parquet(
        os.path.join(snapshot_root, PUBLISHED, version)
    )
    return snapshot_counts(spark, target)


def snapshot_counts(spark: SparkSession, version_dir: str) -> DataFrame:
    """``(table_name, row_count)`` of the tables stored in one snapshot version."""
    counts = [
        spark.read.parquet(table_path(version_dir, name))
        .groupBy()
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name in TABLES
    ]
    return reduce(DataFrame.unionByName, counts)


def current_version(spark: SparkSession, snapshot_root: str) -> str:
    """The newest published version under ``snapshot_root``."""
    published = [
        v for v in _list_dirs(spark, os.path.join(snapshot_root, PUBLISHED))
        if is_complete(spark, os.path.join(snapshot_root, PUBLISHED, v))
    ]
    if not published:
        raise FileNotFoundError(f"no published catalog snapshot under {snapshot_root}")
    return published[-1]


def read_snapshot(spark: SparkSession, snapshot_root: str) -> Catalog:
    """The catalog of the newest published snapshot version."""
    version_dir = os.path.join(snapshot_root, VERSIONS, current_version(spark, snapshot_root))
    return Catalog(spark, {name: table_path(version_dir, name) for name in TABLES})
