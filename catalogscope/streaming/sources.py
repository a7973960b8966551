"""Event logs read as streams, in file order."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from catalogscope.sources.catalog import conform


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a single file, on any Hadoop-supported file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def log_stream(
    spark: SparkSession,
    path: str,
    table: str,
    max_files_per_trigger: int | None = 1,
) -> DataFrame:
    """Read the Parquet log ``table`` at ``path`` as a stream.

    ``path`` is a folder whose files arrive over time (each file a batch,
    taken oldest first) or one Parquet file. The stored schema is taken from
    the files present now and checked against the declared one, exactly as
    the batch reader does. Every data file counts, whatever its name and however
    old it is when it arrives.
    """
    if is_file(spark, path):
        folder, glob = posixpath.dirname(path.rstrip("/")), posixpath.basename(path.rstrip("/"))
    else:
        folder, glob = path, "*"
    stored = spark.read.option("pathGlobFilter", glob).parquet(folder).schema
    # by default a file that is a week older than the newest one seen is passed over
    reader = spark.readStream.schema(stored).option("pathGlobFilter", glob).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return conform(reader.parquet(folder), table)
