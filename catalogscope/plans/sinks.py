"""Report outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"


def write_report(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet at ``path``, replacing the previous run's output."""
    df.write.mode("overwrite").parquet(path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` committed (its success marker exists)."""
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{SUCCESS_MARKER}")
    fs = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(marker)
