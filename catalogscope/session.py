"""Spark session settings for the catalog reports, and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every report run relies on. Adaptive execution re-plans joins from
# real sizes, splits skewed partitions (a landing page or a busy service
# account can hold a large share of all visits), and coalesces small shuffle
# partitions; the UTC zone keeps any zoned conversion stable.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "catalogscope",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with :data:`RECOMMENDED_CONF` and ``conf`` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    Reliable checkpoints, streaming progress and staged tables all go here,
    because it is the one location every executor and a restarted driver can
    read. A session without the setting is an error; set it before running.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder below the shared checkpoint folder."""
    return "/".join([checkpoint_root(spark), *parts])


def fresh_shared_dir(spark: SparkSession, prefix: str) -> str:
    """A new, unused folder below the shared checkpoint folder for one run."""
    return shared_dir(spark, f"{prefix}-{uuid.uuid4().hex}")
