"""Reports maintained from log batches as they arrive.

The log folder receives batches as files; a Structured Streaming query over
it with ``foreachBatch`` applies each micro-batch once, and Spark's
checkpoint records which are applied, so a restart neither skips nor
repeats one. Each batch writes per-batch delta folders (see
:class:`catalogscope.streaming.updates.UpdateLog`) and the maintained table
is the fold of those folders:

* visit counts per type and day: additive deltas, folded by sum;
* last visit per object, last visit per account: monotone deltas, folded by
  max, so a late row can never lower a stored time and a replayed batch
  changes nothing;
* query statistics: exact distinct counts need the values already seen. A
  batch keeps its (day, fingerprint) and (day, user) pairs that no earlier
  batch holds, found with an anti-join against the stored sets of earlier
  batches only; a replay therefore finds the same new pairs. The day's
  distinct counts are the number of stored pairs, added up per batch;
* approximate query statistics: each batch stores one HyperLogLog sketch of
  statements and one of users per day, built from that batch alone, and the
  table merges every batch's sketches of a day. The stored state is a few
  kilobytes per day and batch however many distinct values arrive, and a
  replayed batch rewrites the same sketches.

The number of folders grows with every batch. ``compact_every`` folds them into one
base after so many batches while a query runs, and :func:`compact` does so after it.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from catalogscope.functions.expressions import calendar_day
from catalogscope.plans.usage import (
    APPROX_LG_K,
    INACTIVE_AFTER_DAYS,
    activity_from_last_dates,
    enabled_users,
    visits_by_type_and_day,
)
from catalogscope.session import checkpoint_root
from catalogscope.sources.catalog import Catalog
from catalogscope.sources.schemas import KEY
from catalogscope.streaming.sources import log_stream
from catalogscope.streaming.updates import UpdateLog

CHECKPOINT = "_checkpoint"


def apply_batches(
    stream: DataFrame,
    root: str,
    name: str,
    apply,
    logs: list[UpdateLog],
    available_now: bool = True,
    compact_every: int | None = None,
) -> StreamingQuery:
    """Start the query; with ``compact_every``, it folds the stored batches after each so many."""
    checkpoint_root(stream.sparkSession)

    def apply_and_compact(batch: DataFrame, batch_id: int) -> None:
        # Spark has recorded every earlier batch as applied when it starts this one
        if compact_every and batch_id and batch_id % compact_every == 0:
            for log in logs:
                log.compact(batch_id - 1)
        apply(batch, batch_id)

    writer = (
        stream.writeStream.queryName(name)
        .option("checkpointLocation", os.path.join(root, CHECKPOINT))
        .foreachBatch(apply_and_compact)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def last_applied_batch(spark: SparkSession, root: str) -> int:
    """The last batch that Spark's checkpoint records as applied to the table at ``root``, or -1."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/{CHECKPOINT}/commits")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
    return max((int(name) for name in names if name.isdigit()), default=-1)


def compact(spark: SparkSession, root: str, logs: list[UpdateLog]) -> None:
    """Fold all applied batches of a maintained table into one base. Its query must not be running.

    Published rows don't change. A batch that was stopped halfway isn't recorded as applied, stays as
    it is, and is applied again by the next run.
    """
    upto = last_applied_batch(spark, root)
    for log in logs:
        log.compact(upto)


# Daily visits by type.


def visit_count_log(spark: SparkSession, root: str) -> UpdateLog:
    return UpdateLog(spark, os.path.join(root, "counts"), _VISIT_COUNTS, ["object_type_name", "date"], [F.sum("n").cast("bigint").alias("n")])


_VISIT_COUNTS = T.StructType(
    [
        T.StructField("object_type_name", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("n", T.LongType()),
    ]
)


def start_daily_visits_by_type(
    spark: SparkSession, cat: Catalog, visits_path: str, root: str, **kw
) -> StreamingQuery:
    """Merge each visit batch's counts per (type name, day) into the maintained table."""
    counts = visit_count_log(spark, root)
    types = cat.dictionary("object_types")

    def apply(batch: DataFrame, batch_id: int) -> None:
        counts.write(visits_by_type_and_day(cat, batch, types), batch_id)

    stream = log_stream(spark, visits_path, "catalog_visits", kw.pop("max_files_per_trigger", 1))
    return apply_batches(stream, root, "daily_visits_by_type_incremental", apply, [counts], **kw)


def read_daily_visits_by_type(spark: SparkSession, root: str) -> DataFrame:
    return visit_count_log(spark, root).table().select("n", "object_type_name", "date")


# Last visit per object.

_LAST_VISITS = T.StructType(
    [
        T.StructField("object_uuid", T.StringType()),
        T.StructField("object_type_id", T.LongType()),
        T.StructField("last_visit", T.TimestampNTZType()),
    ]
)


def last_visit_log(spark: SparkSession, root: str) -> UpdateLog:
    return UpdateLog(spark, os.path.join(root, "last_visits"), _LAST_VISITS, KEY, [F.max("last_visit").alias("last_visit")])


def start_object_last_visit(spark: SparkSession, cat: Catalog, visits_path: str, root: str, **kw) -> StreamingQuery:
    """Upsert each batch's latest visit per object key; the stored time only rises."""
    last = last_visit_log(spark, root)

    def apply(batch: DataFrame, batch_id: int) -> None:
        last.write(batch.groupBy(*KEY).agg(F.max("timestamp").alias("last_visit")), batch_id)

    stream = log_stream(spark, visits_path, "catalog_visits", kw.pop("max_files_per_trigger", 1))
    return apply_batches(stream, root, "object_last_visit_upsert", apply, [last], **kw)


def read_object_last_visit(spark: SparkSession, root: str) -> DataFrame:
    return last_visit_log(spark, root).table()


# Last visit per account, and the activity report published from it.

_ACCOUNT_VISITS = T.StructType(
    [T.StructField("user_id", T.LongType()), T.StructField("last_visit_date", T.DateType())]
)
PUBLISHED = "published"


def account_log(spark: SparkSession, root: str) -> UpdateLog:
    return UpdateLog(spark, os.path.join(root, "accounts"), _ACCOUNT_VISITS, ["user_id"], [F.max("last_visit_date").alias("last_visit_date")])


def _activity_from_accounts(
    cat: Catalog, accounts: DataFrame, as_of: dt.date | str | None, inactive_after_days: int
) -> DataFrame:
    per_name = (
        accounts.join(enabled_users(cat), "user_id")
        .groupBy("user_name")
        .agg(F.max("last_visit_date").alias("last_visit_date"))
    )
    return activity_from_last_dates(per_name, as_of, inactive_after_days)


def start_user_last_visit(
    spark: SparkSession,
    cat: Catalog,
    visits_path: str,
    root: str,
    as_of: dt.date | str | None = None,
    inactive_after_days: int = INACTIVE_AFTER_DAYS,
    **kw,
) -> StreamingQuery:
    """Merge each batch into the per-account last-visit table and republish the activity report.

    The table is keyed by account, so accounts that share a user name merge
    only when the report is built; a user's name or status may change
    between runs without rewriting any stored date.
    """
    accounts = account_log(spark, root)

    def apply(batch: DataFrame, batch_id: int) -> None:
        delta = (
            batch.where(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.max(calendar_day("timestamp")).alias("last_visit_date"))
        )
        accounts.write(delta, batch_id)
        report = _activity_from_accounts(cat, accounts.table(), as_of, inactive_after_days)
        report.write.mode("overwrite").parquet(os.path.join(root, PUBLISHED))

    stream = log_stream(spark, visits_path, "catalog_visits", kw.pop("max_files_per_trigger", 1))
    return apply_batches(stream, root, "user_last_visit_upsert", apply, [accounts], **kw)


def read_user_activity_status(
    spark: SparkSession,
    cat: Catalog,
    root: str,
    as_of: dt.date | str | None = None,
    inactive_after_days: int = INACTIVE_AFTER_DAYS,
) -> DataFrame:
    """The activity report from the current per-account table."""
    return _activity_from_accounts(cat, account_log(spark, root).table(), as_of, inactive_after_days)


# Daily query statistics with exact distinct counts.

_SEEN_FP = T.StructType([T.StructField("date", T.DateType()), T.StructField("query_statement_fp", T.StringType())])
_SEEN_USER = T.StructType([T.StructField("date", T.DateType()), T.StructField("user_id", T.LongType())])
_DAY_DELTAS = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("number_of_queries", T.LongType()),
        T.StructField("number_of_unique_queries", T.LongType()),
        T.StructField("number_of_active_users", T.LongType()),
    ]
)


def _first_seen(pairs: DataFrame, seen: DataFrame, value: str) -> DataFrame:
    """Pairs of ``pairs`` absent from ``seen``; a NULL day matches a NULL day."""
    s = seen.select(F.col("date").alias("s_date"), F.col(value).alias("s_value"))
    cond = pairs["date"].eqNullSafe(s["s_date"]) & (pairs[value] == s["s_value"])
    return pairs.join(s, cond, "left_anti")


def _per_day(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy("date").agg(F.count(F.lit(1)).alias(name))


def _null_safe_left(left: DataFrame, right: DataFrame) -> DataFrame:
    r = right.withColumnRenamed("date", "r_date")
    joined = left.join(r, left["date"].eqNullSafe(r["r_date"]), "left")
    return joined.drop("r_date")


class QueryStatsState:
    """The stored sets and per-batch day deltas of the query statistics."""

    def __init__(self, spark: SparkSession, root: str):
        self.fps = UpdateLog(spark, os.path.join(root, "seen_fingerprints"), _SEEN_FP)
        self.users = UpdateLog(spark, os.path.join(root, "seen_users"), _SEEN_USER)
        counts = [F.sum(c).cast("bigint").alias(c) for c in _DAY_DELTAS.fieldNames()[1:]]
        self.days = UpdateLog(spark, os.path.join(root, "day_deltas"), _DAY_DELTAS, ["date"], counts)
        # the sets stay in use until the days have been folded, so the days come first
        self.logs = [self.days, self.fps, self.users]

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id <= self.days.compacted:
            return
        rows = batch.select(
            calendar_day("executed_at_ts").alias("date"), "query_statement_fp", "user_id"
        ).persist()
        try:
            fps = rows.where(F.col("query_statement_fp").isNotNull()).select("date", "query_statement_fp").distinct()
            users = rows.where(F.col("user_id").isNotNull()).select("date", "user_id").distinct()
            self.fps.write(_first_seen(fps, self.fps.rows(before=batch_id), "query_statement_fp"), batch_id)
            self.users.write(_first_seen(users, self.users.rows(before=batch_id), "user_id"), batch_id)
            new_fps = self.fps.rows().where(F.col("batch_id") == F.lit(batch_id))
            new_users = self.users.rows().where(F.col("batch_id") == F.lit(batch_id))
            statements = rows.groupBy("date").agg(F.count("query_statement_fp").alias("number_of_queries"))
            delta = _null_safe_left(
                _null_safe_left(statements, _per_day(new_fps, "number_of_unique_queries")),
                _per_day(new_users, "number_of_active_users"),
            ).fillna(0, ["number_of_unique_queries", "number_of_active_users"])
            self.days.write(delta, batch_id)
        finally:
            rows.unpersist()

    def table(self) -> DataFrame:
        return self.days.table()


def start_daily_query_stats(
    spark: SparkSession, query_log_path: str, root: str, max_files_per_trigger: int | None = 1, **kw
) -> StreamingQuery:
    """Maintain per-day statement, distinct-statement and distinct-user counts."""
    state = QueryStatsState(spark, root)
    stream = log_stream(spark, query_log_path, "query_log", max_files_per_trigger)
    return apply_batches(stream, root, "daily_query_stats_incremental", state.apply, state.logs, **kw)


def read_daily_query_stats(spark: SparkSession, root: str) -> DataFrame:
    return QueryStatsState(spark, root).table()


# Daily query statistics with approximate distinct counts.

_DAY_SKETCHES = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("number_of_queries", T.LongType()),
        T.StructField("statement_sketch", T.BinaryType()),
        T.StructField("user_sketch", T.BinaryType()),
    ]
)


class ApproxQueryStatsState:
    """Per-batch, per-day statement counts and HyperLogLog sketches of statements and users."""

    def __init__(self, spark: SparkSession, root: str, lg_config_k: int = APPROX_LG_K):
        merged = [
            F.sum("number_of_queries").cast("bigint").alias("number_of_queries"),
            F.hll_union_agg("statement_sketch").alias("statement_sketch"),
            F.hll_union_agg("user_sketch").alias("user_sketch"),
        ]
        self.days = UpdateLog(spark, os.path.join(root, "day_sketches"), _DAY_SKETCHES, ["date"], merged)
        self.lg_config_k = lg_config_k

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        delta = batch.groupBy(calendar_day("executed_at_ts").alias("date")).agg(
            F.count("query_statement_fp").alias("number_of_queries"),
            F.hll_sketch_agg("query_statement_fp", self.lg_config_k).alias("statement_sketch"),
            F.hll_sketch_agg("user_id", self.lg_config_k).alias("user_sketch"),
        )
        self.days.write(delta, batch_id)

    def table(self) -> DataFrame:
        days = self.days.table()
        return days.select(
            "date",
            "number_of_queries",
            F.hll_sketch_estimate("statement_sketch").alias("number_of_unique_queries"),
            F.hll_sketch_estimate("user_sketch").alias("number_of_active_users"),
        )


def start_approx_daily_query_stats(
    spark: SparkSession, query_log_path: str, root: str, max_files_per_trigger: int | None = 1, **kw
) -> StreamingQuery:
    """Maintain per-day statement counts and approximate distinct-statement and user counts."""
    state = ApproxQueryStatsState(spark, root)
    stream = log_stream(spark, query_log_path, "query_log", max_files_per_trigger)
    return apply_batches(stream, root, "approx_daily_query_stats_incremental", state.apply, [state.days], **kw)


def read_approx_daily_query_stats(spark: SparkSession, root: str) -> DataFrame:
    return ApproxQueryStatsState(spark, root).table()


# All four exact tables, kept compact.


def maintain_compacted(
    spark: SparkSession,
    cat: Catalog,
    visits_path: str,
    query_log_path: str,
    root: str,
    as_of: dt.date | str | None = None,
    compact_every: int = 1,
) -> DataFrame:
    """Apply all new log batches to the four exact tables below ``root``, compacting as they come.

    Every table is folded after each ``compact_every`` batches and once at the end, so neither its
    storage nor the cost of reading it grows with the number of batches. Returns
    ``table_name`` and ``row_count``, the number of rows that each table publishes. Run it again
    when more batches have arrived, or after a stop.
    """
    visits = {
        "object_last_visit_upsert": (start_object_last_visit, last_visit_log),
        "daily_visits_by_type_incremental": (start_daily_visits_by_type, visit_count_log),
    }
    counts = []

    def finish(name: str, query: StreamingQuery, logs: list[UpdateLog], published: Callable[[], DataFrame]) -> None:
        query.awaitTermination()
        compact(spark, os.path.join(root, name), logs)
        counts.append(published().groupBy().agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count"))

    for name, (start, log) in visits.items():
        folder = os.path.join(root, name)
        query = start(spark, cat, visits_path, folder, compact_every=compact_every)
        finish(name, query, [log(spark, folder)], log(spark, folder).table)
    folder = os.path.join(root, "user_last_visit_upsert")
    query = start_user_last_visit(spark, cat, visits_path, folder, as_of, compact_every=compact_every)
    finish("user_last_visit_upsert", query, [account_log(spark, folder)], lambda: read_user_activity_status(spark, cat, folder, as_of))
    folder = os.path.join(root, "daily_query_stats_incremental")
    state = QueryStatsState(spark, folder)
    finish("daily_query_stats_incremental", start_daily_query_stats(spark, query_log_path, folder, compact_every=compact_every), state.logs, state.table)
    return reduce(DataFrame.unionByName, counts)
