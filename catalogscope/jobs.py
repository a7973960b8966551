"""Runnable jobs: each takes a Spark session and a catalog export folder.

A catalog export folder holds one ``<table>.parquet`` dataset per catalog
table. Every job opens the tables it needs with their declared schemas and
returns the report as a lazy DataFrame; writing it is up to the caller (see
:mod:`catalogscope.plans.sinks` and :mod:`catalogscope.cli`).

Parameters are the reports' defaults. ``user_activity_status``,
``steward_workload`` and ``stale_stewarded_objects`` pin their reference date
to :data:`REPORT_AS_OF` so that repeated runs agree; pass another date
through the functions of the same names in :mod:`catalogscope.plans`.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from catalogscope.operators import attributes, flags, stewardship, visits
from catalogscope.plans import bi, governance, usage
from catalogscope.plans import flags as flag_plans
from catalogscope.plans import stewardship as steward_plans
from catalogscope.session import fresh_shared_dir
from catalogscope.plans.sinks import write_report
from catalogscope.plans.suite import run_report_suite
from catalogscope.sources.catalog import Catalog, read_catalog, table_path
from catalogscope.sources.snapshot import ingest_snapshot, read_snapshot
from catalogscope.staging import staged
from catalogscope.streaming import incremental, reports

# Reference date of the activity report: the day after the catalog's event span.
REPORT_AS_OF = dt.date(2026, 7, 1)


def attribute_by_id(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Values of the title attribute (field 3)."""
    return attributes.attribute_by_id(read_catalog(spark, catalog_dir), 3)


def attribute_by_name(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Values of every attribute named 'steward'."""
    return attributes.attribute_by_name(read_catalog(spark, catalog_dir), "steward")


def deletion_status(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return attributes.deletion_status(read_catalog(spark, catalog_dir))


def live_objects(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return attributes.live_objects(read_catalog(spark, catalog_dir))


def types_matching(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return attributes.types_matching(read_catalog(spark, catalog_dir), usage.BI_PATTERN)


def types_using_field(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return attributes.types_using_field(read_catalog(spark, catalog_dir), "steward")


def pivot_attributes(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return attributes.pivot_attributes(read_catalog(spark, catalog_dir), attributes.WORKBOOK_FIELDS)


def last_object_visit(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return visits.last_object_visit(read_catalog(spark, catalog_dir))


def resolve_user_refs(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return stewardship.resolve_user_refs(read_catalog(spark, catalog_dir), "steward")


def live_steward_assignments(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return stewardship.live_steward_assignments(read_catalog(spark, catalog_dir))


def steward_eligible_objects(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return stewardship.steward_eligible_objects(read_catalog(spark, catalog_dir))


def steward_users(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return stewardship.steward_users(read_catalog(spark, catalog_dir))


def classify_flags(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return flags.classify_flags(read_catalog(spark, catalog_dir))


def user_activity_status(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return usage.user_activity_status(read_catalog(spark, catalog_dir), REPORT_AS_OF)


def daily_query_stats(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return usage.daily_query_stats(read_catalog(spark, catalog_dir))


def approx_daily_query_stats(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return usage.approx_daily_query_stats(read_catalog(spark, catalog_dir))


def daily_visits_by_type(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return usage.daily_visits_by_type(read_catalog(spark, catalog_dir))


def daily_bi_visits(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return usage.daily_bi_visits(read_catalog(spark, catalog_dir))


def daily_article_visits(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return usage.daily_article_visits(read_catalog(spark, catalog_dir))


def _write_staged(spark: SparkSession, catalog_dir: str, report: Callable[[Catalog], DataFrame], only: set[str]) -> DataFrame:
    """Write a report below the shared checkpoint folder, from inputs that are staged once and released afterwards."""
    path = fresh_shared_dir(spark, report.__name__)
    with staged(read_catalog(spark, catalog_dir), only) as cat:
        write_report(report(cat), path)
    return spark.read.parquet(path)


def stewarded_objects(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Stewards of all objects, from one pass over the attribute bridge."""
    return _write_staged(spark, catalog_dir, steward_plans.stewarded_objects, {"email_values", "marked_bridge"})


def steward_coverage(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Live objects with and without a steward; both sides read the same staged live objects."""
    return _write_staged(spark, catalog_dir, steward_plans.steward_coverage, {"email_values", "marked_bridge", "live_objects"})


def steward_coverage_summary(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return steward_plans.steward_coverage_summary(read_catalog(spark, catalog_dir))


def steward_workload(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return steward_plans.steward_workload(read_catalog(spark, catalog_dir), REPORT_AS_OF)


def stale_stewarded_objects(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return steward_plans.stale_stewarded_objects(read_catalog(spark, catalog_dir), REPORT_AS_OF)


def steward_directory(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return steward_plans.steward_directory(read_catalog(spark, catalog_dir))


def daily_flag_activity(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return flag_plans.daily_flag_activity(read_catalog(spark, catalog_dir))


def flag_propagation_summary(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return flag_plans.flag_propagation_summary(read_catalog(spark, catalog_dir))


def bi_objects(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return bi.bi_objects(read_catalog(spark, catalog_dir))


def object_scorecard(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Stewards, visits and flags of every live object, written as a table."""
    return _write_staged(spark, catalog_dir, governance.object_scorecard, {"email_values", "marked_bridge", "live_objects"})


def deprecated_object_users(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return governance.deprecated_object_users(read_catalog(spark, catalog_dir))


def attribute_fill_rates(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return governance.attribute_fill_rates(read_catalog(spark, catalog_dir))


def catalog_reference_audit(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Lost references between the tables; the rows that have them go to a new folder below the shared checkpoint folder."""
    return governance.catalog_reference_audit(read_catalog(spark, catalog_dir), fresh_shared_dir(spark, "quarantine"))


def monthly_user_retention(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return usage.monthly_user_retention(read_catalog(spark, catalog_dir))


def workbook_profiles(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return bi.workbook_profiles(read_catalog(spark, catalog_dir))


# Streaming and incremental jobs. Each run reads the log table as a stream
# from its start, keeps its checkpoint and maintained table in a new folder
# below the session's shared checkpoint folder, runs until the log is
# consumed, and returns the maintained table. All files that are there make one
# batch: a batch per file would read the static tables, and pay for a batch's start
# and commit, once for each file.


def _stream_run(spark: SparkSession, catalog_dir: str, name: str, log: str, start, read) -> DataFrame:
    cat = read_catalog(spark, catalog_dir)
    root = fresh_shared_dir(spark, name)
    reports.run_to_end(start(spark, cat, table_path(catalog_dir, log), root, max_files_per_trigger=None))
    return read(spark, root)


def streaming_daily_visits_by_type(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return _stream_run(
        spark, catalog_dir, "streaming_daily_visits_by_type", "catalog_visits",
        reports.start_daily_visits_by_type, reports.read_daily_visits_by_type,
    )


def streaming_daily_bi_visits(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return _stream_run(
        spark, catalog_dir, "streaming_daily_bi_visits", "catalog_visits",
        reports.start_daily_bi_visits, reports.read_daily_bi_visits,
    )


def streaming_daily_article_visits(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return _stream_run(
        spark, catalog_dir, "streaming_daily_article_visits", "catalog_visits",
        reports.start_daily_article_visits, reports.read_daily_article_visits,
    )


def streaming_last_object_visit(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return _stream_run(
        spark, catalog_dir, "streaming_last_object_visit", "catalog_visits",
        reports.start_last_object_visit, reports.read_last_object_visit,
    )


def streaming_user_activity_status(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return _stream_run(
        spark, catalog_dir, "streaming_user_activity_status", "catalog_visits",
        reports.start_user_activity_status,
        lambda s, root: reports.read_user_activity_status(s, root, REPORT_AS_OF),
    )


def streaming_daily_flag_activity(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return _stream_run(
        spark, catalog_dir, "streaming_daily_flag_activity", "object_flags",
        reports.start_daily_flag_activity, reports.read_daily_flag_activity,
    )


def streaming_workbook_profiles(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return _stream_run(
        spark, catalog_dir, "streaming_workbook_profiles", "catalog_visits",
        reports.start_workbook_profiles, reports.read_workbook_profiles,
    )


def streaming_daily_query_stats(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return _stream_run(
        spark, catalog_dir, "streaming_daily_query_stats", "query_log",
        lambda s, cat, path, root, **kw: incremental.start_daily_query_stats(s, path, root, **kw),
        incremental.read_daily_query_stats,
    )


def daily_query_stats_incremental(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return _stream_run(
        spark, catalog_dir, "daily_query_stats_incremental", "query_log",
        lambda s, cat, path, root, **kw: incremental.start_daily_query_stats(s, path, root, **kw),
        incremental.read_daily_query_stats,
    )


def approx_daily_query_stats_incremental(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return _stream_run(
        spark, catalog_dir, "approx_daily_query_stats_incremental", "query_log",
        lambda s, cat, path, root, **kw: incremental.start_approx_daily_query_stats(s, path, root, **kw),
        incremental.read_approx_daily_query_stats,
    )


def daily_visits_by_type_incremental(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return _stream_run(
        spark, catalog_dir, "daily_visits_by_type_incremental", "catalog_visits",
        incremental.start_daily_visits_by_type, incremental.read_daily_visits_by_type,
    )


def object_last_visit_upsert(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return _stream_run(
        spark, catalog_dir, "object_last_visit_upsert", "catalog_visits",
        incremental.start_object_last_visit, incremental.read_object_last_visit,
    )


def user_last_visit_upsert(spark: SparkSession, catalog_dir: str) -> DataFrame:
    cat = read_catalog(spark, catalog_dir)
    root = fresh_shared_dir(spark, "user_last_visit_upsert")
    query = incremental.start_user_last_visit(
        spark, cat, table_path(catalog_dir, "catalog_visits"), root, REPORT_AS_OF, max_files_per_trigger=None
    )
    reports.run_to_end(query)
    return incremental.read_user_activity_status(spark, cat, root, REPORT_AS_OF)


def catalog_snapshot_ingest(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Ingest the export into a new snapshot folder below the shared checkpoint folder."""
    return ingest_snapshot(spark, catalog_dir, fresh_shared_dir(spark, "catalog_snapshot"))


def report_suite(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Snapshot the export, then write all eleven reports over that snapshot."""
    snapshot_root = fresh_shared_dir(spark, "catalog_snapshot")
    ingest_snapshot(spark, catalog_dir, snapshot_root)
    cat = read_snapshot(spark, snapshot_root)
    return run_report_suite(spark, cat, fresh_shared_dir(spark, "report_suite"), REPORT_AS_OF)


def _count_sql(label_col: str, parts: dict[str, str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS {label_col}, COUNT(*) AS row_count FROM ({sql}) q" for name, sql in parts.items()
    )


CATALOG_SNAPSHOT_INGEST_SQL = _count_sql(
    "table_name", {name: f"SELECT * FROM {name}" for name in (
        "object_types", "object_fields", "catalog_users", "catalog_objects", "object_field_values",
        "field_values", "catalog_visits", "query_log", "object_flags")}
)
