"""Streaming versions of the usage, flag and workbook reports.

Each report has a ``start_*`` function that starts the streaming query and
returns it, and a ``read_*`` function that reads the maintained table. The
log is the stream; every other catalog table is static for the run, so live
objects, stewards and attributes are those of the catalog when it starts.

Each micro-batch is reduced by the plan of the batch report, and the few rows
that come out are stored as that batch's changes. The table is their sum per
group, or their maximum for last visits, so a late row counts like any other
and no watermark is needed. Spark's checkpoint records which batches are
applied, and a batch that is applied again replaces its own rows. No group is
held in the executors' memory between batches, and a batch writes as many files as its
changes fill, not one for each partition of a state store. Exact distinct counts can't be
added up like this; :mod:`catalogscope.streaming.incremental` keeps those as
per-batch sets of first-seen values instead.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from catalogscope.functions.expressions import FLAG_LABELS
from catalogscope.operators.attributes import WORKBOOK_FIELDS, live_keys, types_matching
from catalogscope.operators.flags import REPORT_GROUP
from catalogscope.operators.stewardship import steward_users
from catalogscope.operators.visits import last_visit_of
from catalogscope.plans.bi import PROFILE_COLS, WORKBOOK_TYPE_ID, profiles_with_last_visit, workbook_attributes
from catalogscope.plans.flags import count_flags, finish_flag_report
from catalogscope.plans.usage import (
    ARTICLE_TYPE_ID,
    BI_PATTERN,
    INACTIVE_AFTER_DAYS,
    TITLE_FIELD_ID,
    activity_from_last_dates,
    daily_article_visits,
    last_visit_dates,
    visits_by_type_and_day,
)
from catalogscope.session import checkpoint_root
from catalogscope.sources.catalog import Catalog
from catalogscope.sources.schemas import KEY
from catalogscope.streaming.incremental import apply_batches
from catalogscope.streaming.sources import log_stream
from catalogscope.streaming.updates import UpdateLog, remember_schema, stored_schema

CHANGES = "changes"


def _start(
    spark: SparkSession,
    log: tuple[str, str],
    changes: Callable[[DataFrame], DataFrame],
    root: str,
    name: str,
    max_files_per_trigger: int | None = 1,
    **kw,
) -> StreamingQuery:
    """Read ``log``, a path and its table's name, as a stream and store what ``changes`` makes of each batch."""
    stream = log_stream(spark, *log, max_files_per_trigger)
    schema = changes(stream).schema
    remember_schema(spark, root, schema)
    stored = UpdateLog(spark, os.path.join(root, CHANGES), schema)
    return apply_batches(stream, root, name, lambda batch, batch_id: stored.write(changes(batch), batch_id), [stored], **kw)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to consume its input, surfacing any failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _table(spark: SparkSession, root: str, key: list[str], value: Column) -> DataFrame:
    """The changes of all batches, with those of each key made one by the aggregate ``value``."""
    return UpdateLog(spark, os.path.join(root, CHANGES), stored_schema(spark, root)).folded(key, [value])


def _total(column: str) -> Column:
    return F.sum(column).cast("bigint").alias(column)


def _latest(column: str) -> Column:
    return F.max(column).alias(column)


# Daily visits by type, and its BI restriction.


def start_daily_visits_by_type(
    spark: SparkSession, cat: Catalog, visits_path: str, root: str, pattern: str | None = None, **kw
) -> StreamingQuery:
    """Daily visit counts per type name; with ``pattern``, only types matching it."""
    types = cat.dictionary("object_types")
    if pattern is not None:
        types = types.join(types_matching(cat, pattern), "object_type_id", "left_semi")
    log = (visits_path, "catalog_visits")
    return _start(spark, log, lambda visits: visits_by_type_and_day(cat, visits, types), root, "daily_visits_by_type", **kw)


def read_daily_visits_by_type(spark: SparkSession, root: str) -> DataFrame:
    return _table(spark, root, ["object_type_name", "date"], _total("n")).select("n", "object_type_name", "date")


def start_daily_bi_visits(
    spark: SparkSession, cat: Catalog, visits_path: str, root: str, pattern: str = BI_PATTERN, **kw
) -> StreamingQuery:
    return start_daily_visits_by_type(spark, cat, visits_path, root, pattern, **kw)


read_daily_bi_visits = read_daily_visits_by_type


# Daily article visits.


def start_daily_article_visits(
    spark: SparkSession,
    cat: Catalog,
    visits_path: str,
    root: str,
    article_type_id: int = ARTICLE_TYPE_ID,
    title_field_id: int = TITLE_FIELD_ID,
    **kw,
) -> StreamingQuery:
    """Visits per day and article title, each visit counted once per title row."""

    def changes(visits: DataFrame) -> DataFrame:
        return daily_article_visits(cat, article_type_id, title_field_id, visits)

    return _start(spark, (visits_path, "catalog_visits"), changes, root, "daily_article_visits", **kw)


def read_daily_article_visits(spark: SparkSession, root: str) -> DataFrame:
    table = _table(spark, root, ["date", "article_uuid", "value_source", "title"], _total("number_of_visits"))
    return table.select("date", "number_of_visits", "article_uuid", "value_source", "title")


# Last visit per object.


def start_last_object_visit(spark: SparkSession, cat: Catalog, visits_path: str, root: str, **kw) -> StreamingQuery:
    """Latest visit time per object key; a late row never lowers it."""
    return _start(spark, (visits_path, "catalog_visits"), last_visit_of, root, "last_object_visit", **kw)


def read_last_object_visit(spark: SparkSession, root: str) -> DataFrame:
    return _table(spark, root, KEY, _latest("last_visit"))


# User activity.


def start_user_activity_status(spark: SparkSession, cat: Catalog, visits_path: str, root: str, **kw) -> StreamingQuery:
    """Latest visit date per enabled user name, from the visit stream."""
    return _start(spark, (visits_path, "catalog_visits"), lambda visits: last_visit_dates(cat, visits), root, "user_activity_status", **kw)


def read_user_activity_status(
    spark: SparkSession,
    root: str,
    as_of: dt.date | str | None = None,
    inactive_after_days: int = INACTIVE_AFTER_DAYS,
) -> DataFrame:
    return activity_from_last_dates(_table(spark, root, ["user_name"], _latest("last_visit_date")), as_of, inactive_after_days)


# Flag activity.


def start_daily_flag_activity(spark: SparkSession, cat: Catalog, flags_path: str, root: str, **kw) -> StreamingQuery:
    """Flag counts per report group (raw code), from the flag stream.

    Live objects and stewards are computed once from the static catalog and
    checkpointed to the shared folder, so each micro-batch joins against
    stored rows instead of re-deriving them from the bridge.
    """
    checkpoint_root(spark)
    live = live_keys(cat).distinct().checkpoint()
    stewards = steward_users(cat).checkpoint()
    return _start(spark, (flags_path, "object_flags"), lambda flags: count_flags(cat, stewards, live, flags), root, "daily_flag_activity", **kw)


def read_daily_flag_activity(spark: SparkSession, root: str, labels: dict[int, str] = FLAG_LABELS) -> DataFrame:
    return finish_flag_report(_table(spark, root, REPORT_GROUP, _total("number_of_flags")), labels)


# Workbook profiles.


def start_workbook_profiles(
    spark: SparkSession,
    cat: Catalog,
    visits_path: str,
    root: str,
    workbook_type_id: int = WORKBOOK_TYPE_ID,
    workbook_fields=WORKBOOK_FIELDS,
    **kw,
) -> StreamingQuery:
    """Workbook profiles; a workbook appears with its first visit.

    Each batch's latest visit per workbook is joined to the static attribute
    combinations, which are stored once in the shared checkpoint folder.
    """
    checkpoint_root(spark)
    attrs = workbook_attributes(cat, workbook_type_id, workbook_fields).checkpoint()

    def changes(visits: DataFrame) -> DataFrame:
        return profiles_with_last_visit(attrs, last_visit_of(visits.where(F.col("object_type_id") == F.lit(workbook_type_id))))

    return _start(spark, (visits_path, "catalog_visits"), changes, root, "workbook_profiles", **kw)


def read_workbook_profiles(spark: SparkSession, root: str) -> DataFrame:
    return _table(spark, root, [c for c in PROFILE_COLS if c != "last_visit"], _latest("last_visit")).select(*PROFILE_COLS)
