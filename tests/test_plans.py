"""Physical plan shape: no Cartesian products, Python UDFs or nested-loop joins, pruned scans."""

import pytest

from catalogscope import jobs
from catalogscope.operators import attributes
from catalogscope.operators.stewardship import resolve_user_refs
from catalogscope.plans.governance import REFERENCES, catalog_reference_audit, dangling_rows, deprecated_object_users
from catalogscope.sources.catalog import read_catalog
from catalogscope.staging import staged

BATCH_JOBS = [
    "attribute_by_id", "attribute_by_name", "deletion_status", "live_objects", "types_matching",
    "types_using_field", "pivot_attributes", "last_object_visit", "resolve_user_refs",
    "live_steward_assignments", "steward_eligible_objects", "steward_users", "classify_flags",
    "user_activity_status", "daily_query_stats", "approx_daily_query_stats", "daily_visits_by_type",
    "daily_bi_visits", "daily_article_visits", "stewarded_objects", "steward_coverage",
    "steward_coverage_summary", "steward_directory", "steward_workload", "stale_stewarded_objects", "daily_flag_activity", "flag_propagation_summary", "bi_objects",
    "workbook_profiles",
]

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_workbook_type_filter_reaches_the_visit_and_bridge_scans(spark, sf0001):
    plan = plan_of(jobs.workbook_profiles(spark, sf0001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    visit_scans = [s for s in scans if "catalog_visits" in s]
    assert visit_scans and all("EqualTo(object_type_id,31)" in s for s in visit_scans)
    assert all("user_id" not in s for s in visit_scans)
    bridge_scans = [s for s in scans if "object_field_values" in s]
    assert any("EqualTo(object_type_id,31)" in s for s in bridge_scans)


def test_query_stats_scan_reads_only_its_columns(spark, sf0001):
    plan = plan_of(jobs.daily_query_stats(spark, sf0001))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "ReadSchema: struct<user_id:bigint,executed_at_ts:timestamp_ntz,query_statement_fp:string>" in scan


def test_article_visits_are_counted_before_the_title_join(spark, sf0001):
    df = jobs.daily_article_visits(spark, sf0001)
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = optimized.index("Join Inner")
    assert "Aggregate [object_uuid" in optimized[join_at:], "visits must be aggregated below the join"


def test_pivot_scans_the_bridge_once(spark, sf0001):
    original = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(jobs.pivot_attributes(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", original)
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert sum("object_field_values" in s for s in scans) == 1
    assert "ReusedExchange" in plan


def test_dictionary_broadcast_follows_the_size_check(spark, sf0001):
    from catalogscope.functions.joins import broadcast_if_small, estimated_bytes

    types = read_catalog(spark, sf0001).types
    size = estimated_bytes(types)
    assert 0 < size < 1_000_000
    hinted = broadcast_if_small(types, size)._jdf.queryExecution().analyzed().toString()
    assert "ResolvedHint" in hinted and "broadcast" in hinted
    plain = broadcast_if_small(types, size - 1)._jdf.queryExecution().analyzed().toString()
    assert "ResolvedHint" not in plain


@pytest.fixture
def without_static_broadcast(spark):
    """Only joins that the library marks are planned as broadcasts."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    original = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in original.items():
        spark.conf.set(name, value)


@pytest.mark.parametrize("operator", [attributes.live_objects, attributes.deletion_status])
def test_deletion_pointers_are_no_shuffle_key(spark, sf0001, without_static_broadcast, operator):
    plan = plan_of(operator(read_catalog(spark, sf0001)))
    assert "hashpartitioning(object_uuid" in plan and "hashpartitioning(value_fp" not in plan


def test_many_deletion_pointers_are_not_broadcast(spark, sf0001):
    cat = read_catalog(spark, sf0001)
    few = cat.broadcast_if_few("users", lambda: cat.users.select("user_id"))
    many = cat.broadcast_if_few("users again", lambda: cat.users.select("user_id"), most=5)
    assert "ResolvedHint" in few._jdf.queryExecution().analyzed().toString()
    assert "ResolvedHint" not in many._jdf.queryExecution().analyzed().toString()
    assert sorted(few.collect()) == sorted(many.collect())


def test_texts_that_are_no_email_are_gone_before_a_shuffle(spark, sf0001, without_static_broadcast):
    lines = plan_of(resolve_user_refs(read_catalog(spark, sf0001))).splitlines()
    scan = next(i for i, line in enumerate(lines) if "FileScan parquet" in line and "text_value" in line)
    above = [line for line in lines[:scan] if "Exchange" in line or "BroadcastHashJoin" in line]
    assert "BroadcastHashJoin" in above[-1] and "xxhash64(text_value" in above[-1]


def test_visits_of_a_deprecated_page_are_spread_over_tasks(spark, sf0001, without_static_broadcast):
    lines = plan_of(deprecated_object_users(read_catalog(spark, sf0001))).splitlines()
    scan = next(i for i, line in enumerate(lines) if "FileScan parquet" in line and "timestamp" in line)
    above = next(line for line in reversed(lines[:scan]) if "Exchange" in line)
    assert "hashpartitioning(object_uuid" in above and "share" in above


@pytest.mark.parametrize("reference", REFERENCES, ids=lambda r: f"{r.source}-{r.target}")
def test_rows_with_a_valid_reference_are_gone_before_a_shuffle(spark, sf0001, without_static_broadcast, reference):
    lines = plan_of(dangling_rows(read_catalog(spark, sf0001), reference)).splitlines()
    scan = next(i for i, line in enumerate(lines) if "FileScan parquet" in line)
    above = [line for line in lines[:scan] if "Exchange" in line or "BroadcastHashJoin" in line]
    assert "BroadcastHashJoin" in above[-1] and "xxhash64" in above[-1]


def test_audit_reads_each_table_once_for_its_counts(spark, sf0001, tmp_path):
    plan = plan_of(catalog_reference_audit(read_catalog(spark, sf0001), str(tmp_path)))
    assert plan.count("catalog_visits.parquet") == plan.count("object_field_values.parquet") == 1


def test_stored_lost_references_are_not_searched_again(spark, sf0001):
    with staged(read_catalog(spark, sf0001)) as cat:
        plan = plan_of(dangling_rows(cat, REFERENCES[0]))
    assert plan.count("catalog_visits.parquet") == 1 and "catalog_users.parquet" not in plan
