"""Stewardship, BI and governance reports on a small catalog with rows written by hand. All names are made up."""

import datetime as dt
import os

import pytest
from catalogscope.operators.stewardship import live_steward_assignments
from catalogscope.plans.bi import bi_objects
from catalogscope.plans.governance import (
    REFERENCES,
    attribute_fill_rates,
    catalog_reference_audit,
    dangling_rows,
    deprecated_object_users,
    object_scorecard,
)
from catalogscope.sources.schemas import TABLES
from catalogscope.streaming import reports
from tests.catalog_builder import EMPTY, FALSE, TRUE, make_catalog, ref, text

D = dt.datetime


@pytest.fixture(scope="module")
def cat(spark):
    """Two tables, a BI workbook and an article; ann (twice referenced) and the disabled bob are stewards, cid is not."""
    live = {"t1": 1, "t2": 1, "wb": 31, "art": 0}
    return make_catalog(
        spark,
        catalog_users=[
            (1, "ann", "ann@example.test", "Ann", True, False, "x"),
            (2, "bob", "bob@example.test", "Bob", False, False, "x"),
            (3, "cid", "cid@example.test", "Cid", True, False, "x"),
        ],
        catalog_objects=[(o, t, f"/{o}") for o, t in live.items()] + [("wb", 31, "/wb"), ("old", 31, "/old"), ("odd", 99, None)],
        object_field_values=[(o, t, 9, "b:false", None) for o, t in live.items()]
        + [("odd", 99, 9, "b:false", None), ("old", 31, 9, "b:true", None), ("old", 31, 9, "null", None)]
        + [("t1", 1, 8, "r:ann", None), ("t1", 1, 8, "r:ann2", None), ("t1", 1, 8, "r:bob", None), ("old", 31, 8, "r:bob", None)]
        + [("p1", 6, 10, "t:ann", None), ("p2", 6, 3, "t:ann", None), ("p3", 6, 10, "t:bob", None)]
        + [("art", 0, 3, "t:one", "api"), ("art", 0, 3, "t:blank", None), ("t2", 1, 3, "t:blank", None), ("t2", 1, 3, "t:lost", None)],
        field_values=[FALSE, TRUE, EMPTY, text("t:ann", "ann@example.test"), text("t:bob", "bob@example.test"), text("t:one", "One"), text("t:blank", "  \n")]
        + [ref("r:ann", "p1", 6), ref("r:ann2", "p2", 6), ref("r:bob", "p3", 6)],
        catalog_visits=[
            (1, "t1", 1, D(2026, 1, 31, 9)),
            (1, "t1", 1, D(2026, 1, 31, 9)),
            (3, "t1", 1, D(2026, 3, 2)),
            (None, "t1", 1, D(2026, 3, 3)),
            (9, "t1", 1, D(2026, 4, 1)),
            (3, "art", 0, D(2026, 3, 2)),
            (2, "wb", 31, None),
            (2, "wb", 31, D(2026, 3, 2)),
        ],
        object_flags=[
            ("t1", 1, 1, 3, False, D(2026, 2, 5)),
            ("t1", 1, 9, 3, True, D(2026, 1, 31, 9)),
            ("t1", 1, 3, 1, None, D(2026, 2, 5)),
            ("wb", 31, 3, 5, False, D(2026, 2, 5)),
            ("old", 31, 1, 2, False, D(2026, 2, 5)),
        ],
    )


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=str)


def test_bi_objects_are_live_and_distinct(cat):
    assert rows(bi_objects(cat)) == [("wb", "tableau_workbook", "/wb")]


def test_assignments_have_a_row_for_each_reference(cat):
    found = rows(live_steward_assignments(cat), "object_uuid", "object_type", "object_url", "steward_uuid", "steward_username", "steward_active_flag")
    assert found == [("t1", "table", "/t1", "p1", "ann", True), ("t1", "table", "/t1", "p2", "ann", True), ("t1", "table", "/t1", "p3", "bob", False)]


def test_scorecard(cat):
    columns = ["object_uuid", "stewards", "enabled_stewards", "visits", "visitors", "last_visit", "endorsements", "warnings", "deprecations"]
    assert rows(object_scorecard(cat), *columns) == [
        ("art", 0, 0, 1, 1, D(2026, 3, 2), 0, 0, 0),
        ("t1", 2, 1, 5, 3, D(2026, 4, 1), 1, 0, 2),
        ("t2", 0, 0, 0, 0, None, 0, 0, 0),
        ("wb", 0, 0, 2, 1, D(2026, 3, 2), 0, 0, 0),
    ]


def test_users_of_deprecated_objects_came_after_the_first_flag(cat):
    # ann came at the very instant of the first flag, and account 9 is unknown
    found = rows(deprecated_object_users(cat), "object_uuid", "deprecated_at", "user_name", "visits_since", "last_visit")
    assert found == [("t1", D(2026, 1, 31, 9), "cid", 1, D(2026, 3, 2))]


def test_blank_and_lost_values_fill_nothing(cat):
    found = {(r.object_type_name, r.field_name): (r.live_objects, r.filled_objects, r.fill_rate) for r in attribute_fill_rates(cat).collect()}
    assert found == {
        ("article", "deleted"): (1, 1, 1.0), ("article", "title"): (1, 1, 1.0),
        ("table", "deleted"): (2, 2, 1.0), ("table", "steward"): (2, 1, 0.5), ("table", "title"): (2, 0, 0.0),
        ("tableau_workbook", "deleted"): (1, 1, 1.0), ("tableau_workbook", "steward"): (1, 0, 0.0),
    }


def test_audit_counts_and_sets_aside_lost_references(spark, cat, tmp_path):
    for _ in range(2):  # a rerun replaces what the first run has set aside
        found = {(r.source_table, r.target_table): tuple(r)[2:] for r in catalog_reference_audit(cat, str(tmp_path)).collect()}
    assert len(found) == len(REFERENCES) == 11
    assert found["catalog_visits", "catalog_users"] == (8, 1, 6, 1)
    assert found["field_values", "catalog_objects"] == (10, 7, 0, 3)
    assert found["object_field_values", "field_values"] == (18, 0, 17, 1)
    assert found["catalog_objects", "object_types"] == (7, 0, 6, 1)
    for reference in REFERENCES:
        stored = spark.read.parquet(os.path.join(str(tmp_path), f"{reference.source}-{reference.target}"))
        assert stored.columns == TABLES[reference.source].fieldNames() and rows(stored) == rows(dangling_rows(cat, reference))


def test_audit_counts_each_reference_of_a_row_by_itself(spark, tmp_path):
    """Repeated rows count each time, and an empty table has only zeros."""
    visits = [(1, "a", 1, None), (1, "a", 1, None), (None, "a", 1, None), (2, None, 1, None), (2, None, 1, None), (2, "a", 77, None), (None, None, None, None)]
    cat = make_catalog(
        spark, catalog_users=[(1, "ann", None, None, None, None, None)], catalog_objects=[("a", 1, None), ("a", 1, None)], catalog_visits=visits
    )
    found = {(r.source_table, r.target_table): tuple(r)[2:] for r in catalog_reference_audit(cat, str(tmp_path)).collect()}
    assert found["catalog_visits", "catalog_users"] == (7, 2, 2, 3)
    assert found["catalog_visits", "catalog_objects"] == (7, 3, 3, 1)
    assert found["catalog_visits", "object_types"] == (7, 1, 5, 1)
    assert found["query_log", "catalog_users"] == (0, 0, 0, 0)
    lost = spark.read.parquet(os.path.join(str(tmp_path), "catalog_visits-catalog_users"))
    assert rows(lost, "user_id", "object_uuid", "object_type_id") == [(2, "a", 77), (2, None, 1), (2, None, 1)]
