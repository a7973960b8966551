"""Row-level rules of the reports, on tiny catalogs built by each test.

All names, emails and identifiers below are made up for the tests.
"""

import datetime as dt
from catalogscope.operators.attributes import live_objects, pivot_attributes
from catalogscope.operators.stewardship import resolve_user_refs
from catalogscope.plans.bi import workbook_profiles
from tests.catalog_builder import EMPTY, FALSE, TRUE, make_catalog, ref, text

D = dt.datetime
AS_OF = dt.date(2026, 3, 1)


def user(uid, name, email=None, active=True):
    return (uid, name, email, f"Display {uid}", active, False, "type")


def _stewarded_catalog(spark, deletion):
    """Five objects stewarded by one user page; their deletion values vary."""
    objects, bridge = [], []
    for uuid, values in deletion.items():
        objects.append((uuid, 1, f"/{uuid}"))
        bridge.append((uuid, 1, 8, "r:page", "catalog"))
        bridge.extend((uuid, 1, 9, fp, "catalog") for fp in values)
    bridge.append(("page", 6, 10, "t:mail", "catalog"))
    return make_catalog(
        spark,
        catalog_users=[user(7, "stew", "s@example.test")],
        catalog_objects=objects,
        object_field_values=bridge,
        field_values=[FALSE, TRUE, EMPTY, ref("r:page", "page", 6), text("t:mail", "s@example.test")],
    )


def test_email_match_uses_any_text_field_and_is_case_sensitive(spark):
    cat = make_catalog(
        spark,
        catalog_users=[user(1, "a", "shared@example.test"), user(2, "b", "shared@example.test"), user(3, "c", "case@example.test")],
        catalog_objects=[("o1", 1, "/1"), ("o2", 1, "/2")],
        object_field_values=[
            ("o1", 1, 8, "r:p1", "catalog"),
            ("o2", 1, 8, "r:p2", "catalog"),
            ("p1", 6, 3, "t:shared", "catalog"),
            ("p2", 6, 10, "t:case", "catalog"),
        ],
        field_values=[ref("r:p1", "p1", 6), ref("r:p2", "p2", 6), text("t:shared", "shared@example.test"), text("t:case", "Case@example.test")],
    )
    got = sorted((r.object_uuid, r.user_id) for r in resolve_user_refs(cat).collect())
    assert got == [("o1", 1), ("o1", 2)]


def _flag_catalog(spark, codes):
    return make_catalog(
        spark,
        catalog_users=[user(1, "a")],
        catalog_objects=[("o", 1, "/o")],
        object_field_values=[("o", 1, 9, "b:false", "catalog")],
        field_values=[FALSE],
        object_flags=[("o", 1, 1, c, False, D(2026, 1, 1)) for c in codes],
    )


def _workbook_bridge(uuid, owners=("t:o1",), names=("t:n1",), sheets=("i:3",), views=("i:9",)):
    rows = [(uuid, 31, 9, "b:false", "catalog"), (uuid, 31, 3039, "d:c", "catalog"),
            (uuid, 31, 3239, "d:legacy", "catalog"), (uuid, 31, 3361, "d:u", "catalog")]
    rows += [(uuid, 31, 3234, fp, "catalog") for fp in owners]
    rows += [(uuid, 31, 3193, fp, "catalog") for fp in names]
    rows += [(uuid, 31, 3216, fp, "catalog") for fp in sheets]
    rows += [(uuid, 31, 3219, fp, "catalog") for fp in views]
    return rows


WORKBOOK_VALUES = [
    FALSE, EMPTY,
    text("t:o1", "owner1"), text("t:o2", "owner2"), text("t:n1", "name1"), text("t:n2", "name2"),
    ("i:3", None, None, 3, None, None, None), ("i:9", None, None, 9, None, None, None),
    ("d:c", None, None, None, D(2025, 5, 1), None, None),
    ("d:legacy", None, None, None, D(1999, 1, 1), None, None),
    ("d:u", None, None, None, D(2025, 6, 1), None, None),
]


def test_pivot_products_missing_and_empty_attributes(spark):
    bridge = (
        _workbook_bridge("two", owners=("t:o1", "t:o2"), names=("t:n1", "t:n2"))
        + _workbook_bridge("nosheets", sheets=())
        + _workbook_bridge("noviews", views=("null",))
    )
    cat = make_catalog(spark, object_field_values=bridge, field_values=WORKBOOK_VALUES)
    rows = pivot_attributes(cat).collect()
    per = {}
    for r in rows:
        per.setdefault(r.object_uuid, []).append(r)
    assert len(per["two"]) == 4
    assert "nosheets" not in per
    assert [r.number_of_views for r in per["noviews"]] == [None]
    assert {r.created_ts for r in rows} == {D(2025, 5, 1)}
    fields_without_views = [f for f in make_catalog(spark).fields.collect() if f.field_id != 3219]
    cat2 = make_catalog(spark, object_fields=[tuple(f) for f in fields_without_views],
                        object_field_values=bridge, field_values=WORKBOOK_VALUES)
    assert pivot_attributes(cat2).count() == 0


def test_workbook_profiles_need_a_visit_and_use_the_created_field(spark):
    cat = make_catalog(
        spark,
        catalog_objects=[("seen", 31, "/s"), ("unseen", 31, "/u")],
        object_field_values=_workbook_bridge("seen") + _workbook_bridge("unseen"),
        field_values=WORKBOOK_VALUES,
        catalog_visits=[(1, "seen", 31, D(2026, 1, 2, 13, 45)), (1, "seen", 31, None)],
    )
    rows = workbook_profiles(cat).collect()
    assert [(r.object_uuid, r.created_ts, r.last_visit) for r in rows] == [
        ("seen", D(2025, 5, 1), D(2026, 1, 2, 13, 45))]
