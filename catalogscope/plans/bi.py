"""BI reports: BI objects and workbook profiles."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from catalogscope.operators.attributes import (
    LIVE_KEYS_CTE,
    PIVOT_ATTRIBUTES_SQL,
    WORKBOOK_FIELDS,
    live_objects,
    pivot_attributes,
    types_matching,
)
from catalogscope.operators.visits import last_object_visit
from catalogscope.sources.catalog import Catalog
from catalogscope.sources.schemas import KEY

BI_PATTERN = "%tableau%"
WORKBOOK_TYPE_ID = 31


def bi_objects(cat: Catalog, pattern: str = BI_PATTERN) -> DataFrame:
    """Distinct live objects whose type name matches ``pattern``, with type name and URL."""
    return (
        live_objects(cat)
        .join(types_matching(cat, pattern), "object_type_id", "left_semi")
        .join(cat.dictionary("object_types"), "object_type_id")
        .select("object_uuid", "object_type_name", "object_url")
        .distinct()
    )


PROFILE_COLS = [
    "object_uuid",
    "object_url",
    "object_type_name",
    "owner",
    "created_ts",
    "updated_ts",
    "number_of_sheets",
    "number_of_views",
    "object_name",
    "last_visit",
]


def workbook_attributes(
    cat: Catalog,
    workbook_type_id: int = WORKBOOK_TYPE_ID,
    workbook_fields: Mapping[str, tuple[int, str]] = WORKBOOK_FIELDS,
) -> DataFrame:
    """Live workbooks with their type name and every combination of their attributes."""
    return (
        live_objects(cat, workbook_type_id)
        .join(pivot_attributes(cat, workbook_fields, workbook_type_id), KEY)
        .join(cat.dictionary("object_types"), "object_type_id")
    )


def profiles_with_last_visit(profiles: DataFrame, last_visits: DataFrame) -> DataFrame:
    """Attach ``last_visit`` to workbook attribute rows; unvisited workbooks drop."""
    return profiles.join(last_visits, KEY).select(*PROFILE_COLS).distinct()


def workbook_profiles(
    cat: Catalog,
    workbook_type_id: int = WORKBOOK_TYPE_ID,
    workbook_fields: Mapping[str, tuple[int, str]] = WORKBOOK_FIELDS,
    visits: DataFrame | None = None,
) -> DataFrame:
    """Live, visited workbooks with six attributes and the time of the last visit.

    Visits are reduced to one latest time per workbook key before any join
    (the type filter reaches the visit scan), and the six attributes come
    from one pivot of the bridge rather than a join per attribute and slot.
    A workbook lacking any attribute is absent; several values give every
    combination; ``number_of_views`` is a stored attribute, not a count.
    """
    return profiles_with_last_visit(
        workbook_attributes(cat, workbook_type_id, workbook_fields),
        last_object_visit(cat, workbook_type_id, visits),
    )


WORKBOOK_PROFILES_SQL = f"""
WITH {LIVE_KEYS_CTE},
attrs AS ({PIVOT_ATTRIBUTES_SQL}),
lv AS (SELECT object_uuid, object_type_id, MAX("timestamp") AS last_visit
       FROM catalog_visits GROUP BY object_uuid, object_type_id)
SELECT DISTINCT o.object_uuid, o.object_url, t.object_type_name, a.owner, a.created_ts,
       a.updated_ts, a.number_of_sheets, a.number_of_views, a.object_name, lv.last_visit
FROM catalog_objects o
JOIN live ON live.object_uuid = o.object_uuid AND live.object_type_id = o.object_type_id
JOIN object_types t ON t.object_type_id = o.object_type_id
JOIN attrs a ON a.object_uuid = o.object_uuid AND a.object_type_id = o.object_type_id
JOIN lv ON lv.object_uuid = o.object_uuid AND lv.object_type_id = o.object_type_id
WHERE o.object_type_id = 31
"""
