"""Build tiny in-memory catalogs for rule tests."""

from __future__ import annotations

from catalogscope.sources.catalog import Catalog
from catalogscope.sources.schemas import TABLES

STANDARD_TYPES = [(0, "article"), (1, "table"), (6, "user"), (31, "tableau_workbook"), (32, "Tableau_Project")]
STANDARD_FIELDS = [
    (3, "title"),
    (8, "steward"),
    (9, "deleted"),
    (10, "email"),
    (3039, "created_at"),
    (3193, "name"),
    (3216, "num_sheets"),
    (3219, "num_views"),
    (3234, "owner"),
    (3239, "legacy_created_at"),
    (3361, "updated_at"),
]
FALSE = ("b:false", None, False, None, None, None, None)
TRUE = ("b:true", None, True, None, None, None, None)
EMPTY = ("null", None, None, None, None, None, None)


def text(fp: str, value: str):
    return (fp, value, None, None, None, None, None)


def ref(fp: str, uuid: str, type_id: int):
    return (fp, None, None, None, None, uuid, type_id)


def make_catalog(spark, **rows) -> Catalog:
    """A catalog from lists of tuples; tables not given are empty (types and fields default)."""
    rows.setdefault("object_types", STANDARD_TYPES)
    rows.setdefault("object_fields", STANDARD_FIELDS)
    frames = {name: spark.createDataFrame(rows.get(name, []), schema) for name, schema in TABLES.items()}
    return Catalog(spark, frames=frames)
