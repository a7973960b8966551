"""Attribute lookup, soft deletion and attribute pivoting over the EAV store.

Object attributes live in three long tables: ``object_field_values`` (the
bridge: one row per attribute value of an object, pointing to a value by
``value_fp``), ``field_values`` (one typed row per value) and
``object_fields`` (the attribute dictionary). These operators read the store
without widening it into a map, because an attribute may hold several values.

Each SQL constant states the operator's result as a plain join chain for
DuckDB over the raw tables; the tests compare the two.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogscope.functions.joins import HASH_VALUES, thinned_out
from catalogscope.sources.catalog import Catalog
from catalogscope.sources.schemas import KEY, VALUE_SLOTS

DELETED_FIELD = "deleted"
STEWARD_FIELD = "steward"

# Default workbook attributes: output name -> (field id, value slot).
WORKBOOK_FIELDS: dict[str, tuple[int, str]] = {
    "owner": (3234, "text_value"),
    "created_ts": (3039, "datetime_value"),
    "updated_ts": (3361, "datetime_value"),
    "number_of_sheets": (3216, "integer_value"),
    "number_of_views": (3219, "integer_value"),
    "object_name": (3193, "text_value"),
}

_ATTR_COLS = ["object_uuid", "object_type_id", "value_source", *VALUE_SLOTS]


def field_ids_named(cat: Catalog, field_name: str) -> DataFrame:
    """Ids of every field whose name equals ``field_name`` exactly (case and blanks count)."""
    return cat.dictionary("object_fields").where(F.col("field_name") == F.lit(field_name)).select("field_id")


def bridge_of_field(cat: Catalog, field_name: str) -> DataFrame:
    """Bridge rows of every field named ``field_name``; each row is kept once."""
    return cat.bridge.join(field_ids_named(cat, field_name), "field_id", "left_semi")


def role_rows(cat: Catalog, field_name: str) -> DataFrame:
    """Keys and value pointers of every bridge row of the fields named ``field_name``.

    In a staging scope the rows of the steward and deletion fields come from the
    copy that one pass over the bridge has stored (:func:`marked_bridge`).
    """
    if cat.is_staged and field_name in (STEWARD_FIELD, DELETED_FIELD):
        return marked_bridge(cat).where(F.col("role") == F.lit(field_name)).select(*KEY, "value_fp")
    return bridge_of_field(cat, field_name).select(*KEY, "value_fp")


def email_values(cat: Catalog) -> DataFrame:
    """The text values that equal a user's email: their pointer with all columns of each such user.

    Most texts are no email. A bounded broadcast of the emails' hashes removes them, however
    long, in the scan, so only what may match is shuffled.
    """
    users = cat.users.where(F.col("email").isNotNull())
    texts = cat.values.select("value_fp", "text_value").where(F.col("text_value").isNotNull())
    texts = thinned_out(texts, ["text_value"], users, ["email"])
    return cat.shared(
        "email_values",
        lambda: texts.join(users, texts["text_value"] == users["email"]).drop("text_value").distinct(),
    )


EMAIL_ROLE = "email"


def marked_bridge(cat: Catalog) -> DataFrame:
    """The bridge rows that stewardship needs, each with its ``role``: steward, deleted or email.

    One pass over the bridge finds all of them, without a shuffle. A row that has two
    roles comes twice. Some ``email`` rows may point to another value; a join with
    :func:`email_values` drops these.
    """

    def mark() -> DataFrame:
        names = cat.fields.where(F.col("field_name").isin(STEWARD_FIELD, DELETED_FIELD)).distinct()
        rows = cat.bridge.select(*KEY, "field_id", "value_fp").join(F.broadcast(names), "field_id", "left")
        short = F.xxhash64("value_fp").bitwiseAND(F.lit(HASH_VALUES - 1))
        emails = email_values(cat).select(short.alias("email_hash")).distinct()
        rows = rows.join(F.broadcast(emails), short == F.col("email_hash"), "left")
        roles = F.array_compact(F.array("field_name", F.when(F.col("email_hash").isNotNull(), F.lit(EMAIL_ROLE))))
        return rows.select(*KEY, "value_fp", F.explode(roles).alias("role"))

    return cat.shared("marked_bridge", mark, partition_by="role")


def _with_values(bridge_rows: DataFrame, cat: Catalog) -> DataFrame:
    values = cat.values.select("value_fp", *VALUE_SLOTS)
    return bridge_rows.join(values, "value_fp").select(*_ATTR_COLS)


def attribute_by_id(cat: Catalog, field_id: int) -> DataFrame:
    """All values of the attribute ``field_id``, as a bag.

    One row per pair of a bridge row of that field and a value row with the
    same pointer; dangling pointers drop. The field dictionary is not
    consulted, and the object need not exist in ``catalog_objects``.
    """
    rows = cat.bridge.where(F.col("field_id") == F.lit(field_id))
    return _with_values(rows, cat)


ATTRIBUTE_BY_ID_SQL = """
SELECT b.object_uuid, b.object_type_id, b.value_source,
       v.text_value, v.boolean_value, v.integer_value, v.datetime_value,
       v.object_type_uuid_value, v.object_type_id_value
FROM object_field_values b JOIN field_values v ON b.value_fp = v.value_fp
WHERE b.field_id = 3
"""


def attribute_by_name(cat: Catalog, field_name: str) -> DataFrame:
    """All values of every attribute named ``field_name``, as a bag.

    Several field ids may share the name; each bridge row still counts once.
    """
    return _with_values(bridge_of_field(cat, field_name), cat)


ATTRIBUTE_BY_NAME_SQL = """
SELECT b.object_uuid, b.object_type_id, b.value_source,
       v.text_value, v.boolean_value, v.integer_value, v.datetime_value,
       v.object_type_uuid_value, v.object_type_id_value
FROM object_field_values b JOIN field_values v ON b.value_fp = v.value_fp
WHERE b.field_id IN (SELECT field_id FROM object_fields WHERE field_name = 'steward')
"""


def deletion_status(cat: Catalog) -> DataFrame:
    """Distinct deletion values per object key: true, false, or NULL for an empty value.

    An object with both true and false has two rows; one with no ``deleted``
    attribute is absent, so it is neither live nor deleted.
    """

    def values() -> DataFrame:
        pointers = role_rows(cat, DELETED_FIELD).select("value_fp").distinct()
        found = cat.values.join(pointers, "value_fp", "left_semi")
        return found.select("value_fp", F.col("boolean_value").alias("is_deleted")).distinct()

    def status() -> DataFrame:
        # Nearly all deletion rows share a handful of pointers, so what these stand
        # for is looked up first. Counted to be few, they are broadcast, and the
        # bridge isn't shuffled on them.
        named = cat.broadcast_if_few("deletion_values", values)
        return role_rows(cat, DELETED_FIELD).join(named, "value_fp").select(*KEY, "is_deleted").distinct()

    return cat.shared("deletion_status", status)


DELETION_STATUS_SQL = """
SELECT DISTINCT b.object_uuid, b.object_type_id, v.boolean_value AS is_deleted
FROM object_field_values b JOIN field_values v ON b.value_fp = v.value_fp
WHERE b.field_id IN (SELECT field_id FROM object_fields WHERE field_name = 'deleted')
"""


def live_keys(cat: Catalog, object_type_id: int | None = None) -> DataFrame:
    """Keys with at least one explicit ``deleted = false`` value (not distinct).

    Live needs an explicit false: a missing or empty deletion value is not
    live, and true together with false is live. The false values are looked
    up first and, counted to be few, broadcast, so the one hot pointer shared by
    almost every live object never becomes a shuffle key.
    Intended for semi-joins, which ignore repeats.
    """
    if cat.is_staged:
        live = deletion_status(cat).where(F.col("is_deleted") == F.lit(False)).select(*KEY)
        return live if object_type_id is None else live.where(F.col("object_type_id") == F.lit(object_type_id))
    rows = bridge_of_field(cat, DELETED_FIELD)
    if object_type_id is not None:
        rows = rows.where(F.col("object_type_id") == F.lit(object_type_id))
    false_values = cat.broadcast_if_few(
        "false_values", lambda: cat.values.where(F.col("boolean_value") == F.lit(False)).select("value_fp").distinct()
    )
    return rows.join(false_values, "value_fp", "left_semi").select(*KEY)


def live_objects(cat: Catalog, object_type_id: int | None = None) -> DataFrame:
    """Distinct catalog objects (key and URL) explicitly marked not deleted.

    Objects of types missing from ``object_types`` are included; NULL URLs are kept.
    """

    def live() -> DataFrame:
        return cat.objects.join(live_keys(cat), KEY, "left_semi").select(*KEY, "object_url").distinct()

    if object_type_id is None:
        return cat.shared("live_objects", live)
    of_type = F.col("object_type_id") == F.lit(object_type_id)
    if cat.is_staged:
        return live_objects(cat).where(of_type)
    objects = cat.objects.where(of_type)
    return objects.join(live_keys(cat, object_type_id), KEY, "left_semi").select(*KEY, "object_url").distinct()


LIVE_KEYS_CTE = """
live AS (
  SELECT DISTINCT b.object_uuid, b.object_type_id
  FROM object_field_values b JOIN field_values v ON b.value_fp = v.value_fp
  WHERE b.field_id IN (SELECT field_id FROM object_fields WHERE field_name = 'deleted')
    AND v.boolean_value = false
)"""

LIVE_OBJECTS_SQL = f"""
WITH {LIVE_KEYS_CTE}
SELECT DISTINCT o.object_uuid, o.object_type_id, o.object_url
FROM catalog_objects o JOIN live l
  ON o.object_uuid = l.object_uuid AND o.object_type_id = l.object_type_id
"""


def types_matching(cat: Catalog, pattern: str = "%tableau%") -> DataFrame:
    """Type ids whose name matches ``pattern`` under case-sensitive SQL LIKE."""
    return (
        cat.dictionary("object_types")
        .where(F.col("object_type_name").like(pattern))
        .select("object_type_id")
    )


TYPES_MATCHING_SQL = """
SELECT object_type_id FROM object_types WHERE object_type_name LIKE '%tableau%'
"""


def types_using_field(cat: Catalog, field_name: str = STEWARD_FIELD) -> DataFrame:
    """Distinct type ids found on any bridge row of a field named ``field_name``.

    The row counts even on a deleted or missing object, with a dangling
    pointer, or for a type absent from ``object_types``.
    """
    return role_rows(cat, field_name).select("object_type_id").distinct()


TYPES_USING_FIELD_SQL = """
SELECT DISTINCT object_type_id FROM object_field_values
WHERE field_id IN (SELECT field_id FROM object_fields WHERE field_name = 'steward')
"""


def pivot_attributes(
    cat: Catalog,
    attributes: Mapping[str, tuple[int, str]] = WORKBOOK_FIELDS,
    object_type_id: int | None = None,
) -> DataFrame:
    """Widen chosen attributes to one column each.

    ``attributes`` maps an output column to ``(field_id, slot)``. For every
    key, an attribute's values are the chosen slot of every value row reached
    through the key's bridge rows of that field. The result has one row per
    key and distinct combination of values: a key lacking any attribute is
    absent, an empty value gives NULL and keeps the key, and several values
    give every combination. If a field id is missing from ``object_fields``
    the result is empty.

    Plan: one filtered bridge scan joined once to the values and
    hash-partitioned on the key; each attribute's distinct values are taken
    from that one relation, and the per-attribute sets are inner-joined on
    the key. Every distinct and join downstream reuses the one partitioning,
    and no group is ever collected into one row.
    """
    if not attributes:
        raise ValueError("pivot_attributes needs at least one attribute")
    ids = sorted({fid for fid, _ in attributes.values()})
    slots = sorted({slot for _, slot in attributes.values()})
    for slot in slots:
        if slot not in VALUE_SLOTS:
            raise ValueError(f"unknown value slot {slot!r}")
    rows = cat.bridge.where(F.col("field_id").isin(ids))
    if object_type_id is not None:
        rows = rows.where(F.col("object_type_id") == F.lit(object_type_id))
    # Fields must be listed in the dictionary; an unlisted id reaches nothing.
    rows = rows.join(cat.dictionary("object_fields").select("field_id"), "field_id", "left_semi")
    # One hash partitioning on the key serves every per-attribute distinct,
    # every join and the final distinct below, so the chain adds no shuffle.
    reached = (
        rows.select(*KEY, "field_id", "value_fp")
        .join(cat.values.select("value_fp", *slots), "value_fp")
        .select(*KEY, "field_id", *slots)
        .repartition(*KEY)
    )
    # Attributes are picked by joining a one-row-per-attribute table rather
    # than by a filter: a filter would be pushed below the shared partitioning
    # into a scan of its own per attribute, while the join keeps one
    # identical subtree that Spark computes once and reuses. Each side keeps
    # every chosen slot, for the same reason; the wanted slot is taken after
    # the joins.
    names = cat.spark.createDataFrame(
        [(name, fid) for name, (fid, _) in attributes.items()], "attribute string, field_id bigint"
    )
    out: DataFrame | None = None
    for i, name in enumerate(attributes):
        picked = F.broadcast(names.where(F.col("attribute") == F.lit(name)).select("field_id"))
        side = (
            reached.join(picked, "field_id")
            .select(*KEY, *[F.col(s).alias(f"{s}_{i}") for s in slots])
            .distinct()
        )
        out = side if out is None else out.join(side, KEY)
    chosen = [F.col(f"{slot}_{i}").alias(name) for i, (name, (_, slot)) in enumerate(attributes.items())]
    return out.select(*KEY, *chosen).distinct()


PIVOT_ATTRIBUTES_SQL = """
WITH attr AS (
  SELECT DISTINCT b.object_uuid, b.object_type_id, b.field_id,
         v.text_value, v.integer_value, v.datetime_value
  FROM object_field_values b JOIN field_values v ON b.value_fp = v.value_fp
  WHERE b.field_id IN (SELECT field_id FROM object_fields)
)
SELECT DISTINCT o.object_uuid, o.object_type_id,
       o.text_value AS owner, c.datetime_value AS created_ts, u.datetime_value AS updated_ts,
       s.integer_value AS number_of_sheets, w.integer_value AS number_of_views,
       n.text_value AS object_name
FROM attr o
JOIN attr c ON c.object_uuid = o.object_uuid AND c.object_type_id = o.object_type_id AND c.field_id = 3039
JOIN attr u ON u.object_uuid = o.object_uuid AND u.object_type_id = o.object_type_id AND u.field_id = 3361
JOIN attr s ON s.object_uuid = o.object_uuid AND s.object_type_id = o.object_type_id AND s.field_id = 3216
JOIN attr w ON w.object_uuid = o.object_uuid AND w.object_type_id = o.object_type_id AND w.field_id = 3219
JOIN attr n ON n.object_uuid = o.object_uuid AND n.object_type_id = o.object_type_id AND n.field_id = 3193
WHERE o.field_id = 3234
"""
