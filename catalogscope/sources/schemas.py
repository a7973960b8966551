"""Declared schemas of the nine catalog export tables.

Every column is nullable on purpose: the exports are not cleaned, and the
reports define what NULLs mean. Ids, codes and integer values are 64-bit,
UUIDs, fingerprints, names and texts are strings, and times carry no zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_S = T.StringType()
_B = T.BooleanType()
_TS = T.TimestampNTZType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


OBJECT_TYPES = _schema(("object_type_id", _L), ("object_type_name", _S))

OBJECT_FIELDS = _schema(("field_id", _L), ("field_name", _S))

CATALOG_USERS = _schema(
    ("user_id", _L),
    ("user_name", _S),
    ("email", _S),
    ("display_name", _S),
    ("is_active", _B),
    ("is_admin", _B),
    ("user_type", _S),
)

CATALOG_OBJECTS = _schema(("object_uuid", _S), ("object_type_id", _L), ("object_url", _S))

OBJECT_FIELD_VALUES = _schema(
    ("object_uuid", _S),
    ("object_type_id", _L),
    ("field_id", _L),
    ("value_fp", _S),
    ("value_source", _S),
)

FIELD_VALUES = _schema(
    ("value_fp", _S),
    ("text_value", _S),
    ("boolean_value", _B),
    ("integer_value", _L),
    ("datetime_value", _TS),
    ("object_type_uuid_value", _S),
    ("object_type_id_value", _L),
)

CATALOG_VISITS = _schema(
    ("user_id", _L), ("object_uuid", _S), ("object_type_id", _L), ("timestamp", _TS)
)

QUERY_LOG = _schema(("user_id", _L), ("executed_at_ts", _TS), ("query_statement_fp", _S))

OBJECT_FLAGS = _schema(
    ("object_uuid", _S),
    ("object_type_id", _L),
    ("user_id", _L),
    ("flag_type", _L),
    ("is_propagated", _B),
    ("ts_created", _TS),
)

# Table name -> declared schema, in the order the snapshot job reports them.
TABLES: dict[str, T.StructType] = {
    "object_types": OBJECT_TYPES,
    "object_fields": OBJECT_FIELDS,
    "catalog_users": CATALOG_USERS,
    "catalog_objects": CATALOG_OBJECTS,
    "object_field_values": OBJECT_FIELD_VALUES,
    "field_values": FIELD_VALUES,
    "catalog_visits": CATALOG_VISITS,
    "query_log": QUERY_LOG,
    "object_flags": OBJECT_FLAGS,
}

# The six typed slots of a value row, in stored order.
VALUE_SLOTS = [
    "text_value",
    "boolean_value",
    "integer_value",
    "datetime_value",
    "object_type_uuid_value",
    "object_type_id_value",
]

# An object is identified by the pair, never by the UUID alone.
KEY = ["object_uuid", "object_type_id"]
