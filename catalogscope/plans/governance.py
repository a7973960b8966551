"""Tables for looking after the catalog: scorecards, deprecated objects in use, blank attributes, lost references."""

from __future__ import annotations

import os
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogscope.functions.joins import thinned_out
from catalogscope.operators.attributes import LIVE_KEYS_CTE, live_objects
from catalogscope.operators.stewardship import resolve_user_refs
from catalogscope.plans.sinks import write_report
from catalogscope.sources.catalog import Catalog
from catalogscope.sources.schemas import KEY, TABLES, VALUE_SLOTS
from catalogscope.staging import staged

DEPRECATION = 3

#: Tasks over which the visits of one object are spread at most.
SHARES = 16


def _named_live_objects(cat: Catalog) -> DataFrame:
    """Live objects of a known type, with its name."""
    return live_objects(cat).join(cat.dictionary("object_types"), "object_type_id").select(*KEY, "object_type_name", "object_url")


def object_scorecard(cat: Catalog) -> DataFrame:
    """One row per live object of a known type: its stewards, visits, visitors, last visit and flags.

    Visits and flags count every stored row, also repeated ones and those without a user; stewards and
    visitors count different users. Objects without any have 0, and NULL as ``last_visit``.
    Each log is reduced to one row per object before it meets the objects, and visits are first
    counted per object and user, so a busy page is no hot key.
    """
    stewards = resolve_user_refs(cat).select(*KEY, "user_id", "is_active").distinct()
    stewards = stewards.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("stewards"), F.count(F.when(F.col("is_active"), F.lit(1))).alias("enabled_stewards")
    )
    visits = cat.visits.groupBy(*KEY, "user_id").agg(F.count(F.lit(1)).alias("n"), F.max("timestamp").alias("last"))
    visits = visits.groupBy(*KEY).agg(
        F.sum("n").alias("visits"), F.count("user_id").alias("visitors"), F.max("last").alias("last_visit")
    )
    kinds = {"endorsements": 1, "warnings": 2, "deprecations": DEPRECATION}
    flags = cat.flags.groupBy(*KEY).agg(*[F.count(F.when(F.col("flag_type") == code, F.lit(1))).alias(name) for name, code in kinds.items()])
    counts = ["stewards", "enabled_stewards", "visits", "visitors", *kinds]
    rows = _named_live_objects(cat)
    for measured in (stewards, visits, flags):
        rows = rows.join(measured, KEY, "left")
    return rows.fillna(0, counts).select(*KEY, "object_type_name", "object_url", *counts[:4], "last_visit", *kinds)


OBJECT_SCORECARD_SQL = f"""
WITH {LIVE_KEYS_CTE},
pages AS (
  SELECT DISTINCT b.object_uuid, b.object_type_id, u.user_id, u.is_active
  FROM object_field_values b JOIN field_values v USING (value_fp) JOIN catalog_users u ON u.email = v.text_value
),
s AS (
  SELECT b.object_uuid, b.object_type_id, COUNT(DISTINCT p.user_id) AS n, COUNT(DISTINCT p.user_id) FILTER (WHERE p.is_active) AS enabled
  FROM object_field_values b JOIN object_fields f ON f.field_id = b.field_id AND f.field_name = 'steward'
  JOIN field_values v USING (value_fp)
  JOIN pages p ON p.object_uuid = v.object_type_uuid_value AND p.object_type_id = v.object_type_id_value
  GROUP BY ALL
),
vis AS (SELECT object_uuid, object_type_id, COUNT(*) AS n, COUNT(DISTINCT user_id) AS users, MAX("timestamp") AS last_visit FROM catalog_visits GROUP BY ALL),
fl AS (SELECT object_uuid, object_type_id, COUNT(*) FILTER (WHERE flag_type = 1) AS e, COUNT(*) FILTER (WHERE flag_type = 2) AS w,
              COUNT(*) FILTER (WHERE flag_type = 3) AS d FROM object_flags GROUP BY ALL)
SELECT DISTINCT o.object_uuid, o.object_type_id, t.object_type_name, o.object_url, COALESCE(s.n, 0) AS stewards, COALESCE(s.enabled, 0) AS enabled_stewards,
       COALESCE(vis.n, 0) AS visits, COALESCE(vis.users, 0) AS visitors, vis.last_visit, COALESCE(e, 0) AS endorsements, COALESCE(w, 0) AS warnings, COALESCE(d, 0) AS deprecations
FROM catalog_objects o JOIN live USING (object_uuid, object_type_id) JOIN object_types t USING (object_type_id)
LEFT JOIN s USING (object_uuid, object_type_id) LEFT JOIN vis USING (object_uuid, object_type_id) LEFT JOIN fl USING (object_uuid, object_type_id)
"""


def deprecated_object_users(cat: Catalog) -> DataFrame:
    """Who still visits a live object after it was first flagged as deprecated: one row per object and account.

    Only visits later than the first deprecation flag count. Visits without a time or by an unknown
    account don't; disabled accounts do. Each object's visits are dealt out in :data:`SHARES`, so those of a
    busy page don't meet in one task, and they are counted per account before these are looked up.
    """
    flagged = cat.flags.where(F.col("flag_type") == DEPRECATION).groupBy(*KEY).agg(F.min("ts_created").alias("deprecated_at"))
    objects = _named_live_objects(cat).join(flagged, KEY)
    shares = objects.withColumn("share", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(SHARES - 1).cast("bigint"))))
    visits = cat.visits.withColumn("share", F.pmod(F.xxhash64("user_id", "timestamp"), F.lit(SHARES)).cast("bigint"))
    since = visits.join(shares, [*KEY, "share"]).where(F.col("timestamp") > F.col("deprecated_at"))
    since = since.groupBy(*objects.columns, "user_id").agg(F.count(F.lit(1)).alias("visits_since"), F.max("timestamp").alias("last_visit"))
    users = cat.users.select("user_id", "user_name", "email", "is_active")
    return since.join(users, "user_id").select(
        *KEY, "object_type_name", "object_url", "deprecated_at", "user_id", "user_name", "email", "is_active", "visits_since", "last_visit"
    )


DEPRECATED_OBJECT_USERS_SQL = f"""
WITH {LIVE_KEYS_CTE},
o AS (SELECT DISTINCT object_uuid, object_type_id, object_type_name, object_url
      FROM catalog_objects JOIN live USING (object_uuid, object_type_id) JOIN object_types USING (object_type_id)),
d AS (SELECT object_uuid, object_type_id, MIN(ts_created) AS deprecated_at FROM object_flags WHERE flag_type = 3 GROUP BY ALL)
SELECT object_uuid, object_type_id, object_type_name, object_url, deprecated_at, user_id, user_name, email, is_active,
       COUNT(*) AS visits_since, MAX("timestamp") AS last_visit
FROM o JOIN d USING (object_uuid, object_type_id) JOIN catalog_visits v USING (object_uuid, object_type_id) JOIN catalog_users USING (user_id)
WHERE v."timestamp" > deprecated_at GROUP BY ALL
"""


def attribute_fill_rates(cat: Catalog) -> DataFrame:
    """Per object type and attribute field, how many of the type's live objects have a non-empty value of it.

    A field counts for a type if any bridge row of that type has it. A value is empty if all its
    slots are NULL; text of nothing but Unicode white space is as good as NULL.
    """
    types, fields = cat.dictionary("object_types"), cat.dictionary("object_fields")
    live = live_objects(cat).select(*KEY)
    per_type = live.groupBy("object_type_id").agg(F.count(F.lit(1)).alias("live_objects"))
    pairs = cat.bridge.select("object_type_id", "field_id").distinct()
    text = F.when(F.col("text_value").rlike(r"(?U)\S"), F.lit(True))
    filled = cat.values.where(F.coalesce(text, *[F.col(slot).isNotNull() | F.lit(None) for slot in VALUE_SLOTS[1:]]))
    reached = cat.bridge.join(filled.select("value_fp"), "value_fp", "left_semi").select(*KEY, "field_id").distinct()
    per_field = reached.join(live, KEY, "left_semi").groupBy("object_type_id", "field_id").agg(F.count(F.lit(1)).alias("filled_objects"))
    rows = pairs.join(per_type, "object_type_id").join(types, "object_type_id").join(fields, "field_id")
    rows = rows.join(per_field, ["object_type_id", "field_id"], "left").fillna(0, ["filled_objects"])
    return rows.select(
        "object_type_id", "object_type_name", "field_id", "field_name", "live_objects", "filled_objects",
        (F.col("filled_objects") / F.col("live_objects")).alias("fill_rate"),
    )


ATTRIBUTE_FILL_RATES_SQL = rf"""
WITH {LIVE_KEYS_CTE},
o AS (SELECT DISTINCT object_uuid, object_type_id FROM catalog_objects JOIN live USING (object_uuid, object_type_id)),
n AS (SELECT object_type_id, COUNT(*) AS live_objects FROM o GROUP BY ALL),
pairs AS (SELECT DISTINCT object_type_id, field_id FROM object_field_values),
f AS (SELECT o.object_type_id, b.field_id, COUNT(DISTINCT o.object_uuid) AS filled
      FROM o JOIN object_field_values b USING (object_uuid, object_type_id) JOIN field_values v USING (value_fp)
      WHERE regexp_matches(v.text_value, '[^\p{{Z}}\t\n\x0B\f\r\x{{85}}]') OR v.boolean_value IS NOT NULL OR v.integer_value IS NOT NULL
         OR v.datetime_value IS NOT NULL OR v.object_type_uuid_value IS NOT NULL OR v.object_type_id_value IS NOT NULL
      GROUP BY ALL)
SELECT object_type_id, object_type_name, field_id, field_name, live_objects, COALESCE(filled, 0) AS filled_objects,
       COALESCE(filled, 0) / live_objects AS fill_rate
FROM pairs JOIN n USING (object_type_id) JOIN object_types USING (object_type_id) JOIN object_fields USING (field_id)
LEFT JOIN f USING (object_type_id, field_id)
"""


class Reference(NamedTuple):
    """Columns of one table that should equal those of some row of another."""

    source: str
    columns: tuple[str, ...]
    target: str
    target_columns: tuple[str, ...]


REFERENCES = [
    *[Reference(log, ("user_id",), "catalog_users", ("user_id",)) for log in ("catalog_visits", "query_log", "object_flags")],
    *[Reference(table, tuple(KEY), "catalog_objects", tuple(KEY)) for table in ("catalog_visits", "object_flags", "object_field_values")],
    Reference("field_values", ("object_type_uuid_value", "object_type_id_value"), "catalog_objects", tuple(KEY)),
    *[Reference(table, ("object_type_id",), "object_types", ("object_type_id",)) for table in ("catalog_objects", "catalog_visits")],
    Reference("object_field_values", ("field_id",), "object_fields", ("field_id",)),
    Reference("object_field_values", ("value_fp",), "field_values", ("value_fp",)),
]


def dangling_rows(cat: Catalog, reference: Reference) -> DataFrame:
    """The source's rows, unchanged, whose reference is complete but leads nowhere.

    The lost references are found among the different ones, so neither a busy user nor a common
    value brings many rows to one task. Most of the source's other rows are left out where they are read,
    so only about as much is shuffled as is returned. The lost references are needed twice, and
    a staging scope stores them in between.
    """
    source, columns = cat.table(reference.source), list(reference.columns)
    target = cat.table(reference.target).select(*[F.col(c).alias(name) for c, name in zip(reference.target_columns, columns, strict=True)])
    lost = cat.shared(
        f"lost_{reference.source}_{reference.target}",
        lambda: source.select(*columns).dropna().distinct().join(target, columns, "left_anti"),
    )
    return thinned_out(source, columns, lost, columns).join(lost, columns, "left_semi").select(*TABLES[reference.source].fieldNames())


def _reference_counts(cat: Catalog, source: str) -> DataFrame:
    """For each reference of one table, all rows and those with NULL in it, from one pass over the table."""
    nulls = {r.target: reduce(lambda a, b: a | b, [F.col(c).isNull() for c in r.columns]) for r in REFERENCES if r.source == source}
    counts = cat.table(source).agg(F.count(F.lit(1)).alias("total"), *[F.count(F.when(is_null, F.lit(1))).alias(target) for target, is_null in nulls.items()])
    return counts.unpivot("total", list(nulls), "target_table", "null").withColumn("source_table", F.lit(source))


def catalog_reference_audit(cat: Catalog, quarantine: str) -> DataFrame:
    """Count per reference between the tables which rows are NULL, matched or dangling, and set the dangling ones aside.

    Each reference's dangling rows go to ``<quarantine>/<source>-<target>``, replacing those of an earlier run.
    The lost references are kept in the shared checkpoint folder until these are written.
    """
    paths = {reference: os.path.join(quarantine, f"{reference.source}-{reference.target}") for reference in REFERENCES}
    with staged(cat) as shared:
        for reference, path in paths.items():
            write_report(dangling_rows(shared, reference), path)
    counts = [_reference_counts(cat, source).withColumn("lost", F.lit(0)) for source in dict.fromkeys(r.source for r in REFERENCES)]
    for reference, path in paths.items():
        names = [F.lit(reference.source).alias("source_table"), F.lit(reference.target).alias("target_table")]
        lost = cat.spark.read.parquet(path).agg(F.count(F.lit(1)).alias("lost"))
        counts.append(lost.select(*names, F.lit(0).alias("total"), F.lit(0).alias("null"), "lost"))
    sums = reduce(DataFrame.unionByName, counts).groupBy("source_table", "target_table").agg(*[F.sum(c).alias(c) for c in ("total", "null", "lost")])
    return sums.selectExpr("source_table", "target_table", "total as total_rows", "`null` as null_rows", "total - `null` - lost as matched_rows", "lost as dangling_rows")


def _audit_sql(reference: Reference) -> str:
    complete = " AND ".join(f"s.{c} IS NOT NULL" for c in reference.columns)
    same = " AND ".join(f"t.{t} = s.{c}" for c, t in zip(reference.columns, reference.target_columns, strict=True))
    found = f"EXISTS (SELECT 1 FROM {reference.target} t WHERE {same})"
    return f"""SELECT '{reference.source}' AS source_table, '{reference.target}' AS target_table, COUNT(*) AS total_rows,
    COUNT(*) FILTER (WHERE NOT ({complete})) AS null_rows, COUNT(*) FILTER (WHERE found) AS matched_rows,
    COUNT(*) FILTER (WHERE {complete} AND NOT found) AS dangling_rows FROM (SELECT s.*, {found} AS found FROM {reference.source} s) s"""


CATALOG_REFERENCE_AUDIT_SQL = "\nUNION ALL\n".join(map(_audit_sql, REFERENCES))
