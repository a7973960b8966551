"""Visit-log operators."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogscope.functions.expressions import calendar_day
from catalogscope.sources.catalog import Catalog
from catalogscope.sources.schemas import KEY


def last_visit_of(visits: DataFrame) -> DataFrame:
    """Latest non-NULL visit time per object key in ``visits`` (NULL if it has none).

    A plain aggregate: each task keeps one running maximum per key before the
    shuffle, so a landing page with a large share of all visits costs one
    row per task, not one row per visit.
    """
    return visits.groupBy(*KEY).agg(F.max("timestamp").alias("last_visit"))


def last_object_visit(cat: Catalog, object_type_id: int | None = None, visits: DataFrame | None = None) -> DataFrame:
    """Latest visit time per visited object key; two objects sharing a UUID stay apart."""
    visits = cat.visits if visits is None else visits
    if object_type_id is not None:
        visits = visits.where(F.col("object_type_id") == F.lit(object_type_id))
    return last_visit_of(visits)


def visits_per_day(cat: Catalog, object_type_ids: Collection[int]) -> DataFrame:
    """The visit log reduced to one row per type and day, and per object too for the types in ``object_type_ids``.

    Reports that count visits per day, or take the latest, can read these rows in place of the log, so
    several of them need one pass over it. ``timestamp`` is the latest of the day and ``n_visits`` the number
    of visits; ``object_uuid`` is NULL for the other types.
    """
    object_uuid = F.when(F.col("object_type_id").isin(list(object_type_ids)), F.col("object_uuid"))

    def per_day() -> DataFrame:
        groups = cat.visits.groupBy(object_uuid.alias("object_uuid"), "object_type_id", calendar_day("timestamp").alias("date"))
        return groups.agg(F.max("timestamp").alias("timestamp"), F.count(F.lit(1)).alias("n_visits")).drop("date")

    return cat.shared("visits_per_day", per_day)


def number_of_visits(visits: DataFrame) -> Column:
    """Counts the visits of a group: one for each row of the log, or those that the rows of :func:`visits_per_day` stand for."""
    return F.sum("n_visits") if "n_visits" in visits.columns else F.count(F.lit(1))


LAST_OBJECT_VISIT_SQL = """
SELECT object_uuid, object_type_id, MAX("timestamp") AS last_visit
FROM catalog_visits GROUP BY object_uuid, object_type_id
"""
