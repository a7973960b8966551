"""Steward resolution: from an object's reference attribute to catalog users.

A steward is stored as a reference attribute: the object's ``steward`` value
holds the key of another object (a user's or a group's catalog page). That
page's text values are matched to user emails, through **any** of its text
attributes, exactly and case-sensitively.

Plan shape, used by every operator here:

1. ``steward_links``: objects joined to their steward bridge rows and the
   referenced key, reduced to distinct (object, URL, reference) links.
2. ``resolve_references``: the distinct referenced keys only are resolved to
   users (bridge rows of those keys that point to a user's email). The second
   hop reads the whole bridge, so it runs once per referenced key rather than
   once per stewarded object. In a staging scope one pass over the bridge has
   marked the rows of every step (:func:`~catalogscope.operators.attributes.marked_bridge`).
3. The links are joined back to the resolved users on the referenced key.
   A group stewarding a large share of all objects makes that key hot;
   adaptive execution splits the skewed partition of the links side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogscope.operators.attributes import (
    EMAIL_ROLE,
    STEWARD_FIELD,
    email_values,
    live_keys,
    live_objects,
    marked_bridge,
    role_rows,
    types_using_field,
)
from catalogscope.sources.catalog import Catalog
from catalogscope.sources.schemas import KEY

USER_COLS = ["user_id", "user_name", "email", "display_name", "is_active", "is_admin", "user_type"]
REF = ["ref_uuid", "ref_type_id"]


def steward_links(cat: Catalog, field_name: str = STEWARD_FIELD) -> DataFrame:
    """Distinct (object key, object URL, referenced key) links of a reference attribute.

    Only objects present in ``catalog_objects`` are linked; a reference with
    a NULL part matches nothing.
    """
    refs = role_rows(cat, field_name)
    values = cat.values.select(
        "value_fp",
        F.col("object_type_uuid_value").alias("ref_uuid"),
        F.col("object_type_id_value").alias("ref_type_id"),
    ).where(F.col("ref_uuid").isNotNull() & F.col("ref_type_id").isNotNull())

    def links() -> DataFrame:
        targets = refs.join(values, "value_fp").select(*KEY, *REF)
        return (
            cat.objects.select(*KEY, "object_url")
            .join(targets, KEY)
            .select(*KEY, "object_url", *REF)
            .distinct()
        )

    return cat.shared(f"links_{field_name}", links)


def user_pages(cat: Catalog) -> DataFrame:
    """Every object key with a text value that is a user's email, as distinct ``ref_uuid``, ``ref_type_id`` and that user."""

    def pages() -> DataFrame:
        rows = marked_bridge(cat).where(F.col("role") == F.lit(EMAIL_ROLE))
        return (
            rows.join(email_values(cat), "value_fp")
            .select(F.col("object_uuid").alias("ref_uuid"), F.col("object_type_id").alias("ref_type_id"), *USER_COLS)
            .distinct()
        )

    return cat.shared("user_pages", pages)


def resolve_references(cat: Catalog, refs: DataFrame) -> DataFrame:
    """Users reached from each distinct referenced key in ``refs``.

    Any text value of the referenced key that equals a user's email matches,
    whatever its field; disabled users match and a shared email links every
    holder. The referenced object need not be in ``catalog_objects``.
    Returns distinct (ref_uuid, ref_type_id, user columns).
    """
    keys = refs.select(*REF).distinct()
    if cat.is_staged:
        return user_pages(cat).join(keys, REF, "left_semi")
    ref_rows = (
        cat.bridge.select(F.col("object_uuid").alias("ref_uuid"), F.col("object_type_id").alias("ref_type_id"), "value_fp")
        .join(keys, REF, "left_semi")
    )
    return ref_rows.join(email_values(cat), "value_fp").select(*REF, *USER_COLS).distinct()


def linked_users(cat: Catalog, links: DataFrame) -> DataFrame:
    """Each link with every user that its referenced key resolves to."""
    if cat.is_staged:
        return links.join(user_pages(cat), REF)
    return links.join(resolve_references(cat, links), REF)


def resolve_user_refs(cat: Catalog, field_name: str = STEWARD_FIELD) -> DataFrame:
    """Objects linked to users through the reference attribute ``field_name``.

    One row per distinct (object key, URL, referenced UUID, user). Deletion
    and type existence play no part; a reference matching no user disappears.
    """
    links = steward_links(cat, field_name)
    return (
        linked_users(cat, links)
        .select(*KEY, "object_url", F.col("ref_uuid"), *USER_COLS)
        .distinct()
    )


def live_links(cat: Catalog, field_name: str = STEWARD_FIELD) -> DataFrame:
    """Steward links of live objects whose type has an ``object_types`` row."""

    def links() -> DataFrame:
        known = cat.dictionary("object_types").select("object_type_id")
        return (
            steward_links(cat, field_name)
            .join(known, "object_type_id", "left_semi")
            .join(live_objects(cat) if cat.is_staged else live_keys(cat), KEY, "left_semi")
        )

    return cat.shared(f"live_links_{field_name}", links)


def live_steward_assignments(cat: Catalog) -> DataFrame:
    """Distinct steward assignments on live objects of a known type, with the steward's profile."""
    types = cat.dictionary("object_types")
    return (
        linked_users(cat, live_links(cat))
        .join(types, "object_type_id")
        .select(
            "object_uuid",
            F.col("object_type_name").alias("object_type"),
            "object_url",
            F.col("ref_uuid").alias("steward_uuid"),
            F.col("user_name").alias("steward_username"),
            F.col("email").alias("steward_email"),
            F.col("is_active").alias("steward_active_flag"),
            F.col("display_name").alias("steward_display_name"),
            "is_admin",
            "user_type",
        )
        .distinct()
    )


def steward_users(cat: Catalog) -> DataFrame:
    """One row per steward reference and user, over live objects of a known type.

    A user reached through two referenced UUIDs has two rows.
    """
    return (
        resolve_references(cat, live_links(cat))
        .select(
            F.col("ref_uuid").alias("steward_uuid"),
            "user_id",
            F.col("user_name").alias("steward_username"),
            F.col("email").alias("steward_email"),
            F.col("is_active").alias("steward_active_flag"),
            F.col("display_name").alias("steward_display_name"),
        )
        .distinct()
    )


def steward_eligible_objects(cat: Catalog) -> DataFrame:
    """Live objects of every steward-bearing type, named by type.

    A type is steward-bearing when any bridge row of a ``steward`` field has
    it, even on a deleted object or with an unresolved reference. Objects
    without a steward are included; types never given one are not.
    """
    types = cat.dictionary("object_types")
    return (
        live_objects(cat)
        .join(types_using_field(cat, STEWARD_FIELD), "object_type_id", "left_semi")
        .join(types, "object_type_id")
        .select("object_uuid", F.col("object_type_name").alias("object_type"))
        .distinct()
    )
