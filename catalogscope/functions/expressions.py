"""Small column expressions with the reports' exact semantics."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Flag codes and their report labels: 1 ENDORSEMENT, 2 WARNING, 3 DEPRECATION.
FLAG_LABELS: dict[int, str] = {1: "ENDORSEMENT", 2: "WARNING", 3: "DEPRECATION"}


def calendar_day(ts: str | Column) -> Column:
    """Calendar date of a zone-less timestamp; NULL stays NULL.

    Timestamps are TIMESTAMP_NTZ, so the session time zone plays no part.
    """
    return F.to_date(ts)


def decode(code: str | Column, labels: Mapping[int, str]) -> Column:
    """``CASE code WHEN k THEN label ... END``: unknown codes become NULL."""
    c = F.col(code) if isinstance(code, str) else code
    out: Column | None = None
    for k, label in labels.items():
        out = F.when(c == F.lit(k), F.lit(label)) if out is None else out.when(c == F.lit(k), F.lit(label))
    return out if out is not None else F.lit(None).cast("string")


def activity_flag(days: Column, inactive_after_days: int) -> Column:
    """'Inactive' above the threshold, 'Active' at or below it, NULL for NULL."""
    return F.when(days > F.lit(inactive_after_days), F.lit("Inactive")).when(
        days <= F.lit(inactive_after_days), F.lit("Active")
    )
