"""Numeric casts used by the typed models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS = "decimal(18,2)"


def as_cents(c: Column | str) -> Column:
    """Exact amount in cents (decimal(18,2))."""
    return (F.col(c) if isinstance(c, str) else c).cast(CENTS)


def truncate_int(c: Column | str) -> Column:
    """Integer part of a number, null when it does not fit an int."""
    return (F.col(c) if isinstance(c, str) else c).try_cast("int")
