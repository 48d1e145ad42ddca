"""Sorts and limits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def schema_only(df: DataFrame) -> DataFrame:
    """The same columns with no rows."""
    return df.limit(0)


def first_rows(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """The first ``n`` rows by ``order_by`` (ascending, nulls last); a top-k, not a full sort."""
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in order_by]).limit(n)


def test_run_limit(
    df: DataFrame, is_test_run: bool = True, n: int = 100, order_by: str = "tripid"
) -> DataFrame:
    """In a test run, only the ``n`` rows with the smallest ``order_by``; otherwise all rows."""
    return first_rows(df, n, [order_by]) if is_test_run else df
