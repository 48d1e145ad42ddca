"""Column-name and lake-path helpers."""

from __future__ import annotations

import datetime as dt
import re

_LOWER_UPPER = re.compile(r"(?<=[a-z])(?=[A-Z])")


def snake_case(name: str) -> str:
    """Insert '_' between a lower-case letter and a following capital, then lower-case.

    ``PULocationID`` becomes ``pulocation_id`` and ``VendorID`` ``vendor_id``.
    """
    return _LOWER_UPPER.sub("_", name).lower()


def lake_key(color: str, day: dt.date) -> str:
    """Key of one day's file in a lake laid out by plain year, month and day folders (day not padded)."""
    return f"data/{color}/{day.year}/{day.month:02d}/{day.day}/{color}_tripdata_{day:%Y-%m-%d}.parquet"
