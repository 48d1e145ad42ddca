"""Stacking monthly inputs and services."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame


def concat_months(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack monthly frames aligned by column name; absent columns become null, repeats stay."""
    if not frames:
        raise ValueError("no monthly frames to stack")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def union_services(*frames: DataFrame) -> DataFrame:
    """``UNION ALL`` of identically shaped service frames, matched by name."""
    return reduce(lambda a, b: a.unionByName(b), frames)
