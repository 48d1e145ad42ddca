"""First row per key.

``keep_first`` picks, for every key, the row that sorts first by the given
columns (ascending, nulls last). It is written as a grouped ``min`` over a
struct instead of a ``row_number`` window: the aggregation combines rows on the
map side before the shuffle, so a key that holds a large share of the data is
reduced to one row per map task instead of being sorted by a single task.
Rows that tie on every ordering column give the same output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """One row per ``keys`` (nulls equal): the first by ``order_by`` ascending, nulls last.

    ``carry`` columns ride along and break remaining ties; the output has the
    key columns followed by ``order_by`` and ``carry``.
    """
    fields = []
    for i, c in enumerate(order_by):
        fields.append(F.col(c).isNull().alias(f"n{i}"))
        fields.append(F.col(c).alias(f"v{i}"))
    for j, c in enumerate(carry):
        fields.append(F.col(c).alias(f"c{j}"))
    first = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_first"))
    return first.select(
        *keys,
        *[F.col(f"_first.v{i}").alias(c) for i, c in enumerate(order_by)],
        *[F.col(f"_first.c{j}").alias(c) for j, c in enumerate(carry)],
    )
