"""Surrogate trip keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands in for a null part of a surrogate key.
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*parts: Column) -> Column:
    """Lower-case hex MD5 of the parts' text joined by '-', nulls replaced by a marker.

    Each part is coalesced on its own because ``concat_ws`` would otherwise skip
    nulls and let different keys collide.
    """
    texts = [F.coalesce(p.cast("string"), F.lit(SURROGATE_NULL)) for p in parts]
    return F.md5(F.concat_ws("-", *texts))
