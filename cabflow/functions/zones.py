"""Zone label helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def relabel_service_zone(service_zone: Column | str) -> Column:
    """Replace every case-sensitive 'Boro' with 'Green' ('Boro Zone' -> 'Green Zone')."""
    c = F.col(service_zone) if isinstance(service_zone, str) else service_zone
    return F.replace(c, F.lit("Boro"), F.lit("Green"))
