"""What a new delivery of the monthly files changes against the one before.

Both deliveries are compared as they are, row by row and copy by copy. Rows go
to their trip's partition once. Counting equal rows, adding up each trip and
finding what differs all happen there, so nothing is shuffled again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabflow.functions.numbers import as_cents
from cabflow.operators.sets import union_services
from cabflow.sinks.catalog import materialize_table
from cabflow.sources.tables import with_trip_times

CHANGES_TABLE = "delivery_changes"
_TRIP = ["source_file", "VendorID", "pickup_datetime"]
_COUNTS = ["added_copies", "removed_copies", "old_rows", "new_rows"]


def changed_rows(old: DataFrame, new: DataFrame, service: str) -> DataFrame:
    """Rows of which the new delivery holds more or fewer copies, with all their columns.

    ``added_copies`` and ``removed_copies`` say how many; ``old_rows`` and
    ``new_rows`` count all rows of the trip in each delivery. Nulls are equal.
    """
    columns = new.columns
    both = old.select(*columns, F.lit(1).alias("_old"), F.lit(0).alias("_new")).unionAll(
        new.select(*columns, F.lit(0).alias("_old"), F.lit(1).alias("_new"))
    )
    rows = (
        with_trip_times(both, service).repartition(*_TRIP)
        .groupBy(*columns, "pickup_datetime")
        .agg(F.sum("_old").alias("_old"), F.sum("_new").alias("_new"))
    )
    trip = Window.partitionBy(*_TRIP)
    more = F.col("_new") - F.col("_old")
    counted = rows.withColumns({
        "added_copies": F.greatest(more, F.lit(0)), "removed_copies": F.greatest(-more, F.lit(0)),
        "old_rows": F.sum("_old").over(trip), "new_rows": F.sum("_new").over(trip),
    })
    return counted.where(more != 0).select(*columns, "pickup_datetime", *_COUNTS)


def changed_trips(rows: DataFrame, service: str) -> DataFrame:
    """One row for each trip whose rows changed: what happened to it, and the revenue that moved."""
    copies = F.col("added_copies") - F.col("removed_copies")
    amount: Column = F.coalesce(as_cents("total_amount"), F.lit(0))
    kind = F.when(F.col("old_rows") == 0, "added").when(F.col("new_rows") == 0, "removed").otherwise("changed")
    return rows.groupBy(*_TRIP, "old_rows", "new_rows").agg(
        F.sum("added_copies").alias("added_rows"), F.sum("removed_copies").alias("removed_rows"),
        F.sum(amount * copies).cast("decimal(20,2)").alias("total_change"),
    ).select(
        F.lit(service).alias("service"), "source_file", F.col("VendorID").alias("vendor_id"), "pickup_datetime",
        kind.alias("change"), "old_rows", "new_rows", "added_rows", "removed_rows", "total_change",
    )


def delivery_row_diff(old: dict[str, DataFrame], new: dict[str, DataFrame], table: str = CHANGES_TABLE) -> DataFrame:
    """Trips added, removed and changed between two deliveries, given as raw rows by service.

    The rows behind them stay in one table for each service, named ``{table}_{service}``.
    """
    reports = []
    for service, rows in new.items():
        stored = materialize_table(changed_rows(old[service], rows, service), f"{table}_{service}")
        reports.append(changed_trips(stored, service))
    return union_services(*reports)
