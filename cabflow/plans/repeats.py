"""Trips recorded more than once with times a few seconds apart.

Candidates come from a range join on the pickup time. Rows of the same service,
vendor, zones and distance are dealt out to short slices of time, and those
near the start of a slice are copied into the one before, so every pair meets
in the slice of its earlier row. A link needs both times to be close. Chains of
links are joined into groups by the connected components of the link graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabflow.functions.timestamps import instant_as_wallclock, wallclock_as_instant
from cabflow.plans.graphs import connected_components
from cabflow.session import shared_dir

MAX_GAP_SECONDS = 5
SLICE_GAPS = 20  # slice length in gaps; one row in so many is copied
ALIKE = ["service_type", "vendorid", "pickup_zone_id", "dropoff_zone_id", "trip_distance"]


def close_pairs(moments: DataFrame, gap: int) -> DataFrame:
    """Links (src, dst) between rows that are alike and whose two times both lie at most ``gap`` microseconds apart."""
    length = SLICE_GAPS * max(gap, 1)
    own = F.floor(F.col("pickup") / length)
    near_start = F.col("pickup") - own * length <= gap
    dealt = moments.withColumns(
        {"_slice": F.explode(F.when(near_start, F.array(own, own - 1)).otherwise(F.array(own))), "_own": own}
    )
    following = Window.partitionBy(*ALIKE, "_slice").orderBy("pickup").rangeBetween(0, gap)
    near = F.collect_list(F.struct("id", "pickup", "dropoff")).over(following)
    return (
        dealt.withColumn("_near", near)
        .where((F.col("_slice") == F.col("_own")) & (F.size("_near") > 1))
        .select(F.col("id").alias("src"), F.col("dropoff").alias("_end"), F.explode("_near").alias("_other"))
        .where((F.col("_other.id") != F.col("src")) & (F.abs(F.col("_other.dropoff") - F.col("_end")) <= gap))
        .select("src", F.col("_other.id").alias("dst"))
    )


def near_repeat_trips(trips: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS) -> DataFrame:
    """Groups of two or more trips that repeat each other, with their number and the sum of their totals.

    Two trips repeat each other if service, vendor, both zones and distance are
    equal (nulls too), and neither their pickups nor their drop-offs lie more
    than ``max_gap_seconds`` apart. Groups also hold what such pairs connect.
    Trips that miss a time are left out.
    """
    shared_dir(trips.sparkSession)
    start, end = (F.unix_micros(wallclock_as_instant(f"{t}_datetime")) for t in ("pickup", "dropoff"))
    # Row numbers are checkpointed, because computing them again could change them.
    moments = (
        trips.where(F.col("pickup_datetime").isNotNull() & F.col("dropoff_datetime").isNotNull())
        .groupBy(*ALIKE, start.alias("pickup"), end.alias("dropoff"))
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("total_amount"))
        .withColumn("id", F.monotonically_increasing_id())
        .checkpoint()
    )
    links = close_pairs(moments, max_gap_seconds * 1_000_000).checkpoint()
    linked = links.select(F.col("src").alias("id")).union(links.select("dst")).distinct()
    groups = connected_components(linked, links).select(F.col("zone_id").alias("id"), F.col("component_id").alias("_group"))
    members = moments.join(groups, "id", "left").where(F.col("_group").isNotNull() | (F.col("trips") > 1))
    return members.groupBy(*ALIKE, F.coalesce("_group", "id").alias("_group")).agg(
        F.min("pickup").alias("first"), F.max("pickup").alias("last"), F.sum("trips").alias("trips"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(28,2)").alias("total_amount"),
    ).select(
        "service_type", F.col("vendorid").alias("vendor_id"), "pickup_zone_id", "dropoff_zone_id", "trip_distance",
        instant_as_wallclock(F.timestamp_micros("first")).alias("first_pickup"),
        instant_as_wallclock(F.timestamp_micros("last")).alias("last_pickup"), "trips", "total_amount",
    )
