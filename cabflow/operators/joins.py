"""Joins of trips with the zone dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def zone_role(zones: DataFrame, prefix: str) -> DataFrame:
    """The dimension's four columns renamed for one trip end (``pickup_zone_id`` ...)."""
    return zones.select(
        F.col("locationid").alias(f"{prefix}_zone_id"),
        F.col("borough").alias(f"{prefix}_borough"),
        F.col("zone").alias(f"{prefix}_zone"),
        F.col("service_zone").alias(f"{prefix}_service_zone"),
    )


def join_zone(trips: DataFrame, zones: DataFrame, trip_col: str, prefix: str) -> DataFrame:
    """Inner equi-join of one trip end with the dimension; null or unmatched ids drop the trip."""
    return trips.join(zone_role(zones, prefix), F.col(trip_col) == F.col(f"{prefix}_zone_id"), "inner")


def join_pickup_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    return join_zone(trips, zones, "pickup_locationid", "pickup")


def join_dropoff_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    return join_zone(trips, zones, "dropoff_location_id", "dropoff")
