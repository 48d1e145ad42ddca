"""Every version of the zone dimension, kept as its lookup is revised."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.plans.models import dim_zones_model
from cabflow.session import shared_dir
from cabflow.sinks.catalog import materialize_table

HISTORY_TABLE = "zone_history"
VALUES = ["locationid", "borough", "zone", "service_zone"]


def _same_values(left: DataFrame, right: DataFrame) -> Column:
    return reduce(lambda a, b: a & b, (left[c].eqNullSafe(right[c]) for c in VALUES))


def held_on(history: DataFrame, date: dt.date) -> DataFrame:
    """The versions that held on a day."""
    return history.where((F.col("valid_from") <= F.lit(date)) & F.coalesce(F.col("valid_to") > F.lit(date), F.lit(True)))


def revised(history: DataFrame, zones: DataFrame, date: dt.date) -> DataFrame:
    """The history after a delivery of ``date``: zones that changed or left end there, new values begin."""
    open_ = history.where("valid_to is null")
    ended = open_.join(zones, _same_values(open_, zones), "left_anti").withColumn("valid_to", F.lit(date))
    begun = zones.join(open_, _same_values(zones, open_), "left_anti").select(
        *VALUES, F.lit(date).alias("valid_from"), F.lit(None).cast("date").alias("valid_to")
    )
    unchanged = open_.join(zones, _same_values(open_, zones), "left_semi")
    return history.where("valid_to is not null").unionByName(ended).unionByName(unchanged).unionByName(begun)


def record_zones(lookup: DataFrame, date: dt.date, table: str = HISTORY_TABLE) -> DataFrame:
    """Extend the stored history by the lookup as delivered on ``date``, and return it.

    A delivery that the history already holds changes nothing. One that is
    older than the latest change and differs from what held then is refused.
    """
    spark = lookup.sparkSession
    shared_dir(spark)
    zones = dim_zones_model(lookup).distinct()
    if not spark.catalog.tableExists(table):
        first = zones.select(*VALUES, F.lit(date).alias("valid_from"), F.lit(None).cast("date").alias("valid_to"))
        return materialize_table(first, table)
    history = spark.table(table)
    latest = history.agg(F.greatest(F.max("valid_from"), F.max("valid_to"))).first()[0]
    if latest is not None and date <= latest:
        then = held_on(history, date).select(*VALUES)
        if then.exceptAll(zones).isEmpty() and zones.exceptAll(then).isEmpty():
            return history
        raise ValueError(f"the zones of {date} come after those of {latest} and differ from what held then")
    # The table is replaced, so what it becomes has to be computed before.
    return materialize_table(revised(history, zones, date).checkpoint(), table)


def zone_lookup_history(history: DataFrame, trips: DataFrame) -> DataFrame:
    """Each version with the number of staged trips that started in its zone while it held."""
    days = (
        trips.where(F.col("pickup_datetime").isNotNull())
        .groupBy(F.col("pickup_locationid").alias("_zone"), F.to_date("pickup_datetime").alias("_day"))
        .agg(F.count(F.lit(1)).alias("_trips"))
    )
    within = (F.col("_day") >= F.col("valid_from")) & F.coalesce(F.col("_day") < F.col("valid_to"), F.lit(True))
    return history.join(days, (F.col("locationid") == F.col("_zone")) & within, "left").groupBy(
        *VALUES, "valid_from", "valid_to"
    ).agg(F.coalesce(F.sum("_trips"), F.lit(0)).alias("trips"))
