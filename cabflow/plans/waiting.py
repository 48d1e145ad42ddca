"""How long cabs wait for their next passenger, by matching drop-offs with pickups of the same zone.

Per service and zone, drop-offs and pickups form one stream of events. A pickup
takes the cab that has waited longest, unless that one has given up. All that
one moment passes on to the next is how many cabs are gone by then, and a
pickup changes this number in a simple way: it adds one, but keeps within
limits that depend on the times alone. Many such steps in a row still are one
addition within limits. So days are first summed up apart from each other, then
chained, and then matched apart from each other with their true start. A busy
zone is spread over as many tasks as it has days.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.functions.timestamps import wallclock_as_instant
from cabflow.plans.models import fact_from_tables

MAX_WAIT_SECONDS = 1800
SLICE_SECONDS = 86_400
_SECOND, _HOUR = 1_000_000, 3_600_000_000
_ZONE = ["service_type", "zone_id"]


def _micros(time: str) -> Column:
    return F.unix_micros(wallclock_as_instant(time))


def cab_events(fact: DataFrame, max_wait: int, slice_length: int) -> DataFrame:
    """Drop-offs (``is_cab``) and pickups by service, zone and moment, dealt out to slices of time.

    Cabs that can still be waiting when their slice ends also come in the next
    one. The rows of a slice lie in one partition, so that grouping or joining
    by slice moves none of them again.
    """
    trips = fact.select("service_type", "pickup_zone_id", "dropoff_zone_id", _micros("pickup_datetime").alias("start"), _micros("dropoff_datetime").alias("end"))
    trips = trips.where(F.col("end") > F.col("start"))
    ends = F.array(
        F.struct(F.col("dropoff_zone_id").alias("zone_id"), F.col("end").alias("at"), F.lit(True).alias("is_cab")),
        F.struct(F.col("pickup_zone_id").alias("zone_id"), F.col("start").alias("at"), F.lit(False).alias("is_cab")),
    )
    until = F.when(F.col("is_cab"), F.col("at") + max_wait).otherwise(F.col("at"))
    slices = F.sequence(F.floor(F.col("at") / slice_length), F.floor(until / slice_length))
    events = trips.select("service_type", F.inline(ends)).where("service_type IS NOT NULL AND zone_id IS NOT NULL")
    return events.select("*", F.explode(slices).alias("slice")).repartition(*_ZONE, "slice")


class Moments:
    """The events of one slice in order of time; cabs are numbered as they come."""

    def __init__(self, events: pa.Table, start: int, max_wait: int) -> None:
        at, is_cab = events["at"].to_numpy(), events["is_cab"].to_numpy()
        self.cab_times, cabs = np.unique(at[is_cab], return_counts=True)
        self.pickup_times, self.pickups = np.unique(at[~is_cab], return_counts=True)
        self.carried = self.cab_times < start
        self.arrived = np.cumsum(cabs)
        arrived = np.concatenate([[0], self.arrived])
        self.gone = arrived[np.searchsorted(self.cab_times, self.pickup_times - max_wait)]
        self.here = arrived[np.searchsorted(self.cab_times, self.pickup_times, side="right")]

    def first_before(self, moment: int) -> int:
        """How many cabs came before a moment."""
        return int(np.concatenate([[0], self.arrived])[np.searchsorted(self.cab_times, moment)])

    def taken(self, start: int) -> tuple[np.ndarray, np.ndarray]:
        """For each moment with pickups, the first cab taken and the one after the last, if ``start`` cabs are gone at first."""
        first, after, number = [], [], start
        for gone, here, pickups in zip(self.gone.tolist(), self.here.tolist(), self.pickups.tolist(), strict=True):
            number = max(number, gone)
            first.append(number)
            number = min(number + pickups, here)
            after.append(number)
        return np.array(first, np.int64), np.array(after, np.int64)


def _summary(max_wait: int, slice_length: int):
    """How many cabs are gone at the end of a slice, for the least and the most that can be gone at its start."""

    def summary(key: tuple, events: pa.Table) -> pa.Table:
        start = key[2].as_py() * slice_length
        moments = Moments(events, start, max_wait)
        most = moments.first_before(start)
        low, high = (int(moments.taken(n)[1][-1]) if len(moments.pickups) else n for n in (0, most))
        values = [*(k.as_py() for k in key), int(moments.pickups.sum()), low, high, moments.first_before(start + slice_length - max_wait)]
        names = ["service_type", "zone_id", "slice", "pickups", "low", "high", "before"]
        return pa.table({name: [value] for name, value in zip(names, values, strict=True)})

    return summary


def _chain(slices: pa.Table) -> pa.Table:
    """How many of the carried cabs are gone when each slice of a zone starts."""
    slices, gone, starts, following = slices.sort_by("slice"), 0, [], None
    for row in slices.to_pylist():
        gone = gone if row["slice"] == following else 0
        starts.append(gone)
        gone = max(min(max(gone + row["pickups"], row["low"]), row["high"]) - row["before"], 0)
        following = row["slice"] + 1
    return slices.select([*_ZONE, "slice"]).append_column("gone", pa.array(starts, pa.int64()))


def _match(max_wait: int, slice_length: int):
    """Drop-offs, cabs taken and their waits by hour of the drop-off."""

    def match(key: tuple, events: pa.Table) -> pa.Table:
        moments = Moments(events, key[2].as_py() * slice_length, max_wait)
        hour = moments.cab_times // _HOUR % 24
        drops, taken, waited = (np.zeros(24, np.int64) for _ in range(3))
        own = ~moments.carried
        np.add.at(drops, hour[own], np.diff(moments.arrived, prepend=0)[own])
        if len(moments.cab_times) and len(moments.pickups):
            first, after = moments.taken(events["gone"][0].as_py())
            # Between two edges all cabs came at one moment and left at one moment.
            edges = np.unique(np.concatenate([[0], moments.arrived, first, after]))
            cabs, sizes = edges[:-1], np.diff(edges)
            pickup = np.minimum(np.searchsorted(after, cabs, side="right"), len(after) - 1)
            left = (first[pickup] <= cabs) & (cabs < after[pickup])
            cabs, sizes, pickup = cabs[left], sizes[left], pickup[left]
            cab = np.searchsorted(moments.arrived, cabs, side="right")
            np.add.at(taken, hour[cab], sizes)
            np.add.at(waited, hour[cab], sizes * (moments.pickup_times[pickup] - moments.cab_times[cab]))
        used = np.flatnonzero(drops + taken)
        names = {name: [k.as_py()] * len(used) for name, k in zip(_ZONE, key, strict=False)}
        return pa.table({
            "service_type": pa.array(names["service_type"], pa.string()), "zone_id": pa.array(names["zone_id"], pa.int64()),
            "hour": pa.array(used.astype(np.int32)), "dropoffs": drops[used], "taken": taken[used], "waited": waited[used],
        })

    return match


def cab_waiting_times(fact: DataFrame, max_wait_seconds: int = MAX_WAIT_SECONDS, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Per service, zone and hour of the drop-off: cabs set free, how many were taken, and their mean wait in minutes.

    A cab waits in the zone of its last drop-off for at most
    ``max_wait_seconds``. Every pickup takes the cab that has waited longest
    there, or none. Drop-offs come before pickups of the same moment. Trips
    that miss a time or do not end after they start are left out.
    """
    if max_wait_seconds > slice_seconds:
        raise ValueError("cabs cannot wait longer than a slice of time lasts")
    max_wait, length = max_wait_seconds * _SECOND, slice_seconds * _SECOND
    events = cab_events(fact, max_wait, length)
    slices = events.groupBy(*_ZONE, "slice").applyInArrow(
        _summary(max_wait, length),
        "service_type string, zone_id bigint, slice bigint, pickups bigint, low bigint, high bigint, before bigint",
    )
    starts = slices.groupBy(*_ZONE).applyInArrow(_chain, "service_type string, zone_id bigint, slice bigint, gone bigint")
    hours = (
        events.join(starts, [*_ZONE, "slice"])
        .groupBy(*_ZONE, "slice")
        .applyInArrow(_match(max_wait, length), "service_type string, zone_id bigint, hour int, dropoffs bigint, taken bigint, waited bigint")
    )
    return hours.groupBy(*_ZONE, "hour").agg(
        F.sum("dropoffs").alias("dropoffs"), F.sum("taken").alias("taken"),
        F.try_divide(F.sum("waited") / (60 * _SECOND), F.sum("taken")).alias("avg_wait_min"),
    )


def run_cab_waiting_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cab_waiting_times(fact_from_tables(spark, tables_dir))
