"""Waiting cabs against a queue that is walked event by event."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import defaultdict, deque

import pytest

from cabflow.plans.models import fact_from_tables
from cabflow.plans.waiting import cab_waiting_times, run_cab_waiting_times

COLUMNS = (
    "service_type string, pickup_zone_id bigint, dropoff_zone_id bigint, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz"
)


def _queues(trips: list[tuple], max_wait: int) -> dict:
    events = []
    for service, start_zone, end_zone, start, end in trips:
        if start is not None and end is not None and end > start:
            events += [(end, 0, service, end_zone), (start, 1, service, start_zone)]
    free, out = defaultdict(deque), defaultdict(lambda: [0, 0, 0.0])
    for at, pickup, service, zone in sorted(events):
        cabs = free[service, zone]
        if not pickup:
            cabs.append(at)
            out[service, zone, at.hour][0] += 1
            continue
        while cabs and (at - cabs[0]).total_seconds() > max_wait:
            cabs.popleft()
        if cabs:
            dropped = cabs.popleft()
            out[service, zone, dropped.hour][1] += 1
            out[service, zone, dropped.hour][2] += (at - dropped).total_seconds() / 60
    return {k: (n, taken, pytest.approx(waited / taken) if taken else None) for k, (n, taken, waited) in out.items()}


def _got(df) -> dict:
    return {tuple(r)[:3]: tuple(r)[3:] for r in df.collect()}


@pytest.mark.parametrize(("max_wait", "slice_seconds"), [(1800, 86_400), (1800, 1800), (600, 3600), (0, 1800)])
def test_every_cab_leaves_once(spark, max_wait, slice_seconds):
    """Busy and quiet zones, pickups ahead of drop-offs and behind them, many events at one moment, midnights."""
    rng = random.Random(max_wait + slice_seconds)
    first = dt.datetime(2021, 3, 13, 20)
    trips = []
    for _ in range(6000):
        zone = rng.choice([1, 1, 1, 2, 3])
        start = first + dt.timedelta(seconds=rng.choice([60, 1, 1]) * rng.randrange(1 + 100_000 // zone))
        end = start + dt.timedelta(seconds=rng.choice([-5, 0, 60, 600, 1800, 4000]))
        trips.append((rng.choice(["Green", "Yellow"]), zone, rng.choice([1, 2, 3, 4]), start, end))
    trips += [("Green", 1, 1, None, first), ("Green", 1, 1, first, None)]
    trips += [("Green", 9, 8, first, first + dt.timedelta(minutes=1)), ("Green", 8, 7, first + dt.timedelta(minutes=31), first + dt.timedelta(days=40))]
    df = spark.createDataFrame(trips, COLUMNS)
    assert _got(cab_waiting_times(df, max_wait, slice_seconds)) == _queues(trips, max_wait)


def test_waiting_over_the_fact(spark, small):
    fact = fact_from_tables(spark, small).select("service_type", "pickup_zone_id", "dropoff_zone_id", "pickup_datetime", "dropoff_datetime")
    assert _got(run_cab_waiting_times(spark, small)) == _queues([tuple(r) for r in fact.collect()], 1800)


def test_events_are_exchanged_once(spark, tiny):
    waits = run_cab_waiting_times(spark, tiny)
    waits.collect()
    plan = waits._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    moved = re.findall(r"(ReusedExchange \[.*)?Exchange hashpartitioning\(service_type#\d+, zone_id#\d+L, slice#\d+L, \d+\), REPARTITION_BY_COL", plan)
    assert sorted(map(bool, moved)) == [False, True]


def test_trips_without_a_zone_or_service_wait_nowhere(spark):
    first, end = dt.datetime(2021, 3, 13, 23, 50), dt.datetime(2021, 3, 13, 23, 55)
    trips = [("Green", None, 1, first, end), (None, 1, 1, first, end), ("Green", 1, None, end, end + dt.timedelta(minutes=10))]
    assert _got(cab_waiting_times(spark.createDataFrame(trips, COLUMNS))) == {("Green", 1, 23): (1, 1, 0.0)}


def test_waits_longer_than_a_slice_are_refused(spark):
    with pytest.raises(ValueError, match="slice"):
        cab_waiting_times(spark.createDataFrame([], COLUMNS), 100, 50)


def test_no_trips(spark):
    assert cab_waiting_times(spark.createDataFrame([], COLUMNS)).count() == 0
