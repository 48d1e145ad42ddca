"""Versions of zones over several deliveries."""

from __future__ import annotations

import datetime as dt

import pytest

from cabflow.plans import history

JAN, MAY, SEP, OCT = (dt.date(2021, m, 1) for m in (1, 5, 9, 10))


def _lookup(spark, *rows):
    return spark.createDataFrame(rows, "locationid bigint, borough string, zone string, service_zone string")


def _rows(df):
    return sorted((r.locationid, r.zone, r.valid_from, r.valid_to) for r in df.collect())


def test_zones_change_leave_and_return(spark):
    table = "zone_history_for_test"
    first = _lookup(spark, (1, "B", "one", "x"), (2, "B", "two", "x"), (3, None, "three", None))
    second = _lookup(spark, (1, "B", "One", "x"), (3, None, "three", None))
    history.record_zones(first, JAN, table)
    changed = [(1, "One", MAY, None), (1, "one", JAN, MAY), (2, "two", JAN, MAY), (3, "three", JAN, None)]
    assert _rows(history.record_zones(second, MAY, table)) == changed
    assert _rows(history.record_zones(second, MAY, table)) == changed
    assert _rows(history.record_zones(first, JAN, table)) == changed
    assert _rows(history.record_zones(second, SEP, table)) == changed
    back = _rows(history.record_zones(first, OCT, table))
    assert back == [(1, "One", MAY, OCT), (1, "one", JAN, MAY), (1, "one", OCT, None), (2, "two", JAN, MAY), (2, "two", OCT, None), (3, "three", JAN, None)]
    with pytest.raises(ValueError, match="differ"):
        history.record_zones(first, MAY, table)
    assert _rows(spark.table(table)) == back


def test_trips_count_under_the_version_of_their_pickup(spark):
    versions = spark.createDataFrame(
        [(1, "B", "one", "x", JAN, MAY), (1, "B", "uno", "x", SEP, None), (2, "B", "two", "x", JAN, None)],
        "locationid bigint, borough string, zone string, service_zone string, valid_from date, valid_to date",
    )
    times = [dt.datetime(2020, 12, 31, 23, 59), dt.datetime(2021, 1, 1), dt.datetime(2021, 4, 30, 23, 59), dt.datetime(2021, 5, 1), dt.datetime(2022, 1, 1), None]
    trips = spark.createDataFrame([(1, t) for t in times] + [(None, times[1])], "pickup_locationid int, pickup_datetime timestamp_ntz")
    got = {(r.zone, r.trips) for r in history.zone_lookup_history(versions, trips).collect()}
    assert got == {("one", 2), ("uno", 1), ("two", 0)}
