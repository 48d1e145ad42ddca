"""Parsing of wall-clock texts."""

import datetime as dt

import pytest

from cabflow.functions.timestamps import (
    instant_as_wallclock,
    micros_between,
    parse_wallclock,
    try_parse_wallclock,
    wallclock_as_instant,
)

TEXTS = {
    "2021-03-14 02:30:00": dt.datetime(2021, 3, 14, 2, 30),  # skipped by daylight saving
    "2021-12-31 23:59:59": dt.datetime(2021, 12, 31, 23, 59, 59),
    "2021-12-31 23:59:59\n": None,
    " 2021-12-31 23:59:59": None,
    "2021-02-30 10:00:00": None,
    "2021-02-20 24:00:00": None,
    "2021-02-20 10:60:00": None,
    "2021-02-20": None,
    None: None,
}


def test_only_exact_texts_parse(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "t string")
    assert {r.t: r.p for r in df.select("t", try_parse_wallclock("t").alias("p")).collect()} == TEXTS


def test_strict_parsing_fails_on_a_bad_text(spark):
    good = spark.createDataFrame([("2021-12-31 23:59:59",), (None,)], "t string")
    assert good.select(parse_wallclock("t").alias("p")).where("p is null").count() == 1
    with pytest.raises(Exception, match="unparseable"):
        spark.createDataFrame([("2021-12-31 23:59:59\n",)], "t string").select(parse_wallclock("t")).collect()


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_differences_ignore_the_session_time_zone(spark, zone):
    """Readings around and inside the hour that New York skips on 14 March 2021."""
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        skipped, later = dt.datetime(2021, 3, 14, 2, 30), dt.datetime(2021, 3, 14, 3, 10, 0, 5)
        df = spark.createDataFrame([(skipped, later), (later, None)], "a timestamp_ntz, b timestamp_ntz")
        got = df.select(micros_between("a", "b"), instant_as_wallclock(wallclock_as_instant("a"))).collect()
        assert [tuple(r) for r in got] == [(40 * 60_000_000 + 5, skipped), (None, later)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
