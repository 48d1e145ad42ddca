import datetime as dt
import glob
import os

import pytest

from cabflow.plans import deliveries, model_tests
from cabflow.sources import tables
from tests.oracle import assert_same_rows, duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def _times(lake: str) -> dict[str, float]:
    return {f: os.path.getmtime(f) for f in glob.glob(f"{lake}/**/*.parquet", recursive=True)}


def test_model_tests_match_reference_sql(spark, folder):
    assert_same_rows(model_tests.test_trip_models(spark, folder), duck(folder), model_tests.TEST_TRIP_MODELS_SQL)


def test_model_failures_of_small_models(spark):
    zones = spark.createDataFrame([(1,), (2,), (2,), (None,)], "locationid bigint")
    columns = "tripid string, pickup_datetime timestamp_ntz, pickup_locationid int, dropoff_location_id int, payment_type int"
    now = dt.datetime(2021, 1, 1)
    staged = spark.createDataFrame(
        [("a", now, 1, 2, 1), ("a", None, 3, None, 0), (None, now, 2, 4, None), (None, now, 9, 9, 7)], columns
    )
    fact = spark.createDataFrame(
        [("Green", "a", now), ("Yellow", "a", now), ("Yellow", "b", now), ("Yellow", "b", None)],
        "service_type string, tripid string, pickup_datetime timestamp_ntz",
    )
    got = {r[:3]: r[3:] for r in model_tests.model_failures(zones, {"s": staged, "none": staged.limit(0)}, fact).collect()}
    assert len(got) == 17
    assert got["dim_zones", "locationid", "unique"] == (4, 2)
    assert got["dim_zones", "locationid", "not_null"] == (4, 1)
    assert got["s", "tripid", "unique"] == got["s", "tripid", "not_null"] == (4, 2)
    assert got["s", "pickup_locationid", "relationships"] == (4, 2)
    assert got["s", "dropoff_location_id", "relationships"] == (4, 2)
    assert got["s", "payment_type", "accepted_values"] == (4, 2)
    assert got["fact_trips", "tripid", "unique"] == (4, 2)
    assert got["none", "tripid", "unique"] == (0, 0)


def test_ledger_matches_reference_sql(spark, folder):
    ledger = deliveries.monthly_delivery_ledger(spark, folder)
    assert_same_rows(ledger, duck(folder), deliveries.MONTHLY_DELIVERY_LEDGER_SQL)
