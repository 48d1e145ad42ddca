"""Publishing in one step, and deliveries that are let in or refused."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cabflow.plans.models import dim_zones_model
from cabflow.plans.release import FactRelease, usable_rows
from cabflow.schemas import GREEN_RAW
from cabflow.session import shared_dir
from cabflow.sinks.catalog import publish_table
from cabflow.sources import tables


def test_one_copy_is_kept_and_shown(spark):
    for rows in (3, 5, 0, 7):
        assert publish_table(spark.range(rows), "published_for_test").count() == rows
        copies = [spark.table(f"published_for_test_{s}").count() for s in "ab" if spark.catalog.tableExists(f"published_for_test_{s}")]
        assert sum(copies) == rows


def test_deliveries_count_only_once_they_pass(spark, tiny):
    release = FactRelease(spark, dim_zones_model(tables.taxi_zones(spark, tiny)), "release_for_test", min_share=0.9)
    with pytest.raises(LookupError):
        release.fact()
    raw = tables.green_trips(spark, tiny).where("source_file like '%2021-01%'")
    rows, usable = usable_rows(raw, release.zones)
    assert 0.9 * rows <= usable < rows
    broken = raw.withColumn("DOLocationID", F.when(F.col("VendorID") == 1, F.col("DOLocationID")))
    assert not release.deliver(broken, "green", "green_2021-01")
    assert release.refused("green").count() == rows
    assert release.deliver(raw, "green", "green_2021-01")
    held = release.fact().count()
    assert held > 0 and release.deliver(raw, "green", "green_2021-01") and release.fact().count() == held
    audit = sorted((r.attempt, r.published, r.rows, r.fact_rows) for r in release.audit().collect())
    assert audit == [(1, False, rows, 0), (2, True, rows, held), (3, True, rows, held)]


def _green(spark, fares, day="2021-01-05"):
    """One trip for each hour and fare, all by one vendor within one zone; made up for the test."""
    trips = spark.createDataFrame(fares, "hour string, fare double")
    known = {
        "VendorID": F.lit(2), "PULocationID": F.lit(7), "DOLocationID": F.lit(7), "fare_amount": F.col("fare"),
        "lpep_pickup_datetime": F.concat(F.lit(f"{day} "), "hour", F.lit(":00:00")),
    }
    return trips.select(*[known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in GREEN_RAW])


def _release(spark, name):
    zone = [(7, "Queens", "Astoria", "Boro Zone")]
    return FactRelease(spark, spark.createDataFrame(zone, "locationid bigint, borough string, zone string, service_zone string"), name)


def test_a_delivery_writes_only_what_it_brings(spark):
    release = _release(spark, "small_steps_for_test")
    many = [(f"{h:02d}", 5.0) for h in range(24)]
    files = lambda: set(glob.glob(f"{shared_dir(spark)}/cabflow/tables/small_steps_for_test*/**/*.parquet", recursive=True))
    for month in (1, 2, 3):
        release.deliver(_green(spark, many, f"2021-{month:02d}-05"), "green", f"month-{month}")
    before = files()
    release.deliver(_green(spark, many[:1], "2021-04-05"), "green", "month-4")
    assert release.fact().count() == 73
    assert sum(pq.ParquetFile(f).metadata.num_rows for f in files() - before) < 24


def test_repeats_across_deliveries(spark):
    release = _release(spark, "repeats_for_test")
    fares = lambda: sorted((r.pickup_datetime.hour if r.pickup_datetime else -1, float(r.fare_amount)) for r in release.fact().collect())
    release.deliver(_green(spark, [("08", 5.0), ("08", 6.0), ("09", 7.0), ("09", 7.0)]), "green", "first")
    assert fares() == [(8, 5.0), (9, 7.0)]
    release.deliver(_green(spark, [("08", 4.0), ("09", 8.0), (None, 2.0), (None, 1.0)]), "green", "second")
    assert fares() == [(-1, 1.0), (8, 4.0), (9, 7.0)]
    release.deliver(_green(spark, [("10", 9.0)]), "green", "second")
    assert fares() == [(8, 5.0), (9, 7.0), (10, 9.0)]
    assert [r.fact_rows for r in release.audit().orderBy("source_file", "attempt").collect()] == [2, 3, 3]
