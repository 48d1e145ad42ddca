import glob
import os

import pytest
from pyspark.sql import functions as F

from cabflow.plans import merge, models
from cabflow.schemas import FACT_COLUMNS, GREEN_RAW
from cabflow.sources import tables
from tests.oracle import assert_same_rows, duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_upsert_month_equals_full_fact(spark, folder, tmp_path):
    out = merge.upsert_month_into_fact(spark, folder, str(tmp_path))
    assert out.columns == FACT_COLUMNS
    assert_same_rows(out, duck(folder), models.FACT_TRIPS_SQL)


def test_merge_leaves_files_alone_and_is_idempotent(spark, folder, tmp_path):
    store = str(tmp_path / "store")
    zones = models.dim_zones_model(tables.taxi_zones(spark, folder))
    raw = {s: tables.raw_trips(spark, folder, s) for s in ("green", "yellow")}
    month = F.col("source_file").isin("green_tripdata_2021-12.parquet", "yellow_tripdata_2021-12.csv.gz")
    merge.merge_raw(store, {s: d.where(~month) for s, d in raw.items()}, zones, "year")
    before = {f: os.path.getmtime(f) for f in glob.glob(f"{store}/batch=year/*.parquet")}
    merge.merge_raw(store, {s: d.where(month) for s, d in raw.items()}, zones, "month")
    first = sorted(map(tuple, merge.fact_from_store(spark, store).collect()))
    for again in ("month", "month-again"):
        merge.merge_raw(store, {s: d.where(month) for s, d in raw.items()}, zones, again)
        assert sorted(map(tuple, merge.fact_from_store(spark, store).collect())) == first
    assert before and {f: os.path.getmtime(f) for f in before} == before
    merge.compact_store(spark, store, str(tmp_path / "compacted"))
    assert sorted(map(tuple, merge.fact_from_store(spark, str(tmp_path / "compacted")).collect())) == first


def test_store_holds_source_values_once(spark, tmp_path):
    zones = spark.createDataFrame([(7, "Queens", "Astoria", "Boro Zone")], "locationid bigint, borough string, zone string, service_zone string")
    known = {
        "VendorID": F.lit(2), "PULocationID": F.lit(7), "DOLocationID": F.lit(7), "fare_amount": F.col("id") + 0.5,
        "lpep_pickup_datetime": F.lit("2021-01-05 08:00:00"),
    }
    raw = spark.range(3).select(*[known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in GREEN_RAW])
    for batch, lowest in (("first", 1), ("second", 0)):
        merge.merge_raw(str(tmp_path), {"green": raw.where(F.col("fare_amount") > lowest)}, zones, batch)
    stored = spark.read.parquet(str(tmp_path))
    assert "fare_amount" not in stored.columns and "_order" in stored.columns
    (trip,) = merge.fact_from_store(spark, str(tmp_path)).collect()
    assert (float(trip.fare_amount), trip.pickup_zone, trip.tripid) == (0.5, "Astoria", stored.first().tripid)
