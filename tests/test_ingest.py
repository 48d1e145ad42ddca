import datetime as dt
import glob
import os
import shutil

import pytest
from pyspark.errors import AnalysisException
from cabflow.plans import ingest
from cabflow.sources import tables
from tests.oracle import assert_same_rows, duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def lake(spark, folder, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("lake") / "green")
    result = ingest.months_to_daily_lake(tables.green_trips(spark, folder), root)
    return root, result


def test_csv_to_lake_writes_gzip_month_datasets(spark, folder, tmp_path):
    raw = tables.yellow_trips(spark, folder)
    root = str(tmp_path / "lake")
    result = ingest.csv_to_lake(raw, root)
    assert_same_rows(result.output, duck(folder), ingest.CSV_TO_LAKE_SQL)
    assert len(result.paths) == 12
    assert all(p.endswith(".parquet") and "/data/yellow/yellow_tripdata_2021-" in p for p in result.paths)
    assert glob.glob(f"{result.paths[0]}/*.gz.parquet")
    march = [p for p in result.paths if p.endswith("2021-03.parquet")][0]
    april = [p for p in result.paths if p.endswith("2021-04.parquet")][0]
    before = {f: os.path.getmtime(f) for f in glob.glob(f"{april}/*")}
    again = ingest.csv_to_lake(raw, root, source_files=["yellow_tripdata_2021-03.csv.gz"])
    assert again.paths == [march]
    assert {f: os.path.getmtime(f) for f in glob.glob(f"{april}/*")} == before


def test_lake_external_table(spark, folder, lake):
    root, result = lake
    assert spark.catalog.tableExists(ingest.LAKE_TABLE)
    assert_same_rows(spark.table(ingest.LAKE_TABLE), duck(folder), ingest.LAKE_EXTERNAL_TABLE_SQL)
    assert [f.name for f in spark.table(ingest.LAKE_TABLE).schema.fields][0] == "vendor_id"
    again = ingest.register_lake_table(spark, root)
    assert again.count() == result.output.count()


def test_list_pickup_dates_in_order(spark, folder):
    out = ingest.list_pickup_dates(tables.green_trips(spark, folder))
    assert_same_rows(out, duck(folder), ingest.LIST_PICKUP_DATES_SQL)
    dates = [r[0] for r in out.collect()]
    real = [d for d in dates if d is not None]
    assert real == sorted(real) and (None not in dates or dates[-1] is None)


def _month_files(spark, tables_dir, base, months):
    for month in months:
        raw = tables.green_trips(spark, tables_dir).where(f"source_file = 'green_tripdata_2021-{month:02d}.parquet'")
        raw.drop("source_file").write.parquet(f"{base}/green_tripdata_2021-{month:02d}.parquet")


def test_command_line_unifies_months(spark, tiny, tmp_path):
    """One file lacks columns and names the others in capitals, in another order and as whole numbers."""
    from cabflow import cli

    _month_files(spark, tiny, tmp_path, [1, 2])
    rows = [(2, 7, "2021-03-14 02:30:00", None)]
    odd = spark.createDataFrame(rows, "PASSENGER_COUNT int, vendorid int, Tpep_Pickup_Datetime string, tpep_dropoff_datetime string")
    odd.write.parquet(f"{tmp_path}/yellow_tripdata_2021-03.parquet")
    result = cli.run(spark, ["unify-months", "--base", str(tmp_path), "--out", f"{tmp_path}/out"])
    green = tables.green_trips(spark, tiny).where("source_file < 'green_tripdata_2021-03'").count()
    assert dict(map(tuple, result.output.groupBy("service").count().collect())) == {"green": green, "yellow": 1}
    only = result.output.where("service = 'yellow'").first()
    assert (only.file_month, only.passenger_count, only.VendorID) == (3, 2.0, 7)
    assert only.pickup_datetime == dt.datetime(2021, 3, 14, 2, 30) and only.dropoff_datetime is None and only.trip_type is None


def test_unified_months_need_their_files_and_real_times(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        ingest.unify_monthly_files(spark, str(tmp_path))
    bad = spark.createDataFrame([("2021-13-01 00:00:00", None)], "tpep_pickup_datetime string, tpep_dropoff_datetime string")
    bad.write.parquet(f"{tmp_path}/yellow_tripdata_2021-01.parquet")
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        ingest.unify_monthly_files(spark, str(tmp_path), ("yellow",), months=[1, 2])
    with pytest.raises(Exception, match="unparseable wall-clock time"):
        ingest.unify_monthly_files(spark, str(tmp_path)).collect()


def test_load_stops_on_a_mistyped_table(spark, tmp_path, tiny):
    for name in ("yellow_trips", "green_trips", "taxi_zones"):
        df = spark.read.parquet(f"{tiny}/{name}.parquet")
        if name == "green_trips":
            df = df.withColumn("VendorID", df.VendorID.cast("string"))
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    with pytest.raises(ValueError, match="VendorID"):
        ingest.run_green_csv_to_db(spark, str(tmp_path))
