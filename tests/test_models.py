import glob

import pytest
from pyspark.sql import functions as F

from cabflow.plans import models
from cabflow.schemas import FACT_COLUMNS, STAGING_COLUMNS
from cabflow.session import table_dir
from tests.oracle import assert_same_rows, duck


@pytest.fixture(scope="module")
def con(small):
    return duck(small)


def test_fact_matches_reference_sql(spark, small, con):
    fact = models.fact_from_tables(spark, small)
    assert fact.columns == FACT_COLUMNS
    assert_same_rows(fact, con, models.FACT_TRIPS_SQL)


def test_fact_types(spark, tiny):
    types = dict(models.fact_from_tables(spark, tiny).dtypes)
    assert types["trip_distance"] == "decimal(18,2)"
    assert types["pickup_datetime"] == "timestamp_ntz"
    assert types["vendorid"] == "int"
    assert types["pickup_zone_id"] == "bigint"


@pytest.mark.parametrize("service", ["green", "yellow"])
@pytest.mark.parametrize("is_test_run", [True, False])
def test_staging_matches_reference_sql(spark, small, con, service, is_test_run):
    stg = models.stg_service(spark, small, service, is_test_run)
    assert stg.columns == STAGING_COLUMNS
    assert_same_rows(stg, con, models.staging_sql(service, is_test_run))


def test_dim_zones(spark, tiny):
    dim = models.dim_zones_model(spark.read.parquet(f"{tiny}/taxi_zones.parquet"))
    assert dim.count() == 265
    labels = {r[0] for r in dim.select("service_zone").distinct().collect()}
    assert "Boro Zone" not in labels and "Green Zone" in labels


def test_surrogate_key_known_value(spark):
    from cabflow.functions.keys import surrogate_key
    from cabflow.functions.timestamps import wallclock_text

    df = spark.createDataFrame([(1.0, "2021-01-01 00:30:10")], "v double, t string")
    key = df.select(
        surrogate_key(F.col("v").cast("int"), wallclock_text(F.col("t").cast("timestamp_ntz")))
    ).first()[0]
    assert key == "960f9cd3ea05fd0d54f70542d2dd30b7"


def test_dedupe_is_independent_of_partitioning(spark, tiny):
    src = models.staging_source(spark.read.parquet(f"{tiny}/yellow_trips.parquet"), "yellow")
    a = models.stg_rides(src, False)
    b = models.stg_rides(src.repartition(7, "fare_amount"), False)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_fact_by_month_matches_fact_and_prunes_months(spark, small, con):
    table = models.fact_trips_by_month(spark, small)
    assert_same_rows(table, con, models.FACT_TRIPS_BY_MONTH_SQL)
    late = table.where("pickup_month >= DATE'2021-10-01'").select("tripid")
    late.createOrReplaceTempView("late_months")
    plan = spark.sql("EXPLAIN SELECT * FROM late_months").first()[0]
    assert "PartitionFilters: [isnotnull(pickup_month" in plan
    want = con.execute(
        f"SELECT count(*) FROM ({models.FACT_TRIPS_BY_MONTH_SQL}) t WHERE pickup_month >= DATE '2021-10-01'"
    ).fetchone()[0]
    assert late.count() == want


def test_build_trip_models_in_order(spark, tiny):
    for _ in range(2):  # a rebuild gives the same
        built = {r[0]: r for r in models.build_trip_models(spark, tiny, is_test_run=False).collect()}
    stored = spark.table("fact_trips")
    assert stored.count() == models.fact_from_tables(spark, tiny).count() > 0
    assert spark.table("dim_zones").count() == spark.table("taxi_zone_lookup").count() == 265
    assert len(built) >= 5


def test_seed_and_sources_are_stored(spark, tiny):
    assert_same_rows(models.load_zone_seed(spark, tiny), duck(tiny), models.ZONE_SEED_SQL)
    assert_same_rows(models.load_staging_sources(spark, tiny), duck(tiny), models.STAGING_SOURCES_SQL)


def test_rebuilt_tables_leave_no_earlier_files(spark, tiny):
    first = {name: set(spark.table(name).inputFiles()) for name in _built(spark, tiny)}
    spark.sql("DROP TABLE fact_trips")  # a new session knows no table, but finds the files
    for name in _built(spark, tiny):
        folder = table_dir(spark, name).removeprefix("file:")
        held = {f for f in glob.glob(f"{folder}/**/*.parquet", recursive=True)}
        now = {f.removeprefix("file://") for f in spark.table(name).inputFiles()}
        assert held == now and not now & {f.removeprefix("file://") for f in first[name]}


def _built(spark, tables_dir):
    models.fact_trips(spark, tables_dir)
    models.fact_trips_by_month(spark, tables_dir)
    models.load_staging_sources(spark, tables_dir)
    return ["fact_trips", "fact_trips_by_month", "trip_data.green_rides"]
