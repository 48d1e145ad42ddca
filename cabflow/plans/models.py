"""The warehouse models: staging sources, staging views, zone dimension and trip fact.

Dependency order: zone seed -> ``dim_zones``; raw trips -> staging sources
(``trip_data.green_rides``, ``trip_data.yellow_rides``) -> staging views
(``stg_staging__green_rides``, ``stg_staging__yellow_rides``) -> ``fact_trips``.

Plan shape of the fact: one aggregation shuffle per service for the
deduplication (map-side combined, so repeated keys shrink before the shuffle),
then two broadcast hash joins against the 265-row zone dimension that add no
shuffle of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.functions.codes import payment_type_code, payment_type_description
from cabflow.functions.keys import surrogate_key
from cabflow.functions.numbers import as_cents, truncate_int
from cabflow.functions.timestamps import month_start, parse_wallclock, wallclock_text
from cabflow.functions.zones import relabel_service_zone
from cabflow.operators.cleaning import (
    drop_null_vendor,
    known_zones,
    snake_case_columns,
    tag_service,
    unify_timestamp_names,
)
from cabflow.operators.dedupe import keep_first
from cabflow.operators.joins import join_dropoff_zone, join_pickup_zone
from cabflow.operators.limits import test_run_limit
from cabflow.operators.sets import union_services
from cabflow.schemas import FACT_COLUMNS, STAGING_COLUMNS
from cabflow.sinks.catalog import materialize_table, materialize_view
from cabflow.sources import tables

# Columns of a staging source table, as the staging models read them.
STAGING_SOURCE_COLUMNS = [
    "vendorid",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "store_and_fwd_flag",
    "ratecode_id",
    "pulocation_id",
    "dolocation_id",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "payment_type",
]

# Deduplication key and the order that picks the surviving row of a key.
STAGING_KEY = ["vendorid", "tpep_pickup_datetime"]
SURVIVOR_ORDER = [
    "tpep_dropoff_datetime",
    "ratecode_id",
    "pulocation_id",
    "dolocation_id",
    "store_and_fwd_flag",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "payment_type",
]

MONEY_COLUMNS = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
]

SERVICE_LABELS = {"green": "Green", "yellow": "Yellow"}
STAGING_VIEWS = {"green": "stg_staging__green_rides", "yellow": "stg_staging__yellow_rides"}
SOURCE_TABLES = {"green": "trip_data.green_rides", "yellow": "trip_data.yellow_rides"}


# --------------------------------------------------------------------------- sources


def staging_source(raw: DataFrame, service: str) -> DataFrame:
    """Raw rows of one service in the staging source layout; nothing is filtered.

    Green ``lpep_`` times are renamed to ``tpep_``; yellow time texts are parsed
    as wall-clock times (a text that does not parse fails the job). Names are
    snake-cased and ``vendor_id`` becomes ``vendorid``.
    """
    if service == "yellow":
        raw = raw.withColumns(
            {
                "tpep_pickup_datetime": parse_wallclock("tpep_pickup_datetime"),
                "tpep_dropoff_datetime": parse_wallclock("tpep_dropoff_datetime"),
            }
        )
    else:
        raw = unify_timestamp_names(raw)
    df = snake_case_columns(raw).withColumnRenamed("vendor_id", "vendorid")
    return df.select(*STAGING_SOURCE_COLUMNS)


def staging_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both services' staging sources stacked, with a ``service`` column first."""
    frames = [
        staging_source(tables.raw_trips(spark, tables_dir, s), s).select(
            F.lit(s).alias("service"), *STAGING_SOURCE_COLUMNS
        )
        for s in tables.SERVICES
    ]
    return union_services(*frames)


def load_staging_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write ``trip_data.green_rides`` and ``trip_data.yellow_rides``; return both read back."""
    out = []
    for s in tables.SERVICES:
        src = staging_source(tables.raw_trips(spark, tables_dir, s), s)
        stored = materialize_table(src, SOURCE_TABLES[s])
        out.append(stored.select(F.lit(s).alias("service"), *STAGING_SOURCE_COLUMNS))
    return union_services(*out)


# --------------------------------------------------------------------------- staging


def stg_rides(source: DataFrame, is_test_run: bool = True) -> DataFrame:
    """Staging model over one staging source.

    Drops rows without a vendor, keeps one row per (vendor, pickup time) -- the
    first by drop-off time and then the remaining source columns, ascending with
    nulls last -- types and renames the columns and adds ``tripid``. In a test
    run only the 100 smallest tripids remain.
    """
    first = keep_first(drop_null_vendor(source), STAGING_KEY, SURVIVOR_ORDER)
    return test_run_limit(typed_staging(first), is_test_run).select(*STAGING_COLUMNS)


def survivor_order() -> Column:
    """The staging survivor order of a source row as one comparable struct (nulls last)."""
    fields = []
    for i, c in enumerate(SURVIVOR_ORDER):
        fields += [F.col(c).isNull().alias(f"n{i}"), F.col(c).alias(f"v{i}")]
    return F.struct(*fields)


def typed_staging(first: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Staging columns typed and renamed from surviving source rows, plus ``carry`` columns."""
    vendor = truncate_int("vendorid")
    pickup = F.col("tpep_pickup_datetime")
    return first.select(
        surrogate_key(vendor, wallclock_text(pickup)).alias("tripid"),
        vendor.alias("vendorid"),
        truncate_int("ratecode_id").alias("ratecode_id"),
        truncate_int("pulocation_id").alias("pickup_locationid"),
        truncate_int("dolocation_id").alias("dropoff_location_id"),
        pickup.alias("pickup_datetime"),
        F.col("tpep_dropoff_datetime").alias("dropoff_datetime"),
        F.col("store_and_fwd_flag"),
        truncate_int("passenger_count").alias("passenger_count"),
        as_cents("trip_distance").alias("trip_distance"),
        *[as_cents(c).alias(c) for c in MONEY_COLUMNS],
        payment_type_code("payment_type").alias("payment_type"),
        payment_type_description("payment_type").alias("payment_type_description"),
        *carry,
    )


def stg_service(spark: SparkSession, tables_dir: str, service: str, is_test_run: bool = True):
    return stg_rides(staging_source(tables.raw_trips(spark, tables_dir, service), service), is_test_run)


def stg_green_rides(spark: SparkSession, tables_dir: str, is_test_run: bool = True) -> DataFrame:
    """Green staging view ``stg_staging__green_rides``."""
    return materialize_view(stg_service(spark, tables_dir, "green", is_test_run), STAGING_VIEWS["green"])


def stg_yellow_rides(spark: SparkSession, tables_dir: str, is_test_run: bool = True) -> DataFrame:
    """Yellow staging view ``stg_staging__yellow_rides``, defined as the green one."""
    return materialize_view(stg_service(spark, tables_dir, "yellow", is_test_run), STAGING_VIEWS["yellow"])


# --------------------------------------------------------------------------- dimension


def dim_zones_model(seed: DataFrame) -> DataFrame:
    """Every zone of the seed, Unknown boroughs included, with 'Boro' relabelled 'Green'."""
    return seed.select(
        F.col("locationid").cast("bigint").alias("locationid"),
        "borough",
        "zone",
        relabel_service_zone("service_zone").alias("service_zone"),
    )


def load_zone_seed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace catalog table ``taxi_zone_lookup`` with the zone lookup, text kept as given."""
    seed = tables.taxi_zones(spark, tables_dir).select("locationid", "borough", "zone", "service_zone")
    return materialize_table(seed, "taxi_zone_lookup")


def dim_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild table ``dim_zones`` from the zone lookup."""
    dim = dim_zones_model(tables.taxi_zones(spark, tables_dir))
    return materialize_table(dim, "dim_zones")


# --------------------------------------------------------------------------- fact


def fact_trips_model(green: DataFrame, yellow: DataFrame, zones: DataFrame) -> DataFrame:
    """Both services' staged trips between known zones, with both ends' zone attributes."""
    trips = union_services(
        tag_service(green, SERVICE_LABELS["green"]), tag_service(yellow, SERVICE_LABELS["yellow"])
    )
    known = known_zones(zones)
    joined = join_dropoff_zone(join_pickup_zone(trips, known), known)
    return joined.select(*FACT_COLUMNS)


def fact_from_tables(spark: SparkSession, tables_dir: str, is_test_run: bool = False) -> DataFrame:
    """The fact computed from the raw tables, not stored."""
    return fact_trips_model(
        stg_service(spark, tables_dir, "green", is_test_run),
        stg_service(spark, tables_dir, "yellow", is_test_run),
        dim_zones_model(tables.taxi_zones(spark, tables_dir)),
    )


def fact_trips(spark: SparkSession, tables_dir: str, is_test_run: bool = False) -> DataFrame:
    """Rebuild table ``fact_trips`` and return it."""
    return materialize_table(fact_from_tables(spark, tables_dir, is_test_run), "fact_trips")


FACT_PARTITIONS = ["service_type", "pickup_month"]


def fact_trips_by_month(spark: SparkSession, tables_dir: str, is_test_run: bool = False) -> DataFrame:
    """Rebuild table ``fact_trips_by_month``: the trip fact partitioned by service and pickup month.

    A report over some months then reads only their folders, for example
    ``spark.table("fact_trips_by_month").where("pickup_month >= '2021-10-01'")``
    (the scan shows them as PartitionFilters). A rebalanced shuffle
    gives an ordinary (service, month) one file and splits a busy one over
    several tasks. Returns the table with the
    fact's columns and ``pickup_month``.
    """
    fact = fact_from_tables(spark, tables_dir, is_test_run).withColumn(
        "pickup_month", month_start("pickup_datetime")
    )
    laid_out = fact.hint("rebalance", *FACT_PARTITIONS)
    stored = materialize_table(laid_out, "fact_trips_by_month", tuple(FACT_PARTITIONS))
    return stored.select(*FACT_COLUMNS, "pickup_month")


# --------------------------------------------------------------------------- build


def build_trip_models(spark: SparkSession, tables_dir: str, is_test_run: bool = True) -> DataFrame:
    """Build seed, dimension, staging sources, staging views and fact, each after its inputs.

    Returns one row per model with its materialization and row count.
    """
    seed_df = tables.taxi_zones(spark, tables_dir).select("locationid", "borough", "zone", "service_zone")
    seed = materialize_table(seed_df, "taxi_zone_lookup")
    dim = materialize_table(dim_zones_model(seed), "dim_zones")
    staged = {}
    for s in tables.SERVICES:
        src = materialize_table(staging_source(tables.raw_trips(spark, tables_dir, s), s), SOURCE_TABLES[s])
        staged[s] = materialize_view(stg_rides(src, is_test_run), STAGING_VIEWS[s])
    fact_df = fact_trips_model(staged["green"], staged["yellow"], dim)
    fact = materialize_table(fact_df, "fact_trips")
    built = [
        ("taxi_zone_lookup", "seed", seed),
        ("dim_zones", "table", dim),
        (STAGING_VIEWS["green"], "view", staged["green"]),
        (STAGING_VIEWS["yellow"], "view", staged["yellow"]),
        ("fact_trips", "table", fact),
    ]
    counts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("model"), F.lit(kind).alias("materialization"), "rows"
        )
        for name, kind, df in built
    ]
    return union_services(*counts)


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables (views yellow_trips, green_trips,
# taxi_zones) that state what the models return; tests compare the models with them.

WALLCLOCK_SQL = "'%Y-%m-%d %H:%M:%S'"

STAGING_SOURCES_SQL = f"""
SELECT 'green' AS service, VendorID AS vendorid,
       lpep_pickup_datetime AS tpep_pickup_datetime, lpep_dropoff_datetime AS tpep_dropoff_datetime,
       store_and_fwd_flag, RatecodeID AS ratecode_id, PULocationID AS pulocation_id,
       DOLocationID AS dolocation_id, passenger_count, trip_distance, fare_amount, extra, mta_tax,
       tip_amount, tolls_amount, improvement_surcharge, total_amount, payment_type
FROM green_trips
UNION ALL
SELECT 'yellow', VendorID,
       strptime(tpep_pickup_datetime, {WALLCLOCK_SQL}), strptime(tpep_dropoff_datetime, {WALLCLOCK_SQL}),
       store_and_fwd_flag, RatecodeID, PULocationID, DOLocationID, passenger_count, trip_distance,
       fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
       payment_type
FROM yellow_trips
"""

_SURVIVOR_ORDER_SQL = (
    "tpep_dropoff_datetime ASC NULLS LAST, ratecode_id ASC NULLS LAST, pulocation_id ASC NULLS LAST, "
    "dolocation_id ASC NULLS LAST, store_and_fwd_flag ASC NULLS LAST, passenger_count ASC NULLS LAST, "
    "trip_distance ASC NULLS LAST, fare_amount ASC NULLS LAST, extra ASC NULLS LAST, "
    "mta_tax ASC NULLS LAST, tip_amount ASC NULLS LAST, tolls_amount ASC NULLS LAST, "
    "improvement_surcharge ASC NULLS LAST, total_amount ASC NULLS LAST, payment_type ASC NULLS LAST"
)
_MONEY_SQL = ", ".join(f"CAST({c} AS DECIMAL(18,2)) AS {c}" for c in MONEY_COLUMNS)
_PAYMENT_CASE_SQL = (
    "CASE CAST(trunc(payment_type) AS INTEGER) WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' "
    "WHEN 3 THEN 'No charge' WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' "
    "WHEN 6 THEN 'Voided trip' ELSE 'EMPTY' END"
)


def staging_sql(service: str, is_test_run: bool) -> str:
    """Reference SQL of one staging view."""
    limit = "ORDER BY tripid LIMIT 100" if is_test_run else ""
    return f"""
WITH src AS (
  SELECT * FROM ({STAGING_SOURCES_SQL}) s WHERE service = '{service}' AND vendorid IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY vendorid, tpep_pickup_datetime ORDER BY {_SURVIVOR_ORDER_SQL}) AS rn
  FROM src
)
SELECT md5(CAST(CAST(vendorid AS INTEGER) AS VARCHAR) || '-' ||
           coalesce(strftime(tpep_pickup_datetime, {WALLCLOCK_SQL}), '_dbt_utils_surrogate_key_null_'))
         AS tripid,
       CAST(vendorid AS INTEGER) AS vendorid,
       CAST(trunc(ratecode_id) AS INTEGER) AS ratecode_id,
       CAST(pulocation_id AS INTEGER) AS pickup_locationid,
       CAST(dolocation_id AS INTEGER) AS dropoff_location_id,
       tpep_pickup_datetime AS pickup_datetime,
       tpep_dropoff_datetime AS dropoff_datetime,
       store_and_fwd_flag,
       CAST(trunc(passenger_count) AS INTEGER) AS passenger_count,
       CAST(trip_distance AS DECIMAL(18,2)) AS trip_distance,
       {_MONEY_SQL},
       coalesce(CAST(trunc(payment_type) AS INTEGER), 0) AS payment_type,
       {_PAYMENT_CASE_SQL} AS payment_type_description
FROM ranked WHERE rn = 1
{limit}
"""


STG_GREEN_RIDES_SQL = staging_sql("green", is_test_run=True)
STG_YELLOW_RIDES_SQL = staging_sql("yellow", is_test_run=True)

DIM_ZONES_SQL = """
SELECT CAST(locationid AS BIGINT) AS locationid, borough, zone,
       replace(service_zone, 'Boro', 'Green') AS service_zone
FROM taxi_zones
"""

ZONE_SEED_SQL = "SELECT locationid, borough, zone, service_zone FROM taxi_zones"


def fact_sql(is_test_run: bool = False) -> str:
    """Reference SQL of the trip fact."""
    staged = ", ".join(f"t.{c}" for c in STAGING_COLUMNS)

    def role(alias: str, prefix: str) -> str:
        return (
            f"{alias}.locationid AS {prefix}_zone_id, {alias}.borough AS {prefix}_borough, "
            f"{alias}.zone AS {prefix}_zone, {alias}.service_zone AS {prefix}_service_zone"
        )

    return f"""
WITH t AS (
  SELECT *, 'Green' AS service_type FROM ({staging_sql('green', is_test_run)}) g
  UNION ALL
  SELECT *, 'Yellow' AS service_type FROM ({staging_sql('yellow', is_test_run)}) y
), z AS (
  SELECT * FROM ({DIM_ZONES_SQL}) d WHERE borough <> 'Unknown'
)
SELECT {staged}, t.service_type, {role('pz', 'pickup')}, {role('dz', 'dropoff')}
FROM t
JOIN z pz ON t.pickup_locationid = pz.locationid
JOIN z dz ON t.dropoff_location_id = dz.locationid
"""


FACT_TRIPS_SQL = fact_sql(is_test_run=False)

FACT_TRIPS_BY_MONTH_SQL = (
    f"SELECT *, CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month FROM ({FACT_TRIPS_SQL}) f"
)
