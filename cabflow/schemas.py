"""Canonical column layouts of the raw trip tables, the zone seed and the models."""

from __future__ import annotations

from pyspark.sql import types as T

# The 18 trip columns that both services share, in the order the loaders keep them.
SHARED_TRIP_COLUMNS = [
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "RatecodeID",
    "store_and_fwd_flag",
    "PULocationID",
    "DOLocationID",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
]

# Green-only columns appended after the shared ones by the green loader.
GREEN_EXTRA_COLUMNS = ["ehail_fee", "trip_type"]

_D = T.DoubleType()
_L = T.LongType()
_S = T.StringType()
_TS = T.TimestampNTZType()

YELLOW_RAW = T.StructType(
    [
        T.StructField("source_file", _S),
        T.StructField("VendorID", _L),
        T.StructField("tpep_pickup_datetime", _S),
        T.StructField("tpep_dropoff_datetime", _S),
        T.StructField("passenger_count", _D),
        T.StructField("trip_distance", _D),
        T.StructField("RatecodeID", _D),
        T.StructField("store_and_fwd_flag", _S),
        T.StructField("PULocationID", _L),
        T.StructField("DOLocationID", _L),
        T.StructField("payment_type", _D),
        T.StructField("fare_amount", _D),
        T.StructField("extra", _D),
        T.StructField("mta_tax", _D),
        T.StructField("tip_amount", _D),
        T.StructField("tolls_amount", _D),
        T.StructField("improvement_surcharge", _D),
        T.StructField("total_amount", _D),
        T.StructField("congestion_surcharge", _D),
    ]
)

GREEN_RAW = T.StructType(
    [
        T.StructField("source_file", _S),
        T.StructField("VendorID", _L),
        T.StructField("lpep_pickup_datetime", _TS),
        T.StructField("lpep_dropoff_datetime", _TS),
        T.StructField("store_and_fwd_flag", _S),
        T.StructField("RatecodeID", _D),
        T.StructField("PULocationID", _L),
        T.StructField("DOLocationID", _L),
        T.StructField("passenger_count", _D),
        T.StructField("trip_distance", _D),
        T.StructField("fare_amount", _D),
        T.StructField("extra", _D),
        T.StructField("mta_tax", _D),
        T.StructField("tip_amount", _D),
        T.StructField("tolls_amount", _D),
        T.StructField("ehail_fee", _D),
        T.StructField("improvement_surcharge", _D),
        T.StructField("total_amount", _D),
        T.StructField("payment_type", _D),
        T.StructField("trip_type", _D),
        T.StructField("congestion_surcharge", _D),
    ]
)

ZONES = T.StructType(
    [
        T.StructField("locationid", _L),
        T.StructField("borough", _S),
        T.StructField("zone", _S),
        T.StructField("service_zone", _S),
    ]
)

RAW_SCHEMAS = {"yellow_trips": YELLOW_RAW, "green_trips": GREEN_RAW, "taxi_zones": ZONES}

# Staging output: the typed, renamed columns of one deduplicated trip.
STAGING_COLUMNS = [
    "tripid",
    "vendorid",
    "ratecode_id",
    "pickup_locationid",
    "dropoff_location_id",
    "pickup_datetime",
    "dropoff_datetime",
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
    "payment_type_description",
]

ZONE_ATTRIBUTES = ["zone_id", "borough", "zone", "service_zone"]

FACT_COLUMNS = (
    STAGING_COLUMNS
    + ["service_type"]
    + [f"pickup_{c}" for c in ZONE_ATTRIBUTES]
    + [f"dropoff_{c}" for c in ZONE_ATTRIBUTES]
)

# Columns of the daily green lake, in file order, then the partition columns.
LAKE_COLUMNS = [
    "vendor_id",
    "lpep_pickup_datetime",
    "lpep_dropoff_datetime",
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
    "ehail_fee",
    "improvement_surcharge",
    "total_amount",
    "payment_type",
    "trip_type",
    "congestion_surcharge",
    "lpep_pickup_date",
]
LAKE_PARTITIONS = ["year", "month", "day"]

LAKE_SCHEMA = T.StructType(
    [
        T.StructField("vendor_id", _L),
        T.StructField("lpep_pickup_datetime", _TS),
        T.StructField("lpep_dropoff_datetime", _TS),
        T.StructField("store_and_fwd_flag", _S),
        T.StructField("ratecode_id", _D),
        T.StructField("pulocation_id", _L),
        T.StructField("dolocation_id", _L),
        T.StructField("passenger_count", _D),
        T.StructField("trip_distance", _D),
        T.StructField("fare_amount", _D),
        T.StructField("extra", _D),
        T.StructField("mta_tax", _D),
        T.StructField("tip_amount", _D),
        T.StructField("tolls_amount", _D),
        T.StructField("ehail_fee", _D),
        T.StructField("improvement_surcharge", _D),
        T.StructField("total_amount", _D),
        T.StructField("payment_type", _D),
        T.StructField("trip_type", _D),
        T.StructField("congestion_surcharge", _D),
        T.StructField("lpep_pickup_date", T.DateType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
    ]
)
