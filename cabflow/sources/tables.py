"""The raw tables as they land: yellow and green trips and the zone lookup.

Each table is one Parquet dataset under a folder. Trip rows carry
``source_file``, the monthly file they came from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.functions.timestamps import parse_wallclock, try_parse_wallclock

SERVICES = ("green", "yellow")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def yellow_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "yellow_trips")


def green_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "green_trips")


def taxi_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "taxi_zones")


def raw_trips(spark: SparkSession, tables_dir: str, service: str) -> DataFrame:
    if service not in SERVICES:
        raise ValueError(f"unknown service {service!r}")
    return read_table(spark, tables_dir, f"{service}_trips")


def with_trip_times(df: DataFrame, service: str, strict: bool = False) -> DataFrame:
    """Add ``pickup_datetime`` and ``dropoff_datetime`` as timestamp_ntz.

    Green rows already hold typed ``lpep_`` times. Yellow rows hold
    'YYYY-MM-DD HH:MM:SS' text; with ``strict`` a text that does not parse fails
    the job, otherwise it becomes null.
    """
    if service == "green":
        return df.withColumns(
            {
                "pickup_datetime": F.col("lpep_pickup_datetime"),
                "dropoff_datetime": F.col("lpep_dropoff_datetime"),
            }
        )
    parse = parse_wallclock if strict else try_parse_wallclock
    return df.withColumns(
        {
            "pickup_datetime": parse("tpep_pickup_datetime"),
            "dropoff_datetime": parse("tpep_dropoff_datetime"),
        }
    )


def trips_with_times(
    spark: SparkSession, tables_dir: str, service: str, strict: bool = False
) -> DataFrame:
    """Raw rows of one service with ``service``, typed times, and the times as delivered in ``*_text``."""
    df = raw_trips(spark, tables_dir, service).withColumn("service", F.lit(service))
    prefix = "lpep" if service == "green" else "tpep"
    texts = {f"{end}_text": F.col(f"{prefix}_{end}_datetime").cast("string") for end in ("pickup", "dropoff")}
    return with_trip_times(df, service, strict).withColumns(texts)


def both_services(
    spark: SparkSession, tables_dir: str, columns: list[str], strict: bool = False
) -> DataFrame:
    """Union of both services' raw rows with common times and the chosen raw columns."""
    keep = ["service", "source_file", *columns]
    frames = [
        trips_with_times(spark, tables_dir, s, strict).select(*keep) for s in SERVICES
    ]
    return frames[0].unionByName(frames[1])
