"""Streams of arriving monthly trip files.

A landing folder holds one sub-folder per service (``green/``, ``yellow/``)
into which monthly Parquet files arrive. Every stream reads with the raw
schema fixed up front, never inferred, and takes at most
``files_per_trigger`` new files per micro-batch, so a backlog is worked off
in bounded batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.schemas import RAW_SCHEMAS
from cabflow.sources.tables import SERVICES, with_trip_times

FILES_PER_TRIGGER = 1


def service_folder(landing: str, service: str) -> str:
    return f"{landing.rstrip('/')}/{service}"


def trip_file_stream(
    spark: SparkSession, landing: str, service: str, files_per_trigger: int = FILES_PER_TRIGGER
) -> DataFrame:
    """Raw rows of one service's arriving files, read with the fixed raw schema."""
    if service not in SERVICES:
        raise ValueError(f"unknown service {service!r}")
    return (
        spark.readStream.schema(RAW_SCHEMAS[f"{service}_trips"])
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("recursiveFileLookup", True)
        .parquet(service_folder(landing, service))
    )


def timed_trip_stream(
    spark: SparkSession, landing: str, columns: list[str], files_per_trigger: int = FILES_PER_TRIGGER
) -> DataFrame:
    """Both services' arriving rows with ``service``, ``pickup_datetime``, ``dropoff_datetime``.

    Yellow time texts that do not parse become null here, so one bad text
    cannot stop a running stream.
    """
    frames = []
    for s in SERVICES:
        df = with_trip_times(trip_file_stream(spark, landing, s, files_per_trigger).withColumn("service", F.lit(s)), s)
        frames.append(df.select("service", "source_file", "pickup_datetime", "dropoff_datetime", *columns))
    return frames[0].unionByName(frames[1])


def landed_trips(spark: SparkSession, landing: str, columns: list[str]) -> DataFrame:
    """Both services' rows that have landed so far, read as a batch, with typed times."""
    frames = []
    for s in SERVICES:
        raw = (
            spark.read.schema(RAW_SCHEMAS[f"{s}_trips"]).option("recursiveFileLookup", True)
            .parquet(service_folder(landing, s))
        )
        frames.append(with_trip_times(raw, s).select("pickup_datetime", "dropoff_datetime", *columns))
    return frames[0].unionByName(frames[1])
