"""Merging newly delivered trips into a stored trip fact by trip key.

The store is a folder of batches. A merge stages the delivered rows and writes
their survivors, one row per (service_type, tripid), as one batch; files
written before are never touched. Reading the store keeps, for each key, the
row that comes first in the survivor order over all batches. Delivering a
batch again replaces its own folder, and rows that are merged twice change
nothing. :func:`compact_store` folds all batches into a new store.

The store holds each row's source values once, as the order it won by, and the
staging columns are worked out from them when it is read.

Survivors carry both ends' zone attributes and ``in_fact``, which tells whether
both ends are known zones; the trip fact is the ``in_fact`` rows. Survivors
with unknown zones are kept because a row of the same key from another batch
may replace them, or be replaced by them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.operators.cleaning import drop_null_vendor, known_zones
from cabflow.operators.joins import zone_role
from cabflow.plans.models import (
    SERVICE_LABELS,
    STAGING_KEY,
    SURVIVOR_ORDER,
    dim_zones_model,
    staging_source,
    survivor_order,
    typed_staging,
)
from cabflow.schemas import FACT_COLUMNS, STAGING_COLUMNS, ZONE_ATTRIBUTES
from cabflow.session import run_dir
from cabflow.sources import tables
from cabflow.sources.tables import SERVICES

BATCH = "batch"
MERGE_KEY = ["service_type", "tripid"]
_ZONE_COLUMNS = [f"{end}_{c}" for end in ("pickup", "dropoff") for c in ZONE_ATTRIBUTES]
STORE_COLUMNS = [*STAGING_COLUMNS, "service_type", *_ZONE_COLUMNS, "in_fact", "_order"]
STORED_COLUMNS = [*MERGE_KEY, "vendorid", "pickup_datetime", *_ZONE_COLUMNS, "in_fact", "_order"]


def with_source_values(rows: DataFrame) -> DataFrame:
    """Add the source values that ``_order`` compares, under their own names."""
    return rows.select("*", *[F.col(f"_order.v{i}").alias(c) for i, c in enumerate(SURVIVOR_ORDER)])


def staged_survivors(sources: DataFrame) -> DataFrame:
    """Staging survivors of stacked staging sources that carry ``service`` ('green'/'yellow').

    One row per (service, vendor, pickup), chosen by the staging survivor
    order, typed as the staging views type it, with ``service_type`` and the
    ``_order`` it won by.
    """
    first = drop_null_vendor(sources).groupBy("service", *STAGING_KEY).agg(F.min(survivor_order()).alias("_order"))
    label = F.when(F.col("service") == "green", SERVICE_LABELS["green"]).otherwise(SERVICE_LABELS["yellow"])
    return typed_staging(with_source_values(first).withColumn("service_type", label), ("service_type", "_order"))


def with_zones(staged: DataFrame, zones: DataFrame) -> DataFrame:
    """Both ends' attributes from the known zones (null when unknown) and ``in_fact``."""
    known = known_zones(zones)
    out = staged
    for prefix, col in (("pickup", "pickup_locationid"), ("dropoff", "dropoff_location_id")):
        side = zone_role(known, prefix)
        out = out.join(side, F.col(col) == F.col(f"{prefix}_zone_id"), "left")
    in_fact = F.col("pickup_zone_id").isNotNull() & F.col("dropoff_zone_id").isNotNull()
    return out.withColumn("in_fact", in_fact).select(*STORE_COLUMNS)


def merge_into_store(store: str, incoming: DataFrame, batch: str) -> None:
    """Write store-shaped rows as ``batch``, replacing what an earlier attempt left of it."""
    (
        incoming.select(*STORED_COLUMNS).withColumn(BATCH, F.lit(batch))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(store)
    )


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """One row per trip key: the first in the survivor order over all batches."""
    rest = [c for c in STORED_COLUMNS if c not in (*MERGE_KEY, "_order")]
    # Half as many bytes of each key are exchanged.
    rows = spark.read.parquet(store).withColumn("tripid", F.unhex("tripid"))
    best = rows.groupBy(*MERGE_KEY).agg(F.min(F.struct("_order", *rest)).alias("_best")).select("service_type", "_best.*")
    sources = with_source_values(best).withColumnRenamed("pickup_datetime", "tpep_pickup_datetime")
    return typed_staging(sources, ("service_type", *_ZONE_COLUMNS, "in_fact", "_order")).select(*STORE_COLUMNS)


def compact_store(spark: SparkSession, store: str, out: str, batch: str = "compacted") -> None:
    """Write the store's current rows as the only batch of a new store at ``out``."""
    if out.rstrip("/") == store.rstrip("/"):
        raise ValueError("the compacted store needs a folder of its own")
    merge_into_store(out, read_store(spark, store), batch)


def raw_sources(raw_by_service: dict[str, DataFrame]) -> DataFrame:
    """Stacked staging sources of raw rows given per service."""
    frames = [
        staging_source(raw, s).withColumn("service", F.lit(s)) for s, raw in raw_by_service.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def merge_raw(store: str, raw_by_service: dict[str, DataFrame], zones: DataFrame, batch: str) -> None:
    """Stage raw rows of one or both services and merge them into the store as ``batch``."""
    merge_into_store(store, with_zones(staged_survivors(raw_sources(raw_by_service)), zones), batch)


def fact_from_store(spark: SparkSession, store: str) -> DataFrame:
    """The trip fact held in the store."""
    return read_store(spark, store).where(F.col("in_fact")).select(*FACT_COLUMNS)


def upsert_month_into_fact(
    spark: SparkSession,
    tables_dir: str,
    root: str,
    month_files: tuple[str, ...] = ("green_tripdata_2021-12.parquet", "yellow_tripdata_2021-12.csv.gz"),
) -> DataFrame:
    """Build the store from every file but the month's, then merge the re-delivered month into it."""
    store = f"{root}/fact_store"
    zones = dim_zones_model(tables.taxi_zones(spark, tables_dir))
    raw = {s: tables.raw_trips(spark, tables_dir, s) for s in SERVICES}
    month = F.col("source_file").isin(list(month_files))
    merge_raw(store, {s: df.where(~month) for s, df in raw.items()}, zones, "year")
    merge_raw(store, {s: df.where(month) for s, df in raw.items()}, zones, "month")
    return fact_from_store(spark, store)


def run_upsert_month_into_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return upsert_month_into_fact(spark, tables_dir, run_dir(spark, "fact-merge"))
