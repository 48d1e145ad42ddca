"""Monthly deliveries: what each file changed in the trip fact, and loads bounded to their month.

A delivery can be repeated at any time. Each one owns the data it wrote (a
batch of the fact store, a folder of strays, the days of its month in the
daily lake) and a repeat replaces exactly that.
"""

from __future__ import annotations

import calendar
import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cabflow.functions.timestamps import file_month
from cabflow.operators.cleaning import filter_equals
from cabflow.operators.sets import union_services
from cabflow.plans import ingest
from cabflow.plans.merge import BATCH, MERGE_KEY, merge_raw
from cabflow.plans.models import (
    DIM_ZONES_SQL,
    SERVICE_LABELS,
    WALLCLOCK_SQL,
    dim_zones_model,
)
from cabflow.schemas import LAKE_PARTITIONS, LAKE_SCHEMA
from cabflow.session import run_dir
from cabflow.sinks.catalog import materialize_table
from cabflow.sinks.lake import write_daily_lake
from cabflow.sources import files, tables

LEDGER_TABLE = "monthly_delivery_ledger"


# --------------------------------------------------------------------------- ledger of the fact


def in_month_order(names: list[str]) -> list[str]:
    """File names by the month that they carry."""
    return sorted(names, key=lambda name: (re.findall(r"\d{4}-\d{2}", name), name))


def deliver(store: str, raw: DataFrame, service: str, source_file: str, zones: DataFrame) -> None:
    """Merge one monthly file into the fact store; a repeat replaces the file's own batch."""
    merge_raw(store, {service: filter_equals(raw, "source_file", source_file)}, zones, source_file)


def trip_changes(stored: DataFrame) -> DataFrame:
    """Per service and file: new, replaced and unchanged trips, and by how many rows the fact grew.

    ``stored`` holds the batches of the fact store, one for each file. The
    files that have a trip are walked in month order. The first one brings a
    new trip, and a later one replaces it if its row comes strictly before all
    earlier ones in the survivor order.
    """
    order = Window.partitionBy(*MERGE_KEY).orderBy(file_month(BATCH), BATCH)
    held = F.struct("_order", "in_fact")
    trips = stored.select(
        *MERGE_KEY, BATCH, "_order",
        F.min(held).over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
        F.min(held).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_after"),
    )
    new = F.col("_before").isNull()
    replaced = ~new & (F.col("_order") < F.col("_before._order"))
    grown = F.col("_after.in_fact").cast("int") - F.coalesce(F.col("_before.in_fact").cast("int"), F.lit(0))
    return trips.groupBy("service_type", F.col(BATCH).alias("source_file")).agg(
        F.count_if(new).alias("new_trips"),
        F.count_if(F.coalesce(replaced, F.lit(False))).alias("replaced_trips"),
        F.count(F.lit(1)).alias("_trips"),
        F.sum(grown).alias("_grown"),
    )


def delivery_ledger(stored: DataFrame, raw_by_service: dict[str, DataFrame]) -> DataFrame:
    """One row per service and file: its raw rows, what it changed, and the fact's rows after it."""
    delivered = union_services(
        *[
            raw.groupBy("source_file").agg(
                F.count(F.lit(1)).alias("rows"), F.count_if(F.col("VendorID").isNull()).alias("null_vendor_rows")
            ).select(F.lit(SERVICE_LABELS[service]).alias("service_type"), "*")
            for service, raw in raw_by_service.items()
        ]
    )
    ledger = delivered.join(trip_changes(stored), ["service_type", "source_file"], "left").fillna(0)
    months = Window.partitionBy("service_type").orderBy(file_month("source_file"), "source_file")
    return ledger.select(
        "service_type", "source_file", "rows", "null_vendor_rows", "new_trips", "replaced_trips",
        (F.col("_trips") - F.col("new_trips") - F.col("replaced_trips")).alias("unchanged_trips"),
        F.sum("_grown").over(months.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("fact_rows"),
    )


def monthly_delivery_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliver all files of both services month by month, then store and return the ledger."""
    root = run_dir(spark, "deliveries")
    store = f"{root}/fact_store"
    zones = dim_zones_model(tables.taxi_zones(spark, tables_dir))
    raw = {s: tables.raw_trips(spark, tables_dir, s) for s in tables.SERVICES}
    service_of = {name: s for s, rows in raw.items() for name in ingest.source_file_names(rows)}
    for name in in_month_order(list(service_of)):
        deliver(store, raw[service_of[name]], service_of[name], name, zones)
    return materialize_table(delivery_ledger(spark.read.parquet(store), raw), LEDGER_TABLE)


# --------------------------------------------------------------------------- bounded loads of the daily lake


def month_range(source_file: str) -> tuple[dt.date, dt.date]:
    """First and last day of the month 'YYYY-MM' in a file name."""
    found = re.search(r"(\d{4})-(\d{2})", source_file)
    if not found:
        raise ValueError(f"{source_file} names no month; give the first and last date")
    year, month = map(int, found.groups())
    return dt.date(year, month, 1), dt.date(year, month, calendar.monthrange(year, month)[1])


def load_bounded(
    raw: DataFrame, source_file: str, lake: str, strays: str, first: dt.date | None = None, last: dt.date | None = None
) -> None:
    """Load one green file into the daily lake, only pickup dates ``first`` to ``last`` (default: its month).

    The dates it brings are replaced and all others keep their files. Cleaned
    rows outside the range, or without a pickup, go to the file's own folder
    below ``strays``.
    """
    if first is None or last is None:
        month = month_range(source_file)
        first, last = first or month[0], last or month[1]
    rows = ingest.lake_rows(raw, [source_file])
    inside = F.coalesce(F.col("lpep_pickup_date").between(F.lit(first), F.lit(last)), F.lit(False))
    kept = rows.where(inside)
    write_daily_lake(kept, lake, kept.groupBy(*LAKE_PARTITIONS).agg(F.count(F.lit(1)).alias("rows")))
    rows.where(~inside).write.mode("overwrite").parquet(f"{strays}/source_file={source_file}")


def read_strays(spark: SparkSession, strays: str) -> DataFrame:
    """Rows that no bounded load put into the lake, with the file that brought them."""
    schema = StructType([*LAKE_SCHEMA.fields, StructField("source_file", StringType())])
    return spark.read.schema(schema).parquet(strays)


def month_bounded_lake_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every green file in a run of its own, bounded to its month; return the lake."""
    root = run_dir(spark, "bounded-lake")
    raw = ingest.checked_trips(spark, tables_dir, "green")
    for name in ingest.source_file_names(raw):
        load_bounded(raw, name, f"{root}/lake", f"{root}/strays")
    return files.read_daily_lake(spark, f"{root}/lake")


# --------------------------------------------------------------------------- repair of the daily lake


def day_digests(rows: DataFrame) -> DataFrame:
    """Rows of each pickup date and a digest of them that does not depend on their order."""
    content = F.xxhash64(*[f.name for f in LAKE_SCHEMA.fields]).cast("decimal(38,0)")
    return rows.groupBy(F.col("lpep_pickup_date").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(content).alias("digest")
    )


def repair_daily_lake(raw: DataFrame, lake: str, report: str) -> DataFrame:
    """Restore the days of the lake whose rows differ from the cleaned rows of all files.

    Days are compared by row count and digest. Only days that differ are
    written again; days that no file has stay as they are. Returns one row per
    restored day with the rows it should have, had, and had lost, stored at
    ``report`` before the repair starts.
    """
    spark = raw.sparkSession
    clean = ingest.lake_rows(raw)
    have = day_digests(files.read_daily_lake(spark, lake)).withColumnsRenamed(
        {"pickup_date": "_date", "rows": "_stored", "digest": "_digest"}
    )
    compared = day_digests(clean).join(have, F.col("pickup_date").eqNullSafe(F.col("_date")), "left")
    stored = F.coalesce("_stored", F.lit(0))
    differs = (F.col("rows") != stored) | ~F.col("digest").eqNullSafe(F.col("_digest"))
    compared.where(differs).select(
        "pickup_date", F.col("rows").alias("expected_rows"), stored.alias("stored_rows"),
        (F.col("rows") - stored).alias("lost_rows"),
    ).write.parquet(report)
    damaged = spark.read.parquet(report)
    lost = clean.join(damaged, F.col("lpep_pickup_date").eqNullSafe(F.col("pickup_date")), "left_semi")
    date = F.col("pickup_date")
    sizes = damaged.select(
        F.year(date).alias("year"), F.month(date).alias("month"), F.dayofmonth(date).alias("day"),
        F.col("expected_rows").alias("rows"),
    )
    write_daily_lake(lost, lake, sizes)
    return damaged


# --------------------------------------------------------------------------- reference SQL

_ORDER_SQL = ", ".join(
    f"{c} NULLS LAST"
    for c in (
        "dropoff", "RatecodeID", "PULocationID", "DOLocationID", "store_and_fwd_flag", "passenger_count",
        "trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
        "total_amount", "payment_type",
    )
)

MONTHLY_DELIVERY_LEDGER_SQL = f"""
WITH zones AS (SELECT locationid FROM ({DIM_ZONES_SQL}) d WHERE borough <> 'Unknown'),
delivered AS (
  SELECT 'Green' AS service_type, lpep_pickup_datetime AS pickup, lpep_dropoff_datetime AS dropoff,
         * EXCLUDE (lpep_pickup_datetime, lpep_dropoff_datetime)
  FROM green_trips
  UNION ALL BY NAME
  SELECT 'Yellow' AS service_type, strptime(tpep_pickup_datetime, {WALLCLOCK_SQL}) AS pickup,
         strptime(tpep_dropoff_datetime, {WALLCLOCK_SQL}) AS dropoff,
         * EXCLUDE (tpep_pickup_datetime, tpep_dropoff_datetime)
  FROM yellow_trips
), files AS (
  SELECT service_type, source_file, count(*) AS rows, count(*) FILTER (VendorID IS NULL) AS null_vendor_rows
  FROM delivered GROUP BY ALL
), ranked AS (
  SELECT service_type, source_file, VendorID, pickup,
         rank() OVER (PARTITION BY service_type, VendorID, pickup ORDER BY {_ORDER_SQL}) AS place,
         coalesce(PULocationID IN (SELECT locationid FROM zones), false)
           AND coalesce(DOLocationID IN (SELECT locationid FROM zones), false) AS known
  FROM delivered WHERE VendorID IS NOT NULL
), trips AS (
  SELECT service_type, source_file, VendorID, pickup, min(place) AS place, arg_min(known, place) AS known
  FROM ranked GROUP BY ALL
), changes AS (
  SELECT *, min(place) OVER (
      PARTITION BY service_type, VendorID, pickup ORDER BY source_file
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM trips
), changed AS (
  SELECT service_type, source_file, count(*) FILTER (before IS NULL) AS new_trips,
         count(*) FILTER (place < before) AS replaced_trips, count(*) FILTER (place >= before) AS unchanged_trips
  FROM changes GROUP BY ALL
), held AS (
  SELECT f.service_type, f.source_file, t.VendorID, t.pickup, arg_min(t.known, t.place) AS known
  FROM files f JOIN trips t ON f.service_type = t.service_type AND t.source_file <= f.source_file
  GROUP BY ALL
), totals AS (SELECT service_type, source_file, count(*) FILTER (known) AS fact_rows FROM held GROUP BY ALL)
SELECT service_type, source_file, rows, null_vendor_rows, coalesce(new_trips, 0), coalesce(replaced_trips, 0),
       coalesce(unchanged_trips, 0), coalesce(fact_rows, 0)
FROM files LEFT JOIN changed USING (service_type, source_file) LEFT JOIN totals USING (service_type, source_file)
"""

MONTH_BOUNDED_LAKE_LOAD_SQL = ingest.daily_lake_sql(
    "strftime(lpep_pickup_date, '%Y-%m') = regexp_extract(source_file, '[0-9]{4}-[0-9]{2}')"
)
