"""Ingest jobs: monthly trip files into databases, the monthly lake and the daily lake.

Each job is one lazy chain from the raw rows to a write, with the counts it
reports computed alongside. The three cleaning policies stay separate:
``clean_csv_to_db`` drops exact zero passenger counts and keeps missing ones,
``lake_to_warehouse`` fills missing counts and filters nothing, and
``months_to_db`` and ``months_to_daily_lake`` keep positive counts and
distances only.

Jobs take the raw rows as a DataFrame, so they run the same over the raw
tables or over files read with :mod:`cabflow.sources.files`. The functions
named after a job and taking ``(spark, tables_dir)`` run it over the raw
tables, writing below the session's shared folder.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cabflow.functions.timestamps import parse_wallclock, pickup_date
from cabflow.operators.audits import zero_passenger_count
from cabflow.operators.cleaning import (
    clean_positive_trips,
    drop_zero_passengers,
    fill_missing,
    filter_equals,
    kept_by_positive_rule,
    select_common_columns,
    select_green_columns,
    snake_case_columns,
    unify_timestamp_names,
)
from cabflow.operators.limits import first_rows
from cabflow.operators.sets import union_services
from cabflow.plans.quality import assert_conforms
from cabflow.schemas import GREEN_RAW, LAKE_COLUMNS, LAKE_PARTITIONS, LAKE_SCHEMA, SHARED_TRIP_COLUMNS
from cabflow.session import run_dir
from cabflow.sinks import jdbc
from cabflow.sinks.catalog import register_external_table
from cabflow.sinks.lake import ROWS_PER_FILE, with_date_parts, write_daily_lake, write_monthly_parquet
from cabflow.sources import files, tables

log = logging.getLogger("cabflow.ingest")

LAKE_TABLE = "green_taxi_trips.tripdata"
WAREHOUSE_MAX_ROWS = 100_000
# The green columns, which are all that either service has, with the times' common names.
UNIFIED_COLUMNS = {f.name.removeprefix("lpep_"): f.dataType for f in GREEN_RAW.fields if f.name != "source_file"}
_TIME_COLUMNS = ("tpep_pickup_datetime", "tpep_dropoff_datetime")


@dataclass
class LoadResult:
    """What a job wrote, read back, and the counts it reports."""

    output: DataFrame
    counts: dict = field(default_factory=dict)
    paths: list[str] = field(default_factory=list)


def _report(job: str, counts: dict) -> None:
    log.info("%s: %s", job, ", ".join(f"{k}={v}" for k, v in counts.items()))


def chosen_files(df: DataFrame, source_files: list[str] | None) -> DataFrame:
    """Rows of the chosen source files; all rows when none are chosen."""
    return df if not source_files else df.where(F.col("source_file").isin(list(source_files)))


def parse_trip_times(df: DataFrame) -> DataFrame:
    """Parse text ``tpep_`` times as wall-clock times; a bad text fails the job, typed times pass."""
    types = dict(df.dtypes)
    texts = {c: parse_wallclock(c) for c in _TIME_COLUMNS if types.get(c) == "string"}
    return df.withColumns(texts) if texts else df


def source_file_names(df: DataFrame) -> list[str]:
    """The distinct source files of the raw rows, sorted (one small aggregation)."""
    return sorted(r[0] for r in df.select("source_file").distinct().collect())


# --------------------------------------------------------------------------- database loads


def green_csv_to_db(
    raw: DataFrame, url: str, table: str, source_files: list[str] | None = None,
    properties: dict | None = None, max_connections: int | None = None,
) -> LoadResult:
    """Green rows into ``table``: shared columns then ``ehail_fee`` and ``trip_type``, times as ``tpep_``."""
    df = select_green_columns(parse_trip_times(unify_timestamp_names(chosen_files(raw, source_files))))
    jdbc.load_table(df, url, table, jdbc.LOAD_BATCH_ROWS, max_connections, properties)
    return LoadResult(jdbc.read_table(raw.sparkSession, url, table, properties, "tpep_pickup_datetime"))


def yellow_csv_to_db(
    raw: DataFrame, url: str, table: str = "yellow_taxi_data", source_files: list[str] | None = None,
    properties: dict | None = None, max_connections: int | None = None,
) -> LoadResult:
    """Every column of the yellow files, times parsed, into ``table``; nothing filtered."""
    picked = chosen_files(raw, source_files)
    df = parse_trip_times(picked.select(*[c for c in picked.columns if c != "source_file"]))
    jdbc.load_table(df, url, table, jdbc.LOAD_BATCH_ROWS, max_connections, properties)
    return LoadResult(jdbc.read_table(raw.sparkSession, url, table, properties, "tpep_pickup_datetime"))


def clean_csv_to_db(
    raw: DataFrame, url: str, table: str = "yellow_taxi_trips", source_files: list[str] | None = None,
    properties: dict | None = None, max_connections: int | None = None,
) -> LoadResult:
    """The 18 shared columns, times parsed, rows with exactly zero passengers dropped.

    The zero-passenger counts before and after the filter are observed while
    the rows are written, so they cost no extra pass over the data.
    """
    shared = select_common_columns(parse_trip_times(unify_timestamp_names(chosen_files(raw, source_files))))
    jdbc.replace_with_empty(drop_zero_passengers(shared), url, table, properties)
    before, after = Observation("before"), Observation("after")
    observed = shared.observe(before, zero_passenger_count().alias("zero_passengers"))
    df = drop_zero_passengers(observed).observe(after, zero_passenger_count().alias("zero_passengers"))
    jdbc.append_rows(df, url, table, jdbc.LOAD_BATCH_ROWS, max_connections, properties)
    counts = {
        "zero_passengers_before": before.get["zero_passengers"],
        "zero_passengers_after": after.get["zero_passengers"],
    }
    _report("clean_csv_to_db", counts)
    return LoadResult(jdbc.read_table(raw.sparkSession, url, table, properties, "tpep_pickup_datetime"), counts)


def positive_green(raw: DataFrame, source_files: list[str] | None = None) -> DataFrame:
    """Green rows cleaned to positive counts and distances, with the pickup date, snake-cased."""
    picked = chosen_files(raw, source_files)
    df = clean_positive_trips(picked.select(*[c for c in picked.columns if c != "source_file"]))
    df = df.withColumn("lpep_pickup_date", pickup_date("lpep_pickup_datetime"))
    return snake_case_columns(df)


def unify_monthly_files(
    spark: SparkSession, base: str, services: tuple[str, ...] = tables.SERVICES, year: int = 2021,
    months: list[int] | None = None,
) -> DataFrame:
    """Monthly Parquet files of both services below ``base`` as one table, whatever their columns look like.

    Columns are matched by name in any case, order and number type, and are
    null where a file lacks them. Rows carry ``service`` and ``file_month``;
    none is filtered or changed. A time that does not parse fails the job, and
    so does a month that was asked for and has no file.
    """
    frames = []
    for service in services:
        for month, rows in files.scan_monthly_parquet(spark, base, service, year, months):
            timed = tables.with_trip_times(rows, service, strict=True)
            columns = [F.col(c) if c in timed.columns else F.lit(None).cast(t).alias(c) for c, t in UNIFIED_COLUMNS.items()]
            frames.append(timed.select(F.lit(service).alias("service"), F.lit(month).alias("file_month"), *columns))
    if not frames:
        raise FileNotFoundError(f"no monthly files of {year} in {base}")
    return union_services(*frames)


def months_to_db(
    raw: DataFrame,
    url: str,
    schema: str = "prefect",
    table: str = "green_taxi",
    source_files: list[str] | None = None,
    properties: dict | None = None,
    max_connections: int | None = None,
) -> LoadResult:
    """Cleaned green rows with their pickup date into ``schema.table``; reports rows, vendors and dates."""
    df = positive_green(raw, source_files)
    stats = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.collect_set(F.struct("vendor_id")).alias("vendors"),
        (F.count_distinct("lpep_pickup_date") + F.max(F.col("lpep_pickup_date").isNull().cast("int"))).alias(
            "pickup_dates"
        ),
    ).first()
    counts = {k: (v or 0) for k, v in stats.asDict().items()}
    counts["vendor_ids"] = sorted((r.vendor_id for r in stats.vendors), key=lambda v: (v is None, v))
    counts["vendors"] = len(counts["vendor_ids"])
    _report("months_to_db", counts)
    name = f"{schema}.{table}"
    jdbc.load_table(df, url, name, jdbc.LOAD_BATCH_ROWS, max_connections, properties)
    return LoadResult(jdbc.read_table(raw.sparkSession, url, name, properties, "lpep_pickup_datetime"), counts)


# --------------------------------------------------------------------------- monthly lake


def month_stem(source_file: str) -> str:
    """File name without its data suffixes: yellow_tripdata_2021-03.csv.gz -> yellow_tripdata_2021-03."""
    for suffix in (".csv.gz", ".csv", ".parquet"):
        if source_file.endswith(suffix):
            return source_file[: -len(suffix)]
    return source_file


def csv_to_lake(
    raw: DataFrame, root: str, color: str = "yellow", source_files: list[str] | None = None
) -> LoadResult:
    """Each monthly file as one gzip Parquet dataset ``data/{color}/{stem}.parquet`` under ``root``.

    A file's dataset is replaced as a whole, and datasets of other months are
    untouched. One write per monthly file; the number of writes grows with the
    number of files, not with rows.
    """
    spark = raw.sparkSession
    names = list(source_files) if source_files else source_file_names(raw)
    paths, frames = [], []
    for name in names:
        stem = month_stem(name)
        month = parse_trip_times(filter_equals(raw, "source_file", name).select(*SHARED_TRIP_COLUMNS))
        path = write_monthly_parquet(month, files.monthly_lake_path(root, color, stem))
        paths.append(path)
        frames.append(spark.read.parquet(path).select(F.lit(stem).alias("dataset"), *SHARED_TRIP_COLUMNS))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return LoadResult(out, paths=paths)


def up_to_row(df: DataFrame, day_rows: dict, max_rows: int) -> DataFrame:
    """Only the pickup dates (nulls last) that can hold the first ``max_rows`` rows, given rows per date."""
    seen, kept = 0, []
    for day in sorted(day_rows, key=lambda d: (d is None, d)):
        if seen >= max_rows:
            last = kept[-1]
            return df.where(pickup_date(_TIME_COLUMNS[0]) <= F.lit(last))
        kept.append(day)
        seen += day_rows[day]
    return df


def lake_to_warehouse(
    spark: SparkSession,
    root: str,
    url: str,
    color: str = "yellow",
    year: int = 2021,
    month: int = 1,
    max_rows: int | None = WAREHOUSE_MAX_ROWS,
    table: str = "rides",
    properties: dict | None = None,
    max_connections: int | None = None,
) -> LoadResult:
    """One month of the monthly lake into ``table``, missing passenger counts as 0, first ``max_rows`` rows.

    Rows are ordered by pickup, drop-off and then every other column, so the
    capped set is fixed. Counting the rows of each pickup date first tells
    where the cap falls, so later dates are never sorted. With ``max_rows``
    None the whole month is loaded.
    """
    df = fill_missing(files.scan_lake_month(spark, root, color, year, month), ["passenger_count"])
    df = df.select(*SHARED_TRIP_COLUMNS)
    days = df.groupBy(pickup_date(_TIME_COLUMNS[0]).alias("day")).agg(F.count(F.lit(1)).alias("n")).collect()
    jdbc.replace_with_empty(df, url, table, properties)
    rows = df
    if max_rows is not None:
        order = SHARED_TRIP_COLUMNS[1:3] + [SHARED_TRIP_COLUMNS[0]] + SHARED_TRIP_COLUMNS[3:]
        rows = first_rows(up_to_row(df, {r.day: r.n for r in days}, max_rows), max_rows, order)
    jdbc.append_rows(rows, url, table, jdbc.WAREHOUSE_BATCH_ROWS, max_connections, properties)
    counts = {"rows": sum(r.n for r in days)}
    _report("lake_to_warehouse", counts)
    return LoadResult(jdbc.read_table(spark, url, table, properties, _TIME_COLUMNS[0]), counts)


# --------------------------------------------------------------------------- daily lake


def lake_rows(raw: DataFrame, source_files: list[str] | None = None) -> DataFrame:
    """Cleaned green rows in the lake layout, with year, month and day of the pickup date."""
    return with_date_parts(positive_green(raw, source_files).select(*LAKE_COLUMNS), "lpep_pickup_date")


def months_to_daily_lake(
    raw: DataFrame,
    root: str,
    source_files: list[str] | None = None,
    table: str | None = LAKE_TABLE,
    rows_per_file: int = ROWS_PER_FILE,
) -> LoadResult:
    """Clean monthly green rows and replace their pickup dates in the daily lake at ``root``.

    One aggregation over the raw rows gives both the zero-fare counts that
    are reported and the rows per date that decide each day's file count;
    then one shuffle by date writes the folders. The catalog table ``table``
    is declared over the lake afterwards.
    """
    picked = chosen_files(raw, source_files)
    kept = kept_by_positive_rule()
    date = pickup_date("lpep_pickup_datetime")
    per_day = (
        picked.groupBy(
            F.year(date).alias("year"), F.month(date).alias("month"), F.dayofmonth(date).alias("day")
        )
        .agg(
            F.count_if(kept).alias("rows"),
            F.count_if(kept & (F.col("fare_amount") == 0)).alias("zero_fare_after"),
            F.count_if(F.col("fare_amount") == 0).alias("zero_fare_before"),
        )
        .cache()
    )
    totals = per_day.agg(
        F.coalesce(F.sum("zero_fare_after"), F.lit(0)).alias("zero_fare_after"),
        F.coalesce(F.sum("zero_fare_before"), F.lit(0)).alias("zero_fare_before"),
    ).first()
    counts = totals.asDict()
    _report("months_to_daily_lake", counts)
    write_daily_lake(lake_rows(picked), root, per_day.where(F.col("rows") > 0), rows_per_file)
    per_day.unpersist()
    spark = raw.sparkSession
    out = register_lake_table(spark, root, table) if table else files.read_daily_lake(spark, root)
    return LoadResult(out, counts)


def register_lake_table(spark: SparkSession, root: str, table: str = LAKE_TABLE) -> DataFrame:
    """Declare ``table`` over the daily lake with its explicit schema; existing days are found at once."""
    return register_external_table(spark, table, LAKE_SCHEMA, root, LAKE_PARTITIONS)


def list_pickup_dates(raw_green: DataFrame) -> DataFrame:
    """Distinct pickup dates of the cleaned green rows with their row counts, ascending, null last."""
    counts = positive_green(raw_green).groupBy("lpep_pickup_date").agg(F.count(F.lit(1)).alias("rows"))
    return counts.orderBy(F.col("lpep_pickup_date").asc_nulls_last())


def partition_stats(lake: DataFrame) -> DataFrame:
    """Rows and fare and total sums per day partition; reads only the two amount columns."""
    return lake.groupBy(*LAKE_PARTITIONS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("fare_amount").alias("fare_sum"),
        F.sum("total_amount").alias("total_sum"),
    )


def compact_daily_lake(spark: SparkSession, lake: str, out: str, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Write the daily lake at ``lake`` again at ``out`` with few, full files per day; return it.

    Appends (a stream's micro-batches, repeated small loads) leave many small
    files in a day folder. The copy gives every day ceil(rows / rows_per_file)
    files, so one file for any ordinary day, while a very busy day is still
    spread over several tasks. Rows and partition values are unchanged. The
    lake is only read: the copy goes to a new folder ``out``, which readers
    switch to once it is written. A lake written by a streaming file sink is
    read through its log, so only committed files are copied.
    """
    if out.rstrip("/") == lake.rstrip("/"):
        raise ValueError("the compacted copy needs a folder of its own")
    rows = files.read_daily_lake(spark, lake)
    per_day = rows.groupBy(*LAKE_PARTITIONS).agg(F.count(F.lit(1)).alias("rows"))
    write_daily_lake(rows, out, per_day, rows_per_file)
    return files.read_daily_lake(spark, out)


def files_per_day(lake: DataFrame) -> DataFrame:
    """Number of data files in each day folder of a daily lake read from Parquet."""
    return (
        lake.select(*LAKE_PARTITIONS, F.col("_metadata.file_path").alias("_file"))
        .distinct()
        .groupBy(*LAKE_PARTITIONS)
        .agg(F.count(F.lit(1)).alias("files"))
    )


# --------------------------------------------------------------------------- over the raw tables


def _url(spark: SparkSession) -> str:
    return jdbc.embedded_database_url()


def checked_trips(spark: SparkSession, tables_dir: str, service: str) -> DataFrame:
    """Raw rows of one service; a missing, mistyped or unexpected column stops the load."""
    assert_conforms(spark, tables_dir)
    return tables.raw_trips(spark, tables_dir, service)


def run_green_csv_to_db(spark: SparkSession, tables_dir: str) -> DataFrame:
    return green_csv_to_db(checked_trips(spark, tables_dir, "green"), _url(spark), "green_taxi_data").output


def run_yellow_csv_to_db(spark: SparkSession, tables_dir: str) -> DataFrame:
    return yellow_csv_to_db(checked_trips(spark, tables_dir, "yellow"), _url(spark)).output


def run_clean_csv_to_db(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_csv_to_db(checked_trips(spark, tables_dir, "yellow"), _url(spark)).output


def run_months_to_db(spark: SparkSession, tables_dir: str) -> DataFrame:
    return months_to_db(checked_trips(spark, tables_dir, "green"), _url(spark)).output


def run_csv_to_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_to_lake(checked_trips(spark, tables_dir, "yellow"), run_dir(spark, "monthly-lake")).output


def run_lake_to_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = run_dir(spark, "monthly-lake")
    csv_to_lake(checked_trips(spark, tables_dir, "yellow"), root, source_files=["yellow_tripdata_2021-01.csv.gz"])
    return lake_to_warehouse(spark, root, _url(spark)).output


def build_daily_lake(spark: SparkSession, tables_dir: str) -> str:
    """Build the daily green lake from all green files; return its root."""
    root = run_dir(spark, "daily-lake")
    months_to_daily_lake(checked_trips(spark, tables_dir, "green"), root)
    return root


def run_months_to_daily_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.read_daily_lake(spark, build_daily_lake(spark, tables_dir))


def run_reload_days_into_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = build_daily_lake(spark, tables_dir)
    months_to_daily_lake(checked_trips(spark, tables_dir, "green"), root, ["green_tripdata_2021-12.parquet"])
    return files.read_daily_lake(spark, root)


def run_daily_lake_range_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.scan_daily_lake_range(spark, build_daily_lake(spark, tables_dir), "2021-03-01", "2021-03-31")


def run_lake_external_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = build_daily_lake(spark, tables_dir)
    return register_lake_table(spark, root)


def run_list_pickup_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return list_pickup_dates(checked_trips(spark, tables_dir, "green"))


def run_daily_lake_partition_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return partition_stats(files.read_daily_lake(spark, build_daily_lake(spark, tables_dir)))



# --------------------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables (views yellow_trips, green_trips) that
# state what each job leaves in its target; tests compare the jobs with them.

_WALLCLOCK = "'%Y-%m-%d %H:%M:%S'"
_YELLOW_COLUMNS_SQL = (
    f"VendorID, strptime(tpep_pickup_datetime, {_WALLCLOCK}) AS tpep_pickup_datetime, "
    f"strptime(tpep_dropoff_datetime, {_WALLCLOCK}) AS tpep_dropoff_datetime, passenger_count, "
    "trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, "
    "extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge"
)

GREEN_CSV_TO_DB_SQL = """
SELECT VendorID, lpep_pickup_datetime AS tpep_pickup_datetime, lpep_dropoff_datetime AS tpep_dropoff_datetime,
       passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID,
       payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
       total_amount, congestion_surcharge, ehail_fee, trip_type
FROM green_trips
"""

YELLOW_CSV_TO_DB_SQL = f"SELECT {_YELLOW_COLUMNS_SQL} FROM yellow_trips"

CLEAN_CSV_TO_DB_SQL = f"SELECT {_YELLOW_COLUMNS_SQL} FROM yellow_trips WHERE passenger_count IS DISTINCT FROM 0"

CSV_TO_LAKE_SQL = f"SELECT replace(source_file, '.csv.gz', '') AS dataset, {_YELLOW_COLUMNS_SQL} FROM yellow_trips"

LAKE_TO_WAREHOUSE_SQL = f"""
SELECT * REPLACE (coalesce(passenger_count, 0) AS passenger_count)
FROM (SELECT {_YELLOW_COLUMNS_SQL} FROM yellow_trips WHERE source_file = 'yellow_tripdata_2021-01.csv.gz') m
ORDER BY tpep_pickup_datetime NULLS LAST, tpep_dropoff_datetime NULLS LAST, VendorID NULLS LAST,
         coalesce(passenger_count, 0) NULLS LAST, trip_distance NULLS LAST, RatecodeID NULLS LAST,
         store_and_fwd_flag NULLS LAST, PULocationID NULLS LAST, DOLocationID NULLS LAST,
         payment_type NULLS LAST, fare_amount NULLS LAST, extra NULLS LAST, mta_tax NULLS LAST,
         tip_amount NULLS LAST, tolls_amount NULLS LAST, improvement_surcharge NULLS LAST,
         total_amount NULLS LAST, congestion_surcharge NULLS LAST
LIMIT {WAREHOUSE_MAX_ROWS}
"""

_CLEAN_GREEN_SQL = """
SELECT VendorID AS vendor_id, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag,
       RatecodeID AS ratecode_id, PULocationID AS pulocation_id, DOLocationID AS dolocation_id,
       coalesce(passenger_count, 0) AS passenger_count, coalesce(trip_distance, 0) AS trip_distance,
       fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge,
       total_amount, payment_type, trip_type, congestion_surcharge,
       CAST(lpep_pickup_datetime AS DATE) AS lpep_pickup_date, source_file
FROM green_trips
WHERE coalesce(passenger_count, 0) > 0 AND coalesce(trip_distance, 0) > 0
"""

MONTHS_TO_DB_SQL = f"SELECT * EXCLUDE (source_file) FROM ({_CLEAN_GREEN_SQL}) c"

_LAKE_SQL = (
    "SELECT * EXCLUDE (source_file), CAST(year(lpep_pickup_date) AS INTEGER) AS year, "
    "CAST(month(lpep_pickup_date) AS INTEGER) AS month, CAST(day(lpep_pickup_date) AS INTEGER) AS day "
    "FROM ({rows}) c"
)

MONTHS_TO_DAILY_LAKE_SQL = _LAKE_SQL.format(rows=_CLEAN_GREEN_SQL)


def daily_lake_sql(condition: str) -> str:
    """Reference SQL of a daily lake that holds only the cleaned rows meeting ``condition``."""
    return _LAKE_SQL.format(rows=f"SELECT * FROM ({_CLEAN_GREEN_SQL}) g WHERE {condition}")


LAKE_EXTERNAL_TABLE_SQL = MONTHS_TO_DAILY_LAKE_SQL

RELOAD_DAYS_INTO_LAKE_SQL = f"""
WITH c AS ({_CLEAN_GREEN_SQL}),
reloaded AS (SELECT * FROM c WHERE source_file = 'green_tripdata_2021-12.parquet'),
kept AS (
  SELECT * FROM c
  WHERE lpep_pickup_date IS NOT NULL
    AND lpep_pickup_date NOT IN (SELECT lpep_pickup_date FROM reloaded WHERE lpep_pickup_date IS NOT NULL)
  UNION ALL
  SELECT * FROM c
  WHERE lpep_pickup_date IS NULL AND NOT EXISTS (SELECT 1 FROM reloaded WHERE lpep_pickup_date IS NULL)
)
{_LAKE_SQL.format(rows="SELECT * FROM kept UNION ALL SELECT * FROM reloaded")}
"""

DAILY_LAKE_RANGE_SCAN_SQL = f"""
SELECT * FROM ({MONTHS_TO_DAILY_LAKE_SQL}) l
WHERE lpep_pickup_date BETWEEN DATE '2021-03-01' AND DATE '2021-03-31'
"""

LIST_PICKUP_DATES_SQL = f"""
SELECT lpep_pickup_date, count(*) AS rows FROM ({_CLEAN_GREEN_SQL}) c
GROUP BY lpep_pickup_date ORDER BY lpep_pickup_date NULLS LAST
"""

DAILY_LAKE_PARTITION_STATS_SQL = f"""
SELECT year, month, day, count(*) AS rows, sum(fare_amount) AS fare_sum, sum(total_amount) AS total_sum
FROM ({MONTHS_TO_DAILY_LAKE_SQL}) l GROUP BY year, month, day
"""
