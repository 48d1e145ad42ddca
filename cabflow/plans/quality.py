"""Data-quality audits of the raw trip tables, computed before anything is loaded.

All audits are grouped aggregations with map-side combining. Yellow time
texts are parsed leniently here (a bad text counts as missing) so an audit
never fails on the rows it is meant to report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.functions.codes import payment_type_code, payment_type_description
from cabflow.functions.timestamps import file_month, try_parse_wallclock
from cabflow.operators.cleaning import kept_by_positive_rule
from cabflow.operators.positions import with_source_row_index
from cabflow.operators.sets import union_services
from cabflow.plans.merge import raw_sources, staged_survivors, with_zones
from cabflow.plans.models import FACT_TRIPS_SQL, SERVICE_LABELS, dim_zones_model
from cabflow.schemas import RAW_SCHEMAS, SHARED_TRIP_COLUMNS
from cabflow.session import run_dir
from cabflow.sources import tables
from cabflow.sources.tables import SERVICES, trips_with_times


def _rows() -> Column:
    return F.count(F.lit(1))


def _distinct_with_null(c: Column, where: Column) -> Column:
    """Distinct values of ``c`` among rows where ``where`` holds, a null counting once."""
    return F.count_distinct(F.when(where, c)) + F.max(F.when(where & c.isNull(), 1).otherwise(0))


def _both(spark: SparkSession, tables_dir: str, columns: list[str], strict: bool = False) -> DataFrame:
    return tables.both_services(spark, tables_dir, columns, strict)


def _zone_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.taxi_zones(spark, tables_dir).select(F.col("locationid").alias("_zone"))


# --------------------------------------------------------------------------- per-file counts


def ingest_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counts the ingest jobs report, per service and source file."""
    df = _both(spark, tables_dir, ["VendorID", "passenger_count", "trip_distance", "fare_amount", "pickup_datetime"])
    kept = kept_by_positive_rule()
    zero_fare = F.col("fare_amount") == 0
    return df.groupBy("service", "source_file").agg(
        _rows().alias("rows"),
        F.count_if(F.col("passenger_count") == 0).alias("zero_passenger_rows"),
        (_rows() - F.count_if(F.col("passenger_count") == 0)).alias("rows_kept_nonzero"),
        F.count_if(kept).alias("rows_kept_positive"),
        F.count_if(zero_fare).alias("zero_fare_rows"),
        F.count_if(zero_fare & kept).alias("zero_fare_kept"),
        _distinct_with_null(F.col("VendorID"), kept).alias("vendors_kept"),
        _distinct_with_null(F.to_date("pickup_datetime"), kept).alias("pickup_dates_kept"),
    )


def row_digest(df: DataFrame) -> list[Column]:
    """128 bits of hash over all columns: equal for equal rows, nulls being equal to each other only."""
    values = []
    for name, kind in df.dtypes:
        # Adding zero makes the two zeros one; a null leaves a hash as it was, so it is told by a flag.
        values += [F.col(name) + F.lit(0.0) if kind == "double" else F.col(name), F.col(name).isNull()]
    return [F.xxhash64(F.lit(seed), *values).alias(f"_digest_{seed}") for seed in (1, 2)]


def trip_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of each kind of dirty raw row per service and source file.

    Repeated rows need a comparison of whole rows. Only their digests are
    exchanged and held for it, so a task needs little memory however wide the
    rows are. All other counts come from one pass that exchanges a row per file.
    """
    zones = _zone_ids(spark, tables_dir)
    flagged, distinct = [], []
    for s in SERVICES:
        raw = tables.raw_trips(spark, tables_dir, s)
        digests = raw.select("source_file", *row_digest(raw)).distinct()
        distinct.append(digests.groupBy("source_file").agg(_rows().alias("_distinct")).withColumn("service", F.lit(s)))
        timed = tables.with_trip_times(raw, s)
        for column, alias in (("PULocationID", "_pu"), ("DOLocationID", "_do")):
            timed = timed.join(zones.withColumnRenamed("_zone", alias), F.col(column) == F.col(alias), "left")
        flagged.append(
            timed.select(
                F.lit(s).alias("service"),
                "source_file",
                F.col("VendorID").isNull().alias("dispatch_missing"),
                F.col("pickup_datetime").isNull().alias("pickup_missing"),
                (F.col("passenger_count") == 0).alias("zero_passengers"),
                (F.col("trip_distance") == 0).alias("zero_distance"),
                (F.col("fare_amount") < 0).alias("negative_fare"),
                (
                    F.col("pickup_datetime").isNotNull()
                    & (F.format_string("%04d-%02d", F.year("pickup_datetime"), F.month("pickup_datetime"))
                       != file_month("source_file"))
                ).alias("pickup_outside_month"),
                (F.col("dropoff_datetime") < F.col("pickup_datetime")).alias("dropoff_before_pickup"),
                (F.col("_pu").isNull() | F.col("_do").isNull()).alias("zone_unmatched"),
            )
        )
    rows = union_services(*flagged)
    flags = [c for c in rows.columns if c not in ("service", "source_file")]
    counts = rows.groupBy("service", "source_file").agg(_rows().alias("rows"), *[F.count_if(f).alias(f) for f in flags])
    return counts.join(union_services(*distinct), ["service", "source_file"]).select(
        "service", "source_file", "rows", *flags, (F.col("rows") - F.col("_distinct")).alias("repeated_rows")
    )


def late_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose pickup month differs from their file's month, per file and pickup month."""
    df = _both(spark, tables_dir, ["pickup_datetime"]).where(F.col("pickup_datetime").isNotNull())
    month = F.format_string("%04d-%02d", F.year("pickup_datetime"), F.month("pickup_datetime"))
    return (
        df.withColumn("pickup_month", month)
        .where(F.col("pickup_month") != file_month("source_file"))
        .groupBy("service", "source_file", "pickup_month")
        .agg(_rows().alias("rows"))
    )


def timestamp_parse_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing and unparseable pickup and drop-off texts per yellow source file."""
    df = tables.yellow_trips(spark, tables_dir)
    p, d = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    return df.groupBy("source_file").agg(
        _rows().alias("rows"),
        F.count_if(p.isNull()).alias("null_pickup"),
        F.count_if(p.isNotNull() & try_parse_wallclock(p).isNull()).alias("bad_pickup"),
        F.count_if(d.isNull()).alias("null_dropoff"),
        F.count_if(d.isNotNull() & try_parse_wallclock(d).isNull()).alias("bad_dropoff"),
    )


def total_amount_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose total differs from the sum of its parts, per file; exact in cents."""
    frames = []
    for s in SERVICES:
        raw = tables.raw_trips(spark, tables_dir, s)
        parts = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                 "improvement_surcharge", "congestion_surcharge"]
        if s == "green":
            parts.append("ehail_fee")
        total_parts = sum(F.coalesce(F.col(c).cast("decimal(18,2)"), F.lit(0).cast("decimal(18,2)")) for c in parts)
        frames.append(
            raw.select(
                F.lit(s).alias("service"),
                "source_file",
                F.col("total_amount").cast("decimal(18,2)").alias("_total"),
                total_parts.alias("_parts"),
            )
        )
    diff = F.abs(F.col("_total") - F.col("_parts"))
    return (
        union_services(*frames)
        .groupBy("service", "source_file")
        .agg(
            _rows().alias("rows"),
            F.count_if(F.col("_total").isNull() | (diff > F.lit(0.005))).alias("mismatched"),
            F.coalesce(F.max(diff), F.lit(0)).cast("double").alias("max_abs_diff"),
        )
    )


# --------------------------------------------------------------------------- keys and codes


def duplicate_trip_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Natural keys (vendor, pickup) repeated within a service, with rows and distinct versions."""
    frames = []
    for s in SERVICES:
        raw = tables.raw_trips(spark, tables_dir, s)
        versions = raw.groupBy(*raw.columns).agg(_rows().alias("_copies"))
        timed = tables.with_trip_times(versions, s)
        frames.append(
            timed.select(
                F.lit(s).alias("service"),
                F.col("VendorID").alias("vendor_id"),
                "pickup_datetime",
                "_copies",
            )
        )
    return (
        union_services(*frames)
        .groupBy("service", "vendor_id", "pickup_datetime")
        .agg(F.sum("_copies").cast("bigint").alias("rows"), _rows().alias("distinct_rows"))
        .where(F.col("rows") > 1)
    )


def service_overlap_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys (vendor, pickup), both parts present, found in both services, with row counts."""
    counts = {}
    for s in SERVICES:
        df = trips_with_times(spark, tables_dir, s).where(
            F.col("VendorID").isNotNull() & F.col("pickup_datetime").isNotNull()
        )
        counts[s] = df.groupBy(F.col("VendorID").alias("vendor_id"), "pickup_datetime").agg(
            _rows().alias(f"{s}_rows")
        )
    return counts["green"].join(counts["yellow"], ["vendor_id", "pickup_datetime"], "inner")


def trips_without_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw trip ends whose zone id is null or missing from the lookup, per service, end and id.

    Ends are counted per id first, so only the small per-id counts meet the
    zone lookup in the anti-join.
    """
    df = _both(spark, tables_dir, ["PULocationID", "DOLocationID"])
    ends = df.select(
        "service",
        F.explode(
            F.array(
                F.struct(F.lit("pickup").alias("trip_end"), F.col("PULocationID").alias("location_id")),
                F.struct(F.lit("dropoff").alias("trip_end"), F.col("DOLocationID").alias("location_id")),
            )
        ).alias("e"),
    ).select("service", "e.trip_end", "e.location_id")
    counts = ends.groupBy("service", "trip_end", "location_id").agg(_rows().alias("rows"))
    zones = _zone_ids(spark, tables_dir)
    return counts.join(zones, F.col("location_id") == F.col("_zone"), "left_anti")


def payment_type_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _both(spark, tables_dir, ["payment_type"])
    counts = df.groupBy("service", "payment_type").agg(_rows().alias("rows"))
    return counts.select(
        "service",
        "payment_type",
        payment_type_code("payment_type").alias("code"),
        payment_type_description("payment_type").alias("description"),
        "rows",
    )


# --------------------------------------------------------------------------- validation


QUARANTINE_REASONS = ("missing_pickup", "bad_passengers", "bad_distance")


def _reason() -> Column:
    def bad(c: str) -> Column:
        return F.col(c).isNull() | F.isnan(F.col(c)) | (F.col(c) <= 0)

    return (
        F.when(F.col("pickup_datetime").isNull(), "missing_pickup")
        .when(bad("passenger_count"), "bad_passengers")
        .when(bad("trip_distance"), "bad_distance")
        .otherwise("valid")
    )


def classify_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows of both services in the shared layout, with the times as delivered and the first rule each one breaks."""
    cols = [c for c in SHARED_TRIP_COLUMNS if not c.startswith("tpep_")]
    texts = ["pickup_text", "dropoff_text"]
    df = _both(spark, tables_dir, ["pickup_datetime", "dropoff_datetime", *texts, *cols])
    return df.withColumn("reason", _reason())


def split_valid_and_quarantined(classified: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Write valid rows and quarantined rows (with reason); return both tables.

    Each has its own folder under ``root`` and its own write. So tasks pass
    rows on as they come, and need not sort them by outcome first. Each raw row
    lands in exactly one of the two, and a rerun into the same ``root`` replaces
    both.
    """
    is_valid = F.col("reason") == "valid"
    for outcome, chosen in (("valid", is_valid), ("quarantined", ~is_valid)):
        classified.where(chosen).write.mode("overwrite").parquet(f"{root}/outcome={outcome}")
    spark = classified.sparkSession
    schema = T.StructType([*classified.schema.fields, T.StructField("outcome", T.StringType())])
    written = spark.read.schema(schema).parquet(root)
    valid = written.where("outcome = 'valid'").drop("outcome", "reason", "pickup_text", "dropoff_text")
    return valid, written.where("outcome = 'quarantined'").drop("outcome")


def validate_and_quarantine_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split raw rows into a clean and a quarantine table; report rows per file and reason."""
    valid, quarantined = split_valid_and_quarantined(
        classify_trips(spark, tables_dir), f"{run_dir(spark, 'quarantine')}/trips"
    )
    stacked = valid.select("service", "source_file", F.lit("valid").alias("reason")).unionByName(
        quarantined.select("service", "source_file", "reason")
    )
    return stacked.groupBy("service", "source_file", "reason").agg(_rows().alias("rows"))


# --------------------------------------------------------------------------- schema


def _expected_columns() -> dict[str, list[tuple[str, str]]]:
    return {
        name: [(f.name, f.dataType.simpleString()) for f in schema.fields]
        for name, schema in RAW_SCHEMAS.items()
    }


def schema_conformance(actual: dict[str, T.StructType]) -> list[tuple]:
    """Compare actual table schemas with the canonical ones, names case-insensitive."""
    out = []
    for table, expected in _expected_columns().items():
        have = {f.name.lower(): (f.name, f.dataType.simpleString()) for f in actual[table].fields}
        seen = set()
        for name, etype in expected:
            found = have.get(name.lower())
            seen.add(name.lower())
            if found is None:
                out.append((table, name, etype, None, "missing"))
            else:
                out.append((table, name, etype, found[1], "ok" if found[1] == etype else "type_mismatch"))
        for key, (name, atype) in have.items():
            if key not in seen:
                out.append((table, name, None, atype, "unexpected"))
    return out


CONFORMANCE_SCHEMA = "table_name string, column_name string, expected_type string, actual_type string, status string"


def schema_conformance_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns and types of the three raw tables against the canonical raw schema."""
    actual = {name: tables.read_table(spark, tables_dir, name).schema for name in RAW_SCHEMAS}
    return spark.createDataFrame(schema_conformance(actual), CONFORMANCE_SCHEMA)


def assert_conforms(spark: SparkSession, tables_dir: str) -> None:
    """Stop a load when any raw column is missing, mistyped or unexpected."""
    actual = {name: tables.read_table(spark, tables_dir, name).schema for name in RAW_SCHEMAS}
    problems = [r for r in schema_conformance(actual) if r[4] != "ok"]
    if problems:
        raise ValueError(f"raw tables do not match the canonical schema: {problems}")


# --------------------------------------------------------------------------- reconciliation


def model_row_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows per service split into null-vendor, duplicate, zone-dropped and fact rows.

    The trips are staged once; survivors without two known zones are counted, not dropped.
    """
    raw = union_services(
        *[
            tables.raw_trips(spark, tables_dir, s).select(
                F.lit(SERVICE_LABELS[s]).alias("service_type"), "VendorID"
            )
            for s in SERVICES
        ]
    ).groupBy("service_type").agg(
        _rows().alias("raw_rows"), F.count_if(F.col("VendorID").isNull()).alias("null_vendor_rows")
    )
    sources = raw_sources({s: tables.raw_trips(spark, tables_dir, s) for s in SERVICES})
    survivors = with_zones(staged_survivors(sources), dim_zones_model(tables.taxi_zones(spark, tables_dir)))
    staged = survivors.groupBy("service_type").agg(
        _rows().alias("staged_rows"), F.count_if("in_fact").alias("fact_rows")
    )
    joined = raw.join(staged, "service_type", "left")
    staged_rows = F.coalesce("staged_rows", F.lit(0))
    fact_rows = F.coalesce("fact_rows", F.lit(0))
    return joined.select(
        "service_type",
        "raw_rows",
        "null_vendor_rows",
        (F.col("raw_rows") - F.col("null_vendor_rows") - staged_rows).alias("duplicate_rows"),
        staged_rows.alias("staged_rows"),
        (staged_rows - fact_rows).alias("zone_dropped"),
        fact_rows.alias("fact_rows"),
    )


# --------------------------------------------------------------------------- positions


def source_row_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows of both services in the shared layout with their 0-based position in their file."""
    frames = []
    for s in SERVICES:
        raw = with_source_row_index(tables.raw_trips(spark, tables_dir, s))
        timed = tables.with_trip_times(raw, s)
        cols = [c for c in SHARED_TRIP_COLUMNS if not c.startswith("tpep_")]
        frames.append(
            timed.select(
                F.lit(s).alias("service"), "source_file", "index", "pickup_datetime", "dropoff_datetime", *cols
            )
        )
    return union_services(*frames)


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables (views yellow_trips, green_trips,
# taxi_zones) that state what the audits return; tests compare the audits with them.

# A yellow time text read as a wall-clock time; null when missing or not an exact, real time.
_YELLOW_TIME_SQL = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
    "THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END"
)


def _yellow_time(c: str) -> str:
    return _YELLOW_TIME_SQL.format(c=c)


# Both services' raw rows with the pickup and drop-off times as timestamps.
TIMED_TRIPS_SQL = f"""
SELECT 'green' AS service, *, lpep_pickup_datetime AS pickup, lpep_dropoff_datetime AS dropoff
FROM green_trips
UNION ALL BY NAME
SELECT 'yellow' AS service, *, {_yellow_time('tpep_pickup_datetime')} AS pickup,
       {_yellow_time('tpep_dropoff_datetime')} AS dropoff
FROM yellow_trips
"""

INGEST_AUDIT_SQL = f"""
WITH t AS (
  SELECT *, coalesce(CASE WHEN isnan(passenger_count) THEN 0 ELSE passenger_count END, 0) > 0
        AND coalesce(CASE WHEN isnan(trip_distance) THEN 0 ELSE trip_distance END, 0) > 0 AS kept
  FROM ({TIMED_TRIPS_SQL}) x
)
SELECT service, source_file, count(*) AS rows,
       count(*) FILTER (WHERE passenger_count = 0) AS zero_passenger_rows,
       count(*) - count(*) FILTER (WHERE passenger_count = 0) AS rows_kept_nonzero,
       count(*) FILTER (WHERE kept) AS rows_kept_positive,
       count(*) FILTER (WHERE fare_amount = 0) AS zero_fare_rows,
       count(*) FILTER (WHERE fare_amount = 0 AND kept) AS zero_fare_kept,
       count(DISTINCT VendorID) FILTER (WHERE kept)
         + max(CASE WHEN kept AND VendorID IS NULL THEN 1 ELSE 0 END) AS vendors_kept,
       count(DISTINCT CAST(pickup AS DATE)) FILTER (WHERE kept)
         + max(CASE WHEN kept AND pickup IS NULL THEN 1 ELSE 0 END) AS pickup_dates_kept
FROM t GROUP BY service, source_file
"""

TRIP_QUALITY_REPORT_SQL = f"""
WITH t AS (SELECT * FROM ({TIMED_TRIPS_SQL}) x),
distinct_rows AS (
  SELECT service, source_file, count(*) AS n FROM (SELECT DISTINCT * FROM t) d GROUP BY ALL
)
SELECT t.service, t.source_file, count(*) AS rows,
       count(*) FILTER (WHERE VendorID IS NULL) AS dispatch_missing,
       count(*) FILTER (WHERE pickup IS NULL) AS pickup_missing,
       count(*) FILTER (WHERE passenger_count = 0) AS zero_passengers,
       count(*) FILTER (WHERE trip_distance = 0) AS zero_distance,
       count(*) FILTER (WHERE fare_amount < 0) AS negative_fare,
       count(*) FILTER (WHERE pickup IS NOT NULL
                        AND strftime(pickup, '%Y-%m') <> regexp_extract(t.source_file, '([0-9]{{4}}-[0-9]{{2}})', 1))
         AS pickup_outside_month,
       count(*) FILTER (WHERE dropoff < pickup) AS dropoff_before_pickup,
       count(*) FILTER (WHERE PULocationID IS NULL OR DOLocationID IS NULL
                        OR PULocationID NOT IN (SELECT locationid FROM taxi_zones)
                        OR DOLocationID NOT IN (SELECT locationid FROM taxi_zones)) AS zone_unmatched,
       count(*) - any_value(d.n) AS repeated_rows
FROM t JOIN distinct_rows d ON t.service = d.service AND t.source_file = d.source_file
GROUP BY t.service, t.source_file
"""

LATE_ROW_REPORT_SQL = f"""
SELECT service, source_file, strftime(pickup, '%Y-%m') AS pickup_month, count(*) AS rows
FROM ({TIMED_TRIPS_SQL}) t
WHERE pickup IS NOT NULL
  AND strftime(pickup, '%Y-%m') <> regexp_extract(source_file, '([0-9]{{4}}-[0-9]{{2}})', 1)
GROUP BY ALL
"""

TIMESTAMP_PARSE_AUDIT_SQL = f"""
SELECT source_file, count(*) AS rows,
       count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS null_pickup,
       count(*) FILTER (WHERE tpep_pickup_datetime IS NOT NULL
                        AND ({_yellow_time('tpep_pickup_datetime')}) IS NULL) AS bad_pickup,
       count(*) FILTER (WHERE tpep_dropoff_datetime IS NULL) AS null_dropoff,
       count(*) FILTER (WHERE tpep_dropoff_datetime IS NOT NULL
                        AND ({_yellow_time('tpep_dropoff_datetime')}) IS NULL) AS bad_dropoff
FROM yellow_trips GROUP BY source_file
"""

_PARTS_SQL = (
    "coalesce(CAST(fare_amount AS DECIMAL(18,2)), 0) + coalesce(CAST(extra AS DECIMAL(18,2)), 0) "
    "+ coalesce(CAST(mta_tax AS DECIMAL(18,2)), 0) + coalesce(CAST(tip_amount AS DECIMAL(18,2)), 0) "
    "+ coalesce(CAST(tolls_amount AS DECIMAL(18,2)), 0) "
    "+ coalesce(CAST(improvement_surcharge AS DECIMAL(18,2)), 0) "
    "+ coalesce(CAST(congestion_surcharge AS DECIMAL(18,2)), 0)"
)

TOTAL_AMOUNT_MISMATCH_SQL = f"""
WITH p AS (
  SELECT 'green' AS service, source_file, CAST(total_amount AS DECIMAL(18,2)) AS total,
         {_PARTS_SQL} + coalesce(CAST(ehail_fee AS DECIMAL(18,2)), 0) AS parts
  FROM green_trips
  UNION ALL
  SELECT 'yellow', source_file, CAST(total_amount AS DECIMAL(18,2)), {_PARTS_SQL} FROM yellow_trips
)
SELECT service, source_file, count(*) AS rows,
       count(*) FILTER (WHERE total IS NULL OR abs(total - parts) > 0.005) AS mismatched,
       CAST(coalesce(max(abs(total - parts)), 0) AS DOUBLE) AS max_abs_diff
FROM p GROUP BY service, source_file
"""

DUPLICATE_TRIP_REPORT_SQL = f"""
WITH versions AS (
  SELECT *, count(*) AS copies FROM (SELECT * EXCLUDE (dropoff) FROM ({TIMED_TRIPS_SQL}) x) t GROUP BY ALL
)
SELECT service, VendorID AS vendor_id, pickup AS pickup_datetime, sum(copies) AS rows, count(*) AS distinct_rows
FROM versions GROUP BY service, VendorID, pickup HAVING sum(copies) > 1
"""

SERVICE_OVERLAP_KEYS_SQL = f"""
WITH t AS (SELECT * FROM ({TIMED_TRIPS_SQL}) x WHERE VendorID IS NOT NULL AND pickup IS NOT NULL),
g AS (SELECT VendorID, pickup, count(*) AS n FROM t WHERE service = 'green' GROUP BY ALL),
y AS (SELECT VendorID, pickup, count(*) AS n FROM t WHERE service = 'yellow' GROUP BY ALL)
SELECT g.VendorID AS vendor_id, g.pickup AS pickup_datetime, g.n AS green_rows, y.n AS yellow_rows
FROM g JOIN y ON g.VendorID = y.VendorID AND g.pickup = y.pickup
"""

TRIPS_WITHOUT_ZONE_SQL = """
WITH ends AS (
  SELECT 'green' AS service, 'pickup' AS trip_end, PULocationID AS location_id FROM green_trips
  UNION ALL SELECT 'green', 'dropoff', DOLocationID FROM green_trips
  UNION ALL SELECT 'yellow', 'pickup', PULocationID FROM yellow_trips
  UNION ALL SELECT 'yellow', 'dropoff', DOLocationID FROM yellow_trips
)
SELECT service, trip_end, location_id, count(*) AS rows
FROM ends
WHERE location_id IS NULL OR location_id NOT IN (SELECT locationid FROM taxi_zones)
GROUP BY ALL
"""

PAYMENT_TYPE_AUDIT_SQL = """
WITH p AS (
  SELECT 'green' AS service, payment_type FROM green_trips
  UNION ALL SELECT 'yellow', payment_type FROM yellow_trips
)
SELECT service, payment_type, coalesce(CAST(trunc(payment_type) AS INTEGER), 0) AS code,
       CASE CAST(trunc(payment_type) AS INTEGER) WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash'
         WHEN 3 THEN 'No charge' WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown'
         WHEN 6 THEN 'Voided trip' ELSE 'EMPTY' END AS description,
       count(*) AS rows
FROM p GROUP BY service, payment_type
"""

VALIDATE_AND_QUARANTINE_SQL = f"""
SELECT service, source_file,
       CASE WHEN pickup IS NULL THEN 'missing_pickup'
            WHEN passenger_count IS NULL OR isnan(passenger_count) OR passenger_count <= 0 THEN 'bad_passengers'
            WHEN trip_distance IS NULL OR isnan(trip_distance) OR trip_distance <= 0 THEN 'bad_distance'
            ELSE 'valid' END AS reason,
       count(*) AS rows
FROM ({TIMED_TRIPS_SQL}) t GROUP BY ALL
"""

MODEL_ROW_RECONCILIATION_SQL = f"""
WITH raw AS (
  SELECT CASE service WHEN 'green' THEN 'Green' ELSE 'Yellow' END AS service_type,
         count(*) AS raw_rows, count(*) FILTER (WHERE VendorID IS NULL) AS null_vendor_rows,
         count(DISTINCT (VendorID, pickup)) FILTER (WHERE VendorID IS NOT NULL) AS staged_rows
  FROM ({TIMED_TRIPS_SQL}) t GROUP BY 1
), fact AS (
  SELECT service_type, count(*) AS fact_rows FROM ({FACT_TRIPS_SQL}) f GROUP BY 1
)
SELECT raw.service_type, raw_rows, null_vendor_rows, raw_rows - null_vendor_rows - staged_rows AS duplicate_rows,
       staged_rows, staged_rows - coalesce(fact_rows, 0) AS zone_dropped, coalesce(fact_rows, 0) AS fact_rows
FROM raw LEFT JOIN fact USING (service_type)
"""
