"""Approximate summaries and samples of the raw trips.

Each summary runs as one map-side combined aggregation: every task folds its
rows into a fixed-size sketch (HyperLogLog++ registers, a quantile summary, a
partial count per zone pair) and only those sketches are shuffled, so a hot
pickup zone or a busy day never lands in one task. The sample is a Bernoulli
draw per row, so it needs no shuffle at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.functions.timestamps import month_start, pickup_date
from cabflow.sinks.catalog import materialize_table
from cabflow.sources import tables

# Relative standard error asked of the distinct-key estimate.
DISTINCT_KEYS_RSD = 0.01

# Stored sketches have 2**14 registers, for a relative standard error of 0.8%.
SKETCH_BITS = 14
SKETCH_TABLE = "daily_zone_pair_sketches"

# Quantiles of the fare summary and the summary's accuracy (rank error about 1/accuracy of n).
FARE_QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 10_000

# Zone pairs holding at least this share of all trips are reported.
HEAVY_HITTER_SHARE = 0.002

# Sampling probability per raw row and the default seed.
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 2021
SAMPLE_STEPS = 1_000_000_000


def _raw(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    """Both services' raw rows with typed pickup and drop-off times and the chosen columns."""
    return tables.both_services(spark, tables_dir, ["pickup_datetime", "dropoff_datetime", *columns])


def approx_distinct_keys(trips: DataFrame, rsd: float = DISTINCT_KEYS_RSD) -> DataFrame:
    """Per service and pickup date: exact row count and estimated distinct (vendor, pickup) keys."""
    keyed = trips.where(F.col("VendorID").isNotNull() & F.col("pickup_datetime").isNotNull())
    return keyed.groupBy("service", pickup_date("pickup_datetime").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(F.struct("VendorID", "pickup_datetime"), rsd).alias("approx_keys"),
    )


def approx_distinct_trip_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_keys(_raw(spark, tables_dir, ["VendorID"]))


def store_daily_sketches(trips: DataFrame, keys: list[str], table: str = SKETCH_TABLE) -> DataFrame:
    """Store one sketch of the distinct ``keys`` for each service and pickup date, with the rows behind it.

    Rows that miss a key or their pickup are left out.
    """
    present = trips.dropna(subset=[*keys, "pickup_datetime"])
    daily = present.groupBy("service", pickup_date("pickup_datetime").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("rows"), F.hll_sketch_agg(F.xxhash64(*keys), SKETCH_BITS).alias("sketch")
    )
    return materialize_table(daily, table)


def keys_between(sketches: DataFrame, first: str, last: str) -> DataFrame:
    """Distinct keys per service over the pickup dates ``first`` to ``last``, from their stored sketches alone."""
    chosen = sketches.where(F.col("pickup_date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return merged_keys(chosen, "service")


def merged_keys(sketches: DataFrame, *group) -> DataFrame:
    """Rows and estimated distinct keys of each group of days; keys that several days share count once."""
    return sketches.groupBy(*group).agg(
        F.sum("rows").alias("rows"), F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_keys")
    )


def stored_key_sketches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connections (pickup and drop-off zone) served in each month, merged from stored daily sketches."""
    trips = _raw(spark, tables_dir, ["PULocationID", "DOLocationID"])
    daily = store_daily_sketches(trips, ["PULocationID", "DOLocationID"])
    return merged_keys(daily, "service", month_start("pickup_date").alias("pickup_month"))


def approx_quantiles(
    trips: DataFrame,
    column: str = "fare_amount",
    quantiles: tuple[float, ...] = FARE_QUANTILES,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Per service: count of non-null values and approximate quantiles that occur in the data."""
    summary = F.percentile_approx(column, list(quantiles), accuracy)
    out = trips.where(F.col(column).isNotNull()).groupBy("service").agg(
        F.count(F.lit(1)).alias("n"), summary.alias("_q")
    )
    names = [f"q{round(q * 100)}" for q in quantiles]
    return out.select(
        "service", "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)]
    )


def approx_fare_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_quantiles(_raw(spark, tables_dir, ["fare_amount"]))


def heavy_hitter_pairs(trips: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Zone pairs whose trip count is at least ``share`` of all trips with both zones.

    Counts are exact: the pair domain is bounded by the zone ids that occur,
    so the partial counts each task keeps stay small however many trips it
    reads, and the total arrives as a scalar subquery rather than a join.
    """
    both = trips.where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
    pairs = both.groupBy(
        F.col("PULocationID").alias("pickup_zone_id"), F.col("DOLocationID").alias("dropoff_zone_id")
    ).agg(F.count(F.lit(1)).alias("est_trips"))
    total = pairs.select(F.sum("est_trips")).scalar()
    return pairs.where(F.col("est_trips") >= F.lit(share) * total)


def heavy_hitter_zone_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return heavy_hitter_pairs(_raw(spark, tables_dir, ["PULocationID", "DOLocationID"]))


# Output layout of a sampled raw row: (output name, raw column).
SAMPLE_COLUMNS = [
    ("service", "service"),
    ("source_file", "source_file"),
    ("vendor_id", "VendorID"),
    ("pickup_datetime", "pickup_datetime"),
    ("dropoff_datetime", "dropoff_datetime"),
    ("pulocation_id", "PULocationID"),
    ("dolocation_id", "DOLocationID"),
    ("passenger_count", "passenger_count"),
    ("trip_distance", "trip_distance"),
    ("payment_type", "payment_type"),
    ("fare_amount", "fare_amount"),
    ("total_amount", "total_amount"),
]


def bernoulli_sample(trips: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    Every row is its own trial, so each source file (stratum) is sampled at
    the same rate on its own, and repeated copies of a line are separate
    trials. The draw is a hash of the seed and the row's place in its Parquet
    file (``_metadata``), so the same seed gives the same rows however the
    files are split over tasks.
    """
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return trips.where(F.pmod(place, F.lit(SAMPLE_STEPS)) < F.lit(round(fraction * SAMPLE_STEPS)))


def sample_trips_stratified(
    spark: SparkSession,
    tables_dir: str,
    fraction: float = SAMPLE_FRACTION,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    raw = _raw(spark, tables_dir, [src for _, src in SAMPLE_COLUMNS[5:]] + ["VendorID", "_metadata"])
    return bernoulli_sample(raw, fraction, seed).select(
        *[F.col(src).alias(name) for name, src in SAMPLE_COLUMNS]
    )
