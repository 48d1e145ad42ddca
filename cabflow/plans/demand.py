"""Studies of the trip fact: shareable trips, unusual days of a zone, and trips fit for publication.

Trips are counted into groups before any shuffle by key, so windows run over
rows whose number is bounded by zones and calendar, not by trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.functions.timestamps import pickup_date, wallclock_as_instant
from cabflow.operators.cleaning import known_zones
from cabflow.plans.models import FACT_TRIPS_SQL, fact_from_tables
from cabflow.session import shared_dir
from cabflow.sources import tables

ZONE_PAIR = ["pickup_zone_id", "dropoff_zone_id"]
MAX_WAIT_SECONDS = 300
_DAY_MICROS = 86_400_000_000

FIRST_DAY, LAST_DAY = "2021-01-01", "2021-12-31"
HISTORY_WEEKS = 8

MIN_TRIPS_ALIKE = 5
_BOROUGHS = ["pickup_borough", "dropoff_borough"]
# Level of detail and the values that trips must share there, finest first.
RELEASE_LEVELS = [
    ("zone_hour", ["pickup_date", "pickup_hour", *ZONE_PAIR]),
    ("zone_day", ["pickup_date", *ZONE_PAIR]),
    ("borough_hour", ["pickup_date", "pickup_hour", *_BOROUGHS]),
    ("borough_day", ["pickup_date", *_BOROUGHS]),
]
_COPIES_A_STEP = 10_000


# --------------------------------------------------------------------------- shared cabs


def _joined_runs(spans: DataFrame, keys: list[str], max_gap: int) -> DataFrame:
    """Merge (first, last, trips) spans of the same keys that lie at most ``max_gap`` apart."""
    order = Window.partitionBy(*keys).orderBy("first")
    apart = F.col("first") - F.lag("last").over(order) > max_gap
    runs = spans.withColumn("_apart", F.coalesce(apart, F.lit(False)).cast("int"))
    return (
        runs.withColumn("_run", F.sum("_apart").over(order))
        .groupBy(*keys, "_run")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("trips").alias("trips"))
        .drop("_run")
    )


def ride_pooling_potential(fact: DataFrame, max_wait_seconds: int = MAX_WAIT_SECONDS) -> DataFrame:
    """Per zone pair: trips, and how many pairs of them could have shared a cab.

    Two trips can share when they start at most ``max_wait_seconds`` apart,
    and each trip shares at most once. In a run of trips whose neighbours are
    all that close, pairing neighbours leaves at most one trip over, and no
    pair spans two runs. So the largest number of pairs is half of each run,
    rounded down. Runs are found within each day first and then joined over
    midnight, so a busy zone pair is spread over its days.
    """
    start = F.unix_micros(wallclock_as_instant("pickup_datetime"))
    times = (
        fact.where(F.col("pickup_datetime").isNotNull())
        .groupBy(*ZONE_PAIR, start.alias("first"))
        .agg(F.count(F.lit(1)).alias("trips"))
        .withColumns({"last": F.col("first"), "_day": F.floor(F.col("first") / _DAY_MICROS)})
    )
    gap = max_wait_seconds * 1_000_000
    runs = _joined_runs(_joined_runs(times, [*ZONE_PAIR, "_day"], gap), ZONE_PAIR, gap)
    return runs.groupBy(*ZONE_PAIR).agg(
        F.sum("trips").alias("trips"), F.sum(F.floor(F.col("trips") / 2)).alias("shared_pairs")
    )


# --------------------------------------------------------------------------- unusual days


def _median(values: Column, count: int) -> Column:
    """Median of an array of an even number of values."""
    ordered = F.array_sort(values)
    return (ordered[count // 2 - 1] + ordered[count // 2]) / F.lit(2.0)


def zone_demand_anomalies(
    fact: DataFrame, zones: DataFrame, first_day: str = FIRST_DAY, last_day: str = LAST_DAY, weeks: int = HISTORY_WEEKS
) -> DataFrame:
    """How far each zone's pickups of a day lie from what is usual for that weekday.

    Usual is the median of the same weekday in the ``weeks`` (an even number)
    weeks before, and the score is the distance from it in median absolute
    deviations, at least 1. Days without trips count as 0. Scores begin once
    a day has its full history after ``first_day``.
    """
    if weeks % 2:
        raise ValueError("the history takes an even number of weeks")
    day = pickup_date("pickup_datetime")
    first, last = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    counts = (
        fact.where(day.between(first, last))
        .groupBy(F.col("pickup_zone_id").alias("zone_id"), day.alias("activity_date"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    calendar = known_zones(zones).select(
        F.col("locationid").cast("bigint").alias("zone_id"), F.explode(F.sequence(first, last)).alias("activity_date")
    )
    daily = calendar.join(counts, ["zone_id", "activity_date"], "left").fillna(0, ["trips"])
    weekday = Window.partitionBy("zone_id", F.weekday("activity_date")).orderBy("activity_date")
    history = F.array(*[F.lag("trips", n).over(weekday) for n in range(1, weeks + 1)])
    scored = (
        daily.withColumn("_history", history)
        .where(F.col("activity_date") >= F.date_add(first, 7 * weeks))
        .withColumn("usual_trips", _median(F.col("_history"), weeks))
        .withColumn("spread", _median(F.transform("_history", lambda n: F.abs(n - F.col("usual_trips"))), weeks))
    )
    score = (F.col("trips") - F.col("usual_trips")) / F.greatest("spread", F.lit(1.0))
    return scored.select("zone_id", "activity_date", "trips", "usual_trips", "spread", score.alias("score"))


# --------------------------------------------------------------------------- publication


def public_trip_release(fact: DataFrame, min_alike: int = MIN_TRIPS_ALIKE) -> DataFrame:
    """Trips with no more detail of place and time than ``min_alike`` trips have in common.

    Each trip is published at the finest of the release levels at which it
    shares every value with enough trips that no finer level has published;
    trips without such a level are withheld. Distance and amount are rounded
    to whole miles and dollars. Trips that look the same after rounding are
    counted as one row up to the end, so a crowded place and hour stays small.
    Trips of one zone pair and hour share their level, so levels are chosen
    over those, whose number is bounded by zones and calendar.
    """
    shared_dir(fact.sparkSession)
    pickup = F.col("pickup_datetime")
    alike = (
        fact.where(pickup.isNotNull())
        .groupBy(
            pickup_date(pickup).alias("pickup_date"), F.hour(pickup).alias("pickup_hour"), *_BOROUGHS, *ZONE_PAIR,
            F.round("trip_distance").cast("bigint").alias("trip_distance"),
            F.round("total_amount").cast("bigint").alias("total_amount"),
        )
        .agg(F.count(F.lit(1)).alias("_trips"))
        .checkpoint()
    )
    place = ["pickup_date", "pickup_hour", *_BOROUGHS, *ZONE_PAIR]
    places = alike.groupBy(*place).agg(F.sum("_trips").alias("_together")).withColumn("level", F.lit(None).cast("string"))
    for level, shared in RELEASE_LEVELS:
        waiting = F.sum(F.when(F.col("level").isNull(), F.col("_together"))).over(Window.partitionBy(*shared))
        places = places.withColumn("_waiting", waiting).withColumn(
            "level", F.coalesce("level", F.when(F.col("_waiting") >= min_alike, F.lit(level)))
        )
    alike = alike.join(places.select(*place, "level"), place)

    def where_shared(column: str) -> Column:
        levels = [level for level, shared in RELEASE_LEVELS if column in shared]
        return F.when(F.col("level").isin(levels), F.col(column)).alias(column)

    last = F.col("_trips") - 1
    steps = alike.where(F.col("level").isNotNull()).withColumn(
        "_from", F.explode(F.sequence(F.lit(0).cast("bigint"), last, F.lit(_COPIES_A_STEP).cast("bigint")))
    )
    trips = steps.withColumn(
        "_copy", F.explode(F.sequence("_from", F.least(F.col("_from") + _COPIES_A_STEP - 1, last)))
    )
    return trips.select(
        "level", "pickup_date", where_shared("pickup_hour"), *_BOROUGHS, *map(where_shared, ZONE_PAIR),
        "trip_distance", "total_amount",
    )


# --------------------------------------------------------------------------- over the raw tables


def run_ride_pooling_potential(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ride_pooling_potential(fact_from_tables(spark, tables_dir))


def run_zone_demand_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zone_demand_anomalies(fact_from_tables(spark, tables_dir), tables.taxi_zones(spark, tables_dir))


def run_public_trip_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    return public_trip_release(fact_from_tables(spark, tables_dir))


# --------------------------------------------------------------------------- reference SQL

_F = f"WITH fact AS ({FACT_TRIPS_SQL})"

RIDE_POOLING_POTENTIAL_SQL = f"""{_F}, gaps AS (
  SELECT pickup_zone_id, dropoff_zone_id, pickup_datetime,
         pickup_datetime - lag(pickup_datetime) OVER pair > INTERVAL 5 MINUTE AS apart
  FROM fact WHERE pickup_datetime IS NOT NULL
  WINDOW pair AS (PARTITION BY pickup_zone_id, dropoff_zone_id ORDER BY pickup_datetime)
), runs AS (
  SELECT *, count(*) FILTER (apart) OVER (
      PARTITION BY pickup_zone_id, dropoff_zone_id ORDER BY pickup_datetime) AS run
  FROM gaps
), sizes AS (
  SELECT pickup_zone_id, dropoff_zone_id, run, count(*) AS n FROM runs GROUP BY ALL
)
SELECT pickup_zone_id, dropoff_zone_id, CAST(sum(n) AS BIGINT) AS trips, CAST(sum(n // 2) AS BIGINT) AS shared_pairs
FROM sizes GROUP BY ALL
"""

ZONE_DEMAND_ANOMALIES_SQL = f"""{_F}, daily AS (
  SELECT z.locationid AS zone_id, CAST(d.day AS DATE) AS activity_date, count(f.tripid) AS trips
  FROM taxi_zones z
  CROSS JOIN generate_series(TIMESTAMP '2021-01-01', TIMESTAMP '2021-12-31', INTERVAL 1 DAY) d(day)
  LEFT JOIN fact f ON f.pickup_zone_id = z.locationid AND CAST(f.pickup_datetime AS DATE) = CAST(d.day AS DATE)
  WHERE z.borough <> 'Unknown' GROUP BY ALL
), usual AS (
  SELECT a.zone_id, a.activity_date, a.trips, median(b.trips) AS usual_trips, list(b.trips) AS history
  FROM daily a JOIN daily b ON a.zone_id = b.zone_id
    AND a.activity_date - b.activity_date BETWEEN 7 AND 56 AND (a.activity_date - b.activity_date) % 7 = 0
  WHERE a.activity_date >= DATE '2021-02-26' GROUP BY ALL
), scored AS (
  SELECT * EXCLUDE history, list_median(list_transform(history, lambda n: abs(n - usual_trips))) AS spread FROM usual
)
SELECT CAST(zone_id AS BIGINT) AS zone_id, activity_date, trips, usual_trips, spread,
       (trips - usual_trips) / greatest(spread, 1) AS score
FROM scored
"""

PUBLIC_TRIP_RELEASE_SQL = f"""{_F}, trips AS (
  SELECT CAST(pickup_datetime AS DATE) AS d, CAST(hour(pickup_datetime) AS INTEGER) AS h,
         pickup_zone_id AS pz, dropoff_zone_id AS dz, pickup_borough AS pb, dropoff_borough AS db,
         CAST(round(trip_distance, 0) AS BIGINT) AS miles, CAST(round(total_amount, 0) AS BIGINT) AS dollars
  FROM fact WHERE pickup_datetime IS NOT NULL
), a AS (SELECT *, count(*) OVER (PARTITION BY d, h, pz, dz) AS n FROM trips),
b AS (SELECT * EXCLUDE n, count(*) OVER (PARTITION BY d, pz, dz) AS n FROM a WHERE n < 5),
c AS (SELECT * EXCLUDE n, count(*) OVER (PARTITION BY d, h, pb, db) AS n FROM b WHERE n < 5),
e AS (SELECT * EXCLUDE n, count(*) OVER (PARTITION BY d, pb, db) AS n FROM c WHERE n < 5)
SELECT 'zone_hour' AS level, d AS pickup_date, h AS pickup_hour, pb AS pickup_borough, db AS dropoff_borough,
       pz AS pickup_zone_id, dz AS dropoff_zone_id, miles AS trip_distance, dollars AS total_amount
FROM a WHERE n >= 5
UNION ALL SELECT 'zone_day', d, NULL, pb, db, pz, dz, miles, dollars FROM b WHERE n >= 5
UNION ALL SELECT 'borough_hour', d, h, pb, db, NULL, NULL, miles, dollars FROM c WHERE n >= 5
UNION ALL SELECT 'borough_day', d, NULL, pb, db, NULL, NULL, miles, dollars FROM e WHERE n >= 5
"""
