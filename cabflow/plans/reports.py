"""Reports over the trip fact, and one over the raw rows for a column the fact drops.

Every fact report is a grouped aggregation of ``fact_trips`` (is_test_run false).
Aggregations are combined on the map side before their shuffle, so a hot
pickup zone or a busy day costs one partial row per task, not one task. Windows
(ranks, shares, trailing sums) run only over the already aggregated rows, whose
number is bounded by zones x days, not by trips. Money sums are exact decimals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.functions.timestamps import micros_between, month_start, pickup_date
from cabflow.plans.models import FACT_TRIPS_SQL, fact_from_tables
from cabflow.plans.quality import TIMED_TRIPS_SQL
from cabflow.session import shared_dir
from cabflow.sources import tables

AIRPORT_SERVICE_ZONES = ["Airports", "ZAP"]

# Fare-per-mile outliers: fences lie this many interquartile ranges beyond the
# quartiles; pairs with fewer trips get no fences; rank accuracy of the quartiles.
FENCE_WIDTH = 1.5
MIN_PAIR_TRIPS = 1
QUARTILE_ACCURACY = 10_000

# Bands of the pickup hour for travel times: (band, first hour, hour after the last).
HOUR_BANDS = [
    ("overnight", 0, 6),
    ("morning_peak", 6, 10),
    ("midday", 10, 16),
    ("evening_peak", 16, 20),
    ("evening", 20, 24),
]


def _trips() -> Column:
    return F.count(F.lit(1))


def _pickup() -> Column:
    return F.col("pickup_datetime")


def _duration_micros() -> Column:
    return micros_between("pickup_datetime", "dropoff_datetime")


def _share(count: str, *partition: str) -> Column:
    return F.col(count) / F.sum(count).over(Window.partitionBy(*partition))


# --------------------------------------------------------------------------- time series


def daily_trip_summary(fact: DataFrame) -> DataFrame:
    """Per service and pickup date: trips, passengers, exact distance and revenue."""
    return fact.groupBy("service_type", pickup_date(_pickup()).alias("pickup_date")).agg(
        _trips().alias("trips"),
        F.coalesce(F.sum("passenger_count"), F.lit(0)).cast("bigint").alias("passengers"),
        F.sum("trip_distance").alias("distance"),
        F.sum("total_amount").alias("revenue"),
    )


def rolling_7day_trips(fact: DataFrame) -> DataFrame:
    """Daily trips per service and the total of the seven calendar days ending that day."""
    daily = (
        fact.where(_pickup().isNotNull())
        .groupBy("service_type", pickup_date(_pickup()).alias("pickup_date"))
        .agg(_trips().alias("trips"))
    )
    days = Window.partitionBy("service_type").orderBy(F.unix_date("pickup_date")).rangeBetween(-6, 0)
    return daily.withColumn("trips_7d", F.sum("trips").over(days))


def month_over_month_growth(fact: DataFrame) -> DataFrame:
    """Monthly trips per service, the calendar month before and the growth rate."""
    monthly = (
        fact.where(_pickup().isNotNull())
        .groupBy("service_type", month_start(_pickup()).alias("pickup_month"))
        .agg(_trips().alias("trips"))
    )
    order = Window.partitionBy("service_type").orderBy("pickup_month")
    previous_is_adjacent = F.lag("pickup_month").over(order) == F.add_months("pickup_month", -1)
    prev = F.when(previous_is_adjacent, F.lag("trips").over(order))
    return monthly.withColumn("prev_trips", prev).withColumn(
        "growth", F.col("trips") / F.col("prev_trips") - 1
    )


def hourly_demand_by_zone(fact: DataFrame) -> DataFrame:
    return fact.groupBy(
        "pickup_zone_id",
        pickup_date(_pickup()).alias("pickup_date"),
        F.hour(_pickup()).alias("pickup_hour"),
    ).agg(_trips().alias("trips"))


def weekday_hour_heatmap(fact: DataFrame) -> DataFrame:
    """Trips and mean total per service, ISO weekday (1 Monday) and pickup hour."""
    return (
        fact.where(_pickup().isNotNull())
        .groupBy(
            "service_type",
            (F.weekday(_pickup()) + 1).alias("weekday"),
            F.hour(_pickup()).alias("pickup_hour"),
        )
        .agg(_trips().alias("trips"), F.avg("total_amount").alias("avg_total"))
    )


def avg_speed_by_hour(fact: DataFrame) -> DataFrame:
    """Miles per hour per service and pickup hour, as total distance over total time."""
    moving = fact.where(
        (F.col("trip_distance") > 0) & (F.col("dropoff_datetime") > F.col("pickup_datetime"))
    )
    agg = moving.groupBy("service_type", F.hour(_pickup()).alias("pickup_hour")).agg(
        _trips().alias("trips"),
        F.sum("trip_distance").alias("_miles"),
        F.sum(_duration_micros().cast("decimal(38,0)")).alias("_micros"),
    )
    mph = F.col("_miles").cast("double") * F.lit(3.6e9) / F.col("_micros").cast("double")
    return agg.select("service_type", "pickup_hour", "trips", mph.alias("avg_mph"))


def duration_percentiles(fact: DataFrame, group: list[Column]) -> DataFrame:
    """Per group: ``trips`` and ``_q``, the exact median and 90th percentile of their minutes."""
    valid = fact.where(F.col("dropoff_datetime") >= F.col("pickup_datetime"))
    minutes = _duration_micros() / F.lit(60_000_000.0)
    counted = valid.groupBy(*group, minutes.alias("_minutes")).agg(_trips().alias("_n"))
    names = [c for c in counted.columns if c not in ("_minutes", "_n")]
    return counted.groupBy(*names).agg(
        F.sum("_n").alias("trips"), F.percentile("_minutes", [0.5, 0.9], F.col("_n")).alias("_q")
    )


def trip_duration_percentiles(fact: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of minutes per service and pickup borough.

    Trips are counted per distinct duration first, so what the percentiles
    hold grows with distinct durations, not with trips.
    """
    agg = duration_percentiles(fact, [F.col("service_type"), F.col("pickup_borough")])
    return agg.select(
        "service_type",
        "pickup_borough",
        "trips",
        F.col("_q")[0].alias("median_min"),
        F.col("_q")[1].alias("p90_min"),
    )


def hour_band(ts: Column) -> Column:
    """The ``HOUR_BANDS`` name of a time's hour (null for a null time)."""
    hour = F.hour(ts)
    out = None
    for name, first, end in HOUR_BANDS:
        cond = (hour >= first) & (hour < end)
        out = F.when(cond, name) if out is None else out.when(cond, name)
    return out


def zone_pair_travel_times(fact: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of minutes per pickup zone, drop-off zone and hour band.

    A routing estimate for every zone pair at each time of day.
    """
    agg = duration_percentiles(
        fact, [F.col("pickup_zone_id"), F.col("dropoff_zone_id"), hour_band(_pickup()).alias("hour_band")]
    )
    return agg.select(
        "pickup_zone_id",
        "dropoff_zone_id",
        "hour_band",
        "trips",
        F.col("_q")[0].alias("median_min"),
        F.col("_q")[1].alias("p90_min"),
    )


def fare_per_mile_outliers(fact: DataFrame, min_trips: int = MIN_PAIR_TRIPS,
                           accuracy: int = QUARTILE_ACCURACY) -> DataFrame:
    """Trips whose fare per mile lies outside their zone pair's interquartile fences.

    Meter and distance errors show up as fares per mile far from what the
    same route usually costs. For every (pickup zone, drop-off zone) with at
    least ``min_trips`` trips of positive distance and known fare, the
    quartiles Q1 and Q3 of fare per mile give the fences
    Q1 - 1.5 (Q3 - Q1) and Q3 + 1.5 (Q3 - Q1); every trip of the pair beyond
    them is returned with the pair's figures and the side it falls on.

    Fares per mile are continuous, so exact quartiles would hold a busy
    pair's every distinct value in one task. ``percentile_approx`` keeps a
    bounded sketch per pair instead, merged map-side, whose rank error is at
    most 1/``accuracy`` of the pair's trips (exact for pairs of up to about
    ``accuracy`` trips). The few columns of the priced trips are checkpointed,
    so the fact is computed once for the fences and the flags.
    """
    pair = ["pickup_zone_id", "dropoff_zone_id"]
    shared_dir(fact.sparkSession)
    priced = (
        fact.where((F.col("trip_distance") > 0) & F.col("fare_amount").isNotNull())
        .select(
            "service_type", "tripid", *pair, "pickup_datetime", "trip_distance", "fare_amount",
            (F.col("fare_amount").cast("double") / F.col("trip_distance").cast("double")).alias("fare_per_mile"),
        )
        .checkpoint()
    )
    quartiles = priced.groupBy(*pair).agg(
        _trips().alias("pair_trips"),
        F.percentile_approx("fare_per_mile", [0.25, 0.75], accuracy).alias("_q"),
    ).where(F.col("pair_trips") >= min_trips)
    q1, q3 = F.col("_q")[0], F.col("_q")[1]
    spread = F.lit(FENCE_WIDTH) * (q3 - q1)
    fences = quartiles.select(
        *pair,
        "pair_trips",
        q1.alias("q1_per_mile"),
        q3.alias("q3_per_mile"),
        (q1 - spread).alias("low_fence"),
        (q3 + spread).alias("high_fence"),
    )
    fare = F.col("fare_per_mile")
    flagged = priced.join(fences, pair).where((fare < F.col("low_fence")) | (fare > F.col("high_fence")))
    return flagged.select(
        "service_type",
        "tripid",
        *pair,
        "pickup_datetime",
        "trip_distance",
        "fare_amount",
        "fare_per_mile",
        "pair_trips",
        "q1_per_mile",
        "q3_per_mile",
        "low_fence",
        "high_fence",
        F.when(fare < F.col("low_fence"), "low").otherwise("high").alias("side"),
    )


def _hour_index(ts: Column) -> Column:
    """Hours since 1970-01-01 00:00 of a wall-clock time, from its date and hour (no time zone)."""
    return F.unix_date(F.to_date(ts)).cast("bigint") * 24 + F.hour(ts)


def _hour_of_index(index: Column) -> Column:
    """The wall-clock time at the start of an hour index."""
    day = F.date_from_unix_date(F.floor(index / 24).cast("int"))
    return F.make_timestamp_ntz(
        F.year(day), F.month(day), F.dayofmonth(day), F.pmod(index, F.lit(24)).cast("int"),
        F.lit(0), F.lit(0).cast("decimal(8,6)"),
    )


def borough_hourly_occupancy(fact: DataFrame) -> DataFrame:
    """Trips in progress per pickup borough and clock hour, as runs of hours with one count.

    A trip is in progress in every clock hour from its pickup's hour to its
    drop-off's hour, both included (trips with a missing time or a drop-off
    before the pickup are left out). Each row says that from ``hour_start``
    for ``hours`` consecutive hours, ``vehicles`` trips of the borough were in
    progress; hours with none are not listed, and neighbouring runs differ.

    Every trip becomes two events, +1 at its first hour and -1 at the hour
    after its last, summed per (borough, hour) on the map side; hours are
    counted on the wall clock (days since 1970 x 24 + hour), so a daylight
    saving change neither drops nor doubles an hour. A running sum
    over each borough's event hours gives the count. The work grows with trips
    and event hours, never with how long a trip lasts, so a bad drop-off years
    after its pickup adds two events, not years of rows.
    """
    timed = fact.where(
        _pickup().isNotNull()
        & F.col("dropoff_datetime").isNotNull()
        & (F.col("dropoff_datetime") >= _pickup())
    )
    first = _hour_index(_pickup())
    after = _hour_index(F.col("dropoff_datetime")) + 1
    events = timed.select(
        "pickup_borough",
        F.explode(
            F.array(
                F.struct(first.alias("hour"), F.lit(1).alias("delta")),
                F.struct(after.alias("hour"), F.lit(-1).alias("delta")),
            )
        ).alias("e"),
    )
    deltas = (
        events.groupBy("pickup_borough", F.col("e.hour").alias("hour"))
        .agg(F.sum(F.col("e.delta")).alias("delta"))
        .where(F.col("delta") != 0)
    )
    hours = Window.partitionBy("pickup_borough").orderBy("hour")
    runs = deltas.select(
        "pickup_borough",
        _hour_of_index(F.col("hour")).alias("hour_start"),
        (F.lead("hour").over(hours) - F.col("hour")).alias("hours"),
        F.sum("delta").over(hours.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("vehicles"),
    )
    return runs.where(F.col("vehicles") > 0)


def vendor_daily_share(fact: DataFrame) -> DataFrame:
    daily = (
        fact.where(_pickup().isNotNull())
        .groupBy("service_type", pickup_date(_pickup()).alias("pickup_date"), "vendorid")
        .agg(_trips().alias("trips"))
    )
    return daily.withColumn("share", _share("trips", "service_type", "pickup_date"))


def zone_activity_calendar(fact: DataFrame, zones: DataFrame, year: int = 2021) -> DataFrame:
    """Every zone and every day of ``year`` with its pickups, 0 when none.

    The grid is generated per zone with ``sequence`` + ``explode`` and joined
    with the daily counts on (zone, day).
    """
    first, last = f"{year}-01-01", f"{year}-12-31"
    day = pickup_date(_pickup())
    counts = (
        fact.where(day.between(F.lit(first).cast("date"), F.lit(last).cast("date")))
        .groupBy(F.col("pickup_zone_id").alias("zone_id"), day.alias("activity_date"))
        .agg(_trips().alias("trips"))
    )
    grid = zones.select(
        F.col("locationid").alias("zone_id"),
        F.explode(
            F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("INTERVAL 1 DAY"))
        ).alias("activity_date"),
    )
    return grid.join(counts, ["zone_id", "activity_date"], "left").select(
        "zone_id", "activity_date", F.coalesce("trips", F.lit(0)).alias("trips")
    )


# --------------------------------------------------------------------------- zones and revenue


def monthly_zone_revenue(fact: DataFrame) -> DataFrame:
    """Monthly sums of each fare component per pickup zone id and service."""
    sums = {
        "fare_amount": "revenue_monthly_fare",
        "extra": "revenue_monthly_extra",
        "mta_tax": "revenue_monthly_mta_tax",
        "tip_amount": "revenue_monthly_tip_amount",
        "tolls_amount": "revenue_monthly_tolls_amount",
        "improvement_surcharge": "revenue_monthly_improvement_surcharge",
        "total_amount": "revenue_monthly_total_amount",
    }
    return fact.groupBy(
        "pickup_zone_id",
        month_start(_pickup()).alias("revenue_month"),
        "service_type",
        "pickup_zone",
    ).agg(
        *[F.sum(c).alias(name) for c, name in sums.items()],
        _trips().alias("total_monthly_trips"),
        F.avg("passenger_count").alias("avg_monthly_passenger_count"),
        F.avg("trip_distance").alias("avg_monthly_trip_distance"),
    )


def zone_rank_by_revenue(fact: DataFrame) -> DataFrame:
    """Monthly revenue rank (1, 1, 3 on ties) of each pickup zone within its borough."""
    monthly = (
        fact.where(_pickup().isNotNull())
        .groupBy("pickup_borough", month_start(_pickup()).alias("pickup_month"), "pickup_zone_id")
        .agg(_trips().alias("trips"), F.sum("total_amount").alias("revenue"))
    )
    by_revenue = Window.partitionBy("pickup_borough", "pickup_month").orderBy(F.col("revenue").desc())
    return monthly.withColumn("revenue_rank", F.rank().over(by_revenue))


def zone_pair_flows(fact: DataFrame) -> DataFrame:
    return fact.groupBy("pickup_zone_id", "dropoff_zone_id").agg(
        _trips().alias("trips"),
        F.avg("trip_distance").alias("avg_distance"),
        F.avg("total_amount").alias("avg_total"),
        F.sum("total_amount").alias("sum_total"),
    )


def top_routes_by_borough(fact: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` busiest routes of each pickup borough; ties ordered by zone ids."""
    routes = fact.groupBy("pickup_borough", "pickup_zone_id", "dropoff_zone_id").agg(
        _trips().alias("trips")
    )
    order = Window.partitionBy("pickup_borough").orderBy(
        F.col("trips").desc(), "pickup_zone_id", "dropoff_zone_id"
    )
    ranked = routes.withColumn("route_rank", F.row_number().over(order)).where(F.col("route_rank") <= n)
    return ranked.select("pickup_borough", "route_rank", "pickup_zone_id", "dropoff_zone_id", "trips")


def tip_rate_by_zone(fact: DataFrame) -> DataFrame:
    """Tip over fare of card-paid trips per pickup zone."""
    card = fact.where((F.col("payment_type") == 1) & (F.col("fare_amount") > 0))
    agg = card.groupBy("pickup_zone_id").agg(
        _trips().alias("trips"),
        F.sum("tip_amount").alias("tip_sum"),
        F.sum("fare_amount").alias("fare_sum"),
    )
    return agg.withColumn("tip_rate", F.col("tip_sum").cast("double") / F.col("fare_sum").cast("double"))


def revenue_rollup(fact: DataFrame) -> DataFrame:
    """Trips and revenue per (borough, service), per borough and in total."""
    return fact.rollup("pickup_borough", "service_type").agg(
        _trips().alias("trips"), F.sum("total_amount").alias("revenue")
    )


def service_share_by_zone(fact: DataFrame) -> DataFrame:
    agg = fact.groupBy("pickup_zone_id").agg(
        F.count_if(F.col("service_type") == "Green").alias("green_trips"),
        F.count_if(F.col("service_type") == "Yellow").alias("yellow_trips"),
    )
    return agg.withColumn(
        "green_share", F.col("green_trips") / (F.col("green_trips") + F.col("yellow_trips"))
    )


def airport_trip_summary(fact: DataFrame) -> DataFrame:
    """Monthly trips from and to airports per service, with mean total and tolled trips."""
    from_airport = F.col("pickup_service_zone").isin(AIRPORT_SERVICE_ZONES)
    to_airport = F.col("dropoff_service_zone").isin(AIRPORT_SERVICE_ZONES)
    direction = F.when(from_airport, "from_airport").when(to_airport, "to_airport")
    return (
        fact.withColumn("direction", direction)
        .where(F.col("direction").isNotNull())
        .groupBy("service_type", month_start(_pickup()).alias("pickup_month"), "direction")
        .agg(
            _trips().alias("trips"),
            F.avg("total_amount").alias("avg_total"),
            F.count_if(F.col("tolls_amount") > 0).alias("tolled_trips"),
        )
    )


# --------------------------------------------------------------------------- distributions


def passenger_count_distribution(fact: DataFrame) -> DataFrame:
    counts = fact.groupBy("service_type", "passenger_count").agg(_trips().alias("trips"))
    return counts.withColumn("share", _share("trips", "service_type"))


def payment_mix_by_service(fact: DataFrame) -> DataFrame:
    counts = fact.groupBy(
        "service_type", month_start(_pickup()).alias("pickup_month"), "payment_type_description"
    ).agg(_trips().alias("trips"))
    return counts.withColumn("share", _share("trips", "service_type", "pickup_month"))


# --------------------------------------------------------------------------- raw rows


def congestion_surcharge_by_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Congestion surcharge per service, pickup month and pickup borough.

    ``trips`` are both services' raw rows with ``service``, ``pickup_datetime``,
    ``PULocationID`` and ``congestion_surcharge``; every delivered row counts,
    in the month of its pickup time (rows without one are left out). Rows with
    a positive surcharge are charged, rows with a negative one are refunds, and
    ``surcharge_total`` is the exact net sum. A pickup zone missing from the
    lookup has a null borough.

    The rows are first reduced per (service, month, pickup zone), which the
    map side combines, so only that small result meets the zone lookup.
    """
    amount = F.nanvl(F.col("congestion_surcharge"), F.lit(None).cast("double"))
    per_zone = (
        trips.where(_pickup().isNotNull())
        .groupBy("service", month_start(_pickup()).alias("pickup_month"), F.col("PULocationID").alias("_zone"))
        .agg(
            _trips().alias("trips"),
            F.count_if(amount > 0).alias("charged_trips"),
            F.count_if(amount < 0).alias("refunded_trips"),
            F.sum(amount.cast("decimal(10,2)")).alias("surcharge_total"),
        )
    )
    boroughs = zones.select(F.col("locationid").alias("_zone"), F.col("borough").alias("pickup_borough"))
    out = per_zone.join(boroughs, "_zone", "left").groupBy("service", "pickup_month", "pickup_borough").agg(
        F.sum("trips").alias("trips"),
        F.sum("charged_trips").alias("charged_trips"),
        F.sum("refunded_trips").alias("refunded_trips"),
        F.sum("surcharge_total").alias("surcharge_total"),
    )
    return out


# --------------------------------------------------------------------------- entry points


def _on_fact(report):
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        return report(fact_from_tables(spark, tables_dir))

    run.__name__ = f"run_{report.__name__}"
    run.__doc__ = f"{report.__name__} over the fact built from the raw tables in ``tables_dir``."
    return run


run_daily_trip_summary = _on_fact(daily_trip_summary)
run_rolling_7day_trips = _on_fact(rolling_7day_trips)
run_month_over_month_growth = _on_fact(month_over_month_growth)
run_hourly_demand_by_zone = _on_fact(hourly_demand_by_zone)
run_weekday_hour_heatmap = _on_fact(weekday_hour_heatmap)
run_avg_speed_by_hour = _on_fact(avg_speed_by_hour)
run_trip_duration_percentiles = _on_fact(trip_duration_percentiles)
run_zone_pair_travel_times = _on_fact(zone_pair_travel_times)
run_fare_per_mile_outliers = _on_fact(fare_per_mile_outliers)
run_borough_hourly_occupancy = _on_fact(borough_hourly_occupancy)
run_vendor_daily_share = _on_fact(vendor_daily_share)
run_monthly_zone_revenue = _on_fact(monthly_zone_revenue)
run_zone_rank_by_revenue = _on_fact(zone_rank_by_revenue)
run_zone_pair_flows = _on_fact(zone_pair_flows)
run_top_routes_by_borough = _on_fact(top_routes_by_borough)
run_tip_rate_by_zone = _on_fact(tip_rate_by_zone)
run_revenue_rollup = _on_fact(revenue_rollup)
run_service_share_by_zone = _on_fact(service_share_by_zone)
run_airport_trip_summary = _on_fact(airport_trip_summary)
run_passenger_count_distribution = _on_fact(passenger_count_distribution)
run_payment_mix_by_service = _on_fact(payment_mix_by_service)


def run_zone_activity_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zone_activity_calendar(fact_from_tables(spark, tables_dir), tables.taxi_zones(spark, tables_dir))


def run_congestion_surcharge_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    trips = tables.both_services(spark, tables_dir, ["pickup_datetime", "PULocationID", "congestion_surcharge"])
    return congestion_surcharge_by_borough(trips, tables.taxi_zones(spark, tables_dir))


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables stating what each report returns.

_F = f"WITH fact AS ({FACT_TRIPS_SQL})"
_MICROS = "(epoch_us(dropoff_datetime) - epoch_us(pickup_datetime))"

DAILY_TRIP_SUMMARY_SQL = f"""{_F}
SELECT service_type, CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS trips,
       CAST(coalesce(sum(passenger_count), 0) AS BIGINT) AS passengers,
       CAST(sum(trip_distance) AS DECIMAL(28,2)) AS distance,
       CAST(sum(total_amount) AS DECIMAL(28,2)) AS revenue
FROM fact GROUP BY 1, 2"""

ROLLING_7DAY_TRIPS_SQL = f"""{_F},
daily AS (SELECT service_type, CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS trips
          FROM fact WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2)
SELECT d.service_type, d.pickup_date, d.trips, CAST(sum(w.trips) AS BIGINT) AS trips_7d
FROM daily d JOIN daily w ON w.service_type = d.service_type
 AND w.pickup_date BETWEEN d.pickup_date - INTERVAL 6 DAY AND d.pickup_date
GROUP BY 1, 2, 3"""

MONTH_OVER_MONTH_GROWTH_SQL = f"""{_F},
m AS (SELECT service_type, CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month,
             count(*) AS trips FROM fact WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2)
SELECT a.service_type, a.pickup_month, a.trips, b.trips AS prev_trips,
       a.trips / b.trips - 1 AS growth
FROM m a LEFT JOIN m b ON b.service_type = a.service_type
 AND b.pickup_month = CAST(a.pickup_month - INTERVAL 1 MONTH AS DATE)"""

HOURLY_DEMAND_BY_ZONE_SQL = f"""{_F}
SELECT pickup_zone_id, CAST(pickup_datetime AS DATE) AS pickup_date,
       CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour, count(*) AS trips
FROM fact GROUP BY 1, 2, 3"""

WEEKDAY_HOUR_HEATMAP_SQL = f"""{_F}
SELECT service_type, CAST(isodow(pickup_datetime) AS INTEGER) AS weekday,
       CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour, count(*) AS trips,
       CAST(avg(total_amount) AS DECIMAL(22,6)) AS avg_total
FROM fact WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2, 3"""

AVG_SPEED_BY_HOUR_SQL = f"""{_F}
SELECT service_type, CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour, count(*) AS trips,
       CAST(sum(trip_distance) AS DOUBLE) * 3.6e9 / CAST(sum({_MICROS}) AS DOUBLE) AS avg_mph
FROM fact WHERE trip_distance > 0 AND dropoff_datetime > pickup_datetime GROUP BY 1, 2"""

TRIP_DURATION_PERCENTILES_SQL = f"""{_F}
SELECT service_type, pickup_borough, count(*) AS trips,
       quantile_cont({_MICROS} / 60000000.0, 0.5) AS median_min,
       quantile_cont({_MICROS} / 60000000.0, 0.9) AS p90_min
FROM fact WHERE dropoff_datetime >= pickup_datetime GROUP BY 1, 2"""

_BAND_SQL = "CASE " + " ".join(
    f"WHEN hour(pickup_datetime) >= {first} AND hour(pickup_datetime) < {end} THEN '{name}'"
    for name, first, end in HOUR_BANDS
) + " END"

ZONE_PAIR_TRAVEL_TIMES_SQL = f"""{_F}
SELECT pickup_zone_id, dropoff_zone_id, {_BAND_SQL} AS hour_band, count(*) AS trips,
       quantile_cont({_MICROS} / 60000000.0, 0.5) AS median_min,
       quantile_cont({_MICROS} / 60000000.0, 0.9) AS p90_min
FROM fact WHERE dropoff_datetime >= pickup_datetime GROUP BY 1, 2, 3"""

VENDOR_DAILY_SHARE_SQL = f"""{_F},
d AS (SELECT service_type, CAST(pickup_datetime AS DATE) AS pickup_date, vendorid, count(*) AS trips
      FROM fact WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2, 3)
SELECT *, trips / sum(trips) OVER (PARTITION BY service_type, pickup_date) AS share FROM d"""

ZONE_ACTIVITY_CALENDAR_SQL = f"""{_F},
c AS (SELECT pickup_zone_id AS zone_id, CAST(pickup_datetime AS DATE) AS activity_date, count(*) AS trips
      FROM fact WHERE CAST(pickup_datetime AS DATE) BETWEEN DATE '2021-01-01' AND DATE '2021-12-31'
      GROUP BY 1, 2),
g AS (SELECT z.locationid AS zone_id, CAST(d.generate_series AS DATE) AS activity_date
      FROM taxi_zones z, generate_series(DATE '2021-01-01', DATE '2021-12-31', INTERVAL 1 DAY) d)
SELECT g.zone_id, g.activity_date, coalesce(c.trips, 0) AS trips
FROM g LEFT JOIN c USING (zone_id, activity_date)"""

MONTHLY_ZONE_REVENUE_SQL = f"""{_F}
SELECT pickup_zone_id, CAST(date_trunc('month', pickup_datetime) AS DATE) AS revenue_month,
       service_type, pickup_zone,
       CAST(sum(fare_amount) AS DECIMAL(28,2)) AS revenue_monthly_fare,
       CAST(sum(extra) AS DECIMAL(28,2)) AS revenue_monthly_extra,
       CAST(sum(mta_tax) AS DECIMAL(28,2)) AS revenue_monthly_mta_tax,
       CAST(sum(tip_amount) AS DECIMAL(28,2)) AS revenue_monthly_tip_amount,
       CAST(sum(tolls_amount) AS DECIMAL(28,2)) AS revenue_monthly_tolls_amount,
       CAST(sum(improvement_surcharge) AS DECIMAL(28,2)) AS revenue_monthly_improvement_surcharge,
       CAST(sum(total_amount) AS DECIMAL(28,2)) AS revenue_monthly_total_amount,
       count(*) AS total_monthly_trips,
       avg(passenger_count) AS avg_monthly_passenger_count,
       CAST(avg(trip_distance) AS DECIMAL(22,6)) AS avg_monthly_trip_distance
FROM fact GROUP BY 1, 2, 3, 4"""

ZONE_RANK_BY_REVENUE_SQL = f"""{_F},
m AS (SELECT pickup_borough, CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month,
             pickup_zone_id, count(*) AS trips, CAST(sum(total_amount) AS DECIMAL(28,2)) AS revenue
      FROM fact WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2, 3)
SELECT *, CAST(rank() OVER (PARTITION BY pickup_borough, pickup_month ORDER BY revenue DESC) AS INTEGER)
       AS revenue_rank FROM m"""

ZONE_PAIR_FLOWS_SQL = f"""{_F}
SELECT pickup_zone_id, dropoff_zone_id, count(*) AS trips,
       CAST(avg(trip_distance) AS DECIMAL(22,6)) AS avg_distance,
       CAST(avg(total_amount) AS DECIMAL(22,6)) AS avg_total,
       CAST(sum(total_amount) AS DECIMAL(28,2)) AS sum_total
FROM fact GROUP BY 1, 2"""

TOP_ROUTES_BY_BOROUGH_SQL = f"""{_F},
r AS (SELECT pickup_borough, pickup_zone_id, dropoff_zone_id, count(*) AS trips FROM fact GROUP BY 1, 2, 3),
k AS (SELECT *, row_number() OVER (PARTITION BY pickup_borough
                 ORDER BY trips DESC, pickup_zone_id, dropoff_zone_id) AS route_rank FROM r)
SELECT pickup_borough, CAST(route_rank AS INTEGER) AS route_rank, pickup_zone_id, dropoff_zone_id, trips
FROM k WHERE route_rank <= 10"""

TIP_RATE_BY_ZONE_SQL = f"""{_F}
SELECT pickup_zone_id, count(*) AS trips, CAST(sum(tip_amount) AS DECIMAL(28,2)) AS tip_sum,
       CAST(sum(fare_amount) AS DECIMAL(28,2)) AS fare_sum,
       CAST(sum(tip_amount) AS DOUBLE) / CAST(sum(fare_amount) AS DOUBLE) AS tip_rate
FROM fact WHERE payment_type = 1 AND fare_amount > 0 GROUP BY 1"""

REVENUE_ROLLUP_SQL = f"""{_F}
SELECT pickup_borough, service_type, count(*) AS trips,
       CAST(sum(total_amount) AS DECIMAL(28,2)) AS revenue
FROM fact GROUP BY ROLLUP (pickup_borough, service_type)"""

SERVICE_SHARE_BY_ZONE_SQL = f"""{_F}
SELECT pickup_zone_id, count(*) FILTER (WHERE service_type = 'Green') AS green_trips,
       count(*) FILTER (WHERE service_type = 'Yellow') AS yellow_trips,
       count(*) FILTER (WHERE service_type = 'Green') / count(*) AS green_share
FROM fact GROUP BY 1"""

AIRPORT_TRIP_SUMMARY_SQL = f"""{_F},
a AS (SELECT *, CASE WHEN pickup_service_zone IN ('Airports', 'ZAP') THEN 'from_airport'
                     WHEN dropoff_service_zone IN ('Airports', 'ZAP') THEN 'to_airport' END AS direction
      FROM fact)
SELECT service_type, CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month, direction,
       count(*) AS trips, CAST(avg(total_amount) AS DECIMAL(22,6)) AS avg_total,
       count(*) FILTER (WHERE tolls_amount > 0) AS tolled_trips
FROM a WHERE direction IS NOT NULL GROUP BY 1, 2, 3"""

PASSENGER_COUNT_DISTRIBUTION_SQL = f"""{_F},
c AS (SELECT service_type, passenger_count, count(*) AS trips FROM fact GROUP BY 1, 2)
SELECT *, trips / sum(trips) OVER (PARTITION BY service_type) AS share FROM c"""

PAYMENT_MIX_BY_SERVICE_SQL = f"""{_F},
c AS (SELECT service_type, CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month,
             payment_type_description, count(*) AS trips FROM fact GROUP BY 1, 2, 3)
SELECT *, trips / sum(trips) OVER (PARTITION BY service_type, pickup_month) AS share FROM c"""

CONGESTION_SURCHARGE_BY_BOROUGH_SQL = f"""
WITH t AS (SELECT service, pickup, PULocationID,
                  CASE WHEN isnan(congestion_surcharge) THEN NULL ELSE congestion_surcharge END AS amount
           FROM ({TIMED_TRIPS_SQL}) x WHERE pickup IS NOT NULL)
SELECT service, CAST(date_trunc('month', pickup) AS DATE) AS pickup_month, z.Borough AS pickup_borough,
       count(*) AS trips,
       count(*) FILTER (WHERE amount > 0) AS charged_trips,
       count(*) FILTER (WHERE amount < 0) AS refunded_trips,
       sum(CAST(amount AS DECIMAL(10,2))) AS surcharge_total
FROM t LEFT JOIN taxi_zones z ON t.PULocationID = z.LocationID
GROUP BY ALL"""
