import pytest

from cabflow.plans import models, reports
from tests.oracle import assert_same_rows, duck

CASES = [
    ("daily_trip_summary", reports.daily_trip_summary, reports.DAILY_TRIP_SUMMARY_SQL),
    ("rolling_7day_trips", reports.rolling_7day_trips, reports.ROLLING_7DAY_TRIPS_SQL),
    ("month_over_month_growth", reports.month_over_month_growth, reports.MONTH_OVER_MONTH_GROWTH_SQL),
    ("hourly_demand_by_zone", reports.hourly_demand_by_zone, reports.HOURLY_DEMAND_BY_ZONE_SQL),
    ("weekday_hour_heatmap", reports.weekday_hour_heatmap, reports.WEEKDAY_HOUR_HEATMAP_SQL),
    ("avg_speed_by_hour", reports.avg_speed_by_hour, reports.AVG_SPEED_BY_HOUR_SQL),
    ("trip_duration_percentiles", reports.trip_duration_percentiles, reports.TRIP_DURATION_PERCENTILES_SQL),
    ("zone_pair_travel_times", reports.zone_pair_travel_times, reports.ZONE_PAIR_TRAVEL_TIMES_SQL),
    ("vendor_daily_share", reports.vendor_daily_share, reports.VENDOR_DAILY_SHARE_SQL),
    ("monthly_zone_revenue", reports.monthly_zone_revenue, reports.MONTHLY_ZONE_REVENUE_SQL),
    ("zone_rank_by_revenue", reports.zone_rank_by_revenue, reports.ZONE_RANK_BY_REVENUE_SQL),
    ("zone_pair_flows", reports.zone_pair_flows, reports.ZONE_PAIR_FLOWS_SQL),
    ("top_routes_by_borough", reports.top_routes_by_borough, reports.TOP_ROUTES_BY_BOROUGH_SQL),
    ("tip_rate_by_zone", reports.tip_rate_by_zone, reports.TIP_RATE_BY_ZONE_SQL),
    ("revenue_rollup", reports.revenue_rollup, reports.REVENUE_ROLLUP_SQL),
    ("service_share_by_zone", reports.service_share_by_zone, reports.SERVICE_SHARE_BY_ZONE_SQL),
    ("airport_trip_summary", reports.airport_trip_summary, reports.AIRPORT_TRIP_SUMMARY_SQL),
    ("passenger_count_distribution", reports.passenger_count_distribution, reports.PASSENGER_COUNT_DISTRIBUTION_SQL),
    ("payment_mix_by_service", reports.payment_mix_by_service, reports.PAYMENT_MIX_BY_SERVICE_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def setup(request, spark, data_root):
    folder = f"{data_root}/{request.param}"
    fact = models.fact_from_tables(spark, folder).cache()
    yield folder, fact, duck(folder)
    fact.unpersist()


@pytest.mark.parametrize("name,report,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_reference_sql(setup, name, report, sql):
    folder, fact, con = setup
    assert_same_rows(report(fact), con, sql)


def test_zone_activity_calendar(spark, setup):
    folder, fact, con = setup
    zones = spark.read.parquet(f"{folder}/taxi_zones.parquet")
    out = reports.zone_activity_calendar(fact, zones)
    assert out.count() == 265 * 365
    assert_same_rows(out, con, reports.ZONE_ACTIVITY_CALENDAR_SQL)


def test_rollup_has_grand_total(setup):
    _, fact, _ = setup
    out = reports.revenue_rollup(fact)
    total = out.where("pickup_borough IS NULL AND service_type IS NULL").collect()
    assert len(total) == 1 and total[0]["trips"] == fact.count()


def test_congestion_surcharge_by_borough(spark, setup):
    folder, _, con = setup
    out = reports.run_congestion_surcharge_by_borough(spark, folder)
    assert_same_rows(out, con, reports.CONGESTION_SURCHARGE_BY_BOROUGH_SQL)


def test_congestion_surcharge_on_built_rows(spark):
    # Made-up rows: a charge, a refund, a null amount, a NaN amount, no pickup time and a zone outside the lookup.
    import datetime as dt

    t = dt.datetime(2021, 3, 5, 8, 30)
    trips = spark.createDataFrame(
        [
            ("yellow", t, 1, 2.5),
            ("yellow", t, 1, -2.5),
            ("yellow", t, 1, None),
            ("yellow", t, 1, float("nan")),
            ("yellow", None, 1, 2.5),
            ("green", t, 999, 2.75),
        ],
        "service string, pickup_datetime timestamp_ntz, PULocationID bigint, congestion_surcharge double",
    )
    zones = spark.createDataFrame([(1, "Harbor")], "locationid bigint, borough string")
    rows = {(r.service, r.pickup_borough): r for r in reports.congestion_surcharge_by_borough(trips, zones).collect()}
    assert set(rows) == {("yellow", "Harbor"), ("green", None)}
    y = rows[("yellow", "Harbor")]
    assert (y.trips, y.charged_trips, y.refunded_trips, float(y.surcharge_total)) == (4, 1, 1, 0.0)
    assert y.pickup_month == dt.date(2021, 3, 1)
    g = rows[("green", None)]
    assert (g.trips, g.charged_trips, float(g.surcharge_total)) == (1, 1, 2.75)


def test_hour_bands_cover_the_day(spark):
    import datetime as dt

    hours = spark.createDataFrame([(dt.datetime(2021, 1, 1, h, 59),) for h in range(24)], "t timestamp_ntz")
    bands = [r[0] for r in hours.select(reports.hour_band(hours["t"])).collect()]
    assert None not in bands
    assert bands[0] == "overnight" and bands[8] == "morning_peak" and bands[23] == "evening"


def _rank_bounds_hold(values, q, p):
    import numpy as np

    v = np.sort(np.asarray(values))
    below, upto = np.searchsorted(v, q, "left"), np.searchsorted(v, q, "right")
    return below <= p * len(v) + 1e-9 and upto >= p * len(v) - 1e-9


def test_fare_per_mile_outliers_against_brute_force(spark, setup):
    folder, fact, _ = setup
    out = reports.fare_per_mile_outliers(fact).toPandas()
    trips = (
        fact.where("trip_distance > 0 AND fare_amount IS NOT NULL")
        .selectExpr("tripid", "service_type", "pickup_zone_id", "dropoff_zone_id",
                    "CAST(fare_amount AS DOUBLE) / CAST(trip_distance AS DOUBLE) AS fpm")
        .toPandas()
    )
    fences = out.drop_duplicates(["pickup_zone_id", "dropoff_zone_id"]).set_index(["pickup_zone_id", "dropoff_zone_id"])
    flagged = set()
    for key, group in trips.groupby(["pickup_zone_id", "dropoff_zone_id"]):
        if key not in fences.index:
            continue
        f = fences.loc[key]
        assert f["pair_trips"] == len(group) >= reports.MIN_PAIR_TRIPS
        assert _rank_bounds_hold(group["fpm"], f["q1_per_mile"], 0.25)
        assert _rank_bounds_hold(group["fpm"], f["q3_per_mile"], 0.75)
        iqr = f["q3_per_mile"] - f["q1_per_mile"]
        assert abs(f["low_fence"] - (f["q1_per_mile"] - 1.5 * iqr)) < 1e-9
        outside = group[(group["fpm"] < f["low_fence"]) | (group["fpm"] > f["high_fence"])]
        flagged |= set(zip(outside["service_type"], outside["tripid"]))
    assert set(zip(out["service_type"], out["tripid"])) == flagged
    assert len(out) == len(flagged)


def test_fare_per_mile_outliers_on_built_rows(spark):
    # Made-up trips: one route of twelve ordinary fares, one far too high and one far too low,
    # a zero-distance trip, and a route with too few trips for fences.
    import datetime as dt
    from decimal import Decimal

    t = dt.datetime(2021, 5, 1, 9, 0)
    rows = [(f"a{i}", "Green", 1, 2, t, Decimal("2.00"), Decimal(f"{6 + i % 3}.00")) for i in range(12)]
    rows += [
        ("high", "Green", 1, 2, t, Decimal("2.00"), Decimal("90.00")),
        ("low", "Green", 1, 2, t, Decimal("2.00"), Decimal("0.50")),
        ("nodist", "Green", 1, 2, t, Decimal("0.00"), Decimal("500.00")),
    ]
    rows += [(f"b{i}", "Yellow", 3, 4, t, Decimal("1.00"), Decimal("999.00")) for i in range(3)]
    fact = spark.createDataFrame(
        rows,
        "tripid string, service_type string, pickup_zone_id bigint, dropoff_zone_id bigint, "
        "pickup_datetime timestamp_ntz, trip_distance decimal(10,2), fare_amount decimal(10,2)",
    )
    out = {r.tripid: r for r in reports.fare_per_mile_outliers(fact).collect()}
    assert set(out) == {"high", "low"}
    assert out["high"].side == "high" and out["low"].side == "low"
    assert out["high"].pair_trips == 14


def _hours_of_runs(rows):
    import pandas as pd

    out = {}
    for r in rows:
        for k in range(r["hours"]):
            out[(r["pickup_borough"], pd.Timestamp(r["hour_start"]) + pd.Timedelta(hours=k))] = r["vehicles"]
    return out


def test_borough_hourly_occupancy_against_brute_force(spark, setup):
    import pandas as pd

    _, fact, _ = setup
    runs = reports.borough_hourly_occupancy(fact).collect()
    trips = fact.select("pickup_borough", "pickup_datetime", "dropoff_datetime").toPandas()
    trips = trips.dropna()
    trips = trips[trips["dropoff_datetime"] >= trips["pickup_datetime"]]
    want = {}
    for b, p, d in trips.itertuples(index=False):
        h, last = pd.Timestamp(p).floor("h"), pd.Timestamp(d).floor("h")
        while h <= last:
            want[(b, h)] = want.get((b, h), 0) + 1
            h += pd.Timedelta(hours=1)
    assert _hours_of_runs([r.asDict() for r in runs]) == want
    by_borough = {}
    for r in sorted(runs, key=lambda r: (r["pickup_borough"], r["hour_start"])):
        prev = by_borough.get(r["pickup_borough"])
        if prev is not None and prev["hour_start"] + pd.Timedelta(hours=prev["hours"]) == r["hour_start"]:
            assert prev["vehicles"] != r["vehicles"]
        by_borough[r["pickup_borough"]] = r


def test_borough_hourly_occupancy_on_built_rows(spark):
    # Made-up trips: one across three hours, one inside an hour, one ending before it starts,
    # and one whose drop-off lies years later (two events, one long run).
    import datetime as dt

    t = dt.datetime
    fact = spark.createDataFrame(
        [
            ("Harbor", t(2021, 1, 1, 8, 50), t(2021, 1, 1, 10, 5)),
            ("Harbor", t(2021, 1, 1, 9, 10), t(2021, 1, 1, 9, 40)),
            ("Harbor", t(2021, 1, 1, 12, 0), t(2021, 1, 1, 11, 0)),
            ("Ridge", t(2021, 1, 1, 0, 0), t(2025, 1, 1, 0, 30)),
        ],
        "pickup_borough string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz",
    )
    runs = sorted(tuple(r) for r in reports.borough_hourly_occupancy(fact).collect())
    assert runs == [
        ("Harbor", t(2021, 1, 1, 8), 1, 1),
        ("Harbor", t(2021, 1, 1, 9), 1, 2),
        ("Harbor", t(2021, 1, 1, 10), 1, 1),
        ("Ridge", t(2021, 1, 1, 0), (t(2025, 1, 1, 1) - t(2021, 1, 1)) // dt.timedelta(hours=1), 1),
    ]
