"""Held-out scores of the learned models, the forecast against its baseline, and the clusters."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabflow.plans import learning
from tests.oracle import duck


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def _by_split(df):
    out = {r.split: r for r in df.collect()}
    assert set(out) == {"train", "test"}
    assert all(r.rows > 0 for r in out.values())
    return out


def test_fare_model_holds_out_late_months(spark, folder):
    out = _by_split(learning.fare_estimate_model(spark, folder))
    assert out["test"].score <= 0.05


def test_duration_model_holds_out_late_months(spark, folder):
    out = _by_split(learning.trip_duration_model(spark, folder))
    assert out["test"].score <= 0.35


def test_tip_model_holds_out_late_months(spark, folder):
    out = _by_split(learning.tip_model(spark, folder))
    assert out["test"].score >= 0.4


def test_models_fit_on_training_rows_only(spark, folder):
    rows = learning.metered_trips(learning.trip_rows(spark, folder))
    months = {
        r.m for r in rows.select(F.regexp_extract("source_file", "2021-([0-9]{2})", 1).alias("m"), "split")
        .where("split = 'train'").distinct().collect()
    }
    assert months and max(months) <= "10"


def test_forecast_grid_actuals_and_quality(spark, folder):
    out = learning.zone_demand_forecast(spark, folder).toPandas()
    con = duck(folder)
    actual = con.execute(
        """
        WITH p AS (
          SELECT PULocationID AS z, CAST(lpep_pickup_datetime AS DATE) AS d FROM green_trips
            WHERE lpep_pickup_datetime IS NOT NULL AND PULocationID IS NOT NULL
          UNION ALL
          SELECT PULocationID, CAST(try_strptime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS DATE) FROM yellow_trips
            WHERE try_strptime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL AND PULocationID IS NOT NULL
        ) SELECT z, d, count(*) AS n FROM p GROUP BY ALL
        """
    ).df()
    nov = actual[(actual.d >= np.datetime64("2021-11-01")) & (actual.d <= np.datetime64("2021-11-30"))]
    zones = set(nov.z)
    assert set(out.zone_id) == zones
    assert len(out) == 31 * len(zones)
    assert (out.forecast >= 0).all()
    dec = actual[(actual.d >= np.datetime64("2021-12-01")) & (actual.d <= np.datetime64("2021-12-31"))]
    want = {(z, d.date() if hasattr(d, "date") else d): n for z, d, n in dec.itertuples(index=False)}
    for r in out.itertuples(index=False):
        assert r.actual == want.get((r.zone_id, r.forecast_date), 0)
    nov_mean = nov.groupby("z").n.sum() / 30
    baseline = out.zone_id.map(nov_mean)
    wape = (out.forecast - out.actual).abs().sum() / out.actual.sum()
    base = (baseline - out.actual).abs().sum() / out.actual.sum()
    assert wape < base


def test_forecast_ignores_the_forecast_month(spark):
    # Made-up daily counts: a zone with a steady November and a huge December.
    rows = [("green", 7, f"2021-11-{d:02d}", 10) for d in range(1, 31)] + [("green", 7, "2021-12-05", 100000)]
    daily = spark.createDataFrame(rows, "service string, zone_id bigint, day string, pickups bigint").withColumn(
        "day", F.to_date("day")
    )
    out = learning.forecast_daily_pickups(daily).collect()
    assert len(out) == 31
    assert sum(r.forecast for r in out) < 31 * 20
    assert {r.actual for r in out} == {0, 100000}


def test_forecast_follows_each_service(spark):
    """Made-up counts: yellow doubled in November, so a yellow zone's level doubles and a green one's stays."""
    days = [(m, d) for m, last in ((10, 31), (11, 30)) for d in range(1, last + 1)]
    rows = [("green", 1, f"2021-{m}-{d:02d}", 10) for m, d in days]
    rows += [("yellow", zone, f"2021-{m}-{d:02d}", 20 * (m - 9)) for m, d in days for zone in (2, 3)]
    daily = spark.createDataFrame(rows, "service string, zone_id bigint, day string, pickups bigint").withColumn(
        "day", F.to_date("day")
    )
    out = learning.forecast_daily_pickups(daily, days=7).groupBy("zone_id").agg(F.avg("forecast").alias("f")).collect()
    assert {r.zone_id: r.f for r in out} == pytest.approx({1: 10, 2: 40, 3: 40})


def test_zone_clusters_assign_nearest_centre(spark, folder):
    profiles = learning.zone_week_profiles(spark, folder).cache()
    model = learning.fit_zone_clusters(profiles)
    out = learning.assign_clusters(profiles, model).toPandas()
    assert out.zone_id.is_unique and len(out) == profiles.count()
    vec = {r.zone_id: r.profile.toArray() for r in profiles.collect()}
    centres = [np.asarray(c) for c in model.clusterCenters()]
    for v in vec.values():
        assert v.shape == (168,) and v.sum() == pytest.approx(1.0)
    for r in out.itertuples(index=False):
        d = [np.linalg.norm(vec[r.zone_id] - c) for c in centres]
        assert d[r.cluster] <= min(d) + 1e-9
        assert r.distance_to_centre == pytest.approx(d[r.cluster], abs=1e-9)
        assert r.peak_hour_of_week == int(np.argmax(vec[r.zone_id]))
    assert set(learning.kmeans_zone_profiles(spark, folder).columns) >= {"zone_id", "cluster"}


def test_training_rows_are_dealt_out_evenly(spark):
    rows = spark.range(0, 1000, 1, 1)
    assert learning.evenly_dealt(rows, 1000).rdd.getNumPartitions() == 1
    sizes = [len(part) for part in learning.evenly_dealt(rows, 50).rdd.glom().collect()]
    assert sum(sizes) == 1000 and max(sizes) <= 60
    assert learning.evenly_dealt(rows.limit(0), 50).count() == 0
