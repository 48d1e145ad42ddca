"""Sketches and samples checked against exact counts and ranks from DuckDB."""

import math
from bisect import bisect_left, bisect_right

import pytest

from cabflow.plans import sketches
from tests.oracle import assert_same_rows, duck

RAW_BOTH = """
    SELECT 'green' AS service, source_file, VendorID, lpep_pickup_datetime AS pickup,
           PULocationID, DOLocationID, fare_amount
    FROM green_trips
    UNION ALL
    SELECT 'yellow', source_file, VendorID, try_strptime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S'),
           PULocationID, DOLocationID, fare_amount
    FROM yellow_trips
"""


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_distinct_keys_close_to_exact(spark, folder):
    con = duck(folder)
    exact = {
        (s, d): (rows, keys)
        for s, d, rows, keys in con.execute(
            f"""SELECT service, CAST(pickup AS DATE), count(*), count(DISTINCT (VendorID, pickup))
                FROM ({RAW_BOTH}) WHERE VendorID IS NOT NULL AND pickup IS NOT NULL GROUP BY ALL"""
        ).fetchall()
    }
    got = sketches.approx_distinct_trip_keys(spark, folder).collect()
    assert {(r.service, r.pickup_date) for r in got} == set(exact)
    for r in got:
        rows, keys = exact[(r.service, r.pickup_date)]
        assert r.rows == rows
        assert abs(r.approx_keys - keys) <= 0.1 * keys


def test_stored_sketches_answer_for_any_days(spark, folder):
    con = duck(folder)
    exact = f"""
        SELECT service, count(*), count(DISTINCT (PULocationID, DOLocationID)), {{}} FROM ({RAW_BOTH}) r
        WHERE pickup IS NOT NULL AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL AND {{}} GROUP BY ALL
    """
    months = {(s, m): (n, keys) for s, n, keys, m in con.execute(exact.format("CAST(date_trunc('month', pickup) AS DATE)", "true")).fetchall()}
    got = {(r.service, r.pickup_month): (r.rows, r.approx_keys) for r in sketches.stored_key_sketches(spark, folder).collect()}
    days = {s: (n, keys) for s, n, keys, _ in con.execute(exact.format("0", "pickup >= '2021-02-27' AND pickup < '2021-04-03'")).fetchall()}
    between = sketches.keys_between(spark.table(sketches.SKETCH_TABLE), "2021-02-27", "2021-04-02")
    for want, found in ((months, got), (days, {r.service: (r.rows, r.approx_keys) for r in between.collect()})):
        assert found.keys() == want.keys()
        for key, (rows, keys) in want.items():
            assert found[key][0] == rows and abs(found[key][1] - keys) <= max(0.04 * keys, 0.5)


def test_fare_quantiles_rank_within_one_percent(spark, folder):
    con = duck(folder)
    got = {r.service: r for r in sketches.approx_fare_quantiles(spark, folder).collect()}
    for service in ("green", "yellow"):
        fares = sorted(
            v for (v,) in con.execute(
                f"SELECT fare_amount FROM ({RAW_BOTH}) WHERE service = ? AND fare_amount IS NOT NULL", [service]
            ).fetchall()
        )
        n = len(fares)
        row = got[service]
        assert row.n == n
        for p, q in ((0.5, row.q50), (0.9, row.q90), (0.99, row.q99)):
            lo, hi = bisect_left(fares, q), bisect_right(fares, q)
            assert lo < hi, "quantile must be a value that occurs"
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_heavy_hitters_are_exact(spark, folder):
    con = duck(folder)
    sql = f"""
        WITH b AS (SELECT * FROM ({RAW_BOTH}) WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL),
        p AS (SELECT PULocationID AS pickup_zone_id, DOLocationID AS dropoff_zone_id, count(*) AS est_trips
              FROM b GROUP BY ALL)
        SELECT * FROM p WHERE est_trips >= 0.002 * (SELECT count(*) FROM b)
    """
    assert_same_rows(sketches.heavy_hitter_zone_pairs(spark, folder), con, sql)


def test_sample_is_reproducible_and_near_one_percent(spark, data_root):
    folder = f"{data_root}/sf0.01"
    con = duck(folder)
    sizes = dict(
        ((s, f), n) for s, f, n in con.execute(f"SELECT service, source_file, count(*) FROM ({RAW_BOTH}) GROUP BY ALL").fetchall()
    )
    first = sketches.sample_trips_stratified(spark, folder, seed=11)
    again = sketches.sample_trips_stratified(spark, folder, seed=11)
    rows = first.collect()
    assert sorted(map(tuple, rows), key=repr) == sorted(map(tuple, again.collect()), key=repr)
    per_stratum = {}
    for r in rows:
        per_stratum[(r.service, r.source_file)] = per_stratum.get((r.service, r.source_file), 0) + 1
    for key, n in sizes.items():
        k = per_stratum.get(key, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
    other = sketches.sample_trips_stratified(spark, folder, seed=12).collect()
    assert sorted(map(tuple, other), key=repr) != sorted(map(tuple, rows), key=repr)


def test_bernoulli_sample_keeps_each_copy_separately(spark, tmp_path):
    # Made-up rows for the test: one line repeated many times.
    df = spark.createDataFrame([(1, "x")] * 20000, "k int, v string")
    df.write.parquet(str(tmp_path / "rows"))
    kept = sketches.bernoulli_sample(spark.read.parquet(str(tmp_path / "rows")), 0.01, 3).count()
    assert 0 < kept < 20000
    assert abs(kept - 200) <= 4 * math.sqrt(0.0099 * 20000) + 1


def test_sample_does_not_depend_on_splits(spark, small):
    def drawn(split: str) -> list:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        try:
            return sorted(map(repr, sketches.sample_trips_stratified(spark, small).collect()))
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")

    assert drawn("128m") == drawn("200k")
