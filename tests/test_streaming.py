import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from cabflow.schemas import RAW_SCHEMAS
from cabflow.streaming import jobs


def _green_rows(spark, rows):
    """Made-up green rows for the test: (source_file, VendorID, pickup, zone)."""
    schema = RAW_SCHEMAS["green_trips"]
    full = [
        {"source_file": f, "VendorID": v, "lpep_pickup_datetime": t, "lpep_dropoff_datetime": t,
         "PULocationID": z, "passenger_count": 1.0, "trip_distance": 1.0, "total_amount": 10.0}
        for f, v, t, z in rows
    ]
    return spark.createDataFrame([tuple(r.get(c.name) for c in schema.fields) for r in full], schema)


def _land(df, landing, service, name):
    df.coalesce(1).write.parquet(f"{landing}/{service}/{name}")


T0 = dt.datetime(2021, 3, 1, 8, 0)


def test_sessions_split_at_thirty_minutes(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    gaps = [0, 29, 59, 88, 120]  # minutes after T0: gaps of 29, 30, 29 and 32 minutes
    _land(_green_rows(spark, [("g1", 1, T0 + dt.timedelta(minutes=m), 7) for m in gaps]), landing, "green", "g1")
    _land(_green_rows(spark, []).drop("source_file").limit(0).withColumn("source_file", F.lit("y")).select(
        *[c.name for c in RAW_SCHEMAS["green_trips"].fields]), landing, "green", "empty")
    spark.createDataFrame([], RAW_SCHEMAS["yellow_trips"]).write.parquet(f"{landing}/yellow/none")
    got = sorted((r.session_start, r.session_end, r.trips) for r in jobs.zone_activity_sessions(spark, landing, out).collect())
    half = dt.timedelta(minutes=30)
    assert got == [
        (T0, T0 + dt.timedelta(minutes=29) + half, 2),
        (T0 + dt.timedelta(minutes=59), T0 + dt.timedelta(minutes=88) + half, 2),
        (T0 + dt.timedelta(minutes=120), T0 + dt.timedelta(minutes=120) + half, 1),
    ]


def test_sessions_keep_one_row_a_zone_and_half_hour(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    spark.createDataFrame([], RAW_SCHEMAS["yellow_trips"]).write.parquet(f"{landing}/yellow/none")
    _land(_green_rows(spark, [("g1", 1, T0 + dt.timedelta(minutes=m), 7) for m in range(120)]), landing, "green", "g1")
    assert [r.trips for r in jobs.zone_activity_sessions(spark, landing, out).collect()] == [120]
    assert sum(spark.read.parquet(p).count() for p in glob.glob(f"{out}/*/batch_id=*")) == 4


def test_bronze_rejects_mistyped_file_and_resumes_without_doubles(spark, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "root")
    spark.createDataFrame([], RAW_SCHEMAS["yellow_trips"]).write.parquet(f"{landing}/yellow/none")
    _land(_green_rows(spark, [("g1", 1, T0, 7), ("g1", 1, T0, 7)]), landing, "green", "g1")
    first = jobs.raw_to_bronze(spark, landing, root)
    assert first.count() == 2
    bad = _green_rows(spark, [("g2", 2, T0, 8)]).withColumn("PULocationID", F.col("PULocationID").cast("string"))
    _land(bad, landing, "green", "g2")
    _land(_green_rows(spark, [("g3", 2, T0, 9)]), landing, "green", "g3")
    second = jobs.raw_to_bronze(spark, landing, root)
    assert sorted(r.source_file for r in second.collect()) == ["g1", "g1", "g3"]
    rejected = spark.read.parquet(f"{root}/rejected").collect()
    assert len(rejected) == 1 and "PULocationID" in rejected[0].reason
    assert jobs.raw_to_bronze(spark, landing, root).count() == 3


def test_dedupe_keeps_keys_across_restarts(spark, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "root")
    spark.createDataFrame([], RAW_SCHEMAS["yellow_trips"]).write.parquet(f"{landing}/yellow/none")
    _land(_green_rows(spark, [("g1", 1, T0, 7), ("g1", 1, T0, 8), ("g1", None, T0, 8)]), landing, "green", "g1")
    assert jobs.dedupe_trips(spark, landing, root).count() == 1
    _land(_green_rows(spark, [("g2", 1, T0, 9), ("g2", 2, T0, 9)]), landing, "green", "g2")
    out = jobs.dedupe_trips(spark, landing, root)
    assert sorted(r.vendor_id for r in out.collect()) == [1, 2]


@pytest.mark.parametrize("delay", ["1 hour"])
def test_watermark_counts_dropped_rows(spark, tmp_path, delay):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "root")
    spark.createDataFrame([], RAW_SCHEMAS["yellow_trips"]).write.parquet(f"{landing}/yellow/none")
    # Spark drops a row once it is older than the watermark of the batch before the current one
    _land(_green_rows(spark, [("g1", 1, T0, 7), ("g1", 1, T0 + dt.timedelta(hours=5), 7)]), landing, "green", "g1")
    _land(_green_rows(spark, [("g2", 1, T0 + dt.timedelta(hours=6), 7)]), landing, "green", "g2")
    _land(_green_rows(spark, [("g3", 1, T0 + dt.timedelta(hours=7), 7)]), landing, "green", "g3")
    late = T0 - dt.timedelta(days=1)
    _land(_green_rows(spark, [("g4", 1, late, 7)] * 10), landing, "green", "g4")
    for _ in range(2):  # a second run finds nothing new and reports the same
        out = {(r.window_start, r.pickup_zone_id): r for r in jobs.late_rows_watermark(spark, landing, root, delay).collect()}
        assert (out[late, 7].trips, out[late, 7].rows_dropped_late) == (0, 10)
        assert (out[T0, 7].trips, out[T0, 7].rows_dropped_late) == (1, 0)
        assert sum(r.rows_dropped_late for r in out.values()) == 10


def test_pickup_far_ahead_hides_no_dropped_rows(spark, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "root")
    spark.createDataFrame([], RAW_SCHEMAS["yellow_trips"]).write.parquet(f"{landing}/yellow/none")
    month = dt.timedelta(days=30)
    _land(_green_rows(spark, [("g1", 1, T0, 7), ("g1", 1, T0 + 1000 * month, 7)]), landing, "green", "g1")
    for i in range(1, 5):
        _land(_green_rows(spark, [(f"g{i + 1}", 1, T0 + i * month, 7)] * 10), landing, "green", f"g{i + 1}")
    out = {r.window_start: (r.trips, r.rows_dropped_late) for r in jobs.late_rows_watermark(spark, landing, root).collect()}
    assert out.keys() == {T0 + i * month for i in range(5)} and out[T0] == (1, 0)
    assert all(sum(out[T0 + i * month]) == 10 for i in range(1, 5)) and out[T0 + 4 * month] == (0, 10)


def test_each_silence_of_a_busy_zone_is_reported_once(spark, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "root")
    spark.createDataFrame([], RAW_SCHEMAS["yellow_trips"]).write.parquet(f"{landing}/yellow/none")

    def land(name, *pickups):
        _land(_green_rows(spark, [(f"{name}_2021-03.parquet", 1, T0 + dt.timedelta(hours=h), z) for h, z in pickups]), landing, "green", name)

    def reported():
        found = jobs.silent_zones(spark, landing, root, "3 hours", 2, "1 hour").collect()
        return sorted((r.pickup_zone_id, (r.active_since - T0) / hour, (r.last_pickup - T0) / hour, r.trips) for r in found)

    hour = dt.timedelta(hours=1)
    # Zone 8 is not busy. The pickup a thousand hours on lies outside the month of its file.
    land("a", (0, 7), (2, 7), (0, 8), (4, 9), (5, 9), (1000, 9))
    assert reported() == []
    land("b", (8, 9), (7, 7), (7.5, 7))
    assert reported() == [(7, 0, 2, 2)]
    assert reported() == [(7, 0, 2, 2)]
    land("c", (20, 8))
    assert reported() == [(7, 0, 2, 2), (7, 7, 7.5, 2), (9, 4, 8, 3)]


def test_seen_trips_are_kept_on_disk(spark, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "root")
    spark.createDataFrame([], RAW_SCHEMAS["yellow_trips"]).write.parquet(f"{landing}/yellow/none")
    _land(_green_rows(spark, [("g1", 1, T0, 7), ("g1", 1, T0, 7)]), landing, "green", "g1")
    before = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    assert jobs.dedupe_trips(spark, landing, root).count() == 1
    assert "RocksDB" in (tmp_path / "root/checkpoints/dedupe/offsets/0").read_text()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == before
