import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from cabflow.operators.positions import with_source_row_index
from cabflow.plans import quality
from cabflow.schemas import RAW_SCHEMAS
from tests.oracle import assert_same_rows, duck

CASES = [
    ("ingest_audit", quality.ingest_audit, quality.INGEST_AUDIT_SQL),
    ("trip_quality_report", quality.trip_quality_report, quality.TRIP_QUALITY_REPORT_SQL),
    ("late_row_report", quality.late_row_report, quality.LATE_ROW_REPORT_SQL),
    ("timestamp_parse_audit", quality.timestamp_parse_audit, quality.TIMESTAMP_PARSE_AUDIT_SQL),
    ("total_amount_mismatch", quality.total_amount_mismatch, quality.TOTAL_AMOUNT_MISMATCH_SQL),
    ("duplicate_trip_report", quality.duplicate_trip_report, quality.DUPLICATE_TRIP_REPORT_SQL),
    ("service_overlap_keys", quality.service_overlap_keys, quality.SERVICE_OVERLAP_KEYS_SQL),
    ("trips_without_zone", quality.trips_without_zone, quality.TRIPS_WITHOUT_ZONE_SQL),
    ("payment_type_audit", quality.payment_type_audit, quality.PAYMENT_TYPE_AUDIT_SQL),
    ("validate_and_quarantine_trips", quality.validate_and_quarantine_trips, quality.VALIDATE_AND_QUARANTINE_SQL),
    ("model_row_reconciliation", quality.model_row_reconciliation, quality.MODEL_ROW_RECONCILIATION_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize("name,audit,sql", CASES, ids=[c[0] for c in CASES])
def test_audit_matches_reference_sql(spark, folder, name, audit, sql):
    assert_same_rows(audit(spark, folder), duck(folder), sql)


def test_reconciliation_laws(spark, folder):
    for r in quality.model_row_reconciliation(spark, folder).collect():
        assert r.raw_rows == r.null_vendor_rows + r.duplicate_rows + r.staged_rows
        assert r.staged_rows == r.zone_dropped + r.fact_rows


def test_quarantine_splits_every_row_once(spark, folder, tmp_path):
    classified = quality.classify_trips(spark, folder)
    root = str(tmp_path / "split")
    for _ in range(2):
        valid, quarantined = quality.split_valid_and_quarantined(classified, root)
        raw = spark.read.parquet(f"{folder}/green_trips.parquet").count() + spark.read.parquet(
            f"{folder}/yellow_trips.parquet"
        ).count()
        assert valid.count() + quarantined.count() == raw
        assert quarantined.where(F.col("reason") == "valid").count() == 0
        assert set(quarantined.columns) >= {"reason", "source_file"}


def test_schema_conformance_ok_on_raw_tables(spark, folder):
    rows = quality.schema_conformance_check(spark, folder).collect()
    assert rows and all(r.status == "ok" for r in rows)
    quality.assert_conforms(spark, folder)


def test_schema_conformance_flags_drift(spark, folder):
    from cabflow.schemas import RAW_SCHEMAS

    drifted = dict(RAW_SCHEMAS)
    green = spark.read.parquet(f"{folder}/green_trips.parquet")
    drifted["green_trips"] = green.drop("trip_type").withColumn("VendorID", F.col("VendorID").cast("int")).withColumn(
        "extra_col", F.lit(1)
    ).schema
    status = {(r[0], r[1]): r[4] for r in quality.schema_conformance(drifted)}
    assert status[("green_trips", "trip_type")] == "missing"
    assert status[("green_trips", "VendorID")] == "type_mismatch"
    assert status[("green_trips", "extra_col")] == "unexpected"


def test_source_row_index_matches_file_order(spark, folder):
    out = quality.source_row_index(spark, folder)
    per_file = out.groupBy("service", "source_file").agg(
        F.count(F.lit(1)).alias("n"), F.min("index").alias("lo"), F.max("index").alias("hi"),
        F.count_distinct("index").alias("d"),
    )
    for r in per_file.collect():
        assert r.lo == 0 and r.hi == r.n - 1 and r.d == r.n


def test_source_row_index_is_file_position(spark, folder):
    """Positions agree with DuckDB's row numbers read in physical order, also with tiny chunks."""
    path = f"{folder}/green_trips.parquet"
    con = duck(folder)
    want = dict(
        con.execute(
            f"SELECT file_row_number, row_number() OVER (PARTITION BY source_file ORDER BY file_row_number) - 1 "
            f"FROM read_parquet('{path}', file_row_number = true)"
        ).fetchall()
    )
    for chunk in (1 << 20, 97):
        raw = spark.read.parquet(path).withColumn("_physical", F.col("_metadata.row_index"))
        got = with_source_row_index(raw, chunk_rows=chunk).select("_physical", "index")
        assert dict(got.collect()) == want


@pytest.mark.parametrize("chunk", [1 << 20, 3])
def test_source_row_index_of_scattered_rows(spark, tmp_path, chunk):
    """Made-up files: rows of ``a`` and ``b`` alternate in one Parquet file, and both go on in the next."""
    path = str(tmp_path / "rows")
    first = [("ab"[i % 2], i // 2) for i in range(20)] + [("c", i) for i in range(5)]
    second = [("a", 10 + i) for i in range(4)] + [("b", 10 + i) for i in range(4)]
    for name, rows in (("part-0", first), ("part-1", second)):
        spark.createDataFrame(rows, "source_file string, want bigint").coalesce(1).write.parquet(f"{path}/{name}")
    raw = spark.read.option("recursiveFileLookup", "true").parquet(path)
    got = with_source_row_index(raw, chunk_rows=chunk).collect()
    assert len(got) == 33 and all(r["index"] == r["want"] for r in got)


@pytest.mark.parametrize("reason", ["valid", "bad_distance"])
def test_split_works_when_one_side_is_empty(spark, small, tmp_path, reason):
    rows = quality.classify_trips(spark, small).where(F.col("reason") == reason).limit(20)
    valid, quarantined = quality.split_valid_and_quarantined(rows, str(tmp_path / "split"))
    assert (valid.count(), quarantined.count()) == ((20, 0) if reason == "valid" else (0, 20))
    assert "pickup_text" in quarantined.columns


def test_repeated_rows_are_told_by_digests(spark, tmp_path):
    rows = [(None, 1, 0.0), (1, None, 0.0), (1, None, -0.0), (1, None, None), (1, None, None)]
    some = spark.createDataFrame(rows, "VendorID bigint, PULocationID bigint, fare_amount double")
    for service in ("green", "yellow"):
        columns = [
            F.lit(f"{service}_tripdata_2021-01.parquet").alias(f.name) if f.name == "source_file"
            else F.col(f.name) if f.name in some.columns else F.lit(None).cast(f.dataType).alias(f.name)
            for f in RAW_SCHEMAS[f"{service}_trips"]
        ]
        some.select(*columns).write.parquet(f"{tmp_path}/{service}_trips.parquet")
    spark.createDataFrame([(1, "a", "b", "c")], "locationid bigint, borough string, zone string, service_zone string").write.parquet(
        f"{tmp_path}/taxi_zones.parquet"
    )
    report = quality.trip_quality_report(spark, str(tmp_path))
    assert {(r.service, r.rows, r.repeated_rows) for r in report.collect()} == {("green", 5, 2), ("yellow", 5, 2)}
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "hashpartitioning" in line and "fare_amount" in line]


def test_quarantine_does_not_sort_rows_by_outcome(spark, tmp_path, monkeypatch):
    def sorting(*_):
        raise AssertionError("a write with partition columns sorts all rows of a task")

    monkeypatch.setattr(DataFrameWriter, "partitionBy", sorting)
    rows = spark.range(6).select(
        F.when(F.col("id") < 4, "valid").otherwise("bad_distance").alias("reason"),
        F.lit("a").alias("pickup_text"), F.lit("b").alias("dropoff_text"), "id",
    )
    valid, quarantined = quality.split_valid_and_quarantined(rows, str(tmp_path / "split"))
    assert sorted(r.id for r in valid.collect()) == [0, 1, 2, 3] and quarantined.count() == 2
