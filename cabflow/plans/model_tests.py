"""Data tests of the built models: keys, missing values, zone references and payment codes.

Each model is read once. Its rows are first counted by key, which settles
uniqueness, and the other failures are added up along with them, so a key that
many rows share folds before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.operators.sets import union_services
from cabflow.plans.models import DIM_ZONES_SQL, FACT_TRIPS_SQL, STAGING_VIEWS, build_trip_models, staging_sql

PAYMENT_CODES = (1, 2, 3, 4, 5, 6)
ZONE_REFERENCES = ("pickup_locationid", "dropoff_location_id")


def failure_counts(
    model: DataFrame, name: str, key: str, checks: dict[tuple[str, str], Column], within: tuple[str, ...] = ()
) -> DataFrame:
    """(model, column_name, test, rows, failures), one row for each test of one model.

    ``key`` must be unique (``within`` other columns if given) and not null;
    ``checks`` maps (column, test) to a condition that is true for rows that
    fail. An empty model fails nothing.
    """
    tests = {(key, "not_null"): F.col(key).isNull(), **checks}
    totals = [F.count_if(F.coalesce(broken, F.lit(False))).alias(f"_t{i}") for i, broken in enumerate(tests.values())]
    by_key = model.groupBy(*within, key).agg(F.count(F.lit(1)).alias("_rows"), *totals)
    repeated = F.when(F.col(key).isNotNull() & (F.col("_rows") > 1), F.col("_rows"))
    sums = by_key.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("_rows", *(f"_t{i}" for i in range(len(tests))))],
        F.coalesce(F.sum(repeated), F.lit(0)).alias("_repeated"),
    )
    results = [((key, "unique"), "_repeated"), *((test, f"_t{i}") for i, test in enumerate(tests))]
    lines = F.array(
        *[
            F.struct(F.lit(column).alias("column_name"), F.lit(test).alias("test"), F.col("_rows").alias("rows"),
                     F.col(failures).alias("failures"))
            for (column, test), failures in results
        ]
    )
    return sums.select(F.lit(name).alias("model"), F.inline(lines))


def with_missing_zones(staged: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``_no_<column>`` for each zone reference: true where the zone is not in ``zones``."""
    for column in ZONE_REFERENCES:
        known = zones.select(F.col("locationid").alias(f"_{column}")).distinct()
        staged = staged.join(known, F.col(column) == F.col(f"_{column}"), "left").withColumn(
            f"_no_{column}", F.col(column).isNotNull() & F.col(f"_{column}").isNull()
        )
    return staged


def model_failures(zones: DataFrame, staged: dict[str, DataFrame], fact: DataFrame) -> DataFrame:
    """Failures of every data test over the zone dimension, the staging views (by name) and the fact.

    A null breaks only ``not_null``. Passed tests are listed with 0 failures.
    """
    timed = {("pickup_datetime", "not_null"): F.col("pickup_datetime").isNull()}
    references = {(c, "relationships"): F.col(f"_no_{c}") for c in ZONE_REFERENCES}
    codes = {("payment_type", "accepted_values"): ~F.col("payment_type").isin(*PAYMENT_CODES)}
    return union_services(
        failure_counts(zones, "dim_zones", "locationid", {}),
        *[
            failure_counts(with_missing_zones(rows, zones), name, "tripid", timed | references | codes)
            for name, rows in staged.items()
        ],
        failure_counts(fact, "fact_trips", "tripid", timed, ("service_type",)),
    )


def test_trip_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build all models in full and test what was built."""
    build_trip_models(spark, tables_dir, is_test_run=False)
    staged = {name: spark.table(name) for name in STAGING_VIEWS.values()}
    return model_failures(spark.table("dim_zones"), staged, spark.table("fact_trips"))


def _unique_sql(model: str, source: str, column: str, within: str = "") -> str:
    return f"""SELECT '{model}' AS model, '{column}' AS column_name, 'unique' AS test, count(*) AS rows,
       count(*) FILTER (n > 1 AND {column} IS NOT NULL) AS failures
FROM (SELECT *, count(*) OVER (PARTITION BY {within}{column}) AS n FROM {source})"""


def _row_sql(model: str, source: str, column: str, test: str, broken: str) -> str:
    return f"SELECT '{model}', '{column}', '{test}', count(*), count(*) FILTER ({broken}) FROM {source}"


def _staging_tests_sql(model: str, source: str) -> list[str]:
    return [
        _unique_sql(model, source, "tripid"),
        *[_row_sql(model, source, c, "not_null", f"{c} IS NULL") for c in ("tripid", "pickup_datetime")],
        *[
            _row_sql(model, source, c, "relationships", f"{c} NOT IN (SELECT locationid FROM zones)")
            for c in ZONE_REFERENCES
        ],
        _row_sql(model, source, "payment_type", "accepted_values", "payment_type NOT BETWEEN 1 AND 6"),
    ]


TEST_TRIP_MODELS_SQL = f"""
WITH zones AS ({DIM_ZONES_SQL}), green AS ({staging_sql("green", False)}),
     yellow AS ({staging_sql("yellow", False)}), fact AS ({FACT_TRIPS_SQL})
""" + "\nUNION ALL ".join([
    _unique_sql("dim_zones", "zones", "locationid"),
    _row_sql("dim_zones", "zones", "locationid", "not_null", "locationid IS NULL"),
    *_staging_tests_sql(STAGING_VIEWS["green"], "green"),
    *_staging_tests_sql(STAGING_VIEWS["yellow"], "yellow"),
    _unique_sql("fact_trips", "fact", "tripid", "service_type, "),
    *[_row_sql("fact_trips", "fact", c, "not_null", f"{c} IS NULL") for c in ("tripid", "pickup_datetime")],
])
