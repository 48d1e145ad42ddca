"""Projections and row filters of the ingest jobs.

The three cleaning policies differ on purpose and stay separate:
``drop_zero_passengers`` removes exact zeros only and keeps missing counts,
``fill_missing`` alone filters nothing, and ``fill_missing`` followed by
``keep_valid_trips`` keeps positive counts and distances only.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.functions.names import snake_case
from cabflow.schemas import GREEN_EXTRA_COLUMNS, SHARED_TRIP_COLUMNS

_GREEN_TO_YELLOW_TIMES = {
    "lpep_pickup_datetime": "tpep_pickup_datetime",
    "lpep_dropoff_datetime": "tpep_dropoff_datetime",
}


def unify_timestamp_names(df: DataFrame) -> DataFrame:
    """Rename green ``lpep_*_datetime`` columns to the yellow ``tpep_`` names; no-op if absent."""
    present = {k: v for k, v in _GREEN_TO_YELLOW_TIMES.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def select_common_columns(df: DataFrame) -> DataFrame:
    """The 18 shared trip columns in their fixed order; a missing one is an error."""
    return df.select(*SHARED_TRIP_COLUMNS)


def select_green_columns(df: DataFrame) -> DataFrame:
    """The shared columns followed by ``ehail_fee`` and ``trip_type``."""
    return df.select(*SHARED_TRIP_COLUMNS, *GREEN_EXTRA_COLUMNS)


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Snake-case every column name (``PULocationID`` -> ``pulocation_id``)."""
    return df.toDF(*[snake_case(c) for c in df.columns])


def fill_missing(df: DataFrame, cols: Iterable[str], value: float = 0) -> DataFrame:
    """Replace null (and NaN) in the given columns with ``value``."""
    return df.fillna(value, subset=list(cols))


def drop_zero_passengers(df: DataFrame, col: str = "passenger_count") -> DataFrame:
    """Drop rows whose passenger count is exactly 0; null, NaN and negative counts stay."""
    return df.where(~F.col(col).eqNullSafe(0))


def _positive(c: str) -> Column:
    return (F.col(c) > 0) & ~F.isnan(F.col(c))


def positive_after_fill(c: str) -> Column:
    """True when the value is above 0 once null and NaN count as 0."""
    return F.coalesce(F.nanvl(F.col(c), F.lit(0.0)), F.lit(0.0)) > 0


def kept_by_positive_rule() -> Column:
    """The row filter of :func:`clean_positive_trips` as one condition on raw values."""
    return positive_after_fill("passenger_count") & positive_after_fill("trip_distance")


def keep_valid_trips(
    df: DataFrame, passengers: str = "passenger_count", distance: str = "trip_distance"
) -> DataFrame:
    """Keep rows with a positive passenger count and a positive distance."""
    return df.where(_positive(passengers) & _positive(distance))


def clean_positive_trips(df: DataFrame) -> DataFrame:
    """Fill missing passenger counts and distances with 0, then keep positive ones."""
    return keep_valid_trips(fill_missing(df, ["passenger_count", "trip_distance"]))


def drop_null_vendor(df: DataFrame, col: str = "vendorid") -> DataFrame:
    return df.where(F.col(col).isNotNull())


def known_zones(zones: DataFrame) -> DataFrame:
    """Zones whose borough is not 'Unknown' (a null borough is dropped as well)."""
    return zones.where(F.col("borough") != F.lit("Unknown"))


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Rows whose column equals a value; nulls never do."""
    return df.where(F.col(col) == F.lit(value))


def tag_service(df: DataFrame, label: str, col: str = "service_type") -> DataFrame:
    return df.withColumn(col, F.lit(label))
