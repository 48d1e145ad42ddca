"""Dates on which the demand of a zone changed for good.

Trips are counted by zone and week first. A zone's series of weeks is then
divided into stretches of steady demand: the division with the smallest total
distance of the weeks from the median of their stretch, where each boundary
costs as much as eight ordinary steps from one week to the next.
"""

from __future__ import annotations

import datetime as dt
from statistics import median

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.operators.cleaning import known_zones
from cabflow.plans.models import fact_from_tables
from cabflow.sources import tables

FIRST_MONDAY = dt.date(2021, 1, 4)
WEEKS = 51
SHORTEST = 4  # weeks in a stretch
STEPS_A_BOUNDARY = 8


def weekly_pickups(fact: DataFrame, zones: DataFrame, first: dt.date = FIRST_MONDAY, weeks: int = WEEKS) -> DataFrame:
    """(zone_id, week, trips) for every known zone and week, weeks without trips included."""
    week = F.floor(F.date_diff(F.to_date("pickup_datetime"), F.lit(first)) / 7).cast("int")
    counts = (
        fact.where(week.between(0, weeks - 1))
        .groupBy(F.col("pickup_zone_id").alias("zone_id"), week.alias("week"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    calendar = known_zones(zones).select(
        F.col("locationid").cast("bigint").alias("zone_id"), F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))).alias("week")
    )
    return calendar.join(counts, ["zone_id", "week"], "left").fillna(0, ["trips"])


def boundaries(series: list[int], shortest: int = SHORTEST, steps: float = STEPS_A_BOUNDARY) -> tuple[int, ...]:
    """Where the cheapest division of a series starts a new stretch.

    Of equally cheap divisions, the one with the fewest boundaries counts,
    then the one whose first boundary comes first, and so on.
    """
    if len(series) < 2 * shortest:
        return ()
    boundary = steps * max(1, median(abs(b - a) for a, b in zip(series, series[1:], strict=False)))
    # Best division of every beginning of the series: cost, number of boundaries, boundaries.
    best: dict[int, tuple] = {0: (-boundary, -1, ())}
    for end in range(shortest, len(series) + 1):
        options = []
        for start in [s for s in best if end - s >= shortest]:
            stretch = series[start:end]
            middle = median(stretch)
            cost, number, before = best[start]
            own = sum(abs(x - middle) for x in stretch)
            options.append((cost + boundary + own, number + 1, (*before, start) if start else before))
        best[end] = min(options)
    return best[len(series)][2]


def _shifts(first: dt.date):
    def shifts(weeks: pa.Table) -> pa.Table:
        weeks = weeks.sort_by("week")
        series, zone = weeks["trips"].to_pylist(), weeks["zone_id"][0].as_py()
        found = boundaries(series)
        edges = [0, *found, len(series)]
        levels = [float(median(series[a:b])) for a, b in zip(edges, edges[1:], strict=False)]
        return pa.table({
            "zone_id": pa.array([zone] * len(found), pa.int64()),
            "shift_date": pa.array([first + dt.timedelta(weeks=at) for at in found], pa.date32()),
            "level_before": pa.array(levels[:-1], pa.float64()), "level_after": pa.array(levels[1:], pa.float64()),
        })

    return shifts


def zone_level_shifts(fact: DataFrame, zones: DataFrame, first: dt.date = FIRST_MONDAY, weeks: int = WEEKS) -> DataFrame:
    """One row per zone and Monday from which its weekly pickups kept to another level, with both levels."""
    return weekly_pickups(fact, zones, first, weeks).groupBy("zone_id").applyInArrow(
        _shifts(first), "zone_id bigint, shift_date date, level_before double, level_after double"
    )


def run_zone_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zone_level_shifts(fact_from_tables(spark, tables_dir), tables.taxi_zones(spark, tables_dir))
