"""Level shifts against all divisions of short series, and counts against SQL."""

from __future__ import annotations

import random
from statistics import median

from cabflow.plans import levels
from cabflow.plans.models import FACT_TRIPS_SQL
from tests.oracle import duck


def _divisions(length: int, shortest: int, start: int = 0):
    if length - start >= shortest:
        yield ()
    for at in range(start + shortest, length - shortest + 1):
        for rest in _divisions(length, shortest, at):
            yield (at, *rest)


def _cheapest(series: list[int], shortest: int) -> tuple[int, ...]:
    boundary = 8 * max(1, median(abs(b - a) for a, b in zip(series, series[1:], strict=False)))

    def rank(division):
        edges = [0, *division, len(series)]
        parts = [series[a:b] for a, b in zip(edges, edges[1:], strict=False)]
        return sum(abs(x - median(p)) for p in parts for x in p) + boundary * len(division), len(division), division

    return min(_divisions(len(series), shortest), key=rank)


def test_divisions_are_the_cheapest_of_all():
    rng = random.Random(4)
    found = set()
    for _ in range(300):
        level, series = 0, []
        while len(series) < 17:
            level = rng.choice([0, 10, 12, 40])
            series += [level + rng.randrange(rng.choice([1, 2, 6])) for _ in range(rng.randrange(2, 9))]
        got = levels.boundaries(series[:17])
        assert got == _cheapest(series[:17], 4)
        found.add(len(got))
    assert {0, 1, 2} <= found
    assert levels.boundaries([5] * 7) == levels.boundaries([1, 2]) == ()


def test_shifts_of_all_zones(spark, small):
    weeks = duck(small).execute(f"""
        SELECT z.locationid, w.week, count(f.tripid)
        FROM taxi_zones z CROSS JOIN generate_series(0, 50) w(week)
        LEFT JOIN ({FACT_TRIPS_SQL}) f ON f.pickup_zone_id = z.locationid
          AND CAST(f.pickup_datetime AS DATE) - DATE '2021-01-04' BETWEEN 7 * w.week AND 7 * w.week + 6
        WHERE z.borough <> 'Unknown' GROUP BY ALL ORDER BY ALL
    """).fetchall()
    series: dict[int, list[int]] = {}
    for zone, _, trips in weeks:
        series.setdefault(zone, []).append(trips)
    want = set()
    for zone, trips in series.items():
        edges = [0, *levels.boundaries(trips), 51]
        for a, b, c in zip(edges, edges[1:], edges[2:], strict=False):
            want.add((zone, (levels.FIRST_MONDAY.toordinal() + 7 * b), median(trips[a:b]), median(trips[b:c])))
    got = levels.run_zone_level_shifts(spark, small).collect()
    assert want and {(r.zone_id, r.shift_date.toordinal(), r.level_before, r.level_after) for r in got} == want
