import datetime as dt
import random
from collections import defaultdict

import pytest

from cabflow.plans import demand
from cabflow.plans.models import fact_from_tables
from tests.oracle import assert_same_rows, duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize(
    ("run", "sql"),
    [
        (demand.run_ride_pooling_potential, demand.RIDE_POOLING_POTENTIAL_SQL),
        (demand.run_zone_demand_anomalies, demand.ZONE_DEMAND_ANOMALIES_SQL),
        (demand.run_public_trip_release, demand.PUBLIC_TRIP_RELEASE_SQL),
    ],
)
def test_matches_reference_sql(spark, folder, run, sql):
    assert_same_rows(run(spark, folder), duck(folder), sql)


def _most_pairs(times: list[int], wait: int) -> int:
    """Largest number of pairs, by trying every choice for the first trip."""
    if len(times) < 2:
        return 0
    first, rest = times[0], times[1:]
    best = _most_pairs(rest, wait)
    for i, other in enumerate(rest):
        if abs(other - first) <= wait:
            best = max(best, 1 + _most_pairs(rest[:i] + rest[i + 1 :], wait))
    return best


def test_pooling_equals_trying_all_pairings(spark):
    rng = random.Random(5)
    midnight = dt.datetime(2021, 3, 1)
    rows, want = [], {}
    for zone in range(25):
        times = [rng.randrange(-1500, 1500, 100) for _ in range(rng.randrange(1, 9))]
        rows += [(zone, 1, midnight + dt.timedelta(seconds=t)) for t in times]
        want[zone] = (len(times), _most_pairs(times, 300))
    rows.append((99, 1, None))
    fact = spark.createDataFrame(rows, "pickup_zone_id bigint, dropoff_zone_id bigint, pickup_datetime timestamp_ntz")
    got = {r.pickup_zone_id: (r.trips, r.shared_pairs) for r in demand.ride_pooling_potential(fact).collect()}
    assert got == want


@pytest.mark.parametrize("alike", [2, 5])
def test_every_published_detail_fits_enough_trips(spark, small, alike):
    released = demand.public_trip_release(fact_from_tables(spark, small), alike).collect()
    groups = defaultdict(int)
    for r in released:
        groups[r[:7]] += 1
    assert released and min(groups.values()) >= alike
    assert {r.level for r in released} <= {level for level, _ in demand.RELEASE_LEVELS}
