"""Near repeats against a comparison of all pairs."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

from cabflow.plans.repeats import near_repeat_trips

COLUMNS = (
    "service_type string, vendorid int, pickup_zone_id bigint, dropoff_zone_id bigint, trip_distance decimal(18,2), "
    "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, total_amount decimal(18,2), trips string"
)


def _groups(rows: list[tuple], gap: int) -> Counter:
    rows = [r for r in rows if r[5] and r[6]]
    group = list(range(len(rows)))
    for i, a in enumerate(rows):
        for j, b in enumerate(rows[:i]):
            near = a[:5] == b[:5] and all(abs((a[k] - b[k]).total_seconds()) <= gap for k in (5, 6))
            if near and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    out = []
    for g, n in Counter(group).items():
        if n > 1:
            own = [r for r, mine in zip(rows, group, strict=True) if mine == g]
            out.append((*own[0][:5], min(r[5] for r in own), max(r[5] for r in own), n, sum((r[7] or 0 for r in own), Decimal(0))))
    return Counter(out)


def test_groups_equal_those_of_all_pairs(spark):
    """Chains, repeats over slices and days, equal rows, nulls, and times of which only one is close."""
    rng = random.Random(3)
    rows = []
    for _ in range(700):
        start = dt.datetime(2021, 3, 13, 23, 58) + dt.timedelta(seconds=rng.randrange(900), milliseconds=rng.choice([0, 0, 500]))
        end = start + dt.timedelta(seconds=rng.choice([300, 304, 306, 900]))
        distance = rng.choice([None, Decimal("1.20"), Decimal("0.00")])
        amount = rng.choice([None, Decimal("10.01"), Decimal("-3.50")])
        rows.append((rng.choice(["Green", "Yellow"]), rng.choice([1, 2, None]), rng.choice([4, 5]), 7, distance, start, end, amount, "t"))
    rows += rows[:20] + [(*rows[0][:5], None, rows[0][6], None, None), (*rows[0][:6], None, None, None)]
    df = spark.createDataFrame(rows, COLUMNS).repartition(3)
    for gap in (5, 0):
        assert Counter(tuple(r) for r in near_repeat_trips(df, gap).collect()) == _groups(rows, gap)


def test_candidates_come_without_a_cross_join(spark):
    plan = near_repeat_trips(spark.createDataFrame([], COLUMNS))
    assert plan.count() == 0
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in text and "NestedLoop" not in text
