"""Differences of two deliveries against counters of their rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

from cabflow.plans.differences import delivery_row_diff

COLUMNS = "source_file string, VendorID bigint, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, fare_amount double, total_amount double"


def test_rows_are_paired_copy_by_copy(spark):
    """Small domains, so that rows repeat within and between deliveries; nulls in every column but the file."""
    rng = random.Random(6)
    times = [None, dt.datetime(2021, 3, 14, 2, 30), dt.datetime(2021, 3, 14, 3, 30)]

    def delivery(size: int) -> list[tuple]:
        return [
            (f"green_{rng.randrange(3)}", rng.choice([1, 2, None]), rng.choice(times), rng.choice(times[:2]),
             rng.choice([None, 0.0, -0.0, 5.5]), rng.choice([None, 10.1, -3.2]))
            for _ in range(size)
        ]

    old, new = delivery(150), delivery(160)
    before, after = Counter(old), Counter(new)  # -0.0 == 0.0 for both
    want = {}
    for trip in {r[:3] for r in old + new}:
        own = {r for r in [*before, *after] if r[:3] == trip and before[r] != after[r]}
        if own:
            rows = [sum(n for r, n in d.items() if r[:3] == trip) for d in (before, after)]
            more = [after[r] - before[r] for r in own]
            change = sum((Decimal(str(r[5] or 0)) * (after[r] - before[r]) for r in own), Decimal(0))
            kind = "added" if not rows[0] else "changed" if rows[1] else "removed"
            want[trip] = (kind, *rows, sum(m for m in more if m > 0), -sum(m for m in more if m < 0), change)
    frames = [{"green": spark.createDataFrame(d, COLUMNS)} for d in (old, new)]
    got = {tuple(r)[1:4]: tuple(r)[4:] for r in delivery_row_diff(*frames, table="changes_for_test").collect()}
    assert got == want
    stored = spark.table("changes_for_test_green")
    assert set(frames[0]["green"].columns) < set(stored.columns)
    copies = stored.selectExpr("sum(added_copies)", "sum(removed_copies)").first()
    assert tuple(copies) == (sum((after - before).values()), sum((before - after).values()))


def test_equal_deliveries_differ_in_nothing(spark):
    rows = [("green_1", None, None, None, None, None)] * 3
    df = spark.createDataFrame(rows, COLUMNS)
    assert delivery_row_diff({"green": df}, {"green": df}, table="no_changes_for_test").count() == 0
