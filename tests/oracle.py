"""Compare a Spark result with DuckDB's answer to a reference SQL statement."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("yellow_trips", "green_trips", "taxi_zones")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, Decimal):
        return round(float(v), places)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df, places: int = 6) -> Counter:
    return Counter(tuple(_norm(v, places) for v in r) for r in df.collect())


def rows_of_sql(con, sql: str, places: int = 6) -> Counter:
    return Counter(tuple(_norm(v, places) for v in r) for r in con.execute(sql).fetchall())


def assert_same_rows(df, con, sql: str, places: int = 6) -> None:
    """Same multiset of rows (order ignored), numbers compared to ``places`` decimals."""
    got, want = rows_of_spark(df, places), rows_of_sql(con, sql, places)
    cols = [d[0] for d in con.execute(sql).description]
    assert len(df.columns) == len(cols), (df.columns, cols)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} unexpected; "
        f"e.g. missing {list(missing)[:3]} unexpected {list(extra)[:3]}"
    )
