"""Wall-clock time handling.

Trip times are local wall-clock readings without a zone. They are kept as
``timestamp_ntz`` throughout, so daylight-saving gaps and repeats are ordinary
values and no session time zone can shift them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WALLCLOCK_FORMAT = "yyyy-MM-dd HH:mm:ss"
_WALLCLOCK_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def try_parse_wallclock(text: Column | str) -> Column:
    """Parse 'YYYY-MM-DD HH:MM:SS' into timestamp_ntz; null when null or not a real time.

    The text must match the layout exactly (no surrounding spaces) and name a
    real calendar date with hour 0-23 and minute and second 0-59.
    """
    t = _col(text)
    return F.when(t.rlike(_WALLCLOCK_PATTERN), t.try_cast("timestamp_ntz"))


def parse_wallclock(text: Column | str) -> Column:
    """Like :func:`try_parse_wallclock`, but a non-null text that does not parse fails the job."""
    t = _col(text)
    failure = F.raise_error(F.concat(F.lit("unparseable wall-clock time: "), t)).cast("timestamp_ntz")
    return F.coalesce(try_parse_wallclock(t), F.when(t.isNotNull(), failure))


def wallclock_text(ts: Column | str) -> Column:
    """Render a timestamp_ntz as 'YYYY-MM-DD HH:MM:SS', fractions dropped.

    A plain cast is used because ``date_format`` passes through the session
    time zone and would move times that fall into a daylight-saving gap.
    """
    return F.substring(_col(ts).cast("timestamp_ntz").cast("string"), 1, 19)


def pickup_date(ts: Column | str) -> Column:
    """Calendar date of a wall-clock time (null stays null)."""
    return F.to_date(_col(ts))


def month_start(ts: Column | str) -> Column:
    """First day of the month of a time or date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def file_month(source_file: Column | str) -> Column:
    """The 'YYYY-MM' a monthly file name carries, e.g. green_tripdata_2021-03.parquet."""
    return F.regexp_extract(_col(source_file), r"([0-9]{4}-[0-9]{2})", 1)


_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Microseconds from one wall-clock time to another, as the readings differ.

    ``timestamp_diff`` would turn both into zoned times first and lose or add
    the hour of a daylight-saving change; a subtraction does not.
    """
    seconds = (_col(end) - _col(start)).cast("interval second").cast("decimal(20,6)")
    return (seconds * 1_000_000).cast("bigint")


def wallclock_as_instant(ts: Column | str) -> Column:
    """A wall-clock time as the zoned timestamp of the same reading in UTC.

    Event-time watermarks need zoned timestamps; mapping through UTC keeps
    every wall-clock value, daylight-saving gaps included, one to one.
    """
    return F.timestamp_micros(micros_between(F.expr(_EPOCH_NTZ), ts))


def instant_as_wallclock(ts: Column | str) -> Column:
    """Inverse of :func:`wallclock_as_instant`."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), F.expr(_EPOCH_NTZ))
