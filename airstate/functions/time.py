"""UTC time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z: the range a
# timestamp can hold.  Values outside it become null instead of overflowing.
MIN_EPOCH_S = -62135596800
MAX_EPOCH_S = 253402300799

_US_PER_HOUR = 3600 * 1000000
_US_PER_DAY = 86400 * 1000000


def epoch_to_timestamp(seconds: Column) -> Column:
    """Whole epoch seconds to a timestamp; null or out-of-range gives null."""
    s = seconds.cast("long")
    return F.when(s.between(MIN_EPOCH_S, MAX_EPOCH_S), F.timestamp_seconds(s))


def hour_start(ts: Column) -> Column:
    """Floor a timestamp to its UTC hour, whatever the session zone."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(_US_PER_HOUR)))


def truncate_to_hour(ts: Column) -> Column:
    """The hour a timestamp falls in (UTC), as used for ``hour_start``."""
    return hour_start(ts)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_US_PER_DAY)).cast("int"))


def utc_hour_of_day(ts: Column) -> Column:
    return F.pmod(F.floor(F.unix_micros(ts) / F.lit(_US_PER_HOUR)), F.lit(24)).cast("int")


def partition_columns(ts: Column) -> dict[str, Column]:
    """year, month, day, hour of a timestamp in UTC (the table's partition keys)."""
    d = utc_date(ts)
    return {
        "year": F.year(d),
        "month": F.month(d),
        "day": F.dayofmonth(d),
        "hour": utc_hour_of_day(ts),
    }


def add_partition_columns(df, ts_col: str = "fetch_time"):
    """Add the hour partition keys derived from ``ts_col``."""
    return df.withColumns(partition_columns(F.col(ts_col)))


def partition_hour_start(year: Column, month: Column, day: Column, hour: Column) -> Column:
    """Rebuild the UTC hour from partition keys (null when any key is null)."""
    d = F.make_date(year, month, day)
    us = F.unix_date(d).cast("long") * F.lit(_US_PER_DAY) + hour.cast("long") * F.lit(_US_PER_HOUR)
    return F.timestamp_micros(us)


def seconds_between(later: Column, earlier: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later``."""
    return F.unix_seconds(later) - F.unix_seconds(earlier)


def landing_key(box_id: Column, landed_at: Column) -> Column:
    """Landing path ``box/YYYY/MM/DD/HH/states_YYYYMMDD_HHMMSS.json`` in UTC."""
    s = F.unix_seconds(landed_at)
    d = F.date_from_unix_date(F.floor(s / 86400).cast("int"))
    sod = F.pmod(s, F.lit(86400))
    hh = F.lpad((sod / 3600).cast("int").cast("string"), 2, "0")
    mi = F.lpad((F.pmod(sod, 3600) / 60).cast("int").cast("string"), 2, "0")
    ss = F.lpad(F.pmod(sod, 60).cast("string"), 2, "0")
    yyyy = F.lpad(F.year(d).cast("string"), 4, "0")
    mm = F.lpad(F.month(d).cast("string"), 2, "0")
    dd = F.lpad(F.dayofmonth(d).cast("string"), 2, "0")
    return F.concat(
        box_id, F.lit("/"), yyyy, F.lit("/"), mm, F.lit("/"), dd, F.lit("/"), hh,
        F.lit("/states_"), yyyy, mm, dd, F.lit("_"), hh, mi, ss, F.lit(".json"),
    )
