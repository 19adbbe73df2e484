"""Calendar parts and durations of wall-clock timestamps (TIMESTAMP_NTZ).

Everything here stays zone-free: no expression converts through the session time zone, so results do
not move with daylight-saving changes or with the cluster's zone setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hour_of(ts: Column) -> Column:
    return F.hour(ts).cast("int")


def weekday_of(ts: Column) -> Column:
    """Weekday with Monday = 0 and Sunday = 6."""
    return F.weekday(ts).cast("int")


def month_of(ts: Column) -> Column:
    return F.month(ts).cast("int")


def year_of(ts: Column) -> Column:
    return F.year(ts).cast("int")


def day_of(ts: Column) -> Column:
    """Calendar date of a wall-clock timestamp."""
    return F.to_date(ts)


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from start to end as a double; NULL if either side is NULL.

    Subtracting two TIMESTAMP_NTZ values gives a day-time interval of wall-clock time, and casting it
    to bigint counts its whole seconds, so no zone or daylight-saving shift applies.
    """
    return (end - start).cast("bigint").cast("double")


def minute_index(ts: Column) -> Column:
    """Minutes since 1970-01-01 00:00 of a wall-clock timestamp; monotonic in ts, NULL for NULL."""
    return (
        F.unix_date(F.to_date(ts)).cast("bigint") * F.lit(1440)
        + F.hour(ts).cast("bigint") * F.lit(60)
        + F.minute(ts).cast("bigint")
    )


def hour_index(ts: Column) -> Column:
    """Hours since 1970-01-01 00:00 of a wall-clock timestamp."""
    return F.unix_date(F.to_date(ts)) * F.lit(24) + F.hour(ts)


def hour_start(index: Column) -> Column:
    """First moment of the hour that hour_index numbers."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), index)


def just_before(ts: Column) -> Column:
    """The last moment before ts, for spans that end before their end time."""
    return ts - F.make_dt_interval(secs=F.lit("0.000001").cast("decimal(18,6)"))
