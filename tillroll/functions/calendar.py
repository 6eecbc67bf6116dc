"""Calendar fields of instants, always in UTC.

Reports bucket order times by UTC calendar fields whatever the session time
zone is. When the session is not in UTC the instant is first turned into its
UTC wall-clock time (a timestamp without time zone, computed from epoch
microseconds); otherwise the column is used as is, so the common case adds no
expression at all.
"""

from __future__ import annotations

import datetime as _dt
import math

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_UTC_NAMES = {"UTC", "Etc/UTC", "GMT", "Etc/GMT", "Z", "+00:00", "UTC+00:00", "Zulu", "Universal"}


def session_in_utc(spark: SparkSession) -> bool:
    return spark.conf.get("spark.sql.session.timeZone") in _UTC_NAMES


_DAY_MICROS = 86_400_000_000


def utc_wall(spark: SparkSession, ts: Column | str) -> Column:
    """The UTC wall-clock time of an instant, for calendar field extraction.

    Outside a UTC session the wall clock is built from epoch microseconds
    (whole days to a date, the rest as microseconds of the day), never through
    local time, so daylight-saving overlaps and gaps cannot shift a field.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    if session_in_utc(spark):
        return c
    micros = F.unix_micros(c)
    of_day = F.pmod(micros, F.lit(_DAY_MICROS))
    days = ((micros - of_day) / F.lit(_DAY_MICROS)).cast("int")
    return F.timestamp_add("MICROSECOND", of_day, F.date_from_unix_date(days).cast("timestamp_ntz"))


def weekday(spark: SparkSession, ts: Column | str) -> Column:
    """Day of week, Sunday = 1 to Saturday = 7."""
    return F.dayofweek(utc_wall(spark, ts))


def month(spark: SparkSession, ts: Column | str) -> Column:
    """Month of the year, 1 to 12; every January of every year is 1."""
    return F.month(utc_wall(spark, ts))


def hour(spark: SparkSession, ts: Column | str) -> Column:
    return F.hour(utc_wall(spark, ts))


def year(spark: SparkSession, ts: Column | str) -> Column:
    """Calendar year (not the ISO week-numbering year)."""
    return F.year(utc_wall(spark, ts))


def iso_week(spark: SparkSession, ts: Column | str) -> Column:
    """ISO-8601 week number, 1 to 53."""
    return F.weekofyear(utc_wall(spark, ts))


def month_start(spark: SparkSession, ts: Column | str) -> Column:
    """First day of the UTC calendar month, as a date."""
    return F.trunc(F.to_date(utc_wall(spark, ts)), "month")


def utc_date(spark: SparkSession, ts: Column | str) -> Column:
    return F.to_date(utc_wall(spark, ts))


def as_of_midnight(spark: SparkSession, as_of: _dt.date | str | None) -> Column:
    """Midnight UTC of ``as_of``, in the same representation as ``utc_wall``.

    ``None`` means today's date.
    """
    if as_of is None:
        day = F.current_date()
    else:
        if isinstance(as_of, str):
            as_of = _dt.date.fromisoformat(as_of)
        day = F.lit(as_of)
    if session_in_utc(spark):
        return day.cast("timestamp")
    return day.cast("timestamp_ntz")


def _months_earlier(day: _dt.date, months: int) -> _dt.date:
    index = day.year * 12 + (day.month - 1) - months
    return _dt.date(index // 12, index % 12 + 1, 1)


def within_months_before(spark: SparkSession, ts: Column | str, as_of, months: float = 6.0) -> Column:
    """True when ``ts`` is at most ``months`` fractional months before ``as_of``.

    Uses Spark's month difference: whole months when both days of month are
    equal or both are month-ends, else day differences over 31 days a month,
    time of day included. Later instants, future ones too, pass; null fails.

    For a fixed ``as_of`` a plain lower bound on the instant, a month wider
    than needed, is added: Parquet scans can skip row groups with it, while
    the month rule still decides every row that is read.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    exact = F.months_between(as_of_midnight(spark, as_of), utc_wall(spark, c)) <= F.lit(float(months))
    if as_of is None:
        return exact
    day = _dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    first = _months_earlier(day, int(math.ceil(months)) + 1)
    bound = _dt.datetime(first.year, first.month, first.day, tzinfo=_dt.timezone.utc)
    return (c >= F.lit(bound)) & exact
