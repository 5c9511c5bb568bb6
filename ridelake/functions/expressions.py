"""Scalar column functions.

Time arithmetic works on epoch microseconds, so results are exact and do not
depend on the session time zone (a 20-minute trip across a clock change is
still 20 minutes, and a UTC date is a UTC date in any session).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_money(c) -> Column:
    """Money type: exact decimal with nine fractional digits."""
    return _col(c).cast("decimal(38,9)")


def net_amount(amount, fee) -> Column:
    """Amount minus fee, exact at nine digits; NULL if either side is NULL.

    Operands are narrowed to decimal(37,9) first: Spark types
    decimal(38,9) - decimal(38,9) as decimal(38,8) and would drop a digit.
    """
    diff = _col(amount).cast("decimal(37,9)") - _col(fee).cast("decimal(37,9)")
    return diff.cast("decimal(38,9)")


def exact_sum(c) -> Column:
    """Exact decimal sum that skips NULL terms, typed decimal(38,9)."""
    return F.sum(_col(c)).cast("decimal(38,9)")


def coalesce_zero(c) -> Column:
    return F.coalesce(_col(c), F.lit(0))


def yn_flag(predicate: Column) -> Column:
    """'Y' when the predicate is true, 'N' when it is false or NULL."""
    return F.when(predicate, F.lit("Y")).otherwise(F.lit("N"))


def micros_between(start, end) -> Column:
    return F.unix_micros(_col(end)) - F.unix_micros(_col(start))


def _div(numerator: Column, divisor: int) -> Column:
    """Integral division truncated toward zero."""
    return F.call_function("div", numerator, F.lit(divisor))


def trip_duration_minutes(pickup_at, dropoff_at) -> Column:
    """Whole minutes elapsed, signed, truncated toward zero (59 s -> 0, -90 s -> -1)."""
    return _div(micros_between(pickup_at, dropoff_at), MICROS_PER_MINUTE)


def seconds_between(start, end) -> Column:
    """Whole seconds from start to end, truncated toward zero."""
    return _div(micros_between(start, end), MICROS_PER_SECOND)


def utc_date(ts) -> Column:
    """UTC calendar date of an instant."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def seconds_text(ts) -> Column:
    """'yyyy-MM-dd HH:mm:ss' in UTC, fractions of a second truncated; NULL stays NULL."""
    micros = F.unix_micros(_col(ts))
    in_day = F.pmod(micros, F.lit(MICROS_PER_DAY))
    hours = F.floor(in_day / F.lit(MICROS_PER_HOUR)).cast("int")
    minutes = F.floor(F.pmod(in_day, F.lit(MICROS_PER_HOUR)) / F.lit(MICROS_PER_MINUTE)).cast("int")
    seconds = F.floor(F.pmod(in_day, F.lit(MICROS_PER_MINUTE)) / F.lit(MICROS_PER_SECOND)).cast("int")
    text = F.format_string("%s %02d:%02d:%02d", F.date_format(utc_date(ts), "yyyy-MM-dd"),
                           hours, minutes, seconds)
    return F.when(_col(ts).isNotNull(), text)


def parse_seconds_text(text) -> Column:
    """Instant of a 'yyyy-MM-dd HH:mm:ss' UTC text."""
    return F.to_timestamp(F.concat(_col(text), F.lit("Z")), "yyyy-MM-dd HH:mm:ssX")


def month_start_utc(ts) -> Column:
    """First day of the UTC month of an instant."""
    return F.trunc(utc_date(ts), "month")


def hour_start_utc(ts) -> Column:
    """Start of the UTC clock hour holding an instant."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def hour_of_day_utc(ts) -> Column:
    """UTC hour of day, 0 to 23."""
    micros = F.unix_micros(_col(ts))
    return F.floor(F.pmod(micros, F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def next_daily_run(ts, hour: int = 1) -> Column:
    """First run instant strictly after ``ts`` of a job scheduled daily at ``hour``:00 UTC.

    A run sees rows loaded before its start, so this is the run that first
    sees a row loaded at ``ts``.
    """
    micros = F.unix_micros(_col(ts)) - F.lit(hour * MICROS_PER_HOUR)
    day_start = micros - F.pmod(micros, F.lit(MICROS_PER_DAY))
    return F.timestamp_micros(day_start + F.lit(MICROS_PER_DAY + hour * MICROS_PER_HOUR))
