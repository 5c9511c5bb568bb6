"""Column expressions shared by the models (all JVM-side, no Python UDFs)."""

from ridelake.functions.expressions import (
    coalesce_zero,
    exact_sum,
    hour_of_day_utc,
    hour_start_utc,
    month_start_utc,
    net_amount,
    seconds_between,
    seconds_text,
    to_money,
    trip_duration_minutes,
    utc_date,
    yn_flag,
)

__all__ = [
    "coalesce_zero", "exact_sum", "hour_of_day_utc", "hour_start_utc",
    "month_start_utc", "net_amount", "seconds_between", "seconds_text", "to_money",
    "trip_duration_minutes", "utc_date", "yn_flag",
]
