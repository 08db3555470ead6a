"""Column expressions shared by the operators; all built-in Spark functions."""

from tripflow.functions.columns import (
    calendar_date,
    combined_surcharge,
    month_key,
    nan_to_null,
    positive_flag,
    round_half_away,
    run_date_of,
    to_ntz,
    trip_minutes,
    window_end,
    window_start,
)

__all__ = [
    "calendar_date",
    "combined_surcharge",
    "month_key",
    "nan_to_null",
    "positive_flag",
    "round_half_away",
    "run_date_of",
    "to_ntz",
    "trip_minutes",
    "window_end",
    "window_start",
]
