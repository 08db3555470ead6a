"""Scalar column expressions of the pipeline.

Every function returns a ``Column`` built from ``pyspark.sql.functions`` so it
stays inside whole-stage code generation.  Times are wall-clock values of type
``timestamp_ntz``: no expression here depends on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Each daily run covers the 24 hours that start at this hour of its run date.
WINDOW_START_HOUR = 23

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: ColumnOrName) -> Column:
    """NaN becomes NULL; other values, NULL included, pass unchanged."""
    c = _col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def round_half_away(c: ColumnOrName) -> Column:
    """Round to whole units, halves away from zero: 12.5 -> 13, -2.5 -> -3.

    ``F.round`` rounds HALF_UP on the decimal value, which is away from zero;
    ``bround`` and an integer cast would give 12.  NaN is taken as NULL first.
    """
    return F.round(nan_to_null(c), 0)


def to_ntz(value: str | dt.date | dt.datetime) -> Column:
    """A zoneless timestamp literal.  ``F.lit(datetime)`` would be session-zoned."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(value).cast("timestamp_ntz")


def run_date_of(ts: ColumnOrName, start_hour: int = WINDOW_START_HOUR) -> Column:
    """Run date D of the window ``[D start_hour:00, D+1 start_hour:00)`` holding ``ts``.

    Equal to the start of ``F.window(ts, "1 day", startTime=f"{start_hour} hours")``,
    as a date.  NULL gives NULL.
    """
    return (_col(ts) - F.make_dt_interval(F.lit(0), F.lit(start_hour))).cast("date")


def window_start(run_date: ColumnOrName, start_hour: int = WINDOW_START_HOUR) -> Column:
    """``run_date start_hour:00`` as a zoneless timestamp."""
    return _col(run_date).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(start_hour))


def window_end(run_date: ColumnOrName, start_hour: int = WINDOW_START_HOUR) -> Column:
    """Exclusive end of the run date's window: the next day at ``start_hour:00``."""
    return window_start(F.date_add(_col(run_date), 1), start_hour)


def month_key(d: ColumnOrName) -> Column:
    """``yyyy-MM`` of a date or timestamp."""
    return F.date_format(_col(d), "yyyy-MM")


def calendar_date(ts: ColumnOrName) -> Column:
    """Calendar date of a zoneless timestamp."""
    return _col(ts).cast("date")


def trip_micros(pickup: ColumnOrName, dropoff: ColumnOrName) -> Column:
    """Signed trip length in microseconds; NULL if either end is NULL."""
    return F.timestamp_diff("MICROSECOND", _col(pickup), _col(dropoff))


def trip_minutes(pickup: ColumnOrName, dropoff: ColumnOrName) -> Column:
    """Signed, fractional trip minutes: 30 min 30 s gives 30.5, a negative trip
    a negative value.  ``timestamp_diff("MINUTE")`` would drop the fraction."""
    return trip_micros(pickup, dropoff) / F.lit(60_000_000.0)


def positive_flag(c: ColumnOrName) -> Column:
    """1 when the value is above zero, else 0; NULL gives 0."""
    return F.when(_col(c) > 0, F.lit(1)).otherwise(F.lit(0))


def combined_surcharge(improvement: ColumnOrName, congestion: ColumnOrName) -> Column:
    """Per-row surcharge; NULL when either part is NULL (no coalescing)."""
    return _col(improvement) + _col(congestion)
