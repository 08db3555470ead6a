"""A 14-row source file, made up for the tests, with one row per edge case:
window bounds, exact and rounding copies, NaN, NULLs, negative values, a tie,
stray rows across a month end, an out-of-range and a NULL pickup."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

SOURCE_DDL = (
    "VendorID bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count double, trip_distance double, RatecodeID double, store_and_fwd_flag string, "
    "PULocationID bigint, DOLocationID bigint, payment_type bigint, fare_amount double, extra double, "
    "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, "
    "total_amount double, congestion_surcharge double, airport_fee double, file_month string, "
    "delivered_at timestamp_ntz"
)
NAN = float("nan")


def _t(text: str | None) -> dt.datetime | None:
    return None if text is None else dt.datetime.fromisoformat(text)


# file, pickup, dropoff, passengers, payment, fare, tip, congestion, airport
EDGE = [
    ("2021-01", "2021-01-01 22:59:59", "2021-01-01 23:09:59", 1, 1, 9, 0, 2.5, 0),
    ("2021-01", "2021-01-01 23:00:00", "2021-01-01 23:10:00", 1, 1, 12.5, 2, 2.5, 0),
    ("2021-01", "2021-01-01 23:00:00", "2021-01-01 23:10:00", 1, 1, 12.5, 2, 2.5, 0),
    ("2021-01", "2021-01-01 23:00:00", "2021-01-01 23:10:00", 1, 1, 13.25, 2, 2.5, 0),
    ("2021-01", "2021-01-02 08:00:00", "2021-01-02 08:30:30", 2, 1, 20, 0, None, 1.25),
    ("2021-01", "2021-01-02 12:00:00", None, 1, 1, 5, NAN, 2.5, NAN),
    ("2021-01", "2021-01-02 22:59:59", "2021-01-02 22:54:59", None, 2, -2.5, None, 2.5, None),
    ("2021-01", "2021-01-02 23:00:00", "2021-01-02 23:20:00", 3, 2, 10, 1, 0, 0),
    ("2021-01", "2021-01-31 23:30:00", "2021-01-31 23:45:00", None, None, 8, None, None, None),
    ("2021-01", "2021-02-01 00:15:00", "2021-02-01 00:20:00", 1, 2, 6, 0, 2.5, 0),
    ("2021-02", "2021-02-01 10:00:00", "2021-02-01 10:10:00", 1, 1, 11, 0, 2.5, 0),
    ("2021-02", "2021-02-01 23:00:00", "2021-02-01 23:06:00", 4, 2, 7, 1.5, 2.5, 1.25),
    ("2021-01", "2009-01-01 00:00:00", "2009-01-01 00:10:00", 1, 1, 4, 0, 0, 0),
    ("2021-01", None, "2021-01-05 10:00:00", 1, 1, 4, 0, 0, 0),
]

DELIVERED = {"2021-01": "2021-02-20 09:30:00", "2021-02": "2021-03-20 09:30:00"}


def edge_source(spark: SparkSession, rows=EDGE) -> DataFrame:
    out = []
    for month, pickup, dropoff, pax, pay, fare, tip, congestion, airport in rows:
        out.append(
            (
                1, _t(pickup), _t(dropoff), None if pax is None else float(pax), 1.0, 1.0, "N", 10, 20,
                pay, float(fare), 0.0, 0.5, None if tip is None else float(tip), 0.0, 0.25, 20.0,
                None if congestion is None else float(congestion),
                None if airport is None else float(airport), month, _t(DELIVERED[month]),
            )
        )
    return spark.createDataFrame(out, SOURCE_DDL)


# Expected summaries for run dates 2021-01-01 to 2021-02-01, worked out by hand.
EXPECTED_DAILY = [
    ("2021-01-01", 1, 10, 10, 1, 1, 13, 13, 1, 2, 2, 2.75, 1, 0, 0),
    ("2021-01-02", 4, 45.5, 15.166667, 6, 2, 32, 8, 1, 1, 0.5, 5.75, 1, 1, 1.25),
    ("2021-01-02", 4, 45.5, 15.166667, 6, 2, 32, 8, 1, 1, 0.5, 5.75, 2, 1, 1.25),
    ("2021-01-31", 1, 15, 15, None, None, 8, 8, 0, None, None, None, None, 0, None),
    ("2021-02-01", 2, 11, 5.5, 5, 2.5, 13, 6.5, 1, 1.5, 0.75, 5.5, 2, 1, 1.25),
]
EXPECTED_MONTHLY = [
    ("2021-01", 7, 75.5, 12.583333, 8, 1.6, 59, 8.428571, 2, 3, 0.75, 11.25, 1, 1, 1.25),
    ("2021-01", 7, 75.5, 12.583333, 8, 1.6, 59, 8.428571, 2, 3, 0.75, 11.25, 2, 1, 1.25),
    ("2021-02", 1, 6, 6, 4, 4, 7, 7, 1, 1.5, 1.5, 2.75, 2, 1, 1.25),
]
