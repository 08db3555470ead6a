"""Table layouts of the trip pipeline.

The fact table holds one conformed row per loaded trip, 20 columns in a fixed
order, stored partitioned by ``load_date`` (the run date whose 23:00-to-23:00
window contains the pickup).  The two summaries share one 15-column layout and
differ only in the type of ``date``: a calendar date for the daily summary,
the ``yyyy-MM`` file month for the monthly one.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Fact columns in fact order, with their Spark SQL types.
FACT_FIELDS: list[tuple[str, str]] = [
    ("vendor_id", "int"),
    ("tpep_pickup_datetime", "timestamp_ntz"),
    ("tpep_dropoff_datetime", "timestamp_ntz"),
    ("trip_period", "string"),
    ("passenger_count", "int"),
    ("trip_distance", "double"),
    ("rate_code_id", "int"),
    ("store_and_fwd_flag", "string"),
    ("pu_location_id", "int"),
    ("do_location_id", "int"),
    ("payment_type", "int"),
    ("fare_amount", "double"),
    ("extra", "double"),
    ("mta_tax", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("improvement_surcharge", "double"),
    ("total_amount", "double"),
    ("congestion_surcharge", "double"),
    ("airport_fee", "double"),
]
FACT_COLUMNS: list[str] = [name for name, _ in FACT_FIELDS]
LOAD_DATE = "load_date"
STORED_FACT_COLUMNS: list[str] = FACT_COLUMNS + [LOAD_DATE]

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

# Source names that differ from the fact name; every other fact column is
# found under its own name.  Matching ignores case, so the newer layout's
# ``Store_and_fwd_flag`` and ``Airport_fee`` need no entry.
SOURCE_NAME_OF: dict[str, str] = {
    "vendor_id": "VendorID",
    "rate_code_id": "RatecodeID",
    "pu_location_id": "PULocationID",
    "do_location_id": "DOLocationID",
}
FILE_MONTH = "file_month"
DELIVERED_AT = "delivered_at"

# The 19 trip columns a monthly source file must carry, under their source
# names, in source order.
SOURCE_TRIP_COLUMNS: list[str] = [
    SOURCE_NAME_OF.get(name, name) for name in FACT_COLUMNS if name != "trip_period"
]
# Every column a source table must carry; file_month becomes trip_period.
REQUIRED_SOURCE_COLUMNS: list[str] = SOURCE_TRIP_COLUMNS + [FILE_MONTH]

INT_COLUMNS = {n for n, t in FACT_FIELDS if t == "int"}
DOUBLE_COLUMNS = {n for n, t in FACT_FIELDS if t == "double"}

SUMMARY_FIELDS: list[tuple[str, str]] = [
    ("date", "date"),
    ("num_trips", "bigint"),
    ("total_duration", "double"),
    ("avg_duration", "double"),
    ("total_passenger", "bigint"),
    ("avg_passenger", "double"),
    ("total_fares", "double"),
    ("avg_fares", "double"),
    ("count_tips", "bigint"),
    ("total_tips", "double"),
    ("avg_tips", "double"),
    ("total_surcharges", "double"),
    ("most_payment_type", "int"),
    ("count_to_airport", "bigint"),
    ("total_airport_fee", "double"),
]
SUMMARY_COLUMNS: list[str] = [name for name, _ in SUMMARY_FIELDS]
METRIC_COLUMNS: list[str] = [c for c in SUMMARY_COLUMNS if c not in ("date", "most_payment_type")]


_TYPES = {
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "boolean": T.BooleanType(),
}


def _struct(fields: list[tuple[str, str]]) -> T.StructType:
    return T.StructType([T.StructField(name, _TYPES[kind], True) for name, kind in fields])


FACT_SCHEMA = _struct(FACT_FIELDS)
STORED_FACT_SCHEMA = _struct(FACT_FIELDS + [(LOAD_DATE, "date")])
DAILY_SUMMARY_SCHEMA = _struct(SUMMARY_FIELDS)
MONTHLY_SUMMARY_SCHEMA = _struct([("date", "string")] + SUMMARY_FIELDS[1:])
# Both summaries in one table: the grain says which, date is text.
SUMMARY_STORE_SCHEMA = _struct([("date", "string")] + SUMMARY_FIELDS[1:] + [("grain", "string")])


def ddl(fields: list[tuple[str, str]]) -> str:
    """Column list as DDL text, e.g. for ``spark.createDataFrame(rows, ddl(...))``."""
    return ", ".join(f"{name} {kind}" for name, kind in fields)
