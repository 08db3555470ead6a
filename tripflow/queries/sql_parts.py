"""DuckDB SQL building blocks that state the pipeline's rules independently
of the Spark code, for checking its results.

The text runs over views named after the tables (``trip_records``,
``trip_records_alt``, ``loaded_trips``).  Each ``*_SQL`` constant in the
query modules is a complete query assembled from these common table
expressions.
"""

from __future__ import annotations

FIRST_RUN_SQL = "DATE '2021-01-01'"
LAST_RUN_SQL = "DATE '2021-12-31'"


def is_nan(col: str) -> str:
    """NaN test by text form; it matches every NaN bit pattern, where
    ``isnan`` in projections missed some on the tested DuckDB build."""
    return f"lower(CAST({col} AS VARCHAR)) IN ('nan', '-nan')"


def _nn(col: str) -> str:
    """NaN as NULL."""
    return f"CASE WHEN {is_nan(col)} THEN NULL ELSE {col} END"


def _conform_select(table: str, fare: str) -> str:
    ints = {
        "vendor_id": "VendorID",
        "passenger_count": "passenger_count",
        "rate_code_id": "RatecodeID",
        "pu_location_id": "PULocationID",
        "do_location_id": "DOLocationID",
        "payment_type": "payment_type",
    }
    cols = [
        f"CAST(round({_nn(ints['vendor_id'])}) AS INTEGER) AS vendor_id",
        "CAST(tpep_pickup_datetime AS TIMESTAMP) AS tpep_pickup_datetime",
        "CAST(tpep_dropoff_datetime AS TIMESTAMP) AS tpep_dropoff_datetime",
        "CAST(file_month AS VARCHAR) AS trip_period",
        f"CAST(round({_nn('passenger_count')}) AS INTEGER) AS passenger_count",
        f"CAST({_nn('trip_distance')} AS DOUBLE) AS trip_distance",
        f"CAST(round({_nn('RatecodeID')}) AS INTEGER) AS rate_code_id",
        "CAST(store_and_fwd_flag AS VARCHAR) AS store_and_fwd_flag",
        f"CAST(round({_nn('PULocationID')}) AS INTEGER) AS pu_location_id",
        f"CAST(round({_nn('DOLocationID')}) AS INTEGER) AS do_location_id",
        f"CAST(round({_nn('payment_type')}) AS INTEGER) AS payment_type",
        fare.format(fare=_nn("fare_amount")) + " AS fare_amount",
    ] + [
        f"CAST({_nn(c)} AS DOUBLE) AS {c}"
        for c in (
            "extra",
            "mta_tax",
            "tip_amount",
            "tolls_amount",
            "improvement_surcharge",
            "total_amount",
            "congestion_surcharge",
            "airport_fee",
        )
    ]
    return "SELECT " + ",\n       ".join(cols) + f",\n       delivered_at\nFROM {table}"


def conformed_one_cte(table: str) -> str:
    """``conformed``: the rows of one source table, conformed."""
    return "conformed AS (\n" + _conform_select(table, "CAST(round({fare}) AS DOUBLE)") + "\n)"


def conformed_cte(round_fares: bool = True) -> str:
    """``conformed``: every source row of both layouts, conformed, plus delivered_at."""
    fare = "CAST(round({fare}) AS DOUBLE)" if round_fares else "CAST({fare} AS DOUBLE)"
    return (
        "conformed AS (\n"
        + _conform_select("trip_records", fare)
        + "\nUNION ALL\n"
        + _conform_select("trip_records_alt", fare)
        + "\n)"
    )


FACT_COLUMNS_SQL = (
    "vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, trip_period, passenger_count, "
    "trip_distance, rate_code_id, store_and_fwd_flag, pu_location_id, do_location_id, payment_type, "
    "fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, "
    "congestion_surcharge, airport_fee"
)

RUN_DATE = "CAST(tpep_pickup_datetime - INTERVAL 23 HOUR AS DATE)"


def staged_cte(adjacent_files: bool = False, first: str = FIRST_RUN_SQL, last: str = LAST_RUN_SQL) -> str:
    """``staged``: conformed rows routed to run windows in the range, with load_date."""
    own = "trip_period = strftime(load_date, '%Y-%m')"
    if adjacent_files:
        own = f"({own} OR trip_period = strftime(load_date + INTERVAL 1 DAY, '%Y-%m'))"
    return f"""tagged AS (
  SELECT *, {RUN_DATE} AS load_date FROM conformed
),
staged AS (
  SELECT {FACT_COLUMNS_SQL}, load_date, delivered_at FROM tagged
  WHERE load_date BETWEEN {first} AND {last} AND {own}
)"""


PRELOADED_CTE = f"""preloaded AS (
  SELECT DISTINCT {RUN_DATE} AS run_date FROM loaded_trips
)"""

APPENDED_CTE = f"""appended AS (
  SELECT DISTINCT {FACT_COLUMNS_SQL}, load_date FROM staged
  WHERE NOT EXISTS (SELECT 1 FROM preloaded p WHERE p.run_date = staged.load_date)
)"""

FACT_AFTER_CTE = f"""fact AS (
  SELECT {FACT_COLUMNS_SQL}, load_date FROM loaded_trips
  UNION ALL
  SELECT {FACT_COLUMNS_SQL}, load_date FROM appended
)"""


def backfilled_prefix(round_fares: bool = True, adjacent_files: bool = False) -> str:
    """WITH-clause ending in ``fact``: the fact table after the year backfill."""
    return (
        "WITH "
        + ",\n".join(
            [
                conformed_cte(round_fares),
                staged_cte(adjacent_files),
                PRELOADED_CTE,
                APPENDED_CTE,
                FACT_AFTER_CTE,
            ]
        )
        + "\n"
    )


def window_predicate(run_date: str) -> str:
    """Pickup inside the run date's window, as SQL over a row with the fact columns."""
    return (
        f"tpep_pickup_datetime >= CAST(DATE '{run_date}' AS TIMESTAMP) + INTERVAL 23 HOUR "
        f"AND tpep_pickup_datetime < CAST(DATE '{run_date}' AS TIMESTAMP) + INTERVAL 47 HOUR"
    )


CALENDAR_CTE = f"""calendar AS (
  SELECT CAST(d AS DATE) AS run_date
  FROM generate_series(CAST({FIRST_RUN_SQL} AS TIMESTAMP), CAST({LAST_RUN_SQL} AS TIMESTAMP), INTERVAL 1 DAY) AS g(d)
)"""
