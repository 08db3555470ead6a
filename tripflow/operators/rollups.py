"""Daily and monthly trip summaries.

A summary has one row per period and winning payment type: the period's
count, sums and means, and each payment type tied for the most rows, NULL
counting as a type.  Ties repeat the period's metrics, so ``date`` is not a key.

Plan (``summarize``): one scan of the fact rows, grouped by
``(period, payment_type)`` into additive partials; a window over the period
totals the partials and ranks the types by row count; rank 1 is kept and the
means are divided out.  Only a few rows per period cross the second shuffle,
and no join is needed.  The textbook form -- metrics per period, winners per
period, then a left join -- is kept as ``attach_most_frequent`` for callers
who have the two parts separately.

Durations are summed as whole seconds plus the leftover microseconds, two
exact 64-bit sums, so totals do not depend on row order and do not overflow
for periods of billions of trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.columns import (
    calendar_date,
    combined_surcharge,
    positive_flag,
    trip_micros,
    trip_minutes,
)
from tripflow.schema import DROPOFF, LOAD_DATE, PICKUP, SUMMARY_COLUMNS

DAILY = "daily"
MONTHLY = "monthly"


def period_key(grain: str) -> Column:
    """The grouping key of a summary grain: pickup date, or file month."""
    if grain == DAILY:
        return calendar_date(PICKUP)
    if grain == MONTHLY:
        return F.col("trip_period")
    raise ValueError(f"unknown grain {grain!r}")


def enrich(fact: DataFrame) -> DataFrame:
    """Every fact row plus pickup date, trip minutes, airport and tip flags and
    combined surcharge."""
    return fact.withColumns(
        {
            "date": calendar_date(PICKUP),
            "trip_duration_minutes": trip_minutes(PICKUP, DROPOFF),
            "is_trip_using_airport": positive_flag("airport_fee"),
            "is_receiving_tip": positive_flag("tip_amount"),
            "all_surcharge": combined_surcharge("improvement_surcharge", "congestion_surcharge"),
        }
    )


# Additive partials: name -> aggregate over fact rows.
def _partials() -> dict[str, Column]:
    micros = trip_micros(PICKUP, DROPOFF)
    return {
        "n": F.count(F.lit(1)),
        "dur_s": F.sum(F.floor(micros / 1_000_000)),
        "dur_us": F.sum(F.pmod(micros, F.lit(1_000_000))),
        "dur_n": F.count(micros),
        "pass_s": F.sum("passenger_count"),
        "pass_n": F.count("passenger_count"),
        "fare_s": F.sum("fare_amount"),
        "fare_n": F.count("fare_amount"),
        "tip_s": F.sum("tip_amount"),
        "tip_n": F.count("tip_amount"),
        "tip_pos": F.count_if(F.col("tip_amount") > 0),
        "surcharge_s": F.sum(combined_surcharge("improvement_surcharge", "congestion_surcharge")),
        "airport_pos": F.count_if(F.col("airport_fee") > 0),
        "airport_s": F.sum("airport_fee"),
    }


_SUMMABLE = [
    "n",
    "dur_s",
    "dur_us",
    "dur_n",
    "pass_s",
    "pass_n",
    "fare_s",
    "fare_n",
    "tip_s",
    "tip_n",
    "tip_pos",
    "surcharge_s",
    "airport_pos",
    "airport_s",
]


def payment_partials(fact: DataFrame, grain: str) -> DataFrame:
    """Partials per ``(date, payment_type)``: the only pass over fact rows."""
    return fact.groupBy(period_key(grain).alias("date"), F.col("payment_type")).agg(
        *[agg.alias(name) for name, agg in _partials().items()]
    )


def _ratio(total: Column, count: Column) -> Column:
    return F.when(count > 0, total / count)


def _metrics(p: str = "") -> dict[str, Column]:
    """Summary metrics from (summed) partials; ``p`` prefixes partial names."""

    def c(name: str) -> Column:
        return F.col(p + name)

    duration = c("dur_s").cast("double") / 60.0 + c("dur_us").cast("double") / 60_000_000.0
    return {
        "num_trips": c("n").cast("bigint"),
        "total_duration": duration,
        "avg_duration": _ratio(duration, c("dur_n")),
        "total_passenger": c("pass_s").cast("bigint"),
        "avg_passenger": _ratio(c("pass_s").cast("double"), c("pass_n")),
        "total_fares": c("fare_s"),
        "avg_fares": _ratio(c("fare_s"), c("fare_n")),
        "count_tips": c("tip_pos").cast("bigint"),
        "total_tips": c("tip_s"),
        "avg_tips": _ratio(c("tip_s"), c("tip_n")),
        "total_surcharges": c("surcharge_s"),
        "count_to_airport": c("airport_pos").cast("bigint"),
        "total_airport_fee": c("airport_s"),
    }


def summarize_partials(partials: DataFrame) -> DataFrame:
    """Summary rows from ``(date, payment_type)`` partials: total per period,
    rank types by row count, keep every type of rank 1."""
    period = Window.partitionBy("date")
    ranked = partials.select(
        "date",
        "payment_type",
        *[F.sum(c).over(period).alias("t_" + c) for c in _SUMMABLE],
        F.rank().over(period.orderBy(F.col("n").desc())).alias("payment_rank"),
    ).where(F.col("payment_rank") == 1)
    metrics = _metrics("t_")
    return ranked.select(
        F.col("date"),
        *[metrics[c].alias(c) for c in SUMMARY_COLUMNS[1:12]],
        F.col("payment_type").alias("most_payment_type"),
        *[metrics[c].alias(c) for c in SUMMARY_COLUMNS[13:]],
    )


def summarize(fact: DataFrame, grain: str) -> DataFrame:
    """The daily or monthly summary of the fact rows, unordered."""
    return summarize_partials(payment_partials(fact, grain))


def trip_sums(fact: DataFrame) -> DataFrame:
    """Additive partials per load date, pickup day, file month and payment type: a few rows per day."""
    keys = [period_key(DAILY).alias("day"), period_key(MONTHLY).alias("month"), "payment_type"]
    return fact.groupBy(LOAD_DATE, *keys).agg(*[aggregate.alias(name) for name, aggregate in _partials().items()])


def summarize_sums(sums: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The daily and the monthly summary from ``trip_sums``."""

    def regrouped(column: str) -> DataFrame:
        return sums.groupBy(F.col(column).alias("date"), "payment_type").agg(*[F.sum(c).alias(c) for c in _SUMMABLE])

    return summarize_partials(regrouped("day")), summarize_partials(regrouped("month"))


def summarize_both(fact: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The daily and the monthly summary from one pass over the fact rows.

    The pass leaves a few rows per day, which are kept and regrouped for each summary.
    """
    return summarize_sums(trip_sums(fact).checkpoint())


def daily(fact: DataFrame) -> DataFrame:
    """Daily summary by pickup calendar date, sorted by date."""
    return sort_summary(summarize(fact, DAILY))


def monthly(fact: DataFrame) -> DataFrame:
    """Monthly summary by file month (``trip_period``), sorted by month."""
    return sort_summary(summarize(fact, MONTHLY))


def sort_summary(summary: DataFrame) -> DataFrame:
    """Ascending period, then winning type with NULL last, for stable ties."""
    return summary.orderBy(F.col("date").asc(), F.col("most_payment_type").asc_nulls_last())


def period_metrics(fact: DataFrame, grain: str) -> DataFrame:
    """Per period: count, sums, means and conditional counts, no payment winner."""
    totals = payment_partials(fact, grain).groupBy("date").agg(*[F.sum(c).alias(c) for c in _SUMMABLE])
    metrics = _metrics()
    cols = [c for c in SUMMARY_COLUMNS if c not in ("date", "most_payment_type")]
    return totals.select("date", *[metrics[c].alias(c) for c in cols])


def payment_counts(fact: DataFrame, grain: str = DAILY) -> DataFrame:
    """Rows per period and payment type, NULL type included."""
    return fact.groupBy(period_key(grain).alias("date"), F.col("payment_type")).agg(
        F.count(F.lit(1)).alias("n")
    )


def payment_ranks(fact: DataFrame, grain: str = DAILY) -> DataFrame:
    """Payment types ranked by descending frequency within each period; ties
    share a rank and the next rank skips (1, 1, 3)."""
    w = Window.partitionBy("date").orderBy(F.col("n").desc())
    return payment_counts(fact, grain).withColumn("payment_rank", F.rank().over(w))


def most_frequent(fact: DataFrame, grain: str = DAILY) -> DataFrame:
    """Every payment type tied for the most rows in each period."""
    return (
        payment_ranks(fact, grain)
        .where(F.col("payment_rank") == 1)
        .select("date", F.col("payment_type").alias("most_payment_type"))
    )


def attach_most_frequent(metrics: DataFrame, winners: DataFrame) -> DataFrame:
    """Left join of period metrics to period winners, in summary column order.

    One row per (period, winner); a period without a winner keeps one row with
    a NULL type.  Both sides hold one or a few rows per period, so the join is
    small whatever the fact table's size.
    """
    return metrics.join(winners, "date", "left").select(*SUMMARY_COLUMNS)


def tied_periods(fact: DataFrame, grain: str = DAILY) -> DataFrame:
    """Periods whose top count is shared by several payment types."""
    ranked = payment_ranks(fact, grain).where(F.col("payment_rank") == 1)
    return (
        ranked.groupBy("date")
        .agg(F.count(F.lit(1)).alias("n_winners"), F.max("n").alias("top_count"))
        .where(F.col("n_winners") > 1)
    )
