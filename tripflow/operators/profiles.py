"""Data-quality profiles of source files and of the fact table.

Each profile is a single grouped aggregation; wide profiles compute every
column's counts in one pass and unpivot the small result afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.functions.columns import month_key, run_date_of
from tripflow.operators.rollups import DAILY, MONTHLY, period_key
from tripflow.schema import DELIVERED_AT, DOUBLE_COLUMNS, DROPOFF, FACT_COLUMNS, FILE_MONTH, INT_COLUMNS, PICKUP


def stray_rows(source: DataFrame) -> DataFrame:
    """Rows per (file month, pickup month) where the two differ; NULL pickups excluded."""
    pickup_month = month_key(PICKUP)
    return (
        source.where(F.col(PICKUP).isNotNull())
        .groupBy(F.col(FILE_MONTH), pickup_month.alias("pickup_month"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col(FILE_MONTH) != F.col("pickup_month"))
    )


def duplicate_profile(source: DataFrame, source_name: str) -> DataFrame:
    """Per file month: rows, distinct rows over every stored column (NULLs and
    NaNs equal), and the repeated rest.

    Identical rows are first collapsed to (row, copies) by a map-side-combined
    aggregation, so a file made mostly of one repeated row still spreads evenly.
    """
    copies = source.groupBy(*source.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return copies.groupBy(FILE_MONTH).agg(
        F.lit(source_name).alias("source_table"),
        F.sum("_copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
    ).select(
        "source_table",
        FILE_MONTH,
        "rows",
        "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated"),
    )


def null_nan_profile(source: DataFrame, source_name: str, columns: list[str]) -> DataFrame:
    """Per file month and column (as stored): NULL count and NaN count.

    NaN is counted apart from NULL; non-floating columns have no NaN.  One
    aggregation computes all counts, then ``stack`` turns the single wide row
    per month into one row per column.
    """
    types = {f.name: f.dataType for f in source.schema.fields}
    aggs = []
    for i, c in enumerate(columns):
        floating = isinstance(types[c], (T.DoubleType, T.FloatType))
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"nulls_{i}"))
        nans = F.count_if(F.isnan(c)) if floating else F.lit(0).cast("bigint")
        aggs.append(nans.alias(f"nans_{i}"))
    wide = source.groupBy(FILE_MONTH).agg(*aggs)
    pairs = ", ".join(f"'{c}', nulls_{i}, nans_{i}" for i, c in enumerate(columns))
    return wide.selectExpr(
        f"'{source_name}' AS source_table",
        FILE_MONTH,
        f"stack({len(columns)}, {pairs}) AS (column_name, nulls, nans)",
    ).select(
        "source_table",
        FILE_MONTH,
        "column_name",
        F.col("nulls").cast("bigint").alias("nulls"),
        F.col("nans").cast("bigint").alias("nans"),
    )


def negative_values_profile(fact: DataFrame) -> DataFrame:
    """Per trip period: implausible values that reach the summaries unfiltered."""
    return fact.groupBy("trip_period").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(DROPOFF) < F.col(PICKUP)).alias("negative_duration"),
        F.count_if(F.col(DROPOFF) == F.col(PICKUP)).alias("zero_duration"),
        F.count_if(F.col(DROPOFF).isNull()).alias("null_dropoff"),
        F.count_if(F.col("fare_amount") < 0).alias("negative_fare"),
        F.count_if(F.col("passenger_count") == 0).alias("zero_passenger"),
        F.count_if(F.col("passenger_count").isNull()).alias("null_passenger"),
    )


def delivery_profile(source: DataFrame, first_run: str, last_run: str) -> DataFrame:
    """Per file delivery: rows, rows inside its own month's run windows, and
    whether it is the month's first delivery (else a re-publication)."""
    d = run_date_of(PICKUP)
    in_own = (
        d.between(F.lit(first_run).cast("date"), F.lit(last_run).cast("date"))
        & (month_key(d) == F.col(FILE_MONTH))
    )
    per_delivery = source.groupBy(FILE_MONTH, DELIVERED_AT).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(in_own).alias("in_month_windows")
    )
    first = F.min(DELIVERED_AT).over(Window.partitionBy(FILE_MONTH))
    return per_delivery.withColumn("first_delivery", F.col(DELIVERED_AT) == first)


def period_reconciliation(fact: DataFrame) -> DataFrame:
    """Rows per month by file month against rows per month by pickup month."""
    by_file = fact.groupBy(F.col("trip_period").alias("month")).agg(F.count(F.lit(1)).alias("by_file_month"))
    by_pickup = (
        fact.where(F.col(PICKUP).isNotNull())
        .groupBy(month_key(PICKUP).alias("month"))
        .agg(F.count(F.lit(1)).alias("by_pickup_month"))
    )
    return (
        by_file.join(by_pickup, "month", "full")
        .select(
            "month",
            F.coalesce("by_file_month", F.lit(0)).cast("bigint").alias("by_file_month"),
            F.coalesce("by_pickup_month", F.lit(0)).cast("bigint").alias("by_pickup_month"),
        )
        .withColumn("difference", F.col("by_file_month") - F.col("by_pickup_month"))
    )


def duration_quantiles(fact: DataFrame, grain: str = DAILY, accuracy: int = 10_000) -> DataFrame:
    """Per period: exact count of non-NULL trip minutes and approximate
    median, 90th and 99th percentiles (rank error at most 1/accuracy)."""
    minutes = (
        F.timestamp_diff("MICROSECOND", F.col(PICKUP), F.col(DROPOFF)) / F.lit(60_000_000.0)
    )
    q = F.percentile_approx(minutes, [0.5, 0.9, 0.99], accuracy)
    return fact.groupBy(period_key(grain).alias("date")).agg(
        F.count(minutes).alias("n_durations"), q.alias("_q")
    ).select(
        "date",
        "n_durations",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def fare_quartiles(fact: DataFrame, grain: str = MONTHLY, accuracy: int = 10_000) -> DataFrame:
    """Per period: exact count of non-NULL fares and approximate quartiles,
    each a fare present in the data."""
    q = F.percentile_approx(F.col("fare_amount"), [0.25, 0.5, 0.75], accuracy)
    return fact.groupBy(period_key(grain).alias("trip_period")).agg(
        F.count("fare_amount").alias("n_fares"), q.alias("_q")
    ).select(
        "trip_period",
        "n_fares",
        F.col("_q")[0].alias("p25"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p75"),
    )


def distinct_pickup_zones(fact: DataFrame, grain: str = DAILY, rsd: float = 0.01) -> DataFrame:
    """Per period: exact trips and an HyperLogLog++ estimate of distinct
    non-NULL pickup zones."""
    return fact.groupBy(period_key(grain).alias("date")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.approx_count_distinct("pu_location_id", rsd).cast("bigint").alias("zones"),
    )



def file_month_drift(rows: DataFrame) -> DataFrame:
    """How far each numeric column of a month's file differs from the month before it.

    ``distance`` is the largest gap between the two months' cumulative shares of non-NULL
    values (Kolmogorov-Smirnov), NULL if either has none.  Trips are first counted by value,
    all columns in one scan, so later steps handle distinct values only.  A month is compared
    with the latest earlier one that has rows.
    """
    numeric = [name for name in FACT_COLUMNS if name in INT_COLUMNS | DOUBLE_COLUMNS]
    cells = [F.struct(F.lit(name).alias("column_name"), F.col(name).cast("double").alias("value")) for name in numeric]
    counts = rows.select("trip_period", F.inline(F.array(*cells)))
    counts = counts.groupBy("trip_period", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))

    # One row per month.
    in_order = Window.orderBy("month")
    months = rows.select(F.col("trip_period").alias("month")).distinct()
    months = months.select("month", F.lag("month").over(in_order).alias("before"), F.lead("month").over(in_order).alias("after"))

    def side(month: str, previous: str, now: Column, before: Column) -> Column:
        names = F.col(month).alias("trip_period"), F.col(previous).alias("previous_period")
        return F.struct(*names, now.alias("now"), before.alias("before"))

    # Every count serves its own month and the one that follows.
    sides = F.array(side("month", "before", F.col("n"), F.lit(0)), side("after", "month", F.lit(0), F.col("n")))
    both = counts.join(F.broadcast(months), F.col("trip_period") == F.col("month")).select("column_name", "value", F.inline(sides))
    key = ["trip_period", "column_name", "previous_period"]
    both = both.where("trip_period is not null and previous_period is not null")
    both = both.groupBy(*key, "value").agg(F.sum("now").alias("now"), F.sum("before").alias("before"))

    column = Window.partitionBy(*key)
    up_to = column.orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def share_up_to(count: str) -> Column:
        known = F.when(F.col("value").isNotNull(), F.col(count)).otherwise(0)
        return F.try_divide(F.sum(known).over(up_to), F.sum(known).over(column))

    def null_share(count: str) -> Column:
        return F.sum(F.when(F.col("value").isNull(), F.col(count)).otherwise(0)) / F.sum(count)

    apart = both.withColumn("apart", F.abs(share_up_to("now") - share_up_to("before"))).groupBy(*key)
    return apart.agg(
        null_share("now").alias("null_share"),
        null_share("before").alias("previous_null_share"),
        F.max("apart").alias("distance"),
    )
