"""Approximate quantiles and distinct counts stay within their stated error."""

import math

from tests.conftest import data_dir
from tripflow.queries import profiles, tables


def test_duration_quantiles_are_within_one_percent_in_rank(spark):
    tables_dir = data_dir("sf0.01")
    approx = {r["date"]: r for r in profiles.approx_duration_quantiles_daily(spark, tables_dir).collect()}
    fact = tables.fact_after_backfill(spark, tables_dir)
    exact = (
        fact.selectExpr(
            "CAST(tpep_pickup_datetime AS DATE) AS date",
            "timestampdiff(MICROSECOND, tpep_pickup_datetime, tpep_dropoff_datetime) / 6e7 AS m",
        )
        .where("m IS NOT NULL")
        .groupBy("date")
        .agg({"m": "collect_list"})
        .collect()
    )
    assert exact
    for row in exact:
        values = sorted(row[1])
        n = len(values)
        got = approx[row["date"]]
        assert got["n_durations"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = values.index(got[name])
            hi = n - 1 - values[::-1].index(got[name])
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (row["date"], name)


def test_distinct_zones_are_close_to_exact(spark):
    tables_dir = data_dir("sf0.01")
    approx = {r["date"]: r for r in profiles.approx_distinct_pickup_zones_daily(spark, tables_dir).collect()}
    fact = tables.fact_after_backfill(spark, tables_dir)
    exact = {
        r[0]: r[1]
        for r in fact.selectExpr("CAST(tpep_pickup_datetime AS DATE) AS d", "pu_location_id")
        .distinct()
        .where("pu_location_id IS NOT NULL")
        .groupBy("d")
        .count()
        .collect()
    }
    close = sum(1 for d, n in exact.items() if math.isclose(approx[d]["zones"], n, rel_tol=0.05))
    assert close >= 0.95 * len(exact)
    assert all(approx[d]["zones"] >= 1 for d in exact)
