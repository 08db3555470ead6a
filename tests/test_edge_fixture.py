"""The pipeline on hand-made edge rows reproduces hand-computed summaries."""

import datetime as dt
import math

from tests.edge_rows import EXPECTED_DAILY, EXPECTED_MONTHLY, edge_source
from tripflow.operators import rollups
from tripflow.operators.conform import conform_trips
from tripflow.plans.load import plan_appends

FIRST, LAST = dt.date(2021, 1, 1), dt.date(2021, 2, 1)


def _rows(df):
    out = []
    for r in df.collect():
        out.append(tuple(str(v) if isinstance(v, dt.date) else v for v in r))
    return out


def _same(got, expected):
    assert len(got) == len(expected), (got, expected)
    for g, e in zip(got, expected):
        for a, b in zip(g, e):
            if b is None:
                assert a is None, (g, e)
            elif isinstance(b, float) or isinstance(a, float):
                assert math.isclose(a, b, abs_tol=1e-6), (g, e)
            else:
                assert a == b, (g, e)


def test_fact_rows_and_summaries(spark):
    fact = plan_appends(conform_trips(edge_source(spark)), FIRST, LAST, set())
    assert fact.count() == 8
    _same(_rows(rollups.daily(fact)), EXPECTED_DAILY)
    _same(_rows(rollups.monthly(fact)), EXPECTED_MONTHLY)


def test_join_form_equals_one_scan_form(spark):
    fact = plan_appends(conform_trips(edge_source(spark)), FIRST, LAST, set())
    joined = rollups.sort_summary(
        rollups.attach_most_frequent(rollups.period_metrics(fact, "daily"), rollups.most_frequent(fact, "daily"))
    )
    _same(_rows(joined), EXPECTED_DAILY)


def test_exact_fares_keep_the_cents_copy(spark):
    fact = plan_appends(conform_trips(edge_source(spark), round_fares=False), FIRST, LAST, set())
    assert fact.count() == 9


def test_adjacent_files_load_the_month_boundary_row(spark):
    fact = plan_appends(conform_trips(edge_source(spark)), FIRST, LAST, set(), adjacent_files=True)
    assert fact.count() == 9


def test_results_ignore_the_session_time_zone(spark):
    fact = plan_appends(conform_trips(edge_source(spark)), FIRST, LAST, set())
    before = _rows(rollups.daily(fact))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        after = _rows(rollups.daily(plan_appends(conform_trips(edge_source(spark)), FIRST, LAST, set())))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    _same(after, before)
