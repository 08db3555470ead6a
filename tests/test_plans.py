"""Physical plans: pushdown, pruning, single scans, no Python UDFs."""

import datetime as dt

from tests.conftest import data_dir
from tripflow.operators import rollups
from tripflow.operators.windows import route_rows
from tripflow.queries import loading, tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_routing_pushes_the_month_filter_and_prunes_columns(spark):
    rows = tables.conformed(spark, data_dir("sf0.001"))
    plan = _plan(route_rows(rows, dt.date(2021, 3, 1), dt.date(2021, 3, 31)).select("fare_amount"))
    pushed = plan.split("PushedFilters: [")[1].split("]")[0]
    assert "file_month,2021-03" in pushed
    assert "Exchange" not in plan
    assert "ReadSchema: struct<tpep_pickup_datetime:timestamp_ntz,fare_amount:double,file_month:string>" in plan


def test_a_summary_reads_the_fact_table_once(spark):
    fact = tables.existing_fact(spark, data_dir("sf0.001"))
    plan = _plan(rollups.summarize(fact, "daily"))
    assert plan.count("FileScan parquet") == 1


def test_loading_reports_read_each_source_once(spark):
    for report in (loading.window_coverage, loading.late_rows_ignored):
        plan = _plan(report(spark, data_dir("sf0.001")))
        assert plan.count("trip_records.parquet") == plan.count("trip_records_alt.parquet") == 1


def test_no_python_udf_in_the_year_summary(spark):
    fact = tables.fact_after_backfill(spark, data_dir("sf0.001"))
    plan = _plan(rollups.daily(fact))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan
