"""Every way to refresh the summaries ends with the same rows."""

import pytest

from tests.conftest import data_dir
from tripflow.operators import rollups
from tripflow.queries import summaries
from tripflow.queries.tables import existing_fact


def rounded(frame):
    """Rows as text; sums taken in another order may differ in the last digits."""
    columns = sorted(frame.columns)
    rows = frame.select(*columns).collect()
    return sorted(str([f"{value:.6f}" if isinstance(value, float) else value for value in row]) for row in rows)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_refreshed_merged_and_joined_summaries_agree(spark, tables):
    folder = data_dir(tables)
    fact = existing_fact(spark, folder)
    assert rounded(summaries.refresh_daily_trips(spark, folder)) == rounded(rollups.daily(fact))
    assert rounded(summaries.refresh_monthly_trips(spark, folder)) == rounded(rollups.monthly(fact))
    daily = rounded(summaries.daily_trips_after_backfill(spark, folder))
    assert rounded(summaries.metrics_with_top_payment(spark, folder)) == daily
    assert rounded(summaries.daily_summary_merge(spark, folder)) == daily
    assert rounded(summaries.monthly_summary_merge(spark, folder)) == rounded(
        summaries.monthly_trips_after_backfill(spark, folder)
    )
