"""Which late rows are new, compared in every column."""

from tripflow.operators.dedup import without_known


def test_rows_are_compared_like_values_and_not_sorted(spark, capsys):
    # Made up for the test: rows that differ only in where a NULL stands, or in the sign of zero.
    schema = "vendor_id int, passenger_count int, extra double, mta_tax double, store_and_fwd_flag string"
    known = spark.createDataFrame([(1, None, 0.0, None, "N"), (None,) * 5, (2, 2, 1.5, 1.5, "")], schema)
    rows = [(None, 1, 0.0, None, "N"), (1, None, -0.0, None, "N"), (1, None, None, 0.0, "N"), (None,) * 5, (2, 2, 1.5, 1.5, None)]
    late = spark.createDataFrame(rows + rows, schema)
    new = without_known(late, known)
    found = new.collect()
    assert sorted(map(str, found)) == sorted(map(str, late.subtract(known).collect()))
    assert len(found) == 3
    new.explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "Sort" not in plan
