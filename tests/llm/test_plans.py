"""Physical plans of the corpus operators."""

from pyspark.sql import functions as F

from tripflow.llm.common import class_sample


def test_rows_are_sampled_by_class_without_moving_texts(spark):
    rows = spark.createDataFrame([(1, "a text", "en")], "doc_id long, text string, lang string")
    plan = class_sample(rows, "lang", F.col("doc_id"), 10)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan
    assert all("text" not in line for line in plan.splitlines() if "hashpartitioning" in line)
