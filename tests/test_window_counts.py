"""Trips per window, counted as files land."""

import datetime as dt

from pyspark.sql.streaming import StreamingQueryListener

from tripflow.schema import PICKUP
from tripflow.session import new_work_dir
from tripflow.streaming.deliveries import stream_window_counts


class Runs(StreamingQueryListener):
    def __init__(self):
        self.ids = []

    def onQueryStarted(self, event):
        self.ids.append(str(event.runId))

    def onQueryProgress(self, event):
        pass

    def onQueryIdle(self, event):
        pass

    def onQueryTerminated(self, event):
        pass


def test_counts_keep_the_tasks_of_their_aggregation(spark):
    root = new_work_dir(spark, "window-counts")
    # Made up for the test: pickups around the start of a window.
    pickups = [(dt.datetime(2021, 3, 1, 22, 59),), (dt.datetime(2021, 3, 1, 23),), (dt.datetime(2021, 3, 2, 5),), (None,)]
    spark.createDataFrame(pickups, f"{PICKUP} timestamp_ntz").coalesce(1).write.parquet(f"{root}/landing")
    runs = Runs()
    spark.streams.addListener(runs)
    try:
        stream_window_counts(spark, {"trips": f"{root}/landing"}, f"{root}/counts", f"{root}/checkpoint")
    finally:
        spark.streams.removeListener(runs)
    counts = {row.window_start: row.n for row in spark.read.parquet(f"{root}/counts").collect()}
    assert counts == {dt.datetime(2021, 2, 28, 23): 1, dt.datetime(2021, 3, 1, 23): 2}
    tracker = spark.sparkContext.statusTracker()
    jobs = [tracker.getJobInfo(job) for run in runs.ids for job in tracker.getJobIdsForGroup(run)]
    tasks = {tracker.getStageInfo(stage).numTasks for job in jobs for stage in job.stageIds if tracker.getStageInfo(stage)}
    assert int(spark.conf.get("spark.sql.shuffle.partitions")) in tasks
