"""Session settings and the shared work folder.

Jobs that write keep their tables under the folder the cluster names in
``spark.checkpoint.dir``: a shared file system every executor can reach, as
opposed to a machine-local temporary folder.  The setting is read from the
session and never overridden here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder, from ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that write need a shared folder")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the shared root for one job's tables."""
    return f"{shared_root(spark)}/tripflow/{label}-{uuid.uuid4().hex[:12]}"


def few_rows(spark: SparkSession, records: list[tuple], schema: str) -> DataFrame:
    """A frame of a few records in one part: by default each core gets one, and each part starts Python."""
    return spark.createDataFrame(spark.sparkContext.parallelize(records, 1), schema)
