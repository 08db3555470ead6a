"""Ready-made jobs and reports over a folder of trip tables.

Each function takes a ``SparkSession`` and the folder holding the tables
``trip_records``, ``trip_records_alt`` (monthly source files, older and newer
layout) and ``loaded_trips`` (the fact table as it stood before these jobs),
and returns a ``DataFrame``.  Jobs that write keep their tables in a fresh
folder under the cluster's shared folder (``spark.checkpoint.dir``) and
return what they wrote, read back.
"""
