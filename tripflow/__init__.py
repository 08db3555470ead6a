"""tripflow: load, deduplicate and summarise monthly trip files with Spark.

The pipeline reads monthly Parquet trip files, conforms their rows to a fixed
20-column fact layout, routes each row to the 23:00-to-23:00 window of its
daily run, appends each window to a fact table once (guarded, idempotent,
resumable) and maintains daily and monthly trip summaries.  Everything runs
as Spark DataFrame plans; see the README for the module map.
"""

__version__ = "0.1.0"
