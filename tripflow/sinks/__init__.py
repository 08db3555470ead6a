"""Tables the pipeline writes: the fact table, the summaries, staging, JDBC."""

from tripflow.sinks import jdbc

from tripflow.sinks.fact import FactTable
from tripflow.sinks.summary import SummaryStore

__all__ = ["FactTable", "SummaryStore", "jdbc"]
