"""Readers of monthly trip files and of the tables the pipeline keeps."""

from tripflow.sources.trips import (
    read_month_files,
    read_trip_table,
    require_months,
)
from tripflow.sources.validate import resolve_columns, source_schema_report

__all__ = [
    "read_month_files",
    "read_trip_table",
    "require_months",
    "resolve_columns",
    "source_schema_report",
]
