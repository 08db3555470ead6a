"""Check a source layout against the required columns before any load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.errors import MissingColumnsError
from tripflow.schema import REQUIRED_SOURCE_COLUMNS


def resolve_columns(
    df: DataFrame, required: list[str] = REQUIRED_SOURCE_COLUMNS, source: str = "source"
) -> dict[str, str]:
    """Map each required name to the column that carries it, ignoring case.

    Raises ``MissingColumnsError`` naming every absent column.  An explicit
    read schema would fill a missing column with NULLs, so the check runs on
    the file's own schema.
    """
    stored = {}
    for name in df.columns:
        stored.setdefault(name.lower(), name)
    missing = [r for r in required if r.lower() not in stored]
    if missing:
        raise MissingColumnsError(source, missing)
    return {r: stored[r.lower()] for r in required}


def source_schema_report(
    spark: SparkSession, sources: dict[str, DataFrame], required: list[str] = REQUIRED_SOURCE_COLUMNS
) -> DataFrame:
    """One row per source and required column: the name and type found, and
    ``ok`` or ``missing``.  Built from schemas only; reads no data."""
    rows = []
    for source, df in sources.items():
        found = {}
        for field in df.schema.fields:
            found.setdefault(field.name.lower(), field)
        for name in required:
            field = found.get(name.lower())
            rows.append(
                (
                    source,
                    name,
                    field.name if field else None,
                    field.dataType.simpleString() if field else None,
                    "ok" if field else "missing",
                )
            )
    return spark.createDataFrame(
        rows,
        "source_table string, required_column string, found_name string, found_type string, status string",
    )
