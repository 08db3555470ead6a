"""Conform source trip rows to the fact layout.

A source row becomes a fact row by name, never by position: columns are found
ignoring case, five are renamed, the rest are lower-cased, ``file_month``
becomes ``trip_period`` and columns outside the fact layout are dropped.
Values are converted to the fact types the way the staging table declared
them: NaN is NULL, integer columns round half away from zero, and fares are
rounded to whole units unless ``round_fares=False``.  No row is filtered.

The whole conversion is one projection: it runs inside the scan stage and
never shuffles.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.functions.columns import nan_to_null, round_half_away
from tripflow.schema import FACT_FIELDS, FILE_MONTH, REQUIRED_SOURCE_COLUMNS, SOURCE_NAME_OF
from tripflow.sources.validate import resolve_columns

_FLOATING = (T.FloatType, T.DoubleType)


def _convert(col: Column, source_type: T.DataType, target: str, name: str, round_fares: bool) -> Column:
    floating = isinstance(source_type, _FLOATING)
    if target == "int":
        # Half away from zero, NaN as NULL (see round_half_away).
        value = round_half_away(col) if floating else col
        return value.cast("int")
    if target == "double":
        value = nan_to_null(col.cast("double")) if floating else col.cast("double")
        if name == "fare_amount" and round_fares:
            value = F.round(value, 0)
        return value
    if target == "timestamp_ntz":
        return col if isinstance(source_type, T.TimestampNTZType) else col.cast("timestamp_ntz")
    return col.cast(target)


def conform_trips(
    df: DataFrame,
    *,
    round_fares: bool = True,
    keep: tuple[str, ...] = (),
    source: str = "source",
) -> DataFrame:
    """Source rows as fact rows, 20 columns in fact order.

    ``keep`` names source columns to carry along after the fact columns
    (``delivered_at`` for delivery-aware jobs).  Raises
    ``MissingColumnsError`` if a required column is absent.
    """
    resolved = resolve_columns(df, REQUIRED_SOURCE_COLUMNS + list(keep), source)
    types = {f.name: f.dataType for f in df.schema.fields}
    exprs = []
    for name, target in FACT_FIELDS:
        if name == "trip_period":
            exprs.append(F.col(resolved[FILE_MONTH]).cast("string").alias(name))
            continue
        stored = resolved[SOURCE_NAME_OF.get(name, name)]
        converted = _convert(F.col(stored), types[stored], target, name, round_fares)
        exprs.append(converted.alias(name))
    exprs += [F.col(resolved[k]).alias(k) for k in keep]
    return df.select(*exprs)


def conform_sources(
    sources: dict[str, DataFrame], *, round_fares: bool = True, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Conform each source on its own, then union by name.

    Layouts differ in column names and types, so each is converted to the
    fact types before the union; the union itself is free (no shuffle).
    """
    frames = [
        conform_trips(df, round_fares=round_fares, keep=keep, source=name) for name, df in sources.items()
    ]
    return reduce(DataFrame.unionByName, frames)

