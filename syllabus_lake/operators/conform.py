"""Fitting rows to a table's declared columns, types and text lengths."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform(df: DataFrame, schema: T.StructType, max_chars: dict[str, int] | None = None) -> DataFrame:
    """Select the declared columns by name, in declared order and types.

    Columns missing from ``df`` become typed NULLs; extra columns are dropped.
    Casts follow ANSI rules, so text that does not fit a numeric type is an
    error.  A value longer than its declared character limit raises an error
    naming the column, as a table insert into a bounded text column would.
    """
    limits = max_chars or {}
    present = set(df.columns)
    cols = []
    for field in schema:
        c = F.col(field.name).cast(field.dataType) if field.name in present else F.lit(None).cast(field.dataType)
        if field.name in limits:
            n = limits[field.name]
            c = F.when(
                F.char_length(c) > n,
                F.raise_error(F.lit(f"value too long for column {field.name} (limit {n} characters)")).cast(field.dataType),
            ).otherwise(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def stamp_load_time(df: DataFrame, column: str = "update_ts", load_ts=None) -> DataFrame:
    """Add the load time, one value for the whole load (default: the current local time, zone-less)."""
    value = F.localtimestamp() if load_ts is None else F.lit(load_ts).cast("timestamp_ntz")
    return df.withColumn(column, value)
