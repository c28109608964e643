"""Row history (slowly changing dimension, type 2) from timestamped captures.

Versions need each capture's neighbours within its key.  A window over a whole key
would sort a key with a large share of all captures in one task.  So timelines are
cut into calendar periods: windows run per key and period, and the rows at the
edges take their neighbour from a table with one row per key and period.  The
result does not depend on the length of the periods.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MONTHS = 3


def _neighbour(df: DataFrame, key: str, ts: str, value: Column, months: int, back: bool) -> DataFrame:
    """Add ``_near``: a struct with the value of the row before or after in (key, ts) order, NULL if there is none."""
    placed = df.withColumn("_value", F.struct(value.alias("v"))).withColumn(
        "_period", F.floor((F.year(ts) * 12 + F.month(ts)) / months)
    )
    step, edge = (F.lag, F.max_by) if back else (F.lead, F.min_by)
    inner = placed.withColumn("_near", step("_value").over(Window.partitionBy(key, "_period").orderBy(ts)))
    edges = placed.groupBy(key, "_period").agg(edge("_value", F.col(ts)).alias("_edge"))
    carried = edges.select(key, "_period", step("_edge").over(Window.partitionBy(key).orderBy("_period")).alias("_carry"))
    return inner.join(carried, [key, "_period"], "left").withColumn("_near", F.coalesce("_near", "_carry")).drop(
        "_carry", "_period", "_value"
    )


def previous(df: DataFrame, key: str, ts: str, value: Column, months: int = MONTHS) -> DataFrame:
    """Add ``_prev``: ``value`` of the row before in (key, ts) order, and ``_first`` for a key's first row."""
    near = _neighbour(df, key, ts, value, months, back=True)
    return near.withColumn("_prev", F.col("_near.v")).withColumn("_first", F.col("_near").isNull()).drop("_near")


def following(df: DataFrame, key: str, ts: str, value: Column, months: int = MONTHS) -> DataFrame:
    """Add ``_next``: ``value`` of the row after in (key, ts) order, and ``_last`` for a key's last row."""
    near = _neighbour(df, key, ts, value, months, back=False)
    return near.withColumn("_next", F.col("_near.v")).withColumn("_last", F.col("_near").isNull()).drop("_near")


def versions(captures: DataFrame, key: str, tracked: list[str], ts: str, months: int = MONTHS) -> DataFrame:
    """Turn captures (one per key and instant) into versions with validity intervals.

    A version starts at a key's first capture and at every capture whose
    tracked values differ from the previous capture (NULL equals NULL).
    ``valid_from`` is that instant, ``valid_to`` the next version's start (NULL
    for the last) and ``is_current`` marks the open version.  Intervals are
    half-open, ``[valid_from, valid_to)``, and leave no gaps.
    """
    with_prev = previous(captures, key, ts, F.struct(*tracked), months)
    changed = F.col("_first")
    for c in tracked:
        changed = changed | ~F.col(c).eqNullSafe(F.col("_prev")[c])
    starts = with_prev.where(changed).select(key, *tracked, F.col(ts).alias("valid_from"))
    bounded = _neighbour(starts, key, "valid_from", F.col("valid_from"), months, back=False)
    return bounded.select(key, *tracked, "valid_from", F.col("_near.v").alias("valid_to")).withColumn(
        "is_current", F.col("valid_to").isNull()
    )


def valid_at(history: DataFrame, instant: Column) -> Column:
    """True for the version that is valid at ``instant``."""
    return (F.col("valid_from") <= instant) & (F.col("valid_to").isNull() | (instant < F.col("valid_to")))
