"""Upserts over immutable tables.

Parquet tables cannot be updated in place, so an upsert returns the new table
as a DataFrame; the caller writes it to a fresh location (see ``sinks``).
Latest-per-key selection uses a hash aggregate with ``max_by`` instead of a
sorted window: it pre-aggregates on the map side, so a key holding a large
share of the rows is reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order: list[Column | str]) -> DataFrame:
    """One row per non-NULL key: the row that is last in ``order``; NULL-key rows pass through, repeats included.

    A row without a key is grouped by its own values, so one pass over the input
    serves both kinds and a rerun of a lost task groups alike.
    """
    row = F.struct(*df.columns)
    rank = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    keyless = F.col(key).isNull()
    picked = df.groupBy(key, F.when(keyless, row).alias("_self")).agg(F.max_by(row, rank).alias("_row"), F.count("*").alias("_n"))
    copies = F.when(keyless, F.col("_n")).otherwise(1).cast("int")
    return picked.select(F.explode(F.array_repeat("_row", copies)).alias("_row")).select("_row.*")


def upsert_rows(current: DataFrame | None, incoming: DataFrame, key: str) -> DataFrame:
    """Incoming rows (one per key) replace current rows with the same key; other current rows stay.

    Every column of a matched row is replaced, NULLs included.  NULL keys never
    conflict: such rows from both sides are kept.
    """
    if current is None:
        return incoming
    incoming = incoming.select(*current.columns)
    keys = incoming.where(F.col(key).isNotNull()).select(key)
    kept = current.join(keys, key, "left_anti")
    return kept.unionByName(incoming)


def upsert_dimension(
    current: DataFrame | None,
    incoming: DataFrame,
    key: str,
    order: list[Column],
    id_col: str = "id",
) -> DataFrame:
    """Upsert rows of a small dimension on ``key`` and give new rows stable integer ids.

    Existing rows keep their id and take the incoming values; new rows are
    numbered after the current maximum id in ``order``.  NULL keys never
    conflict.  Numbering uses one global window, which is only meant for
    dimensions whose row count is bounded by their key domain (a handful of
    labels, levels or directions).
    """
    value_cols = [c for c in incoming.columns if c != id_col]
    if current is None:
        numbered = incoming.withColumn(id_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
        return numbered.select(id_col, *value_cols)
    current = current.select(id_col, *value_cols)
    matched_keys = current.where(F.col(key).isNotNull()).select(key, id_col)
    updated = incoming.where(F.col(key).isNotNull()).join(matched_keys, key, "inner").select(id_col, *value_cols)
    untouched = current.join(incoming.where(F.col(key).isNotNull()).select(key), key, "left_anti").select(
        id_col, *value_cols
    )
    fresh = incoming.join(matched_keys.select(key), key, "left_anti")
    base = current.agg(F.coalesce(F.max(id_col), F.lit(0)).alias("m"))
    numbered = fresh.withColumn(
        id_col, (F.row_number().over(Window.orderBy(*order)) + base.scalar()).cast("int")
    ).select(id_col, *value_cols)
    return untouched.unionByName(updated).unionByName(numbered)
