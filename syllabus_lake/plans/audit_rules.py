"""Set rules shared by audits and work lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def not_in(rows: DataFrame, col: str, keys: DataFrame, key_col: str) -> DataFrame:
    """Rows whose ``col`` is NOT IN the ``key_col`` values, with SQL's three-valued logic.

    A NULL among the keys empties the result; a NULL ``col`` survives only an
    empty key set.  The key set is joined with a shuffle-capable anti join, not
    broadcast, so it may be as large as the data.
    """
    stats = keys.agg(
        F.struct(
            F.coalesce(F.max(F.col(key_col).isNull().cast("int")), F.lit(0)).alias("has_null"),
            F.count("*").alias("n"),
        ).alias("s")
    ).scalar()
    has_null, n = stats["has_null"], stats["n"]
    non_null = keys.where(F.col(key_col).isNotNull()).select(F.col(key_col).alias("_k")).distinct()
    survivors = rows.join(non_null, rows[col] == non_null._k, "left_anti")
    return survivors.where((has_null == 0) & (F.col(col).isNotNull() | (n == 0)))
