"""Keyed tables that take small changes without being written anew.

Such a table is its last version (see ``sinks``) and the change sets that were
written after it.  A change set holds every row of each key it names, so the last one
that names a key decides the key's rows.  Readers merge them.  When the change sets
have grown to a part of the table, the merged rows become its next version; over many
changes each row is then rewritten a few times, not once for every change.

One writer at a time may change a table.  Readers may come at any time.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syllabus_lake.operators.sinks import complete_folders, current_version, stored_bytes, write_refresh

_CHANGES = "changes-"
_WRITTEN = "_written"
# Change sets are merged into a new version when they hold this part of its bytes, or are so many.
PART = 0.25
MOST_SETS = 50


def change_sets(spark: SparkSession, target: str, version: str) -> list[str]:
    """The change sets that were written after a version of the table, oldest first."""
    since = version.rsplit("-", 1)[-1]
    return [f"{target}/{n}" for n in complete_folders(spark, target, _CHANGES) if n.removeprefix(_CHANGES) > since]


def read_merged(spark: SparkSession, target: str, keys: list[str]) -> DataFrame | None:
    """The table's current rows, None if there is no such table.  NULL is a key like any other."""
    version = current_version(spark, target)
    if version is None:
        return None
    table, sets = spark.read.parquet(version), change_sets(spark, target, version)
    if not sets:
        return table
    changed = spark.read.parquet(*sets)
    # Aggregated before the joins, so a key with very many rows is one row here.
    newest = changed.groupBy(*keys).agg(F.max(_WRITTEN).alias(_WRITTEN)).alias("newest")
    same = [F.col(f"rows.{k}").eqNullSafe(F.col(f"newest.{k}")) for k in keys]
    kept = table.alias("rows").join(newest, same, "left_anti")
    valid = changed.alias("rows").join(newest, [*same, F.col(f"rows.{_WRITTEN}") == F.col(f"newest.{_WRITTEN}")], "left_semi")
    return kept.unionByName(valid.drop(_WRITTEN))


def write_changes(rows: DataFrame, target: str, keys: list[str]) -> None:
    """Replace the table's rows of every key in ``rows`` by these; other rows stay.  The first rows make the table."""
    spark = rows.sparkSession
    version = current_version(spark, target)
    if version is None:
        write_refresh(rows, target)
        return
    if version == target:  # a plain table becomes its own first version
        version = write_refresh(spark.read.parquet(target), target, upsert=True)
    now = time.time_ns()
    rows.withColumn(_WRITTEN, F.lit(now)).write.parquet(f"{target}/{_CHANGES}{now:020d}")
    sets = change_sets(spark, target, version)
    if len(sets) >= MOST_SETS or sum(stored_bytes(spark, s) for s in sets) > PART * stored_bytes(spark, version):
        write_refresh(read_merged(spark, target, keys), target, upsert=True)
