"""Releases: several tables that become current together, and their names in Spark's catalogue.

A run writes new versions of its tables first.  A release then lists where each
table lies, as one small table whose own refresh is the switch: readers see
either all of the run's tables or none, and a run that fails leaves the earlier release as it was.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from syllabus_lake.operators.sinks import current_version, write_refresh

_RELEASES = "releases"


def current_release(spark: SparkSession, root: str) -> dict[str, str]:
    """Where each released table under ``root`` lies, by name; empty before the first release."""
    listed = current_version(spark, os.path.join(root, _RELEASES))
    return {r.name: r.location for r in spark.read.parquet(listed).collect()} if listed else {}


def publish(spark: SparkSession, root: str, tables: dict[str, str]) -> None:
    """Make these table versions current at once; tables that are not named stay as they are."""
    rows = sorted((current_release(spark, root) | tables).items())
    write_refresh(spark.createDataFrame(rows, "name string, location string").coalesce(1), os.path.join(root, _RELEASES))


def released(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """A table of the current release, None if it has none of that name."""
    location = current_release(spark, root).get(name)
    return spark.read.parquet(location) if location else None


def register(spark: SparkSession, tables: dict[str, str]) -> None:
    """Give table versions names in the catalogue, such as ``dds.up``; a name that exists moves to its new version.

    Tables are external: the catalogue never owns their files.  Moving a name is one
    change of its location, so queries by name find the old rows or the new ones;
    only a table whose columns changed is registered anew.
    """
    for name, location in tables.items():
        schema, table = name.split(".")
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}`")
        quoted = f"`{schema}`.`{table}`"
        if spark.catalog.tableExists(name):
            if spark.table(name).schema == spark.read.parquet(location).schema:
                spark.sql(f"ALTER TABLE {quoted} SET LOCATION '{location}'")
                spark.catalog.refreshTable(name)
                continue
            spark.sql(f"DROP TABLE {quoted}")
        spark.catalog.createTable(name, path=location, source="parquet")
