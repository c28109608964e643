"""Writers for the two load modes, refresh and append, and the reader of refreshed tables.

A refreshed table is a folder of versions.  A refresh writes a new version beside
the others; it becomes current when Spark marks it as complete.  Readers keep
the version that they opened, and a failed write changes nothing for them.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

_VERSION = "version-"


def _hadoop_path(spark: SparkSession, path: str):
    """A path's Hadoop file system and its full form there, with scheme and authority."""
    jvm = spark.sparkContext._jvm
    raw = jvm.org.apache.hadoop.fs.Path(path)
    fs = raw.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(raw)


def complete_folders(spark: SparkSession, target: str, prefix: str) -> list[str]:
    """Names of the folders below ``target`` that start with ``prefix`` and that Spark marked as complete, in order."""
    fs, path = _hadoop_path(spark, target)
    names = sorted(s.getPath().getName() for s in fs.listStatus(path))
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return [n for n in names if n.startswith(prefix) and fs.exists(marker(f"{path.toString()}/{n}/_SUCCESS"))]


def stored_bytes(spark: SparkSession, path: str) -> int:
    """The size of all files below a path."""
    fs, full = _hadoop_path(spark, path)
    return fs.getContentSummary(full).getLength()


def current_version(spark: SparkSession, target: str) -> str | None:
    """Where the current rows of a table lie: its last complete version, or the folder of a plain table.

    None if there is no such table, or no version of it is complete.
    """
    fs, path = _hadoop_path(spark, target)
    if not fs.exists(path):
        return None
    done = complete_folders(spark, target, _VERSION)
    if done:
        return f"{target}/{done[-1]}"
    names = [s.getPath().getName() for s in fs.listStatus(path)]
    return None if not names or any(n.startswith(_VERSION) for n in names) else target


def refuses_own_input(df: DataFrame, target: str) -> None:
    """Raise when ``target`` holds files that the DataFrame reads."""
    spark = df.sparkSession
    root = _hadoop_path(spark, target)[1].toString()
    for f in df.inputFiles():
        source = _hadoop_path(spark, f)[1].toString()
        if source == root or source.startswith(f"{root}/"):
            raise ValueError(f"refusing to refresh {target}: it holds input files of the DataFrame")


def write_refresh(df: DataFrame, target: str, upsert: bool = False) -> str:
    """Make ``df`` the table's new current version and return where it lies.

    Only an upsert may read the table that it refreshes.
    """
    if not upsert:
        refuses_own_input(df, target)
    path = f"{target}/{_VERSION}{time.time_ns():020d}"
    df.write.parquet(path)
    return path


def write_append(df: DataFrame, target: str) -> str:
    """Add rows to the table at ``target`` without clearing it; a rerun adds them again."""
    df.write.mode("append").parquet(target)
    return target
