"""Reading the corpus tables and landing intermediate ones where every executor finds them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from syllabus_lake.session import fresh_location


def corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def landed(df: DataFrame, name: str) -> DataFrame:
    """Write a table once below the shared checkpoint folder and read it back.

    This cuts the lineage: later steps reread files that survive lost
    executors, and see the true size of the table.
    """
    path = fresh_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_order() -> list[Column]:
    """Sort keys that give the rows of a written table in the order in which they were written.

    Spark numbers the files by task; the number is compared as such, as it may outgrow its five digits.
    """
    name = F.col("_metadata.file_name")
    return [F.regexp_extract(name, r"^part-(\d+)", 1).try_cast("long"), name, F.col("_metadata.row_index")]


def content_id(text: str = "text"):
    """128 bits of the text's SHA-256, which stand for the text in joins; a NULL text counts as empty."""
    return F.substring(F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256)), 1, 16)


def numbered(df: DataFrame, order: list, name: str = "index") -> DataFrame:
    """Add each row's position, from 0, in the order of the whole table.

    The table is sorted over many tasks and landed; only the row counts of its
    partitions are summed in one place.
    """
    place = landed(df.orderBy(*order).withColumn("_place", F.monotonically_increasing_id()), "sorted")
    part = F.shiftright("_place", 33)
    counts = place.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")
    starts = counts.select("_part", before.alias("_start"))
    within = F.col("_place") - F.shiftleft(F.col("_part"), 33)
    return place.withColumn("_part", part).join(F.broadcast(starts), "_part").withColumn(name, F.col("_start") + within).drop("_part", "_place", "_start")
