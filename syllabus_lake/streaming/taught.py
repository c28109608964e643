"""Deduplicated table of disciplines taught per plan record and year, maintained from a stream."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from syllabus_lake.functions import json as J
from syllabus_lake.operators.changes import read_merged, write_changes
from syllabus_lake.sources.tables import RAW_SCHEMAS

KEY = ["id", "academic_year", "wp_id"]
COLUMNS = ["id", "academic_year", "wp_id", "ap_isu_id", "title", "discipline_code", "last_loaded_at"]
_TABLE = (
    "id long, academic_year string, wp_id long, ap_isu_id long, title string, discipline_code string, last_loaded_at timestamp_ntz"
)


def best_rows(rows: DataFrame) -> DataFrame:
    """Per key, the row with the greatest load time, then the greatest title, then code."""
    picked = rows.groupBy(*KEY).agg(
        F.max(F.struct(F.col("last_loaded_at"), "title", "discipline_code", "ap_isu_id")).alias("b")
    )
    return picked.select(*KEY, "b.ap_isu_id", "b.title", "b.discipline_code", "b.last_loaded_at")


class TaughtDisciplinesStream:
    """Upserts taught-discipline rows into ``<root>/table``; bad JSON goes to ``<root>/quarantine``.

    The best row of a key is the best of those in the table and in the batch, so
    each batch compares and writes the keys that it brings and no others.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.target = os.path.join(root, "table")
        self.quarantine = os.path.join(root, "quarantine")
        self.checkpoint = os.path.join(root, "_checkpoint")

    def merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        # The checked batch feeds both the quarantine and the winners; keep it for the handler's duration only.
        checked = batch.withColumn("_ok", J.is_json_object("work_programs")).persist()
        try:
            self._merge_checked(checked, batch_id)
        finally:
            checked.unpersist()

    def _merge_checked(self, checked: DataFrame, batch_id: int) -> None:
        checked.where(~F.col("_ok")).select(
            "id", "academic_year", "loaded_at", F.lit("work_programs").alias("reason")
        ).write.mode("overwrite").parquet(f"{self.quarantine}/batch_id={batch_id}")  # a batch that is run again replaces its rows
        parsed = checked.where("_ok").select(
            "id", "academic_year", "ap_isu_id", "title",
            F.from_json("work_programs", J.TAUGHT_DISCIPLINE).alias("w"),
            F.col("loaded_at").alias("last_loaded_at"),
        ).select(
            "id", "academic_year", J.to_id("w.id").alias("wp_id"), "ap_isu_id", "title",
            F.col("w.discipline_code").alias("discipline_code"), "last_loaded_at",
        )
        winners = best_rows(parsed).select(*COLUMNS)
        if winners.isEmpty():
            return
        table = read_merged(self.spark, self.target, KEY)
        if table is not None:
            same = [F.col(f"old.{k}").eqNullSafe(F.col(f"new.{k}")) for k in KEY]
            winners = best_rows(winners.unionByName(table.alias("old").join(winners.alias("new"), same, "left_semi"))).select(*COLUMNS)
        write_changes(winners, self.target, KEY)

    def start(self, source: str, max_files_per_trigger: int | None = None,
              available_now: bool = True) -> StreamingQuery:
        reader = (
            self.spark.readStream.schema(RAW_SCHEMAS["disc_by_year"])
            .option("recursiveFileLookup", "true")
        )
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        writer = (
            reader.parquet(source).writeStream.foreachBatch(self.merge_batch)
            .option("checkpointLocation", self.checkpoint)
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def table(self) -> DataFrame:
        """The maintained table; empty while no valid row has arrived."""
        table = read_merged(self.spark, self.target, KEY)
        return self.spark.createDataFrame([], _TABLE) if table is None else table
