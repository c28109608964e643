"""Discipline state history maintained from a stream of captures."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from syllabus_lake.operators.changes import read_merged, write_changes
from syllabus_lake.plans.history import history_scd2
from syllabus_lake.sources.tables import RAW_SCHEMAS
from syllabus_lake.streaming.buckets import BUCKET, bucket_of, landed_in, touched


class StateHistoryStream:
    """Keeps ``<root>/history`` equal to the batch history of every capture received so far.

    ``<root>/captures`` holds the received captures partitioned by key bucket;
    each batch recomputes and writes the versions of its own disciplines only.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 64):
        self.spark = spark
        self.root = root
        self.buckets = buckets
        self.captures = os.path.join(root, "captures")
        self.history = os.path.join(root, "history")
        self.checkpoint = os.path.join(root, "_checkpoint")

    def merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        # The batch is read several times below; keep it for the handler's duration only.
        tagged = batch.withColumn(BUCKET, bucket_of("wp_id", buckets=self.buckets)).persist()
        try:
            if tagged.isEmpty():
                return
            tagged.write.mode("append").partitionBy(BUCKET).parquet(self.captures)
            landed = self.spark.read.parquet(self.captures)
            received = landed_in(landed, touched(tagged)).alias("all")
            arrived = tagged.select("wp_id").distinct().alias("new")
            affected = received.join(arrived, F.col("all.wp_id").eqNullSafe(F.col("new.wp_id")), "left_semi")
            write_changes(history_scd2(affected.drop(BUCKET)), self.history, ["wp_id"])
        finally:
            tagged.unpersist()

    def start(self, source: str, max_files_per_trigger: int | None = None,
              available_now: bool = True) -> StreamingQuery:
        reader = (
            self.spark.readStream.schema(RAW_SCHEMAS["wp_status_log"])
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
        """The maintained table; empty while no capture has arrived."""
        history = read_merged(self.spark, self.history, ["wp_id"])
        return history_scd2(self.spark.createDataFrame([], RAW_SCHEMAS["wp_status_log"])) if history is None else history
