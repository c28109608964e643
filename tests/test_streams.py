"""Streams end equal to the batch result regardless of batching, late rows, repeats and restarts."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from syllabus_lake.plans.history import history_scd2
from syllabus_lake.plans.summaries import taught_triples
from syllabus_lake.sources.tables import RAW_SCHEMAS, read_table
from syllabus_lake.streaming.state_history import StateHistoryStream
from syllabus_lake.streaming.taught import TaughtDisciplinesStream
from tests.conftest import rows_of, same_multiset


def write_in_arrival_order(df, folder: str, order_col: str, parts: int) -> None:
    """Write ``df`` as ``parts`` files, each holding a later slice of arrival times."""
    ranked = df.withColumn("_slice", F.ntile(parts).over(Window.orderBy(order_col)))
    for i in range(1, parts + 1):
        ranked.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.parquet(os.path.join(folder, f"part{i:02d}"))


def test_state_history_stream_with_restart_matches_batch(spark, sf001, tmp_path):
    log = read_table(spark, sf001, "wp_status_log")
    source = str(tmp_path / "source")
    write_in_arrival_order(log, source, "received_at", 4)
    stream = StateHistoryStream(spark, str(tmp_path / "state"), buckets=8)
    # The first run drains the four files one per batch and stops; the second run restarts from the checkpoint.
    stream.start(source, max_files_per_trigger=1).awaitTermination()
    first = stream.table().count()
    # Deliver a repeat of the first slice again as a new file: repeated deliveries change nothing.
    log.limit(50).coalesce(1).write.parquet(os.path.join(source, "part99"))
    stream.start(source, max_files_per_trigger=1).awaitTermination()
    got = rows_of(stream.table().collect())
    want = rows_of(history_scd2(log).collect())
    assert first > 0
    assert same_multiset(got, want)


def test_late_capture_splits_a_version(spark, tmp_path):
    schema = RAW_SCHEMAS["wp_status_log"]
    t = [dt.datetime(2024, 1, d) for d in range(1, 6)]
    # Made-up captures of one discipline.
    early = [(1, "c", "EX", None, t[0], t[0]), (1, "c", "EX", None, t[2], t[2])]
    late = [(1, "c", "AC", "x", t[1], t[4])]
    source = str(tmp_path / "src")
    spark.createDataFrame(early, schema).coalesce(1).write.parquet(os.path.join(source, "a"))
    stream = StateHistoryStream(spark, str(tmp_path / "state"), buckets=2)
    stream.start(source).awaitTermination()
    assert stream.table().count() == 1
    spark.createDataFrame(late, schema).coalesce(1).write.parquet(os.path.join(source, "b"))
    stream.start(source).awaitTermination()
    got = sorted((r.status, r.valid_from, r.valid_to) for r in stream.table().collect())
    assert got == [("AC", t[1], t[2]), ("EX", t[0], t[1]), ("EX", t[2], None)]


def test_taught_stream_matches_batch_dedup(spark, sf001, tmp_path):
    rows = read_table(spark, sf001, "disc_by_year")
    source = str(tmp_path / "source")
    write_in_arrival_order(rows, source, "loaded_at", 3)
    stream = TaughtDisciplinesStream(spark, str(tmp_path / "taught"))
    stream.start(source, max_files_per_trigger=1).awaitTermination()
    stream.start(source).awaitTermination()
    got = stream.table()
    keys = taught_triples(rows)
    assert got.count() == keys.count()
    assert got.select("id", "academic_year", "wp_id").distinct().count() == got.count()
    latest = rows.groupBy("id", "academic_year").agg(F.max("loaded_at").alias("m"))
    assert got.join(latest, ["id", "academic_year"]).where(F.col("last_loaded_at") > F.col("m")).count() == 0
