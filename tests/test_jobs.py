"""Scheduled jobs: appends add rows on every run, refreshes and upserts are repeatable."""

from __future__ import annotations

from syllabus_lake import runs
from syllabus_lake.operators.sinks import current_version
from syllabus_lake.plans import jobs, staging
from syllabus_lake.plans.indicators import plan_workload_by_level
from syllabus_lake.sources.tables import RAW_SCHEMAS, RawTables
from tests.conftest import rows_of, same_multiset


def test_taught_year_append_doubles_on_rerun(spark, sf001, tmp_path):
    raw = RawTables(spark, sf001)
    target = str(tmp_path / "stg_disc_by_year")
    jobs.append_taught_year(spark, raw, target)
    once = spark.read.parquet(target).count()
    jobs.append_taught_year(spark, raw, target)
    assert once > 0 and spark.read.parquet(target).count() == 2 * once


def test_history_refresh_is_repeatable(spark, sf001, tmp_path):
    raw = RawTables(spark, sf001)
    first = {r.table_name: r.rows for r in jobs.refresh_history(spark, raw, str(tmp_path / "a")).collect()}
    again = jobs.refresh_history(spark, raw, str(tmp_path / "b"))
    assert first == {r.table_name: r.rows for r in again.collect()}
    a = rows_of(spark.read.parquet(current_version(spark, str(tmp_path / "a" / "state_history"))).collect())
    b = rows_of(spark.read.parquet(current_version(spark, str(tmp_path / "b" / "state_history"))).collect())
    assert same_multiset(a, b)


def test_header_upsert_is_idempotent(spark, sf001):
    raw = RawTables(spark, sf001)
    once = staging.stg_up_description(raw.up_description)
    twice = staging.stg_up_description(raw.up_description, once)
    assert same_multiset(rows_of(once.collect()), rows_of(twice.collect()))
    assert once.count() == raw.up_description.select("id").distinct().count()


def test_plan_header_append(spark, sf001, tmp_path):
    raw = RawTables(spark, sf001)
    target = str(tmp_path / "stg_up_isu")
    jobs.append_plan_headers(spark, raw, target)
    jobs.append_plan_headers(spark, raw, target)
    rows = spark.read.parquet(target)
    assert rows.count() % 2 == 0 and rows.where("id <> 18339").count() == 0


def test_detail_refresh_keeps_dimension_ids_across_runs(spark, sf001, tmp_path):
    from syllabus_lake.plans.layers import Warehouse

    w = Warehouse(spark, sf001, materialize=False)

    def staged(name):
        return getattr(w, f"stg_{name}")

    first = str(tmp_path / "run1")
    jobs.nightly_detail_refresh(spark, staged, first)
    dims = ["directions", "levels", "states", "editors", "units"]
    second = str(tmp_path / "run2")
    summary = jobs.nightly_detail_refresh(spark, staged, second, {d: f"{first}/{d}" for d in dims})
    assert summary.count() == 11
    for d in ["directions", "levels", "states"]:
        a = sorted(map(tuple, spark.read.parquet(current_version(spark, f"{first}/{d}")).collect()), key=repr)
        b = sorted(map(tuple, spark.read.parquet(current_version(spark, f"{second}/{d}")).collect()), key=repr)
        assert a == b, d


def test_a_load_keeps_its_quarantine_and_an_append_adds(spark, tmp_path):
    rows = [(1, 2, "a", cell, "2022/2023", None) for cell in ('{"id": 1}', "[1]", '{"id"')]
    spark.createDataFrame(rows, RAW_SCHEMAS["disc_by_year"]).write.parquet(str(tmp_path / "disc_by_year.parquet"))
    for runs_so_far in (1, 2):
        table = runs.stg_disc_by_year(spark, str(tmp_path), str(tmp_path / "root"))
        refused = spark.read.parquet(str(tmp_path / "root" / "quarantine_stg_disc_by_year"))
        assert (table.count(), refused.count()) == (runs_so_far, 2 * runs_so_far)


def test_a_dimension_reports_conflicts_and_keeps_its_ids(spark, tmp_path):
    header = {f.name: None for f in spark.createDataFrame([], RAW_SCHEMAS["up_description"]).schema}
    root = str(tmp_path / "root")
    for night, directions in enumerate([[("09.03.01", "b"), ("09.03.01", "a")], [("01.03.02", "c"), ("09.03.01", "a")]]):
        rows = [tuple({**header, "id": i, "direction_id": "7", "direction_code": code, "direction_name": name}.values()) for i, (code, name) in enumerate(directions)]
        spark.createDataFrame(rows, RAW_SCHEMAS["up_description"]).write.parquet(str(tmp_path / str(night) / "up_description.parquet"))
        table = runs.dds_directions(spark, str(tmp_path / str(night)), root)
        conflicts = spark.read.parquet(current_version(spark, f"{root}/conflicts_directions")).collect()
        assert [tuple(c) for c in conflicts] == ([("09.03.01", 2)] if night == 0 else [])
    assert {tuple(r) for r in table.collect()} == {(1, 7, "09.03.01", "a"), (2, 7, "01.03.02", "c")}


def test_workload_spread_counts_copies_once(spark):
    rows = [(i, i, "бакалавриат", 2023, n) for i, n in enumerate([240, 243, 393, None])]
    rows += [rows[0], (9, 9, None, None, 5), (10, 10, None, None, 8)]
    status = spark.createDataFrame(rows, "op_id long, up_id long, level_name string, selection_year int, laboriousness int")
    found = {tuple(r) for r in plan_workload_by_level(status).collect()}
    assert found == {("бакалавриат", 2023, 240, 4, 1, 240, 243.0, 393), (None, None, None, 2, 0, 5, 6.5, 8)}


def test_history_is_written_as_a_table(spark, sf001, tmp_path):
    versions = runs.history_scd2(spark, sf001, str(tmp_path))
    kept = spark.read.parquet(current_version(spark, str(tmp_path / "state_history")))
    assert kept.count() == versions.count() > 0
