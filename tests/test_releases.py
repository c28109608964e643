"""Tables that become current together, stable ids from night to night, and tables read by name."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from syllabus_lake import runs
from syllabus_lake.operators import releases
from syllabus_lake.operators.sinks import write_refresh
from syllabus_lake.plans import indicators, jobs, staging
from syllabus_lake.plans.layers import Warehouse
from tests.conftest import rows_of, same_multiset


def ids(frame):
    return {(r.dimension, r.natural_key): (r.first_id, r.second_id) for r in frame.collect()}


def test_ids_survive_the_next_nights(spark, sf001, tmp_path):
    root = str(tmp_path / "detail")
    found = ids(runs.nightly_detail_rerun(spark, sf001, root))
    assert {d for d, _ in found} == {"directions", "levels", "states"}
    assert all(first in (None, second) for first, second in found.values())
    highest = {d: max((f or 0) for (of, _), (f, _) in found.items() if of == d) for d in jobs.NUMBERED}
    new = sorted((d, key, second) for (d, key), (first, second) in found.items() if first is None)
    for d in jobs.NUMBERED:
        later = [second for of, _, second in new if of == d]
        assert later == sorted(later) and all(second > highest[d] for second in later)
    w = Warehouse(spark, sf001)
    before = releases.current_release(spark, root)
    jobs.nightly_detail_refresh(spark, lambda name: getattr(w, f"stg_{name}"), root)
    third = ids(jobs.compare_ids(spark, before, releases.current_release(spark, root)))
    assert {k: v[1] for k, v in third.items()} == {k: v[1] for k, v in found.items()}

    def broken(name):
        if name == "wp_markup":  # the last but one of the eleven tables
            raise OSError("storage is gone")
        return getattr(w, f"stg_{name}")

    readable = releases.current_release(spark, root)
    with pytest.raises(OSError):
        jobs.nightly_detail_refresh(spark, broken, root)
    assert releases.current_release(spark, root) == readable
    assert len(readable) == 11 and all(spark.read.parquet(path).columns for path in readable.values())


def test_new_keys_are_numbered_after_old_ones(spark, tmp_path):
    def night(*codes):
        headers = spark.createDataFrame([(i, "1", c, f"name {c}", "2" if c == "b" else "4") for i, c in enumerate(codes)],
                                        "id long, direction_id string, direction_code string, direction_name string, training_period string")
        missing = [c for c in staging.HEADER_COLUMNS if c not in headers.columns]
        headers = headers.withColumns({c: F.lit(None).cast("boolean" if c == "military_department" else "string") for c in missing})
        empty = {
            "work_programs": "id long, academic_plan_in_field_of_study string, wp_in_academic_plan string", "su_wp": "fak_id long, fak_title string, wp_list string",
            "wp_markup": "id long, title string, discipline_code long, prerequisites string, outcomes string",
            "online_courses": "id long, institution string, title string, topic_with_online_course string",
        }
        return lambda name: headers if name == "up_description" else spark.createDataFrame([], empty[name])

    found = ids(jobs.nightly_detail_rerun(spark, [night("b", "d"), night("a", "c", "d", "b", None)], str(tmp_path)))
    assert {k: v for (d, k), v in found.items() if d == "directions"} == {"b": (1, 1), "d": (2, 2), "a": (None, 3), "c": (None, 4)}


def test_tables_are_read_back_by_name(spark, sf001, tmp_path):
    first = rows_of(runs.detail_catalog(spark, sf001, str(tmp_path / "warehouse")).collect())
    assert len(first) == 15 and rows_of(jobs.detail_catalog(spark, str(tmp_path / "warehouse")).collect()) == first
    counts = {name: (columns, n) for name, columns, n in first}
    for name, job in (("dds.wp", runs.dds_wp), ("dds.online_courses", runs.dds_online_courses), ("cdm.disc_by_year", runs.mart_disciplines_by_year)):
        expected = job(spark, sf001)
        assert counts[name] == (tuple(expected.columns), expected.count())


def test_a_name_moves_to_the_new_version(spark, tmp_path):
    for rows, column in ((3, "id"), (5, "id"), (2, "other")):
        path = write_refresh(spark.range(rows).withColumnRenamed("id", column), str(tmp_path / "t"))
        releases.register(spark, {"catalogue_test.t": path})
        table = spark.table("catalogue_test.t")
        assert (table.columns, table.count()) == ([column], rows)
    assert len(list((tmp_path / "t").iterdir())) == 3


def test_dashboard_counts_versions_valid_at_each_instant(spark):
    at = ["2024-01-01 00:00:00", "2024-02-01 00:00:00", "2024-03-01 00:00:00", "2024-04-01 00:00:00"]
    rows = [  # discipline, status, description, and the validity of each version
        (1, "WK", None, "2023-12-05", "2024-02-01"), (1, "AC", "", "2024-02-01", "2024-03-10"), (1, "AC", None, "2024-03-10", None),
        (2, "AC", "x", "2024-01-02", "2024-01-09"), (2, "ac", "x", "2024-01-09", None), (3, "AC", "y", "2024-03-15", None),
    ]
    history = spark.createDataFrame(rows, "wp_id long, status string, description string, f string, t string").select(
        "wp_id", "status", "description", F.col("f").cast("timestamp_ntz").alias("valid_from"), F.col("t").cast("timestamp_ntz").alias("valid_to"))
    slices = spark.createDataFrame([("unit", "u", 1), ("unit", "u", 2), ("unit", None, 1), ("unit", "v", None)], "slice string, value string, wp_id long")
    feed = indicators.discipline_indicators(history, slices, at)
    found = {(r.indicator, r.value, r.instant.month): (r.total, r.hits) for r in feed.where("slice = 'unit'").collect()}
    assert found == {
        ("approved", "u", 1): (1, 0), ("approved", "u", 2): (2, 1), ("approved", "u", 3): (2, 1), ("approved", "u", 4): (2, 1),
        ("annotated", "u", 1): (1, 0), ("annotated", "u", 2): (2, 2), ("annotated", "u", 3): (2, 2), ("annotated", "u", 4): (2, 1),
        ("approved", None, 1): (1, 0), ("approved", None, 2): (1, 1), ("approved", None, 3): (1, 1), ("approved", None, 4): (1, 1),
        ("annotated", None, 1): (1, 0), ("annotated", None, 2): (1, 1), ("annotated", None, 3): (1, 1), ("annotated", None, 4): (1, 0),
    }
    alone = feed.where("slice <> 'unit'").collect()  # the third discipline is in no plan
    assert {(r.slice, r.value, r.instant.month, r.total, r.hits) for r in alone} == {(s, None, 4, 1, 1) for s in indicators.SLICES}


def test_dashboard_is_one_stored_table(spark, sf001, tmp_path):
    first = rows_of(runs.dashboard_feed(spark, sf001, str(tmp_path)).collect())
    assert same_multiset(first, rows_of(runs.dashboard_feed(spark, sf001, str(tmp_path)).collect()))
    assert len(list((tmp_path / "dashboard_feed").iterdir())) == 2
