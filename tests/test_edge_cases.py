"""Hand-worked cases on small inputs built here, including NULLs, repeats and malformed JSON."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from syllabus_lake.functions import json as J
from syllabus_lake.operators import upsert
from syllabus_lake.operators.sinks import write_refresh
from syllabus_lake.plans import detail, marts, staging, worklists
from syllabus_lake.plans.audit_rules import not_in
from syllabus_lake.plans.marts import report_online_courses
from syllabus_lake.sources.tables import RAW_SCHEMAS

TS = dt.datetime(2024, 1, 1)


def plan_records(spark, rows):
    """Plan records from (id, plan id list, discipline id list); None stands for a NULL cell."""
    def links(ids):
        return None if ids is None else "[" + ", ".join(f'{{"ap_isu_id": {i}}}' for i in ids) + "]"

    def discs(ids):
        return None if ids is None else "[" + ", ".join(f'{{"id": {i}, "discipline_code": "{100 + i}"}}' for i in ids) + "]"

    data = [(rid, links(p), discs(w), TS) for rid, p, w in rows]
    return spark.createDataFrame(data, RAW_SCHEMAS["work_programs"])


def pairs(df):
    return sorted(((r.wp_id, r.up_id) for r in df.collect()), key=lambda p: (p[0] is not None, p[0] or 0, p[1]))


@pytest.mark.parametrize(
    "plans, disciplines, expected",
    [
        ([10, 20], [1, 2, 3], [(1, 10), (1, 20), (2, 10), (2, 20), (3, 10), (3, 20)]),
        ([10, 20], [1], [(None, 10), (None, 20), (1, 10), (1, 20)]),
        ([10], [], [(None, 10)]),
        ([10], None, [(None, 10)]),
        ([], [1], []),
    ],
)
def test_discipline_plan_bridge_pads_and_pairs(spark, plans, disciplines, expected):
    df = plan_records(spark, [(1, plans, disciplines)])
    got = pairs(detail.dds_wp_up(df))
    def key(p):
        return (p[0] is not None, p[0] or 0, p[1])

    assert sorted(got, key=key) == sorted(expected, key=key)


def test_repeated_plan_record_multiplies_pairs(spark):
    df = plan_records(spark, [(1, [10], [1]), (1, [10], [1])])
    assert pairs(detail.dds_wp_up(df)) == [(1, 10)] * 4


def test_json_checks(spark):
    # Made-up cells: valid, truncated, trailing text, scalar, blank edges.
    cells = ['[1, 2]', '[1, 2', '[1] x', '{"a": 1}', 'null', '  [ ]  ', '"s"', '{"a": [1, }', None]
    df = spark.createDataFrame([(c,) for c in cells], "s string")
    got = df.select(J.is_json("s").alias("v"), J.is_json_array("s").alias("a"), J.is_json_object("s").alias("o")).collect()
    assert [r.v for r in got] == [True, False, False, True, True, True, True, False, False]
    assert [r.a for r in got] == [True, False, False, False, False, True, False, False, False]
    assert [r.o for r in got] == [False, False, False, True, False, False, False, False, False]


def test_staging_quarantines_bad_json_with_column(spark):
    data = [(1, "[]", "[]", TS), (2, "[{", "[]", TS), (3, "[]", "{\"x\": 1}", TS), (4, None, None, TS), (4, None, None, TS)]
    checked = staging.stg_work_programs(spark.createDataFrame(data, RAW_SCHEMAS["work_programs"]))
    assert sorted(r.id for r in checked.good.collect()) == [1, 4, 4]
    assert sorted((r.id, r.reason) for r in checked.quarantine.collect()) == [
        (2, "academic_plan_in_field_of_study"), (3, "wp_in_academic_plan")]


def test_latest_fetch_wins_and_other_rows_stay(spark):
    current = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n1")], "id bigint, v string")
    incoming = spark.createDataFrame(
        [(2, "c", 1), (2, "d", 2), (3, "e", 1), (None, "n2", 1)], "id bigint, v string, t int")
    latest = upsert.latest_per_key(incoming, "id", ["t"]).drop("t")
    got = sorted(upsert.upsert_rows(current, latest, "id").collect(), key=lambda r: (r.id is None, r.id or 0, r.v))
    assert [(r.id, r.v) for r in got] == [(1, "a"), (2, "d"), (3, "e"), (None, "n1"), (None, "n2")]


def test_upsert_overwrites_with_null(spark):
    current = spark.createDataFrame([(1, "a")], "id bigint, v string")
    incoming = spark.createDataFrame([(1, None)], "id bigint, v string")
    assert [tuple(r) for r in upsert.upsert_rows(current, incoming, "id").collect()] == [(1, None)]


def test_state_ids_stay_stable_across_loads(spark):
    first = plan_records(spark, [])
    s1 = spark.createDataFrame([(1, None, '[{"id": 1, "status": "EX"}]', TS)], RAW_SCHEMAS["work_programs"])
    s2 = spark.createDataFrame(
        [(1, None, '[{"id": 1, "status": "AC"}, {"id": 2, "status": "EX"}]', TS)], RAW_SCHEMAS["work_programs"])
    assert first.count() == 0
    one = detail.dds_states(s1).table
    two = detail.dds_states(s2, one).table
    got = {r.cop_state: r.id for r in two.collect()}
    assert got == {"EX": 1, "AC": 2}


def test_state_labels_and_numbering(spark):
    statuses = ["RE", "AC", "EX", "AR", "WK", "ac", None]
    cell = "[" + ", ".join('{"id": %d, "status": %s}' % (i, "null" if s is None else f'"{s}"') for i, s in enumerate(statuses)) + "]"
    wps = spark.createDataFrame([(1, None, cell, TS)], RAW_SCHEMAS["work_programs"])
    got = {r.state_name: (r.id, r.cop_state) for r in detail.dds_states(wps).table.collect()}
    assert got["на доработке"] == (4, "RE")
    assert got["в работе"] == (5, "WK")


def test_levels_collision_reported(spark):
    headers = spark.createDataFrame([("5",), ("5.5",), ("4",), (None,)], "training_period string")
    up = detail.dds_levels(headers)
    assert sorted((r.id, r.training_period, r.level_name) for r in up.table.collect()) == [
        (1, "4", "бакалавриат"), (2, "5", "специалитет")]
    assert [r.level_name for r in up.conflicts.collect()] == ["специалитет"]


def test_not_in_follows_three_valued_logic(spark):
    rows = spark.createDataFrame([(1,), (2,), (None,)], "id bigint")
    keys = spark.createDataFrame([(1,)], "wp_id bigint")
    with_null = spark.createDataFrame([(1,), (None,)], "wp_id bigint")
    empty = spark.createDataFrame([], "wp_id bigint")
    assert sorted(r.id for r in not_in(rows, "id", keys, "wp_id").collect()) == [2]
    assert not_in(rows, "id", with_null, "wp_id").count() == 0
    assert sorted((r.id is None, r.id) for r in not_in(rows, "id", empty, "wp_id").collect()) == [
        (False, 1), (False, 2), (True, None)]


def test_code_join_reads_text_as_integer(spark):
    courses = spark.createDataFrame([(1, "c", "i", 7)], "id bigint, title string, institution string, discipline_code int")
    wp = spark.createDataFrame([(1, "007", "a"), (2, "x7", "b")], "wp_id bigint, discipline_code string, wp_title string")
    wp_up = spark.createDataFrame([(1, 100), (2, 100)], "wp_id bigint, up_id bigint")
    up = spark.createDataFrame([(100, "p", 2022)], "id bigint, edu_program_name string, selection_year int")
    got = report_online_courses(courses, wp, wp_up, up).collect()
    assert [(r.id, r.discipline_code) for r in got] == [(100, "007")]


def test_course_report_sorts_even_parts_and_compares_no_paired_rows(spark, monkeypatch):
    """One discipline in every plan with many courses: its pairing is spread, in order, and is not what repeats are sought in."""
    monkeypatch.setattr(marts, "REPORT_PART_ROWS", 500)
    courses = spark.range(40).selectExpr("id", "concat('c', id % 20) AS title", "'i' AS institution", "7 AS discipline_code")
    wp = spark.createDataFrame([(1, "7", "a"), (1, "7", "a"), (2, "07", None), (3, "7", "a")], "wp_id bigint, discipline_code string, wp_title string")
    up = spark.range(300).selectExpr("id", "'p' AS edu_program_name", "2022 AS selection_year")
    wp_up = up.crossJoin(wp.select("wp_id")).selectExpr("wp_id", "id AS up_id")
    report = report_online_courses(courses, wp, wp_up, up.union(up.limit(5)))
    got = [tuple(r) for r in report.collect()]
    assert sorted(got, key=str) == sorted(
        ((i, "p", 2022, code, title, f"c{c}", "i") for i in range(300) for code, title in [("7", "a"), ("07", None)] for c in range(20)), key=str)
    assert [r[:1] + r[3:4] for r in got] == sorted(r[:1] + r[3:4] for r in got)
    sizes = [r["count"] for r in report.groupBy(F.spark_partition_id()).count().collect()]
    assert max(sizes) <= 1500
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert not [step for step in plan.splitlines() if "Aggregate(" in step and "edu_program_name" in step and "online_course_title" in step]


def test_leading_digits_rule(spark):
    from syllabus_lake.functions.text import leading_digits

    df = spark.createDataFrame([("D-110035",), ("1234567",), ("none",), ("110035-v2",), (None,)], "s string")
    assert [r.c for r in df.select(leading_digits("s").alias("c")).collect()] == [110035, 123456, None, 110035, None]


def test_new_codes_compare_as_text(spark):
    wps = spark.createDataFrame(
        [(1, None, '[{"id": 1, "discipline_code": "999"}, {"id": 2, "discipline_code": "1500"}]', TS)],
        RAW_SCHEMAS["work_programs"])
    markup = spark.createDataFrame([(5, "t", 1000, "[]", "[]")], "id bigint, title string, discipline_code bigint, prerequisites string, outcomes string")
    assert [r.discipline_code for r in worklists.keys_new_codes(wps, markup).collect()] == ["1500", "999"]
    assert worklists.keys_new_codes(wps, markup.limit(0)).count() == 0


def test_refresh_refuses_to_overwrite_its_own_input(spark, tmp_path):
    target = str(tmp_path / "t")
    spark.range(3).write.parquet(target)
    df = spark.read.parquet(target)
    with pytest.raises(ValueError):
        write_refresh(df, target)
    assert spark.read.parquet(target).count() == 3


def test_markup_counts(spark):
    markup = spark.createDataFrame(
        [(1, "t", 1, "[]", '["a", "b"]'), (2, "t", 2, None, '{"a": 1}')],
        "id bigint, title string, discipline_code bigint, prerequisites string, outcomes string")
    got = sorted((r.id, r.prerequisites_cnt, r.outcomes_cnt) for r in detail.dds_wp_markup(markup).collect())
    assert got == [(1, 0, 2), (2, None, None)]
    twice = detail.dds_wp_markup(markup, detail.dds_wp_markup(markup))
    assert sorted(tuple(r) for r in twice.collect()) == sorted(tuple(r) for r in detail.dds_wp_markup(markup).collect())


def test_quoted_and_bare_ids_agree(spark):
    df = spark.createDataFrame([('{"id": "5"}',), ('{"id": 5}',)], "s string")
    ids = df.select(J.to_id(F.from_json("s", "id string")["id"]).alias("i")).collect()
    assert [r.i for r in ids] == [5, 5]
