"""Reviews, editor histories, study load, unit lists and weekly headers on small hand-worked tables."""

from __future__ import annotations

import datetime as dt
import decimal
import json

from syllabus_lake.plans import history, jobs, marts, staging, study
from syllabus_lake.sources.tables import HEADER_COLUMNS, RAW_SCHEMAS

DAY = dt.timedelta(days=1)
START = dt.datetime(2024, 3, 30, 12)


def test_reviews_end_with_the_next_status(spark):
    states = {  # status and description by day
        1: [(0, "EX", "a"), (1, "EX", "b"), (3, "AC", "b")],
        2: [(0, "WK", None), (2, "EX", None)],
        3: [(0, "EX", None), (5, None, None), (6, "EX", None), (7, "AC", None)],
    }
    log = [(wp, "c", status, text, START + n * DAY, START + n * DAY) for wp, rows in states.items() for n, status, text in rows]
    versions = history.history_scd2(spark.createDataFrame(log, RAW_SCHEMAS["wp_status_log"]))
    march, april = dt.date(2024, 3, 1), dt.date(2024, 4, 1)
    for months in (1, 3):
        found = {tuple(r) for r in history.review_turnaround(versions, months).collect()}
        assert found == {
            (march, True, "AC", 1, 1, 3.0, 3.0), (march, True, None, 1, 1, 5.0, 5.0),
            (april, True, "AC", 1, 1, 1.0, 1.0), (april, False, None, 1, 1, None, None),
        }


def test_a_stray_address_opens_no_version(spark):
    def unit(*mails):  # one discipline for each address of editor 7
        return json.dumps([{"id": i, "editors": [{"id": "7", "email": m, "isu_number": 5}, {"id": None}]} for i, m in enumerate(mails)])

    fetches = [unit("a", "a", "old"), "[]", unit("a"), None, unit("b", "a"), unit("b"), "[{"]
    rows = [(START + n * DAY, 1, "u", cell) for n, cell in enumerate(fetches)]
    found = history.editor_email_history(spark.createDataFrame(rows, RAW_SCHEMAS["unit_list_fetches"])).collect()
    assert sorted((r.valid_from, r.editor_id, r.email, r.isu_number, r.valid_to, r.is_current) for r in found) == [
        (START, 7, "a", "5", START + 5 * DAY, False), (START + 5 * DAY, 7, "b", "5", None, True)]


def test_assessments_due(spark):
    links = spark.createDataFrame([(1, 10), (1, 10), (2, 10), (2, 20), (None, 10), (3, None)], "wp_id bigint, up_id bigint")
    tools = [(1, 1, 5, True, 10), (1, 1, 5, None, None), (2, 1, 5, False, 2), (2, None, None, True, None), (None, 1, 5, True, 9)]
    tools = [(*t[:4], None if t[4] is None else decimal.Decimal(t[4])) for t in tools]
    load = study.semester_assessment_load(links, spark.createDataFrame(tools, "wp_id bigint, semester int, deadline int, check_point boolean, max decimal(38,18)"))
    assert {tuple(r) for r in load.collect()} == {
        (10, 1, 5, 2, 3, 1, 12), (10, None, None, 1, 1, 1, None), (20, 1, 5, 1, 1, 0, 2), (20, None, None, 1, 1, 1, None)}


def test_prerequisites_that_nothing_delivers(spark):
    links = spark.createDataFrame([(1, 10), (1, 10), (2, 10), (3, 10), (1, 20), (4, 30), (5, 40)], "wp_id bigint, up_id bigint")
    markup = [
        (1, '["Алгебра", " logic\\n", "Logic", "", 5, {"a": 1}]', '["sets"]'),
        (2, '["sets", "own"]', '["АЛГЕБРА", "own"]'),
        (3, "[", None),
        (4, '["late", 7, {"a": 1, "a": 2}]', "[]"),
    ]
    gaps = study.plan_prerequisite_gaps(links, spark.createDataFrame(markup, "id bigint, prerequisites string, outcomes string"))
    assert {tuple(r) for r in gaps.collect()} == {(10, 3, 4, 2, 0.5), (20, 1, 2, 2, 1.0), (30, 1, 1, 1, 1.0), (40, 1, 0, 0, None)}


def test_unit_lists_become_records(spark, tmp_path):
    early, late = START, START + DAY
    cells = [(early, 1, '[{"id": "5", "editors": [{}, {}]}, 3, null, {"id": 6}]'), (early, 2, "[{"), (late, 1, '[{"title": "é"}]'), (late, 2, None), (late, 3, "[]")]
    lists = spark.createDataFrame([(at, unit, "t", cell) for at, unit, cell in cells], RAW_SCHEMAS["unit_list_fetches"])
    checked = staging.unit_list_records(lists)
    assert {(r.fetched_at, r.fak_id, r.wp_id, r.editor_count) for r in checked.good.collect()} == {(early, 1, 5, 2), (early, 1, 6, 0), (late, 1, None, 0)}
    assert sorted((r.fak_id, r.reason) for r in checked.quarantine.collect()) == [
        (1, "element is not an object"), (1, "element is not an object"), (2, "list is not a JSON array")]
    jobs.refresh_unit_records(spark, lists, str(tmp_path))
    current = spark.read.parquet(jobs.current_version(spark, str(tmp_path / "stg_su_wp"))).collect()
    assert [(r.fak_id, json.loads(r.wp_list)) for r in current] == [(1, {"title": "é"})]


def test_weekly_headers_count_changes(spark, tmp_path):
    def week(*plans):
        rows = [(i, *[None] * 13, None, name, None, None, None, None, START + n * DAY / 10) for n, (i, name) in enumerate(plans)]
        return spark.createDataFrame(rows, RAW_SCHEMAS["up_description"])

    assert len(HEADER_COLUMNS) == 19
    requested = spark.createDataFrame([(1,), (2,), (3,)], "id bigint")
    run = lambda *plans: tuple(jobs.weekly_header_upsert(spark, requested, week(*plans), str(tmp_path)).values())
    assert run((1, "a"), (2, "b"), (9, "x")) == (3, 2, 0, 0, 1, 2)
    assert run((1, "old"), (1, "c"), (2, "b"), (3, None)) == (3, 1, 1, 1, 0, 3)
    assert run((1, "old"), (1, "c"), (2, "b"), (3, None)) == (3, 0, 0, 3, 0, 3)


def test_responses_load_into_staging(spark, tmp_path):
    at = [START, START + DAY]
    plans = [
        {"count": 3, "results": [{"id": "5", "wp_in_academic_plan": [{"id": 1}], "new": 0}, {"id": 6, "academic_plan_in_field_of_study": "[{"}, {"id": "x"}]},
        {"detail": "Invalid page."},
    ]
    headers = [{"result": [{"id": 1, "edu_program_name": "old", "military_department": True}]}, {"result": [{"id": 1, "edu_program_name": "é"}, {"lang": "ru"}]}]
    landed = lambda bodies: spark.createDataFrame([(t, json.dumps(b)) for t, b in zip(at, bodies, strict=True)], "fetched_at timestamp_ntz, body string")
    targets = {"stg_work_programs": landed(plans), "stg_up_description": landed(headers)}
    for _ in range(2):  # the same responses again change nothing
        counts = {tuple(r) for r in jobs.load_responses(spark, targets, str(tmp_path)).collect()}
        assert counts == {("stg_work_programs", 3, 1, 2), ("stg_up_description", 3, 1, 1)}
    read = lambda name: spark.read.parquet(jobs.current_version(spark, str(tmp_path / name))).collect()
    assert [tuple(r) for r in read("stg_work_programs")] == [(5, None, '[{"id":1}]', START)]
    assert {r.reason for r in read("quarantine_stg_work_programs")} == {"id is not bigint", "academic_plan_in_field_of_study"}
    assert [(r.id, r.edu_program_name, r.military_department) for r in read("stg_up_description")] == [(1, "é", None)]


def test_editors_and_markup_repeat_tool_rows(spark):
    table = lambda rows, schema: spark.createDataFrame(rows, schema)
    mart = marts.mart_evaluation_tools(
        table([(10, "p", 1, 1, 2022), (20, "q", 1, 1, 2022), (30, "r", 1, 1, 2018)], "id bigint, edu_program_name string, unit_id bigint, level_id int, selection_year int"),
        table([(1, "4", "бакалавриат")], "id int, training_period string, level_name string"),
        table([(1, 10), (2, 10)], "wp_id bigint, up_id bigint"),
        table([(1, "007", "a", 1, 1, None), (2, "x", "b", None, None, None)], "wp_id bigint, discipline_code string, wp_title string, wp_status int, unit_id bigint, wp_description string"),
        table([(1, "AC", "одобрено")], "id int, cop_state string, state_name string"),
        table([(1, "unit", None)], "id bigint, unit_title string, faculty_id int"),
        table([(1, 5), (1, 6)], "wp_id bigint, editor_id bigint"),
        table([(1, 7, 0, 0)], "id bigint, discipline_code bigint, prerequisites_cnt smallint, outcomes_cnt smallint"),
        table([(1, i, "test") for i in (100, 101, 102)], "wp_id bigint, id bigint, type string"),
    )
    found = sorted((r.up_id, r.wp_title or "", r.tool_id or 0) for r in mart.collect())
    assert found == [(10, "a", t) for t in (100, 100, 101, 101, 102, 102)] + [(10, "b", 0), (20, "", 0)]
