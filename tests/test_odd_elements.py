"""Odd elements in nested lists leave their neighbours in place (the cells are made up for the test)."""

from __future__ import annotations

import datetime as dt
import decimal
import json

from syllabus_lake.operators.upsert import latest_per_key
from syllabus_lake.plans import audits, detail, history, staging
from syllabus_lake.sources.tables import RAW_SCHEMAS

START = dt.datetime(2024, 3, 1, 12)


def test_odd_tools_keep_their_page(spark):
    body = '{"count": 3, "results": [7, {"id": "1", "descipline_sections": "x", "min": 0.10, "name": "a"}, {"id": 2, "descipline_sections": [5, "6"]}, null]}'
    pages = spark.createDataFrame([(START, 1, body), (START, 2, '{"results": "none"}')], RAW_SCHEMAS["evaluation_tool_pages"])
    tools = staging.stg_evaluation_tools(pages).collect()
    assert sorted(((r.id or 0, r.name, r.min, r.descipline_sections) for r in tools), key=repr) == [
        (0, None, None, None), (0, None, None, None), (1, "a", decimal.Decimal("0.1"), None), (2, None, None, [5, 6])]
    audit = audits.tool_page_audit(pages).first()
    assert (audit.records, audit.distinct_tools, audit.error_pages) == (4, 2, 1)


def test_odd_editors_keep_their_discipline(spark):
    unit = {"id": 3, "editors": [7, {"id": "5", "email": "m"}, "x"]}
    staged = staging.stg_su_wp(spark.createDataFrame([(1, "u", json.dumps(unit))], RAW_SCHEMAS["su_wp"])).good
    assert {(r.id, r.email) for r in detail.dds_editors(staged).table.collect()} == {(5, "m"), (None, None)}
    pairs = detail.dds_wp_editor(staged).collect()
    assert sorted((r.wp_id, r.editor_id or 0) for r in pairs) == [(3, 0), (3, 0), (3, 5)]
    fetched = spark.createDataFrame([(START, 1, "u", json.dumps([4, unit]))], RAW_SCHEMAS["unit_list_fetches"])
    assert [(r.editor_id, r.email) for r in history.editor_email_history(fetched).collect()] == [(5, "m")]


def test_rows_without_a_key_stay_apart(spark):
    rows = [(1, "a", 1), (1, "b", 2), (None, "c", 1), (None, "c", 1), (None, "d", None), (2, None, None)]
    kept = latest_per_key(spark.createDataFrame(rows, "id int, name string, at int"), "id", ["at"])
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted([(1, "b", 2), *rows[2:]], key=repr)
