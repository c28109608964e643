"""Tool histories, owners over time, reminders, intakes and indicators on small tables (all input is made up)."""

from __future__ import annotations

import datetime as dt
import json
import random

from syllabus_lake.plans import audits, history, indicators, preparation, staging
from syllabus_lake.sources.tables import RAW_SCHEMAS

START = dt.datetime(2024, 3, 30, 1)
DAY = dt.timedelta(days=1)


def tool_pages(spark, fetches):
    """One page per fetch; a fetch is its tools by id and the number of pages that it reports beyond the first."""
    rows = []
    for n, fetch in enumerate(fetches):
        if fetch is None:
            body = "no answer"
        else:
            tools, more = fetch
            records = [{"id": i, "name": name, "max": "5.0"} for i, name in tools] + [{"name": "no id"}]
            body = json.dumps({"count": 1 + 10 * more, "results": records})
        rows.append({"fetched_at": START + n * 40 * DAY, "page": 1, "body": body})
    return spark.createDataFrame([tuple(r.get(f) for f in columns(spark)) for r in rows], RAW_SCHEMAS["evaluation_tool_pages"])


def columns(spark):
    return spark.createDataFrame([], RAW_SCHEMAS["evaluation_tool_pages"]).columns


def versions_by_hand(fetches):
    out, open_ = [], {}
    for n, fetch in enumerate(fetches):
        if fetch is None:
            continue
        day, now = (START + n * 40 * DAY).date(), dict(fetch[0])
        for i in list(open_):
            if now.get(i, open_[i][0]) != open_[i][0] or (i not in now and not fetch[1]):
                out.append((i, *open_.pop(i), day))
        for i, name in now.items():
            open_.setdefault(i, (name, day))
    return sorted([*out, *[(i, *v, None) for i, v in open_.items()]], key=repr)


def test_tools_end_only_at_complete_fetches(spark):
    fixed = [([(1, "a"), (2, "b"), (2, None)], 0), ([(1, "a")], 3), ([(2, None)], 0), None, ([(1, "a"), (2, "c")], 0), ([], 3), ([], 0)]
    rng = random.Random(5)
    drawn = [None if rng.random() < 0.1 else ([(i, rng.choice("xy")) for i in range(12) if rng.random() < 0.6], rng.choice([0, 0, 2])) for _ in range(14)]
    for fetches in (fixed, drawn, [None]):
        pages = tool_pages(spark, fetches)
        found = history.tool_history(staging.typed_tools(pages), audits.tool_page_audit(pages)).collect()
        assert sorted([(r.id, r.name, r.valid_from, r.valid_to) for r in found], key=repr) == versions_by_hand(fetches)
        assert all(r.is_current == (r.valid_to is None) and r.max == 5 for r in found)


def test_disciplines_count_under_their_owners_of_the_time(spark):
    first = [{"id": "1", "editors": [{"id": 7}, 3, {"id": "7"}, {"id": "x"}]}, 5, {"id": 2, "editors": None}, {"title": "no id", "editors": [{"id": 9}]}]
    cells = [(START, 10, json.dumps(first)), (START, 20, "[{"), (START, 30, None), (START + DAY, 20, '[{"id": 1, "editors": [{"id": 8}]}, {"id": 1}]')]
    lists = spark.createDataFrame([(at, unit, "t", cell) for at, unit, cell in cells], RAW_SCHEMAS["unit_list_fetches"])
    log = [(1, "c", "AC", None, START, START), (1, "c", "EX", "", START + DAY, START), (2, "c", "AC", "late", START + DAY, START)]
    versions = history.history_scd2(spark.createDataFrame(log, RAW_SCHEMAS["wp_status_log"]))
    assert {tuple(r) for r in history.unit_editor_trend(lists, versions).collect()} == {
        (START, "unit", 10, 2, 1, 0, 0.5, 0.0), (START, "editor", 7, 1, 1, 0, 1.0, 0.0),
        (START + DAY, "unit", 20, 1, 0, 1, 0.0, 1.0), (START + DAY, "editor", 8, 1, 0, 1, 0.0, 1.0)}


def test_reminders_name_what_is_missing(spark):
    table = lambda rows, schema: spark.createDataFrame(rows, schema)
    found = preparation.editor_reminders(
        table([("2024/2025", i, 4) for i in (1, 2, 3, None)] + [("2023/2024", 5, 1)], "academic_year string, wp_id long, plans long"),
        table([(1, 1, ""), (2, 2, None), (2, 1, None), (None, 1, "x")], "wp_id long, wp_status int, wp_description string"),
        table([(1, "одобрено"), (2, "в работе")], "id int, state_name string"),
        table([(1, 2, 1), (2, 0, None)], "id long, prerequisites_cnt smallint, outcomes_cnt smallint"),
        table([(1,), (2,), (2,), (None,)], "wp_id long"),
        table([(1, 7), (2, 7), (2, 7), (2, 8), (3, None)], "wp_id long, editor_id long"),
        table([(7, "seven@example.org"), (None, "nobody@example.org")], "id long, email string"),
    )
    lists = ["prerequisites", "outcomes"]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted([
        (7, "seven@example.org", 2, 4, ["annotation", *lists]), (8, None, 2, 4, ["annotation", *lists]),
        (None, None, 3, 4, ["approval", "annotation", *lists, "tools"])], key=repr)


def test_intakes_are_compared_with_the_one_before(spark):
    plans = [(10, 1, 2020), (11, 1, 2020), (12, 1, 2021), (13, 1, 2023), (14, 1, 2024), (15, 2, 2023), (16, None, 2023), (17, 1, None)]
    links = [(1, 10), (2, 11), (2, 11), (None, 12), (2, 13), (4, 13), (3, 13), (2, 14), (3, 14), (4, 14), (1, 15), (1, 16), (1, 17), (1, None)]
    up = spark.createDataFrame(plans, "id long, edu_program_id long, selection_year int")
    found = preparation.programme_intake_changes(up, spark.createDataFrame(links, "wp_id long, up_id long"))
    assert sorted(map(tuple, found.collect())) == [(1, 2023, 2020, 1, [3, 4], [1]), (1, 2024, 2023, 3, [], [])]


def test_plan_indicators_by_hand(spark):
    rows = [
        (1, 2023, "бакалавриат", "verified", 240), (1, 2023, "бакалавриат", "on_check", 240), (2, 2023, "бакалавриат", "Verified", 239),
        (3, 2023, "магистратура", None, None), (4, 2023, "специалитет", "verified", 1), (5, 2024, "магистратура", None, 120),
        (6, 2022, "магистратура", "verified", 1), (7, None, None, "verified", 1),
    ]
    status = spark.createDataFrame(rows, "up_id long, selection_year int, level_name string, on_check string, laboriousness int")
    assert {tuple(r) for r in indicators.kpi_plans_approved(status, "verified").collect()} == {(2023, 4, 2, 0.5), (2024, 1, 0, 0.0)}
    assert {tuple(r) for r in indicators.kpi_wrong_workload(status).collect()} == {(2023, 3, 2, 2 / 3), (2024, 1, 0, 0.0)}
