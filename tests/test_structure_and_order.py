"""Plan structure, order of teaching, nearest names and response fields against plain Python versions (all input is made up)."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from syllabus_lake.operators import nearest
from syllabus_lake.plans import detail, drift, structure, study
from syllabus_lake.session import shared_dir
from syllabus_lake.sources.tables import RAW_SCHEMAS

START = dt.datetime(2024, 3, 1, 23)


def headers(spark, cells):
    rows = [(i, *[None] * 18, cell, START + dt.timedelta(days=n)) for n, (i, cell) in enumerate(cells)]
    return spark.createDataFrame(rows, RAW_SCHEMAS["up_description"])


def test_counts_add_up_from_module_to_plan(spark):
    blocks = [
        {"name": "A", "modules": [{"name": "m", "wp": [1, "2", 2, "x", None, {"id": 1}]}, 7, {"name": None, "wp": "none"}]},
        "odd", {"name": "B"}, {"name": "C", "modules": [{"name": "m", "wp": [1, 3]}]},
    ]
    tree = structure.plan_tree(headers(spark, [(10, "[]"), (10, json.dumps(blocks)), (20, None), (30, "[{"), (40, '{"name": "no list"}')]))
    wp = spark.createDataFrame([(1, 1), (1, 2), (2, 2), (3, None)], "wp_id long, wp_status int")
    states = spark.createDataFrame([(1, "AC", "одобрено"), (2, "EX", "на экспертизе")], "id int, cop_state string, state_name string")
    pairs = spark.createDataFrame([(1, 10), (1, 10), (3, 20), (None, 10)], "wp_id long, up_id long")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in structure.plan_structure(tree, wp, states, pairs).collect()}
    assert found == {
        (10, None, None): (None, 5, 3, 1, 2), (10, 1, None): ("A", 3, 2, 1, 1), (10, 1, 1): ("m", 3, 2, 1, 1), (10, 1, 3): (None, 0, 0, 0, 0),
        (10, 3, None): ("B", 0, 0, 0, 0), (10, 4, None): ("C", 2, 2, 1, 1), (10, 4, 1): ("m", 2, 2, 1, 1),
        (20, None, None): (None, 0, 0, 0, 0), (30, None, None): (None, 0, 0, 0, 0), (40, None, None): (None, 0, 0, 0, 0),
    }


def expected_order(links, markup):
    words = lambda cell: [set(t.lower().split()) for t in json.loads(cell) if isinstance(t, str) and t.split()] if cell and cell != "[" else []
    wants, gives = {i: words(p) for i, p, _ in markup}, {i: words(o) for i, _, o in markup}
    out = {}
    for plan in {p for _, p in links}:
        members = sorted({w for w, p in links if p == plan})
        needs = {a: {b for b in members if b != a and any(w <= o for w in wants.get(a, []) for o in gives.get(b, []))} for a in members}
        reach = {a: set(needs[a]) for a in members}
        for _ in members:
            reach = {a: r | {c for b in r for c in reach[b]} for a, r in reach.items()}
        stage = {a: 1 for a in members if not needs[a]}
        for _ in members:
            stage |= {a: 1 + max(stage[b] for b in needs[a]) for a in members if needs[a] and all(b in stage for b in needs[a])}
        out |= {(plan, a): (len(needs[a]), a in reach[a], stage.get(a)) for a in members}
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_teaching_order_equals_a_search_of_every_plan(spark, seed):
    shared_dir(spark)
    draw = random.Random(seed)
    cell = lambda most: json.dumps([" ".join(draw.choices("alpha Beta GAMMA delta ёж".split(), k=draw.randint(1, most))) for _ in range(draw.randint(0, 2))], ensure_ascii=False)
    markup = [(i, cell(2), cell(3)) for i in range(30)] + [(30, "[", None), (31, '[5, " "]', '["Ёж  alpha\\n"]')]
    chain = [(40 + i, json.dumps([f"step{i}"]), json.dumps([f"STEP{i + 1} more"])) for i in range(6)]  # each needs the one before
    circle = [(60, '["c1"]', '["c0"]'), (61, '["c0"]', '["c1 x"]'), (62, '["x"]', '["y"]'), (63, '["y"]', '["z"]')]
    links = [(draw.randrange(34), plan) for plan in range(8) for _ in range(9)] + [(w, 90) for w, *_ in chain + circle] + [(None, 90), (1, None), (99, 91)]
    table = spark.createDataFrame([*markup, *chain, *circle], "id long, prerequisites string, outcomes string")
    found = study.plan_study_order(spark.createDataFrame(links, "wp_id long, up_id long"), table).collect()
    known = [(w, p) for w, p in links if w is not None and p is not None]
    assert {(r.up_id, r.wp_id): (r.needs, r.in_cycle, r.stage) for r in found} == expected_order(known, [*markup, *chain, *circle])
    assert len(found) == len(set(known))


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_nearest_text_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK", 7)
    draw = random.Random(3)
    text = lambda most: "".join(draw.choices("abcé", k=draw.randint(0, most)))
    known = [(i, text(9)) for i in range(40)] + [(40, None), (41, "zzzzzzzzzzzz")]
    texts = sorted({text(12) for _ in range(60)} | {"", "q", "yyyyyyyyyyyyy"})
    found = nearest.nearest_text(spark.createDataFrame([(t,) for t in [*texts, None, "q"]], "text string"), spark.createDataFrame(known, "id long, known_text string"))
    expected = {t: min((distance(t, k), i) for i, k in known if k is not None) for t in texts}
    assert {r.text: (r.distance, r.id) for r in found.collect()} == expected


def test_faculties_without_a_unit(spark):
    names = spark.createDataFrame([("Факультет Физики",), ("ФАКУЛЬТЕТ ФИЗИКИ\t",), ("ФАКУЛЬТЕТ ФИЗИКИ\t",), ("физика",), (None,)], "faculty_name string")
    units = spark.createDataFrame([(7, "Факультет Физики"), (3, "Химия"), (4, None)], "id long, unit_title string")
    assert {tuple(r) for r in detail.unit_name_matches(names, units).collect()} == {
        ("ФАКУЛЬТЕТ ФИЗИКИ\t", 2, 7, "Факультет Физики", 0), ("физика", 1, 3, "Химия", 4)}
    assert {tuple(r)[2:] for r in detail.unit_name_matches(names, units.where("id = 4")).collect()} == {(None, None, None)}


def test_fields_that_change_between_fetches(spark):
    day = dt.timedelta(days=1)
    pages = [
        (START, 1, '{"results": [{"id": 5, "min": 0.5, "old": true}, 7, "{}"]}'), (START, 2, '{"results": [{"a": 1, "a": 2}, {"id": 6, "min": null}]}'),
        (START + day, 1, '{"detail": "Invalid page."}'),
        (START + 2 * day, 1, '{"results": [{"id": "5", "min": 1e3, "Old": {}}]}'), (START + 2 * day, 2, '{"results": [{"id": "7"}, {'),
    ]
    lists = [(START, 1, "u", '[{"id": 1, "editors": [{"id": 2}, 3]}, 4]'), (START, 2, "u", None), (START, 3, "u", "[{")]
    objects = drift.received_objects(spark.createDataFrame(pages, RAW_SCHEMAS["evaluation_tool_pages"]), spark.createDataFrame(lists, RAW_SCHEMAS["unit_list_fetches"]))
    found = {tuple(r) for r in drift.response_field_changes(drift.field_types(objects)).collect()}
    first, third = START.date(), (START + 2 * day).date()
    tools = {r[1:] for r in found if r[0] == "tool"}
    assert {r for r in tools if r[0] == first} == {
        (first, "id", "number", 2, 2, None), (first, "min", "number", 2, 1, None), (first, "min", "null", 2, 1, None), (first, "old", "boolean", 2, 1, None)}
    assert {r for r in tools if r[0] == third} == {
        (third, "id", "number", 1, 0, "gone"), (third, "id", "string", 1, 1, "new"), (third, "min", "number", 1, 1, "same"), (third, "min", "null", 1, 0, "gone"),
        (third, "old", "boolean", 1, 0, "gone"), (third, "Old", "object", 1, 1, "new")}
    assert {r for r in found if r[0] != "tool"} == {
        ("discipline", first, "id", "number", 1, 1, None), ("discipline", first, "editors", "array", 1, 1, None), ("editor", first, "id", "number", 1, 1, None)}
