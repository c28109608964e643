"""JSON checks, table refreshes, history and streams on hand-worked odd cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from syllabus_lake import runs
from syllabus_lake.functions import json as J
from syllabus_lake.operators.sinks import current_version, write_refresh
from syllabus_lake.plans.history import status_transitions
from syllabus_lake.plans.summaries import approx_taught_disciplines
from syllabus_lake.sources.tables import RAW_SCHEMAS, read_table
from tests.conftest import rows_of, same_multiset

CELLS = {
    "[1]": "array", ' {"a": "x\\ny"}\n': "object", '"a\\nb"': "scalar", '{"a": 1, "a": 2}': "object", '"it\'s"': "scalar", "[]": "array", "-1.5e3": "scalar",
    '{\n"a": [1, {"b": null}]}': "object", "[1] [2]": None, "[1],[2]": None, '{"a":1} {"b":2}': None, "1, 2": None, "1],[2": None, "": None, " ": None,
    "['a']": None, '"a\nb"': None, "[1": None, "abc": None, '"a" b': None, "01": None,
}


def test_json_kind_of_single_values(spark):
    df = spark.createDataFrame([(c,) for c in [*CELLS, None]], "c string")
    assert {r.c: r.k for r in df.select("c", J.json_kind("c").alias("k")).collect()} == {**CELLS, None: None}


def test_a_very_long_cell_is_valid(spark):
    cell = F.concat(F.lit("["), F.repeat(F.lit('{"id": 12345678},'), 8_500_000), F.lit("1]"))
    assert spark.range(1).select(J.is_json_array(F.concat(cell, F.lit(" "))).alias("ok"), F.length(cell).alias("n")).first().ok


def test_an_odd_element_does_not_empty_an_array(spark):
    df = spark.createDataFrame([('[1, {"id": "5"}, {"id": 6}]',)], "c string")
    assert [e.id for e in df.select(J.parse_array("c", J.PLAN_LINK).alias("a")).first().a] == ["5", "6"]


@pytest.mark.parametrize("scheme", ["", "file:"])
def test_refresh_keeps_the_old_version_until_the_new_one_is_complete(spark, tmp_path, scheme):
    target = f"{scheme}{tmp_path}/t"
    assert current_version(spark, target) is None
    write_refresh(spark.range(3), target)
    old = spark.read.parquet(current_version(spark, target))
    with pytest.raises(Exception):
        write_refresh(spark.range(5).select(F.raise_error(F.lit("broken load")).alias("id")), target)
    assert spark.read.parquet(current_version(spark, target)).count() == 3
    with pytest.raises(ValueError):
        write_refresh(old, f"{tmp_path}/t")
    write_refresh(old.unionByName(spark.range(1)), target, upsert=True)
    assert (old.count(), spark.read.parquet(current_version(spark, target)).count()) == (3, 4)


@pytest.mark.parametrize("months", [1, 5, 1200])
def test_transitions_from_and_to_null(spark, months):
    start = dt.datetime(2023, 1, 1)
    log = [(7, s, start + dt.timedelta(days=45 * i)) for i, s in enumerate([None, "AC", None, "AC", None, "AC"])]
    history = spark.createDataFrame(log, "wp_id long, status string, valid_from timestamp_ntz")
    found = {(r.from_status, r.to_status): r.transitions for r in status_transitions(history, months).collect()}
    assert found == {(None, "AC"): 3, ("AC", None): 2}


def test_a_year_without_ids_keeps_its_row(spark):
    rows = [(1, None, None, '{"id": null}', "2022/2023", None), (1, None, None, '{"id": 4}', "2023/2024", None)]
    found = {r.academic_year: (r.disciplines_est, r.pairs_est) for r in approx_taught_disciplines(spark.createDataFrame(rows, RAW_SCHEMAS["disc_by_year"])).collect()}
    assert found == {"2022/2023": (0.0, 0.0), "2023/2024": (1.0, 1.0)}


@pytest.mark.parametrize(("name", "stream", "key"), [("wp_status_log", runs.history_scd2_stream, "wp_id"), ("disc_by_year", runs.taught_disciplines_stream, "id")])
def test_streams_read_folders_files_and_empty_tables(spark, sf001, tmp_path, name, stream, key):
    table = read_table(spark, sf001, name)
    part = table.where(table[key] % 9 == 0)
    part.repartition(3).write.parquet(str(tmp_path / "folder" / f"{name}.parquet"))
    part.limit(0).write.parquet(str(tmp_path / "empty" / f"{name}.parquet"))
    found = stream(spark, str(tmp_path / "folder"))
    whole = stream(spark, sf001)
    assert found.count() > 0 and same_multiset(rows_of(found.collect()), rows_of(whole.where(whole[key] % 9 == 0).collect()))
    none = stream(spark, str(tmp_path / "empty"))
    assert none.count() == 0 and none.columns == found.columns
