"""Round trips through the unit-list document, and schema conformance."""

from __future__ import annotations

import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from syllabus_lake.operators.conform import conform, stamp_load_time
from syllabus_lake.plans.staging import stg_su_wp, su_wp_from_document
from syllabus_lake.sources.tables import UNIT_LIST_DOCUMENT, read_document, read_table
from tests.conftest import rows_of, same_multiset


def test_unit_list_document_round_trip(spark, sf001, tmp_path):
    rows = stg_su_wp(read_table(spark, sf001, "su_wp")).good.where(F.col("wp_list").isNotNull())
    units = rows.groupBy("fak_id", "fak_title").agg(F.collect_list("wp_list").alias("wps")).collect()
    doc = [{"id": u.fak_id, "title": u.fak_title, "work_programs": [json.loads(w) for w in u.wps]} for u in units]
    # One file holding one top-level JSON array, as the unit-list endpoint answers.
    path = tmp_path / "units.json"
    path.write_text(json.dumps(doc, ensure_ascii=False, indent=1))
    back = su_wp_from_document(read_document(spark, str(path), UNIT_LIST_DOCUMENT))

    def parsed(df):
        return rows_of(df.select("fak_id", "fak_title", F.from_json("wp_list", "id bigint, title string, discipline_code string").alias("w")).select("fak_id", "fak_title", "w.*").collect())

    assert same_multiset(parsed(back), parsed(rows))


def test_unit_without_disciplines_gives_no_row(spark, tmp_path):
    path = tmp_path / "u.json"
    path.write_text('[{"id": 1, "title": "a", "work_programs": []}, {"id": 2, "title": "b", "work_programs": [{"id": 5}]}]')
    got = su_wp_from_document(read_document(spark, str(path), UNIT_LIST_DOCUMENT)).collect()
    assert [(r.fak_id, json.loads(r.wp_list)["id"]) for r in got] == [(2, 5)]


SCHEMA = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("code", T.StringType()),
                       T.StructField("extra", T.StringType())])


def test_conform_orders_casts_and_fills(spark):
    df = spark.createDataFrame([("b", "7", "x")], "code string, id string, other string")
    got = conform(df, SCHEMA, {"code": 3})
    assert got.columns == ["id", "code", "extra"]
    assert [tuple(r) for r in got.collect()] == [(7, "b", None)]


def test_conform_rejects_overlong_and_bad_numbers(spark):
    with pytest.raises(PySparkException):
        conform(spark.createDataFrame([("1", "abcd")], "id string, code string"), SCHEMA, {"code": 3}).collect()
    with pytest.raises(PySparkException):
        conform(spark.createDataFrame([("x1", "a")], "id string, code string"), SCHEMA).collect()


def test_load_time_is_one_value_per_load(spark):
    got = stamp_load_time(spark.range(5)).select(F.count_distinct("update_ts")).first()[0]
    assert got == 1
