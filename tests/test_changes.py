"""Tables that take change sets: what readers see, what is written and when sets are merged."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from syllabus_lake.operators import changes
from syllabus_lake.operators.sinks import current_version, write_refresh

SCHEMA = "k int, part string, v int"


def test_reads_equal_a_dictionary_of_keys(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(changes, "MOST_SETS", 3)
    monkeypatch.setattr(changes, "PART", 100)
    target, pick, want = str(tmp_path / "t"), random.Random(2), {}
    assert changes.read_merged(spark, target, ["k", "part"]) is None
    for turn in range(6):
        new = {}
        for _ in range(pick.randint(1, 5)):  # a key may have several rows, and NULL is a key
            new[pick.choice([None, 1, 2, 3]), pick.choice([None, "a"])] = [turn * 10 + i for i in range(pick.randint(1, 3))]
        rows = [(*key, v) for key, values in new.items() for v in values]
        changes.write_changes(spark.createDataFrame(rows, SCHEMA), target, ["k", "part"])
        want |= new
        got = [tuple(r) for r in changes.read_merged(spark, target, ["k", "part"]).collect()]
        assert sorted(got, key=repr) == sorted(((*key, v) for key, values in want.items() for v in values), key=repr)
    sets = changes.change_sets(spark, target, current_version(spark, target))
    assert len(sets) == 2  # the third set after the first version was merged into the second one


def test_a_small_change_writes_only_its_own_rows(spark, tmp_path):
    target = str(tmp_path / "t")
    spark.range(200_000).selectExpr("id AS k", "uuid() AS v").write.parquet(target)  # a plain table
    changes.write_changes(spark.createDataFrame([(5, "new"), (-1, "more")], "k long, v string"), target, ["k"])
    first = current_version(spark, target)
    (written,) = changes.change_sets(spark, target, first)
    assert spark.read.parquet(written).count() == 2
    table = changes.read_merged(spark, target, ["k"])
    assert table.count() == 200_001 and {r.v for r in table.where("k IN (5, -1)").collect()} == {"new", "more"}
    changes.write_changes(table.where("k < 100000").withColumn("v", F.lower("v")), target, ["k"])
    assert current_version(spark, target) > first and not changes.change_sets(spark, target, current_version(spark, target))
    assert changes.read_merged(spark, target, ["k"]).count() == 200_001


def test_a_failed_change_and_an_empty_one_change_nothing(spark, tmp_path):
    target = str(tmp_path / "t")
    rows = spark.range(3).withColumn("v", F.lit("x"))
    write_refresh(rows, target)
    with pytest.raises(Exception):
        changes.write_changes(rows.withColumn("v", F.raise_error(F.lit("broken load")).cast("string")), target, ["id"])
    assert not changes.change_sets(spark, target, current_version(spark, target))
    changes.write_changes(rows.limit(0), target, ["id"])
    assert changes.read_merged(spark, target, ["id"]).count() == 3
