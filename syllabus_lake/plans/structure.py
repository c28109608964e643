"""The inner order of plans: blocks, the modules in them, and the disciplines in these."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syllabus_lake.functions import json as J
from syllabus_lake.functions.decode import APPROVED


def _numbered(df: DataFrame, texts: Column, name: str) -> DataFrame:
    """The objects of an array of texts as ``name``, with their positions from 1; a row without any stays, with NULL."""
    objects = F.filter(F.transform(texts, lambda e, i: F.struct((i + 1).alias("no"), e.alias("text"))), lambda e: J.is_json_object(e["text"]))
    return df.withColumn(name, F.explode_outer(objects))


def plan_tree(headers: DataFrame) -> DataFrame:
    """Every discipline of every plan in its place: ``up_id, block_no, block_name, module_no, module_name, wp_id``.

    The latest fetch of a plan counts.  Plans, blocks and modules that hold
    nothing keep one row, with NULL below their own level.  Elements that are not objects, or not
    whole-number ids, give nothing but keep their positions.
    """
    latest = headers.where("id IS NOT NULL").groupBy(F.col("id").alias("up_id")).agg(F.max_by("disciplines_blocks", "fetched_at").alias("cell"))
    texts = F.when(J.is_json_array("cell"), F.from_json("cell", "array<string>"))
    blocks = _numbered(latest, texts, "b").select("up_id", F.col("b.no").alias("block_no"), F.from_json("b.text", "name string, modules array<string>").alias("b"))
    modules = _numbered(blocks, F.col("b.modules"), "m").select(
        "up_id", "block_no", F.col("b.name").alias("block_name"), F.col("m.no").alias("module_no"), F.from_json("m.text", "name string, wp array<string>").alias("m"))
    ids = F.filter(F.transform("m.wp", J.to_id), lambda i: i.isNotNull())
    return modules.select("up_id", "block_no", "block_name", "module_no", F.col("m.name").alias("module_name"), F.explode_outer(ids).alias("wp_id"))


def plan_structure(tree: DataFrame, wp: DataFrame, states: DataFrame, wp_up: DataFrame) -> DataFrame:
    """Disciplines listed under every plan, block and module, with those approved and those that the plan records lack.

    One rollup counts all three levels, after repeats of a discipline within a module are summed.
    """
    approved = wp.join(F.broadcast(states.where(F.col("state_name") == APPROVED).select(F.col("id").alias("wp_status"))), "wp_status", "left_semi")
    approved = approved.select("wp_id", F.lit(True).alias("ok")).distinct()
    recorded = wp_up.where("wp_id IS NOT NULL").select("up_id", "wp_id", F.lit(True).alias("recorded")).distinct()
    places = ["up_id", "block_no", "module_no"]
    once = tree.groupBy(*places, "block_name", "module_name", "wp_id").agg(F.count("wp_id").alias("n"))
    flagged = once.join(approved, "wp_id", "left").join(recorded, ["up_id", "wp_id"], "left")
    level = F.grouping_id()
    counted = flagged.rollup(*places).agg(
        level.alias("level"), F.max("block_name").alias("block_name"), F.max("module_name").alias("module_name"), F.sum("n").alias("listed"),
        F.count_distinct("wp_id").alias("disciplines"), F.count_distinct(F.when(F.col("ok"), F.col("wp_id"))).alias("approved"),
        F.count_distinct(F.when(F.col("recorded").isNull(), F.col("wp_id"))).alias("unrecorded"),
    )
    # Of the rows that stand for an empty plan or block, only the one at its own level is wanted.
    real = counted.where("level = 3 OR level = 1 AND block_no IS NOT NULL OR level = 0 AND module_no IS NOT NULL")
    name = F.when(F.col("level") == 1, F.col("block_name")).when(F.col("level") == 0, F.col("module_name"))
    return real.select("up_id", "block_no", "module_no", name.alias("name"), "listed", "disciplines", "approved", "unrecorded")
