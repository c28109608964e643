"""Per-entity summaries for the dashboard: editors, units, plans, tools and taught disciplines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syllabus_lake.functions import json as J
from syllabus_lake.functions.decode import APPROVED
from syllabus_lake.functions.text import as_int_text


def _discipline_flags(wp: DataFrame, states: DataFrame) -> DataFrame:
    st = F.broadcast(states.select(F.col("id").alias("wp_status"), "state_name"))
    return wp.join(st, "wp_status", "left").select(
        "wp_id", "unit_id",
        F.coalesce(F.col("state_name") == APPROVED, F.lit(False)).alias("is_approved"),
        F.col("wp_description").isNotNull().alias("is_annotated"),
    )


def editor_workload(editors: DataFrame, wp_editor: DataFrame, wp: DataFrame, states: DataFrame) -> DataFrame:
    """Per editor: disciplines edited, and how many of them are approved and annotated."""
    flags = _discipline_flags(wp, states).groupBy("wp_id").agg(
        F.max(F.col("is_approved").cast("int")).alias("a"), F.max(F.col("is_annotated").cast("int")).alias("n"))
    links = wp_editor.where(F.col("wp_id").isNotNull()).select("editor_id", "wp_id").distinct().join(flags, "wp_id", "left")
    per_editor = links.groupBy("editor_id").agg(
        F.count("*").alias("disciplines"),
        F.count_if(F.col("a") == 1).alias("approved"),
        F.count_if(F.col("n") == 1).alias("annotated"),
    )
    people = editors.where(F.col("id").isNotNull()).select(F.col("id").alias("editor_id"), "username")
    return people.join(per_editor, "editor_id", "left").select(
        "editor_id", "username",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("disciplines", "approved", "annotated")],
    )


def unit_discipline_summary(units: DataFrame, wp: DataFrame, states: DataFrame, wp_up: DataFrame) -> DataFrame:
    """Per unit: its disciplines, how many are approved and annotated, and how many plans use them."""
    flags = _discipline_flags(wp, states).where(F.col("wp_id").isNotNull() & F.col("unit_id").isNotNull())
    per_disc = flags.groupBy("unit_id", "wp_id").agg(
        F.max(F.col("is_approved").cast("int")).alias("a"), F.max(F.col("is_annotated").cast("int")).alias("n"))
    counts = per_disc.groupBy("unit_id").agg(
        F.count("*").alias("disciplines"), F.count_if(F.col("a") == 1).alias("approved"),
        F.count_if(F.col("n") == 1).alias("annotated"))
    plans = per_disc.select("unit_id", "wp_id").join(
        wp_up.where(F.col("up_id").isNotNull()).select("wp_id", "up_id").distinct(), "wp_id"
    ).groupBy("unit_id").agg(F.count_distinct("up_id").alias("plans"))
    return units.select(F.col("id").alias("unit_id"), "unit_title").join(counts, "unit_id", "left").join(
        plans, "unit_id", "left"
    ).select(
        "unit_id", "unit_title",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("disciplines", "approved", "annotated", "plans")],
    )


def online_course_coverage(up: DataFrame, wp_up: DataFrame, wp: DataFrame, online_courses: DataFrame) -> DataFrame:
    """Per plan: disciplines, those with some online course for their code, and the share."""
    codes = online_courses.where(F.col("discipline_code").isNotNull()).select(
        F.col("discipline_code").cast("bigint").alias("_code")).distinct()
    covered_wp = wp.select("wp_id", as_int_text("discipline_code").alias("_code")).join(codes, "_code", "left_semi").select(
        "wp_id").distinct()
    links = wp_up.where(F.col("wp_id").isNotNull() & F.col("up_id").isNotNull()).select("up_id", "wp_id").distinct()
    marked = links.join(covered_wp.withColumn("_cov", F.lit(1)), "wp_id", "left")
    per_plan = marked.groupBy("up_id").agg(F.count("*").alias("disciplines"), F.count("_cov").alias("covered"))
    plans = up.select(F.col("id").alias("up_id"), "selection_year")
    out = plans.join(per_plan, "up_id", "left").select(
        "up_id", "selection_year",
        F.coalesce("disciplines", F.lit(0)).cast("bigint").alias("disciplines"),
        F.coalesce("covered", F.lit(0)).cast("bigint").alias("covered"),
    )
    return out.withColumn("share", F.when(F.col("disciplines") > 0, F.col("covered") / F.col("disciplines")))


def tool_counts_by_discipline(tools: DataFrame) -> DataFrame:
    """Per discipline: assessment tools, checkpoints, distinct tool types and the highest maximum score."""
    return tools.where(F.col("wp_id").isNotNull()).groupBy("wp_id").agg(
        F.count("*").alias("tools"),
        F.count_if(F.col("check_point")).alias("check_points"),
        F.count_distinct("type").alias("types"),
        F.max("max").alias("max_points"),
    )


def taught_triples(disc_by_year: DataFrame) -> DataFrame:
    """Distinct (academic_year, plan record id, discipline id) of rows whose work_programs is a JSON object."""
    rows = disc_by_year.where(J.is_json_object("work_programs"))
    return rows.select(
        "academic_year", "id", J.to_id(F.from_json("work_programs", J.TAUGHT_DISCIPLINE)["id"]).alias("wp_id")
    ).distinct()


def taught_discipline_counts(disc_by_year: DataFrame) -> DataFrame:
    """Per academic year and discipline: distinct plan records teaching it, reruns and repeats removed.

    The distinct triples are formed before the count, on the full key, so a
    discipline present in a large share of rows is spread over many tasks.
    """
    return taught_triples(disc_by_year).groupBy("academic_year", "wp_id").agg(F.count("*").alias("plans"))


def approx_taught_disciplines(disc_by_year: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per academic year: estimated distinct disciplines and distinct (plan record, discipline) pairs.

    HyperLogLog++ sketches merge across partitions without a shuffle of the
    values; a relative standard deviation of 1% keeps estimates well inside 5%.
    """
    rows = disc_by_year.where(J.is_json_object("work_programs")).select(
        "academic_year", "id", J.to_id(F.from_json("work_programs", J.TAUGHT_DISCIPLINE)["id"]).alias("wp_id")
    )
    pair = F.when(F.col("wp_id").isNotNull(), F.struct("id", "wp_id"))
    return rows.groupBy("academic_year").agg(
        F.approx_count_distinct("wp_id", rsd).cast("double").alias("disciplines_est"),
        F.approx_count_distinct(pair, rsd).cast("double").alias("pairs_est"),
    )


def _non_empty_array(col: str):
    return J.is_json_array(col) & (F.json_array_length(col) > 0)


def markup_completeness_trend(wp_markup: DataFrame) -> DataFrame:
    """Per fetch day of the markup: disciplines fetched, those with both lists non-empty, and the share.

    A discipline counts as complete on a day when one of its rows fetched that
    day has a prerequisite list and an outcome list that are JSON arrays with at
    least one element.
    """
    rows = wp_markup.where(F.col("id").isNotNull()).select(
        F.to_date("fetched_at").alias("fetch_date"), "id",
        (_non_empty_array("prerequisites") & _non_empty_array("outcomes")).alias("_complete"),
    )
    per_day = rows.groupBy("fetch_date").agg(
        F.count_distinct("id").alias("disciplines"),
        F.count_distinct(F.when(F.col("_complete"), F.col("id"))).alias("complete"),
    )
    return per_day.withColumn("share", F.when(F.col("disciplines") > 0, F.col("complete") / F.col("disciplines")))
