"""Work lists: which keys the keyed fetches should request next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syllabus_lake.functions import json as J
from syllabus_lake.plans import detail
from syllabus_lake.plans.audit_rules import not_in


def keys_plan_isu(work_programs: DataFrame) -> DataFrame:
    """Every ap_isu_id listed by the plan records, repeats kept, ascending with NULL last."""
    return detail.plan_links(work_programs).select("ap_isu_id").orderBy(F.col("ap_isu_id").asc_nulls_last())


def keys_one_plan(work_programs: DataFrame, isu_id: int = 18339) -> DataFrame:
    """The plan-header work list restricted to one id, one row per occurrence."""
    return detail.plan_links(work_programs).select("ap_isu_id").where(F.col("ap_isu_id") == isu_id)


def keys_recent_plans(work_programs: DataFrame, above: int = 7290) -> DataFrame:
    """Plan record ids above a threshold, repeats kept, ascending."""
    return work_programs.where(F.col("id") > above).select(F.col("id").alias("op_id")).orderBy("op_id")


def keys_active_plans(work_programs: DataFrame, headers: DataFrame, below: int = 7256) -> DataFrame:
    """Plan records below an id bound linked to two-year plans after 2020 or four-year plans after 2018.

    Periods match exactly and years compare as text.
    """
    qualifying = headers.where(
        ((F.col("training_period") == "2") & (F.col("selection_year") > "2020"))
        | ((F.col("training_period") == "4") & (F.col("selection_year") > "2018"))
    ).select(F.col("id").alias("ap_isu_id"))
    links = detail.plan_links(work_programs.where(F.col("id") < below))
    return links.join(qualifying, "ap_isu_id", "left_semi").select("id").orderBy("id")


def taught_discipline_ids(disc_by_year: DataFrame) -> DataFrame:
    """Distinct discipline ids named by the taught-discipline rows (JSON objects only)."""
    parsed = disc_by_year.select(J.parse_object("work_programs", J.TAUGHT_DISCIPLINE).alias("w"))
    return parsed.select(J.to_id("w.id").alias("id")).where(F.col("id").isNotNull()).distinct()


def keys_disciplines(ids: DataFrame) -> DataFrame:
    """Discipline ids of a supplied table, ascending, repeats kept."""
    return ids.select(F.col(ids.columns[0]).cast("bigint").alias("id")).orderBy("id")


def unmarked_markup(wp_markup: DataFrame) -> DataFrame:
    """Markup rows with an empty prerequisite or outcome list (the text '[]'; NULL is not empty)."""
    return wp_markup.where((F.col("prerequisites") == "[]") | (F.col("outcomes") == "[]"))


def in_plans(markup: DataFrame, wp_up: DataFrame, up: DataFrame, plan_filter) -> DataFrame:
    """Markup rows whose discipline belongs to some plan passing ``plan_filter``."""
    plans = up.where(plan_filter).select(F.col("id").alias("up_id"))
    links = wp_up.join(plans, "up_id", "left_semi").select(F.col("wp_id").alias("id"))
    return markup.join(links, "id", "left_semi")


def keys_stale_markup(
    wp_markup: DataFrame, wp_up: DataFrame, up: DataFrame, wp: DataFrame, after: int = 2018, status_id: int = 4
) -> DataFrame:
    """Codes of disciplines with incomplete markup in plans after ``after``, except one state; highest first."""
    rows = in_plans(unmarked_markup(wp_markup), wp_up, up, F.col("selection_year") > after)
    excluded = wp.where(F.col("wp_status") == status_id).select("wp_id")
    kept = not_in(rows, "id", excluded, "wp_id")
    return kept.select("discipline_code").distinct().orderBy(F.col("discipline_code").desc_nulls_first())


def keys_new_codes(work_programs: DataFrame, stg_wp_markup: DataFrame) -> DataFrame:
    """Distinct codes of the plan records above the highest loaded markup code, compared as text."""
    highest = stg_wp_markup.agg(F.max("discipline_code").cast("string").alias("m")).scalar()
    codes = detail.plan_disciplines(work_programs).select(F.col("d.discipline_code").alias("discipline_code"))
    return codes.where(F.col("discipline_code") > highest).distinct().orderBy("discipline_code")


def keys_taught_codes(disc_by_year: DataFrame) -> DataFrame:
    """Distinct discipline codes (as written) of the taught-discipline rows, ascending with NULL last."""
    rows = disc_by_year.where(J.is_json_object("work_programs"))
    codes = rows.select(F.from_json("work_programs", J.TAUGHT_DISCIPLINE)["discipline_code"].alias("discipline_code"))
    return codes.distinct().orderBy(F.col("discipline_code").asc_nulls_last())
