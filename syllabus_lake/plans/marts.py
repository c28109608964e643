"""Marts and office reports over the detail layer.

The mart definitions keep the fan-out of their joins on purpose: a discipline
code shared by two disciplines, or a discipline with several editors, repeats
rows, and the counts reflect that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syllabus_lake.functions import json as J
from syllabus_lake.functions.decode import BACHELOR, MASTER, SPECIALIST, presence_flag, state_label
from syllabus_lake.functions.text import as_int_text
from syllabus_lake.plans.audit_rules import not_in
from syllabus_lake.plans.worklists import in_plans, unmarked_markup

DEFAULT_LINK_PREFIX = "https://curriculum.example/work-program/"

# Rows of the online course report that one task sorts, about 60 MB.
REPORT_PART_ROWS = 200_000


def mart_plan_statuses(
    up: DataFrame, levels: DataFrame, wp_up: DataFrame, units: DataFrame, wp: DataFrame, states: DataFrame
) -> DataFrame:
    """Per plan and discipline state: distinct codes and annotated discipline rows."""
    lv = F.broadcast(levels.select(F.col("id").alias("level_id"), "level_name"))
    st = F.broadcast(states.select(F.col("id").alias("wp_status"), "state_name"))
    u = units.select(F.col("id").alias("unit_id"), "unit_title")
    plans = up.select(F.col("id").alias("up_id"), "edu_program_name", "selection_year", "unit_id", "level_id").join(
        lv, "level_id"
    )
    disciplines = wp.join(st, "wp_status").select("wp_id", "discipline_code", "wp_description", "state_name")
    rows = (
        plans.join(wp_up, "up_id")
        .join(disciplines, "wp_id")
        .join(u, "unit_id", "left")
    )
    return rows.groupBy("edu_program_name", "selection_year", "unit_title", "level_name", "up_id", "state_name").agg(
        F.count_distinct("discipline_code").cast("int").alias("state_count"),
        F.count("wp_description").cast("int").alias("annotated"),
    )


def mart_discipline_statuses(wp: DataFrame, states: DataFrame, units: DataFrame, wp_editor: DataFrame) -> DataFrame:
    """Per discipline, title, state, unit and annotation flag: the number of editor links."""
    st = F.broadcast(states.select(F.col("id").alias("wp_status"), "state_name"))
    u = units.select(F.col("id").alias("unit_id"), "unit_title")
    rows = wp.join(st, "wp_status").join(u, "unit_id", "left").join(wp_editor, "wp_id", "left")
    return rows.groupBy(
        "wp_id", "discipline_code", "wp_title", "state_name", "unit_title",
        presence_flag("wp_description").cast("smallint").alias("description_flag"),
    ).agg(F.count("editor_id").cast("int").alias("number_od_editors"))


def discipline_rows(
    wp: DataFrame,
    states: DataFrame,
    units: DataFrame,
    wp_editor: DataFrame | None = None,
    markup: DataFrame | None = None,
    tools: DataFrame | None = None,
) -> DataFrame:
    """Disciplines left-joined to state, unit, editors, markup (by integer code) and tools.

    Joining these per-discipline tables before the plan bridge keeps the large
    plan-by-discipline rows to a single join; the result is the same as joining
    them one after another onto the plans, because each condition rejects NULL
    discipline columns.
    """
    st = F.broadcast(states.select(F.col("id").alias("wp_status"), "state_name"))
    rows = wp.join(st, "wp_status", "left").join(units.select(F.col("id").alias("unit_id"), "unit_title"), "unit_id", "left")
    if wp_editor is not None:
        rows = rows.join(wp_editor, "wp_id", "left")
    if markup is not None:
        m = markup.select(F.col("discipline_code").alias("_mcode"), "prerequisites_cnt", "outcomes_cnt")
        rows = rows.join(m, as_int_text(rows.discipline_code) == m._mcode, "left").drop("_mcode")
    if tools is not None:
        t = tools.select(F.col("wp_id").alias("_twp"), F.col("type").alias("tool_type"), F.col("id").alias("tool_id"))
        rows = rows.join(t, rows.wp_id == t._twp, "left").drop("_twp")
    return rows


def report_intake_readiness(
    up: DataFrame,
    wp_up: DataFrame,
    wp: DataFrame,
    states: DataFrame,
    units: DataFrame,
    wp_editor: DataFrame,
    wp_markup: DataFrame,
    year: int = 2022,
    link_prefix: str = DEFAULT_LINK_PREFIX,
) -> DataFrame:
    """One intake's plans by discipline with state, markup counts, editor count and link; empty plans stay."""
    plans = up.where(F.col("selection_year") == year).select(F.col("id").alias("up_id"), "edu_program_name")
    bridge = wp_up.select(F.col("up_id"), F.col("wp_id").alias("link_wp_id"))
    per_discipline = discipline_rows(wp, states, units, wp_editor, wp_markup)
    rows = plans.join(bridge, "up_id", "left").join(
        per_discipline, F.col("link_wp_id") == per_discipline.wp_id, "left"
    )
    return rows.groupBy(
        "up_id", "edu_program_name", "discipline_code", "wp_title", "unit_title", "state_name",
        presence_flag("wp_description").alias("description_flag"),
        "prerequisites_cnt", "outcomes_cnt",
        F.concat(F.lit(link_prefix), F.col("link_wp_id").cast("string")).alias("link"),
    ).agg(F.count("editor_id").alias("number_od_editors")).select(
        "up_id", "edu_program_name", "discipline_code", "wp_title", "unit_title", "state_name", "description_flag",
        "prerequisites_cnt", "outcomes_cnt", "number_od_editors", "link",
    )


def report_online_courses(online_courses: DataFrame, wp: DataFrame, wp_up: DataFrame, up: DataFrame) -> DataFrame:
    """Plans, their disciplines and the online courses covering them; sorted by plan id and code.

    A core discipline is in almost every plan and has many courses, so most rows are that pairing.  Repeats are
    removed before it, and it is made after the rows are dealt out in report order, in parts of even size.
    """
    courses = online_courses.where(F.col("discipline_code").isNotNull()).select(
        F.col("discipline_code").cast("bigint").alias("_code"), F.col("title").alias("online_course_title"), "institution"
    ).distinct()
    per_code = courses.groupBy("_code").agg(F.count("*").alias("_courses"))
    covered = wp.select("wp_id", "discipline_code", "wp_title", as_int_text("discipline_code").alias("_code")).distinct().join(per_code, "_code")
    links = wp_up.join(covered, "wp_id")
    parts = (links.agg(F.sum("_courses")).first()[0] or 0) // REPORT_PART_ROWS + 1
    listed = links.select(F.col("up_id").alias("id"), "discipline_code", "wp_title", "_code").distinct()
    plans = up.select("id", "edu_program_name", "selection_year").distinct()
    order = [F.col("id").asc_nulls_last(), F.col("discipline_code").asc_nulls_last()]
    return (
        plans.join(listed, "id")
        .repartitionByRange(parts, *order)
        .join(courses, "_code")
        .select("id", "edu_program_name", "selection_year", "discipline_code", "wp_title", "online_course_title", "institution")
        .orderBy(*order)
    )


def mart_evaluation_tools(
    up: DataFrame,
    levels: DataFrame,
    wp_up: DataFrame,
    wp: DataFrame,
    states: DataFrame,
    units: DataFrame,
    wp_editor: DataFrame,
    wp_markup: DataFrame,
    tools: DataFrame,
) -> DataFrame:
    """Plan x discipline x assessment tool for bachelor intakes after 2018, master after 2020 and all specialist ones.

    Every editor and markup row of a discipline repeats its tool rows; all repeats are kept.
    """
    lv = F.broadcast(levels.select(F.col("id").alias("level_id"), "level_name"))
    plans = up.join(lv, "level_id").where(
        ((F.col("level_name") == BACHELOR) & (F.col("selection_year") > 2018))
        | (F.col("level_name") == SPECIALIST)
        | ((F.col("level_name") == MASTER) & (F.col("selection_year") > 2020))
    )
    u = units.select(F.col("id").alias("unit_id"), F.col("unit_title").alias("up_unit"))
    plans = plans.join(u, "unit_id", "left").select(
        F.col("id").alias("up_id"), "edu_program_name", "level_name", "selection_year", "up_unit"
    )
    # Editors and markup add no column, only repeats: these are counted here and made at the very end.
    editors = wp_editor.groupBy("wp_id").agg(F.count("*").alias("_editors"))
    marked = wp_markup.groupBy(F.col("discipline_code").alias("_mcode")).agg(F.count("*").alias("_marked"))
    counted = wp.join(editors, "wp_id", "left").join(marked, as_int_text(wp.discipline_code) == marked._mcode, "left")
    repeats = F.coalesce("_editors", F.lit(1)) * F.coalesce("_marked", F.lit(1))
    per_discipline = discipline_rows(counted.withColumn("_repeats", repeats.cast("int")), states, units, tools=tools).select(
        "wp_id", "discipline_code", "wp_title", F.col("unit_title").alias("disc_unit"), "state_name", "tool_type", "tool_id", "_repeats"
    )
    bridge = wp_up.select("up_id", F.col("wp_id").alias("link_wp_id"))
    rows = plans.join(bridge, "up_id", "left").join(per_discipline, F.col("link_wp_id") == per_discipline.wp_id, "left")
    repeated = rows.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.coalesce("_repeats", F.lit(1)))))
    return repeated.select(
        "up_id", "edu_program_name", "level_name", "selection_year", "up_unit", "discipline_code", "wp_title",
        "disc_unit", "state_name", "tool_type", "tool_id",
    )


def mart_disciplines_by_year(disc_by_year: DataFrame, stg_wp_detail: DataFrame) -> DataFrame:
    """Taught disciplines per plan with their detail, unit title and decoded review state."""
    taught = disc_by_year.select(
        "ap_isu_id", "title", J.parse_object("work_programs", J.TAUGHT_DISCIPLINE).alias("w")
    ).where(F.col("w").isNotNull()).select(
        F.col("ap_isu_id").cast("string").alias("ap_isu_id"),
        F.col("title").alias("op_title"),
        F.col("w.id").alias("_wid"),
    )
    det = stg_wp_detail.select(
        F.col("id").cast("string").alias("_did"),
        "discipline_code",
        F.col("title").alias("disc_title"),
        "description",
        J.parse_object("structural_unit", J.STRUCTURAL_UNIT)["title"].alias("su_title"),
        "prerequisites", "discipline_sections", "bibliographic_reference", "outcomes",
        "certification_evaluation_tools",
        state_label("expertise_status").alias("state_name"),
    )
    return taught.join(det, taught._wid == det._did).drop("_wid", "_did")


def audit_unmarked_count(wp_markup: DataFrame, wp_up: DataFrame, up: DataFrame, year: int = 2022) -> DataFrame:
    """Number of distinct codes with an empty markup list among one intake's disciplines (always one row)."""
    rows = in_plans(unmarked_markup(wp_markup), wp_up, up, F.col("selection_year") == year)
    return rows.agg(F.count_distinct("discipline_code").alias("count"))


def audit_unmarked_codes(
    wp_markup: DataFrame, wp_up: DataFrame, up: DataFrame, wp: DataFrame, year: int = 2022, status_id: int = 4
) -> DataFrame:
    """Those codes, leaving out disciplines in one state (NOT IN semantics)."""
    rows = in_plans(unmarked_markup(wp_markup), wp_up, up, F.col("selection_year") == year)
    excluded = wp.where(F.col("wp_status") == status_id).select("wp_id")
    return not_in(rows, "id", excluded, "wp_id").select("discipline_code").distinct()
