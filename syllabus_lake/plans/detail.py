"""Detail layer: dimensions, entities and bridges built from staging.

Dimensions are upserted with stable ids; entities and bridges are rebuilt.
Dimensions keyed by a fixed label set (states, levels) have at most a handful
of rows, so they are broadcast explicitly; every other join is left to the
planner and adaptive execution, which broadcasts only after measuring.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syllabus_lake.functions import json as J
from syllabus_lake.functions.decode import level_name, state_label
from syllabus_lake.functions.text import leading_digits
from syllabus_lake.operators import upsert
from syllabus_lake.operators.nearest import nearest_text


@dataclass
class Upserted:
    """A dimension after an upsert and the keys whose incoming values conflicted."""

    table: DataFrame
    conflicts: DataFrame


def _nulls_last(*cols: str):
    """Sort key parts that order NULL after every value, for use inside ``min(struct(...))``."""
    parts = []
    for c in cols:
        parts += [F.col(c).isNull().alias(f"_{c}_null"), F.col(c).alias(f"_{c}")]
    return parts


def plan_disciplines(work_programs: DataFrame, checked: bool = False) -> DataFrame:
    """Every discipline element of the plan records, in position order, one row each.

    Cells that are not JSON arrays give nothing; ``checked=True`` trusts staged cells.
    """
    return work_programs.select(
        "id", F.posexplode(J.parse_array("wp_in_academic_plan", J.PLAN_DISCIPLINE, checked)).alias("pos", "d")
    )


def plan_links(work_programs: DataFrame) -> DataFrame:
    """Every plan-header link of the plan records: (record id, position, ap_isu_id)."""
    return work_programs.select(
        "id",
        F.posexplode(J.parse_array("academic_plan_in_field_of_study", J.PLAN_LINK)).alias("pos", "l"),
    ).select("id", "pos", J.to_id("l.ap_isu_id").alias("ap_isu_id"))


def unit_disciplines(stg_su_wp: DataFrame) -> DataFrame:
    """The staged unit list (discipline cells NULL or objects) with its discipline object parsed."""
    return stg_su_wp.select("fak_id", "fak_title", J.parse_object("wp_list", J.UNIT_DISCIPLINE, checked=True).alias("w"))


def dds_directions(headers: DataFrame, current: DataFrame | None = None) -> Upserted:
    """Fields of study, one row per direction code; the smallest (direction_id, name) wins a conflict."""
    triples = headers.select(
        F.col("direction_id").cast("int").alias("direction_id"), "direction_code", "direction_name"
    ).distinct()
    keyed = triples.where(F.col("direction_code").isNotNull())
    best = keyed.groupBy("direction_code").agg(
        F.min(F.struct(*_nulls_last("direction_id", "direction_name"))).alias("b"),
        F.count("*").alias("n"),
    )
    winners = best.select("direction_code", F.col("b._direction_id").alias("direction_id"), F.col("b._direction_name").alias("direction_name"))
    conflicts = best.where("n > 1").select("direction_code", F.col("n").alias("variants"))
    incoming = winners.unionByName(triples.where(F.col("direction_code").isNull())).select(
        "direction_id", "direction_code", "direction_name"
    )
    order = [
        F.col("direction_code").asc_nulls_last(),
        F.col("direction_id").asc_nulls_last(),
        F.col("direction_name").asc_nulls_last(),
    ]
    table = upsert.upsert_dimension(current, incoming, "direction_code", order)
    return Upserted(table.select("id", "direction_id", "direction_code", "direction_name"), conflicts)


def dds_levels(headers: DataFrame, current: DataFrame | None = None) -> Upserted:
    """Education levels from training periods; the first period in binary order names each level."""
    periods = headers.select("training_period").distinct().withColumn("level_name", level_name("training_period"))
    per_level = periods.groupBy("level_name").agg(
        F.min("training_period").alias("training_period"), F.count("*").alias("n")
    )
    conflicts = per_level.where("n > 1").select("level_name", F.col("n").alias("variants"))
    incoming = per_level.select("training_period", "level_name")
    table = upsert.upsert_dimension(current, incoming, "level_name", [F.col("training_period").asc_nulls_last()])
    return Upserted(table.select("id", "training_period", "level_name"), conflicts)


def dds_states(stg_work_programs: DataFrame, current: DataFrame | None = None) -> Upserted:
    """Review states: one row per label, named by its smallest status code."""
    codes = plan_disciplines(stg_work_programs, checked=True).select(F.col("d.status").alias("cop_state")).distinct()
    labelled = codes.withColumn("state_name", state_label("cop_state"))
    per_label = labelled.groupBy("state_name").agg(F.min("cop_state").alias("cop_state"), F.count("*").alias("n"))
    conflicts = per_label.where("n > 1").select("state_name", F.col("n").alias("variants"))
    incoming = per_label.select("cop_state", "state_name")
    table = upsert.upsert_dimension(current, incoming, "state_name", [F.col("cop_state").asc_nulls_last()])
    return Upserted(table.select("id", "cop_state", "state_name"), conflicts)


EDITOR_FIELDS = ["username", "first_name", "last_name", "email", "isu_number"]


def editor_elements(stg_su_wp: DataFrame) -> DataFrame:
    """One row per editor element of the unit list, with the discipline id it belongs to."""
    return unit_disciplines(stg_su_wp).select(
        J.to_id("w.id").alias("wp_id"), F.explode(J.parse_each("w.editors", J.EDITOR)).alias("e")
    )


def dds_editors(stg_su_wp: DataFrame, current: DataFrame | None = None) -> Upserted:
    """Editors, one row per id; the tuple seen in most elements wins, then the smallest email and username."""
    elements = editor_elements(stg_su_wp).select(
        J.to_id("e.id").alias("id"), *[F.col(f"e.{f}").alias(f) for f in EDITOR_FIELDS]
    )
    tuples = elements.groupBy("id", *EDITOR_FIELDS).agg(F.count("*").alias("seen"))
    keyed = tuples.where(F.col("id").isNotNull())
    rank = F.struct(
        (-F.col("seen")).alias("neg_seen"), *_nulls_last("email", "username"),
        *[F.col(f).alias(f) for f in EDITOR_FIELDS],
    )
    best = keyed.groupBy("id").agg(F.min(rank).alias("b"), F.count("*").alias("n"))
    winners = best.select("id", *[F.col(f"b.{f}").alias(f) for f in EDITOR_FIELDS])
    conflicts = best.where("n > 1").select("id", F.col("n").alias("variants"))
    incoming = winners.unionByName(tuples.where(F.col("id").isNull()).drop("seen"))
    return Upserted(upsert.upsert_rows(current, incoming, "id"), conflicts)


def dds_units(stg_su_wp: DataFrame, headers: DataFrame, current: DataFrame | None = None) -> Upserted:
    """Structural units; faculty_id comes from plan headers whose faculty name equals the unit title."""
    units = stg_su_wp.select("fak_id", "fak_title").distinct()
    faculties = headers.select(
        F.col("faculty_name").alias("fak_title"), F.col("faculty_id").cast("int").alias("faculty_id")
    ).distinct()
    pairs = units.join(faculties, "fak_title", "left").select(
        F.col("fak_id").alias("id"), F.col("fak_title").alias("unit_title"), "faculty_id"
    ).distinct()
    best = pairs.groupBy("id").agg(F.min(F.struct(*_nulls_last("unit_title", "faculty_id"))).alias("b"), F.count("*").alias("n"))
    winners = best.select("id", F.col("b._unit_title").alias("unit_title"), F.col("b._faculty_id").alias("faculty_id"))
    conflicts = best.where("n > 1").select("id", F.col("n").alias("variants"))
    # fak_id is never NULL in the unit list, but keep NULL ids apart if one appears.
    incoming = winners.unionByName(pairs.where(F.col("id").isNull()))
    return Upserted(upsert.upsert_rows(current, incoming, "id"), conflicts)


def dds_up(headers: DataFrame, directions: DataFrame, units: DataFrame, levels: DataFrame) -> DataFrame:
    """Typed plans with direction, unit and level looked up by exact text."""
    d = directions.where(F.col("direction_code").isNotNull()).select(
        F.col("direction_code").alias("_code"), F.col("direction_id").alias("_direction_id")
    )
    u = units.select(F.col("unit_title").alias("_title"), F.col("id").alias("_unit_id"))
    lv = F.broadcast(levels.select(F.col("training_period").alias("_period"), F.col("id").alias("_level_id")))
    joined = (
        headers.join(d, headers.direction_code == d._code, "left")
        .join(u, headers.faculty_name == u._title, "left")
        .join(lv, headers.training_period == lv._period, "left")
    )
    return joined.select(
        F.col("id").cast("bigint").alias("id"),
        "plan_type",
        F.col("_direction_id").alias("direction_id"),
        F.col("ns_id").cast("int").alias("ns_id"),
        F.col("edu_program_id").cast("bigint").alias("edu_program_id"),
        "edu_program_name",
        F.col("_unit_id").alias("unit_id"),
        F.col("_level_id").alias("level_id"),
        "university_partner",
        "up_country",
        "lang",
        "military_department",
        F.col("selection_year").cast("int").alias("selection_year"),
    )


def dds_wp(stg_work_programs: DataFrame, stg_su_wp: DataFrame, states: DataFrame) -> DataFrame:
    """Disciplines of the plan records, with title and unit joined by code and state by status code.

    The distinct step runs before the join, so a discipline listed in almost
    every plan becomes one row; a code shared by several disciplines gives each
    of them every namesake's title, as the code join implies.
    """
    a = plan_disciplines(stg_work_programs, checked=True).select(
        F.col("d.id").alias("id"), F.col("d.discipline_code").alias("discipline_code"),
        F.col("d.description").alias("description"), F.col("d.status").alias("status"),
    ).distinct()
    b = unit_disciplines(stg_su_wp).select(
        F.col("w.discipline_code").alias("_code"), F.col("w.title").alias("wp_title"), F.col("fak_id").alias("unit_id")
    )
    s = F.broadcast(states.select(F.col("cop_state").alias("_state"), F.col("id").alias("wp_status")))
    joined = a.join(b, a.discipline_code == b._code, "left").join(s, a.status == s._state, "left")
    return joined.select(
        J.to_id("id").alias("wp_id"), "discipline_code", "wp_title", "wp_status", "unit_id",
        F.col("description").alias("wp_description"),
    )


def dds_wp_editor(stg_su_wp: DataFrame) -> DataFrame:
    """Discipline-editor pairs, repeats kept."""
    return editor_elements(stg_su_wp).select("wp_id", J.to_id("e.id").alias("editor_id"))


def dds_wp_up(stg_work_programs: DataFrame) -> DataFrame:
    """Each discipline position of a plan record paired with each plan id of the records sharing its id.

    A record with disciplines W and plan ids P has max(|W|, |P|) positions; past
    the end of W a position carries NULL.  Positions are joined on the record id
    to the exploded plan ids, so repeated records multiply.
    """
    rec = stg_work_programs.select(
        "id",
        F.coalesce(F.transform(J.parse_array("wp_in_academic_plan", J.PLAN_DISCIPLINE, True), lambda d: J.to_id(d["id"])), F.array().cast("array<bigint>")).alias("w"),
        F.coalesce(F.transform(J.parse_array("academic_plan_in_field_of_study", J.PLAN_LINK, True), lambda l: J.to_id(l["ap_isu_id"])), F.array().cast("array<bigint>")).alias("p"),
    )
    positions = rec.select("id", F.explode(F.arrays_zip("w", "p")).alias("z")).select(
        F.col("id").alias("_rid"), F.col("z.w").alias("wp_id")
    )
    plan_ids = rec.select("id", F.explode("p").alias("up_id"))
    return positions.join(plan_ids, positions._rid == plan_ids.id, "inner").select("wp_id", "up_id")


def markup_counts(markup: DataFrame) -> DataFrame:
    """Markup rows with the element counts of both lists (NULL for NULL or a non-array)."""
    return markup.select(
        "id", "title", "discipline_code", "prerequisites", "outcomes",
        F.json_array_length("prerequisites").cast("smallint").alias("prerequisites_cnt"),
        F.json_array_length("outcomes").cast("smallint").alias("outcomes_cnt"),
    ).select(
        "id", "title", "discipline_code", "prerequisites", "outcomes",
        F.when(J.is_json_array("prerequisites"), F.col("prerequisites_cnt")).alias("prerequisites_cnt"),
        F.when(J.is_json_array("outcomes"), F.col("outcomes_cnt")).alias("outcomes_cnt"),
    )


def dds_wp_markup(stg_wp_markup: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Staged markup plus list lengths, upserted on discipline id (all columns replaced, NULLs too)."""
    return upsert.upsert_rows(current, markup_counts(stg_wp_markup), "id")


def dds_online_courses(stg_online_courses: DataFrame) -> DataFrame:
    """Distinct (course, title, institution, numeric discipline code) over every course topic."""
    topics = stg_online_courses.select(
        "id", "title",
        J.parse_object("institution", J.INSTITUTION, checked=True)["title"].alias("institution"),
        F.explode(J.parse_array("topic_with_online_course", J.COURSE_TOPIC, checked=True)).alias("t"),
    )
    return topics.select(
        "id", "title", "institution",
        leading_digits(F.col("t.discipline_section.work_program.discipline_code")).alias("discipline_code"),
    ).distinct()


def dds_up_status(stg_up_detail: DataFrame, up: DataFrame, levels: DataFrame) -> DataFrame:
    """Review state and workload joined to typed plans and their level."""
    lv = F.broadcast(levels.select(F.col("id").alias("_level_id"), "level_name"))
    plans = up.select(
        F.col("id").alias("up_id"), "edu_program_name", "selection_year", "unit_id", "level_id"
    )
    joined = stg_up_detail.join(plans, stg_up_detail.ap_isu_id == plans.up_id, "inner").join(
        lv, F.col("level_id") == lv._level_id, "left"
    )
    return joined.select(
        F.col("id").alias("op_id"), "up_id", "edu_program_name", "selection_year", "level_name", "unit_id",
        "on_check", "laboriousness",
    )


def unit_name_matches(headers: DataFrame, units: DataFrame) -> DataFrame:
    """The nearest unit for every faculty name of the plan headers that equals no unit title.

    Names are compared without blank edges and in lower case.  Without any unit the last three columns are NULL.
    """
    plain = lambda c: F.lower(F.trim(F.col(c), F.lit(" \t\r\n")))
    names = headers.where("faculty_name IS NOT NULL").groupBy("faculty_name").agg(F.count("*").alias("plans"))
    open_names = names.join(units.select(F.col("unit_title").alias("faculty_name")), "faculty_name", "left_anti").withColumn("text", plain("faculty_name"))
    titled = units.where("unit_title IS NOT NULL").select("id", "unit_title")
    nearest = nearest_text(open_names, titled.select("id", plain("unit_title").alias("known_text")))
    matched = open_names.join(nearest, "text", "left").join(titled, "id", "left")
    return matched.select("faculty_name", "plans", F.col("id").alias("unit_id"), "unit_title", F.col("distance").cast("int").alias("distance"))
