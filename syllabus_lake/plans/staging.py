"""Staging loads: raw records validated into the staging tables.

Each load returns a ``Checked`` pair (accepted rows, quarantine) or, for the
upserts, the new table.  Validation is one projection over the input, so the
scan is shared and stays inside generated code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syllabus_lake.functions import json as J
from syllabus_lake.functions.text import char_length
from syllabus_lake.operators import upsert, validate
from syllabus_lake.operators.validate import Checked
from syllabus_lake.sources.tables import HEADER_COLUMNS, PRACTICE_COLUMNS

WORK_PROGRAM_COLUMNS = ["id", "academic_plan_in_field_of_study", "wp_in_academic_plan", "update_ts"]
MARKUP_COLUMNS = ["id", "title", "discipline_code", "prerequisites", "outcomes"]
DETAIL_COLUMNS = [
    "id", "discipline_code", "title", "description", "structural_unit", "prerequisites", "discipline_sections",
    "bibliographic_reference", "outcomes", "certification_evaluation_tools", "expertise_status",
]
DETAIL_JSON_COLUMNS = DETAIL_COLUMNS[4:10]

# Declared text limits of staging columns, in characters.
REVIEW_STATE_LIMIT = ("on_check", 20)
DETAIL_LIMITS = [("discipline_code", 20), ("expertise_status", 3)]
PRACTICE_LIMITS = [("discipline_code", 20), ("language", 20), ("ze_v_sem", 30), ("practice_base", 20)]


def _null_or_array(c: str):
    return F.col(c).isNull() | J.is_json_array(c)


def _null_or_object(c: str):
    return F.col(c).isNull() | J.is_json_object(c)


def _null_or_json(c: str):
    return F.col(c).isNull() | J.is_json(c)


def _within(c: str, limit: int):
    return F.col(c).isNull() | (char_length(c) <= limit)


def stg_work_programs(work_programs: DataFrame) -> Checked:
    """Plan records whose two JSON cells are NULL or arrays; repeats stay repeated."""
    checks = [(c, _null_or_array(c)) for c in ("academic_plan_in_field_of_study", "wp_in_academic_plan")]
    return validate.split(work_programs.select(*WORK_PROGRAM_COLUMNS), checks, ["id"])


def stg_su_wp(su_wp: DataFrame) -> Checked:
    """Unit-to-discipline rows whose discipline cell is NULL or one JSON object."""
    return validate.split(su_wp.select("fak_id", "fak_title", "wp_list"), [("wp_list", _null_or_object("wp_list"))], ["fak_id"])


def stg_online_courses(online_courses: DataFrame) -> Checked:
    """Online courses whose institution is NULL or a JSON object and whose topics are NULL or a JSON array."""
    checks = [
        ("institution", _null_or_object("institution")),
        ("topic_with_online_course", _null_or_array("topic_with_online_course")),
    ]
    return validate.split(online_courses.select("id", "institution", "title", "topic_with_online_course"), checks, ["id"])


def stg_up_detail(up_detail: DataFrame, above: int | None = 7290) -> Checked:
    """Review state and workload of plan records with id above ``above`` (None: all); on_check holds at most 20 characters."""
    name, limit = REVIEW_STATE_LIMIT
    checks = [
        (f"{name} longer than {limit}", _within(name, limit)),
        ("academic_plan_in_field_of_study", _null_or_json("academic_plan_in_field_of_study")),
    ]
    wanted = up_detail if above is None else up_detail.where(F.col("id") > above)
    selected = wanted.select(
        "id", "ap_isu_id", "on_check", "laboriousness", "academic_plan_in_field_of_study"
    )
    return validate.split(selected, checks, ["id"])


def stg_wp_detail(wp_detail: DataFrame, ids: DataFrame | None = None) -> Checked:
    """Discipline detail for the listed ids, with declared lengths and six JSON columns checked."""
    selected = wp_detail.select(*DETAIL_COLUMNS)
    if ids is not None:
        selected = selected.join(ids.select(F.col(ids.columns[0]).alias("id")).distinct(), "id", "left_semi")
    checks = [(f"{c} longer than {n}", _within(c, n)) for c, n in DETAIL_LIMITS]
    checks += [(c, _null_or_json(c)) for c in DETAIL_JSON_COLUMNS]
    return validate.split(selected, checks, ["id"])


def stg_disc_by_year(disc_by_year: DataFrame, year: str = "2022/2023") -> Checked:
    """One academic year's taught disciplines; work_programs must be a JSON object."""
    selected = disc_by_year.where(F.col("academic_year") == year).select(
        "id", "ap_isu_id", "title", "work_programs", "academic_year"
    )
    return validate.split(selected, [("work_programs", J.is_json_object("work_programs"))], ["id"])


def stg_practice(practice: DataFrame) -> Checked:
    """Internship rows within the declared lengths; the quarantine names the first violating column."""
    rows = practice.select(*PRACTICE_COLUMNS)
    tagged = validate.tag(rows, [(c, _within(c, n)) for c, n in PRACTICE_LIMITS])
    good = tagged.where(F.col(validate.REASON).isNull()).drop(validate.REASON)
    lengths = {c: char_length(c) for c, _ in PRACTICE_LIMITS}
    length_of_reason = F.coalesce(*[F.when(F.col(validate.REASON) == c, lengths[c]) for c in lengths])
    bad = tagged.where(F.col(validate.REASON).isNotNull()).select(
        "id", F.col(validate.REASON).alias("column_name"), length_of_reason.alias("length")
    )
    return Checked(good, bad)


def stg_up_description(up_description: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Plan headers upserted on id, the latest fetch winning, without the nested blocks."""
    latest = upsert.latest_per_key(up_description.select(*HEADER_COLUMNS, "fetched_at"), "id", ["fetched_at"])
    return upsert.upsert_rows(current, latest.select(*HEADER_COLUMNS), "id")


def stg_wp_markup(wp_markup: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Markup upserted on discipline id over all fetches, the latest fetch winning."""
    latest = upsert.latest_per_key(wp_markup.select(*MARKUP_COLUMNS, "fetched_at"), "id", ["fetched_at"])
    return upsert.upsert_rows(current, latest.select(*MARKUP_COLUMNS), "id")


def tool_records(pages: DataFrame) -> DataFrame:
    """Every tool record of every page with a results array, with its arrival order."""
    parsed = pages.select("fetched_at", "page", F.from_json("body", J.TOOL_PAGE).alias("p"))
    return parsed.select(
        "fetched_at", "page", F.posexplode(J.parse_each("p.results", J.TOOL)).alias("pos", "t")
    )


def typed_tools(pages: DataFrame) -> DataFrame:
    """Every tool record with its fields typed, and its place in the order of arrival (``fetched_at, pos``)."""
    return tool_records(pages).select(
        J.to_id("t.id").alias("id"),
        F.col("t.type").alias("type"),
        F.col("t.name").alias("name"),
        F.col("t.description").alias("description"),
        F.col("t.check_point").try_cast("boolean").alias("check_point"),
        F.col("t.deadline").try_cast("int").alias("deadline"),
        F.col("t.semester").try_cast("int").alias("semester"),
        F.col("t.min").try_cast("decimal(38,18)").alias("min"),
        F.col("t.max").try_cast("decimal(38,18)").alias("max"),
        F.transform("t.descipline_sections", lambda x: x.try_cast("bigint")).alias("descipline_sections"),
        F.col("t.evaluation_criteria").alias("evaluation_criteria"),
        J.to_id("t.wp_id").alias("wp_id"),
        "fetched_at",
        "pos",
    )


def stg_evaluation_tools(pages: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Assessment tools from raw pages, upserted on tool id with the last record winning."""
    records = typed_tools(pages)
    cols = [c for c in records.columns if c not in ("fetched_at", "pos")]
    latest = upsert.latest_per_key(records, "id", ["fetched_at", "pos"]).select(*cols)
    return upsert.upsert_rows(current, latest, "id")


def stg_up_isu(plan_occurrences: DataFrame, up_description: DataFrame) -> DataFrame:
    """Full plan headers, nested blocks included, once per occurrence on the one-plan work list.

    ``plan_occurrences`` has one ``ap_isu_id`` row per occurrence; each
    occurrence returns the header rows of the latest fetch of that id.
    """
    cols = HEADER_COLUMNS + ["disciplines_blocks"]
    wanted = plan_occurrences.select(F.col("ap_isu_id").alias("id"))
    headers = up_description.join(wanted.distinct(), "id", "left_semi")
    newest = headers.groupBy("id").agg(F.max("fetched_at").alias("fetched_at"))
    latest = headers.join(newest, ["id", "fetched_at"], "left_semi").select(*cols)
    return latest.join(wanted, "id", "inner").select(*cols)


def su_wp_from_document(units: DataFrame) -> DataFrame:
    """Unit-list document rows (id, title, work_programs) to one staging row per unit and discipline.

    Each discipline repeats its unit's id and title; a unit with no disciplines
    gives no row.
    """
    return units.select(
        F.col("id").alias("fak_id"), F.col("title").alias("fak_title"), F.explode("work_programs").alias("wp_list")
    )


def unit_list_records(unit_lists: DataFrame) -> Checked:
    """One record per unit and discipline object of every fetch: ``fetched_at, fak_id, fak_title, wp_id, editor_count, wp_list``.

    A list that is not a JSON array is refused whole, an element that is not an
    object alone.  NULL and empty lists give nothing.
    """
    keys = ["fetched_at", "fak_id"]
    rows = unit_lists.where("work_programs IS NOT NULL").withColumn("_list", J.is_json_array("work_programs"))
    texts = F.when(F.col("_list"), F.from_json("work_programs", "array<string>")).otherwise(F.array(F.lit(None).cast("string")))
    elements = rows.select(*keys, "fak_title", "_list", F.explode(texts).alias("wp_list"))
    checked = validate.split(elements, [("list is not a JSON array", F.col("_list")), ("element is not an object", J.is_json_object("wp_list"))], keys)
    editors = F.json_array_length(F.get_json_object("wp_list", "$.editors"))
    records = checked.good.select(
        *keys, "fak_title", J.to_id(F.get_json_object("wp_list", "$.id")).alias("wp_id"),
        F.coalesce(editors, F.lit(0)).alias("editor_count"), "wp_list",
    )
    return Checked(records, checked.quarantine)
